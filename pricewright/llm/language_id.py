"""Two-stage language identification: predict the family, then the language within it.

A one-vs-rest linear SVM per family selects the family. One-vs-one SVMs then vote on the language
within it. Each of those is trained on only its two languages, so its weights focus on separating
closely related languages. All classifiers use hashed byte n-gram features of the full text.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm.corpus import unwrap_row, wrap_row, text_or_empty
from pricewright.llm.svm import SparseVector, fit_svm
from pricewright.llm.tasks import WorkerCachedValue
from pricewright.operators.common.arrays import load_array, save_array
from pricewright.sources import storage
from pricewright.sources.outputs import get_current_path, publish_version
from pricewright.sources.tables import create_small_dataframe

UNDETERMINED = "und"
SAMPLE_SIZE = 4_000

# Groups of related languages, by ISO 639-1 code. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "east slavic": ("be", "ru", "uk"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "south slavic": ("bg", "bs", "hr", "mk", "sl", "sr"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "west slavic": ("cs", "pl", "sk"),
}

_SLOT_BITS = 15
_NUM_FEATURES = 2**_SLOT_BITS
_MAX_NGRAM_LENGTH = 4
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_BATCH_BYTES = 2**20
_MAX_EXCERPT_WORDS = 6
# Caps the model broadcast to each executor at 256 MB.
_MAX_CLASSIFIERS = 2_048
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
# The UTF-8 lead byte is a proxy for a character's script. All ASCII letters map to one script.
_SCRIPT_TABLE = bytes(byte if byte > 0x7F else ord("a") for byte in range(256))
_NON_SCRIPT_BYTES = bytes(byte for byte in range(0xC0) if not bytes([byte]).isalpha())
_MIN_KNOWN_SCRIPT_SHARE = 1e-4


def _extract_script_bytes(text: str) -> bytes:
    """Return one script byte per ASCII letter or non-ASCII character."""
    return text.encode().translate(_SCRIPT_TABLE, _NON_SCRIPT_BYTES)


def _extract_features(text: str) -> SparseVector:
    """Return the square roots of hashed 1- to 4-gram relative frequencies (unit L2 norm)."""
    words = text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    text_bytes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts = 0
    for start in range(0, len(text_bytes), _BATCH_BYTES):
        ngrams = [
            text_bytes[start : start + _BATCH_BYTES + _MAX_NGRAM_LENGTH].astype(
                np.uint32
            )
        ]
        for shift in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][shift:])
        hashed = (
            np.concatenate([keys[:_BATCH_BYTES] for keys in ngrams]) * _GOLDEN_RATIO
        )
        counts = counts + np.bincount(
            hashed >> 32 - _SLOT_BITS, minlength=_NUM_FEATURES
        )
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices]
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum(), dtype=np.float32)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds.astype(np.float64)))


class _LanguageFamily(NamedTuple):
    """Related languages and their one-vs-one classifiers, with one weight column per pair."""

    languages: Sequence[str]
    pair_weights: np.ndarray

    def vote(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the language with the most votes and its probability from pairwise coupling."""
        n_languages = len(self.languages)
        pair_probs = np.ones((n_languages, n_languages))
        margins = values @ self.pair_weights.take(indices, axis=0)
        for (i, j), margin in zip(combinations(range(n_languages), 2), margins):
            pair_probs[i, j], pair_probs[j, i] = _sigmoid(np.array([margin, -margin]))
        coupled = 1 / ((1 / pair_probs).sum(axis=1) - (n_languages - 1))
        probs = coupled / coupled.sum()
        winner = np.argmax((pair_probs > 0.5).sum(axis=1) + probs)
        return self.languages[winner], probs[winner]


def _iter_training_examples(rows: pa.Table) -> Iterator[tuple[SparseVector, int]]:
    """Yield each full text plus a short excerpt, so the classifier also handles short texts."""
    for text, text_hash, label in zip(
        rows["text"], rows["draw"].to_pylist(), rows["sign"].to_pylist()
    ):
        words = text.as_py().split()
        start, length = divmod(text_hash, _MAX_EXCERPT_WORDS)
        for example_words in (words, words[start % len(words) :][: length + 1]):
            indices, values = _extract_features(" ".join(example_words))
            yield (indices.astype(np.uint16), values), label


def _train_classifier(rows: pa.Table) -> pa.Table:
    sorted_rows = rows.sort_by([("draw", "ascending"), ("sign", "ascending")])
    examples, labels = zip(*_iter_training_examples(sorted_rows))
    weights = fit_svm(examples, np.array(labels), _NUM_FEATURES).astype(np.float32)
    scripts = (
        np.frombuffer(_extract_script_bytes(text.as_py()), np.uint8)
        for text in rows["text"]
    )
    script_counts = sum(
        np.bincount(script_bytes, minlength=256) for script_bytes in scripts
    )
    known_scripts = bytes(
        np.flatnonzero(
            script_counts >= _MIN_KNOWN_SCRIPT_SHARE * script_counts.sum()
        ).tolist()
    )
    columns = {
        "machine": rows["machine"][:1],
        "weights": [weights.tobytes()],
        "scripts": [known_scripts],
    }
    return pa.table(columns)


def _sample_per_language(
    labelled: DataFrame, counts: Mapping[str, int], max_texts: int
) -> DataFrame:
    """Sample up to ``max_texts`` distinct texts per language, deterministically by text hash."""
    fractions = [(lang, 2 * max_texts / count) for lang, count in counts.items()]
    fractions_df = create_small_dataframe(
        labelled.sparkSession, fractions, "lang string, share double"
    )
    hashed = labelled.withColumn("draw", F.pmod(F.xxhash64("text"), 2**62))
    candidates = hashed.join(F.broadcast(fractions_df), "lang").filter(
        F.col("draw") < F.col("share") * 2**62
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return (
        candidates.distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_texts)
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-family weight columns, within-family classifiers, and the scripts seen in training."""

    family_weights: np.ndarray
    families: Sequence[_LanguageFamily]
    scripts: bytes

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_size: int = SAMPLE_SIZE,
        families: Mapping[str, Sequence[str]] = FAMILIES,
    ) -> Self:
        """Train on the text and lang of up to ``sample_size`` documents, balanced by language.

        Rows with a null lang or no letters are skipped, and texts are deduplicated.
        Each classifier is trained in its own task.
        """
        spark = docs.sparkSession
        labelled = docs.select(F.col("lang").cast("string"), text_or_empty()).filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        counts_df = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
        counts = dict(counts_df.orderBy("lang").take(_MAX_CLASSIFIERS + 1))

        family_by_lang = {
            lang: min(members) for members in families.values() for lang in members
        }
        langs_by_family = defaultdict(list)
        for lang in counts:
            langs_by_family[family_by_lang.get(lang, lang)].append(lang)
        groups = list(langs_by_family.values())
        classifiers = [
            {lang: 1 if lang in group else -1 for lang in counts} for group in groups
        ]
        classifiers += [
            {a: 1, b: -1} for group in groups for a, b in combinations(group, 2)
        ]
        if len(classifiers) > _MAX_CLASSIFIERS or len(counts) > sample_size:
            raise ValueError("lang has too many distinct values to be a language label")

        label_rows = [
            (i, *entry)
            for i, labels in enumerate(classifiers)
            for entry in labels.items()
        ]
        labels_df = create_small_dataframe(
            spark, label_rows, "machine int, lang string, sign int"
        )
        sample = _sample_per_language(
            labelled, counts, sample_size // max(len(counts), 1)
        )
        trained = (
            sample.join(F.broadcast(labels_df), "lang")
            .select("machine", "sign", "draw", "text")
            .repartitionById(max(len(classifiers), 1), "machine")
            .groupBy("machine")
            .applyInArrow(
                _train_classifier, "machine int, weights binary, scripts binary"
            )
        )
        weights = np.zeros((_NUM_FEATURES, len(classifiers)), np.float32)
        known_scripts = set()
        for classifier_id, weight_bytes, scripts in trained.collect():
            weights[:, classifier_id] = np.frombuffer(weight_bytes, np.float32)
            known_scripts.update(scripts)
        return cls._of(weights, groups, bytes(sorted(known_scripts)))

    @classmethod
    def _of(
        cls, weights: np.ndarray, groups: Sequence[Sequence[str]], scripts: bytes
    ) -> Self:
        """Build from one weight column per classifier: families first, then each family's pairs."""
        sizes = [len(groups), *(len(group) * (len(group) - 1) // 2 for group in groups)]
        family_weights, *pair_weights = (
            part.copy() for part in np.hsplit(weights, np.cumsum(sizes)[:-1])
        )
        return cls(
            family_weights, list(map(_LanguageFamily, groups, pair_weights)), scripts
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version, replacing the previous one only once fully written."""
        weights = np.hstack(
            [self.family_weights, *(family.pair_weights for family in self.families)]
        )
        metadata = {
            "shape": weights.shape,
            "families": [family.languages for family in self.families],
            "scripts": list(self.scripts),
        }

        def write(path: str) -> None:
            save_array(spark, weights, f"{path}/weights")
            storage.write_json(spark, f"{path}/contents.json", metadata)

        publish_version(spark, model_dir, write)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest version committed by ``save``."""
        path = get_current_path(spark, model_dir)
        metadata = storage.read_json(spark, f"{path}/contents.json")
        weights = load_array(spark, f"{path}/weights", metadata["shape"], np.float32)
        return cls._of(weights, metadata["families"], bytes(metadata["scripts"]))

    def identify(self, text: str) -> tuple[str, float]:
        """Return the predicted language and its score, P(family) * P(language | family).

        The classifiers can only predict languages seen in training, so the score is also scaled by
        the fraction of the text that is in a known script.
        """
        if not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        indices, values = _extract_features(text)
        family_scores = _sigmoid(values @ self.family_weights.take(indices, axis=0))
        language, language_prob = self.families[family_scores.argmax()].vote(
            indices, values
        )
        scripts = _extract_script_bytes(text)
        script_coverage = 1 - len(scripts.translate(None, self.scripts)) / len(scripts)
        return language, float(
            family_scores.max() / family_scores.sum() * language_prob * script_coverage
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the lang_pred and score columns, using only the text column.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the
        training set was empty. Ties are broken alphabetically. No rows are dropped.
        """
        model = WorkerCachedValue(docs.sparkSession, self)

        @F.arrow_udf("lang string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            predictions = [model.get().identify(text.as_py()) for text in texts]
            return pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

        # Mark as nondeterministic to block filter pushdown, which would run the UDF twice per text.
        prediction = identify.asNondeterministic()(text_or_empty())
        scored = docs.select(wrap_row(), prediction.alias("found"))
        return unwrap_row(
            scored, lang_pred=F.col("found.lang"), score=F.col("found.score")
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep documents in a known language scoring at least ``min_score``, columns unchanged."""
        scored = self.transform(docs.select(wrap_row(), "text"))
        is_identified = (F.col("lang_pred") != UNDETERMINED) & (
            F.col("score") >= min_score
        )
        return unwrap_row(scored.filter(is_identified))
