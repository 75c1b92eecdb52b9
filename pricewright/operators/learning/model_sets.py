"""Train gradient-boosted tree models from one feature table, one per learner and split.

Each row has a ``part`` number, such as its fold. A split defines a model's training parts and their
weights, its validation part and its feature subset. Cross-validation, weighted training, ablations
and hyperparameter searches differ only in their splits and learners.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.common.concurrency import run_concurrently
from pricewright.operators.learning.binned_rows import BinnedRows
from pricewright.operators.learning.boosting import BoostedTrees
from pricewright.operators.learning.joint_boosting import FitSpec, train_boosted_models
from pricewright.operators.learning.linear import (
    Ridge,
    predict_linear,
    compute_moments_by_part,
)
from pricewright.operators.learning.tree_inputs import TreeInputs
from pricewright.settings import LearnerSettings, Settings
from pricewright.sources import storage
from pricewright.sources.scratch import checkpoint
from pricewright.sources.stage_cache import StageCache, cache_key

TASK_ROWS_CONF_KEY = "spark.pricewright.rowsPerTreeTask"
# Models with at most this many rows are each trained in a single task, on a copy of their rows.
_DEFAULT_TASK_ROWS = 20_000
_FLOAT32_MAX = float(np.finfo(np.float32).max)


class Split(NamedTuple):
    """The weight of each training part, the validation part and the allowed feature indices."""

    weights: Mapping[int, float]
    validation: int | None = None
    columns: Sequence[int] | None = None


class ModelKey(NamedTuple):
    """A model's cache key: its learner, split index, input data hash and training settings."""

    learner: str
    split: int
    rows: str
    settings: Mapping[str, Any]

    @property
    def name(self) -> str:
        """The model's name in logs and paths."""
        return f"learner={self.learner}/split={self.split}"

    @property
    def stage(self) -> str:
        """The model's stage name in the cache."""
        return f"rows-{self.rows}/{self.name}"


class ModelStore:
    """A directory-backed cache that saves each model as soon as it is trained.

    A model is reused only if it was completely written for the same data, split and settings.
    """

    def __init__(self, spark: SparkSession, cache_dir: str) -> None:
        self.cache = StageCache(spark, cache_dir)

    def needs_training(self, key: ModelKey) -> bool:
        """Return whether the model is missing from the cache."""
        return not self.cache.has(key.stage, key.settings)

    def save(self, key: ModelKey, trees: BoostedTrees, path: str) -> None:
        """Save a model and its training settings."""
        trees.save(self.cache.spark, path)
        storage.write_json(self.cache.spark, f"{path}/settings.json", key.settings)

    def fetch(
        self, key: ModelKey, train_fn: Callable[[], BoostedTrees]
    ) -> BoostedTrees:
        """Return the cached model, training and saving it on a cache miss."""
        spark, trained = self.cache.spark, []

        def train_and_save(path: str) -> None:
            trained.append(train_fn())
            self.save(key, trained[0], path)

        entry = self.cache.fetch(key.stage, key.settings, train_and_save)
        return trained[0] if trained else BoostedTrees.load(spark, entry.path)


def _cast_features_to_float32(df: DataFrame) -> DataFrame:
    """Cast features to float32, their storage type, so training and scoring see the same values.

    Values that overflow are clipped to the float32 range, since tree training rejects infinity.
    """
    features = F.col("features").cast("array<float>")
    limit = F.lit(_FLOAT32_MAX).cast("float")
    has_overflow = F.greatest(F.array_max(features), -F.array_min(features)) > limit
    clipped = F.transform(
        features, lambda value: F.greatest(-limit, F.least(value, limit))
    )
    return df.withColumn("features", F.when(has_overflow, clipped).otherwise(features))


def _build_tree_inputs(
    df: DataFrame, n_features: int, splits: Sequence[Split]
) -> list[TreeInputs]:
    """Build each split's inputs, with a ridge model fitted only on that split's training rows."""
    n_parts = max(part for split in splits for part in split.weights) + 1
    part_moments = compute_moments_by_part(
        df.filter(F.col("part") < n_parts), n_parts, n_features
    )
    inputs = []
    for weights, _, columns in splits:
        moments = sum(weight * part_moments[part] for part, weight in weights.items())
        inputs.append(TreeInputs(columns, Ridge.solve(moments, columns)))
    return inputs


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_CONF_KEY, str(_DEFAULT_TASK_ROWS)))


def _select_weighted_rows(
    df: DataFrame, inputs: TreeInputs, weights: Mapping[int, float], row_counts: Counter
) -> DataFrame | None:
    """Select features, label and weight for the given parts, or return None if they are empty."""
    n_rows = sum(row_counts[part_id] for part_id in weights)
    part = F.col("part")
    if not n_rows:
        return None
    weight = F.coalesce(
        *(F.when(part == part_id, float(w)) for part_id, w in weights.items())
    )
    return (
        df.filter(part.isin(list(weights)))
        .select(inputs.vector().alias("features"), "label", weight.alias("weight"))
        .coalesce(math.ceil(n_rows / _get_rows_per_task(df.sparkSession)))
    )


type _Training = tuple[ModelKey, Callable[[], BoostedTrees]]


@dataclass(frozen=True)
class _Trainer:
    """Trains models separately or jointly, yielding each key with a callable for its trees."""

    rows: DataFrame
    width: int
    sizes: Counter
    splits: Sequence[Split]
    inputs: Sequence[TreeInputs]
    learners: Mapping[str, LearnerSettings]
    seed: int

    def apart(self, keys: Sequence[ModelKey]) -> Iterator[_Training]:
        """Yield a separate Spark ML training job for each small model, to be run concurrently."""

        def train(key: ModelKey) -> BoostedTrees:
            split = self.splits[key.split]
            inputs = self.inputs[key.split]
            train_df = _select_weighted_rows(
                self.rows, inputs, split.weights, self.sizes
            )
            val_df = _select_weighted_rows(
                self.rows, inputs, {split.validation: 1.0}, self.sizes
            )
            return BoostedTrees.fit(
                train_df, val_df, self.learners[key.learner], self.seed, key.name
            )

        return ((key, partial(train, key)) for key in keys)

    def together(self, keys: Sequence[ModelKey]) -> Iterator[_Training]:
        """Train large models jointly on a shared binned table, yielding each as it finishes."""
        df = self.rows
        if ridge_models := [inputs.summary for inputs in self.inputs if inputs.summary]:
            df = df.withColumn(
                "features", F.concat("features", predict_linear(ridge_models))
            )
        train_parts = sorted({part for split in self.splits for part in split.weights})
        val_parts = [
            split.validation for split in self.splits if split.validation is not None
        ]
        row_counts = {part: self.sizes[part] for part in train_parts + val_parts}
        for n_bins in sorted({self.learners[key.learner].bins for key in keys}):
            group = [key for key in keys if self.learners[key.learner].bins == n_bins]
            binned = BinnedRows(df, row_counts, train_parts, n_bins)
            specs = list(map(self._fit, group))
            for index, trees in train_boosted_models(
                df.sparkSession, binned, specs, self.seed
            ):
                yield group[index], lambda trees=trees: trees

    def _fit(self, key: ModelKey) -> FitSpec:
        weights, val_part, columns = self.splits[key.split]
        columns = list(range(self.width) if columns is None else columns)
        if self.inputs[key.split].summary:
            columns.append(self.width + key.split)
        return FitSpec(key.name, self.learners[key.learner], weights, val_part, columns)


@dataclass(frozen=True)
class ModelSet:
    """The inputs of each split and the trained models of each learner, in split order."""

    inputs: Sequence[TreeInputs]
    trees: Mapping[str, Sequence[BoostedTrees]]

    @classmethod
    def fit_and_predict(
        cls,
        df: DataFrame,
        n_features: int,
        splits: Sequence[Split],
        learners: Mapping[str, LearnerSettings],
        settings: Settings,
        store: ModelStore | None = None,
    ) -> tuple[Self, DataFrame]:
        """Fit on a materialized table of features, label and part, then ``transform`` every row.

        Rows with a null part are only scored. Models with too many rows for a single task are
        trained jointly, sharing their passes over one table.
        """
        unclipped_df = df.withColumn("features", F.col("features").cast("array<float>"))
        spark = df.sparkSession
        df = _cast_features_to_float32(df)
        checksum = F.sum(F.xxhash64("features", "label").cast("decimal(38)")).cast(
            "string"
        )
        agg_exprs = [F.count("*"), checksum] if store else [F.count("*")]
        part_stats = df.dropna(subset="part").groupBy("part").agg(*agg_exprs).collect()
        row_counts = Counter({part: n_rows for part, n_rows, *_ in part_stats})
        if not all(row_counts.keys() & split.weights.keys() for split in splits):
            raise ValueError("There are too few labelled products to train on")
        max_train_rows = max(
            sum(row_counts[part] for part in split.weights) for split in splits
        )
        is_small = max_train_rows <= _get_rows_per_task(spark)
        if is_small:
            df = checkpoint(df)
        inputs = [TreeInputs(split.columns) for split in splits]
        if settings.linear_summary:
            inputs = _build_tree_inputs(df, n_features, splits)

        keys = []
        data_hash = cache_key(sorted(part_stats))
        for split_idx, split in enumerate(splits):
            params = {
                "split": split,
                "seed": settings.seed,
                "summary": settings.linear_summary,
            }
            for name, learner in learners.items():
                keys.append(
                    ModelKey(name, split_idx, data_hash, params | asdict(learner))
                )
        joint_keys = [
            key
            for key in keys
            if not is_small and (not store or store.needs_training(key))
        ]
        remaining_keys = [key for key in keys if key not in joint_keys]
        trees = {name: [None] * len(splits) for name in learners}

        def load_or_train(key: ModelKey, train_fn: Callable[[], BoostedTrees]) -> None:
            trees[key.learner][key.split] = (
                store.fetch(key, train_fn) if store else train_fn()
            )

        # Binning handles overflow itself, at a fraction of the cost of checking every row.
        input_df = df if is_small or settings.linear_summary else unclipped_df
        trainer = _Trainer(
            input_df, n_features, row_counts, splits, inputs, learners, settings.seed
        )
        jobs = chain(trainer.apart(remaining_keys), trainer.together(joint_keys))
        run_concurrently(spark, (partial(load_or_train, *job) for job in jobs))
        models = cls(inputs, trees)
        return models, models.transform(input_df)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with by_split_<learner> arrays of one predicted label per split."""
        passthrough_cols = df.drop("features").columns
        split_indices = range(len(self.inputs))
        input_cols = [f"_inputs{self.inputs.index(inputs)}" for inputs in self.inputs]
        vectors = {
            name: inputs.vector()
            for name, inputs in dict(zip(input_cols, self.inputs)).items()
        }
        if any(inputs.summary for inputs in self.inputs):
            df = _cast_features_to_float32(df)
        # A fitted tree routes infinity like the largest finite value, so it needs no clipping.
        float32_features = F.col("features").cast("array<float>")
        df = df.withColumn("features", float32_features).withColumns(vectors)
        for split_idx in split_indices:
            df = df.withColumn("features", F.col(input_cols[split_idx]))
            for name, trees in self.trees.items():
                predictions_df = trees[split_idx].model.transform(df)
                df = predictions_df.withColumnRenamed(
                    "prediction", f"_{name}_{split_idx}"
                )
        prediction_cols = (
            F.array(*(f"_{name}_{i}" for i in split_indices)).alias(f"by_split_{name}")
            for name in self.trees
        )
        return df.select(*passthrough_cols, *prediction_cols)

    def only(self, learner: str) -> Self:
        """Return a model set containing only the given learner."""
        return type(self)(self.inputs, {learner: self.trees[learner]})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save one model per learner and split, along with each split's input definition."""

        def save_model(name: str, split_idx: int) -> None:
            self.trees[name][split_idx].save(
                spark, f"{path}/learner={name}/split={split_idx}"
            )

        _run_per_model(spark, self.trees, len(self.inputs), save_model)
        metadata = {"learners": list(self.trees), "inputs": self.inputs}
        storage.write_json(spark, f"{path}/contents.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model set written by ``save``."""

        def load_model(name: str, split_idx: int) -> BoostedTrees:
            return BoostedTrees.load(spark, f"{path}/learner={name}/split={split_idx}")

        metadata = storage.read_json(spark, f"{path}/contents.json")
        inputs = [TreeInputs.from_json(fields) for fields in metadata["inputs"]]
        return cls(
            inputs, _run_per_model(spark, metadata["learners"], len(inputs), load_model)
        )


def _run_per_model(
    spark: SparkSession,
    learners: Iterable[str],
    n_splits: int,
    func: Callable[[str, int], Any],
) -> dict[str, list]:
    """Run ``func`` concurrently for every learner and split, and group the results by learner."""
    names = list(learners)
    jobs = [
        partial(func, name, split_idx)
        for split_idx in range(n_splits)
        for name in names
    ]
    results = run_concurrently(spark, jobs)
    return {name: results[offset :: len(names)] for offset, name in enumerate(names)}
