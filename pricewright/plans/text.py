"""Jobs that turn product names and bullet points into n-grams, TF-IDF weights and dense vectors."""

from itertools import accumulate, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.catalog.parsing import get_labelled_products
from pricewright.operators.learning.sparse_ridge import fit_sparse_ridge
from pricewright.operators.text.components import TextModel
from pricewright.operators.text.sentence_models import WordVectors, with_onnx_embedding
from pricewright.operators.text.terms import n_words
from pricewright.operators.text.tfidf import select_top_terms
from pricewright.plans.inputs import (
    fit_vocabulary,
    read_parsed_for_text,
    summarize_per_dataset,
    load_term_rules,
)
from pricewright.settings import DEFAULT_TEXT_SETTINGS, TextSettings
from pricewright.sources.outputs import Output
from pricewright.sources.scratch import checkpoint, materialize
from pricewright.sources.tables import (
    TEST,
    TRAIN,
    read_stop_words,
    create_small_dataframe,
)


def _compute_tfidf_weights(
    spark: SparkSession, data_dir: str, text: TextSettings, dataset: str
) -> DataFrame:
    vocabulary = fit_vocabulary(spark, data_dir, text)
    index_weight_pairs = F.arrays_zip("term_vector.indices", "term_vector.weights")
    return (
        read_parsed_for_text(spark, data_dir, dataset)
        .select("sample_id", vocabulary.term_vector)
        .select("sample_id", F.inline(index_weight_pairs).alias("term_index", "weight"))
        .join(F.broadcast(vocabulary.table(spark)), "term_index")
        .select("sample_id", "term", "weight")
    )


def ngram_counts(
    spark: SparkSession, data_dir: str, *, text: TextSettings = DEFAULT_TEXT_SETTINGS
) -> DataFrame:
    """Count the occurrences of each n-gram per train product, after removing stop words."""
    counts_df = load_term_rules(spark, data_dir, text).counts(
        read_parsed_for_text(spark, data_dir, TRAIN)
    )
    return counts_df.select(
        "sample_id", "term", n_words(F.col("term")).alias("n_words"), "tf"
    )


def tfidf_vocabulary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    text: TextSettings = DEFAULT_TEXT_SETTINGS,
) -> DataFrame:
    """Return the most frequent train terms with their IDF, and save them as ``vocabulary``."""
    vocabulary = fit_vocabulary(spark, data_dir, text)
    Output.at(spark, output_dir).save(
        "vocabulary", lambda path: vocabulary.save(spark, path)
    )
    return vocabulary.table(spark)


def tfidf_train_weights(
    spark: SparkSession, data_dir: str, *, text: TextSettings = DEFAULT_TEXT_SETTINGS
) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each train product."""
    return _compute_tfidf_weights(spark, data_dir, text, TRAIN)


def tfidf_test_weights(
    spark: SparkSession, data_dir: str, *, text: TextSettings = DEFAULT_TEXT_SETTINGS
) -> DataFrame:
    """Compute TF-IDF weights for each test product using the train vocabulary and IDF values."""
    return _compute_tfidf_weights(spark, data_dir, text, TEST)


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, *, text: TextSettings = DEFAULT_TEXT_SETTINGS
) -> DataFrame:
    """Compute the term coverage of the capped vocabulary by dataset and n-gram length."""
    rules = load_term_rules(spark, data_dir, text)
    frequencies_df = materialize(
        summarize_per_dataset(spark, data_dir, rules.frequencies)
    )
    vocabulary_df = select_top_terms(
        frequencies_df.filter(F.col("dataset") == TRAIN), text
    )
    term_lookup_df = F.broadcast(
        vocabulary_df.select("term", F.lit(True).alias("is_kept"))
    )
    return (
        frequencies_df.join(term_lookup_df, "term", "left")
        .groupBy("dataset", n_words(F.col("term")).alias("n_words"))
        .agg(
            F.sum("total_count").alias("n_occurrences"),
            F.sum(F.when(F.col("is_kept"), F.col("total_count")).otherwise(0)).alias(
                "n_covered"
            ),
            F.count("*").alias("n_terms"),
            F.count("is_kept").alias("n_terms_covered"),
        )
        .withColumn("covered_share", F.col("n_covered") / F.col("n_occurrences"))
    )


def text_svd_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    text: TextSettings = DEFAULT_TEXT_SETTINGS,
) -> DataFrame:
    """Project each product's text onto the top SVD components of the train TF-IDF matrix.

    Saves ``text_model`` and the table ``text_components``, and reports the explained variance.
    The saved table is float32, which the learners use; the returned DataFrame is float64.
    """
    output = Output.at(spark, output_dir)
    parsed_df = read_parsed_for_text(spark, data_dir)
    model, components_df = TextModel.fit_and_project(
        parsed_df, read_stop_words(spark, data_dir), text
    )
    output.save("text_model", lambda path: model.save(spark, path))
    output.report("text_model", **model.summary())
    float32_df = components_df.withColumn(
        "components", F.col("components").cast("array<float>")
    )
    output.save(
        "text_components", float32_df.write.option("compression", "zstd").parquet
    )
    return components_df


def svd_explained_variance(
    spark: SparkSession, data_dir: str, *, text: TextSettings = DEFAULT_TEXT_SETTINGS
) -> DataFrame:
    """Return singular values and explained variance ratios, to help choose the component count."""
    train_df = read_parsed_for_text(spark, data_dir, TRAIN)
    model = TextModel.fit(train_df, read_stop_words(spark, data_dir), text)
    cumulative_ratios = (min(total, 1.0) for total in accumulate(model.variance_ratios))
    return create_small_dataframe(
        spark,
        zip(count(1), model.singular_values, model.variance_ratios, cumulative_ratios),
        "component int, singular_value double, variance_ratio double, cumulative_ratio double",
    )


def term_price_effects(
    spark: SparkSession, data_dir: str, *, text: TextSettings = DEFAULT_TEXT_SETTINGS
) -> DataFrame:
    """Fit a ridge regression of the label on all TF-IDF weights and return each term's coefficient.

    Terms are ranked by descending coefficient, so those that raise prices most come first.
    """
    vocabulary = fit_vocabulary(spark, data_dir, text)
    train_df = get_labelled_products(read_parsed_for_text(spark, data_dir, TRAIN))
    features_df = checkpoint(train_df.select(vocabulary.term_vector, "label"))
    schema = "term string, n_products bigint, effect double, effect_rank int, intercept double"
    if not (model := fit_sparse_ridge(features_df, len(vocabulary))):
        return create_small_dataframe(spark, [], schema)
    terms = vocabulary.entries["term"].to_pylist()
    effects = zip(terms, model.row_counts.astype(int).tolist(), model.effects.tolist())
    ranked = enumerate(sorted(effects, key=lambda row: (-row[2], row[0])), 1)
    return create_small_dataframe(
        spark, ((*row, rank, model.intercept) for rank, row in ranked), schema
    )


def word_vector_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each product's name and bullets as a unit vector, using word vectors fitted on train.

    Words used in similar contexts get similar vectors, so similar products need not share a word.
    """
    train_df = read_parsed_for_text(spark, data_dir, TRAIN)
    word_vectors = WordVectors.fit(train_df, read_stop_words(spark, data_dir))
    embeddings_df = word_vectors.transform(read_parsed_for_text(spark, data_dir))
    return embeddings_df.select("dataset", "sample_id", "embedding")


def sentence_embed(spark: SparkSession, data_dir: str, *, model_dir: str) -> DataFrame:
    """Embed each product's name and bullets as a unit vector, using the supplied sentence model.

    ``model_dir`` must contain ``model.onnx`` and ``tokenizer.json``. The library bundles no model.
    """
    embeddings_df = with_onnx_embedding(
        read_parsed_for_text(spark, data_dir), model_dir
    )
    return embeddings_df.select("dataset", "sample_id", "embedding")
