"""Jobs that write submission files, and validate and rank the submissions that teams upload."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions.hashing import id_bucket
from pricewright.functions.predictors import Predictor, random_predictor
from pricewright.functions.prices import blend, is_valid_price, smape, to_clipped_price
from pricewright.operators.catalog.parsing import get_labelled_products
from pricewright.operators.common.concurrency import run_concurrently
from pricewright.operators.predictions.blending import find_best_weight
from pricewright.operators.predictions.submissions import (
    FAULTS,
    check_uploads,
    deliver,
    price_statistics,
    write_submission,
)
from pricewright.plans.evaluation import fold_average, oof_align
from pricewright.settings import SEED
from pricewright.sources.locations import Locations
from pricewright.sources.outputs import Output
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import (
    TEST,
    TRAIN,
    read_catalog,
    read_catalogs,
    read_table,
    create_small_dataframe,
)

# About one in this many products is in the public split. Scores are rounded before ranking.
PUBLIC_SPLIT_MODULUS = 3
RANKING_DECIMALS = 6


def baseline_price_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test: str | None = None,
    predictor: Predictor | None = None,
    seed: int = SEED,
    single_file: bool = False,
) -> DataFrame:
    """Predict test prices with ``predictor`` (random by default) and save ``submission``."""
    output = Output.at(spark, output_dir)
    predict = predictor or random_predictor(seed)
    price = predict(F.col("sample_id"), F.col("catalog_content"), F.col("image_link"))
    catalog_df = Locations.under(data_dir, test=test).catalog(spark, TEST)
    prices_df = catalog_df.withColumn("price", price.cast("double"))
    submission_df = write_submission(prices_df, output, single_file)
    output.report("submission", prices=submission_df.count())
    return submission_df


def _compute_submission_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test prices from the tuned blend, falling back to one learner, then the train mean."""
    train_df = get_labelled_products(read_catalog(spark, data_dir, TRAIN))
    best_blend, (mean_label,), fold_averages_df = run_concurrently(
        spark,
        [
            lambda: find_best_weight(oof_align(spark, data_dir)),
            lambda: train_df.agg(F.avg("label")).first(),
            lambda: materialize(fold_average(spark, data_dir)),
        ],
    )
    label = F.coalesce(
        blend(best_blend.weight_a), "pred_a", "pred_b", F.lit(mean_label or 0.0)
    )
    return fold_averages_df.select("sample_id", to_clipped_price(label).alias("price"))


def submission_write(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Build validated prices from the scoring log, save them as ``submission`` and read it back."""
    test_df = read_catalog(spark, data_dir, TEST)
    output = Output.at(spark, output_dir)
    return deliver(
        _compute_submission_prices(spark, data_dir), test_df, output, single_file
    )


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, mean, median and max ``submission_write`` price, raw and dollar-formatted."""
    stats = price_statistics(_compute_submission_prices(spark, data_dir))
    rows = (
        (name, amount, None if amount is None else f"${amount:.2f}")
        for name, amount in stats.items()
    )
    return create_small_dataframe(
        spark, rows, "statistic string, amount double, shown string"
    )


def submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each submission has exactly one positive price per catalog id; count errors."""
    validated_df = check_uploads(
        read_table(spark, data_dir, "submissions"),
        read_table(spark, data_dir, "submission_lines"),
        read_catalogs(spark, data_dir),
    )
    return validated_df.select("submission_id", "n_lines", *FAULTS, "accepted")


def leaderboard_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid train-catalog submissions by SMAPE on the public split and on all products."""
    true_price = F.when(is_valid_price(F.col("price")), F.col("price"))
    is_public = id_bucket(F.col("sample_id"), PUBLIC_SPLIT_MODULUS) == 0
    scored_df = check_uploads(
        read_table(spark, data_dir, "submissions").filter(F.col("dataset") == TRAIN),
        read_table(spark, data_dir, "submission_lines"),
        read_catalog(spark, data_dir, TRAIN),
        smape(F.col("offered"), F.when(is_public, true_price)).alias("public_smape"),
        smape(F.col("offered"), true_price).alias("final_smape"),
    )

    def rank(leaderboard: str) -> Column:
        # There is only one row per submission, so a single window partition stays small.
        score = F.round(f"{leaderboard}_smape", RANKING_DECIMALS).asc_nulls_last()
        window = Window.partitionBy("dataset").orderBy(
            score, "sent_at", "submission_id"
        )
        return F.row_number().over(window).alias(f"{leaderboard}_rank")

    return scored_df.filter("accepted").select(
        "submission_id",
        "team",
        "public_smape",
        "final_smape",
        rank("public"),
        rank("final"),
    )
