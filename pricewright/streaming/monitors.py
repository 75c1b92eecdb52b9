"""Streaming jobs that maintain running metrics for model error and photo downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.numbers import is_finite
from pricewright.functions.paths import extract_link_host
from pricewright.functions.prices import percentage_error, to_price
from pricewright.operators.catalog.parsing import get_labelled_products
from pricewright.operators.common.joins import LookupTable
from pricewright.operators.images.downloads import is_good_reply
from pricewright.settings import LEARNERS
from pricewright.sources.merged_table import MergedTable
from pricewright.sources.outputs import Output
from pricewright.sources.tables import read_table
from pricewright.streaming.product_table import ProductTable
from pricewright.streaming.runner import (
    CATCH_UP,
    Pace,
    first_sightings,
    held,
    run,
    stream_table,
    summed_by,
)

# HTTP status codes that indicate rate limiting by the host.
THROTTLING_STATUSES = (429, 503)


def stream_smape_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track each learner's daily SMAPE over a deduplicated stream of out-of-fold scores."""
    train_df = get_labelled_products(
        read_table(spark, data_dir, "train_products")
    ).select("sample_id", "price")
    catalog = ProductTable(train_df)
    report_table = MergedTable(
        spark,
        Output.at(spark, output_dir).path("daily_error"),
        "score_date date, learner string, n_scores bigint, error_sum double",
        summed_by("score_date", "learner"),
    )
    error = percentage_error(to_price(F.col("pred")), F.col("price"))

    def process_batch(scores_df: DataFrame, batch_id: int) -> None:
        with held(scores_df), held(catalog.rows_for(scores_df)) as prices_df:
            batch_totals_df = (
                LookupTable(prices_df, "sample_id")
                .attach(scores_df, scores_df.columns)
                .filter(F.col("price").isNotNull())
                .groupBy(F.col("scored_at").cast("date").alias("score_date"), "learner")
                .agg(F.count("*").alias("n_scores"), F.sum(error).alias("error_sum"))
            )
            report_table.upsert(batch_totals_df, batch_id)

    score_log_df = stream_table(spark, data_dir, "model_scores", pace)
    valid_df = score_log_df.filter(
        F.col("learner").isin(*LEARNERS) & is_finite(F.col("pred"))
    )
    run(
        first_sightings(LookupTable(train_df, "sample_id").narrow(valid_df)),
        process_batch,
        report_table,
        pace,
    )
    smape = (F.col("error_sum") / F.col("n_scores")).alias("smape")
    return report_table.read().select("score_date", "learner", "n_scores", smape)


def stream_fetch_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count distinct successful, throttled and failed responses per image host and hour."""
    group_cols = ("host", "reply_date", "reply_hour")
    report_table = MergedTable(
        spark,
        Output.at(spark, output_dir).path("hourly_replies"),
        "host string, reply_date date, reply_hour int, "
        "n_replies bigint, n_ok bigint, n_throttled bigint, n_failed bigint",
        summed_by(*group_cols),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            F.count_if(F.col("outcome") == name).alias(f"n_{name}")
            for name in ("ok", "throttled", "failed")
        )
        report_table.upsert(
            batch_df.groupBy(*group_cols).agg(F.count("*").alias("n_replies"), *counts),
            batch_id,
        )

    outcome = (
        F.when(is_good_reply(), "ok")
        .when(F.col("status").isin(*THROTTLING_STATUSES), "throttled")
        .otherwise("failed")
    )
    # Deduplicate on a hash of the body to keep image bytes out of the shuffle and the state store.
    replies_df = stream_table(spark, data_dir, "host_replies", pace).withColumns(
        {"outcome": outcome, "body": F.unhex(F.sha2("body", 256))}
    )
    outcomes_df = first_sightings(replies_df).select(
        extract_link_host(F.col("image_link")).alias("host"),
        F.col("replied_at").cast("date").alias("reply_date"),
        F.hour("replied_at").alias("reply_hour"),
        "outcome",
    )
    run(outcomes_df, process_batch, report_table, pace)
    return report_table.read()
