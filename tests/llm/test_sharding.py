"""Tests that shards are size-balanced range partitions over metadata and co-locate duplicates."""

import zlib

import pytest
from pyspark.sql import functions as F

from pricewright.llm.corpus import text_or_empty
from pricewright.llm.queries import shard_plan
from pricewright.llm.sharding import assign_shards, text_size, write_shards
from pricewright.sources.tables import create_small_dataframe
from tests.llm.support import documents, to_sorted_tuples, generate_text
from tests.support.tables import load_table


def assert_contiguous_slots(assignments):
    for _, shard_rows in assignments.groupby("shard"):
        assert sorted(shard_rows.slot) == list(range(len(shard_rows)))


def test_nodes_split_at_weighted_median_of_widest_dimension(spark):
    points = [(8 * x + y, x, y, 3 if x < 2 else 1) for x in range(8) for y in range(8)]
    df = create_small_dataframe(spark, points, "doc_id bigint, x int, y int, size int")
    sharded_df = assign_shards(df, [df.x, df.y], df["size"], df.doc_id, target_bytes=24)
    assert all(
        row.shard == 2 * (row.x >= 2) + (row.y >= 4) for row in sharded_df.collect()
    )


def test_only_oversized_duplicate_groups_are_split_across_shards(
    spark, as_on_a_cluster
):
    rows = [
        (n, generate_text(0 if n % 2 else n // 6 + 1, 20), "en", f"s{n % 4}")
        for n in range(900)
    ]
    dimensions = [F.col("source"), F.col("n_chars")]
    assignments = assign_shards(
        documents(spark, rows), dimensions, text_size(), text_or_empty(), shards=3
    )
    assignments = assignments.toPandas()
    assert_contiguous_slots(assignments)
    sizes = assignments.groupby("shard").n_chars.sum()
    assert sizes.tolist() == pytest.approx([sizes.sum() / 3] * 3, rel=0.02)
    shards_per_text = assignments.groupby("text").shard.nunique()
    assert shards_per_text[shards_per_text > 1].index.tolist() == [generate_text(0, 20)]


def test_each_edge_case_row_is_written_to_exactly_one_shard(spark, odd_docs, tmp_path):
    n_chars_with_nan = F.when(F.col("doc_id") == 1, float("nan")).otherwise(
        F.col("n_chars")
    )
    write_shards(
        odd_docs,
        f"{tmp_path}/out",
        [F.col("lang"), n_chars_with_nan],
        target_bytes=200_000,
    )
    sharded_df = spark.read.parquet(f"{tmp_path}/out")
    assert_contiguous_slots(sharded_df.select("shard", "slot").toPandas())
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == to_sorted_tuples(
        odd_docs.drop("shard")
    )


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(
        no_docs, [F.col("lang")], text_size(), text_or_empty(), shards=2
    ).isEmpty()


def test_job_produces_eight_size_balanced_shards(spark, small_dir):
    assignments = shard_plan(spark, small_dir).toPandas().sort_values("doc_id")
    rows = load_table(small_dir, "documents").sort_by("doc_id").to_pylist()
    encoded_texts = [(row["text"] or "").encode() for row in rows]
    assert assignments["size"].tolist() == [len(text) + 1 for text in encoded_texts]
    assert assignments.text_crc32.tolist() == list(map(zlib.crc32, encoded_texts))
    assert_contiguous_slots(assignments)
    sizes = assignments.groupby("shard")["size"].sum()
    assert sizes.tolist() == pytest.approx(
        [sizes.sum() / 8] * 8, abs=max(assignments["size"])
    )
