"""Tests for catalog parsing and CSV ingestion, using examples and fuzzing against plain Python."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from pricewright.functions import catalog, csv_records
from pricewright.functions.prices import smape
from pricewright.operators.catalog.parsing import (
    with_parsed_fields,
    with_numeric_features,
)
from pricewright.plans.deliveries import catalog_csv_ingest, catalog_upsert
from pricewright.sources.outputs import Output
from pricewright.sources.tables import create_small_dataframe
from tests.support.comparing import assert_same_rows, index_by_key, to_dicts
from tests.support.tables import load_table, write_tables

EXAMPLES = {
    None: {
        "item_name": None,
        "unit": None,
        "brand": None,
        "text_length": 0,
        "has_value": 0,
    },
    "": {"full_text": " ", "unit": "unknown", "brand": "unknown", "text_length": 1},
    "Item Name: abc\r\n": {"item_name": "abc", "brand": "abc"},
    "Item Name: a\rb\u2028c\n": {"item_name": "a\rb\u2028c", "word_count": 3},
    "Item Name: ab\n": {"brand": "unknown"},
    "Item Name: THE North Coat\n": {"brand": "the", "brand_no_article": "north"},
    "Item Name: The\n": {"brand_no_article": "the"},
    "Item Name: Anchor rope\n": {"brand_no_article": "anchor"},
    f"Item Name: {'🌿' * 25}\n": {"brand": "🌿" * 20, "text_length": 26},
    "Item Name: one\u00a0three ٣\n": {
        "word_count": 3,
        "avg_word_length": 3.0,
        "has_numbers": 1,
    },
    "Unit: \n": {"unit": ""},
    "Unit: oz": {"unit": "unknown"},
    "Bullet Point 1: a \nBullet Point 2: \nBullet Point 30:  b\n": {
        "bullet_points": "a  b",
        "num_bullets": 3,
    },
    "Nutritional Value: 5\nValue: 9\n": {"value": 5.0},
    "Value: 0\n": {"value": 0.0, "has_value": 1},
    "Value: -.5\n": {"value": -0.5},
    "Value: 1e3\n": {"value": 1000.0},
    "Value: 1e3d\n": {"value": 1.0},
    "Value: 1,200\n": {"value": 1.0},
    "Value: about -12.5 oz\n": {"value": 12.5},
    "Value: nan\n": {"has_value": 0},
    "Value: Infinity\n": {"has_value": 0},
    "Value: 1e999\n": {"has_value": 0},
}


def generate_random_texts(fragments: list[str], count: int) -> list[str]:
    """Generate up to `count` distinct fuzz inputs by concatenating random fragments."""
    rng = random.Random(1)
    return sorted(
        {"".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)}
    )


@pytest.fixture(scope="module")
def parsed_examples(spark):
    text_df = create_small_dataframe(
        spark, ([text] for text in EXAMPLES), "catalog_content string"
    )
    parsed_df = with_numeric_features(with_parsed_fields(text_df))
    brand_col = catalog.brand(F.col("item_name"), skip_article=True)
    return index_by_key(
        parsed_df.withColumn("brand_no_article", brand_col), "catalog_content"
    )


@pytest.mark.parametrize("text", EXAMPLES)
def test_parsed_fields_match_examples(parsed_examples, text):
    assert {name: parsed_examples[text][name] for name in EXAMPLES[text]} == EXAMPLES[
        text
    ]


def test_parsed_fields_match_line_based_reference_parser(spark):
    prefixes = ["Item Name: ", "Bullet Point 1: ", "Unit: "]
    texts = generate_random_texts(
        [*prefixes, "\n", "\n", "\r", " ", "\u00a0", "Éa", "b"], 3000
    )
    parsed_df = with_parsed_fields(
        create_small_dataframe(spark, zip(texts), "catalog_content string")
    )
    for row in to_dicts(parsed_df):
        lines = row["catalog_content"].split("\n")[:-1]
        names, bullets, units = (
            [line.partition(prefix)[2].strip() for line in lines if prefix in line]
            for prefix in prefixes
        )
        assert row["item_name"] == [*names, ""][0]
        assert row["unit"] == [*units, "unknown"][0]
        assert (row["bullet_points"], row["num_bullets"]) == (
            " ".join(bullets),
            len(bullets),
        )


def test_long_text_is_parsed_without_truncation(spark):
    text = "Item Name: a" + " " * 200_000 + "z\n" + "Bullet Point 1: word\n" * 20_000
    parsed_df = with_parsed_fields(
        create_small_dataframe(spark, [[text]], "catalog_content string")
    )
    row = with_numeric_features(parsed_df).first()
    assert (row.num_bullets, row.word_count) == (20_000, 20_002)


def parse_csv_fields(spark, texts):
    fields = F.transform(
        csv_records.records(F.col("text")),
        lambda record: F.transform(
            csv_records.split_raw_fields(record), csv_records.unquote
        ),
    )
    return dict(
        create_small_dataframe(spark, zip(texts), "text string")
        .select("text", fields)
        .collect()
    )


def test_parsed_records_match_csv_module(spark):
    bodies = generate_random_texts(['"', '"', ",", "\n", "\r\n", "a", " ", "\\"], 4000)
    actual = parse_csv_fields(spark, ["header\n" + body for body in bodies])
    for body in bodies:
        records = csv.reader(io.StringIO(body, newline=""))
        expected = [[field or None for field in record] for record in records if record]
        assert actual["header\n" + body] == expected, repr(body)


def test_parses_csv_field_with_many_escaped_quotes(spark):
    (actual,) = parse_csv_fields(
        spark, ['header\n1,"' + 'a""\n' * 50_000 + '",b\rc']
    ).values()
    assert actual == [["1", 'a"\n' * 50_000, "b\rc"]]


def test_every_ingested_record_is_accepted_or_quarantined(spark, odd_dir, tmp_path):
    accepted_df = catalog_csv_ingest(spark, odd_dir, output_dir=str(tmp_path))
    output = Output.at(spark, str(tmp_path))
    assert_same_rows(
        output.load_table("accepted").select(accepted_df.columns), accepted_df
    )
    reasons = {
        row.record: row.reason for row in output.load_table("quarantine").collect()
    }
    assert len(reasons) == 10
    assert (reasons["2,a,b"], reasons["x,a,b,1"]) == ("field_count", "bad_id")
    assert reasons["5,a,b,$4.99"] == "bad_price"


def test_catalog_upsert_is_idempotent(spark, odd_dir, tmp_path):
    merged_df = catalog_upsert(spark, odd_dir).drop("outcome", "file_id")
    data_dir = write_tables(
        tmp_path,
        train_products=merged_df.filter("dataset = 'train'").drop("dataset").toArrow(),
        test_products=merged_df.filter("dataset = 'test'")
        .drop("dataset", "price")
        .toArrow(),
        catalog_files=load_table(odd_dir, "catalog_files"),
    )
    rerun_df = catalog_upsert(spark, data_dir)
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged"}
    assert_same_rows(rerun_df.select(merged_df.columns), merged_df)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(120.0, 100.0)], 200 / 11),
        ([(0.0, 0.0), (1.0, 2.0), (2.0, 2.0)], 100 / 3),
        ([(0.0, 5.0), (-1.0, 5.0), (float("inf"), 5.0)], 200),
    ],
)
def test_smape_matches_known_values(spark, pairs, expected):
    df = create_small_dataframe(spark, pairs, "predicted double, actual double")
    assert df.agg(smape(df.predicted, df.actual)).first()[0] == pytest.approx(expected)
