"""Example-based tests for target encoding and one-hot encoding."""

import pytest

from pricewright.operators.features.one_hot import CappedOneHotEncoder
from pricewright.operators.features.target_encoding import (
    OutOfFoldEncodings,
    TargetEncoding,
)
from pricewright.sources.tables import create_small_dataframe


def products(spark, brands, labels=None):
    """Create a DataFrame of products with the given brands, assigned round-robin to two folds."""
    pairs = enumerate(zip(brands, labels or [None] * len(brands)))
    rows = [
        (sample_id, brand, "oz", label, sample_id % 2)
        for sample_id, (brand, label) in pairs
    ]
    schema = "sample_id bigint, brand string, unit string, label double, fold int"
    return create_small_dataframe(spark, rows, schema)


def collect_sorted_by_id(df, column):
    return [row[column] for row in df.orderBy("sample_id").collect()]


def test_reloaded_encoding_smooths_rare_brand_towards_global_mean(spark, tmp_path):
    train_df = products(
        spark, ["rare"] * 5 + ["unknown"] * 15, [200.0] * 5 + [0.0] * 15
    )
    TargetEncoding.fit(train_df).save(spark, str(tmp_path))
    test_df = products(spark, ["rare", "unknown", "unseen", None])
    encoded_df = TargetEncoding.load(spark, str(tmp_path)).transform(test_df)
    assert collect_sorted_by_id(encoded_df, "brand_enc") == [100, 20, 50, 50]


def test_out_of_fold_encoding_does_not_leak_labels_within_fold(spark):
    def encode_brands(first_label):
        train_df = products(
            spark, ["tea", "tea", "tea", "cup"], [first_label, 2.0, 3.0, 4.0]
        )
        return collect_sorted_by_id(
            OutOfFoldEncodings.fit(train_df, 2).transform(train_df), "brand_enc"
        )

    before = encode_brands(1.0)
    after = encode_brands(99.0)
    assert [old == new for old, new in zip(before, after)] == [True, False, True, False]


@pytest.mark.parametrize(
    ("most", "slots", "width"),
    [
        (5, [0, 1, 2, 3, None], 4),
        (4, [0, 3, 1, 2, None], 4),
        (3, [0, 2, 2, 1, None], 3),
    ],
)
def test_one_hot_cap_keeps_top_categories_by_frequency_then_value(
    spark, most, slots, width
):
    train_df = products(spark, ["a", "a", "b", None, "é"])
    encoder = CappedOneHotEncoder.fit(train_df, {"unit": 2, "brand": most})
    encoded_df = encoder.transform(
        products(spark, ["a", "b", "unknown", "é", "unseen"])
    )
    assert collect_sorted_by_id(encoded_df, "brand_slot") == slots
    assert encoder.widths == {"unit": 1, "brand": width}
