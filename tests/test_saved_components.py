"""Tests for the text SVD components saved for downstream stages."""

import numpy as np

from pricewright.plans.text import text_svd_features
from pricewright.sources.outputs import Output


def test_components_are_saved_as_float_and_returned_as_double(spark, odd_dir, tmp_path):
    result_df = text_svd_features(spark, odd_dir, output_dir=str(tmp_path))
    saved_df = Output.at(spark, str(tmp_path)).load_table("text_components")
    assert dict(saved_df.dtypes)["components"] == "array<float>"
    returned = sorted(result_df.collect())
    saved = sorted(saved_df.collect())
    assert [row[:2] for row in saved] == [row[:2] for row in returned]
    doubles, floats = (
        np.array([row.components for row in rows]) for rows in (returned, saved)
    )
    assert np.array_equal(floats, doubles.astype(np.float32)) and not np.array_equal(
        floats, doubles
    )
