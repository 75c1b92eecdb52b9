"""Tests comparing the feature matrix with pandas and model predictions with actual prices."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pricewright.plans import categories_sql
from pricewright.plans.inputs import fit_features
from pricewright.plans.pseudo_labels import pseudo_label_select
from pricewright.settings import QUICK_SETTINGS
from tests.support.comparing import assert_same_rows, smape, run_sql
from tests.support.odd_tables import EDGE_CASE_TABLES
from tests.support.tables import (
    hash_fold,
    load_table,
    write_tables,
)


def index_by_product(result) -> pd.DataFrame:
    return result.to_pandas().set_index(["dataset", "sample_id"]).sort_index()


def test_holdout_prices_do_not_leak_into_target_encoding(spark, odd_dir, tmp_path):
    train_rows = [
        (
            sample_id,
            content,
            link,
            price and price * (1 if hash_fold(sample_id) else 50),
        )
        for sample_id, content, link, price in EDGE_CASE_TABLES["train_products"]
    ]
    modified_dir = write_tables(
        tmp_path, **EDGE_CASE_TABLES | {"train_products": train_rows}
    )
    _, original_model = fit_features(spark, odd_dir, QUICK_SETTINGS, hold_out=True)
    _, modified_model = fit_features(spark, modified_dir, QUICK_SETTINGS, hold_out=True)
    assert_same_rows(
        modified_model.tabular.encoding.table(), original_model.tabular.encoding.table()
    )


def test_out_of_fold_encoding_applies_only_to_labelled_products(spark, odd_dir):
    settings = replace(QUICK_SETTINGS, use_images=False, out_of_fold_encodings=True)
    products, model = fit_features(spark, odd_dir, settings)
    features_df = model.transform(products)
    assert features_df.select(F.size("features")).distinct().collect() == [
        (model.width,)
    ]
    reference_queries = {
        "train": categories_sql.TARGET_ENCODING_OUT_OF_FOLD,
        "test": f"FROM ({categories_sql.TARGET_ENCODING_APPLY}) WHERE dataset = 'test'",
    }
    columns = ["sample_id", "brand_enc", "unit_enc"]
    for dataset, query in reference_queries.items():
        dataset_df = features_df.where(features_df.dataset == dataset)
        assert_same_rows(
            dataset_df.select(columns), run_sql(query, odd_dir).select(columns)
        )
