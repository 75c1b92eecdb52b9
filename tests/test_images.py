"""Tests for image quality metrics, audits and embeddings, using pixel-level reference results."""

import logging
import struct
import time
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import settings
from pricewright.plans import images
from pricewright.plans.catalog import catalog_prepare
from pricewright.sources.outputs import Output
from tests.support.comparing import index_by_key
from tests.support.odd_tables import (
    MAX_BIGINT_ID,
    FILTERS,
    EDGE_CASE_TABLES,
    PHOTOS,
    TEST_IDS,
    TRAIN_IDS,
)
from tests.support.pictures import reference_embedding
from tests.support.tables import write_tables

EXPECTED_IMAGE_PATHS = {
    ("train", 1): "train/1.jpg",
    ("train", 2): "train/002.PNG",
    ("train", 3): "train/3.png",
    ("train", -4): "train/-4.Jpeg",
    ("train", MAX_BIGINT_ID): f"train/{MAX_BIGINT_ID}.gif",
    ("test", 101): "test/+101.webp",
    ("test", 3): "test/3.jpg",
}


def test_quality_metrics_use_greyscale_values(spark, odd_dir):
    report = index_by_key(images.image_quality_report(spark, odd_dir), "file_path")
    assert len(report) == len(EDGE_CASE_TABLES["image_files"])
    for path, row in report.items():
        expected = [False, None, None, None, None]
        if path in PHOTOS:
            greyscale = PHOTOS[path].mean(axis=2)
            expected = [True, *greyscale.shape[::-1], greyscale.mean(), greyscale.std()]
        assert list(row.values())[1:] == pytest.approx(expected)


def test_folder_audit_counts_files_and_bytes_by_status(spark, odd_dir):
    audit = index_by_key(images.image_folder_audit(spark, odd_dir), "dataset", "status")
    assert {key: row["n_files"] for key, row in audit.items()} == {
        ("train", "used"): 5,
        ("train", "duplicate"): 2,
        ("train", "no_product"): 1,
        ("train", "unreadable"): 3,
        ("train", "skipped"): 6,
        ("test", "used"): 2,
        ("test", "unreadable"): 1,
    }
    sizes = {
        path: len(content or b"")
        for path, _, content in EDGE_CASE_TABLES["image_files"]
    }
    assert (
        audit["train", "duplicate"]["n_bytes"]
        == sizes["train/3.bmp"] + sizes["train/5.bmp"]
    )
    assert audit["train", "unreadable"]["n_bytes"] == sizes["train/5.png"]
    assert audit["train", "skipped"]["n_bytes"] == 12


def test_embeddings_match_reference_or_are_mean_imputed(spark, odd_dir):
    reference = {
        key: reference_embedding(PHOTOS[path], FILTERS)
        for key, path in EXPECTED_IMAGE_PATHS.items()
    }
    actual = index_by_key(images.image_embed(spark, odd_dir), "dataset", "sample_id")
    assert len(actual) == len(TRAIN_IDS) + len(TEST_IDS)
    for key, row in actual.items():
        mean = np.mean(
            [vector for ref_key, vector in reference.items() if ref_key[0] == key[0]],
            axis=0,
        )
        assert row["imputed"] == (key not in reference)
        np.testing.assert_allclose(
            row["embedding"], reference.get(key, mean), atol=1e-12
        )
    assert actual["train", 1]["embedding"] == actual["train", -4]["embedding"]


def test_low_quality_image_embeddings_shrink_towards_mean(spark, odd_dir):
    unweighted = index_by_key(
        images.image_embed(spark, odd_dir), "dataset", "sample_id"
    )
    means = {
        key[0]: np.array(row["embedding"])
        for key, row in unweighted.items()
        if row["imputed"]
    }
    weighted = index_by_key(
        images.image_embed_quality_weighted(spark, odd_dir), "dataset", "sample_id"
    )
    assert weighted.keys() == unweighted.keys()
    assert (weighted["train", 2]["weight"], weighted["train", 1]["weight"]) == (
        1,
        7 / 16,
    )
    dark_image = PHOTOS["test/3.jpg"].mean(axis=2)
    assert weighted["test", 3]["weight"] == pytest.approx(
        7 / 16 * dark_image.mean() / 64 * dark_image.std() / 8
    )
    for key, row in weighted.items():
        assert (row["weight"] == 0) == unweighted[key]["imputed"]
        expected = means[key[0]] + row["weight"] * (
            unweighted[key]["embedding"] - means[key[0]]
        )
        np.testing.assert_allclose(row["embedding"], expected, atol=1e-12)


def test_missing_image_folder_logs_warning(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path, train_products=[(1, "", None, 2.0)], test_products=[(2,)]
    )
    with caplog.at_level(logging.WARNING):
        prepared_df = catalog_prepare(spark, data_dir, output_dir=f"{tmp_path}/out")
    assert [(row.sample_id, row.has_image) for row in prepared_df.collect()] == [(2, 0)]
    assert "The train image folder is missing" in caplog.text
    metrics = Output.at(spark, f"{tmp_path}/out").load_report("prepared")["train"]
    assert (metrics["rows_read"], metrics["rows_with_image"], metrics["rows_kept"]) == (
        1,
        0,
        0,
    )
