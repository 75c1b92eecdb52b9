"""Dense TF-IDF matrices built from the reference SQL, for brute-force comparisons."""

from functools import cache

import pandas as pd

from pricewright.plans.text_sql import (
    TFIDF_TEST_WEIGHTS,
    TFIDF_TRAIN_WEIGHTS,
    TFIDF_VOCABULARY,
)
from tests.support.comparing import run_sql
from tests.support.tables import load_table


@cache
def dense_weights(folder: str) -> dict[str, pd.DataFrame]:
    """Return each dataset's TF-IDF matrix: one row per sample_id, columns in term index order."""
    terms = sorted(run_sql(TFIDF_VOCABULARY, folder)["term"].to_pylist())
    matrices = {}
    for dataset, query in (
        ("train", TFIDF_TRAIN_WEIGHTS),
        ("test", TFIDF_TEST_WEIGHTS),
    ):
        ids = load_table(folder, f"{dataset}_products")["sample_id"].to_pylist()
        weights = run_sql(query, folder).to_pandas()
        pivoted = weights.pivot(index="sample_id", columns="term", values="weight")
        matrices[dataset] = pivoted.reindex(index=ids, columns=terms).fillna(0)
    return matrices
