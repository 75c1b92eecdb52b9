"""Helpers for reading and writing input tables without Spark."""

import hashlib
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.sources.tables import SCHEMAS
from tests.support.comparing import smape


def append_parquet_file(data_dir: Path | str, table_name: str, rows: pa.Table) -> None:
    """Append a Parquet file to a table atomically, so streams never read a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(rows, table_dir / ".draft")
    (table_dir / ".draft").rename(target_path)


def write_tables(data_dir: Path | str, **tables: Iterable[Sequence] | pa.Table) -> str:
    """Append rows, given as Arrow tables or tuples in schema order, to the named input tables."""
    for name, rows in tables.items():
        if not isinstance(rows, pa.Table):
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            rows = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
        append_parquet_file(data_dir, name, rows)
    return str(data_dir)


def load_table(data_dir: str, table_name: str) -> pa.Table:
    """Read an entire input table as an Arrow table."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def read_train_prices(data_dir: str) -> dict[int, float]:
    """Return the positive, finite training prices, keyed by sample_id."""
    rows = load_table(data_dir, "train_products").to_pylist()
    return {
        row["sample_id"]: row["price"]
        for row in rows
        if 0 < (row["price"] or 0) < math.inf
    }


def hash_fold(sample_id: int) -> int:
    """Return the hash-based fold for a sample_id. Fold 0 is the holdout set."""
    return int(hashlib.md5(str(sample_id).encode()).hexdigest()[:8], 16) % 5


def smape_relative_to_median(
    data_dir: str, ids: Iterable[int], prices: Iterable[float]
) -> float:
    """Return the SMAPE of predicted training prices divided by that of a median baseline."""
    true_prices = read_train_prices(data_dir)
    predicted, actual = zip(
        *(
            (price, true_prices[id_])
            for id_, price in zip(ids, prices)
            if id_ in true_prices
        )
    )
    return smape(predicted, actual) / smape(
        np.median(list(true_prices.values())), actual
    )
