"""Distributed listing, reading and writing of files as DataFrames, including empty files."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.common.arrays import Batches
from pricewright.sources import storage
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import create_small_dataframe, compute_num_partitions
from pricewright.sources.task_files import SharedFolder

_ENTRY_SCHEMA = (
    "file_path string, is_file boolean, n_bytes bigint, modified_at timestamp_ntz"
)
_FOLDERS_PER_TASK = (4, 200)
_BYTES_PER_TASK = (2**20, 2**26)
# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 2**12


def _list_entries(folders_df: DataFrame, root: str) -> DataFrame:
    def list_partition(batches: Batches) -> Batches:
        root_folder = SharedFolder(root)
        for batch in batches:
            for prefix in batch["prefix"].to_pylist():
                if entries := root_folder.within(prefix).entries():
                    mtimes_us = pa.array(
                        [(entry.mtime_ns or 0) // 1000 for entry in entries], pa.int64()
                    )
                    yield pa.record_batch(
                        {
                            "file_path": [
                                prefix + entry.base_name for entry in entries
                            ],
                            "is_file": [entry.is_file for entry in entries],
                            "n_bytes": [entry.size or 0 for entry in entries],
                            "modified_at": mtimes_us.cast(pa.timestamp("us")),
                        }
                    )

    return folders_df.mapInArrow(list_partition, _ENTRY_SCHEMA)


def list_files(
    spark: SparkSession, folder: str, subfolders: tuple[str, ...] | None = None
) -> DataFrame:
    """List the relative file_path, n_bytes and modified_at of the files under a folder.

    If ``subfolders`` is given, only files directly in them are listed. Otherwise the listing is
    recursive and skips hidden folders. The partition count is based on the total file size.
    Each folder is listed by a single task, so millions of files are best spread over subfolders.
    """
    root = storage.qualify_path(spark, folder)
    path = F.col("file_path")
    prefixes = [(f"{name}/",) for name in subfolders] if subfolders else [("",)]
    pending_df = create_small_dataframe(spark, prefixes, "prefix string")
    n_pending = len(prefixes)
    should_recurse = (
        ~F.col("is_file") & ~path.rlike(r"(^|/)[._][^/]*\z") & F.lit(not subfolders)
    )
    file_dfs, total_cost = [], 0
    while n_pending:
        partitioned_df = pending_df.repartition(
            compute_num_partitions(spark, n_pending, *_FOLDERS_PER_TASK), "prefix"
        )
        entries_df = materialize(_list_entries(partitioned_df, root))
        cost_expr = F.sum(F.col("n_bytes") + _FILE_OPEN_COST_BYTES)
        n_pending, level_cost = entries_df.agg(
            F.count_if(should_recurse), cost_expr
        ).first()
        pending_df = entries_df.filter(should_recurse).select(
            F.concat(path, F.lit("/")).alias("prefix")
        )
        file_dfs.append(entries_df.filter("is_file").drop("is_file"))
        total_cost += level_cost or 0
    files_df = reduce(DataFrame.union, file_dfs)
    return files_df.repartition(
        compute_num_partitions(spark, total_cost, *_BYTES_PER_TASK), "file_path"
    )


def read_file_content(spark: SparkSession, folder: str) -> Column:
    """Return a column with the bytes at each file_path. Files are read only if the column is used."""
    root = storage.qualify_path(spark, folder)

    @F.arrow_udf("binary")
    def read_bytes(paths: pa.Array) -> pa.Array:
        root_folder = SharedFolder(root)
        path_parts = (path.rpartition("/") for path in paths.to_pylist())
        return pa.array(
            (root_folder.within(prefix).read(name) for prefix, _, name in path_parts),
            pa.binary(),
        )

    return read_bytes("file_path").alias("content")


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's content to its file_path under ``folder``. Nulls become empty files."""
    root = storage.qualify_path(files_df.sparkSession, folder)
    storage.make_folder(files_df.sparkSession, root)

    def write_partition(batches: Batches) -> Batches:
        root_folder = SharedFolder(root)
        created_folders = {}
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                prefix, _, name = path.rpartition("/")
                if prefix not in created_folders:
                    created_folders[prefix] = root_folder.within(prefix, create=True)
                created_folders[prefix].write(name, content.as_py() or b"")
            yield batch.select(["file_path"])

    written_df = files_df.select("file_path", "content").mapInArrow(
        write_partition, "file_path string"
    )
    written_df.write.format("noop").mode("append").save()
