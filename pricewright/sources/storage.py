"""Directory listing and small-file I/O on any Hadoop file system available to the session."""

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

MAX_FILE_BYTES_CONF_KEY = "spark.pricewright.largestModelBytes"
_DEFAULT_MAX_FILE_BYTES = 512 * 2**20


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_session_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted on application exit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_session_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a directory created by ``make_session_folder``; ignore any other path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def merge_part_files(
    spark: SparkSession, source_dir: str, target: str, header: str = ""
) -> None:
    """Stream a header followed by a directory's Spark part files into a single new file."""
    part_names = [
        name for name in list_child_names(spark, source_dir) if name.startswith("part-")
    ]
    target_fs, target_path = _get_fs_and_path(spark, target)
    with closing(target_fs.create(target_path, False)) as output_stream:
        output_stream.write(header.encode())
        for name in sorted(
            part_names, key=lambda name: (int(name.split("-")[1]), len(name), name)
        ):
            part_fs, part_path = _get_fs_and_path(spark, f"{source_dir}/{name}")
            with closing(part_fs.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)


def copy_atomically(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a temporary path next to the target, then atomically replace the target."""
    if exists(spark, target) and not is_file(spark, target):
        raise IsADirectoryError(target)
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    target_path = hadoop.Path(qualify_path(spark, target))
    temp_path = hadoop.Path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
    hadoop.FileUtil.copy(
        *_get_fs_and_path(spark, source),
        target_path.getFileSystem(conf),
        temp_path,
        False,
        conf,
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target_path.toUri(), conf).rename(
        temp_path, target_path, options
    )


def get_folder_size(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the number of files under a directory and their total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return {"files": summary.getFileCount(), "bytes": summary.getLength()}


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(value, indent=1, sort_keys=True).encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file after checking that it is small enough to send to every executor."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    max_bytes = int(
        spark.conf.get(MAX_FILE_BYTES_CONF_KEY, str(_DEFAULT_MAX_FILE_BYTES))
    )
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(
            f"{path} has over {max_bytes} bytes; raise {MAX_FILE_BYTES_CONF_KEY} to allow it"
        )
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))
