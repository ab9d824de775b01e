"""File utilities for any Hadoop-compatible file system accessible to the session."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from random import Random
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_SIZE_LOOKUPS = 200


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way everywhere."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def estimate_total_size(spark: SparkSession, paths: Sequence[str]) -> int:
    """Estimate total file size in bytes. Each lookup is a request, so long lists are sampled."""
    sampled_paths = Random(0).sample(sorted(paths), min(len(paths), _MAX_SIZE_LOOKUPS))
    resolved_paths = (_get_fs_and_path(spark, path) for path in sampled_paths)
    sampled_bytes = sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )
    return sampled_bytes * len(paths) // max(len(sampled_paths), 1)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _new_folder(spark: SparkSession, parent: str):
    fs, directory = _get_fs_and_path(spark, f"{parent}/rollbook-{uuid4().hex}")
    fs.mkdirs(directory)
    return fs, directory


def create_app_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits."""
    fs, temp_dir = _new_folder(spark, parent)
    fs.deleteOnExit(temp_dir)
    return temp_dir.toString()


def create_temp_dir(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], object]]:
    """Create a unique directory under ``parent`` and return its path and a cleanup callback."""
    fs, temp_dir = _new_folder(spark, parent)
    return temp_dir.toString(), lambda: fs.delete(temp_dir, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique directory under ``parent`` and delete it when the context exits."""
    temp_dir, cleanup = create_temp_dir(spark, parent)
    try:
        yield temp_dir
    finally:
        cleanup()
