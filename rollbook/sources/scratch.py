"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources import files

# Stored as a Spark local property so that threads started by a job inherit it.
_SCOPE_PROPERTY = "rollbook.scratch.scope"

_application_dirs: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, which is deleted when it exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_dirs:
        _application_dirs[cache_key] = files.create_app_temp_dir(
            spark, files.qualify_path(spark, checkpoint_dir)
        )
    return _application_dirs[cache_key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Required for long-running streams."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with files.temporary_folder(spark, get_application_dir(spark)) as scope_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet to a new path, omitting ``_SUCCESS`` as nothing reads it until this returns."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(path, partitionBy=list(partition_by) or None)


def write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new path and read it back."""
    write_parquet(df, path, partition_by)
    reloaded_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return reloaded_df.select(*df.columns) if partition_by else reloaded_df


def _get_current_scratch_dir(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or get_application_dir(
        spark
    )


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_get_current_scratch_dir(spark)}/{uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute a DataFrame once into a scratch table and return it with its lineage truncated.

    Downstream steps benefit from column pruning, and Spark has accurate size statistics when
    deciding whether to broadcast the result.
    """
    return write_and_reload(df, _new_scratch_path(df.sparkSession), partition_by)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = _new_scratch_path(spark)
    with scratch_scope(spark):
        return write_and_reload(compute(), path)


class RollingTable:
    """A scratch table rewritten on each loop iteration. Only the latest version is kept."""

    def __init__(self, spark: SparkSession):
        self._parent = _get_current_scratch_dir(spark)
        self._dispose: Callable[[], object] = lambda: None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may derive from the previous version, then delete that version."""
        temp_dir, cleanup = files.create_temp_dir(df.sparkSession, self._parent)
        reloaded_df = write_and_reload(df, f"{temp_dir}/rows")
        self._dispose()
        self._dispose = cleanup
        return reloaded_df
