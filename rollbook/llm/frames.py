"""DataFrame helpers for preparing input, running Python via Arrow and materializing results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize_result
from rollbook.sources.shipping import ship_package

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maximum number of rows held as Python objects at a time.
_ROWS_PER_BATCH = 512


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def run_with_scratch_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a computation that writes scratch tables, and keep only its result.

    Spark deletes each step's shuffle files as soon as the step's table is written, so only one
    step's shuffle data is on disk at a time.
    """
    with _shuffle_cleanup_enabled(spark):
        return materialize_result(spark, compute)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_utf8_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, with the text as UTF-8 bytes and null text as empty."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a corpus-sized table, to avoid a broadcast or sorting text."""
    return df.hint("shuffle_hash")


def pack_and_join(
    docs: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Pack the input columns into a ``row`` struct, then do a null-safe join to ``lookup_df``."""
    packed = docs.select(
        F.struct("*").alias("row"),
        *(key.alias(name) for name, key in join_keys.items())
    )
    return lookup(
        packed, hint_shuffle_hash(lookup_df), list(join_keys), nulls_match=True
    )


def unpack_row(packed: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct from ``pack_and_join``, adding or replacing the given columns."""
    original_columns = [
        (name, F.col("row")[name]) for name in packed.schema["row"].dataType.names
    ]
    merged = {
        name.lower(): column.alias(name)
        for name, column in [*original_columns, *columns.items()]
    }
    return packed.select(*merged.values())


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if an array function references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def configure_python_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and set a small Arrow batch size unless one is set."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert row tuples to Arrow record batches."""
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), schema.types)), schema=schema
        )


def iter_arrow_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    """Yield row tuples from equal-length Arrow columns. List values become NumPy arrays."""
    columns = list(columns)
    for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
        yield from zip(
            *(
                _column_values(column.slice(start, _ROWS_PER_BATCH))
                for column in columns
            )
        )


def _column_values(column: pa.Array) -> Iterable:
    return (
        column.to_numpy(False) if pa.types.is_list(column.type) else column.to_pylist()
    )


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the values of each row using ``mapInArrow``."""
    configure_python_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in iter_arrow_rows(batch.columns)
        )
        return to_record_batches(
            (output_row for row in input_rows for output_row in func(*row)),
            arrow_schema,
        )

    return df.mapInArrow(apply, schema)


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to the values of each row."""
    configure_python_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*row) for row in iter_arrow_rows(columns)], arrow_type)

    # Mark as nondeterministic so that Spark does not inline and re-evaluate the UDF at every use.
    return apply.asNondeterministic()
