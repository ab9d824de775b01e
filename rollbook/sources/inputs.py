"""Readers for input tables, each stored as a Parquet file or directory named ``<table>.parquet``.

Files are read with their declared schemas to avoid the cost of schema inference.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.schema.definition import NOW
from rollbook.schema.university import FEED_TABLES, INPUT_TABLES


def get_input_path(input_dir: str, table_name: str) -> str:
    """Return the input path for a table."""
    return f"{input_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a table's raw input rows."""
    return spark.read.schema(INPUT_TABLES[table_name].file_schema).parquet(
        get_input_path(input_dir, table_name)
    )


def stream_input(
    spark: SparkSession, input_dir: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Read a feed as a stream, with at most ``max_files`` files per micro-batch."""
    reader = spark.readStream.schema(FEED_TABLES[table_name].file_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{input_dir}/{{{table_name}}}.parquet")


def list_load_numbers(feed_df: DataFrame) -> list[int]:
    """Return a feed's distinct load numbers in arrival order.

    Collecting them is safe because data volume increases the size of loads, not their number.
    """
    return sorted(row.load_no for row in feed_df.select("load_no").distinct().collect())


def read_load(
    spark: SparkSession, input_dir: str, table_name: str, load_no: int, now: datetime
) -> DataFrame:
    """Read one load of a feed, applying declared defaults to columns missing from a file.

    Explicit nulls are preserved. Spark's reader distinguishes the two cases per file, because it
    fills only missing columns from the schema's ``EXISTS_DEFAULT`` metadata.
    """
    table = INPUT_TABLES[table_name]
    schema = StructType.fromDDL(table.file_schema)
    for field in table.fields:
        if field.default:
            default_sql = (
                f"TIMESTAMP_NTZ '{now:%F %T.%f}'"
                if field.default == NOW
                else field.default
            )
            schema[field.name].metadata = {"EXISTS_DEFAULT": default_sql}
    df = spark.read.schema(schema).parquet(get_input_path(input_dir, table_name))
    columns_without_metadata = [
        F.col(column).alias(column, metadata={}) for column in df.columns
    ]
    return df.where(F.col("load_no") == load_no).select(*columns_without_metadata)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to reach the JVM without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
