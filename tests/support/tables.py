"""Helpers for writing small input tables and reading results back as Python values."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.schema.university import INPUT_TABLES
from rollbook.store import Store

NOW = datetime(2024, 7, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,2)": pa.decimal128(4, 2),
    "array<string>": pa.list_(pa.string()),
}


def _string_fields(*names):
    return [(name, pa.string()) for name in names]


_ARROW_TYPE_OVERRIDES = {
    "total_credits": pa.int32(),
    "languages": pa.list_(pa.struct(_string_fields("language", "level"))),
    "handles": pa.list_(pa.struct(_string_fields("twitter", "instagram"))),
    "person": pa.struct(
        [
            *_string_fields("first_name", "last_name", "email"),
            ("age", pa.int16()),
            ("active", pa.bool_()),
            *_string_fields("degree_name"),
        ]
    ),
}


@cache
def _get_arrow_schema(name):
    fields = [field for field in INPUT_TABLES[name].fields if not field.computed]
    return pa.schema(
        (f.name, _ARROW_TYPE_OVERRIDES.get(f.name) or _ARROW_TYPES[f.type])
        for f in fields
    )


def write_tables(input_dir, tables):
    """Append a Parquet file to each table. Rows are dicts or tuples of the leading columns."""
    for name, rows in tables.items():
        schema = _get_arrow_schema(name)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
            for row in rows
        ]
        table_dir = Path(input_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        temp_path = table_dir / "_draft"
        pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
        temp_path.rename(part_path)


def read_tables(input_dir):
    """Read all input tables as lists of dicts, keyed by table name."""
    return {
        name: pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison, rounding floats to 9 places."""
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def run_sql(input_dir, query):
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(input_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


class JobHarness:
    """Write test rows to an input directory and run jobs against a shared store."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.input_dir = str(base_dir / "input")
        self.store_dir = str(base_dir / "store")
        write_tables(self.input_dir, dict.fromkeys(INPUT_TABLES, ()))

    def deliver(self, **tables):
        write_tables(self.input_dir, tables)

    def run(self, job, **options):
        return job(self.spark, self.input_dir, self.store_dir, **options)

    @property
    def store(self):
        return Store(self.spark, self.input_dir, self.store_dir)

    def rows(self, table, *columns):
        return values(self.store.table(table), *columns)


def student(student_id, **overrides):
    """Build a valid student row with a synthetic name and email address."""
    return {
        "student_id": student_id,
        "first_name": "Ana",
        "last_name": f"Lago{student_id}",
        "email": f"s{student_id}@example.com",
        "age": 20,
        "active": True,
        "degree_id": 1,
        **overrides,
    }


def make_request(request_id, action, **columns):
    """Build a change request, in its own batch unless ``batch_id`` is given."""
    header = {
        "request_id": request_id,
        "load_no": 1,
        "batch_id": request_id,
        "action": action,
    }
    return header | columns


def enrol(request_id, student_id, course_id, term="24S2", **columns):
    key = {"student_id": student_id, "course_id": course_id, "term": term}
    return make_request(request_id, "enrol", **key) | columns


def make_edit_request(request_id, student_id, **fields):
    payload = {"person": fields, "named_fields": list(fields)}
    return make_request(request_id, "edit_student", student_id=student_id, **payload)


def make_activity(activity_id, sheet_id, score, **overrides):
    """Build a valid activity in its own upload, with ``enrolment_id`` defaulting to ``sheet_id``."""
    return {
        "activity_id": activity_id,
        "activity_name": "Essay",
        "score": score and Decimal(score),
        "starts_at": datetime(2024, 3, 1),
        "enrolment_id": sheet_id,
        "sheet_id": sheet_id,
        "load_no": 1,
        "batch_id": activity_id,
        **overrides,
    }
