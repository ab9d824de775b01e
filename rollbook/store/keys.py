"""Surrogate key generation and inserts that assign generated keys.

A sequence's next value is committed together with the rows that used it. The maximum stored key
only seeds a sequence; relying on it afterwards would reuse the keys of deleted rows.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from rollbook.operators.changes import apply_defaults, with_computed_columns
from rollbook.operators.checks import TableLoader
from rollbook.operators.ordering import POSITION, NumberedRows
from rollbook.schema.definition import Counter
from rollbook.store import Change


def init_sequences(
    change: Change, *names: str, tables: TableLoader | None = None
) -> None:
    """Seed the tables' sequences from their existing keys, concurrently with the change's other steps.

    Initialized sequences are skipped. Call this when deleting from a table so that deleted keys
    are not reused. Inserts seed sequences automatically, but avoid blocking if it was done earlier.
    """
    for name in names:
        change.start(
            partial(_init_table_sequences, change, name, tables or change.store.table)
        )


def _init_table_sequences(change: Change, name: str, tables: TableLoader) -> None:
    unseeded_fields = [
        field
        for field in change.draft.definition(name).fields
        if field.counter and field.counter.name not in change.draft.next_values
    ]
    if not unseeded_fields:
        return
    last_key_exprs = [
        (F.max if field.counter.step > 0 else F.min)(field.name)
        for field in unseeded_fields
    ]
    for field, last_key in zip(
        unseeded_fields, tables(name).agg(*last_key_exprs).first(), strict=True
    ):
        sequence = field.counter
        next_key = sequence.start if last_key is None else last_key + sequence.step
        change.draft.next_values.setdefault(sequence.name, next_key)


def draw(
    change: Change, numbered_rows: NumberedRows, column: str, sequence: Counter
) -> NumberedRows:
    """Assign the sequence's next values to ``column`` in row order and advance the sequence."""
    first_key = change.draft.next_values.get(sequence.name, sequence.start)
    change.draft.next_values[sequence.name] = (
        first_key + sequence.step * numbered_rows.size
    )
    key_expr = F.lit(first_key) + F.col(POSITION) * sequence.step
    return NumberedRows(
        numbered_rows.rows.withColumn(column, key_expr), numbered_rows.size
    )


def prepare_new_rows(
    change: Change, name: str, numbered_rows: NumberedRows, now: datetime | None
) -> NumberedRows:
    """Prepare rows for insertion: generate keys, then apply defaults and computed columns.

    The input may use a renamed column's original name.
    """
    definition = change.draft.definition(name)
    _init_table_sequences(change, name, change.store.table)
    for field in definition.fields:
        if field.counter:
            numbered_rows = draw(change, numbered_rows, field.name, field.counter)
    column_renames = {
        field.formerly: field.name for field in definition.fields if field.formerly
    }
    df = numbered_rows.rows.withColumnsRenamed(column_renames)
    df = with_computed_columns(apply_defaults(df, definition, now), definition)
    return NumberedRows(df, numbered_rows.size)


def insert(
    change: Change, name: str, numbered_rows: NumberedRows, now: datetime | None = None
) -> NumberedRows:
    """Prepare rows with ``prepare_new_rows`` and append them to a table.

    The result retains any extra input columns and the row positions, so the generated keys can be
    passed to an insert into a child table.
    """
    new_rows = prepare_new_rows(change, name, numbered_rows, now)
    if new_rows.size:
        change.append(name, new_rows.rows)
    return new_rows
