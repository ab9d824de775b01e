"""Schema migrations for stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.changes import default_value, with_computed_columns
from rollbook.operators.checks import flag_violations
from rollbook.operators.ordering import POSITION, number_rows
from rollbook.schema.constraints import Constraint
from rollbook.schema.definition import Field
from rollbook.store import Change
from rollbook.store.keys import draw


class Migration:
    """A schema migration that keeps a table's data and definition in sync and saves them together."""

    def __init__(self, change: Change, name: str):
        self._change = change
        self.definition = change.store.definition(name)
        self.rows = with_computed_columns(change.store.table(name), self.definition)

    def rename_column(self, old_name: str, new_name: str) -> None:
        """Rename a column and update the constraints that reference it."""
        self.definition = self.definition.with_column_renamed(old_name, new_name)
        self.rows = self.rows.withColumnRenamed(old_name, new_name)

    def add_column(
        self, field: Field, order_by: Sequence[str] = (), *, backfill: bool = False
    ) -> None:
        """Add a column.

        Sequence columns are numbered by ``order_by`` (the ID by default), and computed columns are
        evaluated. A default value applies only to future rows unless ``backfill`` is set.
        """
        self.definition = self.definition.with_fields(field)
        if field.counter:
            numbered_df = number_rows(self.rows, order_by or [self.definition.id])
            self.rows = draw(
                self._change, numbered_df, field.name, field.counter
            ).rows.drop(POSITION)
        elif field.computed:
            self.rows = with_computed_columns(self.rows, self.definition)
        else:
            value = default_value(field) if backfill else F.lit(None).cast(field.type)
            self.rows = self.rows.withColumn(field.name, value)

    def save(self, *constraints: Constraint) -> DataFrame:
        """Write the table, save its definition with ``constraints`` added, and return the rows.

        Raises ``ValueError``, aborting the transaction, if any row violates a new constraint.
        """
        name = self.definition.name
        written_df = self._change.replace(name, self.rows).result()
        flagged_df = flag_violations(
            written_df, constraints, self._change.store.table, "_offends"
        )
        if constraints and not flagged_df.filter("_offends").isEmpty():
            raise ValueError(f"the rows of {name} do not satisfy {constraints}")
        self._change.define(self.definition.with_constraints(*constraints))
        return written_df
