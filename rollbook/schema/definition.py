"""Table definitions: columns, default and generated values, and constraints."""

from dataclasses import asdict, dataclass, replace
from typing import Any, Self, get_args

from pyspark.sql import Column

from rollbook.functions.logic import any_of
from rollbook.schema.constraints import (
    Check,
    Constraint,
    ForeignKey,
    Unique,
    columns_of,
)

# Sentinel column default that resolves to the run timestamp.
NOW = "now"


@dataclass(frozen=True)
class Counter:
    """A named sequence for generating keys. It can be shared across columns and tables."""

    name: str
    start: int = 1
    step: int = 1

    def __post_init__(self) -> None:
        if self.step == 0:
            raise ValueError(f"counter {self.name} needs a step other than 0")


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``default`` is the SQL value used when an insert omits the column. ``computed`` is a SQL
    expression over the ``inputs`` columns, referenced as ``{0}``, ``{1}`` and so on. ``counter`` is
    the sequence that generates the column's values. ``formerly`` is a renamed column's original name.
    """

    name: str
    type: str
    default: str | None = None
    computed: str | None = None
    inputs: tuple[str, ...] = ()
    counter: Counter | None = None
    formerly: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the row id used in reports and foreign keys."""

    name: str
    fields: tuple[Field, ...]
    constraints: tuple[Constraint, ...] = ()
    may_repeat_rows: bool = False

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key_columns(self) -> list[str]:
        """The id and foreign key columns, which together identify a row up to exact duplicates."""
        return list(
            dict.fromkeys([self.id, *(fk.column for fk in self.rules(ForeignKey))])
        )

    @property
    def file_schema(self) -> str:
        """The DDL schema of the table's input files, which excludes computed columns."""
        return ", ".join(f"{f.name} {f.type}" for f in self.fields if not f.computed)

    def current_name(self, original_name: str) -> str:
        """Resolve a column's original name to its current name."""
        return next(
            (field.name for field in self.fields if field.formerly == original_name),
            original_name,
        )

    def rules(self, constraint_type: Any) -> list:
        """Return the constraints of the given type or union of types."""
        return [c for c in self.constraints if isinstance(c, constraint_type)]

    def breaks(self, constraint_type: Any) -> Column:
        """Return a non-null flag for whether a row violates any row constraint of this type."""
        return any_of(c.broken() for c in self.rules(constraint_type))

    def with_fields(self, *fields: Field) -> Self:
        """Add columns, replacing any existing columns with the same name."""
        fields_by_name = {field.name: field for field in (*self.fields, *fields)}
        return replace(self, fields=tuple(fields_by_name.values()))

    def without_columns(self, *names: str) -> Self:
        """Drop columns and the constraints that reference them."""
        fields = tuple(field for field in self.fields if field.name not in names)
        constraints = tuple(
            c for c in self.constraints if set(names).isdisjoint(columns_of(c))
        )
        return replace(self, fields=fields, constraints=constraints)

    def with_constraints(self, *constraints: Constraint) -> Self:
        """Add constraints, skipping any that the table already has."""
        return replace(
            self, constraints=tuple(dict.fromkeys((*self.constraints, *constraints)))
        )

    def without_constraints(self, *constraints: Constraint) -> Self:
        """Drop constraints."""
        return replace(
            self, constraints=tuple(c for c in self.constraints if c not in constraints)
        )

    def with_column_renamed(self, old_name: str, new_name: str) -> Self:
        """Rename a column and update every constraint and computed column that references it."""
        if old_name not in self.columns or new_name in self.columns:
            raise ValueError(f"cannot rename {self.name}.{old_name} to {new_name}")

        def map_name(name: str) -> str:
            return new_name if name == old_name else name

        def update_constraint(constraint: Constraint) -> Constraint:
            if isinstance(constraint, Check | Unique):
                return replace(
                    constraint, columns=tuple(map(map_name, constraint.columns))
                )
            return replace(constraint, column=map_name(constraint.column))

        def rename_field(field: Field) -> Field:
            original_name = field.formerly or old_name
            return replace(
                field,
                name=new_name,
                formerly=None if original_name == new_name else original_name,
            )

        fields = tuple(
            (
                rename_field(field)
                if field.name == old_name
                else replace(field, inputs=tuple(map(map_name, field.inputs)))
            )
            for field in self.fields
        )
        return replace(
            self,
            fields=fields,
            constraints=tuple(map(update_constraint, self.constraints)),
        )

    def to_dict(self) -> dict[str, Any]:
        """Convert the definition to a JSON-serializable dict."""
        constraints = [[type(c).__name__, asdict(c)] for c in self.constraints]
        return {**asdict(self), "constraints": constraints}

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Self:
        """Deserialize a definition produced by ``to_dict``."""
        types_by_name = {t.__name__: t for t in get_args(Constraint)}
        fields = tuple(
            Field(
                **{
                    **_lists_to_tuples(f),
                    "counter": f["counter"] and Counter(**f["counter"]),
                }
            )
            for f in data["fields"]
        )
        constraints = tuple(
            types_by_name[name](**_lists_to_tuples(values))
            for name, values in data["constraints"]
        )
        return cls(**{**data, "fields": fields, "constraints": constraints})


def _lists_to_tuples(values: dict[str, Any]) -> dict[str, Any]:
    return {key: tuple(v) if isinstance(v, list) else v for key, v in values.items()}
