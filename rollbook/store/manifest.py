"""JSON manifest that tracks the Parquet directories of each table in a store."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from rollbook.schema.definition import Table
from rollbook.schema.university import BASE_SCHEMA
from rollbook.sources import files

ALL_ROWS_PREDICATE = "true"


@dataclass
class TableFiles:
    """A table's column types and data directories, each with a SQL predicate for its live rows.

    ``revisions`` maps each directory of tombstones (deleted IDs) to the number of leading
    ``folders`` entries that it applies to. ``revised_rows`` is the total number of tombstones.
    """

    types: dict[str, str]
    folders: dict[str, str]
    revisions: dict[str, int] = field(default_factory=dict)
    revised_rows: int = 0

    @property
    def id(self) -> str:
        return next(iter(self.types))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.types.items()
        ]


@dataclass
class Manifest:
    """A committed snapshot of a store, with the name and metrics of the job that produced it."""

    version: int = 0
    job: str | None = None
    figures: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, TableFiles] = field(default_factory=dict)
    definitions: dict[str, dict] = field(default_factory=dict)
    # Next value of each sequence.
    next_values: dict[str, int] = field(default_factory=dict)
    # High-water mark: the last load processed by each step.
    last_loads: dict[str, int] = field(default_factory=dict)
    # Published tables by namespace, and the SQL row filters applied when they are read.
    namespaces: dict[str, list[str]] = field(default_factory=dict)
    row_filters: dict[str, str] = field(default_factory=dict)
    # View queries by namespace and name, and SQL function definitions by name.
    views: dict[str, dict[str, str]] = field(default_factory=dict)
    functions: dict[str, str] = field(default_factory=dict)
    # Version at which the store was last rebuilt. Streams use a new checkpoint in each epoch.
    epoch: int = 0

    def definition(self, name: str) -> Table:
        """Return a table's saved definition, falling back to the base schema."""
        saved = self.definitions.get(name)
        return Table.from_dict(saved) if saved else BASE_SCHEMA[name]


def _get_manifest_path(store_dir: str, version: int) -> str:
    return f"{store_dir}/manifests/{version:010d}.json"


def read_manifest(spark: SparkSession, store_dir: str) -> Manifest:
    """Read the latest manifest, or return an empty one for a new store."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _get_manifest_path(store_dir, version))

    # Versions are contiguous, so exponential search finds the latest without a directory listing.
    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
    if latest_version == 0:
        return Manifest()
    payload = json.loads(
        files.read_text(spark, _get_manifest_path(store_dir, latest_version))
    )
    tables = {name: TableFiles(**entry) for name, entry in payload["tables"].items()}
    return Manifest(**{**payload, "tables": tables})


def write_manifest(spark: SparkSession, store_dir: str, manifest: Manifest) -> None:
    """Commit a manifest. Raises ``FileExistsError`` if another job committed that version first."""
    text = json.dumps(asdict(manifest), indent=1)
    files.create_file_atomically(
        spark, _get_manifest_path(store_dir, manifest.version), text.encode()
    )
