"""The records store: Parquet tables with atomic multi-table commits.

A job writes each new or modified table to a new directory, then commits a manifest that references
those directories. Files are never overwritten or deleted, so a failed job has no visible effect
and readers get snapshot isolation. Only one writer is supported at a time.

A new store is backed by its input directory: each table is read from there until a job modifies
it. Appends and small updates do not copy the existing data.
"""

import logging
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import replace
from functools import cached_property, reduce
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.operators.joins import lookup
from rollbook.schema.definition import Table
from rollbook.schema.university import CONTACTS, INPUT_TABLES, RECORD_TABLES
from rollbook.sources import files
from rollbook.sources.inputs import get_input_path, create_dataframe, read_input
from rollbook.sources.scratch import (
    get_application_dir,
    write_parquet,
    write_and_reload,
)
from rollbook.store import catalog
from rollbook.store.manifest import (
    ALL_ROWS_PREDICATE,
    Manifest,
    TableFiles,
    read_manifest,
    write_manifest,
)

log = logging.getLogger(__name__)

_MAX_PARALLEL_WRITES = 8

# Compact a table beyond these limits so that its tombstones stay small enough to broadcast.
_MAX_REVISIONS = 24
_MAX_REVISED_ROWS = 1_000_000


class Store:
    """The current snapshot of one university's tables.

    Without ``store_dir``, the store uses scratch space and jobs are dry runs whose results remain
    readable until the Spark application ends.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.input_dir = files.qualify_path(spark, str(input_dir))
        self._store_dir = store_dir
        self.manifest = read_manifest(spark, self.dir) if store_dir else Manifest()

    @property
    def is_dry_run(self) -> bool:
        return not self._store_dir

    @cached_property
    def dir(self) -> str:
        if self._store_dir:
            return files.qualify_path(self.spark, str(self._store_dir))
        return f"{get_application_dir(self.spark)}/store-{uuid4().hex}"

    def refresh(self) -> None:
        """Reload the manifest to pick up commits made by other jobs."""
        self.manifest = read_manifest(self.spark, self.dir)

    def input(self, name: str) -> DataFrame:
        """Read a raw input table or feed, ignoring any changes in the store."""
        return read_input(self.spark, self.input_dir, name)

    def holds(self, name: str) -> bool:
        """Return whether the store contains the table. Feeds are included only once ingested."""
        return name in self.manifest.tables or name in RECORD_TABLES

    def table(self, name: str) -> DataFrame:
        """Read a table's current rows. A feed that was never ingested is read from the input."""
        return _read_table_files(self.spark, self.files_of(name))

    def records(self, name: str) -> DataFrame:
        """Read a table with all base schema columns available, regardless of migrations.

        Renamed columns are also exposed under their former names, and students' email and phone
        are joined in from the contacts table.
        """
        df = self.table(name)
        if name not in self.manifest.definitions:
            return df
        if name == "students" and CONTACTS.id in df.columns:
            df = lookup(df, self.table(CONTACTS.name), [CONTACTS.id])
        renamed_fields = [
            field for field in self.definition(name).fields if field.formerly
        ]
        return df.withColumns(
            {field.formerly: F.col(field.name) for field in renamed_fields}
        )

    def row_filter(self, name: str) -> Column:
        """Return the table's row filter as a non-null predicate, or true if it has none."""
        return is_true(F.expr(self.manifest.row_filters.get(name, ALL_ROWS_PREDICATE)))

    def visible(self, name: str) -> DataFrame:
        """Return row-filtered ``records`` for reports, edits and deletes, not integrity checks."""
        return self.records(name).filter(self.row_filter(name))

    def table_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return (
            self.table(name)
            if self.holds(name)
            else create_dataframe(self.spark, [], schema)
        )

    def definition(self, name: str) -> Table:
        """Return a table's current definition."""
        return self.manifest.definition(name)

    def files_of(self, name: str) -> TableFiles:
        """Return the file metadata for a table's current snapshot."""
        if name in self.manifest.tables:
            return self.manifest.tables[name]
        if name not in INPUT_TABLES:
            raise KeyError(f"the store has no table {name}")
        types = {
            field.name: field.type
            for field in INPUT_TABLES[name].fields
            if not field.computed
        }
        return TableFiles(
            types, {get_input_path(self.input_dir, name): ALL_ROWS_PREDICATE}
        )

    @contextmanager
    def change(self, job: str, *, even_if_idle: bool = True) -> Iterator["Change"]:
        """Open a transaction whose writes commit atomically if the block exits without an error."""
        previous = self.manifest
        draft = replace(
            deepcopy(previous), version=previous.version + 1, job=job, figures={}
        )
        with ThreadPoolExecutor(_MAX_PARALLEL_WRITES) as pool:
            change = Change(self, draft, pool)
            yield change
            change.wait()
        if not even_if_idle and change.draft.tables == previous.tables:
            return
        write_manifest(self.spark, self.dir, change.draft)
        self.manifest = change.draft
        log.info(
            "%s committed version %d %s",
            job,
            self.manifest.version,
            self.manifest.figures,
        )
        queries = _get_published_queries(self.manifest)
        changed_names = {
            name
            for name, _ in queries.items() - _get_published_queries(previous).items()
        }
        self.register_names(changed_names | change.published)

    def register_names(self, include: Container[tuple[str, str]] | None = None) -> None:
        """Register the store's published tables, views and functions in the Spark catalog.

        Commits do this automatically. Call it in a new session whose catalog is not persistent.
        """
        for name, definition in self.manifest.functions.items():
            catalog.create_function(self.spark, name, definition)
        for (namespace, name), query in _get_published_queries(self.manifest).items():
            if include is None or (namespace, name) in include:
                location = f"{self.dir}/namespaces/{namespace}"
                catalog.create_namespace(self.spark, namespace, location)
                catalog.create_view(self.spark, namespace, name, query)


class Change:
    """A transaction holding one job's writes, none of which are visible until it commits.

    Writes start immediately and run concurrently. Each returns a future of the written rows, which
    downstream steps can reuse without recomputation. ``extra`` columns are written for those steps
    but are excluded from the table schema.
    """

    def __init__(self, store: Store, draft: Manifest, pool: ThreadPoolExecutor):
        self.store = store
        self.draft = draft
        self.published: set[tuple[str, str]] = set()
        self._pool = pool
        self._started: list[Future] = []

    def replace(
        self,
        name: str,
        df: DataFrame,
        extra: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Future[DataFrame]:
        """Overwrite a table with ``df``."""
        path = self._new_folder(name)
        self.draft.tables[name] = TableFiles(
            dict(df.drop(*extra).dtypes), {path: ALL_ROWS_PREDICATE}
        )
        return self.start(lambda: write_and_reload(df, path, partition_by))

    def append(
        self, name: str, df: DataFrame, extra: Sequence[str] = ()
    ) -> Future[DataFrame]:
        """Append rows to a table, creating it if needed. Columns not in its schema are dropped."""
        path = self._new_folder(name)
        typed_df = df.selectExpr(
            *self._add_folder(name, path, df.drop(*extra)).casts, *extra
        )
        return self.start(lambda: write_and_reload(typed_df, path))

    def remove(self, name: str, df: DataFrame) -> int:
        """Delete the IDs in ``df`` from a table and return their count.

        The ID is the table's first column. Deletes are merge-on-read: the IDs are written as
        tombstones that readers filter out. The table is compacted once too many accumulate.
        """
        if name not in self.draft.tables:
            self.keep_as(name, name)
        table = self.draft.tables[name]
        path = self._new_folder(name)
        ids_df = write_and_reload(df.select(table.id), path)
        count = ids_df.count()
        if not count:
            return 0
        table.revised_rows += count
        if (
            len(table.revisions) < _MAX_REVISIONS
            and table.revised_rows <= _MAX_REVISED_ROWS
        ):
            table.revisions[path] = len(table.folders)
        else:
            self.wait()
            self.replace(
                name,
                _read_table_files(self.store.spark, table).join(
                    ids_df, table.id, "anti"
                ),
            )
        return count

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert rows by ID, normally writing only those rows and their tombstones."""
        if self.remove(name, df):
            self.append(name, df)

    def route(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> Future[DataFrame]:
        """Append each row to the table named by ``destination``, in a single pass.

        ``columns_by_table`` lists each table's columns. The future returns all rows and columns.
        """
        path = self._new_folder(next(iter(columns_by_table)))
        partition_paths = {
            name: f"{path}/routed_to={name}" for name in columns_by_table
        }
        for name, columns in columns_by_table.items():
            self._add_folder(name, partition_paths[name], df.select(*columns))

        def write_partitions() -> DataFrame:
            write_parquet(df.withColumn("routed_to", destination), path, ["routed_to"])
            for partition_path in partition_paths.values():
                if not files.exists(self.store.spark, partition_path):
                    write_parquet(df.limit(0), partition_path)
            return self.store.spark.read.schema(df.schema).parquet(
                *partition_paths.values()
            )

        return self.start(write_partitions)

    def sort_out(
        self,
        df: DataFrame,
        is_accepted: Column,
        name: str,
        rejects_table: str,
        extra: Sequence[str],
    ) -> Future[DataFrame]:
        """Route accepted rows to ``name`` and the rest, with ``extra``, to ``rejects_table``."""
        columns_by_table = {name: df.drop(*extra).columns, rejects_table: df.columns}
        return self.route(
            df, F.when(is_accepted, name).otherwise(rejects_table), columns_by_table
        )

    def keep_as(self, name: str, source: str, where: str = ALL_ROWS_PREDICATE) -> None:
        """Create ``name`` as a shallow clone of ``source`` as it was before this transaction."""
        table = self.store.files_of(source)
        predicates_by_path = {
            path: (
                predicate
                if where == ALL_ROWS_PREDICATE
                else f"({predicate}) AND ({where})"
            )
            for path, predicate in table.folders.items()
        }
        self.draft.tables[name] = replace(deepcopy(table), folders=predicates_by_path)

    def truncate(self, definition: Table) -> None:
        """Truncate a table and reset it to the declared schema, for this transaction to reload."""
        types = {field.name: field.type for field in definition.fields}
        self.draft.tables[definition.name] = TableFiles(types, {})

    def define(self, definition: Table) -> None:
        """Save a table's definition."""
        self.draft.definitions[definition.name] = definition.to_dict()

    def forget(self, *names: str) -> None:
        """Drop tables from the manifest, to be rebuilt by this job or the next that needs them."""
        for name in names:
            self.draft.tables.pop(name, None)

    def start_over(self) -> None:
        """Reset all tables, definitions, sequences and stream checkpoints."""
        self.draft = Manifest(
            self.draft.version, self.draft.job, epoch=self.draft.version
        )

    def publish(self, namespace: str, *names: str) -> None:
        """Publish tables in the catalog as ``namespace.name``, kept current by later commits."""
        for name in names:
            if name not in self.draft.tables:
                self.keep_as(name, name)
            self.published.add((namespace, name))
        existing_names = self.draft.namespaces.get(namespace, [])
        self.draft.namespaces[namespace] = sorted({*existing_names, *names})

    def publish_view(self, namespace: str, name: str, query: str) -> None:
        """Save a view over published tables that persists across sessions."""
        self.draft.views.setdefault(namespace, {})[name] = query
        self.published.add((namespace, name))

    def report(self, **metrics: Any) -> None:
        """Record run metrics, such as the number of rows deleted, in the manifest."""
        self.draft.figures.update(metrics)

    def start(self, task: Callable[[], Any]) -> Future:
        """Submit a task to the thread pool. The commit waits for it and aborts if it fails."""
        future = self._pool.submit(inheritable_thread_target(self.store.spark)(task))
        self._started.append(future)
        return future

    def wait(self) -> None:
        """Wait for all tasks, raising the first error in submission order."""
        for future in self._started:
            future.result()

    def _new_folder(self, name: str) -> str:
        return f"{self.store.dir}/tables/{name}/{self.draft.version:06d}-{uuid4().hex[:12]}"

    def _add_folder(self, name: str, path: str, df: DataFrame) -> TableFiles:
        if name in RECORD_TABLES and name not in self.draft.tables:
            self.keep_as(name, name)
        table = self.draft.tables.setdefault(name, TableFiles(dict(df.dtypes), {}))
        table.folders[path] = ALL_ROWS_PREDICATE
        return table


def _read_table_files(spark: SparkSession, table: TableFiles) -> DataFrame:
    """Read a table's live rows. Directories with the same predicate and tombstones share a scan."""
    scan_paths: dict[tuple[str, int], list[str]] = {}
    for index, (path, predicate) in enumerate(table.folders.items()):
        prior_revisions = sum(cutoff <= index for cutoff in table.revisions.values())
        scan_paths.setdefault((predicate, prior_revisions), []).append(path)
    scan_dfs = {
        key: spark.read.schema(table.schema).parquet(*paths).filter(key[0])
        for key, paths in sorted(scan_paths.items())
    }
    if not table.revisions:
        return reduce(DataFrame.unionByName, scan_dfs.values())
    id_reader = spark.read.schema(f"`{table.id}` {table.types[table.id]}")
    tombstones = [
        id_reader.parquet(path).select(
            F.col(table.id).alias("_id"), F.lit(revision).alias("_revision")
        )
        for revision, path in enumerate(table.revisions)
    ]
    versioned_dfs = [
        df.withColumn("_since", F.lit(since)) for (_, since), df in scan_dfs.items()
    ]
    is_deleted = (F.col(table.id) == F.col("_id")) & (
        F.col("_since") <= F.col("_revision")
    )
    tombstones = F.broadcast(reduce(DataFrame.union, tombstones))
    return (
        reduce(DataFrame.union, versioned_dfs)
        .join(tombstones, is_deleted, "anti")
        .drop("_since")
    )


def _get_published_queries(manifest: Manifest) -> dict[tuple[str, str], str]:
    """Return the query for each published name, ordering tables before their dependent views."""
    table_queries = {
        (namespace, name): catalog.build_table_query(
            manifest.tables[name], manifest.row_filters.get(name, ALL_ROWS_PREDICATE)
        )
        for namespace, names in manifest.namespaces.items()
        for name in names
        if name in manifest.tables
    }
    views = manifest.views.items()
    return table_queries | {
        (namespace, name): query
        for namespace, queries in views
        for name, query in queries.items()
    }
