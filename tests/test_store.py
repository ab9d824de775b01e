"""Tests for store commits, key sequences, schema migrations and scratch tables."""

from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rollbook.operators.ordering import number_rows
from rollbook.schema.constraints import NotNull, Unique
from rollbook.schema.definition import Field
from rollbook.sources import files
from rollbook.sources.inputs import create_dataframe
from rollbook.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from rollbook.store.keys import insert, init_sequences
from rollbook.store.migration import Migration
from tests.support.tables import JobHarness, values


def add_degree(txn, name):
    degree_df = create_dataframe(txn.store.spark, [(name,)], "degree_name string")
    insert(txn, "degrees", number_rows(degree_df, ["degree_name"]))


def test_append_reuses_existing_files_and_preserves_reader_snapshot(campus):
    campus.deliver(degrees=[(7, "Law")])
    snapshot_df = campus.store.table("degrees")
    with campus.store.change("add") as txn:
        add_degree(txn, "Art")
    assert campus.rows("degrees") == [(7, "Law"), (8, "Art")]
    assert values(snapshot_df) == [(7, "Law")]
    assert set(snapshot_df.inputFiles()) < set(
        campus.store.table("degrees").inputFiles()
    )


def test_failed_write_rolls_back_transaction(spark, campus):
    with pytest.raises(Exception, match="no space"), campus.store.change("add") as txn:
        add_degree(txn, "Art")
        txn.replace("other", spark.range(1).filter(F.raise_error("no space").isNull()))
    assert campus.rows("degrees") == []
    assert campus.store.manifest.next_values == {}


def test_commit_from_stale_snapshot_fails(campus):
    stale_store = campus.store
    with campus.store.change("first") as txn:
        add_degree(txn, "Art")
    with pytest.raises(FileExistsError), stale_store.change("second") as txn:
        add_degree(txn, "Law")
    assert campus.rows("degrees") == [(1, "Art")]


def test_store_loads_latest_manifest(campus):
    for version in range(1, 11):
        with campus.store.change("count") as txn:
            txn.report(run=version)
        assert campus.store.manifest.figures == {"run": version}


def test_deleted_key_is_not_reused(campus):
    campus.deliver(degrees=[(1, "Law"), (2, "Art")])
    with campus.store.change("delete") as txn:
        init_sequences(txn, "degrees")
        txn.replace("degrees", txn.store.table("degrees").filter("degree_id = 1"))
    with campus.store.change("add") as txn:
        add_degree(txn, "Music")
    assert campus.rows("degrees") == [(1, "Law"), (3, "Music")]


def test_published_view_reflects_later_commits(spark, tmp_path):
    campus = JobHarness(spark, tmp_path / "the dean's files")
    campus.deliver(degrees=[(1, "Law")])
    with campus.store.change("publish") as txn:
        txn.publish("followed", "degrees")
    with campus.store.change("add") as txn:
        add_degree(txn, "Art")
    assert values(spark.table("spark_catalog.followed.degrees")) == [
        (1, "Law"),
        (2, "Art"),
    ]

    spark.sql("DROP VIEW followed.degrees")
    campus.store.register_names()
    assert spark.table("followed.degrees").count() == 2


def test_column_default_applies_to_existing_rows_only_with_backfill(campus):
    campus.deliver(degrees=[(1, "Law")])
    with campus.store.change("migrate") as txn:
        migration = Migration(txn, "degrees")
        migration.add_column(Field("years", "int", default="4"), backfill=True)
        migration.add_column(Field("seats", "int", default="90"))
        migration.save(NotNull("years"))
    with campus.store.change("add") as txn:
        add_degree(txn, "Art")
    assert campus.rows("degrees") == [(1, "Law", 4, None), (2, "Art", 4, 90)]


def test_migration_rolls_back_on_constraint_violation(campus):
    campus.deliver(degrees=[(1, "Law"), (2, "Art")])
    with pytest.raises(ValueError, match="do not satisfy"), campus.store.change(
        "m"
    ) as txn:
        migration = Migration(txn, "degrees")
        migration.add_column(Field("years", "int", default="4"), backfill=True)
        migration.save(Unique(("years",)))
    assert campus.store.manifest.version == 0


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = urlparse(get_checkpoint_dir(spark)).path
    scratch_files = materialize(spark.range(3)).inputFiles()
    assert all(urlparse(path).path.startswith(checkpoint_dir) for path in scratch_files)


def test_scratch_scope_deletes_only_its_own_tables(spark, campus):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark), campus.store.change("step") as txn:
        scoped_files = (
            txn.start(lambda: materialize(spark.range(3))).result().inputFiles()
        )
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_upserts_and_deletes_are_visible_in_view_and_compacted(
    spark, campus, monkeypatch
):
    monkeypatch.setattr("rollbook.store.tables._MAX_REVISIONS", 3)
    campus.deliver(degrees=[(1, "Law"), (2, "Art")])
    names_by_id = {1: "Law", 2: "Art"}
    for degree_id, name in [
        (1, "Music"),
        (2, None),
        (1, "Dance"),
        (2, "Drama"),
        (3, "Film"),
    ]:
        df = create_dataframe(
            spark, [(degree_id, name)], "degree_id bigint, degree_name string"
        )
        with campus.store.change("revise") as txn:
            txn.publish("revised", "degrees")
            (txn.upsert if name else txn.remove)("degrees", df)
        names_by_id[degree_id] = name
        expected = sorted(row for row in names_by_id.items() if row[1])
        assert (
            campus.rows("degrees") == values(spark.table("revised.degrees")) == expected
        )
    assert len(campus.store.files_of("degrees").revisions) == 1
