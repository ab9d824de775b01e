"""Tests for update and delete operators, validation checks and table definitions."""

import json

import pytest
from pyspark.sql import functions as F
from rollbook.operators.changes import (
    apply_defaults,
    delete_where,
    update_from,
    update_where,
)
from rollbook.operators.joins import lookup
from rollbook.schema.constraints import columns_of
from rollbook.schema.definition import Counter, Table
from rollbook.schema.university import APPROVALS, FULL_SCHEMA, STUDENTS
from rollbook.sources.inputs import create_dataframe
from tests.support.tables import NOW, values


@pytest.fixture
def rows(spark):
    return create_dataframe(
        spark, [(1, 10, 20), (2, None, 5), (3, 7, 1)], "id int, a int, b int"
    )


def test_update_where_reads_old_values_and_skips_rows_with_null_predicate(rows):
    swapped_df = update_where(rows, F.col("a") > 8, {"a": F.col("b"), "b": F.col("a")})
    assert values(swapped_df) == [(1, 20, 10), (2, None, 5), (3, 7, 1)]


def test_delete_where_keeps_rows_with_null_predicate(rows):
    assert values(delete_where(rows, F.col("a") > 8), "id") == [(2,), (3,)]


def test_update_from_can_set_null_and_exposes_old_value(spark, rows):
    source_df = create_dataframe(spark, [(1, None), (9, 4)], "id int, a int")
    updated_df = update_from(rows, source_df, ["id"])
    assert values(updated_df, "id", "a", "before.a") == [
        (1, None, 10),
        (2, None, None),
        (3, 7, None),
    ]


def test_update_from_fails_on_duplicate_source_keys(spark, rows):
    source_df = create_dataframe(spark, [(1, 3), (1, 4)], "id int, a int")
    with pytest.raises(Exception, match="repeats a value of id"):
        update_from(rows, source_df, ["id"]).collect()


def test_lookup_matches_null_keys_only_when_enabled(spark, rows):
    lookup_df = create_dataframe(
        spark, [(None, "none"), (7, "seven")], "a int, name string"
    )
    assert values(lookup(rows, lookup_df, ["a"], "inner"), "id") == [(3,)]
    assert values(lookup(rows, lookup_df, ["a"], "inner", nulls_match=True), "id") == [
        (2,),
        (3,),
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    filled_df = apply_defaults(
        create_dataframe(spark, [(None,)], "passed boolean"), APPROVALS, NOW
    )
    assert values(filled_df, "passed", "created_at", "passed_at") == [(None, NOW, None)]


@pytest.mark.parametrize("name", FULL_SCHEMA)
def test_table_definition_round_trips_through_json(name):
    assert (
        Table.from_dict(json.loads(json.dumps(FULL_SCHEMA[name].to_dict())))
        == FULL_SCHEMA[name]
    )


@pytest.mark.parametrize("column", ["last_name", "age", "email", "degree_id"])
def test_column_rename_updates_all_references(column):
    renamed = STUDENTS.with_column_renamed(column, "renamed")
    referenced_columns = [field.inputs for field in renamed.fields] + list(
        map(columns_of, renamed.constraints)
    )
    assert not any(column in names for names in referenced_columns)
    assert renamed.with_column_renamed("renamed", column) == STUDENTS


def test_invalid_definitions_are_rejected():
    with pytest.raises(ValueError, match="cannot rename"):
        STUDENTS.with_column_renamed("age", "email")
    with pytest.raises(ValueError, match="step"):
        Counter("stuck", step=0)
