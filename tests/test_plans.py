"""Tests for the query plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup, join_many_to_many
from rollbook.operators.ordering import rank_in_group, with_next_row
from rollbook.plans.academic.scores import compute_sheet_points
from rollbook.plans.inbox import get_distinct_requests
from rollbook.plans.reports.predictions import build_sheet_examples
from rollbook.sources.inputs import read_input
from tests.support.sessions import get_physical_plan
from tests.support.tables import to_multiset

pytestmark = pytest.mark.usefixtures("spread_out")

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with half its rows on one key, and lower the AQE thresholds to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 997) AS key"
    )


def get_largest_partition_fraction(df):
    partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    return max(size for _, size, _ in partition_sizes_df.collect()) / NUM_ROWS


def test_lookup_against_aggregate_splits_skewed_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert get_largest_partition_fraction(skewed.join(counts_df, "key", "left")) > 0.5
    assert get_largest_partition_fraction(lookup(skewed, counts_df, ["key"])) < 0.15


def test_many_to_many_join_returns_all_pairs_and_splits_skewed_key(skewed):
    left_df = skewed.filter("id < 40").toDF("left_id", "key")
    right_df = skewed.filter("id < 6000")
    joined_df = join_many_to_many(left_df, right_df, ["key"], block=50)
    assert to_multiset(joined_df.select("left_id", "id").collect()) == to_multiset(
        left_df.join(right_df, "key").select("left_id", "id").collect()
    )
    assert get_largest_partition_fraction(joined_df) < 0.25


def test_ordering_operators_split_skewed_group(skewed):
    assert get_largest_partition_fraction(with_next_row(skewed, ["key"], ["id"])) < 0.25
    assert (
        get_largest_partition_fraction(
            rank_in_group(skewed, ["key"], ["id"], "rank", "size")
        )
        < 0.25
    )


def test_activities_scan_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_physical_plan(
        compute_sheet_points(read_input(spark, sample_dir, "activities"))
    )
    assert (
        "ReadSchema: struct<activity_id:bigint,score:decimal(4,2),sheet_id:bigint>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(score), IsNotNull(sheet_id)]" in plan


def test_action_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(
        get_distinct_requests(read_input(spark, sample_dir, "change_requests"), "enrol")
    )
    assert "EqualTo(action,enrol)" in plan
    assert "person" not in plan


def test_early_scores_are_limited_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        build_sheet_examples(read_input(spark, sample_dir, "activities"))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
