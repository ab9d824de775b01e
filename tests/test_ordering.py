"""Compare order-dependent operators with window functions when one key holds half the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook.operators import ordering
from tests.support.tables import values

pytestmark = pytest.mark.usefixtures("spread_out")


def ordered_key_window():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture
def rows(spark):
    return spark.range(600, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 5 ELSE nullif(id % 11, 3) END AS key",
        "nullif(id * 7 % 5, 0) AS time",
        "nullif(id * 13 % 17 - 3, 1) AS amount",
    )


@pytest.mark.parametrize("partitions", ["1", "7", "50"])
def test_row_numbers_do_not_depend_on_partitioning(rows, configure, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    numbered = ordering.number_rows(rows, ["time", "id"])
    sorted_ids = [row_id for _, row_id in values(rows, "time", "id")]
    assert numbered.size == 600
    assert values(numbered.rows, ordering.POSITION, "id") == list(enumerate(sorted_ids))


def test_rank_in_group(rows):
    ranked_df = ordering.rank_in_group(rows, ["key"], ["time", "id"], "rank", "size")
    group_size = F.count("*").over(Window.partitionBy("key"))
    expected = values(rows, "id", F.row_number().over(ordered_key_window()), group_size)
    assert values(ranked_df, "id", "rank", "size") == expected


def test_running_totals_carry_across_partitions(rows, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    aggregations = {"sum": (F.sum, F.col("amount")), "max": (F.max, F.col("amount"))}
    result_df = ordering.with_preceding_totals(
        rows, ["key"], ["time", "id"], aggregations
    )
    preceding_window = ordered_key_window().rowsBetween(Window.unboundedPreceding, -1)
    expected = values(
        rows,
        "id",
        F.sum("amount").over(preceding_window),
        F.max("amount").over(preceding_window),
    )
    assert values(result_df, "id", "sum", "max") == expected


def test_next_row_is_found_across_partitions(rows, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    result_df = ordering.with_next_row(rows, ["key"], ["time", "id"], ["amount"])
    expected = values(
        rows,
        "id",
        F.lead("id").over(ordered_key_window()),
        F.lead("amount").over(ordered_key_window()),
    )
    assert values(result_df, "id", "next.id", "next.amount") == expected


def test_latest_per_group(rows):
    expected_df = rows.withColumn(
        "next", F.lead("id").over(ordered_key_window())
    ).filter("next IS NULL")
    result_df = ordering.latest_per_group(rows, ["key"], ["time", "id"], ["amount"])
    assert values(result_df) == values(expected_df, "key", "time", "id", "amount")


def test_count_above(rows):
    result_df = ordering.count_above(
        rows, F.col("time"), rows, F.col("amount"), ["key"], "above"
    )
    keyed_amounts = values(rows.dropna(subset=["key", "amount"]), "key", "amount")
    for key, time, above_count in values(result_df, "key", "time", "above"):
        assert above_count == sum(
            k == key and time is not None and amount > time
            for k, amount in keyed_amounts
        )
