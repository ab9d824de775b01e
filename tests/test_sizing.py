"""Task count must scale with input size to bound task size, regardless of shuffle partitions."""

import re

import pytest

from rollbook.operators import sizing
from rollbook.plans.registry.integrity import check_double_entries
from rollbook.plans.registry.loading import load_academic_tables
from rollbook.plans.registry.numbering import assign_identity
from tests.support.tables import make_activity, values

pytestmark = pytest.mark.usefixtures("spread_out")

NUM_ROWS = 3_000


@pytest.fixture
def busy(school, configure, monkeypatch):
    """Deliver one activity per sheet plus ten duplicates, with task size scaled down to match."""
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(sizing, "_FILE_BYTES_PER_TASK", 5_000)
    activities = [
        make_activity(n, n, "5", enrolment_id=1 + n % 50)
        for n in range(1, NUM_ROWS + 1)
    ]
    school.deliver(activities=activities + activities[:10])
    return school


def test_key_assignment_bounds_partition_size(busy, writes):
    keyed_df = busy.run(assign_identity)
    assert values(keyed_df, "activity_id", "new_id") == [
        (n, n) for n in range(1, NUM_ROWS + 1)
    ]
    assert (
        max(
            size
            for write in writes
            for size in write.sizes
            if "_slice" in write.columns
        )
        < 600
    )


def test_bulk_load_validation_bounds_task_size(busy, writes):
    counts_df = busy.run(load_academic_tables).filter("table_name = 'activities'")
    expected = [("loaded", 120), ("parent", NUM_ROWS - 120), ("repeat", 10)]
    assert values(counts_df, "outcome", "row_count") == expected
    (activities_write,) = (write for write in writes if "activity_id" in write.columns)
    assert max(activities_write.sizes) < NUM_ROWS / 3


def test_duplicate_check_scales_every_shuffle_with_input_size(busy, writes):
    busy.deliver(
        activities=[make_activity(NUM_ROWS + 1, 7, "5", activity_name="ESSAY ")]
    )
    assert values(busy.run(check_double_entries), "activity_id", "first_id") == [
        (NUM_ROWS + 1, 7)
    ]
    (write,) = writes
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z_]+", write.plan
    )
    assert len(partition_counts) == write.plan.count("Exchange")
    assert min(map(int, partition_counts)) >= 8
