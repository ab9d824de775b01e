"""Tests for the command-line interface."""

from rollbook.cli import main
from tests.support.tables import NOW, make_activity, values


def test_cli_runs_job_and_writes_store_and_result(spark, school, tmp_path):
    school.deliver(activities=[make_activity(1, 2, "70.00")])
    path_args = ["--input", school.input_dir, "--store", school.store_dir]
    main(
        [
            "close_term",
            *path_args,
            "--result",
            str(tmp_path / "result"),
            "--now",
            "2024-07-01",
        ]
    )

    assert values(spark.read.parquet(str(tmp_path / "result")))[-1] == (2, 2, 6, 6)
    assert school.rows("approvals", "passed_at") == [(None,), (NOW,)]
