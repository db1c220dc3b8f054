"""The daily run: stopped at each step, repeated, and followed by a second day."""

import pytest
from pyspark.sql import functions as F

from snapflow.operators import flatten, versions
from snapflow.plans import merges
from snapflow.sources.files import read_snapshots
from tests.conftest import data_dir, same_rows


def test_stopped_runs_resume_and_later_days_land(spark, tmp, monkeypatch):
    snapshots = read_snapshots(spark, data_dir("odd"))
    early = F.coalesce(F.col("datalog") < "2024-07-01", F.lit(True))
    first, second = snapshots.where(early), snapshots.where(~early)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    for step in ("overwrite_parquet", "build_trusted"):  # before the raw rebuild, then before the trusted one
        with monkeypatch.context() as patch:
            patch.setattr(merges, step, stopped)
            with pytest.raises(RuntimeError, match="stopped"):
                merges.run_daily(spark, first, tmp, "day-1")
    surveys, _ = merges.run_daily(spark, first, tmp, "day-1")
    assert spark.read.parquet(f"{tmp}/landing").count() == first.count()
    assert same_rows(surveys, versions.current_surveys(flatten.flatten_surveys(first)))
    surveys, _ = merges.run_daily(spark, second, tmp, "day-2")
    assert same_rows(surveys, versions.current_surveys(flatten.flatten_surveys(snapshots)))
    assert spark.read.parquet(f"{tmp}/control/cursor_log").count() == 2
