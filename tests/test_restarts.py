"""Loads that stop half-way, land late or fail in the middle leave the right tables and cursors."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from snapflow.operators import flatten, merge, versions
from snapflow.plans import loads, merges
from snapflow.sources.files import read_snapshots
from tests.conftest import data_dir, same_rows


def assert_rebuilt(spark, state, snapshots):
    surveys = versions.current_surveys(flatten.flatten_surveys(snapshots))
    assert same_rows(merge.read_bucketed(spark, f"{state}/surveys").select(*surveys.columns), surveys)
    revisions = versions.current_revisions(flatten.flatten_revisions(snapshots), surveys)
    assert same_rows(merge.read_bucketed(spark, f"{state}/revisions").select(*revisions.columns), revisions)


def test_merges_stopped_between_tables_and_late_batches(spark, tmp, monkeypatch):
    snaps = read_snapshots(spark, data_dir("odd"))
    day = F.when(F.col("datalog") < "2024-07", F.lit(dt.date(2024, 7, 1))).otherwise(F.lit(dt.date(2024, 7, 2)))
    dated = snaps.withColumn("ingest_date", day)
    late = F.pmod(F.xxhash64("datalog"), 5) == 0  # whole load batches that land after their day was processed

    def stopped(*args):
        raise RuntimeError("stopped")

    def run_twice(name):
        with monkeypatch.context() as m:
            m.setattr(merges, name, stopped)
            with pytest.raises(RuntimeError):
                merges.refresh_incrementally(spark, f"{tmp}/landing", f"{tmp}/state", 2, buckets=2)
        merges.refresh_incrementally(spark, f"{tmp}/landing", f"{tmp}/state", 2, buckets=2)

    dated.where(~late).write.partitionBy("ingest_date").parquet(f"{tmp}/landing")
    with monkeypatch.context() as m:
        m.setattr(merges.versions, "current_revisions", stopped)
        with pytest.raises(RuntimeError):
            merges.refresh_incrementally(spark, f"{tmp}/landing", f"{tmp}/state", 2, buckets=2)
    merges.refresh_incrementally(spark, f"{tmp}/landing", f"{tmp}/state", 2, buckets=2)
    assert_rebuilt(spark, f"{tmp}/state", snaps.where(~late))
    dated.where(late).write.mode("append").partitionBy("ingest_date").parquet(f"{tmp}/landing")
    run_twice("_merge_revisions")
    assert_rebuilt(spark, f"{tmp}/state", snaps)


def test_cursor_stops_at_a_failed_window_and_never_moves_back(spark, tmp):
    at = dt.datetime(2024, 2, 1)
    page = lambda source, day, n, records: (source, f"2024-01-{day:02}", f"2024-01-{day + 5:02}", n, 200, at, json.dumps({"records": records, "page": n}))
    rows = []
    for source, failing in (("a", 6), ("b", None), ("c", 1), ("ahead", None)):
        for day in (1, 6, 11):
            rows.append(page(source, day, 1, [{"id": day}]))
            if day != failing:
                rows.append(page(source, day, 2, []))
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "request_id long, source string, date_from string, date_to string, page int, status int, fetched_at timestamp, body string")
    log = spark.createDataFrame([("ahead", "2024-01-20", at)], "source string, last_process string, written_at timestamp")
    loads.land_pages(pages, f"{tmp}/landing", f"{tmp}/control", at, log)
    moved = {r.source: r.last_process for r in spark.read.parquet(f"{tmp}/control/cursor_log").collect()}
    assert moved == {"a": "2024-01-06", "b": "2024-01-16"}
