"""Incremental maintenance of the trusted tables: upserts, day-by-day refresh, resumable daily run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.times import parse_time, utc_date
from snapflow.operators import flatten, merge, versions
from snapflow.plans.zones import build_trusted, revision_history, survey_history
from snapflow.session import run_dir, stored, use_utc
from snapflow.sources import versioned
from snapflow.sources.files import append_parquet, overwrite_parquet, path_exists, read_snapshots
from snapflow.survey import REVISION_COLUMN_NAMES, REVISION_TABLE, SURVEY_COLUMN_NAMES, SURVEY_TABLE

# Ingest time splitting the history into the stored state and the new batch: 2024-07-01 UTC.
SPLIT_AT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _survey_order():
    return versions.version_order(SURVEY_COLUMN_NAMES)


def _merge_revisions(spark: SparkSession, state_dir: str, touched: DataFrame, revisions: DataFrame, buckets: int) -> None:
    """Give the ``touched`` survey ids the distinct revisions of their current versions."""
    merge.merge_children(spark, f"{state_dir}/surveys", f"{state_dir}/revisions", touched, revisions,
                         "id", "satisfaction_survey_id", versions.current_revisions, buckets)


def merge_batch(spark: SparkSession, state_dir: str, surveys: DataFrame, revisions: DataFrame,
                buckets: int = merge.DEFAULT_BUCKETS) -> None:
    """Merge one batch of flat survey versions and their revisions into the trusted tables.

    Every id of the batch gets the distinct revisions matching its current version, read back
    from the survey table. So a merge that stopped between the two tables can be repeated, even
    though the repeat changes no survey.
    """
    merge.upsert_latest(spark, f"{state_dir}/surveys", surveys, "id", _survey_order(), buckets)
    touched = stored(surveys.select("id").union(revisions.select("satisfaction_survey_id")).where("id is not null").distinct(), "touched-ids")
    _merge_revisions(spark, state_dir, touched, revisions, buckets)


def init_state(spark: SparkSession, state_dir: str, surveys: DataFrame, revisions: DataFrame,
               buckets: int = merge.DEFAULT_BUCKETS) -> None:
    """Create the trusted tables from a first batch (full resolution)."""
    current = versions.current_surveys(surveys)
    merge.write_bucketed(current, f"{state_dir}/surveys", "id", buckets)
    cur = merge.read_bucketed(spark, f"{state_dir}/surveys")
    merge.write_bucketed(versions.current_revisions(revisions, cur), f"{state_dir}/revisions",
                         "satisfaction_survey_id", buckets)


def upsert_current_surveys(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Merge the survey versions landed from ``split_at`` on into the current table built before it."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "upsert")
    hist = survey_history(spark, tables_dir)
    merge.write_bucketed(versions.current_surveys(hist.where(F.col("datalog") < F.lit(split_at))), f"{out}/surveys", "id")
    batch = hist.where(F.col("datalog") >= F.lit(split_at))
    merge.upsert_latest(spark, f"{out}/surveys", batch, "id", _survey_order())
    return merge.read_bucketed(spark, f"{out}/surveys").select(*SURVEY_COLUMN_NAMES)


def upsert_current_revisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Merge the later revisions into the current-revision table after the survey upsert."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "upsert-revisions")
    hist, revs = survey_history(spark, tables_dir), revision_history(spark, tables_dir)
    before = F.col("datalog") < F.lit(split_at)
    rev_before = F.col("satisfaction_survey_datalog") < F.lit(split_at)
    init_state(spark, out, hist.where(before), revs.where(rev_before))
    merge_batch(spark, out, hist.where(~before), revs.where(~rev_before))
    return merge.read_bucketed(spark, f"{out}/revisions").select(*REVISION_COLUMN_NAMES)


def stage_landing_by_day(snapshots: DataFrame, landing_dir: str) -> DataFrame:
    """The landing log laid out by UTC ingest day, so a run reads only its own day's files."""
    day = utc_date(parse_time("datalog"))
    return overwrite_parquet(snapshots.withColumn("ingest_date", day), landing_dir, partition_by=["ingest_date"])


def refresh_incrementally(spark: SparkSession, landing_dir: str, state_dir: str, days_per_run: int = 1,
                          buckets: int = merge.DEFAULT_BUCKETS) -> None:
    """Bring the trusted tables up to date with the load batches not processed yet.

    Each run reads only its days' partitions of the landing log plus the stored tables, merges
    the load batches not merged yet, and then appends these to the run log; a batch that lands
    later on a day already processed is merged by the next call. A stopped run is redone:
    merging the same rows again changes nothing.
    """
    log_path = f"{state_dir}/processed_batches"
    landing = spark.read.parquet(landing_dir)
    pending = landing.where("ingest_date is not null").select("ingest_date", "datalog").distinct()
    if path_exists(spark, log_path):
        pending = pending.join(spark.read.parquet(log_path), ["ingest_date", "datalog"], "left_anti")
    pending = stored(pending, "pending-batches")
    days = sorted(r[0] for r in pending.select("ingest_date").distinct().collect())
    for i in range(0, len(days), days_per_run):
        in_run = F.col("ingest_date").isin(days[i:i + days_per_run])
        batches = pending.where(in_run)
        batch = landing.where(in_run).join(batches, ["ingest_date", "datalog"], "left_semi").drop("ingest_date")
        surveys, revisions = flatten.flatten_surveys(batch), flatten.flatten_revisions(batch)
        if not path_exists(spark, f"{state_dir}/revisions/_SUCCESS"):  # also after a first run that stopped between the tables
            init_state(spark, state_dir, surveys, revisions, buckets)
        else:
            merge_batch(spark, state_dir, surveys, revisions, buckets)
        batches.write.mode("append").parquet(log_path)


def incremental_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        days_per_run: int = 30, buckets: int = 16) -> DataFrame:
    """Keep the trusted tables current by merging newly landed ingest days in turn.

    The landing log is laid out by ingest day and replayed in day order, ``days_per_run`` days
    per run (a daily schedule runs with one day; a catch-up over a long history groups days to
    save per-run overhead). Each run reads only its days plus the stored tables. Returns the
    trusted survey table after the last run; the result does not depend on how days are
    grouped into runs.
    """
    use_utc(spark)
    out = out_dir or run_dir(spark, "incremental")
    # Snapshots without a readable ingest time belong to no day; they are merged as one last run.
    snaps = read_snapshots(spark, tables_dir)
    landing = stage_landing_by_day(snaps, f"{out}/landing")
    refresh_incrementally(spark, f"{out}/landing", f"{out}/state", days_per_run, buckets)
    undated = landing.where(F.col("ingest_date").isNull()).drop("ingest_date")
    if undated.limit(1).count() > 0:
        merge_batch(spark, f"{out}/state", flatten.flatten_surveys(undated), flatten.flatten_revisions(undated), buckets)
    return merge.read_bucketed(spark, f"{out}/state/surveys").select(*SURVEY_COLUMN_NAMES)


STEPS = ("land", "raw", "trusted")


def run_daily(spark: SparkSession, landing_batch: DataFrame, root: str, run: str,
              source: str = "surveys") -> tuple[DataFrame, DataFrame]:
    """The daily run: land, raw rebuild, trusted rebuild, each step after the previous succeeded.

    Every step ends by writing its marker under the name ``run``, such as the day; a restarted run
    skips steps whose marker exists and resumes at the first unfinished one. The cursor of
    ``source`` is written after the batch has landed. Landing appends the batch with its original stamp (a
    replay only adds exact copies); raw and trusted are full rebuilds, and the trusted pair is
    written as a new version that becomes current in one step.
    """
    def done(step: str) -> bool:
        return path_exists(spark, f"{root}/_markers/{run}/{step}")

    def mark(step: str) -> None:
        spark.createDataFrame([(step,)], "step string").write.mode("overwrite").parquet(f"{root}/_markers/{run}/{step}")

    if not done("land"):
        append_parquet(landing_batch, f"{root}/landing")
        append_parquet(landing_batch.agg(F.max(utc_date(parse_time("datalog"))).alias("day")).select(
            F.lit(source).alias("source"), F.date_format("day", "yyyy-MM-dd").alias("last_process"),
            F.current_timestamp().alias("written_at")), f"{root}/control/cursor_log")
        mark("land")
    if not done("raw"):
        snaps = spark.read.parquet(f"{root}/landing")
        overwrite_parquet(flatten.flatten_surveys(snaps), f"{root}/raw/surveys")
        overwrite_parquet(flatten.flatten_revisions(snaps), f"{root}/raw/revisions")
        mark("raw")
    if not done("trusted"):
        folder = versioned.new_folder()
        build_trusted(spark.read.parquet(f"{root}/raw/surveys"), spark.read.parquet(f"{root}/raw/revisions"),
                      f"{root}/trusted/{folder}")
        versioned.commit(spark, f"{root}/trusted", f"{folder}/trusted")
        mark("trusted")
    current = versioned.version_folder(spark, f"{root}/trusted")
    return spark.read.parquet(f"{current}/{SURVEY_TABLE}"), spark.read.parquet(f"{current}/{REVISION_TABLE}")


def daily_run_resume(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily chain over the landing log, then run it again as a restart would.

    The second run finds every step finished and returns the same trusted pair; the returned
    survey table equals a full refresh over the landing log.
    """
    use_utc(spark)
    out = out_dir or run_dir(spark, "daily")
    snaps = read_snapshots(spark, tables_dir)
    run_daily(spark, snaps, out, "first")
    trusted, _ = run_daily(spark, snaps, out, "first")
    return trusted
