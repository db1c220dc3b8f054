"""Incremental load jobs: cursors, windows, API pages, landing and the chain to trusted tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators import cursors
from snapflow.plans.landing_lines import parse_lines
from snapflow.plans.zones import refresh_from_snapshots
from snapflow.session import run_dir, use_utc
from snapflow.sources import pages as api
from snapflow.sources.api import paged_source
from snapflow.sources.files import append_parquet, append_text, overwrite_parquet, path_exists, read_table
from snapflow.sources.landing import value_kind, widest_kind

# Clock of the scheduled run the planning jobs reproduce: 2025-01-10 12:00 UTC.
RUN_AT = dt.datetime(2025, 1, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def _cursor_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "cursor_log")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "api_pages")


def cursor_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current incremental-load cursor of every API account, with row and invalid-row counts."""
    return cursors.cursor_state(_cursor_log(spark, tables_dir))


def plan_windows(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_AT) -> DataFrame:
    """Each account's next load window from its cursor."""
    state = cursors.cursor_state(_cursor_log(spark, tables_dir))
    return cursors.plan_windows(state, cursors.today_at_offset(now))


def backfill_windows(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_AT) -> DataFrame:
    """Every window needed to bring each account from its cursor up to today."""
    state = cursors.cursor_state(_cursor_log(spark, tables_dir))
    return cursors.backfill_windows(state, cursors.today_at_offset(now))


def _windows(page_counts: DataFrame) -> DataFrame:
    """Requested windows with their dates, and whether each was paged to its end."""
    return page_counts.select("source", F.to_date("date_from").alias("date_from"), F.to_date("date_to").alias("date_to"), "complete")


def advance_cursor(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   now: dt.datetime = RUN_AT) -> DataFrame:
    """Advance each account's cursor past its completely landed windows.

    The control table stays append-only: a copy of it is written under the run folder and one
    row per advanced account is appended, earlier rows untouched.
    """
    out = out_dir or run_dir(spark, "cursor")
    log = _cursor_log(spark, tables_dir)
    moved = cursors.advance_cursors(cursors.cursor_state(log), _windows(page_counts(spark, tables_dir)))
    moved = overwrite_parquet(moved, f"{out}/staging/advanced")
    log_path = f"{out}/control/cursor_log"
    overwrite_parquet(log, log_path)
    appended = moved.where(F.col("advanced")).select(
        "source", F.date_format("new_cursor", "yyyy-MM-dd").alias("last_process"),
        F.lit(now).cast("timestamp").alias("written_at"))
    append_parquet(appended, log_path)
    return moved


def unpack_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every successful page body."""
    return api.unpack_pages(_pages(spark, tables_dir))


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures, pages, records and completeness per requested window."""
    return api.page_counts(_pages(spark, tables_dir))


def land_pages(pages: DataFrame, landing_dir: str, control_dir: str, now: dt.datetime,
               cursor_log: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Append the records of complete windows to the landing log, then advance the cursors.

    Landed lines go to ``landing_dir`` as JSON Lines partitioned by UTC ingest day; the cursor
    rows are appended only after the landing append succeeded, so a stop between the two
    re-lands the same window with the same stamp (at-least-once, absorbed downstream).
    ``cursor_log`` holds the cursors so far. The staged records and the load report go to
    ``work_dir`` (``control_dir`` by default). Returns the landed records read back from the staged copy.
    """
    work_dir = work_dir or control_dir
    landed = api.land_windows(pages)
    staged = overwrite_parquet(landed, f"{work_dir}/staging/landed_records")
    append_text(staged.select(F.col("record").alias("value"),
                              F.date_format("datalog", "yyyy-MM-dd").alias("ingest_date")),
                landing_dir, partition_by=["ingest_date"])
    report = overwrite_parquet(api.page_counts(pages), f"{work_dir}/load_report")
    moved = cursors.advance_cursors(cursors.cursor_state(cursor_log), _windows(report)).where("advanced")
    advanced = moved.select("source", F.date_format("new_cursor", "yyyy-MM-dd").alias("last_process"), F.lit(now).cast("timestamp").alias("written_at"))
    append_parquet(advanced, f"{control_dir}/cursor_log")
    return staged


def land_increment(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   now: dt.datetime = RUN_AT) -> DataFrame:
    """Land the records of every complete API window into the landing log, then advance cursors.

    Incomplete windows land nothing and leave their account's cursor where it was; the load
    report beside the control table lists requests and records per window.
    """
    use_utc(spark)
    out = out_dir or run_dir(spark, "land")
    return land_pages(_pages(spark, tables_dir), f"{out}/landing", f"{out}/control", now, _cursor_log(spark, tables_dir))


def load_from_api(spark: SparkSession, url: str, source: str, root: str, now: dt.datetime,
                  **options: str) -> DataFrame | None:
    """One scheduled load of the API account ``source``: its next window is fetched, landed and ticked off.

    The window starts at the account's cursor in ``root/control/cursor_log``. All responses are
    stored in a folder of this run before anything is landed, so the API is read once. A day that
    cannot be paged to its end fails the load: nothing is landed and the cursor stays where it
    was. ``options`` are those of :func:`snapflow.sources.api.paged_source`. Returns the landed
    records, or None when the cursor lies after today.
    """
    use_utc(spark)
    control = f"{root}/control"
    log = spark.createDataFrame([(source, None, None)], "source string, last_process string, written_at timestamp")
    if path_exists(spark, f"{control}/cursor_log"):
        log = log.unionByName(spark.read.parquet(f"{control}/cursor_log"))
    state = cursors.cursor_state(log.where(F.col("source") == source))
    window = cursors.plan_windows(state, cursors.today_at_offset(now)).first()  # one account has one next window
    if window is None:
        return None
    run = f"{root}/runs/{source}-{window.date_from}-{uuid.uuid4().hex[:12]}"
    fetched = paged_source(spark, url, source, str(window.date_from), str(window.date_to), **options)
    pages = overwrite_parquet(fetched.withColumn("request_id", F.monotonically_increasing_id()), f"{run}/pages")
    return land_pages(pages, f"{root}/landing", control, now, log, run)


def pages_to_trusted(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     now: dt.datetime = RUN_AT) -> DataFrame:
    """API pages -> landing log -> raw zone -> trusted zone; returns the trusted survey table."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "pages-to-trusted")
    land_pages(_pages(spark, tables_dir), f"{out}/landing", f"{out}/control", now, _cursor_log(spark, tables_dir))
    lines = spark.read.text(f"{out}/landing").select(F.col("value").alias("line"))
    snapshots = overwrite_parquet(parse_lines(lines, keep=()), f"{out}/staging/snapshots")
    trusted, _ = refresh_from_snapshots(snapshots, out, publish=False)
    return trusted


def union_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All page records as one table whose columns are the union of the members seen.

    A first pass computes each member's widest kind (a small set of names, the only thing
    brought to the driver); the second pass reads every member at that kind. Nested members
    stay VARIANT values.
    """
    pages = _pages(spark, tables_dir).where(F.col("status") == api.OK)
    recs = pages.select(F.explode(api.body_records(F.col("body"))).alias("__rec"))
    members = recs.select(F.explode(F.try_variant_get(F.col("__rec"), "$", "map<string, variant>")).alias("m", "v"))
    kinds = members.groupBy("m").agg(F.collect_set(value_kind(F.col("v"))).alias("k")).select(
        "m", widest_kind(F.col("k")).alias("kind"))
    schema = {r["m"]: r["kind"] for r in kinds.collect()}
    return api.union_records(recs, schema)


def cursor_lag(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_AT) -> DataFrame:
    """Per API account: days from its cursor to today and the number of windows still to land."""
    state = cursors.cursor_state(_cursor_log(spark, tables_dir))
    today = cursors.today_at_offset(now)
    windows = cursors.backfill_windows(state, today).groupBy("source").agg(F.count(F.lit(1)).alias("windows_to_land"))
    start = F.coalesce(F.col("cursor"), F.to_date(F.lit(cursors.INITIAL_DATE)))
    lag = state.select("source", "cursor", F.datediff(F.lit(today), start).alias("days_behind"))
    return (lag.join(windows, "source", "left")
            .select("source", "cursor", "days_behind", F.coalesce("windows_to_land", F.lit(0)).alias("windows_to_land")))
