"""Incremental-load cursors and load windows.

The control table is append-only: one row ``(source, last_process, written_at)`` per finished
run. The cursor is the date the next window starts. Windows are ``span_days`` long, capped at
today, and consecutive windows share their boundary day, so records landing late on that day
are fetched again rather than missed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapflow.functions.times import parse_date

SPAN_DAYS = 5
SOURCE_OFFSET_HOURS = -3
INITIAL_DATE = "2024-01-01"


def today_at_offset(now: dt.datetime, offset_hours: int = SOURCE_OFFSET_HOURS) -> dt.date:
    """Calendar date of ``now`` (UTC) at the source's fixed offset, with no daylight saving."""
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (now + dt.timedelta(hours=offset_hours)).date()


def cursor_state(log: DataFrame) -> DataFrame:
    """Per source: current cursor (latest valid row by write time, ties by date), rows, invalid rows."""
    valid = parse_date(F.col("last_process"))
    latest = F.max(F.when(valid.isNotNull(), F.struct(F.col("written_at"), valid.alias("d"))))
    return log.groupBy("source").agg(
        latest["d"].alias("cursor"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid.isNull(), F.lit(1))).alias("n_invalid"),
    )


def _start(cursor: Column, initial_date: str) -> Column:
    return F.coalesce(cursor, F.to_date(F.lit(initial_date)))


def plan_windows(cursors: DataFrame, today: dt.date, span_days: int = SPAN_DAYS,
                 initial_date: str = INITIAL_DATE) -> DataFrame:
    """Each source's next window ``[start, min(start + span, today)]``; none when start is after today."""
    t = F.lit(today)
    start = _start(F.col("cursor"), initial_date)
    return (cursors.select("source", start.alias("date_from"))
            .where(F.col("date_from") <= t)
            .select("source", "date_from", F.least(F.date_add("date_from", span_days), t).alias("date_to")))


def backfill_windows(cursors: DataFrame, today: dt.date, span_days: int = SPAN_DAYS,
                     initial_date: str = INITIAL_DATE) -> DataFrame:
    """Every window from each source's cursor up to today, numbered from 1."""
    t = F.lit(today)
    start = _start(F.col("cursor"), initial_date)
    step = F.make_dt_interval(days=F.lit(span_days))
    base = cursors.select("source", start.alias("__s")).where(F.col("__s") <= t)
    exploded = base.select("source", F.posexplode(F.sequence(F.col("__s"), t, step)).alias("__k", "date_from"))
    return exploded.select(
        "source", (F.col("__k") + 1).cast("int").alias("window_no"), "date_from",
        F.least(F.date_add("date_from", span_days), t).alias("date_to"))


def advance_cursors(cursors: DataFrame, windows: DataFrame) -> DataFrame:
    """New cursor per source: the latest ``date_to`` reached before its first failed window.

    ``windows`` has ``(source, date_from, date_to, complete)``. Those that end after the old cursor count,
    in the order of their dates; without one, the cursor stays. Sources of either input appear once.
    """
    c = cursors.select("source", F.col("cursor").alias("old_cursor"))
    ahead = windows.join(c, "source", "left").where(F.col("old_cursor").isNull() | (F.col("date_to") > F.col("old_cursor")))
    place = F.struct("date_from", "date_to")
    failed = F.min(F.when(~F.col("complete"), place)).over(Window.partitionBy("source"))
    best = (ahead.withColumn("failed", failed).where(F.col("failed").isNull() | (place < F.col("failed")))
            .groupBy("source").agg(F.max("date_to").alias("best")))
    sources = c.select("source").union(windows.select("source")).distinct()
    new = F.coalesce("best", "old_cursor")
    return sources.join(c, "source", "left").join(best, "source", "left").select(
        "source", "old_cursor", new.alias("new_cursor"), (~F.col("old_cursor").eqNullSafe(new)).alias("advanced"))
