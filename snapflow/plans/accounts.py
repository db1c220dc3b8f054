"""Loading every API account from its cursor to today.

Each window of an account starts where the one before ended, so a failed window ends the
account's load. All windows can still be planned and fetched at once, as they are known in
advance; the ones behind an account's first failure are dropped before anything is landed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.functions.times import parse_date
from snapflow.operators import cursors
from snapflow.plans.loads import RUN_AT
from snapflow.session import run_dir, stored, use_utc
from snapflow.sources import pages as api
from snapflow.sources.api import fetch_windows
from snapflow.sources.files import append_parquet, append_text, overwrite_parquet, path_exists, read_table


def first_cursors(log: DataFrame) -> DataFrame:
    """``(source, cursor)``: the earliest valid cursor of every account, null without one."""
    return log.groupBy("source").agg(F.min(parse_date("last_process")).alias("cursor"))


def window_outcomes(windows: DataFrame, first_pages: DataFrame, max_pages: int = api.MAX_PAGES) -> DataFrame:
    """What became of each of ``windows``, up to the first failed one of its account.

    Adds ``last_page``, the empty page that ended the window, ``n_records`` landed, ``landed``,
    ``cursor_after`` and ``reason``, which says why a window failed. ``first_pages`` is the table of
    :func:`snapflow.sources.pages.first_successful_pages`.
    """
    seen = windows.join(api.window_completion(first_pages, max_pages), api.WINDOW_KEY, "left")
    failed = F.min(F.when(F.col("last_page").isNull(), F.col("date_from"))).over(Window.partitionBy("source"))
    landed = F.col("last_page").isNotNull()
    missing = F.coalesce("gapless_pages", F.lit(0)) + 1
    reason = (F.when(missing > max_pages, F.concat(F.lit("page "), F.lit(str(max_pages)), F.lit(" still has records")))
              .otherwise(F.concat(F.lit("page "), missing.cast("string"), F.lit(" has no answer"))))
    return (seen.withColumn("failed", failed).where(F.col("failed").isNull() | (F.col("date_from") <= F.col("failed")))
            .select(*api.WINDOW_KEY, "last_page", F.when(landed, F.col("records_before")).otherwise(0).alias("n_records"), landed.alias("landed"),
                    F.when(landed, F.col("date_to")).otherwise(F.col("date_from")).alias("cursor_after"), F.when(~landed, reason).alias("reason")))


def load_accounts(spark: SparkSession, log: DataFrame, answers: Callable[[DataFrame], DataFrame], root: str, now: dt.datetime) -> DataFrame:
    """Load every account of the cursor log ``log`` up to the day of ``now``; returns :func:`window_outcomes`.

    An account goes on from its cursor in ``root/control/cursor_log``, or from its first one in ``log``
    if it has none there yet. ``answers`` gives the API's responses to the planned windows. Records
    go to ``root/landing`` with one ingest stamp per window; the outcomes, reasons included, are
    stored in a folder of this run, and the cursors are written last. So a load that stops may
    land a window again, with the same stamp, but never skips one.
    """
    use_utc(spark)
    control = f"{root}/control/cursor_log"
    starts = first_cursors(log)
    if path_exists(spark, control):
        known = cursors.cursor_state(spark.read.parquet(control)).select("source", F.col("cursor").alias("reached"))
        starts = starts.join(known, "source", "left").select("source", F.coalesce("reached", "cursor").alias("cursor"))
    today = cursors.today_at_offset(now)
    planned = stored(cursors.backfill_windows(starts, today).where(F.col("date_from") < F.lit(today))
                     .select("source", *[F.date_format(c, "yyyy-MM-dd").alias(c) for c in ("date_from", "date_to")]), "planned-windows")
    pages = answers(planned)
    pages = pages.where((F.col("status") == api.OK) & api.body_records(F.col("body")).isNotNull())
    first = stored(api.first_successful_pages(pages), "first-pages")
    report = overwrite_parquet(window_outcomes(planned, first), f"{run_dir(spark, 'accounts')}/load_report")
    landed = api.landed_records(pages, first, report.where("landed"))
    append_text(landed.select(F.col("record").alias("value"), F.date_format("datalog", "yyyy-MM-dd").alias("ingest_date")),
                f"{root}/landing", partition_by=["ingest_date"])
    append_parquet(report.where("landed").groupBy("source").agg(F.max("cursor_after").alias("last_process"))
                   .withColumn("written_at", F.lit(now).cast("timestamp")), control)
    return report


def api_answers(url: str, **options: str) -> Callable[[DataFrame], DataFrame]:
    """A function that fetches the responses to the windows it is given from the API at ``url``.

    ``options`` are those of :func:`snapflow.sources.api.fetch_windows`. The responses are stored before
    anything is landed, so each window is fetched once.
    """
    return lambda windows: stored(fetch_windows(windows, url, **options).withColumn("request_id", F.monotonically_increasing_id()), "responses")


def load_accounts_from_api(spark: SparkSession, url: str, log: DataFrame, root: str, now: dt.datetime, **options: str) -> DataFrame:
    """:func:`load_accounts` with responses fetched by :func:`api_answers`."""
    return load_accounts(spark, log, api_answers(url, **options), root, now)


def load_api_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, now: dt.datetime = RUN_AT) -> DataFrame:
    """Load every account from its first cursor to today out of the recorded responses; one row per window requested."""
    report = load_accounts(spark, read_table(spark, tables_dir, "cursor_log"), lambda windows: read_table(spark, tables_dir, "api_pages"),
                           out_dir or run_dir(spark, "accounts"), now)
    dates = [F.to_date(c).alias(c) for c in ("date_from", "date_to")]
    return report.select("source", *dates, "n_records", "landed", F.to_date("cursor_after").alias("cursor_after"))
