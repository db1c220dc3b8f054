"""Reading every API account as a stream whose position is the account's date cursor.

The stream's clock gives one micro-batch after the other. Each asks the API for the next windows of
all accounts at once and publishes, in one step, the records received and every account's new
position. Positions thus live beside the stream's own progress and hold exactly what was received:
a stop or restart at any moment loses and repeats nothing. They are a table, so there can be any
number of accounts. A window that fails gives no rows and is asked for again by the next
micro-batch, and only its own account waits for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators import cursors
from snapflow.plans.accounts import first_cursors, window_outcomes
from snapflow.plans.loads import RUN_AT
from snapflow.session import remove_copies, run_dir, stored, use_utc, working_copies
from snapflow.sources import pages as api
from snapflow.sources import versioned
from snapflow.sources.files import read_table

RECORD_SCHEMA = "source string, date_from date, date_to date, page int, position int, id bigint, record string"
WINDOWS_PER_BATCH = 30

Answers = Callable[[DataFrame], DataFrame]


def positions(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """``(source, cursor)`` of every account: where the stream at ``root`` stands, else its first cursor in ``log``."""
    starts = first_cursors(log)
    if not versioned.version_numbers(spark, root):
        return starts
    reached = versioned.read_version(spark, root, "positions").withColumnRenamed("cursor", "reached")
    return starts.join(reached, "source", "full").select("source", F.coalesce("reached", "cursor").alias("cursor"))


def received_records(spark: SparkSession, root: str) -> DataFrame:
    """All records that the stream at ``root`` has published so far."""
    folders = [versioned.version_folder(spark, root, n) for n in versioned.version_numbers(spark, root)]
    if not folders:
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(*[f"{folder}/records" for folder in folders])


def _published_batch(spark: SparkSession, root: str) -> int:
    """Number of the last micro-batch that published anything; its folder is named for it."""
    return int(versioned.version_folder(spark, root).rsplit("-", 1)[1]) if versioned.version_numbers(spark, root) else -1


def load_batch(spark: SparkSession, root: str, batch: int, log: DataFrame, answers: Answers, today: dt.date, windows: int = WINDOWS_PER_BATCH) -> bool:
    """Publish the records of each account's next ``windows`` windows, up to its first failed one; returns whether any account moved on.

    A micro-batch that was published before a stop is not loaded again.
    """
    if batch <= _published_batch(spark, root):
        return True
    with working_copies() as copies:
        known = stored(positions(spark, root, log), "positions")
        due = stored(cursors.backfill_windows(known, today).where((F.col("date_from") < F.lit(today)) & (F.col("window_no") <= windows))
                     .select("source", *[F.date_format(c, "yyyy-MM-dd").alias(c) for c in ("date_from", "date_to")]), "due-windows")
        pages = answers(due)
        pages = pages.where((F.col("status") == api.OK) & api.body_records(F.col("body")).isNotNull())
        first = stored(api.first_successful_pages(pages), "first-pages")
        landed = stored(window_outcomes(due, first).where("landed"), "received-windows")
        moved = not landed.isEmpty()
        if moved:
            folder = f"{versioned.new_folder()}-{batch}"
            chosen = first.join(landed, api.WINDOW_KEY).where(first["page"] < F.col("last_page")).select("request_id")
            dates = [F.to_date(c).alias(c) for c in ("date_from", "date_to")]
            (api.unpack_pages(pages.join(chosen, "request_id", "left_semi"))
             .select("source", *dates, F.col("page").cast("int").alias("page"), "position", "id", "record").write.parquet(f"{root}/{folder}/records"))
            reached = landed.groupBy("source").agg(F.max(F.to_date("cursor_after")).alias("reached"))
            (known.join(reached, "source", "left").select("source", F.coalesce("reached", "cursor").alias("cursor"))
             .write.parquet(f"{root}/{folder}/positions"))
            versioned.commit(spark, root, folder)
    remove_copies(spark, copies)
    return moved


def run_account_stream(spark: SparkSession, root: str, log: DataFrame, answers: Answers, today: Callable[[], dt.date],
                       every: str | None = None, windows: int = WINDOWS_PER_BATCH) -> DataFrame:
    """Run the stream whose records, positions and progress are kept at ``root``; returns the records received.

    ``answers`` gives the API's responses to the windows it is handed; for the live API, pass
    :func:`snapflow.plans.accounts.api_answers`. With an interval
    ``every``, such as ``"10 minutes"``, the stream goes on until it is stopped; without one it ends
    once no account moves on.
    """
    idle = Event()

    def load(_: DataFrame, batch: int) -> None:
        if not idle.is_set() and not load_batch(spark, root, batch, log, answers, today(), windows) and every is None:
            idle.set()

    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    writer = clock.writeStream.option("checkpointLocation", f"{root}/_progress").foreachBatch(load)
    query = (writer.trigger(processingTime=every) if every else writer).start()
    try:
        while not idle.is_set() and not query.awaitTermination(1):
            pass
    finally:
        query.stop()
    return received_records(spark, root)


def stream_api_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, now: dt.datetime = RUN_AT) -> DataFrame:
    """Records of every account from its first cursor to today, streamed out of the recorded responses."""
    use_utc(spark)
    recorded = read_table(spark, tables_dir, "api_pages")
    return run_account_stream(spark, f"{out_dir or run_dir(spark, 'account-stream')}/accounts", read_table(spark, tables_dir, "cursor_log"),
                              lambda windows: recorded.join(windows, api.WINDOW_KEY, "left_semi"), lambda: cursors.today_at_offset(now))
