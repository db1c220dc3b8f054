"""Jobs over a survey's version history: change log, type-2 history and point-in-time state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.operators import skew, versions
from snapflow.plans.zones import survey_history
from snapflow.session import checkpoint_root, use_utc

# Answer fields whose changes the change log reports, in reporting order.
TRACKED_FIELDS = ["rating_value", "rating_comment", "reversed",
                  "rating_motives_negative_description", "rating_motives_positive_description"]

# Ingest time of the reconstructed past state: 2024-07-01 00:00 UTC.
AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def change_log(hist: DataFrame, partitions: int | None = None) -> DataFrame:
    """Tracked answer fields that changed between consecutive distinct versions of each id.

    With ``partitions`` the previous version is found on range partitions of (id, version
    order), which keeps an id with very many versions from landing in one task; without it a
    plain per-id window is used.
    """
    hist = versions.drop_exact_duplicates(hist).where(F.col("id").isNotNull())
    order = versions.oldest_first_order(hist.columns)
    cols = ["datalog", *TRACKED_FIELDS]
    if partitions:
        prev = skew.with_previous(hist, "id", order, cols, partitions)
        first = F.col("__is_first")
    else:
        w = Window.partitionBy("id").orderBy(*order)
        prev = hist.select("*", *[F.lag(c).over(w).alias("prev_" + c) for c in cols],
                           (F.row_number().over(w) == 1).alias("__is_first"))
        first = F.col("__is_first")
    flags = [F.when(~F.col(c).eqNullSafe(F.col("prev_" + c)), F.lit(c)) for c in TRACKED_FIELDS]
    log = prev.select("id", "datalog", "prev_datalog", first.alias("__first"),
                      F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("changed"))
    return log.where(~F.col("__first") & (F.size("changed") > 0)).select("id", "datalog", "prev_datalog", "changed")


def survey_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every survey version after the first, which tracked answer fields changed."""
    use_utc(spark)
    checkpoint_root(spark)
    return change_log(survey_history(spark, tables_dir), int(spark.conf.get("spark.sql.shuffle.partitions")))


def version_periods(hist: DataFrame) -> DataFrame:
    """Type-2 periods of each id's current version over ingest time.

    The winner at ingest time d is the greatest (update time, ingest time) among rows landed at
    or before d (nulls lowest): a running maximum. Rows are first reduced to one per (id, batch),
    so the running window sees one row per load batch, however many rows a batch repeats.
    """
    rows = hist.where(F.col("id").isNotNull() & F.col("datalog").isNotNull())
    per_batch = rows.groupBy("id", "datalog").agg(
        F.max(F.struct(F.col("rating_lastUpdate").alias("lu"), F.col("datalog").alias("dl"))).alias("__best"))
    w_run = Window.partitionBy("id").orderBy("datalog").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_batch.select("id", F.col("datalog").alias("d"), F.max("__best").over(w_run).alias("__win"))
    w = Window.partitionBy("id").orderBy("d")
    starts = (running.withColumn("__prev", F.lag("__win").over(w))
              .where(F.col("__prev").isNull() | ~F.col("__prev").eqNullSafe(F.col("__win"))))
    periods = starts.select(
        "id",
        F.col("__win.dl").alias("version_datalog"),
        F.col("__win.lu").alias("version_lastUpdate"),
        F.col("d").alias("valid_from"),
        F.lead("d").over(w).alias("valid_to"))
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def survey_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which version of each survey was current from when to when, over ingest time."""
    use_utc(spark)
    return version_periods(survey_history(spark, tables_dir))


def current_state_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The current-survey table as it stood at ingest time ``as_of`` (rows landed before it)."""
    use_utc(spark)
    hist = survey_history(spark, tables_dir).where(F.col("datalog") < F.lit(as_of))
    return versions.current_surveys(hist)
