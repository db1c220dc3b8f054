"""Keeping the landing log small and lawful: archiving superseded snapshots, erasing personal data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.times import parse_time
from snapflow.operators.flatten import flat_columns
from snapflow.plans.zones import refresh_from_snapshots
from snapflow.session import run_dir, use_utc
from snapflow.sources import archive
from snapflow.sources.files import read_snapshots
from snapflow.survey import SURVEY_COLUMNS, SURVEY_TABLE

#: Customers without an answer since this time have expired.
CUTOFF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
PERSONAL = ("cpf", "email", "name", "phone")


def mark_superseded(snapshots: DataFrame) -> DataFrame:
    """``snapshots`` with ``archived``: whether another row of the same id has a newer version key.

    The key is the update time, then the ingest time, as instants, unreadable ones lowest. Rows tied
    on the newest key all count as current, because the tables built from the log decide between
    them by their other columns.
    """
    version = F.struct(parse_time("rating.lastUpdate").alias("updated"), parse_time("datalog").alias("landed"))
    newest = snapshots.groupBy(F.col("id").alias("newest_id")).agg(F.max(version).alias("newest"))
    return (snapshots.join(newest, F.col("id").eqNullSafe(F.col("newest_id")), "left")
            .select(*snapshots.columns, (~version.eqNullSafe(F.col("newest"))).alias(archive.FLAG)))


def land_and_archive(spark: SparkSession, root: str, batch: DataFrame | None = None) -> int:
    """Add the snapshots of ``batch`` to the log at ``root`` and move all that is superseded to its archive.

    Both happen in one step. Tables rebuilt from the remaining log are those of the whole history,
    also after later batches. Returns the number of the log's new version.
    """
    log = archive.read_log(spark, root)
    return archive.publish_log(spark, root, mark_superseded(log if batch is None else log.unionByName(batch)))


def archive_superseded_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the landing log into what current tables need and an archive; returns both, flattened."""
    use_utc(spark)
    root = f"{out_dir or run_dir(spark, 'archive')}/landing"
    land_and_archive(spark, root, read_snapshots(spark, tables_dir))
    return archive.read_history(spark, root).select(archive.FLAG, *flat_columns(SURVEY_COLUMNS))


def without_expired_data(snapshots: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """``snapshots`` without tax number, e-mail, name and phone of customers who last answered before ``cutoff``.

    Unreadable answer times don't count as answers. A row without a customer id is judged by its own
    time alone. All other values and columns stay.
    """
    recent = F.coalesce(parse_time("rating.dateTime") >= F.lit(cutoff), F.lit(False))
    active = snapshots.where(recent & F.col("customer.id").isNotNull()).select(F.col("customer.id").alias("active_id")).distinct()
    expired = ~recent & F.col("active_id").isNull()
    nothing = [F.lit(None).cast(snapshots.schema["customer"].dataType[name].dataType) for name in PERSONAL]
    erased = F.col("customer")
    for name, null in zip(PERSONAL, nothing):
        erased = erased.withField(name, null)
    kept = {"customer": F.when(expired, erased).otherwise(F.col("customer")).alias("customer")}
    return (snapshots.join(active, F.col("customer.id") == F.col("active_id"), "left")
            .select(*[kept.get(c, F.col(c)) for c in snapshots.columns]))


def expire_history(spark: SparkSession, root: str, new_root: str, cutoff: dt.datetime = CUTOFF) -> int:
    """Copy the log and archive at ``root`` to ``new_root`` without expired personal data.

    Every row is in the new place before anything is lost. The owner of ``root`` then removes that
    folder as a whole, since its earlier versions hold the data too.
    """
    return archive.publish_log(spark, new_root, without_expired_data(archive.read_history(spark, root), cutoff))


def expire_personal_data(spark: SparkSession, tables_dir: str, out_dir: str | None = None, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Rewrite the landing log without expired personal data and rebuild the raw and trusted tables from it.

    Returns the rewritten log, flattened. No file written here holds erased data; the former log is
    left to its owner, who removes it once this job is done.
    """
    use_utc(spark)
    out = out_dir or run_dir(spark, "expiry")
    archive.publish_log(spark, f"{out}/landing", without_expired_data(read_snapshots(spark, tables_dir), cutoff).withColumn(archive.FLAG, F.lit(False)))
    refresh_from_snapshots(archive.read_log(spark, f"{out}/landing"), out, publish=False)
    return spark.read.parquet(f"{out}/raw/{SURVEY_TABLE}")
