"""Publishing the trusted tables as versions, and exporting what changed between two of them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators import versions
from snapflow.operators.changes import keyed_changes, row_changes
from snapflow.plans.zones import build_trusted, revision_history, survey_history
from snapflow.session import run_dir, use_utc
from snapflow.sources import versioned
from snapflow.sources.files import overwrite_parquet
from snapflow.survey import REVISION_TABLE, SURVEY_TABLE


def _utc(year: int, month: int) -> dt.datetime:
    return dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)


#: Ingest times at which the monthly publications of the survey history close.
MONTH_ENDS = tuple(_utc(2024 + m // 12, m % 12 + 1) for m in range(1, 15))
PREVIOUS, NOW = _utc(2024, 7), _utc(2024, 8)


def publish_batch(spark: SparkSession, root: str, surveys: DataFrame, revisions: DataFrame) -> int:
    """Publish the trusted pair of ``root`` after a batch of flat survey versions and revisions.

    Only the batch and the current version are read: a survey's winner is the former one or lies in
    the batch, and so do the winner's revisions. Both tables become current in one step. Returns
    the version's number.
    """
    if versioned.version_numbers(spark, root):
        surveys = versioned.read_version(spark, root, SURVEY_TABLE).unionByName(surveys)
        revisions = versioned.read_version(spark, root, REVISION_TABLE).unionByName(revisions)
    folder = versioned.new_folder()
    build_trusted(surveys, revisions, f"{root}/{folder}")
    return versioned.commit(spark, root, f"{folder}/trusted")


def version_report(spark: SparkSession, root: str) -> DataFrame:
    """``(version, n_surveys, n_changed, n_revisions)`` of every version of the trusted pair, read back.

    ``n_changed`` counts surveys that the version before lacks or holds with other values.
    """
    numbers = versioned.version_numbers(spark, root)
    numbered = spark.createDataFrame([(n,) for n in numbers], "version int")
    read = lambda name: [(n, versioned.read_version(spark, root, name, n)) for n in numbers]
    surveys = reduce(DataFrame.union, [t.select(F.lit(n).alias("version"), F.struct(*t.columns).alias("survey")) for n, t in read(SURVEY_TABLE)])
    revisions = reduce(DataFrame.union, [t.select(F.lit(n).alias("version")) for n, t in read(REVISION_TABLE)])
    former = surveys.select((F.col("version") + 1).alias("next"), F.col("survey").alias("former"))
    same_id = (F.col("version") == F.col("next")) & F.col("survey.id").eqNullSafe(F.col("former.id"))
    counted = surveys.join(former, same_id, "left").groupBy("version").agg(
        F.count(F.lit(1)).alias("n_surveys"), F.count_if(~F.col("survey").eqNullSafe(F.col("former"))).alias("n_changed"))
    edits = revisions.groupBy("version").agg(F.count(F.lit(1)).alias("n_revisions"))
    return numbered.join(counted, "version", "left").join(edits, "version", "left").na.fill(0)


def publish_trusted_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             closes: tuple[dt.datetime, ...] = MONTH_ENDS) -> DataFrame:
    """Publish the trusted pair at the end of every month of the survey history, then count each version's rows."""
    use_utc(spark)
    root = f"{out_dir or run_dir(spark, 'publications')}/trusted"
    surveys, revisions = survey_history(spark, tables_dir), revision_history(spark, tables_dir)

    def landed(time: str, start: dt.datetime | None, end: dt.datetime | None):
        """Rows from ``start`` to before ``end``; those without a time are in the last batch."""
        after = F.lit(True) if start is None else F.col(time) >= F.lit(start)
        return F.coalesce(after, F.lit(True)) if end is None else after & (F.col(time) < F.lit(end))

    for start, end in zip([None, *closes], [*closes, None]):
        publish_batch(spark, root, surveys.where(landed("datalog", start, end)), revisions.where(landed("satisfaction_survey_datalog", start, end)))
    return version_report(spark, root)


def export_changes(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame], out: str) -> tuple[DataFrame, DataFrame]:
    """Write what changed from one trusted pair (surveys, revisions) to another; returns both changes read back."""
    surveys = overwrite_parquet(keyed_changes(old[0], new[0], "id"), f"{out}/changes/{SURVEY_TABLE}")
    revisions = overwrite_parquet(row_changes(old[1], new[1]), f"{out}/changes/{REVISION_TABLE}")
    return surveys, revisions


def trusted_table_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          previous: dt.datetime = PREVIOUS, now: dt.datetime = NOW) -> DataFrame:
    """What a warehouse must load to follow the trusted survey table from one publication to the next.

    The changes of the revision table, added and withdrawn rows, are written beside those returned.
    """
    use_utc(spark)
    out = out_dir or run_dir(spark, "changes")
    surveys, revisions = survey_history(spark, tables_dir), revision_history(spark, tables_dir)

    def state(at: dt.datetime, name: str) -> tuple[DataFrame, DataFrame]:
        current = overwrite_parquet(versions.current_surveys(surveys.where(F.col("datalog") < F.lit(at))), f"{out}/{name}")
        return current, versions.current_revisions(revisions, current)

    return export_changes(state(previous, "previous"), state(now, "now"), out)[0]
