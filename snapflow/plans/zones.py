"""Zone jobs: landing log -> raw zone (flat history) -> trusted zone (current state).

Each job reads whole tables from a folder of Parquet tables and returns a DataFrame. Jobs that
the data flow defines as writes (raw and trusted datasets, catalog tables) write them into a
fresh run folder under the session's checkpoint root and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators import flatten, skew, versions
from snapflow.session import checkpoint_root, run_dir, use_utc
from snapflow.sources.files import overwrite_parquet, publish_stored, read_snapshots, read_table
from snapflow.survey import REVISION_TABLE, SURVEY_TABLE, SURVEY_VERSION_KEY


def survey_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw survey table (flat survey versions)."""
    return read_table(spark, tables_dir, "survey_history")


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw revision table (one row per revision element per survey version)."""
    return read_table(spark, tables_dir, "revision_history")


def current_from_history(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current surveys of the raw survey table, reduced to ``columns`` if any are named."""
    history = survey_history(spark, tables_dir)
    return versions.current_values(history, columns) if columns else versions.current_surveys(history)


def flatten_surveys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten every landed snapshot into the raw survey dataset (replacing it) and read it back."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "raw-surveys")
    flat = flatten.flatten_surveys(read_snapshots(spark, tables_dir))
    return overwrite_parquet(flat, f"{out}/raw/{SURVEY_TABLE}")


def flatten_revisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Explode every snapshot's revisions into the raw revision dataset (replacing it)."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "raw-revisions")
    flat = flatten.flatten_revisions(read_snapshots(spark, tables_dir))
    return overwrite_parquet(flat, f"{out}/raw/{REVISION_TABLE}")


def current_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per survey id: its current version, all 29 columns unchanged."""
    use_utc(spark)
    return current_from_history(spark, tables_dir)


def current_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct revisions of each survey's current version; null keys never match."""
    use_utc(spark)
    current = current_from_history(spark, tables_dir, *SURVEY_VERSION_KEY)
    return versions.current_revisions(revision_history(spark, tables_dir), current)


def current_revisions_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`current_revisions`, but null equals null in the version-key match."""
    use_utc(spark)
    current = current_from_history(spark, tables_dir, *SURVEY_VERSION_KEY)
    return versions.current_revisions(revision_history(spark, tables_dir), current, null_safe=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rank_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every survey version numbered within its id from the current one (1) to the oldest.

    Numbering runs on range partitions of (id, version order), so an id with a very large
    number of versions is spread over many tasks instead of one.
    """
    use_utc(spark)
    checkpoint_root(spark)
    hist = survey_history(spark, tables_dir)
    return skew.number_within_key(hist, "id", versions.version_order(hist.columns), shuffle_partitions(spark),
                                  "version_rank")


def drop_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw survey rows with exact copies removed."""
    use_utc(spark)
    return versions.drop_exact_duplicates(survey_history(spark, tables_dir))


def distinct_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw revision rows with exact copies removed."""
    use_utc(spark)
    return revision_history(spark, tables_dir).dropDuplicates()


def orphan_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw revisions whose version key matches no raw survey version."""
    use_utc(spark)
    return versions.orphan_children(revision_history(spark, tables_dir), survey_history(spark, tables_dir))


def build_trusted(raw_surveys: DataFrame, raw_revisions: DataFrame, out: str,
                  publish: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write the trusted survey table, then its revisions matched against what was written.

    Both tables come from the same stored winners: the ranking runs once, and the revision
    join reads the written survey table instead of re-planning the ranking.
    """
    survey_path, revision_path = f"{out}/trusted/{SURVEY_TABLE}", f"{out}/trusted/{REVISION_TABLE}"
    trusted = overwrite_parquet(versions.current_surveys(raw_surveys), survey_path)
    revs = overwrite_parquet(versions.current_revisions(raw_revisions, trusted), revision_path)
    if publish:
        spark = trusted.sparkSession
        trusted = publish_stored(spark, SURVEY_TABLE, survey_path)
        revs = publish_stored(spark, REVISION_TABLE, revision_path)
    return trusted, revs


def refresh_from_snapshots(snapshots: DataFrame, out: str, publish: bool = True) -> tuple[DataFrame, DataFrame]:
    """Landing log -> raw zone -> trusted zone, written under ``out``; returns the trusted pair."""
    raw_s = overwrite_parquet(flatten.flatten_surveys(snapshots), f"{out}/raw/{SURVEY_TABLE}")
    raw_r = overwrite_parquet(flatten.flatten_revisions(snapshots), f"{out}/raw/{REVISION_TABLE}")
    return build_trusted(raw_s, raw_r, out, publish=publish)


def refresh_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild raw and trusted zones from the whole landing log and publish both trusted tables.

    Returns the published survey table; ``satisfaction_survey_revisions`` is published beside it.
    """
    use_utc(spark)
    out = out_dir or run_dir(spark, "refresh")
    trusted, _ = refresh_from_snapshots(read_snapshots(spark, tables_dir), out, publish=True)
    return trusted


def trusted_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the trusted zone from the raw zone; returns the trusted survey table."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "trusted")
    trusted, _ = build_trusted(survey_history(spark, tables_dir), revision_history(spark, tables_dir), out)
    return trusted


def reversed_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current surveys whose current state is reversed."""
    use_utc(spark)
    columns = ["id", "store_id", "transactionId", "rating_value", "datalog"]
    return current_from_history(spark, tables_dir, *columns, "reversed").where(F.col("reversed")).select(*columns)

