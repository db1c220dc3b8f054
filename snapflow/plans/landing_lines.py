"""Jobs over the landing folder read as text: parse, check, infer and rebuild the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators import flatten
from snapflow.session import run_dir, use_utc
from snapflow.sources import landing
from snapflow.sources.files import overwrite_parquet, read_landing_folder, read_table
from snapflow.sources.mending import checked_lines
from snapflow.survey import REVISION_TABLE, SNAPSHOT_SCHEMA, SURVEY_TABLE


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "landed_lines")


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("file",)) -> DataFrame:
    """Non-blank lines parsed under the fixed snapshot schema: ``keep`` columns plus the 15 members."""
    parsed = (lines.where(~landing.is_blank(F.col("line")))
              .select(*keep, landing.parse_snapshot(F.col("line")).alias("__s")))
    return parsed.select(*keep, *[F.col("__s")[f.name].alias(f.name) for f in SNAPSHOT_SCHEMA.fields])


def parse_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank landed line parsed field by field under the fixed snapshot schema."""
    s = parse_lines(_lines(spark, tables_dir))
    n_rev = F.when(F.col("revisions").isNotNull(), F.size("revisions"))
    return s.select("file", "id", "amount", "externalId", "transactionId", "datalog", "reversed",
                    F.col("rating.value").alias("rating_value"), F.col("store.id").alias("store_id"),
                    n_rev.cast("int").alias("n_revisions"))


def infer_batch_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file and top-level member: the widest JSON kind among its non-null values."""
    lines = _lines(spark, tables_dir).select("file", landing.parse_variant(F.col("line")).alias("v"))
    members = lines.where(landing.is_object(F.col("v"))).select(
        "file", F.explode(landing.top_level_members(F.col("v"))).alias("member", "value"))
    kinds = members.select("file", "member", landing.value_kind(F.col("value")).alias("kind"))
    per = kinds.groupBy("file", "member").agg(F.collect_set("kind").alias("kinds"))
    return per.select("file", "member", landing.widest_kind(F.col("kinds")).alias("inferred_type"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its first fault (null when good)."""
    return lines.withColumn("reason", landing.line_fault_udf(F.col("line")))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines that would lose data when parsed, with the first reason; written aside.

    The classified lines are written once; the quarantine folder and the per-file good/bad
    counts are both read from that written copy.
    """
    out = out_dir or run_dir(spark, "quarantine-lines")
    classified = overwrite_parquet(classify_lines(_lines(spark, tables_dir)), f"{out}/staging/classified_lines")
    bad = overwrite_parquet(classified.where(F.col("reason").isNotNull()).select("file", "line", "reason"),
                            f"{out}/quarantine/landed_lines")
    counts = classified.groupBy("file").agg(
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("good_lines"),
        F.count("reason").alias("bad_lines"))
    overwrite_parquet(counts, f"{out}/quarantine/line_counts_by_file")
    return bad


def rebuild_raw(snapshots: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Flatten snapshots into the raw survey and revision datasets under ``out``."""
    surveys = overwrite_parquet(flatten.flatten_surveys(snapshots), f"{out}/raw/{SURVEY_TABLE}")
    revisions = overwrite_parquet(flatten.flatten_revisions(snapshots), f"{out}/raw/{REVISION_TABLE}")
    return surveys, revisions


def rebuild_raw_from_lines(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """``(file, line)`` rows -> nested staging copy (parsed once) -> raw survey and revision datasets."""
    parsed = overwrite_parquet(parse_lines(lines, keep=()), f"{out}/staging/snapshots")
    return rebuild_raw(parsed, out)


def raw_refresh_folder(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Rebuild the raw zone from a landing folder of JSON Lines files; returns the raw survey dataset."""
    use_utc(spark)
    surveys, _ = rebuild_raw_from_lines(read_landing_folder(spark, landing_dir), out_dir)
    return surveys


def raw_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the raw zone from the whole landing folder; returns the raw survey dataset.

    Lines are parsed once into a nested staging copy, and both flat datasets are built from it,
    so the JSON text is decoded a single time.
    """
    out = out_dir or run_dir(spark, "raw")
    surveys, _ = rebuild_raw_from_lines(_lines(spark, tables_dir), out)
    return surveys


def recover_quarantined_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Surveys of the landed lines whose wrongly typed values could all be mended.

    The raw survey and revision datasets are rebuilt with the mended lines in place of the incomplete
    rows they gave before. Lines that cannot be mended stay in quarantine, and in the raw zone as
    complete as their values allow.
    """
    out = out_dir or run_dir(spark, "recover-lines")
    checked = overwrite_parquet(_lines(spark, tables_dir).withColumn("checked", checked_lines(F.col("line"))).select("file", "line", "checked.*"),
                                f"{out}/staging/checked_lines")
    overwrite_parquet(checked.where("reason is not null and mended is null").select("file", "line", "reason"), f"{out}/quarantine/landed_lines")
    rebuild_raw_from_lines(checked.select("file", F.coalesce("mended", "line").alias("line")), out)
    mended = checked.where("mended is not null").select(F.col("mended").alias("line"))
    return flatten.flatten_surveys(parse_lines(mended, keep=()))
