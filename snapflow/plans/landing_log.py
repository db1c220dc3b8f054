"""Jobs over the landing log (nested snapshots as fetched): load health, data quality, motives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.functions.times import parse_time, utc_date
from snapflow.operators import batches, flatten, versions
from snapflow.operators.motives import explode_motives, motive_pairs, normalized_motives
from snapflow.session import run_dir, use_utc
from snapflow.sources.compaction import compact_dataset
from snapflow.sources.files import overwrite_parquet, read_snapshots
from snapflow.sources.versioned import publish
from snapflow.survey import SURVEY_COLUMN_NAMES, SURVEY_TABLE


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_snapshots(spark, tables_dir)


def survey_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey id: rows landed, distinct load batches, distinct source versions, first and last landing."""
    s = _snapshots(spark, tables_dir).select(
        "id", parse_time("datalog").alias("dl"), parse_time("rating.lastUpdate").alias("lu"))
    return s.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("dl").alias("n_batches"),
        F.count_distinct("lu").alias("n_versions"),
        F.min("dl").alias("first_landed"),
        F.max("dl").alias("last_landed"),
    )


def stale_refetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions fetched later than another version of the same id but carrying an older update time.

    Rows are first reduced to distinct (id, batch) maxima, so the running maximum over earlier
    batches works on one row per id and load batch, however many rows a batch repeats.
    """
    s = _snapshots(spark, tables_dir).select(
        "id", parse_time("datalog").alias("datalog"), parse_time("rating.lastUpdate").alias("rating_lastUpdate"))
    triples = s.where(F.col("id").isNotNull() & F.col("rating_lastUpdate").isNotNull()).distinct()
    per_batch = (s.where(F.col("id").isNotNull() & F.col("datalog").isNotNull())
                 .groupBy("id", "datalog").agg(F.max("rating_lastUpdate").alias("__m")))
    w = Window.partitionBy("id").orderBy("datalog").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.select("id", "datalog", F.max("__m").over(w).alias("newest_before"))
    j = triples.join(prior, ["id", "datalog"])
    return (j.where(F.col("rating_lastUpdate") < F.col("newest_before"))
            .select("id", "datalog", "rating_lastUpdate", "newest_before"))


def identical_rows(s: DataFrame, *wanted: Column | str) -> DataFrame:
    """Groups of rows equal in every column (nested values included): ``wanted``, computed per row, and ``copies``.

    Rows are compared by a digest of their JSON text with all nulls spelled out, so the shuffle
    moves a digest and the wanted columns instead of whole nested rows.
    """
    row = F.to_json(F.struct(*s.columns), {"ignoreNullFields": "false"})
    narrow = s.select(F.unhex(F.sha2(row, 256)).alias("__row"), *wanted)
    return narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("copies")).drop("__row")


def landing_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids and replayed copies per load batch (one parsed ingest instant)."""
    groups = identical_rows(_snapshots(spark, tables_dir), "id", parse_time("datalog").alias("datalog"))
    return (groups.groupBy("datalog").agg(
        F.sum("copies").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.sum(F.col("copies") - 1).alias("n_duplicates"),
    ))


def replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows landed more than once identically, with their number of copies."""
    return identical_rows(_snapshots(spark, tables_dir), "id", "datalog", "transactionId").where("copies > 1")


def landing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days between the first and last landing on which no batch landed."""
    days = (_snapshots(spark, tables_dir).select(utc_date(parse_time("datalog")).alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar.join(days, "day", "left_anti")


def landing_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the answer each survey was first landed, as a histogram."""
    s = (_snapshots(spark, tables_dir)
         .select("id", parse_time("datalog").alias("dl"), parse_time("rating.dateTime").alias("ans"))
         .where(F.col("id").isNotNull() & F.col("dl").isNotNull()))
    # Earliest landing first; at that landing prefer a known answer time, then the earliest one.
    first = s.groupBy("id").agg(F.min(F.struct("dl", F.col("ans").isNull().alias("no_ans"), "ans")).alias("f"))
    lag = F.datediff(utc_date(F.col("f.dl")), utc_date(F.col("f.ans")))
    return first.select(lag.alias("lag_days")).groupBy("lag_days").agg(F.count(F.lit(1)).alias("n_surveys"))


def select_window(spark: SparkSession, tables_dir: str, date_from: str = "2024-03-01",
                  date_to: str = "2024-03-05") -> DataFrame:
    """Snapshots whose response date (UTC) falls in ``[date_from, date_to]``, both inclusive."""
    s = _snapshots(spark, tables_dir).select(
        "id", "transactionId", "datalog", parse_time("rating.dateTime").alias("rating_dateTime"))
    return batches.select_window(s, "rating_dateTime", date_from, date_to)


RULES = ["null_id", "bad_datalog", "bad_response_time", "null_update_time", "score_out_of_range",
         "no_store", "duplicate_row"]


def validate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of landing-log rows breaking each data-quality rule; always one row per rule.

    Each row is checked before identical rows are grouped; a group counts with its size, and the
    copies beyond the first are the duplicate rows. One narrow shuffle for all seven rules.
    """
    c = F.col("copies")
    dt = F.col("rating.dateTime")
    checks = {
        "null_id": F.col("id").isNull(),
        "bad_datalog": parse_time("datalog").isNull(),
        "bad_response_time": dt.isNotNull() & parse_time(dt).isNull(),
        "null_update_time": parse_time("rating.lastUpdate").isNull(),
        "score_out_of_range": F.col("rating.value").isNotNull() & ~F.col("rating.value").between(0, 10),
        "no_store": F.col("store").isNull() | F.col("store.id").isNull(),
    }
    g = identical_rows(_snapshots(spark, tables_dir), *[cond.alias(name) for name, cond in checks.items()])
    aggs = [F.coalesce(F.sum(F.when(F.col(name), c)), F.lit(0)).alias(name) for name in checks]
    aggs.append(F.coalesce(F.sum(c - 1), F.lit(0)).alias("duplicate_row"))
    totals = g.agg(*aggs)
    stacked = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return totals.selectExpr(f"stack({len(RULES)}, {stacked}) as (rule, n_rows)").select(
        "rule", F.col("n_rows").cast("bigint"))


def _quarantine_reasons() -> F.Column:
    reasons = F.array(
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(F.col("datalog").isNull(), F.lit("bad_datalog")),
        F.when(F.col("rating_value").isNotNull() & ~F.col("rating_value").between(0, 10), F.lit("score_out_of_range")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def quarantine_bad_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split flattened snapshots into clean rows (raw dataset) and quarantined rows with reasons.

    Both outputs are written from one pass over the landing log; the quarantined rows are
    returned, read back from the quarantine dataset.
    """
    out = out_dir or run_dir(spark, "quarantine")
    snaps = _snapshots(spark, tables_dir)
    flat = snaps.select(*flatten.flat_columns(flatten.SURVEY_COLUMNS), F.col("datalog").alias("__datalog_text"))
    tagged = flat.withColumn("reasons", _quarantine_reasons())
    staged = overwrite_parquet(tagged, f"{out}/staging/tagged")
    overwrite_parquet(staged.where(F.size("reasons") == 0).select(*SURVEY_COLUMN_NAMES), f"{out}/raw/{SURVEY_TABLE}")
    bad = staged.where(F.size("reasons") > 0).select(
        *SURVEY_COLUMN_NAMES, F.col("__datalog_text").alias("datalog_text"), "reasons")
    q = overwrite_parquet(bad, f"{out}/quarantine/{SURVEY_TABLE}")
    return q.select("id", F.col("datalog_text").alias("datalog"), "reasons")


def encode_snapshots_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row as one JSON object text, lossless under the snapshot schema."""
    s = _snapshots(spark, tables_dir)
    return s.select("id", "datalog", F.to_json(F.struct(*[F.col(c) for c in s.columns])).alias("json"))


def compact_landing(spark: SparkSession, tables_dir: str, files: int = 8, out_dir: str | None = None) -> DataFrame:
    """Rewrite the landing log into exactly ``files`` files and return the rows read back."""
    root = f"{out_dir or run_dir(spark, 'compact')}/landing"
    publish(spark, root, {"snapshots": _snapshots(spark, tables_dir)})
    return compact_dataset(spark, root, "snapshots", files)


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Current version of each snapshot id, flattened, with the raw motive lists kept alongside.

    Ordering is the flat survey version order; the raw lists act only as final tie-breakers.
    """
    flat = snapshots.select(
        *flatten.flat_columns(flatten.SURVEY_COLUMNS),
        F.col("rating.motives.negative.description").alias("_neg"),
        F.col("rating.motives.positive.description").alias("_pos"),
    )
    order = versions.version_order(SURVEY_COLUMN_NAMES) + [F.col("_neg").desc_nulls_last(), F.col("_pos").desc_nulls_last()]
    return versions.latest_per_key(flat, ["id"], order)


def _current_motives(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_snapshots(_snapshots(spark, tables_dir))
    return explode_motives(cur, ["id", "store_id"])


def motive_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current surveys mentioning each negative and positive motive."""
    m = _current_motives(spark, tables_dir)
    return m.groupBy("polarity", "motive").agg(F.count(F.lit(1)).alias("n_surveys"))


def motives_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motive mentions per store over current surveys."""
    m = _current_motives(spark, tables_dir)
    return m.groupBy("store_id", "polarity", "motive").agg(F.count(F.lit(1)).alias("n_surveys"))


def top_negative_motives_per_store(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` most mentioned negative motives of each store."""
    m = _current_motives(spark, tables_dir).where(F.col("polarity") == "negative")
    counts = m.groupBy("store_id", "motive").agg(F.count(F.lit(1)).alias("n_surveys"))
    w = Window.partitionBy("store_id").orderBy(F.col("n_surveys").desc(), F.col("motive").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("store_id", "rank", "motive", "n_surveys")


def motive_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of negative motives mentioned together in current surveys, with the number of surveys."""
    cur = current_snapshots(_snapshots(spark, tables_dir))
    pairs = cur.select(F.inline(motive_pairs(normalized_motives(F.col("_neg")))))
    return pairs.groupBy("motive_a", "motive_b").agg(F.count(F.lit(1)).alias("n_surveys"))


def approx_distinct_customers_by_store(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct answering customers per store from a HyperLogLog++ sketch.

    Sketches merge map-side, so the shuffle carries one fixed-size sketch per store and task.
    A relative standard deviation of 1% keeps the estimate well inside 5%.
    """
    s = _snapshots(spark, tables_dir).select(F.col("store.id").alias("store_id"), F.col("customer.id").alias("cid"))
    return s.groupBy("store_id").agg(F.approx_count_distinct("cid", rsd).alias("est_customers"))



def motive_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current surveys mentioning each negative motive, per UTC month of response."""
    cur = current_snapshots(_snapshots(spark, tables_dir)).withColumn("month", F.trunc(utc_date("rating_dateTime"), "month"))
    m = explode_motives(cur, ["id", "month"]).where(F.col("polarity") == "negative")
    return m.groupBy("month", "motive").agg(F.count(F.lit(1)).alias("n_surveys"))
