"""Reports over the current state of all surveys: Net Promoter Score and answer behaviour.

Every report starts from the current version of each survey id in the raw survey table,
so a survey counts once, with its latest answer, however often it was re-fetched.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.functions.scores import DETRACTOR_MAX, is_detractor, is_valid_score, nps_counts, nps_value
from snapflow.functions.times import hours_between, parse_plain_time, utc_date, utc_month
from snapflow.operators import skew, versions
from snapflow.operators.aggregates import nps_report, with_total
from snapflow.plans.zones import current_from_history, revision_history, shuffle_partitions, survey_history
from snapflow.session import checkpoint_root, use_utc
from snapflow.survey import REVISION_VERSION_KEY, SURVEY_VERSION_KEY

NPS_COLUMNS = ["responses", "valid", "promoters", "passives", "detractors", "nps"]


def _current(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    use_utc(spark)
    return current_from_history(spark, tables_dir, *columns)


def nps_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net Promoter Score of every store (null store as one group)."""
    return nps_report(_current(spark, tables_dir, "store_id", "rating_value"), ["store_id"]).select("store_id", *NPS_COLUMNS)


def nps_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net Promoter Score per UTC month of response (null response time as one group)."""
    cur = _current(spark, tables_dir, "rating_dateTime", "rating_value").withColumn("month", utc_month("rating_dateTime"))
    return nps_report(cur, ["month"]).select("month", *NPS_COLUMNS)


def nps_by_store_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net Promoter Score per store and UTC month of response."""
    cur = _current(spark, tables_dir, "store_id", "rating_dateTime", "rating_value").withColumn("month", utc_month("rating_dateTime"))
    return nps_report(cur, ["store_id", "month"]).select("store_id", "month", *NPS_COLUMNS)


def normalized_journey(c: str = "journey"):
    """Journey text trimmed and lower-cased, so spelling variants group together."""
    return F.lower(F.trim(F.col(c)))


def nps_by_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net Promoter Score per customer journey, case and surrounding blanks ignored."""
    cur = _current(spark, tables_dir, "journey", "rating_value").withColumn("journey", normalized_journey())
    return nps_report(cur, ["journey"]).select("journey", *NPS_COLUMNS)


def nps_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net Promoter Score per attending employee."""
    return nps_report(_current(spark, tables_dir, "employee_id", "rating_value"), ["employee_id"]).select("employee_id", *NPS_COLUMNS)


def nps_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net Promoter Score per answer channel, exact text."""
    return nps_report(_current(spark, tables_dir, "rating_source", "rating_value"), ["rating_source"]).select("rating_source", *NPS_COLUMNS)


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of every score value among current surveys (null and out-of-range included)."""
    cur = _current(spark, tables_dir, "rating_value")
    counts = cur.groupBy("rating_value").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("__all"))
    return (with_total(counts, total)
            .select("rating_value", "n", (F.col("n") / F.col("__all")).cast("double").alias("share")))


LEVELS = {0: "store_journey", 1: "store", 2: "journey", 3: "all"}


def nps_cube_store_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net Promoter Score for each store and journey pair, with store, journey and overall subtotals."""
    cur = _current(spark, tables_dir, "store_id", "journey", "rating_value").withColumn("journey", normalized_journey())
    cube = cur.cube("store_id", "journey").agg(*nps_counts(passives=False), F.grouping_id().alias("__g"))
    level = F.create_map(*[x for k, v in LEVELS.items() for x in (F.lit(k), F.lit(v))])[F.col("__g")]
    return cube.select(level.alias("level"), "store_id", "journey", "valid", nps_value().alias("nps"))


def employee_scorecard(spark: SparkSession, tables_dir: str, min_valid: int = 5) -> DataFrame:
    """Each employee's score and rank within the store they served (pairs with enough answers)."""
    cur = _current(spark, tables_dir, "store_id", "employee_id", "rating_value").where(F.col("store_id").isNotNull() & F.col("employee_id").isNotNull())
    per = (cur.groupBy("store_id", "employee_id").agg(*nps_counts(passives=False))
           .where(F.col("valid") >= min_valid).withColumn("nps", nps_value()))
    w = Window.partitionBy("store_id").orderBy(F.col("nps").desc(), F.col("valid").desc(), F.col("employee_id").asc())
    return per.select("store_id", "employee_id", "valid", "nps", F.row_number().over(w).alias("store_rank"))


def store_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, monthly score and its change against the store's previous month with answers."""
    cur = (_current(spark, tables_dir, "store_id", "rating_dateTime", "rating_value").where(F.col("store_id").isNotNull())
           .withColumn("month", utc_month("rating_dateTime")).where(F.col("month").isNotNull()))
    per = (cur.groupBy("store_id", "month").agg(*nps_counts(passives=False))
           .where(F.col("valid") >= 1).withColumn("nps", nps_value()))
    prev = F.lag("nps").over(Window.partitionBy("store_id").orderBy("month"))
    return (per.withColumn("prev_nps", prev)
            .select("store_id", "month", "nps", "prev_nps", (F.col("nps") - F.col("prev_nps")).alias("delta")))


def store_rank_by_nps(spark: SparkSession, tables_dir: str, min_valid: int = 30) -> DataFrame:
    """Stores with at least ``min_valid`` valid answers ranked by score.

    The ranking window sees one row per store after aggregation; stores are a fixed set of
    a few hundred, so the single ordered partition stays small at any data volume.
    """
    cur = _current(spark, tables_dir, "store_id", "rating_value").where(F.col("store_id").isNotNull())
    per = (cur.groupBy("store_id").agg(*nps_counts(passives=False))
           .where(F.col("valid") >= min_valid).withColumn("nps", nps_value()))
    w = Window.orderBy(F.col("nps").desc(), F.col("valid").desc(), F.col("store_id").asc())
    return per.select("store_id", "valid", "nps", F.row_number().over(w).alias("rank"))


def nps_by_day_rolling(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Daily score and a trailing ``days``-day score, for every day from the first to the last answer.

    Answers are first counted per day (map-side combined); the calendar and the rolling
    window then work on one row per day, a few hundred rows per year of data.
    """
    cur = _current(spark, tables_dir, "rating_dateTime", "rating_value").withColumn("day", utc_date("rating_dateTime")).where(F.col("day").isNotNull())
    daily = cur.groupBy("day").agg(*nps_counts(passives=False))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, "day", "left").na.fill(0, ["valid", "promoters", "detractors"])
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    rolled = filled.select(
        "day",
        F.col("valid").alias("valid_day"),
        nps_value().alias("nps_day"),
        nps_value(F.sum("valid").over(w), F.sum("promoters").over(w), F.sum("detractors").over(w)).alias("nps_28d"),
    )
    return rolled


def detractor_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current detractors (score 0..6) whose current version has no revision at all."""
    cur = _current(spark, tables_dir, *SURVEY_VERSION_KEY, "store_id", "rating_value", "rating_dateTime", "rating_comment").where(F.col("id").isNotNull() & is_detractor())
    revs = revision_history(spark, tables_dir)
    open_items = versions.match_version(cur, revs, child_key=versions.SURVEY_VERSION_KEY,
                                        parent_key=versions.REVISION_VERSION_KEY, how="left_anti")
    return open_items.select("id", "store_id", "rating_value", "rating_dateTime", "rating_comment")


def response_delay_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: how many answers have both times, and mean and max hours from purchase to answer."""
    cur = _current(spark, tables_dir, "store_id", "timestamp", "rating_dateTime")
    delay = F.when(F.col("timestamp").isNotNull() & F.col("rating_dateTime").isNotNull(),
                   hours_between("rating_dateTime", "timestamp"))
    return (cur.withColumn("__d", delay).groupBy("store_id")
            .agg(F.count("__d").alias("n"), F.avg("__d").alias("avg_hours"), F.max("__d").alias("max_hours")))


def approx_response_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours from purchase to answer, per store.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches map-side; with
    ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    cur = _current(spark, tables_dir, "store_id", "timestamp", "rating_dateTime")
    delay = F.when(F.col("timestamp").isNotNull() & F.col("rating_dateTime").isNotNull(),
                   hours_between("rating_dateTime", "timestamp"))
    q = F.percentile_approx("__d", [0.5, 0.9], accuracy)
    out = cur.withColumn("__d", delay).groupBy("store_id").agg(F.count("__d").alias("n"), q.alias("__q"))
    return out.select("store_id", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def customer_response_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: answers, valid answers, mean valid score, detractor answers, first and last answer."""
    cur = _current(spark, tables_dir, "customer_id", "rating_value", "rating_dateTime").where(F.col("customer_id").isNotNull())
    valid_value = F.when(is_valid_score(), F.col("rating_value"))
    return cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_surveys"),
        F.count(valid_value).alias("n_valid"),
        F.avg(valid_value).cast("double").alias("avg_rating"),
        F.count(F.when(is_detractor(), F.lit(1))).alias("n_detractor"),
        F.min("rating_dateTime").alias("first_response"),
        F.max("rating_dateTime").alias("last_response"),
    )


def repeat_detractors(spark: SparkSession, tables_dir: str, min_detractor: int = 2) -> DataFrame:
    """Customers who were detractors in at least ``min_detractor`` current surveys."""
    cur = _current(spark, tables_dir, "customer_id", "store_id", "rating_value", "rating_dateTime").where(F.col("customer_id").isNotNull() & is_detractor())
    per = cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_detractor"),
        F.count_distinct("store_id").alias("n_stores"),
        F.max("rating_dateTime").alias("last_detractor_at"),
    )
    return per.where(F.col("n_detractor") >= min_detractor)


def late_arrivals(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    """Current surveys first landed more than ``max_days`` days after the customer answered."""
    use_utc(spark)
    hist = survey_history(spark, tables_dir)
    first = hist.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("datalog").alias("first_landed"))
    cur = versions.current_values(hist, ["id", "store_id", "rating_dateTime"])
    joined = cur.where(F.col("rating_dateTime").isNotNull()).join(first, "id")
    lag_us = F.unix_micros("first_landed") - F.unix_micros("rating_dateTime")
    day_us = 86_400_000_000
    return (joined.where(lag_us > F.lit(max_days * day_us))
            .select("id", "store_id", "rating_dateTime", "first_landed",
                    F.floor(lag_us / F.lit(day_us)).cast("int").alias("delay_days")))


def transactions_with_several_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases that received more than one survey id."""
    use_utc(spark)
    hist = survey_history(spark, tables_dir).where(F.col("transactionId").isNotNull() & F.col("id").isNotNull())
    per = hist.groupBy("transactionId").agg(
        F.count_distinct("id").alias("n_surveys"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return per.where(F.col("n_surveys") > 1)


def _current_revisions(spark: SparkSession, tables_dir: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The version key and ``columns`` of current surveys, and their revisions."""
    cur = _current(spark, tables_dir, *SURVEY_VERSION_KEY, *columns)
    return cur, versions.current_revisions(revision_history(spark, tables_dir), cur)


def rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How revisions of current surveys changed scores: one row per (old, new) score pair."""
    _, revs = _current_revisions(spark, tables_dir)

    def score(c: str):
        t = F.trim(F.col(c))
        return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))

    pairs = revs.select(score("revisions_history_rating_old").alias("old_rating"),
                        score("revisions_history_rating_new").alias("new_rating"))
    ok = (F.col("old_rating").between(0, 10) & F.col("new_rating").between(0, 10)
          & (F.col("old_rating") != F.col("new_rating")))
    return pairs.where(ok).groupBy("old_rating", "new_rating").agg(F.count(F.lit(1)).alias("n"))


def revision_activity_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload of each call operator over revisions of current survey versions."""
    _, revs = _current_revisions(spark, tables_dir)
    at = parse_plain_time("revisions_dateTime")
    return revs.groupBy("revisions_callOperator").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_distinct("satisfaction_survey_id").alias("n_surveys"),
        F.count("revisions_history_rating_new").alias("n_rating_edits"),
        F.min(at).alias("first_at"),
        F.max(at).alias("last_at"),
    )


def revision_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from each current survey's answer to its first revision."""
    cur, revs = _current_revisions(spark, tables_dir, "store_id", "rating_dateTime")
    first = (revs.withColumn("__at", parse_plain_time("revisions_dateTime")).where(F.col("__at").isNotNull())
             .groupBy("satisfaction_survey_id").agg(F.min("__at").alias("first_revision_at")))
    c = cur.where(F.col("id").isNotNull() & F.col("rating_dateTime").isNotNull()).select("id", "store_id", "rating_dateTime")
    j = c.join(first, c["id"] == first["satisfaction_survey_id"])
    return j.select("id", "store_id", "first_revision_at",
                    hours_between("first_revision_at", "rating_dateTime").alias("hours"))


WORD_SPLIT = r"[^\p{L}\p{Nd}]+"


def comment_words(c: str = "rating_comment"):
    """Distinct lower-cased words of a text: maximal runs of Unicode letters or digits."""
    parts = F.split(F.lower(F.col(c)), WORD_SPLIT)
    return F.array_distinct(F.filter(parts, lambda w: F.length(w) > 0))


def detractor_comment_terms(spark: SparkSession, tables_dir: str, top: int = 50) -> DataFrame:
    """The ``top`` words found in most detractor comments of current surveys."""
    cur = _current(spark, tables_dir, "rating_value", "rating_comment").where(is_detractor() & F.col("rating_comment").isNotNull())
    words = cur.select(F.explode(comment_words()).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_comments"))
    best = counts.orderBy(F.col("n_comments").desc(), F.col("word").asc()).limit(top)
    w = Window.orderBy(F.col("n_comments").desc(), F.col("word").asc())
    return best.select(F.row_number().over(w).alias("rank"), "word", "n_comments")


def masked_current_surveys(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Current surveys without personal data; e-mails become stable pseudonyms.

    The pseudonym is a SHA-256 digest of a secret key and the trimmed, lower-cased address, so
    equal addresses map to equal pseudonyms and nobody without the key can test an address. Pass
    the same ``key`` each time to keep pseudonyms across runs; without one, each run draws its own.
    """
    key = key or secrets.token_hex(32)
    cur = _current(spark, tables_dir)
    norm = F.lower(F.trim(F.col("customer_email")))
    pseudo = F.when(norm != "", F.concat(F.lit("anon-"), F.sha2(F.concat(F.lit(key + ":"), norm), 256)))
    cols = []
    for c in cur.columns:
        if c in ("customer_cpf", "customer_name", "customer_phone"):
            cols.append(F.lit(None).cast(cur.schema[c].dataType).alias(c))
        elif c == "customer_email":
            cols.append(pseudo.alias(c))
        else:
            cols.append(F.col(c))
    return cur.select(*cols)


def nps_by_store_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net Promoter Score per store and ISO week of response (weeks start on Monday, UTC)."""
    cur = _current(spark, tables_dir, "store_id", "rating_dateTime", "rating_value").withColumn("week", F.date_trunc("week", F.to_timestamp(utc_date("rating_dateTime"))).cast("date"))
    return nps_report(cur, ["store_id", "week"]).select("store_id", "week", *NPS_COLUMNS)


def detractor_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How customers' next answers differ between detractors an operator followed up and those left alone.

    An answer is followed up if its current version has a revision dated before the customer's
    next answer. Looking for the next answer runs on ranges of (customer, time), so a customer
    with very many answers is spread over tasks.
    """
    checkpoint_root(spark)
    answers = (_current(spark, tables_dir, *SURVEY_VERSION_KEY, "customer_id", "rating_dateTime", "rating_value").where(is_valid_score() & F.col("customer_id").isNotNull() & F.col("rating_dateTime").isNotNull())
               .select("customer_id", "id", "datalog", "rating_lastUpdate", "rating_dateTime", "rating_value"))
    latest_first = [F.col("rating_dateTime").desc(), F.col("id").desc_nulls_first()]
    followed = skew.with_previous(answers, "customer_id", latest_first, ["rating_dateTime", "rating_value"], shuffle_partitions(spark), prefix="next_")
    taken = followed.where(is_detractor() & ~F.col("__is_first"))
    edits = (revision_history(spark, tables_dir).groupBy(*[F.col(r).alias(s) for r, s in zip(REVISION_VERSION_KEY, SURVEY_VERSION_KEY)])
             .agg(F.min(parse_plain_time("revisions_dateTime")).alias("edited_at")))
    change = F.col("next_rating_value") - F.col("rating_value")
    counted = (taken.join(edits, SURVEY_VERSION_KEY, "left")
               .groupBy(F.coalesce(F.col("edited_at") < F.col("next_rating_dateTime"), F.lit(False)).alias("followed_up"))
               .agg(F.count(F.lit(1)).alias("n_answers"), F.count_if(F.col("next_rating_value") > DETRACTOR_MAX).alias("n_recovered"),
                    F.avg(change).alias("avg_change")))
    both = spark.createDataFrame([(True,), (False,)], "followed_up boolean")
    return both.join(counted, "followed_up", "left").na.fill(0, ["n_answers", "n_recovered"])
