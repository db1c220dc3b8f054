"""Reports that compare Net Promoter Scores: first and later answers, before and after edits, month and month.

All of them count each survey once, in its current version, and only scores from 0 to 10.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.functions.scores import is_detractor, is_promoter, is_valid_score, nps_counts, nps_value
from snapflow.functions.times import parse_plain_time, utc_month
from snapflow.operators import versions
from snapflow.operators.aggregates import with_total
from snapflow.operators.motives import explode_motives
from snapflow.plans.landing_log import current_snapshots
from snapflow.plans.zones import current_from_history, revision_history
from snapflow.session import use_utc
from snapflow.sources.files import read_snapshots
from snapflow.survey import REVISION_VERSION_KEY, SURVEY_VERSION_KEY


def _balance(score: str = "rating_value") -> Column:
    """1 for a promoter, -1 for a detractor, else 0: the score of a group is 100 times its average."""
    return is_promoter(score).cast("long") - is_detractor(score).cast("long")


def customer_first_vs_repeat_nps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net Promoter Score of customers' first answers against that of all their later ones; always two rows.

    Each customer is reduced to counts and the first answer before the shuffle, so one with very
    many answers costs no more than others.
    """
    use_utc(spark)
    answers = current_from_history(spark, tables_dir, "customer_id", "id", "rating_dateTime", "rating_value").where(
        is_valid_score() & F.col("customer_id").isNotNull() & F.col("rating_dateTime").isNotNull())
    first = F.min(F.struct("rating_dateTime", F.col("id").isNull().alias("no_id"), "id", "rating_value"))["rating_value"]
    customers = answers.groupBy("customer_id").agg(first.alias("first"), *nps_counts(passives=False))
    started = {"promoters": is_promoter("first").cast("long"), "detractors": is_detractor("first").cast("long")}
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    both = customers.agg(
        F.struct(F.lit("first").alias("answer"), F.count(F.lit(1)).alias("n_customers"), F.count(F.lit(1)).alias("n_answers"),
                 *[total(c).alias(name) for name, c in started.items()]).alias("first"),
        F.struct(F.lit("later").alias("answer"), F.count_if(F.col("valid") > 1).alias("n_customers"), total(F.col("valid") - 1).alias("n_answers"),
                 *[total(F.col(name) - c).alias(name) for name, c in started.items()]).alias("later"))
    return both.select(F.inline(F.array("first", "later"))).withColumn("nps", nps_value("n_answers"))


def motive_nps_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the score of surveys that mention a motive differs from that of all others."""
    use_utc(spark)
    scored = (current_snapshots(read_snapshots(spark, tables_dir)).where(is_valid_score())
              .select("_neg", "_pos", _balance().alias("balance")))
    everyone = scored.agg(F.count(F.lit(1)).alias("all_surveys"), F.sum("balance").alias("all_balance"))
    mentions = explode_motives(scored, ["balance"]).groupBy("polarity", "motive").agg(
        F.count(F.lit(1)).alias("n_surveys"), F.sum("balance").alias("balance"))
    others = F.col("all_surveys") - F.col("n_surveys")
    return (with_total(mentions, everyone)
            .withColumn("nps_with", 100.0 * F.col("balance") / F.col("n_surveys"))
            .withColumn("nps_without", F.when(others > 0, 100.0 * (F.col("all_balance") - F.col("balance")) / others))
            .select("polarity", "motive", "n_surveys", "nps_with", "nps_without", (F.col("nps_with") - F.col("nps_without")).alias("impact")))


def nps_before_after_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, the score customers gave at first against the score after operators' edits.

    The first score is the old value of the survey's earliest dated score edit. Edits are reduced to
    one per survey version before they meet the surveys.
    """
    use_utc(spark)
    surveys = current_from_history(spark, tables_dir, *SURVEY_VERSION_KEY, "store_id", "rating_value")
    text = F.trim("revisions_history_rating_old")
    edits = revision_history(spark, tables_dir).select(
        *[F.col(r).alias(s) for r, s in zip(REVISION_VERSION_KEY, SURVEY_VERSION_KEY)], parse_plain_time("revisions_dateTime").alias("at"),
        F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint")).alias("old"),
        F.coalesce("revisions_history_rating_old", "revisions_history_rating_new").isNotNull().alias("scored"))
    earliest = edits.where(F.col("scored") & F.col("at").isNotNull()).groupBy(*SURVEY_VERSION_KEY).agg(
        F.min(F.struct("at", F.col("old").isNull().alias("unread"), "old")).alias("edit"))
    before = F.when(F.col("edit").isNotNull(), F.col("edit.old")).otherwise(F.col("rating_value"))
    score = lambda c: F.when(F.count_if(is_valid_score(c)) > 0, 100.0 * F.sum(_balance(c)) / F.count_if(is_valid_score(c)))
    return (surveys.join(earliest, SURVEY_VERSION_KEY, "left").withColumn("before", before).groupBy("store_id")
            .agg(F.count("edit").alias("n_edited"), score("before").alias("nps_before"), score("rating_value").alias("nps_after")))


def nps_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each store added to the change of the overall score from one month with answers to the next.

    ``score_effect`` comes from the store's own score, ``mix_effect`` from its share of all answers;
    over all stores of a month they add up to the whole change.
    """
    use_utc(spark)
    answers = current_from_history(spark, tables_dir, "store_id", "rating_dateTime", "rating_value").where(
        is_valid_score() & F.col("rating_dateTime").isNotNull())
    stores = answers.groupBy(utc_month("rating_dateTime").alias("month"), "store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_balance()).alias("balance"))
    calendar = Window.orderBy("month")  # one row per month
    months = stores.groupBy("month").agg(F.sum("n").alias("all_n"), (100.0 * F.sum("balance") / F.sum("n")).alias("overall"))
    months = months.select("*", F.lead("month").over(calendar).alias("next_month"), F.lag("overall").over(calendar).alias("overall_before"))
    placed = stores.join(months, "month").select(
        "month", "next_month", "store_id", F.struct((F.col("n") / F.col("all_n")).alias("share"), (100.0 * F.col("balance") / F.col("n")).alias("score")).alias("state"))
    nothing = F.lit(None).cast(placed.schema["state"].dataType)
    sides = (placed.select("month", "store_id", F.col("state").alias("now"), nothing.alias("before"))
             .union(placed.where("next_month is not null").select("next_month", "store_id", nothing, "state")))
    pairs = sides.groupBy("month", "store_id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    w0, w1 = (F.coalesce(F.col(f"{side}.share"), F.lit(0.0)) for side in ("before", "now"))
    s0, s1 = F.coalesce("before.score", "now.score"), F.coalesce("now.score", "before.score")
    return (pairs.join(months.where("overall_before is not null"), "month")
            .select("month", "store_id", F.round((w0 + w1) / 2 * (s1 - s0), 6).alias("score_effect"),
                    F.round((w1 - w0) * (s0 + s1 - F.col("overall_before") - F.col("overall")) / 2, 6).alias("mix_effect")))


def survey_revision_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current revisions with the old and new comment, score and reversed flag side by side, and which of them changed."""
    use_utc(spark)
    revisions = versions.current_revisions(revision_history(spark, tables_dir), current_from_history(spark, tables_dir, *SURVEY_VERSION_KEY))
    fields = ["comment", "rating", "reversed"]
    value = lambda field, side: F.col(f"revisions_history_{field}_{side}")
    changed = F.array_compact(F.array(*[F.when(~value(f, "old").eqNullSafe(value(f, "new")), F.lit(f)) for f in fields]))
    return revisions.select(
        F.col("satisfaction_survey_id").alias("id"), F.col("revisions_callOperator").alias("callOperator"),
        F.col("revisions_dateTime").alias("dateTime"), changed.alias("changed"),
        *[value(f, side).alias(f"{f}_{side}") for f in fields for side in ("old", "new")])
