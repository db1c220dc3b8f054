"""Pattern-finding jobs: shared customer identities, copied comments, a detractor text model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.scores import is_detractor, is_valid_score
from snapflow.functions.times import parse_time
from snapflow.operators.components import connected_components, star_links
from snapflow.operators.similarity import near_duplicate_pairs
from snapflow.operators.text_model import score_documents, train_word_weights
from snapflow.plans.zones import current_from_history
from snapflow.session import stored, use_utc
from snapflow.sources.files import read_snapshots

SYMBOL = r"[\p{So}\p{Sk}]"


def word_list(c: str = "rating_comment"):
    """Lower-cased words of a text in order: maximal runs of Unicode letters or digits."""
    return F.filter(F.split(F.lower(F.col(c)), r"[^\p{L}\p{Nd}]+"), lambda w: F.length(w) > 0)


def comment_tokens(words: str, c: str = "rating_comment"):
    """Distinct words, adjacent word pairs and pictographic symbols (emoji carry sentiment) of a comment.

    ``words`` names a column already holding :func:`word_list` of the comment, so the text is
    split once per row.
    """
    w = F.col(words)
    pairs = F.transform(F.arrays_zip(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))),
                                     F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0)))),
                        lambda p: F.concat_ws(" ", p.getField("0"), p.getField("1")))
    symbols = F.regexp_extract_all(F.col(c), F.lit(f"({SYMBOL})"), 1)
    return F.array_distinct(F.concat(w, pairs, symbols))


MIN_PHONE_DIGITS = 8


def identity_links(snapshots: DataFrame) -> DataFrame:
    """``(customer_id, value)`` links through normalised e-mail, phone digits and taxpayer number."""
    c = snapshots.select(F.col("customer.id").alias("customer_id"), F.col("customer.email").alias("e"),
                         F.col("customer.phone").alias("p"), F.col("customer.cpf").alias("cpf"))
    c = c.where(F.col("customer_id").isNotNull())
    email = F.lower(F.trim("e"))
    digits = F.regexp_replace("p", r"[^0-9]", "")
    values = F.array_compact(F.array(
        F.when(email != "", F.concat(F.lit("email:"), email)),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("phone:"), digits)),
        F.when(F.col("cpf").isNotNull(), F.concat(F.lit("cpf:"), F.col("cpf").cast("string"))),
    ))
    return c.select("customer_id", F.explode(values).alias("value")).distinct()


def identities(snapshots: DataFrame) -> DataFrame:
    """Stored ``(customer_id, cluster_id)`` of every customer id; ``cluster_id`` is the least id of the same person."""
    labels = connected_components(star_links(identity_links(snapshots), "customer_id", "value"))
    ids = snapshots.select(F.col("customer.id").alias("customer_id")).where("customer_id is not null").distinct()
    return stored(ids.join(labels, F.col("customer_id") == F.col("node"), "left")
                  .select("customer_id", F.coalesce("label", "customer_id").alias("cluster_id")), "identities")


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids grouped transitively through a shared e-mail, phone or taxpayer number.

    Ids without any link to another id form a cluster of their own.
    """
    use_utc(spark)
    clusters = identities(read_snapshots(spark, tables_dir))
    sizes = stored(clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "identities")
    return clusters.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per person: all their customer ids and the latest known e-mail, phone, name and taxpayer number.

    Each value is the one given with the latest answer that has it, then the latest landing, then the
    greatest. Rows are reduced to one per customer id and survey before they meet the identities.
    """
    use_utc(spark)
    snapshots = read_snapshots(spark, tables_dir)
    text = lambda c: F.nullif(F.trim(c), F.lit(""))
    contact = {"email": F.lower(text("customer.email")), "phone": text("customer.phone"), "name": text("customer.name"), "cpf": F.col("customer.cpf")}
    rows = snapshots.where("customer.id is not null").select(
        F.col("customer.id").alias("customer_id"), "id", parse_time("rating.dateTime").alias("answered"), parse_time("datalog").alias("landed"),
        *[value.alias(name) for name, value in contact.items()])
    latest = [F.max(F.when(F.col(name).isNotNull(), F.struct("answered", "landed", name))).alias(name) for name in contact]
    surveys = rows.groupBy("customer_id", "id").agg(F.max("answered").alias("answered"), *latest)
    people = surveys.join(identities(snapshots), "customer_id").groupBy(F.col("cluster_id").alias("person_id")).agg(
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"), *[F.max(name)[name].alias(name) for name in contact],
        F.count_distinct("id").alias("n_surveys"), F.max("answered").alias("last_answer"))
    return people.select("person_id", "customer_ids", *contact, "n_surveys", "last_answer")


def comment_near_duplicates(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of different current surveys whose comments are nearly identical."""
    use_utc(spark)
    cur = current_from_history(spark, tables_dir, "id", "rating_comment").where(F.col("id").isNotNull())
    return near_duplicate_pairs(cur, "id", "rating_comment", threshold=threshold).select("id_a", "id_b", "similarity")


def detractor_comment_model(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Probability that a comment comes from a detractor, learned from comment text only.

    Surveys with ``id % folds == 0`` are held out and scored; the others train the model.
    """
    use_utc(spark)
    cur = current_from_history(spark, tables_dir, "id", "rating_value", "rating_comment")
    docs = (cur.where(F.col("id").isNotNull() & is_valid_score() & F.col("rating_comment").rlike(r"\S"))
            .select("id", is_detractor().alias("label"), "rating_comment", word_list().alias("__w"))
            .select("id", "label", comment_tokens("__w").alias("words")))
    held = F.pmod(F.col("id"), F.lit(folds)) == 0
    weights, prior = train_word_weights(docs.where(~held))
    test = docs.where(held)
    scored = score_documents(test, weights, prior)
    return test.select("id", "label").join(scored, "id").select("id", "label", F.col("p").alias("p_detractor"))
