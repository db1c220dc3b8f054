"""Quality rules for documents, judged together with the host they come from.

Each document is measured once: words, symbols, repeated lines and repeated passages. The
share of failing documents of every host is shrunk towards the share typical of all hosts by
a beta prior fitted to the hosts themselves, so a host with three documents is not condemned
for one of them. A host whose shrunk share stays high is rejected with all its documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.llm.words import BLANKS, split_words
from snapflow.session import stored, table_path

SYMBOL = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_SYMBOLS = 0.5
MAX_HOST_FAILURES = 0.8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside ``window``-word passages that occur twice or more in ``words``.

    Passages are compared by 64-bit hashes. Sorting the hashed passages with their positions
    brings equal ones together, so the work stays close to linear in very long texts.
    """
    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.when(k + 1 < F.size(at), F.least(F.get(at, k + 1) - p, F.lit(window))).otherwise(window))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(hashes: Column) -> Column:
        def repeats(order: Column) -> Column:
            same = lambda p, other: F.coalesce(F.get(order, other)["h"] == p["h"], F.lit(False))
            marked = F.transform(order, lambda p, k: F.when(same(p, k - 1) | same(p, k + 1), p["i"]))
            return _let(F.sort_array(F.array_compact(marked)), covered)

        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(order, repeats))

    starts = F.when(F.size(words) >= window, F.sequence(F.lit(0), F.size(words) - window)).otherwise(F.array().cast("array<int>"))
    return _let(F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(window)])), count)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` plus the counts the rules look at; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return (docs.withColumn("words", split_words(text))
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
                "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": repeated_words(F.col("words")).cast("long")})
            .drop("words"))


def host_failures(checked: DataFrame) -> DataFrame:
    """``(host, rate)``: the share of failing documents of each host, shrunk by a beta prior.

    ``checked`` has ``host`` and ``failed``. The prior has the mean and, as far as the hosts
    differ by more than chance, the variance of the hosts' shares. It weighs as much as 1 document at
    least and 1,000 at most, so that neither very different nor equal hosts make it vanish or rule.
    """
    hosts = stored(checked.where("host is not null").groupBy("host")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")), "quality")
    share = F.col("bad") / F.col("n")
    prior = (hosts.agg((F.sum("bad") / F.sum("n")).alias("mean"), F.var_pop(share).alias("seen"), F.avg(1 / F.col("n")).alias("per_row"))
             .withColumn("chance", F.col("mean") * (1 - F.col("mean")) * F.col("per_row"))
             .withColumn("weight", F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.try_divide(
                 F.col("mean") * (1 - F.col("mean")), F.greatest(F.col("seen") - F.col("chance"), F.lit(1e-9))) - 1))))
    return stored(hosts.crossJoin(F.broadcast(prior)).select(  # the prior is one row
        "host", ((F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("rate")), "quality")


def quality_verdicts(docs: DataFrame, host: str = "source", carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (all by default) plus its counts, ``base_failed`` and ``kept``.

    A document fails by itself with under ``MIN_WORDS`` words, with more than
    ``MAX_REPEATED_PERCENT`` of its words in repeated passages, or with more than ``MAX_SYMBOLS`` symbols per word; the
    first two are ``base_failed``. It is kept if it does not fail and the shrunk failure share of
    its host is at most ``MAX_HOST_FAILURES``. Documents without a host are judged by themselves.
    Each row is a document of its own, repeated rows too; columns named like the results are replaced.
    """
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    carry = [c for c in (docs.columns if carry is None else carry) if c not in results]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), "text", F.col(host).alias("host"))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    checked = stored(measured(rows).drop("text").withColumn("base_failed", base)
                     .withColumn("failed", base | (F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))), "quality")
    kept = ~F.col("failed") & (F.coalesce("rate", F.lit(0.0)) <= MAX_HOST_FAILURES)
    return checked.join(host_failures(checked), "host", "left").withColumn("kept", kept).select("row.*", *results)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality_verdicts(spark.read.parquet(table_path(tables_dir, "documents")), carry=["doc_id"])
