"""Per-key ordered numbering and previous-row lookup that stay balanced under hot keys.

A window partitioned by key puts every row of a key into one task; a key holding a third of
the data would then hold a third of the work in one task. Here rows are range-partitioned on
(key, order) instead: the range boundaries are sampled on the whole sort key, so a hot key's
rows are spread over many consecutive partitions. Each partition is sorted, rows are numbered
within (partition, key), and the few keys crossing a partition boundary (at most two per
partition) get their offset from the partitions before — a table of at most 3 rows per
partition, broadcast to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PID, SEQ = "__pid", "__seq"


def _ranged(df: DataFrame, key: str, order: Sequence[Column], partitions: int) -> DataFrame:
    """Rows range-partitioned and sorted on (key, order), tagged with partition and position.

    The result is checkpointed so the sort runs once for the several passes that read it.
    """
    sort = [F.col(key).asc_nulls_first(), *order]
    ranged = df.repartitionByRange(partitions, *sort).sortWithinPartitions(*sort)
    tagged = ranged.withColumn(PID, F.spark_partition_id()).withColumn(SEQ, F.monotonically_increasing_id())
    return tagged.checkpoint()


def _crossing_offsets(tagged: DataFrame, key: str) -> DataFrame:
    """(partition, key, rows of that key in earlier partitions) for keys spanning partitions."""
    ends = tagged.groupBy(PID).agg(F.min_by(F.col(key), F.col(SEQ)).alias("first"),
                                   F.max_by(F.col(key), F.col(SEQ)).alias("last"))
    edge_keys = ends.select(F.explode(F.array("first", "last")).alias(key)).distinct()
    # A key can be null; it is one group like any other, so match it null-safely.
    e = edge_keys.withColumnRenamed(key, "__k")
    on_edge = tagged.join(F.broadcast(e), tagged[key].eqNullSafe(e["__k"]), "left_semi")
    counts = on_edge.groupBy(PID, key).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(PID, key, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))


def _attach(tagged: DataFrame, small: DataFrame, key: str) -> DataFrame:
    s = small.withColumnRenamed(key, "__k").withColumnRenamed(PID, "__p")
    cond = (tagged[PID] == s["__p"]) & tagged[key].eqNullSafe(s["__k"])
    return tagged.join(F.broadcast(s), cond, "left").drop("__k", "__p")


def number_within_key(df: DataFrame, key: str, order: Sequence[Column], partitions: int,
                      out: str = "rank") -> DataFrame:
    """``df`` plus ``out`` = 1, 2, ... within each key by ``order`` (nulls of ``key`` as one group)."""
    tagged = _ranged(df, key, order, partitions)
    local = F.row_number().over(Window.partitionBy(PID, key).orderBy(SEQ))
    numbered = _attach(tagged.withColumn("__local", local), _crossing_offsets(tagged, key), key)
    return (numbered.withColumn(out, (F.coalesce("__offset", F.lit(0)) + F.col("__local")).cast("int"))
            .drop(PID, SEQ, "__local", "__offset"))


def with_previous(df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str], partitions: int,
                  prefix: str = "prev_") -> DataFrame:
    """``df`` plus ``prefix + c`` for each of ``columns`` from the previous row of the same key,
    and ``__is_first`` marking each key's first row."""
    tagged = _ranged(df, key, order, partitions)
    w = Window.partitionBy(PID, key).orderBy(SEQ)
    local = tagged.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in columns],
                          (F.row_number().over(w) == 1).alias("__local_first"))
    # Last row of every non-empty partition, offered to the first row of the next non-empty one
    # (range partitions can be empty). One row per partition, so the ordering window is tiny.
    ends = tagged.groupBy(PID).agg(F.max_by(F.struct(key, *columns), F.col(SEQ)).alias("__l"))
    nxt = F.lead(PID).over(Window.orderBy(PID))
    last = (ends.select(nxt.alias(PID), F.col(f"__l.{key}").alias(key),
                        *[F.col(f"__l.{c}").alias("__b_" + c) for c in columns], F.lit(True).alias("__has_b"))
            .where(F.col(PID).isNotNull()))
    joined = _attach(local, last, key)
    crossing = F.col("__local_first") & F.coalesce(F.col("__has_b"), F.lit(False))
    cols = [F.when(crossing, F.col("__b_" + c)).otherwise(F.col(prefix + c)).alias(prefix + c) for c in columns]
    first = (F.col("__local_first") & ~F.coalesce(F.col("__has_b"), F.lit(False))).alias("__is_first")
    keep = [c for c in df.columns]
    return joined.select(*keep, *cols, first)
