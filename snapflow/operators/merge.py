"""Upserts into Parquet tables laid out in hash buckets of their key.

A table is stored partitioned by ``bucket = pmod(hash(key), n)``, which is also how Spark numbers the
buckets of its own bucketed tables. A merge registers the table as one for as long as it runs, so
joining and ranking by key leaves the stored rows in their buckets: only the batch is shuffled.
A merge reads only the buckets a batch touches (a list of at most ``n`` numbers) and replaces just those bucket folders with dynamic partition overwrite,
once all new files are written. Untouched buckets are never rewritten. Choose the bucket count
so that one bucket holds at most a gigabyte: a merge rewrites whole buckets, each in one task. The survey table and its
revision table use the same hash, so a survey and its revisions live in the same bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators.versions import latest_per_key

BUCKET = "bucket"
MARKER = "__empty_bucket"
DEFAULT_BUCKETS = 16


def bucket_of(key: Column | str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket number of a key; a null key has a bucket of its own like any value."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(k), F.lit(buckets)).cast("int")


def _markers(spark: SparkSession, like: DataFrame, buckets: DataFrame) -> DataFrame:
    """One placeholder row per bucket in ``buckets``: null data, flagged so readers skip it."""
    cols = [c for c in like.columns if c not in (BUCKET, MARKER)]
    schema = {f.name: f.dataType for f in like.schema.fields}
    return buckets.select(*[F.lit(None).cast(schema[c]).alias(c) for c in cols], F.lit(True).alias(MARKER), BUCKET)


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace the table at ``path`` with ``df`` laid out in key buckets.

    Every bucket folder gets a placeholder row, so the table's schema and layout exist even
    while it holds no rows.
    """
    spark = df.sparkSession
    rows = df.withColumn(MARKER, F.lit(False)).withColumn(BUCKET, bucket_of(key, buckets))
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias(BUCKET))
    name = _table_name()
    (rows.repartition(buckets, key).unionByName(_markers(spark, rows, all_buckets)).write.mode("overwrite")
     .option("path", path).partitionBy(BUCKET).bucketBy(buckets, key).saveAsTable(name))
    spark.sql(f"DROP TABLE {name}")  # the files at ``path`` stay


def _table_name() -> str:
    return f"merge_{uuid.uuid4().hex}"


@contextmanager
def bucketed_table(spark: SparkSession, path: str, key: str, buckets: int = DEFAULT_BUCKETS) -> Iterator[str]:
    """Name of a catalog table over the bucketed files at ``path``, valid inside the block.

    Joins, windows and distinct rows by ``key`` need no shuffle of its rows.
    """
    name, location = _table_name(), path.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
              f"PARTITIONED BY ({BUCKET}) CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    try:
        spark.catalog.recoverPartitions(name)
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")  # the files at ``path`` stay


def stored_rows(spark: SparkSession, name: str, touched: Sequence[int] | None = None) -> DataFrame:
    """The rows of a :func:`bucketed_table`, or of its ``touched`` buckets.

    They keep all stored columns: only then does Spark see that a union with rows dealt out the same
    way (:func:`_dealt`) needs no shuffle.
    """
    rows = spark.table(name).where(~F.col(MARKER))
    return rows if touched is None else rows.where(F.col(BUCKET).isin(list(touched)))


def _dealt(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """``rows`` dealt out as the stored ones are, with the layout columns."""
    return rows.repartition(buckets, key).withColumn(MARKER, F.lit(False)).withColumn(BUCKET, bucket_of(key, buckets))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a bucketed table, without layout columns."""
    return spark.read.parquet(path).where(~F.col(MARKER)).drop(MARKER, BUCKET)


def _touched_buckets(keys: DataFrame, key: str, buckets: int) -> list[int]:
    return [b for b, in keys.select(bucket_of(key, buckets)).distinct().collect()]


def _replace_buckets(spark: SparkSession, name: str, rows: DataFrame, touched: list[int]) -> None:
    """Overwrite exactly the ``touched`` buckets of the table ``name`` with ``rows`` (which have all its columns).

    Each touched bucket gets a marker row, so its old folder is replaced even if no rows are left.
    The rows may be computed from the table itself.
    """
    markers = _markers(spark, rows, spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int"))
    out = rows.unionByName(markers).select(*spark.table(name).columns)
    out.write.insertInto(name, overwrite=True)


def upsert_latest(spark: SparkSession, path: str, batch: DataFrame, key: str, order: Sequence[Column],
                  buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge ``batch`` into the one-row-per-key table at ``path``, keeping each key's first row by ``order``."""
    touched = _touched_buckets(batch, key, buckets)
    if not touched:
        return
    # One row per key goes to the buckets, so a key with many rows does not pile up there.
    new = _dealt(latest_per_key(batch, [key], order), key, buckets)
    with bucketed_table(spark, path, key, buckets) as name:
        merged = latest_per_key(stored_rows(spark, name, touched).unionByName(new), [key], order)
        _replace_buckets(spark, name, merged, touched)


def replace_children(spark: SparkSession, name: str, changed_parents: DataFrame, parent_key: str,
                     children: DataFrame, child_key: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace the children of ``changed_parents`` in the :func:`bucketed_table` ``name`` with ``children``, which have its columns.

    Children of other parents in the touched buckets are kept as they are.
    """
    changed = changed_parents.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull())
    touched = _touched_buckets(changed, child_key, buckets)
    if not touched:
        return
    kept = stored_rows(spark, name, touched).join(changed, child_key, "left_anti")
    # Stored children are distinct already, and no new child has a parent of theirs.
    new = children.dropDuplicates().repartition(buckets, child_key)
    _replace_buckets(spark, name, kept.unionByName(new), touched)


def merge_children(spark: SparkSession, parents_path: str, children_path: str, touched: DataFrame, candidates: DataFrame,
                   parent_key: str, child_key: str, match: Callable[[DataFrame, DataFrame], DataFrame],
                   buckets: int = DEFAULT_BUCKETS) -> None:
    """Bring the children of the ``touched`` parents up to date with the parent table.

    ``touched`` holds parent keys. Their children become what ``match(children, parents)`` keeps of the
    stored children and the ``candidates``.
    """
    with (bucketed_table(spark, parents_path, parent_key, buckets) as parents,
          bucketed_table(spark, children_path, child_key, buckets) as name):
        changed = stored_rows(spark, parents).join(touched, parent_key, "left_semi")
        known = stored_rows(spark, name)
        columns = [c for c in known.columns if c not in (MARKER, BUCKET)]
        pool = known.unionByName(_dealt(candidates.select(*columns).dropDuplicates(), child_key, buckets))
        replace_children(spark, name, changed, parent_key, match(pool, changed), child_key, buckets)
