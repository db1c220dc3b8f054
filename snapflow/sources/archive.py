"""A landing log with an archive of the rows that later loads have superseded.

Each version of the dataset holds the whole log and the rows that this version moved out of it,
written in one pass and made current in one step (see :mod:`snapflow.sources.versioned`). So a
run that stops part-way changes nothing, and archived rows are written once, never again. The
archive is the moved rows of all versions together; for that reason, don't restore an earlier
version of such a dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.sources import versioned
from snapflow.sources.files import path_exists
from snapflow.survey import SNAPSHOT_SCHEMA

TABLE = "snapshots"
FLAG = "archived"


def publish_log(spark: SparkSession, root: str, snapshots: DataFrame) -> int:
    """Make ``snapshots`` the log of ``root``, but for rows whose column ``archived`` is true: these join its archive."""
    folder = versioned.new_folder()
    snapshots.write.partitionBy(FLAG).parquet(f"{root}/{folder}/{TABLE}")
    return versioned.commit(spark, root, folder)


def _rows(spark: SparkSession, folders: list[str], archived: bool) -> DataFrame:
    parts = [f"{folder}/{TABLE}/{FLAG}={str(archived).lower()}" for folder in folders]
    if found := [part for part in parts if path_exists(spark, part)]:
        return spark.read.schema(SNAPSHOT_SCHEMA).option("recursiveFileLookup", "true").parquet(*found)
    return spark.createDataFrame([], SNAPSHOT_SCHEMA)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The snapshots still in the log; none if nothing was published yet."""
    return _rows(spark, [versioned.version_folder(spark, root)] if versioned.version_numbers(spark, root) else [], False)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All snapshots moved out of the log so far."""
    return _rows(spark, [versioned.version_folder(spark, root, n) for n in versioned.version_numbers(spark, root)], True)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Log and archive as one table, told apart by the column ``archived``."""
    return (read_log(spark, root).withColumn(FLAG, F.lit(False))
            .unionByName(read_archive(spark, root).withColumn(FLAG, F.lit(True))))
