"""File sources and sinks.

Writers replace or append whole datasets and hand back a DataFrame that reads what was
written, so later steps start from stored data instead of recomputing the plan (and lineage
is cut at every zone boundary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflow.session import table_path
from snapflow.survey import SNAPSHOT_SCHEMA


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A whole Parquet dataset; filters and projections reach the scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing log as nested snapshots, read under the fixed snapshot schema."""
    return scan_parquet(spark, table_path(tables_dir, "snapshots"), SNAPSHOT_SCHEMA)


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """A landing folder of JSON Lines files as ``(file, line)`` rows, one per line of text.

    Lines stay text here; parsing under the fixed schema happens afterwards, so a bad value
    costs only its own field.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def compact(df: DataFrame, files: int | None = None) -> DataFrame:
    """Set the output file count; without a count let adaptive execution balance the files."""
    if files is None:
        return df
    return df.repartition(files)


def overwrite_parquet(df: DataFrame, path: str, files: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the dataset at ``path`` and return a reader of what was written."""
    writer = compact(df, files).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to the dataset at ``path``, keeping earlier ones."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_text(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add one-string-column rows as lines of text, keeping earlier files."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def publish_stored(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point the catalog table ``name`` at the Parquet dataset already written at ``path``.

    Only catalog metadata changes, so publishing costs no data copy, and the earlier files stay
    where they are. A table of the same columns moves to the new files in one step; only with
    other columns is the name missing for a moment.
    """
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} owns its files; dropping it would delete them")
    if exists and spark.table(name).schema == spark.read.parquet(path).schema:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)
