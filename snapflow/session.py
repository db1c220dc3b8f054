"""Session helpers: a UTC session for the jobs and a shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def builder(app_name: str = "snapflow", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join partitions and
    turns small joins into broadcasts at run time, based on measured sizes.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        b = b.master(master)
    return b


def use_utc(spark: SparkSession) -> None:
    """Render and truncate times in UTC, the zone all stored instants are defined in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a local-mode
    session without it gets a fresh folder of its own under the system temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running snapflow jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snapflow-"))
    return str(spark.sparkContext.getCheckpointDir()).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/snapflow-runs/{name}-{uuid.uuid4().hex[:12]}"


_WORKING_COPIES: ContextVar[list[str] | None] = ContextVar("working copies", default=None)


@contextmanager
def working_copies() -> Iterator[list[str]]:
    """Collects the folders that :func:`stored` writes inside the block, so that they can be removed later."""
    token = _WORKING_COPIES.set([])
    try:
        yield _WORKING_COPIES.get()
    finally:
        _WORKING_COPIES.reset(token)


def remove_copies(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders collected by :func:`working_copies`, once nothing reads them any more."""
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new run folder of the job ``name`` and read back.

    Later plans start from the stored rows: nothing is computed twice, sizes are known, and
    lost executors cost no more than the steps since the write.
    """
    path = run_dir(df.sparkSession, name)
    if (made := _WORKING_COPIES.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
