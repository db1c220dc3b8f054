"""Datasets whose new versions become current in one step.

A dataset folder holds the tables of each version in a folder of their own, and a log with one
small file per version that names this folder. A version exists once its log file does, and that
file is moved into place complete. So a reader sees the former version or the new one, for all
tables together, and never a part of either. Nothing is overwritten or deleted: every version can
still be read, and an earlier one becomes current again by a new entry in the log.

File systems that refuse to move a file onto another, such as HDFS, also keep two writers from
taking one number. On stores without such a move, let one writer publish at a time.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

LOG = "_versions"


def _log_file(spark: SparkSession, root: str, name: str = ""):
    """A path in the log of ``root`` and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{LOG}/{name}")
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_folder() -> str:
    """Name of an unused folder for the tables of one version."""
    return f"data-{uuid.uuid4().hex}"


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all versions published in ``root``, oldest first; the last one is current."""
    path, fs = _log_file(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n) for n in names if n.isdigit())


def commit(spark: SparkSession, root: str, folder: str) -> int:
    """Make the tables in ``folder`` of ``root``, which are written completely, the current version; returns its number."""
    jvm = spark.sparkContext._jvm
    draft, fs = _log_file(spark, root, f".draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(folder.encode())
    stream.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    number = max(version_numbers(spark, root), default=0) + 1
    while True:
        try:
            files.rename(draft, _log_file(spark, root, f"{number:010}")[0], no_overwrite)
            return number
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception):
                raise
            number += 1  # another writer was faster


def version_folder(spark: SparkSession, root: str, version: int | None = None) -> str:
    """Path of the tables of one version, by default the current one."""
    published = version_numbers(spark, root)
    number = published[-1] if version is None and published else version
    if number not in published:
        raise ValueError(f"{root} has no version {version if version is not None else 'yet'}")
    path, fs = _log_file(spark, root, f"{number:010}")
    stream = fs.open(path)
    folder = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return f"{root.rstrip('/')}/{folder}"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> int:
    """Write all ``tables`` and then make them the current version together; returns its number.

    A publication that stops part-way leaves the former version current. The tables may be
    computed from the versions of ``root`` itself.
    """
    folder = new_folder()
    for name, table in tables.items():
        table.write.parquet(f"{root}/{folder}/{name}")
    return commit(spark, root, folder)


def read_version(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """The table ``name`` of one version, by default the current one."""
    return spark.read.parquet(f"{version_folder(spark, root, version)}/{name}")


def restore(spark: SparkSession, root: str, version: int) -> int:
    """Make an earlier version current again, under a new number."""
    return commit(spark, root, version_folder(spark, root, version).rsplit(f"{root.rstrip('/')}/", 1)[1])
