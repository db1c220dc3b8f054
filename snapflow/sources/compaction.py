"""Rewriting a dataset into a chosen number of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapflow.sources.versioned import commit, new_folder, read_version


def compact_dataset(spark: SparkSession, root: str, name: str, files: int) -> DataFrame:
    """Rewrite the table ``name`` of the versioned dataset ``root`` as exactly ``files`` files with the same rows.

    Each new file takes whole parts of the stored ones, which are smaller than shuffled rows. Only when
    these parts are too few or too uneven to fill every file are the rows dealt out one by one. The new files become
    current in one step, once all are written; readers of the former ones are not disturbed.
    Returns a reader of the rewritten table.
    """
    rows = read_version(spark, root, name)
    folder = new_folder()
    if len(rows.inputFiles()) >= files:
        rows.coalesce(files).write.parquet(f"{root}/{folder}/{name}")
        if len(spark.read.parquet(f"{root}/{folder}/{name}").inputFiles()) == files:
            commit(spark, root, folder)
            return read_version(spark, root, name)
        folder = new_folder()
    rows.repartition(files).write.parquet(f"{root}/{folder}/{name}")
    commit(spark, root, folder)
    return read_version(spark, root, name)
