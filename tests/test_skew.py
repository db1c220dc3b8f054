"""Numbering and previous-row lookups on range partitions equal plain per-key windows, also
when one key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from snapflow.operators import skew, versions
from snapflow.plans import history
from tests.conftest import data_dir, same_rows


def histories(spark):
    h = spark.read.parquet(data_dir("odd") + "/survey_history.parquet")
    hot = h.withColumn("id", F.when(F.pmod(F.xxhash64("datalog", "transactionId"), 3) == 0, F.lit(42)).otherwise(F.col("id")))
    return [h, hot]


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_numbering_matches_window(spark, partitions):
    for h in histories(spark):
        expected = versions.rank_versions(h)
        got = skew.number_within_key(h, "id", versions.version_order(h.columns), partitions, "version_rank")
        assert same_rows(got, expected)


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_change_log_matches_window(spark, partitions):
    for h in histories(spark):
        assert same_rows(history.change_log(h, partitions), history.change_log(h))


def test_hot_key_is_spread(spark):
    h = histories(spark)[1]
    tagged = skew._ranged(h, "id", versions.version_order(h.columns), 8)
    per = tagged.where(F.col("id") == 42).groupBy(skew.PID).count().collect()
    assert len(per) > 1
