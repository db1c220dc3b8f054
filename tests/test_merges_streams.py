"""Incremental and streaming maintenance end in the same tables as a full rebuild."""

import os

from pyspark.sql import functions as F

from snapflow.operators import flatten, merge, versions
from snapflow.plans import merges, zones
from snapflow.sources.files import read_snapshots
from tests.conftest import data_dir, same_rows


def test_upserts_equal_full_resolution(spark, tmp):
    d = data_dir("odd")
    assert same_rows(merges.upsert_current_surveys(spark, d, f"{tmp}/s"), zones.current_surveys(spark, d))
    assert same_rows(merges.upsert_current_revisions(spark, d, f"{tmp}/r"), zones.current_revisions(spark, d))


def test_merging_the_same_batch_twice_changes_nothing(spark, tmp):
    d = data_dir("sf0.001")
    hist, revs = zones.survey_history(spark, d), zones.revision_history(spark, d)
    merges.init_state(spark, tmp, hist, revs, buckets=4)
    before_s = spark.read.parquet(f"{tmp}/surveys").where("not __empty_bucket").drop("bucket")
    before_s = spark.createDataFrame(before_s.collect(), before_s.schema)
    merges.merge_batch(spark, tmp, hist, revs, buckets=4)
    after = spark.read.parquet(f"{tmp}/surveys").where("not __empty_bucket").drop("bucket")
    assert same_rows(after, before_s)


def test_stored_rows_stay_in_their_buckets_when_merged(spark, tmp):
    merge.write_bucketed(spark.range(50).withColumn("v", F.lit(1)), tmp, "id", 4)
    batch = spark.range(40, 60).withColumn("v", F.lit(2))
    with merge.bucketed_table(spark, tmp, "id", 4) as name:
        both = merge.stored_rows(spark, name).unionByName(merge._dealt(batch, "id", 4))
        plan = versions.latest_per_key(both, ["id"], [F.col("v").desc()])._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1  # that of the batch
    merge.upsert_latest(spark, tmp, batch, "id", [F.col("v").desc()], 4)
    assert sorted(map(tuple, merge.read_bucketed(spark, tmp).collect())) == [(i, 1 if i < 40 else 2) for i in range(60)]


def test_incremental_refresh_independent_of_grouping(spark, tmp):
    d = data_dir("odd")
    full_s = zones.refresh_tables(spark, d, f"{tmp}/full")
    for n in (45, 400):
        got = merges.incremental_refresh(spark, d, f"{tmp}/inc{n}", days_per_run=n, buckets=4)
        assert same_rows(got, full_s)
    revs = spark.read.parquet(f"{tmp}/inc45/state/revisions").where("not __empty_bucket").drop("bucket", "__empty_bucket")
    full_r = spark.read.parquet(f"{tmp}/full/trusted/satisfaction_survey_revisions")
    assert same_rows(revs, full_r)


def _split_files(spark, src, out, parts=4):
    spark.read.parquet(src).repartition(parts).write.mode("overwrite").parquet(out)
    return sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
