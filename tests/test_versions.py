"""Version resolution and revision matching on small hand-made histories."""

import datetime as dt

from pyspark.sql import functions as F

from snapflow.operators import versions
from snapflow.survey import REVISION_COLUMN_NAMES, SURVEY_COLUMN_NAMES
from tests.conftest import data_dir, same_rows

T = dt.datetime


def surveys(spark, rows):
    """Survey rows from (id, datalog, lastUpdate, comment) tuples; other columns null."""
    full = []
    for sid, dl, lu, comment in rows:
        r = dict.fromkeys(SURVEY_COLUMN_NAMES)
        r.update(id=sid, datalog=dl, rating_lastUpdate=lu, rating_comment=comment)
        full.append(tuple(r[c] for c in SURVEY_COLUMN_NAMES))
    schema = spark.read.parquet(data_dir("sf0.001") + "/survey_history.parquet").schema
    return spark.createDataFrame(full, schema)


def revisions(spark, rows):
    full = []
    for sid, dl, lu, op in rows:
        r = dict.fromkeys(REVISION_COLUMN_NAMES)
        r.update(satisfaction_survey_id=sid, satisfaction_survey_datalog=dl,
                 satisfaction_survey_rating_lastUpdate=lu, revisions_callOperator=op)
        full.append(tuple(r[c] for c in REVISION_COLUMN_NAMES))
    schema = spark.read.parquet(data_dir("sf0.001") + "/revision_history.parquet").schema
    return spark.createDataFrame(full, schema)


def winners(df):
    return {r.id: (r.datalog, r.rating_lastUpdate, r.rating_comment) for r in versions.current_surveys(df).collect()}


def test_stale_refetch_never_wins(spark):
    df = surveys(spark, [(1, T(2024, 1, 2), T(2024, 1, 1, 12), "new"), (1, T(2024, 1, 5), T(2024, 1, 1), "stale")])
    assert winners(df)[1][2] == "new"


def test_boundary_refetch_later_ingest_wins(spark):
    df = surveys(spark, [(1, T(2024, 1, 2), T(2024, 1, 1), "a"), (1, T(2024, 1, 3), T(2024, 1, 1), "b")])
    assert winners(df)[1][2] == "b"


def test_dated_version_beats_undated(spark):
    df = surveys(spark, [(1, T(2024, 1, 9), None, "undated"), (1, T(2024, 1, 2), T(2024, 1, 1), "dated")])
    assert winners(df)[1][2] == "dated"


def test_full_tie_same_winner_in_any_order(spark):
    rows = [(1, T(2024, 1, 2), T(2024, 1, 1), c) for c in ["x", "y", "z", None]]
    a = winners(surveys(spark, rows))
    b = winners(surveys(spark, list(reversed(rows))).repartition(3))
    assert a == b and a[1][2] == "z"


def test_chosen_columns_equal_those_of_whole_rows(spark):
    for scale in ("sf0.001", "odd"):
        hist = spark.read.parquet(data_dir(scale) + "/survey_history.parquet")
        whole = versions.current_surveys(hist)
        for columns in (["id"], ["datalog", "id", "rating_lastUpdate"], ["rating_comment"], ["store_id", "id", "rating_value"], SURVEY_COLUMN_NAMES):
            got = versions.current_values(hist, columns)
            assert got.columns == columns and same_rows(got, whole.select(*columns))


def test_chosen_columns_of_tied_versions(spark):
    """Rows tied on the version key and differing in the chosen column are told apart by the columns before it."""
    late, early = T(2024, 1, 2), T(2024, 1, 1)
    rows = [(1, late, early, "a"), (1, late, early, "b"), (1, early, early, "z"), (2, late, None, "c"), (2, late, None, None),
            (None, late, None, "d"), (None, late, None, "e"), (3, None, None, "f"), (3, None, None, "f"), (4, late, early, None)]
    amount = F.when(F.col("rating_comment").isin("a", "d"), 9).when(F.col("rating_comment").isNull(), 8).cast("long")
    df = surveys(spark, rows).withColumn("amount", amount)
    got = {r.id: r.rating_comment for r in versions.current_values(df, ["id", "rating_comment"]).collect()}
    assert got == {1: "a", 2: None, None: "d", 3: "f", 4: None}
    assert versions.current_values(df.limit(0), ["id", "rating_comment"]).count() == 0


def test_chosen_columns_read_nothing_else(spark):
    hist = spark.read.parquet(data_dir("sf0.001") + "/survey_history.parquet")
    plan = versions.current_values(hist, ["id", "datalog"])._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,datalog:timestamp,rating_lastUpdate:timestamp>" in plan


def test_null_ids_form_one_group(spark):
    df = surveys(spark, [(None, T(2024, 1, 2), None, "a"), (None, T(2024, 1, 3), None, "b"), (2, T(2024, 1, 1), None, "c")])
    w = winners(df)
    assert set(w) == {None, 2} and w[None][2] == "b"


def test_idempotent_and_partition_independent(spark):
    hist = spark.read.parquet(data_dir("sf0.001") + "/survey_history.parquet")
    cur = versions.current_surveys(hist)
    assert same_rows(versions.current_surveys(cur), cur)
    assert same_rows(versions.current_surveys(hist.repartition(7, "rating_comment")), cur)


def test_current_revisions_null_handling(spark):
    s = surveys(spark, [(1, T(2024, 1, 2), None, "only undated version"), (2, T(2024, 1, 2), T(2024, 1, 1), "x")])
    r = revisions(spark, [(1, T(2024, 1, 2), None, "op"), (2, T(2024, 1, 2), T(2024, 1, 1), "op"),
                          (2, T(2024, 1, 2), T(2024, 1, 1), "op"), (2, T(2023, 1, 2), T(2023, 1, 1), "old")])
    cur = versions.current_surveys(s)
    strict = versions.current_revisions(r, cur).collect()
    safe = versions.current_revisions(r, cur, null_safe=True).collect()
    assert [(x.satisfaction_survey_id, x.revisions_callOperator) for x in strict] == [(2, "op")]
    assert sorted((x.satisfaction_survey_id, x.revisions_callOperator) for x in safe) == [(1, "op"), (2, "op")]


def test_rank_one_is_current(spark):
    hist = spark.read.parquet(data_dir("odd") + "/survey_history.parquet")
    ranked = versions.rank_versions(hist)
    assert same_rows(ranked.where(F.col("version_rank") == 1).drop("version_rank"), versions.current_surveys(hist))
    gaps = ranked.groupBy("id").agg(F.max("version_rank").alias("m"), F.count("*").alias("n")).where("m != n")
    assert gaps.count() == 0


def test_current_surveys_plan_limits_before_shuffle(spark):
    hist = spark.read.parquet(data_dir("sf0.001") + "/survey_history.parquet")
    plan = versions.current_surveys(hist)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    revs = spark.read.parquet(data_dir("sf0.001") + "/revision_history.parquet")
    joined = versions.current_revisions(revs, versions.current_surveys(hist))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in joined
