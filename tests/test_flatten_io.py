"""Flattening rules, JSON round trips and file operators on small made-up snapshots."""

import datetime as dt
import json

from pyspark.sql import functions as F

from snapflow.operators import batches, flatten
from snapflow.plans import landing_log
from snapflow.sources.compaction import compact_dataset
from snapflow.sources.files import read_snapshots
from snapflow.sources.versioned import publish
from snapflow.survey import SNAPSHOT_SCHEMA
from tests.conftest import data_dir, same_rows

# Snapshots made up for the test: a full one, one with null structs and lists, and odd lists.
SNAPSHOTS = [
    {"id": 1, "datalog": "2024-03-06T09:00:12.345Z", "store": {"id": 5, "externalId": 9, "name": "S"},
     "employee": {"externalId": "007", "id": 3, "name": "E"},
     "rating": {"dateTime": "2024-03-01 10:00:00", "lastUpdate": "2024-03-01T10:00:00.000-03:00", "value": 9,
                "motives": {"negative": [{"description": "a"}, None, {"description": None}], "positive": []}},
     "revisions": [{"callOperator": "op", "dateTime": "2024-03-02 00:00:00",
                    "history": {"rating": {"new": "9", "old": "3"}, "motives": {"positive": ["x", '{"description":"z"}'],
                                                                                  "negative": [{"description": "n"}]}}},
                   None]},
    {"id": 2, "datalog": "bad", "store": None, "rating": {"motives": None}, "revisions": []},
    {"id": None, "datalog": "2024-03-06 09:00:00", "rating": None, "revisions": None},
]


def snapshots(spark):
    lines = spark.createDataFrame([(json.dumps(s),) for s in SNAPSHOTS], "line string")
    return lines.select(F.from_json("line", SNAPSHOT_SCHEMA).alias("s")).select("s.*")


def test_flatten_surveys_rules(spark):
    rows = flatten.flatten_surveys(snapshots(spark)).orderBy(F.col("id").asc_nulls_last()).collect()
    a, b, c = rows
    assert a.store_external_id == 9 and a.employee_external_id == "007"
    assert a.datalog == dt.datetime(2024, 3, 6, 9, 0, 12, 345000)
    assert a.rating_lastUpdate == dt.datetime(2024, 3, 1, 13, 0, 0)
    assert a.rating_motives_negative_description == "[a, null, null]"
    assert a.rating_motives_positive_description == "[]"
    assert b.datalog is None and b.store_id is None and b.rating_motives_negative_description is None
    assert c.id is None and c.datalog == dt.datetime(2024, 3, 6, 9, 0, 0)


def test_flatten_revisions_rules(spark):
    rows = flatten.flatten_revisions(snapshots(spark)).collect()
    assert len(rows) == 2  # empty and null lists give no row; a null element gives a row
    full = [r for r in rows if r.revisions_callOperator == "op"][0]
    assert full.satisfaction_survey_id == 1 and full.revisions_dateTime == "2024-03-02 00:00:00"
    assert full.revisions_history_motives_positive == '[x, {"description":"z"}]'
    assert full.revisions_history_motives_negative_description == "[n]"
    assert full.revisions_history_rating_new == "9"
    empty = [r for r in rows if r.revisions_callOperator is None][0]
    assert empty.satisfaction_survey_id == 1 and empty.revisions_history_rating_new is None


def test_flat_row_counts_on_tables(spark):
    s = read_snapshots(spark, data_dir("sf0.001"))
    assert flatten.flatten_surveys(s).count() == s.count()
    expected = s.select(F.sum(F.coalesce(F.size("revisions"), F.lit(0)))).first()[0]
    assert flatten.flatten_revisions(s).count() == expected


def test_encode_json_round_trip(spark):
    d = data_dir("odd")
    s = read_snapshots(spark, d)
    enc = landing_log.encode_snapshots_json(spark, d)
    back = enc.select(F.from_json("json", SNAPSHOT_SCHEMA).alias("s")).select("s.*")
    assert same_rows(back, s)


def test_compaction_takes_whole_parts_of_stored_files(spark, tmp):
    publish(spark, f"{tmp}/log", {"log": spark.range(0, 800, 1, 8).selectExpr("id", "floor(id / 100) as part")})
    out = compact_dataset(spark, f"{tmp}/log", "log", 2)
    parts = out.groupBy(F.input_file_name()).agg(F.count_distinct("part").alias("n")).collect()
    assert [r["n"] for r in parts] == [4, 4]
    assert out.count() == out.distinct().count() == 800


def test_compaction_keeps_rows(spark, tmp):
    s = read_snapshots(spark, data_dir("odd"))
    publish(spark, f"{tmp}/landing", {"log": s})
    out = compact_dataset(spark, f"{tmp}/landing", "log", 3)
    assert len(out.inputFiles()) == 3
    assert same_rows(out, s)


def test_select_window_inclusive_days(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 0),), (dt.datetime(2024, 3, 5, 23, 59, 59),),
                                (dt.datetime(2024, 3, 6, 0, 0),), (dt.datetime(2024, 2, 29, 23, 59),), (None,)], "t timestamp")
    got = batches.select_window(df, "t", "2024-03-01", "2024-03-05").count()
    assert got == 2


def test_union_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(2, 5)], "id long, b long")
    u = batches.union_batches(a, b).orderBy("id").collect()
    assert [tuple(r) for r in u] == [(1, "x", None), (2, None, 5)]


def test_identical_nested_rows_are_counted(spark):
    """Rows made up for the test: nulls, null structs, empty lists and null elements all differ."""
    rows = [(1, ("a", ["x"])), (1, ("a", ["x"])), (1, ("a", ["x", None])), (1, ("a", [])), (1, ("a", None)), (1, (None, None)), (1, None), (1, None),
            (1, ("null", None)), (None, None), (1, ('a","b', None))]
    df = spark.createDataFrame(rows, "id long, nested struct<t string, l array<string>>")
    got = sorted(r.copies for r in landing_log.identical_rows(df, "id").collect())
    assert got == [1] * 7 + [2, 2]
