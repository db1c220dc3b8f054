"""Landed-line parsing, checks and inference. The JSON lines below are made up for the test."""

from pyspark.sql import functions as F

from snapflow.plans.landing_lines import classify_lines, parse_lines
from snapflow.sources import landing
from tests.conftest import data_dir

LINES = [
    ("f1", '{"id": 1, "amount": 5, "store": {"id": 7}}', None),
    ("f1", "   ", "blank"),
    ("f1", "", "blank"),
    ("f1", 'not json {"id": 1}', "malformed"),
    ("f1", '{"id": 1, "amount": 5', "malformed"),
    ("f1", "[1, 2]", "malformed"),
    ("f1", '{"id": 1, "amount": 1.5}', "type_mismatch"),
    ("f1", '{"id": 1, "externalId": "012"}', "type_mismatch"),
    ("f1", '{"id": 1, "store": "x"}', "type_mismatch"),
    ("f1", '{"id": 1, "reversed": "true"}', "type_mismatch"),
    ("f1", '{"id": 1, "customer": {"email": 3}}', "type_mismatch"),
    ("f1", '{"id": 1, "revisions": [{"history": {"rating": {"new": 5}}}]}', "type_mismatch"),
    ("f1", '{"id": 1, "revisions": [{"history": {"motives": {"positive": ["ok", {"description": "z"}]}}}]}', "type_mismatch"),
    ("f2", '{"id": 2, "nps_class": "promoter", "journey": null, "rating": {"motives": {"negative": []}}}', None),
    ("f2", '{"id": 99999999999999999999}', "type_mismatch"),
]


def lines_df(spark):
    return spark.createDataFrame([(f, l) for f, l, _ in LINES], "file string, line string")


def test_first_fault_of_each_line(spark):
    got = [r.reason for r in classify_lines(lines_df(spark)).collect()]
    assert got == [r for _, _, r in LINES]
    both = lines_df(spark).select(landing.line_fault(F.col("line")).alias("a"), landing.line_fault_udf(F.col("line")).alias("b"))
    assert [r.a for r in both.collect()] == [r for _, _, r in LINES]
    assert [r.b for r in both.collect()] == [r for _, _, r in LINES]


def test_fault_functions_agree_on_landed_lines(spark):
    lines = spark.read.parquet(data_dir("odd") + "/landed_lines.parquet")
    both = lines.select(landing.line_fault(F.col("line")).alias("a"), landing.line_fault_udf(F.col("line")).alias("b"))
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    assert both.where(F.col("a").isNotNull()).count() > 0


def test_parse_keeps_the_rest_of_a_row(spark):
    rows = parse_lines(lines_df(spark)).select("id", "amount", "externalId", F.col("store.id").alias("sid"),
                                               "revisions").collect()
    assert len(rows) == len(LINES) - 2  # blank lines give no row
    by_line = {i: r for i, r in enumerate(rows)}
    assert by_line[0].amount == 5 and by_line[0].sid == 7
    assert by_line[1].id is None and by_line[2].id is None and by_line[3].id is None  # not objects: all null
    assert by_line[4].id == 1 and by_line[4].amount is None
    assert by_line[5].id == 1 and by_line[5].externalId is None
    assert by_line[10].revisions[0].history.motives.positive == ["ok", '{"description":"z"}']


def test_widest_kind(spark):
    df = spark.createDataFrame(
        [("a", '{"x": 1, "y": 1, "z": true, "w": null, "v": [1], "u": {"k": 1}}'),
         ("a", '{"x": 2, "y": 1.5, "z": "t", "w": null, "v": [], "u": 5}'),
         ("a", "garbage")], "file string, line string")
    v = landing.parse_variant(F.col("line"))
    members = (df.select("file", F.explode(landing.top_level_members(v)).alias("m", "val"))
               .groupBy("m").agg(F.collect_set(landing.value_kind(F.col("val"))).alias("k"))
               .select("m", landing.widest_kind(F.col("k")).alias("t")))
    assert {r.m: r.t for r in members.collect()} == {
        "x": "bigint", "y": "double", "z": "string", "w": "string", "v": "array", "u": "string"}


def test_only_one_complete_object_gives_values(spark):
    whole = ['{"id": 1}', ' {"id": 1, "id_list": [1, {"a": "}]"}]} ']
    broken = ['{"id": 1} trailing', '{"id": 1}{"id": 2}', '{"id": 1}, {"id": 2}', '{"id": 1}] {"id": 2}', '{"id": 1}} {', "{'id': 1}",
              '{"id": 1, "amount": NaN}', '[{"id": 1}]', '{"id": 1', "1", "null", "nothing"]
    lines = spark.createDataFrame([("f", line) for line in whole + broken], "file string, line string")
    assert [r.id for r in parse_lines(lines).collect()] == [1] * len(whole) + [None] * len(broken)
    assert [r.reason for r in classify_lines(lines).collect()] == [None] * len(whole) + ["malformed"] * len(broken)


def test_a_bad_list_element_costs_only_itself(spark):
    line = ('{"id": 1, "revisions": [{"callOperator": "a"}, 5, {"callOperator": "b", "history": {"motives": {"negative": [7, {"description": "late"}]}}}],'
            ' "rating": {"value": 3, "motives": {"negative": [{"description": "slow"}, "text", null]}}}')
    row = parse_lines(spark.createDataFrame([("f", line)], "file string, line string")).first()
    assert [r and r.callOperator for r in row.revisions] == ["a", None, "b"]
    assert [m and m.description for m in row.revisions[2].history.motives.negative] == [None, "late"]
    assert [m and m.description for m in row.rating.motives.negative] == ["slow", None, None]
    assert row.rating.value == 3
