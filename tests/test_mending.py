"""Mending wrongly typed values in landed lines; the lines are made up for the test."""

import json

import pytest

from snapflow.plans import landing_lines
from snapflow.survey import REVISION_TABLE, SURVEY_TABLE
from snapflow.sources.mending import mended_line
from tests.conftest import data_dir


@pytest.mark.parametrize("line,mended", [
    ('{"id": " 007 "}', {"id": 7}), ('{"id": "-12"}', {"id": -12}), ('{"amount": 12.0}', {"amount": 12}), ('{"amount": 1.2e3}', {"amount": 1200}),
    ('{"amount": 9007199254740993.0}', {"amount": 9007199254740993}), ('{"amount": "9223372036854775807"}', {"amount": 2 ** 63 - 1}),
    ('{"amount": 0e999999999}', {"amount": 0}), ('{"type": 5}', {"type": "5"}), ('{"type": true}', {"type": "true"}),
    ('{"reversed": "FALSE"}', {"reversed": False}), ('{"id": null, "reversed": true, "other": 1.5}', {"id": None, "reversed": True}),
    ('{"rating": {"value": "9", "motives": {"negative": [{"description": 3}, null]}}}', {"rating": {"value": 9, "motives": {"negative": [{"description": "3"}, None]}}}),
    ('{"revisions": [{"callOperator": 7, "history": {"rating": {"new": 9}, "motives": {"positive": [1, "a"]}}}]}',
     {"revisions": [{"callOperator": "7", "history": {"rating": {"new": "9"}, "motives": {"positive": ["1", "a"]}}}]}),
])
def test_values_with_one_meaning_are_mended(line, mended):
    assert json.loads(mended_line(line)) == mended


@pytest.mark.parametrize("line", [
    '{"amount": 99.5}', '{"id": "None"}', '{"id": ""}', '{"id": "1 2"}', '{"id": "+1"}', '{"id": "1.0"}', '{"id": "١"}', '{"id": true}',
    '{"id": "9223372036854775808"}', '{"id": 9223372036854775808}', '{"id": 1e999999999}', '{"type": 1.5}', '{"type": {}}', '{"reversed": 1}',
    '{"reversed": "yes"}', '{"store": "7"}', '{"revisions": {}}', '{"id": "5", "amount": 0.5}',
])
def test_values_of_uncertain_meaning_keep_their_line_in_quarantine(line):
    assert mended_line(line) is None


def test_mended_lines_replace_incomplete_rows(spark, tmp):
    full = {"id": "41", "datalog": "2024-03-06T09:00:12.345Z", "rating": {"value": "9"}, "revisions": [{"callOperator": 5, "dateTime": "x"}]}
    lines = [json.dumps(full), json.dumps(full), json.dumps({"id": 42, "amount": 1.5}), json.dumps({"id": 43, "type": "\ud800"}), "", '{"id": ']
    spark.createDataFrame([("f", line) for line in lines], "file string, line string").write.parquet(f"{tmp}/landed_lines.parquet")
    got = landing_lines.recover_quarantined_lines(spark, tmp, f"{tmp}/out").collect()
    assert [(r.id, r.rating_value, str(r.datalog)) for r in got] == [(41, 9, "2024-03-06 09:00:12.345000")] * 2
    raw = spark.read.parquet(f"{tmp}/out/raw/{SURVEY_TABLE}").collect()
    assert sorted((r.id or 0, r.rating_value or 0) for r in raw) == [(0, 0), (41, 9), (41, 9), (42, 0), (43, 0)]
    edits = spark.read.parquet(f"{tmp}/out/raw/{REVISION_TABLE}").collect()
    assert [(r.satisfaction_survey_id, r.revisions_callOperator) for r in edits] == [(41, "5")] * 2
    left = spark.read.parquet(f"{tmp}/out/quarantine/landed_lines").collect()
    assert sorted((r.reason, r.line) for r in left) == [("blank", ""), ("malformed", '{"id": '), ("type_mismatch", lines[2])]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_only_type_mismatches_leave_quarantine(spark, tmp, scale):
    before = landing_lines.quarantine_bad_lines(spark, data_dir(scale), f"{tmp}/a")
    n = landing_lines.recover_quarantined_lines(spark, data_dir(scale), f"{tmp}/b").count()
    left = spark.read.parquet(f"{tmp}/b/quarantine/landed_lines")
    assert n + left.count() == before.count() and left.exceptAll(before).isEmpty()
