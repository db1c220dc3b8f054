"""Versions that become current in one step, and the changes between them."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.operators import versions
from snapflow.operators.changes import apply_keyed_changes, apply_row_changes, keyed_changes, row_changes
from snapflow.plans import publications
from snapflow.sources import versioned
from snapflow.sources.files import read_table
from snapflow.survey import REVISION_TABLE, SURVEY_TABLE
from tests.conftest import data_dir, same_rows


def numbers(spark, n):
    return spark.range(n).select(F.col("id").alias("n"))


def test_readers_see_whole_versions_only(spark, tmp, monkeypatch):
    read = lambda version=None: tuple(versioned.read_version(spark, tmp, t, version).count() for t in ("a", "b"))
    with pytest.raises(ValueError, match="no version yet"):
        read()
    assert versioned.publish(spark, tmp, {"a": numbers(spark, 1), "b": numbers(spark, 2)}) == 1
    broken = numbers(spark, 9).select(F.raise_error(F.lit("stopped")).alias("n"))
    with pytest.raises(Exception, match="stopped"):  # after the first table of the pair was written
        versioned.publish(spark, tmp, {"a": numbers(spark, 3), "b": broken})
    assert read() == (1, 2) and versioned.version_numbers(spark, tmp) == [1]
    seen = []
    commit = versioned.commit
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "commit", lambda *args: (seen.append(read()), commit(*args))[1])  # both tables are written, none is current
        versioned.publish(spark, tmp, {"a": numbers(spark, 3), "b": numbers(spark, 4)})
    assert seen == [(1, 2)] and read() == (3, 4) and read(1) == (1, 2)
    assert versioned.restore(spark, tmp, 1) == 3 and read() == (1, 2) and read(2) == (3, 4)
    with pytest.raises(ValueError, match="no version 7"):
        read(7)


def test_writers_never_take_one_number(spark, tmp, monkeypatch):
    versioned.publish(spark, tmp, {"a": numbers(spark, 1)})
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "version_numbers", lambda *args: [])  # what a writer saw before the other one was done
        assert versioned.publish(spark, tmp, {"a": numbers(spark, 5)}) == 2
    assert [versioned.read_version(spark, tmp, "a", v).count() for v in (1, 2)] == [1, 5]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_monthly_versions_equal_full_resolutions(spark, tmp, scale):
    surveys, revisions = read_table(spark, data_dir(scale), "survey_history"), read_table(spark, data_dir(scale), "revision_history")
    closes = publications.MONTH_ENDS[3::6]
    report = {r.version: r for r in publications.publish_trusted_versions(spark, data_dir(scale), tmp, closes).collect()}
    former = None
    for version, close in enumerate([*closes, None], 1):
        current = versions.current_surveys(surveys if close is None else surveys.where(F.col("datalog") < F.lit(close)))
        assert same_rows(versioned.read_version(spark, f"{tmp}/trusted", SURVEY_TABLE, version), current)
        edits = versions.current_revisions(revisions, current)
        assert same_rows(versioned.read_version(spark, f"{tmp}/trusted", REVISION_TABLE, version), edits)
        changed = current if former is None else current.subtract(former)
        r = report.pop(version)
        assert (r.n_surveys, r.n_changed, r.n_revisions) == (current.count(), changed.count(), edits.count())
        former = current
    assert not report


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_turn_the_old_tables_into_the_new(spark, tmp, scale):
    surveys, revisions = read_table(spark, data_dir(scale), "survey_history"), read_table(spark, data_dir(scale), "revision_history")
    changes = publications.trusted_table_changes(spark, data_dir(scale), tmp)

    def state(at):
        current = versions.current_surveys(surveys.where(F.col("datalog") < F.lit(at)))
        return current, versions.current_revisions(revisions, current)

    (old, old_edits), (new, new_edits) = state(publications.PREVIOUS), state(publications.NOW)
    assert same_rows(apply_keyed_changes(old, changes, "id"), new)
    edits = spark.read.parquet(f"{tmp}/changes/{REVISION_TABLE}")
    assert same_rows(apply_row_changes(old_edits, edits), new_edits)
    if scale == "sf0.001":
        assert {r.change for r in changes.select("change").distinct().collect()} == {"insert", "update"}
        assert {r.change for r in edits.select("change").distinct().collect()} == {"added", "withdrawn"}


def test_changes_of_null_keys_values_and_removed_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "id long, a string, b long")
    old = table([(None, "x", 1), (1, None, None), (2, "same", None), (3, "gone", 1), (4, "a", 1)])
    new = table([(None, "X", 1), (1, None, None), (2, "same", None), (4, None, 1), (5, None, None)])
    changes: DataFrame = keyed_changes(old, new, "id")
    assert {tuple(r) for r in changes.collect()} == {("update", None, "X", 1), ("delete", 3, "gone", 1), ("update", 4, None, 1), ("insert", 5, None, None)}
    assert same_rows(apply_keyed_changes(old, changes, "id"), new)
    repeated = old.union(old)
    assert same_rows(apply_row_changes(repeated, row_changes(repeated, new)), new)
    assert keyed_changes(old, old, "id").isEmpty() and row_changes(old, repeated).isEmpty()
