"""Paging completeness, landing and cursors on hand-made responses and control rows (made up)."""

import datetime as dt
import json

from snapflow.operators import cursors
from snapflow.sources import pages as api

T = dt.datetime
W = ("acct", "2024-01-01", "2024-01-06")


def body(*ids, **extra):
    return json.dumps({"records": [dict({"id": i}, **extra) for i in ids], "page": 0})


def responses(spark, rows):
    data = [(i, *W[:1], W[1], W[2], page, status, at, b) for i, (page, status, at, b) in enumerate(rows)]
    return spark.createDataFrame(
        data, "request_id long, source string, date_from string, date_to string, page int, status int, fetched_at timestamp, body string")


def test_retry_and_duplicate_fetch(spark):
    p = responses(spark, [
        (1, 200, T(2024, 1, 6, 9, 0, 0), body(1, 2)),
        (2, 503, T(2024, 1, 6, 9, 0, 1), ""),
        (2, 200, T(2024, 1, 6, 9, 0, 2), body(3)),
        (2, 200, T(2024, 1, 6, 9, 0, 3), body(3, 4)),  # a second fetch of page 2: the earliest counts
        (3, 200, T(2024, 1, 6, 9, 0, 4, 123456), body()),
    ])
    c = api.page_counts(p).first()
    assert (c.requests, c.failed, c.pages, c.records, c.complete, c.last_page) == (5, 1, 3, 3, True, 3)
    landed = api.land_windows(p).orderBy("page", "position").collect()
    assert [(r.page, r.position, r.id) for r in landed] == [(1, 1, 1), (1, 2, 2), (2, 1, 3)]
    assert landed[0].datalog == T(2024, 1, 6, 9, 0, 4, 123000)
    stamped = json.loads(landed[0].record)
    assert stamped == {"id": 1, "datalog": "2024-01-06T09:00:04.123Z"}


def test_incomplete_window_lands_nothing(spark):
    p = responses(spark, [(1, 200, T(2024, 1, 6), body(1)), (3, 200, T(2024, 1, 6, 1), body())])
    c = api.page_counts(p).first()
    assert not c.complete and c.last_page is None
    assert api.land_windows(p).count() == 0


def test_record_members_kept_as_they_are(spark):
    p = responses(spark, [(1, 200, T(2024, 1, 6), json.dumps({"records": [{"id": "7", "amount": 1.5, "tags": ["x"]}]})),
                          (2, 200, T(2024, 1, 6, 1), body())])
    r = api.land_windows(p).first()
    assert r.id is None
    assert json.loads(r.record) == {"id": "7", "amount": 1.5, "tags": ["x"], "datalog": "2024-01-06T01:00:00.000Z"}


def log(spark, rows):
    return spark.createDataFrame(rows, "source string, last_process string, written_at timestamp")


def test_cursor_state_skips_invalid_rows(spark):
    l = log(spark, [("a", "2024-01-01", T(2024, 1, 1)), ("a", "2024-02-30", T(2024, 2, 1)),
                    ("a", " 2024-01-05", T(2024, 3, 1)), ("a", "05/01/2024", T(2024, 3, 2)),
                    ("b", None, None)])
    s = {r.source: r for r in cursors.cursor_state(l).collect()}
    assert s["a"].cursor == dt.date(2024, 1, 1) and s["a"].n_rows == 4 and s["a"].n_invalid == 3
    assert s["b"].cursor is None and s["b"].n_invalid == 1


def test_backfill_windows_share_boundary_days(spark):
    l = log(spark, [("a", "2024-01-01", T(2024, 1, 1)), ("f", "2024-02-01", T(2024, 1, 1))])
    w = cursors.backfill_windows(cursors.cursor_state(l), dt.date(2024, 1, 12)).orderBy("source", "window_no").collect()
    assert [(r.source, r.window_no, str(r.date_from), str(r.date_to)) for r in w] == [
        ("a", 1, "2024-01-01", "2024-01-06"), ("a", 2, "2024-01-06", "2024-01-11"), ("a", 3, "2024-01-11", "2024-01-12")]


def test_today_at_source_offset():
    assert cursors.today_at_offset(T(2024, 1, 2, 2, 59, 59, tzinfo=dt.timezone.utc)) == dt.date(2024, 1, 1)
    assert cursors.today_at_offset(T(2024, 1, 2, 3, 0, 0, tzinfo=dt.timezone.utc)) == dt.date(2024, 1, 2)


def test_plan_windows_initial_and_future(spark):
    l = log(spark, [("a", "2025-01-08", T(2025, 1, 8)), ("b", None, None), ("c", "2025-06-01", T(2025, 1, 1))])
    w = {r.source: (str(r.date_from), str(r.date_to)) for r in cursors.plan_windows(cursors.cursor_state(l), dt.date(2025, 1, 10)).collect()}
    assert w == {"a": ("2025-01-08", "2025-01-10"), "b": ("2024-01-01", "2024-01-06")}


def test_advance_only_past_complete_windows(spark):
    l = log(spark, [("a", "2024-01-01", T(2024, 1, 1)), ("b", "2024-01-01", T(2024, 1, 1))])
    day = lambda month, n: dt.date(2024, month, n)
    windows = spark.createDataFrame([("a", day(1, 1), day(1, 6), True), ("a", dt.date(2023, 11, 26), dt.date(2023, 12, 1), False), ("a", day(1, 6), day(1, 11), False),
                                     ("a", day(1, 11), day(1, 16), True), ("new", day(2, 1), day(2, 6), True)], "source string, date_from date, date_to date, complete boolean")
    r = {x.source: tuple(x)[1:] for x in cursors.advance_cursors(cursors.cursor_state(l), windows).collect()}
    assert r == {"a": (day(1, 1), day(1, 6), True), "b": (day(1, 1), day(1, 1), False), "new": (None, day(2, 6), True)}
