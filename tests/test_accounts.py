"""Loading every API account to today, against a plain loop over its windows."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from snapflow.operators.flatten import flatten_surveys
from snapflow.operators.versions import current_surveys
from snapflow.plans import accounts, loads
from snapflow.plans.landing_lines import parse_lines
from tests.conftest import data_dir, same_rows

TODAY = dt.date(2025, 1, 10)


def real_date(text):
    try:
        return dt.date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


def expected_outcomes(log, pages):
    """Each account's windows one after the other, as one program with one request at a time would load them."""
    answers = {}
    for r in sorted(pages, key=lambda r: (r.fetched_at, r.request_id)):
        try:
            records = json.loads(r.body).get("records") if r.status == 200 else None
        except (ValueError, AttributeError):
            records = None
        if isinstance(records, list):
            answers.setdefault((r.source, r.date_from, r.date_to, r.page), len(records))
    starts = defaultdict(list)
    for r in log:
        starts[r.source].append(real_date(r.last_process))
    rows = set()
    for source, dates in starts.items():
        cursor = min((d for d in dates if d), default=dt.date(2024, 1, 1))
        while cursor < TODAY:
            end, landed, total = min(cursor + dt.timedelta(days=5), TODAY), False, 0
            for page in range(1, 25):
                n = answers.get((source, str(cursor), str(end), page))
                landed = n == 0
                if not n:
                    break
                total += n
            rows.add((source, cursor, end, total if landed else 0, landed, end if landed else cursor))
            if not landed:
                break
            cursor = end
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recorded_accounts_match_a_plain_loop(spark, tmp, scale):
    log, pages = (spark.read.parquet(f"{data_dir(scale)}/{t}.parquet").collect() for t in ("cursor_log", "api_pages"))
    got = accounts.load_api_accounts(spark, data_dir(scale), tmp).collect()
    assert {tuple(r) for r in got} == expected_outcomes(log, pages) and len(got) == len({tuple(r)[:2] for r in got})
    assert sum(r.n_records for r in got) == (spark.read.text(f"{tmp}/landing").count() if any(r.n_records for r in got) else 0)


def write_page(api, source, day, page, records):
    os.makedirs(f"{api}/{source}/{day}", exist_ok=True)
    with open(f"{api}/{source}/{day}/{page}.json", "w", encoding="utf-8") as f:
        json.dump({"records": records}, f)


def test_too_many_pages_fail_a_window(spark):
    windows = spark.createDataFrame([("a", "2024-01-01", "2024-01-06"), ("a", "2024-01-06", "2024-01-11")], "source string, date_from string, date_to string")
    first = spark.createDataFrame([("a", "2024-01-01", "2024-01-06", p, 1) for p in range(1, 26)], "source string, date_from string, date_to string, page int, n_records int")
    got = accounts.window_outcomes(windows, first).collect()
    assert [(r.date_from, r.n_records, r.landed, r.cursor_after, r.reason) for r in got] == [("2024-01-01", 0, False, "2024-01-01", "page 24 still has records")]


def test_cursors_stop_between_two_complete_windows_that_surround_a_failed_one(spark, tmp):
    at = dt.datetime(2024, 2, 1)
    rows = [(i, "a", f"2024-01-{day:02}", f"2024-01-{day + 5:02}", 1, status, at, '{"records": []}') for i, (day, status) in enumerate([(1, 200), (6, 500), (11, 200)])]
    spark.createDataFrame(rows, "request_id long, source string, date_from string, date_to string, page int, status int, fetched_at timestamp, body string").write.parquet(f"{tmp}/api_pages.parquet")
    spark.createDataFrame([("a", "2024-01-01", at)], "source string, last_process string, written_at timestamp").write.parquet(f"{tmp}/cursor_log.parquet")
    moved = loads.advance_cursor(spark, tmp, f"{tmp}/out").collect()
    assert [tuple(r) for r in moved] == [("a", dt.date(2024, 1, 1), dt.date(2024, 1, 6), True)]


def test_recorded_pages_reach_the_trusted_table(spark, tmp):
    """The landed lines are worked out page by page in plain Python."""
    pages = defaultdict(dict)
    for r in sorted(spark.read.parquet(f"{data_dir('sf0.001')}/api_pages.parquet").collect(), key=lambda r: (r.fetched_at, r.request_id)):
        if r.status == 200 and r.page is not None:
            pages[r.source, r.date_from, r.date_to].setdefault(r.page, r)
    lines = []
    for window in pages.values():
        records, page = [], 1
        while page in window and page <= 24 and (found := json.loads(window[page].body)["records"]):
            records, page = records + found, page + 1
        if page in window and page <= 24:
            stamp = window[page].fetched_at.isoformat(timespec="milliseconds") + "Z"
            lines += [(json.dumps(record | {"datalog": stamp}),) for record in records]
    expected = current_surveys(flatten_surveys(parse_lines(spark.createDataFrame(lines, "line string"), keep=())))
    assert lines and same_rows(loads.pages_to_trusted(spark, data_dir("sf0.001"), tmp), expected)


def test_members_of_all_pages_become_columns(spark, tmp):
    """Responses made up for the test: members come and go and change their kind."""
    records = [[{"id": 1, "amount": 2, "tags": ["a"]}, {"id": 2, "amount": 1.5}], [{"id": 3, "late": True, "store": {"id": 5}}, {"id": 4, "late": "x"}], []]
    rows = [(i, "a", "2024-01-01", "2024-01-06", i, 200, dt.datetime(2024, 1, 7), json.dumps({"records": r})) for i, r in enumerate(records, 1)]
    spark.createDataFrame(rows, "request_id long, source string, date_from string, date_to string, page int, status int, fetched_at timestamp, body string").write.parquet(f"{tmp}/api_pages.parquet")
    got = {r.id: r.asDict() for r in loads.union_page_records(spark, tmp).collect()}
    none = {"amount": None, "late": None, "store": None, "tags": None}
    assert got == {1: none | {"id": 1, "amount": 2.0, "tags": '["a"]'}, 2: none | {"id": 2, "amount": 1.5},
                   3: none | {"id": 3, "late": "true", "store": '{"id":5}'}, 4: none | {"id": 4, "late": "x"}}
