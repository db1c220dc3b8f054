"""The stream over all API accounts: its records, restarts and failed windows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from snapflow.plans.accounts import api_answers
from snapflow.sources import versioned
from snapflow.streaming import accounts
from tests.conftest import data_dir, same_rows
from tests.test_accounts import expected_outcomes, write_page

PAGES = "request_id long, source string, date_from string, date_to string, page int, status int, fetched_at timestamp, body string"
TODAY = dt.date(2024, 1, 13)


def expected_records(log, pages):
    """Every record of the windows that a plain loop over the accounts receives."""
    answers = {}
    for r in sorted(pages, key=lambda r: (r.fetched_at, r.request_id)):
        try:
            records = json.loads(r.body).get("records") if r.status == 200 else None
        except (ValueError, AttributeError):
            records = None
        if isinstance(records, list):
            answers.setdefault((r.source, r.date_from, r.date_to, r.page), records)
    rows = []
    for source, start, end, _, landed, _ in expected_outcomes(log, pages):
        page = 1
        while landed and (records := answers[source, str(start), str(end), page]):
            rows += [(source, start, end, page, i, r.get("id") if isinstance(r.get("id"), int) else None, json.dumps(r, sort_keys=True)) for i, r in enumerate(records, 1)]
            page += 1
    return sorted(rows, key=lambda r: r[:5])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recorded_accounts_give_the_records_of_a_plain_loop(spark, tmp, scale):
    log, pages = (spark.read.parquet(f"{data_dir(scale)}/{t}.parquet").collect() for t in ("cursor_log", "api_pages"))
    got = accounts.stream_api_accounts(spark, data_dir(scale), tmp).collect()
    found = sorted(((*r[:6], json.dumps(json.loads(r.record), sort_keys=True)) for r in got), key=lambda r: r[:5])
    assert found == expected_records(log, pages)


def made_up_api(spark, failing=()):
    """Responses made up for the test: one record in every window of the accounts a and b, but for failing ones."""
    rows = []
    for source in "ab":
        for day, end in ((1, 6), (6, 11), (11, 13)):
            for page, records in ((1, [{"id": day}]), (2, [])):
                status = 500 if (source, day) in failing and page == 2 else 200
                rows.append((len(rows), source, f"2024-01-{day:02}", f"2024-01-{end:02}", page, status, dt.datetime(2024, 2, 1), json.dumps({"records": records})))
    return spark.createDataFrame(rows, PAGES)


def test_restarts_go_on_and_failed_windows_are_asked_for_again(spark, tmp, monkeypatch):
    log = spark.createDataFrame([("a", None), ("b", "2024-01-01")], "source string, last_process string")
    asked = []

    def answers(failing=()):
        pages = made_up_api(spark, failing)
        return lambda windows: (asked.append({tuple(r)[:2] for r in windows.collect()}), pages.join(windows, ["source", "date_from", "date_to"], "left_semi"))[1]

    def run(*failing):
        records = accounts.run_account_stream(spark, tmp, log, answers(failing), lambda: TODAY, windows=1)
        return sorted((r.source, r.id) for r in records.collect())

    commit = versioned.commit
    with monkeypatch.context() as patch:  # the stream dies after its first batch was published, before it notes that
        patch.setattr(versioned, "commit", lambda *args: (commit(*args), 1 / 0))
        with pytest.raises(Exception, match="ZeroDivisionError"):
            run(("b", 6))
    assert sorted((r.source, r.id) for r in accounts.received_records(spark, tmp).collect()) == [("a", 1), ("b", 1)]
    assert run(("b", 6)) == [("a", 1), ("a", 6), ("a", 11), ("b", 1)]
    assert {r.source: r.cursor for r in accounts.positions(spark, tmp, log).collect()} == {"a": TODAY, "b": dt.date(2024, 1, 6)}
    assert asked[-1] == {("b", "2024-01-06")}
    everything = [(s, day) for s in "ab" for day in (1, 6, 11)]
    assert run() == everything and run() == everything


def test_a_batch_stopped_before_its_publication_leaves_nothing(spark, tmp, monkeypatch):
    log, pages = spark.createDataFrame([("a", None)], "source string, last_process string"), made_up_api(spark)
    load = lambda: accounts.load_batch(spark, tmp, 0, log, lambda windows: pages, TODAY)
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load()
    assert accounts.received_records(spark, tmp).isEmpty()
    assert load() and accounts.received_records(spark, tmp).count() == 3
    assert load() and accounts.received_records(spark, tmp).count() == 3
    new = log.union(spark.createDataFrame([("c", "2024-01-10")], log.schema))
    assert same_rows(accounts.positions(spark, tmp, new).where("source = 'c'").select(F.col("cursor").cast("string")), spark.createDataFrame([("2024-01-10",)], "c string"))


def test_responses_fetched_from_an_api(spark, tmp):
    """Responses made up for the test."""
    for day in (1, 6, 11):
        write_page(f"{tmp}/api", "a", f"2024-01-{day:02}", 1, [{"id": day}, {"id": -day}])
        write_page(f"{tmp}/api", "a", f"2024-01-{day:02}", 2, [])
    log = spark.createDataFrame([("a", None)], "source string, last_process string")
    got = accounts.run_account_stream(spark, f"{tmp}/stream", log, api_answers(f"{tmp}/api/{{source}}", transport="file"), lambda: TODAY)
    assert sorted((r.date_from.day, r.page, r.position, r.id) for r in got.collect()) == [(d, 1, i, d * s) for d in (1, 6, 11) for i, s in ((1, 1), (2, -1))]
