"""The paged API source, through recorded responses in files (made up for the test)."""

import datetime as dt
import io
import json
import os
import urllib.error
import urllib.request

import pytest
from pyspark.sql import functions as F

from snapflow.plans.loads import load_from_api
from snapflow.sources.api import DayPartition, PagingError, SurveyApiReader, paged_source
from snapflow.sources.pages import land_windows


def _write(root, day, page, records):
    os.makedirs(os.path.join(root, day), exist_ok=True)
    with open(os.path.join(root, day, f"{page}.json"), "w", encoding="utf-8") as f:
        json.dump({"records": records, "page": page}, f)


def test_pages_each_day_until_empty(spark, tmp):
    _write(tmp, "2024-01-01", 1, [{"id": 1}, {"id": 2}])
    _write(tmp, "2024-01-01", 2, [{"id": 3}])
    _write(tmp, "2024-01-01", 3, [])
    _write(tmp, "2024-01-02", 1, [])
    pages = paged_source(spark, tmp, "acct", "2024-01-01", "2024-01-02", transport="file")
    rows = pages.orderBy("date_from", "page").collect()
    assert [(r.date_from, r.page, r.status) for r in rows] == [
        ("2024-01-01", 1, 200), ("2024-01-01", 2, 200), ("2024-01-01", 3, 200), ("2024-01-02", 1, 200)]
    staged = pages.withColumn("request_id", F.monotonically_increasing_id())
    landed = land_windows(staged).collect()
    assert sorted(r.id for r in landed) == [1, 2, 3]


def test_page_cap_fails_the_read(spark, tmp):
    for p in range(1, 4):
        _write(tmp, "2024-01-01", p, [{"id": p}])
    with pytest.raises(Exception, match="no empty page"):
        paged_source(spark, tmp, "acct", "2024-01-01", "2024-01-01", max_pages=3, transport="file").collect()


def test_missing_page_fails_after_bounded_retries(spark, tmp):
    _write(tmp, "2024-01-01", 1, [{"id": 1}])
    with pytest.raises(Exception, match="status 404"):
        paged_source(spark, tmp, "acct", "2024-01-01", "2024-01-01", transport="file").collect()


class Answers:
    """Stands in for the network: fails ``failures`` times, then answers one empty page."""

    def __init__(self, failures):
        self.failures, self.requests = failures, []

    def __call__(self, request, timeout):
        self.requests.append(request)
        if len(self.requests) <= self.failures:
            raise urllib.error.URLError("connection reset")
        answer = io.BytesIO(b'{"records": []}')
        answer.status = 200
        return answer


def test_network_errors_are_retried(monkeypatch):
    reader = SurveyApiReader({"url": "http://api.invalid/surveys", "backoff": "0", "retries": "2"})
    monkeypatch.setattr(urllib.request, "urlopen", Answers(2))
    assert [row[4] for row in reader.read(DayPartition("2024-01-01"))] == [599, 599, 200]
    monkeypatch.setattr(urllib.request, "urlopen", Answers(3))
    with pytest.raises(PagingError, match="no answer after 3 tries"):
        list(reader.read(DayPartition("2024-01-01")))


def test_request_parameters_and_secrets(monkeypatch):
    answers = Answers(0)
    monkeypatch.setattr(urllib.request, "urlopen", answers)
    monkeypatch.setenv("MADE_UP_TOKEN", "not-a-real-token")  # made up for the test
    reader = SurveyApiReader({"url": "http://api.invalid/surveys", "params": '{"type": "nps"}',
                              "secret_params": '{"token": "MADE_UP_TOKEN"}', "secret_headers": '{"X-Key": "MADE_UP_TOKEN"}'})
    list(reader.read(DayPartition("2024-01-01")))
    request = answers.requests[0]
    assert "type=nps" in request.full_url and "token=not-a-real-token" in request.full_url
    assert request.get_header("X-key") == "not-a-real-token"


def test_loads_follow_the_cursor(spark, tmp):
    api, root = f"{tmp}/api", f"{tmp}/zone"
    cursor = lambda: sorted(r.last_process for r in spark.read.parquet(f"{root}/control/cursor_log").collect())
    load = lambda day: load_from_api(spark, api, "acct", root, dt.datetime(2024, 1, day, 12), transport="file")
    for day in range(1, 7):
        _write(api, f"2024-01-0{day}", 1, [{"id": day}])
        _write(api, f"2024-01-0{day}", 2, [])
    assert sorted(r.id for r in load(7).collect()) == [1, 2, 3, 4, 5, 6]
    assert cursor() == ["2024-01-06"]
    with pytest.raises(Exception, match="status 404"):  # 7 January is not recorded yet
        load(8)
    assert cursor() == ["2024-01-06"] and spark.read.text(f"{root}/landing").count() == 6
    for day in (7, 8):
        _write(api, f"2024-01-0{day}", 1, [{"id": day}])
        _write(api, f"2024-01-0{day}", 2, [])
    assert sorted(r.id for r in load(8).collect()) == [6, 7, 8]
    assert cursor() == ["2024-01-06", "2024-01-08"]
