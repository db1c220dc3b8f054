"""A Spark data source that pages through the survey API, one day of the window per task.

The API answers ``GET url?date_from=D&date_to=D&page=N&...`` with ``{"records": [...]}``; the
last page is known only when an empty list arrives, so pages are fetched serially inside a
task, while different days run in parallel tasks. Each request has a timeout and failed
requests (network errors, 5xx, 429) are retried a bounded number of times with backoff. A day
that does not reach an empty page within ``max_pages`` requests fails the read with a clear
error, so nothing is landed and no cursor moves.

``params`` is a JSON object of further request parameters. Secrets are read on the executors
from environment variables and never travel in options, plans or error messages: ``token_env``
names the variable with a bearer token, and the JSON objects ``secret_params`` and
``secret_headers`` map parameter and header names to variables.

``transport=file`` reads recorded responses from ``<url>/<day>/<page>.json`` instead of HTTP.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "source string, date_from string, date_to string, page int, status int, fetched_at timestamp, body string"
RETRYABLE = {429, *range(500, 600)}  # too many requests, server and network errors


class PagingError(RuntimeError):
    """A day of a window could not be paged to its end."""


class DayPartition(InputPartition):
    def __init__(self, day: str):
        super().__init__(day)
        self.day = day


def _days(date_from: str, date_to: str) -> list[str]:
    start, end = dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)
    return [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def _empty_page(body: str) -> bool:
    try:
        records = json.loads(body).get("records")
    except (ValueError, AttributeError):
        return False
    return isinstance(records, list) and not records


class SurveyApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> list[InputPartition]:
        return [DayPartition(d) for d in _days(self.options["date_from"], self.options["date_to"])]

    def _secrets(self, option: str) -> dict[str, str]:
        return {name: os.environ[variable] for name, variable in json.loads(self.options.get(option, "{}")).items()}

    def _request(self, date_from: str, date_to: str, page: int) -> tuple[int, str]:
        o = self.options
        if o.get("transport", "http") == "file":
            path = os.path.join(o["url"], date_from, f"{page}.json")
            if not os.path.exists(path):
                return 404, ""
            with open(path, encoding="utf-8") as f:
                return 200, f.read()
        params = {"date_from": date_from, "date_to": date_to, "page": page, "rows_limit": o.get("rows_limit", "9999999"),
                  "order_by": "older"} | json.loads(o.get("params", "{}")) | self._secrets("secret_params")
        req = urllib.request.Request(f"{o['url']}?{urllib.parse.urlencode(params)}", headers=self._secrets("secret_headers"))
        token = os.environ.get(o.get("token_env", ""), "")
        if token:
            req.add_header("Authorization", f"Bearer {token}")
        try:
            with urllib.request.urlopen(req, timeout=float(o.get("timeout", "60"))) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, ""
        except (urllib.error.URLError, TimeoutError, OSError, http.client.HTTPException):  # also an answer cut off while it was read
            return 599, ""

    def _fetch(self, date_from: str, date_to: str, page: int) -> Iterator[tuple[int, str, dt.datetime]]:
        retries = int(self.options.get("retries", "3"))
        backoff = float(self.options.get("backoff", "1.0"))
        for attempt in range(retries + 1):
            status, body = self._request(date_from, date_to, page)
            yield status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            if status not in RETRYABLE:
                return
            if attempt < retries:
                time.sleep(backoff * (2 ** attempt))
        raise PagingError(f"{self.options.get('source', '')} {date_from} page {page}: no answer after {retries + 1} tries")

    def read(self, partition: DayPartition):
        return self.responses(partition.day, partition.day)

    def responses(self, date_from: str, date_to: str) -> Iterator[tuple]:
        """Every response to the pages of a date range, until one is empty; raises ``PagingError`` if none is."""
        source = self.options.get("source", "")
        max_pages = int(self.options.get("max_pages", "24"))
        for page in range(1, max_pages + 1):
            last_status, last_body = None, ""
            for status, body, at in self._fetch(date_from, date_to, page):
                last_status, last_body = status, body
                yield (source, date_from, date_to, page, status, at, body)
            if last_status != 200:
                raise PagingError(f"{source} {date_from} page {page}: status {last_status}")
            if _empty_page(last_body):
                return
        raise PagingError(f"{source} {date_from}: no empty page within {max_pages} pages")


class SurveyApiSource(DataSource):
    """``spark.read.format("survey_api")`` with options url, source, date_from, date_to, ..."""

    @classmethod
    def name(cls) -> str:
        return "survey_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return SurveyApiReader(dict(self.options))


def paged_source(spark: SparkSession, url: str, source: str, date_from: str, date_to: str,
                 max_pages: int = 24, **options: str) -> DataFrame:
    """API responses for every day of ``[date_from, date_to]``, one task per day.

    Each action re-reads the API, so callers write the result once before using it.
    """
    spark.dataSource.register(SurveyApiSource)
    reader = (spark.read.format("survey_api").option("url", url).option("source", source)
              .option("date_from", date_from).option("date_to", date_to).option("max_pages", str(max_pages)))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def fetch_windows(windows: DataFrame, url: str, requests: int = 8, **options: str) -> DataFrame:
    """API responses for every row ``(source, date_from, date_to)`` of ``windows``, ``requests`` at a time.

    ``options`` are those of :func:`paged_source`. ``{source}`` in ``url`` and in the names of environment
    variables stands for the window's account. A window that cannot be paged to its end keeps the
    responses it got and fails no other. Each action fetches again, so write the result once.
    """
    names = ["source", "date_from", "date_to", "page", "status", "fetched_at", "body"]
    settings = {"url": url, **{k: str(v) for k, v in options.items()}}

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, date_from, date_to in batch.itertuples(index=False):
                own = {k: v.replace("{source}", source) for k, v in settings.items()}
                try:
                    for response in SurveyApiReader(own | {"source": source}).responses(date_from, date_to):
                        yield pd.DataFrame([response], columns=names)
                except PagingError:
                    pass  # the responses so far show where it stopped

    return (windows.select("source", F.col("date_from").cast("string"), F.col("date_to").cast("string"))
            .repartition(requests, "source", "date_from").mapInPandas(fetch, PAGE_SCHEMA))
