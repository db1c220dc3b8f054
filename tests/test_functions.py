import datetime as dt

from pyspark.sql import functions as F

from snapflow.functions.lists import list_text
from snapflow.functions.scores import nps_value
from snapflow.functions.times import parse_time, utc_date


def test_parse_time_accepts_only_the_two_layouts(spark):
    cases = {
        "2024-01-02 03:04:05": dt.datetime(2024, 1, 2, 3, 4, 5),
        "2024-01-02T03:04:05.123-03:00": dt.datetime(2024, 1, 2, 6, 4, 5, 123000),
        "2024-03-06T09:00:12.345Z": dt.datetime(2024, 3, 6, 9, 0, 12, 345000),
        "2024-03-06T09:00:12Z": dt.datetime(2024, 3, 6, 9, 0, 12),
        "0000-00-00 00:00:00": None,
        "02/01/2024": None,
        "": None,
        "2024": None,
        "2024-02-30 00:00:00": None,
        " 2024-01-02 03:04:05": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_time("s").alias("t")).collect()}
    assert got == cases


def test_parse_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2024-01-02 02:59:59",)], "s string")
        row = df.select(F.unix_seconds(parse_time("s")).alias("u"), utc_date(parse_time("s")).alias("d")).first()
        assert row.u == int(dt.datetime(2024, 1, 2, 2, 59, 59, tzinfo=dt.timezone.utc).timestamp())
        assert row.d == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_list_text(spark):
    df = spark.createDataFrame([(["a", "b"],), (["a", None, "b"],), ([],), (None,), (["a, b"],)], "l array<string>")
    assert [r.t for r in df.select(list_text("l").alias("t")).collect()] == ["[a, b]", "[a, null, b]", "[]", None, "[a, b]"]


def test_nps_value(spark):
    df = spark.createDataFrame([(10, 5, 2), (0, 0, 0), (4, 0, 4)], "v long, p long, d long")
    assert [r.n for r in df.select(nps_value("v", "p", "d").alias("n")).collect()] == [30.0, None, -100.0]
