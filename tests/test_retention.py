"""Archiving superseded snapshots, erasing personal data and merging customers, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snapflow.functions.times import parse_time
from snapflow.operators.flatten import flatten_revisions, flatten_surveys
from snapflow.operators.versions import current_revisions, current_surveys
from snapflow.plans import mining, retention
from snapflow.sources import archive, versioned
from snapflow.sources.files import read_snapshots
from snapflow.survey import REVISION_TABLE, SURVEY_TABLE
from tests.conftest import data_dir, same_rows

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])
NEVER = dt.datetime.min


def trusted(snapshots):
    surveys = current_surveys(flatten_surveys(snapshots))
    return surveys, current_revisions(flatten_revisions(snapshots), surveys)


@SCALES
def test_superseded_snapshots_move_to_the_archive(spark, tmp, scale):
    snapshots = read_snapshots(spark, data_dir(scale))
    got = retention.archive_superseded_snapshots(spark, data_dir(scale), tmp)
    assert same_rows(got.drop("archived"), flatten_surveys(snapshots))
    key = lambda r: (r.rating_lastUpdate or NEVER, r.datalog or NEVER)
    rows, newest = got.collect(), {}
    for r in rows:
        newest[r.id] = max(newest.get(r.id, (NEVER, NEVER)), key(r))
    assert all(r.archived == (key(r) != newest[r.id]) for r in rows) and {r.archived for r in rows} == {True, False}


def test_batches_archived_one_by_one_give_the_tables_of_the_whole_history(spark, tmp):
    snapshots = read_snapshots(spark, data_dir("sf0.001"))
    early = F.col("datalog") < "2024-07"
    retention.land_and_archive(spark, tmp, snapshots.where(early))
    first = archive.read_archive(spark, tmp).count()
    retention.land_and_archive(spark, tmp, snapshots.where(~early | early.isNull()))
    log, moved = archive.read_log(spark, tmp), archive.read_archive(spark, tmp).count()
    assert 0 < first < moved
    assert all(same_rows(a, b) for a, b in zip(trusted(log), trusted(snapshots)))
    retention.land_and_archive(spark, tmp)
    assert archive.read_archive(spark, tmp).count() == moved and same_rows(archive.read_log(spark, tmp), log)
    assert same_rows(archive.read_history(spark, tmp).drop("archived"), snapshots)


def test_a_stopped_run_moves_nothing(spark, tmp, monkeypatch):
    snapshots = read_snapshots(spark, data_dir("odd"))
    archive.publish_log(spark, tmp, snapshots.withColumn("archived", F.lit(False)))
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            retention.land_and_archive(spark, tmp)
    assert archive.read_archive(spark, tmp).isEmpty() and same_rows(archive.read_log(spark, tmp), snapshots)


def test_an_empty_log_stays_empty(spark, tmp):
    assert archive.read_history(spark, tmp).isEmpty()
    retention.land_and_archive(spark, tmp)
    assert archive.read_history(spark, tmp).isEmpty()


@SCALES
def test_personal_data_of_silent_customers_goes(spark, tmp, scale):
    snapshots = read_snapshots(spark, data_dir(scale))
    before, cutoff = flatten_surveys(snapshots).collect(), retention.CUTOFF.replace(tzinfo=None)
    recent = lambda r: r.rating_dateTime is not None and r.rating_dateTime >= cutoff
    active = {r.customer_id for r in before if recent(r)} - {None}
    gone = dict.fromkeys(["customer_cpf", "customer_email", "customer_name", "customer_phone"])
    expected = Counter(tuple((r.asDict() | ({} if recent(r) or r.customer_id in active else gone)).values()) for r in before)
    got = retention.expire_personal_data(spark, data_dir(scale), tmp)
    assert Counter(tuple(r) for r in got.collect()) == expected
    log = archive.read_log(spark, f"{tmp}/landing")
    assert same_rows(log.drop("customer"), snapshots.drop("customer")) and same_rows(retention.without_expired_data(log), log)
    for name, table in zip((SURVEY_TABLE, REVISION_TABLE), trusted(log)):
        assert same_rows(spark.read.parquet(f"{tmp}/trusted/{name}"), table)


def test_archived_snapshots_lose_expired_data_too(spark, tmp):
    snapshots = read_snapshots(spark, data_dir("odd"))
    retention.land_and_archive(spark, f"{tmp}/old", snapshots)
    retention.expire_history(spark, f"{tmp}/old", f"{tmp}/new")
    assert same_rows(archive.read_history(spark, f"{tmp}/new").drop("archived"), retention.without_expired_data(snapshots))
    assert archive.read_archive(spark, f"{tmp}/new").count() == archive.read_archive(spark, f"{tmp}/old").count() > 0


@SCALES
def test_people_have_their_latest_contact_data(spark, scale):
    d = data_dir(scale)
    person = {r.customer_id: r.cluster_id for r in mining.customer_identity_clusters(spark, d).collect()}
    rows = (read_snapshots(spark, d).where("customer.id is not null")
            .select("id", "customer.*", parse_time("rating.dateTime").alias("answered"), parse_time("datalog").alias("landed")).collect())
    people = defaultdict(list)
    for r in rows:
        survey, cpf, email, customer, name, phone, answered, landed = r
        clean = lambda t: (t or "").strip(" ") or None
        people[person[customer]].append((survey, customer, answered or NEVER, landed or NEVER, (clean((email or "").lower()), clean(phone), clean(name), cpf)))
    expected = set()
    for key, found in people.items():
        best = [max(((a, l, v[i]) for _, _, a, l, v in found if v[i] is not None), default=(None,))[-1] for i in range(4)]
        answered = max(f[2] for f in found)
        expected.add((key, tuple(sorted({f[1] for f in found})), *best, len({f[0] for f in found} - {None}), None if answered == NEVER else answered))
    got = mining.customer_master(spark, d).collect()
    assert {(r.person_id, tuple(r.customer_ids), *r[2:]) for r in got} == expected and len(got) == len(expected)
