"""More jobs checked against direct pandas computations."""

import pandas as pd

from snapflow.plans import landing_log, reports, zones
from tests.conftest import data_dir
from tests.test_brute_force import parse

SCALES = ["sf0.01", "odd"]


def _key(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and pd.isna(v)):
        return None
    return int(v) if hasattr(v, "__int__") and not isinstance(v, (str, bool)) else v


def test_validate_snapshots(spark):
    for scale in SCALES:
        d = data_dir(scale)
        s = spark.read.parquet(d + "/snapshots.parquet")
        p = s.selectExpr("id", "datalog", "rating.dateTime AS dtm", "rating.lastUpdate AS lu", "rating.value AS v",
                         "store IS NULL OR store.id IS NULL AS nostore").toPandas()
        dup = s.count() - s.distinct().count()
        expected = {
            "null_id": int(p.id.isna().sum()),
            "bad_datalog": int(sum(parse(x) is None for x in p.datalog)),
            "bad_response_time": int(sum(x is not None and parse(x) is None for x in p.dtm)),
            "null_update_time": int(sum(parse(x) is None for x in p.lu)),
            "score_out_of_range": int(((p.v < 0) | (p.v > 10)).sum()),
            "no_store": int(p.nostore.sum()),
            "duplicate_row": dup,
        }
        got = {r.rule: r.n_rows for r in landing_log.validate_snapshots(spark, d).collect()}
        assert got == expected


def test_batch_and_version_counts(spark):
    for scale in SCALES:
        d = data_dir(scale)
        s = spark.read.parquet(d + "/snapshots.parquet")
        p = s.selectExpr("id", "datalog", "rating.lastUpdate AS lu").toPandas()
        p["dl"] = p.datalog.map(parse)
        p["lut"] = p.lu.map(parse)
        counts = {r.id: r for r in landing_log.survey_version_counts(spark, d).collect()}
        for sid, g in p.groupby(p.id.astype("Int64"), dropna=False):
            r = counts[_key(sid)]
            assert r.n_rows == len(g)
            assert r.n_batches == g.dl.dropna().nunique()
            assert r.n_versions == g.lut.dropna().nunique()
        # Rows beyond the first of each group of identical rows, per batch.
        dups = (s.groupBy(*s.columns).count().where("count > 1").selectExpr("datalog", "count - 1 AS extra").toPandas())
        dups["dl"] = dups.datalog.map(parse)
        per_batch = dups.groupby("dl").extra.sum().to_dict()
        got = {r.datalog: r for r in landing_log.landing_batch_counts(spark, d).collect()}
        assert sum(r.n_rows for r in got.values()) == len(p)
        for dl, r in got.items():
            assert r.n_duplicates == per_batch.get(pd.Timestamp(dl), 0)
            assert r.n_ids == p[p.dl == pd.Timestamp(dl)].id.dropna().nunique()


def _current(spark, d):
    return zones.current_surveys(spark, d).toPandas()


def _nps(v):
    v = v.dropna()
    v = v[(v >= 0) & (v <= 10)]
    if len(v) == 0:
        return 0, None
    return len(v), 100.0 * ((v >= 9).sum() - (v <= 6).sum()) / len(v)


def test_cube_scorecard_and_trend(spark):
    for scale in SCALES:
        d = data_dir(scale)
        c = _current(spark, d)
        c["journey"] = c.journey.str.strip().str.lower()
        cube = {(r.level, r.store_id, r.journey): (r.valid, r.nps) for r in reports.nps_cube_store_journey(spark, d).collect()}
        expected = {}
        for level, keys in [("store_journey", ["store_id", "journey"]), ("store", ["store_id"]), ("journey", ["journey"])]:
            for k, g in c.groupby(keys, dropna=False):
                k = k if isinstance(k, tuple) else (k,)
                vals = dict(zip(keys, k))
                sid = _key(vals.get("store_id"))
                expected[(level, None if sid is None else int(sid), _key(vals.get("journey")))] = _nps(g.rating_value)
        expected[("all", None, None)] = _nps(c.rating_value)
        assert set(cube) == set(expected)
        for k, (n, v) in expected.items():
            assert cube[k][0] == n and (v is None and cube[k][1] is None or abs(cube[k][1] - v) < 1e-9)

        card = {(r.store_id, r.employee_id): r for r in reports.employee_scorecard(spark, d).collect()}
        e = c[c.store_id.notna() & c.employee_id.notna()]
        rows = []
        for (sid, eid), g in e.groupby(["store_id", "employee_id"]):
            n, v = _nps(g.rating_value)
            if n >= 5:
                rows.append((int(sid), int(eid), n, v))
        assert set(card) == {(a, b) for a, b, _, _ in rows}
        for sid in {a for a, *_ in rows}:
            mine = sorted([r for r in rows if r[0] == sid], key=lambda r: (-r[3], -r[2], r[1]))
            assert [card[(sid, r[1])].store_rank for r in mine] == list(range(1, len(mine) + 1))

        trend = {(r.store_id, r.month): r for r in reports.store_month_trend(spark, d).collect()}
        t = c[c.store_id.notna() & c.rating_dateTime.notna()].copy()
        t["month"] = t.rating_dateTime.dt.to_period("M").dt.to_timestamp().dt.date
        for sid, g in t.groupby("store_id"):
            prev = None
            for month, gm in sorted(g.groupby("month"), key=lambda x: x[0]):
                n, v = _nps(gm.rating_value)
                if n == 0:
                    continue
                r = trend[(int(sid), month)]
                assert abs(r.nps - v) < 1e-9
                assert (r.prev_nps is None and prev is None) or abs(r.prev_nps - prev) < 1e-9
                prev = v


def test_motive_counts(spark):
    for scale in SCALES:
        d = data_dir(scale)
        cur = landing_log.current_snapshots(landing_log.read_snapshots(spark, d)).select("id", "store_id", "_neg", "_pos").toPandas()
        expected = {}
        for row in cur.itertuples():
            for pol, lst in (("negative", row._3), ("positive", row._4)):
                if lst is None:
                    continue
                ms = {m.strip().lower() for m in lst if m is not None and m.strip()}
                for m in ms:
                    expected[(pol, m)] = expected.get((pol, m), 0) + 1
        got = {(r.polarity, r.motive): r.n_surveys for r in landing_log.motive_counts(spark, d).collect()}
        assert got == expected


def test_revision_turnaround(spark):
    for scale in SCALES:
        d = data_dir(scale)
        cur = _current(spark, d).set_index("id", drop=False)
        revs = zones.current_revisions(spark, d).toPandas()
        revs["at"] = revs.revisions_dateTime.map(lambda s: parse(s) if isinstance(s, str) and "T" not in s else None)
        got = {r.id: r for r in reports.revision_turnaround(spark, d).collect()}
        expected = {}
        for sid, g in revs.groupby("satisfaction_survey_id"):
            first = g["at"].dropna()
            row = cur.loc[sid]
            if len(first) and pd.notna(row.rating_dateTime):
                expected[int(sid)] = (first.min() - row.rating_dateTime).total_seconds() / 3600
        assert set(got) == set(expected)
        for k, v in expected.items():
            assert abs(got[k].hours - v) < 1e-6
