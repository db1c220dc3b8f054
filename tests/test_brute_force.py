"""Jobs without a SQL statement, checked against direct pandas computations on small tables."""

import datetime as dt
import random
import re

import numpy as np
import pandas as pd

from snapflow.plans import history, landing_log, mining, reports, zones
from tests.conftest import data_dir

UTC = dt.timezone.utc


def parse(s):
    if s is None or (isinstance(s, float) and np.isnan(s)):
        return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
        try:
            return pd.Timestamp(dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})", s):
        try:
            return pd.Timestamp(dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None))
        except ValueError:
            return None
    return None


def snapshots_pd(spark, scale):
    s = spark.read.parquet(data_dir(scale) + "/snapshots.parquet").selectExpr(
        "id", "datalog", "rating.lastUpdate AS lu", "rating.dateTime AS dtm").toPandas()
    s["dl"] = s.datalog.map(parse)
    s["lut"] = s.lu.map(parse)
    s["ans"] = s.dtm.map(parse)
    return s


def test_stale_refetches(spark):
    s = snapshots_pd(spark, "sf0.01")
    s = s[s.id.notna()]
    expected = set()
    for sid, g in s.groupby("id"):
        for _, r in g[g.lut.notna()].drop_duplicates(["dl", "lut"]).iterrows():
            if r.dl is None or pd.isna(r.dl):
                continue
            earlier = g[(g.dl < r.dl) & g.lut.notna()]
            if len(earlier) and r.lut < earlier.lut.max():
                expected.add((int(sid), r.dl, r.lut))
    got = {(r.id, pd.Timestamp(r.datalog), pd.Timestamp(r.rating_lastUpdate))
           for r in landing_log.stale_refetches(spark, data_dir("sf0.01")).collect()}
    assert got == expected and len(got) > 0


def test_landing_lag_profile(spark):
    s = snapshots_pd(spark, "sf0.01")
    s = s[s.id.notna() & s.dl.notna()]
    counts = {}
    for _, g in s.groupby("id"):
        first = g.dl.min()
        ans = g[g.dl == first].ans.dropna()
        lag = None if ans.empty else (first.date() - ans.min().date()).days
        counts[lag] = counts.get(lag, 0) + 1
    got = {r.lag_days: r.n_surveys for r in landing_log.landing_lag_profile(spark, data_dir("sf0.01")).collect()}
    assert got == counts


def test_survey_scd2_periods(spark):
    d = data_dir("sf0.01")
    h = zones.survey_history(spark, d).select("id", "datalog", "rating_lastUpdate").toPandas()
    h = h[h.id.notna()]
    expected = set()
    for sid, g in h.groupby("id"):
        prev = None
        days = sorted(g.datalog.dropna().unique())
        periods = []
        for d_ in days:
            seen = g[g.datalog <= d_]
            key = max(((r.rating_lastUpdate if pd.notna(r.rating_lastUpdate) else pd.Timestamp.min, r.datalog)
                       for r in seen.itertuples()))
            if key != prev:
                periods.append([key, d_])
                prev = key
        for i, (key, start) in enumerate(periods):
            end = periods[i + 1][1] if i + 1 < len(periods) else None
            lu = None if key[0] == pd.Timestamp.min else pd.Timestamp(key[0])
            expected.add((int(sid), pd.Timestamp(key[1]), lu, pd.Timestamp(start), None if end is None else pd.Timestamp(end)))
    got = {(r.id, pd.Timestamp(r.version_datalog), None if r.version_lastUpdate is None else pd.Timestamp(r.version_lastUpdate),
            pd.Timestamp(r.valid_from), None if r.valid_to is None else pd.Timestamp(r.valid_to))
           for r in history.survey_scd2(spark, d).collect()}
    assert got == expected


def test_nps_by_day_rolling(spark):
    d = data_dir("sf0.01")
    cur = zones.current_surveys(spark, d).select("rating_dateTime", "rating_value").toPandas()
    cur = cur[cur.rating_dateTime.notna()]
    cur["day"] = cur.rating_dateTime.dt.date
    rows = {r.day: r for r in reports.nps_by_day_rolling(spark, d).collect()}
    days = pd.date_range(cur.day.min(), cur.day.max()).date
    assert sorted(rows) == list(days)
    v = cur[cur.rating_value.between(0, 10)]
    for day in days[::17]:
        window = v[(v.day > day - dt.timedelta(days=28)) & (v.day <= day)]
        if len(window):
            nps = 100.0 * ((window.rating_value >= 9).sum() - (window.rating_value <= 6).sum()) / len(window)
            assert abs(rows[day].nps_28d - nps) < 1e-9
        else:
            assert rows[day].nps_28d is None
        assert rows[day].valid_day == (v.day == day).sum()


def test_approx_distinct_customers_within_bound(spark):
    d = data_dir("sf0.1")
    pdf = spark.read.parquet(d + "/snapshots.parquet").selectExpr("store.id AS store_id", "customer.id AS cid").toPandas()
    truth = pdf.groupby("store_id", dropna=False).cid.nunique()
    got = {r.store_id: r.est_customers for r in landing_log.approx_distinct_customers_by_store(spark, d).collect()}
    for store, n in truth.items():
        key = None if pd.isna(store) else int(store)
        est = got[key]
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n), (store, n, est)


def test_identity_clusters_match_union_find(spark):
    d = data_dir("sf0.01")
    c = spark.read.parquet(d + "/snapshots.parquet").selectExpr(
        "customer.id AS cid", "customer.email AS e", "customer.phone AS p", "customer.cpf AS cpf").toPandas()
    c = c[c.cid.notna()]
    parent = {int(x): int(x) for x in c.cid.unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for r in c.itertuples():
        keys = []
        if isinstance(r.e, str) and r.e.strip():
            keys.append("e" + r.e.strip().lower())
        if isinstance(r.p, str):
            digits = re.sub(r"[^0-9]", "", r.p)
            if len(digits) >= 8:
                keys.append("p" + digits)
        if pd.notna(r.cpf):
            keys.append("c" + str(int(r.cpf)))
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(int(r.cid))
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = int(r.cid)
    roots = {x: find(x) for x in parent}
    members = {}
    for x, root in roots.items():
        members.setdefault(root, []).append(x)
    expected = {x: (min(members[roots[x]]), len(members[roots[x]])) for x in parent}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in mining.customer_identity_clusters(spark, d).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_near_duplicates_against_all_pairs(spark):
    # Comments made up for the test: a scripted answer with small edits, and unrelated ones.
    base = "o atendimento foi muito bom e a entrega chegou rapido sem nenhum problema"
    texts = [base, base + " obrigado", base.upper(), "  " + base.replace(" ", "   ") + " ",
             "produto chegou quebrado e ninguem respondeu meus emails",
             "produto chegou quebrado e ninguem respondeu meus emails ate hoje",
             "curto demais", None, "loja limpa e organizada com vendedores atenciosos e precos bons"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, rating_comment string")
    from snapflow.operators.similarity import near_duplicate_pairs
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_pairs(df, "id", "rating_comment").collect()}

    def sh(t):
        w = re.sub(r"\s+", " ", t.lower()).strip().split(" ")
        return set(" ".join(w[i:i + 3]) for i in range(len(w) - 2)) if len(w) >= 5 else None

    truth = {}
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            if i < j and a and b and sh(a) and sh(b):
                s = len(sh(a) & sh(b)) / len(sh(a) | sh(b))
                if s >= 0.8:
                    truth[(i, j)] = s
    assert set(got) == set(truth) and len(truth) >= 6
    for k, s in truth.items():
        assert abs(got[k] - s) < 1e-9


def test_near_duplicates_among_scripted_comments(spark):
    """Made-up comments that share a long phrase: every similar pair is found, at several thresholds."""
    from snapflow.operators.similarity import near_duplicate_pairs
    draw = random.Random(5)
    phrase = "muito obrigado pela compra e volte sempre a nossa loja".split()
    texts = []
    for _ in range(250):
        words = phrase[:draw.randint(4, len(phrase))] + [f"w{draw.randint(0, 3)}" for _ in range(draw.randint(1, 8))]
        texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "id long, comment string")
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (t.split() for t in texts)]
    scores = {(i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for j in range(len(sets)) for i in range(j)}
    for threshold in (0.5, 0.8):
        got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_pairs(df, "id", "comment", threshold).collect()}
        expected = {pair: score for pair, score in scores.items() if score >= threshold}
        assert len(expected) > 50 and got.keys() == expected.keys()
        assert all(abs(got[pair] - score) < 1e-9 for pair, score in expected.items())


def test_detractor_model_quality(spark):
    m = mining.detractor_comment_model(spark, data_dir("sf0.01")).toPandas()
    r = m.p_detractor.rank()
    pos = m.label.sum()
    neg = len(m) - pos
    auc = (r[m.label].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.70
    assert m.p_detractor.between(0, 1).all()
