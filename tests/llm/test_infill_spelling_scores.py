"""Fill-in-the-middle texts, spelling variants and quality scores against plain Python."""

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapflow.llm import infill, neighbours, spelling
from tests.llm.rows import SCHEMA, frame, made_up


def expected_infill(doc_id, text, unit):
    """Form, sizes and output of one text by the definition, cut over code points."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    key = "" if doc_id is None else doc_id
    h = [int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["line", "character"])
def test_texts_are_cut_as_defined_and_restored(spark, unit):
    rows = made_up()
    odd = ["\n", "\n\n\n", "no end", "é\U0001f600\n中文ß\n", "has <P> inside\nand more", "<", "<P\n>\n<S", "\U0001f600" * 3000 + "\n" + "éa\n" * 2000]
    rows += [(1000 + i, t, *[None] * 5) for i, t in enumerate(odd)] + [(None, "no id\nat all", *[None] * 5)]
    docs = frame(spark, rows).withColumn("output", F.lit("clash")).withColumn("n", F.lit("clash"))
    made = infill.infilled_texts(docs, unit=unit)
    got = made.withColumn("again", infill.restored(F.col("output"), F.col("form"))).collect()
    want = Counter((r[0], *expected_infill(r[0], r[1], unit), r[1] or "") for r in rows)
    assert Counter(tuple(r) for r in got) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_infill_of_an_empty_table_and_spared_texts(spark):
    assert infill.infilled_texts(frame(spark, [])).collect() == []
    assert {r.form for r in infill.infilled_texts(frame(spark), cut_percent=0).collect()} == {"plain"}


def expected_variants(words, letters=5, times=3):
    n = {w: k for w, k in Counter(w for w in words if w is not None).items() if len(w) >= letters and k >= times}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    close = {a: [b for b in n if near(a, b)] for a in n}
    form = {a: min(bs, key=lambda b: (-n[b], b)) for a, bs in close.items() if bs}
    form = {a: b for a, b in form.items() if n[b] >= 2 * n[a]}

    def root(a):
        return root(form[a]) if a in form else a

    return {(a, form.get(a), root(a), k, len(close[a]), n.get(form.get(a))) for a, k in n.items()}


@pytest.mark.parametrize("block", [4096, 64, 7])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    """Small blocks split halves that many words share."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(block)
    base = ["".join(p) for p in rng.sample(list(product("abé", repeat=6)), 150)] + ["aaaaa", "aaaaaa", "aaaaaaa", "x" * 3000, "x" * 3001, "中文" * 3]
    base += [w[:3] + w[4:] for w in base[:40]]
    words = [w for w in base for _ in range(rng.choice([1, 2, 3, 4, 9, 20, 45, 100]))] + [None, "", "abc"]
    got = spelling.spelling_variants(spark.createDataFrame([(w, "clash") for w in words], "word string, n string"))
    assert {tuple(r) for r in got.collect()} == expected_variants(words)


def test_long_chains_of_variants_lead_to_one_root(spark):
    chain = ["aaaaaaaaaaaa"[:12 - i] + "b" * i for i in range(12)]
    words = [w for i, w in enumerate(chain) for _ in range(3 * 2 ** i)]
    got = {r.word: r.root for r in spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {w: chain[-1] for w in chain}


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
    runs = frame(spark).select(spelling.letter_runs(F.col("text")).alias("w"), "text").collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert all((r.w or []) == re.findall("[A-Za-zÀ-ÿ]+", (r.text or "").translate(lower)) for r in runs)


def test_votes_match_all_similarities():
    rng = np.random.default_rng(3)
    counts = np.array([neighbours.term_counts(t) for _, t, *_ in made_up(300, 5)])
    labels = rng.integers(0, 2, len(counts))
    model = neighbours.fit(counts, labels)
    for row, score in zip(counts, model.scores(counts)):
        if not row.any():
            assert score == labels.mean()
            continue
        likeness = [float(v @ model.latent(row[None])[0]) for v in model.vectors]
        least = sorted(likeness)[-neighbours.NEIGHBOURS]
        sure = [(s, y) for s, y in zip(likeness, labels) if s > least + 1e-9]
        rest = neighbours.NEIGHBOURS - len(sure)  # any of the texts tied for the last places may vote
        ties = [y for s, y in zip(likeness, labels) if abs(s - least) <= 1e-9]
        total = sum(s for s, _ in sure) + rest * least
        fixed = sum(s * y for s, y in sure)
        low, high = max(0, rest - ties.count(0)), min(rest, ties.count(1))
        assert (fixed + low * least) / total - 1e-6 <= score <= (fixed + high * least) / total + 1e-6


def test_scores_tell_unseen_texts_apart(spark):
    """Made-up good prose against shouted and repeated words."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aehinorst") for _ in range(rng.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(60)).capitalize() + "."
    bad = lambda: rng.choice([" ".join(word().upper() + "!!" for _ in range(60)), " ".join(w for w in (word() for _ in range(8)) for _ in range(9))])
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(700, None), (5000, 1)], "doc_id long, quality int")
    model = neighbours.learn(docs, labels, "quality", sample_texts=400)
    assert len(model.labels) <= 400
    scores = {r.doc_id: r.s for r in docs.select("doc_id", neighbours.scored(spark, F.col("text"), model).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.7) == y for i, _, y in rows[600:]]) > 0.98


def test_scores_of_odd_rows_and_missing_labels(spark):
    docs = frame(spark).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(0, 1), (3, 0), (3, 0), (None, 1)], "doc_id long, quality int")
    for learned in (labels, labels.where("false")):
        model = neighbours.learn(docs, learned, "quality")
        assert (model is None) == learned.isEmpty()
        got = docs.select("doc_id", neighbours.scored(spark, F.col("text"), model).alias("s")).collect()
        assert len(got) == len(made_up()) and all(0 <= r.s <= 1 for r in got)
    assert spark.createDataFrame([], SCHEMA).select(neighbours.scored(spark, F.col("text"), None)).collect() == []
