"""Licenses, shards, quality rules and line removal against plain Python."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from snapflow.llm import licenses, line_dedup, quality, sharding
from tests.llm.rows import frame, made_up

BLANKS = " \t\n\r\x0b\x0c"
ascii_lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)


def phrases_in(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    at = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))


def test_license_phrases(spark):
    got = licenses.license_labels(frame(spark)).collect()
    assert Counter((r.doc_id, *tuple(r)[1:6]) for r in got) == Counter((r[0], *phrases_in(r[1])) for r in made_up())
    assert licenses.license_labels(frame(spark, [])).count() == 0


def test_license_notice_with_changed_words(spark):
    notice = "Permission is hereby granted, free of charge, to ANY single person obtaining a copy of this software and its associated documentation files"
    rows = [(1, "intro " + notice, *[None] * 5), (2, "permission is granted to any person", *[None] * 5)]
    got = {r.doc_id: r for r in licenses.license_labels(frame(spark, rows)).collect()}
    assert got[1].labels == "mit" and 0.8 <= got[1].score < 1 and got[1].n_base == 0
    assert got[2].labels == "" and got[2].score == 0


def test_notices_of_related_licenses_are_told_apart(spark):
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License"
    texts = {
        "This work is licensed under the GNU General Public License version 2": "gpl",
        "This work is licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "This work is licensed under the GNU General Public License (GPL), version 3": "gpl,gpl-3.0",
        "This work is licensed under the GNU General Public License v3": "gpl,gpl-3.0",
        "This work is licensed under the GNU Lesser General Public License version 3": "",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
        free.format("Lesser General"): "",
        free.format("General"): "gpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1": "",
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0": "mpl-2.0",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
    }
    rows = [(i, text, *[None] * 5) for i, text in enumerate(texts)]
    got = {r.doc_id: r.labels for r in licenses.license_labels(frame(spark, rows)).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_shards_are_exact_and_keep_all_rows(spark):
    rows = frame(spark).repartition(5)
    got = sharding.shuffled_shards(rows, shards=7).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in made_up())
    assert sharding.shuffled_shards(frame(spark, [])).count() == 0


def test_documents_go_to_their_shards_with_their_texts(spark, tmp, monkeypatch):
    shuffled, seen = sharding.shuffled_shards, []
    monkeypatch.setattr(sharding, "shuffled_shards", lambda rows: seen.append(shuffled(rows)) or seen[0])
    frame(spark).write.parquet(tmp + "/documents.parquet")
    got = sharding.sharded_documents(spark, tmp).collect()
    assert Counter((r.doc_id, r.text) for r in seen[0].collect()) == Counter(r[:2] for r in made_up())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in made_up())


def test_counts_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    drawn = np.array([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert abs(drawn.mean() - 6) < 0.05 and abs(drawn.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.12
    assert 4.9e11 < sharding.hypergeometric(rng, 10**12, 10**12, 10**12) < 5.1e11
    matrix = sharding.communication_matrix([100, 0, 7, 53], 6, seed=3)
    assert [sum(r) for r in matrix] == [100, 0, 7, 53]
    assert sorted(map(sum, zip(*matrix))) == [26, 26, 27, 27, 27, 27]


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if x.strip(BLANKS)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_base_rules(spark):
    got = quality.quality_verdicts(frame(spark)).collect()
    assert len(got) == len(made_up())
    for r in got:
        expected = measures(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)
    assert quality.quality_verdicts(frame(spark, [])).count() == 0


def test_hosts_are_shrunk_before_they_are_judged(spark):
    rows = [("bad", i < 95) for i in range(100)] + [("one", True)] + [("good", i < 5) for i in range(300)]
    rate = {r.host: r.rate for r in quality.host_failures(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rate["bad"] > quality.MAX_HOST_FAILURES > rate["one"] > 0.2 and rate["good"] < 0.1


def test_a_bad_host_loses_its_good_documents(spark):
    """Made-up hosts: nearly all documents of one are too short."""
    good = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(i, good if i % 20 == 0 else "short", "bad.example") for i in range(200)]
    rows += [(1000 + i, "short" if i % 20 == 0 else good, f"{i % 5}.example") for i in range(600)] + [(5000, good, None), (5001, "short", None)]
    got = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in got if r.kept} == {i for i, text, host in rows if text == good and host != "bad.example"}


def test_shared_lines_go_from_all_but_the_last_document(spark):
    key = lambda line: ascii_lower(line.strip(BLANKS))
    holders = defaultdict(set)
    for r in made_up():
        for line in (r[1] or "").split("\n"):
            holders[key(line)].add(r[0])
    expected = Counter()
    for r in made_up():
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r[0]]
        expected[r[0], "\n".join(kept), len(lines), len(lines) - len(kept), "clash"] += 1
    got = line_dedup.drop_common_lines(frame(spark)).collect()
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped, r.shard) for r in got) == expected
    assert sum(r.n_dropped for r in got) > 10
    assert line_dedup.drop_common_lines(frame(spark, [])).count() == 0
    assert line_dedup.drop_common_lines(frame(spark, [(None, "text", *[None] * 5)] * 3)).count() == 3
