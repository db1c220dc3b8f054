"""Which documents the stages of the corpus pipeline keep."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from snapflow.llm import language, packing
from snapflow.session import checkpoint_root, stored
from tests.llm.rows import frame


def test_long_labelled_texts_teach_their_language(spark):
    rows = [(1, "the cat and the hat " * 50, "en"), (2, "der hund und das haus " * 2000, "de")]
    assert language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string")).languages == ["de", "en"]


def test_texts_stay_if_no_language_is_labelled(spark):
    docs = frame(spark, [(i, text, *[None] * 5) for i, text in enumerate(["the cat", "12 !?", None, "\u00df"])])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [0, 3]


def test_one_row_of_every_group_of_copies_stays(spark):
    a, b, c = ("one two three four five six", "seven eight nine ten eleven twelve", "red green blue white black grey")
    rows = [(1, a), (1, a), (None, a), (2, a), (2, b), (None, c), (None, c)]
    docs = frame(spark, [(i, text, *[None] * 5) for i, text in rows])
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in got) == sorted([(a, 1), (b, 2), (c, None)])


def test_own_columns_survive_all_stages(spark):
    names = ["kept", "row_number", "n_lines", "n_dropped", "document", "others", "rate", "host"]
    docs = frame(spark).drop("kept").select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, "own columns"), "test")
        rows = docs.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_the_whole_pipeline(spark, tmp):
    """Made-up documents: 30 different ones, copies, a common line, repeated words, no words at all."""
    rng = random.Random(2)
    text = lambda: " ".join("".join(rng.choice("aehinorst") for _ in range(rng.randrange(2, 8))) for _ in range(80))
    footer = "all rights reserved by the made up company"
    good = {i: f"{text()}\n{footer}\n{text()}" for i in [*range(30), 200]}
    rows = [*good.items(), (100, good[3]), (102, "spam " * 300), (103, None), (104, "")]
    frame(spark, [(i, t, "en", "a.example", None, None, None) for i, t in rows]).write.parquet(f"{tmp}/documents.parquet")
    before = set(os.listdir(f"{checkpoint_root(spark)}/snapflow-runs"))
    got = corpus_pipeline.run(spark, tmp).collect()
    left = set(os.listdir(f"{checkpoint_root(spark)}/snapflow-runs")) - before
    assert len(left) == 1  # the result alone
    cache = packing._TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    kept = {i: t if i == 200 else t.replace(f"{footer}\n", "") for i, t in good.items()}  # the last document keeps the line
    ids = cache.ids(list(kept.values()))
    assert {r.doc_id: bytes(r.ids)[:-4] for r in got} == dict(zip(kept, ids))
