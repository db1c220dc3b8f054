"""Small made-up documents with nulls, empty and very long texts, ties and repeated rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, kept string"


def made_up(n=60, seed=1):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aehinorst") for _ in range(rng.randrange(1, 8)))
    line = lambda: " ".join(word() for _ in range(rng.randrange(1, 30)))
    shared = [line() + " shared by many documents" for _ in range(3)]
    texts = ["\n".join(rng.choice([line(), line(), rng.choice(shared), ""]) for _ in range(rng.randrange(1, 12))) for _ in range(n)]
    texts[3:9] = [None, "", " \t\n ", "ß É " * 40, "x" * 50_000, "one two three four five six " * 3000]
    texts[10] = texts[11] = texts[12]
    texts[13] = "\t" + shared[0].upper() + " \r\nMIT-License, (CC BY) mit license <|endoftext|>\n" + shared[1]
    rows = [(i * 3, t, rng.choice(["en", "de", None]), rng.choice(["a.example", "b.example", None]), None, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[13], rows[20]]  # repeated rows


def frame(spark, rows=None):
    return spark.createDataFrame(made_up() if rows is None else rows, SCHEMA)
