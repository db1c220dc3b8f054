"""Near duplicates, languages, fingerprints, BPE, packing and chat trees against exact results."""

import os
import random
import time
import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pandas as pd
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapflow.llm import bpe, chat, digest, language, packing, simhash
from tests.conftest import data_dir
from tests.llm.rows import frame, made_up
from tests.test_components import union_find


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    rows = [r for r in made_up() if not r[1] or len(r[1]) < 20_000]
    prints = {r[0]: plain_simhash(r[1]) for r in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    label = union_find(links)
    got = simhash.near_duplicate_groups(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == Counter((r[0], prints[r[0]], label.get(r[0], r[0])) for r in rows)
    assert simhash.near_duplicate_groups(frame(spark, [])).count() == 0


@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=2))
def test_some_mask_hides_any_two_differences(value, flips):
    other = value
    for b in flips:
        other ^= 1 << b
    assert any(value & m == other & m for m in (m % 2**64 for m in simhash.covering_masks(2)))


@pytest.mark.parametrize("paired", [1, 64])
def test_crowded_buckets_lose_no_link(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(4)
    values = {rng.getrandbits(62) for _ in range(3)}
    for v in list(values):
        for _ in range(40):
            v ^= 1 << rng.randrange(62) | 1 << rng.randrange(62)
            values.add(v)
    links = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2]
    edges = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert union_find([(r.u, r.v) for r in edges.where("u <> v").collect()]) == union_find(links)


def test_language_on_held_out_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    got = language.document_languages(spark, data_dir("sf0.01")).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert len(got) > 200 and np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert np.mean([r.accepted for r in got]) > 0.99


def test_every_language_is_learned_however_rows_repeat(spark):
    """Made-up labels: one language has nearly all rows, all of them copies under one id."""
    rows = [(1, "the cat and the hat", "en")] * 4000 + [(2, "der hund und das haus", "de"), (3, None, "fr"), (4, "12", "es")]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_texts=8)
    assert model.languages == ["de", "en"]


def test_texts_of_a_language_not_learned_are_rejected(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").where("lang is not null")
    languages = [r.lang for r in docs.select("lang").distinct().collect()]
    for left_out in languages:
        model = language.learn(docs.where((F.col("lang") != left_out) & ~language.held_out()))
        p = language.predicted(spark, F.col("text"), model)["accepted"]
        share = {r.other: r.share for r in docs.where(language.held_out() | (F.col("lang") == left_out)).select((F.col("lang") == left_out).alias("other"), p.cast("int").alias("p"))
                 .groupBy("other").agg(F.avg("p").alias("share")).collect()}
        assert share[True] < 0.05 and share[False] > 0.98, (left_out, share)


def plain_chance(grams, gram):
    """Interpolated Kneser-Ney probability of a string's last character, from its definition.

    ``grams`` counts the longest strings; shorter ones count the different characters before them.
    """
    if not gram:
        return language.FLOOR
    level = grams
    while len(next(iter(level))) > len(gram):
        level = Counter(g[1:] for g in level)
    after = {g: n for g, n in level.items() if g[:-1] == gram[:-1]}
    lower = plain_chance(grams, gram[1:])
    if not after:
        return lower
    total = sum(after.values())
    return max(level[gram] - language.DISCOUNT, 0) / total + language.DISCOUNT * len(after) / total * lower


@pytest.mark.parametrize("cells", [8, 1 << 20])
def test_costs_follow_the_definition_of_the_models(monkeypatch, cells):
    """Whatever number of costs is held ready."""
    monkeypatch.setattr(language, "CELLS", cells)
    texts = {"de": "der hund und das haus und der hut", "en": "the cat and the hat and the house", "fr": "le chat et la maison été"}
    spelled = lambda text: "".join(map(chr, language.letters_of(text).tolist()))
    cut = lambda text: [spelled(text)[i:i + language.ORDER] for i in range(len(spelled(text)) - language.ORDER + 1)]
    grams = {lang: Counter(cut(text)) for lang, text in texts.items()}
    model = language.fit(pd.DataFrame([(lang, g, n) for lang in grams for g, n in grams[lang].items()], columns=["lang", "gram", "n"]), sorted(texts))
    for text in [*texts.values(), "the house of the zebra", "ß 𝒳 hut"]:
        expected = [-sum(np.log(plain_chance(grams[lang], g)) for g in cut(text)) for lang in model.languages]
        assert np.allclose(model.text_costs(text)[0], expected)
    own = [np.mean([-np.log(plain_chance(grams[lang], g)) for g in cut(texts[lang])]) for lang in model.languages]
    assert np.allclose(model.typical, own)


def test_two_hundred_languages(spark):
    """Languages made up for the test, each with 60 words of its own."""
    rng = random.Random(5)
    words = [["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 8))) for _ in range(60)] for _ in range(200)]
    text = lambda i: " ".join(rng.choices(words[i], k=80))
    rows = lambda each: spark.createDataFrame([(i * each + k, text(i), f"l{i:03}") for i in range(200) for k in range(each)], "doc_id long, text string, lang string")
    model = language.learn(rows(4))
    entries = sum(len(t.value) for t in model.grams)
    assert len(model.languages) == 200 and entries < 5 * len(model.grams[-1].keys)  # far from a value for each language
    got = rows(1).select("lang", language.predicted(spark, F.col("text"), model)["lang_pred"].alias("found")).collect()
    assert np.mean([r.lang == r.found for r in got]) > 0.99


def test_language_of_odd_texts(spark):
    model = language.learn(spark.createDataFrame([(1, "the cat and the hat " * 50, "en"), (2, "der hund und das haus " * 50, "de"), (3, "x", None)], "doc_id long, text string, lang string"))
    texts = [None, "", "12 !?", "THE cat", "das Haus " * 20_000, "zqxj kvwq " * 30]  # made up
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r.p for r in rows.select("i", language.predicted(spark, F.col("text"), model).alias("p")).orderBy("i").collect()]
    assert [r.lang_pred for r in got[:5]] == ["und", "und", "und", "en", "de"]
    assert [r.accepted for r in got] == [False, False, False, True, True, False]
    assert language.learn(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_fingerprints_follow_edits(spark):
    texts = [r[1] for r in made_up()]
    got = frame(spark).select("text", digest.fingerprint(F.col("text")).alias("f")).collect()
    assert Counter((r.text, r.f) for r in got) == Counter((t, digest.fingerprint_of(t)) for t in texts)
    rng = random.Random(2)
    words = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(600))
    a, b = words("aeinrst"), words("bcdfgou")
    pairs = [(a, a), (a, a[:-300] + b[:300]), (a, b), (None, None)]
    rows = spark.createDataFrame([(i, *map(digest.fingerprint_of, p)) for i, p in enumerate(pairs)] + [(4, None, "00")], "i int, a string, b string")
    same, edited, other, empty, null = [r.x for r in rows.select("i", digest.likeness(F.col("a"), F.col("b")).alias("x")).orderBy("i").collect()]
    assert same == empty == 1 and 0.6 < edited < 1 and other < 0.4 and null is None


def vocabulary():
    return bpe.codec(bpe.vocabulary()), Tokenizer.from_file(bpe.vocabulary())


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("aeht 's\n<|>", max_size=80))
def test_bpe_equals_the_library(text):
    codec, library = vocabulary()
    text = text.encode("utf-8", "ignore").decode()
    ids = np.frombuffer(b"".join(codec.encode(text)), "<u4").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert "".join(codec.decode(codec.encode(text))) == library.decode(ids, skip_special_tokens=False)


def test_bpe_windows_leave_no_trace():
    codec, library = vocabulary()
    rng = random.Random(1)
    for letters in ("a", "ab", "aehnt", "theinandofr", "=-"):
        text = "".join(rng.choice(letters) for _ in range(6000))
        assert list(codec.run(text.encode(), codec.lookahead + 200)) == library.encode(text, add_special_tokens=False).ids


def test_bpe_columns_round_trip(spark):
    rows = frame(spark).select("text", bpe.decoded(bpe.encoded(F.col("text"))).alias("back"), bpe.round_trip(F.col("text")).alias("r")).collect()
    assert all(r.back == (r.text or "") for r in rows)


def test_packing_places_every_token_once(spark, tmp):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packing.packed_pieces(frame(spark)).collect()
    expected, sequences = Counter(), defaultdict(list)
    for r in made_up():
        ids = np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4")
        for i in range(0, len(ids), 2048):
            expected[r[0], i // 2048, i, len(ids[i:i + 2048]), ids[i:i + 2048].tobytes()] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in got) == expected
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0, *[n for _, n in sorted(places)]])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) <= -(-sum(r.length for r in got) // 2048) + 1
    assert packing.packed_pieces(frame(spark, [])).count() == 0
    frame(spark).write.parquet(tmp + "/documents.parquet")
    assert Counter((*tuple(r)[:4], r.ids_crc32) for r in packing.packed_documents(spark, tmp).collect()) == Counter(
        {(*key[:4], zlib.crc32(key[4])): n for key, n in expected.items()})


def test_packing_plan_reaches_the_bound():
    counts = {1200: 3, 848: 3, 700: 6, 648: 3, 2048: 2}
    plan = packing.packing_plan(counts)
    assert sum(times for _, times in plan) == 8
    assert packed_counts(plan) == counts


def packed_counts(plan, size=2048):
    """How many pieces of each length a plan packs."""
    assert all(sum(n * k for n, k in lengths.items()) <= size for lengths, _ in plan)
    return sum((Counter({n: k * times for n, k in lengths.items()}) for lengths, times in plan), Counter())


def fewest_sequences(pieces, size):
    """By trying every place for every piece."""
    def least(pieces, rooms):
        if not pieces:
            return len(rooms)
        places = {room: i for i, room in enumerate(rooms) if room >= pieces[0]}
        found = [least(pieces[1:], [*rooms[:i], room - pieces[0], *rooms[i + 1:]]) for room, i in places.items()]
        return min([*found, least(pieces[1:], [*rooms, size - pieces[0]])])

    return least(sorted(pieces, reverse=True), [])


def test_packing_goes_back_to_earlier_sequences():
    plan = packing.packing_plan(Counter([1020, 918, 918, 816, 714, 612, 408, 408, 306]))
    assert sum(times for _, times in plan) == 3
    rng = random.Random(1)
    for _ in range(150):
        size = rng.choice([10, 20, 50])
        pieces = [rng.randint(rng.choice([1, size // 5]), size) for _ in range(rng.randint(0, 8))]
        plan = packing.packing_plan(Counter(pieces), size)
        assert packed_counts(plan, size) == Counter(pieces)
        assert sum(times for _, times in plan) == fewest_sequences(pieces, size)


def test_token_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["\u0130stanbul x", "don't we'll 'tis ''s !'s x's's", "você, été! — “q” 12a3 ²½ \u0661", "<|endoftext|> A <|ENDOFTEXT|>", "\U0001f600a中文",
             "a b\x1cc\x85d", "\u01c5a ẞ \ufb01 A\u030a", "a\x00b \x7f", "", *(t or "" for _, t, *_ in made_up())]
    for cached in (300_000, 20):  # a small cache forgets words between texts
        cache = packing._TokenIds(path)
        packing.CACHED_WORDS, before = cached, packing.CACHED_WORDS
        try:
            got = [ids for text in texts for ids in cache.ids([text])] + cache.ids(texts)
        finally:
            packing.CACHED_WORDS = before
        assert got == 2 * [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_words_are_looked_up_once_whatever_sign_follows():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["th", "er", "on", "an", "re", "he"], k=rng.choice([2, 3, 4, 5]))) + rng.choice(".,;:!?)]%*")
    texts = [" ".join(word() for _ in range(500)) for _ in range(600)]  # made up for the test
    library, caches, times = Tokenizer.from_file(path), [packing._TokenIds(path) for _ in range(3)], []
    for encode in (*[cache.ids for cache in caches], partial(library.encode_batch_fast, add_special_tokens=False)):
        start = time.process_time()
        ids = encode(texts)
        times.append(time.process_time() - start)
    assert caches[0].ids(texts) == [np.array(e.ids, "<u4").tobytes() for e in ids]
    assert min(times[:3]) < 0.14 * times[3]


def test_chat_trees_share_turns_and_read_back(spark):
    # Made-up turns; some quote the control strings of this and other templates.
    quoted = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|turn|>user\n", "<", "|end|>", None, ""]
    rows = [(c, t, role, text) for c in range(40) for t, (role, text) in enumerate(
        [("system", "Be brief."), ("user", quoted[c % 7]), ("assistant", quoted[c // 7 % 7]), ("a\\n\nb", f"turn {c % 3}")])]
    rows += [rows[5], (None, None, None, None), (99, 0, "user", "x" * 30_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    conversations = defaultdict(list)
    for c, t, role, text in rows:
        conversations[c].append((-1 if t is None else t, role or "", text or ""))
    sheets = chat.token_sheets(turns).cache()
    codec = bpe.codec(bpe.vocabulary())
    back = {r.conv_id: chat.parsed("".join(codec.decode(p["ids"] for p in r.parts))) for r in chat.read_back(sheets).collect()}
    assert back == {c: [t[1:] for t in sorted(ts)] for c, ts in conversations.items()}
    for r in sheets.where("start is not null").collect():
        assert r.position == sum(x["stop"] - x["start"] for x in r.attends) and all(x["stop"] <= r.start for x in r.attends)
    first_turns = sheets.where("start is not null and position = 0").count()
    assert first_turns < 3 + 2 * sheets.select("sheet").distinct().count()
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_pieces_of_long_batches_are_returned_in_parts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    batch = pd.DataFrame({"doc_id": range(6), "text": ["word " * (packing.TEXTS_CHARS // 5)] * 6})  # made up for the test
    parts = list(packing._cut([batch], path, packing.SEQUENCE))
    assert len(parts) == 3
    assert list(dict.fromkeys(pd.concat(parts)["doc_id"])) == list(range(6))
