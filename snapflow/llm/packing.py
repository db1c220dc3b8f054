"""Packing of tokenised documents into as few training sequences as possible.

Which documents share a sequence depends only on their lengths, and there are no more lengths
than a sequence has tokens. So Spark counts the pieces of each length, a plan for these counts
is searched on the driver, and Spark deals the pieces out by the plan.

The search is bin completion: a sequence starts with the largest piece left, and undominated
fillings of the rest are tried, those with the least waste first. A filling is dominated if a
larger piece fits in place of one of its own, as the smaller one can always take the larger one's
place later. Best fit gives the first plan; a branch is left once it wastes too much to beat the
best plan so far, and the search goes back to other fillings of earlier sequences.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from snapflow.llm.numbering import numbered
from snapflow.session import stored, table_path

SEQUENCE = 2048
SEPARATOR = 0
#: How the vocabulary marks tokens that end a word.
WORD_END = "</w>"
CACHED_WORDS = 400_000
TEXTS_CHARS = 1 << 22
#: Parts of words that the tokenizer encodes by themselves.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\pL+|\pN|[^\s\pL\pN]+"
#: A part always ends between a letter and an ASCII sign; most words are single parts once cut there.
WORD_BREAK = (r"([a-zß-öø-ÿ])([!-/:-@\[-`{-~])", r"\1 \2")
#: Signs that normalisation may join with their neighbours or take apart: no ASCII, no letters, or not one letter in lower case.
ODD_SIGNS = r"[^\x00-\x7F\pL]|İ"
#: Bounds of the search: fillings kept for a sequence, steps to find them, and sequences tried in all.
FILLINGS, STEPS, SEQUENCES_TRIED = 12, 400, 10_000


class _Pieces:
    """Pieces not packed yet: how many of each length, and the lengths there are, in ascending order."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.left = {n: k for n, k in counts.items() if k}
        self.lengths = sorted(self.left)

    def take(self, lengths: dict[int, int], times: int) -> None:
        """Take ``times`` sequences of ``lengths`` (length: copies); a negative number puts them back."""
        for n, copies in lengths.items():
            before = self.left.get(n, 0)
            self.left[n] = before - times * copies
            if not self.left[n]:
                del self.lengths[bisect_left(self.lengths, n)]
            elif not before:
                insort(self.lengths, n)

    def unused(self, length: int, chosen: dict[int, int]) -> int:
        return self.left[length] - chosen.get(length, 0)

    def dominated(self, waste: int, chosen: dict[int, int]) -> bool:
        """Whether a piece could be added to ``chosen`` or take the place of a smaller one there."""
        for n in (0, *chosen):
            for q in self.lengths[bisect_right(self.lengths, n):bisect_right(self.lengths, n + waste)]:
                if self.unused(q, chosen):
                    return True
        return False

    def fillings(self, size: int) -> list[tuple[int, dict[int, int]]]:
        """``(waste, lengths)`` of undominated sequences around the largest piece, those with the least waste first.

        Stops after ``FILLINGS`` of them or ``STEPS`` steps; the first one tried is the best fit.
        """
        steps = 0

        def search(room: int, upto: int, chosen: dict[int, int]) -> Iterator[tuple[int, dict[int, int]]]:
            nonlocal steps
            steps += 1
            last = bisect_right(self.lengths, room, hi=upto) - 1
            fits = False
            for at in range(last, -1, -1):
                n = self.lengths[at]
                for copies in range(min(self.unused(n, chosen), room // n), 0, -1):
                    fits = True
                    yield from search(room - copies * n, at, {**chosen, n: chosen.get(n, 0) + copies})
                    if steps > STEPS:
                        return
            if not fits and not self.dominated(room, chosen):
                yield room, chosen

        largest = self.lengths[-1]
        return sorted(islice(search(size - largest, len(self.lengths), {largest: 1}), FILLINGS), key=lambda f: f[0])


def _best_fit(counts: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """A plan that always adds the largest piece that fits."""
    pieces, plan = _Pieces(counts), []
    while pieces.lengths:
        room, chosen, at = size, {}, len(pieces.lengths)
        while (at := bisect_right(pieces.lengths, room, hi=at) - 1) >= 0:
            n = pieces.lengths[at]
            chosen[n] = min(pieces.left[n], room // n)
            room -= chosen[n] * n
        times = min(pieces.left[n] // copies for n, copies in chosen.items())
        pieces.take(chosen, times)
        plan.append((chosen, times))
    return plan


def packing_plan(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[dict[int, int], int]]:
    """``(lengths, times)``: sequences to build from ``counts`` pieces of each length, as copies of each length.

    Goes from sequence to sequence, builds each as often as the pieces allow or once, and comes
    back to try other fillings while less waste than in the best plan so far is possible. Ends with the
    fewest sequences there can be, with all tried, or after ``SEQUENCES_TRIED`` sequences.
    """
    best = _best_fit(counts, size)
    fewest, total = sum(times for _, times in best), sum(n * k for n, k in counts.items())
    pieces, plan, waste, tried = _Pieces(counts), [], 0, 0

    def choices() -> Iterator[tuple[int, dict[int, int], int]]:
        found = pieces.fillings(size)
        most = [min(pieces.left[n] // copies for n, copies in chosen.items()) for _, chosen in found]
        yield from ((room, chosen, times) for (room, chosen), times in zip(found, most))
        yield from ((room, chosen, 1) for (room, chosen), times in zip(found, most) if times > 1)

    open_choices = [choices()] if pieces.lengths else []
    while open_choices and fewest > -(-total // size) and tried < SEQUENCES_TRIED:
        if len(plan) == len(open_choices):  # the last choice led nowhere better
            chosen, times = plan.pop()
            pieces.take(chosen, -times)
            waste -= times * (size - sum(n * copies for n, copies in chosen.items()))
        room, chosen, times = next(open_choices[-1], (0, {}, 0))
        if not times:
            open_choices.pop()
            continue
        tried += 1
        pieces.take(chosen, times)
        plan.append((chosen, times))
        waste += times * room
        if waste + total > (fewest - 1) * size:
            continue  # no better than the plan at hand
        if pieces.lengths:
            open_choices.append(choices())
        else:
            best, fewest = list(plan), sum(times for _, times in plan)
    return best


def plan_rows(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """The plan by length: pieces numbered ``first`` to ``last`` go to ``sequence`` on, ``copies`` each, from ``offset``."""
    rows, used, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for n, copies in lengths.items():
            first = used.get(n, 0)
            used[n] = first + copies * times
            rows.append((n, first, used[n] - 1, copies, sequence, offset))
            offset += copies * n
        sequence += times
    return rows


def packed(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, packed by their column ``length`` (1 to ``size``).

    All other columns and repeated rows come back as they are; columns named like the results are
    replaced. The pieces of a sequence fill it without gaps from 0.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    drawn = stored(pieces.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("length").cast("int").alias("size"), F.rand(7).alias("draw")), "packing")
    counts = {r["size"]: r["count"] for r in drawn.groupBy("size").count().collect()}  # at most one row per length
    plan = pieces.sparkSession.createDataFrame(
        plan_rows(packing_plan(counts, size)), "size int, first long, last long, copies int, sequence long, offset long")
    at = F.col("number") - F.col("first")
    return (numbered(drawn, "size", "draw", sum(counts.values()), "number")
            .join(F.broadcast(plan), "size")  # grows with the sequence length, not with the data
            .where("number between first and last")
            .select("row.*", (F.col("sequence") + F.floor(at / F.col("copies"))).alias("sequence_id"),
                    (F.col("offset") + at % F.col("copies") * F.col("size")).alias("offset")))


class _TokenIds:
    """Token ids of texts, put together from those of their words.

    Valid as the tokenizer lower-cases, never joins words over white space and encodes each run of
    letters, digit and run of other signs by itself. The words met last are kept with their ids,
    so that only new ones are encoded.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        names = self.tokenizer.get_vocab()
        self.final = np.zeros(max(names.values()) + 1, bool)
        self.final[[i for name, i in names.items() if name.endswith(WORD_END)]] = True
        self.words, self.word_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def ids(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts; each distinct word of all of them is looked up once."""
        whole = [any(t in text or t in low for t in self.special) for text, low in zip(texts, map(str.lower, texts))]
        plain = pa.array([b"" if w else text.encode("utf-8", "replace").lower() for w, text in zip(whole, texts)], pa.large_binary())
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(plain.cast(pa.large_string()), *WORD_BREAK))
        distinct = words.values.dictionary_encode()
        joined = self._known(distinct.dictionary).take(distinct.indices)
        ends = np.frombuffer(joined.buffers()[1], "<i8")[words.offsets.to_numpy()].tolist()
        data = memoryview(joined.buffers()[2] or b"")
        return [self._encode_each([text])[0].as_py() if w else bytes(data[i:j]) for w, text, i, j in zip(whole, texts, ends, ends[1:])]

    def _known(self, words: pa.Array) -> pa.Array:
        """Token ids of distinct words, which become the words met last."""
        places = pc.index_in(words, self.words)
        ids = pc.replace_with_mask(self.word_ids.take(places), places.is_null(), self._encode(words.filter(places.is_null())))
        others = np.ones(len(self.words), bool)
        others[places.drop_null().to_numpy()] = False
        self.words, self.word_ids = (pa.concat_arrays([met, before.filter(pa.array(others))])[:CACHED_WORDS]
                                     for met, before in ((words, self.words), (ids, self.word_ids)))
        return ids

    def _encode(self, words: pa.Array) -> pa.Array:
        """Token ids of new words; those with signs beyond ASCII are encoded one by one."""
        odd = pc.match_substring_regex(words, ODD_SIGNS)
        plain = words.filter(pc.invert(odd))
        ids = self._encode_joined(plain)
        if ids is None:
            return self._encode_each(words.to_pylist())
        ids = pc.replace_with_mask(pa.nulls(len(words), pa.large_binary()), pc.invert(odd), ids)
        return pc.replace_with_mask(ids, odd, self._encode_each(words.filter(odd).to_pylist()))

    def _encode_joined(self, words: pa.Array) -> pa.Array | None:
        """Encode words as one text, which is much faster, and cut it after the last token of each word.

        Every part of a word gives one word-final token or more. If there are as many as parts, each
        gave one; otherwise the result is None.
        """
        text = " ".join(words.to_numpy(zero_copy_only=False))
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.concatenate([[0], np.flatnonzero(self.final[ids]) + 1])
        parts = np.concatenate([[0], np.cumsum(pc.count_substring_regex(words, PARTS).to_numpy())])
        if parts[-1] != len(ends) - 1:
            return None
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(4 * ends[parts]), pa.py_buffer(ids)])

    def _encode_each(self, words: list[str]) -> pa.Array:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([np.array(e.ids, "<u4").tobytes() for e in encoded], pa.large_binary())


@lru_cache(maxsize=2)
def _token_ids(path: str) -> _TokenIds:
    return _TokenIds(path)


def _together(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``TEXTS_CHARS`` characters; nulls become empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= TEXTS_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _cut(batches: Iterable[pd.DataFrame], path: str, size: int) -> Iterator[pd.DataFrame]:
    """Pieces of each group of texts by themselves, so that few ids are held at once."""
    end, width = SEPARATOR.to_bytes(4, "little"), 4 * size
    for batch in batches:
        doc_ids = iter(batch["doc_id"])
        for texts in _together(batch["text"]):
            rows = []
            for ids, doc_id in zip(_token_ids(path).ids(texts), doc_ids):
                ids += end
                rows += [(doc_id, i, i * size, ids[i * width:(i + 1) * width]) for i in range(-(-len(ids) // width))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "ids"])


def token_pieces(docs: DataFrame, path: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """Token ids of every text, closed by ``SEPARATOR`` and cut into pieces of at most ``size``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it) and ``ids`` (little-endian 32-bit
    integers). A null or empty text is one piece with the separator alone; each row is a document
    of its own; other columns are not read. ``path`` is a vocabulary file that lower-cases and drops
    white space, by default the word-level one in the folder named by ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("piece int, start long, ids binary").fields])
    return docs.select("doc_id", "text").mapInPandas(partial(_cut, path=path, size=size), schema)


def packed_documents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of ``SEQUENCE`` tokens, with a checksum of its ids."""
    pieces = packed_pieces(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def packed_pieces(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Pieces of ``docs`` with their token ids, their ``length`` and their place in a sequence.

    The ids of a sequence's pieces, joined in the order of ``offset``, are the sequence.
    """
    return packed(token_pieces(docs, path).withColumn("length", (F.octet_length("ids") / 4).cast("long")))
