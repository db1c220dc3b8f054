"""Byte-level BPE encoding and decoding as streams with bounded memory.

Merging is local: whether two neighbouring tokens grow together depends only on a bounded
stretch of text to their right. That bound follows from the merge list (:func:`lookahead`).
A run of letters of any length is therefore encoded through a window: tokens that end further
than the bound before the window's end are final and leave it. Texts are cut into such runs
piece by piece, and tokens turn back into text through an incremental UTF-8 decoder, so apart
from the text itself and a bounded word cache nothing grows with a document.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.session import table_path

# The split pattern of the vocabulary: contractions, letters, digits, other signs, white space.
RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_END = regex.compile(r"(?<=\S)\s")
PIECE = 1 << 16
CACHED_WORDS = 500_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder of one vocabulary file; reads it once per worker process."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols, vocab = byte_symbols(), spec["model"]["vocab"]
        self.tokens = {i: bytes(map(symbols.__getitem__, t)) for t, i in vocab.items()}
        self.byte_ids = {symbols[t]: i for t, i in vocab.items() if len(t) == 1}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.lookahead = lookahead(self.merges, self.tokens)
        self.longest = max(map(len, self.tokens.values()))
        self.words = _Words(self)

    def merged(self, data: bytes) -> list[int]:
        """Token ids of a short run of bytes: the earliest merge first, leftmost among equals."""
        ids = [self.byte_ids[b] for b in data]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        known = self.merges.get
        due = [(*m, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := known((ids[i], ids[i + 1])))]
        heapq.heapify(due)
        while due:
            _, new, i, left, right = heapq.heappop(due)
            j = after[i]
            if ids[i] != left or j == len(ids) or ids[j] != right:
                continue  # one side has merged with another neighbour since
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
                if m := known((new, ids[after[j]])):
                    heapq.heappush(due, (*m, i, new, ids[after[j]]))
            if before[i] >= 0 and (m := known((ids[before[i]], new))):
                heapq.heappush(due, (*m, before[i], ids[before[i]], new))
        return [i for i in ids if i >= 0]

    def run(self, data: bytes, window: int | None = None) -> Iterator[int]:
        """Token ids of a run of any length, a window at a time; tokens leave once they are final."""
        window = max(window or 4 * self.lookahead, self.lookahead + self.longest + 1)
        start = 0
        while len(data) - start > window:
            end = 0
            for token in self.merged(data[start:start + window]):
                end += len(self.tokens[token])
                if end > window - self.lookahead:
                    end -= len(self.tokens[token])
                    break
                yield token
            start += end
        yield from self.merged(data[start:])

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of ``text`` as little-endian 32-bit integers, piece by piece."""
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                yield self.special[part].to_bytes(4, "little")
                continue
            start = 0
            while start < len(part):
                cut = WORD_END.search(part, start + PIECE)
                end = cut.start() if cut else len(part)
                yield b"".join(map(self.words.__getitem__, RUNS.findall(part, start, end)))
                start = end

    def decode(self, ids: Iterable[bytes]) -> Iterator[str]:
        """Text of ids in the form :meth:`encode` gives; broken UTF-8 becomes U+FFFD."""
        text = codecs.getincrementaldecoder("utf-8")("replace")
        for piece in ids:
            yield text.decode(b"".join(map(self.tokens.__getitem__, np.frombuffer(piece, "<u4").tolist())))
        yield text.decode(b"", final=True)


class _Words(dict):
    """Ids of words seen before; emptied when full, so memory stays bounded."""

    def __init__(self, codec: Codec) -> None:
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        ids = np.fromiter(self.codec.run(word.encode("utf-8", "replace")), "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def lookahead(merges: dict[tuple[int, int], tuple[int, int]], tokens: dict[int, bytes]) -> int:
    """Bytes after a token boundary that decide whether the boundary stays.

    A merge of a and b needs b to be complete at its turn. Only an earlier merge can spoil that
    by taking the end of b together with what follows, and whether it does depends in the same
    way on the text after b. Going through the merges in order adds up the longest such chain.
    """
    right: dict[int, int] = {}
    reach: dict[int, int] = {}
    longest = 1
    for (a, b), (_, new) in sorted(merges.items(), key=lambda m: m[1]):
        end, beyond = b, reach.get(b, 0)
        while end in right:
            end = right[end]
            beyond = max(beyond, reach.get(end, 0))
        needed = len(tokens[b]) + beyond
        reach[a] = max(reach.get(a, 0), needed)
        right.setdefault(new, b)
        longest = max(longest, needed)
    return longest


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def vocabulary(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(text: Column, path: str | None = None) -> Column:
    """Token ids of a text column as an array; null counts as empty."""
    path = vocabulary(path)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(b"".join(codec(path).encode(t or "")), "<i4") for t in texts])

    return encode(text)


def decoded(ids: Column, path: str | None = None) -> Column:
    """Text of a column of token id arrays; null counts as empty."""
    path = vocabulary(path)

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return pd.Series(["".join(codec(path).decode([] if x is None else [np.asarray(x, "<u4").tobytes()])) for x in lists], dtype=object)

    return decode(ids)


def round_trip(text: Column, path: str | None = None) -> Column:
    """Token count and digests of a text's ids and of the text decoded from them.

    Tokens pass from the encoder to the decoder as they become final; no list of them is kept.
    """
    path = vocabulary(path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            ids, back, sizes = hashlib.sha256(), hashlib.sha256(), array("q")

            def passed(t: str = t or "") -> Iterator[bytes]:
                for piece in codec(path).encode(t):
                    ids.update(piece)
                    sizes.append(len(piece) // 4)
                    yield piece

            for piece in codec(path).decode(passed()):
                back.update(piece.encode())
            rows.append((sum(sizes), ids.hexdigest(), back.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def tokenized_documents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Token count and round-trip digests of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return docs.select("doc_id", round_trip(F.col("text"), path).alias("r")).select("doc_id", "r.*")
