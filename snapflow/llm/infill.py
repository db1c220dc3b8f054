"""Fill-in-the-middle training texts.

A document is cut in two places. Its middle part is moved to the end, so a model that reads from
left to right learns to fill a gap from what stands before and after it. Marks tell the parts
apart; a text that holds a mark itself stays as it is.

Texts are cut as UTF-8 bytes. Where characters and bytes differ is kept in an index of the
exceptions alone: the positions of multibyte characters and the bytes each has beyond one. A
binary search in it turns a cut between characters into a cut between bytes and back, and in
ASCII texts the two are the same number.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.session import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Percent of texts to cut, and percent of these that start with their suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 100, 50


class Offsets:
    """Converts between character and byte positions of one UTF-8 text."""

    def __init__(self, data: bytes) -> None:
        codes = np.frombuffer(data, np.uint8)
        self.bytes = np.flatnonzero(codes >= 0xC0)  # first bytes of multibyte characters
        first = codes[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0))])
        self.chars = self.bytes - self.excess[:-1]

    def to_chars(self, at: int) -> int:
        """Number of characters in the first ``at`` bytes, which end with a whole character."""
        return int(at - self.excess[np.searchsorted(self.bytes, at)])

    def to_bytes(self, at: int) -> int:
        """Number of bytes of the first ``at`` characters."""
        return int(at + self.excess[np.searchsorted(self.chars, at)])


def rearranged(data: bytes, key: str, unit: str = "line", seed: int = SEED, cut_percent: int = CUT_PERCENT,
               suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> tuple[int, str, int | None, int | None, bytes]:
    """``(n, form, prefix_chars, middle_chars, output)`` of one UTF-8 text; see :func:`fill_in_middle`."""
    offsets = Offsets(data)
    if unit == "line":
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x0A) + 1
        if len(data) and (not len(ends) or ends[-1] < len(data)):
            ends = np.append(ends, len(data))
        n = len(ends)
    else:
        n = offsets.to_chars(len(data))
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, cut, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not data or cut % 100 >= cut_percent or any(m in data for m in marks):
        return n, "plain", None, None, data
    cuts = sorted((first % (n + 1), second % (n + 1)))
    start, end = ((int(ends[c - 1]) if c else 0) if unit == "line" else offsets.to_bytes(c) for c in cuts)
    prefix, middle, suffix = data[:start], data[start:end], data[end:]
    suffix_first = order % 100 < suffix_first_percent
    parts = [marks[1], suffix, marks[0], prefix] if suffix_first else [marks[0], prefix, marks[1], suffix]
    before = offsets.to_chars(start)
    return n, "spm" if suffix_first else "psm", before, offsets.to_chars(end) - before, b"".join([*parts, marks[2], middle])


def fill_in_middle(text: Column, key: Column, unit: str = "line", seed: int = SEED, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> Column:
    """Struct of ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for a text column.

    ``n`` counts the units a text may be cut between: lines with their line ends, or characters
    (``unit="character"``). ``key`` and ``seed`` decide the cuts, so equal keys are cut alike in
    every run; a null key counts as empty. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain`` for texts left as they are: ``cut_percent`` spares some,
    and null or empty texts and those that hold a mark are never cut. Parts may be empty.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"texts are cut between lines or characters, not {unit}s")

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def cut(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = [rearranged(bytes(t), k, unit, seed, cut_percent, suffix_first_percent) for t, k in zip(texts, keys)]
        found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    done = cut(F.coalesce(text, F.lit("")).cast("binary"), F.coalesce(key.cast("string"), F.lit("")))
    return done.withField("output", done["output"].cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
            .otherwise(output))


def infilled_texts(docs: DataFrame, **options: str | int) -> DataFrame:
    """``doc_id`` and the fields of :func:`fill_in_middle` for every row of ``docs``.

    Repeated rows come back repeated; other columns are not read. ``options`` are those of
    :func:`fill_in_middle`.
    """
    return docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id"), **options).alias("made")).select("doc_id", "made.*")


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of the training text and of the text rebuilt from it."""
    made = infilled_texts(spark.read.parquet(table_path(tables_dir, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
