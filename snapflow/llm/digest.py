"""Fingerprints that stay alike when a text is edited.

Triplets of nearby bytes are hashed into buckets and counted. The fingerprint keeps, for every
bucket, between which quartiles of all counts it lies, and the text's length on a logarithmic
scale. An edit changes few counts across a quartile, so the bounded difference of two
fingerprints tells how much of the texts is shared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 128
TRIPLETS = ((1, 2), (1, 3), (2, 4))
PIECE = 1 << 20
#: Difference of one bucket by quartile distance: opposite ends count double.
STEP = np.array([0, 1, 2, 6])
#: Mean difference of two buckets that have nothing to do with each other.
UNRELATED = 1.625
MAX_LENGTH_STEPS = 24


def fingerprint_of(text: str | None) -> str:
    """Fingerprint of one text as 66 hex digits; null counts as empty.

    Texts of under five bytes have no triplets and differ by length alone.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(0, len(data) - 4), PIECE):  # bounded memory for very long texts
        part = data[start:start + PIECE + 4].astype(np.uint32)
        size = len(part) - 4
        for salt, (i, j) in enumerate(TRIPLETS):
            mixed = ((part[:size] * np.uint32(257) + part[i:size + i]) * np.uint32(65_599) + part[j:size + j] + np.uint32(salt)) * np.uint32(2_654_435_761)
            counts += np.bincount(mixed >> np.uint32(25), minlength=BUCKETS)
    quartiles = np.quantile(counts, [0.25, 0.5, 0.75])
    codes = (counts[:, None] > quartiles).sum(axis=1).reshape(-1, 4) @ np.array([64, 16, 4, 1])
    length = min(255, round(8 * np.log2(len(data) + 1)))
    return bytes([length, *codes.tolist()]).hex()


def fingerprint(text: Column) -> Column:
    """:func:`fingerprint_of` of a text column."""
    @F.pandas_udf("string")
    def quartile_digest(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t) for t in texts], dtype=object)

    return quartile_digest(text)


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, about 0 for those of unrelated texts; null if one is null."""
    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        known = (left.notna() & right.notna()).to_numpy()
        result = np.full(len(left), np.nan)
        if known.any():
            x, y = (np.frombuffer(bytes.fromhex("".join(s[known])), np.uint8).reshape(known.sum(), -1) for s in (left, right))
            length = np.minimum(np.abs(x[:, 0].astype(int) - y[:, 0]), MAX_LENGTH_STEPS)
            levels = [(v[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3 for v in (x, y)]
            steps = STEP[np.abs(levels[0].astype(int) - levels[1])].sum(axis=(1, 2))
            result[known] = 1 - np.minimum(1.0, (steps + length) / (BUCKETS * UNRELATED))
        return pd.Series(result).astype(object).where(known, None)

    return compare(a, b)
