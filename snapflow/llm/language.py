"""Language identification by character language models.

One interpolated Kneser-Ney model per language is learned from labelled texts. Its n-grams are
stored as sorted arrays of 64-bit hashes, shared by all languages, with the probabilities in those
languages that they occur in. A text gets the language whose model has the lowest cross-entropy per
character. What texts of a language cost is measured on labelled texts that its model did not
learn from; a text that even the best model finds stranger than those is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.session import stored, table_path

ORDER = 4
DISCOUNT = 0.75
#: Bounds of the labelled sample per language: texts, and characters after which no more texts are taken.
SAMPLE_TEXTS = 600
SAMPLE_CHARS = 12_000_000
#: One in so many different labelled texts is kept out of the counts, to measure what new texts cost.
KEPT_OUT = 5
#: Texts it takes to measure limits at all, and to measure the tail of a language's costs by itself.
FEW_TEXTS, MANY_TEXTS = 20, 100
#: Deviations of its mean that a short text may cost more than a long one.
DEVIATIONS = 3
PIECE = 1 << 20
#: Probability of a character that a language's texts lack.
FLOOR = 1e-5
#: Costs held ready or worked out at a time, over all languages; only time depends on it.
CELLS = 1 << 23
BLANK = 32
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter for every code point that is a letter, a blank for the others."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else BLANK for c in range(0x110000)], np.uint32)


def letters_of(text: str) -> np.ndarray:
    """Lower-case letters of a text as code points, with one blank for everything between words."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[BLANK], codes, [BLANK]]).astype(np.uint64)
    return codes[np.concatenate([[True], (codes[1:] != BLANK) | (codes[:-1] != BLANK)])]


def hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters from each position on."""
    size = max(0, len(codes) - order + 1)
    result = np.zeros(size, np.uint64)
    for i in range(order):
        result = (result + codes[i:size + i] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        result ^= result >> np.uint64(29)
    return result


@dataclass
class Table:
    """A value for each language that an n-gram or context occurs in; no space is taken by the others."""

    keys: np.ndarray    # sorted hashes
    starts: np.ndarray  # where each one's entries start, and the end of the last
    lang: np.ndarray
    value: np.ndarray

    def rows(self, keys: np.ndarray, languages: int, missing: float) -> np.ndarray:
        """The values of ``keys``, with a column for every language."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        row = np.flatnonzero(self.keys[at] == keys)
        first, size = self.starts[at[row]], self.starts[at[row] + 1] - self.starts[at[row]]
        entry = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        values = np.full((len(keys), languages), missing)
        values[np.repeat(row, size), self.lang[entry]] = self.value[entry]
        return values


@dataclass
class Model:
    """Models of all languages."""

    languages: list[str]
    grams: list[Table]                   # by order: discounted shares
    contexts: list[Table]                # by order: weight left for the next lower order
    top: tuple[np.ndarray, np.ndarray]   # the most frequent n-grams: sorted hashes, costs in every language
    typical: np.ndarray                  # cross-entropy of texts of each language
    spread: np.ndarray                   # its deviation for a single character
    limit: np.ndarray                    # most that long texts of each language may cost

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Summed negative logarithmic probability of a text under each language's model."""
        found, costs = self.top
        keys = hashes(codes, ORDER)
        at = np.minimum(np.searchsorted(found, keys), len(found) - 1)
        seen = found[at] == keys
        total = np.bincount(at[seen], minlength=len(found)) @ costs if len(keys) > len(found) else costs[at[seen]].sum(axis=0)
        rare, block = np.flatnonzero(~seen), max(1, CELLS // len(self.languages))
        for start in range(0, len(rare), block):
            total = total + self.rare_costs(np.stack([codes[rare[start:start + block] + i] for i in range(ORDER)])).sum(axis=0)
        return total

    def text_costs(self, text: str | None) -> tuple[np.ndarray, int]:
        """:meth:`costs` of a whole text and the number of its n-grams, 0 without a letter."""
        total, size = np.zeros(len(self.languages)), 0
        for start in range(0, len(text or ""), PIECE):  # bounded memory for very long texts
            codes = letters_of(text[start:start + PIECE])
            if len(codes) > 2:
                codes = codes if len(codes) >= ORDER else np.concatenate([codes, [np.uint64(BLANK)] * (ORDER - len(codes))])
                total, size = total + self.costs(codes), size + len(codes) - ORDER + 1
        return total, size

    def leeway(self, language: int, size: int) -> float:
        """What a text of ``size`` n-grams may cost above the limit, as short texts vary more."""
        return DEVIATIONS * self.spread[language] / np.sqrt(size)

    def rare_costs(self, grams: np.ndarray) -> np.ndarray:
        """Costs of n-grams (one per column), worked out from the lowest order up."""
        chance = np.full((grams.shape[1], len(self.languages)), FLOOR)
        for n in range(1, ORDER + 1):
            part = grams[ORDER - n:]
            share = self.grams[n - 1].rows(_column_hashes(part), len(self.languages), 0.0)
            rest = self.contexts[n - 1].rows(_column_hashes(part[:-1]), len(self.languages), 1.0)
            chance = share + rest * chance
        return -np.log(chance)


def _column_hashes(columns: np.ndarray) -> np.ndarray:
    result = np.zeros(columns.shape[1], np.uint64)
    for row in columns:
        result = (result + row + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        result ^= result >> np.uint64(29)
    return result


def _columns(texts: pd.Series, length: int) -> np.ndarray:
    """Code points of texts of one length, a text per column."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(texts), length).T.astype(np.uint64)


def _table(languages: list[str], rows: pd.DataFrame, text: str, value: str, length: int) -> Table:
    """``rows`` (language, text, value) sorted by the hashes of their texts."""
    keys, lang = _column_hashes(_columns(rows[text], length)), pd.Categorical(rows["lang"], languages).codes.astype(np.int32)
    order = np.lexsort((lang, keys))
    found, starts = np.unique(keys[order], return_index=True)
    return Table(found, np.append(starts, len(order)), lang[order], rows[value].to_numpy(float)[order])


def fit(counts: pd.DataFrame, languages: list[str]) -> Model:
    """Models from ``counts``: the columns ``lang``, ``gram`` (``ORDER`` characters) and ``n``.

    Lower orders count in how many different contexts an n-gram stands, not how often.
    """
    grams, contexts, levels, level = [], [], [], counts
    for length in range(ORDER, 0, -1):
        level = level.assign(context=level["gram"].str[:-1], shorter=level["gram"].str[1:])
        total = level.groupby(["lang", "context"])["n"].agg(["sum", "size"]).reset_index()
        total["rest"] = DISCOUNT * total["size"] / total["sum"]
        level = level.merge(total, on=["lang", "context"])
        level["share"] = (level["n"] - DISCOUNT) / level["sum"]
        grams.insert(0, _table(languages, level, "gram", "share", length))
        contexts.insert(0, _table(languages, total, "context", "rest", length - 1))
        levels.insert(0, level)
        level = level.groupby(["lang", "shorter"]).size().rename("n").reset_index().rename(columns={"shorter": "gram"})
    chances = levels[0][["lang", "shorter"]].drop_duplicates().assign(chance=FLOOR)
    for level in levels:  # what each n-gram costs in its own language
        own = level.merge(chances, on=["lang", "shorter"])
        own["chance"] = own["share"] + own["rest"] * own["chance"]
        chances = own[["lang", "gram", "chance"]].rename(columns={"gram": "shorter"})
    own["cost"] = -np.log(own["chance"])
    means = {lang: np.average(g["cost"], weights=g["n"]) for lang, g in own.groupby("lang")}
    spreads = {lang: np.sqrt(np.average((g["cost"] - means[lang]) ** 2, weights=g["n"])) for lang, g in own.groupby("lang")}
    typical = np.array([means[x] for x in languages])
    model = Model(languages, grams, contexts, (np.zeros(0, np.uint64), np.zeros((0, len(languages)))), typical,
                  np.array([spreads[x] for x in languages]), 1 + 1.5 * typical)  # limits are wide until they are measured
    frequent = _columns(counts.groupby("gram")["n"].sum().nlargest(max(1, CELLS // len(languages))).index, ORDER)
    keys, costs = _column_hashes(frequent), model.rare_costs(frequent)
    order = np.argsort(keys)
    model.top = keys[order], costs[order]
    return model


def measured_limits(model: Model, costs: pd.DataFrame) -> np.ndarray:
    """Limits from ``costs`` (``lang``, ``cost``) of texts the model did not learn from, without their leeway.

    A text may cost twice as much above the median as 99% of its language's texts do. A language
    with few texts takes this distance from the texts of all languages; one without any, or a
    model with few texts in all, keeps the wide limit.
    """
    above = costs["cost"] - costs.groupby("lang")["cost"].transform("median")
    limits = model.limit.copy()
    for i, lang in enumerate(model.languages):
        own = costs["lang"] == lang
        if own.any() and len(costs) >= FEW_TEXTS:
            limits[i] = costs["cost"][own].median() + 2 * above[own if own.sum() >= MANY_TEXTS else slice(None)].quantile(0.99)
    return limits


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> Model | None:
    """Models of all values of ``lang`` in ``labelled`` (``doc_id``, ``text``, ``lang``); None without any.

    Each language learns from up to ``sample_texts`` whole texts of any length, chosen by a hash of
    their ids and contents; about a quarter as many more measure its limit. No text is added once the others
    have ``sample_chars`` characters, so every language has one at least.
    """
    usable = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", "text", F.xxhash64("doc_id", "text").alias("key")))
    most = sample_texts * KEPT_OUT // (KEPT_OUT - 1)
    # Twice the rows needed pass a threshold on their hash, so that a language with most of the rows is not ranked in one task.
    place = F.pmod("key", F.lit(1 << 30)) / (1 << 30)
    sizes = stored(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), F.min(place).alias("first")), "language")
    few = usable.join(sizes, "lang").where(place <= F.greatest(2 * most / F.col("texts"), F.col("first")))
    drawn = few.select("lang", "text", F.row_number().over(Window.partitionBy("lang").orderBy(place, "key")).alias("draw")).where(F.col("draw") <= most)
    earlier = Window.partitionBy("lang").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    # Copies of a text stay on one side; the first text is always learned, so no language is lost.
    kept_out = (F.col("draw") > 1) & (F.pmod(F.xxhash64("text"), F.lit(KEPT_OUT)) == 0)
    sample = stored(drawn.withColumn("earlier", F.coalesce(F.sum(F.char_length("text")).over(earlier), F.lit(0)))
                    .where(F.col("earlier") < sample_chars).select("lang", "text", kept_out.alias("kept_out")), "language")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for start in range(0, len(text), PIECE):  # bounded memory for very long texts
                    letters = "".join(map(chr, letters_of(text[start:start + PIECE]).tolist()))
                    found.update((lang, letters[i:i + ORDER]) for i in range(len(letters) - ORDER + 1))
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "gram", "n"])

    counts = (sample.where("not kept_out").select("lang", "text").mapInPandas(count, "lang string, gram string, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if not len(counts):
        return None
    model = fit(counts, sorted(counts["lang"].unique()))
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"]):
                (costs, size), i = shared.value.text_costs(text), shared.value.languages.index(lang)
                rows.append((lang, costs[i] / size - shared.value.leeway(i, size)))
            yield pd.DataFrame(rows, columns=["lang", "cost"])

    model.limit = measured_limits(model, sample.where("kept_out").select("lang", "text").mapInPandas(measure, "lang string, cost double").toPandas())
    return model


def predicted(spark: SparkSession, text: Column, model: Model | None) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``accepted`` for a text column.

    ``lang_pred`` is ``und`` for texts without a letter, null ones included, and if there is no
    model. ``accepted`` is false for these and for texts unlike any language learned: their cost per
    character is above the limit of the best language and the leeway of short texts.
    """
    shared = spark.sparkContext.broadcast(model)  # bounded by the sample it was learned from

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model, rows = shared.value, []
        for text in texts:
            cost, size = model.text_costs(text) if model else (0.0, 0)
            if not size:
                rows.append((UNKNOWN, 0.0, False))
                continue
            mean = cost / size
            best = int(np.argmin(mean))
            rows.append((model.languages[best], float(1 / np.exp((mean[best] - mean) * min(size, 100)).sum()), bool(mean[best] <= model.limit[best] + model.leeway(best, size))))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

    return identify(text)


def held_out() -> Column:
    """Whether a document is kept from learning: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = learn(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), predicted(spark, F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")
