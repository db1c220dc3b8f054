"""From raw documents to packed training sequences.

Each stage takes the documents the stage before it kept and returns them with the same columns,
whatever these are called; the last one returns the packed pieces. Every stage's result must be
written before the next stage starts on it: a lost executor then costs one stage's work at most,
and the next stage removes the working copies that are no longer read. A run that is stopped
starts again from the beginning.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from threading import get_ident

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.llm import language, line_dedup, packing, quality, simhash
from snapflow.session import remove_copies, stored, table_path, working_copies

SHINGLE_WORDS = 3
MAX_BITS = 2

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Working copies of the latest stage, by thread and folder of tables.
_copies: dict[tuple[int, str], list[str]] = {}


def _tidy(function: Stage) -> Stage:
    """``function``, removing the working copies of the stage before it unless ``docs`` still reads them."""
    @wraps(function)
    def stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        run = get_ident(), sf_dir
        if former := _copies.pop(run, []):
            read = docs.inputFiles()
            remove_copies(spark, [folder for folder in former if not any(folder.rsplit("/", 1)[1] in file for file in read)])
        with working_copies() as made:
            result = function(spark, docs, sf_dir)
        _copies[run] = made
        return result

    return stage


def _fields(columns: list[str], name: str) -> Column:
    """The columns as one struct, so that none clashes with those an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in columns]).alias(name)


@_tidy
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules by themselves and come from an acceptable host."""
    whole = docs.select(_fields(docs.columns, "document"), "text", "source")
    return quality.quality_verdicts(whole, carry=["document"]).where("kept").select("document.*")


@_tidy
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that labelled documents teach; texts without a letter go.

    Without any labelled document there is nothing to tell languages by, and all others stay.
    """
    model = language.learn(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.predicted(spark, F.col("text"), model)["accepted"])


@_tidy
def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that stand in three or more of them; ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    marked = docs.select("doc_id", "text", _fields(others, "others")) if others else docs.select("doc_id", "text")
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return line_dedup.drop_common_lines(marked).select(*[new.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns])


@_tidy
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the least ``doc_id`` of every group of near duplicates, whether ids are unique or not.

    A row without an id stays only if its whole group has none.
    """
    numbered = docs.select(_fields(docs.columns, "document"), F.monotonically_increasing_id().alias("row_number"))
    rows = stored(numbered, "near-duplicates")  # the numbers last once written
    key = F.struct(F.col("document.doc_id").isNull().alias("no_id"), F.col("document.doc_id").alias("doc_id"), "row_number")
    groups = simhash.near_duplicate_groups(rows.select(key.alias("doc_id"), "document.text"), SHINGLE_WORDS, MAX_BITS)
    copies = groups.where("doc_id.row_number <> component_id.row_number").select("doc_id.row_number")
    return rows.join(copies, "row_number", "left_anti").select("document.*")


@_tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids and their places in training sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``.

    Of what is written on the way, only the last stage's result stays.
    """
    docs, former = spark.read.parquet(table_path(sf_dir, "documents")), []
    for name, stage in STAGES:
        with working_copies() as written:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        remove_copies(spark, former)
        former = written
    remove_copies(spark, _copies.pop((get_ident(), sf_dir), []))
    return docs
