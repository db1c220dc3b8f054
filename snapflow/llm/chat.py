"""Conversations as token trees for chat training.

Conversations that begin with the same turns share these turns' tokens. They are sorted by
their turns, which puts a prefix tree in depth-first order: each conversation only adds the
turns it does not share with the one before it. What it adds is a chunk of tokens with the
position of its first token in the conversation, the stretches that hold its ancestors (the only
earlier tokens it may attend to) and the stretches the loss counts, which are the assistant's
texts. A sheet is the output of one task and complete in itself: turns shared over the cut
between two sheets stand in both.

Format of a turn: ``<|turn|>``, role, line feed, text, ``<|end|>``. Where a role or text holds
``<|``, also with backslashes in between, a backslash is added, so it never looks like a mark and
comes back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflow.llm.bpe import codec, vocabulary
from snapflow.session import stored

START, END = "<|turn|>", "<|end|>"
SCORED = "assistant"
#: Turns that decide how conversations are dealt to tasks.
SORTED_BY = 8

SHEETS = """sheet int, start long, position long, ids binary, loss array<struct<first:long,last:long>>,
    attends array<struct<start:long,stop:long>>"""


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def head(role: str) -> str:
    """Opening of a turn; line feeds in a role are written as ``\\n``."""
    return START + escaped(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def parsed(text: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn of a formatted conversation."""
    turns = []
    for turn in text.split(END)[:-1]:
        role, _, body = turn.removeprefix(START).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
        turns.append((role, unescaped(body)))
    return turns


def token_sheets(turns: DataFrame, path: str | None = None) -> DataFrame:
    """Token sheets of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A row with a ``start`` is a chunk: ``start`` is its place on its ``sheet``, ``position`` that of
    its first token in the conversation, ``ids`` its tokens (little-endian 32-bit integers), ``loss``
    the counted stretches within it, ``attends`` the stretches of the sheet its ancestors fill. A row
    without ``start`` is the conversation ``conv_id``: ``attends`` are its stretches in order, each from the start of a
    chunk on. Null roles and texts count as empty. Turns are ordered by ``turn``, then role and text;
    repeated rows are repeated turns. Rows with a null ``conv_id`` form one conversation.
    """
    path = vocabulary(path)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = (turns.select("conv_id", F.struct(F.col("turn"), role.alias("role"), text.alias("text")).alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))

    def lay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = lambda t: b"".join(codec(path).encode(t))
        sheet, end, last = TaskContext.get().partitionId(), 0, []
        ends: list[tuple[int, int]] = []  # of each turn of the last conversation: its chunk's start, its own end
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                turns = [(t["role"], t["text"]) for t in turns]
                shared = next((i for i, (a, b) in enumerate(zip(turns, last)) if a != b), min(len(turns), len(last)))
                ends, chunk, loss, start = ends[:shared], [], [], end
                stretches = _stretches(ends)
                for who, said in turns[shared:]:
                    parts = [encode(head(who)), encode(escaped(said)), encode(END)]
                    if who == SCORED:
                        first = end - start + len(parts[0]) // 4
                        loss.append({"first": first, "last": first + len(parts[1]) // 4})
                    chunk += parts
                    end += sum(map(len, parts)) // 4
                    ends.append((start, end))
                if chunk:
                    rows.append((sheet, start, sum(b - a for a, b in stretches), b"".join(chunk), loss, _rows(stretches), None))
                rows.append((sheet, None, None, None, None, _rows(_stretches(ends)), conv_id))
                last = turns
            yield pd.DataFrame(rows, columns=["sheet", "start", "position", "ids", "loss", "attends", "conv_id"]).astype(object).where(lambda x: x.notna(), None)

    schema = T.StructType([*T._parse_datatype_string(SHEETS).fields, T.StructField("conv_id", whole.schema["conv_id"].dataType)])
    return (whole.repartitionByRange(F.slice("path", 1, SORTED_BY), "conv_id").sortWithinPartitions("path", "conv_id")
            .select("conv_id", "turns").mapInPandas(lay, schema))


def _stretches(ends: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """One ``(start, stop)`` for each chunk that turns with these ends come from."""
    return list(dict(ends).items())


def _rows(stretches: list[tuple[int, int]]) -> list[dict[str, int]]:
    return [{"start": a, "stop": b} for a, b in stretches]


def read_back(sheets: DataFrame) -> DataFrame:
    """``conv_id`` and ``parts``: the tokens of each conversation and their counted stretches, gathered from ``sheets``."""
    chunks = sheets.where("start is not null").select("sheet", "start", "ids", "loss")
    uses = sheets.where("start is null").select("conv_id", "sheet", F.posexplode("attends").alias("i", "at")).select("conv_id", "sheet", "i", "at.*")
    size = (F.col("stop") - F.col("start")).cast("int")
    part = F.struct("i", F.substring("ids", F.lit(1), size * 4).alias("ids"), F.filter("loss", lambda x: x["last"] <= size).alias("loss"))
    return uses.join(chunks, ["sheet", "start"]).groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))


def turn_digests(parts: Column, path: str | None = None) -> Column:
    """Counts and digests of the turns and of the texts under the loss, decoded from ``parts``."""
    path = vocabulary(path)

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(lists: pd.Series) -> pd.DataFrame:
        decode = lambda ids: "".join(codec(path).decode([ids]))
        rows = []
        for pieces in lists:
            text = decode(b"".join(p["ids"] for p in pieces))
            turns = parsed(text)
            scored = "".join(unescaped(decode(p["ids"][4 * x["first"]:4 * x["last"]])) for p in pieces for x in p["loss"])
            rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(scored), hashlib.sha256(scored.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return digests(parts)


def conversation_digests(turns: DataFrame, path: str | None = None) -> DataFrame:
    """What the stored token sheets of ``turns`` say of each conversation."""
    sheets = stored(token_sheets(turns, path), "chat")
    return read_back(sheets).select("conv_id", turn_digests(F.col("parts"), path).alias("d")).select("conv_id", "d.*")
