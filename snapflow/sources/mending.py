"""Mending JSON values of the wrong type whose meaning is certain.

A whole number may arrive as text or with a zero fraction, a text as a number or boolean, and a
boolean as text. Every other mismatch, such as a fraction where a whole number is due, has more
than one reading, and the line it stands in cannot be mended.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflow.sources.landing import fits_long, line_fault_of, reject_constant
from snapflow.survey import SNAPSHOT_SCHEMA

WHOLE_NUMBER = re.compile(r"\s*-?[0-9]{1,400}\s*", re.ASCII)


def mended_value(value, dtype: T.DataType):
    """A decoded JSON value as ``dtype`` wants it; raises ``ValueError`` if its meaning is not certain.

    Structs keep only the members the type names. Fractions must be decoded as ``Decimal``.
    """
    if value is None:
        return None
    if isinstance(dtype, T.StructType) and isinstance(value, dict):
        return {f.name: mended_value(value[f.name], f.dataType) for f in dtype.fields if f.name in value}
    if isinstance(dtype, T.ArrayType) and isinstance(value, list):
        return [mended_value(x, dtype.elementType) for x in value]
    if isinstance(dtype, T.LongType) and not isinstance(value, bool):
        number = None
        if isinstance(value, int):
            number = value
        elif isinstance(value, str) and WHOLE_NUMBER.fullmatch(value):
            number = int(value)
        elif isinstance(value, Decimal) and (not value or value.adjusted() < 20) and value == value.to_integral_value():
            number = int(value)
        if number is not None and fits_long(number):
            return number
    if isinstance(dtype, T.StringType):
        if isinstance(value, str):
            return value
        if isinstance(value, int):  # booleans too
            return json.dumps(value)
    if isinstance(dtype, T.BooleanType):
        if isinstance(value, bool):
            return value
        if isinstance(value, str) and value.lower() in ("true", "false"):
            return value.lower() == "true"
    raise ValueError(f"no certain {dtype.simpleString()}")


def mended_line(line: str, schema: T.StructType = SNAPSHOT_SCHEMA) -> str | None:
    """A JSON line with all its values mended, or None if one of them cannot be."""
    try:
        return json.dumps(mended_value(json.loads(line, parse_float=Decimal, parse_constant=reject_constant), schema))
    except ValueError:
        return None


def checked_lines(line: Column, schema: T.StructType = SNAPSHOT_SCHEMA) -> Column:
    """Struct of a landed line's first fault, ``reason`` (null when good), and its ``mended`` text if it could be mended."""

    @F.pandas_udf("reason string, mended string")
    def check(lines: pd.Series) -> pd.DataFrame:
        reasons = [line_fault_of(s, schema) for s in lines]
        mended = [mended_line(s, schema) if r == "type_mismatch" else None for s, r in zip(lines, reasons)]
        return pd.DataFrame({"reason": reasons, "mended": mended}, dtype=object)

    return check(line)
