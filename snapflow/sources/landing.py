"""Landed JSON lines: parsing under the fixed snapshot schema, type checks and inference.

Parsing uses ``from_json`` with the fixed schema (field-level tolerance: a value that does
not fit becomes null, the rest of the row survives). Checks and inference look at each value's
own JSON kind through Spark's VARIANT type, so they never depend on a schema inferred from
other rows.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflow.survey import SNAPSHOT_SCHEMA

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
INTEGRAL_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def is_blank(line: Column) -> Column:
    """Empty or only white space."""
    return line.isNull() | (F.regexp_replace(line, r"\s", "") == "")


def parse_variant(line: Column) -> Column:
    """The line as a VARIANT, or null when it is not complete JSON."""
    return F.try_parse_json(line)


def json_kind(v: Column) -> Column:
    """Kind of a VARIANT value as Spark names it (BIGINT, DOUBLE, STRING, OBJECT<...>, ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """The value is a JSON object."""
    return F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False))


def parse_snapshot(line: Column, schema: T.StructType = SNAPSHOT_SCHEMA) -> Column:
    """A JSON line as a snapshot struct; a line that is not one complete JSON object gives all-null fields.

    A value of the wrong kind is null. In a list of objects, each element is parsed by itself, so
    a bad one becomes null and costs no other.
    """
    return _object(F.when(is_single_object(line), line), schema)


def is_single_object(line: Column) -> Column:
    """The line holds one JSON object and nothing else.

    Text after the object could close a list or an object around it, but not both.
    """
    in_list = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit("}")))
    return line.rlike(r"^\s*\{") & (in_list == 1) & (F.size(in_object) == 1)


def _object(text: Column, schema: T.StructType) -> Column:
    parsed = F.from_json(text, _lists_as_text(schema), JSON_OPTIONS)
    return F.transform(F.array(parsed), lambda x: _with_elements(x, schema))[0]  # parsed once, though used for every member


def _lists_as_text(dtype: T.DataType) -> T.DataType:
    """``dtype`` with lists of objects read as lists of JSON texts."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _lists_as_text(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return T.ArrayType(T.StringType())
    return dtype


def _with_elements(value: Column, dtype: T.DataType) -> Column:
    """A value read by :func:`_lists_as_text`, with the elements of its lists parsed."""
    if _lists_as_text(dtype).simpleString() == dtype.simpleString():
        return value
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda x: _object(F.when(x.startswith("{"), x), dtype.elementType))
    return F.when(value.isNotNull(), F.struct(*[_with_elements(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]))


def _member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", "variant")


def type_mismatch(v: Column, dtype: T.DataType) -> Column:
    """True when some non-null value under ``v`` has a different JSON kind than ``dtype`` wants.

    Long fields want integral numbers within 64 bits, strings want text, booleans want true or
    false, structs want objects and lists want arrays; members the schema does not name are
    ignored. The check recurses through structs and into every list element.
    """
    kind = json_kind(v)
    present = v.isNotNull() & (kind != "VOID")
    if isinstance(dtype, T.LongType):
        bad = ~kind.isin(*INTEGRAL_KINDS)
    elif isinstance(dtype, T.StringType):
        bad = kind != "STRING"
    elif isinstance(dtype, T.BooleanType):
        bad = kind != "BOOLEAN"
    elif isinstance(dtype, T.StructType):
        inner = [type_mismatch(_member(v, f.name), f.dataType) for f in dtype.fields]
        any_inner = inner[0]
        for x in inner[1:]:
            any_inner = any_inner | x
        bad = ~kind.startswith("OBJECT") | F.coalesce(any_inner, F.lit(False))
    elif isinstance(dtype, T.ArrayType):
        elements = F.try_variant_get(v, "$", "array<variant>")
        bad = ~kind.startswith("ARRAY") | F.coalesce(
            F.exists(elements, lambda e: F.coalesce(type_mismatch(e, dtype.elementType), F.lit(False))), F.lit(False))
    else:
        raise TypeError(f"no JSON kind rule for {dtype}")
    return F.coalesce(present & bad, F.lit(False))


def line_fault(line: Column, schema: T.StructType = SNAPSHOT_SCHEMA) -> Column:
    """First fault of a landed line: 'blank', 'malformed', 'type_mismatch', or null when good.

    Expressed with Spark's VARIANT functions; :func:`line_fault_udf` computes the same with one
    JSON decode per line and is the faster choice for large landing folders.
    """
    v = parse_variant(line)
    return (F.when(is_blank(line), F.lit("blank"))
            .when(~is_object(v), F.lit("malformed"))
            .when(type_mismatch(v, schema), F.lit("type_mismatch")))


def fits_long(number: int) -> bool:
    """A whole number fits 64 bits."""
    return -(2 ** 63) <= number < 2 ** 63


def _value_fits(value, dtype: T.DataType) -> bool:
    """A decoded JSON value has the kind ``dtype`` wants (recursively); null always fits."""
    if value is None:
        return True
    if isinstance(dtype, T.LongType):
        return isinstance(value, int) and not isinstance(value, bool) and fits_long(value)
    if isinstance(dtype, T.StringType):
        return isinstance(value, str)
    if isinstance(dtype, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(dtype, T.StructType):
        return isinstance(value, dict) and all(
            _value_fits(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and all(_value_fits(x, dtype.elementType) for x in value)
    raise TypeError(f"no JSON kind rule for {dtype}")


def line_fault_of(line: str | None, schema: T.StructType) -> str | None:
    """:func:`line_fault` of one line."""
    if line is None or not line.strip():
        return "blank"
    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(value, dict):
        return "malformed"
    return None if _value_fits(value, schema) else "type_mismatch"


def reject_constant(name: str):
    """Refuse NaN and the infinities, which JSON does not have."""
    raise ValueError(f"not JSON: {name}")


def line_fault_udf(line: Column, schema: T.StructType = SNAPSHOT_SCHEMA) -> Column:
    """:func:`line_fault` as an Arrow-batched pandas function: one JSON decode per line."""

    @F.pandas_udf("string")
    def fault(lines: pd.Series) -> pd.Series:
        return lines.map(lambda s: line_fault_of(s, schema))

    return fault(line)


def value_kind(v: Column) -> Column:
    """Inference kind of one JSON value: boolean, bigint, double, string, struct, array; null for null."""
    k = json_kind(v)
    return (F.when(v.isNull() | (k == "VOID"), F.lit(None).cast("string"))
            .when(k.isin(*INTEGRAL_KINDS), F.lit("bigint"))
            .when(k.startswith("DECIMAL") | (k == "DOUBLE") | (k == "FLOAT"), F.lit("double"))
            .when(k == "BOOLEAN", F.lit("boolean"))
            .when(k == "STRING", F.lit("string"))
            .when(k.startswith("OBJECT"), F.lit("struct"))
            .when(k.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("string")))


def widest_kind(kinds: Column) -> Column:
    """Widest kind of a set of kinds: one kind stays, bigint with double is double, else string."""
    no_nulls = F.filter(kinds, lambda k: k.isNotNull())
    n = F.size(no_nulls)
    return (F.when(n == 1, no_nulls[0])
            .when((n == 2) & F.array_contains(no_nulls, "bigint") & F.array_contains(no_nulls, "double"), F.lit("double"))
            .otherwise(F.lit("string")))


def top_level_members(v: Column) -> Column:
    """Map of a JSON object's top-level members to their values (VARIANT), null for non-objects."""
    return F.try_variant_get(v, "$", "map<string, variant>")
