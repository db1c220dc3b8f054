"""The survey feed: snapshot schema and the column mappings of its flat tables.

A snapshot is one survey response as one load fetched it. The landing log keeps every
snapshot; the raw zone holds them flattened into ``satisfaction_survey`` (one row per
snapshot) and ``satisfaction_survey_revisions`` (one row per edit in a snapshot's revision
list); the trusted zone keeps only each survey's current version and its revisions.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fixed read schema of a landed snapshot: 15 top-level members, every field nullable.
_L, _S, _B = T.LongType(), T.StringType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _array(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


_DESCRIPTIONS = _array(_struct(("description", _S)))
_CHANGE = _struct(("new", _S), ("old", _S))

SNAPSHOT_SCHEMA: T.StructType = _struct(
    ("amount", _L),
    ("customer", _struct(("cpf", _L), ("email", _S), ("id", _L), ("name", _S), ("phone", _S))),
    ("datalog", _S),
    ("employee", _struct(("externalId", _S), ("id", _L), ("name", _S))),
    ("externalId", _L),
    ("extras", _struct(("description", _S), ("mes", _L))),
    ("id", _L),
    ("journey", _S),
    ("rating", _struct(
        ("comment", _S), ("dateTime", _S), ("lastUpdate", _S),
        ("motives", _struct(("negative", _DESCRIPTIONS), ("positive", _DESCRIPTIONS))),
        ("source", _S), ("value", _L))),
    ("reversed", _B),
    ("revisions", _array(_struct(
        ("callOperator", _S), ("dateTime", _S),
        ("history", _struct(
            ("comment", _CHANGE),
            ("commentType", _CHANGE),
            ("motives", _struct(("negative", _DESCRIPTIONS), ("positive", _array(_S)))),
            ("rating", _CHANGE),
            ("reversed", _CHANGE)))))),
    ("store", _struct(("externalId", _L), ("id", _L), ("name", _S))),
    ("timestamp", _S),
    ("transactionId", _L),
    ("type", _S),
)

# Flat survey table: (column, source path in the snapshot, how the value is converted).
# "time" parses text times, "list" renders a list as text, "" passes the value unchanged.
SURVEY_COLUMNS: list[tuple[str, str, str]] = [
    ("id", "id", ""),
    ("amount", "amount", ""),
    ("datalog", "datalog", "time"),
    ("externalId", "externalId", ""),
    ("journey", "journey", ""),
    ("reversed", "reversed", ""),
    ("timestamp", "timestamp", "time"),
    ("transactionId", "transactionId", ""),
    ("type", "type", ""),
    ("store_id", "store.id", ""),
    ("store_external_id", "store.externalId", ""),
    ("store_name", "store.name", ""),
    ("customer_id", "customer.id", ""),
    ("customer_cpf", "customer.cpf", ""),
    ("customer_email", "customer.email", ""),
    ("customer_name", "customer.name", ""),
    ("customer_phone", "customer.phone", ""),
    ("employee_id", "employee.id", ""),
    ("employee_external_id", "employee.externalId", ""),
    ("employee_name", "employee.name", ""),
    ("extras_description", "extras.description", ""),
    ("extras_mes", "extras.mes", ""),
    ("rating_comment", "rating.comment", ""),
    ("rating_dateTime", "rating.dateTime", "time"),
    ("rating_lastUpdate", "rating.lastUpdate", "time"),
    ("rating_source", "rating.source", ""),
    ("rating_value", "rating.value", ""),
    ("rating_motives_negative_description", "rating.motives.negative.description", "list"),
    ("rating_motives_positive_description", "rating.motives.positive.description", "list"),
]

# Parent columns every revision row carries: the version key of its snapshot.
REVISION_PARENT_COLUMNS: list[tuple[str, str, str]] = [
    ("satisfaction_survey_id", "id", ""),
    ("satisfaction_survey_datalog", "datalog", "time"),
    ("satisfaction_survey_rating_lastUpdate", "rating.lastUpdate", "time"),
]

# Revision element columns: (column, path inside one element of ``revisions``, conversion).
REVISION_ELEMENT_COLUMNS: list[tuple[str, str, str]] = [
    ("revisions_callOperator", "callOperator", ""),
    ("revisions_dateTime", "dateTime", ""),
    ("revisions_history_comment_new", "history.comment.new", ""),
    ("revisions_history_comment_old", "history.comment.old", ""),
    ("revisions_history_commentType_new", "history.commentType.new", ""),
    ("revisions_history_commentType_old", "history.commentType.old", ""),
    ("revisions_history_rating_new", "history.rating.new", ""),
    ("revisions_history_rating_old", "history.rating.old", ""),
    ("revisions_history_reversed_new", "history.reversed.new", ""),
    ("revisions_history_reversed_old", "history.reversed.old", ""),
    ("revisions_history_motives_positive", "history.motives.positive", "list"),
    ("revisions_history_motives_negative_description", "history.motives.negative.description", "list"),
]

SURVEY_COLUMN_NAMES = [c for c, _, _ in SURVEY_COLUMNS]
REVISION_COLUMN_NAMES = [c for c, _, _ in REVISION_PARENT_COLUMNS + REVISION_ELEMENT_COLUMNS]

# Version key of a survey row and the matching key columns of a revision row.
SURVEY_VERSION_KEY = ["id", "datalog", "rating_lastUpdate"]
REVISION_VERSION_KEY = ["satisfaction_survey_id", "satisfaction_survey_datalog",
                        "satisfaction_survey_rating_lastUpdate"]

# Names under which the trusted tables are published in the catalog.
SURVEY_TABLE = "satisfaction_survey"
REVISION_TABLE = "satisfaction_survey_revisions"
