"""Column functions built only from Spark's JVM-side expressions."""

from snapflow.functions.times import parse_time, parse_plain_time, utc_date, utc_month, hours_between
from snapflow.functions.lists import list_text, pluck
from snapflow.functions.scores import nps_counts, nps_value, is_valid_score, is_detractor, is_promoter

__all__ = [
    "parse_time",
    "parse_plain_time",
    "utc_date",
    "utc_month",
    "hours_between",
    "list_text",
    "pluck",
    "nps_counts",
    "nps_value",
    "is_valid_score",
    "is_detractor",
    "is_promoter",
]
