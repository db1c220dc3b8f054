"""Net Promoter Score building blocks.

A valid answer is a score from 0 to 10; 9 and 10 are promoters, 7 and 8 passives, 0 to 6
detractors. Other values (null, negative, above 10) count nowhere. The score is
``100 * (promoters - detractors) / valid``, null when there is no valid answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score bands of the Net Promoter Score scale (inclusive bounds).
SCORE_MIN, SCORE_MAX = 0, 10
DETRACTOR_MAX = 6
PASSIVE_MIN, PASSIVE_MAX = 7, 8
PROMOTER_MIN = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_score(c: Column | str = "rating_value") -> Column:
    return _col(c).between(SCORE_MIN, SCORE_MAX)


def is_detractor(c: Column | str = "rating_value") -> Column:
    return _col(c).between(SCORE_MIN, DETRACTOR_MAX)


def is_passive(c: Column | str = "rating_value") -> Column:
    return _col(c).between(PASSIVE_MIN, PASSIVE_MAX)


def is_promoter(c: Column | str = "rating_value") -> Column:
    return _col(c).between(PROMOTER_MIN, SCORE_MAX)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def nps_counts(c: Column | str = "rating_value", passives: bool = True) -> list[Column]:
    """Aggregates ``valid``, ``promoters``, [``passives``,] ``detractors`` over a score column."""
    out = [
        _count_if(is_valid_score(c)).alias("valid"),
        _count_if(is_promoter(c)).alias("promoters"),
    ]
    if passives:
        out.append(_count_if(is_passive(c)).alias("passives"))
    out.append(_count_if(is_detractor(c)).alias("detractors"))
    return out


def nps_value(valid: Column | str = "valid", promoters: Column | str = "promoters",
              detractors: Column | str = "detractors") -> Column:
    """``100 * (promoters - detractors) / valid`` as a double; null when ``valid`` is 0."""
    v = _col(valid)
    return F.when(v > 0, F.lit(100.0) * (_col(promoters) - _col(detractors)) / v)
