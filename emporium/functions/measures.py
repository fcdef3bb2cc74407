"""Exact money arithmetic and the small column helpers every report uses.

Money is DECIMAL(18,2) on input and DECIMAL(38,2) in results.  Quotients
(means, shares, percentages) are computed in integer arithmetic on cents so
that they are exact and rounded once, half away from zero, to two places,
whatever the partitioning.  A zero or null divisor gives NULL.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
_WHOLE = "decimal(38,0)"
_MICROS_PER_DAY = 86_400_000_000
_WHITE_SPACE = " \t\n\r\x0b\x0c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half away from zero to 2 places, as DECIMAL(38,2).

    Both operands must be integers or decimals with at most two places.  They
    are scaled to whole hundredths, then ``q = (200|n| + |d|) div (2|d|)`` is
    the rounded quotient in hundredths; the sign is applied afterwards so that
    no ``-0.00`` appears.
    """
    n = (_col(num) * 100).cast(_WHOLE)
    d = F.nullif((_col(den) * 100).cast(_WHOLE), F.lit(0).cast(_WHOLE))
    q = F.call_function("div", F.abs(n) * 200 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed.cast(_WHOLE) * F.lit(Decimal("0.01"))).cast(MONEY)


def pct(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole``, exact and rounded like :func:`ratio`."""
    return ratio(_col(part) * 100, whole)


def cond_count(pred: Column) -> Column:
    """``SUM(CASE WHEN pred THEN 1 ELSE 0 END)``: NULL on empty input, unlike count_if."""
    return F.sum(F.when(pred, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def norm_lower(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case; NULL stays NULL."""
    return F.lower(F.btrim(_col(c), F.lit(_WHITE_SPACE)))


def norm_category(c: Column | str = "product_category_name") -> Column:
    return norm_lower(c)


def norm_state(c: Column | str = "customer_state") -> Column:
    return F.upper(F.btrim(_col(c), F.lit(_WHITE_SPACE)))


def norm_city(c: Column | str = "customer_city") -> Column:
    """Fold city spellings: outer white space removed, inner runs made one space, lower case."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def month_of(ts: Column | str) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def days_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional days, as a double."""
    return micros_between(start, end).cast("double") / float(_MICROS_PER_DAY)


def one_row(*frames: DataFrame) -> DataFrame:
    """Put several one-row frames with distinct columns side by side.

    The frames are stacked with missing columns as NULL and folded with
    ``max``, which ignores the NULL fillers; no cross join is planned.
    """
    names = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in names])
