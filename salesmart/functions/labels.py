"""Customer segments and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order-count bins: 1 order, 2 to 4, 5 or more.
SEGMENT_ONE_TIME = "One-time"
SEGMENT_REPEAT = "Repeat"
SEGMENT_LOYAL = "Loyal"


def segment(orders: Column) -> Column:
    """Segment label of a distinct-order count."""
    return (
        F.when(orders <= 1, F.lit(SEGMENT_ONE_TIME))
        .when(orders <= 4, F.lit(SEGMENT_REPEAT))
        .otherwise(F.lit(SEGMENT_LOYAL))
    )


def repeat_flag(orders: Column) -> Column:
    """True for customers with more than one order."""
    return orders > 1


def clip_upper(n: Column, cap: int) -> Column:
    """``n`` capped at ``cap``; NULL stays NULL."""
    return F.when(n.isNotNull(), F.least(n, F.lit(cap)))


def pounds_label(amount: Column) -> Column:
    """'£1,234,568': whole pounds, rounded half-even, with thousands separators."""
    return F.concat(F.lit("£"), F.format_number(amount, 0))


def count_label(n: Column) -> Column:
    """A count with thousands separators."""
    return F.format_number(n, 0)


def percent_label(pct: Column) -> Column:
    """A percentage rounded to one decimal, then '%'."""
    return F.concat(F.format_number(pct, 1), F.lit("%"))
