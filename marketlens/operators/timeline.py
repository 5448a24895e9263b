"""What was known about a key at a moment: figures over its earlier events.

A window over all events of a key would put a very busy key into one task.
Here each key's time line is cut into days. The events of a day are added up
first and carried forward over the days, which are few, and only within its own
day is an event compared with others one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

DAY = "_day"


def with_earlier(
    events: DataFrame,
    by: list[str],
    time: str,
    rank: str,
    totals: dict[str, str] | None = None,
    least: dict[str, str] | None = None,
    backwards: bool = False,
) -> DataFrame:
    """``events`` with figures over the events of the same key that come before each.

    Events are ordered by ``time``, and at equal times by ``rank``; events that
    are equal in both must not change the figures. ``totals`` and ``least``
    name new columns and the column that each adds up or takes the least of;
    without earlier values a total is 0 and a least value is NULL. With
    ``backwards`` time runs from the last event to the first. ``time`` and the
    keys must not be NULL.
    """
    kinds = {**{new: (F.sum, c) for new, c in (totals or {}).items()}, **{new: (F.min, c) for new, c in (least or {}).items()}}
    turn = (lambda c: F.desc(c)) if backwards else (lambda c: F.asc(c))
    events = events.withColumn(DAY, F.to_date(time))
    daily = events.groupBy(*by, DAY).agg(*(pick(c).alias(new) for new, (pick, c) in kinds.items()))
    days = W.partitionBy(*by).orderBy(turn(DAY)).rowsBetween(W.unboundedPreceding, -1)
    daily = daily.select(*by, DAY, *(pick(new).over(days).alias(f"_{new}") for new, (pick, _) in kinds.items()))
    today = W.partitionBy(*by, DAY).orderBy(turn(time), turn(rank)).rowsBetween(W.unboundedPreceding, -1)
    events = events.join(daily, [*by, DAY])

    def joined(new: str, pick, c: str) -> Column:
        before, here = F.col(f"_{new}"), pick(c).over(today)
        return F.least(before, here) if pick is F.min else F.coalesce(before, F.lit(0)) + F.coalesce(here, F.lit(0))

    return events.withColumns({new: joined(new, pick, c) for new, (pick, c) in kinds.items()}).drop(DAY, *(f"_{new}" for new in kinds))
