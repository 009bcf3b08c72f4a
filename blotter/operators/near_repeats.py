"""Near repeats: events that follow an earlier one of the same kind close by and soon after.

The plane is cut into square cells whose diagonal is below the distance limit, so an earlier event in
the same cell always counts. A window over the days of a cell settles most events in crowded places. Only the
rest look for single events around them: they meet all events in reach of their block, which is several times
as wide as the distance limit, so that few events have to be sent to more than one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Side of a block in multiples of the distance limit.
BLOCK = 4


def near_repeats(events: DataFrame, days: int, distance: int) -> DataFrame:
    """``events`` (kind, date, x, y; distinct, none null) with ``repeat``: whether one of the same kind
    started 1 to ``days`` days before it, at most ``distance`` away. Other columns stay.

    x and y are whole numbers in the unit of ``distance``.
    """
    side = math.floor(distance / math.sqrt(2))
    at = lambda c, by, moved=0: F.floor((F.col(c).cast("double") + moved) / by).cast("long")
    day = F.unix_date("date")
    earlier = Window.partitionBy("kind", at("x", side), at("y", side)).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    same_cell = F.coalesce(day - F.max(day).over(earlier) <= days, F.lit(False))

    width, period = BLOCK * distance, F.floor(day / days).cast("long")
    late = events.withColumn("_same_cell", same_cell).withColumns({"_day": day, "_bx": at("x", width), "_by": at("y", width)})
    # Settled events have no period, so they meet no others.
    late = late.withColumn("_period", F.when(~F.col("_same_cell"), period)).alias("late")
    blocks = lambda c: F.explode(F.array_distinct(F.array(at(c, width, -distance), at(c, width, distance))))
    early = events.select("kind", "x", "y", day.alias("_day"), period.alias("_first"), blocks("x").alias("_bx")).withColumn("_by", blocks("y"))
    early = early.withColumn("_period", F.explode(F.array(F.col("_first"), F.col("_first") + 1))).alias("early")
    of_late = lambda c: F.col(f"late.{c}").outer()
    gap = lambda c: (of_late(c) - F.col(f"early.{c}")).cast("double")
    near = gap("_day").between(1, days) & (gap("x") * gap("x") + gap("y") * gap("y") <= float(distance) ** 2)
    for c in ("kind", "_bx", "_by", "_period"):
        near = near & (F.col(f"early.{c}") == of_late(c))
    # Whether a match exists is known at the first one, so the pairs themselves are never produced.
    return late.select(*events.columns, (F.col("_same_cell") | early.filter(near).exists()).alias("repeat"))
