"""Display periods merged into unbroken stretches, and how many are live on each day.

Days are counted from changes (one more on a first day, one fewer after a last
one), so no table has a row per ad and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stretches(periods: DataFrame, keys: Sequence[str], first: str = "date_from", last: str = "date_to") -> DataFrame:
    """(keys..., first_day, last_day, n_periods): longest runs of days that the periods of a key cover, both ends included.

    Periods that end before they start cover nothing. Repeated ones are dropped
    first, so a key has at most a row for every two days.
    """
    keys = list(keys)
    distinct = periods.where(F.col(last) >= F.col(first)).select(*keys, F.col(first).alias("first_day"), F.col(last).alias("last_day")).distinct()
    order = Window.partitionBy(*keys).orderBy("first_day", "last_day")
    reached = F.max("last_day").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first_day") <= F.date_add("__reached", 1), 0).otherwise(1)
    numbered = distinct.withColumn("__reached", reached).withColumn("__run", F.sum(starts).over(order))
    return (numbered.groupBy(*keys, "__run").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
                                                 F.count(F.lit(1)).alias("n_periods")).drop("__run"))


def daily_changes(runs: DataFrame, group: str, name: str) -> DataFrame:
    """(group, day, ``name``): by how much the number of live ``runs`` (first_day, last_day) changes on a day."""
    change = F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias(name)),
                     F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias(name)))
    return runs.select(group, F.inline(change)).groupBy(group, "day").agg(F.sum(name).alias(name))


def daily_totals(changes: Sequence[DataFrame], group: str, live: Sequence[str], once: Sequence[str]) -> DataFrame:
    """(group, day, counts) for every day of a group from its first to its last change.

    Columns ``live`` are running sums of their changes; ``once`` count on their own day only.
    """
    every = changes[0]
    for more in changes[1:]:
        every = every.unionByName(more, allowMissingColumns=True)
    days = every.groupBy(group).agg(F.min("day").alias("low"), F.max("day").alias("high")).select(
        group, F.explode(F.sequence("low", "high")).alias("day"))
    every = every.unionByName(days, allowMissingColumns=True)

    def total(name: str) -> Column:
        return F.sum(F.coalesce(name, F.lit(0))).cast("bigint").alias(name)
    summed = every.groupBy(group, "day").agg(*[total(c) for c in (*live, *once)])
    # One row per group and calendar day.
    order = Window.partitionBy(group).orderBy("day")
    return summed.withColumns({c: F.sum(c).over(order) for c in live})
