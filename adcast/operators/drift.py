"""How far the distributions of columns differ between two tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcast.operators.quantiles import running_totals
from adcast.session import materialize


def _side(rows: DataFrame, is_new: Column, values: list[Column]) -> DataFrame:
    """(column, value, old, new): how many rows of either side hold each value."""
    return (rows.select(is_new.alias("__new"), F.inline(F.array(*values))).groupBy("column_name", "value")
            .agg(F.count(F.when(~F.col("__new"), 1)).alias("old"), F.count(F.when(F.col("__new"), 1)).alias("new")))


def category_drift(rows: DataFrame, is_new: Column, columns: Mapping[str, list[Column]]) -> DataFrame:
    """(column_name, distance, unseen_share, null shares): half the sum of differences between the shares of all values.

    ``columns`` maps a name to the columns that make up its value; the last one
    decides whether it is null. Null is a value like any other.
    """
    values = [F.struct(F.lit(name).alias("column_name"), F.array(*[p.cast("string") for p in parts]).alias("value")) for name, parts in columns.items()]
    # One row per distinct value.
    counts = materialize(_side(rows, is_new, values), rows.sparkSession, "value-counts")
    totals = counts.groupBy("column_name").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))
    old, new = F.try_divide("old", "all_old"), F.try_divide("new", "all_new")
    null = F.element_at("value", -1).isNull()
    return counts.join(totals, "column_name").groupBy("column_name").agg(
        (F.sum(F.abs(old - new)) / 2).alias("distance"), F.sum(F.when(F.col("old") == 0, new).otherwise(0.0)).alias("unseen_share"),
        F.sum(F.when(null, old).otherwise(0.0)).alias("null_share_train"), F.sum(F.when(null, new).otherwise(0.0)).alias("null_share_test"))


def number_drift(rows: DataFrame, is_new: Column, columns: Mapping[str, Column]) -> DataFrame:
    """(column_name, distance, unseen_share, null shares): largest difference between the shares of values up to any number.

    Running shares are summed by range, so no task holds a column. Nulls are left
    out; without values on either side the distance is null.
    """
    values = [F.struct(F.lit(name).alias("column_name"), c.cast("double").alias("value")) for name, c in columns.items()]
    counts = materialize(_side(rows, is_new, values), rows.sparkSession, "value-counts")
    up_to = running_totals(counts.where("value is not null"), ["column_name"], "value", ["old", "new"])
    gap = F.abs(F.try_divide(F.col("old_before") + F.col("old"), F.col("old_all")) - F.try_divide(F.col("new_before") + F.col("new"), F.col("new_all")))
    null = F.col("value").isNull()
    shares = counts.groupBy("column_name").agg(*[
        F.try_divide(F.sum(F.when(null, F.col(side)).otherwise(0)), F.sum(side)).alias(f"null_share_{name}") for side, name in (("old", "train"), ("new", "test"))])
    return shares.join(up_to.groupBy("column_name").agg(F.max(gap).alias("distance")), "column_name", "left").select(
        "column_name", "distance", F.lit(None).cast("double").alias("unseen_share"), "null_share_train", "null_share_test")
