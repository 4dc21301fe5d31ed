"""Exact quantiles without holding a group's values in one aggregation buffer.

Spark's ``percentile`` keeps every distinct value of a group in one buffer and
merges them in one task. Here the distinct (group, value, count) rows are
range-partitioned, sorted and written once; a row's count of smaller values in
its group is an offset per (partition, group) plus a running sum inside the
partition, and each quantile is read from the one or two rows around its
position by an ordinary grouped aggregate. The interpolation is the one of
``percentile``: position (n - 1) p between the neighbouring ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcast.operators.groups import join_back
from adcast.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def running_totals(rows: DataFrame, keys: Sequence[str], order: str, weights: Sequence[str]) -> DataFrame:
    """``rows`` with ``<weight>_before``, the sum over smaller rows of the group, and ``<weight>_all`` for each weight.

    ``order`` must differ within a group. The sorted rows are summed per
    partition first, so no task holds a group.
    """
    keys = list(keys)
    tagged = materialize(rows.orderBy(*keys, order).withColumn("__mid", F.monotonically_increasing_id()), rows.sparkSession, "running-totals")
    tagged = tagged.withColumn("__pid", F.shiftright(F.col("__mid"), _LOCAL_BITS))
    # Sorted by group, each partition holds a run of groups: at most (partitions + groups) rows here.
    parts = tagged.groupBy("__pid", *keys).agg(*[F.sum(w).alias(w) for w in weights])
    earlier = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("__pid", *keys, *[F.coalesce(F.sum(w).over(earlier), F.lit(0)).alias(f"{w}_offset") for w in weights],
                           *[F.sum(w).over(Window.partitionBy(*keys)).alias(f"{w}_all") for w in weights])
    inside = Window.partitionBy("__pid", *keys).orderBy("__mid").rowsBetween(Window.unboundedPreceding, -1)
    before = {f"{w}_before": F.col(f"{w}_offset") + F.coalesce(F.sum(w).over(inside), F.lit(0)) for w in weights}
    return join_back(tagged, offsets, ["__pid", *keys]).withColumns(before).drop("__mid", "__pid", *[f"{w}_offset" for w in weights])


def exact_quantiles_by(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float]) -> DataFrame:
    """(keys..., n, quantiles): exact quantiles of the non-null values of ``col`` per group.

    ``quantiles`` is an array in the order of ``probs``; null keys form their
    own group. With no keys the result is one row over the whole table.
    """
    keys = list(keys)
    freq = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("__w"))
    cum = running_totals(freq, keys, col, ["__w"])

    def holds(i):
        return (F.col("__w_before") <= i) & (i < F.col("__w_before") + F.col("__w"))

    v = F.col(col).cast("double")
    h_of = [(F.col("__w_all") - 1).cast("double") * float(p) for p in probs]
    aggs = [F.max("__w_all").alias("n")]
    for j, h in enumerate(h_of):
        aggs += [F.max(F.when(holds(F.floor(h)), v)).alias(f"__lo{j}"),
                 F.max(F.when(holds(F.ceil(h)), v)).alias(f"__hi{j}")]
    picked = cum.groupBy(*keys).agg(*aggs)
    qs = []
    for j, p in enumerate(probs):
        h = (F.col("n") - 1).cast("double") * float(p)
        lo, hi = F.floor(h), F.ceil(h)
        qs.append(F.when(lo == hi, F.col(f"__lo{j}"))
                  .otherwise((hi.cast("double") - h) * F.col(f"__lo{j}") + (h - lo.cast("double")) * F.col(f"__hi{j}")))
    return picked.select(*keys, "n", F.array(*qs).alias("quantiles"))
