"""Validation splits and folds that depend only on ids and a seed.

Randomness is a hash of the id and the seed, so a split is the same whatever
the partitioning, row order or executor that computes it. Exact-size splits
need row positions in a hash order; ``ordered_positions`` computes them with a
distributed sort plus a per-partition offset table (one row per partition), so
no window ever sees all rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcast.operators.quantiles import exact_quantiles_by
from adcast.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def hash_unit(id_col: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from the id and the seed."""
    return F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 52)).cast("double") / float(1 << 52)


def ordered_positions(df: DataFrame, order: Sequence[str | Column], spark: SparkSession,
                      name: str = "positions") -> DataFrame:
    """``df`` with a 0-based ``position`` column in the given total order.

    The frame is range-partitioned and sorted by Spark, tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, row
    index in the low bits) and written once, so the tags are stable. Each
    partition's starting offset comes from a table with one row per partition,
    which is broadcast (its size is bounded by the partition count).
    """
    tagged = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    tagged = materialize(tagged, spark, name)
    pid = F.shiftright(F.col("__mid"), _LOCAL_BITS)
    local = F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(pid.alias("__pid")).agg(F.count(F.lit(1)).alias("__cnt"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__cnt").over(w), F.lit(0))).select("__pid", "__off")
    out = tagged.withColumn("__pid", pid).join(F.broadcast(offsets), "__pid")
    return out.withColumn("position", (F.col("__off") + local).cast("bigint")).drop("__pid", "__off", "__mid")


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles of the non-null values of ``col`` with linear interpolation, as a list.

    The same numbers as Spark's ``percentile``, computed by
    ``exact_quantiles_by`` so no single buffer holds every distinct value.
    """
    row = exact_quantiles_by(df, [], col, probs).first()
    if row is None or not row["n"]:
        return [None] * len(probs)
    return list(row["quantiles"])


def time_split(df: DataFrame, date_col: str, cutoff: str) -> Column:
    """'train' before the cutoff day, 'valid' on or after it (and for a null date)."""
    return F.when(F.col(date_col) < F.to_date(F.lit(cutoff)), F.lit("train")).otherwise(F.lit("valid"))


def random_split(df: DataFrame, id_col: str, fraction: float, seed: int, spark: SparkSession) -> DataFrame:
    """(id, split): exactly round(fraction * n) rows 'valid' (at least one of each when n >= 10)."""
    n = df.count()
    n_valid = int(round(fraction * n))
    if n >= 10:
        n_valid = min(max(n_valid, 1), n - 1)
    pos = ordered_positions(df.select(id_col).withColumn("__h", F.xxhash64(F.col(id_col), F.lit(seed))),
                            ["__h", id_col], spark, "random-split")
    return pos.select(id_col, F.when(F.col("position") < n_valid, "valid").otherwise("train").alias("split"))


def assign_folds(df: DataFrame, id_col: str, k: int, seed: int, spark: SparkSession, strata: Sequence[str] = ()) -> DataFrame:
    """(id, fold): a shuffled assignment to k folds whose sizes differ by at most one, also within each of the ``strata``."""
    pos = ordered_positions(df.select(id_col, *strata).withColumn("__h", F.xxhash64(F.col(id_col), F.lit(seed))),
                            [*strata, "__h", id_col], spark, "folds")
    return pos.select(id_col, (F.col("position") % k).cast("int").alias("fold"))


def hash_fold(id_col: Column, k: int, seed: int) -> Column:
    """Approximately balanced fold from a hash alone (no positions needed)."""
    return F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(k)).cast("int")


def stratified_split(df: DataFrame, id_col: str, target: str, p: float, bins: int, seed: int,
                     spark: SparkSession) -> DataFrame:
    """(id, bin, split): ceil(p * n) rows of each quantile bin of the target go to 'train'.

    Cuts are the target's exact quantiles (linear interpolation) at 1/bins
    steps, from ``exact_quantiles``; values equal to a cut go to the lower bin.
    Within a bin the rows are taken in hash order; positions come from one
    global sort by (bin, hash), minus each bin's first position.
    """
    y = F.col(target)
    probs = [i / bins for i in range(1, bins)]
    cuts = exact_quantiles(df, target, probs)
    b = F.lit(1)
    for c in cuts:
        if c is not None:
            b = b + (y > F.lit(float(c))).cast("int")
    binned = df.select(id_col, F.when(y.isNotNull(), b).alias("bin"),
                       F.xxhash64(F.col(id_col), F.lit(seed)).alias("__h"))
    pos = ordered_positions(binned, [F.col("bin").asc_nulls_last(), "__h", id_col], spark, "stratified")
    per_bin = pos.groupBy("bin").agg(F.min("position").alias("__start"), F.count(F.lit(1)).alias("__n"))
    out = pos.join(F.broadcast(per_bin), pos["bin"].eqNullSafe(per_bin["bin"])).drop(per_bin["bin"])
    take = F.ceil(F.lit(p) * F.col("__n"))
    return out.select(id_col, F.col("bin").cast("int"),
                      F.when(F.col("position") - F.col("__start") < take, "train").otherwise("valid").alias("split"))
