"""Categorical encoders: smoothed target encoding, out-of-fold encoding, mean,
label and one-hot encoding, standardisation and reproducible noise.

Fitted state is always a small DataFrame (one row per level or group) or a
handful of scalars, so applying an encoder is a join or a projection. Scalars
(a prior, a mean) are fetched as one aggregated row, never by collecting data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcast.functions.stats import named_stat
from adcast.operators.groups import join_back
from adcast.operators.quantiles import exact_quantiles_by


def smoothing_weight(n: Column, min_samples_leaf: float, smoothing: float) -> Column:
    """Sigmoid weight of a group's own statistic: 1 / (1 + exp(-(n - min_samples_leaf) / smoothing))."""
    return 1.0 / (1.0 + F.exp(-(n.cast("double") - F.lit(float(min_samples_leaf))) / F.lit(float(smoothing))))


def shrink(stat: Column, n: Column, prior: Column, min_samples_leaf: float, smoothing: float) -> Column:
    """prior * (1 - w) + stat * w; the prior where the statistic is undefined or n is 0."""
    w = smoothing_weight(n, min_samples_leaf, smoothing)
    return F.when(stat.isNull() | (F.coalesce(n, F.lit(0)) == 0), prior).otherwise(prior * (1 - w) + stat * w)


def scalar(df: DataFrame, expr: Column):
    """One aggregate value of a table (a fitted parameter such as a prior or a mean)."""
    return df.agg(expr.alias("v")).first()["v"]


def fit_target_encoding(train: DataFrame, keys: Sequence[str], target: str, stat: str = "mean",
                        min_samples_leaf: float = 100, smoothing: float = 20,
                        prior: float | None = None) -> tuple[DataFrame, float]:
    """Per-group table (keys, n, value) of the smoothed statistic, and the prior.

    The prior is the train mean of the target, also when ``stat`` is another
    statistic, so every encoding shrinks towards the same centre.
    """
    if prior is None:
        prior = scalar(train, F.avg(target))
    labelled = train.where(F.col(target).isNotNull())
    if stat == "median":
        # Exact medians from range-partitioned prefix sums: no buffer holds a group's values.
        grouped = exact_quantiles_by(labelled, keys, target, [0.5]).select(
            *keys, "n", F.col("quantiles")[0].alias("__stat"))
    else:
        grouped = labelled.groupBy(*keys).agg(F.count(target).alias("n"),
                                              named_stat(stat, F.col(target)).alias("__stat"))
    p = F.lit(prior).cast("double")
    table = grouped.select(*keys, "n", shrink(F.col("__stat"), F.col("n"), p, min_samples_leaf, smoothing).alias("value"))
    return table, prior


def apply_target_encoding(df: DataFrame, table: DataFrame, keys: Sequence[str], prior: float,
                          out: str = "value", n_out: str | None = "n") -> DataFrame:
    """Attach the fitted encoding; unseen or null keys get the prior and n = 0."""
    renamed = table.withColumnsRenamed({"value": "__value", "n": "__n"})
    joined = join_back(df, renamed, keys, null_keys_group=False)
    cols = {out: F.coalesce(F.col("__value"), F.lit(prior).cast("double"))}
    if n_out:
        cols[n_out] = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    return joined.withColumns(cols).drop("__value", "__n")


def target_encode(train: DataFrame, df: DataFrame, keys: Sequence[str], target: str,
                  stat: str = "mean", min_samples_leaf: float = 100, smoothing: float = 20) -> DataFrame:
    """Smoothed target encoding fitted on ``train`` and applied to ``df``."""
    table, prior = fit_target_encoding(train, keys, target, stat, min_samples_leaf, smoothing)
    return apply_target_encoding(df, table, keys, prior)


def out_of_fold_target_encode(train: DataFrame, test: DataFrame, keys: Sequence[str], target: str,
                              fold: str, min_samples_leaf: float = 100, smoothing: float = 20,
                              id_col: str = "item_id") -> DataFrame:
    """Mean target encoding where a train row sees only the other folds' rows.

    Out-of-fold sums are totals minus the fold's own sums, so the whole encoder
    is two small aggregates (per key, per key and fold) instead of one fit per
    fold. The prior is also taken without the row's fold. Test rows use all
    train rows. Returns (id, fold, value); fold is null for test rows.
    """
    t = train.where(F.col(target).isNotNull())
    per_fold = t.groupBy(*keys, fold).agg(F.count(target).alias("n_f"), F.sum(target).alias("s_f"))
    per_key = t.groupBy(*keys).agg(F.count(target).alias("n_k"), F.sum(target).alias("s_k"))
    fold_tot = t.groupBy(fold).agg(F.count(target).alias("fold_n"), F.sum(target).alias("fold_s"))
    totals = t.agg(F.count(target).alias("N"), F.sum(target).alias("S")).first()
    N, S = float(totals["N"]), float(totals["S"] or 0.0)

    tr = train.select(id_col, fold, *keys)
    tr = join_back(tr, fold_tot, [fold], null_keys_group=False)
    tr = join_back(tr, per_key, keys, null_keys_group=False)
    tr = join_back(tr, per_fold, [*keys, fold], null_keys_group=False)
    n_oof = F.coalesce(F.col("n_k"), F.lit(0)) - F.coalesce(F.col("n_f"), F.lit(0))
    s_oof = F.coalesce(F.col("s_k"), F.lit(0.0)) - F.coalesce(F.col("s_f"), F.lit(0.0))
    prior_oof = F.try_divide(F.lit(S) - F.coalesce(F.col("fold_s"), F.lit(0.0)),
                             F.lit(N) - F.coalesce(F.col("fold_n"), F.lit(0)))
    tr_out = tr.select(id_col, F.col(fold).cast("int").alias("fold"),
                       shrink(F.try_divide(s_oof, n_oof.cast("double")), n_oof, prior_oof,
                              min_samples_leaf, smoothing).alias("value"))

    prior_all = F.lit(S / N if N else None).cast("double")
    te = join_back(test.select(id_col, *keys), per_key, keys, null_keys_group=False)
    te_out = te.select(id_col, F.lit(None).cast("int").alias("fold"),
                       shrink(F.try_divide(F.col("s_k"), F.col("n_k").cast("double")), F.col("n_k"),
                              prior_all, min_samples_leaf, smoothing).alias("value"))
    return tr_out.unionByName(te_out)


def mean_encode(train: DataFrame, df: DataFrame, keys: Sequence[str],
                columns: Mapping[str, str]) -> DataFrame:
    """Group mean and sample sd of columns, fitted on ``train``; unseen or null keys give nulls.

    ``columns`` maps an output prefix to the column measured.
    """
    aggs = []
    for prefix, col in columns.items():
        aggs += [F.avg(col).alias(f"mean_{prefix}"), F.stddev_samp(col).alias(f"sd_{prefix}")]
    table = train.groupBy(*keys).agg(*aggs)
    return join_back(df, table, keys, null_keys_group=False)


def fit_label_codes(df: DataFrame, columns: Sequence[str], null_level: str = "nan") -> DataFrame:
    """Levels of each column, sorted by code point, numbered from 0: (column, value, code).

    Null becomes the level ``null_level``. The numbering window is partitioned
    by column and runs over distinct levels only.
    """
    longf = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit(null_level)).alias("value"))
        for c in columns])).alias("kv")).select("kv.*").distinct()
    w = Window.partitionBy("column").orderBy("value")
    return longf.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_label_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str], null_level: str = "nan",
                      suffix: str = "_code") -> DataFrame:
    """Replace each column by its code from ``fit_label_codes`` (one join per column)."""
    out = df
    for c in columns:
        table = codes.where(F.col("column") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"{c}{suffix}"))
        out = out.join(table, F.coalesce(F.col(c).cast("string"), F.lit(null_level)) == F.col(f"__v_{c}"), "left") \
                 .drop(f"__v_{c}")
    return out


def one_hot_long(df: DataFrame, id_col: str, factors: Sequence[str], drop_first: Sequence[str] = ()) -> DataFrame:
    """Long one-hot features (id, 'column_level', 1) for non-null values.

    Levels listed in ``drop_first`` lose their smallest level, as a model
    formula does for every factor after the first.
    """
    parts = []
    for c in factors:
        x = df.select(id_col, F.col(c).cast("string").alias("__v")).where(F.col("__v").isNotNull())
        if c in drop_first:
            first = scalar(df, F.min(F.col(c).cast("string")))
            x = x.where(F.col("__v") != F.lit(first))
        parts.append(x.select(id_col, F.concat(F.lit(f"{c}_"), F.col("__v")).alias("feature"),
                              F.lit(1).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_standardizer(train: DataFrame, columns: Mapping[str, str]) -> dict[str, tuple[float, float]]:
    """Mean and sd per column; ``columns`` maps a column to 'sample' or 'population' sd."""
    aggs = []
    for c, kind in columns.items():
        sd = F.stddev_samp(c) if kind == "sample" else F.stddev_pop(c)
        aggs += [F.avg(c).alias(f"m_{c}"), sd.alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standardize(c: Column, mean: float, sd: float) -> Column:
    return F.try_divide(c - F.lit(mean), F.lit(sd))


def unstandardize(z: Column, mean: float, sd: float) -> Column:
    return z * F.lit(sd) + F.lit(mean)


Salt = str | Column | Sequence[str | Column]


def _salt_columns(salt: Salt) -> list[Column]:
    parts = [salt] if isinstance(salt, (str, Column)) else list(salt)
    return [p if isinstance(p, Column) else F.lit(p) for p in parts]


def standard_normal(id_col: Column, salt: Salt, seed: int) -> Column:
    """N(0, 1) by Box-Muller over one hash: the same for a row whatever the partitioning.

    The salt is a string, a string column, or a list of them hashed as separate
    inputs. The two 32-bit halves of one 64-bit hash of (id, salt..., seed)
    give the two uniform draws.
    """
    h = F.xxhash64(id_col, *_salt_columns(salt), F.lit(seed))
    scale = float(1 << 32)
    u1 = (F.shiftrightunsigned(h, 32).cast("double") + 0.5) / scale
    u2 = (F.pmod(h, F.lit(1 << 32)).cast("double") + 0.5) / scale
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def add_noise(c: Column, level: float, id_col: Column, salt: Salt, seed: int = 0) -> Column:
    """x * (1 + level * N(0, 1)) with reproducible per-row noise."""
    return c * (1.0 + level * standard_normal(id_col, salt, seed))
