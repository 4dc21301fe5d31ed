"""Group features attached to every row: counts, statistics, shares, ratios.

Pattern used throughout: aggregate once per key set (partial aggregation runs
map-side, so a hot key costs one partial row per partition, not a hot task),
then join the small per-group table back to the rows. Adaptive execution turns
that join into a broadcast when the aggregate is measured small at run time and
splits a skewed partition of the row side otherwise. Whole-group windows would
instead send every row of a hot seller to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcast.functions.scalars import log1p_ratio
from adcast.session import materialize


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unhinted, so Spark plans a shuffle join (or a runtime broadcast if it
    turns out small) instead of shipping an unbounded table to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_back(df: DataFrame, agg: DataFrame, keys: Sequence[str], null_keys_group: bool = True,
              how: str = "left") -> DataFrame:
    """Left-join a per-group table back to rows on ``keys``.

    With ``null_keys_group`` a null key matches the null group (null-safe
    equality); otherwise rows with a null key find no group.
    """
    keys = list(keys)
    if not null_keys_group:
        return df.join(agg, keys, how)
    renamed = agg.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                         *[c for c in agg.columns if c not in keys])
    cond = [df[k].eqNullSafe(renamed[f"__k{i}"]) for i, k in enumerate(keys)]
    out = df.join(renamed, cond, how)
    return out.drop(*[f"__k{i}" for i in range(len(keys))])


def _key_array(keys: Sequence[str], null_keys_group: bool = False) -> Column:
    """The key values of one key set as an array of strings.

    Without ``null_keys_group`` the array is null when any key is null, so such
    rows match no group. With it, each key contributes a null flag and its
    value, so a null key matches the null group and never a real value.
    """
    if null_keys_group:
        return F.array(*[e for k in keys for e in (F.col(k).isNull().cast("string"),
                                                   F.coalesce(F.col(k).cast("string"), F.lit("")))])
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return F.when(present, F.array(*[F.col(k).cast("string") for k in keys]))


def _set_table(df: DataFrame, key_sets: Mapping[str, Sequence[str]], aggs: Sequence[Column],
               null_keys_group: bool) -> tuple[DataFrame, list[str]]:
    """((key_set, __key, aggregates), names of the aggregates) of every key set from one scan and one shuffle, as a written table."""
    cols = list(dict.fromkeys(k for keys in key_sets.values() for k in keys))
    if len({tuple(sorted(keys)) for keys in key_sets.values()}) != len(key_sets):
        raise ValueError("key sets must differ")

    def gid(keys: Sequence[str]) -> int:
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)

    grouped = df.groupingSets([[F.col(k) for k in keys] for keys in key_sets.values()], *cols) \
        .agg(*aggs, F.grouping_id().alias("__gid"))
    agg_names = [c for c in grouped.columns if c not in cols and c != "__gid"]
    name_expr = key_expr = None
    for name, keys in key_sets.items():
        hit = F.col("__gid") == gid(keys)
        name_expr = F.when(hit, F.lit(name)) if name_expr is None else name_expr.when(hit, F.lit(name))
        key = _key_array(keys, null_keys_group)
        key_expr = F.when(hit, key) if key_expr is None else key_expr.when(hit, key)
    table = grouped.select(name_expr.alias("key_set"), key_expr.alias("__key"),
                           *[F.col(f"`{c}`") for c in agg_names]).where(F.col("__key").isNotNull())
    # Written once, so later size checks read files instead of re-running the aggregate.
    return materialize(table, df.sparkSession, "key-set-stats"), agg_names


def attach_key_sets(df: DataFrame, key_sets: Mapping[str, Sequence[str]], aggs: Sequence[Column], null_keys_group: bool = False,
                    max_broadcast_rows: int = 200_000) -> DataFrame:
    """``df`` with one struct column of aggregates per key set, named ``by_`` and its name; still one row per row.

    All aggregates come from one scan. Each key set with few enough groups is
    broadcast, so only the others shuffle the rows. Rows with a null key have a
    null struct unless ``null_keys_group``.
    """
    table, names = _set_table(df, key_sets, aggs, null_keys_group)
    sizes = dict(table.groupBy("key_set").count().collect())
    for name, keys in key_sets.items():
        part = table.where(F.col("key_set") == name).select("__key", F.struct(*[F.col(f"`{c}`") for c in names]).alias(f"by_{name}"))
        part = F.broadcast(part) if sizes.get(name, 0) <= max_broadcast_rows else part
        df = df.withColumn("__key", _key_array(keys, null_keys_group)).join(part, "__key", "left").drop("__key")
    return df


def key_set_stats(df: DataFrame, key_sets: Mapping[str, Sequence[str]], aggs: Sequence[Column],
                  carry: Sequence[str], null_keys_group: bool = False,
                  max_broadcast_rows: int = 200_000) -> DataFrame:
    """Aggregates of every key set in one pass, one output row per (input row, key set).

    ``groupingSets`` expands each row once per key set ahead of the partial
    aggregate, so the table is scanned and shuffled once whatever the number
    of key sets; ``grouping_id`` tells the sets apart. The per-group table has
    one row per distinct key, not per input row, and is joined back once on
    (key set, key values) after each row is exploded into one row per key
    set. It is written to the shared scratch folder (cutting the lineage) and
    broadcast only after a row-count check of those files; otherwise the join
    shuffles and adaptive execution splits a hot key's partition. Rows with a
    null key in a set find no group there (their aggregate columns are null)
    unless ``null_keys_group``, where nulls form a group of their own.

    Returns the ``carry`` columns, ``key_set`` and the aggregate columns.
    """
    table, agg_names = _set_table(df, key_sets, aggs, null_keys_group)
    rows = df.select(*carry, F.explode(F.array(*[
        F.struct(F.lit(name).alias("key_set"), _key_array(keys, null_keys_group).alias("__key"))
        for name, keys in key_sets.items()])).alias("__s")).select(*carry, "__s.key_set", "__s.__key")
    joined = rows.join(broadcast_if_small(table, max_broadcast_rows), ["key_set", "__key"], "left")
    return joined.select(*carry, "key_set", *[F.col(f"`{c}`") for c in agg_names])


def group_counts(df: DataFrame, key_sets: Mapping[str, Sequence[str]],
                 null_keys_group: bool = True) -> DataFrame:
    """Add one column per key set holding the size of the row's group (frequency encoding)."""
    out = df
    for name, keys in key_sets.items():
        agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
        out = join_back(out, agg, keys, null_keys_group)
    return out


def relative_to_group(df: DataFrame, id_col: str, value: str, key_sets: Mapping[str, Sequence[str]],
                      null_keys_group: bool = True) -> DataFrame:
    """Long table (id, key_set, mean, sd, log mean, value / mean) of ``value`` per key set.

    All key sets come from one grouping-sets aggregate and one join back
    (``key_set_stats``), stacked long rather than widened.
    """
    per_set = key_set_stats(df, key_sets, [F.avg(value).alias("mean_price"), F.stddev_samp(value).alias("sd_price")],
                            [id_col, value], null_keys_group)
    return per_set.select(
        id_col, "key_set", "mean_price", "sd_price",
        F.when(F.col("mean_price") > -1, F.log1p("mean_price")).alias("log_mean_price"),
        F.try_divide(F.col(value), F.col("mean_price")).alias("price_ratio"))


def preference_shares(df: DataFrame, user: str, levels: Mapping[str, str]) -> DataFrame:
    """Rows of the user, and the share of them in the row's level value, per level column.

    ``levels`` maps an output column to the category column it measures.
    """
    user_agg = df.groupBy(user).agg(F.count(F.lit(1)).alias("user_ads"))
    out = join_back(df, user_agg, [user])
    for name, col in levels.items():
        agg = df.groupBy(user, col).agg(F.count(F.lit(1)).alias(f"__n_{name}"))
        out = join_back(out, agg, [user, col])
        out = out.withColumn(name, F.col(f"__n_{name}") / F.col("user_ads")).drop(f"__n_{name}")
    return out


def distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` where a null counts as one more value."""
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def monetary_levels(df: DataFrame, id_col: str, price: str, levels: Mapping[str, Sequence[str]],
                    sd_fill: float = 0.0) -> DataFrame:
    """Long table (id, level, log mean, sd, log ratio) of price per grouping level.

    One grouping-sets aggregate and one join back for all levels
    (``key_set_stats``); null keys form their own group.
    """
    per_set = key_set_stats(df, levels, [F.avg(price).alias("__mean"), F.stddev_samp(price).alias("__sd")],
                            [id_col, price], null_keys_group=True)
    return per_set.select(
        id_col, F.col("key_set").alias("level"),
        F.when(F.col("__mean") > -1, F.log1p("__mean")).alias("log_mean"),
        F.coalesce(F.col("__sd"), F.lit(sd_fill)).alias("sd"),
        log1p_ratio(F.col(price), F.col("__mean")).alias("log_ratio"))


def rank_buckets(agg: DataFrame, value: str, tiebreak: Sequence[str], n: int = 21) -> DataFrame:
    """Sort groups by ``value`` descending and cut into runs of max(1, floor(G / n)).

    Runs on an already aggregated table (one row per group), so the single
    ordered window covers group count, not row count.
    """
    w = Window.orderBy(F.col(value).desc(), *[F.col(t).asc() for t in tiebreak])
    g = F.count(F.lit(1)).over(Window.partitionBy())
    ranked = agg.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
    size = F.greatest(F.lit(1), F.floor(g / n))
    return ranked.withColumn("bucket", F.floor(F.col("rank") / size).cast("int"))
