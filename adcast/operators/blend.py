"""Blending model predictions held as a long (model, id, score) table.

Scores are first reduced to one value per (model, id): repeated rows count
once, different non-null scores are averaged, nulls are ignored. Blends are
then one ``groupBy(id)``; weights are literal expressions, not a joined table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcast.functions.scalars import clip
from adcast.functions.stats import pearson


def reduce_scores(scores: DataFrame, model: str = "model", item: str = "item_id",
                  score: str = "deal_probability") -> DataFrame:
    """One score per (model, id): the mean of its distinct non-null scores."""
    return (scores.where(F.col(score).isNotNull())
            .select(model, item, score).distinct()
            .groupBy(model, item).agg(F.avg(score).alias("score")))


def _weight_expr(model_col: Column, weights: Mapping[str, float]) -> Column:
    expr = None
    for m, w in weights.items():
        expr = (F.when(model_col == m, F.lit(float(w))) if expr is None
                else expr.when(model_col == m, F.lit(float(w))))
    return expr


def blend_weighted(reduced: DataFrame, weights: Mapping[str, float], item: str = "item_id",
                   clip_to_unit: bool = True) -> tuple[DataFrame, DataFrame]:
    """Sum of weight x score per id over the listed models (weights used as given).

    Returns the blend (ids scored by every listed model) and a report of the
    ids each model misses among the ids any listed model scored.
    """
    listed = reduced.where(F.col("model").isin(list(weights)))
    per_item = listed.groupBy(item).agg(
        F.sum(_weight_expr(F.col("model"), weights) * F.col("score")).alias("blend"),
        F.count(F.lit(1)).alias("n_models"),
        F.collect_set("model").alias("models"))
    value = clip(F.col("blend")) if clip_to_unit else F.col("blend")
    blend = per_item.where(F.col("n_models") == len(weights)).select(item, value.alias("deal_probability"))
    missing = per_item.where(F.col("n_models") < len(weights))
    report = (missing.select(item, F.explode(F.array_except(F.array(*[F.lit(m) for m in weights]),
                                                             F.col("models"))).alias("model"))
              .groupBy("model").agg(F.count(F.lit(1)).alias("n_left_out")))
    return blend, report


def blend_mean(reduced: DataFrame, item: str = "item_id") -> DataFrame:
    """Plain mean over models per id, each model weighing the same, with the model count."""
    return reduced.groupBy(item).agg(F.avg("score").alias("deal_probability"),
                                     F.count(F.lit(1)).alias("n_models"))


def check_alignment(scores: DataFrame, ids: DataFrame, model: str = "model", item: str = "item_id",
                    score: str = "deal_probability") -> DataFrame:
    """Per model: rows, distinct ids, ids missing from / extra to / repeated against ``ids``."""
    ref = ids.select(item).distinct()
    n_ref = ref.count()
    per_id = scores.groupBy(model, item).agg(F.count(F.lit(1)).alias("rows"),
                                             F.count_if(F.col(score).isNull()).alias("nulls"))
    tagged = per_id.join(ref.withColumn("__in_ref", F.lit(True)), item, "left")
    agg = tagged.groupBy(model).agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_ids"),
        F.count_if(F.col("__in_ref").isNotNull()).alias("__n_in_ref"),
        F.count_if(F.col("rows") > 1).alias("n_repeated"),
        F.sum("nulls").alias("n_null"),
    )
    out = agg.select(
        model, F.col("n_rows").cast("bigint"), "n_ids",
        (F.lit(n_ref) - F.col("__n_in_ref")).cast("bigint").alias("n_missing"),
        (F.col("n_ids") - F.col("__n_in_ref")).cast("bigint").alias("n_extra"),
        F.col("n_repeated").cast("bigint"), F.col("n_null").cast("bigint"))
    return out.withColumn("aligned", (F.col("n_missing") == 0) & (F.col("n_extra") == 0) & (F.col("n_repeated") == 0))


def blend_with_pool(reduced: DataFrame, alignment: DataFrame, ids: DataFrame, anchor: str, w: float = 0.25,
                    item: str = "item_id") -> tuple[DataFrame, DataFrame]:
    """w x anchor + (1 - w) x mean(anchor and usable pool models), per id of ``ids``.

    A pool model is usable when its scored id set equals ``ids``. Returns the
    blend and the list of skipped pool models.
    """
    usable = alignment.where((F.col("n_missing") == 0) & (F.col("n_extra") == 0) | (F.col("model") == anchor))
    skipped = alignment.where((F.col("model") != anchor) & ((F.col("n_missing") > 0) | (F.col("n_extra") > 0))) \
                       .select("model")
    used = reduced.join(usable.select("model"), "model", "left_semi")
    per_item = used.groupBy(item).agg(
        F.max(F.when(F.col("model") == anchor, F.col("score"))).alias("__anchor"),
        F.avg("score").alias("__pool_mean"))
    ref = ids.select(item).distinct()
    blend = (per_item.join(ref, item, "left_semi")
             .where(F.col("__anchor").isNotNull())
             .select(item, (F.lit(w) * F.col("__anchor") + F.lit(1 - w) * F.col("__pool_mean")).alias("deal_probability")))
    return blend, skipped


def model_agreement(reduced: DataFrame, models: Sequence[str], item: str = "item_id") -> DataFrame:
    """Pearson r of each ordered model pair over shared ids, and each model's mean r.

    Scores are gathered to one row per id (one column per model, by position),
    so all pairs are one aggregate over the same rows; no id-by-id pair rows.
    """
    schema = "model_a string, model_b string, n_shared bigint, r double, mean_r double"
    if len(models) < 2:
        return reduced.sparkSession.createDataFrame([], schema)
    wide = reduced.groupBy(item).agg(*[F.max(F.when(F.col("model") == m, F.col("score"))).alias(f"m{i}") for i, m in enumerate(models)])
    pairs = []
    for i, a in enumerate(models):
        for j, b in enumerate(models[i + 1:], i + 1):
            n, r = pearson(F.col(f"m{i}"), F.col(f"m{j}"))
            pairs += [F.struct(F.lit(x).alias("model_a"), F.lit(y).alias("model_b"), n.alias("n_shared"), r.alias("r")) for x, y in ((a, b), (b, a))]
    long = wide.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))
    return long.withColumn("mean_r", F.avg("r").over(Window.partitionBy("model_a")))
