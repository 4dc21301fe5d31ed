"""Evaluation of scores against known targets: RMSE, RMSLE, Huber loss, ROC AUC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcast.session import materialize


def huber(e: Column, delta: float = 1.0) -> Column:
    """Huber loss of an error: e^2 / 2 inside [-delta, delta], linear outside."""
    a = F.abs(e)
    return F.when(a <= delta, 0.5 * e * e).otherwise(delta * (a - 0.5 * delta))


def rmse(y: Column, p: Column) -> Column:
    """Aggregate RMSE of prediction p against y."""
    return F.sqrt(F.avg((p - y) * (p - y)))


def regression_metrics(pairs: DataFrame, by: str, y: str = "y", p: str = "p", delta: float = 1.0) -> DataFrame:
    """Per group: pair count, RMSE, RMSLE (over pairs with p > -1) and Huber loss."""
    e = F.col(p) - F.col(y)
    le = F.when((F.col(p) > -1) & (F.col(y) > -1), F.log1p(p) - F.log1p(y))
    return pairs.groupBy(by).agg(
        F.count(F.col(p)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sqrt(F.avg(le * le)).alias("rmsle"),
        F.avg(huber(e, delta)).alias("huber"))


def roc_auc(pairs: DataFrame, by: str, label: str = "label", score: str = "p",
            scores_per_range: int = 200_000) -> DataFrame:
    """Per group: positives, negatives and the tie-aware AUC (rank-sum form).

    AUC = P(pos > neg) + P(tie) / 2 needs, for every distinct score, the number
    of negatives with a lower score: a prefix sum over the group's sorted
    scores. Rows are reduced to counts per distinct score, and the prefix sum is
    split in two levels so no group's scores sit in one task: scores are cut
    into ranges of about ``scores_per_range`` distinct scores by approximate
    quantiles, range totals are summed in order (a window over one row per group
    and range), and exact ranks are taken inside each (group, range). The result is exact whatever the cuts.
    """
    per_score = pairs.groupBy(by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    per_score = materialize(per_score, pairs.sparkSession, "score-counts")
    buckets = max(64, -(-per_score.count() // scores_per_range))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = per_score.groupBy(by).agg(F.percentile_approx(score, probs, max(10_000, 10 * buckets)).alias("__cuts"))
    bucketed = per_score.join(cuts, by).withColumn(
        "__b", F.size(F.filter("__cuts", lambda c: c < F.col(score)))).drop("__cuts")
    totals = bucketed.groupBy(by, "__b").agg(F.sum("neg").alias("__bneg"))
    wb = Window.partitionBy(by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__bneg").over(wb), F.lit(0))).drop("__bneg")
    w = Window.partitionBy(by, "__b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    with_below = (bucketed.join(offsets, [by, "__b"])
                  .withColumn("neg_below", F.col("__off") + F.coalesce(F.sum("neg").over(w), F.lit(0))))
    agg = with_below.groupBy(by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("__wins"))
    return agg.select(by, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("__wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))
