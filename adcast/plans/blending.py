"""Jobs over earlier models' scores: blends, submissions, alignment checks,
agreement between models and evaluation against known targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.functions.scalars import clip
from adcast.operators import blend as ops
from adcast.operators.metrics import regression_metrics as metrics_by, roc_auc as auc_by
from adcast.session import save_table, table_path
from adcast.sources.tables import read_table
from adcast.sources.writers import write_submission as write_submission_csv

BLEND_WEIGHTS = {"gbm_v2.csv": 0.65, "trees_text.csv": 0.35}
POOL_ANCHOR = "gbm_v2.csv"
POOL_ANCHOR_WEIGHT = 0.25
SUBMISSION_MODEL = "seq_pool.csv"
AUC_THRESHOLD = 0.5

_REDUCED_SQL = """r AS (SELECT model, item_id, avg(deal_probability) AS s
      FROM (SELECT DISTINCT model, item_id, deal_probability FROM model_scores WHERE deal_probability IS NOT NULL)
      GROUP BY model, item_id)"""


def _reduced(spark: SparkSession, tables: str) -> DataFrame:
    return ops.reduce_scores(read_table(spark, tables, "model_scores"))


def blend_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Weighted sum of two models' scores per ad, clipped to [0, 1], written as a submission.

    Ads missing from a listed model are left out and counted per model in a
    report table written next to the submission.
    """
    blend, report = ops.blend_weighted(_reduced(spark, tables), BLEND_WEIGHTS)
    save_table(report, spark, "blend_submissions_left_out", tables)
    out = save_table(blend, spark, "blend_submissions", tables)
    write_submission_csv(out, table_path(spark, "blend_submissions_csv", tables))
    return out


BLEND_SUBMISSIONS_SQL = "WITH " + _REDUCED_SQL + """,
b AS (SELECT item_id, sum(CASE model WHEN 'gbm_v2.csv' THEN 0.65 ELSE 0.35 END * s) AS v, count(*) AS n
      FROM r WHERE model IN ('gbm_v2.csv', 'trees_text.csv') GROUP BY item_id)
SELECT item_id, CASE WHEN v < 0 THEN 0.0 WHEN v > 1 THEN 1.0 ELSE v END AS deal_probability FROM b WHERE n = 2
"""


def blend_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Plain mean of all models' scores per ad, each model weighing the same, and the model count."""
    return ops.blend_mean(_reduced(spark, tables))


BLEND_MEAN_SQL = "WITH " + _REDUCED_SQL + """
SELECT item_id, avg(s) AS deal_probability, count(*) AS n_models FROM r GROUP BY item_id
"""


def check_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Per model: rows, distinct ids, and ids missing from, extra to or repeated against the test ads."""
    return ops.check_alignment(read_table(spark, tables, "model_scores"),
                               read_table(spark, tables, "test_ads").select("item_id"))


CHECK_ALIGNMENT_SQL = """
WITH ids AS (SELECT DISTINCT item_id FROM test_ads),
per AS (SELECT model, item_id, count(*) AS rows, count(*) FILTER (WHERE deal_probability IS NULL) AS nulls,
               item_id IN (SELECT item_id FROM ids) AS in_ref
        FROM model_scores GROUP BY model, item_id),
a AS (SELECT model, CAST(sum(rows) AS BIGINT) AS n_rows, count(*) AS n_ids,
             (SELECT count(*) FROM ids) - count(*) FILTER (WHERE in_ref) AS n_missing,
             count(*) FILTER (WHERE NOT in_ref) AS n_extra,
             count(*) FILTER (WHERE rows > 1) AS n_repeated, CAST(sum(nulls) AS BIGINT) AS n_null
      FROM per GROUP BY model)
SELECT *, n_missing = 0 AND n_extra = 0 AND n_repeated = 0 AS aligned FROM a
"""


def blend_with_pool(spark: SparkSession, tables: str) -> DataFrame:
    """0.25 x anchor + 0.75 x mean of the anchor and the pool models whose ids match the test ads.

    Pool models with a different id set are skipped and listed in a report table.
    """
    scores = read_table(spark, tables, "model_scores")
    ids = read_table(spark, tables, "test_ads").select("item_id")
    alignment = ops.check_alignment(scores, ids)
    blend, skipped = ops.blend_with_pool(ops.reduce_scores(scores), alignment, ids, POOL_ANCHOR, POOL_ANCHOR_WEIGHT)
    save_table(skipped, spark, "blend_with_pool_skipped", tables)
    return blend


BLEND_WITH_POOL_SQL = "WITH " + _REDUCED_SQL + """,
ids AS (SELECT DISTINCT item_id FROM test_ads),
m AS (SELECT DISTINCT model, item_id FROM model_scores),
stats AS (SELECT model, count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM ids)) AS extra,
                 (SELECT count(*) FROM ids) - count(*) FILTER (WHERE item_id IN (SELECT item_id FROM ids)) AS missing
          FROM m GROUP BY model),
ok AS (SELECT model FROM stats WHERE (extra = 0 AND missing = 0) OR model = 'gbm_v2.csv'),
p AS (SELECT item_id, max(CASE WHEN model = 'gbm_v2.csv' THEN s END) AS a, avg(s) AS pm
      FROM r WHERE model IN (SELECT model FROM ok) GROUP BY item_id)
SELECT item_id, 0.25 * a + 0.75 * pm AS deal_probability FROM p
WHERE a IS NOT NULL AND item_id IN (SELECT item_id FROM ids)
"""


def model_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson r of each ordered pair of models over shared ads, and each model's mean r."""
    reduced = _reduced(spark, tables)
    models = sorted(r["model"] for r in read_table(spark, tables, "model_scores").select("model").distinct().collect())
    return ops.model_agreement(reduced, models)


MODEL_AGREEMENT_SQL = "WITH " + _REDUCED_SQL + """,
models AS (SELECT DISTINCT model FROM model_scores),
s AS (SELECT a.model AS model_a, b.model AS model_b, count(*) AS n,
             CASE WHEN count(*) >= 2 AND var_pop(a.s) > 0 AND var_pop(b.s) > 0 THEN corr(a.s, b.s) END AS r
      FROM r a JOIN r b ON a.item_id = b.item_id AND a.model <> b.model GROUP BY a.model, b.model),
pairs AS (SELECT x.model AS model_a, y.model AS model_b, coalesce(s.n, 0) AS n_shared, s.r
          FROM models x JOIN models y ON x.model <> y.model
          LEFT JOIN s ON s.model_a = x.model AND s.model_b = y.model)
SELECT model_a, model_b, n_shared, r, avg(r) OVER (PARTITION BY model_a) AS mean_r FROM pairs
"""


def write_submission(spark: SparkSession, tables: str) -> DataFrame:
    """One model's scores as a two-column submission of test ads, clipped to [0, 1], written as one CSV file."""
    reduced = _reduced(spark, tables).where(F.col("model") == SUBMISSION_MODEL)
    ids = read_table(spark, tables, "test_ads").select("item_id")
    out = ids.join(reduced.select("item_id", "score"), "item_id", "left").select(
        "item_id", clip(F.col("score")).alias("deal_probability"))
    out = save_table(out, spark, "write_submission", tables)
    write_submission_csv(out, table_path(spark, "write_submission_csv", tables))
    return out


WRITE_SUBMISSION_SQL = "WITH " + _REDUCED_SQL + """
SELECT t.item_id, CASE WHEN r.s < 0 THEN 0.0 WHEN r.s > 1 THEN 1.0 ELSE r.s END AS deal_probability
FROM test_ads t LEFT JOIN r ON r.item_id = t.item_id AND r.model = 'seq_pool.csv'
"""


def _pairs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    truth = read_table(spark, tables, "train_ads").select("item_id", F.col("deal_probability").alias("y"))
    pairs = _reduced(spark, tables).join(truth, "item_id").select("model", "y", F.col("score").alias("p"))
    models = read_table(spark, tables, "model_scores").select("model").distinct()
    return pairs, models


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE, RMSLE and Huber loss (delta 1) of each model's scores on train ads with known targets."""
    pairs, models = _pairs(spark, tables)
    m = metrics_by(pairs.where(F.col("y").isNotNull()), "model")
    return models.join(m, "model", "left").select(
        "model", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "rmse", "rmsle", "huber")


REGRESSION_METRICS_SQL = "WITH " + _REDUCED_SQL + """,
pairs AS (SELECT r.model, t.deal_probability AS y, r.s AS p FROM r JOIN train_ads t USING (item_id)
          WHERE t.deal_probability IS NOT NULL),
m AS (SELECT model, count(*) AS n, sqrt(avg((p - y) * (p - y))) AS rmse,
             sqrt(avg(CASE WHEN p > -1 THEN power(ln(1 + p) - ln(1 + y), 2) END)) AS rmsle,
             avg(CASE WHEN abs(p - y) <= 1 THEN 0.5 * (p - y) * (p - y) ELSE abs(p - y) - 0.5 END) AS huber
      FROM pairs GROUP BY model)
SELECT d.model, coalesce(m.n, 0) AS n, m.rmse, m.rmsle, m.huber
FROM (SELECT DISTINCT model FROM model_scores) d LEFT JOIN m USING (model)
"""


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """AUC of each model's scores for the label deal probability >= 0.5, with tie credit one half."""
    pairs, models = _pairs(spark, tables)
    labelled = pairs.where(F.col("y").isNotNull()).withColumn("label", (F.col("y") >= AUC_THRESHOLD).cast("int"))
    a = auc_by(labelled, "model", "label", "p")
    return models.join(a, "model", "left").select(
        "model", F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"), "auc")


ROC_AUC_SQL = "WITH " + _REDUCED_SQL + """,
pairs AS (SELECT r.model, CASE WHEN t.deal_probability >= 0.5 THEN 1 ELSE 0 END AS label, r.s AS p
          FROM r JOIN train_ads t USING (item_id) WHERE t.deal_probability IS NOT NULL),
c AS (SELECT model, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
      FROM pairs GROUP BY model),
w AS (SELECT a.model, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS wins
      FROM pairs a JOIN pairs b ON a.model = b.model AND a.label = 1 AND b.label = 0 GROUP BY a.model)
SELECT d.model, coalesce(c.n_pos, 0) AS n_pos, coalesce(c.n_neg, 0) AS n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN w.wins / (c.n_pos * c.n_neg) END AS auc
FROM (SELECT DISTINCT model FROM model_scores) d LEFT JOIN c USING (model) LEFT JOIN w USING (model)
"""
