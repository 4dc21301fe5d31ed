"""Validation-split jobs over train ads: seeded hold-out, stratified sample and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcast.operators import splits as ops
from adcast.sources.tables import read_table

SEED = 2018
HOLDOUT_FRACTION = 0.10
N_FOLDS = 5
STRATA = 5
STRATIFIED_TRAIN_SHARE = 0.9


def random_split(spark: SparkSession, tables: str) -> DataFrame:
    """Seeded 10% hold-out of train ads: (item_id, 'train' | 'valid'), fixed by item_id and seed."""
    train = read_table(spark, tables, "train_ads").select("item_id")
    return ops.random_split(train, "item_id", HOLDOUT_FRACTION, SEED, spark)


def assign_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Shuffled assignment of train ads to five folds whose sizes differ by at most one."""
    train = read_table(spark, tables, "train_ads").select("item_id")
    return ops.assign_folds(train, "item_id", N_FOLDS, SEED, spark)


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """90% of each deal-probability quintile bin as 'train', the rest 'valid': (item_id, bin, split)."""
    train = read_table(spark, tables, "train_ads").select("item_id", "deal_probability")
    return ops.stratified_split(train, "item_id", "deal_probability", STRATIFIED_TRAIN_SHARE, STRATA, SEED, spark)


STRATIFIED_BINS_SQL = """
WITH q AS (SELECT quantile_cont(deal_probability, [0.2, 0.4, 0.6, 0.8]) AS c FROM train_ads)
SELECT item_id, CAST(CASE WHEN deal_probability IS NULL THEN NULL ELSE 1 + (deal_probability > c[1])::INT
       + (deal_probability > c[2])::INT + (deal_probability > c[3])::INT + (deal_probability > c[4])::INT END AS INTEGER) AS bin
FROM train_ads, q
"""
