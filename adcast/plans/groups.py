"""Jobs that attach group-level features to every ad: group sizes, relative
prices, seller preferences and activity, seller price levels, place ranks and
calendar parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.functions.scalars import calendar_columns
from adcast.operators.groups import (distinct_with_null, group_counts, join_back, monetary_levels,
                                     preference_shares, rank_buckets, relative_to_group)
from adcast.sources.tables import all_ads, labelled_and_unlabelled, read_table

TARGET = "deal_probability"


def group_count_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency encoding on train and test ads: seller, place, category-day and photo-class group sizes."""
    ads = labelled_and_unlabelled(spark, tables, ["item_id", "user_id", "region", "city", "category_name",
                                                  "activation_date", "image_top_1"])
    out = group_counts(ads, {
        "n_user": ["user_id"], "n_place": ["region", "city"],
        "n_cat_day": ["category_name", "activation_date"], "n_image_class": ["image_top_1"],
    })
    return out.select("item_id", "source", "n_user", "n_place", "n_cat_day", "n_image_class")


GROUP_COUNT_ENCODING_SQL = """
WITH ads AS (SELECT item_id, 'train' AS source, user_id, region, city, category_name, activation_date, image_top_1 FROM train_ads
             UNION ALL SELECT item_id, 'test', user_id, region, city, category_name, activation_date, image_top_1 FROM test_ads)
SELECT item_id, source,
       count(*) OVER (PARTITION BY user_id) AS n_user,
       count(*) OVER (PARTITION BY region, city) AS n_place,
       count(*) OVER (PARTITION BY category_name, activation_date) AS n_cat_day,
       count(*) OVER (PARTITION BY image_top_1) AS n_image_class
FROM ads
"""

RELATIVE_KEY_SETS = {}
for _k in ("category_name", "parent_category_name", "region", "param_1"):
    RELATIVE_KEY_SETS[_k] = [_k]
    RELATIVE_KEY_SETS[f"{_k}+activation_date"] = [_k, "activation_date"]


def group_relative_price(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, sd, log mean and value-to-mean ratio of price per grouping, with and without the day."""
    ads = labelled_and_unlabelled(spark, tables, ["item_id", "price", "category_name", "parent_category_name",
                                                  "region", "param_1", "activation_date"])
    return relative_to_group(ads, "item_id", "price", RELATIVE_KEY_SETS)


GROUP_RELATIVE_PRICE_SQL = "WITH ads AS (SELECT item_id, price, category_name, parent_category_name, region, param_1, activation_date FROM train_ads UNION ALL SELECT item_id, price, category_name, parent_category_name, region, param_1, activation_date FROM test_ads)\n" + "\nUNION ALL\n".join(
    f"""SELECT item_id, '{name}' AS key_set, m AS mean_price, s AS sd_price, ln(1 + m) AS log_mean_price,
       CASE WHEN m IS NULL OR m = 0 THEN NULL ELSE price / m END AS price_ratio
FROM (SELECT item_id, price, avg(price) OVER (PARTITION BY {', '.join(keys)}) AS m,
             stddev_samp(price) OVER (PARTITION BY {', '.join(keys)}) AS s FROM ads)"""
    for name, keys in RELATIVE_KEY_SETS.items())


def user_category_preference(spark: SparkSession, tables: str) -> DataFrame:
    """Share of the seller's train and test ads in the ad's category and parent category."""
    ads = labelled_and_unlabelled(spark, tables, ["item_id", "user_id", "category_name", "parent_category_name"])
    out = preference_shares(ads, "user_id", {"cat_share": "category_name", "parent_share": "parent_category_name"})
    return out.select("item_id", "user_ads", "cat_share", "parent_share")


USER_CATEGORY_PREFERENCE_SQL = """
WITH ads AS (SELECT item_id, user_id, category_name, parent_category_name FROM train_ads
             UNION ALL SELECT item_id, user_id, category_name, parent_category_name FROM test_ads)
SELECT item_id, count(*) OVER (PARTITION BY user_id) AS user_ads,
       count(*) OVER (PARTITION BY user_id, category_name) / count(*) OVER (PARTITION BY user_id) AS cat_share,
       count(*) OVER (PARTITION BY user_id, parent_category_name) / count(*) OVER (PARTITION BY user_id) AS parent_share
FROM ads
"""


def user_distinct_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per seller over all ad tables: distinct activation days (null counts once) and distinct ads."""
    every = all_ads(spark, tables, ["item_id", "user_id", "activation_date"])
    per_user = every.groupBy("user_id").agg(distinct_with_null("activation_date").alias("n_days"),
                                            F.count_distinct("item_id").alias("n_items"))
    ads = labelled_and_unlabelled(spark, tables, ["item_id", "user_id"])
    return join_back(ads, per_user, ["user_id"]).select(
        "item_id", "user_id", F.col("n_days").cast("bigint"), F.col("n_items").cast("bigint"))


USER_DISTINCT_ACTIVITY_SQL = """
WITH every AS (SELECT item_id, user_id, activation_date FROM train_ads
               UNION ALL SELECT item_id, user_id, activation_date FROM test_ads
               UNION ALL SELECT item_id, user_id, activation_date FROM active_ads),
u AS (SELECT user_id, count(DISTINCT activation_date) + max(CASE WHEN activation_date IS NULL THEN 1 ELSE 0 END) AS n_days,
             count(DISTINCT item_id) AS n_items FROM every GROUP BY user_id),
ads AS (SELECT item_id, user_id FROM train_ads UNION ALL SELECT item_id, user_id FROM test_ads)
SELECT a.item_id, a.user_id, CAST(u.n_days AS BIGINT) AS n_days, CAST(u.n_items AS BIGINT) AS n_items
FROM ads a LEFT JOIN u ON a.user_id IS NOT DISTINCT FROM u.user_id
"""

MONETARY_LEVELS = {"user": ["user_id"], "user_parent": ["user_id", "parent_category_name"],
                   "user_category": ["user_id", "category_name"]}


def user_monetary(spark: SparkSession, tables: str) -> DataFrame:
    """Seller price levels by user, user x parent and user x category: log mean, sd, log price ratio."""
    ads = labelled_and_unlabelled(spark, tables, ["item_id", "user_id", "parent_category_name", "category_name", "price"])
    return monetary_levels(ads, "item_id", "price", MONETARY_LEVELS, sd_fill=0.0)


USER_MONETARY_SQL = "WITH ads AS (SELECT item_id, user_id, parent_category_name, category_name, price FROM train_ads UNION ALL SELECT item_id, user_id, parent_category_name, category_name, price FROM test_ads)\n" + "\nUNION ALL\n".join(
    f"""SELECT item_id, '{name}' AS level, ln(1 + m) AS log_mean, coalesce(s, 0.0) AS sd,
       CASE WHEN m IS NULL OR m = 0 OR price IS NULL THEN NULL ELSE ln(1 + price / m) END AS log_ratio
FROM (SELECT item_id, price, avg(price) OVER (PARTITION BY {', '.join(keys)}) AS m,
             stddev_samp(price) OVER (PARTITION BY {', '.join(keys)}) AS s FROM ads)"""
    for name, keys in MONETARY_LEVELS.items())


def city_rank_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Places sorted by mean deal probability, cut into 21 equal runs plus leftovers."""
    train = read_table(spark, tables, "train_ads")
    agg = (train.groupBy("region", "city").agg(F.avg(TARGET).alias("mean_deal"))
           .where(F.col("mean_deal").isNotNull()))
    out = rank_buckets(agg, "mean_deal", ["region", "city"], 21)
    return out.select("region", "city", "mean_deal", "rank", "bucket")


CITY_RANK_BUCKETS_SQL = """
WITH g AS (SELECT region, city, avg(deal_probability) AS mean_deal FROM train_ads GROUP BY region, city
           HAVING avg(deal_probability) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY mean_deal DESC, region, city) - 1 AS INTEGER) AS rank,
             greatest(1, floor(count(*) OVER () / 21)) AS size FROM g)
SELECT region, city, mean_deal, rank, CAST(floor(rank / size) AS INTEGER) AS bucket FROM r
"""


def calendar_features(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar parts of each train and test ad's activation date in both numbering schemes."""
    ads = labelled_and_unlabelled(spark, tables, ["item_id", "activation_date"])
    cols = calendar_columns(F.col("activation_date"))
    return ads.select("item_id", *[c.alias(n) for n, c in cols.items()])


CALENDAR_FEATURES_SQL = """
WITH ads AS (SELECT item_id, activation_date AS d FROM train_ads UNION ALL SELECT item_id, activation_date FROM test_ads)
SELECT item_id, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(weekofyear(d) AS INTEGER) AS iso_week,
       CAST(isodow(d) - 1 AS INTEGER) AS weekday, dayname(d) AS weekday_name,
       CAST(CASE WHEN d IS NULL THEN NULL WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS weekend,
       CAST((dayofyear(d) - 1) // 7 + 1 AS INTEGER) AS block_week, CAST(dayofweek(d) + 1 AS INTEGER) AS weekday_sun1
FROM ads
"""
