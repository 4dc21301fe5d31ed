"""Jobs over display periods and seller roll-ups, and listing de-duplication.

Tables that later jobs read (per-ad roll-up, seller profile, seller-by-category
activity) are written to the session's shared table folder; a rerun replaces
them. The jobs return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcast.operators import periods as ops
from adcast.operators.groups import join_back
from adcast.operators.stretches import daily_changes, daily_totals, stretches
from adcast.session import materialize, save_table
from adcast.sources.tables import AD_COLUMNS, all_ads, labelled_and_unlabelled, read_table

PROFILE_COLUMNS = ["avg_days_up_user", "avg_times_up_user", "sd_days_up_user", "sd_times_up_user"]


def item_period_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Per ad: total days shown, number of display periods, mean activation-to-display delay."""
    periods = read_table(spark, tables, "ad_periods")
    return save_table(ops.item_period_rollup(periods), spark, "item_period_rollup", tables)


ITEM_PERIOD_ROLLUP_SQL = """
SELECT item_id, CAST(sum(date_to - date_from) AS BIGINT) AS days_up_sum, count(*) AS times_put_up,
       avg(date_from - activation_date) AS avg_start_delay
FROM ad_periods GROUP BY item_id
"""


def _profile(spark: SparkSession, tables: str) -> DataFrame:
    ads = all_ads(spark, tables, ["item_id", "user_id"])
    return ops.user_period_profile(ads, read_table(spark, tables, "ad_periods"))


def user_period_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per seller: mean and sd of item days shown and times shown, and distinct ads."""
    return save_table(_profile(spark, tables), spark, "user_period_profile", tables)


USER_PERIOD_PROFILE_SQL = """
WITH ads AS (SELECT item_id, user_id FROM train_ads UNION ALL SELECT item_id, user_id FROM test_ads
             UNION ALL SELECT item_id, user_id FROM active_ads),
items AS (SELECT item_id, min(user_id) AS user_id FROM ads GROUP BY item_id),
r AS (SELECT item_id, sum(date_to - date_from) AS d, count(*) AS t FROM ad_periods GROUP BY item_id)
SELECT i.user_id, CAST(avg(r.d) AS DOUBLE) AS avg_days_up_user, CAST(avg(r.t) AS DOUBLE) AS avg_times_up_user,
       stddev_samp(r.d) AS sd_days_up_user, stddev_samp(r.t) AS sd_times_up_user, count(i.item_id) AS n_user_items
FROM items i LEFT JOIN r USING (item_id) GROUP BY i.user_id
"""


def ads_with_user_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Every train and test ad with its seller's period profile (one row per ad)."""
    ads = labelled_and_unlabelled(spark, tables, ["item_id", "user_id"])
    out = join_back(ads, _profile(spark, tables), ["user_id"], null_keys_group=False)
    return out.select("item_id", "source", "user_id", *PROFILE_COLUMNS,
                      F.coalesce(F.col("n_user_items"), F.lit(0)).cast("bigint").alias("n_user_items"))


ADS_WITH_USER_PROFILE_SQL = """
WITH every AS (SELECT item_id, user_id FROM train_ads UNION ALL SELECT item_id, user_id FROM test_ads
               UNION ALL SELECT item_id, user_id FROM active_ads),
items AS (SELECT item_id, min(user_id) AS user_id FROM every GROUP BY item_id),
r AS (SELECT item_id, sum(date_to - date_from) AS d, count(*) AS t FROM ad_periods GROUP BY item_id),
p AS (SELECT i.user_id, CAST(avg(r.d) AS DOUBLE) AS avg_days_up_user, CAST(avg(r.t) AS DOUBLE) AS avg_times_up_user,
             stddev_samp(r.d) AS sd_days_up_user, stddev_samp(r.t) AS sd_times_up_user, count(i.item_id) AS n_user_items
      FROM items i LEFT JOIN r USING (item_id) GROUP BY i.user_id),
ads AS (SELECT item_id, 'train' AS source, user_id FROM train_ads UNION ALL SELECT item_id, 'test', user_id FROM test_ads)
SELECT a.item_id, a.source, a.user_id, p.avg_days_up_user, p.avg_times_up_user, p.sd_days_up_user, p.sd_times_up_user,
       CAST(coalesce(p.n_user_items, 0) AS BIGINT) AS n_user_items
FROM ads a LEFT JOIN p ON a.user_id = p.user_id
"""


def user_category_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per seller and category over unlabelled ads: period means, price and sequence levels, spreads, shares."""
    active = read_table(spark, tables, "active_ads")
    out = ops.user_category_activity(active, read_table(spark, tables, "ad_periods"))
    return save_table(out.select(
        "user_id", "category_name", "mean_days_up", "mean_times_up", "mean_start_delay", "log_mean_price",
        "log_mean_seq", "sd_days_up", "sd_times_up", "sd_start_delay", "sd_price", "sd_seq", "n_items",
        "n_rows", F.col("user_rows").cast("bigint"), "category_share"), spark, "user_category_activity", tables)


USER_CATEGORY_ACTIVITY_SQL = """
WITH r AS (SELECT item_id, sum(date_to - date_from) AS d, count(*) AS t, avg(date_from - activation_date) AS s
           FROM ad_periods GROUP BY item_id),
x AS (SELECT a.item_id, a.user_id, a.category_name, a.price, a.item_seq_number, r.d, r.t, r.s
      FROM active_ads a LEFT JOIN r USING (item_id)),
g AS (SELECT user_id, category_name,
             CAST(avg(d) AS DOUBLE) AS mean_days_up, CAST(avg(t) AS DOUBLE) AS mean_times_up, avg(s) AS mean_start_delay,
             ln(1 + avg(price)) AS log_mean_price, ln(1 + avg(item_seq_number)) AS log_mean_seq,
             coalesce(stddev_samp(d), 0.0) AS sd_days_up, coalesce(stddev_samp(t), 0.0) AS sd_times_up,
             coalesce(stddev_samp(s), 0.0) AS sd_start_delay, coalesce(stddev_samp(price), 0.0) AS sd_price,
             coalesce(stddev_samp(item_seq_number), 0.0) AS sd_seq,
             count(DISTINCT item_id) AS n_items, count(*) AS n_rows
      FROM x GROUP BY user_id, category_name)
SELECT *, CAST(sum(n_rows) OVER (PARTITION BY user_id) AS BIGINT) AS user_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY user_id) AS category_share
FROM g
"""


def user_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Every train and test ad with its seller's mean asking price and priced-ad count in the unlabelled ads."""
    spend = ops.user_spend(read_table(spark, tables, "active_ads"))
    ads = labelled_and_unlabelled(spark, tables, ["item_id", "user_id"])
    out = join_back(ads, spend, ["user_id"], null_keys_group=False)
    return out.select("item_id", "source", "user_id", "mean_user_price",
                      F.coalesce(F.col("n_user_priced"), F.lit(0)).cast("bigint").alias("n_user_priced"))


USER_SPEND_SQL = """
WITH s AS (SELECT user_id, avg(price) AS m, count(price) AS n FROM active_ads GROUP BY user_id),
ads AS (SELECT item_id, 'train' AS source, user_id FROM train_ads UNION ALL SELECT item_id, 'test', user_id FROM test_ads)
SELECT a.item_id, a.source, a.user_id, s.m AS mean_user_price, CAST(coalesce(s.n, 0) AS BIGINT) AS n_user_priced
FROM ads a LEFT JOIN s ON a.user_id = s.user_id
"""


def period_features(spark: SparkSession, tables: str) -> DataFrame:
    """Per display period: calendar parts, length, activation gap, days since the previous period; per-ad counts."""
    return ops.period_features(read_table(spark, tables, "ad_periods"))


PERIOD_FEATURES_SQL = """
SELECT item_id, activation_date, date_from, date_to,
       CAST(date_to - date_from AS INTEGER) AS length,
       CAST(date_from - activation_date AS INTEGER) AS activation_gap,
       CAST(activation_date IS NOT NULL AS INTEGER) AS activated,
       CAST(coalesce(date_from - lag(date_to) OVER w, -1) AS INTEGER) AS since_previous,
       CAST(month(date_from) AS INTEGER) AS from_month, CAST(day(date_from) AS INTEGER) AS from_day,
       CAST(isodow(date_from) - 1 AS INTEGER) AS from_weekday, CAST(isodow(date_to) - 1 AS INTEGER) AS to_weekday,
       count(*) OVER p AS n_periods,
       CAST(sum(CAST(activation_date IS NOT NULL AS INTEGER)) OVER p AS BIGINT) AS n_activated,
       CAST(max(date_to) OVER p - min(date_from) OVER p AS INTEGER) AS lifetime
FROM ad_periods
WINDOW w AS (PARTITION BY item_id ORDER BY date_from, date_to, activation_date NULLS FIRST),
       p AS (PARTITION BY item_id)
"""

_DEDUPE_COLUMNS = [c for c, _ in AD_COLUMNS]
_SOURCE_RANK = {"train": 0, "test": 1, "active": 2}


def dedupe_listings(spark: SparkSession, tables: str) -> DataFrame:
    """One row per ad id over train, test and active ads.

    The kept row comes from the first source in the order train, test, active,
    then has the latest activation date; remaining ties go to the highest
    price, sequence number, description and title. ``max_by`` is an aggregate,
    so a much-repeated id is reduced map-side instead of in one window task.
    """
    every = all_ads(spark, tables, _DEDUPE_COLUMNS)
    rank = F.when(F.col("source") == "train", 0).when(F.col("source") == "test", 1).otherwise(2)
    order = F.struct((-rank).alias("r"), F.col("activation_date"), F.col("price"), F.col("item_seq_number"),
                     F.col("description"), F.col("title"))
    payload = F.struct(*[c for c in _DEDUPE_COLUMNS if c != "item_id"], "source")
    kept = every.groupBy("item_id").agg(F.max_by(payload, order).alias("k"))
    return kept.select("item_id", "k.source", *[f"k.{c}" for c in _DEDUPE_COLUMNS if c != "item_id"])


DEDUPE_LISTINGS_SQL = """
WITH every AS (SELECT *, 'train' AS source, 0 AS r FROM (SELECT """ + ", ".join(_DEDUPE_COLUMNS) + """ FROM train_ads)
               UNION ALL SELECT *, 'test', 1 FROM (SELECT """ + ", ".join(_DEDUPE_COLUMNS) + """ FROM test_ads)
               UNION ALL SELECT *, 'active', 2 FROM (SELECT """ + ", ".join(_DEDUPE_COLUMNS) + """ FROM active_ads)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY r, activation_date DESC NULLS LAST,
                  price DESC NULLS LAST, item_seq_number DESC NULLS LAST, description DESC NULLS LAST,
                  title DESC NULLS LAST) AS rn FROM every)
SELECT item_id, source, """ + ", ".join(c for c in _DEDUPE_COLUMNS if c != "item_id") + """
FROM ranked WHERE rn = 1
"""


def daily_live_ads(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and category: ads and sellers on display, and ads shown for the first time.

    An ad counts in every category that the active ads give it, or under null if
    they don't know it; overlapping periods count once a day.
    """
    shown = stretches(read_table(spark, tables, "ad_periods"), ["item_id"])
    listings = read_table(spark, tables, "active_ads").select("item_id", "category_name", "user_id", F.lit(True).alias("known")).distinct()
    runs = materialize(shown.join(listings, "item_id", "left"), spark, "display-runs")
    items = runs.select("item_id", "category_name", "first_day", "last_day").distinct()
    sellers = stretches(runs.where("known"), ["category_name", "user_id"], "first_day", "last_day")
    new = items.groupBy("item_id", "category_name").agg(F.min("first_day").alias("day")).groupBy("category_name", "day").agg(
        F.count(F.lit(1)).alias("n_new"))
    days = daily_totals([daily_changes(items, "category_name", "n_live"), daily_changes(sellers, "category_name", "n_sellers"), new],
                        "category_name", ["n_live", "n_sellers"], ["n_new"])
    return days.where("n_live > 0").select("day", "category_name", "n_live", "n_sellers", "n_new")


DAILY_LIVE_ADS_SQL = """
WITH shown AS (SELECT DISTINCT item_id, CAST(unnest(generate_series(date_from, date_to, INTERVAL 1 DAY)) AS DATE) AS day
               FROM ad_periods WHERE date_to >= date_from),
listed AS (SELECT s.item_id, s.day, a.category_name, a.user_id, s.day = min(s.day) OVER (PARTITION BY s.item_id) AS is_new
           FROM shown s LEFT JOIN active_ads a USING (item_id))
SELECT day, category_name, count(DISTINCT item_id) AS n_live, count(DISTINCT user_id) AS n_sellers,
       count(DISTINCT item_id) FILTER (WHERE is_new) AS n_new
FROM listed GROUP BY day, category_name
"""


def display_stretches(spark: SparkSession, tables: str) -> DataFrame:
    """Unbroken stretches of days on which an ad was shown, with the gap before each; saved for later jobs.

    Periods that end before they start, or whose ad is in no ad table, are
    written to a quarantine with their reasons.
    """
    known = all_ads(spark, tables, ["item_id"]).select("item_id", F.lit(True).alias("known")).distinct()
    periods = read_table(spark, tables, "ad_periods").join(known, "item_id", "left")
    reasons = F.array_compact(F.array(F.when(F.col("date_to") < F.col("date_from"), "reversed"), F.when(F.col("known").isNull(), "unknown ad")))
    periods = materialize(periods.withColumn("reasons", reasons).drop("known"), spark, "judged-periods")
    save_table(periods.where(F.size("reasons") > 0), spark, "period_quarantine", tables)
    runs = stretches(periods.where(F.size("reasons") == 0), ["item_id"])
    before = F.lag("last_day").over(Window.partitionBy("item_id").orderBy("first_day"))
    out = runs.select("item_id", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("n_days"), "n_periods",
                      (F.datediff("first_day", before) - 1).alias("gap_before"))
    return save_table(out, spark, "display_stretches", tables)


DISPLAY_STRETCHES_SQL = """
WITH ok AS (SELECT DISTINCT item_id, date_from, date_to FROM ad_periods
            WHERE date_to >= date_from AND item_id IN (SELECT item_id FROM train_ads UNION ALL SELECT item_id FROM test_ads
                                                       UNION ALL SELECT item_id FROM active_ads)),
days AS (SELECT DISTINCT item_id, CAST(unnest(generate_series(date_from, date_to, INTERVAL 1 DAY)) AS DATE) AS day FROM ok),
runs AS (SELECT item_id, day, date_diff('day', DATE '2000-01-01', day) - row_number() OVER (PARTITION BY item_id ORDER BY day) AS run FROM days),
spans AS (SELECT item_id, min(day) AS first_day, max(day) AS last_day FROM runs GROUP BY item_id, run)
SELECT s.item_id, s.first_day, s.last_day, CAST(date_diff('day', s.first_day, s.last_day) + 1 AS INTEGER) AS n_days, count(*) AS n_periods,
       CAST(date_diff('day', (SELECT max(p.last_day) FROM spans p WHERE p.item_id = s.item_id AND p.last_day < s.first_day), s.first_day) - 1 AS INTEGER)
           AS gap_before
FROM spans s JOIN ok ON ok.item_id = s.item_id AND ok.date_from BETWEEN s.first_day AND s.last_day
GROUP BY s.item_id, s.first_day, s.last_day
"""
