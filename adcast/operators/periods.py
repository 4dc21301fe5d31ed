"""Display-period features: per-period, per-ad and per-seller roll-ups.

Periods are reduced to ads before they meet the ad table (aggregate before
join), and ads to sellers after. Per-period features that need the previous
period of the same ad are computed over distinct date pairs rather than over
raw rows, so an ad with a huge number of repeated period rows does not become
one huge sorted window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcast.functions.stats import sd_or
from adcast.operators.groups import join_back

# Rows of one exact-duplicate group emitted by one task before the group is split.
_EXPLODE_CHUNK = 100_000


def item_period_rollup(periods: DataFrame, item: str = "item_id") -> DataFrame:
    """Per ad: total days shown, number of periods and mean delay from activation to display.

    Every period row counts, exact repeats included; ``days_up_sum`` is negative
    for rows whose end precedes their start.
    """
    return periods.groupBy(item).agg(
        F.sum(F.datediff("date_to", "date_from")).cast("bigint").alias("days_up_sum"),
        F.count(F.lit(1)).alias("times_put_up"),
        F.avg(F.datediff("date_from", "activation_date")).alias("avg_start_delay"),
    )


def distinct_items(ads: DataFrame, item: str = "item_id", user: str = "user_id") -> DataFrame:
    """One (item, user) row per item id across ad tables (copies of an id share the seller)."""
    return ads.groupBy(item).agg(F.min(user).alias(user))


def user_period_profile(ads: DataFrame, periods: DataFrame, item: str = "item_id",
                        user: str = "user_id") -> DataFrame:
    """Per seller: mean and sample sd of item days shown and times shown, and distinct items.

    Items whose id matches no ad are dropped; a seller without any item with
    periods gets null means and sds.
    """
    items = distinct_items(ads, item, user)
    rolled = item_period_rollup(periods, item).select(item, "days_up_sum", "times_put_up")
    joined = items.join(rolled, item, "left")
    return joined.groupBy(user).agg(
        F.avg("days_up_sum").alias("avg_days_up_user"),
        F.avg("times_put_up").alias("avg_times_up_user"),
        F.stddev_samp("days_up_sum").alias("sd_days_up_user"),
        F.stddev_samp("times_put_up").alias("sd_times_up_user"),
        F.count(item).alias("n_user_items"),
    )


def user_category_activity(active: DataFrame, periods: DataFrame, item: str = "item_id",
                           user: str = "user_id", category: str = "category_name") -> DataFrame:
    """Per seller and category: period means, price and sequence levels, spreads and shares.

    Ad rows are used as they are (no de-duplication). Spreads are sample sds,
    0 where undefined.
    """
    rolled = item_period_rollup(periods, item)
    rows = active.select(item, user, category, "price", "item_seq_number").join(rolled, item, "left")
    agg = rows.groupBy(user, category).agg(
        F.avg("days_up_sum").alias("mean_days_up"),
        F.avg("times_put_up").alias("mean_times_up"),
        F.avg("avg_start_delay").alias("mean_start_delay"),
        F.when(F.avg("price") > -1, F.log1p(F.avg("price"))).alias("log_mean_price"),
        F.when(F.avg("item_seq_number") > -1, F.log1p(F.avg("item_seq_number"))).alias("log_mean_seq"),
        sd_or(F.col("days_up_sum"), 0.0).alias("sd_days_up"),
        sd_or(F.col("times_put_up"), 0.0).alias("sd_times_up"),
        sd_or(F.col("avg_start_delay"), 0.0).alias("sd_start_delay"),
        sd_or(F.col("price"), 0.0).alias("sd_price"),
        sd_or(F.col("item_seq_number"), 0.0).alias("sd_seq"),
        F.count_distinct(item).alias("n_items"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    user_rows = agg.groupBy(user).agg(F.sum("n_rows").alias("user_rows"))
    return (agg.join(user_rows, user, "left")
            .withColumn("category_share", F.col("n_rows") / F.col("user_rows")))


def period_features(periods: DataFrame, item: str = "item_id") -> DataFrame:
    """Per period row: calendar parts, length, activation gap, days since the previous period.

    Periods of an ad are ordered by (date_from, date_to, activation_date nulls
    first). The previous row of a row is another row of the same duplicate
    group unless the row is the first of its (date_from, date_to) pair; only
    that first row needs the previous pair's end date. So the ordered window
    runs over distinct date pairs per ad, and rows are rebuilt from
    (distinct row, multiplicity) with a split explode, keeping repeats.
    """
    keys = [item, "date_from", "date_to", "activation_date"]
    distinct_rows = periods.groupBy(*keys).agg(F.count(F.lit(1)).alias("__mult"))

    pairs = distinct_rows.groupBy(item, "date_from", "date_to").agg(
        F.min("activation_date").alias("__first_act"),
        F.max(F.col("activation_date").isNull()).alias("__has_null_act"))
    w = Window.partitionBy(item).orderBy("date_from", "date_to")
    pairs = pairs.withColumn("__prev_to", F.lag("date_to").over(w))
    per_item = distinct_rows.groupBy(item).agg(
        F.sum("__mult").alias("n_periods"),
        F.sum(F.when(F.col("activation_date").isNotNull(), F.col("__mult")).otherwise(0)).alias("n_activated"),
        F.datediff(F.max("date_to"), F.min("date_from")).alias("lifetime"))

    rows = distinct_rows.join(pairs, [item, "date_from", "date_to"], "left")
    first_act = F.when(F.col("__has_null_act"), F.lit(None)).otherwise(F.col("__first_act"))
    rows = rows.withColumn("__is_first_group", first_act.eqNullSafe(F.col("activation_date")))

    # Split very large duplicate groups into chunks spread over tasks before exploding.
    chunks = (rows
              .withColumn("__chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("__mult") - 1) / _EXPLODE_CHUNK))))
              .withColumn("__n", F.least(F.lit(_EXPLODE_CHUNK), F.col("__mult") - F.col("__chunk") * _EXPLODE_CHUNK))
              .repartition(*keys, "__chunk"))
    exploded = chunks.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("__n").cast("int"))))
    special = F.col("__is_first_group") & (F.col("__chunk") == 0) & (F.col("__i") == 1)
    prev_to = F.when(special, F.col("__prev_to")).otherwise(F.col("date_to"))
    since = F.when(prev_to.isNull(), F.lit(-1)).otherwise(F.datediff("date_from", prev_to))

    out = exploded.select(
        item, "activation_date", "date_from", "date_to",
        F.datediff("date_to", "date_from").alias("length"),
        F.datediff("date_from", "activation_date").alias("activation_gap"),
        F.col("activation_date").isNotNull().cast("int").alias("activated"),
        since.cast("int").alias("since_previous"),
        F.month("date_from").alias("from_month"),
        F.dayofmonth("date_from").alias("from_day"),
        F.weekday("date_from").alias("from_weekday"),
        F.weekday("date_to").alias("to_weekday"),
    )
    return join_back(out, per_item, [item], null_keys_group=False).select(
        item, "activation_date", "date_from", "date_to", "length", "activation_gap", "activated",
        "since_previous", "from_month", "from_day", "from_weekday", "to_weekday",
        F.col("n_periods").cast("bigint"), F.col("n_activated").cast("bigint"), F.col("lifetime").cast("int"))


def user_spend(active: DataFrame, user: str = "user_id", price: str = "price") -> DataFrame:
    """Per seller in the unlabelled ads: mean asking price and number of priced rows."""
    return active.groupBy(user).agg(F.avg(price).alias("mean_user_price"),
                                    F.count(price).alias("n_user_priced"))
