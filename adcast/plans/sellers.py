"""What sellers do over all their ads, and where an ad stands among comparable ones."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcast.operators.groups import attach_key_sets, join_back
from adcast.operators.quantiles import exact_quantiles_by
from adcast.session import materialize, save_table
from adcast.sources.tables import all_ads, labelled_and_unlabelled

LEVEL_KEYS = ["category_name", "parent_category_name", "region", "param_1", "param_2"]
MEASURES = ["image_top_1", "item_seq_number"]
KEY_SETS = [[k, *day] for day in ([], ["activation_date"]) for k in LEVEL_KEYS]
PERCENTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def group_relative_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Photo class and running number of each ad against their level among similar ads, with and without the day."""
    ads = labelled_and_unlabelled(spark, tables, ["item_id", "activation_date", *LEVEL_KEYS, *MEASURES])
    stats = [f(m).alias(f"{name}_{m}") for m in MEASURES for name, f in (("mean", F.avg), ("sd", F.stddev_samp))]
    sets = {"+".join(keys): keys for keys in KEY_SETS}
    out, rows = attach_key_sets(ads, sets, stats, null_keys_group=True), []
    for name in sets:
        for m in MEASURES:
            mean = F.col(f"`by_{name}`")[f"mean_{m}"]
            rows.append(F.struct(F.lit(m).alias("measure"), F.lit(name).alias("key_set"), mean.alias("mean_value"),
                                 F.col(f"`by_{name}`")[f"sd_{m}"].alias("sd_value"), F.when(mean > -1, F.log1p(mean)).alias("log_mean"),
                                 F.try_divide(F.col(m).cast("double"), mean).alias("ratio")))
    return out.select("source", "item_id", F.inline(F.array(*rows)))


GROUP_RELATIVE_LEVELS_SQL = "WITH ads AS (" + " UNION ALL ".join(
    f"SELECT '{s}' AS source, item_id, activation_date, {', '.join(LEVEL_KEYS + MEASURES)} FROM {s}_ads" for s in ("train", "test")) + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT source, item_id, '{m}' AS measure, '{'+'.join(keys)}' AS key_set, a AS mean_value, s AS sd_value,
       CASE WHEN a > -1 THEN ln(1 + a) END AS log_mean, CASE WHEN a <> 0 THEN v / a END AS ratio
FROM (SELECT source, item_id, {m} AS v, avg({m}) OVER (PARTITION BY {', '.join(keys)}) AS a,
             stddev_samp({m}) OVER (PARTITION BY {', '.join(keys)}) AS s FROM ads)""" for keys in KEY_SETS for m in MEASURES)


def user_price_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Price percentiles of each seller's ads in a category, and each ad's rank among them.

    Ranks are running sums over a group's distinct prices, so ads that share a price cost one row.
    """
    keys = ["user_id", "category_name"]
    ads = labelled_and_unlabelled(spark, tables, ["item_id", *keys, "price"])
    levels = exact_quantiles_by(ads, keys, "price", PERCENTILES)
    prices = ads.where("price is not null").groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("ads"))
    up_to = prices.withColumn("up_to", F.sum("ads").over(Window.partitionBy(*keys).orderBy("price"))).drop("ads")
    out = join_back(join_back(ads, levels, keys), up_to, [*keys, "price"])
    return out.select("source", "item_id", *keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_priced"),
                      *[F.col("quantiles")[i].alias(f"p{round(100 * p)}") for i, p in enumerate(PERCENTILES)],
                      (F.col("up_to") / F.col("n")).alias("price_rank"))


USER_PRICE_PERCENTILES_SQL = f"""
WITH ads AS (SELECT 'train' AS source, item_id, user_id, category_name, price FROM train_ads
             UNION ALL SELECT 'test', item_id, user_id, category_name, price FROM test_ads),
g AS (SELECT user_id AS u, category_name AS c, count(price) AS n_priced,
             {', '.join(f'quantile_cont(price, {p}) AS p{round(100 * p)}' for p in PERCENTILES)} FROM ads GROUP BY 1, 2)
SELECT source, item_id, user_id, category_name, n_priced, {', '.join(f'p{round(100 * p)}' for p in PERCENTILES)},
       CASE WHEN price IS NOT NULL THEN count(price) OVER (PARTITION BY user_id, category_name ORDER BY price) / n_priced END AS price_rank
FROM ads JOIN g ON user_id IS NOT DISTINCT FROM u AND category_name IS NOT DISTINCT FROM c
"""


def seller_behaviour(spark: SparkSession, tables: str) -> DataFrame:
    """Per seller over all ads: presence in each table, recency, frequency, price level and commonest category."""
    ads = all_ads(spark, tables, ["item_id", "user_id", "category_name", "activation_date", "price"])
    newest = ads.agg(F.max("activation_date")).first()[0]
    flags = [F.max(F.col("source") == s).alias(f"in_{s}") for s in ("train", "test", "active")]
    sellers = ads.groupBy("user_id").agg(
        *flags, F.count_distinct("item_id").alias("n_ads"), F.count_distinct("category_name").alias("n_categories"),
        F.count_distinct("activation_date").alias("n_days"), F.min("activation_date").alias("first_day"), F.max("activation_date").alias("last_day"))
    prices = (ads.where("price is not null").select("user_id", "item_id", "price").distinct()
              .groupBy("user_id", "item_id").agg(F.avg("price").alias("price")).groupBy("user_id").agg(F.avg("price").alias("mean_price")))
    top = (ads.where("category_name is not null").select("user_id", "category_name", "item_id").distinct().groupBy("user_id", "category_name").count()
           .groupBy("user_id").agg(F.min(F.struct(-F.col("count"), "category_name")).alias("top")).select("user_id", F.col("top.category_name").alias("top_category")))
    out = join_back(join_back(sellers, prices, ["user_id"]), top, ["user_id"])
    return out.select("user_id", "in_train", "in_test", "in_active", "n_ads", "n_categories", "n_days", "first_day", "last_day",
                      F.date_diff(F.lit(newest), "last_day").alias("recency"),
                      F.try_divide(F.date_diff("last_day", "first_day"), F.col("n_days") - 1).alias("mean_gap"), "mean_price", "top_category")


SELLER_BEHAVIOUR_SQL = "WITH ads AS (" + " UNION ALL ".join(
    f"SELECT '{s}' AS source, item_id, user_id, category_name, activation_date AS d, price FROM {s}_ads" for s in ("train", "test", "active")) + """),
p AS (SELECT user_id AS u, avg(price) AS mean_price FROM
        (SELECT user_id, item_id, avg(DISTINCT price) AS price FROM ads WHERE price IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
c AS (SELECT user_id AS u, category_name, row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT item_id) DESC, category_name) AS r
      FROM ads WHERE category_name IS NOT NULL GROUP BY user_id, category_name),
s AS (SELECT user_id, bool_or(source = 'train') AS in_train, bool_or(source = 'test') AS in_test, bool_or(source = 'active') AS in_active,
             count(DISTINCT item_id) AS n_ads, count(DISTINCT category_name) AS n_categories, count(DISTINCT d) AS n_days,
             min(d) AS first_day, max(d) AS last_day FROM ads GROUP BY user_id)
SELECT s.*, CAST((SELECT max(d) FROM ads) - last_day AS INTEGER) AS recency, (last_day - first_day) / nullif(n_days - 1, 0) AS mean_gap,
       mean_price, c.category_name AS top_category
FROM s LEFT JOIN p ON s.user_id IS NOT DISTINCT FROM p.u LEFT JOIN c ON s.user_id IS NOT DISTINCT FROM c.u AND c.r = 1
"""


def seller_lag_features(spark: SparkSession, tables: str) -> DataFrame:
    """For each train and test ad: how many other ads its seller listed before in the category, when the last, and the change in price.

    A seller's days are summed up first: the look-up of the last earlier day runs
    over days, not ads. An ad id that was itself listed before is left out of
    its own history.
    """
    seller = ["user_id", "category_name"]
    every = all_ads(spark, tables, ["item_id", *seller, "activation_date", "price"]).withColumnRenamed("activation_date", "day")
    # Sums of exact decimals, so that taking an ad's own prices out again leaves no rounding error.
    price = F.col("price").cast("decimal(28,6)")
    own = (every.select(*seller, "item_id", "day", price.alias("price")).distinct()
           .groupBy(*seller, "item_id", "day").agg(F.sum("price").alias("sum"), F.count("price").alias("n")))
    own = materialize(own, spark, "seller-item-days")
    first = own.groupBy(*seller, "item_id").agg(F.min("day").alias("first_day"))

    # One row per seller, category and calendar day.
    order = Window.partitionBy(*seller).orderBy("day")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    starts = first.groupBy(*seller, F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("new_items"))
    days = own.groupBy(*seller, "day").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"), F.min("item_id").alias("low"), F.max("item_id").alias("high"))
    days = (days.join(starts, [*seller, "day"], "left")
            .withColumn("n_earlier", F.coalesce(F.sum("new_items").over(earlier), F.lit(0)))
            .withColumn("sole", F.when(F.col("low") == F.col("high"), F.col("low")))
            .withColumn("here", F.struct("day", "sum", "n"))
            .withColumns({"last": F.lag("here").over(order), "last_sole": F.lag("sole").over(order)}))
    # Where an ad alone fills the day before, its history goes on before the run of such days.
    changed = F.col("sole").isNull() | ~F.col("sole").eqNullSafe(F.col("last_sole"))
    days = days.withColumn("before_run", F.last(F.when(changed, F.struct("last")), ignorenulls=True).over(order))
    days = days.select(*seller, "day", "n_earlier", "last", "last_sole", F.lag("before_run").over(order)["last"].alias("before_last"))

    ads = labelled_and_unlabelled(spark, tables, ["item_id", *seller, "activation_date", "price"]).withColumnRenamed("activation_date", "day")
    found = join_back(join_back(ads, materialize(days, spark, "seller-days"), [*seller, "day"]), first, [*seller, "item_id"])
    found = found.withColumn("last", F.when(F.col("last_sole") == F.col("item_id"), F.col("before_last")).otherwise(F.col("last")))
    found = found.withColumn("previous_day", F.col("last.day"))
    mine = own.select(*seller, "item_id", F.col("day").alias("previous_day"), F.col("sum").alias("own_sum"), F.col("n").alias("own_n"))
    found = found.join(mine, [*seller, "item_id", "previous_day"], "left")
    n = F.col("last.n") - F.coalesce("own_n", F.lit(0))
    total = F.coalesce("last.sum", F.lit(0)) - F.coalesce("own_sum", F.lit(0))
    previous = F.when(n > 0, total.cast("double") / n)
    return found.select("source", "item_id", (F.col("n_earlier") - (F.col("first_day") < F.col("day")).cast("int")).cast("bigint").alias("n_earlier"),
                        "previous_day", F.datediff("day", "previous_day").alias("days_since"), previous.alias("previous_price"),
                        F.try_divide(F.col("price"), previous).alias("price_change"))


SELLER_LAG_FEATURES_SQL = """
WITH every AS (SELECT item_id, user_id, category_name, activation_date AS day, price FROM train_ads
               UNION ALL SELECT item_id, user_id, category_name, activation_date, price FROM test_ads
               UNION ALL SELECT item_id, user_id, category_name, activation_date, price FROM active_ads),
ads AS (SELECT DISTINCT * FROM (SELECT 'train' AS source, item_id, user_id, category_name, activation_date AS day, price FROM train_ads
        UNION ALL SELECT 'test', item_id, user_id, category_name, activation_date, price FROM test_ads)),
pairs AS (SELECT DISTINCT a.source, a.item_id, a.day, a.price, e.item_id AS other, e.day AS other_day, e.price AS other_price
          FROM ads a JOIN every e USING (user_id, category_name) WHERE e.item_id <> a.item_id AND e.day < a.day),
last AS (SELECT source, item_id, count(DISTINCT other) AS n, max(other_day) AS previous_day FROM pairs GROUP BY source, item_id),
priced AS (SELECT source, item_id, avg(other_price) AS p FROM (
               SELECT DISTINCT p.source, p.item_id, p.other, p.other_price FROM pairs p JOIN last l
               ON p.source = l.source AND p.item_id = l.item_id AND p.other_day = l.previous_day) GROUP BY source, item_id)
SELECT a.source, a.item_id, coalesce(l.n, 0) AS n_earlier, l.previous_day, CAST(date_diff('day', l.previous_day, a.day) AS INTEGER) AS days_since,
       p.p AS previous_price, CASE WHEN p.p <> 0 THEN a.price / p.p END AS price_change
FROM ads a LEFT JOIN last l USING (source, item_id) LEFT JOIN priced p USING (source, item_id)
"""


CLUSTERS = 8
CLUSTER_MEASURES = ["n_labelled", "n_active", "n_categories", "n_days", "recency", "mean_price"]
#: Starting points tried; the closest clustering is kept.
CLUSTER_STARTS = 10


def seller_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """All sellers in clusters of similar frequency, recency, price level and breadth.

    Sellers known from either side, labelled or active ads, are merged and keep
    zeros where they are absent. Saves centres and scaling, with which new sellers
    can be placed, and size and mean measures per cluster.
    """
    ads = all_ads(spark, tables, ["item_id", "user_id"])
    labelled, active = (ads.where(side).groupBy("user_id").agg(F.count_distinct("item_id").alias(name)) for side, name in (
        (F.col("source") != "active", "n_labelled"), (F.col("source") == "active", "n_active")))
    merged = labelled.join(active, "user_id", "full").fillna(0, ["n_labelled", "n_active"])
    behaviour = seller_behaviour(spark, tables).select("user_id", "n_categories", "n_days", "recency", "mean_price")
    sellers = materialize(merged.join(behaviour, "user_id"), spark, "sellers")

    logs = {m: F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in CLUSTER_MEASURES}
    # ``greatest`` skips nulls, so a missing measure has to be kept missing.
    logs = {m: F.when(F.col(m).isNotNull(), log) for m, log in logs.items()}
    fitted = sellers.agg(*[f(log).alias(f"{name}_{m}") for m, log in logs.items() for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    scaling = [(m, fitted[f"mean_{m}"], fitted[f"sd_{m}"]) for m in CLUSTER_MEASURES]
    scaled = [F.coalesce((logs[m] - mean) / sd, F.lit(0.0)) if sd and sd > 1e-12 else F.lit(0.0) for m, mean, sd in scaling]
    points = sellers.withColumn("features", array_to_vector(F.array(*scaled)))
    # Sellers with equal measures count as one heavier point.
    distinct = materialize(points.groupBy("features").agg(F.count(F.lit(1)).cast("double").alias("weight")), spark, "seller-points")
    models = [KMeans(k=CLUSTERS, seed=seed, maxIter=300, tol=1e-6, weightCol="weight").fit(distinct) for seed in range(CLUSTER_STARTS)]
    model = min(models, key=lambda m: m.summary.trainingCost)

    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    save_table(spark.createDataFrame(centres, "cluster int, centre array<double>"), spark, "seller_cluster_centres", tables)
    save_table(spark.createDataFrame(scaling, "measure string, mean double, sd double"), spark, "seller_cluster_scaling", tables)
    out = save_table(model.transform(points).select("user_id", *CLUSTER_MEASURES, F.col("prediction").alias("cluster")), spark, "seller_clusters", tables)
    save_table(out.groupBy("cluster").agg(F.count(F.lit(1)).alias("sellers"), *[F.avg(m).alias(m) for m in CLUSTER_MEASURES]), spark,
               "seller_cluster_report", tables)
    return out
