"""What similarly titled ads of the same category cost, and how likely they were to sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.operators.similar_sets import similar, similar_sets
from adcast.session import materialize
from adcast.sources.tables import labelled_and_unlabelled

WORD = r"[\p{L}\p{Nd}]+"
TITLE = ["category_name", "words"]
TOTALS = ["n", "n_priced", "log_price", "n_labelled", "deal"]


def comparable_ads(spark: SparkSession, tables: str) -> DataFrame:
    """Per train and test ad, the number, typical price and mean deal probability of its comparable ads.

    Ads are comparable if they are of one category and their titles share at
    least half of all their words, whatever the order. Ads with the same words
    are added up before titles are compared, and each ad's own part is taken out
    afterwards; sums are decimals, so nothing of it stays behind.
    """
    ads = labelled_and_unlabelled(spark, tables, ["item_id", "category_name", "title", "price", "deal_probability"])
    words = F.transform(F.regexp_extract_all(F.coalesce("title", F.lit("")), F.lit(WORD), F.lit(0)), F.lower)
    log_price = F.when(F.col("price") >= 0, F.log1p("price"))
    ads = materialize(ads.select("source", "item_id", "category_name", F.array_sort(F.array_distinct(words)).alias("words"), "price",
                                 log_price.cast("decimal(20,15)").alias("log_price"),
                                 F.col("deal_probability").cast("decimal(20,18)").alias("deal")), spark, "titles")
    sums = [F.count(F.lit(1)).alias("n"), F.count("log_price").alias("n_priced"), F.sum("log_price").alias("log_price"),
            F.count(F.when(F.col("source") == "train", 1)).alias("n_labelled"), F.sum("deal").alias("deal")]

    def added_up(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(t).alias(t) for t in TOTALS])

    titles = materialize(ads.groupBy(*TITLE).agg(*sums), spark, "distinct-titles")
    others = similar_sets(titles, *TITLE).select("a.category_name", F.array_sort("a.words").alias("words"), *[f"b.{t}" for t in TOTALS])
    every = added_up(titles.where(F.size("words") > 0).unionByName(others), TITLE)

    # An ad is not comparable to itself, nor to a row of the other table with its id.
    own = ads.groupBy("item_id", *TITLE).agg(*sums)
    same = own.select("item_id", "category_name", F.col("words").alias("other"), *TOTALS)
    own = added_up(own.select("item_id", *TITLE).join(same, ["item_id", "category_name"]).where(similar(F.col("words"), F.col("other"))), ["item_id", *TITLE])
    every, own = (f.select(*[c for c in f.columns if c not in TOTALS], F.struct(*[F.coalesce(t, F.lit(0)).alias(t) for t in TOTALS]).alias(name))
                  for f, name in ((every, "every"), (own, "own")))
    found = ads.join(every, TITLE, "left").join(own, ["item_id", *TITLE], "left")
    left = {t: F.coalesce(F.col(f"every.{t}") - F.col(f"own.{t}"), F.lit(0)) for t in TOTALS}
    typical = F.expm1(F.try_divide(left["log_price"].cast("double"), left["n_priced"]))
    return found.select(
        "source", "item_id", left["n"].alias("n_similar"), typical.alias("typical_price"),
        F.when(F.col("price") >= 0, (1 + F.col("price")) / (1 + typical)).alias("price_ratio"),
        left["n_labelled"].alias("n_labelled"), F.try_divide(left["deal"].cast("double"), left["n_labelled"]).alias("similar_deal"))


COMPARABLE_ADS_SQL = r"""
WITH ads AS (SELECT 'train' AS source, item_id, category_name, title, price, deal_probability AS deal FROM train_ads
             UNION ALL SELECT 'test', item_id, category_name, title, price, NULL FROM test_ads),
rows AS (SELECT row_number() OVER () AS r, source, item_id, category_name, CASE WHEN price >= 0 THEN price END AS price, deal,
                list_distinct(list_transform(regexp_extract_all(coalesce(title, ''), '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words FROM ads),
pairs AS (SELECT a.r, b.source, b.price, b.deal FROM rows a JOIN rows b ON a.category_name = b.category_name AND a.item_id != b.item_id
          WHERE len(a.words) > 0 AND 3 * len(list_intersect(a.words, b.words)) >= len(a.words) + len(b.words)),
found AS (SELECT r, count(*) AS n_similar, exp(avg(ln(1 + price))) - 1 AS typical_price,
                 count(*) FILTER (source = 'train') AS n_labelled, avg(deal) AS similar_deal FROM pairs GROUP BY r)
SELECT source, item_id, coalesce(n_similar, 0) AS n_similar, typical_price, (1 + price) / (1 + typical_price) AS price_ratio,
       coalesce(n_labelled, 0) AS n_labelled, similar_deal
FROM rows LEFT JOIN found USING (r)
"""
