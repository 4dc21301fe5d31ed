"""Exploration jobs: the tables behind the project's profiling charts, and the
dictionary translations and cohort summaries used while exploring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.functions.scalars import bucketize_right_closed, threshold_class
from adcast.operators import profile as prof
from adcast.operators.drift import category_drift, number_drift
from adcast.operators.groups import broadcast_if_small
from adcast.operators.splits import time_split as time_split_label
from adcast.sources.tables import SCHEMAS, labelled_and_unlabelled, read_table

TARGET = "deal_probability"
DICTIONARY_MAX_ROWS = 100_000


def value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count and percent share of each value of parent category, region, seller type, param_1 and day."""
    train = read_table(spark, tables, "train_ads")
    cols = {c: F.col(c) for c in ("parent_category_name", "region", "user_type", "param_1")}
    cols["activation_date"] = F.date_format("activation_date", "yyyy-MM-dd")
    return prof.value_counts(train, cols)


VALUE_COUNTS_SQL = """
WITH l AS (SELECT 'parent_category_name' AS "column", parent_category_name AS value FROM train_ads
           UNION ALL SELECT 'region', region FROM train_ads
           UNION ALL SELECT 'user_type', user_type FROM train_ads
           UNION ALL SELECT 'param_1', param_1 FROM train_ads
           UNION ALL SELECT 'activation_date', strftime(activation_date, '%Y-%m-%d') FROM train_ads)
SELECT "column", value, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY "column") AS pct
FROM l WHERE value IS NOT NULL GROUP BY "column", value
"""


def region_category_target(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, mean and maximum deal probability per (region, parent category); null keys form groups."""
    train = read_table(spark, tables, "train_ads")
    return train.groupBy("region", "parent_category_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("mean_deal"), F.max(TARGET).alias("max_deal"))


REGION_CATEGORY_TARGET_SQL = """
SELECT region, parent_category_name, count(*) AS n, avg(deal_probability) AS mean_deal, max(deal_probability) AS max_deal
FROM train_ads GROUP BY region, parent_category_name
"""


def category_user_type_crosstab(spark: SparkSession, tables: str) -> DataFrame:
    """Zero-filled ad counts of parent category by seller type over train and test ads."""
    cols = ["parent_category_name", "user_type"]
    ads = read_table(spark, tables, "train_ads").select(*cols).unionByName(
        read_table(spark, tables, "test_ads").select(*cols))
    return prof.crosstab_counts(ads, "parent_category_name", "user_type")


CATEGORY_USER_TYPE_CROSSTAB_SQL = """
WITH ads AS (SELECT parent_category_name AS p, user_type AS u FROM train_ads
             UNION ALL SELECT parent_category_name, user_type FROM test_ads),
ps AS (SELECT DISTINCT p FROM ads), us AS (SELECT DISTINCT u FROM ads),
c AS (SELECT p, u, count(*) AS n FROM ads GROUP BY p, u)
SELECT ps.p AS parent_category_name, us.u AS user_type, coalesce(c.n, 0) AS n
FROM ps CROSS JOIN us LEFT JOIN c ON c.p IS NOT DISTINCT FROM ps.p AND c.u IS NOT DISTINCT FROM us.u
"""


def target_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of deal probability in 100 equal-width bins between its minimum and maximum."""
    return prof.histogram(read_table(spark, tables, "train_ads"), TARGET, 100)


TARGET_HISTOGRAM_SQL = """
WITH v AS (SELECT deal_probability AS x FROM train_ads WHERE deal_probability IS NOT NULL),
l AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 100 AS w FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(greatest(floor((x - lo) / w) + 1, 1), 100) END AS bin FROM v, l),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(100))
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(c.n, 0) AS n
FROM g CROSS JOIN l LEFT JOIN c ON c.bin = g.bin
"""


def log_price_density(spark: SparkSession, tables: str) -> DataFrame:
    """Gaussian kernel density of ln(1 + price) on 200 grid points from its minimum to maximum."""
    return prof.gaussian_kde(read_table(spark, tables, "train_ads"), F.log1p("price"), 200)


LOG_PRICE_DENSITY_SQL = """
WITH v AS (SELECT ln(1 + price) AS x FROM train_ads WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi, stddev_samp(x) * power(count(*), -0.2) AS h FROM v),
g AS (SELECT CAST(range AS INTEGER) AS point FROM range(200))
SELECT g.point, lo + g.point * (hi - lo) / 199 AS x,
       sum(exp(-0.5 * power((lo + g.point * (hi - lo) / 199 - v.x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, s, v GROUP BY g.point, lo, hi, n, h
"""


def price_box_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of price per parent category."""
    return prof.box_summary(read_table(spark, tables, "train_ads"), "parent_category_name", "price")


PRICE_BOX_SUMMARY_SQL = """
WITH v AS (SELECT parent_category_name AS k, price AS x FROM train_ads WHERE price IS NOT NULL),
q AS (SELECT k, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY k),
w AS (SELECT v.k,
             min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
             max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
             count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
      FROM v JOIN q ON v.k IS NOT DISTINCT FROM q.k GROUP BY v.k)
SELECT q.k AS parent_category_name, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high, w.n_outliers
FROM q JOIN w ON q.k IS NOT DISTINCT FROM w.k
"""


def price_quantile_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate price quantiles at p = 0.001 ... 0.999 over all unlabelled ads (rank error <= 0.001 n)."""
    probs = [round(i / 1000, 3) for i in range(1, 1000)]
    return prof.quantile_curve(read_table(spark, tables, "active_ads"), "price", probs, accuracy=10_000)


CORRELATION_COLUMNS = ["price", "item_seq_number", "image_top_1", TARGET]


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson r of each ordered pair of numeric ad columns and the target, pairwise complete."""
    train = read_table(spark, tables, "train_ads").select(
        *[F.col(c).cast("double").alias(c) for c in CORRELATION_COLUMNS])
    return prof.correlation_matrix(train, CORRELATION_COLUMNS)


FEATURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    (f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN count({a}) >= 2 AND var_pop({a}) > 0 THEN 1.0 END AS r FROM train_ads""" if a == b else
     f"""SELECT '{a}', '{b}', count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
            THEN CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END END FROM train_ads""")
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)


def price_target_joint(spark: SparkSession, tables: str) -> DataFrame:
    """2-D bin counts: ln(1 + price) in 20 bins over its range against deal probability in 20 bins on [0, 1]."""
    train = read_table(spark, tables, "train_ads")
    return prof.joint_bins(train, F.log1p("price"), F.col(TARGET), 20, 20, (0.0, 1.0))


PRICE_TARGET_JOINT_SQL = """
WITH v AS (SELECT ln(1 + price) AS x, deal_probability AS y FROM train_ads
           WHERE price IS NOT NULL AND deal_probability IS NOT NULL),
l AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(greatest(floor((x - lo) / ((hi - lo) / 20)) + 1, 1), 20) END AS INTEGER) AS x_bin,
             CAST(least(greatest(floor((y - 0.0) / ((1.0 - 0.0) / 20)) + 1, 1), 20) AS INTEGER) AS y_bin FROM v, l)
SELECT x_bin, y_bin, count(*) AS n FROM b GROUP BY x_bin, y_bin
"""

PROFILED_TABLES = ["train_ads", "test_ads", "active_ads", "ad_periods"]


def table_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, missing count per column and percent of rows with any missing value, for each ad table."""
    parts = [prof.table_profile(read_table(spark, tables, t), t) for t in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _table_profile_sql() -> str:
    parts = []
    for t in PROFILED_TABLES:
        cols = SCHEMAS[t].fieldNames()
        anyn = " OR ".join(f"{c} IS NULL" for c in cols)
        for c in cols:
            parts.append(f"""SELECT '{t}' AS "table", '{c}' AS "column", count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_missing,
       100.0 * count(*) FILTER (WHERE {anyn}) / count(*) AS pct_any_missing FROM {t}""")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _table_profile_sql()


def top_places(spark: SparkSession, tables: str) -> DataFrame:
    """The ten (region, city) places with the most rows over train, test and active ads."""
    ads = None
    for t in ("train_ads", "test_ads", "active_ads"):
        part = read_table(spark, tables, t).select("region", "city")
        ads = part if ads is None else ads.unionByName(part)
    counts = ads.groupBy("region", "city").agg(F.count(F.lit(1)).alias("n"))
    top = prof.top_k(counts, [F.col("n").desc(), F.col("region").asc_nulls_last(), F.col("city").asc_nulls_last()], 10)
    return top.select("rank", "region", "city", "n")


TOP_PLACES_SQL = """
WITH ads AS (SELECT region, city FROM train_ads UNION ALL SELECT region, city FROM test_ads
             UNION ALL SELECT region, city FROM active_ads),
c AS (SELECT region, city, count(*) AS n FROM ads GROUP BY region, city)
SELECT CAST(row_number() OVER (ORDER BY n DESC, region NULLS LAST, city NULLS LAST) AS INTEGER) AS rank, region, city, n
FROM c ORDER BY n DESC, region NULLS LAST, city NULLS LAST LIMIT 10
"""


def place_map(spark: SparkSession, tables: str) -> DataFrame:
    """Per (region, city) of the train ads: ad count and mean deal probability with the place's
    coordinates from the coordinate table (null when the place has none), the table behind a map.

    Coordinate rows that repeat a place are copies, so they are de-duplicated
    first; the place table is broadcast only after a size check.
    """
    train = read_table(spark, tables, "train_ads")
    agg = train.groupBy("region", "city").agg(F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("mean_deal"))
    points = read_table(spark, tables, "city_points").groupBy("region", "city").agg(
        F.first("lat", ignorenulls=True).alias("lat"), F.first("lon", ignorenulls=True).alias("lon"))
    return agg.join(broadcast_if_small(points, DICTIONARY_MAX_ROWS), ["region", "city"], "left").select(
        "region", "city", "n", "mean_deal", "lat", "lon")


PLACE_MAP_SQL = """
WITH p AS (SELECT region, city, first(lat) FILTER (WHERE lat IS NOT NULL) AS lat,
                  first(lon) FILTER (WHERE lon IS NOT NULL) AS lon FROM city_points GROUP BY region, city),
g AS (SELECT region, city, count(*) AS n, avg(deal_probability) AS mean_deal FROM train_ads GROUP BY region, city)
SELECT g.region, g.city, g.n, g.mean_deal, p.lat, p.lon
FROM g LEFT JOIN p ON g.region = p.region AND g.city = p.city
"""

COHORT_COLUMNS = ["region", "city", "parent_category_name", "category_name", "param_1", "user_type",
                  "image_top_1", "activation_date"]


def _cohort(y):
    return F.when(y >= 0.90, "high").when(y <= 0.05, "low")


def cohort_top_values(spark: SparkSession, tables: str) -> DataFrame:
    """Three most frequent values of eight ad columns among high-deal (>= 0.9) and low-deal (<= 0.05) ads."""
    train = read_table(spark, tables, "train_ads").withColumn("cohort", _cohort(F.col(TARGET))) \
        .where(F.col("cohort").isNotNull())
    cols = {c: F.col(c) for c in COHORT_COLUMNS}
    cols["activation_date"] = F.date_format("activation_date", "yyyy-MM-dd")
    longf = prof.unpivot_values(train, cols, keep=["cohort"]).where(F.col("value").isNotNull())
    top = prof.top_values_per_group(longf, ["cohort", "column"], "value", 3)
    sizes = train.groupBy("cohort").agg(F.count(F.lit(1)).alias("__rows"))
    return top.join(sizes, "cohort").select(
        "cohort", "column", "rank", "value", "n", (100.0 * F.col("n") / F.col("__rows")).alias("pct"))


COHORT_TOP_VALUES_SQL = """
WITH t AS (SELECT *, CASE WHEN deal_probability >= 0.90 THEN 'high' WHEN deal_probability <= 0.05 THEN 'low' END AS cohort
           FROM train_ads),
c AS (SELECT * FROM t WHERE cohort IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS rows FROM c GROUP BY cohort),
l AS (""" + "\n      UNION ALL ".join(
    f"SELECT cohort, '{col}' AS \"column\", " + (
        "strftime(activation_date, '%Y-%m-%d')" if col == "activation_date" else f"CAST({col} AS VARCHAR)")
    + " AS value FROM c" for col in COHORT_COLUMNS) + """),
n AS (SELECT cohort, "column", value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY cohort, "column" ORDER BY n DESC, value) AS INTEGER) AS rank FROM n)
SELECT r.cohort, r."column", r.rank, r.value, r.n, 100.0 * r.n / sizes.rows AS pct
FROM r JOIN sizes USING (cohort) WHERE rank <= 3
"""

OVERLAPS = {
    "user_train_test": (("train_ads", "user_id"), ("test_ads", "user_id")),
    "user_train_active": (("train_ads", "user_id"), ("active_ads", "user_id")),
    "title_train_test": (("train_ads", "title"), ("test_ads", "title")),
    "item_test_active": (("test_ads", "item_id"), ("active_ads", "item_id")),
}


def key_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct values only in the first table, only in the second and in both, for four table pairs."""
    parts = []
    for name, ((ta, ca), (tb, cb)) in OVERLAPS.items():
        parts.append(prof.key_overlap(read_table(spark, tables, ta).select(ca),
                                      read_table(spark, tables, tb).select(cb), name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


KEY_OVERLAP_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS comparison,
       (SELECT count(*) FROM (SELECT {ca} FROM {ta} WHERE {ca} IS NOT NULL EXCEPT SELECT {cb} FROM {tb})) AS only_a,
       (SELECT count(*) FROM (SELECT {cb} FROM {tb} WHERE {cb} IS NOT NULL EXCEPT SELECT {ca} FROM {ta})) AS only_b,
       (SELECT count(*) FROM (SELECT {ca} FROM {ta} WHERE {ca} IS NOT NULL INTERSECT SELECT {cb} FROM {tb})) AS both"""
    for name, ((ta, ca), (tb, cb)) in OVERLAPS.items())

# Right-closed bins of the target and their labels.
DEAL_BIN_EDGES = [-0.99, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.1]
DEAL_BIN_LABELS = ["0-0.1", "0.1-0.2", "0.2-0.3", "0.3-0.4", "0.4-0.5",
                   "0.5-0.6", "0.6-0.7", "0.7-0.8", "0.8-0.9", "0.9-1.0"]


def deal_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Two-class ('>=0.5' / '<0.5') and ten-bin labels of deal probability for train ads."""
    train = read_table(spark, tables, "train_ads")
    y = F.col(TARGET)
    return train.select("item_id", threshold_class(y, 0.5).alias("deal_class"),
                        bucketize_right_closed(y, DEAL_BIN_EDGES, DEAL_BIN_LABELS).alias("deal_bin"))


DEAL_CLASSES_SQL = """
SELECT item_id,
       CASE WHEN deal_probability IS NULL THEN NULL WHEN deal_probability >= 0.5 THEN '>=0.5' ELSE '<0.5' END AS deal_class,
       CASE """ + " ".join(
    f"WHEN deal_probability > {lo} AND deal_probability <= {hi} THEN '{lab}'"
    for lo, hi, lab in zip(DEAL_BIN_EDGES[:-1], DEAL_BIN_EDGES[1:], DEAL_BIN_LABELS)) + """ END AS deal_bin
FROM train_ads
"""


def _dictionary(spark: SparkSession, tables: str) -> DataFrame:
    names = read_table(spark, tables, "category_names").groupBy("value").agg(F.min("label").alias("label"))
    return broadcast_if_small(names, DICTIONARY_MAX_ROWS)


def translate_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Latin labels of region, parent category and category through the name dictionary (unknown -> null)."""
    ads = labelled_and_unlabelled(spark, tables, ["item_id", "region", "parent_category_name", "category_name"])
    d = _dictionary(spark, tables)
    out = ads
    for col, name in (("region", "region_label"), ("parent_category_name", "parent_label"),
                      ("category_name", "category_label")):
        t = d.select(F.col("value").alias(f"__v_{col}"), F.col("label").alias(name))
        out = out.join(t, out[col] == t[f"__v_{col}"], "left").drop(f"__v_{col}")
    return out.select("item_id", "source", "region_label", "parent_label", "category_label")


TRANSLATE_CATEGORIES_SQL = """
WITH d AS (SELECT value, min(label) AS label FROM category_names GROUP BY value),
ads AS (SELECT item_id, 'train' AS source, region, parent_category_name, category_name FROM train_ads
        UNION ALL SELECT item_id, 'test', region, parent_category_name, category_name FROM test_ads)
SELECT a.item_id, a.source, r.label AS region_label, p.label AS parent_label, c.label AS category_label
FROM ads a LEFT JOIN d r ON a.region = r.value LEFT JOIN d p ON a.parent_category_name = p.value
LEFT JOIN d c ON a.category_name = c.value
"""

TRANSLATED_COLUMNS = ["region", "parent_category_name", "category_name", "param_1"]


def translate_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Active ads with translated copies of four text columns; the original where no translation exists."""
    active = read_table(spark, tables, "active_ads").select("item_id", *TRANSLATED_COLUMNS)
    d = _dictionary(spark, tables)
    out = active
    for col in TRANSLATED_COLUMNS:
        t = d.select(F.col("value").alias(f"__v_{col}"), F.col("label").alias(f"__l_{col}"))
        out = (out.join(t, out[col] == t[f"__v_{col}"], "left")
               .withColumn(f"{col}_en", F.coalesce(F.col(f"__l_{col}"), F.col(col)))
               .drop(f"__v_{col}", f"__l_{col}"))
    return out.select("item_id", *[x for c in TRANSLATED_COLUMNS for x in (c, f"{c}_en")])


TRANSLATE_COLUMNS_SQL = """
WITH d AS (SELECT value, min(label) AS label FROM category_names GROUP BY value)
SELECT a.item_id, a.region, coalesce(r.label, a.region) AS region_en,
       a.parent_category_name, coalesce(p.label, a.parent_category_name) AS parent_category_name_en,
       a.category_name, coalesce(c.label, a.category_name) AS category_name_en,
       a.param_1, coalesce(q.label, a.param_1) AS param_1_en
FROM active_ads a LEFT JOIN d r ON a.region = r.value LEFT JOIN d p ON a.parent_category_name = p.value
LEFT JOIN d c ON a.category_name = c.value LEFT JOIN d q ON a.param_1 = q.value
"""

TIME_SPLIT_CUTOFF = "2017-03-25"


def time_split(spark: SparkSession, tables: str) -> DataFrame:
    """Train ads before 2017-03-25 are 'train', the rest (and a null date) 'valid'."""
    train = read_table(spark, tables, "train_ads")
    return train.select("item_id", time_split_label(train, "activation_date", TIME_SPLIT_CUTOFF).alias("split"))


TIME_SPLIT_SQL = """
SELECT item_id, CASE WHEN activation_date < DATE '2017-03-25' THEN 'train' ELSE 'valid' END AS split FROM train_ads
"""

DRIFT_CATEGORIES = ["region", "parent_category_name", "category_name", "param_1", "param_2", "param_3", "user_type", "image_top_1"]
DRIFT_NUMBERS = ["price", "item_seq_number"]


def train_test_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per column, how far the test ads' distribution lies from the train ads', and how many test ads hold unseen values."""
    ads = labelled_and_unlabelled(spark, tables, [*DRIFT_CATEGORIES, "city", *DRIFT_NUMBERS, "activation_date", "title", "description"])
    is_new = F.col("source") == "test"
    categories = {**{c: [F.col(c)] for c in DRIFT_CATEGORIES}, "city": [F.col("region"), F.col("city")], "weekday": [F.weekday("activation_date")]}
    numbers = {**{c: F.col(c) for c in DRIFT_NUMBERS}, **{f"{c}_length": F.length(c) for c in ("title", "description")}}
    both = category_drift(ads, is_new, categories).withColumn("kind", F.lit("category")).unionByName(
        number_drift(ads, is_new, numbers).withColumn("kind", F.lit("number")))
    return both.select("column_name", "kind", "distance", "unseen_share", "null_share_train", "null_share_test")


def _drift_sql() -> str:
    values = {**{c: c for c in DRIFT_CATEGORIES}, "city": "region || chr(1) || city", "weekday": "dayofweek(activation_date)"}
    numbers = {**{c: c for c in DRIFT_NUMBERS}, "title_length": "length(title)", "description_length": "length(description)"}
    category = """SELECT '{name}' AS column_name, 'category' AS kind, sum(abs(a / ta - b / tb)) / 2 AS distance,
  sum(CASE WHEN a = 0 THEN b / tb ELSE 0 END) AS unseen_share, sum(CASE WHEN v IS NULL THEN a / ta ELSE 0 END) AS null_share_train,
  sum(CASE WHEN v IS NULL THEN b / tb ELSE 0 END) AS null_share_test
FROM (SELECT *, sum(a) OVER () AS ta, sum(b) OVER () AS tb FROM (
        SELECT {value} AS v, count(*) FILTER (WHERE source = 'train') AS a, count(*) FILTER (WHERE source = 'test') AS b FROM ads GROUP BY 1))"""
    number = """SELECT '{name}', 'number', max(CASE WHEN v IS NOT NULL THEN abs(ca / na - cb / nb) END), NULL, max(xa / ta), max(xb / tb)
FROM (SELECT v, sum(a) OVER (ORDER BY v NULLS LAST) AS ca, sum(b) OVER (ORDER BY v NULLS LAST) AS cb, sum(a) OVER () AS ta, sum(b) OVER () AS tb,
             sum(CASE WHEN v IS NOT NULL THEN a END) OVER () AS na, sum(CASE WHEN v IS NOT NULL THEN b END) OVER () AS nb,
             coalesce(sum(CASE WHEN v IS NULL THEN a END) OVER (), 0) AS xa, coalesce(sum(CASE WHEN v IS NULL THEN b END) OVER (), 0) AS xb
      FROM (SELECT {value} AS v, count(*) FILTER (WHERE source = 'train') AS a, count(*) FILTER (WHERE source = 'test') AS b FROM ads GROUP BY 1))"""
    columns = ", ".join([*DRIFT_CATEGORIES, "city", *DRIFT_NUMBERS, "activation_date", "title", "description"])
    parts = [category.format(name=n, value=v) for n, v in values.items()] + [number.format(name=n, value=v) for n, v in numbers.items()]
    return (f"WITH ads AS (SELECT 'train' AS source, {columns} FROM train_ads UNION ALL SELECT 'test', {columns} FROM test_ads)\n"
            + "\nUNION ALL\n".join(parts))


TRAIN_TEST_DRIFT_SQL = _drift_sql()
