"""Deal-probability model jobs: boosted trees on ad features, cross-validated
rounds, logistic-link trees, ridge on sparse text, a ridge-to-trees stack,
trees with sparse text, a four-variant linear ensemble, feature importance,
feature selection and batch scoring with a saved model.

Fitted models, encodings and reports are written under the session's table
folder, keyed by the tables folder they were fitted on.
"""

from __future__ import annotations

import statistics
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcast.functions.scalars import clip
from adcast.operators import models as ml
from adcast.operators.boosting import LOGISTIC, boost_until_best
from adcast.operators.encoding import apply_label_codes, fit_label_codes
from adcast.operators.fold_means import apply_fold_means, fit_fold_means
from adcast.operators.splits import assign_folds, hash_fold, random_split
from adcast.operators.vectors import indexed_terms, sparse_vectors
from adcast.plans.corpus import COMMONEST_TERMS, EVERY_TERM, Vocabulary, description_tfidf
from adcast.session import materialize, table_path
from adcast.sources.tables import labelled_and_unlabelled
from adcast.sources.writers import write_submission

TARGET = "deal_probability"
SEED = 2018
HOLDOUT = 0.10
CATEGORICAL = ["category_name", "parent_category_name", "region", "city", "user_type",
               "param_1", "param_2", "param_3", "image_top_1"]
NUMERIC = ["price", "item_seq_number", "weekday", "title_len", "description_len"]
FOLDS = 5
RIDGE_ALPHA = 30.0


def model_dir(spark: SparkSession, name: str, tables: str) -> str:
    """Where a job's fitted artefacts for one tables folder live."""
    return table_path(spark, name, tables)


def deal_ads(spark: SparkSession, tables: str) -> DataFrame:
    return labelled_and_unlabelled(spark, tables, ["item_id", *CATEGORICAL, "price", "item_seq_number",
                                                   "activation_date", "title", "description", TARGET])


def deal_features(ads: DataFrame, means: DataFrame, left_out: int | None = None, carry: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Per ad: categories as out-of-fold mean targets (see ``fold_means``) and numeric features in one vector.

    ``ads`` has a ``fold``, null where the ad's own target is not in ``means``.
    Missing price is -1; text lengths of a missing text are 0. Returns the frame,
    with the columns to ``carry``, and the feature names in vector order.
    """
    kept = [c for c in ("item_id", "source", "fold", "is_valid", TARGET, *carry) if c in ads.columns]
    cols = [f"{c}_mean" for c in CATEGORICAL]
    num = [F.coalesce(F.col("price"), F.lit(-1.0)).alias("price"),
           F.col("item_seq_number").cast("double").alias("item_seq_number"),
           F.weekday("activation_date").cast("double").alias("weekday"),
           F.coalesce(F.length("title"), F.lit(0)).cast("double").alias("title_len"),
           F.coalesce(F.length("description"), F.lit(0)).cast("double").alias("description_len")]
    # Texts stay out of the joins.
    slim = ads.select(*kept, *CATEGORICAL, *num)
    coded = apply_fold_means(slim, means, CATEGORICAL, left_out=left_out).drop(*CATEGORICAL)
    return ml.assemble(coded, [*cols, *NUMERIC]), [*CATEGORICAL, *NUMERIC]


def _holdout(spark: SparkSession, train: DataFrame) -> DataFrame:
    split = random_split(train.select("item_id"), "item_id", HOLDOUT, SEED, spark)
    return train.join(split, "item_id").withColumn("is_valid", F.col("split") == "valid").drop("split")


def prepare_deal_features(spark: SparkSession, ads: DataFrame, means_path: str):
    """Rows of source 'train' with ``is_valid``, all others and feature names; category means come from the rows that are fitted on."""
    train = _holdout(spark, ads.where(F.col("source") == "train"))
    train = train.withColumn("fold", F.when(~F.col("is_valid"), hash_fold(F.col("item_id"), FOLDS, SEED)))
    means = save_table_at(fit_fold_means(train.where(~F.col("is_valid")), CATEGORICAL, TARGET, "fold", FOLDS), spark, means_path)
    test = ads.where(F.col("source") != "train").withColumns({"is_valid": F.lit(False), "fold": F.lit(None).cast("int")})
    every = train.select(test.columns).unionByName(test)
    feats, names = deal_features(every, means)
    feats = materialize(feats, spark, "deal-features")
    return feats.where(F.col("source") == "train"), feats.where(F.col("source") != "train"), names


def save_table_at(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def save_report(spark: SparkSession, name: str, tables: str, values: dict[str, float]) -> None:
    rows = [(k, float(v)) for k, v in values.items()]
    save_table_at(spark.createDataFrame(rows, "metric string, value double"), spark,
                  model_dir(spark, name, tables) + "/report")


def _fit_deal_model(spark: SparkSession, tables: str, name: str = "boosted_deal_model", params=None):
    base = model_dir(spark, name, tables)
    train, test, names = prepare_deal_features(spark, deal_ads(spark, tables), base + "/category_means")
    model, best, _ = ml.fit_gbt(train, TARGET, "is_valid", params=params)
    valid = train.where("is_valid")
    hold = ml.rmse(model.transform(valid), TARGET)
    const = ml.constant_rmse(train.where(~F.col("is_valid")), valid, TARGET)
    return model, train, test, names, {"holdout_rmse": hold, "constant_rmse": const, "best_round": best}


def boosted_deal_model(spark: SparkSession, tables: str) -> DataFrame:
    """Boosted trees on ad features with a 10% hold-out choosing the round; clipped test scores.

    Saves the model and its category means, a report of hold-out RMSE, the
    constant-mean RMSE and the chosen round, and a two-column submission.
    """
    model, _, test, _, report = _fit_deal_model(spark, tables)
    base = model_dir(spark, "boosted_deal_model", tables)
    model.write().overwrite().save(base + "/model")
    save_report(spark, "boosted_deal_model", tables, report)
    out = save_table_at(model.transform(test).select("item_id", clip(F.col("prediction")).alias(TARGET)),
                        spark, base + "/scores")
    write_submission(out, base + "/submission")
    return out


def _exists(spark: SparkSession, path: str) -> bool:
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(context._jsc.hadoopConfiguration()).exists(folder)


def score_saved_model(spark: SparkSession, tables: str) -> DataFrame:
    """Score test ads with the saved deal model and its saved category means; it is fitted first if there is none."""
    base = model_dir(spark, "boosted_deal_model", tables)
    if not _exists(spark, base + "/model"):
        boosted_deal_model(spark, tables)
    model = GBTRegressionModel.load(base + "/model")
    ads = deal_ads(spark, tables).where(F.col("source") == "test").withColumn("fold", F.lit(None).cast("int"))
    feats, _ = deal_features(ads, spark.read.parquet(base + "/category_means"))
    out = save_table_at(model.transform(feats).select("item_id", clip(F.col("prediction")).alias(TARGET)), spark, base + "/rescored")
    write_submission(out, base + "/rescored_submission")
    return out


def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Features of the fitted deal model ranked by total gain and by split count."""
    model, _, _, names, _ = _fit_deal_model(spark, tables)
    stats = ml.tree_split_stats(model, len(names))
    rows = [(names[i], g, s) for i, g, s in stats]
    df = spark.createDataFrame(rows, "feature string, gain double, splits int")
    return df.select("feature", "gain", "splits",
                     F.row_number().over(Window.orderBy(F.col("gain").desc(), "feature")).cast("int").alias("gain_rank"),
                     F.row_number().over(Window.orderBy(F.col("splits").desc(), "feature")).cast("int").alias("split_rank"))


def select_and_refit(spark: SparkSession, tables: str) -> DataFrame:
    """Refit the deal model on the features the first model split on; clipped test scores and kept count."""
    model, train, test, names, first = _fit_deal_model(spark, tables)
    kept = [i for i, _, s in ml.tree_split_stats(model, len(names)) if s > 0]
    base = model_dir(spark, "select_and_refit", tables)
    save_table_at(spark.createDataFrame([(names[i], i) for i in kept], "feature string, index int"), spark,
                  base + "/kept_features")
    slicer = VectorSlicer(inputCol="features", outputCol="kept", indices=kept)
    model2, _, _ = ml.fit_gbt(slicer.transform(train), TARGET, "is_valid", features="kept")
    hold2 = ml.rmse(model2.transform(slicer.transform(train.where("is_valid"))), TARGET)
    save_report(spark, "select_and_refit", tables, {"first_holdout_rmse": first["holdout_rmse"],
                                                "refit_holdout_rmse": hold2, "n_features": len(kept)})
    return model2.transform(slicer.transform(test)).select(
        "item_id", clip(F.col("prediction")).alias(TARGET), F.lit(len(kept)).cast("int").alias("n_features"))


def fit_logistic(train: DataFrame) -> tuple[GBTClassificationModel, int]:
    """Boosted trees with logistic loss (cross-entropy) on the fractional target, and their number of rounds."""
    clf, best, _ = ml.fit_gbt(train, TARGET, "is_valid", loss=LOGISTIC)
    return clf, best


def deal_chance() -> Column:
    """What a logistic model predicts for a row that it has transformed."""
    return vector_to_array(F.col("probability"))[1]


def logistic_link_model(spark: SparkSession, tables: str) -> DataFrame:
    """Boosted trees with logistic loss on the fractional target; test scores strictly inside (0, 1)."""
    train, test, _ = prepare_deal_features(spark, deal_ads(spark, tables), model_dir(spark, "logistic_link_model", tables) + "/category_means")
    clf, best = fit_logistic(train)
    valid = clf.transform(train.where("is_valid")).withColumn("p", deal_chance())
    save_report(spark, "logistic_link_model", tables, {
        "holdout_rmse": ml.rmse(valid, TARGET, "p"),
        "constant_rmse": ml.constant_rmse(train.where(~F.col("is_valid")), train.where("is_valid"), TARGET),
        "best_round": best})
    return clf.transform(test).select("item_id", deal_chance().alias(TARGET))


CV_PATIENCE = 50


def boosted_cv_rounds(spark: SparkSession, tables: str) -> DataFrame:
    """Five-fold RMSE per boosting round (mean and population sd), the best round flagged,
    then a refit on all train ads at the best round, saved.

    A fold's model sees no target of that fold, not even within the category means.
    """
    train = deal_ads(spark, tables).where(F.col("source") == "train")
    train = train.join(assign_folds(train.select("item_id"), "item_id", FOLDS, SEED, spark), "item_id")
    train = materialize(train, spark, "cv-ads")
    base = model_dir(spark, "boosted_cv_rounds", tables)
    means = save_table_at(fit_fold_means(train, CATEGORICAL, TARGET, "fold", FOLDS), spark, base + "/category_means")

    def features(left_out: int | None) -> DataFrame:
        return deal_features(train, means, left_out)[0].select("features", TARGET, "fold")

    best, curve = boost_until_best([ml.boosting(features(f), TARGET, F.col("fold") == f) for f in range(FOLDS)], CV_PATIENCE)
    final = ml.boosting(features(None), TARGET)
    final.grow(best)
    final.model().write().overwrite().save(base + "/model")
    rows = [(r, statistics.fmean(errors), statistics.pstdev(errors), r == best) for r, errors in enumerate(curve, 1)]
    return spark.createDataFrame(rows, "round int, mean_rmse double, sd_rmse double, best boolean")


def text_entries(spark: SparkSession, tables: str, fields: list[str], onehot: list[str], save_to: str | None = None,
                  rules: Vocabulary = Vocabulary()) -> tuple[DataFrame, int]:
    """((item_id, index, value), size): TF-IDF blocks of several text fields plus one-hot categories.

    Each field has its own vocabulary by ``rules``, written under ``save_to``
    with document frequencies and idf for later scoring.
    """
    ads = labelled_and_unlabelled(spark, tables, ["item_id", *onehot])
    entries, offset = [], 0
    for field in fields:
        weights, vocab = description_tfidf(spark, tables, field, rules)
        if save_to:
            vocab = save_table_at(vocab, spark, f"{save_to}/vocabulary_{field}")
        indexed, n_terms = indexed_terms(weights, vocab)
        entries.append(indexed.select("item_id", (F.col("index") + offset).alias("index"), F.col("weight").alias("value")))
        offset += n_terms
    for c in onehot:
        codes = fit_label_codes(ads, [c])
        coded = apply_label_codes(ads.select("item_id", c), codes, [c]).where(F.col(f"{c}_code").isNotNull())
        entries.append(coded.select("item_id", (F.col(f"{c}_code") + offset).alias("index"), F.lit(1.0).alias("value")))
        offset += codes.count()
    return materialize(reduce(DataFrame.unionByName, entries), spark, "text-entries"), offset


def text_vectors(spark: SparkSession, tables: str, entries: DataFrame, size: int, out: str = "text") -> DataFrame:
    return sparse_vectors(entries, labelled_and_unlabelled(spark, tables, ["item_id"]), "item_id", "index", "value", size, spark, out=out)


def _labelled(spark: SparkSession, tables: str, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    ads = labelled_and_unlabelled(spark, tables, ["item_id", TARGET])
    data = materialize(vectors.join(ads, "item_id"), spark, "labelled-vectors")
    train = materialize(_holdout(spark, data.where(F.col("source") == "train")), spark, "held-out-vectors")
    return train, data.where(F.col("source") == "test")


def ridge_text_model(spark: SparkSession, tables: str) -> DataFrame:
    """Ridge (penalty 30, free intercept) on description TF-IDF; raw test predictions; model saved.

    The report comes from a fit without the hold-out; the saved model and the
    predictions from a fit on all train ads.
    """
    train, test = _labelled(spark, tables, text_vectors(spark, tables, *text_entries(spark, tables, ["description"], [])))
    fit_rows, valid = train.where(~F.col("is_valid")), train.where("is_valid")
    save_report(spark, "ridge_text_model", tables, {
        "holdout_rmse": ml.rmse(ml.fit_ridge(fit_rows, TARGET, RIDGE_ALPHA, "text").transform(valid), TARGET),
        "constant_rmse": ml.constant_rmse(fit_rows, valid, TARGET)})
    model = ml.fit_ridge(train, TARGET, RIDGE_ALPHA, "text")
    model.write().overwrite().save(model_dir(spark, "ridge_text_model", tables) + "/model")
    return model.transform(test).select("item_id", F.col("prediction").alias(TARGET))


def variant_ensemble(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of squared-loss and Huber (delta 1) ridge fits on raw and binarised sparse features.

    Features: description TF-IDF plus one-hot category and region; binarised,
    every non-zero entry is 1. Reports each variant's and the mean's hold-out
    RMSE; the predictions come from fits on all train ads.
    """
    entries, size = text_entries(spark, tables, ["description"], ["category_name", "region"])
    ones = entries.where("value != 0").withColumn("value", F.lit(1.0))
    both = text_vectors(spark, tables, entries, size).join(text_vectors(spark, tables, ones, size, "binary"), "item_id")
    train, test = _labelled(spark, tables, both)

    def scored(rows: DataFrame, frame: DataFrame) -> DataFrame:
        names = []
        for view in ("text", "binary"):
            squared = ml.fit_ridge(rows, TARGET, RIDGE_ALPHA, features=view)
            for loss, model in (("squared", squared), ("huber", ml.fit_huber(rows, TARGET, RIDGE_ALPHA, features=view, squared=squared))):
                names.append(f"{loss}_{view}")
                frame = model.setPredictionCol(names[-1]).transform(frame)
        return frame.select("item_id", TARGET, *names, (sum(F.col(n) for n in names) / len(names)).alias("mean"))

    held = scored(train.where(~F.col("is_valid")), train.where("is_valid"))
    save_report(spark, "variant_ensemble", tables, {k: ml.rmse(held, TARGET, k) for k in held.columns[2:]})
    return scored(train, test).select("item_id", clip(F.col("mean")).alias(TARGET))


STACK_TREES = {"maxDepth": 3, "stepSize": 0.05}


def ridge_oof_stack(spark: SparkSession, tables: str) -> DataFrame:
    """Out-of-fold ridge scores from sparse text and one-hot categories feed boosted trees.

    First level: ridge (penalty 30) per fold on title and description TF-IDF
    (own vocabularies of all their terms) and one-hot category, parent, region and seller type.
    Second level: trees on the out-of-fold score, price, sequence number and text
    lengths, as many as five-fold validation finds best. Writes the first-level
    scores and a report of both levels' 5-fold RMSE; returns clipped second-level
    test scores.
    """
    base = model_dir(spark, "ridge_oof_stack", tables)
    entries, _ = text_entries(spark, tables, ["title", "description"], ["category_name", "parent_category_name", "region", "user_type"], base, EVERY_TERM)
    entries, size, weights = ml.without_own_features(entries, RIDGE_ALPHA)
    vecs = text_vectors(spark, tables, entries, size).join(weights, "item_id", "left").fillna(1.0, ["weight"])
    ads = labelled_and_unlabelled(spark, tables, ["item_id", TARGET, "price", "item_seq_number", "title", "description"])
    data = vecs.join(ads, "item_id")
    train = data.where(F.col("source") == "train")
    folds = assign_folds(train.select("item_id"), "item_id", FOLDS, SEED, spark)
    train = materialize(train.join(folds, "item_id"), spark, "stack-train")
    test = data.where(F.col("source") == "test")
    oof_tr, oof_te = ml.out_of_fold(lambda rows: ml.fit_ridge(rows, TARGET, RIDGE_ALPHA, "text", "weight"), train, test, "fold", FOLDS)
    first = save_table_at(oof_tr.withColumn("source", F.lit("train"))
                          .unionByName(oof_te.withColumn("source", F.lit("test"))), spark, base + "/first_level")

    def second(frame: DataFrame, source: str) -> DataFrame:
        f = frame.join(first.where(F.col("source") == source).drop("source"), "item_id").select(
            "item_id", TARGET, *(["fold"] if "fold" in frame.columns else []), "oof",
            F.coalesce(F.col("price"), F.lit(-1.0)).alias("price_f"),
            F.col("item_seq_number").cast("double").alias("seq"),
            F.coalesce(F.length("title"), F.lit(0)).cast("double").alias("title_len"),
            F.coalesce(F.length("description"), F.lit(0)).cast("double").alias("description_len"))
        return materialize(ml.assemble(f, ["oof", "price_f", "seq", "title_len", "description_len"], "stack_features"), spark, "stack-features")

    tr2, te2 = second(train, "train"), second(test, "test")
    best, curve = boost_until_best([ml.boosting(tr2, TARGET, F.col("fold") == f, "stack_features", STACK_TREES) for f in range(FOLDS)], patience=10)
    save_report(spark, "ridge_oof_stack", tables, {
        "first_level_rmse": ml.rmse(tr2, TARGET, "oof"), "second_level_rmse": statistics.fmean(curve[best - 1]),
        "constant_rmse": tr2.agg(F.stddev_pop(TARGET)).first()[0], "rounds": best})
    final = ml.boosting(tr2, TARGET, None, "stack_features", STACK_TREES)
    final.grow(best)
    out = save_table_at(final.model().transform(te2).select("item_id", clip(F.col("prediction")).alias(TARGET)), spark, base + "/scores")
    write_submission(out, base + "/submission")
    return out


def text_tree_deal_model(spark: SparkSession, tables: str) -> DataFrame:
    """Boosted trees on one-hot categories, log price, sequence number and the TF-IDF of title, description
    and joined parameters (own vocabularies of the commonest terms, saved); hold-out round choice; clipped test scores.

    Trees can't split on a missing value, so a missing price is the lowest log
    price and has a flag of its own.
    """
    base = model_dir(spark, "text_tree_deal_model", tables)
    cats = ["category_name", "parent_category_name", "region", "user_type", "param_1", "param_2", "param_3"]
    vecs = text_vectors(spark, tables, *text_entries(spark, tables, ["title", "description", "params"], cats, base, COMMONEST_TERMS))
    ads = labelled_and_unlabelled(spark, tables, ["item_id", TARGET, "price", "item_seq_number"])
    data = vecs.join(ads, "item_id").select(
        "item_id", "source", TARGET, "text", F.col("price").isNull().cast("double").alias("no_price"),
        F.coalesce(F.log1p("price"), F.lit(-1.0)).alias("log_price"),
        F.col("item_seq_number").cast("double").alias("seq"))
    data = materialize(ml.assemble(data, ["no_price", "log_price", "seq", "text"]), spark, "text-tree")
    train = materialize(_holdout(spark, data.where(F.col("source") == "train")), spark, "text-tree-train")
    test = data.where(F.col("source") == "test")
    model, best, _ = ml.fit_gbt(train, TARGET, "is_valid", params={"maxBins": 16})
    valid = train.where("is_valid")
    model.write().overwrite().save(base + "/model")
    save_report(spark, "text_tree_deal_model", tables, {
        "holdout_rmse": ml.rmse(model.transform(valid), TARGET),
        "constant_rmse": ml.constant_rmse(train.where(~F.col("is_valid")), valid, TARGET),
        "best_round": best})
    out = save_table_at(model.transform(test).select("item_id", clip(F.col("prediction")).alias(TARGET)),
                        spark, base + "/scores")
    write_submission(out, base + "/submission")
    return out


def model_report(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """The metrics a model job wrote for a tables folder."""
    return spark.read.parquet(model_dir(spark, name, tables) + "/report")
