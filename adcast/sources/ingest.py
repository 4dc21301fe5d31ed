"""Ingestion: read the ad tables with fixed schemas, validate rows, quarantine
rejects with a reason, and store one listing table tagged by source.

Both outputs are written with overwrite semantics in a single job each, so a
rerun after an interrupted run replaces the earlier output instead of adding
to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.sources.tables import LISTING_SCHEMA, read_table, union_tagged

AD_SOURCES = {"train": "train_ads", "test": "test_ads", "active": "active_ads"}


def rejection_reason() -> Column:
    """The first failed rule of a listing row, or null when the row is valid."""
    return (F.when(F.col("item_id").isNull(), F.lit("missing item_id"))
            .when(F.col("user_id").isNull(), F.lit("missing user_id"))
            .when(F.col("activation_date").isNull(), F.lit("missing activation_date"))
            .when(F.col("price") < 0, F.lit("negative price"))
            .when((F.col("deal_probability") < 0) | (F.col("deal_probability") > 1),
                  F.lit("deal_probability outside [0, 1]")))


def tagged_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Train, test and active ads in one table with the listing schema and a source tag."""
    parts = {tag: read_table(spark, tables, name) for tag, name in AD_SOURCES.items()}
    out = union_tagged(parts)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA.fields])


def ingest(spark: SparkSession, tables: str, listing_path: str, quarantine_path: str) -> DataFrame:
    """Validate and write the listing table and the quarantine; return the written listing table.

    The validated rows are computed once: the tagged table is written with its
    reason column, and both outputs are filtered from that single write.
    """
    checked = tagged_listings(spark, tables).withColumn("reason", rejection_reason())
    staged = quarantine_path.rstrip("/") + "_staged"
    checked.write.mode("overwrite").parquet(staged)
    staged_df = spark.read.parquet(staged)
    staged_df.where(F.col("reason").isNull()).select(*LISTING_SCHEMA.fieldNames()) \
        .write.mode("overwrite").parquet(listing_path)
    staged_df.where(F.col("reason").isNotNull()).select(*LISTING_SCHEMA.fieldNames(), "reason") \
        .write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(LISTING_SCHEMA).parquet(listing_path)
