"""Ingestion job: one validated listing table of train, test and active ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcast.session import table_path
from adcast.sources.ingest import ingest
from adcast.sources.tables import LISTING_SCHEMA


def ingest_ads(spark: SparkSession, tables: str) -> DataFrame:
    """Read the three ad tables with fixed schemas, quarantine invalid rows with a reason,
    and write the tagged listing table (a rerun replaces it)."""
    return ingest(spark, tables, table_path(spark, "listings", tables), table_path(spark, "listings_quarantine", tables))


_COLS = ", ".join(LISTING_SCHEMA.fieldNames()[:-1])
INGEST_ADS_SQL = f"""
WITH every AS (
  SELECT {_COLS}, 'train' AS source FROM train_ads
  UNION ALL SELECT {_COLS.replace('image, image_top_1, deal_probability', 'image, image_top_1, NULL')}, 'test' FROM test_ads
  UNION ALL SELECT {_COLS.replace('image, image_top_1, deal_probability', 'NULL, NULL, NULL')}, 'active' FROM active_ads)
SELECT * FROM every
WHERE item_id IS NOT NULL AND user_id IS NOT NULL AND activation_date IS NOT NULL
  AND (price IS NULL OR price >= 0) AND (deal_probability IS NULL OR deal_probability BETWEEN 0 AND 1)
"""
