"""Score ads as their files arrive, with a deal model saved by the batch job.

A file-source stream reads new Parquet files of ads (test-ad schema); each
micro-batch is turned into the same features the model was trained on, using
the saved category means, and scored. Each batch is written to its own
``batch=<id>`` folder with overwrite, so a batch replayed after a failure
replaces its earlier output instead of duplicating it; the checkpoint records
which files were consumed.
"""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adcast.functions.scalars import clip
from adcast.plans.models import deal_features
from adcast.sources.tables import SCHEMAS


def score_arriving_ads(spark: SparkSession, source_dir: str, model_dir: str, out_dir: str,
                       checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start a stream that scores every new ads file in ``source_dir`` into ``out_dir``.

    ``model_dir`` is a folder written by ``boosted_deal_model`` (``model`` and
    ``category_means``). With ``once`` the stream processes the files present now and
    stops (``availableNow``); otherwise it keeps polling.
    """
    model = GBTRegressionModel.load(model_dir.rstrip("/") + "/model")
    means = spark.read.parquet(model_dir.rstrip("/") + "/category_means")
    stream = spark.readStream.schema(SCHEMAS["test_ads"]).parquet(source_dir)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        feats, _ = deal_features(batch.withColumn("fold", F.lit(None).cast("int")), means)
        (model.transform(feats)
         .select("item_id", clip(F.col("prediction")).alias("deal_probability"))
         .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
