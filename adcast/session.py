"""Session-level helpers: where shared tables and checkpoints live.

Jobs write intermediate and result tables to a folder every executor can reach.
That folder is taken from the session: ``adcast.table.dir`` when set, otherwise a
sub-folder of ``spark.checkpoint.dir``. Nothing here falls back to a local
temporary folder; a session without either setting is a configuration error.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLE_DIR_CONF = "adcast.table.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


RECOMMENDED_CONF = {
    # Re-plan joins and partition counts from measured shuffle sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Split skewed partitions of a join side (a seller holding a large share of the ads).
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    # Target shuffle partition size after coalescing, and input split size of the Parquet scans:
    # a few hundred MB keeps task counts manageable at tens of TB without spilling.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    # Broadcast a join side only when its measured size is below this bound.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the settings the jobs are designed for to a session builder.

    ``shuffle_partitions`` should make a shuffle partition a few hundred MB at
    the target data size (adaptive execution coalesces smaller ones).
    """
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` is read first; a folder given to
    ``SparkContext.setCheckpointDir`` is used when that setting is absent.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def table_dir(spark: SparkSession) -> str:
    """Root folder for tables that jobs write for later jobs."""
    path = spark.conf.get(TABLE_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/adcast-tables"


def table_path(spark: SparkSession, name: str, tables: str) -> str:
    """Stable location of an output table made from the ``tables`` folder (reruns overwrite it)."""
    return f"{table_dir(spark)}/{name}-{hashlib.sha1(tables.encode()).hexdigest()[:10]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location for an intermediate table of one run.

    It lies in a folder of this application's own, which Hadoop removes when the application ends.
    """
    context = spark.sparkContext
    own = f"{checkpoint_dir(spark)}/adcast-scratch/{context.applicationId}"
    folder = context._jvm.org.apache.hadoop.fs.Path(own)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return f"{own}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared location and read it back.

    This cuts the lineage of long plans (a lost executor recomputes from the
    written files, not from the start of the job) and lets several later
    stages reuse one result without recomputation.
    """
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def save_table(df: DataFrame, spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Write ``df`` to its location for the ``tables`` folder, replacing an earlier run, and read it back."""
    path = table_path(spark, name, tables)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
