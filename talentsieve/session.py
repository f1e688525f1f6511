"""Spark session settings and shared scratch locations.

Jobs write intermediate tables and their outputs under the folder that the
cluster names in ``spark.checkpoint.dir``. A session without that setting
gets a private folder only when it runs in local mode (tests, laptops); on
a cluster the setting must point at shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs rely on: UTC date arithmetic, adaptive execution (runtime
# broadcast of small join sides, partition coalescing and skew splitting),
# Arrow batches for the few Python steps, and streaming state on disk rather than
# in the heap, as it holds a record for each candidate.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "talentsieve") -> SparkSession:
    """A local session with the settings above, for tests and single machines."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by the session, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    try:
        value = spark.conf.get(CHECKPOINT_KEY)
    except Exception:
        value = None
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return spark.sparkContext.getCheckpointDir() or found
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="talentsieve-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder for one run's output."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/talentsieve-out/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared checkpoint folder and reading it back.

    Used where one expensive intermediate feeds several outputs, so that the
    outputs do not recompute it and a lost executor re-reads the table rather
    than the whole plan. Unlike an RDD checkpoint of an unpersisted plan, the
    plan runs once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
