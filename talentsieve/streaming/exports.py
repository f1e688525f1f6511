"""Incremental screening of profile exports with Structured Streaming.

Export files land in a folder over time. The stream keeps one current record
per candidate in the state store (the same ``max_by`` merge as the batch job,
so a later export wins and a late or repeated row changes nothing) and, in
every micro-batch, screens only the candidates whose current record changed.
Each micro-batch is written under its own ``batch=<id>`` folder; a
candidate's screening result is the one in its highest batch.

The query's checkpoint holds the merge state and the file log. Restarting it
with the same checkpoint resumes after the last committed batch, and a batch
that was written but not committed is written again to the same folder in
overwrite mode, so a lost executor or driver never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talentsieve.operators.screening import screen
from talentsieve.policy import DEFAULT_POLICY, Policy
from talentsieve.schema import CANDIDATE_DDL
from talentsieve.session import scratch_path
from talentsieve.sources.profiles import current_profiles

EXPORT_DDL = f"{CANDIDATE_DDL}, source_file STRING, exported_at TIMESTAMP"


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def export_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of export rows from the Parquet files arriving in ``folder``.

    ``folder`` may also name one Parquet file; the stream then watches the
    file's folder for that name only.
    """
    reader = spark.readStream.schema(EXPORT_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = folder.rstrip("/")
    if "*" not in path and not _is_directory(spark, path):
        parent, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent or ".")
    return reader.parquet(path)


def current_profile_updates(exports: DataFrame) -> DataFrame:
    """The streaming merge: per micro-batch, the new current record of every candidate it touched."""
    return current_profiles(exports)


def start_screening(
    spark: SparkSession,
    export_folder: str,
    out_dir: str,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the incremental screening query; returns the running query.

    ``checkpoint`` must be on storage every node can reach. With
    ``available_now`` the query processes the files present and stops.
    """
    out = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        screen(batch, policy).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    updates = current_profile_updates(export_stream(spark, export_folder, max_files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_screening(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each candidate's screening result from the highest batch that carries it."""
    rows = spark.read.parquet(out_dir)
    latest = rows.groupBy("candidate_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in rows.columns if c not in ("candidate_id", "batch")]),
                 F.col("batch")).alias("r")
    )
    return latest.select("candidate_id", "r.*")


def screen_exports_incrementally(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Run the incremental screening once over the ``profiles`` exports present, then read the result.

    Output and checkpoint go to a fresh folder under the session's shared
    checkpoint folder. The answer equals batch screening of the merged
    current profiles.
    """
    base = scratch_path(spark, "stream-screening")
    query = start_screening(
        spark, f"{tables_dir.rstrip('/')}/profiles.parquet", f"{base}/out", f"{base}/checkpoint",
        policy, available_now=True,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"incremental screening failed: {query.exception()}")
    return latest_screening(spark, f"{base}/out")
