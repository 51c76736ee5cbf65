"""Continuous ingest of raw requests into a keyed store.

Requests arrive as files in a landing folder. Every micro-batch is
validated; its quarantine, its acknowledgements and the per-key winners of
the batch are written under that batch's id, replacing any earlier attempt
of the same batch. A replayed batch therefore rewrites the same files, and a
restart from the checkpoint resumes with the next batch. The store is
resolved on read: per key the accepted request received last (ties to the
larger request_id) wins, whichever batch it came in, so a late, older
request never overrides a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.operators.upsert import latest_accepted, replace_documents
from souk.operators.validation import RequestSpec, acknowledgements, classify_requests, rejected_requests
from souk.operators.versions import latest_per_key
from souk.sources.sinks import path_exists
from souk.sources.tables import REQUESTS


def read_request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests (request_id, received_at, body) arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def start_request_log(spark: SparkSession, source: str, spec: RequestSpec, store_dir: str, checkpoint_dir: str,
                      value_columns: list[str], available_now: bool = True,
                      max_files_per_trigger: int | None = None, compact_every: int | None = None) -> StreamingQuery:
    """Start ingesting requests of one kind into ``store_dir`` (log, quarantine, acknowledgements).

    With ``compact_every`` the store is compacted after every so many micro-batches, while requests go on arriving.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_requests(batch, spec).persist()
        try:
            _write_batch(rejected_requests(classified), f"{store_dir}/quarantine", batch_id)
            _write_batch(acknowledgements(classified, spec), f"{store_dir}/acknowledgements", batch_id)
            winners = latest_accepted(classified, spec.key, value_columns)
            _write_batch(winners, f"{store_dir}/log", batch_id)
        finally:
            classified.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_request_store(batch.sparkSession, store_dir, spec.key, value_columns)

    writer = (read_request_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def has_batches(spark: SparkSession, path: str) -> bool:
    """True once some batch has written rows; a batch without rows leaves an empty folder."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0


def read_request_log(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """Every batch's winners, with the batch id; None while no request was accepted."""
    path = f"{store_dir}/log"
    if not has_batches(spark, path):
        return None
    return spark.read.parquet(path)


def _latest_compaction(spark: SparkSession, store_dir: str) -> tuple[str, int] | None:
    """The newest complete compacted snapshot of the store and the last batch it covers."""
    path = f"{store_dir}/compacted"
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    covered = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            covered.append(int(name.split("=", 1)[1]))
    if not covered:
        return None
    upto = max(covered)
    return f"{path}/upto={upto}", upto


def _resolve(spark: SparkSession, store_dir: str, key: str, value_columns: list[str],
             last_batch: int | None = None) -> DataFrame | None:
    log = read_request_log(spark, store_dir)
    if log is None:
        return None
    if last_batch is not None:
        log = log.where(F.col("batch_id") <= last_batch)
    columns = [key] + value_columns + ["request_id", "received_at"]
    compaction = _latest_compaction(spark, store_dir)
    if compaction is not None:
        path, upto = compaction
        log = spark.read.parquet(path).select(*columns).unionByName(
            log.where(F.col("batch_id") > upto).select(*columns))
    return latest_per_key(log.select(*columns), key, ["received_at", "request_id"],
                          columns=value_columns + ["request_id", "received_at"])


def current_records(spark: SparkSession, store_dir: str, key: str, value_columns: list[str]) -> DataFrame | None:
    """Per key, the latest accepted request across all batches (with request_id and received_at).

    Reads the newest compacted snapshot, if any, and only the batches after it.
    """
    return _resolve(spark, store_dir, key, value_columns)


def read_latest_snapshot(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The newest complete snapshot alone: one row per key, without the requests stored since."""
    found = _latest_compaction(spark, store_dir)
    return spark.read.parquet(found[0]) if found else None


def compact_request_store(spark: SparkSession, store_dir: str, key: str, value_columns: list[str]) -> int | None:
    """Fold the stored batches into one snapshot of the latest request per key.

    The snapshot is written as a new folder ``compacted/upto=<last batch>``;
    readers use it once it is complete (``_SUCCESS``) and read only later
    batches next to it, so reads stop growing with the number of resends.
    Returns the last batch covered.
    """
    log = read_request_log(spark, store_dir)
    if log is None:
        return None
    # The last stored batch id is one value.
    upto = log.agg(F.max("batch_id")).first()[0]
    target = f"{store_dir}/compacted/upto={upto}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        _resolve(spark, store_dir, key, value_columns, last_batch=upto).write.mode("overwrite").parquet(target)
    return upto


def current_documents(spark: SparkSession, base: DataFrame, store_dir: str, key: str,
                      columns: list[str]) -> DataFrame:
    """The base documents with every streamed replacement applied (update_time = received_at)."""
    fields = [c for c in columns if c not in (key, "update_time")]
    latest = current_records(spark, store_dir, key, fields)
    if latest is None:
        return base.select(*columns)
    docs = latest.select(*[F.col("received_at").alias("update_time") if c == "update_time" else F.col(c)
                           for c in columns])
    return replace_documents(base.select(*columns), docs, key)
