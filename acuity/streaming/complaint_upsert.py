"""One current complaint per patient, kept up to date from a record stream.

Records can repeat exactly, arrive days late and be corrected later. The
current record of a patient is the one recorded last; ties go to the
smallest text (NULL last), then the smallest entry channel. Exact repeats
count once. The state - one merged row per patient, and the set of distinct
rows seen - lives in Spark's state store and is checkpointed, so the result
does not depend on arrival order or restarts.

Each micro-batch emits the patients whose row changed (update mode); the
batch is written as a keyed delta. The current table is the latest delta of
each patient. Every ``compact_every`` batches the current table is written
as a snapshot, so reading it touches one snapshot plus the deltas after it
rather than every delta ever written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.config import ID_COL, RECORDED_AT_COL, TEXT_COL
from acuity.session import work_path
from acuity.streaming.sources import read_batches, read_parquet_stream, run_to_end, write_batch

CHANNEL_COL = "entry_channel"
TABLE_SCHEMA = (f"{ID_COL} string, {TEXT_COL} string, {RECORDED_AT_COL} timestamp, "
                f"{CHANNEL_COL} string, n_records bigint")


def current_record_key():
    """Struct whose minimum is the current record: latest, then smallest text
    (NULL last), then smallest channel (NULL last)."""
    return F.struct(
        F.coalesce(-F.unix_micros(F.col(RECORDED_AT_COL)), F.lit(2**63 - 1)).alias("neg_micros"),
        F.col(TEXT_COL).isNull().alias("text_null"), F.col(TEXT_COL).alias("text"),
        F.col(CHANNEL_COL).isNull().alias("channel_null"), F.col(CHANNEL_COL).alias("channel"),
        F.col(RECORDED_AT_COL).alias("recorded_at"))


def merged_records(records: DataFrame) -> DataFrame:
    """Per patient: the current record and the number of distinct rows.

    Works on a stream (state store) or a static frame (one aggregation).
    """
    distinct = records.select(ID_COL, TEXT_COL, RECORDED_AT_COL, CHANNEL_COL).dropDuplicates()
    agg = distinct.groupBy(ID_COL).agg(F.min(current_record_key()).alias("best"),
                                       F.count(F.lit(1)).alias("n_records"))
    return agg.select(ID_COL, F.col("best.text").alias(TEXT_COL),
                      F.col("best.recorded_at").alias(RECORDED_AT_COL),
                      F.col("best.channel").alias(CHANNEL_COL),
                      F.col("n_records").cast("long"))


def start_upsert(spark: SparkSession, source: DataFrame, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True, compact_every: int = 20):
    """Start the streaming upsert of ``source`` records into ``table_dir``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{table_dir}/deltas", batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            snapshot = read_current(spark, table_dir, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{table_dir}/snapshots/upto={batch_id}")

    writer = (merged_records(source).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(upsert))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest_snapshot(spark: SparkSession, table_dir: str, upto: int | None) -> int | None:
    """Batch id of the newest complete snapshot at or before ``upto``."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/snapshots")
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("upto=") and fs.exists(done):
            b = int(name.split("=", 1)[1])
            if upto is None or b < upto:
                ids.append(b)
    return max(ids) if ids else None


def read_current(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """The keyed table: each patient's row from its latest delta.

    Reads the newest snapshot and the deltas written after it; with ``upto``
    the table is as of that batch id.
    """
    deltas = read_batches(spark, f"{table_dir}/deltas", TABLE_SCHEMA)
    if upto is not None:
        deltas = deltas.where(F.col("batch_id") <= upto)
    snap_id = _latest_snapshot(spark, table_dir, upto)
    if snap_id is not None:
        snapshot = (spark.read.parquet(f"{table_dir}/snapshots/upto={snap_id}")
                    .withColumn("batch_id", F.lit(snap_id)))
        deltas = deltas.where(F.col("batch_id") > snap_id).unionByName(snapshot)
    latest = deltas.groupBy(ID_COL).agg(F.max_by(
        F.struct(TEXT_COL, RECORDED_AT_COL, CHANNEL_COL, "n_records"), F.col("batch_id")).alias("r"))
    return latest.select(ID_COL, "r.*")


def complaint_stream_upsert(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Stream the complaint records of ``data_dir`` into a keyed current table.

    Runs every available record through the stream (resuming from the
    checkpoint under ``output_dir`` if there is one) and returns the table.
    """
    out = output_dir or work_path(spark, "complaint-upsert")
    source = read_parquet_stream(spark, f"{data_dir.rstrip('/')}/chief_complaints.parquet")
    run_to_end(start_upsert(spark, source, f"{out}/table", f"{out}/checkpoint"))
    return read_current(spark, f"{out}/table")


COMPLAINT_STREAM_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT patient_id, chief_complaint_raw, recorded_at, entry_channel
           FROM chief_complaints),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY recorded_at DESC,
             chief_complaint_raw ASC NULLS LAST, entry_channel ASC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY patient_id) AS n_records
      FROM d)
SELECT patient_id, chief_complaint_raw, recorded_at, entry_channel, n_records FROM r WHERE rn = 1
"""
