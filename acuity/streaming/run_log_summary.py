"""Headline run figures kept current while lines are appended to the run log.

Each micro-batch of new lines is reduced to a small partial (the number of
cv runs, the best score and the batch's last two runs in run order) and
merged with the previous summary, which is one row. Runs are ordered by
time (local, no zone), then score, spread and status, ascending with NULLs
first, so the result does not depend on the order lines arrive in. Summaries
are written per batch id, so a replayed batch rewrites its own summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.operators.runs import CV_RUN, ascending_nulls_first, parse_run_time
from acuity.session import with_one_row, work_path
from acuity.streaming.sources import read_parquet_stream, run_to_end, write_batch

RUN_FIELDS = ["ts", "cv_score", "cv_std", "status"]
SUMMARY_SCHEMA = ("n_runs bigint, best_score double, "
                  "last_runs array<struct<ts: timestamp_ntz, cv_score: double, cv_std: double, "
                  "status: string>>")


def _order_desc():
    return [F.col(c).desc_nulls_last() for c in RUN_FIELDS]


def _last_two(runs: DataFrame) -> DataFrame:
    """The last two runs in run order (a distributed top-2)."""
    return runs.orderBy(*_order_desc()).limit(2)


def merge_summary(prev: DataFrame, runs: DataFrame) -> DataFrame:
    """Fold one batch of runs into the previous one-row summary."""
    stats = runs.agg(F.count(F.lit(1)).cast("long").alias("n"), F.max("cv_score").alias("b"))
    prev_last = prev.select(F.explode("last_runs").alias("r")).select("r.*")
    last = _last_two(prev_last.unionByName(_last_two(runs.select(*RUN_FIELDS))))
    last_arr = last.agg(F.collect_list(F.struct(*RUN_FIELDS)).alias("last_runs"))
    prev_stats = prev.agg(F.coalesce(F.sum("n_runs"), F.lit(0)).alias("pn"),
                          F.max("best_score").alias("pb"))
    return (with_one_row(with_one_row(prev_stats, stats), last_arr)
            .select((F.col("pn") + F.col("n")).cast("long").alias("n_runs"),
                    F.greatest("pb", "b").alias("best_score"), "last_runs"))


def summary_figures(summary: DataFrame) -> DataFrame:
    """``(n_runs, best_score, latest_score, delta)`` from a summary row."""
    ordered = summary.select("n_runs", "best_score",
                             F.array_sort("last_runs", ascending_nulls_first(RUN_FIELDS)).alias("l"))
    n = F.size("l")
    latest = F.when(n >= 1, F.element_at("l", -1)["cv_score"])
    prev = F.when(n >= 2, F.element_at("l", -2)["cv_score"])
    return ordered.select("n_runs", "best_score", latest.alias("latest_score"),
                          (latest - prev).alias("delta"))


def start_summary(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True):
    """Start the streaming summary of run-log lines from ``source``."""
    def update(batch: DataFrame, batch_id: int) -> None:
        runs = (batch.where(F.col("type") == CV_RUN)
                .select(parse_run_time("timestamp").alias("ts"), "cv_score", "cv_std", "status"))
        prev = latest_summary(spark, out_dir, before=batch_id)
        write_batch(merge_summary(prev, runs), f"{out_dir}/summaries", batch_id)

    writer = (source.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(update))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_summary(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The newest complete summary row (optionally of a batch before ``before``).

    Only folder names are listed; a single one-row summary is read, so the
    cost does not grow with the number of batches already processed.
    """
    empty = spark.createDataFrame([(0, None, [])], SUMMARY_SCHEMA)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/summaries")
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return empty
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("batch_id=") and fs.exists(done):
            b = int(name.split("=", 1)[1])
            if before is None or b < before:
                ids.append(b)
    if not ids:
        return empty
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{out_dir}/summaries/batch_id={max(ids)}")


def run_log_stream_summary(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Stream the run log of ``data_dir`` and return the current figures."""
    out = output_dir or work_path(spark, "run-log-summary")
    source = read_parquet_stream(spark, f"{data_dir.rstrip('/')}/experiment_log.parquet")
    run_to_end(start_summary(spark, source, out, f"{out}/checkpoint"))
    return summary_figures(latest_summary(spark, out))


RUN_LOG_STREAM_SUMMARY_SQL = """
WITH runs AS (
  SELECT try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AS ts, cv_score, cv_std, status
  FROM experiment_log WHERE type = 'cv_run'),
o AS (SELECT *, row_number() OVER (ORDER BY ts DESC NULLS LAST, cv_score DESC NULLS LAST,
             cv_std DESC NULLS LAST, status DESC NULLS LAST) AS rk FROM runs)
SELECT (SELECT count(*) FROM runs) AS n_runs, (SELECT max(cv_score) FROM runs) AS best_score,
       (SELECT cv_score FROM o WHERE rk = 1) AS latest_score,
       (SELECT cv_score FROM o WHERE rk = 1) - (SELECT cv_score FROM o WHERE rk = 2) AS delta
"""
