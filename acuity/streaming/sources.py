"""Streaming inputs and outputs shared by the streaming jobs.

Outputs are written per micro-batch into ``batch_id=<n>`` folders with
overwrite, so a batch replayed after a restart replaces its own earlier
output instead of adding to it; the query's checkpoint records which batches
are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a table folder or file.

    The source needs a folder or a glob; a single file becomes a glob that
    matches exactly that file.
    """
    path = path.rstrip("/")
    if _is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """Stream the Parquet files of a table; the schema comes from the table."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output, replacing an earlier try of the batch."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch outputs under ``root`` with their ``batch_id``; empty if none."""
    if not _is_dir(spark, root):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.parquet(root).withColumn("batch_id", F.col("batch_id").cast("int"))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
