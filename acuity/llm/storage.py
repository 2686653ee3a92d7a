"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from acuity.session import work_path

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def saved(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """``df``, written to the shared work folder and read back.

    Later steps start from the files, also after executors are lost, so the
    shuffle files of the steps before are removed once the write ends.
    ``batch_bytes`` limits the Arrow batches that Python functions of ``df``
    receive, for tables whose single rows are large.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    wanted = {_CLEAN_UP: "true"} | ({_BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.parquet(path)
