"""The run log: one JSON object per line, appended by each evaluation run.

Fields: ``timestamp`` (ISO local time, second precision), ``cv_score``,
``cv_std``, ``fold_scores`` (array), ``type`` and ``status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, DoubleType, StringType, StructField, StructType)

RUN_LOG_SCHEMA = StructType([
    StructField("timestamp", StringType()),
    StructField("cv_score", DoubleType()),
    StructField("cv_std", DoubleType()),
    StructField("fold_scores", ArrayType(DoubleType())),
    StructField("type", StringType()),
    StructField("status", StringType()),
])


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines run logs; a missing path is a log with no runs.

    Blank lines are skipped; malformed lines fail the read.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).option("mode", "FAILFAST").json(path)


def append_run_record(record: DataFrame, path: str) -> None:
    """Append records to the run log folder as JSON lines."""
    record.select(*[f.name for f in RUN_LOG_SCHEMA.fields]).coalesce(1) \
        .write.mode("append").json(path)
