"""Run-history reports over the evaluation run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acuity.operators import runs as rn
from acuity.session import work_path
from acuity.sources.run_log import RUN_LOG_SCHEMA
from acuity.sources.tables import RUN_LOG, TriageTables, table_path


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-log table; a missing log is a log with no runs."""
    path = table_path(data_dir, RUN_LOG)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return TriageTables(spark, data_dir).run_log


def run_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run-log line with its timestamp parsed; lines kept as written."""
    return rn.typed_runs(_log(spark, data_dir))


_RUNS_CTE = """
WITH runs AS (
  SELECT try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AS ts, cv_score, cv_std, fold_scores,
         CAST(len(fold_scores) AS INTEGER) AS n_folds, status
  FROM experiment_log WHERE type = 'cv_run'),
numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY ts ASC NULLS FIRST, cv_score ASC NULLS FIRST,
         cv_std ASC NULLS FIRST, n_folds ASC NULLS FIRST, status ASC NULLS FIRST) AS INTEGER) AS run_num
  FROM runs)
"""

RUN_LOG_SCAN_SQL = """
SELECT try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AS ts, cv_score, cv_std, fold_scores, type, status
FROM experiment_log
"""


def cv_runs_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the cross-validation lines of the run log, columns unchanged."""
    return rn.cv_runs(_log(spark, data_dir))


CV_RUNS_FILTER_SQL = "SELECT * FROM experiment_log WHERE type = 'cv_run'"


def run_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation runs numbered from 1 in time order."""
    return rn.numbered_runs(_log(spark, data_dir)).select("run_num", "ts", "cv_score")


RUN_SEQUENCE_SQL = _RUNS_CTE + "SELECT run_num, ts, cv_score FROM numbered"


def best_run_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with a flag for the top score (ties all flagged)."""
    return rn.run_history(_log(spark, data_dir)).select("run_num", "cv_score", "is_best")


BEST_RUN_FLAG_SQL = _RUNS_CTE + """
SELECT run_num, cv_score, coalesce(cv_score = (SELECT max(cv_score) FROM runs), false) AS is_best
FROM numbered
"""


def run_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest run's score, the previous run's, and the change."""
    return rn.run_delta(_log(spark, data_dir))


RUN_DELTA_SQL = _RUNS_CTE + """,
l AS (SELECT cv_score FROM numbered WHERE run_num = (SELECT max(run_num) FROM numbered)),
p AS (SELECT cv_score FROM numbered WHERE run_num = (SELECT max(run_num) FROM numbered) - 1)
SELECT (SELECT cv_score FROM l) AS latest_score, (SELECT cv_score FROM p) AS previous_score,
       (SELECT cv_score FROM l) - (SELECT cv_score FROM p) AS delta
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best score, latest score and number of cross-validation runs."""
    return rn.run_summary(_log(spark, data_dir))


RUN_SUMMARY_SQL = _RUNS_CTE + """
SELECT (SELECT max(cv_score) FROM runs) AS best_score,
       (SELECT cv_score FROM numbered WHERE run_num = (SELECT max(run_num) FROM numbered)) AS latest_score,
       (SELECT count(*) FROM runs) AS n_runs
"""


def latest_run_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's fold scores, one row per fold."""
    return rn.latest_run_folds(_log(spark, data_dir))


LATEST_RUN_FOLDS_SQL = _RUNS_CTE + """,
l AS (SELECT fold_scores FROM numbered WHERE run_num = (SELECT max(run_num) FROM numbered))
SELECT CAST(i AS INTEGER) AS fold_index, 'Fold ' || i AS fold, fold_scores[i] AS score
FROM l, range(1, coalesce(len(fold_scores), 0) + 1) t(i)
"""


def run_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs in time order with number, best-run flag and change from the last."""
    return rn.run_history(_log(spark, data_dir)).select(
        "run_num", "ts", "cv_score", "cv_std", "n_folds", "status", "delta", "is_best")


RUN_HISTORY_REPORT_SQL = _RUNS_CTE + """
SELECT n.run_num, n.ts, n.cv_score, n.cv_std, n.n_folds, n.status,
       n.cv_score - p.cv_score AS delta,
       coalesce(n.cv_score = (SELECT max(cv_score) FROM runs), false) AS is_best
FROM numbered n LEFT JOIN numbered p ON p.run_num = n.run_num - 1
"""


def log_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose stored mean or spread disagrees with their fold scores."""
    return rn.log_consistency(_log(spark, data_dir))


LOG_CONSISTENCY_CHECK_SQL = """
WITH r AS (
  SELECT try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AS ts, type,
         CAST(len(fold_scores) AS INTEGER) AS n_folds, cv_score, cv_std,
         round(list_avg(fold_scores), 6) AS mean_score,
         round(sqrt(list_aggregate(fold_scores, 'var_pop')), 6) AS std_score
  FROM experiment_log WHERE len(fold_scores) >= 1)
SELECT *, coalesce(cv_score IS NOT NULL AND cv_std IS NOT NULL
                   AND abs(cv_score - mean_score) <= 0.0000015
                   AND abs(cv_std - std_score) <= 0.0000015, false) AS consistent
FROM r
"""


def run_decisions(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Settle every pending run as keep or revert, by the best run kept before it.

    The whole log is written anew as JSON lines to ``output_path``, a new folder.
    """
    runs, log = rn.settled_runs(_log(spark, data_dir))
    log.write.option("ignoreNullFields", False).json(output_path or work_path(spark, "settled-run-log"))
    return runs


RUN_DECISIONS_SQL = _RUNS_CTE + """,
judged AS (
  SELECT *, max(cv_score) FILTER (WHERE NOT isnan(cv_score) AND status IN ('keep', 'pending_keep_or_revert'))
              OVER (ORDER BY run_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
  FROM numbered)
SELECT run_num, ts, cv_score, status, best_before,
       CASE WHEN status <> 'pending_keep_or_revert' THEN status
            WHEN cv_score IS NOT NULL AND NOT isnan(cv_score)
                 AND (best_before IS NULL OR cv_score > best_before) THEN 'keep'
            ELSE 'revert' END AS decision
FROM judged
"""
