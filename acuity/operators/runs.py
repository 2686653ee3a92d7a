"""The run log: typed runs, their order and the headline figures.

Each line of the log records one evaluation: its timestamp, mean and
population standard deviation of the fold scores, the fold scores, a type
and a status. Only ``cv_run`` lines are cross-validation runs. Runs are
ordered by time, then score, spread, fold count and status, ascending with
missing values first; rows that still tie are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.operators.ordering import ordered_row_number, previous_value, running
from acuity.session import cut_lineage, with_one_row

TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$"
CV_RUN = "cv_run"
KEEP, REVERT, PENDING = "keep", "revert", "pending_keep_or_revert"


def parse_run_time(col: str = "timestamp"):
    """ISO local time without zone, NULL when it does not parse."""
    return F.when(F.col(col).rlike(TIMESTAMP_PATTERN), F.col(col).try_cast("timestamp_ntz"))


def fold_count(col: str = "fold_scores"):
    return F.when(F.col(col).isNull(), F.lit(None).cast("int")).otherwise(F.size(col))


def typed_runs(log: DataFrame) -> DataFrame:
    """Every log line with ``ts`` parsed, columns otherwise unchanged."""
    return log.select(parse_run_time("timestamp").alias("ts"), "cv_score", "cv_std",
                      "fold_scores", "type", "status")


def cv_runs(log: DataFrame, type_col: str = "type") -> DataFrame:
    """Keep ``cv_run`` lines; every line is kept if the log has no type column."""
    if type_col not in log.columns:
        return log
    return log.where(F.col(type_col) == CV_RUN)


def run_order():
    return [F.col("ts").asc_nulls_first(), F.col("cv_score").asc_nulls_first(),
            F.col("cv_std").asc_nulls_first(), F.col("n_folds").asc_nulls_first(),
            F.col("status").asc_nulls_first()]


def numbered_runs(log: DataFrame) -> DataFrame:
    """cv runs with ``ts``, ``n_folds`` and ``run_num`` from 1 in run order."""
    runs = cv_runs(log).select(
        parse_run_time("timestamp").alias("ts"), "cv_score", "cv_std", "fold_scores",
        fold_count().alias("n_folds"), "status")
    return ordered_row_number(runs, run_order(), "run_num")


def run_history(log: DataFrame) -> DataFrame:
    """Runs with number, change from the previous run and best-run flag."""
    numbered = numbered_runs(log)
    with_prev = previous_value(numbered, "run_num", "cv_score", "_prev")
    best = numbered.agg(F.max("cv_score").alias("_best"))
    return (with_one_row(with_prev, best)
            .withColumn("delta", F.col("cv_score") - F.col("_prev"))
            .withColumn("is_best", F.coalesce(F.col("cv_score") == F.col("_best"), F.lit(False)))
            .drop("_prev", "_best"))


def settled_runs(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide every pending run, and write the decisions into the log.

    A pending run is kept if its score beats every run kept before it. A
    pending run that does not is no better than these, so the best run kept
    before is the best that was kept or pending, and one running maximum
    settles all runs. Returns the runs (``run_num``, ``ts``, ``cv_score``,
    ``status``, ``best_before``, ``decision``) and the log's lines in their
    order, with decisions in place of pending run statuses.
    """
    lines = cut_lineage(log.withColumn("_line", F.monotonically_increasing_id()))
    runs = cv_runs(lines).select(parse_run_time("timestamp").alias("ts"), "cv_score", "cv_std",
                                 fold_count().alias("n_folds"), "status", "_line")
    # Of equal lines, the first in the log is the first run.
    numbered = cut_lineage(ordered_row_number(runs, [*run_order(), F.col("_line")], "run_num"))
    score = F.when(~F.isnan("cv_score"), F.col("cv_score"))
    stands = numbered.select("run_num", F.when(F.col("status").isin(KEEP, PENDING), score).alias("_best"))
    before = running(stands, [], ["run_num"], ["_best"], "max") \
        .select((F.col("run_num") + 1).alias("run_num"), F.col("_best").alias("best_before"))
    beats = score.isNotNull() & (F.col("best_before").isNull() | (score > F.col("best_before")))
    settled = cut_lineage(numbered.join(before, "run_num", "left").withColumn(
        "decision", F.when(F.col("status") != PENDING, F.col("status")).when(F.col("status").isNull(), None)
        .when(beats, KEEP).otherwise(REVERT)))
    decided = lines.join(settled.select("_line", "decision"), "_line", "left").orderBy("_line")
    return (settled.select("run_num", "ts", "cv_score", "status", "best_before", "decision"),
            decided.withColumn("status", F.coalesce("decision", "status")).select(*log.columns))


def last_runs(log: DataFrame, n: int) -> DataFrame:
    """The last ``n`` runs in run order (a distributed top-n), last first."""
    runs = cv_runs(log).select(
        parse_run_time("timestamp").alias("ts"), "cv_score", "cv_std", "fold_scores",
        fold_count().alias("n_folds"), "status")
    desc = [F.col("ts").desc_nulls_last(), F.col("cv_score").desc_nulls_last(),
            F.col("cv_std").desc_nulls_last(), F.col("n_folds").desc_nulls_last(),
            F.col("status").desc_nulls_last()]
    return runs.orderBy(*desc).limit(n)


def run_summary(log: DataFrame) -> DataFrame:
    """One row: best score, latest score and number of runs."""
    runs = cv_runs(log)
    stats = runs.agg(F.max("cv_score").alias("best_score"),
                     F.count(F.lit(1)).cast("long").alias("n_runs"))
    latest = last_runs(log, 1).select(F.col("cv_score").alias("latest_score"))
    return (with_one_row(stats, latest, "left")
            .select("best_score", "latest_score", "n_runs"))


def run_delta(log: DataFrame) -> DataFrame:
    """One row: latest score, the one before it and their difference."""
    two = last_runs(log, 2)
    pair = two.agg(F.collect_list(F.struct(
        F.col("ts"), F.col("cv_score"), F.col("cv_std"), F.col("n_folds"), F.col("status")
    )).alias("p"))
    # Sort the two runs in run order (NULLs first), last element is the latest.
    sorted_pair = pair.select(F.array_sort(F.col("p"), _run_cmp).alias("p"))
    n = F.size("p")
    latest = F.when(n >= 1, F.element_at("p", -1)["cv_score"])
    previous = F.when(n >= 2, F.element_at("p", -2)["cv_score"])
    return sorted_pair.select(latest.alias("latest_score"), previous.alias("previous_score"),
                              (latest - previous).alias("delta"))


def ascending_nulls_first(fields: list[str]):
    """Comparator over structs for ``array_sort``: field by field, ascending,
    NULL before any value."""
    def cmp(a, b):
        out = F.lit(0)
        for f in reversed(fields):
            x, y = a[f], b[f]
            c = (F.when(x.isNull() & y.isNull(), 0).when(x.isNull(), -1).when(y.isNull(), 1)
                 .when(x < y, -1).when(x > y, 1).otherwise(0))
            out = F.when(c != 0, c).otherwise(out)
        return out
    return cmp


_run_cmp = ascending_nulls_first(["ts", "cv_score", "cv_std", "n_folds", "status"])


def latest_run_folds(log: DataFrame) -> DataFrame:
    """One row per fold score of the latest run: ``Fold i``, i, score."""
    last = last_runs(log, 1)
    return (last.select(F.posexplode("fold_scores").alias("pos", "score"))
            .select((F.col("pos") + 1).cast("int").alias("fold_index"),
                    F.concat(F.lit("Fold "), (F.col("pos") + 1).cast("string")).alias("fold"),
                    "score"))


def log_consistency(log: DataFrame) -> DataFrame:
    """Recompute each line's mean and population std from its fold scores."""
    rows = log.where(F.col("fold_scores").isNotNull() & (F.size("fold_scores") >= 1))
    n = F.size("fold_scores")
    mean = F.aggregate("fold_scores", F.lit(0.0), lambda acc, x: acc + x) / n
    with_mean = rows.withColumn("_mean", mean)
    var = F.aggregate("fold_scores", F.lit(0.0),
                      lambda acc, x: acc + (x - F.col("_mean")) * (x - F.col("_mean"))) / n
    tol = 0.0000015
    out = with_mean.select(
        parse_run_time("timestamp").alias("ts"), "type", n.cast("int").alias("n_folds"),
        "cv_score", "cv_std",
        F.round(F.col("_mean"), 6).alias("mean_score"),
        F.round(F.sqrt(var), 6).alias("std_score"))
    ok = (F.col("cv_score").isNotNull() & F.col("cv_std").isNotNull()
          & (F.abs(F.col("cv_score") - F.col("mean_score")) <= tol)
          & (F.abs(F.col("cv_std") - F.col("std_score")) <= tol))
    return out.withColumn("consistent", F.coalesce(ok, F.lit(False)))
