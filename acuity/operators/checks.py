"""Data checks. Each returns a one-row DataFrame of counts with an ``ok``
flag; ``require`` raises when the flag is false."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.config import ID_COL, LABEL_COL, LABEL_MAX, LABEL_MIN
from acuity.session import with_one_row


class CheckFailed(ValueError):
    """A data check found violations."""


def require(check: DataFrame, what: str) -> DataFrame:
    """Raise :class:`CheckFailed` unless the one-row check has ``ok`` true."""
    row = check.first()
    if row is None or not row["ok"]:
        raise CheckFailed(f"{what} failed: {row.asDict() if row else 'no result'}")
    return check


def label_range(df: DataFrame, col: str = LABEL_COL, lo: int = LABEL_MIN,
                hi: int = LABEL_MAX) -> DataFrame:
    """Counts of NULL and out-of-range labels, with the smallest and largest."""
    c = F.col(col)
    out = df.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(c.isNull()).cast("long").alias("n_null"),
        F.count_if(c.isNotNull() & ~c.between(lo, hi)).cast("long").alias("n_out_of_range"),
        F.min(c).cast("int").alias("min_label"), F.max(c).cast("int").alias("max_label"))
    return out.withColumn("ok", (F.col("n_null") == 0) & (F.col("n_out_of_range") == 0))


def all_resolved(preds: DataFrame, col: str = "prediction") -> DataFrame:
    """Every row has a prediction."""
    out = preds.agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                    F.count_if(F.col(col).isNull()).cast("long").alias("n_unresolved"))
    return out.withColumn("ok", F.col("n_unresolved") == 0)


def submission_template(template: DataFrame, test: DataFrame, id_col: str = ID_COL,
                        expected_columns: tuple[str, ...] = (ID_COL, LABEL_COL)) -> DataFrame:
    """Template lists every test id once, with the expected columns in order."""
    t_ids = template.groupBy(id_col).agg(F.count(F.lit(1)).alias("_k"))
    v_ids = test.select(id_col).distinct()
    t_stats = t_ids.agg(F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("template_rows"),
                        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("repeated_ids"))
    test_rows = test.agg(F.count(F.lit(1)).cast("long").alias("test_rows"))
    missing = v_ids.join(t_ids, id_col, "left_anti").agg(
        F.count(F.lit(1)).cast("long").alias("missing_ids"))
    extra = t_ids.join(v_ids, id_col, "left_anti").agg(
        F.count(F.lit(1)).cast("long").alias("extra_ids"))
    columns_ok = tuple(template.columns) == tuple(expected_columns)
    out = (with_one_row(with_one_row(with_one_row(t_stats, test_rows), missing), extra)
           .select("template_rows", "test_rows", "missing_ids", "extra_ids", "repeated_ids",
                   F.lit(columns_ok).alias("columns_ok")))
    ok = (F.col("columns_ok") & (F.col("missing_ids") == 0) & (F.col("extra_ids") == 0)
          & (F.col("repeated_ids") == 0) & (F.col("template_rows") == F.col("test_rows")))
    return out.withColumn("ok", ok)


def visit_ids(train: DataFrame, test: DataFrame, id_col: str = ID_COL) -> DataFrame:
    """Ids are unique within and across the two visit tables.

    ``repeated_train`` and ``repeated_test`` count ids, not extra rows.
    """
    both = (train.select(id_col, F.lit(1).alias("_tr"), F.lit(0).alias("_te"))
            .unionByName(test.select(id_col, F.lit(0).alias("_tr"), F.lit(1).alias("_te"))))
    per_id = both.groupBy(id_col).agg(F.sum("_tr").alias("tr"), F.sum("_te").alias("te"))
    out = per_id.agg(
        F.coalesce(F.sum("tr"), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.sum("te"), F.lit(0)).cast("long").alias("test_rows"),
        F.count(id_col).cast("long").alias("distinct_ids"),
        F.count_if(F.col("tr") > 1).cast("long").alias("repeated_train"),
        F.count_if(F.col("te") > 1).cast("long").alias("repeated_test"),
        F.count_if((F.col("tr") > 0) & (F.col("te") > 0)).cast("long").alias("shared_ids"))
    return out.withColumn("ok", (F.col("repeated_train") == 0) & (F.col("repeated_test") == 0)
                          & (F.col("shared_ids") == 0))
