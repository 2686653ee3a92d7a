"""Comorbidity history: one row per patient and the comorbidity count.

A patient can have repeated and conflicting history rows. A flag is 1 if any
row has 1, else 0 if any row has 0, else missing, which is exactly ``max``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.config import HISTORY_PREFIX, ID_COL


def flag_columns(df: DataFrame, prefix: str = HISTORY_PREFIX) -> list[str]:
    """History flag columns, found by name prefix."""
    return [c for c in df.columns if c.startswith(prefix)]


def consolidate_history(history: DataFrame, id_col: str = ID_COL,
                        flags: list[str] | None = None) -> DataFrame:
    """One row per patient: merged flags, ``n_records`` and ``conflicting``.

    Distinct rows are found first (exact repeats collapse map-side), then
    merged per patient (again combined map-side), so a patient with a very
    large number of rows never lands whole in one task. Two distinct rows of
    a patient always differ in some flag, so ``conflicting`` is
    ``n_records > 1``.
    """
    flags = flags if flags is not None else flag_columns(history)
    distinct_rows = history.select(id_col, *flags).distinct()
    merged = distinct_rows.groupBy(id_col).agg(
        *[F.max(c).cast("int").alias(c) for c in flags],
        F.count(F.lit(1)).alias("n_records"))
    return merged.withColumn("conflicting", F.col("n_records") > 1)


def merged_flags(history: DataFrame, id_col: str = ID_COL,
                 flags: list[str] | None = None) -> DataFrame:
    """Merged flags per patient without the record statistics (one shuffle)."""
    flags = flags if flags is not None else flag_columns(history)
    return history.groupBy(id_col).agg(*[F.max(c).cast("int").alias(c) for c in flags])


def attach_history(visits: DataFrame, history: DataFrame, id_col: str = ID_COL,
                   flags: list[str] | None = None) -> DataFrame:
    """Left-join each visit's merged history flags (NULL when no history)."""
    flags = flags if flags is not None else flag_columns(history)
    clash = set(flags) & set(visits.columns)
    if clash:
        raise ValueError(f"visits already have history columns: {sorted(clash)}")
    return visits.join(merged_flags(history, id_col, flags), id_col, "left")


def comorbidity_burden(df: DataFrame, flags: list[str] | None = None,
                       out_col: str = "total_comorbidities") -> DataFrame:
    """Row sum of the flags with missing counted as 0.

    No column is added when there are no flag columns.
    """
    flags = flags if flags is not None else flag_columns(df)
    if not flags:
        return df
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in flags), F.lit(0))
    return df.withColumn(out_col, total.cast("int"))
