"""Feature state fitted on training rows and applied to any rows.

Medians for imputation and category shares for frequency encoding are
learned with one aggregation each; applying them is a projection (medians)
or a join to a small table (shares).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.config import (ID_LIKE_COLS, INTERACTION_PAIRS,
                           LEAKAGE_COLS)
from acuity.functions.columns import clean_double, present_category


def drop_leakage(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop outcome and identifier columns; absent names are ignored."""
    cols = cols if cols is not None else LEAKAGE_COLS + ID_LIKE_COLS
    return df.drop(*[c for c in cols if c in df.columns])


def _unpivot_values(df: DataFrame, cols: list[str], value) -> DataFrame:
    """Long form ``(column_name, value)`` of ``cols`` with one expression."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in cols
    ])).alias("kv")).select("kv.column_name", "kv.value")


def fit_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact median and count of the non-null, non-NaN values of each column.

    Returns ``(column_name, median, n_values)``. The median of an even count
    is the mean of the two middle values; a column with no values has a NULL
    median. All columns are computed in one aggregation; the exact percentile
    keeps a count per distinct value, which is merged map-side.
    """
    aggs = []
    for c in cols:
        v = clean_double(c)
        aggs += [F.median(v).alias(f"m_{c}"), F.count(v).alias(f"n_{c}")]
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").cast("double").alias("median"),
                 F.col(f"n_{c}").cast("long").alias("n_values"))
        for c in cols])).alias("r")).select("r.*")


def fit_approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate medians with rank error about ``1/accuracy`` of the count.

    ``percentile_approx`` keeps a fixed-size summary per task regardless of
    the number of distinct values; each answer is a value from the data.
    """
    aggs = []
    for c in cols:
        v = clean_double(c)
        aggs += [F.percentile_approx(v, 0.5, accuracy).alias(f"m_{c}"), F.count(v).alias(f"n_{c}")]
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").cast("double").alias("median_approx"),
                 F.col(f"n_{c}").cast("long").alias("n_values"))
        for c in cols])).alias("r")).select("r.*")


def medians_dict(medians: DataFrame) -> dict[str, float | None]:
    """Collect a medians table (one row per column, so bounded) to a dict."""
    return {r["column_name"]: r["median"] for r in medians.collect()}


def impute(df: DataFrame, medians: dict[str, float | None],
           missing_default: float | None = 0.0) -> DataFrame:
    """Fill NULL or NaN in each column with its median, as doubles.

    A column with a NULL median stays missing where it was missing. Columns
    in ``medians`` that are absent from ``df`` are skipped.
    """
    out = {}
    for c, m in medians.items():
        if c not in df.columns:
            continue
        v = clean_double(c)
        out[c] = v if m is None else F.coalesce(v, F.lit(float(m)))
    return df.withColumns(out) if out else df


def interactions(df: DataFrame, pairs=None) -> DataFrame:
    """Pairwise products as doubles; a pair is skipped if an input is absent.

    NULL in either input gives NULL.
    """
    pairs = pairs if pairs is not None else INTERACTION_PAIRS
    out = {name: F.col(a).cast("double") * F.col(b).cast("double")
           for name, a, b in pairs if a in df.columns and b in df.columns}
    return df.withColumns(out) if out else df


def fit_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    """Share of each raw value among a column's non-missing rows.

    Returns ``(column_name, value, n, share)``. Values compare exactly; NULL,
    empty, ``NA`` and ``None`` are missing and get no row. The value counts
    are combined map-side, so a value held by most rows costs one row per
    task before the shuffle.
    """
    long = _unpivot_values(df, cols, present_category).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    return (counts.join(F.broadcast(totals), "column_name")
            .select("column_name", "value", F.col("n").cast("long"),
                    (F.col("n") / F.col("_total")).alias("share")))


def frequency_encode(df: DataFrame, shares: DataFrame, cols: list[str],
                     drop_source: bool = False, suffix: str = "_enc") -> DataFrame:
    """Add ``<col>_enc``: the training share of the row's value, else 0.0.

    Missing values and values unseen in training give 0.0. ``shares`` is read
    once per column, so pass a stored table. Spark broadcasts it if its bytes
    allow; otherwise each column is a shuffle join.
    """
    out = df
    for c in cols:
        if c not in out.columns:
            out = out.withColumn(c + suffix, F.lit(0.0))
            continue
        side = shares.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("share").alias(f"_s_{c}"))
        out = (out.join(side, present_category(c) == F.col(f"_v_{c}"), "left")
               .withColumn(c + suffix, F.coalesce(F.col(f"_s_{c}"), F.lit(0.0)))
               .drop(f"_v_{c}", f"_s_{c}"))
    if drop_source:
        out = out.drop(*cols)
    return out
