"""Data profiling: sizes, label mix, missing values, examples and histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acuity.config import ID_COL, LABEL_COL, TEXT_COL
from acuity.functions.columns import clean_double, is_missing
from acuity.operators.ordering import top_k_per_group


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows, n_columns)`` for each named table."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows",
                     F.lit(len(df.columns)).cast("int").alias("n_columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_distribution(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Rows per label with its share; ``is_mode`` marks the most common label.

    The lowest label wins a tie. The window runs over the per-label counts,
    one row per distinct label.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).cast("long").alias("n"))
    w_all = Window.partitionBy(F.lit(1))
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(label_col).asc_nulls_last()))
    return counts.select(label_col, "n", (F.col("n") / F.sum("n").over(w_all)).alias("share"),
                         (rank == 1).alias("is_mode"))


def missing_profile(df: DataFrame) -> DataFrame:
    """``(column_name, n_missing, share)`` for every column, in one pass.

    Missing means NULL, a double NaN, or in a string column the empty string,
    ``NA`` or ``None``.
    """
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(is_missing(f.name, f.dataType)).alias(f"_m{i}")
                   for i, f in enumerate(fields)])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").cast("long").alias("n_missing"),
                 F.coalesce(F.try_divide(F.col(f"_m{i}").cast("double"), F.col("_rows")),
                            F.lit(0.0)).alias("share"))
        for i, f in enumerate(fields)])).alias("r")).select("r.*")


def top_missing(profile: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` columns with the largest missing share, ranked 1..k."""
    top = profile.orderBy(F.col("share").desc(), F.col("column_name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("share").desc(), F.col("column_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "column_name", "share")


def class_examples(df: DataFrame, k: int = 3, label_col: str = LABEL_COL,
                   text_col: str = TEXT_COL, id_col: str = ID_COL) -> DataFrame:
    """The first ``k`` visits by id with a text, per label, ranked 1..k."""
    rows = df.where(F.col(text_col).isNotNull()).select(label_col, id_col, text_col)
    top = top_k_per_group(rows, [label_col], [F.col(id_col).asc()], k, "rank",
                          salt_col=F.xxhash64(F.col(id_col)))
    return top.select(label_col, F.col("rank").cast("int"), id_col, text_col)


def class_cohort(df: DataFrame, label: int = 1, col: str = "heart_rate",
                 label_col: str = LABEL_COL, id_col: str = ID_COL) -> DataFrame:
    """Rows of one label with a value (not NULL or NaN) in ``col``."""
    v = clean_double(col) if dict(df.dtypes)[col] in ("double", "float") else F.col(col)
    return (df.where((F.col(label_col) == label) & v.isNotNull())
            .select(id_col, v.alias(col)))


def class_histogram(df: DataFrame, cols: list[str], bins: int = 15,
                    label_col: str = LABEL_COL) -> DataFrame:
    """Equal-width bins of each column per label, empty bins included.

    Each (column, label) gets its own range from its minimum to maximum; a
    constant column spans value +/- 0.5. A value goes to bin
    ``1 + floor(bins * (v - lo) / (hi - lo))``, capped at ``bins``. Returns
    ``(column_name, label, bin, lo, hi, n)``.
    """
    long = df.select(label_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), clean_double(c).alias("v")) for c in cols
    ])).alias("kv")).select(label_col, "kv.column_name", "kv.v").where(F.col("v").isNotNull())
    rng = long.groupBy("column_name", label_col).agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    same = F.col("mn") == F.col("mx")
    rng = rng.select("column_name", label_col,
                     F.when(same, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo0"),
                     F.when(same, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi0"))
    # One row per (column, label): a small table, joined by broadcast.
    binned = (long.join(F.broadcast(rng), ["column_name", label_col])
              .withColumn("bin", F.least(
                  F.lit(bins),
                  (F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("v") - F.col("lo0"))
                                      / (F.col("hi0") - F.col("lo0")))).cast("int"))))
    counts = binned.groupBy("column_name", label_col, "bin").agg(F.count(F.lit(1)).alias("n"))
    width = (F.col("hi0") - F.col("lo0")) / F.lit(float(bins))
    grid = rng.select("column_name", label_col, "lo0", "hi0",
                      F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["column_name", label_col, "bin"], "left")
            .select("column_name", label_col, F.col("bin").cast("int"),
                    (F.col("lo0") + (F.col("bin") - 1) * width).alias("lo"),
                    (F.col("lo0") + F.col("bin") * width).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def named_figures(pairs: list[tuple[str, Column]], source: DataFrame) -> DataFrame:
    """Turn one aggregation row into ``(metric, value)`` rows."""
    one = source.agg(*[expr.alias(f"_f{i}") for i, (_, expr) in enumerate(pairs)])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(f"_f{i}").cast("double").alias("value"))
        for i, (name, _) in enumerate(pairs)])).alias("r")).select("r.*")
