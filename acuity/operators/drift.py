"""How far a column's values in one table have moved from those in another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.functions.columns import clean_double, present_category
from acuity.operators.ordering import running


def _value_counts(old: DataFrame, new: DataFrame, cols: list[str], value) -> DataFrame:
    """``(column_name, value, n_old, n_new)`` for each value that is not missing."""
    def listed(df: DataFrame, is_old: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in cols])
        return df.select(F.lit(is_old).alias("old"), F.inline(pairs)).where(F.col("value").isNotNull())

    return (listed(old, 1).unionByName(listed(new, 0)).groupBy("column_name", "value")
            .agg(F.sum("old").alias("n_old"), F.sum(1 - F.col("old")).alias("n_new")))


def drift(old: DataFrame, new: DataFrame, numeric: list[str], categories: list[str]) -> DataFrame:
    """``(column_name, kind, n_old, n_new, distance)`` for every column.

    For numbers, distance is the largest difference between the two tables'
    shares of values up to any value (the Kolmogorov-Smirnov statistic). For
    categories it is half the summed difference of their values' shares. Both
    are 0 for equal distributions and at most 1, and NULL if a table has no value.
    """
    numbers = _value_counts(old, new, numeric, clean_double)
    names = _value_counts(old, new, categories, present_category)
    totals = (numbers.drop("value").withColumn("kind", F.lit("numeric"))
              .unionByName(names.drop("value").withColumn("kind", F.lit("category")))
              .groupBy("column_name", "kind").agg(F.sum("n_old").alias("t_old"), F.sum("n_new").alias("t_new")))
    gap = F.abs(F.try_divide("n_old", "t_old") - F.try_divide("n_new", "t_new"))
    # Two rows at most per column: small enough to broadcast.
    sums = running(numbers, ["column_name"], ["value"], ["n_old", "n_new"])
    far = (sums.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(F.max(gap).alias("distance"))
           .unionByName(names.join(F.broadcast(totals), "column_name")
                        .groupBy("column_name").agg((F.sum(gap) / 2).alias("distance"))))
    kinds = old.sparkSession.createDataFrame(
        [(c, "numeric") for c in numeric] + [(c, "category") for c in categories], "column_name string, kind string")
    counts = [F.coalesce(t, F.lit(0)).cast("long").alias(n) for t, n in (("t_old", "n_old"), ("t_new", "n_new"))]
    return (kinds.join(totals, ["column_name", "kind"], "left").join(far, "column_name", "left")
            .select("column_name", "kind", *counts, "distance"))
