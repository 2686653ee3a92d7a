"""How well numeric columns tell two classes apart within groups of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.functions.columns import clean_double
from acuity.operators.ordering import running


def separation_within(df: DataFrame, group_col: str, label_col: str, first: int, second: int,
                      cols: list[str]) -> DataFrame:
    """``(column_name, n_pairs, separation)`` for each of ``cols``.

    A pair is a row labelled ``first`` and one labelled ``second`` with the same
    group and a value each. Separation is the share of pairs in which the first
    has the larger value, equal ones counting half; NULL without pairs. No pair
    is built: a value wins against all second rows below it, whose number is a
    running sum over the group's distinct values. Rows without a group are left out.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), clean_double(c).alias("value")) for c in cols])
    counts = (df.where(F.col(group_col).isNotNull() & F.col(label_col).isin(first, second))
              .select(F.col(group_col).alias("group"), F.col(label_col).alias("label"), F.inline(values))
              .where(F.col("value").isNotNull())
              .groupBy("group", "column_name", "value")
              .agg(F.count_if(F.col("label") == first).alias("n_first"),
                   F.count_if(F.col("label") == second).alias("n_second")))
    ranked = running(counts.withColumn("up_to", F.col("n_second")), ["group", "column_name"], ["value"], ["up_to"])
    won = F.col("n_first") * (F.col("up_to") - F.col("n_second") / 2)
    per_group = (ranked.groupBy("group", "column_name")
                 .agg((F.sum("n_first") * F.sum("n_second")).alias("pairs"), F.sum(won).alias("won")))
    found = per_group.groupBy("column_name").agg(F.sum("pairs").alias("pairs"), F.sum("won").alias("won"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("pairs", F.lit(0)).cast("long").alias("n_pairs"),
        F.try_divide("won", "pairs").alias("separation"))
