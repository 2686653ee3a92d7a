"""Global numbering and top-k per group without funnelling rows to one task.

A window with no partition key, or one partitioned by a key that holds a
large share of the rows, sends those rows through a single task. The helpers
here keep the work spread out:

* ``ordered_row_number`` range-partitions by the ordering keys, numbers rows
  inside each partition and adds each partition's offset, taken from a table
  of per-partition counts (as many rows as partitions).
* ``running`` gives sums or maxima of all rows up to each row, in the same way.
* ``top_k_per_group`` keeps the first k rows of each group in two steps: per
  (group, hash bucket) first, then per group over at most k rows per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acuity.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def ordered_row_number(df: DataFrame, order_cols: list[Column], name: str = "row_num",
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in the order of ``order_cols`` over all rows.

    Rows with equal keys land in the same range partition, so ties are
    numbered consecutively in an arbitrary order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    mid = F.monotonically_increasing_id()
    # Written once: a second pass could draw other range boundaries, and counts
    # of one pass would not fit the rows of the other.
    indexed = cut_lineage(ranged.withColumns({
        "_pid": F.shiftright(mid, _LOCAL_BITS),
        "_local": mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1).cast("long")),
    }))
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: a bounded table, safe to broadcast.
    return (indexed.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
                        .cast("int"))
            .drop("_pid", "_local", "_offset"))


def running(df: DataFrame, group_cols: list[str], order_cols: list[str], values: list[str],
            how: str = "sum") -> DataFrame:
    """``df`` with each of ``values`` replaced by its sum (or ``how="max"``) over
    the rows of its group up to this one.

    Rows are dealt by range, so a large group is spread over many tasks. Each
    range starts from what the earlier ranges of its group add up to. The order
    must have no ties within a group. NULL values are passed over.
    """
    total = {"sum": F.sum, "max": F.max}[how]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, as other ranges could be drawn in a second pass.
    ranged = cut_lineage(df.repartitionByRange(n, *group_cols, *order_cols)
                         .withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy(*group_cols, "_range").agg(*[total(v).alias(f"_{v}") for v in values])
    starts = ends.select(*group_cols, "_range", *[total(f"_{v}").over(earlier).alias(f"_{v}") for v in values])
    inside = (Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = ranged.withColumns({v: total(v).over(inside) for v in values}).join(starts, [*group_cols, "_range"])
    merged = {v: F.greatest(v, f"_{v}") if how == "max" else
              F.coalesce(F.col(v) + F.col(f"_{v}"), F.col(v), F.col(f"_{v}")) for v in values}
    return both.withColumns(merged).select(*df.columns)


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    rank_col: str = "rank", salt_col: Column | None = None,
                    buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``, ranked 1..k.

    ``salt_col`` (default: a hash of all columns) spreads a large group over
    ``buckets`` tasks for the first cut.
    """
    salt = salt_col if salt_col is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    w1 = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    first_cut = (df.withColumn("_bucket", F.pmod(salt, F.lit(buckets)))
                 .withColumn("_r", F.row_number().over(w1))
                 .where(F.col("_r") <= k).drop("_r", "_bucket"))
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (first_cut.withColumn(rank_col, F.row_number().over(w2))
            .where(F.col(rank_col) <= k))


def previous_value(numbered: DataFrame, num_col: str, value_col: str,
                   out_col: str) -> DataFrame:
    """Add the value of the row numbered one less (a keyed self join)."""
    prev = numbered.select((F.col(num_col) + 1).alias(num_col), F.col(value_col).alias(out_col))
    return numbered.join(prev, num_col, "left")
