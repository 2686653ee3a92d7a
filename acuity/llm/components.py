"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.session import shared_dir


def _marks(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for linked nodes.

    ``links`` has the columns ``a`` and ``b``. Each pass first ties the larger
    neighbours of every node to its smallest neighbour, then its smaller ones.
    Passes stop when nothing changes. Minima are combined before the shuffle,
    so a node with very many links does not land in one task. Every pass is
    checkpointed to the shared folder. Roots themselves have no row.
    """
    shared_dir(links.sparkSession)
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct().checkpoint())
    before = _marks(links)
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"),
                                              F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("_m")) \
            .select("node", F.least("node", "_m").alias("_low"))
        large = (both.join(low, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.col("_low").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("_low"))
        small = (large.join(low, "node").where(F.col("root") != F.col("_low"))
                 .select(F.col("root").alias("node"), F.col("_low").alias("root")))
        links = small.unionByName(low.withColumnRenamed("_low", "root")).distinct().checkpoint()
        now = _marks(links)
        if now == before:
            return links
        before = now
