"""Shards drawn through a weighted hash tree of regions, racks and shards.

Every shard draws a hash of (document id, shard name), turned into a score that
favours heavier shards. A rack's draw is the highest of its shards' draws, and a
region's the highest of its racks'. Such a maximum is distributed like one draw
with the summed weight. A document descends the tree and takes the child with
the highest draw at each level.

A draw depends on nothing but the id and what lies below the node. So a changed
weight moves documents only into or out of the shard where it changed, and an
added shard, wherever it stands, moves none between the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acuity.llm.words import text_or_empty
from acuity.sources.tables import read_table


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. Leaves carry a shard number and a weight."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> Node:
    """A tree of equal shards, filled rack by rack. It depends on the number of shards alone."""
    leaves = [Node(f"shard{i}", shard=i) for i in range(shards)]

    def groups(nodes: list[Node], size: int, level: str) -> list[Node]:
        return [Node(f"{level}{i // size}", tuple(nodes[i:i + size]))
                for i in range(0, len(nodes), size)]

    return Node("root", tuple(groups(groups(leaves, shards_per_rack, "rack"), racks_per_region, "region")))


def _draw(key: Column, leaf: Node) -> Column:
    """Minus an exponential variable with the leaf's weight as its rate."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(leaf.name)), 11)
    uniform = (bits.cast("double") + 0.5) / float(1 << 53)
    return F.log(uniform) / F.lit(float(leaf.own_weight))


def _best(key: Column, node: Node) -> Column:
    """The draw of ``node`` for ``key`` and the shard it comes from."""
    if not node.children:
        return F.struct(_draw(key, node).alias("draw"), F.lit(node.shard).alias("shard"))
    live = [c for c in node.children if c.weight > 0]
    if not live:
        raise ValueError(f"{node.name} has no child with a positive weight")
    return F.array_max(F.array(*[_best(key, c) for c in live]))


def tree_shard(key: Column, node: Node) -> Column:
    """The shard that ``key`` reaches from ``node``. Children of weight 0 get nothing."""
    return _best(key, node)["shard"]


def assign_shards(docs: DataFrame, tree: Node, id_col: str = "doc_id",
                  shard_col: str = "shard") -> DataFrame:
    """Add each row's shard. Rows with equal ids, NULL included, share one."""
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return docs.withColumn(shard_col, tree_shard(key, tree).cast("int"))


def number_slots(rows: DataFrame, shard_col: str, order_cols: list[str],
                 slot_col: str = "slot", buckets: int = 256) -> DataFrame:
    """Number the rows of each shard 0, 1, ... without one task per shard.

    Rows are numbered inside hash buckets; a bucket starts where the earlier
    ones of its shard end. The table of starts has ``buckets`` rows a shard.
    """
    parts = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)))
    ends = parts.groupBy(shard_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(shard_col).orderBy("_bucket")
    starts = ends.select(shard_col, "_bucket",
                         (F.sum("_n").over(earlier) - F.col("_n")).alias("_start"))
    within = Window.partitionBy(shard_col, "_bucket").orderBy(*order_cols)
    return (parts.withColumn("_row", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), [shard_col, "_bucket"])
            .withColumn(slot_col, (F.col("_start") + F.col("_row")).cast("long"))
            .drop("_bucket", "_row", "_start"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard, slot and size of every document, and its shard once one more is added.

    A NULL text counts as empty. Repeated ids share a shard and get slots of
    their own; an empty table gives no rows.
    """
    text = text_or_empty()
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(docs, even_tree(shards))
    placed = assign_shards(placed, even_tree(shards + 1), shard_col="grown_shard")
    return number_slots(placed, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
