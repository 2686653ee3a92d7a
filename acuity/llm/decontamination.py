"""Find benchmark items inside documents, by containment of word shingles.

An item is short and a document long, so their Jaccard similarity says little.
What counts is containment: the share of the item's shingles that the document
has. Items are partitioned by size, and each gets a MinHash sketch of its
smallest shingle hashes, as many as its partition needs: more than an item of
that size can miss in a document that holds 80 % of it. Every such document
therefore has a sketched shingle. Pairs found that way are confirmed on full
shingle sets. Items too short for a shingle are looked up among the documents'
runs of as many words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.llm.words import NOT_ALNUM_RUN, split_words, text_keys, text_or_empty, window_hashes
from acuity.sources.tables import read_table

WIDTH = 5
CONTAINMENT = 0.8
BROADCAST_ROWS = 2_000_000  # 32 MB of hashes and ids at a time


def _words() -> Column:
    return split_words(F.lower(text_or_empty()), NOT_ALNUM_RUN)


def shingled(df: DataFrame, out: str = "shingles") -> DataFrame:
    """Replace ``text`` by the hashes of its five-word shingles.

    Words are runs of letters and digits, lower-cased. A text of one to four
    words is one shingle; NULL and empty texts have none.
    """
    words = df.withColumn("_words", _words()).drop("text")
    return window_hashes(words, "_words", WIDTH, out).drop("_words")


def sketched_items(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """item_id, its distinct shingles and the sketch that stands for them."""
    sets = shingled(items.select("item_id", "text")) \
        .withColumn("shingles", F.array_distinct("shingles")).where(F.size("shingles") > 0)
    # Sizes 1, 2-3, 4-7, ... share a partition and with it the sketch length.
    partition = F.floor(F.log2(F.size("shingles").cast("double"))).cast("int")
    largest = F.pow(F.lit(2.0), partition + 1) - 1
    length = F.floor((1 - containment) * largest + 1e-9).cast("int") + 1
    draws = F.sort_array(F.transform("shingles", lambda s: F.struct(
        F.xxhash64(s, F.lit(WIDTH)).alias("draw"), s.alias("shingle"))))
    return sets.select("item_id", "shingles", partition.alias("size_class"),
                       F.slice(draws, F.lit(1), length)["shingle"].alias("sketch"))


def _short_items(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """doc_id, check and item_id where an item of fewer than WIDTH words stands in a text."""
    items = items.select("item_id", _words().alias("_words")).where(F.size("_words").between(1, WIDTH - 1))
    texts = texts.select("doc_id", "check", _words().alias("_words"))
    found = None
    for (n,) in items.select(F.size("_words")).distinct().collect():
        known, runs = (window_hashes(df, "_words", n, "_runs", short_as_one=False)
                       .withColumn("run", F.explode(F.array_distinct("_runs")))
                       for df in (items.where(F.size("_words") == n), texts))
        hits = runs.select("doc_id", "check", "run").join(known.select("item_id", "run"), "run").drop("run")
        found = hits if found is None else found.unionByName(hits)
    return found


def contained_items(docs: DataFrame, items: DataFrame,
                    containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, check, item_id, n_shingles, n_found and containment of each pair.

    A pair is returned if the document has at least the share ``containment``
    of the item's distinct shingles. ``docs`` needs doc_id and text, ``items``
    item_id and text. An item of one to four words is one shingle, found wherever
    its words follow each other. Items without words match nothing. A repeated item
    matches under each of its ids; repeated rows give one pair.
    """
    short = _short_items(docs.select(*text_keys(), "text"), items)
    items = sketched_items(items.where(F.size(_words()) >= WIDTH), containment).checkpoint()
    lookup = items.select("item_id", F.explode("sketch").alias("shingle"))
    texts = docs.select(*text_keys(), "text")
    rolling = shingled(texts).select("doc_id", "check", F.explode_outer("shingles").alias("shingle"))
    # The items are the query set: searched in blocks of a size that can be broadcast.
    blocks = max(1, math.ceil(lookup.count() / BROADCAST_ROWS))
    found = None
    for block in range(blocks):
        part = lookup.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        hits = rolling.join(F.broadcast(part), "shingle").select("doc_id", "check", "item_id")
        found = hits if found is None else found.unionByName(hits)
    candidates = found.groupBy("doc_id", "check").agg(F.collect_set("item_id").alias("_items"))

    sets = shingled(texts.join(candidates, ["doc_id", "check"]))
    pairs = (sets.dropDuplicates(["doc_id", "check"])
             .select("doc_id", "check", F.col("shingles").alias("_doc"),
                     F.explode("_items").alias("item_id"))
             .join(items.select("item_id", "shingles"), "item_id"))
    n_found = F.size(F.array_intersect("shingles", "_doc"))
    counted = pairs.select("doc_id", "check", "item_id", F.size("shingles").alias("n_shingles"),
                           n_found.alias("n_found"))
    if short is not None:
        counted = counted.unionByName(short.select("*", F.lit(1).alias("n_shingles"), F.lit(1).alias("n_found")))
    return (counted.withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .where(F.col("containment") >= containment).distinct())


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its share."""
    return contained_items(read_table(spark, data_dir, "documents"),
                           read_table(spark, data_dir, "benchmark")).drop("check")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold an item; columns stay as they are."""
    found = contained_items(docs, items).select(
        F.col("doc_id").alias("_doc"), F.col("check").alias("_check")).distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    return (docs.select(*text_keys("_doc", "_check"), row)
            .join(found, ["_doc", "_check"], "left_anti").select("_row.*"))
