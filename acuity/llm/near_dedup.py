"""Near-duplicate documents: similarity sketches, banding, exact verification.

1. Every text becomes a sketch of SKETCH coordinates. Round after round, each
   shingle is placed in a hashed bin and a bin keeps its smallest value; the
   second half of the rounds visits the bins in turn, so every coordinate
   fills however short the text is. Two sketches agree in a coordinate with
   probability equal to the Jaccard similarity of the shingle sets.
2. Texts with equal shingle sets fold into one. Sketches are cut into bands;
   texts that share a band form candidate groups.
3. Inside a candidate group, links are decided on full shingle sets. A large
   group is split into blocks and each pair of blocks is a task of its own;
   a task returns who belongs together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.llm.components import components
from acuity.llm.hashing import STEP, mix, shingles, text_bytes, word_hashes
from acuity.llm.storage import saved
from acuity.sources.tables import read_table

BANDS = 64
ROWS = 6  # a pair at similarity 0.8 misses all bands once in 10**8 times
SKETCH = BANDS * ROWS
EMPTY = np.uint64(2**64 - 1)
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 2_000_000
CHUNK_BYTES = 4 << 20


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch with about ``size`` bytes of text each."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, sorted, and the text they belong to."""
    hashes, owner = shingles(*word_hashes(*text_bytes(texts)), width)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], owner[fresh]


def sketch(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The (n, SKETCH) sketches of the texts 0 to n-1; empty sets stay EMPTY."""
    bins = np.full(n * SKETCH, EMPTY)
    low = np.uint64((1 << 48) - 1)
    for turn in range(2 * SKETCH):
        if not len(hashes):
            break
        draw = mix(hashes + np.uint64((turn + 1) * STEP % 2**64))
        if turn < SKETCH:
            place = ((draw >> np.uint64(48)) * np.uint64(SKETCH) >> np.uint64(16)).astype(np.int64)
        else:
            place = turn - SKETCH
        np.minimum.at(bins, owner * SKETCH + place, (np.uint64(turn) << np.uint64(48)) | (draw & low))
        full = (bins.reshape(n, SKETCH) != EMPTY).all(axis=1)
        open_ = ~full[owner]
        if not open_.all():
            hashes, owner = hashes[open_], owner[open_]
    return bins.reshape(n, SKETCH)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different in every band."""
    keys = np.zeros((len(sketches), BANDS), dtype=np.uint64)
    parts = sketches.reshape(len(sketches), BANDS, ROWS)
    for r in range(ROWS):
        keys = mix(keys * np.uint64(STEP) + parts[:, :, r])
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def _sketch_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                hashes, owner = distinct_shingles(batch["text"].slice(a, b - a), width)
                sizes = np.bincount(owner, minlength=b - a)
                sets = [np.zeros(b - a, dtype=np.uint64) for _ in range(2)]
                for k, total in enumerate(sets):
                    np.add.at(total, owner, mix(hashes + np.uint64(k + 7)))
                keys = band_keys(sketch(hashes, owner, b - a))
                some = sizes > 0
                flat = pa.array(keys[some].view(np.int64).ravel())
                ends = np.concatenate(([0], np.cumsum(some * BANDS))).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(a, b - a),
                    "n_shingles": pa.array(sizes.astype(np.int64)),
                    "set_a": pa.array(sets[0].view(np.int64)),
                    "set_b": pa.array(sets[1].view(np.int64)),
                    "bands": pa.ListArray.from_arrays(pa.array(ends), flat)})
    return run


def _link_groups(width: int):
    """Rows sorted by task -> (node, root) pairs of texts that belong together."""
    def solve(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        nodes = table["doc_id"].to_numpy()
        left = table["side"].to_numpy() != 1  # 0: left block, 1: right block, 2: both
        right = table["side"].to_numpy() != 0
        hashes, owner = distinct_shingles(table["text"], width)
        sizes = np.bincount(owner, minlength=len(nodes)).astype(np.float64)
        _, column, seen = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = seen[column] > 1
        owner, column = owner[shared], column[shared]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
        n = len(nodes)
        common = np.zeros((int(left.sum()), int(right.sum())))
        step = max(256, (8 << 20) // n)
        for c in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            a, b = np.searchsorted(column, [c, c + step])
            has = np.zeros((n, step), dtype=np.float32)
            has[owner[a:b], column[a:b] - c] = 1
            common += has[left] @ has[right].T
        union = sizes[left][:, None] + sizes[right][None, :] - common
        i, j = np.nonzero((100 * common >= 80 * union) & (common > 0))
        i, j = np.flatnonzero(left)[i], np.flatnonzero(right)[j]
        root = nodes.copy()
        while True:  # smallest linked id, until nothing changes
            new = root.copy()
            np.minimum.at(new, i, root[j])
            np.minimum.at(new, j, root[i])
            if (new == root).all():
                break
            root = new
        return pa.record_batch({"a": pa.array(nodes), "b": pa.array(root)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        task = None
        for batch in batches:
            tasks = batch["task"].to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], tasks[1:] != tasks[:-1], [True])))
            for a, b in zip(edges[:-1], edges[1:]):
                if tasks[a] != task and held:
                    yield solve(held)
                    held = []
                task = tasks[a]
                held.append(batch.slice(a, b - a))
        if held:
            yield solve(held)
    return run


def near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``.

    Texts are linked when their sets of ``width``-word shingles (blank-separated,
    A-Z lower-cased) have a Jaccard similarity of 0.8 or more. NULL texts and
    texts without words are linked with nothing. Rows that share a doc_id
    count as one document. Rows without a doc_id take the component of an equal
    text that has one, else NULL. ``docs`` needs the columns doc_id (an
    integer) and text; others are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = saved(docs.mapInArrow(
        _sketch_batches(width),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    members = sketched.select("doc_id", *same)
    firsts = members.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))

    # Candidate groups: everyone who shares a band with someone, by its smallest member.
    keys = (sketched.where("n_shingles > 0").select("doc_id", *same, "bands")
            .join(firsts.withColumnRenamed("node", "doc_id"), [*same, "doc_id"], "left_semi")
            .select(F.col("doc_id").alias("a"), F.explode("bands").alias("band")))
    lowest = keys.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("_top")) \
        .where("b != _top").drop("_top")
    rough = components(saved(keys.join(lowest, "band").select("a", "b").where("a != b").distinct(), "shared-bands"))

    rough = rough.unionByName(rough.select(F.col("root").alias("node"), "root").distinct())
    sized = rough.join(firsts.groupBy("node").agg(F.max("n_shingles").alias("n")), "node")
    blocks = sized.groupBy("root").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("k"))
    placed = (sized.join(blocks, "root")
              .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("k")))
              .select(F.col("node").alias("doc_id"), "root", "mine",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("k") - 1)).alias("other"))
              .select("doc_id",
                      F.xxhash64("root", F.least("mine", "other"),
                                 F.greatest("mine", "other")).alias("task"),
                      F.when(F.col("mine") == F.col("other"), 2)
                       .when(F.col("mine") < F.col("other"), 0).otherwise(1).alias("side")))
    texts = docs.join(placed, "doc_id").repartition("task").sortWithinPartitions("task")
    # Stored, so that the shuffled texts are removed before the next shuffles begin.
    links = saved(texts.select("task", "side", "doc_id", "text")
                  .mapInArrow(_link_groups(width), "a long, b long"), "links")
    roots = components(links).withColumnRenamed("root", "component_id")

    named = (firsts.join(roots, "node", "left")
             .select(*same, F.coalesce("component_id", "node").alias("component_id")))
    return (members.join(named, same, "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, width=4).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, the one with the smallest doc_id.

    Rows are told apart by a key of their own, so copies may share a doc_id or
    have none. A row without a doc_id stays only if no row of its group has one.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    # Stored, as the keys would differ if they were computed again.
    rows = saved(docs.select(F.monotonically_increasing_id().alias("key"), row), "keyed-rows")
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    doc_id = F.col("row.doc_id").cast("long")
    order = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "key")
    first = (rows.select("key", order.alias("order"))
             .join(groups.select(F.col("doc_id").alias("key"), "component_id"), "key")
             .groupBy("component_id").agg(F.min("order").alias("first")))
    return rows.join(first.select("first.key"), "key", "left_semi").select("row.*")
