"""Stupid-backoff language-model scores of documents, as joins and sums.

The model is the counts of all words and word pairs of the corpus. A word
scores count(pair) / count(first word) if its pair occurs at least twice, else
0.4 times its own share of all words. A document's score is the sum of the
logarithms.

1. Texts are hashed into chunks of about a megabyte, each a row.
2. Every chunk sends its distinct words and pairs, counted, to hash partitions
   of the count table. However frequent a word is, a chunk sends it once.
3. Every partition adds up its counts and answers each chunk that sent it
   something.
4. Chunks are joined with their answers, and scores are summed per document.

Steps 2 to 4 take the partitions, then the chunks, in turns, so that only a part
of the data is in shuffle files at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.llm.hashing import mix, text_bytes, word_hashes
from acuity.llm.near_dedup import chunks
from acuity.llm.storage import saved
from acuity.sources.tables import read_table

BACKOFF = 0.4
PARTITION_GRAMS = 500_000  # words and pairs that one hash partition receives, on average
TURNS = 3
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20  # chunks are large rows, so few of them may reach a Python worker at once


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunks(batch["text"], CHUNK_BYTES):
            words, bounds = word_hashes(*text_bytes(batch["text"].slice(start, end - start)))
            ids = batch["doc_id"].slice(start, end - start)
            one = pa.array([0, end - start], pa.int32())
            yield pa.record_batch({
                "doc_ids": pa.ListArray.from_arrays(one, pa.concat_arrays([ids])),
                "sizes": pa.ListArray.from_arrays(one, pa.array(np.diff(bounds).astype(np.int64))),
                "n_words": pa.array([len(words)], pa.int64()),
                "words": pa.array([words.tobytes()], pa.binary())})


def _pairs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of neighbours in a text, and where their second words stand."""
    opens = np.zeros(len(words) + 1, dtype=bool)
    opens[np.cumsum(sizes) - sizes] = True
    second = np.flatnonzero(~opens[:len(words)])
    return mix(words[second - 1] ^ mix(words[second])), second


def _numbers(column: pa.Array | pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a binary column, end to end, and where each row starts."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks]) \
            if column.num_chunks else pa.array([], pa.large_binary())
    raw, offsets = text_bytes(column)
    return raw.view(kind), offsets // np.dtype(kind).itemsize


def _send_counts(width: int, turn: int):
    """Chunks -> their distinct words and pairs with counts, a row per hash partition.

    A partition holds ``width`` neighbouring hashes; only those of this turn are sent.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                words, _ = _numbers(batch["words"].slice(k, 1), np.uint64)
                pairs, _ = _pairs(words, np.array(batch["sizes"][k].as_py(), dtype=np.int64))
                grams = np.concatenate((words, pairs))
                grams = grams[grams // np.uint64(width) % np.uint64(TURNS) == turn]
                grams, n = np.unique(grams, return_counts=True)
                part, starts = np.unique(grams // np.uint64(width), return_index=True)
                cuts = list(zip(starts, [*starts[1:], len(grams)]))
                yield pa.record_batch({
                    "part": pa.array(part.astype(np.int64)),
                    "chunk": pa.array([batch["chunk"][k].as_py()] * len(part), pa.int64()),
                    "grams": pa.array([grams[a:b].tobytes() for a, b in cuts], pa.binary()),
                    "counts": pa.array([n[a:b].tobytes() for a, b in cuts], pa.binary())})
    return run


def _add_up(sent: pa.Table) -> pa.Table:
    """One hash partition: the corpus counts of what each chunk sent, in its order."""
    grams, starts = _numbers(sent["grams"], np.uint64)
    n, _ = _numbers(sent["counts"], np.int64)
    _, place = np.unique(grams, return_inverse=True)
    total = np.bincount(place, weights=n).astype(np.int64)[place]
    return pa.table({"chunk": sent["chunk"], "part": sent["part"], "counts": pa.array(
        [total[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())})


def _score_chunk(total: int):
    def run(rows: pa.Table) -> pa.Table:
        # The chunk comes first, then its answers: partitions follow each other as their
        # hashes do, so the counts are in hash order.
        rows = rows.take(pc.sort_indices(rows["part"]))
        chunk, answers = rows.slice(0, 1), rows.slice(1)
        words, _ = _numbers(chunk["numbers"], np.uint64)
        ids, sizes = (chunk[c].combine_chunks().flatten() for c in ("doc_ids", "sizes"))
        sizes = sizes.to_numpy()
        pairs, second = _pairs(words, sizes)
        counts, _ = _numbers(answers["numbers"], np.int64)
        counts = counts[np.unique(np.concatenate((words, pairs)), return_inverse=True)[1]]
        single, both = counts[:len(words)], counts[len(words):]
        share = BACKOFF * single / max(total, 1)
        seen = both > 1
        share[second[seen]] = both[seen] / single[second[seen] - 1]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        score = np.bincount(owner, weights=np.log(share), minlength=len(sizes))
        return pa.table({"doc_id": ids, "n_words": pa.array(sizes), "log_score": pa.array(score)})
    return run


def score_fluency(docs: DataFrame, partition_grams: int = PARTITION_GRAMS) -> DataFrame:
    """doc_id, n_words, log_score and mean_log_score of every row of ``docs``.

    Words are blank-separated, A-Z lower-cased. A text without words, or NULL,
    has a log score of 0 and no mean. Repeated rows all count in the model and
    each gets its row. ``docs`` needs the columns doc_id (an integer, or NULL)
    and text; others are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashed = saved(
        texts.mapInArrow(_hash_texts, "doc_ids array<long>, sizes array<long>, n_words long, words binary")
        .withColumn("chunk", F.monotonically_increasing_id()), "word-hashes", BATCH_BYTES)
    total = hashed.agg(F.sum("n_words")).first()[0] or 0
    width = 2**64 // max(TURNS, 2 * total // partition_grams) + 1
    answers = reduce(DataFrame.unionByName, [saved(
        hashed.select("chunk", "sizes", "words")
        .mapInArrow(_send_counts(width, turn), "part long, chunk long, grams binary, counts binary")
        .groupBy("part").applyInArrow(_add_up, "chunk long, part long, counts binary"), "gram-counts", BATCH_BYTES)
        for turn in range(TURNS)])
    answered = hashed.select("chunk", F.lit(-1).cast("long").alias("part"), "doc_ids", "sizes",
                             F.col("words").alias("numbers")).unionByName(
        answers.withColumnRenamed("counts", "numbers"), allowMissingColumns=True)
    scored = reduce(DataFrame.unionByName, [saved(
        answered.where(F.col("chunk") % TURNS == turn).groupBy("chunk")
        .applyInArrow(_score_chunk(total), "doc_id long, n_words long, log_score double"), "scores", BATCH_BYTES)
        for turn in range(TURNS)])
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def fluency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document under counts of the whole corpus."""
    return score_fluency(read_table(spark, data_dir, "documents"))
