"""Document quality from a linear-chain random field over lines.

Every line is good or bad. What speaks for either are figures of the line and
of the lines before and after it, and neighbouring lines tend to agree. The
probability of each line being good comes from a forward and a backward pass;
the mean of these, weighted by line length, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.llm.hashing import text_bytes, word_hashes
from acuity.llm.near_dedup import chunks
from acuity.llm.words import text_or_empty
from acuity.sources.tables import read_table

TRAIN_DOCUMENTS = 6000  # the fit uses at most so many labelled documents,
TRAIN_BYTES = 50_000    # each of at most so many bytes

_CLASSES = [b"#*$%&|<>", b"!?", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:"]


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and weights of all lines, and each text's first line.

    A text has one line more than line breaks, so an empty or NULL text has one
    empty line. The weight is the length in bytes plus 1.
    """
    raw, offsets = text_bytes(texts)
    breaks = np.flatnonzero(raw == 10)
    start = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    # A break at a text's last byte starts an empty line of that text, not of the next.
    first = np.searchsorted(breaks, offsets[:-1]) + np.arange(len(texts))
    end = np.empty(len(start), dtype=np.int64)
    own = np.repeat(np.arange(len(texts)), np.diff(np.append(first, len(start))))
    end[:-1] = start[1:]
    end[-1:] = len(raw)
    end = np.minimum(end, offsets[1:][own])
    size = end - start

    columns = []
    for members in _CLASSES:
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        total = np.concatenate(([0], np.cumsum(table[raw])))
        columns.append((total[end] - total[start]) / np.maximum(size, 1))
    words, bounds = word_hashes(raw, offsets)
    again = np.zeros(len(words) + 1)
    again[1:-1] = words[1:] == words[:-1]
    again[bounds[:-1]] = 0
    blank = np.isin(raw, [32, 9, 10, 11, 12, 13])
    opens = ~blank & np.concatenate(([True], blank[:-1]))
    opens[offsets[:-1][offsets[:-1] < len(raw)]] |= ~blank[offsets[:-1][offsets[:-1] < len(raw)]]
    before = np.concatenate(([0], np.cumsum(opens)))
    repeats = np.concatenate(([0], np.cumsum(again)))
    n_words = before[end] - before[start]
    columns += [(repeats[before[end]] - repeats[before[start]]) / np.maximum(n_words, 1),
                np.minimum(size / np.maximum(n_words, 1) / 10, 3), np.log1p(size) / 5, size == 0]
    here = np.column_stack(columns).astype(np.float64)
    last = np.append(first[1:], len(start)) - 1
    previous, following = np.zeros_like(here), np.zeros_like(here)
    previous[1:], following[:-1] = here[:-1], here[1:]
    previous[first], following[last] = 0, 0
    return np.column_stack((here, previous, following, np.ones(len(here)))), size + 1.0, first


def _through(odds: np.ndarray, tie: float) -> np.ndarray:
    """What a line's log-odds say about its neighbour's, given how lines agree."""
    return np.logaddexp(odds + tie, 0) - np.logaddexp(odds, tie)


def _pass(score: np.ndarray, first: np.ndarray, count: np.ndarray, tie: float,
          step: int) -> np.ndarray:
    """Log-odds of each line from itself and all lines on one side of it."""
    out = score.copy()
    order = np.argsort(-count, kind="stable")
    begin = (first if step > 0 else first + count - 1)[order]
    longer = np.searchsorted(-count[order], -np.arange(1, count.max(initial=1)), side="left")
    for k, n in enumerate(longer, start=1):
        at = begin[:n] + step * k
        out[at] += _through(out[at - step], tie)
    return out


@dataclass(frozen=True)
class LineField:
    weights: np.ndarray
    tie: float

    def odds(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log-odds from the left, from the right and from both sides."""
        score = features @ self.weights
        count = np.diff(np.append(first, len(score)))
        left = _pass(score, first, count, self.tie, 1)
        right = _pass(score, first, count, self.tie, -1)
        return left, right, left + right - score

    def quality(self, texts: pa.Array) -> np.ndarray:
        features, size, first = line_features(texts)
        good = 1 / (1 + np.exp(-np.clip(self.odds(features, first)[2], -500, 500)))
        return np.add.reduceat(good * size, first) / np.add.reduceat(size, first)


def fit_line_field(texts: pa.Array, labels: np.ndarray, rounds: int = 300) -> LineField:
    """Maximise the likelihood of line labels; a document's label holds for its lines.

    Every document has the same weight. Without documents all scores are 0.5.
    """
    if not len(texts):
        return LineField(np.zeros(line_features(pa.array([""]))[0].shape[1]), 0.0)
    features, _, first = line_features(texts)
    count = np.diff(np.append(first, len(features)))
    truth = np.repeat(labels.astype(float), count)
    share = np.repeat(1 / count, count) / len(count)
    inner = np.ones(len(features), dtype=bool)
    inner[first] = False
    pairs = np.flatnonzero(inner)  # lines with one before them in the same text
    theta = np.zeros(features.shape[1] + 1)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        field = LineField(theta[:-1], theta[-1])
        left, right, both = field.odds(features, first)
        slope = features.T @ ((truth - 1 / (1 + np.exp(-np.clip(both, -500, 500)))) * share)
        a, b = left[pairs - 1], right[pairs]
        agree = np.logaddexp(a + b, 0) + field.tie
        same = np.exp(agree - np.logaddexp(agree, np.logaddexp(a, b)))
        step = np.append(slope, ((1 - same) * share[pairs]).sum()) - 1e-4 * theta
        mean = 0.9 * mean + 0.1 * step
        spread = 0.99 * spread + 0.01 * step**2
        theta = theta + 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-9)
        theta[-1] = min(theta[-1], 3.0)
    return LineField(theta[:-1], float(theta[-1]))


def held_out() -> Column:
    """A quarter of all ids, which the fit never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def learn_line_field(docs: DataFrame, labels: DataFrame,
                     documents: int = TRAIN_DOCUMENTS) -> LineField:
    """Fit on a sample of labelled documents that are not held out."""
    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).select("doc_id", "quality"))
    # The sample is bounded by `documents`, so it always fits a broadcast.
    rows = (docs.select("doc_id", text_or_empty().alias("text"))
            .where(F.octet_length("text") <= TRAIN_BYTES)
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(documents).toArrow())
    return fit_line_field(rows["text"].combine_chunks(), rows["quality"].to_numpy() == 1)


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                part = batch.slice(a, b - a)
                yield pa.record_batch({"doc_id": part["doc_id"],
                                       "score": pa.array(field.quality(part["text"]))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(run, "doc_id long, score double")


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by a field learnt from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    field = learn_line_field(docs, read_table(spark, data_dir, "labels"))
    return score_documents(docs, field).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
