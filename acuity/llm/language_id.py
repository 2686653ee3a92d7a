"""The language of a text, by a small convolutional network over its bytes.

A text is cut into windows of WINDOW bytes. Filters two, three and four bytes
wide slide over a window, the strongest answer of each filter is kept, and a
softmax turns these into a probability per language. A text's probabilities are
the mean over all of its windows, weighted by their bytes.

The network is small, so a bounded sample of labelled texts trains it in a few
seconds. It is applied to Arrow batches, thousands of windows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.llm.hashing import text_bytes
from acuity.llm.near_dedup import chunks
from acuity.llm.words import text_or_empty
from acuity.operators.ordering import top_k_per_group
from acuity.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
CODE = 8  # numbers that stand for a byte
FILTERS = 16  # of each width
TILE = 256  # windows worked on together
TRAIN_TILE = 64
UNKNOWN = "und"
TRAIN_TEXTS = 1000  # per language, at most; Spark cuts groups of up to 1,000 before it shuffles them
TRAIN_WINDOWS = 3  # per text


@dataclass
class ByteNetwork:
    """Weights of the network. Byte 0 fills the end of a window and has no code."""

    languages: list[str]
    codes: np.ndarray  # (256, CODE)
    filters: np.ndarray  # (widest * CODE, filters of all widths)
    shift: np.ndarray
    output: np.ndarray  # (filters, languages)
    bias: np.ndarray

    def forward(self, windows: np.ndarray, with_places: bool = False) -> tuple[np.ndarray | None, ...]:
        """Probabilities, each filter's strongest answer, all spans of codes and, if asked, its place there."""
        n, length = windows.shape
        wide = max(WIDTHS)
        coded = np.zeros((n, length + wide - 1, CODE), dtype=np.float32)
        coded[:, :length] = self.codes[windows]
        spans = np.lib.stride_tricks.sliding_window_view(coded.reshape(n, -1), wide * CODE, axis=1)[:, ::CODE]
        spans = np.ascontiguousarray(spans)
        answers = (spans.reshape(n * length, -1) @ self.filters).reshape(n, length, -1)
        places = answers.argmax(axis=1) if with_places else None
        best = np.maximum(answers.max(axis=1) + self.shift, 0)
        score = best @ self.output + self.bias
        odds = np.exp(score - score.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True), best, spans, places

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Probabilities of every text; an empty text has those of an empty window."""
        raw, offsets = text_bytes(texts)
        sizes = np.diff(offsets)
        counts = np.maximum(-(-sizes // WINDOW), 1)
        owner = np.repeat(np.arange(len(texts)), counts)
        starts = offsets[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
        ends = np.minimum(starts + WINDOW, offsets[owner + 1])
        total = np.zeros((len(texts), len(self.languages)))
        padded = np.concatenate((raw, np.zeros(WINDOW, dtype=np.uint8)))
        for k in range(0, len(owner), TILE):
            at = starts[k:k + TILE, None] + np.arange(WINDOW)
            windows = np.where(at < ends[k:k + TILE, None], padded[at], 0)
            size = np.maximum(ends[k:k + TILE] - starts[k:k + TILE], 1)[:, None]
            np.add.at(total, owner[k:k + TILE], self.forward(windows)[0] * size)
        return total / np.maximum(sizes, 1)[:, None]


def _new_network(languages: list[str], rng: np.random.Generator) -> ByteNetwork:
    n = FILTERS * len(WIDTHS)
    filters = rng.normal(0, 0.2, (max(WIDTHS) * CODE, n))
    return ByteNetwork(languages, *[x.astype(np.float32) for x in (
        rng.normal(0, 0.5, (256, CODE)), filters * _inside(), np.zeros(n),
        rng.normal(0, 0.2, (n, len(languages))), np.zeros(len(languages)))])


def _inside() -> np.ndarray:
    """1 for the weights inside a filter's width, 0 after it."""
    widths = np.repeat(WIDTHS, FILTERS)
    return (np.repeat(np.arange(max(WIDTHS)), CODE)[:, None] < widths).astype(np.float32)


def fit_network(windows: np.ndarray, truth: np.ndarray, languages: list[str],
                passes: int = 6, rate: float = 0.004, seed: int = 1) -> ByteNetwork:
    """Minimise cross-entropy with Adam. ``truth`` has positions in ``languages``.

    Every language has the same weight in total, however many windows it has.
    """
    rng = np.random.default_rng(seed)
    net = _new_network(languages, rng)
    inside = _inside()
    share = len(truth) / (len(languages) * np.maximum(np.bincount(truth, minlength=len(languages)), 1))
    names = ["codes", "filters", "shift", "output", "bias"]
    mean = {k: np.zeros_like(getattr(net, k)) for k in names}
    spread = {k: np.zeros_like(getattr(net, k)) for k in names}
    steps = 0
    for _ in range(passes):
        order = rng.permutation(len(truth))
        for start in range(0, len(order), TRAIN_TILE):
            rows = order[start:start + TRAIN_TILE]
            seen = windows[rows]
            odds, best, spans, place = net.forward(seen, with_places=True)
            odds[np.arange(len(rows)), truth[rows]] -= 1
            error = odds * share[truth[rows]][:, None].astype(np.float32) / len(rows)
            back = (error @ net.output.T) * (best > 0)
            # Only the span with the strongest answer of a filter has a part in its error.
            chosen = spans[np.arange(len(rows))[:, None], place]
            slope = {"output": best.T @ error, "bias": error.sum(axis=0), "shift": back.sum(axis=0),
                     "filters": np.einsum("nfc,nf->cf", chosen, back) * inside,
                     "codes": np.zeros_like(net.codes)}
            to_codes = (back[:, :, None] * net.filters.T).reshape(-1, CODE)
            at = (place[:, :, None] + np.arange(max(WIDTHS))).reshape(len(rows), -1)
            bytes_seen = np.pad(seen, ((0, 0), (0, max(WIDTHS) - 1)))[np.arange(len(rows))[:, None], at]
            np.add.at(slope["codes"], bytes_seen.ravel(), to_codes)
            slope["codes"][0] = 0
            steps += 1
            for k in names:
                mean[k] = 0.9 * mean[k] + 0.1 * slope[k]
                spread[k] = 0.99 * spread[k] + 0.01 * slope[k] ** 2
                step = mean[k] / (1 - 0.9**steps) / (np.sqrt(spread[k] / (1 - 0.99**steps)) + 1e-8)
                setattr(net, k, (getattr(net, k) - rate * step).astype(np.float32))
    net.codes[0] = 0
    return net


def held_out() -> Column:
    """A third of all ids, which the fit never sees."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def learn_languages(docs: DataFrame, texts: int = TRAIN_TEXTS) -> ByteNetwork | None:
    """Fit on windows of at most ``texts`` labelled texts per language, chosen by a hash.

    Each gives TRAIN_WINDOWS windows from places drawn by a hash. Held-out ids,
    NULL languages and texts without a letter take no part. None without any text.
    """
    known = (docs.where(~held_out() & F.col("lang").isNotNull() & has_letter())
             .select("lang", "text", F.xxhash64("doc_id", "text").alias("draw")))
    length = F.char_length("text")
    places = [F.pmod(F.xxhash64("draw", F.lit(k)), F.greatest(length - WINDOW, F.lit(0)) + 1).cast("int") + 1
              for k in range(TRAIN_WINDOWS)]
    cut = known.select("lang", "draw", F.array_distinct(F.array(
        *[F.col("text").substr(p, F.lit(WINDOW)) for p in places])).alias("windows"))
    rows = (top_k_per_group(cut, ["lang"], [F.col("draw"), F.col("windows")], texts, salt_col=F.col("draw"))
            .select("lang", F.explode("windows").alias("window")).orderBy("lang", "window").toArrow())
    if not len(rows):
        return None
    languages, truth = np.unique(rows["lang"].to_numpy(), return_inverse=True)
    windows = np.zeros((len(rows), WINDOW), dtype=np.uint8)
    for k, text in enumerate(rows["window"].to_pylist()):
        raw = text.encode()[:WINDOW]
        windows[k, :len(raw)] = np.frombuffer(raw, dtype=np.uint8)
    return fit_network(windows, truth, languages.tolist())


def has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def identify(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score, the probability of that language, for every row of ``docs``.

    NULL texts and texts without a letter are ``und`` with score 0, and so is
    every text if there is no network. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunks(batch["text"]):
                part = batch.slice(start, end - start)
                odds = net.of_texts(part["text"])
                best = odds.argmax(axis=1)
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "letters": part["letters"],
                    "lang_pred": pa.array(np.array(net.languages, dtype=object)[best], pa.string()),
                    "score": pa.array(np.clip(odds.max(axis=1), 0, 1).astype(np.float64))})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter().alias("letters"))
    if net is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.mapInArrow(run, "doc_id long, letters boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network fitted on two thirds of the ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return identify(docs, learn_languages(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
