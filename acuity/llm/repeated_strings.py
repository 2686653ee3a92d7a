"""Exact removal of long strings that occur more than once in a corpus.

A suffix array would put equal strings next to each other by sorting. Here the
sort is one of buckets that get finer, and only suffixes that still share a
bucket go on:

1. Each 200-byte string is represented by its anchor, a 100-byte substring
   chosen by content. Blocks of strings with one anchor are sorted by the
   anchor's bucket. A block alone in its bucket has no repeated string, and
   equal blocks are repeated as a whole.
2. Other blocks are cut into shorter runs, with buckets made from the pointers
   at later offsets, and sorted again.
3. What is still open is sorted string by string.

Equal rows of one Arrow batch fold before the shuffle, so a passage in a third
of all documents sends one row per batch. No task holds a bucket in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.llm.hashing import mix, text_bytes
from acuity.llm.near_dedup import chunks
from acuity.llm.suffix_buckets import anchored_blocks, split_runs
from acuity.llm.storage import saved
from acuity.llm.words import text_keys
from acuity.sources.tables import read_table

LENGTH = 200
GRAM = 100
RUN_WIDTHS = (16, 1)

_RUNS = "doc_id long, check long, first long, n long, anchor long, bucket long, own long, state int"
OPEN, REPEATED = 0, 1


def _rows(batch: pa.RecordBatch, offsets: np.ndarray,
          parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Runs of one chunk, found twice here already or not, as rows."""
    first, n, anchor, bucket, own = (np.concatenate(x) for x in zip(*parts))
    owner = np.searchsorted(offsets, first, side="right") - 1
    _, once, back, count = np.unique(own ^ mix(bucket), return_index=True, return_inverse=True,
                                     return_counts=True)
    state = (count[back] > 1).astype(np.int32)
    # One of several equal rows stands for them in the sort; the others are
    # settled and dealt out evenly.
    settled = state.astype(bool)
    settled[once] = False
    bucket[settled] = mix(np.flatnonzero(settled).astype(np.uint64) + bucket[settled])
    own[settled] = 0
    state[settled] = 2
    ids = [batch[c].take(pa.array(owner)) for c in ("doc_id", "check")]
    return pa.record_batch([
        *ids, pa.array(first - offsets[owner]), pa.array(n), pa.array(anchor - offsets[owner]),
        pa.array(bucket.view(np.int64)), pa.array(own.view(np.int64)), pa.array(state)],
        ["doc_id", "check", "first", "n", "anchor", "bucket", "own", "state"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in chunks(batch["text"]):
            part = batch.slice(a, b - a)
            raw, offsets = text_bytes(part["text"])
            found = list(anchored_blocks(raw, offsets, LENGTH, GRAM))
            if found:
                yield _rows(part, offsets, found)


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                part = batch.slice(a, b - a)
                raw, offsets = text_bytes(part["text"])
                runs = part["runs"]
                row = np.repeat(offsets[:-1], runs.value_lengths().to_numpy())
                first, n, anchor = (x.to_numpy() for x in runs.flatten().flatten())
                first, anchor = first + row, anchor + row
                order = np.argsort(first, kind="stable")
                found = list(split_runs(raw, LENGTH, first[order], n[order], anchor[order], width))
                if found:
                    yield _rows(part, offsets, found)
    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (bucket, own) -> repeated runs, and runs that stay open.

    A row is judged by its neighbours alone. Of equal runs, the first one also
    stays open if its bucket holds other runs, which may share part of it.
    """
    def judge(rows: pa.RecordBatch, before: tuple, after: tuple) -> pa.RecordBatch:
        bucket, own = rows["bucket"].to_numpy(), rows["own"].to_numpy()
        state = rows["state"].to_numpy()
        b = np.concatenate(([before[0]], bucket, [after[0]]))
        o = np.concatenate(([before[1]], own, [after[1]]))
        near = b[1:] == b[:-1]
        near[0] &= before[2]
        near[-1] &= after[2]
        same = near & (o[1:] == o[:-1])
        repeated = same[1:] | same[:-1] | (state > 0)
        # The last of equal runs borders on the next kind, the first on the one before.
        opened = (state < 2) & ((near[1:] & ~same[1:]) | (near[:-1] & ~same[:-1]))
        out = []
        for flag, keep in ((REPEATED, repeated), (OPEN, opened)):
            some = rows.filter(pa.array(keep)).select(["doc_id", "check", "first", "n", "anchor"])
            out.append(some.append_column("state", pa.array(np.full(len(some), flag, np.int32))))
        return pa.Table.from_batches(out).combine_chunks()

    none = (0, 0, False)
    before, held = none, None
    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            after = (batch["bucket"][0].as_py(), batch["own"][0].as_py(), True)
            yield from judge(held, before, after).to_batches()
            before = (held["bucket"][-1].as_py(), held["own"][-1].as_py(), True)
        held = batch
    if held is not None:
        yield from judge(held, before, none).to_batches()


def _refined(rows: DataFrame) -> DataFrame:
    dealt = rows.repartition("bucket").sortWithinPartitions("bucket", "own")
    return dealt.mapInArrow(_settle, "doc_id long, check long, first long, n long, anchor long, "
                                     "state int")


def _merge(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite overlapping and touching byte ranges."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.ones(len(first), dtype=bool)
    new[1:] = first[1:] > end[:-1]
    at = np.flatnonzero(new)
    return first[at], end[np.append(at[1:], len(first)) - 1]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans, removed = [], [], []
        for text, runs in zip(batch["text"], batch["runs"]):
            raw = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
            a = b = np.empty(0, dtype=np.int64)
            if runs.is_valid:
                first, n = (x.to_numpy() for x in runs.values.flatten())
                a, b = _merge(first, first + n + LENGTH - 1)
            kept.append(b"".join(raw[x:y] for x, y in zip([0, *b], [*a, len(raw)])))
            spans.append(len(a))
            removed.append(int((b - a).sum()))
        yield pa.record_batch({"doc_id": batch["doc_id"], "check": batch["check"],
                               "kept": pa.array(kept, pa.binary()),
                               "n_removed": pa.array(removed, pa.int64()),
                               "n_spans": pa.array(spans, pa.int64())})


def repeated_runs(docs: DataFrame) -> DataFrame:
    """doc_id, check and runs: where 200-byte strings start that occur elsewhere too.

    A run is (first, n): n strings that start at the bytes first, first + 1, ...
    Texts without such strings have no row.
    """
    texts = docs.select(*text_keys(), "text")
    rows = texts.mapInArrow(_blocks, _RUNS)
    repeated = None
    for width in (*RUN_WIDTHS, None):
        found = saved(_refined(rows), "string-runs")
        here = found.where(F.col("state") == REPEATED)
        repeated = here if repeated is None else repeated.unionByName(here)
        if width:
            open_runs = (found.where(F.col("state") == OPEN).groupBy("doc_id", "check")
                         .agg(F.collect_list(F.struct("first", "n", "anchor")).alias("runs")))
            rows = (texts.join(open_runs, ["doc_id", "check"])
                    .select("doc_id", "check", "text", "runs").mapInArrow(_cut(width), _RUNS))
    return (repeated.groupBy("doc_id", "check")
            .agg(F.collect_list(F.struct("first", "n")).alias("runs")))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id, check, kept (binary), n_removed and n_spans for every row of ``docs``.

    Every byte covered by a string of 200 bytes that starts at two or more
    places in all texts is removed; strings do not cross from one text into the
    next, and all are judged on the input. ``kept`` has the other bytes in
    order, which may cut a character whose bytes were partly shared. A NULL
    text counts as empty and a NULL doc_id as -1. A repeated row repeats all
    its strings. Only doc_id (an integer) and text are read.
    """
    texts = docs.select(*text_keys(), "text")
    return (texts.join(repeated_runs(docs), ["doc_id", "check"], "left")
            .select("doc_id", "check", "text", "runs")
            .mapInArrow(_remove, "doc_id long, check long, kept binary, n_removed long, n_spans long"))


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated, and a digest of what stays."""
    cleaned = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of the text.

    Characters that a cut leaves incomplete go too. Rows keep all columns;
    ``n_chars``, if there is one, follows the text.
    """
    runs = repeated_runs(docs).select(F.col("doc_id").alias("_doc"), F.col("check").alias("_check"),
                                      "runs")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    joined = docs.select(*text_keys("_doc", "_check"), row).join(runs, ["_doc", "_check"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["_row"]
            columns = dict(zip([f.name for f in rows.type], rows.flatten()))
            done = next(_remove(iter([pa.record_batch({
                "doc_id": batch["_doc"], "check": batch["_check"], "text": columns["text"],
                "runs": batch["runs"]})])))
            text = [new.decode("utf-8", "ignore") if n else old.as_py() for new, n, old in zip(
                done["kept"].to_pylist(), done["n_spans"].to_pylist(), columns["text"])]
            columns["text"] = pa.array(text, pa.string())
            if "n_chars" in columns:
                sizes = pc.fill_null(pc.utf8_length(columns["text"]), 0)
                columns["n_chars"] = sizes.cast(columns["n_chars"].type)
            yield pa.record_batch(columns)

    return joined.mapInArrow(cut, docs.schema)
