"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes. Two tokens are linked if they share a byte.
For each pair of token ids, an inverted list says which documents hold it
linked, as compressed bitmaps: documents are numbered within segments, and of a
segment's bitmap only the 64-bit words that have a bit set are kept.

1. Each task encodes its texts, lines up their tokens and builds the bitmaps of
   its segments. The first plane of a pair marks the documents that hold it. The
   planes after it have the binary digits of how often, less one.
2. Set bits are counted and summed per pair: in how many documents it occurs.
3. The bitmaps bring the counts back to their documents.

A text is cut before spaces that follow another character. No token of either
vocabulary reaches over such a place, so equal parts are encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acuity.llm.near_dedup import chunks
from acuity.llm.storage import saved
from acuity.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How the byte-level tokenizer splits text before it merges bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PART = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*(?:\s+\Z)?|\s+")
_PLACE_TO_CUT = re.compile(r"\S(?= \s*\S)")
STRETCH = 8 << 20  # characters and bytes of text that are worked on together
SEGMENT = 1 << 14  # documents at most
WORDS = SEGMENT // 64  # 64-bit words in a plane
ROW = ("segment long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
       "groups_sha256 string, a int, b int, n_docs long, cells array<int>, bits array<long>")


@cache
def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Encodes parts of texts with both tokenizers and lines up the tokens."""

    def __init__(self, byte_bpe: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        spec = json.loads(byte_bpe)
        special = {t["content"] for t in spec["added_tokens"]}
        # Ids follow the order of the merges, so they serve as ranks.
        ranks = {bytes(byte_letters()[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encode_a = Encoding("byte-level", pat_str=BYTE_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={}).encode_ordinary
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.sizes = [np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b)]
        most = max(map(len, self.sizes))
        # An id as text, followed by a comma, a bar or a semicolon.
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(most)]
        self.most = most

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        if self.pieces.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    def align(self, parts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For distinct parts that start with a space: figures, groups, and links with their owners.

        Figures are (n_a, n_b, n_groups, n_links) per part, or -1 where the
        tokens do not spell the part. A link is (a << 16) + b.
        """
        tokens_a = [self.encode_a(p) for p in parts]
        tokens_b = self.pieces.encode([p[1:] for p in parts], num_threads=1)
        raw = [p.encode() for p in parts]
        good = np.array([b"".join(map(self.bytes_a.__getitem__, a)) == r
                         and b"".join(map(self.bytes_b.__getitem__, b)) == r
                         for a, b, r in zip(tokens_a, tokens_b, raw)], dtype=bool)
        figures = np.full((len(parts), 4), -1)
        spelt = [""] * len(parts)
        some = np.flatnonzero(good)
        if not len(some):
            return figures, spelt, np.empty(0, np.int64), np.zeros(len(parts) + 1, np.int64)
        n_a, n_b = ([len(t[k]) for k in some.tolist()] for t in (tokens_a, tokens_b))
        a, b = (np.fromiter(chain.from_iterable(t[k] for k in some.tolist()), np.int64)
                for t in (tokens_a, tokens_b))
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        part_ends = np.cumsum([len(raw[k]) for k in some.tolist()])
        # Between two neighbouring ends of either kind lies one link.
        ends = np.union1d(ends_a, ends_b)
        links = (a[np.searchsorted(ends_a, ends)] << 16) + b[np.searchsorted(ends_b, ends)]
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        link_stops = np.searchsorted(ends, part_ends, side="right")
        group_stops = np.searchsorted(common, part_ends, side="right")
        figures[some] = np.stack([n_a, n_b, np.diff(group_stops, prepend=0), np.diff(link_stops, prepend=0)], axis=1)

        # Write the groups in order: first a group's A tokens, then its B tokens.
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        first_b, past_a = np.searchsorted(group_b, group_a), np.searchsorted(group_a, group_b, side="right")
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + first_b] = a + self.most * (common[group_a] == ends_a)
        order[np.arange(len(b)) + past_a] = b + self.most * 2 * (common[group_b] == ends_b)
        names = list(map(self.names.__getitem__, order.tolist()))
        start = 0
        for k, stop in zip(some.tolist(), np.cumsum(np.add(n_a, n_b)).tolist()):
            spelt[k] = "".join(names[start:stop])
            start = stop
        return figures, spelt, links, np.concatenate(([0], np.cumsum(np.maximum(figures[:, 3], 0))))


@cache
def _aligner(byte_bpe: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_bpe, piece_model)


def _stretches(texts: list[str]) -> Iterator[list[tuple[int, list[str]]]]:
    """The parts of all texts, each with its text's number, about STRETCH characters at a time."""
    held, size = [], 0
    for k, text in enumerate(texts):
        start, text = 0, " " + text if text else ""
        while start < len(text):
            cut = _PLACE_TO_CUT.search(text, start + STRETCH)
            end = cut.end() if cut else len(text)
            held.append((k, _PART.findall(text, start, end)))
            size, start = size + end - start, end
            if size >= STRETCH:
                yield held
                held, size = [], 0
    if held:
        yield held


def _postings(keys: np.ndarray, times: np.ndarray) -> dict[str, pa.Array]:
    """One row per pair with its bitmaps. A key is pair * SEGMENT + document."""
    cells, bits = [], []
    for plane in range(int(times.max() - 1).bit_length() + 1 if len(times) else 0):
        on = keys if plane == 0 else keys[((times - 1) >> (plane - 1)) & 1 == 1]
        pair, doc = on // SEGMENT, on % SEGMENT
        cells.append((pair << 16) + plane * WORDS + doc // 64)
        bits.append(np.uint64(1) << (doc % 64).astype(np.uint64))
    if not cells:
        cells, bits = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    cell, bit = np.concatenate(cells), np.concatenate(bits)
    order = np.argsort(cell, kind="stable")
    cell, bit = cell[order], bit[order]
    first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))[:len(cell)])
    cell, word = cell[first], np.bitwise_or.reduceat(bit, first) if len(first) else bit
    pair = cell >> 16
    starts = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1]))[:len(pair)])
    marks = np.where(cell % (1 << 16) < WORDS, np.bitwise_count(word), 0).astype(np.int64)
    ends = pa.array(np.append(starts, len(cell)).astype(np.int32))
    return {"a": pa.array((pair[starts] >> 16).astype(np.int32)), "b": pa.array((pair[starts] % (1 << 16)).astype(np.int32)),
            "n_docs": pa.array(np.add.reduceat(marks, starts) if len(starts) else marks),
            "cells": pa.ListArray.from_arrays(ends, pa.array((cell % (1 << 16)).astype(np.int32))),
            "bits": pa.ListArray.from_arrays(ends, pa.array(word.view(np.int64)))}


def _aligned_segment(aligner: Aligner, texts: list[str]) -> tuple[dict[str, pa.Array], dict[str, pa.Array]]:
    """Columns of the documents of one segment, and of its pairs."""
    totals = np.zeros((len(texts), 4), dtype=np.int64)
    spoilt = np.zeros(len(texts), dtype=bool)
    digests = {}
    keys, times = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for stretch in _stretches(texts):
        number: dict[str, int] = {}
        at = [number.setdefault(p, len(number)) for _, parts in stretch for p in parts]
        figures, spelt, links, starts = aligner.align(list(number))
        start = 0
        for k, parts in stretch:
            groups = "".join(map(spelt.__getitem__, at[start:start + len(parts)]))
            digest = digests.setdefault(k, hashlib.sha256())
            # The last group of a text has no semicolon, so each stretch keeps it for the next.
            digest.update(((";" if totals[k, 0] else "") + groups[:-1]).encode())
            own = figures[at[start:start + len(parts)]]
            spoilt[k] |= bool((own < 0).any())
            totals[k] += own.sum(axis=0)
            start += len(parts)
        at = np.array(at)
        doc = np.repeat([k for k, _ in stretch], [len(parts) for _, parts in stretch])
        sizes = starts[at + 1] - starts[at]
        inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = np.unique(links[np.repeat(starts[at], sizes) + inside] * SEGMENT + np.repeat(doc, sizes),
                          return_counts=True)
        keys.append(found[0])
        times.append(found[1])
    totals[spoilt] = 0
    pairs, n = keys[-1], times[-1]
    if len(keys) > 2:  # a document may go on in the next stretch
        pairs, which = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(n, which, np.concatenate(times))
    fine = ~spoilt[pairs % SEGMENT]
    names = ["n_a", "n_b", "n_groups", "n_links"]
    return ({name: pa.array(totals[:, k]) for k, name in enumerate(names)}
            | {"groups_sha256": pa.array([digests[k].hexdigest() if totals[k, 0] else "" for k in range(len(texts))])},
            _postings(pairs[fine], n[fine]))


def _returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by segment -> the sums of each document that has links."""
    def sums() -> pa.RecordBatch:
        some = np.flatnonzero(totals.any(axis=1))
        return pa.record_batch({
            "segment": pa.array(np.full(len(some), segment)), "place": pa.array(some.astype(np.int32)),
            "n_best": pa.array(totals[some, 0]), "count_sum": pa.array(totals[some, 1])})

    segment, totals = None, np.zeros((SEGMENT, 2), dtype=np.int64)
    for batch in batches:
        owner = batch["segment"].to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1], [True]))) if len(owner) else []
        for start, end in zip(edges[:-1], edges[1:]):
            if owner[start] != segment:
                if segment is not None:
                    yield sums()
                segment, totals = owner[start], np.zeros((SEGMENT, 2), dtype=np.int64)
            rows = batch.slice(start, end - start)
            lists = rows["cells"]
            cell, word = lists.flatten().to_numpy(), rows["bits"].flatten().to_numpy()
            row = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
            set_bits = np.unpackbits(word.view(np.uint8), bitorder="little").reshape(-1, 64)
            k, bit = np.nonzero(set_bits)
            plane, doc = cell[k] // WORDS, cell[k] % WORDS * 64 + bit
            links = np.where(plane == 0, 1, np.int64(1) << np.maximum(plane - 1, 0).astype(np.int64))
            np.add.at(totals[:, 0], doc, links * rows["best"].to_numpy(zero_copy_only=False)[row[k]])
            np.add.at(totals[:, 1], doc, links * rows["count"].to_numpy()[row[k]])
    if segment is not None:
        yield sums()


def align_documents(docs: DataFrame, byte_bpe: bytes, piece_model: bytes) -> DataFrame:
    """How the tokens of every row of ``docs`` (doc_id, text; others are ignored) line up.

    n_a and n_b count tokens; n_groups the stretches between places where tokens
    of both end; n_links the linked token pairs. A pair of ids counts as many
    documents as hold it linked: count_sum adds these counts over a document's
    links, and n_best has its links whose count is the highest of their A id.
    groups_sha256 is the digest of the ids in order. NULL and empty texts, and
    texts that the tokens of either side do not spell, have zeros and ''.
    Rows with a NULL or repeated doc_id are documents of their own.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((byte_bpe, piece_model))  # files of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, len(batch), SEGMENT):
                piece = batch.slice(first, SEGMENT)
                for start, end in chunks(piece["text"], STRETCH):
                    rows = piece.slice(start, end - start)
                    own, pairs = _aligned_segment(aligner, [t or "" for t in rows["text"].to_pylist()])
                    place = pa.array(np.arange(len(rows), dtype=np.int32))
                    for columns in (own | {"place": place, "doc_id": rows["doc_id"]}, pairs):
                        n = len(next(iter(columns.values())))
                        yield _full_row(columns | {"segment": pa.array(np.full(n, segment))}, n)
                    segment += 1

    stored = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ROW),
                   "token-links")
    postings = stored.where("a is not null").select("segment", "a", "b", "n_docs", "cells", "bits")
    counts = postings.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    # An A id has at most as many rows here as the other vocabulary has pieces.
    top = F.max("count").over(Window.partitionBy("a"))
    counts = counts.withColumn("best", F.col("count") == top)
    sums = (postings.drop("n_docs").join(counts, ["a", "b"]).select("segment", "cells", "bits", "count", "best")
            .repartition("segment").sortWithinPartitions("segment")
            .mapInArrow(_returned, "segment long, place int, n_best long, count_sum long"))
    own = stored.where("place is not null").select(
        "segment", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return own.join(sums, ["segment", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256")


def _full_row(columns: dict[str, pa.Array], n: int) -> pa.RecordBatch:
    """The given columns in the order of ROW; the others are NULL."""
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(),
             "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    return pa.record_batch({name: columns[name] if name in columns else pa.nulls(n, kinds[kind])
                            for name, kind in (field.split(" ") for field in ROW.split(", "))})


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """Both tokenizers' files in ``folder``, by default the one TOKENIZER_DIR names."""
    out = []
    for name in (BYTE_FILE, PIECE_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            out.append(f.read())
    return out[0], out[1]


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alignment of every document's byte-level tokens with its subword pieces."""
    return align_documents(read_table(spark, data_dir, "documents"), *tokenizer_files())
