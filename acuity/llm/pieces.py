"""Text to subword pieces and back, with seeded merge dropout.

Symbols of a word merge in the order of the pieces' scores, as a SentencePiece
BPE model defines it. With dropout, a candidate merge is skipped if a hash of
the seed, the document, the word's position and the candidate falls below the
rate. So every occurrence of a word has its own draw, and a text's cut can be
repeated exactly. Pieces always spell the text, whatever was skipped.

A word that comes again is cut once without dropout, and the merges considered
on the way are kept with its pieces. An occurrence that skips none of them has
these pieces; any other is cut by itself.

Words are cut many at a time. Each has a row in a grid, and that row is its
agenda: the rank of the merge that could happen at each place.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.llm.hashing import STEP, mix
from acuity.llm.near_dedup import chunks
from acuity.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_WORDS = 300_000
STRETCH = 1 << 20  # characters of a text that are looked up together
GRID_CELLS = 1 << 20
NEVER = np.iinfo(np.int32).max
# Spaces open a word. Very long words are cut every 4,096 characters.
_WORD = re.compile(r" *[^ ]{1,4096}| +")


class PieceCoder:
    """Encodes and decodes texts with one model, seed and dropout rate.

    Inside, a symbol is a piece's id plus 1, or 0 for a character without a piece.
    """

    def __init__(self, model: bytes, rate: float, seed: int):
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_proto=model)
        self.limit, self.seed = int(rate * 2**32), seed
        self.spelt, self.bytes, symbols = [], [0] * 256, {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
                self.spelt.append(bytes([int(piece[3:-1], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.spelt.append(b"")
            else:
                symbols[piece] = i + 1
                self.spelt.append(piece.replace(SPACE, " ").encode())
        scores = [0.0] + [-sp.get_score(i) for i in range(len(self.spelt))]
        self.rank = np.unique(scores, return_inverse=True)[1].astype(np.int32)
        self.symbol_of = np.zeros(0x110000, dtype=np.int32)
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = symbol
        # The mark for a space would be read back as one, so it is spelt in bytes.
        self.symbol_of[[ord(" "), ord(SPACE)]] = symbols.get(SPACE, 0), 0
        merges = sorted((symbols[p[:k]] * len(scores) + symbols[p[k:]], symbol)
                        for p, symbol in symbols.items() for k in range(1, len(p))
                        if p[:k] in symbols and p[k:] in symbols)
        self.pairs, self.merged = np.array(merges or [(-1, 0)], dtype=np.int64).T.copy()
        self.known: dict[str, bytes] = {}  # pieces without dropout
        self.considered: dict[str, bytes] = {}  # the merges considered for them

    def _skipped(self, keys: np.ndarray, merges: np.ndarray) -> np.ndarray:
        """Which candidate merges the occurrences with these keys skip."""
        return mix(keys + merges * np.uint64(STEP)) >> np.uint64(32) < self.limit

    def _cut(self, words: list[str], keys: np.ndarray | None) -> tuple[list[bytes], list[bytes]]:
        """Ids, four bytes each, of words of similar length, and the merges considered.

        ``keys`` has the draw of each word; without it, nothing is skipped. Merges,
        eight bytes each, are only listed in that case.
        """
        sizes = np.array([len(w) for w in words])
        n, width = len(words), int(sizes.max()) + 2  # a row has an empty cell at both ends
        alive = np.zeros((n, width), dtype=bool)
        alive[:, 1:] = np.arange(width - 1) < sizes[:, None]
        letters = np.array(words, dtype=f"U{width - 2}").view(np.uint32)
        symbols = np.zeros((n, width), dtype=np.int64)
        symbols[:, 1:-1] = self.symbol_of[letters.reshape(n, -1)]
        symbols[~alive] = 0
        symbols, keep = symbols.ravel(), alive.ravel()
        seen = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        after, before = np.arange(1, n * width + 1), np.arange(-1, n * width - 1)
        agenda = np.full(n * width, NEVER, dtype=np.int32)
        merged = np.zeros(n * width, dtype=np.int64)

        def consider(left: np.ndarray, right: np.ndarray) -> None:
            """Put the merge of two neighbouring symbols on the agenda, unless skipped."""
            pair = symbols[left] * len(self.rank) + symbols[right]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            can = self.pairs[at] == pair
            agenda[left] = NEVER
            left, right, made = left[can], right[can], self.merged[at[can]]
            if self.limit:
                row = left // width
                merge = (((left - row * width << 24) + right - row * width) * len(self.rank) + made).astype(np.uint64)
                if keys is None:
                    seen.append((row, merge))
                else:
                    can = ~self._skipped(keys[row], merge)
                    left, made = left[can], made[can]
            agenda[left], merged[left] = self.rank[made], made

        some = np.flatnonzero(keep[:-1] & keep[1:])
        consider(some, some + 1)
        rows = np.arange(n)
        while len(rows):
            best = rows * width + agenda.reshape(n, width)[rows].argmin(axis=1)
            going = agenda[best] < NEVER
            rows, best = rows[going], best[going]
            gone = after[best]
            symbols[best], keep[gone], agenda[gone] = merged[best], False, NEVER
            after[best] = after[gone]
            before[after[gone]] = best
            consider(best, after[best])
            consider(before[best], best)

        ids = (symbols[keep] - 1).astype(np.int32).tobytes()
        ends = (np.cumsum(alive.sum(axis=1)) * 4).tolist()
        out = [ids[start:end] for start, end in zip([0, *ends], ends)]
        for k in np.flatnonzero((alive & (symbols.reshape(n, width) == 0)).any(axis=1)).tolist():
            row = [(symbols[k * width + c + 1], words[k][c])
                   for c in np.flatnonzero(alive[k, 1:])]
            out[k] = np.array([i for s, c in row for i in (
                [s - 1] if s else [self.bytes[b] for b in c.encode()])], dtype=np.int32).tobytes()
        if keys is not None:
            return out, []
        row, merge = map(np.concatenate, zip(*seen))
        order = np.argsort(row, kind="stable")
        merges = merge[order].tobytes()
        stops = (np.searchsorted(row[order], np.arange(n + 1)) * 8).tolist()
        return out, [merges[start:end] for start, end in zip(stops, stops[1:])]

    def _cut_all(self, words: list[str], keys: np.ndarray | None = None) -> tuple[list[bytes], list[bytes]]:
        """Ids and merges of all words, cut with words of similar length."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        sizes, start = sizes[order], 0
        ids: list[bytes] = []
        merges: list[bytes] = []
        while start < len(order):
            bits = int(sizes[start]).bit_length()
            end = min(start + max(1, GRID_CELLS >> bits), int(np.searchsorted(sizes, 1 << bits)))
            some = order[start:end]
            cut = self._cut([words[k] for k in some.tolist()], None if keys is None else keys[some])
            ids += cut[0]
            merges += cut[1]
            start = end
        back = np.argsort(order).tolist()
        return [ids[k] for k in back], [merges[k] for k in back] if keys is None else []

    def _look_up(self, stretches: list[tuple[list[str], np.ndarray]]) -> Iterator[np.ndarray]:
        """The ids of each stretch: its words, and a key for the draw of each."""
        words = [w for part, _ in stretches for w in part]
        counts = Counter(words)
        if len(self.known) + len(counts) > CACHED_WORDS:
            self.known, self.considered = {}, {}
        # With dropout, a word that stands here once is cut with its own draw at once.
        new = [w for w, n in counts.items() if (n > 1 or not self.limit) and w not in self.known]
        for held, cut in zip((self.known, self.considered), self._cut_all(new)):
            held.update(zip(new, cut))
        found = list(map(self.known.get, words))
        if self.limit and words:
            keys = np.concatenate([k for _, k in stretches])
            merges = list(map(self.considered.get, words, repeat(b"")))
            owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, merges), np.int64, len(words)) // 8)
            apart = np.zeros(len(words), dtype=bool)
            apart[[k for k, ids in enumerate(found) if ids is None]] = True
            apart[owner[self._skipped(keys[owner], np.frombuffer(b"".join(merges), np.uint64))]] = True
            rest = np.flatnonzero(apart).tolist()
            for k, ids in zip(rest, self._cut_all([words[k] for k in rest], keys[rest])[0]):
                found[k] = ids
        start = 0
        for part, _ in stretches:
            yield np.frombuffer(b"".join(found[start:start + len(part)]), dtype=np.int32)
            start += len(part)

    def encode_all(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of every text. Its key (a document id) takes part in the draws."""
        out: list[list[np.ndarray]] = [[] for _ in texts]
        held, owners, size = [], [], 0
        for owner, (text, key) in enumerate(zip(texts, keys)):
            start, place = 0, 0
            first = mix(mix(np.array([self.seed % 2**64], np.uint64)) + np.uint64(key % 2**64))
            while start < len(text):
                end = text.find(" ", start + STRETCH)
                end = len(text) if end < 0 else end
                words = _WORD.findall(text, start, end)
                at = np.arange(place, place + len(words), dtype=np.uint64)
                held.append((words, mix(first + at * np.uint64(STEP))))
                owners.append(owner)
                size, start, place = size + end - start, end, place + len(words)
                if size >= STRETCH:
                    for k, ids in zip(owners, self._look_up(held)):
                        out[k].append(ids)
                    held, owners, size = [], [], 0
        for k, ids in zip(owners, self._look_up(held)):
            out[k].append(ids)
        return [np.concatenate(parts) if parts else np.empty(0, np.int32) for parts in out]

    def encode(self, text: str, key: int = 0) -> list[int]:
        return self.encode_all([text], [key])[0].tolist()

    def decode(self, ids: list[int] | np.ndarray) -> str:
        parts = (np.asarray(ids[k:k + STRETCH], dtype=np.int32).tolist() for k in range(0, len(ids), STRETCH))
        return b"".join(b"".join(map(self.spelt.__getitem__, part)) for part in parts).decode()


@cache
def _coder(model: bytes, rate: float, seed: int) -> PieceCoder:
    return PieceCoder(model, rate, seed)


def model_bytes(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes, rate: float = 0.1, seed: int = 1) -> DataFrame:
    """``docs`` with pieces (array of int), n_pieces and lossless.

    ``lossless`` says that decoding the pieces gave the text again, character
    for character. NULL and empty texts have no pieces. Texts are words with
    their leading spaces; no space is added in front. Columns of these three
    names are replaced.
    """
    added = ["pieces", "n_pieces", "lossless"]
    others = [c for c in docs.columns if c not in added]
    row = F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value, rate, seed)
        for batch in batches:
            for start, end in chunks(batch["text"]):
                part = batch.slice(start, end - start)
                texts = [t or "" for t in part["text"].to_pylist()]
                pieces = coder.encode_all(texts, [k or 0 for k in part["key"].to_pylist()])
                sizes = np.array([len(p) for p in pieces])
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.record_batch({
                    "row": part["row"],
                    "pieces": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces))),
                    "n_pieces": pa.array(sizes),
                    "lossless": pa.array([coder.decode(p) == t for p, t in zip(pieces, texts)])})

    inner = docs.select(row, "text", F.col("doc_id").cast("long").alias("key"))
    kind = inner.schema["row"].dataType.simpleString()
    schema = f"row {kind}, pieces array<int>, n_pieces long, lossless boolean"
    return inner.mapInArrow(run, schema).select("row.*", *added)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document, under seed 1 and a dropout rate of 0.1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, model_bytes()).select("doc_id", "n_pieces", "lossless", "pieces")
