"""The most similar known text for each new one, found exactly.

The similarity of two texts is the Jaccard similarity of their terms (distinct
tokens and pairs of adjacent tokens). Both sides are dealt into blocks, and each
block of new texts meets each block of known texts in one group. There the terms
that two texts share are counted with lists of the known texts per term, so a
pair of texts costs a few numbers and never a row, even if long notes are made of
the same phrases. Blocks have a fixed size, so memory does not grow with the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.functions.text import terms
from acuity.session import cut_lineage, spread

NEW_BLOCK = 4_000
KNOWN_BLOCK = 10_000
_RESULT = pa.schema([("text", pa.string()), ("match", pa.string()), ("similarity", pa.float64())])


def _best_of_block(new: pa.Table, known: pa.Table) -> pa.Table:
    """The most similar ``match`` in ``known`` for each text of ``new`` that shares a term with one."""
    known = known.sort_by("match")  # by code point, so the first of equals is the smallest
    new_terms, known_terms = (t["terms"].combine_chunks() for t in (new, known))
    if not len(new_terms) or not len(known_terms):
        return _RESULT.empty_table()
    known_size = pc.list_value_length(known_terms).to_numpy()
    coded = known_terms.flatten().dictionary_encode()
    code = coded.indices.to_numpy()
    having = pc.list_parent_indices(known_terms).to_numpy()[np.argsort(code, kind="stable")]
    start = np.concatenate([[0], np.cumsum(np.bincount(code, minlength=len(coded.dictionary)))])
    asked = pc.index_in(new_terms.flatten(), value_set=coded.dictionary).fill_null(-1).to_numpy()
    ends = np.cumsum(pc.list_value_length(new_terms).to_numpy())
    row, match, similarity = [], [], []
    for k, own in enumerate(np.split(asked, ends[:-1])):
        lists = [having[start[c]:start[c + 1]] for c in own if c >= 0]
        if lists:
            common = np.bincount(np.concatenate(lists), minlength=len(known_size))
            scores = common / (len(own) + known_size - common)
            best = int(np.argmax(scores))
            row.append(k), match.append(best), similarity.append(float(scores[best]))
    return pa.Table.from_arrays([new["text"].take(pa.array(row, pa.int64())), known["match"].take(pa.array(match, pa.int64())),
                                 pa.array(similarity, pa.float64())], schema=_RESULT)


def _with_terms(texts: DataFrame, text_col: str, name: str) -> DataFrame:
    """Each distinct text as ``name`` with its distinct terms, stored; texts without a term are left out."""
    return cut_lineage(spread(texts.select(F.col(text_col).alias(name)).distinct())
                       .select(name, F.array_distinct(terms(name)).alias("terms"))).where(F.size("terms") > 0)


def best_matches(texts: DataFrame, candidates: DataFrame, text_col: str) -> DataFrame:
    """``(text_col, match_text, similarity)`` for each distinct text that shares a term with a candidate."""
    new, known = _with_terms(texts, text_col, "text"), _with_terms(candidates, text_col, "match")
    known_blocks = known.count() // KNOWN_BLOCK + 1
    # Enough groups for every core, also if the texts are few.
    cores = texts.sparkSession.sparkContext.defaultParallelism
    new_blocks = max(new.count() // NEW_BLOCK + 1, 4 * cores // known_blocks)

    def dealt(df: DataFrame, name: str, own: str, n: int, other: str, n_other: int) -> DataFrame:
        """Each text once for every block of the other side."""
        others = F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))
        return df.select(name, "terms", F.pmod(F.xxhash64(name), F.lit(n)).alias(own), F.explode(others).alias(other))

    pairs = (dealt(new, "text", "new_block", new_blocks, "known_block", known_blocks).groupBy("new_block", "known_block")
             .cogroup(dealt(known, "match", "known_block", known_blocks, "new_block", new_blocks)
                      .groupBy("new_block", "known_block"))
             .applyInArrow(_best_of_block, "text string, match string, similarity double"))
    top = pairs.groupBy("text").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "match")).alias("b"))
    return top.select(F.col("text").alias(text_col), F.col("b.match").alias("match_text"),
                      (-F.col("b.s")).alias("similarity"))
