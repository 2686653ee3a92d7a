"""Column expressions over words, shared by the corpus operators.

Everything here runs inside the JVM. An array whose items are looked up inside
a lambda must be a column of its own (see ``evaluated``): an expression named
there would be evaluated again for every item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
NOT_ALNUM_RUN = r"[^\p{L}\p{N}]+"


def text_or_empty(col: str | Column = "text") -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def split_words(text: Column, separators: str = BLANK_RUN) -> Column:
    """Array of the words between ``separators``; empty for a text without words."""
    parts = F.split(text, separators)
    # A separator at either end leaves one empty string there.
    return F.array_remove(parts, "")


def evaluated(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later steps read and never compute again.

    The optimiser may copy a plain column's expression into the steps that use
    it; it does not look through a generated row.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def window_hashes(df: DataFrame, words: str, width: int, out: str,
                  short_as_one: bool = True) -> DataFrame:
    """Add ``out``: a 64-bit hash of every run of ``width`` words, in order.

    A text with 1 to ``width - 1`` words has its whole sequence as the only
    window, or no window if ``short_as_one`` is false.
    """
    h = "_word_hashes"
    df = evaluated(df, h, F.transform(words, lambda w: F.xxhash64(w)))
    n = F.size(h)
    runs = F.transform(h, lambda x, i: F.xxhash64(
        x, *[F.get(F.col(h), i + k) for k in range(1, width)]))
    full = F.slice(runs, F.lit(1), F.greatest(n - (width - 1), F.lit(0)))
    if short_as_one:
        full = F.when((n > 0) & (n < width), F.slice(runs, 1, 1)).otherwise(full)
    return df.withColumn(out, full).drop(h)


def text_keys(doc_id: str = "doc_id", check: str = "check") -> list[Column]:
    """The columns that name a row of a document table: its id and a checksum.

    Results aggregated per document are joined back on both, so a repeated id
    with another text keeps its own result. A NULL id counts as -1 and a NULL
    text as empty.
    """
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias(doc_id),
            F.crc32(text_or_empty().cast("binary")).alias(check)]
