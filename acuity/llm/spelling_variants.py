"""Group rare spellings under the frequent word they differ from by one letter.

Candidates come from pivotal bigrams. The bigrams of a word are ordered from
rare to common over the whole dictionary, and its first three are its prefix.
One edit can spoil at most one of two bigrams that do not overlap. So two such
bigrams of the prefix, the pivots, are enough: if two words are one edit apart,
a pivot of the word whose prefix ends earlier stands in the other one's prefix,
at the same place or one place off. The edit lies on one side of that pivot, so
all letters on the other side are equal as well. A join on the pivot with these
letters and on word length finds the pairs. One edit leaves the first or the
last three letters as they are and changes the set of letters by two at most.
This rules out most of the false pairs, and the edit distance confirms the rest.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.llm.storage import saved
from acuity.llm.words import text_or_empty
from acuity.session import spread
from acuity.sources.tables import read_table

MIN_LENGTH = 7
MIN_COUNT = 2
NOISE = 31  # one run in so many loses a letter
FORM_RATIO = 10
# Shorter runs can never give a word of MIN_LENGTH.
LONG_RUN = rf"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX = 3  # bigrams that one edit cannot all spoil, as at most two of them overlap it
SIGNATURE = ["word", "n", "head", "tail", "letters", "last", "pivot", "length", "part"]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words counted MIN_COUNT times or more.

    Words are runs of Latin letters with A-Z lower-cased. One run in NOISE,
    drawn by a hash of document and run, loses one letter: made-up typing
    errors whose right spelling is known. NULL texts have no words.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    runs = docs.select(doc_id.alias("doc"), F.explode(
        F.regexp_extract_all(text_or_empty(), F.lit(LONG_RUN), F.lit(0))).alias("run"))
    runs = runs.select("doc", F.translate("run", UPPER, LOWER).alias("run"))
    draw = F.crc32(F.concat("doc", F.lit(":"), "run").cast("binary"))
    place = (F.col("draw") % F.char_length("run")).cast("int")
    cut = F.concat(F.col("run").substr(F.lit(1), place), F.col("run").substr(place + 2, F.char_length("run")))
    word = F.when(F.col("draw") % NOISE == 0, cut).otherwise(F.col("run"))
    return (runs.withColumn("draw", draw).select(word.alias("word"))
            .where(F.char_length("word") >= MIN_LENGTH)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT))


def prefix_and_pivots(word: str, order: dict[str, tuple[int, int]]) -> tuple[list[tuple], list[tuple]]:
    """The prefix of a word and its two pivots, as (rank, count, bigram, place).

    ``order`` has the rank of each bigram, from rare to common, and its count.

    The prefix holds every place of its last bigram, so equal bigrams cannot
    push each other out. Of all pairs of bigrams that do not overlap, the pivots
    have the smallest sum of counts, found from left to right: the best partner
    of a bigram is the rarest one that ends before it starts.
    """
    grams = [(*order[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1)]
    last = sorted(grams)[PREFIX - 1][0]
    prefix = [g for g in grams if g[0] <= last]
    least, pivots, partner = math.inf, [], None
    waiting: list[tuple] = []
    for gram in prefix:
        while waiting and waiting[0][3] <= gram[3] - 2:
            ended = waiting.pop(0)
            partner = min(partner or ended, ended)
        if partner and partner[1] + gram[1] < least:
            least, pivots = partner[1] + gram[1], [partner, gram]
        waiting.append(gram)
    return prefix, pivots


def _packed(letters: str) -> int:
    """Up to three letters as one number."""
    return sum(ord(c) << 21 * k for k, c in enumerate(letters))


def _letter_set(word: str) -> int:
    """A bit for each letter that occurs; letters may share one."""
    bits = 0
    for c in set(word):
        bits |= 1 << ord(c) % 63
    return bits


def _sides(word: str) -> list[tuple[int, int]]:
    """For each bigram, checksums of the letters up to its end and from its start, marked by side."""
    up, down = [0], [0]
    for a, b in zip(word, reversed(word)):
        up.append(zlib.crc32(a.encode(), up[-1]))
        down.append(zlib.crc32(b.encode(), down[-1]))
    return [(2 * up[k + 2], 2 * down[len(word) - k] + 1) for k in range(len(word) - 1)]


def _signatures(order: dict[str, tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                prefix, pivots = prefix_and_pivots(word, order)
                own = (word, n, _packed(word[:3]), _packed(word[-3:]), _letter_set(word), max(prefix)[0])
                sides, size = _sides(word), len(word)
                rows += [(*own, False, size, side) for _, _, _, k in prefix for side in sides[k]]
                rows += [(*own, True, size + longer, side)
                         for _, _, _, k in pivots for side in sides[k] for longer in (-1, 0, 1)]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], SIGNATURE)
    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near``, with their counts, of words one edit apart, in both directions.

    ``words`` has ``word`` (distinct, of at least six code points) and ``n``.
    """
    # There are at most as many bigrams as pairs of letters, 8,100, however large the dictionary is.
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1),
                        lambda i: F.col("word").substr(i, F.lit(2)))
    counts = words.select(F.explode(pairs).alias("gram")).groupBy("gram").count().collect()
    order = {gram: (rank, n) for rank, (n, gram) in enumerate(sorted((n, gram) for gram, n in counts))}
    kinds = {"word": "string", "pivot": "boolean"}
    signed = spread(words.select("word", "n")).mapInArrow(
        _signatures(order), ", ".join(f"{name} {kinds.get(name, 'long')}" for name in SIGNATURE))
    pivots = signed.where("pivot").drop("pivot")
    prefixes = signed.where("not pivot").select(
        "length", "part", *[F.col(c).alias(f"near_{c}") for c in ("word", "n", "head", "tail", "letters", "last")])
    # Each pair is found from the word whose prefix ends earlier; of two equal ends, from the smaller word.
    found = (pivots.join(prefixes, ["length", "part"])
             .where("head = near_head or tail = near_tail")
             .where("bit_count(letters ^ near_letters) <= 2")
             .where("last < near_last or (last = near_last and word < near_word)")
             .where(F.levenshtein("word", "near_word", 1) == 1)
             .select("word", "n", F.col("near_word").alias("near"), "near_n").distinct())
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                            F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. ``forms``: word, form, form_n.

    Every step multiplies the count by FORM_RATIO or more, which bounds the
    chain's length; each join doubles the steps taken.
    """
    most = forms.agg(F.max("form_n")).first()[0] or 1
    steps = max(1, math.floor(math.log(most, FORM_RATIO)) + 1)
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return roots


def spelling_forms(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n for every row of ``words``.

    A word's form is its most frequent near word, if that is at least FORM_RATIO
    times as frequent; ties go to the first in code-point order. The root is the
    last word that forms lead to, or the word itself. Without near words,
    n_near is 0 and form is NULL. An empty dictionary gives no rows.
    """
    first: Column = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("top"))
    ranked = words.select("word", "n").join(near, "word", "left")
    is_form = -F.col("top.n") >= FORM_RATIO * F.col("n")
    ranked = saved(ranked.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("top.near")).alias("form"), F.when(is_form, -F.col("top.n")).alias("form_n")),
        "spelling-forms")
    roots = _roots(ranked.where("form is not null"))
    return ranked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form and root of every long word of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return spelling_forms(saved(count_words(docs), "word-counts"))
