"""Licence notices in documents, found by votes on diagonals.

Notices are known texts. Where a document repeats one, the word pairs they
share lie on one diagonal: the same difference between position in the
document and position in the notice. Inserted or missing words move the match
to a neighbouring diagonal. So shared word pairs vote for diagonals, and
neighbouring diagonals merge into one span. A span with enough votes is then
verified: the pairs must follow each other as in the notice, and the words that
tell the licence from others with nearly the same notice must be among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acuity.llm.words import split_words, text_keys, text_or_empty, window_hashes
from acuity.sources.tables import read_table

GRAM = 2
COVERAGE = 0.7
NOT_WORD_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence. They must stand word for word.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Opening sentences and tags of common licences.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this "
               "file except in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
]

# Words that tell a licence from others with nearly the same notice. They must stand word for word.
TELLING = {"apache": "apache license", "gpl": "gnu general", "lgpl": "lesser general",
           "mpl": "mozilla public", "cc-by": "by 4", "cc-by-sa": "by sa 4", "cc-by-nc": "by nc 4",
           "cc-by-nd": "by nd 4"}


def _grams(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by n_words and the hashes of its word pairs, in order."""
    words = texts.withColumn("_words", split_words(F.lower(text_or_empty()), NOT_WORD_RUN)) \
        .drop("text").withColumn("n_words", F.size("_words").cast("long"))
    return window_hashes(words, "_words", GRAM, "grams", short_as_one=False).drop("_words")


def _telling_pairs(text: str, telling: str | None) -> list[int]:
    """Places of the word pairs of ``text`` that the words ``telling`` make up."""
    words, wanted = ([w for w in re.split(NOT_WORD_RUN, t.lower()) if w] for t in (text, telling or ""))
    for k in range(len(words) - len(wanted) + 1):
        if wanted and words[k:k + len(wanted)] == wanted:
            return list(range(k, k + len(wanted) - 1))
    return []


def _notice_grams(spark: SparkSession, notices: list[tuple[str, str]],
                  phrases: dict[str, str], telling: dict[str, str]) -> DataFrame:
    rows = [(i, label, exact, text, _telling_pairs(text, None if exact else telling.get(label)))
            for i, (label, exact, text) in enumerate(
                [*((label, True, text) for label, text in phrases.items()),
                 *((label, False, text) for label, text in notices)])]
    known = _grams(spark.createDataFrame(
        rows, "notice int, label string, exact boolean, text string, telling array<int>"))
    return known.select("notice", "label", "exact", "telling", F.size("grams").alias("n_grams"),
                        F.posexplode("grams").alias("at", "gram"))


def _matches(hits: list[tuple[int, int]], n_grams: int, reach: int, need: float,
             telling: list[int]) -> Iterator[tuple[int, float]]:
    """First word and coverage of every place where a notice stands.

    ``hits`` are shared pairs as (position, place in the notice), sorted. A
    notice is a chain of them that rises in both, shifts by at most ``reach``
    words from one pair to the next and leaves out no telling pair.
    """
    chains: list[tuple[int, int, int, int]] = []  # last position and place, pairs, first word
    found: dict[int, tuple[int, int]] = {}  # first word -> pairs, last position
    near = 0
    for pos, at in hits:
        while near < len(chains) and chains[near][0] < pos - n_grams - reach:
            near += 1
        told = max((t for t in telling if t < at), default=-1)
        n, first = int(told < 0), pos
        for p, a, pairs, start in chains[near:]:
            if (p < pos and told <= a < at and abs(pos - at - p + a) <= reach
                    and (pairs + 1, start) > (n, first)):
                n, first = pairs + 1, start
        if n:
            chains.append((pos, at, n, first))
            if n / n_grams >= need and all(t <= at for t in telling):
                found[first] = max(found.get(first, (0, 0)), (n, pos))
    best = None
    for first, (n, last) in sorted(found.items()):  # of overlapping chains, the longest
        if best and first > best[2]:
            yield best[0], best[1] / n_grams
            best = None
        if not best or n > best[1]:
            best = first, n, last
    if best:
        yield best[0], best[1] / n_grams


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate spans -> the notices that really stand there."""
    for batch in batches:
        rows, places = [], []
        for k, span in enumerate(batch.select(["n_grams", "reach", "need", "telling", "lines"]).to_pylist()):
            hits = sorted((x["diagonal"] + at, at) for x in span.pop("lines") for at in x["ats"])
            for place in _matches(hits, **span):
                rows.append(k)
                places.append(place)
        out = batch.select(["doc_id", "check", "label", "exact"]).take(pa.array(rows, pa.int64()))
        yield pa.record_batch([*out.columns, pa.array([p for p, _ in places], pa.int32()),
                               pa.array([c for _, c in places], pa.float64())],
                              names=[*out.schema.names, "first_word", "coverage"])


def license_spans(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  phrases: dict[str, str] = PHRASES, telling: dict[str, str] = TELLING) -> DataFrame:
    """doc_id, check, label, exact, first_word and coverage of every notice found.

    A phrase counts once per place where all its words follow each other. Other
    notices count where the share COVERAGE of their word pairs stands in order,
    with the label's ``telling`` words among them; between two pairs, words up to
    a tenth of the notice may be skipped or inserted. Words are runs of a-z
    (after lower-casing), digits and characters beyond ASCII. NULL and empty
    texts have no words.
    """
    known = _notice_grams(docs.sparkSession, notices, phrases, telling)
    rolling = _grams(docs.select(*text_keys(), "text")).select(
        "doc_id", "check", F.posexplode_outer("grams").alias("pos", "gram"))
    # The notices are the few lines above, so they always fit a broadcast.
    hits = rolling.join(F.broadcast(known), "gram")
    notice = ["doc_id", "check", "notice", "label", "exact", "telling", "n_grams"]
    diagonals = (hits.groupBy(*notice, (F.col("pos") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("at").alias("ats")))
    places = Window.partitionBy("doc_id", "check", "notice").orderBy("diagonal")
    reach = F.when(F.col("exact"), 0).otherwise(F.greatest(F.lit(1), F.floor(F.col("n_grams") / 10)))
    apart = F.col("diagonal") - F.lag("diagonal").over(places) > reach
    spans = (diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("_new").over(places))
             .groupBy(*notice, "span")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("votes"),
                  F.collect_list(F.struct("diagonal", "ats")).alias("lines")))
    need = F.when(F.col("exact"), 1.0).otherwise(COVERAGE)
    return (spans.where(F.col("votes") / F.col("n_grams") >= need)
            .select("doc_id", "check", "label", "exact", "n_grams", reach.cast("int").alias("reach"),
                    need.alias("need"), "telling", "lines")
            .mapInArrow(_verify, "doc_id long, check long, label string, exact boolean, "
                                 "first_word int, coverage double"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, licence phrases and licence labels of every document.

    ``score`` is the best coverage of a notice, 1 for a phrase, 0 without any.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    place = F.when(F.col("exact"), F.col("first_word")).cast("long")

    def names(which: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(which)), ",")

    found = license_spans(docs).groupBy("doc_id", "check").agg(
        F.count(place).alias("n_base"), F.min(place).alias("first_word"),
        F.max(place).alias("last_word"), names(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        names(F.col("label")).alias("labels"), F.max("coverage").alias("score"))
    sizes = docs.select(*text_keys(), F.size(split_words(F.lower(text_or_empty()), NOT_WORD_RUN))
                        .cast("long").alias("n_words"))
    return sizes.join(found, ["doc_id", "check"], "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
