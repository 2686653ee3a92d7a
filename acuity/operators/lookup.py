"""Exact-text lookup and tier routing.

Complaint texts are compared exactly, with no case folding or trimming. A
text seen with one triage level among training visits is unambiguous and is
answered by lookup; a text seen with more levels is ambiguous and goes to the
specialist; a visit without a complaint, or with an unseen one, goes to the
general model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.config import (ID_COL, LABEL_COL, TEXT_COL, TIER_GENERAL,
                           TIER_LOOKUP, TIER_SPECIALIST)


def label_cardinality(visits: DataFrame, text_col: str = TEXT_COL,
                      label_col: str = LABEL_COL) -> DataFrame:
    """``(text, n_labels, n_visits, label)`` for each distinct non-null text.

    Counted in two steps, first per (text, label) and then per text, so a
    text shared by a large share of visits is collapsed map-side before any
    shuffle. ``label`` is the smallest level seen, which is the only one when
    ``n_labels`` is 1.
    """
    per_pair = (visits.where(F.col(text_col).isNotNull())
                .groupBy(text_col, label_col)
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_pair.groupBy(text_col)
            .agg(F.count(F.lit(1)).alias("n_labels"),
                 F.sum("n").cast("long").alias("n_visits"),
                 F.min(label_col).alias("label")))


def routing_table(visits: DataFrame, text_col: str = TEXT_COL,
                  label_col: str = LABEL_COL) -> DataFrame:
    """The cascade's routing table: ``(text, n_labels, label)``.

    ``label`` is NULL for ambiguous texts. One row per training text.
    """
    card = label_cardinality(visits, text_col, label_col)
    return card.select(
        text_col, "n_labels",
        F.when(F.col("n_labels") == 1, F.col("label")).alias("label"))


def lookup_fit(visits: DataFrame, text_col: str = TEXT_COL,
               label_col: str = LABEL_COL) -> DataFrame:
    """``(text, label, n_visits)`` for every unambiguous training text."""
    return (label_cardinality(visits, text_col, label_col)
            .where(F.col("n_labels") == 1)
            .select(text_col, F.col("label").cast("int").alias("label"), "n_visits"))


def ambiguity_summary(visits: DataFrame, text_col: str = TEXT_COL,
                      label_col: str = LABEL_COL) -> DataFrame:
    """Texts (not visits) of each kind: ``(kind, n_texts, pct, n_visits)``.

    Both kinds are always present; ``pct`` is 0 when there are no texts.
    """
    card = label_cardinality(visits, text_col, label_col)
    amb = F.col("n_labels") > 1
    one = (card.agg(
        F.count_if(~amb).alias("u_texts"), F.count_if(amb).alias("a_texts"),
        F.coalesce(F.sum(F.when(~amb, F.col("n_visits"))), F.lit(0)).alias("u_visits"),
        F.coalesce(F.sum(F.when(amb, F.col("n_visits"))), F.lit(0)).alias("a_visits")))
    total = F.col("u_texts") + F.col("a_texts")

    def pct(n):
        return F.coalesce(F.try_divide(F.col(n) * F.lit(100.0), total), F.lit(0.0))

    return one.select(F.explode(F.array(
        F.struct(F.lit("unambiguous").alias("kind"), F.col("u_texts").cast("long").alias("n_texts"),
                 pct("u_texts").alias("pct"), F.col("u_visits").cast("long").alias("n_visits")),
        F.struct(F.lit("ambiguous").alias("kind"), F.col("a_texts").cast("long").alias("n_texts"),
                 pct("a_texts").alias("pct"), F.col("a_visits").cast("long").alias("n_visits")),
    )).alias("r")).select("r.*")


def lookup_reliability(visits: DataFrame, text_col: str = TEXT_COL,
                       label_col: str = LABEL_COL) -> DataFrame:
    """How often the other visits with the same text foretell a visit's level.

    ``(support, n_visits, n_correct, accuracy)`` by the number of other visits.
    Visits whose others disagree are left out. Counts per text are enough: if a
    text has one level, every visit is foretold rightly; if it has two, only a
    visit that is alone with its level has others that agree, and they are wrong.
    """
    n = F.col("n")
    per_text = (visits.where(F.col(text_col).isNotNull())
                .groupBy(text_col, label_col).agg(F.count(F.lit(1)).alias("n"))
                .groupBy(text_col).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("levels"),
                                       F.count_if(n == 1).alias("alone")))
    tested = F.when(F.col("levels") == 1, n).when(F.col("levels") == 2, F.col("alone")).otherwise(0)
    correct = F.when(F.col("levels") == 1, n).otherwise(0)
    return (per_text.where((n > 1) & (tested > 0))
            .groupBy((n - 1).alias("support"))
            .agg(F.sum(tested).alias("n_visits"), F.sum(correct).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_visits")))


def ambiguous_texts(visits: DataFrame, text_col: str = TEXT_COL,
                    label_col: str = LABEL_COL) -> DataFrame:
    """The set of ambiguous texts, one column."""
    return (label_cardinality(visits, text_col, label_col)
            .where(F.col("n_labels") > 1).select(text_col))


def key_set_cohort(visits: DataFrame, keys: DataFrame, key_col: str = TEXT_COL) -> DataFrame:
    """Rows of ``visits`` whose key is in ``keys`` (a skew-safe semi join)."""
    return visits.join(keys.select(key_col).distinct(), key_col, "left_semi")


def route(visits: DataFrame, routing: DataFrame, text_col: str = TEXT_COL) -> DataFrame:
    """Add ``source`` (tier name) and ``lookup_label`` to each visit.

    One left join to the routing table decides the tier of every row:
    unambiguous text to the lookup tier, ambiguous text to the specialist,
    anything else to the general model. Adaptive execution broadcasts a table
    within ``spark.sql.autoBroadcastJoinThreshold`` bytes; beyond it, the join
    shuffles and only partitions with a hot text are split.
    """
    joined = visits.join(
        routing.select(text_col, F.col("n_labels").alias("_n_labels"),
                               F.col("label").alias("lookup_label")),
        text_col, "left")
    source = (F.when(F.col("_n_labels") == 1, F.lit(TIER_LOOKUP))
              .when(F.col("_n_labels") > 1, F.lit(TIER_SPECIALIST))
              .otherwise(F.lit(TIER_GENERAL)))
    return joined.withColumn("source", source).drop("_n_labels")


def lookup_predict(visits: DataFrame, lookup: DataFrame, id_col: str = ID_COL,
                   text_col: str = TEXT_COL) -> DataFrame:
    """Visits answered by the lookup: ``(id, text, prediction)``."""
    side = lookup.select(text_col, F.col("label").alias("prediction"))
    return (visits.select(id_col, text_col).join(side, text_col, "inner")
            .select(id_col, text_col, F.col("prediction").cast("int")))


def unresolved_rows(visits: DataFrame, routing: DataFrame,
                    text_col: str = TEXT_COL) -> DataFrame:
    """Visits that neither the lookup nor the specialist claims (anti join)."""
    return visits.join(routing.select(text_col), text_col, "left_anti")


def tier_coverage(routed: DataFrame, source_col: str = "source") -> DataFrame:
    """``(source, n, pct)`` for the three tiers; an empty tier shows 0."""
    tiers = [TIER_LOOKUP, TIER_SPECIALIST, TIER_GENERAL]
    counts = routed.agg(*[F.count_if(F.col(source_col) == t).alias(t) for t in tiers])
    total = sum((F.col(t) for t in tiers), F.lit(0))
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("source"), F.col(t).cast("long").alias("n"),
                 F.coalesce(F.try_divide(F.col(t) * F.lit(100.0), total),
                            F.lit(0.0)).alias("pct"))
        for t in tiers])).alias("r")).select("r.*")
