"""Complaint-text reports and the exact-text lookup tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.config import ID_COL, LABEL_COL, TEXT_COL
from acuity.operators import lookup as lk
from acuity.operators.complaints import complaint_variants, latest_complaints
from acuity.operators.text_match import best_matches
from acuity.plans.common import COMPLAINT_CTE, test_with_text, train_with_text
from acuity.session import cut_lineage
from acuity.sources.tables import TriageTables


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triage levels and visits per training complaint text."""
    card = lk.label_cardinality(train_with_text(spark, data_dir))
    return card.select(TEXT_COL, F.col("n_labels").cast("long"), "n_visits")


LABEL_CARDINALITY_SQL = COMPLAINT_CTE + """
SELECT chief_complaint_raw, n_labels, n_visits FROM card
"""


def ambiguity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of training texts that are unambiguous or ambiguous."""
    return lk.ambiguity_summary(train_with_text(spark, data_dir))


AMBIGUITY_SUMMARY_SQL = COMPLAINT_CTE + """
SELECT kind, n_texts, CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * n_texts / total END AS pct, n_visits
FROM (
  SELECT 'unambiguous' AS kind, count(*) FILTER (WHERE n_labels = 1) AS n_texts,
         coalesce(sum(n_visits) FILTER (WHERE n_labels = 1), 0) AS n_visits,
         count(*) AS total FROM card
  UNION ALL
  SELECT 'ambiguous', count(*) FILTER (WHERE n_labels > 1),
         coalesce(sum(n_visits) FILTER (WHERE n_labels > 1), 0), count(*) FROM card)
"""


def lookup_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-text lookup: label of every unambiguous training text."""
    return lk.lookup_fit(train_with_text(spark, data_dir))


LOOKUP_FIT_SQL = COMPLAINT_CTE + """
SELECT chief_complaint_raw, label, n_visits FROM card WHERE n_labels = 1
"""


def ambiguous_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training visits whose complaint is ambiguous: the specialist's rows."""
    train = train_with_text(spark, data_dir)
    return (lk.key_set_cohort(train, lk.ambiguous_texts(train))
            .select(ID_COL, LABEL_COL, TEXT_COL))


AMBIGUOUS_COHORT_SQL = COMPLAINT_CTE + """
SELECT patient_id, triage_acuity, chief_complaint_raw FROM train
WHERE chief_complaint_raw IN (SELECT chief_complaint_raw FROM card WHERE n_labels > 1)
"""


def tier1_lookup_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test visits answered by exact lookup of an unambiguous training text."""
    lookup = lk.lookup_fit(train_with_text(spark, data_dir))
    return lk.lookup_predict(test_with_text(spark, data_dir), lookup)


TIER1_LOOKUP_PREDICT_SQL = COMPLAINT_CTE + """
SELECT t.patient_id, t.chief_complaint_raw, c.label AS prediction
FROM test t JOIN card c USING (chief_complaint_raw) WHERE c.n_labels = 1
"""


def tier_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test visit routed to exactly one tier.

    Columns: patient_id, chief_complaint_raw, source.
    """
    routing = lk.routing_table(train_with_text(spark, data_dir))
    routed = lk.route(test_with_text(spark, data_dir), routing)
    return routed.select(ID_COL, TEXT_COL, "source")


TIER_ASSIGNMENT_SQL = COMPLAINT_CTE + """
SELECT t.patient_id, t.chief_complaint_raw,
       CASE WHEN c.n_labels = 1 THEN 'tier1' WHEN c.n_labels > 1 THEN 'tier2' ELSE 'tier3' END AS source
FROM test t LEFT JOIN card c USING (chief_complaint_raw)
"""


def tier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of test visits that each tier answers."""
    routing = lk.routing_table(train_with_text(spark, data_dir))
    return lk.tier_coverage(lk.route(test_with_text(spark, data_dir), routing))


TIER_COVERAGE_SQL = COMPLAINT_CTE + """,
routed AS (
  SELECT CASE WHEN c.n_labels = 1 THEN 'tier1' WHEN c.n_labels > 1 THEN 'tier2' ELSE 'tier3' END AS source
  FROM test t LEFT JOIN card c USING (chief_complaint_raw)),
tiers AS (SELECT * FROM (VALUES ('tier1'), ('tier2'), ('tier3')) v(source))
SELECT source, CAST(count(r.source) AS BIGINT) AS n,
       CASE WHEN (SELECT count(*) FROM routed) = 0 THEN 0.0
            ELSE 100.0 * count(r.source) / (SELECT count(*) FROM routed) END AS pct
FROM tiers LEFT JOIN routed r USING (source) GROUP BY source
"""


def unresolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test visits that neither lookup nor specialist can claim.

    These go to the general model: visits without a complaint and visits
    whose complaint never occurs among training visits. ``reason`` says which.
    """
    routing = lk.routing_table(train_with_text(spark, data_dir))
    return (lk.unresolved_rows(test_with_text(spark, data_dir), routing)
            .select(ID_COL, TEXT_COL, F.when(F.col(TEXT_COL).isNull(), "no_text")
                    .otherwise("unseen_text").alias("reason")))


UNRESOLVED_ROWS_SQL = COMPLAINT_CTE + """
SELECT patient_id, chief_complaint_raw,
       CASE WHEN chief_complaint_raw IS NULL THEN 'no_text' ELSE 'unseen_text' END AS reason
FROM test
WHERE chief_complaint_raw IS NULL
   OR chief_complaint_raw NOT IN (SELECT chief_complaint_raw FROM card)
"""


def complaint_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How visits of each ambiguous text split across triage levels."""
    train = train_with_text(spark, data_dir).where(F.col(TEXT_COL).isNotNull())
    pairs = train.groupBy(TEXT_COL, LABEL_COL).agg(F.count(F.lit(1)).alias("n"))
    per_text = pairs.groupBy(TEXT_COL).agg(F.count(F.lit(1)).alias("_k"),
                                           F.sum("n").alias("_total"))
    return (pairs.join(per_text.where(F.col("_k") > 1), TEXT_COL)
            .select(TEXT_COL, LABEL_COL, F.col("n").cast("long"),
                    (F.col("n") / F.col("_total")).alias("share")))


COMPLAINT_LABEL_MIX_SQL = COMPLAINT_CTE + """
SELECT p.chief_complaint_raw, p.triage_acuity, p.n, p.n / c.n_visits AS share
FROM (SELECT chief_complaint_raw, triage_acuity, count(*) AS n FROM train
      WHERE chief_complaint_raw IS NOT NULL GROUP BY 1, 2) p
JOIN card c USING (chief_complaint_raw) WHERE c.n_labels > 1
"""


def distinct_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complaint texts among training visits, and visits with one."""
    train = train_with_text(spark, data_dir)
    per_text = train.where(F.col(TEXT_COL).isNotNull()).groupBy(TEXT_COL).agg(
        F.count(F.lit(1)).alias("n"))
    return per_text.agg(F.count(F.lit(1)).cast("long").alias("n_texts"),
                        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_visits_with_text"))


DISTINCT_COMPLAINTS_SQL = COMPLAINT_CTE + """
SELECT count(DISTINCT chief_complaint_raw) AS n_texts,
       count(chief_complaint_raw) AS n_visits_with_text FROM train
"""


def approx_distinct_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct complaint texts over all records (HyperLogLog++).

    The sketch is merged map-side, so the cost is one pass and a fixed-size
    state per task; relative standard deviation is set to 1%.
    """
    c = TriageTables(spark, data_dir).complaints
    return c.agg(F.approx_count_distinct(TEXT_COL, 0.01).cast("long").alias("n_texts_approx"),
                 F.count(F.lit(1)).cast("long").alias("n_rows"))


def complaint_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw texts that collapse to one form under case, spacing and NFC."""
    return complaint_variants(TriageTables(spark, data_dir).complaints)


def visit_complaint_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test visits with the text of their latest complaint record.

    Columns: patient_id, split, chief_complaint_raw. The text is raw: it may be
    empty, and it is NULL when the visit has no record.
    """
    t = TriageTables(spark, data_dir)
    cur = latest_complaints(t.complaints)
    visits = (t.train.select(ID_COL).withColumn("split", F.lit("train"))
              .unionByName(t.test.select(ID_COL).withColumn("split", F.lit("test"))))
    return visits.join(cur, ID_COL, "left")


VISIT_COMPLAINT_JOIN_SQL = COMPLAINT_CTE + """
SELECT v.patient_id, v.split, r.chief_complaint_raw
FROM (SELECT patient_id, 'train' AS split FROM visits_train
      UNION ALL SELECT patient_id, 'test' FROM visits_test) v
LEFT JOIN (SELECT * FROM ranked_complaints WHERE rn = 1) r USING (patient_id)
"""


def complaint_search(spark: SparkSession, data_dir: str, pattern: str = "headache") -> DataFrame:
    """Training visits whose complaint matches ``pattern``, ignoring case.

    Case is ignored under Unicode rules, so accented capitals match their
    small forms. Visits without a complaint never match.
    """
    train = train_with_text(spark, data_dir)
    return (train.where(F.col(TEXT_COL).rlike("(?iu)" + pattern))
            .select(ID_COL, LABEL_COL, TEXT_COL))


COMPLAINT_SEARCH_SQL = COMPLAINT_CTE + """
SELECT patient_id, triage_acuity, chief_complaint_raw FROM train
WHERE regexp_matches(chief_complaint_raw, 'headache', 'i')
"""


def lookup_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the lookup on visits it has not seen, by supporting visits."""
    return lk.lookup_reliability(train_with_text(spark, data_dir))


LOOKUP_RELIABILITY_SQL = COMPLAINT_CTE + """,
judged AS (
  SELECT a.patient_id, any_value(a.triage_acuity) AS own, count(*) AS support,
         min(b.triage_acuity) AS answer, max(b.triage_acuity) AS other
  FROM train a JOIN train b ON a.chief_complaint_raw = b.chief_complaint_raw AND a.patient_id <> b.patient_id
  GROUP BY a.patient_id)
SELECT support, count(*) AS n_visits, count(*) FILTER (WHERE own = answer) AS n_correct,
       count(*) FILTER (WHERE own = answer) / count(*) AS accuracy
FROM judged WHERE answer = other GROUP BY support
"""


def unseen_complaint_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar complaint with one known level, for each test complaint not seen in training.

    A complaint that shares no term with any has similarity 0 and no match.
    """
    train = cut_lineage(train_with_text(spark, data_dir).select(TEXT_COL, LABEL_COL))
    unseen = cut_lineage(test_with_text(spark, data_dir).where(F.col(TEXT_COL).isNotNull())
                         .groupBy(TEXT_COL).agg(F.count(F.lit(1)).alias("n_visits"))
                         .join(train.select(TEXT_COL).distinct(), TEXT_COL, "left_anti"))
    known = cut_lineage(lk.lookup_fit(train).select(TEXT_COL, "label"))
    labels = known.select(F.col(TEXT_COL).alias("match_text"), "label")
    return (unseen.join(best_matches(unseen, known, TEXT_COL), TEXT_COL, "left")
            .join(labels, "match_text", "left")
            .select(TEXT_COL, "n_visits", "match_text",
                    F.coalesce("similarity", F.lit(0.0)).alias("similarity"), "label"))


UNSEEN_COMPLAINT_MATCH_SQL = COMPLAINT_CTE + r""",
unseen AS (
  SELECT chief_complaint_raw AS text, count(*) AS n_visits FROM test
  WHERE chief_complaint_raw IS NOT NULL AND chief_complaint_raw NOT IN (SELECT chief_complaint_raw FROM card)
  GROUP BY 1),
texts AS (SELECT text FROM unseen UNION SELECT chief_complaint_raw FROM card WHERE n_labels = 1),
toks AS (SELECT text, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS t FROM texts),
terms AS (SELECT text, list_distinct(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS t FROM toks),
pairs AS (
  SELECT u.text, k.text AS match_text, len(list_intersect(u.t, k.t)) AS common, len(u.t) + len(k.t) AS total
  FROM terms u JOIN terms k ON list_has_any(u.t, k.t)
  WHERE u.text IN (SELECT text FROM unseen) AND k.text NOT IN (SELECT text FROM unseen)),
ranked AS (
  SELECT *, common / (total - common) AS similarity,
         row_number() OVER (PARTITION BY text ORDER BY common / (total - common) DESC, match_text) AS r
  FROM pairs)
SELECT u.text, u.n_visits, match_text, coalesce(similarity, 0.0), label
FROM unseen u LEFT JOIN (SELECT * FROM ranked WHERE r = 1) USING (text)
LEFT JOIN card ON match_text = chief_complaint_raw
"""
