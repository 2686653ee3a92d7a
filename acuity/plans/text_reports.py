"""Complaint terms and TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.config import ID_COL, TFIDF_MAX_FEATURES, TFIDF_MIN_DF
from acuity.operators import tfidf
from acuity.plans.common import COMPLAINT_CTE, test_with_text, train_with_text


def complaint_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram counts of each training visit's complaint."""
    return tfidf.document_terms(train_with_text(spark, data_dir))


_TERMS_CTE = COMPLAINT_CTE + r""",
docs AS (SELECT patient_id, 'train' AS split, coalesce(chief_complaint_raw, 'unknown') AS doc FROM train
         UNION ALL
         SELECT patient_id, 'test', coalesce(chief_complaint_raw, 'unknown') FROM test),
toks AS (SELECT patient_id, split, regexp_extract_all(lower(doc), '[\p{L}\p{N}_]{2,}') AS t FROM docs),
raw_terms AS (
  SELECT patient_id, split, unnest(t) AS term FROM toks
  UNION ALL
  SELECT patient_id, split, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM toks),
dt AS (SELECT patient_id, split, term, count(*) AS n FROM raw_terms GROUP BY 1, 2, 3),
stats AS (SELECT term, count(*) AS df, sum(n) AS total_count FROM dt WHERE split = 'train' GROUP BY term),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, term, df,
         CAST(total_count AS BIGINT) AS total_count,
         ln((1.0 + (SELECT count(*) FROM visits_train)) / (1.0 + df)) + 1.0 AS idf
  FROM (SELECT * FROM stats WHERE df >= 2 ORDER BY total_count DESC, term ASC LIMIT 2000))
"""

COMPLAINT_NGRAMS_SQL = _TERMS_CTE + "SELECT patient_id, term, n FROM dt WHERE split = 'train'"


def tfidf_fit(spark: SparkSession, data_dir: str, max_features: int = TFIDF_MAX_FEATURES,
              min_df: int = TFIDF_MIN_DF) -> DataFrame:
    """The complaint vocabulary (at most 2000 terms) with document frequency and idf."""
    train = train_with_text(spark, data_dir)
    n_docs = train.agg(F.count(F.lit(1)).alias("n_docs"))
    return tfidf.fit_vocabulary(tfidf.document_terms(train), n_docs, max_features, min_df)


TFIDF_FIT_SQL = _TERMS_CTE + "SELECT term_index, term, df, total_count, idf FROM vocab"


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised sublinear TF-IDF weights of training and test visits, long form."""
    train = train_with_text(spark, data_dir)
    test = test_with_text(spark, data_dir)
    n_docs = train.agg(F.count(F.lit(1)).alias("n_docs"))
    vocab = tfidf.fit_vocabulary(tfidf.document_terms(train), n_docs)
    both = (train.select(ID_COL, "chief_complaint_raw").withColumn("split", F.lit("train"))
            .unionByName(test.select(ID_COL, "chief_complaint_raw").withColumn("split", F.lit("test"))))
    keys = [ID_COL, "split"]
    weights = tfidf.transform_long(tfidf.document_terms(both, keys), vocab, keys)
    return weights.select(ID_COL, "split", "term", "weight")


TFIDF_TRANSFORM_SQL = _TERMS_CTE + """,
w AS (SELECT d.patient_id, d.split, d.term, (1 + ln(d.n)) * v.idf AS raw
      FROM dt d JOIN vocab v USING (term))
SELECT patient_id, split, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY patient_id, split)) AS weight
FROM w
"""
