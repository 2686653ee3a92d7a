"""Data profile of the visit tables: sizes, label mix, missing values,
complaint ambiguity, examples and per-class histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.config import CATEGORY_COLS, ID_COL, LABEL_COL, NUMERIC_COLS, TEXT_COL, VITAL_COLS
from acuity.operators import lookup as lk
from acuity.operators import profile as pf
from acuity.operators.drift import drift
from acuity.plans.common import COMPLAINT_CTE, train_with_text
from acuity.session import work_path
from acuity.sources.tables import TriageTables

HISTOGRAM_COLS = ["news2_score", "gcs_total", "pain_score"]

# Stored columns of the labelled visit table and how a missing value looks
# in each: "s" string (NULL, '', 'NA', 'None'), "d" double (NULL or NaN),
# "o" any other type (NULL).
VISITS_TRAIN_COLUMNS = [
    ("patient_id", "s"), ("site_id", "s"), ("triage_nurse_id", "s"), ("arrival_time", "o"),
    ("arrival_hour", "o"), ("arrival_day", "s"), ("arrival_mode", "s"), ("age", "o"),
    ("sex", "s"), ("insurance_type", "s"), ("language", "s"), ("mental_status", "s"),
] + [(c, "d") for c in VITAL_COLS] + [
    ("news2_score", "o"), ("gcs_total", "o"), ("pain_score", "o"), ("num_comorbidities", "o"),
    ("num_prior_ed_visits_12m", "o"), ("num_prior_admissions_12m", "o"),
    ("num_active_medications", "o"), ("triage_acuity", "o"), ("ed_los_hours", "d"),
    ("disposition", "s"),
]


def _missing_sql(c: str, kind: str) -> str:
    if kind == "s":
        return f"({c} IS NULL OR {c} IN ('', 'NA', 'None'))"
    if kind == "d":
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the four input tables."""
    t = TriageTables(spark, data_dir)
    return pf.table_shape({"visits_train": t.train, "visits_test": t.test,
                           "chief_complaints": t.complaints, "patient_history": t.history})


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training visits per triage level, with share and the most common level."""
    return pf.class_distribution(TriageTables(spark, data_dir).train.select(LABEL_COL))


CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT triage_acuity, count(*) AS n FROM visits_train GROUP BY 1)
SELECT triage_acuity, n, n / sum(n) OVER () AS share,
       row_number() OVER (ORDER BY n DESC, triage_acuity ASC NULLS LAST) = 1 AS is_mode
FROM c
"""


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in every column of the training visits."""
    return pf.missing_profile(TriageTables(spark, data_dir).train)


MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c, k)}) AS n_missing, "
    f"count(*) FILTER (WHERE {_missing_sql(c, k)}) / count(*) AS share FROM visits_train"
    for c, k in VISITS_TRAIN_COLUMNS)


def top_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 training-visit columns with the largest missing share."""
    return pf.top_missing(pf.missing_profile(TriageTables(spark, data_dir).train), 15)


def class_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three complaint texts (by visit id) for each triage level."""
    return pf.class_examples(train_with_text(spark, data_dir))


CLASS_EXAMPLES_SQL = COMPLAINT_CTE + """
SELECT triage_acuity, CAST(rank AS INTEGER) AS rank, patient_id, chief_complaint_raw FROM (
  SELECT triage_acuity, patient_id, chief_complaint_raw,
         row_number() OVER (PARTITION BY triage_acuity ORDER BY patient_id) AS rank
  FROM train WHERE chief_complaint_raw IS NOT NULL) WHERE rank <= 3
"""


def visit_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` training visits by id, all columns (distributed top-n)."""
    return TriageTables(spark, data_dir).train.orderBy(F.col(ID_COL).asc()).limit(n)


VISIT_PREVIEW_SQL = "SELECT * FROM visits_train ORDER BY patient_id LIMIT 10"


def class_cohort(spark: SparkSession, data_dir: str, label: int = 1,
                 col: str = "heart_rate") -> DataFrame:
    """Training visits of one level that have a value in one column."""
    return pf.class_cohort(TriageTables(spark, data_dir).train, label, col)


CLASS_COHORT_SQL = """
SELECT patient_id, heart_rate FROM visits_train
WHERE triage_acuity = 1 AND heart_rate IS NOT NULL AND NOT isnan(heart_rate)
"""


def class_histogram(spark: SparkSession, data_dir: str, pattern: str = "headache") -> DataFrame:
    """15-bin histograms of three scores for levels 1 and 2 of matching visits."""
    train = train_with_text(spark, data_dir, *HISTOGRAM_COLS)
    cohort = train.where(F.col(TEXT_COL).rlike("(?iu)" + pattern)
                         & F.col(LABEL_COL).isin(1, 2))
    return pf.class_histogram(cohort, HISTOGRAM_COLS, 15)


CLASS_HISTOGRAM_SQL = COMPLAINT_CTE + """,
cohort AS (SELECT * FROM train WHERE regexp_matches(chief_complaint_raw, 'headache', 'i')
           AND triage_acuity IN (1, 2)),
long AS (
  SELECT 'news2_score' AS column_name, triage_acuity, CAST(news2_score AS DOUBLE) AS v FROM cohort
  UNION ALL SELECT 'gcs_total', triage_acuity, CAST(gcs_total AS DOUBLE) FROM cohort
  UNION ALL SELECT 'pain_score', triage_acuity, CAST(pain_score AS DOUBLE) FROM cohort),
vals AS (SELECT * FROM long WHERE v IS NOT NULL),
rng AS (SELECT column_name, triage_acuity,
               CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo0,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi0
        FROM vals GROUP BY 1, 2),
binned AS (SELECT column_name, triage_acuity,
                  least(15, CAST(1 + floor(15.0 * (v - lo0) / (hi0 - lo0)) AS INTEGER)) AS bin
           FROM vals JOIN rng USING (column_name, triage_acuity)),
counts AS (SELECT column_name, triage_acuity, bin, count(*) AS n FROM binned GROUP BY 1, 2, 3),
grid AS (SELECT column_name, triage_acuity, lo0, hi0, CAST(b AS INTEGER) AS bin
         FROM rng, range(1, 16) t(b))
SELECT g.column_name, g.triage_acuity, g.bin,
       g.lo0 + (g.bin - 1) * ((g.hi0 - g.lo0) / 15.0) AS lo,
       g.lo0 + g.bin * ((g.hi0 - g.lo0) / 15.0) AS hi,
       coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c USING (column_name, triage_acuity, bin)
"""


def data_profile_report(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Headline figures of the visit tables as ``(metric, value)`` rows.

    Also writes the per-column missing shares and the per-class histograms
    as Parquet under ``output_dir`` (a new folder in the shared work folder
    by default), the detail behind the headline figures.
    """
    t = TriageTables(spark, data_dir)
    train, test = t.train, t.test
    out = output_dir or work_path(spark, "data-profile")
    pf.missing_profile(train).write.mode("overwrite").parquet(f"{out}/missing_profile")
    class_histogram(spark, data_dir).write.mode("overwrite").parquet(f"{out}/class_histogram")

    sizes = pf.named_figures(
        [("train_rows", F.count(F.lit(1)))]
        + [(f"label_{k}", F.count_if(F.col(LABEL_COL) == k)) for k in range(1, 6)], train)
    test_rows = pf.named_figures([("test_rows", F.count(F.lit(1)))], test)
    cols = spark.createDataFrame(
        [("train_columns", float(len(train.columns))), ("test_columns", float(len(test.columns)))],
        "metric string, value double")
    card = lk.label_cardinality(train_with_text(spark, data_dir))
    amb = F.col("n_labels") > 1
    texts = pf.named_figures([
        ("distinct_complaints", F.count(F.lit(1))),
        ("unambiguous_texts", F.count_if(~amb)),
        ("ambiguous_texts", F.count_if(amb)),
        ("pct_ambiguous", F.coalesce(F.try_divide(F.count_if(amb) * 100.0, F.count(F.lit(1))),
                                     F.lit(0.0))),
    ], card)
    return sizes.unionByName(test_rows).unionByName(cols).unionByName(texts)


DATA_PROFILE_REPORT_SQL = COMPLAINT_CTE + """
SELECT 'train_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM visits_train
UNION ALL SELECT 'test_rows', count(*) FROM visits_test
UNION ALL SELECT 'train_columns', (SELECT count(*) FROM (DESCRIBE visits_train))
UNION ALL SELECT 'test_columns', (SELECT count(*) FROM (DESCRIBE visits_test))
UNION ALL SELECT 'label_1', count(*) FILTER (WHERE triage_acuity = 1) FROM visits_train
UNION ALL SELECT 'label_2', count(*) FILTER (WHERE triage_acuity = 2) FROM visits_train
UNION ALL SELECT 'label_3', count(*) FILTER (WHERE triage_acuity = 3) FROM visits_train
UNION ALL SELECT 'label_4', count(*) FILTER (WHERE triage_acuity = 4) FROM visits_train
UNION ALL SELECT 'label_5', count(*) FILTER (WHERE triage_acuity = 5) FROM visits_train
UNION ALL SELECT 'distinct_complaints', count(*) FROM card
UNION ALL SELECT 'unambiguous_texts', count(*) FILTER (WHERE n_labels = 1) FROM card
UNION ALL SELECT 'ambiguous_texts', count(*) FILTER (WHERE n_labels > 1) FROM card
UNION ALL SELECT 'pct_ambiguous', CASE WHEN count(*) = 0 THEN 0.0
                 ELSE 100.0 * count(*) FILTER (WHERE n_labels > 1) / count(*) END FROM card
"""


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS n_columns"
    for t in ["visits_train", "visits_test", "chief_complaints", "patient_history"])


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input in the test visits has moved from the training visits."""
    t = TriageTables(spark, data_dir)
    moved = drift(t.train, t.test, [*VITAL_COLS, *NUMERIC_COLS], CATEGORY_COLS)
    return moved.withColumnsRenamed({"n_old": "n_train", "n_new": "n_test"})


def _drift_sql() -> str:
    tables = [("visits_train", 1), ("visits_test", 0)]
    numbers = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v, {old} AS old FROM {t} "
        f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in [*VITAL_COLS, *NUMERIC_COLS] for t, old in tables)
    names = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS v, {old} AS old FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN ('', 'NA', 'None')" for c in CATEGORY_COLS for t, old in tables)
    return f"""
WITH numbers AS ({numbers}), names AS ({names}),
n AS (SELECT column_name, v, sum(old) AS a, sum(1 - old) AS b FROM numbers GROUP BY ALL),
c AS (SELECT column_name, v, sum(old) AS a, sum(1 - old) AS b FROM names GROUP BY ALL),
steps AS (
  SELECT column_name, a, b,
         sum(a) OVER (PARTITION BY column_name ORDER BY v) / sum(a) OVER (PARTITION BY column_name) AS x,
         sum(b) OVER (PARTITION BY column_name ORDER BY v) / sum(b) OVER (PARTITION BY column_name) AS y FROM n),
shares AS (
  SELECT column_name, a, b, a / sum(a) OVER (PARTITION BY column_name) AS x,
         b / sum(b) OVER (PARTITION BY column_name) AS y FROM c)
SELECT column_name, 'numeric' AS kind, CAST(sum(a) AS BIGINT), CAST(sum(b) AS BIGINT), max(abs(x - y)) FROM steps GROUP BY 1
UNION ALL
SELECT column_name, 'category', CAST(sum(a) AS BIGINT), CAST(sum(b) AS BIGINT), sum(abs(x - y)) / 2 FROM shares GROUP BY 1
"""


TRAIN_TEST_DRIFT_SQL = _drift_sql()
