"""Data checks and audits of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.config import ID_COL, TEXT_COL, VITAL_COLS
from acuity.functions.columns import clean_double, present_category
from acuity.operators import checks as ck
from acuity.plans.common import with_split
from acuity.session import work_path
from acuity.sources.tables import TriageTables

# Physiologically plausible range of each vital sign (inclusive); values
# outside are counted as implausible by the audit.
VITAL_PLAUSIBLE_RANGES = {
    "systolic_bp": (40.0, 300.0),
    "diastolic_bp": (20.0, 200.0),
    "mean_arterial_pressure": (20.0, 250.0),
    "pulse_pressure": (0.0, 200.0),
    "respiratory_rate": (4.0, 80.0),
    "temperature_c": (25.0, 45.0),
    "shock_index": (0.1, 5.0),
    "heart_rate": (20.0, 250.0),
    "spo2": (50.0, 100.0),
    "weight_kg": (0.3, 400.0),
    "height_cm": (30.0, 250.0),
    "bmi": (8.0, 100.0),
}


def label_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training label present and in 1-5; raises when it is not."""
    return ck.require(ck.label_range(TriageTables(spark, data_dir).train), "label range check")


LABEL_RANGE_CHECK_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE triage_acuity IS NULL) AS n_null,
       count(*) FILTER (WHERE triage_acuity NOT BETWEEN 1 AND 5) AS n_out_of_range,
       min(triage_acuity) AS min_label, max(triage_acuity) AS max_label,
       count(*) FILTER (WHERE triage_acuity IS NULL) = 0
         AND count(*) FILTER (WHERE triage_acuity NOT BETWEEN 1 AND 5) = 0 AS ok
FROM visits_train
"""


def submission_template_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The template lists every test visit once, columns in order; raises if not."""
    t = TriageTables(spark, data_dir)
    return ck.require(ck.submission_template(t.template, t.test), "submission template check")


SUBMISSION_TEMPLATE_CHECK_SQL = """
WITH s AS (
  SELECT (SELECT count(*) FROM sample_submission) AS template_rows,
         (SELECT count(*) FROM visits_test) AS test_rows,
         (SELECT count(DISTINCT patient_id) FROM visits_test
          WHERE patient_id NOT IN (SELECT patient_id FROM sample_submission)) AS missing_ids,
         (SELECT count(DISTINCT patient_id) FROM sample_submission
          WHERE patient_id NOT IN (SELECT patient_id FROM visits_test)) AS extra_ids,
         (SELECT count(*) - count(DISTINCT patient_id) FROM sample_submission) AS repeated_ids,
         (SELECT list(column_name) FROM (DESCRIBE sample_submission)) = ['patient_id', 'triage_acuity'] AS columns_ok)
SELECT *, columns_ok AND missing_ids = 0 AND extra_ids = 0 AND repeated_ids = 0
          AND template_rows = test_rows AS ok FROM s
"""


def visit_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit ids unique within and across the two visit tables; raises if not.

    Columns: train_rows, test_rows, distinct_ids, repeated_train,
    repeated_test, shared_ids, ok.
    """
    t = TriageTables(spark, data_dir)
    return ck.require(ck.visit_ids(t.train, t.test), "visit id check")


VISIT_ID_CHECK_SQL = """
WITH p AS (SELECT patient_id, sum(tr) AS tr, sum(te) AS te FROM (
             SELECT patient_id, 1 AS tr, 0 AS te FROM visits_train
             UNION ALL SELECT patient_id, 0, 1 FROM visits_test) GROUP BY patient_id),
s AS (SELECT (SELECT count(*) FROM visits_train) AS train_rows,
             (SELECT count(*) FROM visits_test) AS test_rows, count(patient_id) AS distinct_ids,
             count(*) FILTER (WHERE tr > 1) AS repeated_train, count(*) FILTER (WHERE te > 1) AS repeated_test,
             count(*) FILTER (WHERE tr > 0 AND te > 0) AS shared_ids FROM p)
SELECT *, repeated_train = 0 AND repeated_test = 0 AND shared_ids = 0 AS ok FROM s
"""


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint and history records whose patient id matches no visit."""
    t = TriageTables(spark, data_dir)
    visits = t.train.select(ID_COL).unionByName(t.test.select(ID_COL))

    def orphans(df: DataFrame, name: str) -> DataFrame:
        counts = df.groupBy(ID_COL).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
        return (counts.join(visits, ID_COL, "left_anti")
                .select(F.lit(name).alias("source_table"), ID_COL, "n_rows"))

    return orphans(t.complaints, "chief_complaints").unionByName(orphans(t.history, "patient_history"))


ORPHAN_RECORDS_SQL = """
WITH v AS (SELECT patient_id FROM visits_train UNION SELECT patient_id FROM visits_test)
SELECT 'chief_complaints' AS source_table, patient_id, count(*) AS n_rows FROM chief_complaints
WHERE patient_id NOT IN (SELECT patient_id FROM v) GROUP BY patient_id
UNION ALL
SELECT 'patient_history', patient_id, count(*) FROM patient_history
WHERE patient_id NOT IN (SELECT patient_id FROM v) GROUP BY patient_id
"""


def visit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits lacking a complaint, a history record or a heart rate, per split.

    Columns: split, n_visits, no_complaint, no_history, no_heart_rate. A visit
    lacks a complaint when none of its records has a text; it lacks a heart rate when the value is NULL or NaN.
    """
    t = TriageTables(spark, data_dir)
    both = with_split(t.train.select(ID_COL, "heart_rate"), t.test.select(ID_COL, "heart_rate"))
    has_text = (t.complaints.where(F.col(TEXT_COL) != "").select(ID_COL).distinct()
                .withColumn("_text", F.lit(True)))
    has_hist = t.history.select(ID_COL).distinct().withColumn("_hist", F.lit(True))
    joined = both.join(has_text, ID_COL, "left").join(has_hist, ID_COL, "left")
    return joined.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("n_visits"),
        F.count_if(F.col("_text").isNull()).cast("long").alias("no_complaint"),
        F.count_if(F.col("_hist").isNull()).cast("long").alias("no_history"),
        F.count_if(F.col("heart_rate").isNull() | F.isnan("heart_rate")).cast("long").alias("no_heart_rate"))


VISIT_COVERAGE_SQL = """
WITH v AS (SELECT patient_id, 'train' AS split, heart_rate FROM visits_train
      UNION ALL SELECT patient_id, 'test', heart_rate FROM visits_test)
SELECT split, count(*) AS n_visits,
       count(*) FILTER (WHERE patient_id NOT IN (
           SELECT patient_id FROM chief_complaints WHERE chief_complaint_raw <> '')) AS no_complaint,
       count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM patient_history)) AS no_history,
       count(*) FILTER (WHERE heart_rate IS NULL OR isnan(heart_rate)) AS no_heart_rate
FROM v GROUP BY split
"""


def vital_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN and implausible values of each vital, per split.

    Columns: split, column_name, lo, hi, n_rows, n_null, n_nan, n_out_of_range.
    The last counts values that are present and outside ``[lo, hi]``.
    """
    t = TriageTables(spark, data_dir)
    both = with_split(t.train.select(*VITAL_COLS), t.test.select(*VITAL_COLS))
    long = both.select("split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"),
                 F.lit(VITAL_PLAUSIBLE_RANGES[c][0]).alias("lo"),
                 F.lit(VITAL_PLAUSIBLE_RANGES[c][1]).alias("hi"))
        for c in VITAL_COLS])).alias("kv")).select("split", "kv.*")
    v = F.col("v")
    return long.groupBy("split", "column_name", "lo", "hi").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(v.isNull()).cast("long").alias("n_null"),
        F.count_if(F.isnan(v)).cast("long").alias("n_nan"),
        F.count_if(v.isNotNull() & ~F.isnan(v) & ((v < F.col("lo")) | (v > F.col("hi"))))
        .cast("long").alias("n_out_of_range"),
    )


VITAL_RANGE_AUDIT_SQL = "WITH v AS (SELECT *, 'train' AS split FROM visits_train UNION ALL BY NAME " \
    "SELECT *, 'test' AS split FROM visits_test)\n" + "\nUNION ALL\n".join(
        f"SELECT split, '{c}' AS column_name, CAST({lo} AS DOUBLE) AS lo, CAST({hi} AS DOUBLE) AS hi, "
        f"count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE isnan({c})) AS n_nan, "
        f"count(*) FILTER (WHERE NOT isnan({c}) AND ({c} < {lo} OR {c} > {hi})) AS n_out_of_range FROM v GROUP BY split"
        for c, (lo, hi) in VITAL_PLAUSIBLE_RANGES.items())


CURATED_COLUMNS = [
    ID_COL, "split", "site_id", "triage_nurse_id", "arrival_time", "arrival_hour", "arrival_day",
    "arrival_mode", "sex", "insurance_type", "language", "mental_status", "age", *VITAL_COLS,
    "news2_score", "gcs_total", "pain_score", "num_comorbidities", "num_prior_ed_visits_12m",
    "num_prior_admissions_12m", "num_active_medications", "triage_acuity", "ed_los_hours", "disposition"]


def curated_visits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both visit tables stacked with ``split``, missing values normalised.

    Category tokens ``NA``, ``None`` and the empty string become NULL and so
    does NaN. Other values, implausible ones included, are kept as they are.
    """
    both = with_split(train, test)
    out = {}
    for f in both.schema.fields:
        name, kind = f.name, f.dataType.simpleString()
        if name in (ID_COL, "split"):
            continue
        if kind == "string":
            out[name] = present_category(name)
        elif kind in ("double", "float"):
            out[name] = clean_double(name)
    return both.withColumns(out)


def visits_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read both visit tables, normalise missing values, validate ids and
    labels, and write one curated visit table partitioned by ``split``.

    Raises when ids repeat within or across the tables or a training label
    is missing or outside 1-5. Returns the curated table as written.
    """
    t = TriageTables(spark, data_dir)
    ck.require(ck.visit_ids(t.train, t.test), "visit id check")
    ck.require(ck.label_range(t.train), "label range check")
    out = output_dir or work_path(spark, "curated-visits")
    curated_visits(t.train, t.test).write.mode("overwrite").partitionBy("split").parquet(out)
    written = spark.read.parquet(out)
    return written.select(*CURATED_COLUMNS, *[c for c in written.columns if c not in CURATED_COLUMNS])


_TEXTS = ["site_id", "triage_nurse_id", "arrival_day", "arrival_mode", "sex", "insurance_type", "language",
          "mental_status", "disposition"]
VISITS_INGEST_SQL = "SELECT " + ",\n       ".join(
    f"CASE WHEN {c} IN ('', 'NA', 'None') THEN NULL ELSE {c} END AS {c}" if c in _TEXTS
    else f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in [*VITAL_COLS, "ed_los_hours"]
    else c for c in CURATED_COLUMNS) + """
FROM (SELECT *, 'train' AS split FROM visits_train UNION ALL BY NAME
      SELECT *, 'test' AS split FROM visits_test)
"""
