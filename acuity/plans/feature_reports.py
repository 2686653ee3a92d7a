"""Feature state reports: medians, category shares, products, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.config import (CATEGORY_COLS, HISTORY_FLAGS, ID_COL,
                           INTERACTION_PAIRS, LABEL_COL, SPECIALIST_COLS, VITAL_COLS)
from acuity.functions.columns import present_category
from acuity.operators import features as fx
from acuity.operators import history as hx
from acuity.operators import lookup as lk
from acuity.plans.common import COMPLAINT_CTE, train_with_text, with_split
from acuity.session import cut_lineage
from acuity.sources.tables import TriageTables


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def median_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact training median of each of the 12 vitals."""
    return fx.fit_medians(TriageTables(spark, data_dir).train, VITAL_COLS)


MEDIAN_FIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(median({_nan_null(c)}) AS DOUBLE) AS median, "
    f"count({_nan_null(c)}) AS n_values FROM visits_train" for c in VITAL_COLS)


def approx_vital_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians of the vitals with bounded rank error, for huge data."""
    return fx.fit_approx_medians(TriageTables(spark, data_dir).train, VITAL_COLS)


def _vitals_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TriageTables(spark, data_dir)
    meds = fx.medians_dict(fx.fit_medians(t.train, VITAL_COLS))
    keep = [ID_COL] + VITAL_COLS + ["gcs_total", "news2_score", "pain_score",
                                    "num_prior_ed_visits_12m", "num_comorbidities"]
    both = with_split(t.train.select(*keep), t.test.select(*keep))
    return fx.impute(both, meds)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vitals of training and test visits with gaps filled by training medians."""
    return _vitals_filled(spark, data_dir).select(ID_COL, "split", *VITAL_COLS)


_MEDIANS_CTE = "WITH med AS (SELECT " + ", ".join(
    f"median({_nan_null(c)}) AS m_{c}" for c in VITAL_COLS) + " FROM visits_train),\n" + \
    "visits AS (SELECT *, 'train' AS split FROM visits_train UNION ALL BY NAME " \
    "SELECT *, 'test' AS split FROM visits_test),\n" + \
    "filled AS (SELECT patient_id, split, " + ", ".join(
        f"CAST(coalesce({_nan_null(c)}, m_{c}) AS DOUBLE) AS {c}" for c in VITAL_COLS) + \
    ", gcs_total, news2_score, pain_score, num_prior_ed_visits_12m, num_comorbidities " \
    "FROM visits, med)\n"

MEDIAN_IMPUTE_SQL = _MEDIANS_CTE + "SELECT patient_id, split, " + ", ".join(VITAL_COLS) + " FROM filled"


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five pairwise products, vitals filled with training medians first."""
    names = [name for name, _, _ in INTERACTION_PAIRS]
    return fx.interactions(_vitals_filled(spark, data_dir)).select(ID_COL, "split", *names)


INTERACTIONS_SQL = _MEDIANS_CTE + "SELECT patient_id, split, " + ", ".join(
    f"CAST({a} AS DOUBLE) * CAST({b} AS DOUBLE) AS {name}" for name, a, b in INTERACTION_PAIRS
) + " FROM filled"


def frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each raw category value among the training visits."""
    return fx.fit_frequencies(TriageTables(spark, data_dir).train, CATEGORY_COLS)


def _present(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ('', 'NA', 'None') THEN NULL ELSE {c} END"


_FREQ_CTE = "WITH long AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_present(c)} AS value FROM visits_train" for c in CATEGORY_COLS
) + "),\nfreq AS (SELECT column_name, value, count(*) AS n, " \
    "count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share " \
    "FROM long WHERE value IS NOT NULL GROUP BY column_name, value)\n"

FREQUENCY_FIT_SQL = _FREQ_CTE + "SELECT column_name, value, n, share FROM freq"


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category column of all visits replaced by its training share."""
    t = TriageTables(spark, data_dir)
    shares = cut_lineage(fx.fit_frequencies(t.train, CATEGORY_COLS))
    both = with_split(t.train.select(ID_COL, *CATEGORY_COLS), t.test.select(ID_COL, *CATEGORY_COLS))
    enc = fx.frequency_encode(both, shares, CATEGORY_COLS)
    return enc.select(ID_COL, "split", *[c + "_enc" for c in CATEGORY_COLS])


FREQUENCY_ENCODE_SQL = _FREQ_CTE + \
    ", visits AS (SELECT *, 'train' AS split FROM visits_train UNION ALL BY NAME " \
    "SELECT *, 'test' AS split FROM visits_test)\nSELECT v.patient_id, v.split, " + ", ".join(
        f"coalesce((SELECT share FROM freq f WHERE f.column_name = '{c}' AND f.value = {_present('v.' + c)}), 0.0) AS {c}_enc"
        for c in CATEGORY_COLS) + " FROM visits v"


def category_test_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values seen in test visits but never in training visits."""
    t = TriageTables(spark, data_dir)
    cols = [c for c in CATEGORY_COLS if c != "arrival_day"]
    long_test = fx._unpivot_values(t.test, cols, present_category).where(F.col("value").isNotNull())
    long_train = fx._unpivot_values(t.train, cols, present_category).where(F.col("value").isNotNull())
    counts = long_test.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("n_test"))
    seen = long_train.select("column_name", "value").distinct()
    return counts.join(seen, ["column_name", "value"], "left_anti")


CATEGORY_TEST_ONLY_SQL = "WITH te AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_present(c)} AS value FROM visits_test"
    for c in CATEGORY_COLS if c != "arrival_day") + "),\ntr AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_present(c)} AS value FROM visits_train"
    for c in CATEGORY_COLS if c != "arrival_day") + """)
SELECT column_name, value, count(*) AS n_test FROM te
WHERE value IS NOT NULL AND (column_name, value) NOT IN (SELECT (column_name, value) FROM tr WHERE value IS NOT NULL)
GROUP BY column_name, value
"""


def comorbidity_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded comorbidities per visit over the 24 history flags."""
    t = TriageTables(spark, data_dir)
    both = with_split(t.train.select(ID_COL), t.test.select(ID_COL))
    joined = hx.attach_history(both, t.history.select(ID_COL, *HISTORY_FLAGS), flags=HISTORY_FLAGS)
    return hx.comorbidity_burden(joined, HISTORY_FLAGS).select(ID_COL, "split", "total_comorbidities")


_HISTORY_MERGED = "hist AS (SELECT patient_id, " + ", ".join(
    f"max({c}) AS {c}" for c in HISTORY_FLAGS) + " FROM patient_history GROUP BY patient_id)"

COMORBIDITY_BURDEN_SQL = "WITH " + _HISTORY_MERGED + """,
visits AS (SELECT patient_id, 'train' AS split FROM visits_train
           UNION ALL SELECT patient_id, 'test' FROM visits_test)
SELECT v.patient_id, v.split, CAST(""" + " + ".join(f"coalesce(h.{c}, 0)" for c in HISTORY_FLAGS) + \
    """ AS INTEGER) AS total_comorbidities
FROM visits v LEFT JOIN hist h USING (patient_id)
"""


def visit_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test visits with their 24 merged comorbidity flags."""
    t = TriageTables(spark, data_dir)
    both = with_split(t.train.select(ID_COL), t.test.select(ID_COL))
    return hx.attach_history(both, t.history.select(ID_COL, *HISTORY_FLAGS), flags=HISTORY_FLAGS)


VISIT_HISTORY_JOIN_SQL = "WITH " + _HISTORY_MERGED + """,
visits AS (SELECT patient_id, 'train' AS split FROM visits_train
           UNION ALL SELECT patient_id, 'test' FROM visits_test)
SELECT v.patient_id, v.split, """ + ", ".join(f"CAST(h.{c} AS INTEGER) AS {c}" for c in HISTORY_FLAGS) + """
FROM visits v LEFT JOIN hist h USING (patient_id)
"""


def history_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history row per patient, resolving repeated and conflicting rows."""
    h = TriageTables(spark, data_dir).history
    return hx.consolidate_history(h.select(ID_COL, *HISTORY_FLAGS), flags=HISTORY_FLAGS)


HISTORY_CONSOLIDATE_SQL = "WITH d AS (SELECT DISTINCT * FROM (SELECT patient_id, " + ", ".join(
    HISTORY_FLAGS) + " FROM patient_history))\nSELECT patient_id, " + ", ".join(
    f"CAST(max({c}) AS INTEGER) AS {c}" for c in HISTORY_FLAGS) + \
    ", count(*) AS n_records, count(*) > 1 AS conflicting FROM d GROUP BY patient_id"


# Column order of the model-ready visit table: key, arrival, categories,
# age, vitals, scores and counts, then the label.
MODEL_COLUMN_ORDER = (["patient_id", "arrival_time", "arrival_hour", "arrival_day", "arrival_mode",
                       "sex", "insurance_type", "language", "mental_status", "age"]
                      + VITAL_COLS
                      + ["news2_score", "gcs_total", "pain_score", "num_comorbidities",
                         "num_prior_ed_visits_12m", "num_prior_admissions_12m",
                         "num_active_medications", "triage_acuity"])


def drop_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training visits without outcome and staff or site columns.

    The id stays as the key and the level as the label; columns come in the
    model-ready order, with any unlisted column after them.
    """
    kept = fx.drop_leakage(TriageTables(spark, data_dir).train)
    first = [c for c in MODEL_COLUMN_ORDER if c in kept.columns]
    return kept.select(*first, *[c for c in kept.columns if c not in first])


def specialist_cohort_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of the specialist's 13 inputs over its training cohort."""
    train = train_with_text(spark, data_dir, *SPECIALIST_COLS)
    cohort = lk.key_set_cohort(train, lk.ambiguous_texts(train))
    return fx.fit_medians(cohort, SPECIALIST_COLS)


SPECIALIST_COHORT_MEDIANS_SQL = COMPLAINT_CTE + ",\ncohort AS (SELECT * FROM train WHERE " \
    "chief_complaint_raw IN (SELECT chief_complaint_raw FROM card WHERE n_labels > 1))\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(median({_nan_null('CAST(' + c + ' AS DOUBLE)')}) AS DOUBLE) AS median, "
        f"count({_nan_null('CAST(' + c + ' AS DOUBLE)')}) AS n_values FROM cohort" for c in SPECIALIST_COLS)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights N / (k n) per triage level."""
    from acuity.models.learners import class_weight_table
    return class_weight_table(TriageTables(spark, data_dir).train.select(LABEL_COL))


CLASS_WEIGHTS_SQL = """
SELECT triage_acuity, count(*) AS n,
       (SELECT count(*) FROM visits_train) / ((SELECT count(DISTINCT triage_acuity) FROM visits_train) * count(*)) AS weight
FROM visits_train GROUP BY triage_acuity
"""


DROP_LEAKAGE_SQL = "SELECT " + ", ".join(MODEL_COLUMN_ORDER) + " FROM visits_train"
