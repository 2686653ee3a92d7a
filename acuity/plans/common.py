"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.config import ID_COL, LABEL_COL
from acuity.operators.complaints import attach_complaint
from acuity.sources.tables import TriageTables

# DuckDB SQL that states the visit's current complaint: the latest-recorded
# record, smallest text first among ties, NULL text last; NULL or empty
# winning text means no complaint. Used as a prefix by the SQL checks.
COMPLAINT_CTE = """
WITH ranked_complaints AS (
  SELECT patient_id, chief_complaint_raw,
         row_number() OVER (PARTITION BY patient_id
                            ORDER BY recorded_at DESC, chief_complaint_raw ASC NULLS LAST) AS rn
  FROM chief_complaints),
complaint AS (
  SELECT patient_id, chief_complaint_raw FROM ranked_complaints
  WHERE rn = 1 AND chief_complaint_raw IS NOT NULL AND chief_complaint_raw <> ''),
train AS (
  SELECT v.*, c.chief_complaint_raw
  FROM visits_train v LEFT JOIN complaint c USING (patient_id)),
test AS (
  SELECT v.*, c.chief_complaint_raw
  FROM visits_test v LEFT JOIN complaint c USING (patient_id)),
card AS (
  SELECT chief_complaint_raw, count(DISTINCT triage_acuity) AS n_labels,
         count(*) AS n_visits, min(triage_acuity) AS label
  FROM train WHERE chief_complaint_raw IS NOT NULL
  GROUP BY chief_complaint_raw)
"""


def train_with_text(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Training visits (id, label and ``cols``) with their current complaint."""
    t = TriageTables(spark, data_dir)
    visits = t.train.select(ID_COL, LABEL_COL, *cols)
    return attach_complaint(visits, t.complaints)


def test_with_text(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Test visits (id and ``cols``) with their current complaint."""
    t = TriageTables(spark, data_dir)
    return attach_complaint(t.test.select(ID_COL, *cols), t.complaints)


def with_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training and test rows stacked with a ``split`` column."""
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True))


def model_inputs(spark: SparkSession, data_dir: str, *more: Column) -> tuple[DataFrame, DataFrame]:
    """Training and test visits with complaint text and merged history flags.

    Of the visit columns, only those that the models read are kept. Training
    visits also get the columns ``more``, which no model reads.
    """
    from acuity.operators.history import attach_history
    from acuity.config import CATEGORY_COLS, HISTORY_FLAGS, NUMERIC_COLS, VITAL_COLS
    t = TriageTables(spark, data_dir)
    cols = [ID_COL, *VITAL_COLS, *NUMERIC_COLS, *CATEGORY_COLS]
    history = t.history.select(ID_COL, *HISTORY_FLAGS)
    train = attach_history(attach_complaint(t.train.select(LABEL_COL, *cols, *more), t.complaints), history, flags=HISTORY_FLAGS)
    test = attach_history(attach_complaint(t.test.select(*cols), t.complaints), history, flags=HISTORY_FLAGS)
    return train, test
