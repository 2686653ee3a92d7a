"""Complaint text per visit.

A patient can have several complaint records: exact repeats, corrections
recorded later and records that arrive days late. The visit's complaint is
the text of its latest-recorded record; among records recorded at the same
instant the smallest text by code point wins and NULL text loses. A NULL or
empty winning text means the visit has no complaint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.config import ID_COL, RECORDED_AT_COL, TEXT_COL
from acuity.functions.text import text_form


def latest_record_key(recorded_at: str = RECORDED_AT_COL, text: str = TEXT_COL):
    """Struct whose minimum picks the latest record, then the smallest text.

    The time is negated so that ``min`` picks the latest; NULL text sorts after
    any text. ``min`` of a struct is an ordinary aggregate, so the choice is
    combined map-side and a patient with very many records costs one row per
    task before the shuffle.
    """
    # A record without a time sorts after every timed record.
    return F.struct(
        F.coalesce(-F.unix_micros(F.col(recorded_at)), F.lit(2**63 - 1)).alias("neg_micros"),
        F.col(text).isNull().alias("text_null"),
        F.col(text).alias("text"),
    )


def latest_complaints(complaints: DataFrame, id_col: str = ID_COL, text_col: str = TEXT_COL,
                      recorded_at: str = RECORDED_AT_COL) -> DataFrame:
    """``(id_col, text_col)`` of each patient's latest record, its text as it is."""
    best = complaints.groupBy(id_col).agg(F.min(latest_record_key(recorded_at, text_col)).alias("best"))
    return best.select(id_col, F.col("best.text").alias(text_col))


def first_complaints(complaints: DataFrame, id_col: str = ID_COL, text_col: str = TEXT_COL,
                     recorded_at: str = RECORDED_AT_COL) -> DataFrame:
    """``(id_col, text_col)`` of each patient's earliest record, by the same rules as the current one."""
    key = F.struct(F.coalesce(F.unix_micros(recorded_at), F.lit(2**63 - 1)).alias("micros"),
                   F.col(text_col).isNull().alias("text_null"), F.col(text_col).alias("text"))
    first = complaints.groupBy(id_col).agg(F.min(key)["text"].alias(text_col))
    return first.where(F.col(text_col) != "")


def current_complaints(complaints: DataFrame, id_col: str = ID_COL,
                       text_col: str = TEXT_COL,
                       recorded_at: str = RECORDED_AT_COL) -> DataFrame:
    """One row per patient with a complaint: ``(id_col, text_col)``.

    Patients whose latest record has NULL or empty text are left out, so a
    left join from the visits yields NULL for "no complaint".
    """
    return latest_complaints(complaints, id_col, text_col, recorded_at).where(F.col(text_col) != "")


def attach_complaint(visits: DataFrame, complaints: DataFrame,
                     id_col: str = ID_COL, text_col: str = TEXT_COL) -> DataFrame:
    """Left-join each visit's current complaint text (NULL when none).

    Both sides are keyed by patient id and of comparable size, so this is a
    shuffle join on the id; the result stays hash-partitioned by the id,
    which later per-visit aggregations reuse without another shuffle.
    """
    if text_col in visits.columns:
        raise ValueError(f"visits already have a column named {text_col}")
    return visits.join(current_complaints(complaints, id_col, text_col),
                       id_col, "left")


def complaint_variants(complaints: DataFrame, text_col: str = TEXT_COL) -> DataFrame:
    """Raw texts that differ only in case, spacing or Unicode form.

    The form of a text is its NFC normalisation, lower-cased, trimmed and with
    white-space runs made one space. The form is computed once per distinct
    text, after the rows are collapsed by a map-side aggregate. Returns ``(form, n_variants, n_rows)``
    for forms with at least two distinct raw texts.
    """
    per_text = (complaints.where(F.col(text_col).isNotNull())
                .groupBy(text_col).agg(F.count(F.lit(1)).alias("n_rows")))
    form = text_form(text_col)
    return (per_text
            .withColumn("form", form)
            .where(F.col("form") != "")
            .groupBy("form")
            .agg(F.count(F.lit(1)).alias("n_variants"),
                 F.sum("n_rows").cast("long").alias("n_rows"))
            .where(F.col("n_variants") >= 2))
