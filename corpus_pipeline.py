"""Clean a document corpus and cut it into subword pieces, stage by stage.

Each stage takes the documents that the one before kept, does one job on all of
them and returns the documents to go on with. Between stages they are written
as Parquet, so a stage can start again without the ones before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from acuity.llm.decontamination import drop_contaminated
from acuity.llm.near_dedup import keep_one_per_group
from acuity.llm.pieces import encode_documents, model_bytes
from acuity.llm.quality_rules import keep_good_documents
from acuity.llm.repeated_strings import drop_repeated_strings
from acuity.llm.storage import saved
from acuity.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighted rules judge to be good."""
    return keep_good_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each near-duplicate group."""
    return keep_one_per_group(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without strings of 200 bytes that occur more than once."""
    return drop_repeated_strings(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def subword_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their pieces, ready for training."""
    return encode_documents(docs, model_bytes())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("repeated_strings", repeated_strings),
    ("decontamination", decontamination),
    ("subword_pieces", subword_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
