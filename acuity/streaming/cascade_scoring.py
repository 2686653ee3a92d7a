"""Score test visits as they arrive with a cascade fitted once.

The cascade (routing table, specialist, general model) is fitted on the
training visits before the stream starts, and the complaint and history
tables are reduced to one row per patient once. Each micro-batch of
arriving visits is joined to them (broadcasting the batch's ids, so the
static tables are not reshuffled per batch) and scored; scored rows are written per
batch id. Visits already seen are dropped by the stream's de-duplication
state, so a visit delivered again after a restart is scored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.config import HISTORY_FLAGS, ID_COL, LABEL_COL
from acuity.models.cascade import TriageCascade, TriageCascadeModel
from acuity.operators.complaints import current_complaints
from acuity.operators.history import merged_flags
from acuity.plans.common import model_inputs
from acuity.session import cut_lineage, path_exists, work_path
from acuity.sources.tables import TriageTables
from acuity.streaming.sources import read_batches, read_parquet_stream, run_to_end, write_batch

SCORED_SCHEMA = f"{ID_COL} string, arrival_time timestamp, {LABEL_COL} int, source string"


def enrich(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Left-join a per-patient static table to a micro-batch of visits.

    The table is first cut to the batch's patients. Spark broadcasts their
    ids if the bytes allow, and then the large table is never shuffled.
    """
    matched = table.join(batch.select(ID_COL), ID_COL, "left_semi")
    return batch.join(matched, ID_COL, "left")


def start_scoring(spark: SparkSession, model: TriageCascadeModel, visits: DataFrame,
                  complaints: DataFrame, history: DataFrame, out_dir: str,
                  checkpoint_dir: str, available_now: bool = True):
    """Start scoring the ``visits`` stream into ``out_dir``.

    ``complaints`` and ``history`` are static per-patient tables.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        enriched = enrich(enrich(batch, complaints), history)
        preds = model.transform(enriched, materialize=True)
        out = (preds.join(batch.select(ID_COL, "arrival_time"), ID_COL)
               .select(ID_COL, "arrival_time", F.col("prediction").alias(LABEL_COL), "source"))
        write_batch(out, f"{out_dir}/scored", batch_id)
        batch.unpersist()

    writer = (visits.dropDuplicates([ID_COL]).writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(score))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """All scored visits, each once (the first batch that scored it)."""
    scored = read_batches(spark, f"{out_dir}/scored", SCORED_SCHEMA)
    first = scored.groupBy(ID_COL).agg(F.min_by(
        F.struct("arrival_time", LABEL_COL, "source"), F.col("batch_id")).alias("r"))
    return first.select(ID_COL, "r.*")


def streaming_cascade_scoring(spark: SparkSession, data_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Fit the cascade on ``data_dir``'s training visits, stream its test
    visits through it and return the scored rows.

    The fitted cascade is saved beside the checkpoint. A later call with the same
    ``output_dir`` goes on with it, so one stream never mixes two models.
    """
    out = output_dir or work_path(spark, "stream-scoring")
    t = TriageTables(spark, data_dir)
    if not path_exists(spark, f"{out}/model/meta/_SUCCESS"):  # the last file that saving writes
        train, _ = model_inputs(spark, data_dir)
        TriageCascade().fit(train).save(f"{out}/model")
    model = TriageCascadeModel.load(spark, f"{out}/model")
    complaints = cut_lineage(current_complaints(t.complaints))
    history = cut_lineage(merged_flags(t.history.select(ID_COL, *HISTORY_FLAGS), flags=HISTORY_FLAGS))
    visits = read_parquet_stream(spark, f"{data_dir.rstrip('/')}/visits_test.parquet")
    run_to_end(start_scoring(spark, model, visits, complaints, history, f"{out}/output",
                             f"{out}/checkpoint"))
    return read_scored(spark, f"{out}/output")
