"""Model jobs: folds, features, the general model, the specialist, the
cascade and its submission, out-of-fold evaluation and the run log."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.config import ID_COL, LABEL_COL, SPECIALIST_COLS, TEXT_COL
from acuity.models import evaluation as ev
from acuity.models.cascade import TriageCascade, tier_counts
from acuity.models.features import TriageFeatures, TriageFeaturesModel
from acuity.models.learners import general_pipeline, make_learner, predict_levels, shift_label
from acuity.models.specialist import fit_specialist, specialist_levels
from acuity.operators import checks as ck
from acuity.operators import lookup as lk
from acuity.operators.folds import stratified_folds as assign_folds
from acuity.plans.common import model_inputs, train_with_text, test_with_text
from acuity.session import cut_lineage, fits_at_once, shared_dir, spread, work_path
from acuity.sources.csv_io import write_predictions_csv
from acuity.sources.run_log import append_run_record
from acuity.sources.tables import TriageTables

VOCABULARY_SIZES = [50, 150, 300, 500, 1000, 2000]


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded folds of the training visits that keep the level mix."""
    train = TriageTables(spark, data_dir).train.select(ID_COL, LABEL_COL)
    return assign_folds(train)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model-input vector per training and test visit.

    Feature state is fitted on training visits only. Columns: patient_id,
    split, features (imputed vitals, scores, products, comorbidity count,
    category shares and complaint term weights).
    """
    train, test = model_inputs(spark, data_dir)
    model = TriageFeatures().fit(train)
    both = (train.drop(LABEL_COL, "ed_los_hours", "disposition").withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True))
    return model.transform(both).select(ID_COL, "split", "features")


def feature_tables_build(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Fit feature state on training visits, apply it to both, write both tables.

    Writes ``train`` (with the label) and ``test`` feature tables as Parquet
    under ``output_dir`` and returns them stacked with a ``split`` column.
    """
    out = output_dir or work_path(spark, "feature-tables")
    train, test = model_inputs(spark, data_dir)
    model = TriageFeatures().fit(train)
    model.write().overwrite().save(f"{out}/feature_state")
    model.transform(train).select(ID_COL, LABEL_COL, "features") \
        .write.mode("overwrite").parquet(f"{out}/train")
    model.transform(test).select(ID_COL, "features").write.mode("overwrite").parquet(f"{out}/test")
    return (spark.read.parquet(f"{out}/train").withColumn("split", F.lit("train"))
            .unionByName(spark.read.parquet(f"{out}/test").withColumn("split", F.lit("test")),
                         allowMissingColumns=True))


def general_model_predict(spark: SparkSession, data_dir: str,
                          learner: str = "logistic") -> DataFrame:
    """Train the class-weighted five-level model on all training visits and
    predict every test visit. ``learner``: ``logistic`` or ``boosting``."""
    train, test = model_inputs(spark, data_dir)
    ck.require(ck.label_range(train), "training label check")
    model = general_pipeline(make_learner(learner)).fit(shift_label(cut_lineage(spread(train))))
    return predict_levels(model, test, ID_COL)


def specialist_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level 1 or 2 for test visits with an ambiguous complaint."""
    train = train_with_text(spark, data_dir, *SPECIALIST_COLS)
    test = test_with_text(spark, data_dir, *SPECIALIST_COLS)
    amb = cut_lineage(lk.ambiguous_texts(train))
    model, _ = fit_specialist(lk.key_set_cohort(train, amb))
    cohort = lk.key_set_cohort(test, amb)
    if model is None:
        return cohort.select(ID_COL, F.lit(None).cast("int").alias("prediction")).limit(0)
    return specialist_levels(model, cohort, ID_COL)


def cascade_fit(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                learner: str = "logistic") -> DataFrame:
    """Fit and save the cascade; returns what was saved, one row per part."""
    out = output_dir or work_path(spark, "cascade")
    train, _ = model_inputs(spark, data_dir)
    model = TriageCascade(learner=make_learner(learner)).fit(train)
    model.save(out)
    feats = next(st for st in model.general.stages if isinstance(st, TriageFeaturesModel))
    vocab = len(json.loads(feats.getOrDefault("vocabulary")))
    rows = [("routing", f"{out}/routing", float(model.routing.count())),
            ("specialist", f"{out}/specialist", float(model.report.get("rows", 0))),
            ("general", f"{out}/general", float(vocab))]
    return spark.createDataFrame(rows, "part string, path string, size double")


def cascade_predictions(spark: SparkSession, data_dir: str,
                        learner: str = "logistic") -> DataFrame:
    """``(patient_id, triage_acuity, source)`` for every test visit."""
    train, test = model_inputs(spark, data_dir)
    model = TriageCascade(learner=make_learner(learner)).fit(train)
    preds = model.transform(test)
    return preds.select(ID_COL, F.col("prediction").alias(LABEL_COL), "source")


def cascade_submission(spark: SparkSession, data_dir: str,
                       output_path: str | None = None, learner: str = "logistic") -> DataFrame:
    """Predict every test visit through the cascade and write the submission.

    Fails if a training label is outside 1-5, if any test visit is left
    without a level, or if the output does not match the template's columns
    and row count. Writes ``patient_id,triage_acuity`` as CSV with a header,
    replacing earlier output, and logs the rows per tier.
    """
    t = TriageTables(spark, data_dir)
    preds = cut_lineage(cascade_predictions(spark, data_dir, learner))
    ck.require(ck.all_resolved(preds, LABEL_COL), "every test visit has a level")
    ck.require(ck.label_range(preds, LABEL_COL), "predicted level check")
    submission = preds.select(ID_COL, LABEL_COL)
    template = t.template
    n_template, n_out = template.count(), submission.count()
    if submission.columns != template.columns or n_template != n_out:
        raise ck.CheckFailed(
            f"submission {submission.columns} x {n_out} does not match template "
            f"{template.columns} x {n_template}")
    write_predictions_csv(submission, output_path or work_path(spark, "submission"))
    counts = tier_counts(preds)
    print("rows per tier: " + ", ".join(f"{k}={v}" for k, v in counts.items()))
    return preds


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted levels per tier of the cascade's answers."""
    preds = cascade_predictions(spark, data_dir)
    return preds.groupBy("source", LABEL_COL).agg(F.count(F.lit(1)).cast("long").alias("n"))


def holdout_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on folds 2-5 of the training visits and predict fold 1."""
    train, _ = model_inputs(spark, data_dir)
    oof = ev.out_of_fold(train, folds=[1])
    return oof.select(ID_COL, "label", "prediction")


def oof_predictions(spark: SparkSession, data_dir: str, learner: str = "logistic") -> DataFrame:
    """One held-out prediction per training visit by 5-fold cross-validation."""
    train, _ = model_inputs(spark, data_dir)
    return ev.out_of_fold(train, make_pipeline=lambda: general_pipeline(make_learner(learner)))


def fold_accuracy(spark: SparkSession, data_dir: str, learner: str = "logistic") -> DataFrame:
    """Held-out accuracy per fold with the mean and population std."""
    return ev.fold_accuracy(oof_predictions(spark, data_dir, learner))


def _errors_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = model_inputs(spark, data_dir)
    return (ev.out_of_fold(train, keep=[TEXT_COL])
            .withColumn("error", F.col("prediction") != F.col("label")))


def errors_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out errors per complaint text, largest first."""
    return _error_counts_by_text(_errors_with_text(spark, data_dir))


def _error_counts_by_text(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("error") & F.col(TEXT_COL).isNotNull())
            .groupBy(TEXT_COL).agg(F.count(F.lit(1)).cast("long").alias("n_errors"))
            .orderBy(F.col("n_errors").desc(), F.col(TEXT_COL).asc()))


def _confusion(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("error")).groupBy("label", "prediction")
            .agg(F.count(F.lit(1)).cast("long").alias("n")))


def confusion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out errors per (true level, predicted level) pair."""
    return _confusion(_errors_with_text(spark, data_dir))


def oof_error_analysis(spark: SparkSession, data_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Held-out predictions with an error flag and the complaint text.

    Also writes the error counts per text and per (label, prediction) pair as
    Parquet under ``output_dir``.
    """
    out = output_dir or work_path(spark, "error-analysis")
    scored = cut_lineage(_errors_with_text(spark, data_dir))
    _error_counts_by_text(scored).write.mode("overwrite").parquet(f"{out}/errors_by_text")
    _confusion(scored).write.mode("overwrite").parquet(f"{out}/confusion_pairs")
    return scored.select(ID_COL, "fold", "label", "prediction", "error", TEXT_COL)


def cross_validation_run(spark: SparkSession, data_dir: str,
                         run_log_path: str | None = None, learner: str = "logistic") -> DataFrame:
    """Score the pipeline by stratified 5-fold CV and append one run-log record.

    Without ``run_log_path``, all runs share one log, ``run-log`` in the shared folder.
    """
    acc = cut_lineage(fold_accuracy(spark, data_dir, learner))
    record = cv_record_now(acc)
    append_run_record(record, run_log_path or f"{shared_dir(spark)}/run-log")
    return record


def cv_record_now(acc: DataFrame) -> DataFrame:
    return ev.cv_record(acc, time.strftime("%Y-%m-%dT%H:%M:%S"))


def _first_fold_features(train: DataFrame) -> tuple[DataFrame, TriageFeaturesModel]:
    """Features of all folds, stored once, with all state fitted on folds 2-5."""
    from acuity.models.learners import BalancedWeights
    data = ev.folded(train)
    fit_rows = data.where(F.col("fold") != 1)
    weights, feats = BalancedWeights().fit(fit_rows), TriageFeatures().fit(fit_rows)
    ready = feats.transform(weights.transform(data))
    return cut_lineage(spread(ready.select("fold", "features", "label_index", "class_weight"))), feats


def _first_fold_accuracy(ready: DataFrame) -> float:
    """Accuracy on fold 1 of the default learner fitted on the other folds."""
    from acuity.models.learners import default_learner
    model = default_learner().fit(ready.where(F.col("fold") != 1))
    held = model.transform(ready.where(F.col("fold") == 1))
    return float(held.agg(F.avg((F.col("prediction") == F.col("label_index")).cast("double"))).first()[0])


def vocabulary_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-fold accuracy of the general model for several vocabulary sizes.

    Features are built once, with the largest vocabulary. A smaller vocabulary is
    its top terms by total count, which is what a separate fit with that cap would
    learn, so its term weights are a slice of the stored ones, normalised again.
    Columns: max_terms, n_terms, accuracy, gain (change from the next smaller size).
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import Normalizer, VectorAssembler, VectorSlicer
    from pyspark.sql import Window
    train, _ = model_inputs(spark, data_dir)
    ready, feats = _first_fold_features(train)
    vocabulary = json.loads(feats.getOrDefault("vocabulary"))
    first = len(feats.input_columns(train))

    def score(size: int) -> tuple[int, int, float]:
        kept = sorted(first + v[1] for v in sorted(vocabulary, key=lambda v: (-v[3], v[0]))[:size])
        cut = PipelineModel([
            VectorSlicer(inputCol="all", outputCol="numbers", indices=list(range(first))),
            VectorSlicer(inputCol="all", outputCol="terms", indices=kept),
            Normalizer(inputCol="terms", outputCol="weights"),
            VectorAssembler(inputCols=["numbers", "weights"], outputCol="features")])
        rows = cut.transform(ready.withColumnRenamed("features", "all"))
        return size, len(kept), _first_fold_accuracy(rows.select(*ready.columns))

    with ThreadPoolExecutor(max_workers=fits_at_once(ready, len(VOCABULARY_SIZES))) as pool:
        rows = list(pool.map(score, VOCABULARY_SIZES))
    df = spark.createDataFrame(rows, "max_terms int, n_terms int, accuracy double")
    return df.withColumn("gain", F.col("accuracy") - F.lag("accuracy").over(Window.orderBy("max_terms")))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy that the general model loses on fold 1 without each group of inputs.

    Features are built once; a group is left out by slicing its places off the
    stored vectors, so its values cannot reach that row's model. Columns:
    left_out, accuracy, loss (against ``none``).
    """
    from pyspark.ml.feature import VectorSlicer
    train, _ = model_inputs(spark, data_dir)
    ready, feats = _first_fold_features(train)
    groups = {"none": []} | feats.input_groups(train)
    size = len(feats.input_columns(train)) + len(json.loads(feats.getOrDefault("vocabulary")))

    def score(left_out: str) -> float:
        kept = sorted(set(range(size)) - set(groups[left_out]))
        cut = VectorSlicer(inputCol="all", outputCol="features", indices=kept)
        return _first_fold_accuracy(cut.transform(ready.withColumnRenamed("features", "all")).select(*ready.columns))

    with ThreadPoolExecutor(max_workers=fits_at_once(ready, len(groups))) as pool:
        accuracy = dict(zip(groups, pool.map(score, groups)))
    return spark.createDataFrame([(g, a, accuracy["none"] - a) for g, a in accuracy.items()],
                                 "left_out string, accuracy double, loss double")


def early_stopping_rounds(spark: SparkSession, data_dir: str, rounds: int = 100,
                          patience: int = 50, step_size: float = 0.3) -> DataFrame:
    """Validation loss of the boosted general model per round, and where
    ``patience`` rounds without gain would stop it.

    Feature state and class weights are fitted on folds 2-5 and the
    validation fold is fold 1. Columns: round, validation_loss, is_best
    (the round early stopping keeps), stopped_early (true when ``patience``
    rounds without gain came before the round budget; equal on every row).
    """
    from acuity.models.learners import BalancedWeights, boosting_curve
    from pyspark.ml import Pipeline
    train, _ = model_inputs(spark, data_dir)
    data = ev.folded(train)
    fit_rows, valid_rows = data.where(F.col("fold") != 1), data.where(F.col("fold") == 1)
    prep = Pipeline(stages=[BalancedWeights(), TriageFeatures()]).fit(fit_rows)
    ready_fit = cut_lineage(prep.transform(fit_rows).select("features", "label_index", "class_weight"))
    ready_valid = cut_lineage(prep.transform(valid_rows).select("features", "label_index", "class_weight"))
    curve, kept, stopped = boosting_curve(ready_fit, ready_valid, rounds, patience,
                                          step_size=step_size)
    rows = [(r + 1, float(loss), r + 1 == kept, stopped) for r, loss in enumerate(curve)]
    return spark.createDataFrame(
        rows, "round int, validation_loss double, is_best boolean, stopped_early boolean")


def cascade_cv_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the whole three-tier cascade, per tier and overall.

    For each of 5 stratified folds the routing table, specialist and general
    model are fitted on the other folds and predict the fold's visits.
    Columns: source (tier1, tier2, tier3 or all), n, n_correct, accuracy.
    """
    train, _ = model_inputs(spark, data_dir)
    return ev.tier_accuracy(ev.cascade_out_of_fold(train))
