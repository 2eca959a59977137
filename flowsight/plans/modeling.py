"""Training, evaluation and deployment jobs over an exported flow table.

Fitted models are stored under the session's shared folder, keyed by the
input folder. Training jobs always train; scoring and reporting jobs reuse
the newest model that one of them stored.
"""

from __future__ import annotations

import datetime
import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.operators import evaluate, features, ml, scoring, sessions
from flowsight.runtime import shared_dir
from flowsight.storage import committed_attempts, fingerprint
from flowsight.schemas import BEHAVIOURAL_FEATURES, FEATURE_PRESETS, LEAKING_FEATURES
from flowsight.sources import tables

CLASSES_DEFAULT = ["background", "benign", "malicious", "suspicious"]


def _store(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for a model or report made from this input with these presets; either one changing gives another folder."""
    path = f"{data_dir.rstrip('/')}/flow_features.parquet"
    made_from = f"{fingerprint(spark, [path])}|{ml.FOREST_PRESETS}|{ml.BOOST_PRESETS}|{FEATURE_PRESETS}"
    digest = hashlib.sha1(made_from.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/flowsight/models/{digest}/{name}"


def _saved(spark: SparkSession, folder: str) -> str | None:
    """The newest completely saved bundle attempt under ``folder``, if any."""
    done = committed_attempts(spark, folder, marker="metadata/_SUCCESS")
    return done[-1] if done else None


def _save_attempt(bundle: scoring.ModelBundle, folder: str) -> str:
    """Save into a new attempt folder, so no earlier save is ever replaced."""
    target = f"{folder}/attempt={uuid.uuid4().hex}"
    scoring.save_bundle(bundle, target)
    return target


def split_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows with their seeded stratified train/test split."""
    return ml.stratified_split(tables.flow_features(spark, data_dir))


def _classes(df: DataFrame) -> list[str]:
    return [r["label"] for r in ml.encode_labels(df).orderBy("index").collect()]


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """flow_id, label and split of every exported flow."""
    return split_flows(spark, data_dir).select("flow_id", "label", "split")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical class index of every label."""
    return ml.encode_labels(tables.flow_features(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights on the training split, malicious boosted x 2."""
    return ml.class_weights(split_flows(spark, data_dir).where(F.col("split") == "train"))


def _train_frame(split: DataFrame, features: list[str], weights: dict | None,
                 validation: bool) -> DataFrame:
    train = split.where(F.col("split") == "train")
    if weights is not None:
        train = ml.with_weights(train, ml.class_weights(train, boost=weights))
    if validation:
        train = ml.stratified_split(train, test=0.1, seed=7, name="_part", first="validation",
                                    rest="fit").withColumn("is_validation", F.col("_part") == "validation")
    return train


def fit_forest(split: DataFrame, preset: str = "behavioural") -> ml.FlowModel:
    p = ml.FOREST_PRESETS[preset]
    features = FEATURE_PRESETS[p.features]
    train = _train_frame(split, features, weights={}, validation=False).cache()
    try:
        return ml.train_forest(train, features, p, _classes(split))
    finally:
        train.unpersist()


def fit_boosted(split: DataFrame, preset: str = "behavioural") -> ml.FlowModel:
    p = ml.BOOST_PRESETS[preset]
    features = FEATURE_PRESETS[p.features]
    train = _train_frame(split, features, weights=p.boost if p.weighted else None,
                         validation=True).cache()
    try:
        return ml.train_boosted(train, features, p, _classes(split),
                                weight="weight" if p.weighted else None)
    finally:
        train.unpersist()


def _bundle(spark: SparkSession, data_dir: str, kind: str, preset: str, fit: bool = False) -> scoring.ModelBundle:
    """The newest stored model of ``kind``/``preset`` for this input; fitted if there is none, or if ``fit`` asks for it."""
    folder = _store(spark, data_dir, f"{kind}_{preset}")
    saved = _saved(spark, folder)
    if saved and not fit:
        return scoring.load_bundle(spark, saved)
    split = split_flows(spark, data_dir)
    model = fit_forest(split, preset) if kind == "forest" else fit_boosted(split, preset)
    bundle = scoring.ModelBundle(model, preset, trained_at=datetime.datetime.now(datetime.UTC).isoformat())
    _save_attempt(bundle, folder)
    return bundle


def _predictions(spark: SparkSession, data_dir: str, bundle: scoring.ModelBundle) -> DataFrame:
    split = split_flows(spark, data_dir)
    return ml.predict(bundle.model, split, keep=["flow_id", "label", "split"])


def _probabilities(preds: DataFrame) -> list:
    """One probability per label; labels that the training rows lack have none."""
    return [F.col(f"p_{c}") if f"p_{c}" in preds.columns else F.lit(0.0).alias(f"p_{c}") for c in CLASSES_DEFAULT]


def _test_report(preds: DataFrame, classes: list[str]) -> DataFrame:
    return preds.where(F.col("split") == "test").select(
        "flow_id", "label", "prediction", *_probabilities(preds))


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split predictions of the class-weighted forest (preset 'behavioural')."""
    b = _bundle(spark, data_dir, "forest", "behavioural", fit=True)
    return _test_report(_predictions(spark, data_dir, b), b.model.classes)


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split predictions of the boosted trees (preset 'behavioural')."""
    b = _bundle(spark, data_dir, "boosted", "behavioural", fit=True)
    return _test_report(_predictions(spark, data_dir, b), b.model.classes)


def boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation loss after every round of training the boosted trees (preset 'behavioural'), and which round is kept."""
    model = _bundle(spark, data_dir, "boosted", "behavioural", fit=True).model
    rows = [(i, loss, i == model.info["best_rounds"][0]) for i, loss in enumerate(model.info["validation_losses"], 1)]
    return spark.createDataFrame(rows, "round int, validation_loss double, best boolean")


def predict_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's prediction and class probabilities for every exported flow."""
    b = _bundle(spark, data_dir, "forest", "behavioural")
    preds = ml.predict(b.model, tables.flow_features(spark, data_dir), keep=["flow_id"])
    return preds.select("flow_id", "prediction", *_probabilities(preds))


def _importance_table(spark: SparkSession, model: ml.FlowModel) -> DataFrame:
    rows = sorted(ml.feature_importance(model), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the trained forest, highest first."""
    return _importance_table(spark, _bundle(spark, data_dir, "forest", "behavioural").model)


def _with_model(preds: DataFrame, name: str) -> DataFrame:
    return preds.withColumn("model", F.lit(name))


def comparison(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """Metrics per model of the forest/boosted comparison, and the models' facts."""
    forest = _bundle(spark, data_dir, "forest", "behavioural", fit=True)
    boosted = _bundle(spark, data_dir, "boosted", "behavioural", fit=True)
    preds = _with_model(_predictions(spark, data_dir, forest), "forest").unionByName(
        _with_model(_predictions(spark, data_dir, boosted), "boosted"))
    metrics = evaluate.model_metrics(preds, ("model",))
    return preds, {"forest": forest, "boosted": boosted, "metrics": metrics}


def model_comparison_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest against boosted trees: accuracy, macro F1 and overfitting gap per model.

    Also writes the experiment record, the weak-class report and each
    model's feature importances next to the models.
    """
    preds, facts = comparison(spark, data_dir)
    fit = {"forest": facts["forest"].model.info.get("fit_seconds"),
           "boosted": facts["boosted"].model.info.get("fit_seconds")}
    fit_col = F.when(F.col("model") == "forest", F.lit(fit["forest"])).otherwise(F.lit(fit["boosted"]))
    out = facts["metrics"].select("model", "train_accuracy", "test_accuracy", "test_macro_f1", "gap",
                                  fit_col.cast("double").alias("fit_seconds"))
    folder = f"{_store(spark, data_dir, 'comparison')}/run={uuid.uuid4().hex}"
    report = evaluate.classification_report(preds.where(F.col("split") == "test"), ("model",))
    evaluate.weak_classes(report).write.json(f"{folder}/weak_classes")
    for name in ("forest", "boosted"):
        _importance_table(spark, facts[name].model).write.json(f"{folder}/importance_{name}")
    write_experiment_record(spark, out, facts, f"{folder}/experiment_record")
    return out.withMetadata("model", {"run_folder": folder})


RECORD_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("removed_features", T.ArrayType(T.StringType())),
    T.StructField("models", T.ArrayType(T.StructType([
        T.StructField("model", T.StringType()),
        T.StructField("train_accuracy", T.DoubleType()),
        T.StructField("test_accuracy", T.DoubleType()),
        T.StructField("test_macro_f1", T.DoubleType()),
        T.StructField("gap", T.DoubleType()),
        T.StructField("fit_seconds", T.DoubleType()),
        T.StructField("importances", T.ArrayType(T.StructType([
            T.StructField("feature", T.StringType()),
            T.StructField("importance", T.DoubleType()),
        ]))),
    ]))),
])


def write_experiment_record(spark: SparkSession, metrics: DataFrame, facts: dict, path: str) -> None:
    """One nested JSON record: feature lists, per-model metrics and ordered importances."""
    rows = {r["model"]: r for r in metrics.collect()}
    models = []
    for name in ("forest", "boosted"):
        r = rows[name]
        imps = sorted(ml.feature_importance(facts[name].model), key=lambda x: (-x[1], x[0]))
        models.append((name, r["train_accuracy"], r["test_accuracy"], r["test_macro_f1"], r["gap"],
                       r["fit_seconds"], [(f, v) for f, v in imps]))
    record = spark.createDataFrame([(BEHAVIOURAL_FEATURES, LEAKING_FEATURES, models)], RECORD_SCHEMA)
    record.coalesce(1).write.json(path)


def experiment_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison run's nested record, as written to JSON and read back."""
    run = model_comparison_run(spark, data_dir)
    folder = run.schema["model"].metadata["run_folder"]
    return spark.read.schema(RECORD_SCHEMA).json(f"{folder}/experiment_record")


DEPLOY_CONFIGS = ("aggressive", "balanced")


def deploy_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the two deployment configurations, choose one by malicious F1, save the bundle."""
    preds = None
    bundles = {}
    for cfg in DEPLOY_CONFIGS:
        bundles[cfg] = _bundle(spark, data_dir, "boosted", cfg, fit=True)
        p = _with_model(_predictions(spark, data_dir, bundles[cfg]), cfg)
        preds = p if preds is None else preds.unionByName(p)
    preds = preds.withColumn("malicious_probability", F.col("p_malicious")).cache()
    try:
        test = preds.where(F.col("split") == "test")
        chosen = evaluate.select_model(preds).first()["model"]
        scores = evaluate.per_class_scores(test, ("model",)).where(F.col("class") == "malicious")
        acc = test.groupBy("model").agg(
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("test_accuracy"))
        table = (acc.join(scores.select("model", F.col("f1").alias("malicious_f1"),
                                        F.col("recall").alias("malicious_recall")), "model", "left")
                 .fillna(0.0, ["malicious_f1", "malicious_recall"])
                 .select(F.col("model").alias("config"), "test_accuracy", "malicious_f1",
                         "malicious_recall", (F.col("model") == chosen).alias("chosen")))
        rows = table.collect()
        folder = _store(spark, data_dir, "deployed")
        reports_dir = f"{_store(spark, data_dir, 'deployment_reports')}/run={uuid.uuid4().hex}"
        chosen_test = test.where(F.col("model") == chosen)
        evaluate.threshold_counts(chosen_test).write.json(f"{reports_dir}/thresholds")
        evaluate.target_confidence(chosen_test.where(F.col("label") == "malicious")).write.json(
            f"{reports_dir}/confidence")
        metrics = {r["config"]: {"test_accuracy": r["test_accuracy"], "malicious_f1": r["malicious_f1"],
                                 "malicious_recall": r["malicious_recall"]} for r in rows}
        b = bundles[chosen]
        deployed = scoring.ModelBundle(b.model, chosen, metrics=metrics[chosen], trained_at=b.trained_at)
        _save_attempt(deployed, folder)
    finally:
        preds.unpersist()
    return spark.createDataFrame(rows, table.schema)


def deployed_bundle(spark: SparkSession, data_dir: str) -> scoring.ModelBundle:
    folder = _store(spark, data_dir, "deployed")
    if not _saved(spark, folder):
        deploy_model_training(spark, data_dir)
    return scoring.load_bundle(spark, _saved(spark, folder))


def score_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every exported flow with the deployed bundle."""
    return scoring.score_flows(deployed_bundle(spark, data_dir), tables.flow_features(spark, data_dir))


def score_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture file's risk level and recommended action, by the deployed bundle, from sessions of that file alone.

    Files without addressed frames have no sessions: their counts are 0 and their other columns NULL.
    """
    packets = tables.packets(spark, data_dir)
    flows = features.flow_features_gold(sessions.sessionize(packets, by=("file_id",)).withColumn("_carry", F.col("file_id")))
    scored = scoring.score_groups(deployed_bundle(spark, data_dir), flows.withColumnRenamed("_carry", "file_id"), "file_id")
    counts = [name for name, kind in scored.dtypes if kind == "bigint" and name != "file_id"]
    return packets.select("file_id").distinct().join(scored, "file_id", "left").fillna(0, counts)


def model_bundle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the deployed bundle, reload it in a new session, and compare its scores."""
    bundle = deployed_bundle(spark, data_dir)
    folder = _store(spark, data_dir, f"round_trip_{int(time.time() * 1000)}")
    scoring.save_bundle(bundle, folder)
    fresh = spark.newSession()
    again = scoring.load_bundle(fresh, folder)
    if json.dumps(again.metadata(), sort_keys=True) != json.dumps(bundle.metadata(), sort_keys=True):
        raise AssertionError("reloaded bundle metadata differs from what was saved")
    flows = tables.flow_features(spark, data_dir)
    before = ml.predict(bundle.model, flows, keep=["flow_id"])
    after = ml.predict(again.model, tables.flow_features(fresh, data_dir), keep=["flow_id"])
    classes = bundle.model.classes
    b = before.select("flow_id", F.col("prediction").alias("prediction_before"),
                      *[F.col(f"p_{c}").alias(f"b_{c}") for c in classes])
    a = after.select("flow_id", F.col("prediction").alias("prediction_after"),
                     *[F.col(f"p_{c}").alias(f"a_{c}") for c in classes])
    diff = F.greatest(*[F.abs(F.col(f"b_{c}") - F.col(f"a_{c}")) for c in classes])
    return b.join(a, "flow_id", "inner").select("flow_id", "prediction_before", "prediction_after",
                                                diff.alias("max_prob_diff"))
