"""Evaluation metrics, risk levels and alert records on hand-made predictions."""

import pytest
from pyspark.sql import functions as F

from flowsight.operators import evaluate, ml

LABELS = ["m", "m", "b", "b", "b", "s"]
PREDS = ["m", "b", "b", "b", "m", "m"]


@pytest.fixture(scope="module")
def preds(spark):
    rows = [(f"f{i}", "test", a, b) for i, (a, b) in enumerate(zip(LABELS, PREDS))]
    return spark.createDataFrame(rows, "flow_id string, split string, label string, prediction string")


def test_classification_report_worked_example(preds):
    r = {row["class"]: row for row in evaluate.classification_report(preds).collect()}
    assert r["m"]["f1"] == pytest.approx(0.4) and r["b"]["f1"] == pytest.approx(0.666667, rel=1e-6)
    assert r["s"]["f1"] == 0.0 and r["s"]["precision"] == 0.0
    assert r["macro avg"]["f1"] == pytest.approx(0.355556, rel=1e-5)
    assert r["weighted avg"]["f1"] == pytest.approx(0.466667, rel=1e-5)
    assert r["macro avg"]["support"] == 6


def test_accuracy_and_confusion_law(preds):
    m = evaluate.split_metrics(preds).first()
    assert m["accuracy"] == pytest.approx(0.5) and m["macro_f1"] == pytest.approx(0.355556, rel=1e-5)
    assert evaluate.confusion_matrix(preds).agg(F.sum("rows")).first()[0] == 6


def test_class_weights_worked_example(spark):
    train = spark.createDataFrame([(x,) for x in LABELS], "label string")
    w = {r["label"]: r["weight"] for r in ml.class_weights(train, boost={"m": 2}).collect()}
    assert w["m"] == pytest.approx(2.0) and w["b"] == pytest.approx(0.666667, rel=1e-6) and w["s"] == pytest.approx(2.0)


@pytest.fixture(scope="module")
def probs(spark):
    return spark.createDataFrame([(f"f{i}", "malicious", p) for i, p in enumerate([0.90, 0.75, 0.50, 0.30, 0.29])],
                                 "flow_id string, label string, malicious_probability double")


def test_levels_thresholds_and_confidence(probs):
    lv = [r["confidence_level"] for r in evaluate.confidence_levels(probs).orderBy("flow_id").collect()]
    assert lv == ["very_high", "high", "medium", "low", "very_low"]
    counts = [r["rows"] for r in evaluate.threshold_counts(probs).collect()]
    assert counts == [1, 2, 3, 4, 5]
    c = evaluate.target_confidence(probs).first()
    assert c["mean_prob"] == pytest.approx(0.548) and c["median_prob"] == pytest.approx(0.5)
    assert (c["above_090"], c["above_075"], c["total"]) == (0, 1, 5)


def test_even_count_median(spark):
    df = spark.createDataFrame([(p,) for p in [0.1, 0.2, 0.4, 0.9]], "malicious_probability double")
    assert evaluate.target_confidence(df).first()["median_prob"] == pytest.approx(0.3)


def test_select_model_tie_goes_to_balanced(spark):
    rows = [(m, "test", "malicious", "malicious") for m in ("aggressive", "balanced")]
    df = spark.createDataFrame(rows, "model string, split string, label string, prediction string")
    assert evaluate.select_model(df).first()["model"] == "balanced"


def test_compare_models_verdict(spark):
    rows = [("a", s, "x", "x") for s in ("train", "test")] + [("b", "test", "x", "y"), ("b", "train", "x", "x")]
    df = spark.createDataFrame(rows, "model string, split string, label string, prediction string")
    v = {r["model"]: r["verdict"] for r in evaluate.compare_models(df).collect()}
    assert set(v.values()) == {"below_0.90"}


def test_thresholds_of_a_bundle_replace_the_usual_ones(spark):
    from pyspark.sql import functions as F

    from flowsight.operators.evaluate import RISK_LEVELS, risk_level

    levels = [level for level, _, _ in RISK_LEVELS]
    strict = [0.5 / (i + 1) for i in range(len(levels))]
    row = spark.range(1).select(risk_level(F.lit(0.5)).alias("usual"), risk_level(F.lit(0.5), strict).alias("strict")).first()
    assert row["strict"] == levels[0] != row["usual"]
