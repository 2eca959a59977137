"""Evaluation of classifier predictions as DataFrame aggregations.

A predictions table has ``label``, ``prediction`` and usually ``split``,
``model`` and ``malicious_probability``. Every metric here is an aggregate
of the confusion counts, so evaluation is one small shuffle however many
rows were scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.operators import profile

# Risk levels by malicious probability, highest first: (level, lower bound, action).
RISK_LEVELS = [
    ("very_high", 0.90, "BLOCK IMMEDIATELY - High confidence malware detected"),
    ("high", 0.75, "BLOCK - Likely malware detected"),
    ("medium", 0.50, "INVESTIGATE - Suspicious activity detected"),
    ("low", 0.30, "MONITOR - Possible anomaly detected"),
    ("very_low", 0.0, "ALLOW - Traffic appears benign"),
]


def confusion_matrix(preds: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per (true label, predicted label) pair that occurs."""
    return preds.groupBy(*by, "label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def per_class_scores(preds: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per class found in label or prediction: precision, recall, f1, support (0/0 = 0)."""
    cm = confusion_matrix(preds, by)
    truth = cm.groupBy(*by, F.col("label").alias("class")).agg(F.sum("rows").alias("support"))
    guessed = cm.groupBy(*by, F.col("prediction").alias("class")).agg(F.sum("rows").alias("predicted"))
    correct = cm.where(F.col("label") == F.col("prediction")).groupBy(
        *by, F.col("label").alias("class")).agg(F.sum("rows").alias("correct"))
    keys = [*by, "class"]
    joined = (truth.join(guessed, keys, "full").join(correct, keys, "left")
              .fillna(0, ["support", "predicted", "correct"]))
    p = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(F.lit(0.0))
    scored = joined.select(*keys, p.alias("precision"), r.alias("recall"),
                           F.col("support").cast("bigint").alias("support"),
                           F.col("correct"), F.col("predicted"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    return scored.withColumn("f1", f1)


def classification_report(preds: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus 'macro avg' and 'weighted avg' rows."""
    per = per_class_scores(preds, by)
    classes = per.select(*by, "class", "precision", "recall", "f1", "support")
    agg = per.groupBy(*by).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("n"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    macro = agg.select(*by, F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                       F.col("n").cast("bigint").alias("support"))
    weighted = agg.select(*by, F.lit("weighted avg").alias("class"),
                          (F.col("wp") / F.col("n")).alias("precision"),
                          (F.col("wr") / F.col("n")).alias("recall"),
                          (F.col("wf") / F.col("n")).alias("f1"),
                          F.col("n").cast("bigint").alias("support"))
    return classes.unionByName(macro).unionByName(weighted)


def split_metrics(preds: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Accuracy and macro F1 per split (and per ``by`` group)."""
    acc = preds.groupBy(*by, "split").agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    f1 = per_class_scores(preds, (*by, "split")).groupBy(*by, "split").agg(
        F.avg("f1").alias("macro_f1"))
    return acc.join(f1, [*by, "split"], "inner")


def model_metrics(preds: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Train and test accuracy and macro F1, with the train-test gaps."""
    m = split_metrics(preds, by)
    wide = m.groupBy(*by).agg(
        F.max(F.when(F.col("split") == "train", F.col("accuracy"))).alias("train_accuracy"),
        F.max(F.when(F.col("split") == "test", F.col("accuracy"))).alias("test_accuracy"),
        F.max(F.when(F.col("split") == "train", F.col("macro_f1"))).alias("train_macro_f1"),
        F.max(F.when(F.col("split") == "test", F.col("macro_f1"))).alias("test_macro_f1"),
    )
    return wide.select(*by, "train_accuracy", "test_accuracy", "train_macro_f1", "test_macro_f1",
                       (F.col("train_accuracy") - F.col("test_accuracy")).alias("gap"),
                       (F.col("train_macro_f1") - F.col("test_macro_f1")).alias("gap_f1"))


def compare_models(preds: DataFrame, target: str = "malicious") -> DataFrame:
    """Side-by-side test accuracy, macro F1, gap and target-class F1 and recall per model."""
    metrics = model_metrics(preds, ("model",))
    tgt = (per_class_scores(preds.where(F.col("split") == "test"), ("model",))
           .where(F.col("class") == target)
           .select("model", F.col("f1").alias("malicious_f1"), F.col("recall").alias("malicious_recall")))
    joined = metrics.join(tgt, "model", "left").fillna(0.0, ["malicious_f1", "malicious_recall"])
    everything = Window.partitionBy()
    verdict = (F.when(F.min("test_accuracy").over(everything) < 0.90, F.lit("below_0.90"))
               .when(F.max("test_accuracy").over(everything) > 0.95, F.lit("above_0.95"))
               .otherwise(F.lit("between")))
    return joined.select("model", "test_accuracy", "test_macro_f1", "gap", "malicious_f1",
                         "malicious_recall", verdict.alias("verdict"))


def weak_classes(report: DataFrame, bar: float = 0.85) -> DataFrame:
    """Per-model classes with F1 below the bar (average rows excluded)."""
    return report.where(~F.col("class").isin("macro avg", "weighted avg") & (F.col("f1") < bar)).select(
        "model", F.col("class").alias("label"), "f1")


def select_model(preds: DataFrame, target: str = "malicious", prefer: str = "balanced") -> DataFrame:
    """The model with the highest test F1 on the target class; a tie goes to ``prefer``."""
    scores = per_class_scores(preds.where(F.col("split") == "test"), ("model",))
    models = preds.select("model").distinct()
    tgt = models.join(scores.where(F.col("class") == target).select("model", "f1"), "model", "left") \
        .fillna(0.0, ["f1"])
    best = tgt.agg(F.max_by(F.struct("model", "f1"),
                            F.struct("f1", (F.col("model") == prefer).alias("_p"))).alias("b"))
    return best.select(F.col("b.model").alias("model"), F.col("b.f1").alias("malicious_f1"))


def threshold_counts(preds: DataFrame, prob: str = "malicious_probability") -> DataFrame:
    """Rows at or above each risk threshold (cumulative) and their percent of all rows."""
    aggs = [F.count_if(F.col(prob) >= t).alias(f"c{i}") for i, (_, t, _) in enumerate(RISK_LEVELS)]
    one = preds.agg(F.count(F.lit(1)).alias("n"), *aggs)
    rows = F.array(*[F.struct(F.lit(lvl).alias("level"), F.lit(t).alias("threshold"),
                              F.col(f"c{i}").alias("rows"),
                              F.try_divide(F.col(f"c{i}") * 100.0, F.col("n")).alias("pct"))
                     for i, (lvl, t, _) in enumerate(RISK_LEVELS)])
    return one.select(F.inline(rows))


def target_confidence(preds: DataFrame, prob: str = "malicious_probability",
                      high: float = 0.90, medium: float = 0.75) -> DataFrame:
    """Mean, exact median and counts strictly above two bars, over the given rows."""
    one = preds.agg(F.avg(prob).alias("mean_prob"),
                    F.count_if(F.col(prob) > high).alias("above_090"),
                    F.count_if(F.col(prob) > medium).alias("above_075"),
                    F.count(F.lit(1)).alias("total"))
    ranks = profile.value_ranks(profile.value_counts(preds.select(prob), [prob], buckets=64))
    med = profile.exact_quantiles(ranks, [0.5]).select(F.col("q").alias("median_prob"))
    stacked = (one.select("mean_prob", F.lit(None).cast("double").alias("median_prob"), "above_090",
                          "above_075", "total")
               .unionByName(med.select(F.lit(None).cast("double").alias("mean_prob"), "median_prob",
                                       F.lit(None).cast("bigint").alias("above_090"),
                                       F.lit(None).cast("bigint").alias("above_075"),
                                       F.lit(None).cast("bigint").alias("total"))))
    return stacked.agg(F.max("mean_prob").alias("mean_prob"), F.max("median_prob").alias("median_prob"),
                       F.max("above_090").alias("above_090"), F.max("above_075").alias("above_075"),
                       F.max("total").alias("total"))


def _by_risk(prob: Column, values: list[str], thresholds: list[float] | None) -> Column:
    expr = F
    for value, t in zip(values, thresholds or [t for _, t, _ in RISK_LEVELS]):
        expr = expr.when(prob >= t, F.lit(value))
    return expr.otherwise(F.lit(values[-1]))


def risk_level(prob: Column, thresholds: list[float] | None = None) -> Column:
    """The risk level of a malicious probability; ``thresholds`` (highest first) replace the usual ones."""
    return _by_risk(prob, [level for level, _, _ in RISK_LEVELS], thresholds)


def recommendation(prob: Column, thresholds: list[float] | None = None) -> Column:
    """The recommended action for a malicious probability."""
    return _by_risk(prob, [action for _, _, action in RISK_LEVELS], thresholds)


def confidence_levels(preds: DataFrame, key: str = "flow_id",
                      prob: str = "malicious_probability") -> DataFrame:
    """Each flow's malicious probability as a risk level and recommended action."""
    p = F.col(prob)
    return preds.select(key, prob, risk_level(p).alias("confidence_level"),
                        recommendation(p).alias("recommendation"))
