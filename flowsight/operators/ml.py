"""Training data preparation and tree classifiers.

Forests come from ``forest``, boosted trees from ``boosting``. Both train on all
executors, and scoring is one narrow pass over any table.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.functions.ranking import hex_bucket, running_position
from flowsight.operators.boosting import BoostedTrees, BoostingOptions, fit_boosted_trees
from flowsight.operators.forest import ForestOptions, ForestTrees, fit_forest_trees

# Every model feature is non-negative, so -1 marks "missing" without dropping rows.
MISSING = -1.0


def split_digest(key: Column, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def stratified_split(df: DataFrame, label: str = "label", key: str = "flow_id",
                     test: float = 0.2, seed: int = 42, name: str = "split",
                     first: str = "test", rest: str = "train") -> DataFrame:
    """Add ``name``: within each label the round(test * n_c) rows with the smallest
    md5('seed:key') (ties by key) are ``first``, the others ``rest``.

    The rank inside each label is exact and computed in hash buckets, so a
    label holding most of the rows still spreads over many tasks.
    """
    digest = split_digest(F.col(key), seed)
    staged = df.withColumn("_digest", digest)
    ranked = running_position(staged, [label], hex_bucket(F.col("_digest"), 4),
                              ["_digest", key], out="_pos")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    cut = F.round(F.col("_n") * F.lit(test), 0)
    return (ranked.join(sizes, label, "inner")
            .withColumn(name, F.when(F.col("_pos") < cut, F.lit(first)).otherwise(F.lit(rest)))
            .drop("_digest", "_pos", "_n"))


def encode_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """Alphabetical class index (binary order, from 0) and rows per class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.col(label).alias("label"),
        (F.row_number().over(Window.orderBy(label)) - 1).cast("int").alias("index"),
        "rows",
    )


def class_weights(train: DataFrame, label: str = "label", boost: dict | None = None) -> DataFrame:
    """Balanced weight N / (K * n_c) per class, times an optional per-class multiplier."""
    boost = {"malicious": 2.0} if boost is None else boost
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    everything = Window.partitionBy()
    mult = F.lit(1.0)
    for lab, m in boost.items():
        mult = F.when(F.col(label) == lab, F.lit(float(m))).otherwise(mult)
    return counts.select(
        F.col(label).alias("label"),
        "train_rows",
        (F.sum("train_rows").over(everything)
         / (F.count(F.lit(1)).over(everything) * F.col("train_rows")) * mult).alias("weight"),
    )


def with_weights(train: DataFrame, weights: DataFrame, label: str = "label",
                 out: str = "weight") -> DataFrame:
    """Attach each row's class weight (weights is one row per class)."""
    return train.join(weights.select(F.col("label").alias(label), F.col("weight").alias(out)),
                      label, "left")


@dataclass(frozen=True)
class ForestPreset:
    trees: int
    depth: int
    leaf: int
    features: str = "behavioural"


@dataclass(frozen=True)
class BoostPreset:
    rounds: int
    rate: float
    depth: int
    sample: float
    weighted: bool
    boost: dict = field(default_factory=dict)
    patience: int = 20
    features: str = "behavioural"


FOREST_PRESETS = {
    "behavioural": ForestPreset(trees=200, depth=15, leaf=10),
    "baseline": ForestPreset(trees=100, depth=20, leaf=5, features="baseline"),
}

BOOST_PRESETS = {
    "behavioural": BoostPreset(rounds=500, rate=0.1, depth=6, sample=0.8, weighted=False, patience=30),
    "aggressive": BoostPreset(rounds=300, rate=0.15, depth=8, sample=0.8, weighted=True,
                              boost={"malicious": 2.0}, patience=20),
    "balanced": BoostPreset(rounds=250, rate=0.1, depth=6, sample=0.8, weighted=False, patience=20),
    "baseline": BoostPreset(rounds=1000, rate=0.05, depth=4, sample=0.7, weighted=False,
                            patience=50, features="baseline"),
}


def _feature_array(features: list[str]) -> Column:
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in features]).alias("features")


def _indexed(df: DataFrame, classes: list[str], label: str) -> DataFrame:
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)) - 1
    return df.withColumn("_label_index", idx.cast("double"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows to all cores: small files hold many flows, whose trees take far longer than their reading."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


@dataclass
class FlowModel:
    """A fitted classifier: its ``trees``, or the MLlib pipeline of a forest that was saved as one."""
    kind: str
    classes: list[str]
    features: list[str]
    pipelines: list[PipelineModel]
    info: dict = field(default_factory=dict)
    trees: BoostedTrees | ForestTrees | None = None


def train_forest(train: DataFrame, features: list[str], preset: ForestPreset,
                 classes: list[str], label: str = "label", weight: str | None = "weight",
                 seed: int = 42, key: str = "flow_id") -> FlowModel:
    """Fit a class-weighted random forest on the training rows, dealt evenly to all tasks by ``key``."""
    columns = _indexed(train, classes, label).select(
        F.col(key).alias("key"), _feature_array(features), F.col("_label_index").alias("label"),
        (F.col(weight) if weight else F.lit(1.0)).alias("weight"))
    options = ForestOptions(trees=preset.trees, depth=preset.depth, leaf=preset.leaf, seed=seed)
    started = time.time()
    # Splits and weights join by label, which leaves most rows of a large class in a few partitions.
    trees = fit_forest_trees(spread(columns, "key").sortWithinPartitions("key"), len(classes), options)
    return FlowModel("forest", classes, features, [], {"fit_seconds": time.time() - started, "trees": preset.trees}, trees)


def train_boosted(train: DataFrame, features: list[str], preset: BoostPreset, classes: list[str],
                  label: str = "label", weight: str | None = None, validation: str = "is_validation",
                  key: str = "flow_id", seed: int = 42) -> FlowModel:
    """Multiclass boosted trees, of which each round adds one for each class.

    The ``validation`` rows (carved from the training split) only judge the
    rounds: training ends when ``preset.patience`` rounds in a row bring no new
    least loss, and the trees up to the best round are kept. ``info`` has the
    loss of every round. ``key`` tells rows apart when they are dealt to tasks.
    """
    if validation not in train.columns:
        raise ValueError(f"training rows need a boolean {validation!r} column")
    rows = _indexed(train, classes, label).select(
        F.col(key).alias("key"), _feature_array(features), F.col("_label_index").alias("label"),
        (F.col(weight) if weight else F.lit(1.0)).alias("weight"), F.col(validation).alias("aside"))
    options = BoostingOptions(rounds=preset.rounds, rate=preset.rate, depth=preset.depth, sample=preset.sample,
                              patience=preset.patience, seed=seed)
    started = time.time()
    trees, losses = fit_boosted_trees(rows, len(classes), options)
    best = len(trees.feature)
    return FlowModel("boosted", classes, features, [], {"fit_seconds": time.time() - started, "best_rounds": [best] * len(classes),
                                                        "validation_losses": losses}, trees)


def predict(model: FlowModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Class probabilities (``p_<class>``) and the predicted class for every row.

    Rows with NULL features are scored, not dropped.
    """
    keep = keep if keep is not None else [c for c in df.columns]
    classes = model.classes
    if model.pipelines:
        out = model.pipelines[0].transform(spread(df.select(*dict.fromkeys([*keep, *model.features]))))
        probs = vector_to_array(F.col("probability"))
        scored = out.select(*keep, *[probs[i].alias(f"p_{c}") for i, c in enumerate(classes)])
    else:
        probs = F.col("_probs")
        if model.kind == "forest":
            df = spread(df.select(*dict.fromkeys([*keep, *model.features])))
        scored = df.withColumn("_probs", model.trees.probabilities(_feature_array(model.features)))
        scored = scored.select(*keep, *[probs[i].alias(f"p_{c}") for i, c in enumerate(classes)])
    best = F.greatest(*[F.col(f"p_{c}") for c in classes])
    pick = None
    for c in reversed(classes):
        pick = F.when(F.col(f"p_{c}") == best, F.lit(c)) if pick is None else \
            F.when(F.col(f"p_{c}") == best, F.lit(c)).otherwise(pick)
    return scored.withColumn("prediction", pick)


def feature_importance(model: FlowModel) -> list[tuple[str, float]]:
    """Importance per feature; sums to 1."""
    n = len(model.features)
    if model.trees is not None:
        return list(zip(model.features, model.trees.importance(n)))
    found = model.pipelines[0].stages[-1].featureImportances.toArray()
    s = float(found.sum())
    return [(f, float(v) / s if s > 0 else 1.0 / n) for f, v in zip(model.features, found)]
