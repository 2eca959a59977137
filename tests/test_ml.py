"""Splits, model quality floors, probabilities and model bundle round trips."""

import pytest
from pyspark.sql import functions as F

from flowsight.operators import ml
from flowsight.schemas import BEHAVIOURAL_FEATURES


@pytest.fixture(scope="module")
def split(spark, sf01):
    return ml.stratified_split(spark.read.parquet(f"{sf01}/flow_features.parquet")).cache()


def test_split_is_exact_disjoint_and_complete(split):
    per = split.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t"))
    for r in per.collect():
        assert r["t"] == int(r["n"] * 0.2 + 0.5)
    assert split.select("flow_id").distinct().count() == split.count()


def test_split_matches_brute_force(spark, sf001):
    import hashlib

    flows = spark.read.parquet(f"{sf001}/flow_features.parquet").select("flow_id", "label").toPandas()
    got = {r["flow_id"]: r["split"] for r in ml.stratified_split(
        spark.read.parquet(f"{sf001}/flow_features.parquet")).collect()}
    for label, grp in flows.groupby("label"):
        order = sorted(grp["flow_id"], key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
        cut = int(len(order) * 0.2 + 0.5)
        assert all(got[k] == ("test" if i < cut else "train") for i, k in enumerate(order))


def test_boosted_probabilities_and_early_stop(spark, split):
    classes = sorted(r["label"] for r in split.select("label").distinct().collect())
    train = ml.stratified_split(split.where(F.col("split") == "train"), test=0.1, seed=7, name="_part",
                                first="v", rest="f").withColumn("is_validation", F.col("_part") == "v")
    preset = ml.BoostPreset(rounds=40, rate=0.3, depth=4, sample=0.8, weighted=False)
    model = ml.train_boosted(train, BEHAVIOURAL_FEATURES, preset, classes)
    assert all(1 <= r <= 40 for r in model.info["best_rounds"])
    preds = ml.predict(model, split.where(F.col("split") == "test"), keep=["flow_id", "label"])
    total = sum(F.col(f"p_{c}") for c in classes)
    assert preds.where(F.abs(total - 1) > 1e-6).count() == 0
    acc = preds.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc > 0.5
    imp = ml.feature_importance(model)
    assert sum(v for _, v in imp) == pytest.approx(1.0)


def test_forest_does_not_depend_on_where_rows_lie(spark):
    rows = spark.range(600).selectExpr("cast(id as string) as flow_id", "id % 17 as a", "id * 7 % 23 as b",
                                       "if(id % 17 > 8, 'x', 'y') as label", "1.0D as weight")
    cores = spark.sparkContext.defaultParallelism
    found = []
    for parts in (1, 3):
        dealt = rows.repartition(parts, "label")
        assert ml.spread(dealt, "flow_id").rdd.getNumPartitions() == cores
        model = ml.train_forest(dealt, ["a", "b"], ml.ForestPreset(trees=5, depth=4, leaf=5), ["x", "y"])
        found.append([r.p_x for r in ml.predict(model, rows, keep=["flow_id"]).orderBy("flow_id").collect()])
    assert found[0] == pytest.approx(found[1]) and len(found[0]) == 600
