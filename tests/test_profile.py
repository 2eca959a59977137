"""Profiling operators on hand-worked values, against brute force, and their laws."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowsight.functions.stats import chi2_sf, shapiro_wilk
from flowsight.operators import profile


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in values], f"{name} double")


def test_describe_worked_example(spark):
    r = profile.describe_features(one_col(spark, [1, 2, 2, 5, 11, 40]), ["x"]).first()
    assert r["count"] == 6 and r["mean"] == pytest.approx(10.166667, rel=1e-6)
    assert r["std"] == pytest.approx(15.065413, rel=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == pytest.approx((2.0, 3.5, 9.5))
    assert r["skewness"] == pytest.approx(2.154408, rel=1e-6)
    assert r["kurtosis"] == pytest.approx(4.740703, rel=1e-6)


def test_describe_constant_and_small(spark):
    r = profile.describe_features(one_col(spark, [3, 3, 3, 3, None]), ["x"]).first()
    assert r["skewness"] == 0.0 and r["kurtosis"] == 0.0 and r["nulls"] == 1 and r["std"] == 0.0
    r = profile.describe_features(one_col(spark, [1, 2]), ["x"]).first()
    assert r["skewness"] is None and r["kurtosis"] is None


def test_iqr_worked_example(spark):
    r = profile.iqr_outliers(one_col(spark, [1, 2, 2, 5, 11, 40]), ["x"]).first()
    assert r["iqr"] == pytest.approx(7.5) and r["lower"] == pytest.approx(-9.25)
    assert r["upper"] == pytest.approx(20.75) and r["outlier_count"] == 1
    assert r["outlier_pct"] == pytest.approx(16.666667, rel=1e-6) and r["high"]


def test_correlation_pairwise_deletion(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (9.0, 8.0, 5.0)],
                               "x double, y double, c double")
    r = {(a["feature_a"], a["feature_b"]): a["r"] for a in profile.feature_correlations(df, ["x", "y", "c"]).collect()}
    assert r[("x", "y")] == pytest.approx(0.782467, rel=1e-6) and r[("y", "x")] == r[("x", "y")]
    assert r[("x", "c")] is None and r[("c", "c")] is None and r[("x", "x")] == pytest.approx(1.0)


def test_kruskal_wallis_worked_example(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 2.0), ("b", 2.0), ("b", 3.0), ("b", 4.0), ("c", 5.0), ("c", 6.0)]
    df = spark.createDataFrame(rows, "label string, x double")
    r = profile.kruskal_wallis(df, ["x"]).first()
    assert r["h_statistic"] == pytest.approx(5.629167, rel=1e-6)
    assert r["p_value"] == pytest.approx(0.059930, rel=1e-5)
    assert r["eta_squared"] == pytest.approx(0.725833, rel=1e-6) and not r["separable"]
    with_nulls = spark.createDataFrame(rows + [("a", None), ("b", None)], "label string, x double")
    assert profile.kruskal_wallis(with_nulls, ["x"]).first()["eta_squared"] == pytest.approx(0.518452, rel=1e-6)


def test_published_eta_squared():
    h, k, n = 126784.5307, 4, 265433
    assert max(0.0, (h - k + 1) / (n - k)) == pytest.approx(0.477648, rel=1e-6)


def test_kruskal_wallis_against_brute_force(spark, sf01):
    flows = spark.read.parquet(f"{sf01}/flow_features.parquet")
    got = {r["feature"]: r for r in profile.kruskal_wallis(flows, ["duration", "ttl_std", "sack_present"]).collect()}
    pdf = flows.select("label", "duration", "ttl_std", "sack_present").toPandas()
    for feat in ["duration", "ttl_std", "sack_present"]:
        d = pdf[["label", feat]].dropna()
        ranks = d[feat].rank(method="average")
        big_n = len(d)
        s = sum(ranks[d["label"] == lab].sum() ** 2 / (d["label"] == lab).sum() for lab in d["label"].unique())
        ties = d[feat].value_counts()
        h = (12 / (big_n * (big_n + 1)) * s - 3 * (big_n + 1)) / (1 - ((ties ** 3 - ties).sum()) / (big_n ** 3 - big_n))
        assert got[feat]["h_statistic"] == pytest.approx(h, rel=1e-9)


def test_midranks_law(spark, sf01):
    flows = spark.read.parquet(f"{sf01}/flow_features.parquet")
    ranks = profile.feature_midranks(flows, ["duration", "window_std"])
    for r in ranks.groupBy("feature").agg(F.sum(F.col("rows") * F.col("midrank")).alias("s"),
                                          F.sum("rows").alias("n")).collect():
        assert r["s"] == pytest.approx(r["n"] * (r["n"] + 1) / 2)


def test_chi2_tail():
    assert chi2_sf(5.629167, 2) == pytest.approx(0.059930, rel=1e-5)
    assert chi2_sf(6.634897, 1) == pytest.approx(0.01, rel=1e-5)
    assert chi2_sf(11.344867, 3) == pytest.approx(0.01, rel=1e-5)
    assert chi2_sf(9.210340, 2) == pytest.approx(0.01, rel=1e-5)
    assert chi2_sf(13.276704, 4) == pytest.approx(0.01, rel=1e-5)


def test_shapiro_wilk_behaviour():
    rng = random.Random(42)
    normal = [rng.gauss(0, 1) for _ in range(2000)]
    skewed = [rng.expovariate(1.0) for _ in range(2000)]
    w_n, p_n = shapiro_wilk(normal)
    w_s, p_s = shapiro_wilk(skewed)
    assert 0.99 < w_n <= 1.0 and p_n > 0.01
    assert w_s < 0.95 and p_s < 1e-6
    w, p = shapiro_wilk([1.0, 2.0, 4.0])
    assert 0.0 < w <= 1.0 and 0.0 <= p <= 1.0


def test_sample_per_feature_law(spark, sf01):
    flows = spark.read.parquet(f"{sf01}/flow_features.parquet")
    s = profile.sample_per_feature(flows, ["duration", "window_std"], size=700)
    got = {r["feature"]: r["count"] for r in s.groupBy("feature").count().collect()}
    for feat in ["duration", "window_std"]:
        m = flows.where(F.col(feat).isNotNull()).count()
        assert got[feat] == min(m, 700)


def test_standardize_and_pca_laws(spark, sf01):
    from flowsight.schemas import PROFILE_FEATURES

    flows = spark.read.parquet(f"{sf01}/flow_features.parquet")
    z = profile.standardize(flows, PROFILE_FEATURES)
    stats = z.agg(*[F.avg(c).alias(c) for c in PROFILE_FEATURES]).first()
    assert all(abs(stats[c]) < 1e-9 for c in PROFILE_FEATURES)
    v = profile.pca_explained_variance(z, PROFILE_FEATURES).orderBy("pc").collect()
    ratios = [r["explained_variance_ratio"] for r in v]
    assert sum(ratios) == pytest.approx(1.0) and all(a >= b - 1e-12 for a, b in zip(ratios, ratios[1:]))


def test_recommend_models_worked_example(spark):
    verdicts = spark.createDataFrame([("NON-LINEAR", 0, "HIGH", "LOW", "GOOD", "LARGE", "BALANCED")],
                                     "linearity string, normal_features int, outliers string, redundancy string, "
                                     "separability string, size string, balance string")
    got = {r["family"]: (r["score"], r["rank"]) for r in profile.recommend_models(verdicts).collect()}
    assert got == {"random_forest": (95, 1), "boosted_trees": (85, 2), "logistic_regression": (10, 3),
                   "svm_rbf": (0, 4)}


def test_approx_quartiles_rank_error(spark, sf01):
    flows = spark.read.parquet(f"{sf01}/flow_features.parquet")
    approx = {r["feature"]: r for r in profile.approx_quartiles(flows, ["duration", "bytes_per_second"]).collect()}
    pdf = flows.select("duration", "bytes_per_second").toPandas()
    for feat, r in approx.items():
        vals = pdf[feat].dropna().sort_values().to_numpy()
        n = len(vals)
        assert r["count"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            below, upto = (vals < q).sum(), (vals <= q).sum()
            assert q in set(vals)
            assert below - 0.01 * n <= p * n <= upto + 0.01 * n


def test_prune_drops_lower_eta_member(spark):
    pairs = spark.createDataFrame([("a", "b", 0.9)], "feature_1 string, feature_2 string, correlation double")
    kw = spark.createDataFrame([("a", 0.2), ("b", 0.5)], "feature string, eta_squared double")
    got = {r["feature"]: (r["kept"], r["dropped_for"]) for r in profile.prune_features(pairs, kw, ["a", "b", "c"]).collect()}
    assert got == {"a": (False, "b"), "b": (True, None), "c": (True, None)}


def test_profile_job_writes_its_tables(spark, sf001, tmp_path):
    from flowsight.plans.profiling import profile_flows

    out = str(tmp_path / "profile")
    ranking = profile_flows(spark.read.parquet(f"{sf001}/flow_features.parquet"), out)
    assert ranking.count() == 4
    for name in ("descriptive", "separability", "normality", "outliers", "correlations", "explained_variance"):
        assert spark.read.csv(f"{out}/{name}", header=True).count() > 0
    assert pd.notna(math.pi)


def test_learning_features_leave_out_excluded_ones_first(spark):
    from flowsight.plans.profiling import learning_features

    # ``copy`` repeats ``value``; ``leak`` separates best and equals both, but is excluded.
    rows = [(float(i), 2.0 * i, float(i), float(i % 7), "ab"[i > 20]) for i in range(40)]
    flows = spark.createDataFrame(rows, "leak double, copy double, value double, other double, label string")
    out = {r["feature"]: r for r in learning_features(flows, ["leak", "value", "copy", "other"], ["leak"]).collect()}
    assert {f for f, r in out.items() if r["kept"]} == {"value", "other"}
    assert out["copy"]["dropped_for"] == "value" and out["leak"]["dropped_for"] is None
    assert out["leak"]["excluded"] and out["leak"]["eta_squared"] > 0
