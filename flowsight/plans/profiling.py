"""Profiling jobs over an exported flow table (or the engine's own reduced gold)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.operators import profile, reports
from flowsight.operators.drift import week_of, weekly_drift
from flowsight.operators.features import flow_features_gold, labelled_gold, select_features
from flowsight.operators.sessions import sessionize
from flowsight.runtime import job_dir
from flowsight.schemas import BEHAVIOURAL_FEATURES, GOLD_FEATURES, LEAKING_FEATURES, PROFILE_FEATURES
from flowsight.sources import tables
from flowsight.sources.csv_export import export_and_read_features

COLS = PROFILE_FEATURES


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flow_features(spark, data_dir)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class of the exported flow table, largest first."""
    return reports.class_distribution(_flows(spark, data_dir))


def select_feature_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported flows projected onto the seven behavioural features and the label."""
    return select_features(_flows(spark, data_dir), "behavioural")


def export_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow table written as header CSV and read back under its schema."""
    return export_and_read_features(_flows(spark, data_dir), job_dir(spark, "export_features_csv"))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of every flow feature."""
    return profile.describe_features(_flows(spark, data_dir), COLS)


def shape_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly skewed and heavy-tailed features."""
    return profile.shape_flags(profile.describe_features(_flows(spark, data_dir), COLS))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every feature pair, pairwise deletion."""
    return profile.feature_correlations(_flows(spark, data_dir), COLS)


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature pairs with |r| above 0.8."""
    return profile.correlated_pairs(profile.feature_correlations(_flows(spark, data_dir), COLS), COLS)


def kruskal_wallis_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis H, p-value and eta-squared per feature across labels."""
    return profile.kruskal_wallis(_flows(spark, data_dir), COLS)


def separability_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong and weak label separators and the five strongest."""
    return profile.separability_bands(profile.kruskal_wallis(_flows(spark, data_dir), COLS))


def feature_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled midrank of every distinct feature value."""
    return profile.feature_midranks(_flows(spark, data_dir), COLS)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers outside the 1.5 x IQR fences per feature."""
    return profile.iqr_outliers(_flows(spark, data_dir), COLS)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles for tables too large for exact order statistics."""
    return profile.approx_quartiles(_flows(spark, data_dir), COLS)


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outliers from sketch-based quartiles."""
    return profile.approx_iqr_outliers(_flows(spark, data_dir), COLS)


def sample_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of up to 5,000 values per feature."""
    return profile.sample_per_feature(_flows(spark, data_dir), COLS)


def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test per feature on its seeded sample."""
    return profile.normality_tests(profile.sample_per_feature(_flows(spark, data_dir), COLS))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled, population-z-scored features."""
    return profile.standardize(_flows(spark, data_dir), COLS)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained-variance ratio per principal component of the standardized features."""
    return profile.pca_explained_variance(profile.standardize(_flows(spark, data_dir), COLS), COLS)


def pca_components_for_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components needed for 95 % of the variance."""
    return profile.components_for_variance(pca_explained_variance(spark, data_dir), len(COLS))


def _verdicts(flows: DataFrame) -> DataFrame:
    iqr = profile.iqr_outliers(flows, COLS)
    pairs = profile.correlated_pairs(profile.feature_correlations(flows, COLS), COLS)
    kw = profile.kruskal_wallis(flows, COLS)
    normal = profile.normality_tests(profile.sample_per_feature(flows, COLS))
    return profile.dataset_verdicts(flows, iqr, pairs, kw, normal, len(COLS))


def dataset_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearity, outliers, redundancy, separability, size and balance verdicts."""
    return _verdicts(_flows(spark, data_dir))


def recommend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model families scored and ranked for the flow table."""
    return profile.recommend_models(_verdicts(_flows(spark, data_dir)))


def prune_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features kept or dropped for redundancy."""
    flows = _flows(spark, data_dir)
    pairs = profile.correlated_pairs(profile.feature_correlations(flows, COLS), COLS)
    return profile.prune_features(pairs, profile.kruskal_wallis(flows, COLS), COLS)


def learning_features(flows: DataFrame, columns: list[str], exclude: list[str]) -> DataFrame:
    """Which features a model should learn from: neither in ``exclude`` nor redundant.

    Excluded features leave before any comparison, so they cause no other to be dropped. One row per column:
    feature, eta_squared, excluded, kept, and the feature for which it was dropped.
    """
    compared = [c for c in columns if c not in exclude]
    separation = profile.kruskal_wallis(flows, columns)
    pairs = profile.correlated_pairs(profile.feature_correlations(flows, compared), compared)
    pruned = profile.prune_features(pairs, separation, compared)
    left_out = flows.sparkSession.createDataFrame([(c,) for c in columns if c in exclude], "feature string").join(
        separation.select("feature", "eta_squared"), "feature", "left")
    return pruned.select("feature", "eta_squared", F.lit(False).alias("excluded"), "kept", "dropped_for").unionByName(
        left_out.select("feature", "eta_squared", F.lit(True).alias("excluded"), F.lit(False).alias("kept"),
                        F.lit(None).cast("string").alias("dropped_for")))


def select_learning_features(spark: SparkSession, data_dir: str, exclude: list[str] = LEAKING_FEATURES) -> DataFrame:
    """Choose among the eighteen gold features; the flow table reduced to the chosen ones is stored as well."""
    folder = job_dir(spark, "select_learning_features")
    gold = labelled_gold(sessionize(tables.packets(spark, data_dir)))
    gold.select("flow_id", *[F.col(c).cast("double") for c in GOLD_FEATURES], "label").write.parquet(f"{folder}/gold")
    flows = spark.read.parquet(f"{folder}/gold")
    learning_features(flows, GOLD_FEATURES, exclude).write.parquet(f"{folder}/selection")
    chosen = spark.read.parquet(f"{folder}/selection")
    kept = {row["feature"] for row in chosen.where("kept").collect()}
    flows.select("flow_id", *[c for c in GOLD_FEATURES if c in kept], "label").write.parquet(f"{folder}/reduced")
    return chosen


def rank_features(spark: SparkSession, data_dir: str, metric: str = "eta_squared") -> DataFrame:
    """Top five features by effect size (or by outlier share)."""
    flows = _flows(spark, data_dir)
    if metric == "outlier_pct":
        return profile.rank_by(profile.iqr_outliers(flows, COLS), "outlier_pct")
    return profile.rank_by(profile.kruskal_wallis(flows, COLS), metric)


def profile_flows(flows: DataFrame, out_dir: str) -> DataFrame:
    """Whole profiling job: store every profile table under ``out_dir``, return the model ranking."""
    flows = flows.select("flow_id", *COLS, "label").cache()
    try:
        described = profile.describe_features(flows, COLS)
        corr = profile.feature_correlations(flows, COLS)
        kw = profile.kruskal_wallis(flows, COLS)
        normal = profile.normality_tests(profile.sample_per_feature(flows, COLS))
        iqr = profile.iqr_outliers(flows, COLS)
        variance = profile.pca_explained_variance(profile.standardize(flows, COLS), COLS)
        tables_out = {
            "descriptive": described, "separability": kw, "normality": normal,
            "outliers": iqr, "correlations": corr, "explained_variance": variance,
        }
        for name, df in tables_out.items():
            df.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{out_dir}/{name}")
        spark = flows.sparkSession
        stored = {name: spark.read.csv(f"{out_dir}/{name}", header=True, schema=df.schema)
                  for name, df in tables_out.items()}
        components = profile.components_for_variance(stored["explained_variance"], len(COLS))
        components.write.mode("errorifexists").json(f"{out_dir}/components_for_variance")
        pairs = profile.correlated_pairs(stored["correlations"], COLS)
        verdicts = profile.dataset_verdicts(flows, stored["outliers"], pairs, stored["separability"],
                                            stored["normality"], len(COLS))
        verdicts.write.mode("errorifexists").json(f"{out_dir}/verdicts")
        ranking = profile.recommend_models(spark.read.schema(verdicts.schema).json(f"{out_dir}/verdicts"))
        ranking.write.mode("errorifexists").json(f"{out_dir}/recommendations")
        return spark.read.schema(ranking.schema).json(f"{out_dir}/recommendations")
    finally:
        flows.unpersist()


def flow_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the exported flow table end to end and rank model families for it."""
    return profile_flows(_flows(spark, data_dir), job_dir(spark, "flow_feature_profile"))


def gold_feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the engine's own gold features, built from packets."""
    from flowsight.plans.flows import reduced_gold

    return profile.describe_features(reduced_gold(spark, data_dir), COLS)


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's flows have moved from all earlier traffic, per model feature; flows without a valid start are left out."""
    started = sessionize(tables.packets(spark, data_dir)).where("start_time > 0").withColumn("_carry", week_of(F.col("start_time")))
    flows = flow_features_gold(started).select(F.col("_carry").alias("week"), *[F.col(c).cast("double").alias(c) for c in BEHAVIOURAL_FEATURES])
    path = f"{job_dir(spark, 'weekly_feature_drift')}/flows"
    flows.write.mode("errorifexists").parquet(path)
    return weekly_drift(spark.read.schema(flows.schema).parquet(path), BEHAVIOURAL_FEATURES)
