"""Statistical profiling of a flow table: one function per report.

Every function takes any DataFrame and a list of numeric columns. Wide
statistics (moments, correlations, outlier counts) are single aggregations
over the table. Order statistics (ranks, quartiles, Kruskal-Wallis) run
over the table's distinct values, cut into quantile buckets so that no
feature is ever held by one task (see ``flowsight.functions.ranking``).
Only per-feature or per-pair results, a few hundred numbers at most, are
ever brought to the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.functions.ranking import running_position
from flowsight.functions.stats import chi2_sf, shapiro_wilk

RANK_BUCKETS = None
# Quantile buckets per feature: at least MIN_BUCKETS, and enough that a bucket holds at most
# VALUES_PER_BUCKET rows, so the in-bucket window stays small however large the table grows.
MIN_BUCKETS = 256
MAX_BUCKETS = 1 << 16
VALUES_PER_BUCKET = 1 << 20


def bucket_count(df: DataFrame, buckets: int | None = None) -> int:
    if buckets:
        return buckets
    rows = df.count()
    return int(min(MAX_BUCKETS, max(MIN_BUCKETS, math.ceil(rows / VALUES_PER_BUCKET))))


def _zero_normalised(c: str) -> Column:
    # Adding 0.0 turns -0.0 into 0.0, so the two compare and group as one value.
    return (F.col(c).cast("double") + F.lit(0.0)).alias(c)


def long_values(df: DataFrame, cols: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot ``cols`` into (feature, value) rows, dropping NULL values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), _zero_normalised(c).alias("value"))
                      for c in cols])
    return (df.select(*keep, F.explode(pairs).alias("_fv"))
            .select(*keep, "_fv.feature", "_fv.value")
            .where(F.col("value").isNotNull()))


def _bucketed_long(df: DataFrame, cols: list[str], keep: tuple[str, ...],
                   buckets: int | None) -> DataFrame:
    """(feature, value, bucket) rows; buckets are approximate quantile ranges per feature."""
    wide = df.select(*keep, *[_zero_normalised(c) for c in cols])
    buckets = bucket_count(wide, buckets)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = wide.stat.approxQuantile(cols, probs, 1.0 / (4 * buckets))
    splits = []
    for points in cuts:
        inner = sorted({float(p) for p in points if p is not None and not math.isnan(p)})
        if not inner:
            inner = [0.0]
        splits.append([float("-inf")] + inner + [float("inf")])
    out_cols = [f"_b{i}" for i in range(len(cols))]
    bucketed = Bucketizer(splitsArray=splits, inputCols=cols, outputCols=out_cols,
                          handleInvalid="keep").transform(wide)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.col(b).alias("bucket"))
        for c, b in zip(cols, out_cols)
    ])
    return (bucketed.select(*keep, F.explode(pairs).alias("_fv"))
            .select(*keep, "_fv.feature", "_fv.value", "_fv.bucket")
            .where(F.col("value").isNotNull()))


def value_counts(df: DataFrame, cols: list[str], by: str | None = None,
                 buckets: int | None = RANK_BUCKETS) -> DataFrame:
    """Rows per (feature, bucket, value[, by]) over the non-NULL values."""
    keep = (by,) if by else ()
    long = _bucketed_long(df, cols, keep, buckets)
    return long.groupBy("feature", "bucket", "value", *keep).agg(F.count(F.lit(1)).alias("rows"))


def value_ranks(counts: DataFrame) -> DataFrame:
    """Per distinct (feature, value): rows, below (values strictly smaller), midrank."""
    if "bucket" not in counts.columns:
        raise ValueError("counts must come from value_counts")
    distinct = counts.groupBy("feature", "bucket", "value").agg(F.sum("rows").alias("rows"))
    ranked = running_position(distinct, ["feature"], F.col("bucket"), ["value"],
                              weight=F.col("rows"), out="below")
    return ranked.withColumn("midrank", F.col("below") + (F.col("rows") + F.lit(1)) / F.lit(2.0))


def feature_midranks(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pooled midranks of every distinct value of every feature."""
    return value_ranks(value_counts(df, cols)).select("feature", "value", "rows", "below", "midrank")


def exact_quantiles(ranks: DataFrame, probs: list[float]) -> DataFrame:
    """Linear-interpolated quantiles at positions p*(n-1), from a value-rank table.

    The few target positions per feature are broadcast (features x quantiles
    rows) and matched against each value's position range, so every value row
    is checked in parallel.
    """
    n = ranks.groupBy("feature").agg(F.sum("rows").alias("n"))
    targets = n.select(
        "feature",
        F.explode(F.array(*[F.lit(p) for p in probs])).alias("p"),
        "n",
    ).select(
        "feature", "p",
        F.floor(F.col("p") * (F.col("n") - 1)).alias("k_lo"),
        F.ceil(F.col("p") * (F.col("n") - 1)).alias("k_hi"),
        (F.col("p") * (F.col("n") - 1) - F.floor(F.col("p") * (F.col("n") - 1))).alias("frac"),
    )
    r = ranks.select("feature", "value", "below", "rows")

    def holds(k: str) -> Column:
        return (F.col("below") <= F.col(k)) & (F.col(k) < F.col("below") + F.col("rows"))

    matched = r.join(F.broadcast(targets), "feature", "inner").where(holds("k_lo") | holds("k_hi"))
    picked = matched.groupBy("feature", "p", "frac").agg(
        F.max(F.when(holds("k_lo"), F.col("value"))).alias("v_lo"),
        F.max(F.when(holds("k_hi"), F.col("value"))).alias("v_hi"),
    )
    return picked.select(
        "feature", "p",
        (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).alias("q"),
    )


def _per_feature(df: DataFrame, cols: list[str], stats: dict) -> DataFrame:
    """One aggregation over the wide table, unpacked into one row per feature.

    ``stats`` maps an output name to a function of the column name giving an
    aggregate Column.
    """
    aggs = [fn(c).alias(f"{name}__{i}") for i, c in enumerate(cols) for name, fn in stats.items()]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 *[F.col(f"{name}__{i}").alias(name) for name in stats])
        for i, c in enumerate(cols)
    ])
    return one.select(F.inline(rows))


def describe_features(df: DataFrame, cols: list[str], buckets: int | None = RANK_BUCKETS) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max, corrected skewness and kurtosis, zeros, NULLs."""
    basics = _per_feature(df, cols, {
        "count": lambda c: F.count(c),
        "mean": lambda c: F.avg(c),
        "std": lambda c: F.stddev_samp(c),
        "min": lambda c: F.min(F.col(c).cast("double")),
        "max": lambda c: F.max(F.col(c).cast("double")),
        "g1": lambda c: F.skewness(c),
        "g2": lambda c: F.kurtosis(c),
        "zeros": lambda c: F.count_if(F.col(c) == 0),
        "nulls": lambda c: F.count_if(F.col(c).isNull()),
    })
    quart = exact_quantiles(value_ranks(value_counts(df, cols, buckets=buckets)), [0.25, 0.5, 0.75])
    q = quart.groupBy("feature").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name)
          for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    n = F.col("count").cast("double")
    constant = F.col("min") == F.col("max")
    skew = (F.when(F.col("count") < 3, F.lit(None).cast("double"))
            .when(constant, F.lit(0.0))
            .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(F.col("count") < 4, F.lit(None).cast("double"))
            .when(constant, F.lit(0.0))
            .otherwise(((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))))
    return basics.join(q, "feature", "left").select(
        "feature", "count", "mean", "std", "min", "q25", "q50", "q75", "max",
        skew.alias("skewness"), kurt.alias("kurtosis"), "zeros", "nulls",
    )


def shape_flags(described: DataFrame, skew: float = 2.0, kurt: float = 5.0) -> DataFrame:
    """Strongly skewed (|skewness| > 2) and heavy-tailed (kurtosis > 5) features."""
    return described.select(
        "feature", "skewness", "kurtosis",
        (F.abs("skewness") > skew).alias("high_skew"),
        (F.col("kurtosis") > kurt).alias("heavy_tail"),
    )


def _pair_sums(columns: list[str], means: list[float]):
    """Sums of one task's rows for every ordered pair of columns, over rows where both are present."""
    k = len(columns)
    pairs = {"a": np.repeat(np.arange(k), k), "b": np.tile(np.arange(k), k)}

    def run(batches):
        sums, low, high = np.zeros((4, k, k)), np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for batch in batches:
            values = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in columns], axis=1)
            there = ~np.isnan(values)
            shifted, present = np.where(there, values - means, 0.0), there.astype(np.float64)
            sums += [present.T @ present, shifted.T @ present, (shifted ** 2).T @ present, shifted.T @ shifted]
            for j in range(k):
                joint = values[there[:, j]]
                low[:, j] = np.fmin(low[:, j], np.fmin.reduce(joint, axis=0, initial=np.inf))
                high[:, j] = np.fmax(high[:, j], np.fmax.reduce(joint, axis=0, initial=-np.inf))
        parts = dict(zip(("n", "sum", "squares", "products"), sums)) | {"low": low, "high": high}
        yield pa.RecordBatch.from_pydict(pairs | {name: part.ravel() for name, part in parts.items()})

    return run


def feature_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are present, in two passes.

    The first pass takes each column's mean. In the second every task adds up
    matrices of counts, sums, squares and cross products of the values shifted
    by those means, which keeps the sums small and so the moments accurate;
    Spark adds the tasks' matrices. r is NULL when a pair has fewer than two
    joint rows or either column is constant over them. NaN counts as missing.
    """
    rows = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in cols])
    means = [m or 0.0 for m in rows.agg(*[F.avg(c) for c in cols]).first()]
    sums = rows.mapInArrow(_pair_sums(cols, means), "a long, b long, n double, sum double, squares double, products double, low double, high double")
    found = sums.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sum", "squares", "products")], F.min("low").alias("low"),
                                       F.max("high").alias("high")).collect()
    of = {(r["a"], r["b"]): r for r in found}

    def r(i, j):
        x, y = of.get((i, j)), of.get((j, i))
        if x is None or not x["low"] < x["high"] or not y["low"] < y["high"]:
            return None
        if i == j:
            return 1.0
        spread = (x["squares"] - x["sum"] ** 2 / x["n"]) * (y["squares"] - y["sum"] ** 2 / x["n"])
        return max(-1.0, min(1.0, (x["products"] - x["sum"] * y["sum"] / x["n"]) / spread ** 0.5))

    out = [(a, b, r(i, j)) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(out, "feature_a string, feature_b string, r double")


def _position(cols: list[str], name: str) -> Column:
    return F.array_position(F.array(*[F.lit(c) for c in cols]), F.col(name))


def correlated_pairs(correlations: DataFrame, cols: list[str], threshold: float = 0.8) -> DataFrame:
    """Upper-triangle pairs (column order) with |r| above the threshold."""
    return correlations.where(
        (_position(cols, "feature_a") < _position(cols, "feature_b")) & (F.abs("r") > threshold)
    ).select(F.col("feature_a").alias("feature_1"), F.col("feature_b").alias("feature_2"),
             F.col("r").alias("correlation"))


@F.pandas_udf(T.DoubleType())
def _chi2_tail(h, dof):
    return pd.Series([chi2_sf(float(x), int(k)) if pd.notna(x) and pd.notna(k) else None
                      for x, k in zip(h, dof)], dtype="float64")


def kruskal_wallis(df: DataFrame, cols: list[str], label: str = "label",
                   buckets: int | None = RANK_BUCKETS, alpha: float = 0.01) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H per feature across labels, with p-value and eta-squared.

    eta-squared divides by the table's full row count, NULL rows included.
    Features with fewer than two labels or a single distinct value give no row.
    """
    counts = value_counts(df.where(F.col(label).isNotNull()), cols, by=label, buckets=buckets)
    ranks = value_ranks(counts)
    per_label = (
        counts.join(ranks.select("feature", "bucket", "value", "midrank"),
                    ["feature", "bucket", "value"], "inner")
        .groupBy("feature", label)
        .agg(F.sum(F.col("rows") * F.col("midrank")).alias("rank_sum"),
             F.sum("rows").alias("n_c"))
    )
    groups = per_label.groupBy("feature").agg(
        F.sum(F.col("rank_sum") * F.col("rank_sum") / F.col("n_c")).alias("s"),
        F.count(F.lit(1)).alias("k"),
    )
    t = F.col("rows").cast("double")
    ties = ranks.groupBy("feature").agg(
        F.sum(t * t * t - t).alias("tie_sum"),
        F.sum("rows").cast("double").alias("N"),
        F.count(F.lit(1)).alias("distinct_values"),
    )
    n_all = float(df.count())
    N = F.col("N")
    h = ((F.lit(12.0) / (N * (N + 1)) * F.col("s") - 3 * (N + 1))
         / (F.lit(1.0) - F.col("tie_sum") / (N * N * N - N)))
    joined = (groups.join(ties, "feature", "inner")
              .where((F.col("k") >= 2) & (F.col("distinct_values") > 1))
              .withColumn("h_statistic", h))
    eta = F.greatest(F.lit(0.0), (F.col("h_statistic") - F.col("k") + 1) / (F.lit(n_all) - F.col("k")))
    out = joined.select(
        "feature", "h_statistic",
        _chi2_tail(F.col("h_statistic"), (F.col("k") - 1).cast("int")).alias("p_value"),
        eta.alias("eta_squared"),
    )
    return out.withColumn("separable", F.col("p_value") < alpha)


def separability_bands(kw: DataFrame, strong: float = 0.14, alpha: float = 0.01, top: int = 5) -> DataFrame:
    """Strong (eta-squared > 0.14) and weak (p > 0.01) separators, and the top five strong ones."""
    is_strong = F.col("eta_squared") > strong
    order = Window.partitionBy(is_strong).orderBy(F.desc("eta_squared"), F.asc("feature"))
    ranked = kw.select("feature", "eta_squared", "p_value",
                       is_strong.alias("strong"), (F.col("p_value") > alpha).alias("weak"),
                       F.row_number().over(order).alias("_r"))
    rank = F.when(F.col("strong"), F.col("_r").cast("int"))
    return ranked.select("feature", "eta_squared", "p_value", "strong", "weak",
                         rank.alias("strong_rank"),
                         F.coalesce(rank <= top, F.lit(False)).alias("top5"))


def _distinct_counts(ranks: DataFrame) -> DataFrame:
    return ranks.groupBy("feature").agg(F.count(F.lit(1)).alias("distinct_values"),
                                        F.sum("rows").alias("n"))


def _outlier_counts(df: DataFrame, fences: list[tuple[str, float, float]]) -> dict[str, int]:
    """Exact counts of values strictly outside each feature's fences, in one pass."""
    if not fences:
        return {}
    aggs = [F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(f"o{i}")
            for i, (c, lo, hi) in enumerate(fences)]
    row = df.agg(*aggs).first()
    return {c: int(row[f"o{i}"]) for i, (c, _, _) in enumerate(fences)}


def _iqr_table(df: DataFrame, quart: list, n_by_feature: dict, cols: list[str], k: float,
               high_pct: float) -> DataFrame:
    fences = []
    for feature, q1, q3 in quart:
        iqr = q3 - q1
        fences.append((feature, q1, q3, iqr, q1 - k * iqr, q3 + k * iqr))
    counts = _outlier_counts(df, [(f, lo, hi) for f, _, _, _, lo, hi in fences])
    order = {c: i for i, c in enumerate(cols)}
    rows = []
    for f, q1, q3, iqr, lo, hi in sorted(fences, key=lambda r: order[r[0]]):
        cnt = counts[f]
        pct = 100.0 * cnt / n_by_feature[f]
        rows.append((f, q1, q3, iqr, lo, hi, cnt, pct, pct > high_pct))
    schema = ("feature string, q1 double, q3 double, iqr double, lower double, upper double, "
              "outlier_count bigint, outlier_pct double, high boolean")
    return df.sparkSession.createDataFrame(rows, schema)


def iqr_outliers(df: DataFrame, cols: list[str], k: float = 1.5, high_pct: float = 10.0,
                 buckets: int | None = RANK_BUCKETS) -> DataFrame:
    """Values outside the 1.5 x IQR fences per feature, for features with > 2 distinct values.

    Quartiles are exact (linear interpolation); the fences, a few numbers per
    feature, are then applied in one counting pass over the table.
    """
    ranks = value_ranks(value_counts(df, cols, buckets=buckets)).cache()
    try:
        info = {r["feature"]: (r["distinct_values"], r["n"]) for r in _distinct_counts(ranks).collect()}
        eligible = [c for c in cols if c in info and info[c][0] > 2]
        quart = exact_quantiles(ranks.where(F.col("feature").isin(eligible)), [0.25, 0.75]).collect()
    finally:
        ranks.unpersist()
    by_f = {}
    for r in quart:
        by_f.setdefault(r["feature"], {})[r["p"]] = r["q"]
    triples = [(f, v[0.25], v[0.75]) for f, v in by_f.items()]
    return _iqr_table(df, triples, {c: info[c][1] for c in eligible}, cols, k, high_pct)


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles from a bounded-memory sketch; rank error about n / accuracy.

    Every returned quartile is an actual value of the feature.
    """
    stats = _per_feature(df, cols, {
        "count": lambda c: F.count(c),
        "q": lambda c: F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy),
    })
    return stats.where(F.col("count") > 0).select(
        "feature", "count",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )


def approx_iqr_outliers(df: DataFrame, cols: list[str], k: float = 1.5, high_pct: float = 10.0,
                        accuracy: int = 10000) -> DataFrame:
    """IQR outliers from approximate quartiles; counts are exact for the fences used."""
    stats = _per_feature(df, cols, {
        "n": lambda c: F.count(c),
        "d": lambda c: F.approx_count_distinct(c, 0.01),
        "q": lambda c: F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy),
    }).collect()
    # approx_count_distinct is only a pre-filter; confirm "more than two values" exactly.
    small = [r["feature"] for r in stats if r["n"] > 0 and r["d"] <= 10]
    exact_distinct = {}
    if small:
        exact = df.agg(*[F.count_distinct(F.col(c) + F.lit(0.0)).alias(c) for c in small]).first()
        exact_distinct = {c: exact[c] for c in small}
    triples, n = [], {}
    for r in stats:
        f = r["feature"]
        distinct = exact_distinct.get(f, r["d"])
        if r["n"] > 0 and distinct > 2:
            triples.append((f, r["q"][0], r["q"][1]))
            n[f] = r["n"]
    return _iqr_table(df, triples, n, cols, k, high_pct)


def sample_per_feature(df: DataFrame, cols: list[str], key: str = "flow_id", size: int = 5000,
                       seed: int = 42) -> DataFrame:
    """Per feature, the ``size`` non-NULL values whose md5('seed:feature:key') hex is smallest.

    The digest is uniform, so a threshold on its leading 48 bits keeps a
    little more than ``size`` candidates per feature; only those are ranked
    (a bounded group per feature). A threshold that keeps too few is
    widened and the pass repeated, so the result is always exact.
    """
    long = long_values(df, cols, keep=(key,))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("feature"), F.lit(":"), F.col(key).cast("string")))
    hashed = long.select("feature", key, "value", digest.alias("_h"),
                         F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint").alias("_p"))
    m = {r["feature"]: r["m"] for r in long.groupBy("feature").agg(F.count(F.lit(1)).alias("m")).collect()}
    full = float(1 << 48)
    margin = 1.25
    while True:
        limits = {}
        for f, cnt in m.items():
            want = size * margin + 64 + 6 * math.sqrt(size)
            limits[f] = full if cnt <= size else min(full, math.ceil(full * want / cnt))
        cond = None
        for f, lim in limits.items():
            c = (F.col("feature") == f) & (F.col("_p").cast("double") < F.lit(lim))
            cond = c if cond is None else cond | c
        if cond is None:
            return hashed.select("feature", key, "value").limit(0)
        candidates = hashed.where(cond)
        got = {r["feature"]: r["c"] for r in
               candidates.groupBy("feature").agg(F.count(F.lit(1)).alias("c")).collect()}
        if all(got.get(f, 0) >= min(cnt, size) for f, cnt in m.items()):
            break
        margin *= 2
    order = Window.partitionBy("feature").orderBy("_h", key)
    return (candidates.withColumn("_r", F.row_number().over(order))
            .where(F.col("_r") <= size).select("feature", key, "value"))


def normality_tests(sample: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Shapiro-Wilk W and p per feature over a bounded sample; normal when p > alpha."""
    def test(pdf):
        w, p = shapiro_wilk(pdf["value"].to_numpy())
        return pd.DataFrame({"feature": [pdf["feature"].iloc[0]], "shapiro_statistic": [w],
                             "p_value": [p], "n": [len(pdf)]})

    out = sample.select("feature", "value").groupBy("feature").applyInPandas(
        test, "feature string, shapiro_statistic double, p_value double, n long")
    return out.select("feature", "shapiro_statistic", "p_value",
                      (F.col("p_value") > alpha).alias("is_normal"))


def standardize(df: DataFrame, cols: list[str], keep: tuple[str, ...] = ("flow_id",)) -> DataFrame:
    """NULL -> 0, then z-score with the population deviation; a constant column gives 0."""
    filled = df.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    row = filled.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = []
    for i, c in enumerate(cols):
        mean, sd = row[f"m{i}"], row[f"s{i}"]
        if sd is None or sd == 0 or mean is None:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return filled.select(*keep, *out)


def pca_explained_variance(standardized: DataFrame, cols: list[str]) -> DataFrame:
    """Explained-variance ratio of every principal component, with the running total.

    MLlib aggregates the covariance matrix across executors; only the small
    eigen-decomposition (features x features) runs on the driver.
    """
    from pyspark.ml.feature import PCA, VectorAssembler

    vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(standardized.select(*cols))
    model = PCA(k=len(cols), inputCol="_v", outputCol="_pc").fit(vec)
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    total = sum(ratios)
    ratios = [r / total if total > 0 else 0.0 for r in ratios]
    spark = standardized.sparkSession
    table = spark.createDataFrame([(i + 1, r) for i, r in enumerate(ratios)],
                                  "pc int, explained_variance_ratio double")
    return cumulative_variance(table)


def cumulative_variance(ratios: DataFrame) -> DataFrame:
    """Running total of explained-variance ratios in component order."""
    upto = Window.orderBy("pc").rowsBetween(Window.unboundedPreceding, 0)
    return ratios.withColumn("cumulative_ratio", F.sum("explained_variance_ratio").over(upto))


def components_for_variance(variance: DataFrame, features: int, target: float = 0.95,
                            redundant_share: float = 0.7) -> DataFrame:
    """Smallest component reaching the target share, and whether the set is redundant."""
    need = variance.agg(
        F.min(F.when(F.col("cumulative_ratio") >= target - 1e-12, F.col("pc"))).alias("components_needed"))
    return need.select(
        F.col("components_needed").cast("int"),
        F.lit(features).cast("int").alias("features"),
        (F.col("components_needed") < redundant_share * features).alias("redundant"),
    )


def rank_by(report: DataFrame, metric: str, k: int = 5, feature: str = "feature") -> DataFrame:
    """Top k rows by ``metric`` descending, ties by feature; rank from 1."""
    order = [F.desc(metric), F.asc(feature)]
    top = report.where(F.col(metric).isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.col(feature).alias("feature"), F.col(metric).cast("double").alias("value"))


def prune_features(pairs: DataFrame, kw: DataFrame, cols: list[str]) -> DataFrame:
    """Drop, from each strongly correlated pair, the member that separates labels less.

    A feature without eta-squared counts as lowest; equal eta-squared drops
    the later feature in column order.
    """
    spark = pairs.sparkSession
    feats = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature string, pos int")
    eta = feats.join(kw.select("feature", "eta_squared"), "feature", "left")
    both = pairs.select(F.col("feature_1").alias("a"), F.col("feature_2").alias("b")).unionByName(
        pairs.select(F.col("feature_2").alias("a"), F.col("feature_1").alias("b")))
    me = eta.select(F.col("feature").alias("a"), F.col("eta_squared").alias("ea"), F.col("pos").alias("pa"))
    other = eta.select(F.col("feature").alias("b"), F.col("eta_squared").alias("eb"), F.col("pos").alias("pb"))
    ea = F.coalesce("ea", F.lit(float("-inf")))
    eb = F.coalesce("eb", F.lit(float("-inf")))
    causes = (both.join(me, "a").join(other, "b")
              .where((eb > ea) | ((eb == ea) & (F.col("pb") < F.col("pa")))))
    best = causes.groupBy("a").agg(
        F.min_by("b", F.struct((-eb).alias("e"), F.col("pb"))).alias("dropped_for"))
    return (eta.join(best, eta["feature"] == best["a"], "left")
            .select("feature", "eta_squared", F.col("dropped_for").isNull().alias("kept"), "dropped_for",
                    "pos")
            .orderBy("pos").drop("pos"))


def dataset_verdicts(flows: DataFrame, iqr: DataFrame, pairs: DataFrame, kw: DataFrame,
                     normality: DataFrame, features: int, label: str = "label") -> DataFrame:
    """Six verdicts on a flow table from its profile reports, as one row.

    Each input contributes one named figure; the figures are stacked and
    folded into a single row, so no report is joined to another.
    """
    def figure(df: DataFrame, name: str, agg: Column) -> DataFrame:
        return df.agg(agg.cast("double").alias("value")).select(F.lit(name).alias("name"), "value")

    parts = [
        figure(iqr, "outlier_features", F.count_if("high")),
        figure(pairs, "correlated_pairs", F.count(F.lit(1))),
        figure(kw, "separating_features", F.count_if(F.col("eta_squared") > 0.10)),
        figure(flows, "rows", F.count(F.lit(1))),
        figure(flows.groupBy(label).agg(F.count(F.lit(1)).alias("c")), "top_label_rows", F.max("c")),
        figure(normality, "normal_features", F.count_if("is_normal")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    one = stacked.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in
                        ("outlier_features", "correlated_pairs", "separating_features", "rows",
                         "top_label_rows", "normal_features")])
    normal = F.coalesce(F.col("normal_features"), F.lit(0.0))
    return one.select(
        F.when(normal < 0.3 * features, "NON-LINEAR").otherwise("MIXED").alias("linearity"),
        normal.cast("int").alias("normal_features"),
        F.when(F.col("outlier_features") > 3, "HIGH").otherwise("MODERATE").alias("outliers"),
        F.when(F.col("correlated_pairs") < 3, "LOW").otherwise("HIGH").alias("redundancy"),
        F.when(F.col("separating_features") > 5, "GOOD").otherwise("MODERATE").alias("separability"),
        F.when(F.col("rows") > 10000, "LARGE").otherwise("MEDIUM").alias("size"),
        F.when(F.col("top_label_rows") > F.col("rows") / 2, "IMBALANCED").otherwise("BALANCED").alias("balance"),
    )


def recommend_models(verdicts: DataFrame) -> DataFrame:
    """Score four model families from the verdicts and rank them; ties keep the listed order."""
    def pick(col: str, value: str, yes: int, no: int) -> Column:
        return F.when(F.col(col) == value, F.lit(yes)).otherwise(F.lit(no))

    scores = [
        ("random_forest", F.lit(10) + pick("linearity", "NON-LINEAR", 30, 10) + F.lit(25)
         + pick("size", "LARGE", 20, 10) + pick("balance", "IMBALANCED", 15, 10)),
        ("boosted_trees", F.lit(5) + pick("linearity", "NON-LINEAR", 30, 10) + F.lit(25)
         + pick("balance", "IMBALANCED", 25, 10) + pick("size", "LARGE", 15, 10)),
        ("logistic_regression", F.lit(10) + pick("linearity", "MIXED", 20, 5)
         - pick("outliers", "HIGH", 20, 0) + pick("redundancy", "LOW", 15, 5)),
        ("svm_rbf", pick("linearity", "NON-LINEAR", 25, 10) - pick("outliers", "HIGH", 20, 0)
         - pick("size", "LARGE", 15, 0) + pick("separability", "GOOD", 10, 5)),
    ]
    rows = F.array(*[F.struct(F.lit(name).alias("family"),
                              F.greatest(expr, F.lit(0)).cast("int").alias("score"),
                              F.lit(i).alias("listed"))
                     for i, (name, expr) in enumerate(scores)])
    table = verdicts.select(F.inline(rows))
    order = Window.orderBy(F.desc("score"), F.asc("listed"))
    return table.select("family", "score", F.row_number().over(order).cast("int").alias("rank"))
