"""Session facts to behavioural flow features, and feature-set projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.schemas import FEATURE_PRESETS, GOLD_FEATURES, PROFILE_FEATURES


GOLD_FEATURES_WITH_KEY = ["flow_id", *GOLD_FEATURES]


def flow_features_gold(sessions: DataFrame) -> DataFrame:
    """The eighteen gold features of every session; division by zero gives NULL.

    A ``_carry`` column, when present, is passed through.
    """
    n = F.col("packet_count")
    d = F.col("duration")
    rate = F.try_divide(n.cast("double"), d)
    return sessions.select(
        F.col("session_id").alias("flow_id"),
        F.log10(n + F.lit(1)).alias("log_packet_count"),
        d.alias("duration"),
        rate.alias("packets_per_second"),
        F.try_divide(F.col("total_bytes").cast("double"), d).alias("bytes_per_second"),
        "avg_packet_size",
        *[
            F.try_divide(F.col(f"{c}_count").cast("double"), n).alias(f"{c}_ratio")
            for c in ("syn", "ack", "rst", "fin")
        ],
        "handshake_complete",
        "proper_close",
        "ttl_mean",
        "ttl_std",
        "window_mean",
        "window_std",
        F.col("mss").isNotNull().alias("mss_present"),
        F.col("sack_permitted").alias("sack_present"),
        (rate > 100).alias("is_burst"),
        *(["_carry"] if "_carry" in sessions.columns else []),
    )


def labelled_gold(sessions: DataFrame) -> DataFrame:
    """Gold features of every session with its own label."""
    from flowsight.operators.labels import label_expr

    feats = flow_features_gold(sessions.withColumn("_carry", label_expr()))
    return feats.select(*GOLD_FEATURES_WITH_KEY, F.col("_carry").alias("label"))


def reduce_gold(gold: DataFrame) -> DataFrame:
    """The twelve-feature export of a labelled gold table, booleans as 0.0/1.0.

    Its columns equal those of an exported flow feature table, so profiling
    and training read either one.
    """
    cols = []
    for c in PROFILE_FEATURES:
        col = F.col(c)
        if c in ("sack_present", "is_burst"):
            col = col.cast("double")
        cols.append(col.alias(c))
    return gold.select("flow_id", *cols, "label")


def select_features(flows: DataFrame, preset: str = "behavioural",
                    keep: tuple[str, ...] = ("flow_id",), label: str | None = "label") -> DataFrame:
    """Project flows onto a named feature preset, keeping NULLs.

    ``behavioural`` is the seven-feature set without the label-leaking flag
    ratios and SACK, ``baseline`` all twelve exported features, ``full`` the
    eighteen gold features.
    """
    features = FEATURE_PRESETS[preset]
    cols = list(keep) + features + ([label] if label else [])
    return flows.select(*cols)


def feature_columns(df: DataFrame, exclude: tuple[str, ...] = ("flow_id", "label", "created_at")) -> list[str]:
    """Every column but the key, label and audit columns."""
    return [c for c in df.columns if c not in exclude]


__all__ = ["flow_features_gold", "reduce_gold", "select_features", "feature_columns", "GOLD_FEATURES"]
