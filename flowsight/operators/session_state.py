"""Mergeable per-session state, for building sessions batch by batch.

A session table cannot be updated from its finished columns alone (a late
frame can change the earliest-frame direction, a deviation needs its
moments). This state keeps what two partial sessions need to combine
exactly: counts and sums, the earliest frame's ordering key and fields,
and (count, mean, M2) moments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.functions.flags import HANDSHAKE_FLAGS, is_flag_class
from flowsight.operators.sessions import normalize_packets, with_session_key

KEY = ["session_id", "protocol"]
COUNTS = ["packet_count", "total_bytes", "syn_count", "ack_count", "fin_count", "rst_count",
          "psh_count", "hs0", "hs1", "hs2"]


def _moments(col: str, prefix: str) -> list[Column]:
    n = F.count(col)
    return [n.alias(f"{prefix}_n"), F.avg(col).alias(f"{prefix}_mean"),
            F.coalesce(F.var_pop(col) * n, F.lit(0.0)).alias(f"{prefix}_m2")]


def session_state(packets: DataFrame) -> DataFrame:
    """Per (session_id, protocol): the mergeable state of the given frames."""
    keyed = with_session_key(normalize_packets(packets))
    order = F.struct("frame_time_epoch", "file_id", "frame_number")
    flags = F.col("tcp_flags")
    return keyed.groupBy(*KEY).agg(
        F.min(order).alias("first_key"),
        F.min_by(F.struct("src_ip", "dst_ip", "src_port", "dst_port"), order).alias("first"),
        F.min("frame_time_epoch").alias("start_time"),
        F.max("frame_time_epoch").alias("end_time"),
        F.count(F.lit(1)).alias("packet_count"),
        F.sum(F.col("frame_len").cast("bigint")).alias("total_bytes"),
        *[F.count_if(is_flag_class(flags, c)).alias(f"{c}_count") for c in ("syn", "ack", "fin", "rst", "psh")],
        *[F.count_if(flags == v).alias(f"hs{i}") for i, v in enumerate(HANDSHAKE_FLAGS)],
        *_moments("ip_ttl", "ttl"),
        *_moments("tcp_window_size", "win"),
        F.max("mss").alias("mss"),
        F.coalesce(F.bool_or("sack"), F.lit(False)).alias("sack_permitted"),
    )


def _combined_moments(prefix: str) -> list[Column]:
    """Count, mean and M2 of all parts; deviations are taken from the common mean, so nothing cancels out."""
    parts = F.col(f"_{prefix}")
    n = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, part: total + part["n"])
    mean = F.aggregate(parts, F.lit(0.0), lambda total, part: total + part["mean"] * part["n"])
    mean = F.try_divide(mean, F.col(f"{prefix}_n"))
    spread = F.aggregate(parts, F.lit(0.0), lambda total, part: total + part["m2"] + part["n"] * F.pow(
        part["mean"] - F.col(f"{prefix}_mean"), F.lit(2.0)))
    return [n.alias(f"{prefix}_n"), mean.alias(f"{prefix}_mean"), spread.alias(f"{prefix}_m2")]


def combine_states(states: DataFrame) -> DataFrame:
    """One state per session from any number of partial ones."""
    def moments(prefix: str) -> Column:
        part = F.struct(*[F.col(f"{prefix}_{name}").alias(name) for name in ("n", "mean", "m2")])
        return F.collect_list(F.when(F.col(f"{prefix}_n") > 0, part)).alias(f"_{prefix}")

    combined = states.groupBy(*KEY).agg(
        F.min("first_key").alias("first_key"), F.min_by("first", "first_key").alias("first"),
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        *[F.sum(c).alias(c) for c in COUNTS], moments("ttl"), moments("win"),
        F.max("mss").alias("mss"), F.bool_or("sack_permitted").alias("sack_permitted"))
    for prefix in ("ttl", "win"):
        for column, name in zip(_combined_moments(prefix), ("n", "mean", "m2")):
            combined = combined.withColumn(f"{prefix}_{name}", column)
    return combined.select(*states.drop("batch").columns)


def finish_state(state: DataFrame) -> DataFrame:
    """The session table's columns from a state table."""
    def std(prefix: str) -> Column:
        n = F.col(f"{prefix}_n")
        return F.when(n >= 2, F.sqrt(F.greatest(F.col(f"{prefix}_m2"), F.lit(0.0)) / (n - 1)))

    def mean(prefix: str) -> Column:
        return F.when(F.col(f"{prefix}_n") > 0, F.col(f"{prefix}_mean"))

    return state.select(
        "session_id",
        F.col("first.src_ip").alias("src_ip"),
        F.col("first.dst_ip").alias("dst_ip"),
        F.col("first.src_port").alias("src_port"),
        F.col("first.dst_port").alias("dst_port"),
        "protocol", "start_time", "end_time",
        (F.col("end_time") - F.col("start_time")).alias("duration"),
        F.col("packet_count").cast("bigint").alias("packet_count"),
        F.col("total_bytes").cast("bigint").alias("total_bytes"),
        (F.col("total_bytes") / F.col("packet_count")).alias("avg_packet_size"),
        *[F.col(f"{c}_count").cast("bigint").alias(f"{c}_count") for c in ("syn", "ack", "fin", "rst", "psh")],
        ((F.col("hs0") > 0) & (F.col("hs1") > 0) & (F.col("hs2") > 0)).alias("handshake_complete"),
        (F.col("fin_count") > 0).alias("proper_close"),
        mean("ttl").alias("ttl_mean"), std("ttl").alias("ttl_std"),
        mean("win").alias("window_mean"), std("win").alias("window_std"),
        "mss", "sack_permitted",
    )
