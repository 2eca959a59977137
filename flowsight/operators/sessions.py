"""Packets to two-way sessions.

A session is every frame of one (endpoint pair, protocol), in both
directions, over the whole input: there is no idle timeout and no capture
boundary. Sessions are one ``groupBy`` whose aggregates all combine
map-side, so a connection holding a large share of all frames shuffles one
partial row per map task, not its frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.functions.flags import FLAG_CLASSES, HANDSHAKE_FLAGS, is_flag_class
from flowsight.functions.keys import session_key as session_key_expr

NORMALIZED_COLUMNS = [
    "file_id", "frame_number", "frame_time_epoch", "frame_len", "src_ip", "dst_ip",
    "protocol", "src_port", "dst_port", "tcp_flags", "ip_ttl", "tcp_window_size",
    "mss", "sack",
]


def normalize_packets(packets: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Frames with both addresses, reduced to the columns sessions need.

    The port pair is the TCP pair when present, else the UDP pair, so UDP
    and ICMP frames stay in. Repeated frames are kept. Columns in ``by``
    (such as a folder) are carried along in front.
    """
    return packets.where(F.col("ip_src").isNotNull() & F.col("ip_dst").isNotNull()).select(
        *by,
        "file_id",
        "frame_number",
        "frame_time_epoch",
        "frame_len",
        F.col("ip_src").alias("src_ip"),
        F.col("ip_dst").alias("dst_ip"),
        F.col("ip_proto").alias("protocol"),
        F.coalesce("tcp_srcport", "udp_srcport").alias("src_port"),
        F.coalesce("tcp_dstport", "udp_dstport").alias("dst_port"),
        "tcp_flags",
        "ip_ttl",
        "tcp_window_size",
        F.col("tcp_options_mss_val").alias("mss"),
        F.col("tcp_options_sack_perm").isNotNull().alias("sack"),
    )


def with_session_key(normalized: DataFrame) -> DataFrame:
    """Add ``session_id``, shared by both directions of a connection."""
    return normalized.withColumn(
        "session_id",
        session_key_expr(F.col("src_ip"), F.col("src_port"), F.col("dst_ip"),
                         F.col("dst_port"), F.col("protocol")),
    )


def session_key(packets: DataFrame) -> DataFrame:
    """Session key of every addressed frame: file_id, frame_number, session_id."""
    return with_session_key(normalize_packets(packets)).select(
        "file_id", "frame_number", "session_id"
    )


def classify_flags(packets: DataFrame) -> DataFrame:
    """Each distinct TCP flag value with its frame count and class memberships."""
    flags = F.col("tcp_flags")
    counted = packets.where(flags.isNotNull()).groupBy("tcp_flags").agg(
        F.count(F.lit(1)).alias("frames")
    )
    return counted.select(
        "tcp_flags",
        "frames",
        *[is_flag_class(flags, cls).alias(f"is_{cls}") for cls in FLAG_CLASSES],
    )


def _flag_count(cls: str) -> Column:
    return F.count_if(is_flag_class(F.col("tcp_flags"), cls))


def session_aggregates() -> list[Column]:
    """The per-session aggregates; all are algebraic, so they combine map-side."""
    flags = F.col("tcp_flags")
    earliest = F.min_by(
        F.struct("src_ip", "dst_ip", "src_port", "dst_port"),
        F.struct("frame_time_epoch", "file_id", "frame_number"),
    )
    return [
        earliest.alias("first"),
        F.min("frame_time_epoch").alias("start_time"),
        F.max("frame_time_epoch").alias("end_time"),
        F.count(F.lit(1)).alias("packet_count"),
        F.sum(F.col("frame_len").cast("bigint")).alias("total_bytes"),
        F.avg("frame_len").alias("avg_packet_size"),
        _flag_count("syn").alias("syn_count"),
        _flag_count("ack").alias("ack_count"),
        _flag_count("fin").alias("fin_count"),
        _flag_count("rst").alias("rst_count"),
        _flag_count("psh").alias("psh_count"),
        *[F.count_if(flags == v).alias(f"_hs{i}") for i, v in enumerate(HANDSHAKE_FLAGS)],
        F.avg("ip_ttl").alias("ttl_mean"),
        F.stddev_samp("ip_ttl").alias("ttl_std"),
        F.avg("tcp_window_size").alias("window_mean"),
        F.stddev_samp("tcp_window_size").alias("window_std"),
        F.max("mss").alias("mss"),
        F.bool_or("sack").alias("sack_permitted"),
    ]


def finish_sessions(grouped: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Turn the raw per-session aggregates into the session table's columns."""
    handshake = F.col("_hs0") > 0
    for i in range(1, len(HANDSHAKE_FLAGS)):
        handshake = handshake & (F.col(f"_hs{i}") > 0)
    return grouped.select(
        *by,
        "session_id",
        F.col("first.src_ip").alias("src_ip"),
        F.col("first.dst_ip").alias("dst_ip"),
        F.col("first.src_port").alias("src_port"),
        F.col("first.dst_port").alias("dst_port"),
        "protocol",
        "start_time",
        "end_time",
        (F.col("end_time") - F.col("start_time")).alias("duration"),
        "packet_count",
        "total_bytes",
        "avg_packet_size",
        "syn_count",
        "ack_count",
        "fin_count",
        "rst_count",
        "psh_count",
        handshake.alias("handshake_complete"),
        (F.col("fin_count") > 0).alias("proper_close"),
        "ttl_mean",
        "ttl_std",
        "window_mean",
        "window_std",
        "mss",
        F.coalesce(F.col("sack_permitted"), F.lit(False)).alias("sack_permitted"),
    )


def sessionize(packets: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per two-way session (session_id, protocol) over all frames.

    Direction and ports come from the earliest frame by time, then file and
    frame number. Deviations are sample deviations, NULL below two values.
    Extra grouping columns in ``by`` build sessions separately per value.
    """
    keyed = with_session_key(normalize_packets(packets, by))
    grouped = keyed.groupBy(*by, "session_id", "protocol").agg(*session_aggregates())
    return finish_sessions(grouped, by)


def handshake_summary(sessions: DataFrame) -> DataFrame:
    """Total, complete and incomplete handshakes, and the percent complete."""
    agg = sessions.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if("handshake_complete").alias("complete"),
    )
    return agg.select(
        "total_sessions",
        "complete",
        (F.col("total_sessions") - F.col("complete")).alias("incomplete"),
        F.round(F.try_divide(F.col("complete") * F.lit(100.0), F.col("total_sessions")), 2)
        .cast("double")
        .alias("percent_complete"),
    )


def top_syn_sessions(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The k largest sessions that carried a SYN, ranked 1..k."""
    top = (
        sessions.where(F.col("syn_count") > 0)
        .orderBy(F.desc("packet_count"), F.asc("session_id"), F.asc("protocol"))
        .limit(k)
        .select("session_id", "packet_count", "syn_count", "ack_count",
                "handshake_complete", "protocol")
    )
    return _ranked(top, [F.desc("packet_count"), F.asc("session_id"), F.asc("protocol")]).select(
        "rank", "session_id", "packet_count", "syn_count", "ack_count", "handshake_complete"
    )


def _ranked(small: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already-limited result (a handful of rows)."""
    from pyspark.sql import Window

    return small.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
