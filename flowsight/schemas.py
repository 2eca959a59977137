"""Explicit schemas of the stored layers and exchanged tables."""

from pyspark.sql import types as T

# The eighteen decoded frame fields, in export order, with their dotted export names.
PACKET_FIELDS = [
    ("frame_number", T.LongType(), "frame.number"),
    ("frame_time_epoch", T.DoubleType(), "frame.time_epoch"),
    ("frame_len", T.IntegerType(), "frame.len"),
    ("ip_src", T.StringType(), "ip.src"),
    ("ip_dst", T.StringType(), "ip.dst"),
    ("ip_ttl", T.IntegerType(), "ip.ttl"),
    ("ip_proto", T.IntegerType(), "ip.proto"),
    ("tcp_srcport", T.IntegerType(), "tcp.srcport"),
    ("tcp_dstport", T.IntegerType(), "tcp.dstport"),
    ("tcp_len", T.IntegerType(), "tcp.len"),
    ("tcp_flags", T.StringType(), "tcp.flags"),
    ("tcp_window_size", T.IntegerType(), "tcp.window_size"),
    ("tcp_seq", T.LongType(), "tcp.seq"),
    ("tcp_ack", T.LongType(), "tcp.ack"),
    ("tcp_options_mss_val", T.IntegerType(), "tcp.options.mss_val"),
    ("tcp_options_sack_perm", T.StringType(), "tcp.options.sack_perm"),
    ("udp_srcport", T.IntegerType(), "udp.srcport"),
    ("udp_dstport", T.IntegerType(), "udp.dstport"),
]

PACKET_COLUMNS = [name for name, _, _ in PACKET_FIELDS]

PACKETS = T.StructType(
    [T.StructField("file_id", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype, _ in PACKET_FIELDS]
)

BRONZE = T.StructType(
    [T.StructField("id", T.LongType())]
    + list(PACKETS.fields)
    + [T.StructField("loaded_at", T.TimestampType())]
)

SESSION_COLUMNS = [
    "session_id", "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
    "start_time", "end_time", "duration", "packet_count", "total_bytes",
    "avg_packet_size", "syn_count", "ack_count", "fin_count", "rst_count",
    "psh_count", "handshake_complete", "proper_close", "ttl_mean", "ttl_std",
    "window_mean", "window_std", "mss", "sack_permitted",
]

GOLD_FEATURES = [
    "log_packet_count", "duration", "packets_per_second", "bytes_per_second",
    "avg_packet_size", "syn_ratio", "ack_ratio", "rst_ratio", "fin_ratio",
    "handshake_complete", "proper_close", "ttl_mean", "ttl_std", "window_mean",
    "window_std", "mss_present", "sack_present", "is_burst",
]

# The twelve numeric features of the exported flow table, in column order.
PROFILE_FEATURES = [
    "log_packet_count", "duration", "bytes_per_second", "syn_ratio", "ack_ratio",
    "rst_ratio", "fin_ratio", "ttl_mean", "ttl_std", "window_std", "sack_present",
    "is_burst",
]

# The seven behavioural model features; the other five leak the rule label.
BEHAVIOURAL_FEATURES = [
    "log_packet_count", "duration", "bytes_per_second", "ttl_mean", "ttl_std",
    "window_std", "is_burst",
]
LEAKING_FEATURES = ["syn_ratio", "ack_ratio", "rst_ratio", "fin_ratio", "sack_present"]

FEATURE_PRESETS = {
    "behavioural": BEHAVIOURAL_FEATURES,
    "baseline": PROFILE_FEATURES,
    "full": GOLD_FEATURES,
}

FLOW_FEATURES = T.StructType(
    [T.StructField("flow_id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in PROFILE_FEATURES]
    + [T.StructField("label", T.StringType())]
)

# Threat labels in severity order, most severe first.
LABELS_BY_SEVERITY = ["malicious", "suspicious", "benign", "background"]
