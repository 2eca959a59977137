"""Sessions, flag classes, features and rule labels on hand-worked frames."""

import math

import pytest
from pyspark.sql import functions as F

from flowsight.operators import features, labels, reports, sessions
from flowsight.schemas import PACKETS

from .conftest import duck


def frame(i, t, length, src, sport, dst, dport, proto, ttl, flags=None, mss=None, sack=False):
    tcp = proto == 6
    return (1, i, t, length, src, dst, ttl, proto,
            sport if tcp else None, dport if tcp else None, 0 if tcp else None, flags,
            1024 if tcp else None, 0 if tcp else None, 0 if tcp else None, mss,
            "1" if sack else None, sport if proto == 17 else None, dport if proto == 17 else None)


# Frames made up for the test, with their sessions worked out by hand.
HAND_FRAMES = [
    frame(1, 100.00, 60, "10.0.0.2", 40000, "9.9.9.9", 443, 6, 64, "0x0002", 1460, True),
    frame(2, 100.25, 60, "9.9.9.9", 443, "10.0.0.2", 40000, 6, 52, "0x0012", 1400),
    frame(3, 100.50, 52, "10.0.0.2", 40000, "9.9.9.9", 443, 6, 64, "0x0010"),
    frame(4, 100.75, 500, "10.0.0.2", 40000, "9.9.9.9", 443, 6, 64, "0x0018"),
    frame(5, 101.00, 52, "9.9.9.9", 443, "10.0.0.2", 40000, 6, 52, "0x0011"),
    frame(6, 200.00, 60, "192.168.1.5", 50000, "10.0.0.2", 22, 6, 128, "0x0002"),
    frame(7, 300.00, 80, "10.0.0.2", 5353, "8.8.8.8", 53, 17, 64),
    frame(8, 400.00, 98, "10.0.0.2", None, "8.8.8.8", None, 1, 64),
    frame(9, 400.50, 98, "8.8.8.8", None, "10.0.0.2", None, 1, 56),
    frame(10, 500.00, 60, "10.0.0.2", 40001, "9.9.9.9", 443, 6, 64, "0x00c2"),
    frame(11, 600.00, 52, "127.0.0.1", 1000, "127.0.0.1", 2000, 6, 64, "0x0010"),
    frame(12, 600.25, 52, "127.0.0.1", 2000, "127.0.0.1", 1000, 6, 64, "0x0010"),
    (1, 13, 700.0, 42) + (None,) * 15,
]


@pytest.fixture(scope="module")
def hand(spark):
    df = spark.createDataFrame(HAND_FRAMES, PACKETS)
    s = sessions.sessionize(df)
    return {r["session_id"]: r for r in s.collect()}, s


def test_hand_worked_sessions(hand):
    by_id, _ = hand
    assert set(by_id) == {
        "10.0.0.2:40000-9.9.9.9:443-6", "10.0.0.2:22-192.168.1.5:50000-6", "10.0.0.2:5353-8.8.8.8:53-17",
        "10.0.0.2:0-8.8.8.8:0-1", "10.0.0.2:40001-9.9.9.9:443-6", "127.0.0.1:2000-127.0.0.1:1000-6",
        "127.0.0.1:1000-127.0.0.1:2000-6",
    }
    web = by_id["10.0.0.2:40000-9.9.9.9:443-6"]
    assert web["total_bytes"] == 724 and web["duration"] == 1.0
    assert (web["syn_count"], web["ack_count"], web["fin_count"], web["rst_count"], web["psh_count"]) == (1, 4, 1, 0, 1)
    assert web["handshake_complete"] and web["proper_close"]
    assert web["ttl_mean"] == pytest.approx(59.2)
    assert web["ttl_std"] == pytest.approx(6.572671, rel=1e-6)
    assert web["mss"] == 1460 and web["sack_permitted"]
    assert by_id["10.0.0.2:22-192.168.1.5:50000-6"]["src_ip"] == "192.168.1.5"
    icmp = by_id["10.0.0.2:0-8.8.8.8:0-1"]
    assert icmp["src_port"] is None and icmp["dst_port"] is None
    udp = by_id["10.0.0.2:5353-8.8.8.8:53-17"]
    assert udp["syn_count"] == 0 and not udp["handshake_complete"] and udp["window_std"] is None
    assert by_id["10.0.0.2:40001-9.9.9.9:443-6"]["syn_count"] == 0


def test_hand_worked_features_and_labels(hand):
    _, s = hand
    gold = {r["flow_id"]: r for r in features.flow_features_gold(s).collect()}
    lab = {r["flow_id"]: (r["label"], r["rule_id"]) for r in labels.label_flows(s).collect()}
    web = gold["10.0.0.2:40000-9.9.9.9:443-6"]
    assert web["log_packet_count"] == pytest.approx(0.778151, rel=1e-6)
    scan = gold["10.0.0.2:22-192.168.1.5:50000-6"]
    assert scan["packets_per_second"] is None and scan["is_burst"] is None and scan["ttl_std"] is None
    assert lab == {
        "10.0.0.2:40000-9.9.9.9:443-6": ("benign", "R9"),
        "10.0.0.2:22-192.168.1.5:50000-6": ("malicious", "R1"),
        "10.0.0.2:5353-8.8.8.8:53-17": ("background", "R11"),
        "10.0.0.2:0-8.8.8.8:0-1": ("background", "R12"),
        "10.0.0.2:40001-9.9.9.9:443-6": ("background", "R11"),
        "127.0.0.1:2000-127.0.0.1:1000-6": ("background", "R11"),
        "127.0.0.1:1000-127.0.0.1:2000-6": ("background", "R11"),
    }


# (handshake, close, syn, rst, packets, duration) -> rule
BOUNDARIES = [
    (False, False, 1, 0, 1, 0, "R1"), (False, False, 1, 0, 9, 4, "R1"), (False, False, 1, 0, 10, 4, "R13"),
    (False, False, 0, 0, 101, 61, "R2"), (False, False, 0, 0, 101, 60, "R13"), (False, False, 0, 0, 100, 61, "R5"),
    (False, False, 0, 0, 50, 5, "R5"), (False, False, 0, 0, 49, 5, "R8"), (False, False, 0, 0, 10, 5, "R8"),
    (False, False, 0, 0, 9, 5, "R13"), (False, False, 0, 0, 1, 0, "R11"), (False, False, 0, 0, 2, 0, "R12"),
    (False, False, 0, 0, 5, 0.5, "R12"), (False, False, 0, 0, 5, 1, "R13"), (False, False, 0, 0, 6, 0.5, "R13"),
    (True, True, 1, 0, 10001, 100, "R3"), (True, True, 1, 0, 10000, 100, "R13"), (True, True, 1, 0, 10001, 0, "R13"),
    (True, True, 1, 0, 1001, 3601, "R6"), (True, True, 1, 0, 1000, 3601, "R13"), (True, True, 1, 0, 1001, 3600, "R13"),
    (True, True, 1, 0, 501, 1, "R7"), (True, True, 1, 0, 500, 1, "R9"), (True, True, 1, 0, 5, 0.1, "R9"),
    (True, True, 1, 0, 5, 0.05, "R10"), (True, True, 1, 0, 5, 600, "R9"), (True, True, 1, 0, 5, 600.5, "R13"),
    (True, False, 1, 1, 4, 1, "R4"), (True, False, 1, 1, 5, 1, "R10"), (True, False, 1, 0, 3, 0, "R10"),
    (True, False, 1, 0, 50, 9.5, "R10"), (True, False, 1, 0, 50, 10, "R13"), (True, False, 1, 0, 51, 9.5, "R13"),
]


def test_rule_boundaries(spark):
    rows = [(f"s{i}", hs, close, syn, rst, n, float(d)) for i, (hs, close, syn, rst, n, d, _) in enumerate(BOUNDARIES)]
    df = spark.createDataFrame(rows, "session_id string, handshake_complete boolean, proper_close boolean, "
                                     "syn_count bigint, rst_count bigint, packet_count bigint, duration double")
    got = {r["flow_id"]: r["rule_id"] for r in labels.label_flows(df).collect()}
    assert [got[f"s{i}"] for i in range(len(BOUNDARIES))] == [b[-1] for b in BOUNDARIES]


def test_flag_classes_are_exact_strings(spark):
    df = spark.createDataFrame([(v,) for v in ["0x0002", "0x00c2", "0x0014", "0x0004", "0x0011", "0x0029", "0X0002"]],
                               "tcp_flags string")
    got = {r["tcp_flags"]: r for r in sessions.classify_flags(df).collect()}
    assert got["0x0002"]["is_syn"] and not got["0x00c2"]["is_syn"] and not got["0X0002"]["is_syn"]
    assert got["0x0014"]["is_rst"] and not got["0x0014"]["is_ack"]
    assert got["0x0011"]["is_fin"] and got["0x0011"]["is_ack"]
    assert not any(got["0x0029"][c] for c in got["0x0029"].asDict() if c.startswith("is_"))


def test_session_key_swaps_for_different_addresses(spark, sf01):
    p = spark.read.parquet(f"{sf01}/packets.parquet").limit(2000)
    swapped = p.select(
        "file_id", "frame_number", "frame_time_epoch", "frame_len",
        F.col("ip_dst").alias("ip_src"), F.col("ip_src").alias("ip_dst"), "ip_ttl", "ip_proto",
        F.col("tcp_dstport").alias("tcp_srcport"), F.col("tcp_srcport").alias("tcp_dstport"), "tcp_len",
        "tcp_flags", "tcp_window_size", "tcp_seq", "tcp_ack", "tcp_options_mss_val", "tcp_options_sack_perm",
        F.col("udp_dstport").alias("udp_srcport"), F.col("udp_srcport").alias("udp_dstport"))
    a = sessions.session_key(p).withColumnRenamed("session_id", "a")
    b = sessions.session_key(swapped).withColumnRenamed("session_id", "b")
    addr = p.select("file_id", "frame_number", (F.col("ip_src") != F.col("ip_dst")).alias("differ"))
    j = a.join(b, ["file_id", "frame_number"]).join(addr, ["file_id", "frame_number"]).dropDuplicates()
    assert j.where(F.col("differ") & (F.col("a") != F.col("b"))).count() == 0


def test_packet_counts_sum_to_addressed_frames_and_ignore_partitioning(spark, sf01):
    p = spark.read.parquet(f"{sf01}/packets.parquet")
    s1 = sessions.sessionize(p)
    s2 = sessions.sessionize(p.repartition(13, "frame_len"))
    addressed = p.where(F.col("ip_src").isNotNull() & F.col("ip_dst").isNotNull()).count()
    assert s1.agg(F.sum("packet_count")).first()[0] == addressed
    cols = ["session_id", "protocol", "src_ip", "src_port", "packet_count", "total_bytes", "handshake_complete"]
    assert s1.select(*cols).exceptAll(s2.select(*cols)).count() == 0


def test_sessionize_plans_one_exchange_and_no_python(spark, sf01):
    plan = sessions.sessionize(spark.read.parquet(f"{sf01}/packets.parquet"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_label_summary_counts_match_rule_table(spark, sf01):
    from flowsight.plans import flows

    summary = {r["label"]: r["flows"] for r in flows.label_summary(spark, sf01).collect()}
    rules = flows.rule_hit_counts(spark, sf01).collect()
    by_label = {}
    for r in rules:
        by_label[r["label"]] = by_label.get(r["label"], 0) + r["sessions"]
    assert {k: v for k, v in by_label.items() if v} == summary
    assert math.isclose(sum(r["share_pct"] for r in flows.label_summary(spark, sf01).collect()), 100, abs_tol=0.05)
    assert duck(sf01).execute("select count(*) from packets").fetchone()[0] > 0


def test_sessionize_reads_only_needed_columns_and_pushes_filters(spark, sf01):
    plan = sessions.sessionize(spark.read.parquet(f"{sf01}/packets.parquet"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ip_src), IsNotNull(ip_dst)]" in plan
    for unused in ("tcp_seq", "tcp_ack", "tcp_len"):
        assert unused not in plan.split("ReadSchema:")[1]


def test_label_reports_scan_packets_once(spark, sf01):
    from flowsight.plans import flows

    df = flows.label_summary(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("packets.parquet") == 1


def test_frames_of_a_large_malicious_session_stay_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(reports, "LARGE_SESSION", 100)
    # Made up for the test: a long transfer without handshake, a scan, a large harmless session and one without protocol.
    rows = [frame(i, float(i), 60, "10.0.0.2", 4000, "9.9.9.9", 443, 6, 64, "0x0010") for i in range(400)]
    rows += [frame(1000, 1.0, 60, "10.0.0.3", 4000, "9.9.9.9", 22, 6, 64, "0x0002")]
    rows += [frame(2000 + i, i / 100, 60, "10.0.0.4", 4000, "9.9.9.9", 53, 17, 64) for i in range(300)]
    rows += [frame(3000 + i, float(i), 60, "10.0.0.5", None, "9.9.9.9", None, None, 64) for i in range(200)]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        packets = spark.createDataFrame(rows, PACKETS).repartition(8)
        found = reports.malicious_frames(packets).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    by_rule = {(r["session_id"], r["rule_id"], r["frame_number"]) for r in found}
    assert len(found) == len(by_rule) == 601
    assert {(s, r) for s, r, _ in by_rule} == {
        ("10.0.0.2:4000-9.9.9.9:443-6", "R2"), ("10.0.0.3:4000-9.9.9.9:22-6", "R1"), ("10.0.0.5:0-9.9.9.9:0-0", "R2")}
    assert len({r["task"] for r in found if r["ip_src"] == "10.0.0.2"}) > 1
