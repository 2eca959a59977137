"""Capture decoding from pcap bytes the tests write, and CSV export lines the tests make up."""

import struct

import pytest
from pyspark.sql import functions as F
from flowsight.sources import captures


def ip_header(src, dst, proto, payload_len, ttl=64):
    total = 20 + payload_len
    return struct.pack("!BBHHHBBH4s4s", 0x45, 0, total, 0, 0, ttl, proto, 0,
                       bytes(map(int, src.split("."))), bytes(map(int, dst.split("."))))


def tcp_segment(sport, dport, seq, ack, flags, window, options=b"", payload=b""):
    off = (20 + len(options)) // 4
    return struct.pack("!HHIIBBHHH", sport, dport, seq, ack, off << 4, flags, window, 0, 0) + options + payload


def ether(ip_bytes, ethertype=0x0800):
    return b"\x00" * 12 + struct.pack("!H", ethertype) + ip_bytes


def pcap(records, order="<", nanos=False, link=1):
    magic = 0xA1B23C4D if nanos else 0xA1B2C3D4
    out = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, 65535, link)
    for sec, frac, data in records:
        out += struct.pack(order + "IIII", sec, frac, len(data), len(data) + 4) + data
    return out


# MSS 1460, SACK-permitted, NOP, window scale 7, two NOPs of padding.
SYN_OPTS = b"\x02\x04\x05\xb4" + b"\x04\x02" + b"\x01" + b"\x03\x03\x07" + b"\x01\x01"


def handshake():
    # Frames made up for the test: a TCP handshake start, a data segment, a DNS datagram and an ARP frame.
    syn = ether(ip_header("10.0.0.2", "9.9.9.9", 6, 20 + len(SYN_OPTS)) +
                tcp_segment(40000, 443, 1000, 0, 0x002, 64240, SYN_OPTS))
    synack = ether(ip_header("9.9.9.9", "10.0.0.2", 6, 20 + len(SYN_OPTS), ttl=52) +
                   tcp_segment(443, 40000, 5000, 1001, 0x012, 65535, SYN_OPTS))
    data = ether(ip_header("10.0.0.2", "9.9.9.9", 6, 25) + tcp_segment(40000, 443, 1001, 5001, 0x018, 500,
                                                                        payload=b"hello"))
    udp = ether(ip_header("10.0.0.2", "8.8.8.8", 17, 8) + struct.pack("!HHHH", 5353, 53, 8, 0))
    arp = b"\x00" * 12 + struct.pack("!H", 0x0806) + b"\x00" * 28
    return [(100, 0, syn), (100, 250000, synack), (100, 500000, data), (101, 0, udp), (102, 0, arp)]


def test_report_and_frames_through_spark(spark):
    good = pcap(handshake())
    rows = [(1, "data/raw", "a.pcap", len(good), good), (2, "data/raw", "b.pcap", 3, b"abc"),
            (3, "data/raw2", "c.pcap", len(good) - 3, good[:-3]), (4, "data/raw/x", "d.pcap", len(good), good),
            (5, "data/raw2", "e.PCAP", len(good), good)]
    files = spark.createDataFrame(rows, "file_id bigint, folder string, file_name string, size_bytes bigint, "
                                        "content binary").withColumn("modified_at", F.current_timestamp())
    assert [r["file_id"] for r in captures.discover_captures(files).orderBy("rank").collect()] == [1, 2, 3]
    decoded = captures.decode_with_status(captures.captures_with_content(files))
    report = {r["file_id"]: r for r in captures.report_of(decoded, captures.discover_captures(files)).collect()}
    assert report[1]["ok"] and report[1]["packets"] == 5 and report[1]["error"] is None
    assert not report[2]["ok"] and report[2]["packets"] == 0 and report[2]["error"]
    assert not report[3]["ok"]
    assert captures.frames_of(decoded).count() == 5


# Made-up export lines for the test, covering the dirt real exports carry.
HEADER = ("frame.number,frame.time_epoch,frame.len,ip.src,ip.dst,ip.ttl,ip.proto,tcp.srcport,tcp.dstport,tcp.len,"
          "tcp.flags,tcp.window_size,tcp.seq,tcp.ack,tcp.options.mss_val,tcp.options.sack_perm,udp.srcport,"
          "udp.dstport")
LINES = [
    "﻿" + HEADER,
    "1,1713743468.353684000,74,10.0.0.17,198.51.100.14,63.0,6.0,50053.0,443.0,0.0,0x0002,1109.0,0.0,0.0,1460.0,0402,,",
    "2,1713743478.1,60,10.0.0.17,198.51.100.14,63,6,50053,443,0,0x0010,68992,1,1,,,,\r",
    HEADER,
    "3,1713743479.0,60,172.31.255.6,10.0.0.24,198.18.0.1,,,40816,3306,0,0x0002,65535,0,0,,,,",
    "4,1713743480.0,60,10.0.0.17,198.51.100.14,63,6,50053,443,0,0x0010,99999999999,1,1,,,,",
    "5,1713743481.0,60,10.0.0.17,198.51",
    "6,17137x3481.0,60,10.0.0.17,198.51.100.14,63,6,50053,443,0,0x0010,1,1,1,,,,",
]


def test_large_captures_are_decoded_in_ranges(spark, tmp_path):
    whole = pcap(handshake() * 40)
    (tmp_path / "1 ü.pcap").write_bytes(whole)
    (tmp_path / "2.pcap").write_bytes(whole[:-1])
    (tmp_path / "3.pcap").write_bytes(pcap([]))
    files = captures.captures_with_content(captures.read_capture_folder(spark, [str(tmp_path)]), None)
    # Each range holds a few records; a file that is cut short gives none of its frames.
    split, at_once = (captures.decode_with_status(files, size).drop("is_status").collect() for size in (300, 1 << 20))
    assert len(split) == 200 + 3 and sorted(map(str, split)) == sorted(map(str, at_once))
    # A stored file larger than a range is never read as a whole.
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    try:
        assert captures.frames_of(captures.decode_with_status(files, 900)).count() == 200
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_frames_are_counted_without_decoding(spark):
    rows = [(1, bytearray(pcap(handshake()))), (2, bytearray(pcap(handshake())[:-1])), (3, bytearray()), (4, bytearray(b"x" * 30))]
    files = spark.createDataFrame(rows, "file_id bigint, content binary")
    status = captures.decode_with_status(files).where("is_status")
    counted = captures.count_frames(files)
    assert sorted(counted.collect()) == sorted(status.select(*counted.columns).collect())
