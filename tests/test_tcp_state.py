"""TCP state over reused port pairs, against a frame-by-frame walk. All frames are made up for the tests."""

import random

import pytest

from flowsight.operators import tcp_state

SCHEMA = ("file_id bigint, frame_number bigint, ip_src string, ip_dst string, tcp_srcport int, tcp_dstport int, tcp_flags string, "
          "tcp_window_size int, tcp_seq bigint, tcp_ack bigint, tcp_options_wscale int")


def walk(rows):
    """The same rules, one frame after another."""
    def pair(r):
        return r[0], *sorted([(r[2], r[4]), (r[3], r[5])])

    number, opened, of = {}, set(), {}
    for r in sorted(rows, key=lambda r: r[1]):
        if r[6] == "0x0002" and (r[0], *r[2:6], r[8]) not in opened:
            opened.add((r[0], *r[2:6], r[8]))
            number[pair(r)] = number.get(pair(r), 0) + 1
        of[r[0], r[1]] = (*pair(r), number.get(pair(r), 0))
    base, shift = {}, {}
    for r in sorted(rows, key=lambda r: r[1]):
        side = (*of[r[0], r[1]], r[2], r[4])
        base.setdefault(side, r[8])
        if r[6] in ("0x0002", "0x0012") and r[10] is not None:
            shift[side] = max(r[10], shift.get(side, 0))
    out = {}
    for r in rows:
        own, peer = (*of[r[0], r[1]], r[2], r[4]), (*of[r[0], r[1]], r[3], r[5])
        window = r[7]
        if own in shift and peer in shift and r[6] not in ("0x0002", "0x0012"):
            window <<= min(shift[own], 14)
        ack = (r[9] - base[peer]) % 2 ** 32 if peer in base and r[6] != "0x0002" else 0
        out[r[0], r[1]] = (window, (r[8] - base[own]) % 2 ** 32, ack)
    return out


@pytest.mark.parametrize("size", [100_000, 7])
def test_reused_ports_start_again(spark, monkeypatch, size):
    monkeypatch.setattr(tcp_state, "RANGE", size)
    pick, rows = random.Random(9), []
    for file_id in (1, 2):
        at = 0
        for connection in range(8):
            client, server, port = pick.randrange(2 ** 32), pick.randrange(2 ** 32), pick.choice([1000, 1001])
            shifts = pick.choice([(7, 2), (None, 3), (15, 1), (0, 0)])
            plan = [("0x0002", 0)] * pick.choice([0, 1, 1, 2]) + [("0x0012", 1)] * pick.choice([0, 1]) + [("0x0010", pick.randint(0, 1)) for _ in range(12)]
            for step, (flags, side) in enumerate(plan):
                at += 1
                sent = 0 if flags == "0x0002" else step
                seq, ack = ((client + sent) % 2 ** 32, server) if side == 0 else ((server + sent) % 2 ** 32, client)
                ends = ("10.0.0.1", "10.0.0.2", port, 443) if side == 0 else ("10.0.0.2", "10.0.0.1", 443, port)
                rows.append((file_id, at, *ends, flags, 100 + step, seq, ack, shifts[side] if flags != "0x0010" else None))
    found = tcp_state.resolve_tcp_state(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {(r.file_id, r.frame_number): (r.tcp_window_size, r.tcp_seq, r.tcp_ack) for r in found} == walk(rows)


def test_other_frames_and_copies_stay(spark):
    syn = (1, 1, "10.0.0.1", "10.0.0.2", 1000, 443, "0x0002", 5, 900, 0, None)
    rows = [syn, syn, (1, 2, None, None, 1000, 443, "0x0010", 5, 7, 8, None), (1, 3, "10.0.0.1", "10.0.0.2", None, None, None, None, None, None, None)]
    found = sorted(((r.frame_number, r.tcp_seq, r.tcp_ack) for r in tcp_state.resolve_tcp_state(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == [(1, 0, 0), (1, 0, 0), (2, None, 0), (3, None, None)]
