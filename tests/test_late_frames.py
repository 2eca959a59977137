"""Late frames, against a plain walk over the files in order."""

from collections import defaultdict

from pyspark.sql import functions as F

from flowsight.operators.sessions import normalize_packets, with_session_key
from flowsight.streaming.late import late_frames, stream_late_frames


def plain(packets):
    """File by file: (frames, late, turned sessions, turned frames)."""
    files = defaultdict(lambda: defaultdict(list))
    for r in with_session_key(normalize_packets(packets)).collect():
        files[r.file_id][r.session_id, r.protocol].append(
            (r.frame_time_epoch, r.file_id, r.frame_number, (r.src_ip, r.src_port, r.dst_ip, r.dst_port)))
    known, out = {}, {}
    for file_id in sorted(r[0] for r in packets.select("file_id").distinct().collect()):
        total = [0, 0, 0, 0]
        for session, frames in files[file_id].items():
            first, top = min(frames, key=lambda f: f[:3]), max(f[0] for f in frames)
            total[0] += len(frames)
            if session in known:
                old, reached = known[session]
                total[1] += sum(f[0] < reached for f in frames)
                first, top = min(first, old, key=lambda f: f[:3]), max(top, reached)
                total[2] += first[3] != old[3]
                total[3] += len(frames) * (first[3] != old[3])
            known[session] = first, top
        out[file_id] = tuple(total)
    return out


def stage(packets, folder, ids):
    for i in ids:
        packets.where(F.col("file_id") == i).coalesce(1).write.parquet(f"{folder}/f{i:06d}")


def test_effects_equal_a_plain_walk_across_a_restart(spark, sf001, tmp_path):
    files = 5
    # The packets are dealt anew to a few made-up files, so that sessions span files; one more has no addresses.
    packets = spark.read.parquet(f"{sf001}/packets.parquet").withColumn(
        "file_id", F.pmod(F.xxhash64("file_id", "frame_number"), F.lit(files)))
    none = packets.limit(70).withColumns({"file_id": F.lit(files).cast("bigint"), "ip_src": F.lit(None).cast("string")})
    packets = packets.unionByName(none).cache()
    landing, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))
    for ids in (range(2), range(2, files + 1), ()):
        stage(packets, landing, ids)
        stream_late_frames(spark, landing, table, checkpoint).awaitTermination()
    found = {r.file_id: tuple(r)[1:] for r in late_frames(spark, table).collect()}
    expected = plain(packets)
    assert found == expected and expected[files] == (0, 0, 0, 0)
    assert all(expected[i][1] and expected[i][2] for i in range(1, files))
