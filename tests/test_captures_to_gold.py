"""From capture files in folders to labelled flows, and risk levels per group of flows. All traffic is made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowsight.plans.medallion import captures_to_gold
from tests.test_sources import ether, handshake, ip_header, pcap, tcp_segment


def run(spark, folder, placed):
    for name, content in placed.items():
        path = folder / "captures" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    folders = [str(folder / "captures" / "own"), str(folder / "captures" / "samples")]
    number = F.regexp_extract("file_name", "^[0-9]+", 0).cast("bigint")
    return captures_to_gold(spark, folders, str(folder / "layers"), file_id=number).collect()


def test_flows_do_not_depend_on_folders_or_bad_files(spark, tmp_path):
    later = [(200, 0, ether(ip_header("10.0.0.2", "9.9.9.9", 6, 20) + tcp_segment(40000, 443, 1006, 5001, 0x011, 500)))]
    first, second = pcap(handshake()), pcap(later)
    rows = run(spark, tmp_path / "a", {"own/1-x.pcap": first, "samples/2-ü y.pcap": second, "own/3-z.pcap": first[:-3], "own/4.txt": first,
                                       "own/deeper/5.pcap": first})
    assert sorted(rows) == sorted(run(spark, tmp_path / "b", {"own/2-ü y.pcap": second, "samples/1-x.pcap": first, "samples/6.pcap": b""}))
    flows = {r.flow_id: r for r in rows}
    assert set(flows) == {"10.0.0.2:40000-9.9.9.9:443-6", "10.0.0.2:5353-8.8.8.8:53-17"}
    one = flows["10.0.0.2:40000-9.9.9.9:443-6"]
    assert one.duration == 100.0 and one.log_packet_count == pytest.approx(np.log10(5))
    # Windows: the handshake's as sent, later ones times 2 ** 7; the second file has no handshake to scale by.
    assert one.window_mean == pytest.approx((64240 + 65535 + 500 * 128 + 500) / 4)
    counts = spark.read.parquet(str(tmp_path / "a" / "layers" / "ingest_counts")).first()
    assert (counts.decoded, counts.failed, counts.packets) == (2, 1, 6)
