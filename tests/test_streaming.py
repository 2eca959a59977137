"""Streams and incremental loads: equal to the batch jobs, exactly once across restarts."""

import pytest
from pyspark.sql import functions as F

from flowsight.operators.labels import label_expr
from flowsight.operators.sessions import sessionize
from flowsight.plans import incremental
from flowsight.sources import bronze

from .conftest import assert_same_rows


def stage(df, folder, ids):
    for fid in ids:
        df.where(F.col("file_id") == fid).repartition(2).write.mode("overwrite").parquet(f"{folder}/f{fid:06d}")


@pytest.fixture(scope="module")
def packets(spark, sf001):
    return spark.read.parquet(f"{sf001}/packets.parquet")


def file_ids(df):
    return sorted(r[0] for r in df.select("file_id").distinct().collect())


def test_incremental_merge_equals_batch_and_repeats_are_noops(spark, packets, tmp_path):
    table = str(tmp_path / "sessions")
    incremental.merge_packets(spark, table, packets.where(F.col("file_id") % 2 == 0))
    once = incremental.merge_packets(spark, table, packets.where(F.col("file_id") % 2 == 1)).toPandas()
    twice = incremental.merge_packets(spark, table, packets.where(F.col("file_id") % 2 == 1)).toPandas()
    expected = sessionize(packets).toPandas()
    assert_same_rows(once, expected)
    assert_same_rows(twice, expected)


def test_no_alerts_is_no_error(spark, packets, tmp_path):
    from flowsight.plans.alerts import raise_alerts

    found = sessionize(packets)
    for p, count in ((0.0, 0), (0.99, found.count())):
        scores = found.select("session_id", "protocol", F.lit(p).alias("malicious_probability"))
        assert raise_alerts(spark, scores, found, table=str(tmp_path / "alerts")).count() == count


def test_bronze_resume_keeps_rows_and_adds_each_file_once(spark, packets, tmp_path):
    table = str(tmp_path / "bronze")
    bronze.append_source(spark, table, "packets", packets.where(F.col("file_id") % 2 == 1))
    first = bronze.read_bronze(spark, table).select("id", "file_id", "frame_number").collect()
    bronze.append_source(spark, table, "packets", packets)
    assert bronze.append_source(spark, table, "packets", packets) == 0
    out = bronze.read_bronze(spark, table)
    assert out.count() == packets.count() and out.select("id").distinct().count() == out.count()
    kept = out.select("id", "file_id", "frame_number").collect()
    assert set(first) <= set(kept)
