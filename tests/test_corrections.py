"""Hand-made cases for values that are easy to get wrong."""


from pyspark.sql import functions as F

from flowsight.operators import evaluate, profile, reports
from flowsight.plans import medallion


def test_correlation_of_large_close_values_is_not_null(spark):
    rows = spark.createDataFrame([(1e9 + i / 100, 2e9 + i / 50, 5.0) for i in range(5)], "a double, b double, c double")
    flows = rows.select(F.col("a").alias("duration"), F.col("b").alias("ttl_mean"), F.col("c").alias("ttl_std"))
    found = {(r.feature_a, r.feature_b): r.r for r in profile.feature_correlations(
        flows, ["duration", "ttl_mean", "ttl_std"]).collect()}
    assert abs(found["duration", "ttl_mean"] - 1) < 1e-6
    assert found["duration", "ttl_std"] is None and found["ttl_std", "ttl_std"] is None


def test_threshold_counts_without_rows(spark):
    rows = evaluate.threshold_counts(spark.createDataFrame([], "malicious_probability double")).collect()
    assert len(rows) == 5 and all(r["rows"] == 0 and r.pct is None for r in rows)


def test_equal_ports_of_other_protocols_are_not_copies(spark):
    packets = spark.createDataFrame([(1, 53, None), (2, None, 53)], "file_id bigint, tcp_srcport int, udp_srcport int")
    files = spark.createDataFrame([(1, "x.pcap"), (2, "x.pcap")], "file_id bigint, file_name string")
    assert reports.duplicate_captures(packets, files).count() == 0


def test_every_run_builds_its_layers_anew_and_a_stopped_one_goes_on(spark, tmp_path):
    wh = str(tmp_path)
    first = medallion.open_run(spark, wh)
    spark.range(2).write.parquet(f"{first}/bronze")
    assert medallion.open_run(spark, wh).rsplit("/", 1)[1] == first.rsplit("/", 1)[1]
    medallion.close_run(spark, first)
    assert medallion.open_run(spark, wh).rsplit("/", 1)[1] != first.rsplit("/", 1)[1]
