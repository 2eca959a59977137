"""Reading the input tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "packets")


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_features")


def capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_files")


def capture_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_csv_lines")
