"""The alert table: append-only records of sessions that reach an alert level."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.operators import scoring
from flowsight.runtime import shared_dir
from flowsight.storage import folder_exists


def alert_table_path(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/flowsight/tables/gold_anomalies"


def _stored(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The alert table under a given schema, as it may hold no rows and so no files."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.StringType())])).parquet(table)


def raise_alerts(spark: SparkSession, scores: DataFrame, sessions: DataFrame,
                 table: str | None = None, min_level: str = "low") -> DataFrame:
    """Append alert records for sessions at ``min_level`` or above; return this batch's rows.

    Ids continue after the largest id already in the table, so they stay
    unique across every batch ever appended.
    """
    table = table or alert_table_path(spark)
    first_id = 0
    if folder_exists(spark, table):
        top = _stored(spark, table, T.StructType([T.StructField("anomaly_id", T.LongType())])).agg(F.max("anomaly_id")).first()[0]
        first_id = 0 if top is None else int(top) + 1
    batch = uuid.uuid4().hex
    alerts = scoring.anomaly_records(scores, sessions, min_level=min_level, first_id=first_id)
    alerts.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(table)
    return _stored(spark, table, alerts.schema).where(F.col("batch") == batch).drop("batch")
