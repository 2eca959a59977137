"""Intermediate tables that outlive lost executors: written to the session's shared folder and read again."""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.runtime import job_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back, which also cuts its lineage."""
    path = f"{job_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def shared(df: DataFrame, value):
    """Broadcast any Python value with its code; returns a function that gives it inside tasks.

    The function's ``release`` frees the value everywhere once no task needs it any more.
    """
    payload = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
    loaded = []

    def get():
        if not loaded:
            loaded.append(cloudpickle.loads(payload.value))
        return loaded[0]

    get.release = payload.destroy
    return get


def arrow_column(function, returns: str, text: str = "text") -> Column:
    """A column computed from a whole Arrow array of texts at a time."""
    def compute(column: pa.Array) -> pa.Array:
        return function(column)

    return F.arrow_udf(compute, returns)(F.col(text))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, share: float = 1e-4) -> DataFrame:
    """Left join of ``rows`` to the one row that ``groups`` has for their ``keys``, however large a group is.

    Groups with at least ``share`` of all rows, of which there are ``1 / share`` at most, are joined by broadcast;
    only the rows of smaller groups are dealt out by key. ``groups`` should be a stored table.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    others = [c for c in groups.columns if c not in keys]
    large = groups.where(F.col(size) >= max(2, share * total)).select(*keys, F.struct(*others).alias("_large"))
    small = groups.where(F.col(size) < max(2, share * total)).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.lit(-1).alias("_of"), F.struct(*others).alias("_small"))
    # Rows that are served by now get a key that no group has, one for each task.
    rows = rows.join(F.broadcast(large), keys, "left").withColumn(
        "_task", F.when(F.col("_large").isNull(), -1).otherwise(F.spark_partition_id()))
    same = [F.col("_task") == F.col("_of"), *[F.col(k) == F.col(f"_{k}") for k in keys]]
    found = F.coalesce("_large", "_small")
    return rows.join(small, same, "left").select(*rows.columns, *[found[c].alias(c) for c in others]).drop("_large", "_task")
