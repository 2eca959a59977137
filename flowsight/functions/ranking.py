"""Exact running positions without putting a whole group into one task.

A window ordered over a whole group (all values of one feature, all rows of
one label) runs in a single task. Here the group is first cut into buckets
by an order-preserving bucket column; per-bucket totals form a small table
whose running sum gives each bucket's offset, and a window inside each
bucket finishes the count. Every task holds one bucket, so the work spreads
however large or skewed a group is, as long as the buckets are balanced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_position(df: DataFrame, group_cols: list[str], bucket: Column,
                     order_cols: list[Column | str], weight: Column | None = None,
                     out: str = "before") -> DataFrame:
    """Add ``out``: the total weight of rows ahead of each row in its group.

    Rows are ordered by ``bucket`` then ``order_cols``; ``bucket`` must not
    decrease along that order. With unit weights and a strict order this is
    the row's 0-based position.
    """
    w = F.lit(1).cast("bigint") if weight is None else weight
    staged = df.withColumn("_bucket", bucket).withColumn("_w", w)
    totals = staged.groupBy(*group_cols, "_bucket").agg(F.sum("_w").alias("_bucket_total"))
    prior = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket",
        F.coalesce(F.sum("_bucket_total").over(prior), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    joined = staged.join(offsets, [*group_cols, "_bucket"], "inner")
    return joined.withColumn(
        out, (F.col("_offset") + F.coalesce(F.sum("_w").over(inside), F.lit(0))).cast("bigint")
    ).drop("_bucket", "_w", "_offset")


def hex_bucket(hex_text: Column, digits: int = 4) -> Column:
    """Leading hex digits of a uniform hash as an integer bucket (16**digits buckets)."""
    return F.conv(F.substring(hex_text, 1, digits), 16, 10).cast("int")
