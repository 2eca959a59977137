"""Drift of features over time: how far each week's distribution lies from that of all earlier weeks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.operators.profile import value_counts


def week_of(seconds: Column) -> Column:
    """The Monday, in UTC, on or before a time in epoch seconds."""
    day = F.floor(seconds / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), (day - F.pmod(day + 3, F.lit(7))).cast("int"))


def _distances(weeks: list, sizes: dict[str, np.ndarray]):
    """For one range of one feature's values, the greatest distance that each week reaches in it."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        feature, ahead = block["feature"].iloc[0], block["value"].isna().to_numpy()
        week = np.searchsorted(np.array(weeks, dtype="datetime64[D]"), block["week"].to_numpy().astype("datetime64[D]"))
        rows, size = block["rows"].to_numpy(), sizes[feature]
        values, place = np.unique(block["value"].to_numpy()[~ahead], return_inverse=True)
        counts = np.zeros((len(values), len(weeks)))
        np.add.at(counts, (place, week[~ahead]), rows[~ahead])
        before = np.zeros(len(weeks))
        before[week[ahead]] = rows[ahead]
        reached = before + np.cumsum(counts, axis=0)
        earlier, earlier_size = np.cumsum(reached, axis=1) - reached, np.cumsum(size) - size
        both = np.flatnonzero((size > 0) & (earlier_size > 0))
        apart = np.abs(reached[:, both] / size[both] - earlier[:, both] / earlier_size[both]).max(axis=0)
        return pd.DataFrame({"feature": feature, "week": [weeks[i] for i in both], "ks_distance": apart})

    return run


def weekly_drift(flows: DataFrame, features: list[str], week: str = "week", buckets: int | None = None) -> DataFrame:
    """Kolmogorov-Smirnov distance between every week's values of a feature and those of all earlier weeks.

    A row for each feature and each week of ``flows`` but the first: ``week``, ``feature``, the non-NULL values of that
    week ``flows`` and of all earlier ones ``earlier_flows``, and ``ks_distance``, which is NULL if either is 0. Values
    are cut into ranges of about as many rows each; every range starts from the counts of the ones below it, so no task
    holds a whole feature. ``flows`` is read several times, so it should be a stored table.
    """
    counted = flows.groupBy(F.col(week).alias("week")).agg(*[F.count(f).alias(f) for f in features]).orderBy("week").toPandas()
    weeks, spark = counted["week"].tolist(), flows.sparkSession
    sizes = {f: counted[f].to_numpy(np.int64) for f in features}
    listed = [(w, f, int(sizes[f][i]), int(sizes[f][:i].sum())) for i, w in enumerate(weeks) for f in features if i]
    rows = spark.createDataFrame(listed, "week date, feature string, flows bigint, earlier_flows bigint")
    if not listed:
        return rows.withColumn("ks_distance", F.lit(None).cast("double"))

    counts = value_counts(flows.withColumnRenamed(week, "week"), features, by="week", buckets=buckets)
    totals = counts.groupBy("feature", "bucket", "week").agg(F.sum("rows").alias("rows"))
    grid = counts.select("feature", "bucket").distinct().withColumn("week", F.explode(F.array(*map(F.lit, weeks))))
    below = Window.partitionBy("feature", "week").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = grid.join(totals, ["feature", "bucket", "week"], "left").select(
        "feature", "bucket", F.lit(None).cast("double").alias("value"), "week", F.coalesce(F.sum("rows").over(below), F.lit(0)).alias("rows"))
    found = counts.select(ahead.columns).unionByName(ahead).groupBy("feature", "bucket").applyInPandas(
        _distances(weeks, sizes), "feature string, week date, ks_distance double")
    distances = found.groupBy("week", "feature").agg(F.max("ks_distance").alias("ks_distance"))
    return rows.join(distances, ["week", "feature"], "left").select("week", "feature", "flows", "earlier_flows", "ks_distance")
