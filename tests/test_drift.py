"""Weekly drift against a plain comparison of distributions, on made-up flows."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from flowsight.operators.drift import week_of, weekly_drift

WEEKS = [datetime.date(2024, 1, 1) + datetime.timedelta(weeks=i) for i in (0, 1, 2, 5)]


def distance(own, earlier):
    if not own or not earlier:
        return None
    return max(abs(sum(x <= v for x in own) / len(own) - sum(x <= v for x in earlier) / len(earlier)) for v in own + earlier)


@pytest.mark.parametrize("buckets", [4, None])
def test_distances_match_a_plain_comparison(spark, buckets):
    pick = random.Random(5)
    rows = [(w, None if pick.random() < 0.1 else float(pick.randint(0, 6 + 3 * i)), None if i < 2 else pick.random())
            for i, w in enumerate(WEEKS) for _ in range(40)]
    found = weekly_drift(spark.createDataFrame(rows, "week date, a double, b double"), ["a", "b"], buckets=buckets).collect()
    assert len(found) == 6
    for r in found:
        column = 1 if r.feature == "a" else 2
        own = [x[column] for x in rows if x[0] == r.week and x[column] is not None]
        earlier = [x[column] for x in rows if x[0] < r.week and x[column] is not None]
        assert (r.flows, r.earlier_flows) == (len(own), len(earlier))
        assert r.ks_distance == pytest.approx(distance(own, earlier))


def test_worked_example_and_single_week(spark):
    rows = [(WEEKS[0], x) for x in (2.0, 3.0, 5.0, 9.0)] + [(WEEKS[1], x) for x in (1.0, 2.0, 2.0, 5.0)]
    flows = spark.createDataFrame(rows, "week date, a double")
    assert [tuple(r) for r in weekly_drift(flows, ["a"]).collect()] == [(WEEKS[1], "a", 4, 4, 0.5)]
    assert weekly_drift(flows.where(F.col("week") == WEEKS[0]), ["a"]).count() == 0 == weekly_drift(flows.where("false"), ["a"]).count()


def test_weeks_begin_on_monday(spark):
    times = [(1704067200.0,), (1704067199.9,), (1704671999.0,), (86400.0 * 4,), (1.0,)]
    found = spark.createDataFrame(times, "t double").select(week_of(F.col("t"))).collect()
    assert [str(r[0]) for r in found] == ["2024-01-01", "2023-12-25", "2024-01-01", "1970-01-05", "1969-12-29"]
