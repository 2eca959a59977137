"""Hard negatives against brute force, on made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from flowsight.llm import hard_negatives
from flowsight.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def brute(rows, positives=5, negatives=10):
    usable = {}
    for i, vector, label, *_ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[i] = min(usable.get(i, row), row)
    out = set()
    for a in (i for i in usable if i % 10 == 0):
        label, vector = usable[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != a)
        for p, positive, _ in [x for x in ranked if x[2] == label][:positives]:
            fits = [x for x in ranked if x[2] != label and -30 * p <= -100 * x[0] <= -90 * p][:negatives]
            out |= {(a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("a_pass,rows_a_step,size", [(4096, 2048, 1.0), (7, 50, 1.0), (4096, 64, 2.0 ** 18)])
def test_negatives_match_brute_force(spark, monkeypatch, a_pass, rows_a_step, size):
    monkeypatch.setattr(hard_negatives, "ANCHORS_A_PASS", a_pass)
    monkeypatch.setattr(hard_negatives, "_ROWS", rows_a_step)
    pick = random.Random(2)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(300):
        centre = pick.choice(centres)
        vector = [round(size * (x + pick.gauss(0, 0.5)) * 8) / 8 for x in centre]
        rows.append((i, vector, pick.randint(0, 3), "x"))
    rows += [(300 + i, rows[5][1], i % 2, None) for i in range(60)]  # one vector many times
    rows += [(500, None, 1, ""), (510, [1.0, None], 1, ""), (520, [float("nan")], 1, ""), (530, [float("inf")], 1, ""),
             (540, [1.0], None, ""), (None, [1.0], 1, ""), (550, [], 1, ""), (560, [1.0, 2.0], 2, ""), (3, [9.0], 0, ""), rows[10]]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == brute(rows)


def test_without_rows_or_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_tree_bounds_spare_most_scores(spark):
    """Rows far from all anchors' windows are never scored, beyond the first anchor."""
    import numpy as np

    pick = np.random.default_rng(1)
    vectors = np.round(np.repeat(pick.normal(size=(4, 16)) * 200, 25, axis=0) + pick.normal(size=(100, 16))).astype(np.int64)
    order, parent, distance = hard_negatives.spanning_tree(vectors.astype(float))
    place = np.argsort(order)
    assert sorted(order) == list(range(100)) and all(place[parent[i]] < place[i] for i in order[1:])
    assert (distance[order[1:]] > 100).sum() == 3
