"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowsight.llm.storage import shared, stored

#: Anchors that are compared with all rows in one pass; it bounds what is broadcast.
ANCHORS_A_PASS = 4096
#: Rows compared with the anchors at a time.
_ROWS = 2048
_MOST = np.iinfo(np.int64).max
_FOUND = "anchor_id bigint, vec_id bigint, score bigint"


def prepare(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows with whole-numbered components, one for each ``vec_id``."""
    component = lambda x: x.cast("double")
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(component(x)) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~broken)
    whole = F.transform("embedding", lambda x: F.floor(component(x) * scale).cast("bigint"))
    one = F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"))).alias("row")
    return rows.groupBy("vec_id").agg(one).select("vec_id", "row.label", "row.vector")


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; missing last components are 0."""
    lengths = np.asarray(vectors.value_lengths()).astype(np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.asarray(vectors.flatten())
    return matrix


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree over all points: their order with parents first, each one's parent, and the distance to it."""
    parent, distance = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    order, left = np.zeros(len(points), np.int64), np.ones(len(points), bool)
    for i in range(1, len(points)):
        last = order[i - 1]
        left[last] = False
        apart = np.sqrt(np.square(points - points[last]).sum(axis=1))
        nearer = left & (apart < distance)
        parent[nearer], distance[nearer] = last, apart[nearer]
        order[i] = np.argmin(np.where(left, distance, np.inf))
    return order, parent, distance


@dataclass
class Anchors:
    """A block of anchors in a spanning tree, and for each the score windows in which rows are wanted.

    A row's score with an anchor differs from its score with the anchor's parent by at most the distance of the two
    times the row's norm. So a score known, or bounded, at the parent bounds it at the child, and only rows whose
    bounds overlap a window are scored there. As a task finds rows, the windows close from below.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: list[np.ndarray]
    highs: list[np.ndarray]
    same_label: bool
    most: int

    def __post_init__(self):
        points = self.vectors.astype(np.float64)
        self.order, self.parent, self.distance = spanning_tree(points)
        self.longest = float(np.sqrt(np.square(points).sum(axis=1)).max(initial=0))

    def search(self, batches):
        """The ``most`` best rows in each window of each anchor, over all batches; ties go to the smaller id."""
        held = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in self.ids]
        floors = [low.min(initial=_MOST) for low in self.lows]
        ceilings = [high.max(initial=-_MOST) for high in self.highs]
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                self._compare(batch.slice(at, _ROWS), held, floors, ceilings)
        for anchor, (scores, ids) in zip(self.ids, held):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), anchor)), pa.array(ids), pa.array(scores)],
                                                 ["anchor_id", "vec_id", "score"])

    def _compare(self, batch, held, floors, ceilings):
        ids, labels = np.asarray(batch.column("vec_id")), np.asarray(batch.column("label"))
        rows = _matrix(batch.column("vector"), self.vectors.shape[1])
        norms = np.sqrt(np.square(rows.astype(np.float64)).sum(axis=1))
        # Floating-point sums of whole numbers are exact, and much faster, as long as they stay small enough.
        exact = np.float64 if self.longest * norms.max(initial=0) < 2 ** 52 else np.int64
        rows, anchors, reach = rows.astype(exact), self.vectors.astype(exact), norms * (1 + 1e-9)
        low, high = np.full((len(self.ids), len(ids)), -np.inf), np.full((len(self.ids), len(ids)), np.inf)
        for i, anchor in enumerate(self.order):
            if i:
                away = reach * self.distance[anchor] + 1e-3
                np.subtract(low[self.parent[anchor]], away, out=low[anchor])
                np.add(high[self.parent[anchor]], away, out=high[anchor])
            near = np.flatnonzero((high[anchor] >= floors[anchor]) & (low[anchor] <= ceilings[anchor]))
            if not len(near):
                continue
            scores = (rows if 2 * len(near) > len(rows) else rows[near]) @ anchors[anchor]
            scores = scores[near] if len(scores) > len(near) else scores
            low[anchor, near] = high[anchor, near] = scores
            wanted = (scores >= floors[anchor]) & (scores <= ceilings[anchor]) & (ids[near] != self.ids[anchor])
            wanted &= (labels[near] == self.labels[anchor]) == self.same_label
            if wanted.any():
                self._keep(anchor, scores[wanted].astype(np.int64), ids[near[wanted]], held, floors)

    def _keep(self, anchor, scores, ids, held, floors):
        scores, ids = np.concatenate([held[anchor][0], scores]), np.concatenate([held[anchor][1], ids])
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        first = np.searchsorted(-scores, -self.highs[anchor], "left")
        last = np.searchsorted(-scores, -self.lows[anchor], "right")
        end = np.minimum(first + self.most, last)
        best = np.zeros(len(ids), bool)
        for a, b in zip(first, end):
            best[a:b] = True
        held[anchor] = scores[best], ids[best]
        full = end - first >= self.most
        floors[anchor] = np.where(full, scores[np.maximum(end, 1) - 1], self.lows[anchor]).min()


def _search(rows: DataFrame, anchors: Anchors) -> DataFrame:
    held = shared(rows, anchors)
    return rows.mapInArrow(lambda batches: held().search(batches), _FOUND)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels that score clearly below the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id``. Components are
    multiplied by ``scale`` and rounded down, so scores, the inner products with the anchor, are whole numbers; they
    must fit into 64 bits. Higher scores come first, ties by smaller ``vec_id``. An anchor's positives are its first
    ``positives`` other rows of the same label. Negatives have another label and a score from ``least_percent`` to
    ``most_percent`` of the positive's; a positive with a score below 0 has none.

    Rows with a null id or label, or a null, infinite or NaN component take no part. Of rows with the same ``vec_id``
    the one with the smallest label and components counts. Shorter vectors count as filled up with zeros. All rows are
    read for every ``ANCHORS_A_PASS`` anchors, and each task hands on only the best rows of each anchor.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1 for each positive), ``negative_id``, ``positive_score``
    and ``negative_score``.
    """
    rows = stored(prepare(vectors, scale), "embedding-rows")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = rows.where(is_anchor)
    blocks = -(-chosen.count() // ANCHORS_A_PASS)
    found = None
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if len(part):
            mined = stored(_mine(rows, part, width, positives, negatives, least_percent, most_percent), "hard-negatives")
            found = mined if found is None else found.unionByName(mined)
    return rows.sparkSession.createDataFrame([], _MINED) if found is None else found


_MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _mine(rows, part, width, positives, negatives, least_percent, most_percent) -> DataFrame:
    """All results of one block of anchors."""
    ids, labels = (part.column(name).to_numpy() for name in ("vec_id", "label"))
    matrix, all_scores = _matrix(part.column("vector").combine_chunks(), width), np.array([_MOST])
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = _search(rows, Anchors(ids, labels, matrix, [-all_scores] * len(ids), [all_scores] * len(ids), True, positives))
    best = stored(best.withColumn("place", first).where(F.col("place") <= positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    held = best.select("anchor_id", "positive_score").toArrow()
    anchors, scores = held["anchor_id"].to_numpy(), held["positive_score"].to_numpy()
    own = [np.unique(scores[anchors == i]) for i in ids]
    own = [x[x >= 0].astype(object) for x in own]
    lows = [(-(-x * least_percent // 100)).astype(np.int64) for x in own]
    highs = [(x * most_percent // 100).astype(np.int64) for x in own]
    near = _search(rows, Anchors(ids, labels, matrix, lows, highs, False, negatives))
    # Each side has a few rows for an anchor and a task.
    score, positive = (F.col(name).cast("decimal(20,0)") for name in ("score", "positive_score"))
    pairs = near.join(best, "anchor_id").where(
        (score * 100 >= positive * least_percent) & (score * 100 <= positive * most_percent))
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", place).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
