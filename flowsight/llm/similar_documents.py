"""Near-duplicate documents by an exact set-similarity join on word shingles.

The join treats small and large sets differently. A small set enumerates its subsets of exactly the size that a
similar partner must share, so partners meet in a common subset. A large set is found by inverted lists over
its rarest shingles. The boundary between them is where the counted cost of both is lowest.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.llm import words as W
from flowsight.llm.components import connected_components, contract
from flowsight.llm.key_filter import KeyFilter
from flowsight.llm.storage import join_groups, shared, stored

#: Largest size up to which subsets are considered, and the cost of an inverted-list entry in subset entries.
SMALLEST_LISTS, LIST_COST = 40, 3
#: Shingles, most frequent first, that are put last in the order of rarity. Others count as equally rare.
FREQUENT = 1_000_000
#: Shingles among which frequent ones are first looked for.
STRETCH = 3_000_000
#: Fewest bits of a set's sketch; large sets have more.
SKETCH_BITS = 1024
#: Sets that share a key from which on it counts as crowded.
CROWDED = 16
#: Rounds in which lists are compared with one leader each before all open pairs are, and the share of open pairs
#: that a round must leave behind for another one to be worth it.
LEADER_ROUNDS, LEADER_GAIN = 5, 0.2


def overlap(n: int, m: int, percent: int) -> int:
    """Shingles that sets of ``n`` and ``m`` must share to be ``percent`` % similar."""
    return -(-percent * (n + m) // (100 + percent))


def prefix_length(n: int, percent: int) -> int:
    """Rarest shingles of a set of ``n`` of which every similar set holds at least one."""
    return n - -(-percent * n // 100) + 1


def subset_sizes(n: int, boundary: int, percent: int) -> tuple[int, ...]:
    """Overlaps that partners of up to ``boundary`` shingles need with a set of ``n``."""
    partners = range(-(-percent * n // 100), min(boundary, 100 * n // percent) + 1)
    return tuple(sorted({overlap(n, m, percent) for m in partners}))


def choose_boundary(sizes: dict[int, int], percent: int) -> int:
    """The set size up to which enumerating subsets costs less than scanning lists."""
    def cost(boundary: int) -> float:
        total = 0
        for n, sets in sizes.items():
            if n <= boundary:
                total += sets * sum(comb(n, s) for s in subset_sizes(n, boundary, percent))
            if n > boundary or 100 * n >= percent * (boundary + 1):
                total += sets * prefix_length(n, percent) * LIST_COST
        return total
    return min(range(SMALLEST_LISTS + 1), key=cost)


def _sets(batches, size: int):
    """For each run of texts: ids, the sorted distinct shingles of every text, and the text's two checksums."""
    for batch in batches:
        at = 0
        for part in W.slices(batch.column("text")):
            hashes, firsts = W.shingles(W.split_words(part), size)
            sets = [np.unique(hashes[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
            sums = [(int(s.sum()), int(W.mix(s).sum())) if len(s) else (0, 0) for s in sets]
            yield batch.column("doc_id").slice(at, len(part)), sets, np.array(sums, np.uint64).reshape(-1, 2)
            at += len(part)


def _signed(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _describe(size: int):
    """Rows of documents (id, set size, checksums) and of shingles that several texts of a stretch share."""
    names = ["doc_id", "n_shingles", "low", "high", "docs"]

    def often(sets):
        runs, docs = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
        runs, docs = runs[docs >= 3], docs[docs >= 3]
        none = pa.nulls(len(runs), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, _signed(runs), none, pa.array(docs)], names)

    def run(batches):
        held = []
        for ids, sets, sums in _sets(batches, size):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()), _signed(sums[:, 0]), _signed(sums[:, 1]),
                 pa.nulls(len(sets), pa.int64())], names)
            held += sets
            if sum(map(len, held)) > STRETCH:
                yield often(held)
                held = []
        yield often(held)
    return run


class Signer:
    """Gives each set the keys under which similar sets meet.

    A list key is one of the set's rarest shingles. Any order of rarity that all sets share gives whole results;
    ``frequent`` shingles come last in it, before them those that pass a filter of ``crowded`` keys.
    """

    def __init__(self, percent: int, boundary: int, frequent: np.ndarray, crowded: tuple[KeyFilter, ...] = ()):
        self.percent, self.boundary, self.crowded = percent, boundary, crowded
        self.frequent = W.Lookup(frequent)
        self.rank = np.empty(len(self.frequent.keys), np.int64)
        self.rank[np.searchsorted(self.frequent.keys, frequent)] = np.arange(len(frequent), 0, -1) + 8

    def keys(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Keys of a set, the reach of each, and how many of its shingles are known to be in other sets.

        A pair must be compared only in the list of the rarest shingle that both sets hold. The later a shingle comes
        in a set, the fewer are left to share; its reach is the largest partner for which they suffice.
        """
        n = len(grams)
        order = np.zeros(n, np.int64)
        for filter_ in self.crowded:
            order += filter_.passes(grams)
        at, key = self.frequent.find(grams)
        order[at] = self.rank[key]
        found, reach, largest = [], [], 100 * n // self.percent
        if n <= self.boundary:
            spread = W.mix(grams + np.uint64(1))
            for size in subset_sizes(n, self.boundary, self.percent):
                left_out = np.array(list(combinations(range(n), n - size)), np.int64).reshape(comb(n, size), n - size)
                found.append(W.mix(spread.sum() - spread[left_out].sum(axis=1, dtype=np.uint64) + np.uint64(size)))
                reach.append(np.full(len(left_out), largest))
        if n > self.boundary or 100 * n >= self.percent * (self.boundary + 1):
            length = prefix_length(n, self.percent)
            found.append(grams[np.argsort(order, kind="stable")[:length]])
            left = n - np.arange(length)
            reach.append(np.minimum(left * (100 + self.percent) // self.percent - n, largest))
        return np.concatenate(found), np.concatenate(reach), int((order > 0).sum())


def _sketch(grams: np.ndarray) -> np.ndarray:
    """For each bit, whether the set holds an odd number of shingles that fall on it."""
    bits = max(SKETCH_BITS, 1 << (len(grams) // 2).bit_length())
    odd = np.bincount((grams >> np.uint64(20) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sign(size: int, signer, known=None):
    """Rows (key, reach, checksums, set size, frequent shingles) of every distinct set of a task.

    With a filter of ``known`` keys only those that pass are given, and a row with the sketch of each set.
    """
    def run(batches):
        seen = set()
        names = ["key", "reach", "low", "high", "n", "common", "sketch"]
        for _, sets, sums in _sets(batches, size):
            keys, reaches, rows, sketches = [], [], [], []
            for s, (low, high) in zip(sets, sums.tolist()):
                if not len(s) or (low, high) in seen:
                    continue
                seen.add((low, high))
                own, reach, common = signer().keys(s)
                if known is not None:
                    passed = known().passes(own)
                    own, reach = own[passed], reach[passed]
                    if len(own):
                        sketches.append((low, high, _sketch(s)))
                keys.append(own)
                reaches.append(reach)
                rows.append((low, high, len(s), common, len(own)))
            if not keys:
                continue
            table = np.array(rows, np.uint64)
            table = np.repeat(table[:, :4], table[:, 4].astype(np.int64), axis=0)
            columns = [np.concatenate(keys), np.concatenate(reaches), *table.T]
            yield pa.RecordBatch.from_arrays([*[_signed(c.copy()) for c in columns],
                                              pa.nulls(len(table), pa.list_(pa.int64()))], names)
            if sketches:
                none = pa.nulls(len(sketches), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [none, none, _signed([x[0] for x in sketches]), _signed([x[1] for x in sketches]), none, none,
                     _lists([x[2] for x in sketches])], names)
    return run


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    firsts = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(firsts), pa.array(np.concatenate(arrays).view(np.int64)))


def _whole_sets(size: int, wanted):
    """Rows (checksums, set) of the documents whose ids pass a filter."""
    def run(batches):
        for batch in batches:
            ids = np.asarray(batch.column("doc_id").fill_null(0)).view(np.uint64)
            chosen = batch.filter(pa.array(wanted().passes(W.mix(ids))))
            for _, sets, sums in _sets([chosen], size):
                yield pa.RecordBatch.from_arrays([_signed(sums[:, 0]), _signed(sums[:, 1]), _lists(sets)],
                                                 ["low", "high", "grams"])
    return run


_SIGNED = "key bigint, reach bigint, low bigint, high bigint, n bigint, common bigint, sketch array<bigint>"


def _node_column(documents: DataFrame) -> Column:
    """One number per distinct set, from both checksums; a seed is taken for which no two sets share it."""
    for seed in range(100):
        node = F.xxhash64(F.lit(seed), "low", "high")
        mixed = documents.groupBy(node.alias("node")).agg(
            F.min(F.struct("low", "high")).alias("a"), F.max(F.struct("low", "high")).alias("b")).where("a != b")
        if mixed.isEmpty():
            return node
    raise RuntimeError("no seed gives every set a number of its own")


def _frequent(rows: DataFrame) -> np.ndarray:
    counted = rows.where("docs is not null").groupBy("low").agg(F.sum("docs").alias("docs"))
    top = counted.orderBy(F.desc("docs"), "low").limit(FREQUENT).toPandas()
    return top["low"].to_numpy(np.int64).view(np.uint64)


class Verifier:
    """Tells which candidate pairs are similar; only sets that may be are gathered from the documents."""

    def __init__(self, texts: DataFrame, words: int, percent: int, documents: DataFrame, node: Column, sketches: DataFrame):
        self.texts, self.words, self.percent, self.node, self.sketches = texts, words, percent, node, sketches
        self.holders = stored(documents.groupBy(node.alias("node")).agg(F.min("doc_id").alias("doc_id")), "set-holders")

    def _overlap(self, n: Column, m: Column) -> Column:
        return F.ceil(self.percent * (n + m) / (100 + self.percent))

    def _possible(self, pairs: DataFrame) -> DataFrame:
        """Pairs whose sketches differ in no more bits than similar sets differ in shingles."""
        left = self.sketches.select(F.col("node").alias("a"), F.col("sketch").alias("left"))
        right = self.sketches.select(F.col("node").alias("b"), F.col("sketch").alias("right"))
        bits = F.aggregate(F.zip_with("left", "right", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
        most = F.col("n") + F.col("m") - 2 * self._overlap(F.col("n"), F.col("m"))
        return (pairs.join(left, "a").join(right, "b")
                .where((F.size("left") != F.size("right")) | (bits <= most)).select("a", "b"))

    def similar(self, pairs: DataFrame) -> DataFrame:
        """The pairs (``a`` and ``b`` of sizes ``n`` and ``m``) whose whole sets are similar enough."""
        pairs = stored(self._possible(pairs), "possible-pairs")
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        ids = nodes.join(self.holders, "node").select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"))
        keys = ids.mapInArrow(_mixed_ids, "key bigint")
        sets = stored(self.texts.mapInArrow(_whole_sets(self.words, shared(ids, KeyFilter(keys))),
                                            "low bigint, high bigint, grams array<bigint>")
                      .select(self.node.alias("node"), "grams").join(nodes, "node", "left_semi").dropDuplicates(["node"]), "sets")
        left = sets.select(F.col("node").alias("a"), F.col("grams").alias("left"))
        right = sets.select(F.col("node").alias("b"), F.col("grams").alias("right"))
        both = F.size(F.array_intersect("left", "right"))
        return stored(pairs.join(left, "a").join(right, "b")
                      .where(both >= self._overlap(F.size("left"), F.size("right"))).select("a", "b"), "links")


def _mixed_ids(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([_signed(W.mix(np.asarray(batch.column(0)).view(np.uint64)))], ["key"])


def _links(lists: DataFrame, verifier: Verifier) -> DataFrame:
    """Enough links to join every two similar sets through some chain; ``lists`` has a row for each set and key.

    A list is first compared with a leader, the set with the most frequent shingles, as near copies of one text
    mostly are similar to the most typical of them. Lists whose sets are joined by now are done, and so are lists of
    two. Later rounds take other leaders. All open pairs are compared once they are few, or leaders no longer close many.
    """
    percent = verifier.percent
    lists = lists.withColumn("component", F.col("node"))
    # The smaller set of a pair must reach the larger one, so it reaches beyond its own size.
    reaching = F.count_if(F.col("reach") >= F.col("n")).cast("double")
    links, before = None, float("inf")
    for turn in range(LEADER_ROUNDS + 1):
        per_component = lists.groupBy("key", "component").agg(F.count("*").cast("double").alias("sets"), reaching.alias("reaching"))
        open_keys = per_component.groupBy("key").agg(
            F.sum("sets").alias("all"), (F.sum("sets") * F.sum("reaching") - F.sum(F.col("sets") * F.col("reaching"))).alias("pairs"))
        open_keys = stored(open_keys.where((F.col("pairs") > 0) & (F.col("all") > (2 if turn else 1))), "open-keys")
        rows, pairs = open_keys.agg(F.count("*"), F.sum("pairs")).first()
        if not rows:
            break
        lists = stored(lists.join(open_keys.select("key"), "key"), "open-lists")
        last = turn == LEADER_ROUNDS or pairs > (1 - LEADER_GAIN) * before or pairs <= lists.count()
        before = pairs
        member = F.struct("node", "n", "reach", "component")
        if last:
            other = lists.where("reach >= n").select("key", member.alias("other"))
            fits = ((F.struct("other.n", "other.node") < F.struct("n", "node"))
                    & (F.col("n") <= F.col("other.reach")) & (F.col("other.n") <= F.col("reach")))
        else:
            # Later leaders differ from list to list, so a set meets as many of them as it has lists.
            draw = (-F.col("common")).cast("bigint") if turn == 0 else F.xxhash64(F.lit(turn), "node", "key")
            other = lists.groupBy("key").agg(F.min(F.struct((F.col("reach") < F.col("n")).alias("short"), draw.alias("draw"),
                                                            member.alias("set"))).alias("best")).select("key", F.col("best.set").alias("other"))
            fits = 100 * F.least("n", "other.n") >= percent * F.greatest("n", "other.n")
        met = lists.join(other, (lists["key"] == other["key"]) & (F.col("component") != F.col("other.component")) & fits)
        first = F.col("node") < F.col("other.node")
        met = met.select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b"),
                         F.when(first, F.col("n")).otherwise(F.col("other.n")).alias("n"),
                         F.when(first, F.col("other.n")).otherwise(F.col("n")).alias("m")).distinct()
        found = verifier.similar(met)
        links = found if links is None else links.unionByName(found)
        if last:
            break
        # One contraction joins most sets of a component, which is enough to tell what need not be compared.
        links = contract(links)
        joined = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        # Lists of two are done, as their only pair was compared.
        lists = lists.drop("component").join(open_keys.where(F.col("all") > 2).select("key"), "key").join(joined, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
    return links


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by chains of near-duplicates.

    A document's set holds its distinct runs of ``words`` words (all its words as one, if fewer); words are split
    at white space and A-Z count as lower-case. Two documents are linked when their sets share at least
    ``percent`` % of their union. Null and empty texts, or such without words, are linked with nothing.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that
    can be reached by links, the document's own included.
    """
    texts = docs.select("doc_id", "text")
    described = stored(texts.mapInArrow(_describe(words), "doc_id bigint, n_shingles bigint, low bigint, high bigint, "
                                                          "docs bigint"), "document-sets")
    documents = described.where("docs is null")
    node = _node_column(documents)
    small = documents.where(F.col("n_shingles").between(1, SMALLEST_LISTS)).groupBy("n_shingles").count().collect()
    boundary = choose_boundary({r[0]: r[1] for r in small}, percent)
    frequent = _frequent(described)

    def shared_keys(signer) -> DataFrame:
        keyed = texts.mapInArrow(_sign(words, signer), _SIGNED).select("key", node.alias("node"))
        keys = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("sets"))
        return stored(keys.where("a != b").select("key", "sets"), "shared-keys")

    # Keys that turn out to be shared give way to rarer shingles, and only what is shared after that makes lists.
    first = shared_keys(shared(docs, Signer(percent, boundary, frequent)))
    crowded = (KeyFilter(first), KeyFilter(first.where(F.col("sets") >= CROWDED)))
    signer = shared(docs, Signer(percent, boundary, frequent, crowded))
    lists = shared_keys(signer)
    signed = stored(texts.mapInArrow(_sign(words, signer, shared(docs, KeyFilter(lists))), _SIGNED)
                    .select("key", "reach", node.alias("node"), "n", "common", "sketch"), "signed-sets")
    sketches = stored(signed.where("sketch is not null").select("node", "sketch").dropDuplicates(["node"]), "sketches")
    members = signed.where("sketch is null").groupBy("key", "node").agg(*[F.max(c).alias(c) for c in ("n", "common", "reach")])
    links = _links(stored(members, "lists"), Verifier(texts, words, percent, documents, node, sketches))

    rows = documents.select("doc_id", "n_shingles", node.alias("node"))
    if links is None:
        rows = rows.withColumn("class", F.col("node"))
    else:
        rows = rows.join(connected_components(links), "node", "left").withColumn("class", F.coalesce("component", "node"))
    rows = stored(rows.select("doc_id", "n_shingles", "class"), "document-classes")
    first = stored(rows.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("documents")), "component-ids")
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return join_groups(rows.where("n_shingles > 0"), first, ["class"], "documents").select("doc_id", "n_shingles", "component_id").unionByName(alone)


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One document of every group of near-duplicates, with all its columns; documents without words all stay.

    Rows that are equal in id and text are copies too. Ids may be null or repeated.
    """
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"))
    groups = similar_documents(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"), **options)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    return rows.join(kept, "row").dropDuplicates(["row"]).select("document.*")
