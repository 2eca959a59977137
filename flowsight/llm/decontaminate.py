"""Benchmark decontamination with spaced seeds: passages are found even where some of their words were replaced."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm import words as W
from flowsight.llm.storage import arrow_column, shared, stored

#: Word positions that must agree; the gaps may hold any words.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 3, 5, 8), (0, 1, 4, 5, 7))
#: Words of benchmark text that one pass over the documents looks for; a larger benchmark takes more passes.
BLOCK_WORDS = 4_000_000
#: All words of items shorter than this must agree.
INEXACT_FROM = 9

HITS = "array<struct<item_id:bigint,first_word:bigint,n_words:bigint,n_same:bigint>>"


def _seeds(hashes: np.ndarray, mask: tuple[int, ...], number: int) -> np.ndarray:
    """One hash for every place the mask fits, from the words under its fixed positions."""
    n = max(0, len(hashes) - mask[-1])
    total = np.full(n, number + 1, np.uint64)
    for i, offset in enumerate(mask):
        total += hashes[offset:offset + n] * np.uint64(2 * i + 3)
        total = W.mix(total)
    return total


class PassageIndex:
    """Seeds of a block of benchmark items, and the search for their passages in a column of texts."""

    def __init__(self, item_ids: list[int], texts: list[str], least_words: int, least_same: float):
        found = W.split_words(pa.array(texts, pa.string()))
        self.hashes, self.firsts = found.hashes, found.firsts
        self.item_ids = np.array(item_ids, dtype=np.int64)
        self.least_words, self.least_same = least_words, least_same
        owner = np.repeat(np.arange(len(texts)), np.diff(self.firsts))
        keys, places = [], []
        for number, mask in enumerate(MASKS):
            seeds = _seeds(self.hashes, mask, number)
            inside = np.flatnonzero(owner[:len(seeds)] == owner[mask[-1]:])
            keys.append(seeds[inside])
            places.append(inside)
        keys, places = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(keys, kind="stable")
        self.places, self.owner = places[order], owner
        self.lookup = W.Lookup(keys)
        self.ranges = np.append(np.searchsorted(keys[order], self.lookup.keys), len(keys))

    def _alignments(self, text: W.Words) -> np.ndarray:
        """Distinct (text, item, where the item would start among the words) that share a seed."""
        found = []
        for number, mask in enumerate(MASKS):
            at, key = self.lookup.find(_seeds(text.hashes, mask, number))
            count = self.ranges[key + 1] - self.ranges[key]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            place = self.places[np.repeat(self.ranges[key], count) + step]
            item = self.owner[place]
            doc = np.searchsorted(text.firsts, np.repeat(at, count), "right") - 1
            found.append(np.stack([doc, item, np.repeat(at, count) - place + self.firsts[item]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def _stretch(self, same: np.ndarray) -> tuple[int, int]:
        """The longest stretch in which at least the asked-for share of words agrees; (0, 0) if there is none."""
        # Rounding keeps a stretch that has exactly the share.
        sums = np.round(np.concatenate([[0], np.cumsum(same)]) - self.least_same * np.arange(len(same) + 1), 6)
        highest = np.maximum.accumulate(sums[::-1])  # from each place to the end, last place first
        ends = len(same) - np.searchsorted(highest, sums)
        first = int(np.argmax(ends - np.arange(len(sums))))
        return first, int(ends[first])

    def search(self, column: pa.Array) -> pa.Array:
        hits, counts = [], []
        for part in W.slices(column):
            text = W.split_words(part)
            per_text: dict[int, dict[int, tuple]] = {}
            for doc, item, start in self._alignments(text).tolist():
                hit = self._overlap(text, doc, item, start)
                best = per_text.setdefault(doc, {})
                if hit and hit[3] > best.get(hit[0], (0, 0, 0, 0))[3]:
                    best[hit[0]] = hit
            for doc in range(len(part)):
                own = sorted(per_text.get(doc, {}).values())
                hits += own
                counts.append(len(own))
        columns = np.array(hits, dtype=np.int64).reshape(-1, 4)
        struct = pa.StructArray.from_arrays([pa.array(columns[:, i]) for i in range(4)],
                                            ["item_id", "first_word", "n_words", "n_same"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), struct)

    def _overlap(self, text: W.Words, doc: int, item: int, start: int):
        """The agreeing stretch when ``item`` is laid over the text from word ``start``, if long enough."""
        own = self.hashes[self.firsts[item]:self.firsts[item + 1]]
        begun = int(text.firsts[doc])
        low, high = max(start, begun), min(start + len(own), int(text.firsts[doc + 1]))
        same = text.hashes[low:high] == own[low - start:high - start]
        least = min(self.least_words, len(own))
        if same.sum() < (least * self.least_same - 1e-6 if len(own) >= INEXACT_FROM else len(own)):
            return None
        first, end = self._stretch(same)
        if end - first < least:
            return None
        return int(self.item_ids[item]), low + first - begun, end - first, int(same[first:end].sum())


def _searches(docs: DataFrame, benchmark: DataFrame, text: str = "text", least_words: int = 13, least_same: float = 0.8,
              shortest: int = len(MASKS[0])):
    """A column of found passages for every block of the benchmark, and a function that ends its use.

    Only one block's index exists at a time. The function stores the rows that were made with the column, before it
    frees the index; with a single block it leaves them as they are.
    """
    items = benchmark.select("item_id", "text").where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    items = items.withColumn("words", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).where(
        F.col("words") >= shortest)
    blocks = math.ceil((items.agg(F.sum("words")).first()[0] or 0) / BLOCK_WORDS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        held = shared(docs, PassageIndex([r.item_id for r in rows], [r.text for r in rows], least_words, least_same))

        def close(found: DataFrame, held=held) -> DataFrame:
            if blocks == 1:
                return found
            found = stored(found, "benchmark-block")
            held.release()
            return found

        yield arrow_column(lambda column, held=held: held().search(column), HITS, text), close


def find_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Every benchmark passage that a document holds.

    Fixed masks ignore some word positions, so a passage is met as long as one mask falls between its
    replaced words. Around each meeting the item is laid over the document, and counts as found when a
    stretch of at least ``least_words`` words (or the whole item, if shorter) agrees in ``least_same`` of
    them; of items with fewer than nine words all must agree. Words are split at white space and A-Z count
    as lower-case. Items of fewer than ``shortest`` words, which are everyday phrases, null items and null
    texts are never found. Texts that share an ``item_id`` are one item, found once where most words agree.

    Returns a row for each document and item: ``doc_id``, ``item_id``, ``first_word`` in the document,
    ``n_words`` of the stretch and ``n_same``, those that agree.
    """
    rows = docs.limit(0).select("doc_id", F.explode(F.lit(None).cast(HITS)).alias("hit")).select("doc_id", "hit.*")
    for number, (column, close) in enumerate(_searches(docs, benchmark, **options)):
        found = close(docs.select("doc_id", F.explode(column).alias("hit")).select("doc_id", "hit.*"))
        rows = rows.unionByName(found) if number else found
    return rows


def without_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    for column, close in _searches(docs, benchmark, **options):
        docs = close(docs.where(F.size(F.coalesce(column, F.array().cast(HITS))) == 0))
    return docs
