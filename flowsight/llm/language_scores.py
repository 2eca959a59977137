"""Data selection by cross-entropy difference between a target and a background language model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm import words as W
from flowsight.llm.key_filter import KeyFilter
from flowsight.llm.storage import join_groups, shared, stored

#: Words and word pairs seen less often count as unknown.
LEAST_COUNT = 2
#: Words and pairs with at least these shares of all words are looked up in memory, all others by a join.
FREQUENT_WORD, FREQUENT_PAIR = 1e-5, 1e-6
#: Weight of a word's own frequency when it follows a known word, in observed pairs.
SMOOTHING = 20.0
#: Distinct terms that a task gathers before it hands them on.
_HELD = 2_000_000
_MODELS = ("background", "target")
_VALUES = [*_MODELS, *(f"before_{model}" for model in _MODELS)]


def _terms(text: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, then of all neighbouring pairs within texts, and the place of each one's last word."""
    second = np.ones(len(text.hashes), dtype=bool)
    second[text.firsts[:-1][np.diff(text.firsts) > 0]] = False
    second = np.flatnonzero(second)
    pairs = W.mix(text.hashes[second - 1] * np.uint64(3) + text.hashes[second])
    return np.concatenate([text.hashes, pairs]), np.concatenate([np.arange(len(text.hashes)), second])


def _merged(parts):
    """Each term once, with its last word and its counts in all documents and in target documents."""
    keys, words, *counts = (np.concatenate(x) for x in zip(*parts))
    keys, first, group = np.unique(keys, return_index=True, return_inverse=True)
    return keys, words[first], *(np.bincount(group, count).astype(np.int64) for count in counts)


def _count_terms(batches):
    """Counts of terms, summed over many texts before they are given; term 0 counts all words."""
    def rows(parts):
        keys, words, everywhere, target = _merged(parts)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(words.view(np.int64)),
                                           pa.array(everywhere), pa.array(target)], ["term", "word", *_MODELS])

    held, size = [], 0
    for batch in batches:
        flags, at = np.asarray(batch.column("is_target").fill_null(False).cast(pa.int8())), 0
        for part in W.slices(batch.column("text")):
            text = W.split_words(part)
            keys, last = _terms(text)
            wanted = np.repeat(flags[at:at + len(part)], np.diff(text.firsts)).astype(np.int64)
            zero = np.zeros(1, np.uint64)
            held += [_merged([(keys, text.hashes[last], np.ones(len(keys), np.int64), wanted[last])]),
                     (zero, zero, np.array([len(wanted)]), np.array([wanted.sum()]))]
            size += len(held[-2][0])
            at += len(part)
            if size > _HELD:
                held = [_merged(held)]
                size = len(held[0][0])
                if size > _HELD // 2:
                    yield rows(held)
                    held, size = [], 0
    if held:
        yield rows(held)


class Scorer:
    """Adds up the losses of frequent terms and gives the other ones, which a join looks up."""

    def __init__(self, frequent: pa.Table, rare: KeyFilter, unknown: list[float]):
        keys = frequent["term"].to_numpy().view(np.uint64)
        self.frequent, self.rare, self.unknown = W.Lookup(keys), rare, unknown
        self.values = np.stack([frequent[name].to_numpy() for name in _VALUES], axis=1)[np.argsort(keys)]

    def rows(self, batch: pa.RecordBatch):
        """A row with the sums of each text, and one for each of its distinct terms that are still to be looked up."""
        at = 0
        for part in W.slices(batch.column("text")):
            text = W.split_words(part)
            keys, last = _terms(text)
            owner = np.repeat(np.arange(len(part)), np.diff(text.firsts))[last]
            # Words that another one follows; pairs have no part in this.
            before = np.zeros(len(keys), np.int64)
            before[last[len(text.hashes):] - 1] = 1
            n_words = np.diff(text.firsts)
            found, key = self.frequent.find(keys)
            sums = [n_words * self.unknown[i] + np.bincount(
                owner[found], self.values[key, i] + before[found] * self.values[key, i + 2], len(part)) for i in (0, 1)]
            ids, row = batch.column("doc_id").slice(at, len(part)), batch.column("row").slice(at, len(part))
            none = pa.array(np.zeros(len(part), np.int64))
            # No term equals a text's own hash, which spreads these rows over the tasks of the join.
            yield self._batch(row, row, none, none, ids, pa.array(n_words.astype(np.int64)), *map(pa.array, sums))

            other = np.ones(len(keys), dtype=bool)
            other[found] = False
            other = np.flatnonzero(other)
            other = other[self.rare.passes(keys[other])]
            _, first, group = np.unique(W.mix(keys[other] + W.mix(owner[other].astype(np.uint64))),
                                        return_index=True, return_inverse=True)
            count, follow = np.bincount(group), np.bincount(group, before[other]).astype(np.int64)
            first = other[first]
            yield self._batch(row.take(pa.array(owner[first])), pa.array(keys[first].view(np.int64)),
                              pa.array(count.astype(np.int64)), pa.array(follow), pa.nulls(len(first), pa.int64()),
                              pa.nulls(len(first), pa.int64()), *[pa.nulls(len(first), pa.float64())] * 2)
            at += len(part)

    @staticmethod
    def _batch(*columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(columns), ["row", "term", "n", "n_before", "doc_id", "n_words",
                                                          "background_sum", "target_sum"])


def train_models(docs: DataFrame, target: DataFrame) -> tuple[DataFrame, Scorer]:
    """Count words and pairs over all documents and over those of the target, and turn counts into losses.

    A text's loss is a sum over its terms: each word's own loss, what it adds as the word before another, and what
    a known pair saves. The background's counts are scaled to the words of the target, so smoothing weighs the same
    in both. Returns the losses of terms that are not frequent, and the scorer that holds the frequent ones.
    """
    target = stored(target.where("doc_id is not null").select("doc_id").distinct(), "target-documents")
    texts = docs.select("doc_id", "text").join(target.withColumn("is_target", F.lit(True)), "doc_id", "left")
    counts = texts.select("text", "is_target").mapInArrow(
        _count_terms, "term bigint, word bigint, background bigint, target bigint")
    counts = stored(counts.groupBy("term").agg(F.min("word").alias("word"), *[F.sum(m).alias(m) for m in _MODELS])
                    .where((F.col("background") >= LEAST_COUNT) | (F.col("term") == 0)), "term-counts")
    words = counts.where("term = word and term != 0")
    total = counts.where("term = 0").select(*_MODELS).first() or (0, 0)
    kinds, *known = (x or 0 for x in words.agg(F.count("*"), *[F.sum(m) for m in _MODELS]).first())
    scale = dict(zip(_MODELS, (total[1] / max(total[0], 1), 1.0)))
    whole = total[1] + kinds + 1.0
    unknown = [float(-np.log(((total[i] - known[i]) * scale[m] + 1) / whole)) for i, m in enumerate(_MODELS)]

    def chance(model, count):
        return (F.col(count) * scale[model] + 1) / whole

    own = [(-F.log(chance(m, m)) - unknown[i]).alias(m) for i, m in enumerate(_MODELS)]
    before = [F.log1p(F.col(m) * scale[m] / SMOOTHING).alias(f"before_{m}") for m in _MODELS]
    frequent = F.col("background") >= F.lit(FREQUENT_WORD * total[0])
    word_losses = words.select("term", frequent.alias("frequent"), *own, *before)
    pairs = join_groups(counts.where("term != word"), words.select(
        "word", *[F.col(m).alias(f"word_{m}") for m in _MODELS]), ["word"], "word_background", FREQUENT_WORD)
    saved = [(-F.log1p(F.col(m) * scale[m] / (SMOOTHING * chance(m, f"word_{m}")))).alias(m) for m in _MODELS]
    frequent = F.col("background") >= F.lit(FREQUENT_PAIR * total[0])
    pair_losses = pairs.select("term", frequent.alias("frequent"), *saved, *[F.lit(0.0).alias(f"before_{m}") for m in _MODELS])
    losses = stored(word_losses.unionByName(pair_losses), "term-losses")
    rare = losses.where("not frequent").drop("frequent")
    return rare, Scorer(losses.where("frequent").toArrow(), KeyFilter(rare.select(F.col("term").alias("key"))), unknown)


def score_language(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score every document by how much better the target model predicts its words than the background model.

    ``target`` holds the ``doc_id`` of documents that are wanted. Both models share the vocabulary, which grows with
    the documents, and are smoothed alike. Words are split at white space and A-Z count as lower-case. Null and empty
    texts have no words and a difference of 0.

    Returns ``doc_id``, ``n_words``, the mean losses per word ``target_loss`` and ``background_loss``, and their
    ``difference``; the lower it is, the more a document resembles the target.
    """
    rare, scorer = train_models(docs, target)
    held = shared(docs, scorer)

    def run(batches):
        for batch in batches:
            yield from held().rows(batch)

    parts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(
        run, "row bigint, term bigint, n bigint, n_before bigint, doc_id bigint, n_words bigint, "
             "background_sum double, target_sum double")
    sums = [F.sum(F.coalesce(f"{m}_sum", F.lit(0.0)) + F.coalesce(
        F.col("n") * F.col(m) + F.col("n_before") * F.col(f"before_{m}"), F.lit(0.0))).alias(m) for m in _MODELS]
    # Rows equal in id and text are summed together and given as often as they came.
    texts = parts.join(rare, "term", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.count("n_words").alias("copies"), *sums)
    background, wanted = (F.col(m) / F.greatest(F.col("n_words") * F.col("copies"), F.lit(1)) for m in _MODELS)
    return texts.select("doc_id", "n_words", wanted.alias("target_loss"), background.alias("background_loss"),
                        (wanted - background).alias("difference"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
                        ).drop("col")
