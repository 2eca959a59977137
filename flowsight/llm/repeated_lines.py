"""Removal of runs of lines that stood elsewhere before, found by winnowing.

From every line on, and back from every line, the fewest lines that reach the asked-for number of words form a
window. Every line of a run of that many words lies in a window that does not leave the run, so windows cover
repeated runs up to both ends. Each window's smallest line hash is its fingerprint, so two texts that share a
window share a fingerprint. Only where fingerprints meet are whole windows compared, and all but the first
occurrence of a window is deleted.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm import words as W
from flowsight.llm.key_filter import KeyFilter
from flowsight.llm.storage import shared, stored

_LINES = np.ones(256, dtype=bool)
_LINES[[0x0A, 0x0D]] = False
_LINE_END = re.compile("(\r\n|\r|\n)")
_SPACE = " \t\n\v\f\r"


def _windows(part: pa.Array, least_words: int):
    """For each window of a column: text, first and last line, fingerprint, its place and the hash of all lines.

    Lines are numbered without those that have no words, within their text; places count through the whole column.
    """
    lines = W.split_words(part, _LINES)
    starts = W.split_words(part).starts
    filled = np.searchsorted(starts, lines.ends) > np.searchsorted(starts, lines.starts)
    lines = W.Words(lines.hashes[filled], lines.starts[filled], lines.ends[filled],
                    np.concatenate([[0], np.cumsum(filled)])[lines.firsts], lines.data)
    words = np.concatenate([[0], np.searchsorted(starts, lines.ends)])
    owner = np.repeat(np.arange(len(part)), np.diff(lines.firsts))
    end = np.searchsorted(words, words[:-1] + least_words)  # one past the last line
    first = np.flatnonzero(end <= lines.firsts[1:][owner])
    # Windows that end with a line, without those that are the shortest from their first line on as well.
    begin = np.searchsorted(words, words[1:] - least_words, "right") - 1
    back = np.flatnonzero(begin >= lines.firsts[:-1][owner])
    back = back[end[begin[back]] != back + 1]
    first, end = np.concatenate([first, begin[back]]), np.concatenate([end[first], back + 1])
    length = end - first
    least, place, whole = lines.hashes[first].copy(), first.copy(), W.mix(lines.hashes[first])
    open_, step = np.flatnonzero(length > 1), 1
    while len(open_):
        line = lines.hashes[first[open_] + step]
        lower = line < least[open_]
        least[open_[lower]], place[open_[lower]] = line[lower], first[open_[lower]] + step
        whole[open_] = W.mix(whole[open_] * np.uint64(3) + line)
        step += 1
        open_ = open_[length[open_] > step]
    text = owner[first]
    return text, first - lines.firsts[text], end - 1 - lines.firsts[text], least, place, whole


def _fingerprints(least_words: int):
    """Every fingerprint with the number of its places in the texts of a slice."""
    def run(batches):
        for batch in batches:
            for part in W.slices(batch.column("text")):
                _, _, _, least, place, _ = _windows(part, least_words)
                # Neighbouring windows mostly choose the same line, which counts once.
                _, fresh = np.unique(place, return_index=True)
                keys, count = np.unique(least[fresh], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(count)], ["key", "places"])
    return run


def _met_windows(least_words: int, met):
    """The windows whose fingerprint has other places as well."""
    def run(batches):
        for batch in batches:
            at = 0
            for part in W.slices(batch.column("text")):
                text, first, last, least, _, whole = _windows(part, least_words)
                kept = np.flatnonzero(met().passes(least))
                rows = pa.array(text[kept] + at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole[kept].view(np.int64)), batch.column("doc_id").take(rows),
                     batch.column("row").take(rows), pa.array(first[kept]), pa.array(last[kept])],
                    ["window", "doc_id", "row", "first", "last"])
                at += len(part)
    return run


def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Texts without the lines of their runs; other lines, those without words too, keep their text and their ends."""
    out = []
    for text, own in zip(texts.to_pylist(), runs.to_pylist()):
        if not own:
            out.append(text)
            continue
        parts = _LINE_END.split(text)
        lines, ends = parts[::2], ["", *parts[1::2]]
        filled = [bool(line.strip(_SPACE)) for line in lines]
        number = np.cumsum(filled) - 1
        gone = np.zeros(len(lines) + 1, np.int64)
        for run in own:
            gone[run["first"]] += 1
            gone[run["last"] + 1] -= 1
        gone = np.cumsum(gone) > 0
        stay = [i for i, n in enumerate(number) if not (filled[i] and gone[n])]
        out.append("".join(lines[i] if i == stay[0] else ends[i] + lines[i] for i in stay))
    return pa.array(out, pa.string())


def drop_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Delete runs of lines of at least ``least_words`` words that also stand earlier, and keep the first ones.

    Earlier means in a document with a smaller ``doc_id`` (null is smallest) or further up in the same one.
    Lines are equal when their characters are, with A-Z taken as lower-case; lines without words are passed over. Shorter
    repeats stay. Rows equal in id and text count as one document. Null and empty texts are returned as they are.

    Returns one row per document: ``doc_id``, ``text`` without the repeated runs, ``removed_lines``, and
    ``removed``, the runs' first and last lines, numbered from 0 without lines that have no words.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    places = rows.select("text").mapInArrow(_fingerprints(least_words), "key bigint, places bigint")
    met = stored(places.groupBy("key").agg(F.sum("places").alias("places")).where("places > 1").select("key"),
                 "line-fingerprints")
    windows = stored(rows.mapInArrow(_met_windows(least_words, shared(docs, KeyFilter(met))),
                                     "window bigint, doc_id bigint, row bigint, first bigint, last bigint"), "line-windows")
    earliest = windows.groupBy("window").agg(
        F.min(F.struct("doc_id", "row", "first", "last")).alias("kept"), F.count("*").alias("places"))
    later = windows.join(earliest.where("places > 1"), "window").where(
        (F.col("row") != F.col("kept.row")) | (F.col("first") > F.col("kept.first")))
    # A text that repeats a window over and over keeps all lines of its first occurrence.
    begin = F.when(F.col("row") == F.col("kept.row"), F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    runs = later.select("row", F.struct(begin.alias("first"), "last").alias("run")).groupBy("row").agg(
        F.collect_set("run").alias("runs"))
    removed = runs.select("row", _merge_runs("runs").alias("removed"))

    def clean(texts: pa.Array, own: pa.Array) -> pa.Array:
        return _without(texts, own)

    return rows.join(removed, "row", "left").select(
        "doc_id", F.arrow_udf(clean, "string")("text", "removed").alias("text"),
        F.coalesce(F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1),
                   F.lit(0)).alias("removed_lines"), "removed")


def _merge_runs(runs: str):
    """Overlapping and adjoining runs of one document as one each."""
    def merge(column: pa.Array) -> pa.Array:
        out = []
        for own in column.to_pylist():
            joined: list[dict] = []
            for run in sorted(own, key=lambda r: (r["first"], r["last"])):
                if joined and run["first"] <= joined[-1]["last"] + 1:
                    joined[-1]["last"] = max(joined[-1]["last"], run["last"])
                else:
                    joined.append(dict(run))
            out.append(joined)
        return pa.array(out, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))

    return F.arrow_udf(merge, "array<struct<first:bigint,last:bigint>>")(runs)
