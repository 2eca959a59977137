"""Groups spelling variants: words that differ by one letter, found with a bit-sliced position index."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.storage import lower_ascii, stored

_RUN = "[A-Za-zÀ-ÿ]+"
#: Letters that one index holds, about; it bounds the memory and the time of a task's step.
_INDEXED_LETTERS = 20_000
#: Words compared with an index at a time.
_ASKED = 512


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every maximal run of letters in every text, with A-Z lower-cased: ``doc_id`` and ``word``.

    Letters are A-Z, a-z and the characters from U+00C0 to U+00FF. Null and empty texts have none.
    """
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(_RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


class PositionIndex:
    """A bitset over a vocabulary for every letter at every position.

    ``letters`` has a row for each word, filled up with zeros. Bit ``i`` of a set stands for word ``i``. Only the
    bitsets of the positions in use are kept, so memory doesn't grow with the length of words.
    """

    def __init__(self, letters: np.ndarray, alphabet: int):
        self.letters, self.alphabet, self.held = letters, alphabet, {}

    def at(self, position: int) -> np.ndarray:
        """Bitsets of all letters at one position."""
        if position not in self.held:
            self.held.pop(position - 3, None)
            column = self.letters[:, position] if 0 <= position < self.letters.shape[1] else np.zeros(len(self.letters), int)
            self.held[position] = bitset(column == np.arange(1, self.alphabet + 1)[:, None])
        return self.held[position]

    def near(self, asked: np.ndarray, length: int, shared: int) -> tuple[np.ndarray, ...]:
        """Sets of words that each of ``asked``, all of ``length``, turns into by one replaced, added or left-out letter.

        The last set returned has the words that start with the same ``shared`` letters. All sets follow the asked
        words letter by letter: ``same`` has words without a difference so far, the others those with one, where
        ``longer`` and ``shorter`` words go on one position later or earlier.
        """
        self.held.clear()
        words = (len(self.letters) + 63) // 64
        same = np.full((len(asked), words), np.uint64(0xFFFFFFFFFFFFFFFF))
        replaced, longer, shorter = (np.zeros_like(same) for _ in range(3))
        start = same
        for i in range(length):
            letter = asked[:, i] - 1
            before, here, after = (self.at(i + shift)[letter] for shift in (-1, 0, 1))
            longer = (longer | same) & after
            shorter = (shorter & before) | same
            replaced = (replaced & here) | (same & ~here)
            same = same & here
            if i + 1 == shared:
                start = same
        return replaced, longer | same, shorter, start


def bitset(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit numbers."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    missing = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, missing)]).view(np.uint64)


def _lowest_bit(sets: np.ndarray) -> np.ndarray:
    """The smallest member of every set, none of which is empty."""
    part = np.argmax(sets != 0, axis=1)
    value = sets[np.arange(len(sets)), part]
    return part * 64 + np.bitwise_count((value & (~value + np.uint64(1))) - np.uint64(1))


def _near_words(block: pd.DataFrame) -> pd.DataFrame:
    """For every word of a block, how many of its indexed words are near, and the most frequent of these.

    Words of a block have ``size`` letters or one more. Pairs in which both words have one more are left to another
    block. A near pair shares its first or its last ``size // 2`` letters; blocks of endings skip pairs that also share
    their beginning, so each pair is found once.
    """
    size, by_start = int(block["size"].iloc[0]), bool(block["by_start"].iloc[0])
    # The best form comes first, so it is the lowest bit of a set.
    block = block.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words = block["word"].tolist()
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(w.ljust(size + 1, "\0") for w in words).encode("utf-32-le"), np.uint32)
    alphabet, letters = np.unique(np.append(codes, np.uint32(0)), return_inverse=True)
    letters = letters[:-1].reshape(len(words), size + 1)
    indexed = np.flatnonzero(block["indexed"].to_numpy())
    index, found = PositionIndex(letters[indexed], len(alphabet) - 1), []
    short, long = (bitset(lengths[indexed] == n) for n in (size, size + 1))
    for length in (size, size + 1):
        rows = np.flatnonzero(lengths == length)
        for part in (rows[i:i + _ASKED] for i in range(0, len(rows), _ASKED)):
            if not len(indexed):
                continue
            replaced, longer, shorter, start = index.near(letters[part], length, size // 2)
            near = (replaced & short) | (longer & long) if length == size else shorter & short
            near &= start if by_start else ~start
            some = np.flatnonzero(near.any(axis=1))
            found.append((part[some], indexed[_lowest_bit(near[some])], np.bitwise_count(near[some]).sum(axis=1)))
    word, form, n_near = (np.concatenate(x).astype(np.int64) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 3
    return pd.DataFrame({"word": block["word"].take(word).to_numpy(), "n_near": n_near,
                         "form": block["word"].take(form).to_numpy(), "form_n": block["n"].take(form).to_numpy()})


def near_words(words: DataFrame) -> DataFrame:
    """Number of near words, and the most frequent one, of every word that has any.

    ``words`` has distinct ``word`` and its count ``n``. Words with equal beginnings or endings are dealt to the same
    bucket, and buckets that became too large are cut: each part indexes its share of the words and asks for all.
    """
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length - 1, length)).alias("size")).where("size > 0")
    key = F.when(F.col("by_start"), F.left("word", F.floor(F.col("size") / 2).cast("int"))).otherwise(
        F.right("word", F.floor(F.col("size") / 2).cast("int")))
    rows = rows.withColumn("by_start", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn("key", key)
    sizes = stored(rows.groupBy("size", "by_start").count(), "spelling-sizes")
    # There are two rows for each length of a word.
    rows = rows.join(sizes, ["size", "by_start"]).withColumn(
        "bucket", F.pmod(F.xxhash64("key"), F.ceil(F.col("count") * F.col("size") / _INDEXED_LETTERS))).drop("count", "key")
    place = ["size", "by_start", "bucket"]
    parts = stored(rows.groupBy(place).agg(F.ceil(F.count("*") * F.col("size") / (4 * _INDEXED_LETTERS)).alias("parts")),
                   "spelling-buckets")
    rows = rows.join(parts, place).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("indexed", F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part")).drop("parts")
    found = rows.groupBy(*place, "part").applyInPandas(_near_words, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` leads to through its ``form``, as ``root``.

    Every round doubles the steps that are followed, so rounds grow with the logarithm of the longest chain.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def group_spellings(words: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Lead every word to the usual spelling it probably stands for.

    ``words`` has a ``word`` in every row, as often as it occurs; other columns are ignored. Words with fewer than
    ``least_letters`` letters or ``least_count`` occurrences, and null, take no part. Two words are near if one turns
    into the other by one added, left-out or replaced letter. The form of a word is its most frequent near word (of
    equally frequent ones, the first in code-point order), if that occurs at least ``times`` (more than 1) as often.

    Returns for each word ``word``, ``form`` (or null), ``root`` (where forms lead in the end; the word itself without
    one), its count ``n``, the number of near words ``n_near``, and the form's count ``form_n`` (or null).
    """
    if times <= 1:
        raise ValueError("times must be more than 1, or forms could lead in a circle")
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.where(F.col("n") >= least_count), "spelling-words")
    near = near_words(counts)
    usual = F.col("form_n") >= times * F.col("n")
    rows = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n"))
    rows = stored(rows, "spelling-forms")
    roots = follow_forms(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
