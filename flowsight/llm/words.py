"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy over the raw UTF-8 bytes.

A batch is cut into words without creating a Python object for each: a table says which bytes belong to
words, and a polynomial rolling sum over the bytes gives every word's hash. Upper-case A-Z count as
lower-case; all other characters count as they are. Null texts have no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 20
_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15 | 1
_BACK = pow(_STEP, -1, 1 << 64)


def _table(codes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(codes)] = False
    return table


#: Words between white space (space, tab to carriage return).
SPACED = _table([0x20, *range(0x09, 0x0E)])
#: Words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that near inputs give far outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_BYTES = _byte_values()
class _Powers:
    """Powers of the two hash factors, made anew in each process instead of being sent there."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def __reduce__(self):
        return _Powers, ()

    def tables(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < length + 1:
            self.up, self.down = (np.multiply.accumulate(np.concatenate(
                [np.ones(1, np.uint64), np.full(max(length, _BLOCK), factor & _MASK, np.uint64)])) for factor in (_STEP, _BACK))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """Words of a batch in order: hashes, byte ranges in ``data``, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    data: np.ndarray

    def text(self, word: int) -> str:
        return self.data[self.starts[word]:self.ends[word]].tobytes().decode("utf-8", "replace")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(column: pa.Array, letters: np.ndarray = SPACED) -> Words:
    """Cut every text of ``column`` into words made of the bytes that ``letters`` marks."""
    data, offsets = text_bytes(column)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        end = _block_end(data, offsets, at, letters)
        block = data[at:end]
        inside = letters[block]
        edges = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")] - at
        before = np.concatenate([[False], inside[:-1]])
        before[edges] = False
        after = np.concatenate([inside[1:], [False]])
        after[edges - 1] = False
        first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        up, down = _POWERS.tables(len(block))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[block] * up[:len(block)])])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = end
    if not hashes:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), data)
    begun = np.concatenate(starts)
    return Words(np.concatenate(hashes), begun, np.concatenate(ends), np.searchsorted(begun, offsets), data)


def _block_end(data: np.ndarray, offsets: np.ndarray, at: int, letters: np.ndarray) -> int:
    """End of a block of about a million bytes that cuts no word."""
    end = at + _BLOCK
    while end < len(data):
        gaps = np.flatnonzero(~letters[data[end - _BLOCK:end]])
        edge = offsets[np.searchsorted(offsets, end, "right") - 1]
        cut = max(edge, end - _BLOCK + gaps[-1] + 1 if len(gaps) else 0)
        if cut > at:
            return int(cut)
        end += _BLOCK
    return len(data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs start.

    A text with fewer words counts as one run of all its words; a text without words has none.
    """
    w, firsts = words.hashes, words.firsts
    counts = np.diff(firsts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_firsts = np.concatenate([[0], np.cumsum(runs)])
    if not len(w):
        return np.empty(0, np.uint64), out_firsts
    padded = np.concatenate([w, np.zeros(size, np.uint64)])
    left = np.repeat(firsts[1:], counts) - np.arange(len(w))  # words from here to the text's end
    total = np.zeros(len(w), np.uint64)
    for i in range(size):
        factor = np.uint64(pow(_STEP, 2 * i + 3, 1 << 64))
        total += np.where(left > i, padded[i:i + len(w)], np.uint64(i + 1)) * factor
    keep = left >= size
    short = firsts[:-1][(counts > 0) & (counts < size)]
    keep[short] = True
    return mix(total[keep]), out_firsts


class Lookup:
    """Finds which of many hashes are among a sorted set of keys, with a bit table in front of the search."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(np.asarray(keys, dtype=np.uint64))
        self.shift = np.uint64(64 - min(26, max(12, int(len(self.keys)).bit_length() + 4)))
        self.table = np.zeros(1 << int(64 - self.shift), dtype=bool)
        self.table[(self.keys >> self.shift).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a key, and each one's index among ``keys``."""
        if not len(self.keys):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        maybe = np.flatnonzero(self.table[(hashes >> self.shift).astype(np.int64)])
        index = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        same = self.keys[index] == hashes[maybe]
        return maybe[same], index[same]


def word_hashes(texts: list[str], letters: np.ndarray = SPACED) -> np.ndarray:
    """Hashes of all words of ``texts``, in order."""
    return split_words(pa.array(texts, pa.string()), letters).hashes


def slices(column: pa.Array, limit: int = 4 << 20):
    """Cut a column into runs of texts of about ``limit`` bytes, to bound the memory of one step."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield column.slice(at, end - at)
        at = end
