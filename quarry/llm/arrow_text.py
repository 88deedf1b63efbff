"""Texts of an Arrow batch as flat byte arrays, so that statistics need no loop over rows.

White space is the six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return; a word is a longest run of other characters. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def strings(array: pa.Array) -> list[str]:
    """The texts as Python strings, nulls as empty ones."""
    return pc.fill_null(array, "").to_pylist()


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that sums of them rarely meet."""
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(29))


class FlatTexts:
    """The bytes of many texts in one array, with word and line boundaries.

    ``between`` marks the bytes that separate words, white space by default; ``fold`` may map
    bytes to others first. Equal spans have equal hashes, in other instances too.
    """

    def __init__(self, texts: pa.Array, between: np.ndarray = WHITE,
                 fold: np.ndarray | None = None):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)
        bounds = bounds[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.bytes = (np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
                      if data is not None else np.zeros(0, np.uint8))
        self.bounds = bounds - bounds[0]
        self.n = len(texts)
        if fold is not None:
            self.bytes = fold[self.bytes]
        white = between[self.bytes]
        edge = np.ones(len(white) + 1, bool)
        np.not_equal(white[1:], white[:-1], out=edge[1:-1])
        edge[self.bounds] = True
        cuts = np.flatnonzero(edge)
        solid = ~white[cuts[:-1]]
        self.word_start, self.word_end = cuts[:-1][solid], cuts[1:][solid]
        self.word_text = np.searchsorted(self.bounds, self.word_start, side="right") - 1
        self._sums = None

    def count(self, table: np.ndarray) -> np.ndarray:
        """Per text, the number of bytes for which the 256-entry ``table`` is true."""
        sums = np.zeros(len(self.bytes) + 1, np.int64)
        np.cumsum(table[self.bytes], out=sums[1:])
        return np.diff(sums[self.bounds])

    def per_text(self, owner: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count (or sum) items per text; ``owner`` holds each item's text."""
        return np.bincount(owner, weights, self.n)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in each span."""
        if self._sums is None:
            self._shift = powers(len(self.bytes) + 1, _INVERSE)
            self._sums = np.zeros(len(self.bytes) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.bytes] * powers(len(self.bytes))[:len(self.bytes)],
                      out=self._sums[1:])
        spans = (self._sums[end] - self._sums[start]) * self._shift[start]
        return mix(spans + (end - start).astype(np.uint64))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of each line that holds a word; lines end at a line feed."""
        if not len(self.bytes):
            return (np.zeros(0, np.int64),) * 3
        breaks = np.flatnonzero(self.bytes == 10)
        start = np.unique(np.concatenate([self.bounds[:-1], breaks + 1]))
        start = start[start < len(self.bytes)]
        end = np.append(start[1:], len(self.bytes))
        end = end - ((end > start) & (self.bytes[end - 1] == 10))
        first = np.searchsorted(self.word_start, start)
        held = first < np.searchsorted(self.word_start, end)
        start, end = start[held], end[held]
        return start, end, np.searchsorted(self.bounds, start, side="right") - 1


def repeats(owner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items have a code found twice or more in their text, and which repeat an earlier
    item of it. ``owner`` holds each item's text; items are in order."""
    keys = mix(codes + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def repeated_window_words(flat: FlatTexts, width: int = 8) -> np.ndarray:
    """Per text, the words that lie in a run of ``width`` words found twice or more in it."""
    n = len(flat.word_start)
    if n < width:
        return np.zeros(flat.n, np.int64)
    words = flat.hashes(flat.word_start, flat.word_end)
    runs = np.zeros(n - width + 1, np.uint64)
    for k, power in enumerate(powers(width)):
        runs += words[k:n - width + 1 + k] * power
    whole = np.flatnonzero(flat.word_text[:n - width + 1] == flat.word_text[width - 1:])
    twice, _ = repeats(flat.word_text[whole], runs[whole])
    cover = np.zeros(n + 1, np.int64)
    cover[whole[twice]] += 1
    cover[whole[twice] + width] -= 1
    return flat.per_text(flat.word_text[np.cumsum(cover[:-1]) > 0])
