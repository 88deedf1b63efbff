"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and written with a marker
before each part: prefix, suffix, middle, or in some documents suffix, prefix, middle. The rest
stays plain. The random numbers come from a seed and the document's id, so a rerun gives the same
result.

Cuts are counted in characters (code points), while texts are stored as bytes. A rank index finds
the byte at which the n-th character starts. It holds straight lines fitted to the positions of
all characters, none of which is further off than a byte can tell, and for each character how far
its line is off. A lookup predicts a position from the line and corrects it exactly.

Null texts count as empty. Empty texts, and texts that hold a marker already, stay plain. A null
id draws its numbers from the seed alone. Other columns are not read, so their names don't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Shares, in hundredths, of texts that are rearranged, and of those that start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: A line covers so many positions at first, and is halved until all errors are in bounds.
LINE = 1 << 13
MOST_OFF = 127


class RankIndex:
    """Positions by rank: ``positions`` are one or more increasing whole numbers."""

    def __init__(self, positions: np.ndarray):
        self.residual = np.zeros(len(positions), np.int8)
        begin = np.arange(0, len(positions), LINE)
        end = np.append(begin[1:], len(positions))
        kept = []
        while len(begin):
            lines = np.stack([begin, positions[begin], np.maximum(end - 1 - begin, 1),
                              positions[end - 1] - positions[begin]])
            size = end - begin
            at = np.cumsum(size) - size
            rank = np.arange(size.sum()) + np.repeat(begin - at, size)
            off = positions[rank] - self._on_line(np.repeat(lines, size, axis=1), rank)
            good = np.maximum.reduceat(np.abs(off), at) <= MOST_OFF
            kept.append(lines[:, good])
            settled = np.repeat(good, size)
            self.residual[rank[settled]] = off[settled]
            begin, end = begin[~good], end[~good]
            half = (begin + end) // 2
            begin, end = np.concatenate([begin, half]), np.concatenate([half, end])
        lines = np.concatenate(kept, axis=1)
        self.lines = lines[:, np.argsort(lines[0])]

    @staticmethod
    def _on_line(lines: np.ndarray, rank: np.ndarray) -> np.ndarray:
        first, start, width, rise = lines
        return start + (rank - first) * rise // width

    def positions(self, rank: np.ndarray) -> np.ndarray:
        """The positions at these ranks."""
        line = np.searchsorted(self.lines[0], rank, side="right") - 1
        return self._on_line(self.lines[:, line], rank) + self.residual[rank]


def _draws(seed: int, ids: Iterable) -> np.ndarray:
    """Four 32-bit random numbers per id."""
    digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16]
               for i in ids]
    return np.frombuffer(b"".join(digests), ">u4").astype(np.int64).reshape(-1, 4)


def _rearrange(part: pa.RecordBatch, seed: int) -> pa.RecordBatch:
    texts = part.column("text").fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[ends[0]:ends[-1]]
    ends = ends - ends[0]
    # Every byte but the second to fourth of a character starts one; the end is a boundary too.
    starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    index = RankIndex(np.append(starts, len(data)))
    first = np.searchsorted(starts, ends)
    chars = np.diff(first)
    draws = _draws(seed, part.column("doc_id").to_pylist())
    cuts = np.sort(draws[:, :2] % (chars[:, None] + 1), axis=1)
    at = index.positions(first[:-1, None] + cuts)

    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    out, forms = [], []
    for a, b, (x, y), (_, _, change, order) in zip(ends[:-1].tolist(), ends[1:].tolist(),
                                                   at.tolist(), draws.tolist()):
        text = bytes(data[a:b])
        if not text or change % 100 >= REARRANGED or any(m in text for m in markers):
            forms.append("plain")
            out.append(text)
            continue
        prefix, suffix = markers[0] + text[:x - a], markers[1] + text[y - a:]
        forms.append("spm" if order % 100 < SUFFIX_FIRST else "psm")
        parts = (suffix, prefix) if forms[-1] == "spm" else (prefix, suffix)
        out.append(b"".join([*parts, markers[2], text[x - a:y - a]]))
    plain = np.array([f == "plain" for f in forms], bool)
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.array(chars), pa.array(forms, pa.string()),
         pa.array(cuts[:, 0], mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], mask=plain),
         pa.array(out, pa.binary()).cast(pa.string())],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Per row: the rearranged ``text``, its ``form`` (``plain``, ``psm`` or ``spm``), the
    characters of the original, ``n``, and those of its prefix and middle (null if plain)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield _rearrange(part, seed)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n bigint, form string, "
             "prefix_chars bigint, middle_chars bigint, text string")


def restored_text(text: str = "text", form: str = "form") -> Column:
    """The original of a rearranged text."""
    part = lambda c, marker, n: F.split_part(c, F.lit(marker), F.lit(n))
    text = F.col(text)
    ahead, middle = part(text, MIDDLE, 1), part(text, MIDDLE, 2)
    psm = F.concat(part(part(ahead, PREFIX, 2), SUFFIX, 1), middle, part(ahead, SUFFIX, 2))
    spm = F.concat(part(ahead, PREFIX, 2), middle, part(part(ahead, SUFFIX, 2), PREFIX, 1))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(text)
