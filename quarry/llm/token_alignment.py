"""Align the tokens that two vocabularies make of the same text.

Each text is first encoded whole by both. Where a token that starts with a space begins in both
encodings at the same byte, all tokens before end there too. These verified places cut the text
into windows, mostly single words, each a short run of token ids on either side. The same windows
come back all the time, so each pair of id runs is aligned once and looked up from then on.

Within a window, tokens are grouped between the bytes at which tokens of both sides end. The last
tokens of a group end together and form a link. Links are counted over the whole corpus, which
tells how two vocabularies translate into each other.

Both encodings must spell a space and the text, byte by byte. Where one doesn't, as with texts
that hold the mark U+2581, and for null and empty texts, there are no tokens and no groups.
Strings that look like special tokens are ordinary text. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import strings, text_slices
from quarry.llm.packing import byte_encoder, encode_bytes

#: Groups of tokens that a task remembers before it starts anew.
MEMORY = 1 << 20
#: Linked id pairs whose counts are sent to the tasks at a time, 13 bytes each.
PAIRS = 1 << 21
#: Stands between the two runs of a window; no id has this value.
SEPARATOR = pa.scalar(b"\xff" * 4, pa.large_binary())


class _Side:
    """Lengths and bytes of one vocabulary's tokens, and which of them start with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens], bool)

    def spell(self, ids: np.ndarray) -> memoryview:
        """The bytes of all tokens, one after the other."""
        return memoryview(self.tokens.take(pa.array(ids)).buffers()[2] or b"")


@lru_cache(maxsize=2)
def _vocabularies(byte_spec: bytes, piece_model: bytes):
    import sentencepiece

    encoder = byte_encoder(byte_spec)
    pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    spelled = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
               else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(len(pieces))]
    own = [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]
    return _Side(own), _Side(spelled), pieces


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``start``, one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


class _Aligner:
    """Windows aligned so far: the code of each pair of id runs, and the groups of each code."""

    def __init__(self, a: _Side, b: _Side):
        self.a, self.b = a, b
        self.forget()

    def forget(self) -> None:
        self.codes: dict[bytes, int] = {}
        self.n_groups = np.zeros(0, np.int64)
        self.a_sizes = self.b_sizes = np.zeros(0, np.int32)

    def align(self, a_ids: np.ndarray, b_ids: np.ndarray, text_ends: np.ndarray) -> tuple:
        """Group sizes on both sides and the text of each group. ``text_ends`` are the bytes at
        which texts end; both sides spell the same bytes."""
        if not len(a_ids):
            return (np.zeros(0, np.int32),) * 2 + (np.zeros(0, np.int64),)
        if len(self.a_sizes) > MEMORY:
            self.forget()
        a_start = np.cumsum(self.a.size[a_ids]) - self.a.size[a_ids]
        b_start = np.cumsum(self.b.size[b_ids]) - self.b.size[b_ids]
        anchors = np.intersect1d(a_start[self.a.spaced[a_ids]], b_start[self.b.spaced[b_ids]],
                                 assume_unique=True)
        # Texts begin with a space, so every text begins with an anchor.
        a_cut = np.append(np.searchsorted(a_start, anchors), len(a_ids))
        b_cut = np.append(np.searchsorted(b_start, anchors), len(b_ids))
        windows = pc.binary_join_element_wise(
            _runs(a_ids, a_cut), _runs(b_ids, b_cut), SEPARATOR).dictionary_encode()
        keys, which = windows.dictionary.to_pylist(), windows.indices.to_numpy()
        codes = np.array([self.codes.get(key, -1) for key in keys])
        new = np.flatnonzero(codes < 0)
        if len(new):
            codes[new] = len(self.codes) + np.arange(len(new))
            self.codes.update((keys[i], int(codes[i])) for i in new)
            seen = np.zeros(len(keys), np.int64)
            seen[which] = np.arange(len(which))
            at = seen[new]
            self._learn(a_ids[_ranges(a_cut[at], a_cut[at + 1] - a_cut[at])],
                        b_ids[_ranges(b_cut[at], b_cut[at + 1] - b_cut[at])],
                        np.diff(np.append(anchors, text_ends[-1]))[at])
        size = self.n_groups[codes][which]
        groups = _ranges((np.cumsum(self.n_groups) - self.n_groups)[codes][which], size)
        return self.a_sizes[groups], self.b_sizes[groups], np.repeat(
            np.searchsorted(text_ends, anchors, side="right"), size)

    def _learn(self, a_ids: np.ndarray, b_ids: np.ndarray, size: np.ndarray) -> None:
        """Group the tokens of new windows of ``size`` bytes, given one after the other."""
        ends, a_last, b_last = np.intersect1d(
            np.cumsum(self.a.size[a_ids]), np.cumsum(self.b.size[b_ids]), assume_unique=True,
            return_indices=True)
        window = np.searchsorted(np.cumsum(size), ends)
        self.n_groups = np.append(self.n_groups, np.bincount(window, minlength=len(size)))
        self.a_sizes = np.append(self.a_sizes, np.diff(a_last, prepend=-1).astype(np.int32))
        self.b_sizes = np.append(self.b_sizes, np.diff(b_last, prepend=-1).astype(np.int32))


def _runs(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Runs of ids between the cuts, as bytes."""
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * 4).astype(np.int64)), pa.py_buffer(ids.astype(np.int32))])


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and how many each list has."""
    n = np.array([len(x) for x in lists], np.int64)
    return np.concatenate([np.asarray(x, np.int32) for x in lists]), n


def _spelled_right(sides: list, texts: list[str]) -> np.ndarray:
    """Which texts have tokens that spell a space and the text, on both sides."""
    right = np.array([bool(t) for t in texts])
    for side, ids, n in sides:
        spelled = side.spell(ids)
        ends = np.append(0, np.cumsum(side.size[ids]))[np.append(0, np.cumsum(n))].tolist()
        for i in np.flatnonzero(right):
            right[i] = bytes(spelled[ends[i]:ends[i + 1]]) == (" " + texts[i]).encode()
    return right


def _packed(values: np.ndarray, n: np.ndarray) -> pa.Array:
    """The values of each row as bytes, four each."""
    return _runs(values, np.append(0, np.cumsum(n))).cast(pa.binary())


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column in one array, and where each row's values end."""
    ends = np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64) // 4
    return np.frombuffer(b"".join(column.to_pylist()), "<i4"), ends


ALIGNED = "a_ids binary, b_ids binary, a_sizes binary, b_sizes binary"


def aligned_batches(batches: Iterable[pa.RecordBatch], byte_spec: bytes,
                    piece_model: bytes) -> Iterator[pa.RecordBatch]:
    """What :func:`align_tokens` returns, for batches of ``doc_id`` and ``text`` in a task."""
    a, b, pieces = _vocabularies(byte_spec, piece_model)
    aligner = _Aligner(a, b)
    for part in text_slices(batches, limit=1 << 20):
        texts = strings(part.column("text"))
        a_ids, a_n = _flat([encode_bytes(byte_spec, " " + t, special=False) for t in texts])
        b_ids, b_n = _flat(pieces.encode(texts, num_threads=1))
        right = _spelled_right([(a, a_ids, a_n), (b, b_ids, b_n)], texts)
        a_ids, b_ids = a_ids[np.repeat(right, a_n)], b_ids[np.repeat(right, b_n)]
        a_n, b_n = a_n * right, b_n * right
        size = np.append(0, np.cumsum(a.size[a_ids]))[np.cumsum(a_n)]
        a_sizes, b_sizes, owner = aligner.align(a_ids, b_ids, size)
        groups = np.bincount(owner, minlength=len(texts))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), _packed(a_ids, a_n), _packed(b_ids, b_n),
             _packed(a_sizes, groups), _packed(b_sizes, groups)],
            ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])


def align_tokens(docs: DataFrame, byte_spec: bytes, piece_model: bytes) -> DataFrame:
    """Per row of ``docs``: the ids under the byte-level vocabulary (``a_ids``) and the piece
    model (``b_ids``), and how many of them each group takes (``a_sizes``, ``b_sizes``). All four
    are packed as 32-bit little-endian numbers, which Spark moves much faster than arrays."""
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: aligned_batches(batches, byte_spec, piece_model),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def linked_ids(batch: pa.RecordBatch) -> pa.Array:
    """The ``links`` of each aligned row: for every group its last two ids as one packed 64-bit
    number, the byte-level id in the upper half."""
    (a, b), (ends, _) = zip(*(_last_ids(batch, side) for side in "ab"))
    links = a.astype(np.int64) << 32 | b
    return _packed(links.view(np.int32), 2 * np.diff(ends, prepend=0))


def _last_ids(batch: pa.RecordBatch, side: str) -> tuple[np.ndarray, np.ndarray]:
    """The last id of every group, and where each row's groups end."""
    sizes, ends = unpack(batch.column(f"{side}_sizes"))
    return unpack(batch.column(f"{side}_ids"))[0][np.cumsum(sizes, dtype=np.int64) - 1], ends


def _link_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Smaller batches, as a batch of long documents has very many links, with the links of all
    rows and where each row's links end."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            links, ends = unpack(part.column("links"))
            yield part, links.view(np.int64), ends // 2


def count_links(linked: DataFrame) -> DataFrame:
    """Each linked ``pair`` of ids in the ``links`` of all rows, how many links hold it
    (``count``), and whether no other pair of its piece has more (``best``)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, links, _ in _link_slices(batches):
            links, n = np.unique(links, return_counts=True)
            pairs, at = np.unique(np.append(pairs, links), return_inverse=True)
            counts = np.bincount(at, np.append(counts, n), len(pairs)).astype(np.int64)
            if len(pairs) > PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)],
                                                 ["pair", "count"])
                pairs = counts = pairs[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "count"])
    counts = (linked.select("links").mapInArrow(run, "pair bigint, count bigint")
              .groupBy("pair").agg(F.sum("count").alias("count"))
              .withColumn("piece", F.expr("pair & 4294967295")))
    most = counts.groupBy("piece").agg(F.max("count").alias("most"))
    return counts.join(most, "piece").select("pair", "count",
                                             (F.col("count") == F.col("most")).alias("best"))


def score_links(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """``linked`` with ``n_best``, the ``links`` of each row that are the best of their piece, and
    ``count_sum``, the sum of its links' counts. ``counts`` is read in parts of limited size, so
    it may hold any number of pairs."""
    parts = max(1, -(-counts.count() // PAIRS))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in linked.schema)
    out = linked.withColumns({"n_best": F.lit(0).cast("bigint"),
                              "count_sum": F.lit(0).cast("bigint")})
    for part in range(parts):
        own = counts.where(F.expr(f"pmod(xxhash64(pair), {parts}) = {part}")).sort("pair").toArrow()
        out = out.mapInArrow(_adder(*(own[c].to_numpy() for c in ("pair", "count", "best"))),
                             f"{kept}, n_best bigint, count_sum bigint")
    return out


def _adder(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, links, ends in _link_slices(batches):
            if len(pairs):
                at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
                known = pairs[at] == links
                for name, values in (("n_best", best[at] & known), ("count_sum", counts[at] * known)):
                    sums = np.append(0, np.cumsum(values, dtype=np.int64))[np.append(0, ends)]
                    place = batch.schema.get_field_index(name)
                    batch = batch.set_column(place, name, pa.array(
                        batch.column(name).to_numpy() + np.diff(sums)))
            yield batch
    return run
