"""Pack documents into training sequences of one length by joining and cutting.

All documents' ids, each closed by an end id, form one long stream that is cut into windows.
A first pass writes the ids down and adds up each partition's tokens; sums over those totals
give every partition its place in the stream. A second pass cuts each document at the window
borders. Only the last sequence may need padding.

Null and empty texts consist of the end id. Documents of any length are cut as often as needed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrow_text import strings, text_slices
from quarry.session import cut_lineage

#: Pieces are handed on in batches of about this many ids; a longer piece stands alone.
BATCH_IDS = 1 << 20

#: How byte-level vocabularies split a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=2)
def byte_encoder(spec: bytes):
    """An encoder for a byte-level vocabulary in the ``tokenizers`` JSON format."""
    import tiktoken

    parsed = json.loads(spec)
    before, vocabulary = parsed["pre_tokenizer"], parsed["model"]["vocab"]
    if parsed["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"]:
        raise ValueError("only plain byte-level vocabularies are read")
    # The format spells bytes that don't print as the characters from U+0100 on.
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    byte_of = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in parsed["added_tokens"] if t["special"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()
             if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


@lru_cache(maxsize=4)
def _reference_encoder(spec: bytes, special: bool):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(spec)
    tokenizer.encode_special_tokens = not special
    return tokenizer


def encode_bytes(spec: bytes, text: str, special: bool = True) -> np.ndarray:
    """Ids of a text under a byte-level vocabulary. With ``special``, the strings of special
    tokens stand for these tokens; otherwise they are ordinary text."""
    allowed = {"allowed_special": "all"} if special else {"disallowed_special": ()}
    try:
        return byte_encoder(spec).encode_to_numpy(text, **allowed)
    except ValueError:  # its splitter gives up on very long runs of white space
        tokenizer = _reference_encoder(spec, special)
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def write_tokens(docs: DataFrame, spec: bytes, end_id: int) -> DataFrame:
    """First pass: each row's ids as little-endian numbers, and its place in its partition. The
    ids are kept in the checkpoint folder, so later passes see the same partitions."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(spec)
        kind = np.uint16 if max(encoder.n_vocab, end_id + 1) <= 1 << 16 else np.uint32
        part, at = TaskContext.get().partitionId(), 0
        for rows in text_slices(batches):
            ids = [np.append(encode_bytes(spec, t), end_id).astype(kind)
                   for t in strings(rows.column("text"))]
            sizes = np.array([len(x) for x in ids], np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)),
                 pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes),
                 pa.array([x.tobytes() for x in ids], pa.binary())],
                ["doc_id", "part", "part_start", "doc_tokens", "ids"])
            at += int(sizes.sum())
    return cut_lineage(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part int, "
             "part_start bigint, doc_tokens bigint, ids binary"))


def pack_sequences(docs: DataFrame, spec: bytes, end_id: int = 1,
                   length: int = 2048) -> DataFrame:
    """One row per piece of a document: its ``ids``, where it starts in the document, its length,
    and its place as ``sequence_id`` and ``offset``. The pieces of a sequence, by offset, are its
    ids without gaps."""
    tokens = write_tokens(docs, spec, end_id)
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # One row of two numbers per partition of the input, so it can be sent to every task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0))
                           .alias("part_at"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch.column(name).to_numpy()
            start, size = column("part_at") + column("part_start"), column("doc_tokens")
            first, last = start // length, (start + size - 1) // length
            pieces = last - first + 1
            row = np.repeat(np.arange(len(size)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[row] + nth
            begin = np.maximum(sequence * length, start[row])
            end = np.minimum((sequence + 1) * length, (start + size)[row])
            ids = [np.frombuffer(x, np.uint16 if len(x) == 2 * n else np.uint32)
                   for x, n in zip(batch.column("ids").to_pylist(), size.tolist())]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(begin - start[row]),
                       pa.array(end - begin), pa.array(size[row]), pa.array(sequence),
                       pa.array(begin - sequence * length)]
            part = np.cumsum(end - begin) // BATCH_IDS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(row)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    own = [ids[r][x:y] for r, x, y in zip(
                        row[a:b].tolist(), (begin - start[row])[a:b].tolist(),
                        (end - start[row])[a:b].tolist())]
                    bounds = np.concatenate([[0], np.cumsum((end - begin)[a:b])]).astype(np.int32)
                    values = np.concatenate(own).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*(c.slice(a, b - a) for c in columns),
                         pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))],
                        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (tokens.join(F.broadcast(places), "part")
            .select("doc_id", "part_at", "part_start", "doc_tokens", "ids")
            .mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, "
                             "doc_tokens bigint, sequence_id bigint, offset bigint, "
                             "ids array<int>"))
