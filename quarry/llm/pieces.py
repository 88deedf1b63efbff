"""Encode texts to the ids of a piece model (byte-pair merges with byte fallback), and back.

The words of a batch are encoded together: their symbols lie in one flat array, and each round
finds every word's best pair, merges it wherever it occurs and closes the gaps, until no word
has a pair left. The ids equal those of the model's own library. A null text counts as empty
and gives no ids but the end id; texts of any length are encoded whole. Very long words, such as
encoded files, are merged one by one, as rounds over all of their symbols would take too long.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.arrow_text import strings, text_slices

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
#: Words of more characters are merged on their own.
LONG_WORD = 2000

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class PieceModel:
    """Merge tables of a piece model file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto.FromString(model)
        kinds = pb.ModelProto.SentencePiece
        if (proto.trainer_spec.model_type != pb.TrainerSpec.BPE
                or proto.normalizer_spec.precompiled_charsmap
                or proto.normalizer_spec.remove_extra_whitespaces
                or not proto.normalizer_spec.add_dummy_prefix
                or not proto.trainer_spec.byte_fallback
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)):
            raise ValueError("only byte-fallback pair-merge models without text rules are read")
        self.end_id = proto.trainer_spec.eos_id
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.byte_ids = np.zeros(256, np.int32)
        self.surfaces: list[bytes] = []
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                self.surfaces.append(bytes([int(p.piece[1:-1], 16)]))
            elif p.type == kinds.UNKNOWN:
                self.surfaces.append(proto.trainer_spec.unk_surface.encode())
            else:
                text = p.piece if p.type == kinds.NORMAL else ""
                self.surfaces.append(text.replace(SPACE, " ").encode())
        self.numerals = [str(i) for i in range(len(proto.pieces))]

        # Symbols: pieces, then characters that occur in pieces only, then all other characters.
        symbols = dict(normal)
        for piece in normal:
            for char in piece:
                symbols.setdefault(char, len(proto.pieces) + len(symbols) - len(normal))
        self.n_pieces = len(proto.pieces)
        self.n_symbols = self.n_pieces + len(symbols) - len(normal)
        self.symbol_of = np.arange(0x110000, dtype=np.int32) + self.n_symbols
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = symbol
        self.char_of = {s: p for p, s in symbols.items() if s >= self.n_pieces}

        scores = {p: proto.pieces[i].score for p, i in normal.items()}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        keys, ranks, merged = [], [], []
        outranked = np.zeros(self.n_symbols, bool)
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in symbols and right in symbols:
                    keys.append(symbols[left] << 32 | symbols[right])
                    ranks.append(order[scores[piece]])
                    merged.append(i)
                    for part in (left, right):
                        if scores.get(part, np.inf) <= scores[piece]:
                            outranked[symbols[part]] = True
        by_key = np.argsort(keys)
        self.pair_keys = np.asarray(keys, np.int64)[by_key]
        self.pair_ranks = np.asarray(ranks, np.int32)[by_key]
        self.pair_symbols = np.asarray(merged, np.int32)[by_key]
        #: Pieces that, once made, may form a better pair than the same piece further right.
        self.outranked = outranked

        inner = {a + b for piece in normal for a, b in zip(piece, piece[1:])}
        spaces_lead = not any(b == SPACE != a for a, b in inner)
        breaks_alone = not any("\n" in pair for pair in inner)
        if spaces_lead and breaks_alone:
            self.unit = re.compile(r" *[^ \n]+| +|\n")
        else:
            self.unit = re.compile(r" *[^ ]+| +" if spaces_lead else r"(?s).+")

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == keys
        return np.where(found, self.pair_ranks[at], NO_PAIR), self.pair_symbols[at]

    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """Rank and result of every pair."""
        return dict(zip(self.pair_keys.tolist(),
                        zip(self.pair_ranks.tolist(), self.pair_symbols.tolist())))

    def _merge_long(self, symbol: np.ndarray) -> np.ndarray:
        """The symbols of one word after all merges, the best pair first and the leftmost of equal
        ones. Pairs wait in a heap as one number each, their rank and place."""
        n, merges = len(symbol), self.merges
        first, _ = self._pairs(symbol[:-1], symbol[1:])
        waiting = np.sort(first.astype(np.int64) << 32 | np.arange(n - 1))[:(first < NO_PAIR).sum()].tolist()
        symbols, rank = symbol.tolist(), [*first.tolist(), NO_PAIR]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while waiting:
            best = heappop(waiting)
            at = best & 0xFFFFFFFF
            if rank[at] != best >> 32:
                continue  # one of its symbols was merged before
            gone = after[at]
            symbols[at] = merges[symbols[at] << 32 | symbols[gone]][1]
            symbols[gone], rank[gone], rank[at] = -1, NO_PAIR, NO_PAIR
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            for place in (before[at], at):
                if place >= 0 and after[place] < n:
                    found = merges.get(symbols[place] << 32 | symbols[after[place]])
                    rank[place] = found[0] if found else NO_PAIR
                    if found:
                        heappush(waiting, found[0] << 32 | place)
        merged = np.array(symbols, np.int32)
        return merged[merged >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word's ids start in it."""
        points = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        symbol = self.symbol_of[points]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        sizes = np.bincount(word, minlength=len(words))
        if (sizes > LONG_WORD).any():
            ends = np.cumsum(sizes)
            for w in np.flatnonzero(sizes > LONG_WORD):
                own = self._merge_long(symbol[ends[w] - sizes[w]:ends[w]])
                done.append((np.full(len(own), w), own))
            short = sizes[word] <= LONG_WORD
            word, symbol = word[short], symbol[short]

        rank = np.full(len(symbol), NO_PAIR, np.int32)
        into = np.zeros(len(symbol), np.int32)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside], into[inside] = self._pairs(symbol[inside], symbol[inside + 1])
        while len(symbol):
            start = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(start, append=len(word))
            best = np.minimum.reduceat(rank, start)
            open_ = np.repeat(best < NO_PAIR, size)
            if not open_.all():
                done.append((word[~open_], symbol[~open_]))
                best, size = best[best < NO_PAIR], size[best < NO_PAIR]
                word, symbol, rank, into = (x[open_] for x in (word, symbol, rank, into))
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, size))
            # Of overlapping pairs the first, third, ... are merged, as from left to right.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            place = np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))
            hit = hit[place % 2 == 0]
            first = np.diff(word[hit], prepend=-1) != 0
            hit = hit[first | ~self.outranked[into[hit]]]

            symbol[hit] = into[hit]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            at = (np.cumsum(keep) - 1)[hit]
            word, symbol, rank, into = (x[keep] for x in (word, symbol, rank, into))
            rank[at] = NO_PAIR
            changed = np.unique(np.concatenate([at, at[at > 0] - 1]))
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed], into[changed] = self._pairs(symbol[changed], symbol[changed + 1])
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word, symbol = self._fall_back(word[order], symbol[order])
        return symbol, np.searchsorted(word, np.arange(len(words) + 1))

    def _fall_back(self, word: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters that are no pieces as bytes."""
        odd = np.flatnonzero(symbol >= self.n_pieces)
        if not len(odd):
            return word, symbol
        spelled = [(self.char_of[s] if s < self.n_symbols else chr(s - self.n_symbols)).encode()
                   for s in symbol[odd].tolist()]
        copies = np.ones(len(symbol), np.int64)
        copies[odd] = [len(x) for x in spelled]
        out = np.repeat(symbol, copies)
        out[np.repeat(symbol >= self.n_pieces, copies)] = self.byte_ids[
            np.frombuffer(b"".join(spelled), np.uint8)]
        return np.repeat(word, copies), out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, each text's closed by the end id, and the bounds."""
        words: list[str] = []
        bounds = [0]
        for text in texts:
            if text:
                words += self.unit.findall(" " + text.replace(SPACE, " "))
            bounds.append(len(words))
        coded = pa.array(words, pa.string()).dictionary_encode()
        codes = coded.indices.to_numpy()
        ids, starts = self.encode_words(coded.dictionary.to_pylist())
        sizes = np.diff(starts)[codes]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(starts[:-1][codes] - (ends - sizes), sizes)
        limits = np.append(0, ends)[bounds]
        flat = np.insert(ids[at], limits[1:], self.end_id)
        return flat, limits + np.arange(len(limits))

    def decode(self, ids: list[int]) -> str:
        """The text of one sequence of ids; bytes that form no character give U+FFFD."""
        text = b"".join([self.surfaces[i] for i in ids]).decode("utf-8", "each_byte")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _model(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``ids`` of each row's whole ``text``, closed by the end id."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, bounds = _model(model).encode(strings(part.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``text`` that each row's ``ids`` stand for; null ids give no text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_model(model).decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row: number of ids, and SHA-256 of the ids in decimal and of the text decoded from
    them, so that two encoders can be compared without moving their ids."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for part in text_slices(batches):
            ids, bounds = pieces.encode(strings(part.column("text")))
            spelled, decoded = [], []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = ids[start:end].tolist()
                numerals = " ".join([pieces.numerals[i] for i in own])
                spelled.append(hashlib.sha256(numerals.encode()).hexdigest())
                decoded.append(hashlib.sha256(pieces.decode(own).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
                 pa.array(spelled, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, "
             "ids_sha256 string, decoded_sha256 string")
