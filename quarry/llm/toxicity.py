"""Score documents for toxicity with a small bidirectional recurrent network, trained here.

A word enters the network as a trained vector (words seen in training) and as the mean of fixed
random vectors of its character pairs (all words). Gated recurrent cells read a window of words
in both directions, attention pools their states, and the most toxic of a text's overlapping
windows decides: a text is toxic if any passage is.

The network learns from a bounded sample of labelled documents, which the driver holds. Every
window of every whole text is scored. Texts without words, null and empty ones among them, score
zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import FlatTexts, text_slices
from quarry.llm.labelled import fold, label_table

WINDOW, STEP = 32, 16
STATES, WORD_SIZE, PAIR_SIZE = 8, 8, 16
#: Labelled documents of each class to learn from, and the longest text among them.
SAMPLE, SAMPLE_CHARS = 1500, 12_000
#: Words in less than this share of the sample's texts have no vector of their own.
KNOWN_SHARE = 1 / 150

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False
PAIRS = np.random.default_rng(5).normal(0, 1, (4096, PAIR_SIZE)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Words:
    """The words of some texts: distinct words with their inputs, and windows over them."""

    def __init__(self, texts: pa.Array):
        flat = FlatTexts(texts, BETWEEN, LOWER)
        codes = flat.hashes(flat.word_start, flat.word_end)
        self.codes, first, self.word = np.unique(codes, return_index=True, return_inverse=True)
        start, end = flat.word_start[first], flat.word_end[first]
        size = end - start
        at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        following = np.append(flat.bytes[1:], 0)[at].astype(np.uint32)
        if len(size):
            following[np.cumsum(size) - 1] = 0
        pair = (flat.bytes[at].astype(np.uint32) * 257 + following) * np.uint32(2654435761) >> 20
        self.pairs = (np.add.reduceat(PAIRS[pair], np.cumsum(size) - size)
                      / np.sqrt(size, dtype=np.float32)[:, None]
                      if len(size) else np.zeros((0, PAIR_SIZE), np.float32))
        # Windows start every STEP words; the last one of a text ends with it.
        self.n, self.word_text = flat.n, flat.word_text
        counts = flat.per_text(flat.word_text)
        windows = np.where(counts > 0, 1 + np.maximum(counts - WINDOW + STEP - 1, 0) // STEP, 0)
        self.text = np.repeat(np.arange(flat.n), windows)
        nth = np.arange(len(self.text)) - np.repeat(np.cumsum(windows) - windows, windows)
        base, count = (np.cumsum(counts) - counts)[self.text], counts[self.text]
        begin = np.minimum(nth * STEP, np.maximum(count - WINDOW, 0))
        self.start, self.length = base + begin, np.minimum(count, WINDOW)

    def window(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct-word numbers of the chosen windows by place, and which places are filled."""
        places = np.arange(WINDOW)[:, None]
        filled = places < self.length[chosen]
        at = np.minimum(self.start[chosen] + places, len(self.word) - 1)
        return self.word[at], filled.astype(np.float32)


@dataclass
class ToxicityNetwork:
    """Weights of the network; arrays with a leading 2 hold both reading directions."""

    known: np.ndarray
    vectors: np.ndarray
    inward: np.ndarray
    offset: np.ndarray
    recur: np.ndarray
    attend: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    TRAINED = ("vectors", "inward", "offset", "recur", "attend", "out", "bias")

    @staticmethod
    def start(known: np.ndarray, evidence: np.ndarray) -> ToxicityNetwork:
        """Random weights; the first entry of a word's vector is its log odds in the sample."""
        rng = np.random.default_rng(11)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        vectors = draw(0.1, len(known) + 1, WORD_SIZE)
        vectors[:, 0] = np.append(evidence, 0)
        return ToxicityNetwork(
            known, vectors, draw(0.2, 2, WORD_SIZE + PAIR_SIZE, 3 * STATES),
            np.zeros((2, 1, 3 * STATES), np.float32), draw(0.3, 2, STATES, 3 * STATES),
            draw(0.3, 2 * STATES), draw(0.3, 2 * STATES), np.array([-1.0], np.float32))

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """The vector of each word; unknown words share the last one."""
        at = np.searchsorted(self.known, codes)
        found = self.known[np.minimum(at, len(self.known) - 1)] == codes if len(
            self.known) else np.zeros(len(codes), bool)
        return np.where(found, at, len(self.known))

    def inputs(self, words: Words) -> np.ndarray:
        """Each distinct word's share in the gates, for both directions."""
        x = np.concatenate([self.vectors[self.rows(words.codes)], words.pairs], 1)
        return x @ self.inward + self.offset

    def forward(self, gates: np.ndarray, word: np.ndarray, filled: np.ndarray,
                steps: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of windows, with their states and attention; ``steps`` collects what the
        backward pass needs."""
        length, n = word.shape
        states = np.empty((length, n, 2 * STATES), np.float32)
        for way in (0, 1):
            h = np.zeros((n, STATES), np.float32)
            for t in range(length) if way == 0 else range(length - 1, -1, -1):
                x, u = gates[way][word[t]], h @ self.recur[way]
                rz = _sigmoid(x[:, :2 * STATES] + u[:, :2 * STATES])
                r, z = rz[:, :STATES], rz[:, STATES:]
                c = np.tanh(x[:, 2 * STATES:] + r * u[:, 2 * STATES:])
                if steps is not None:
                    steps.append((way, t, h, r, z, c, u[:, 2 * STATES:]))
                h = (h + z * (c - h)) * filled[t][:, None]
                states[t, :, way * STATES:(way + 1) * STATES] = h
        score = states @ self.attend - 1e4 * (1 - filled)
        weight = np.exp(score - score.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ self.out + self.bias[0], states, weight

    def log_odds(self, words: Words, block: int = 4096) -> np.ndarray:
        """Log odds of every window."""
        gates = self.inputs(words)
        return np.concatenate([np.zeros(0, np.float32), *(
            self.forward(gates, *words.window(np.arange(at, min(at + block, len(words.text)))))[0]
            for at in range(0, len(words.text), block))])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Per text, the probability of its most toxic window."""
        words = Words(texts)
        best = np.full(words.n, -np.inf)
        np.maximum.at(best, words.text, self.log_odds(words))
        return np.where(np.isfinite(best), _sigmoid(best), 0.0)

    def gradients(self, words: Words, chosen: np.ndarray,
                  label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over the chosen windows."""
        word, filled = words.window(chosen)
        steps: list = []
        odds, states, weight = self.forward(self.inputs(words), word, filled, steps)
        d_odds = (_sigmoid(odds) - label).astype(np.float32) / len(label)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        d_pooled = d_odds[:, None] * self.out
        d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.attend
        grads = {k: np.zeros_like(getattr(self, k)) for k in self.TRAINED}
        grads |= {"out": d_odds @ pooled, "bias": d_odds.sum(keepdims=True),
                  "attend": np.einsum("tn,tnh->h", d_score, states)}
        d_gates = np.zeros((2, len(words.codes), 3 * STATES), np.float32)
        carried = {}
        for way, t, h, r, z, c, u in reversed(steps):
            d = (d_states[t, :, way * STATES:(way + 1) * STATES]
                 + carried.get(way, 0)) * filled[t][:, None]
            d_c = d * z * (1 - c * c)
            d_r, d_z = d_c * u * r * (1 - r), d * (c - h) * z * (1 - z)
            d_u = np.concatenate([d_r, d_z, d_c * r], 1)
            np.add.at(d_gates[way], word[t], np.concatenate([d_r, d_z, d_c], 1))
            grads["recur"][way] += h.T @ d_u
            carried[way] = d * (1 - z) + d_u @ self.recur[way].T
        rows = self.rows(words.codes)
        x = np.concatenate([self.vectors[rows], words.pairs], 1)
        grads["inward"] = x.T @ d_gates
        grads["offset"] = d_gates.sum(1, keepdims=True)
        np.add.at(grads["vectors"], rows,
                  (d_gates @ self.inward[:, :WORD_SIZE].transpose(0, 2, 1)).sum(0))
        return grads


def train(texts: list[str], labels: np.ndarray, turns: int = 400, batch: int = 64,
          rate: float = 0.01) -> ToxicityNetwork:
    """Learn from whole texts, a batch each turn, by every text's most toxic window so far."""
    groups = [Words(pa.array(texts[i:i + batch], pa.string()))
              for i in range(0, len(texts), batch)]
    # Rarer words would be learnt by heart; the network knows them by their characters only.
    seen = [np.unique(np.stack([w.codes[w.word], w.word_text.astype(np.uint64)]), axis=1)
            for w in groups]
    codes = np.concatenate([np.zeros(0, np.uint64), *(s[0] for s in seen)])
    toxic = np.concatenate([np.zeros(0, int), *(
        labels[k * batch + s[1].astype(int)] for k, s in enumerate(seen))])
    known, word, count = np.unique(codes, return_inverse=True, return_counts=True)
    bad = np.bincount(word, toxic, len(known))
    evidence = (np.log((bad + 2) / (labels.sum() + 4))
                - np.log((count - bad + 2) / ((1 - labels).sum() + 4)))
    common = count >= max(3, KNOWN_SHARE * len(texts))
    network = ToxicityNetwork.start(known[common], evidence[common].astype(np.float32))
    moments = {k: [np.zeros_like(getattr(network, k)) for _ in range(2)] for k in network.TRAINED}
    groups = [(at, words) for at, words in enumerate(groups) if len(words.text)]
    rng = np.random.default_rng(3)
    order = np.concatenate([rng.permutation(len(groups)) for _ in range(turns)]
                           )[:turns] if groups else []
    for turn, picked in enumerate(order, 1):
        k, words = groups[picked]
        ranked = np.lexsort((-network.log_odds(words), words.text))
        chosen = ranked[np.flatnonzero(np.diff(words.text[ranked], prepend=-1))]
        grads = network.gradients(words, chosen, labels[k * batch + words.text[chosen]])
        for name, grad in grads.items():
            mean, square = moments[name]
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad * grad - square)
            step = mean / (1 - 0.9 ** turn) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-6)
            getattr(network, name)[...] -= (rate * step).astype(np.float32)
    return network


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                 sample: int = SAMPLE) -> ToxicityNetwork:
    """Train on at most ``sample`` documents of each class outside the ``held_out`` fold."""
    usable = label_table(labels, "toxic").where(fold(F.col("doc_id"), folds) != held_out)
    order = F.xxhash64("doc_id")
    chosen = (usable.where("label = 1").orderBy(order).limit(sample)
              .union(usable.where("label = 0").orderBy(order).limit(sample)))
    # The sample has a fixed number of ids, so every task can hold them.
    rows = (docs.select("doc_id", "text").where(F.char_length("text") <= SAMPLE_CHARS)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    mixed = np.random.default_rng(7).permutation(len(rows))
    return train([rows[i]["text"] for i in mixed],
                 np.array([rows[i]["label"] for i in mixed], int))


def score_toxicity(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """``doc_id`` and ``score`` of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(network.score(part.column("text")), pa.float64())],
                ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
