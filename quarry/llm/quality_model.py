"""Score documents by quality with a regularised quadratic discriminant.

Every text becomes a vector of transformed statistics. Each class gets a mean and a covariance
that is shrunk towards the pooled one and towards a multiple of the identity. A document's
score is the posterior probability of the good class, from the two log densities; their
Mahalanobis distances use Cholesky factors computed once.

Only the text enters a score. Null and empty texts have the statistics of an empty text and are
scored like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import FlatTexts, repeated_window_words, repeats, text_slices
from quarry.llm.labelled import fold, label_table


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


CHARACTER = (np.arange(256) & 0xC0) != 0x80
SYMBOL = _bytes("#*$%&|<>{}[]\\^~=_@")
DIGIT = _bytes("0123456789")
CAPITAL = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTER = _bytes("abcdefghijklmnopqrstuvwxyz") | CAPITAL | (np.arange(256) >= 0x80)
STOP = _bytes(".,;:")
SHOUT = _bytes("!?")
VOWEL = _bytes("aeiouAEIOU")

STATISTICS = ("words", "word_length", "symbols", "digits", "capitals", "stops", "shouts",
              "vowels", "distinct_words", "repeated_lines", "repeated_runs", "line_words",
              "long_words")


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text. Counts are taken as logarithms and shares as square
    roots, which brings both nearer to a normal distribution. Shares are of a slightly longer
    text, so that one mark or one repeat weighs little in a short text."""
    flat = FlatTexts(texts)
    count = lambda table: flat.count(table).astype(float)
    words = flat.per_text(flat.word_text).astype(float)
    some, letters = words + 10, count(LETTER & CHARACTER) + 50
    chars = count(CHARACTER) + 50
    _, seen = repeats(flat.word_text, flat.hashes(flat.word_start, flat.word_end))
    start, end, owner = flat.lines()
    _, again = repeats(owner, flat.hashes(start, end))
    lines = flat.per_text(owner) + 3
    length = flat.word_end - flat.word_start
    return np.column_stack([
        np.log1p(words),
        np.log1p(flat.per_text(flat.word_text, length) / np.maximum(words, 1)),
        np.sqrt(count(SYMBOL) / chars),
        np.sqrt(count(DIGIT) / chars),
        np.sqrt(count(CAPITAL) / letters),
        np.sqrt(count(STOP) / some),
        np.sqrt(count(SHOUT) / some),
        np.sqrt(count(VOWEL) / letters),
        np.sqrt(1 - flat.per_text(flat.word_text[seen]) / some) * np.log1p(words) ** 0.5,
        np.sqrt(flat.per_text(owner[again]) / lines),
        np.sqrt(repeated_window_words(flat) / some),
        np.log1p(words / lines),
        np.sqrt(flat.per_text(flat.word_text[length > 24]) / some),
    ])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``statistics`` of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = document_statistics(part.column("text"))
            bounds = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(bounds, pa.array(rows.ravel()))],
                ["doc_id", "statistics"])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, statistics array<double>")


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two normal densities with cached Cholesky factors (inverted, so that scoring is one
    product per class) and their prior log odds."""

    center: np.ndarray
    scale: np.ndarray
    means: tuple[np.ndarray, np.ndarray]
    whiten: tuple[np.ndarray, np.ndarray]
    log_det: tuple[float, float]
    prior: float

    @staticmethod
    def from_moments(counts: np.ndarray, sums: np.ndarray, products: np.ndarray,
                     to_pooled: float = 0.2, to_identity: float = 0.1) -> QuadraticDiscriminant:
        """From the count, sum and sum of outer products of each class's vectors. A class
        without rows gets the pooled mean and covariance; without any row, every score is
        one half."""
        n, d = max(counts.sum(), 1), sums.shape[1]
        center = sums.sum(0) / n
        scale = np.sqrt(np.maximum(np.diag(products.sum(0)) / n - center ** 2, 0))
        scale = np.where(scale > 1e-6, scale, 1.0)
        means, spreads = [], []
        for count, total, product in zip(counts, sums, products):
            mean = total / count if count else center
            spread = product / count - np.outer(mean, mean) if count else np.zeros((d, d))
            means.append((mean - center) / scale)
            spreads.append(spread / np.outer(scale, scale))
        pooled = np.tensordot(counts / n, np.array(spreads), 1)
        whiten, log_det = [], []
        for count, spread in zip(counts, spreads):
            # The fewer rows a class has, the more it leans on the pooled covariance.
            lean = max(to_pooled, d * d / (d * d + count))
            shrunk = (1 - lean) * spread + lean * pooled
            shrunk = ((1 - to_identity) * shrunk
                      + to_identity * max(np.trace(shrunk) / d, 1e-6) * np.eye(d))
            factor = np.linalg.cholesky(shrunk)
            whiten.append(np.linalg.inv(factor).T)
            log_det.append(2 * float(np.log(np.diag(factor)).sum()))
        prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        return QuadraticDiscriminant(center, scale, tuple(means), tuple(whiten), tuple(log_det),
                                     prior)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1."""
        rows = (rows - self.center) / self.scale
        density = [-0.5 * ((((rows - m) @ w) ** 2).sum(1) + d)
                   for m, w, d in zip(self.means, self.whiten, self.log_det)]
        odds = np.clip(density[1] - density[0] + self.prior, -500, 500)
        return 1 / (1 + np.exp(-odds))


def fit_quality(statistics: DataFrame, labels: DataFrame, folds: int = 5,
                held_out: int = 0) -> QuadraticDiscriminant:
    """Learn from all labelled rows outside the ``held_out`` fold. Spark adds up the moments;
    a few hundred numbers reach the driver, however many rows there are."""
    size = len(STATISTICS)
    rows = (statistics.where(fold(F.col("doc_id"), folds) != held_out)
            .join(label_table(labels, "quality"), "doc_id").select("label", "statistics"))

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            x = pc.list_flatten(batch.column("statistics")).to_numpy().reshape(-1, size)
            x = np.column_stack([np.ones(len(x)), x])
            label = batch.column("label").to_numpy()
            for k in (0, 1):
                total[k] += x[label == k].T @ x[label == k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())],
            ["cell", "value"])

    cells = (rows.mapInArrow(moments, "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    total = np.zeros((2, size + 1, size + 1))
    for cell, value in cells:
        total.ravel()[cell] = value
    return QuadraticDiscriminant.from_moments(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def score_statistics(statistics: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """``doc_id`` and ``score`` of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pc.list_flatten(batch.column("statistics")).to_numpy()
            scores = model.score(x.reshape(-1, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)],
                                             ["doc_id", "score"])
    kind = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.mapInArrow(run, f"doc_id {kind}, score double")


def keep_good_documents(docs: DataFrame, model: QuadraticDiscriminant,
                        threshold: float = 0.3) -> DataFrame:
    """The rows whose score reaches the threshold, with all their columns."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            good = model.score(document_statistics(part.column("text"))) >= threshold
            yield part.filter(pa.array(good))
    return docs.mapInArrow(run, docs.schema)
