"""Exact search for the vectors with the highest inner products, by their distances to pivots.

Vectors are turned to whole numbers, so scores are exact. With one more coordinate that brings all
of them to the same length, the highest inner product becomes the smallest distance. The index
keeps each vector under its nearest pivot, sorted by the distance to it, so a run of neighbours in
the index is a ring around the pivot. By the triangle inequality, a query's distance to the pivot
limits its score with every vector of a ring. A query visits rings in the order of these limits,
and stops once the next limit is below the last score that it would keep.

Queries come in blocks of limited size. Each block is sent to all tasks, and every task searches
its part of the index, so no rows are moved but the best of each part. A bounded sample of the
vectors gives the pivots and the scores to beat at the start; all vectors are indexed and can be
found. Where vectors are spread evenly in many dimensions, few rings are ruled out, and the search
becomes a blocked matrix product.

Ids are whole numbers. Rows without an id take no part, nor do vectors that are null, that hold
null or non-finite components, or that are so long (2**31) that a score might not fit in 64 bits.
Shorter vectors count as filled up with zeros. Of queries that share an id, the vector that sorts
first is taken; all rows with the query's id count as its own. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

PIVOTS, SAMPLE = 64, 2048
QUERY_BLOCK = 1 << 14
#: Vectors in a ring, and bytes of vectors that a task searches at a time.
RING, CHUNK_BYTES = 4096, 32 << 20
TOP_NORM = 2.0 ** 62


def _whole_numbers(column: pa.Array, scale: float) -> tuple[np.ndarray, ...]:
    """Components as whole numbers, the row and place of each, and the squared length of each
    row, which is infinite for rows that take no part."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    with np.errstate(over="ignore", invalid="ignore"):
        values = np.floor(values * scale)
        # Without any component, bincount gives whole numbers, which can't be infinite.
        norms = np.bincount(row, values * values, len(sizes)).astype(np.float64)
    norms[column.is_null().to_numpy(zero_copy_only=False) | ~(norms < TOP_NORM)] = np.inf
    return values, row, place, norms


@dataclass(frozen=True)
class PivotIndex:
    """Where the index lies, and what a search needs to know about it: the ``top`` squared length
    of a vector, and sampled vectors with their ids, of which the first ones are the pivots."""

    path: str
    scale: float
    width: int
    top: float
    sample_ids: np.ndarray
    sample: np.ndarray

    @property
    def kind(self) -> type:
        """The fastest type in which no inner product is rounded."""
        return np.float32 if self.top < 2 ** 24 else np.float64 if self.top < 2 ** 53 else np.int64

    def matrix(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows that take part, their vectors and their squared lengths."""
        values, row, place, norms = _whole_numbers(column, self.scale)
        out = np.zeros((len(norms), self.width), self.kind)
        good = np.isfinite(norms)
        inside = good[row]
        out[row[inside], place[inside]] = values[inside]
        return np.flatnonzero(good), out[good], norms[good]

    def distances(self, vectors: np.ndarray, norms: np.ndarray, level: bool) -> np.ndarray:
        """Distances to the pivots; indexed vectors are ``level``, brought to the top length."""
        pivots = self.sample[:PIVOTS].astype(np.float64)
        raised = np.sqrt(np.maximum(self.top - (pivots ** 2).sum(1), 0))
        products = vectors.astype(np.float64) @ pivots.T
        if level:
            products += np.sqrt(np.maximum(self.top - norms, 0))[:, None] * raised
            norms = np.full(len(norms), self.top)
        return np.sqrt(np.maximum(norms[:, None] + self.top - 2 * products, 0))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """The ``k`` vectors with the highest scores for each row of ``queries`` (``vec_id``,
        ``embedding``), ties by the smaller id: ``query_id``, ``rank``, ``vec_id``, ``score``."""
        schema = "query_id bigint, vec_id bigint, score bigint"
        wanted = cut_lineage(queries.where("vec_id IS NOT NULL").groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")))
        blocks = -(-wanted.count() // QUERY_BLOCK)
        spark = queries.sparkSession
        index = spark.read.schema(INDEX_SCHEMA).parquet(self.path)
        found = [spark.createDataFrame([], schema)]
        for block in range(blocks):
            rows = wanted.where(F.expr(f"pmod(xxhash64(vec_id), {blocks}) = {block}")).toArrow()
            state = _Search(self, k, rows.combine_chunks())
            found.append(cut_lineage(index.mapInArrow(state.run, schema)))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best))
                .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


INDEX_SCHEMA = "cell int, distance double, vec_id bigint, vector binary"


def build_index(vectors: DataFrame, path: str, scale: float = 256) -> PivotIndex:
    """Index all rows of ``vectors`` (``vec_id``, ``embedding``) in a new folder at ``path``.
    Components become ``floor(scale * x)``."""
    vectors = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("bigint"), "embedding")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, row, place, norms = _whole_numbers(batch.column("embedding"), scale)
            good = np.isfinite(norms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([norms[good].max(initial=0)]),
                 pa.array([place[good[row]].max(initial=-1) + 1])], ["top", "width"])

    top, width = vectors.select("embedding").mapInArrow(measure, "top double, width bigint").agg(
        F.max("top"), F.max("width")).first()
    index = PivotIndex(path, scale, width or 0, top or 0.0, np.full(1, -1),
                       np.zeros((1, width or 0)))
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    rows = (index.matrix(picked["embedding"].combine_chunks()) if picked.num_rows else [[]])
    if len(rows[0]):
        ids, sample = picked["vec_id"].to_numpy()[rows[0]], rows[1]
        # Copies make poor pivots, so each vector comes once before its copies.
        once = np.unique(sample, axis=0, return_index=True)[1]
        order = np.concatenate([np.sort(once), np.setdiff1d(np.arange(len(ids)), once)])
        index = replace(index, sample_ids=ids[order], sample=sample[order])

    def place_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, own, norms = index.matrix(batch.column("embedding"))
            distance = index.distances(own, norms, level=True)
            cell = distance.argmin(1) if len(own) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.astype(np.int32)), pa.array(distance[np.arange(len(own)), cell]),
                 batch.column("vec_id").take(pa.array(rows)),
                 pa.array([v.tobytes() for v in own], pa.binary())],
                ["cell", "distance", "vec_id", "vector"])

    (vectors.mapInArrow(place_rows, INDEX_SCHEMA).sortWithinPartitions("cell", "distance")
     .write.parquet(path))
    return index


class _Search:
    """One block of queries on its way through a task's part of the index."""

    def __init__(self, index: PivotIndex, k: int, queries: pa.Table):
        self.k, self.kind, self.width, self.top = k, index.kind, index.width, index.top
        column = queries["embedding"]
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        rows, self.queries, self.norms = index.matrix(column)
        self.ids = queries["vec_id"].to_numpy()[rows].astype(np.int64)
        self.distances = index.distances(self.queries, self.norms, level=False)
        # The sampled vectors are found again in the index; here they only set the score to beat.
        self.least = np.full(len(self.ids), -np.inf)
        if len(index.sample) > k:
            for at in range(0, len(self.ids), 2048):
                part = slice(at, at + 2048)
                scores = (self.queries[part] @ index.sample.T).astype(np.float64)
                scores[self.ids[part, None] == index.sample_ids] = -np.inf
                self.least[part] = np.partition(scores, -k, axis=1)[:, -k]

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = self.least.copy()
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows * max(self.width, 1) * np.dtype(self.kind).itemsize
            if size >= CHUNK_BYTES:
                best = self._visit(pa.Table.from_batches(held), least, best)
                held, size = [], 0
        if held:
            best = self._visit(pa.Table.from_batches(held), least, best)
        query, vec_id, score = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(self.ids[query]), pa.array(vec_id), pa.array(score)],
            ["query_id", "vec_id", "score"])

    def _visit(self, rows: pa.Table, least: np.ndarray, best: tuple) -> tuple:
        """``best`` (query, id, score) after a search of ``rows``; raises ``least`` along."""
        cell, distance = rows["cell"].to_numpy(), rows["distance"].to_numpy()
        order = np.lexsort((distance, cell))
        if not len(order) or not len(self.ids):
            return best
        cell, distance, ids = cell[order], distance[order], rows["vec_id"].to_numpy()[order]
        vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), self.kind).reshape(
            len(order), self.width)[order]
        new_cell = np.flatnonzero(np.diff(cell, prepend=-1))
        start = np.concatenate([np.arange(a, b, RING) for a, b in
                                zip(new_cell, np.append(new_cell[1:], len(cell)))])
        end = np.append(start[1:], len(cell))
        to_pivot = self.distances[:, cell[start]]
        gap = np.maximum(np.maximum(distance[start] - to_pivot, to_pivot - distance[end - 1]), 0)
        # The margin covers rounding in the distances.
        limit = (self.norms[:, None] + self.top - gap ** 2) / 2 + 1e-9 * self.top + 1
        turn = np.argsort(np.argsort(-limit, axis=1), axis=1)
        first, rings = 0, 1
        while True:
            open_ = (turn >= first) & (limit >= least[:, None])
            if not open_.any():
                return best
            open_ &= turn < first + rings
            hits = [best]
            for ring in np.flatnonzero(open_.any(0)):
                own = slice(start[ring], end[ring])
                queries = np.flatnonzero(open_[:, ring])
                for at in range(0, len(queries), 2048):
                    part = queries[at:at + 2048]
                    scores = self.queries[part] @ vectors[own].T
                    row, col = np.nonzero(scores >= least[part, None])
                    other = ids[own][col] != self.ids[part[row]]
                    row, col = row[other], col[other]
                    hits.append((part[row], ids[own][col], scores[row, col].astype(np.int64)))
            best = self._keep(*(np.concatenate(x) for x in zip(*hits)), least)
            first, rings = first + rings, 2 * rings

    def _keep(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray,
              least: np.ndarray) -> tuple:
        order = np.lexsort((vec_id, -score, query))
        query, vec_id, score = query[order], vec_id[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        least[query[last]] = score[last]
        kept = rank < self.k
        return query[kept], vec_id[kept], score[kept]
