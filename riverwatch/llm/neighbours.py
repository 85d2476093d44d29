"""Nearest neighbours by inner product from a forest of random-projection trees.

Each tree halves space by planes between two random vectors until a leaf holds about `leaf_rows` rows. A search keeps the
parts of all trees that it hasn't looked into in one priority queue, ordered by how far they lie beyond the planes that
part them from the query, and takes the nearest leaves up to a fixed number. So its work doesn't grow with the table.
All rows of the leaves taken are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from riverwatch.llm.frames import keep

# Vectors that the planes are chosen from. All vectors are indexed, whatever their number.
SAMPLE_ROWS = 20_000
# Random directions that go on splitting where the sample is too small for more planes: enough for 2^40 leaves.
MORE_LEVELS = 30
# Results that a task merges before it passes them on.
MERGED_ROWS = 1 << 20


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1) if len(column) else np.empty((0, 0))


class Forest:
    """Planes of all trees. Vectors get one more component that gives all the same length, so that the largest inner
    product is the smallest distance.

    A node that only a few sampled vectors reach is split further by random directions that all such nodes share, at the
    middle of its own vectors, as often as its share of all rows needs. So the forest's size doesn't grow with the table.
    """

    def __init__(self, sample: np.ndarray, rows: int, longest: float, trees: int, leaf_rows: int, visits: int, seed: int = 0):
        self.longest, self.visits = longest, visits
        points, random = self.lifted(sample), np.random.default_rng(seed)
        least = max(16, round(leaf_rows * len(points) / max(rows, 1)))
        self.directions = random.normal(size=(MORE_LEVELS, points.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.planes, self.offsets, self.children, self.middles, self.roots = [], [], [], [], []
        for _ in range(trees):
            self.roots.append(self._grow(points, np.arange(len(points)), least, rows / max(len(points), 1) / leaf_rows, random))
        self.planes = np.array(self.planes).reshape(len(self.planes), points.shape[1])
        self.offsets = np.array(self.offsets)

    def lifted(self, x: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (x**2).sum(axis=1), 0)
        return np.concatenate([x, np.sqrt(rest)[:, None]], axis=1)

    def _grow(self, points: np.ndarray, own: np.ndarray, least: int, leaves: float, random: np.random.Generator) -> int:
        """Number of a new node: its children follow, or it is a leaf. Each vector stands for so many `leaves`."""
        node = len(self.planes)
        plane, offset, right = np.zeros(points.shape[1]), 0.0, None
        if len(own) > least:
            a, b = points[random.choice(own, 2, replace=False)]
            plane = (a - b) / max(np.linalg.norm(a - b), 1e-12)
            side = points[own] @ plane
            offset = float(np.median(side))
            right = side > offset
        self.planes.append(plane)
        self.offsets.append(offset)
        self.children.append(None)
        self.middles.append([])
        if right is not None and right.any():
            self.children[node] = (self._grow(points, own[~right], least, leaves, random),
                                   self._grow(points, own[right], least, leaves, random))
        elif len(own) * leaves > 1.5:
            more = min(MORE_LEVELS, int(np.ceil(np.log2(len(own) * leaves / 1.5))))
            self.middles[node] = np.median(points[own] @ self.directions[:more].T, axis=0).tolist()
        return node

    def leaves(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf that rows fall into, with the rows' indices, tree by tree."""
        x = self.lifted(x)
        more = x @ self.directions.T
        stack = [(root, np.arange(len(x))) for root in self.roots]
        while stack:
            node, own = stack.pop()
            if not len(own):
                continue
            if self.children[node] is None:
                leaf = np.zeros(len(own), np.int64)
                for level, middle in enumerate(self.middles[node]):
                    leaf = 2 * leaf + (more[own, level] > middle)
                for part in np.unique(leaf):
                    yield self._leaf(node, int(part)), own[leaf == part]
            else:
                right = x[own] @ self.planes[node] > self.offsets[node]
                stack += [(self.children[node][0], own[~right]), (self.children[node][1], own[right])]

    @staticmethod
    def _leaf(node: int, part: int) -> int:
        return (node << MORE_LEVELS) + part

    def search(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf that queries have to look into, with the queries' indices."""
        x = np.concatenate([x * (self.longest / np.linalg.norm(x, axis=1, keepdims=True)), np.zeros((len(x), 1))], axis=1)
        found: dict[int, list[int]] = {}
        for at in range(0, len(x), 1024):
            sides = x[at:at + 1024] @ self.planes.T - self.offsets
            more = x[at:at + 1024] @ self.directions.T
            for query, (side, own) in enumerate(zip(sides.tolist(), more.tolist(), strict=True), at):
                for leaf in self._nearest(side, own):
                    found.setdefault(leaf, []).append(query)
        for leaf, queries in found.items():
            yield leaf, np.array(queries)

    def _nearest(self, side: list[float], more: list[float]) -> Iterator[int]:
        """The leaves next to one query, given its distance to every plane and its place along every direction."""
        # Squared distance beyond the planes above, node, and the levels and part of the node already decided.
        queue = [(0.0, root, 0, 0) for root in self.roots]
        for _ in range(self.visits):
            if not queue:
                return
            away, node, level, part = heappop(queue)
            while True:
                if self.children[node] is not None:
                    beyond = side[node]
                    right = beyond > 0
                    heappush(queue, (away + beyond**2, self.children[node][not right], 0, 0))
                    node = self.children[node][right]
                elif level < len(self.middles[node]):
                    beyond = more[level] - self.middles[node][level]
                    right = beyond > 0
                    level, part = level + 1, 2 * part
                    heappush(queue, (away + beyond**2, node, level, part + (not right)))
                    part += right
                else:
                    yield self._leaf(node, part)
                    break


def _assign(forest, batches: Iterator[pa.RecordBatch], queries: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = _matrix(batch.column("vector"))
        if not len(x):
            continue
        for leaf, own in (forest.value.search if queries else forest.value.leaves)(x):
            if len(own):
                rows = batch.take(pa.array(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), leaf)), pa.array(np.full(len(own), queries)), *rows.columns],
                    names=["leaf", "query", "id", "vector"])


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The `k` best different vectors of each query."""
    query, vec, score = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    new = np.append(True, (query[1:] != query[:-1]) | (vec[1:] != vec[:-1]))[:len(query)]  # trees may find a vector twice
    query, vec, score = query[new], vec[new], score[new]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], vec[place < k], score[place < k]


def _rank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Best `k` vectors for each query among the leaves of a task. A leaf's vectors come before its queries."""
    batch_of = lambda found: pa.RecordBatch.from_arrays(
        [pa.array(column) for column in found], names=["query_id", "vec_id", "score"])
    merged, rows = [], 0
    for found in _scores(batches, k):
        merged.append(found)
        rows += len(found[0])
        if rows > MERGED_ROWS:
            merged = [_best(merged, k)]
            rows = len(merged[0][0])
            if rows > MERGED_ROWS // 2:
                yield batch_of(merged[0])
                merged, rows = [], 0
    if merged:
        yield batch_of(_best(merged, k))


def _scores(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Queries, vectors and scores that may be among the best of a leaf."""
    leaf, parts, ids, vectors = None, [], np.empty(0, np.int64), np.empty((0, 0))
    for batch in batches:
        cells, asks = batch.column("leaf").to_numpy(), batch.column("query").to_numpy(zero_copy_only=False)
        turn = np.flatnonzero(np.concatenate([[True], (cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1])]))
        for a, b in zip(turn.tolist(), [*turn[1:].tolist(), len(cells)], strict=True):
            part = batch.slice(a, b - a)
            if cells[a] != leaf:
                leaf, parts, ids = cells[a], [], np.empty(0, np.int64)
            if not asks[a]:
                parts.append(part)
                continue
            if parts:
                ids = np.concatenate([p.column("id").to_numpy() for p in parts])
                vectors, parts = np.concatenate([_matrix(p.column("vector")) for p in parts]), []
            if not len(ids):
                continue
            own, x = part.column("id").to_numpy(), _matrix(part.column("vector"))
            for at in range(0, len(own), 1024):
                scores = x[at:at + 1024] @ vectors.T
                scores[own[at:at + 1024, None] == ids] = -np.inf
                if len(ids) > k:
                    least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
                    # Sums in another order may differ in the last bits, so vectors just below the limit stay in.
                    row, found = np.nonzero(scores >= least - 1e-12 * np.abs(least))
                else:
                    row, found = np.nonzero(np.isfinite(scores))
                yield own[at + row], ids[found], (x[at + row] * vectors[found]).sum(axis=1)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id",
                       embedding: str = "embedding", trees: int = 2, leaf_rows: int = 500, visits: int = 100,
                       sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The `k` rows with the largest inner product found for each query row: (query_id, rank, vec_id, score).

    `queries` is a condition on the columns of `vectors`. Every row but those with the query's own id is a candidate; ties
    go to the smaller id. Vectors that are null, zero, hold null or non-finite components or differ in length from
    most others take no part, nor do rows without an id. Rows that repeat an id are candidates each, but an id is returned
    once a query.

    A query looks into `visits` leaves of all trees together, which are all of them while the table has fewer than
    visits / trees * leaf_rows rows. In larger tables the neighbours of clustered vectors are still found there, but
    those of vectors without structure lie anywhere, and only more visits find them.

    Of equal vectors only the k + 1 smallest ids are indexed, as no others can be among the best. A leaf is ranked in
    one task against a stream of the queries that look into it.
    """
    spark = vectors.sparkSession
    rows = keep(vectors.select(F.col(vec_id).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"),
                               F.col(embedding).alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    usual = (rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"))
             .orderBy(F.desc("n"), "size").first())
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == usual["size"])
    alike = Window.partitionBy("vector").orderBy("id")
    indexed = keep(rows.withColumn("nr", F.row_number().over(alike)).where(F.col("nr") <= k + 1).select("id", "vector"))
    sample = _matrix(indexed.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()["vector"].combine_chunks())
    forest = spark.sparkContext.broadcast(
        Forest(sample, indexed.count(), usual["longest"], trees, leaf_rows, visits))
    schema = StructType([StructField("leaf", LongType()), StructField("query", BooleanType()), *indexed.schema.fields])
    placed = indexed.mapInArrow(lambda batches: _assign(forest, batches, False), schema).union(
        rows.where("asks").select("id", "vector").mapInArrow(lambda batches: _assign(forest, batches, True), schema))
    found = (placed.repartition("leaf").sortWithinPartitions("leaf", "query")
             .mapInArrow(lambda batches: _rank(batches, k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
