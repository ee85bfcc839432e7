"""Nearest vectors by inner product, found with a forest of random-projection trees.

A tree halves the vectors again and again along the line between two random centres.  A
query goes through all trees at once: one priority queue holds the branches not yet
taken, those whose dividing planes lie farthest on the query's side first, and the
leaves it reaches first are opened.  The vectors in them are compared exactly.

The trees are fitted on a bounded sample.  Each tree is cut below its first levels into
bundles of neighbouring leaves.  Every vector is sent to its bundle in each tree, and every
query once to each bundle in which it opens leaves, with the list of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import materialize

#: Vectors that the trees are fitted on.
SAMPLE_VECTORS = 20_000
#: Vectors of one bundle held at once; larger bundles are split.
BLOCK_VECTORS = 50_000
#: Levels of a tree above its bundles.
_BUNDLE_DEPTH = 3
#: Products computed at once.
_PRODUCTS = 4_000_000
_TREES = 10
#: Stands for the leaf of a query; larger than any leaf, so that queries follow the vectors.
_ASKS = np.iinfo(np.int64).max
_LEAST_LEAF = 64
#: Share of all leaves that a query opens.
_OPENED = 0.13


class Forest:
    """Planes of complete binary trees: node n has the children 2n + 1 and 2n + 2."""

    def __init__(self, sample: np.ndarray, n_vectors: int, trees: int = _TREES, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.longest = float(np.linalg.norm(sample, axis=1).max()) if len(sample) else 1.0
        points = self._lifted(sample)
        leaves = max(1, min(n_vectors // _LEAST_LEAF, len(sample) // 16))
        self.depth = leaves.bit_length() - 1
        nodes = 2**self.depth - 1
        self.normals = np.zeros((trees, nodes, points.shape[1]), np.float32)
        self.offsets = np.zeros((trees, nodes), np.float32)
        for t in range(trees):
            held = {0: np.arange(len(points))}
            for n in range(nodes):
                at = held.pop(n)
                normal = self._normal(points[at], rng)
                along = points[at] @ normal
                self.normals[t, n], self.offsets[t, n] = normal, np.median(along) if len(at) else 0
                right = along > self.offsets[t, n]
                held[2 * n + 1], held[2 * n + 2] = at[~right], at[right]

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        """With one more component that makes all vectors equally long: then the largest
        inner product belongs to the nearest vector."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors.astype(np.float64) ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]).astype(np.float32)

    @staticmethod
    def _normal(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """The direction between two centres drawn from the points and moved to the middle
        of the points nearer to each."""
        if len(points) > 1:
            a, b = points[rng.choice(len(points), 2, replace=False)]
            for _ in range(3):
                nearer_a = points @ (a - b) > (a @ a - b @ b) / 2
                if nearer_a.all() or not nearer_a.any():
                    break
                a, b = points[nearer_a].mean(axis=0), points[~nearer_a].mean(axis=0)
            if (length := np.linalg.norm(a - b)) > 0:
                return (a - b) / length
        direction = rng.normal(size=points.shape[1])
        return (direction / np.linalg.norm(direction)).astype(np.float32)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves are numbered through the forest."""
        points, out = self._lifted(vectors), []
        for t in range(len(self.normals)):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", points, self.normals[t, node])
                node = 2 * node + 1 + (along > self.offsets[t, node])
            out.append(node - (2**self.depth - 1) + t * 2**self.depth)
        return np.stack(out, axis=1)

    def opened_by(self, query: np.ndarray, n_leaves: int) -> list[int]:
        """The first leaves that a query reaches through the queue shared by all trees."""
        length = float(np.linalg.norm(query))
        point = np.append(query * (self.longest / length), 0).astype(np.float32)
        margins = (self.normals @ point - self.offsets).tolist()
        first_leaf, leaves = 2**self.depth - 1, []
        queue = [(-np.inf, t, 0) for t in range(len(margins))]
        heapify(queue)
        while queue and len(leaves) < n_leaves:
            far, t, n = heappop(queue)
            while n < first_leaf:  # down to the query's side, leaving the other branch for later
                m = margins[t][n]
                heappush(queue, (max(far, abs(m)), t, 2 * n + 1 + (m <= 0)))
                n = 2 * n + 1 + (m > 0)
            leaves.append(n - first_leaf + t * 2**self.depth)
        return leaves


def _stacked(lists: pa.ListArray, dim: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, dim)


def _top(products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of each row's ``k`` largest products, and of those that may equal them
    once they are computed exactly; -inf marks vectors that were not compared."""
    if products.shape[1] <= k:
        return np.nonzero(products > -np.inf)
    least = np.partition(products, -k, axis=1)[:, -k, None]
    least = np.where(least > -np.inf, least - 1e-9 * np.abs(least), least)
    return np.nonzero((products >= least) & (products > -np.inf))


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of (query ids, vector ids, scores) for each query, without repeats."""
    query, ids, scores = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    again = np.r_[False, (query[1:] == query[:-1]) & (ids[1:] == ids[:-1])]
    query, ids, scores = query[~again], ids[~again], scores[~again]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[kept], scores[kept]


class _Bundle:
    """The vectors of a bundle, in order of their leaves."""

    def __init__(self, parts: list[tuple[np.ndarray, ...]]):
        self.ids, self.vectors, leaves = (np.concatenate(x) for x in zip(*parts))
        self.leaves, starts = np.unique(leaves, return_index=True)
        self.bounds = np.r_[starts, len(leaves)]

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, opened: list[np.ndarray], k: int):
        """Compares each query with the vectors of the leaves that it opens."""
        products = np.full((len(queries), len(self.ids)), -np.inf)
        asking = np.repeat(np.arange(len(queries)), [len(x) for x in opened])
        leaf = np.concatenate(opened)
        order = np.argsort(leaf, kind="stable")
        cuts = np.searchsorted(leaf[order], np.r_[self.leaves, np.iinfo(np.int64).max])
        ends = np.searchsorted(leaf[order], self.leaves, side="right")
        for n, (a, z) in enumerate(zip(cuts, ends)):
            if a < z:
                rows, here = asking[order[a:z]], slice(self.bounds[n], self.bounds[n + 1])
                products[rows, here] = queries[rows] @ self.vectors[here].T
        products[query_ids[:, None] == self.ids[None, :]] = -np.inf
        rows, cols = _top(products, k)
        scores = (queries[rows] * self.vectors[cols]).sum(axis=1)  # the same sum wherever the pair meets
        return query_ids[rows], self.ids[cols], scores


def _compare(dim: int, k: int):
    """Reads bundles, each with its vectors by leaf and then its queries, and yields for each
    query the ``k`` nearest vectors that the task has seen."""
    names = ["query_id", "vec_id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, bundle, found, size = None, [], None, [], 0
        for batch in batches:
            bundles, leaves = batch.column("bundle").to_numpy(), batch.column("leaf").to_numpy()
            asks = leaves == _ASKS
            own, data = batch.column("id").to_numpy(), _stacked(batch.column("vector"), dim).astype(np.float64)
            cuts = np.flatnonzero((np.diff(bundles) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, z in zip([0, *cuts], [*cuts, len(leaves)]):
                if a == z:
                    continue
                if bundles[a] != now:
                    now, parts, bundle = bundles[a], [], None
                if not asks[a]:
                    parts.append((own[a:z], data[a:z], leaves[a:z]))
                    continue
                if parts:
                    bundle, parts = _Bundle(parts), []
                if not bundle:
                    continue
                opened = batch.column("opened").slice(a, z - a)
                step = max(1, _PRODUCTS // len(bundle.ids))
                for q in range(a, z, step):
                    stop = min(q + step, z)
                    lists = [x.values.to_numpy() for x in opened.slice(q - a, stop - q)]
                    found.append(bundle.nearest(own[q:stop], data[q:stop], lists, k))
                    size += len(found[-1][0])
                    if size > 2_000_000:
                        found = [_best(found, k)]
                        # What cannot be merged any further is passed on.
                        if (size := len(found[0][0])) > 1_000_000:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, found[0])), names=names)
                            found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _best(found, k))), names=names)

    return run


def nearest_vectors(
    table: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries``, the ``k`` vectors of
    ``table`` with the largest inner product found, but for the row of the same id.

    The score is the inner product in double precision; ties go to the smaller id.  Rows
    whose id or vector is null, or whose vector is zero, of another length than most, or
    holds a null or non-finite component, take no part.  A table of fewer than 128 vectors
    is one leaf, so all of it is compared.  Repeated rows count once.
    """
    vector = F.col(vector_col)
    # The squares tell all: null with a null inside, else not finite, or zero.
    square = F.aggregate(vector, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    good = (square > 0) & (square < float("inf"))

    def usable(df: DataFrame) -> DataFrame:
        rows = df.where(F.col(id_col).isNotNull() & good)
        return rows.select(F.col(id_col).cast("long").alias("id"), vector.cast("array<double>").alias("vector"))

    # Repeated rows would take the places of other vectors below.
    rows = materialize(usable(table).distinct())
    n_vectors = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toArrow().column("vector").combine_chunks()
    sizes = np.diff(sample.offsets.to_numpy()) if len(sample) else np.ones(1, int)
    dim = int(np.bincount(sizes).argmax())
    sample = np.array([x for x in sample.to_pylist() if len(x) == dim]).reshape(-1, dim)
    forest = Forest(sample, n_vectors)
    sent = table.sparkSession.sparkContext.broadcast(forest)  # bounded by the sample
    n_leaves = len(forest.normals) * 2**forest.depth
    opened = max(len(forest.normals), round(_OPENED * n_leaves))

    below = max(0, forest.depth - _BUNDLE_DEPTH)  # levels within a bundle

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors with their leaf in each tree."""
        for batch in batches:
            leaves = sent.value.leaves_of(_stacked(batch.column("vector"), dim))
            leaves = pa.array(list(leaves), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], names=["id", "vector", "leaves"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries, once for each bundle in which they open leaves."""
        for batch in batches:
            rows, bundles, lists = [], [], []
            for row, query in enumerate(_stacked(batch.column("vector"), dim)):
                leaves = np.sort(sent.value.opened_by(query, opened))
                first = np.flatnonzero(np.diff(leaves >> below, prepend=-1))
                rows += [row] * len(first)
                bundles += (leaves[first] >> below).tolist()
                lists += np.split(leaves, first[1:])
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(bundles, pa.int64()), pa.array(lists, pa.list_(pa.int64()))],
                names=["id", "vector", "bundle", "opened"],
            )

    # Of equal vectors, only those with the smallest ids can be among the nearest.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = rows.where(F.size("vector") == dim).withColumn("_place", place).where(F.col("_place") <= k + 1)
    routed = rows.drop("_place").mapInArrow(route, "id long, vector array<double>, leaves array<long>")
    candidates = routed.select("id", "vector", F.explode("leaves").alias("leaf")).withColumn("bundle", F.shiftright("leaf", below))
    # One number for each bundle, of which there are a fixed number.
    counts = dict(candidates.groupBy("bundle").count().where(F.col("count") > BLOCK_VECTORS).collect())
    blocks = F.lit(1)
    if counts:
        split = F.create_map(*[F.lit(x).cast("long") for b, n in counts.items() for x in (b, -(-n // BLOCK_VECTORS))])
        blocks = F.coalesce(split[F.col("bundle")], F.lit(1))
    part = lambda block: F.col("bundle") + (n_leaves >> below) * block
    candidates = candidates.withColumn("bundle", part(F.pmod(F.xxhash64("id"), blocks))).withColumn(
        "opened", F.lit(None).cast("array<long>")
    )
    asked = usable(queries).where(F.size("vector") == dim).mapInArrow(
        ask, "id long, vector array<double>, bundle long, opened array<long>"
    )
    if counts:
        asked = asked.withColumn("_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        asked = asked.withColumn("bundle", part(F.col("_block"))).drop("_block")
    found = (
        candidates.unionByName(asked.withColumn("leaf", F.lit(_ASKS)))
        .repartition("bundle")
        .sortWithinPartitions("bundle", "leaf")
        .mapInArrow(_compare(dim, k), "query_id long, vec_id long, score double")
    )
    # A query has at most k rows from each task that held one of its leaves.
    best = found.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("order"), "vec_id"))), 1, k).alias("best")
    )
    return best.select("query_id", F.posexplode("best").alias("place", "found")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("found.vec_id").alias("vec_id"),
        (-F.col("found.order")).alias("score"),
    )
