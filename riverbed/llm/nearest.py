"""Approximate nearest neighbours by vantage-point trees, one for each shard of the vectors.

Nearness is the cosine.  Among vectors of length one the straight-line distance puts
neighbours in the same order and obeys the triangle inequality, by which a search leaves out
branches that can't hold anything nearer than what it has found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.sources.tables import read_table, staged

NEIGHBOURS = 5
#: A branch is searched if it comes within this share of the distance to the worst neighbour
#: found.  One is exact; less is faster and may miss neighbours.  Embeddings of 64 components
#: whose neighbours are far away (cosine 0.5) keep 99% of them at this value.
REACH = 0.2
#: Vectors in one tree, and queries that a task sends through it.
SHARD = 8_192
QUERIES = 32_768
LEAF = 64
#: Neighbours that a tree returns beyond those asked for, so that rounding can't cost a tie.
SPARE = 3


class VantageTree:
    """A tree over the rows of ``points``, all of length one.

    An inner node holds its vantage point, and for each of its two halves the smallest and
    largest distance from that point.
    """

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.leaf = points, leaf
        self.root = self._grow(np.arange(len(points)))

    def _grow(self, rows: np.ndarray) -> tuple:
        if len(rows) <= self.leaf:
            return rows, None, None
        # Of two points far apart, one lies at the rim, from where distances spread most.
        rim = rows[np.argmin(self.points[rows] @ self.points[rows[0]])]
        away = _apart(self.points[rows] @ self.points[rim])
        order = np.argsort(away, kind="stable")
        halves = np.array_split(order, 2)
        bounds = [(away[h[0]], away[h[-1]]) for h in halves]
        return rim, bounds, [self._grow(rows[h]) for h in halves]

    def search(self, queries: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ``k`` rows with the largest cosines found, and these (-inf: none)."""
        found = np.full((len(queries), k), -1)
        cosines = np.full((len(queries), k), -np.inf)

        def visit(node: tuple, active: np.ndarray, first: bool) -> None:
            """``first``: each query goes down its nearer half only, for a first bound."""
            at, bounds, halves = node
            if bounds is None:
                near = queries[active] @ self.points[at].T
                both = np.concatenate([cosines[active], near], axis=1)
                rows = np.concatenate([found[active], np.broadcast_to(at, near.shape)], axis=1)
                both[:, k:][(rows[:, k:, None] == rows[:, None, :k]).any(axis=2)] = -np.inf  # found before
                best = np.argpartition(-both, k - 1, axis=1)[:, :k]
                cosines[active] = np.take_along_axis(both, best, axis=1)
                found[active] = np.take_along_axis(rows, best, axis=1)
                return
            away = _apart(queries[active] @ self.points[at])
            # How far each query is outside the ring that each half lies in.
            outside = [np.maximum(np.maximum(low - away, away - high), 0) for low, high in bounds]
            if first:
                wanted = [outside[0] <= outside[1], outside[0] > outside[1]]
            for i, half in enumerate(halves):
                if first:
                    inside = wanted[i]
                else:
                    worst = _apart(cosines[active].min(axis=1))
                    inside = outside[i] <= worst * reach + 1e-9
                if inside.any():
                    visit(half, active[inside], first)

        everyone = np.arange(len(queries))
        visit(self.root, everyone, True)
        visit(self.root, everyone, False)
        return found, cosines


def _apart(cosine: np.ndarray) -> np.ndarray:
    """Straight-line distance of two points of length one with this cosine."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64, copy=False).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` and of ``b``, in double precision."""
    a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no component null or not finite, and one not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, reach: float = REACH) -> DataFrame:
    """The ``k`` vectors nearest to each query: ``query_id, rank, vec_id, score``.

    Both frames have ``vec_id`` and ``embedding``; a query never finds a row with its own id.
    The score is the cosine; equal scores go to the smaller id.  Vectors of another length than
    the query's, and vectors that are null, zero or hold a component that is null or not finite,
    take no part.  Repeated rows count once; an id with several vectors is as near as its nearest.

    Vectors are dealt into shards of bounded size, and each block of queries is searched in
    every shard.  Of equal vectors only the ``k + 1`` with the smallest ids can be found, so that
    many copies of one vector cost no more than a few.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        return rows.where("vec_id is not null").where(_usable(F.col("embedding")))

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    points = staged(prepared(vectors).withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
                    .drop("copy").distinct(), "points")
    asked = staged(prepared(queries).distinct(), "queries")
    shards = max(1, -(-points.count() // SHARD))
    blocks = max(1, -(-asked.count() // QUERIES))

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int")
        return rows.select("vec_id", "embedding", F.size("embedding").alias("size"), place.alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        ids, scores, own = [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0, np.int64)]
        if points.num_rows and asked.num_rows:
            size = points["size"][0].as_py()
            of_point, of_query = (t["vec_id"].to_numpy() for t in (points, asked))
            vectors, wanted = (_matrix(t["embedding"], size) for t in (points, asked))
            # One more, as the query itself may be among them.
            found, _ = VantageTree(_unit(vectors)).search(_unit(wanted), k + 1 + SPARE, reach)
            query, place = np.nonzero(found >= 0)
            point = found[query, place]
            other = of_query[query] != of_point[point]
            query, point = query[other], point[other]
            own.append(of_query[query])
            ids.append(of_point[point])
            scores.append(cosine(wanted[query], vectors[point]))
        return pa.table({"query_id": np.concatenate(own), "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    keys = ("size", "shard", "block")
    found = (dealt(points, "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The nearest neighbours, among all ``embeddings``, of those whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
