"""Approximate nearest neighbours by stable random projections and a kd-tree.

A Gaussian projection to a few dimensions keeps distances up to a chi-square factor. The
projected vectors are indexed by a kd-tree, whose leaves a query visits in the order of their projected
distance. Each leaf's vectors are verified by their true inner products. The search stops
when a vector as near as the last neighbour found would, with the given probability, already have
turned up. How far it goes thus depends on each query, with no fixed number of candidates.

The largest inner product becomes the smallest distance by one more dimension, which brings all
vectors to the same length.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.landing import table_path

_LEAF = 64


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays below with
    probability ``share``."""
    def above(x: float) -> float:
        return exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1e3
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > 1 - share else (low, middle)
    return high


@dataclass
class ProjectedTree:
    """A kd-tree's leaves over projected vectors: rows in leaf order, and the leaves' boxes."""

    order: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> ProjectedTree:
        leaves, ahead = [], [np.arange(len(points))]
        while ahead:
            rows = ahead.pop()
            if len(rows) <= _LEAF:
                leaves.append(rows)
                continue
            own = points[rows]
            widest = own[:, np.argmax(np.ptp(own, axis=0))]
            halves, middle = np.argpartition(widest, len(rows) // 2), len(rows) // 2
            ahead += [rows[halves[middle:]], rows[halves[:middle]]]
        order = np.concatenate(leaves)
        bounds = np.cumsum([0] + [len(rows) for rows in leaves])
        return cls(order, bounds, np.minimum.reduceat(points[order], bounds[:-1]),
                   np.maximum.reduceat(points[order], bounds[:-1]))

    def distances(self, point: np.ndarray) -> np.ndarray:
        """The squared distance from a point to each leaf's box."""
        away = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.einsum("ij,ij->i", away, away)


class _Index:
    """Vectors of one block. Equal vectors share a place, which keeps their ``most`` smallest ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, plane: np.ndarray, most: int):
        order = np.argsort(ids, kind="stable")
        rows = np.ascontiguousarray(vectors[order]).view(f"V{vectors.shape[1] * 8}").ravel()
        _, first, at = np.unique(rows, return_index=True, return_inverse=True)
        own = vectors[order][first]
        rest = np.sqrt(np.maximum(longest ** 2 - np.einsum("ij,ij->i", own, own), 0))
        self.tree = ProjectedTree.build(np.column_stack([own, rest]) @ plane)
        self.vectors = own[self.tree.order]
        place = np.empty(len(own), np.int64)
        place[self.tree.order] = np.arange(len(own))
        by_place = np.argsort(place[at], kind="stable")
        starts = np.searchsorted(place[at][by_place], np.arange(len(own) + 1))
        sorted_ids = ids[order][by_place]
        self.ids = [sorted_ids[low:min(high, low + most)] for low, high in zip(starts, starts[1:])]
        self.longest, self.plane = longest, plane

    def search(self, query: np.ndarray, own_id: int, count: int, quantile: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, inner products) of the neighbours found."""
        scale = self.longest / np.sqrt(query @ query)
        away = self.tree.distances(np.append(query * scale, 0) @ self.plane)
        leaves = np.argsort(away, kind="stable")
        seen, products = [], []
        at, step, worst = 0, 4, -np.inf
        while at < len(leaves):
            if worst > -np.inf and away[leaves[at]] >= quantile * max(
                    2 * (self.longest ** 2 - scale * worst), 0) and away[leaves[at]] > 0:
                break
            for leaf in leaves[at:at + step].tolist():
                low, high = self.tree.bounds[leaf], self.tree.bounds[leaf + 1]
                seen.append(np.arange(low, high))
                products.append(self.vectors[low:high] @ query)
            at, step = at + step, step * 2
            known = np.concatenate(products)
            if len(known) > count + 1:  # the query's own vector may be among them
                worst = np.partition(known, -count - 1)[-count - 1]
        known, places = np.concatenate(products), np.concatenate(seen)
        places = places[known >= worst - 1e-9 * self.longest ** 2]
        # Summed row by row, so that equal vectors get equal products wherever they stand.
        exact = (self.vectors[places] * query).sum(1)
        ids = [self.ids[place] for place in places.tolist()]
        exact, ids = np.repeat(exact, [len(own) for own in ids]), np.concatenate(ids)
        exact, ids = exact[ids != own_id], ids[ids != own_id]
        best = np.lexsort((ids, -exact))[:count]
        return ids[best], exact[best]


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, count: int = 20, dimensions: int = 12,
            certainty: float = 0.98, block_rows: int = 16_384, block_queries: int = 512) -> DataFrame:
    """The ``count`` vectors with the largest inner products for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` selects the rows to search for among all
    others. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    ``certainty`` is the probability with which each true neighbour is found.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor do those whose
    length is not the most frequent one. Blocks of queries meet blocks of vectors, so a task's work is
    bounded.
    """
    usable = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"),
                             F.coalesce(queries, F.lit(False)).alias("asks"))
              .filter(F.col("vec_id").isNotNull() & _usable(F.col("vector"))))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    length = (usable.groupBy(F.size("vector").alias("size"))
              .agg(F.count(F.lit(1)).alias("rows"), F.max(squares).alias("longest"),
                   F.count_if("asks").alias("asks"))
              .orderBy(F.desc("rows"), "size").first())
    size, rows, longest, asks = length or (0, 0, 0.0, 0)
    blocks, groups = int(rows // block_rows + 1), int(asks // block_queries + 1)
    plane = np.random.Generator(np.random.PCG64(3)).normal(size=(size + 1, dimensions))
    quantile = chi_square_quantile(certainty, dimensions)
    longest = float(np.sqrt(longest)) * (1 + 1e-12)

    def search(table: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(table) and len(asked):
            own = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            index = _Index(table["vec_id"].to_numpy(), own, longest, plane, count + 1)
            wanted = asked["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            for query_id, query in zip(asked["vec_id"].to_pylist(), wanted):
                found.append((query_id, *index.search(query, query_id, count, quantile)))
        sizes = [len(ids) for _, ids, _ in found]
        return pa.table({"query_id": pa.array(np.repeat([query for query, _, _ in found], sizes), pa.int64()),
                         "vec_id": pa.array([x for _, ids, _ in found for x in ids.tolist()], pa.int64()),
                         "score": pa.array([x for _, _, own in found for x in own.tolist()], pa.float64())})

    same = usable.filter(F.size("vector") == size)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    group = F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(groups)).alias("group")
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last - 1).cast("long"))) for last in (groups, blocks)]
    held = same.select("vec_id", "vector", block, every[0].alias("group"))
    asked = same.filter("asks").distinct().select("vec_id", "vector", group, every[1].alias("block"))
    found = (held.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one (by ``vec_id``) among all others."""
    return nearest(spark.read.parquet(table_path(source_dir, "embeddings")), F.col("vec_id") % 20 == 0)
