"""Exact nearest neighbours by inner product, with a KD-tree for each shard."""

from __future__ import annotations

import math
from heapq import heappop, heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.tables import stage

SHARD_ROWS = 8_192
QUERY_ROWS = 1_024
LEAF_ROWS = 32


class KDTree:
    """Median splits down to small leaves, with the tight bounding box of each node."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.low, self.high, self.below = [], [], []
        self._split(np.arange(len(points)))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, rows: np.ndarray) -> int:
        own, at = self.points[rows], len(self.below)
        low, high = own.min(axis=0), own.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.below.append(rows)
        widest = int((high - low).argmax()) if low.size else 0
        if len(rows) > LEAF_ROWS and low.size and low[widest] < high[widest]:
            order = rows[np.argsort(own[:, widest], kind="stable")]
            middle = len(rows) // 2
            self.below[at] = self._split(order[:middle]), self._split(order[middle:])
        return at

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each query could have inside each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def best(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, own_id: int, k: int,
             kth: int | None) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, -id)``, visiting the most promising node first.

        Stops where no box can reach the k-th score found so far, here or in another shard (``kth``).
        """
        found: list[tuple[int, int]] = []
        todo = [(-int(bounds[0]), 0)]
        while todo:
            bound, at = heappop(todo)
            if kth is not None and -bound < kth:
                break
            below = self.below[at]
            if isinstance(below, tuple):
                for child in below:
                    heappush(todo, (-int(bounds[child]), child))
                continue
            scores = self.points[below] @ query
            for i in np.flatnonzero(scores >= kth) if kth is not None else range(len(below)):
                entry = int(scores[i]), -int(ids[below[i]])
                if entry[1] == -own_id:
                    continue
                if len(found) < k:
                    heappush(found, entry)
                else:
                    heappushpop(found, entry)
            if len(found) == k:
                kth = found[0][0] if kth is None else max(kth, found[0][0])
        return found


def _search(pairs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each ``(shard, block)`` of vectors with the queries of the same shard and block."""
    def search(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(vectors) and len(asked):
            tree, ids = KDTree(np.stack(vectors["vector"])), vectors["id"].to_numpy()
            points = np.stack(asked["vector"])
            for own_id, query, bounds, kth in zip(asked["id"], points, tree.bounds(points), asked["kth"]):
                best = tree.best(query, bounds, ids, own_id, k, None if pd.isna(kth) else int(kth))
                rows += [(own_id, -minus_id, score) for score, minus_id in best]
        return pd.DataFrame(rows, columns=["query_id", "id", "score"]).astype("int64")

    keys = ["size", "shard", "block"]
    queries = queries.toDF(*queries.columns)  # both sides come from one table
    return pairs.groupBy(*keys).cogroup(queries.groupBy(*keys)) \
        .applyInPandas(search, "query_id bigint, id bigint, score bigint")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, but for itself.

    Returns ``(query_id, rank, id, score)``; ties go to the smaller id. Components are
    rounded down to whole steps of ``1 / scale``, so scores are exact integers, which must fit in
    64 bits. Rows with a null id, a null vector, or a null or non-finite component take no
    part. Of rows that share an id the smallest vector counts. Vectors are compared
    only with those of their own length.

    Rows are dealt into shards by a hash of their id. Every query first searches the shard it
    lies in. The k-th score found there goes with it to all others, where it rules out most
    boxes. Queries come in blocks, so a task holds one shard and one block.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = stage(vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & whole)
                 .withColumn("asks", is_query)
                 .groupBy(F.col(id_col).cast("bigint").alias("id"))
                 .agg(F.min(steps).alias("vector"), F.max("asks").alias("asks"))
                 .withColumn("size", F.size("vector")), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = math.ceil(total / SHARD_ROWS) or 1, math.ceil(asked / QUERY_ROWS) or 1

    placed = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    queries = placed.where("asks").withColumnsRenamed({"shard": "home"}) \
        .withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int"))
    every = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .select("size", "shard", "block", "id", "vector")
    at_home = queries.select("size", F.col("home").alias("shard"), "block", "id", "vector",
                             F.lit(None).cast("bigint").alias("kth"))
    first = stage(_best(_search(every, at_home, k), k), "home-shard")
    kth = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("kth"))
    away = queries.join(kth, "id", "left") \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))) \
        .where(F.col("shard") != F.col("home")).select("size", "shard", "block", "id", "vector", "kth")
    return _best(first.drop("rank").unionByName(_search(every, away, k)), k) \
        .select("query_id", "rank", "id", "score")
