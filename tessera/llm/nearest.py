"""Approximate nearest neighbours over learned partitions.

The neighbour graph of a sample is cut into partitions of equal size that cut
few of its edges.  A small classifier learns which partitions hold a vector's
neighbours; it places every vector and sends each query to its most probable
partitions, where exact inner products rank the candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored


@dataclass
class Router:
    """A network of one hidden layer from vectors to partitions, and how many
    partitions a query has to search."""

    layers: list[np.ndarray]
    probes: int = 1

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        """Probability of each partition (columns) for each vector (rows)."""
        first, shift, second, bias = self.layers
        raw = np.maximum(vectors @ first + shift, 0) @ second + bias
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """Rows of the ``neighbours`` largest inner products with each vector."""
    found = []
    for start in range(0, len(vectors), 256):
        near = vectors[start:start + 256] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found.append(np.argpartition(-near, neighbours - 1, axis=1)[:, :neighbours])
    return np.concatenate(found)


def balanced_partitions(graph: np.ndarray, parts: int, steps: int = 60) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) partitions of
    equal size: again and again in two halves, along the slowest change over
    the graph's edges (spectral bisection)."""
    labels = np.zeros(len(graph), dtype=np.int64)
    random = np.random.default_rng(0)
    for _ in range(parts.bit_length() - 1):
        halves = np.zeros_like(labels)
        for part in np.unique(labels):
            own = np.flatnonzero(labels == part)
            place = np.full(len(graph), -1)
            place[own] = np.arange(len(own))
            ends = place[graph[own]]
            starts, ends = np.repeat(np.arange(len(own)), graph.shape[1])[ends.ravel() >= 0], ends.ravel()[ends.ravel() >= 0]
            degree = 1 + np.bincount(starts, minlength=len(own)) + np.bincount(ends, minlength=len(own))
            value = random.standard_normal(len(own))
            for _ in range(steps):
                value = value - np.average(value, weights=degree)
                spread = np.bincount(starts, value[ends], len(own)) + np.bincount(ends, value[starts], len(own))
                value = 0.5 * value + 0.5 * (value + spread) / degree
                value /= np.linalg.norm(value) + 1e-12
            order = np.argsort(value, kind="stable")
            halves[own[order[len(own) // 2:]]] = 1
        labels = 2 * labels + halves
    return labels


def fit_router(vectors: np.ndarray, parts: int = 16, neighbours: int = 10, hidden: int = 64, steps: int = 250,
               recall: float = 0.95) -> Router:
    """Partition the sample ``vectors`` and train the classifier on where
    each one and its neighbours lie.  Queries then search as many partitions as
    find the share ``recall`` of the sample's neighbours."""
    random = np.random.default_rng(0)
    width = vectors.shape[1]
    scale = 1 / max(float(np.linalg.norm(vectors, axis=1).mean()), 1e-12)
    layers = [random.standard_normal((width, hidden)) * 2, np.zeros(hidden), random.standard_normal((hidden, parts)) * 0.1, np.zeros(parts)]
    if parts > 1:
        graph = neighbour_graph(vectors, neighbours)
        labels = balanced_partitions(graph, parts)
        wanted = np.eye(parts)[labels] / (neighbours + 1)
        for column in range(neighbours):
            wanted += np.eye(parts)[labels[graph[:, column]]] / (neighbours + 1)
        own = vectors * scale
        speed, size = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
        for step in range(1, steps + 1):
            rows = random.integers(0, len(own), min(len(own), 1024))
            inner = np.maximum(own[rows] @ layers[0] + layers[1], 0)
            error = (Router(layers).chances(own[rows]) - wanted[rows]) / len(rows)
            back = (error @ layers[2].T) * (inner > 0)
            for i, slope in enumerate((own[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0))):
                speed[i] = 0.9 * speed[i] + 0.1 * slope
                size[i] = 0.99 * size[i] + 0.01 * slope ** 2
                layers[i] = layers[i] - 0.02 * (speed[i] / (1 - 0.9 ** step)) / (np.sqrt(size[i] / (1 - 0.99 ** step)) + 1e-9)
    router = Router([layers[0] * scale, *layers[1:]])
    if parts > 1:
        chances = router.chances(vectors)
        places = np.argsort(np.argsort(-chances, axis=1, kind="stable"), axis=1)
        # For each neighbour, the place of its partition in the query's order.
        needed = np.take_along_axis(places, chances.argmax(axis=1)[graph], axis=1)
        enough = 1 + int(np.sort(needed, axis=None)[int(np.ceil(recall * needed.size)) - 1])
        # One more, as the router knows the sample better than other vectors.
        router.probes = min(parts, enough + 1)
    return router


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner product of each pair of rows, summed in the order of the columns,
    so equal vectors have equal products wherever they are computed."""
    total = np.zeros(len(left))
    for column in range(left.shape[1]):
        total += left[:, column] * right[:, column]
    return total


def best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``rows`` for each of ``queries``."""
    names = ["query_id", "vec_id", "score"]
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
    right, ids = np.stack(rows["vector"]).astype(np.float64), rows["vec_id"].to_numpy()
    out = []
    for start in range(0, len(queries), 256):
        part = queries.iloc[start:start + 256]
        left, own = np.stack(part["vector"]).astype(np.float64), part["query_id"].to_numpy()
        rough = left @ right.T
        rough[own[:, None] == ids[None, :]] = -np.inf
        edge = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(left), -np.inf)
        # All that may tie with the k-th are kept for the exact products.
        slack = 1e-9 * np.maximum(1, np.abs(np.where(np.isfinite(edge), edge, 0)))
        q, c = np.nonzero((rough >= (edge - slack)[:, None]) & np.isfinite(rough))
        found = pd.DataFrame({"query_id": own[q], "vec_id": ids[c], "score": inner_products(left[q], right[c])})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        out.append(found.groupby("query_id").head(k))
    return pd.concat(out)[names]


def _usable(vectors: DataFrame) -> DataFrame:
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"))
            .filter(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, parts: int = 16, recall: float = 0.95,
                    sample_rows: int = 8192, block_rows: int = 16_384) -> DataFrame:
    """Find the ``k`` nearest of ``vectors`` for each of ``queries`` by inner
    product in double precision.

    Both tables hold ``vec_id`` and ``embedding``; other columns are ignored.
    A query's own id is no candidate, and ties go to the smaller id.  The
    partitions are fitted on ``sample_rows`` vectors, chosen by a hash of
    their ids, into ``parts`` partitions of at least ``2 * k`` of them; every
    vector is indexed, and each query searches as many partitions as find the
    share ``recall`` of neighbours within the sample.  Vectors without clusters
    need most partitions, clustered ones few.  Null and zero vectors, those with null or
    non-finite components and those of another length than most take no part.
    Rows that repeat an id and a vector count once; empty tables give an empty
    result.

    Returns ``query_id, rank, vec_id, score``.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors)
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    of_width = F.size("vector") == width["width"]
    # Of equal vectors, only the k + 1 with the smallest ids can be found.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = rows.filter(of_width).distinct().withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    rows = stored(rows, "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()["vector"]
    # Small tables get fewer partitions, so that each can fill a result.
    parts = min(parts, 1 << (max(1, len(sample) // (2 * k)).bit_length() - 1))
    router = spark.sparkContext.broadcast(fit_router(np.stack(sample).astype(np.float64), parts, recall=recall))

    @F.pandas_udf("array<int>")
    def likely(column: pd.Series) -> pd.Series:
        chances = router.value.chances(np.stack(column).astype(np.float64))
        return pd.Series(list(np.argsort(-chances, axis=1, kind="stable")[:, :router.value.probes].astype(np.int32)))

    placed = stored(rows.withColumn("part", likely("vector")[0]), "placed-vectors")
    asked = stored(_usable(queries).filter(of_width).distinct().select(F.col("vec_id").alias("query_id"), "vector", likely("vector").alias("parts"))
                   .select("query_id", "vector", F.explode("parts").alias("part")), "routed-queries")
    # Large partitions are searched in blocks of bounded size on both sides.
    sizes = [t.groupBy("part").agg(F.ceil(F.count("*") / block_rows).alias(name)) for t, name in ((placed, "row_blocks"), (asked, "query_blocks"))]
    blocks = sizes[0].join(sizes[1], "part")
    left = asked.join(blocks, "part").select(
        "query_id", "vector", "part", F.pmod(F.xxhash64("query_id"), "query_blocks").alias("query_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("row_blocks") - 1)).alias("row_block"))
    right = placed.join(blocks, "part").select(
        "vec_id", "vector", "part", F.pmod(F.xxhash64("vec_id"), "row_blocks").alias("row_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_blocks") - 1)).alias("query_block"))
    keys = ["part", "row_block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda q, r: best_of_block(q, r, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
