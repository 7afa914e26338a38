"""Nearest-centre assignment, seeded Lloyd iterations and cluster reports.

Centres travel with the work instead of being joined: each task looks up the
nearest centres of its points in a k-d tree, in vectorised batches of bounded
memory, for a single assignment and for every Lloyd round alike.  Nothing emits
point-centre pairs or needs a join.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Batch functions of this module run in Python workers; ship them by value so
# workers need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound on point-centre distances held in memory at once per task.
DISTANCE_CHUNK = 4_000_000
# Centres that are compared with a point one by one; more are parted by a tree.
LEAF_CENTRES = 64


def assign_nearest_center(df: DataFrame, point: str, centers: Sequence[Mapping[str, Any]],
                          out: str = "cluster", dist: str = "d2") -> DataFrame:
    """Add the nearest centre id (``out``, ties to the lowest id) and the
    squared distance (``dist``) to every row with a point.

    Each task searches a tree of the centres for its rows in vectorised batches
    (bounded memory, see ``DISTANCE_CHUNK``), carrying the other columns
    through; no point-centre pairs are ever materialised.
    Rows whose point is NULL are dropped.
    """
    if not centers:
        raise ValueError("no centres given")
    dims = len(centers[0]["xy"])
    ordered = sorted(centers, key=lambda c: int(c["id"]))
    staged = df.where(F.col(point).isNotNull())
    schema = T.StructType(staged.schema.fields + [
        T.StructField(out, T.LongType()), T.StructField(dist, T.DoubleType())])
    c = np.asarray([[float(v) for v in x["xy"]] for x in ordered], dtype=float).reshape(len(ordered), dims)
    ids = np.asarray([int(x["id"]) for x in ordered], dtype=np.int64)
    shared = df.sparkSession.sparkContext.broadcast((c, ids))

    def label(batches):
        c, ids = shared.value
        tree = centre_tree(c)
        for batch in batches:
            pts = _stack(batch[point], dims)
            nearest, d2 = _nearest(pts, c, tree)
            batch[out] = ids[nearest]
            batch[dist] = d2
            yield batch

    return staged.mapInPandas(label, schema)


def assign_sparse(df: DataFrame, indices: str, values: str, centers: Sequence[Sequence[float]],
                  out: str = "cluster", dist: str = "d2") -> DataFrame:
    """Add the place of the nearest of ``centers`` (ties to the first) and the
    squared distance to every row of sparse points, given as the ``indices`` and
    ``values`` of their entries.

    A row costs as much as it has entries, however wide the points are."""
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.LongType()), T.StructField(dist, T.DoubleType())])
    shared = df.sparkSession.sparkContext.broadcast(np.asarray(centers, dtype=float))

    def label(batches):
        c = shared.value
        for batch in batches:
            sizes = [len(x) for x in batch[indices]]
            rows = np.repeat(np.arange(len(batch)), sizes)
            slots = np.concatenate([*batch[indices], []]).astype(np.int64)
            entries = np.concatenate([*batch[values], []]).astype(float)
            # Slots without an entry add the centre's own square.
            d2 = np.stack([(x @ x) + np.bincount(rows, (entries - x[slots]) ** 2 - x[slots] ** 2, len(batch)) for x in c], axis=1)
            batch[out] = d2.argmin(axis=1)
            batch[dist] = np.maximum(d2.min(axis=1), 0) if len(batch) else 0.0
            yield batch

    return df.mapInPandas(label, schema)


def _stack(points: pd.Series, dims: int) -> np.ndarray:
    """An Arrow batch's array column as an (n, dims) float matrix."""
    if not len(points):
        return np.empty((0, dims))
    return np.vstack(points.to_numpy()).astype(float, copy=False)


@dataclass
class CentreTree:
    """A k-d tree over centres: inner nodes part them at the median of their
    widest dimension, leaves hold few.  A node knows the box around its centres,
    so whole branches are left out for points that have a nearer centre."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray | None = None
    dim: int = 0
    cut: float = 0.0
    below: CentreTree | None = None
    above: CentreTree | None = None


def centre_tree(c: np.ndarray, rows: np.ndarray | None = None) -> CentreTree:
    """Build the tree over the rows of ``c``."""
    rows = np.arange(len(c)) if rows is None else rows
    own = c[rows]
    low, high = own.min(axis=0), own.max(axis=0)
    dim = int(np.argmax(high - low))
    if len(rows) <= LEAF_CENTRES or low[dim] == high[dim]:
        return CentreTree(low, high, rows)
    cut = float(np.median(own[:, dim]))
    # Where many centres lie on the median, the highest ones part from them.
    cut = cut if cut < high[dim] else float(own[own[:, dim] < high[dim], dim].max())
    left = own[:, dim] <= cut
    return CentreTree(low, high, None, dim, cut, centre_tree(c, rows[left]), centre_tree(c, rows[~left]))


def _nearest(pts: np.ndarray, c: np.ndarray, tree: CentreTree) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (the first of equally near ones) and its
    squared distance for each point.

    A first pass takes each point to the leaf it lies in; a second one visits
    the other leaves for those points that may find a nearer centre there.
    Both sum squares in the same order, so that even rounded distances compare
    as they would over all centres."""
    best, best_d2 = np.full(len(pts), len(c), dtype=np.int64), np.full(len(pts), np.inf)

    def compare(own: np.ndarray, rows: np.ndarray) -> None:
        chunk = max(1, DISTANCE_CHUNK // len(rows))
        for start in range(0, len(own), chunk):
            part = own[start:start + chunk]
            d2 = np.zeros((len(part), len(rows)))
            for j in range(c.shape[1]):
                diff = pts[part, j, None] - c[None, rows, j]
                d2 += diff * diff
            k = d2.argmin(axis=1)
            found, found_d2 = rows[k], d2[np.arange(len(part)), k]
            better = (found_d2 < best_d2[part]) | ((found_d2 == best_d2[part]) & (found < best[part]))
            best[part[better]], best_d2[part[better]] = found[better], found_d2[better]

    def home(node: CentreTree, own: np.ndarray) -> None:
        if node.rows is not None:
            compare(own, node.rows)
            return
        left = pts[own, node.dim] <= node.cut
        for child, part in ((node.below, own[left]), (node.above, own[~left])):
            if len(part):
                home(child, part)

    def others(node: CentreTree, own: np.ndarray) -> None:
        gap = np.zeros(len(own))
        for j in range(c.shape[1]):
            x = pts[own, j]
            off = np.maximum(np.maximum(node.low[j] - x, x - node.high[j]), 0)
            gap += off * off
        own = own[gap <= best_d2[own]]
        if len(own) and node.rows is not None:
            compare(own, node.rows)
        elif len(own):
            others(node.below, own)
            others(node.above, own)

    everyone = np.arange(len(pts))
    home(tree, everyone)
    if tree.rows is None:
        others(tree, everyone)
    return best, best_d2


def _partial_sums(centers: Sequence[Mapping[str, Any]], dims: int):
    """Per Arrow batch: nearest centre of every point (first minimum, so the
    lowest id on ties, as centres are sorted by id) and per-cluster partial
    sums of count, cost and coordinates."""
    c = np.asarray([list(map(float, x["xy"])) for x in centers], dtype=float).reshape(len(centers), dims)
    ids = np.asarray([int(x["id"]) for x in centers], dtype=np.int64)

    def partial_sums(batches):
        tree = centre_tree(c)
        for batch in batches:
            pts = _stack(batch["p"], dims)
            if not len(pts):
                continue
            nearest, d2 = _nearest(pts, c, tree)
            frame = pd.DataFrame({"cluster": ids[nearest], "cost": d2})
            for j in range(dims):
                frame[f"s{j}"] = pts[:, j]
            sums = frame.groupby("cluster", sort=False).agg(
                n=("cost", "size"), cost=("cost", "sum"),
                **{f"s{j}": (f"s{j}", "sum") for j in range(dims)})
            yield sums.reset_index()

    return partial_sums


def cluster_totals(points: DataFrame, point: str, centers: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Per centre that is nearest to any point (ties to the lowest id):
    ``cluster``, the number ``n`` of its points, their ``cost`` (sum of squared
    distances) and the sums ``s0, s1, ...`` of their coordinates.

    Python hands back a row per centre and batch, never one per point."""
    dims = len(centers[0]["xy"])
    sums = [f"s{j}" for j in range(dims)]
    schema = "cluster long, n long, cost double, " + ", ".join(f"{name} double" for name in sums)
    ordered = sorted(centers, key=lambda c: int(c["id"]))
    return (points.where(F.col(point).isNotNull()).select(F.col(point).cast("array<double>").alias("p"))
            .mapInPandas(_partial_sums(ordered, dims), schema)
            .groupBy("cluster").agg(*(F.sum(name).alias(name) for name in ["n", "cost", *sums])))


def lloyd_kmeans(
    points: DataFrame,
    point: str,
    seeds: Sequence[Mapping[str, Any]],
    max_iter: int = 50,
    tol: float = 1e-4,
) -> tuple[list[dict[str, Any]], list[float]]:
    """Lloyd iterations from given centres.

    Each round assigns every point to its nearest centre (ties to the lowest
    id) and moves each centre to the mean of its points; a centre without
    points stays.  Stops when no centre moves more than ``tol`` or after
    ``max_iter`` rounds.  Returns the final centres and the cost (sum of
    squared distances) of each round's assignment.

    Each round is one job: every task computes distances for its points in
    vectorised batches and emits per-cluster partial sums (at most k rows),
    which one aggregation combines; only k rows reach the driver.  Spark's
    own expressions would evaluate the k distances per point through
    interpreted higher-order functions, several times slower.
    """
    if not seeds:
        return [], []
    dims = len(seeds[0]["xy"])
    centers = sorted(({"id": int(c["id"]), "xy": [float(v) for v in c["xy"]]} for c in seeds),
                     key=lambda c: c["id"])
    pts = points.where(F.col(point).isNotNull()).select(F.col(point).cast("array<double>").alias("p")) \
        .persist()
    costs: list[float] = []
    try:
        for _ in range(max_iter):
            stats = cluster_totals(pts, "p", centers).collect()
            costs.append(float(sum(r["cost"] for r in stats)))
            means = {r["cluster"]: [r[f"s{j}"] / r["n"] for j in range(dims)] for r in stats}
            moved = 0.0
            updated = []
            for c in centers:
                new = means.get(c["id"], c["xy"])
                moved = max(moved, sum((a - b) ** 2 for a, b in zip(new, c["xy"])) ** 0.5)
                updated.append({"id": c["id"], "xy": new})
            centers = updated
            if moved <= tol:
                break
    finally:
        pts.unpersist()
    return centers, costs


def cluster_sizes(df: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Rows per cluster in id order."""
    return df.groupBy(cluster).agg(F.count(F.lit(1)).alias("n")).orderBy(cluster)


def cluster_label_agreement(df: DataFrame, label: str, cluster: str) -> DataFrame:
    """Per label and overall (label NULL): rows and rows whose cluster id
    equals the label.  Raw counts, not accuracy: cluster ids are arbitrary."""
    return (
        df.rollup(label)
        .agg(F.count(F.lit(1)).alias("n"),
             F.count_if(F.col(cluster) == F.col(label)).alias("n_agree"))
        .select(F.col(label).alias("label"), "n", "n_agree")
    )


def nonempty_over_all(df: DataFrame, n_col: str, out: str) -> DataFrame:
    """Add the number of rows with ``n_col > 0`` to every row of a small
    (k-row) table."""
    return df.withColumn(out, F.count_if(F.col(n_col) > 0).over(Window.partitionBy()))
