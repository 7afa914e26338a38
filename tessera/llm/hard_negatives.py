"""Hard negatives for contrastive training, mined with an inverted multi-index.

Vectors are cut in two halves with a codebook each; a pair of codewords is a
cell.  For an anchor, a codeword's half-score plus its radius bounds the scores
of that half, so a heap over the two sorted codebooks visits cells from the
largest possible score down.  It stops when every window of wanted scores is
certified: no cell that is left can hold a score that would enter it.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored

_ROUTED = "shard int, asks boolean, id long, label long, vector array<double>, cells array<int>, lows array<double>, highs array<double>"
_FOUND = "anchor_id long, slot int, vec_id long, score long"


@dataclass
class MultiIndex:
    """Two half-space codebooks, the radius of each codeword, the number of
    rows in each cell, and a sample of all rows (ids, labels, vectors)."""

    codes: list[np.ndarray]
    radii: list[np.ndarray]
    cells: np.ndarray
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]
    block_rows: int

    def shards(self) -> np.ndarray:
        """Number of tasks that share the rows of each first codeword."""
        return np.maximum(1, -(-self.cells.sum(axis=1) // self.block_rows))

    def visited(self, vector: np.ndarray, least: float):
        """Cells in falling order of the largest score that they may hold for
        ``vector``, as far as that is not below ``least``."""
        halves = np.split(vector, [self.codes[0].shape[1]])
        bounds = [half @ codes.T + np.linalg.norm(half) * radii for half, codes, radii in zip(halves, self.codes, self.radii)]
        orders = [np.argsort(-b, kind="stable") for b in bounds]
        first, second = (b[order].tolist() for b, order in zip(bounds, orders))
        # Room for rounding, as scores are whole but bounds are not.
        least -= 1e-9 * (abs(first[0]) + abs(second[0])) + 1e-6
        heap = [(-first[0] - second[0], 0, 0)]
        while heap and -heap[0][0] >= least:
            _, i, j = heapq.heappop(heap)
            if self.cells[orders[0][i], orders[1][j]]:
                yield int(orders[0][i]), int(orders[1][j])
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


def codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``size`` clusters of ``points`` by Lloyd's rounds."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:size]].astype(np.float64)
    for _ in range(rounds):
        own = nearest_code(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_code(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * (points @ centres.T), axis=1)


def _matrix(column, width: int) -> np.ndarray:
    """The rows of an Arrow list column whose lists all have ``width`` items."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _usable(vectors: DataFrame, anchors: Column, scale: float) -> DataFrame:
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Adding zero turns -0.0 into 0.0, so that equal vectors compare equal.
    whole = F.transform(vector, lambda x: F.floor(x * scale).cast("double") + 0.0)
    return (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                           F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
            .filter(vector.isNotNull() & F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 1) & finite)
            .withColumn("vector", whole))


def build_index(rows: DataFrame, width: int, codewords: int, sample_rows: int, block_rows: int) -> tuple[MultiIndex, DataFrame]:
    """Fit the codebooks on a sample of ``rows`` and place every row in its
    cell.  Radii and counts come from all rows."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vec_id", "label", "vector").toArrow()
    ids, labels = (sample.column(i).to_numpy() for i in (0, 1))
    points = _matrix(sample.column(2).combine_chunks(), width)
    half = width // 2
    codes = [codebook(points[:, :half], codewords), codebook(points[:, half:], codewords)]

    def place(batches):
        import pyarrow as pa

        for batch in batches:
            own = _matrix(batch.column(2), width)
            columns = []
            for part, centres in ((own[:, :half], codes[0]), (own[:, half:], codes[1])):
                code = nearest_code(part, centres)
                columns += [pa.array(code.astype(np.int32)), pa.array(np.linalg.norm(part - centres[code], axis=1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "first", "first_off", "second", "second_off"])

    placed = stored(rows.select("vec_id", "label", "vector").mapInArrow(
        place, "vec_id long, label long, vector array<double>, first int, first_off double, second int, second_off double"), "placed-vectors")
    cells, radii = np.zeros((len(codes[0]), len(codes[1])), dtype=np.int64), [np.zeros(len(c)) for c in codes]
    # One row per cell of the two codebooks, whatever the table's size.
    for r in placed.groupBy("first", "second").agg(F.count("*").alias("n"), F.max("first_off").alias("a"), F.max("second_off").alias("b")).collect():
        cells[r["first"], r["second"]] = r["n"]
        radii[0][r["first"]] = max(radii[0][r["first"]], r["a"])
        radii[1][r["second"]] = max(radii[1][r["second"]], r["b"])
    return MultiIndex(codes, radii, cells, (ids, labels, points), block_rows), placed


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest of each row; minus infinity where there are fewer."""
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf)


def search_windows(placed: DataFrame, asked: DataFrame, index, k: int, same_label: bool) -> DataFrame:
    """For each window of scores, the ``k`` best rows of the anchor's own label
    or of all others.

    ``asked`` has a row per anchor: ``vec_id, label, vector`` and its windows,
    ``lows`` and ``highs``.  ``index`` is a broadcast ``MultiIndex``.  Returns
    ``anchor_id``, the window's place ``slot``, ``vec_id, score`` and ``rank``.
    """
    width = sum(c.shape[1] for c in index.value.codes)

    def fits(labels, own, ids, anchor_ids):
        return ((own[:, None] == labels[None, :]) == same_label) & (anchor_ids[:, None] != ids[None, :])

    def routed(batches):
        import pyarrow as pa

        shards = index.value.shards()
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                own, lows, highs = _matrix(part.column(2), width), part.column(3).to_pylist(), part.column(4).to_pylist()
                known_ids, known_labels, known = index.value.sample
                scores = np.where(fits(known_labels, labels, known_ids, ids), own @ known.T, -np.inf)
                out = []
                for i, row in enumerate(scores):
                    # What the sample holds already certifies part of a window.
                    lows[i] = [max(low, float(_best(np.where((row >= low) & (row <= high), row, -np.inf)[None, :], k)[0]))
                               for low, high in zip(lows[i], highs[i])]
                    wanted = {}
                    for first, second in index.value.visited(own[i], min(lows[i], default=np.inf)):
                        wanted.setdefault(first, []).append(second)
                    out += [(int(shards[:first].sum()) + n, i, seconds) for first, seconds in wanted.items() for n in range(shards[first])]
                take = pa.array([i for _, i, _ in out], pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard for shard, _, _ in out], pa.int32()), pa.array([True] * len(out)),
                    part.column(0).take(take), part.column(1).take(take), part.column(2).take(take),
                    pa.array([seconds for _, _, seconds in out], pa.list_(pa.int32())),
                    pa.array([lows[i] for _, i, _ in out], pa.list_(pa.float64())),
                    pa.array([highs[i] for _, i, _ in out], pa.list_(pa.float64()))],
                    names=["shard", "asks", "id", "label", "vector", "cells", "lows", "highs"])

    def scored(batches):
        shard, held, cells = None, [], {}
        for batch in batches:
            shards, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *edges], [*edges, len(batch)]):
                part = batch.slice(start, end - start)
                if shards[start] != shard:
                    shard, held, cells = shards[start], [], {}
                if not asks[start]:
                    held.append(part)
                    continue
                if held:
                    cells = _by_cell(held, width)
                    held = []
                for at in range(0, len(part), 256):
                    yield from matches(part.slice(at, 256), cells)

    def matches(part, cells):
        import pyarrow as pa

        anchor_ids, labels, own = part.column(2).to_numpy(), part.column(3).to_numpy(), _matrix(part.column(4), width)
        visits, lows, highs = (part.column(i).to_pylist() for i in (5, 6, 7))
        askers = {}
        for i, seconds in enumerate(visits):
            for second in seconds:
                askers.setdefault(second, []).append(i)
        slots = max(map(len, lows), default=0)
        low = np.array([row + [np.inf] * (slots - len(row)) for row in lows]).reshape(len(part), slots)
        high = np.array([row + [-np.inf] * (slots - len(row)) for row in highs]).reshape(len(part), slots)
        for second, who in askers.items():
            if second not in cells:
                continue
            ids, own_labels, vectors = cells[second]
            who = np.array(who)
            products = np.where(fits(own_labels, labels[who], ids, anchor_ids[who]), own[who] @ vectors.T, -np.inf)
            for slot in range(slots):
                inside = np.where((products >= low[who, slot, None]) & (products <= high[who, slot, None]), products, -np.inf)
                # The cell's k best, and rows that tie with the last of them.
                a, r = np.nonzero((inside >= _best(inside, k)[:, None]) & np.isfinite(inside))
                if len(a):
                    # Rows lie in ascending order of ids, so ties go to the smaller.
                    order = np.lexsort((r, -inside[a, r], a))
                    a, r = a[order], r[order]
                    nth = np.arange(len(a)) - np.searchsorted(a, a)
                    a, r = a[nth < k], r[nth < k]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(anchor_ids[who[a]]), pa.array(np.full(len(a), slot, np.int32)), pa.array(ids[r]),
                        pa.array(inside[a, r].astype(np.int64))], names=["anchor_id", "slot", "vec_id", "score"])

    shards = index.value.shards()
    starts = F.array(*(F.lit(int(x)) for x in np.cumsum(shards) - shards))
    parts = F.array(*(F.lit(int(x)) for x in shards))
    nothing = F.array().cast("array<double>")
    stock = placed.select(
        (F.get(starts, "first") + F.pmod(F.xxhash64("vec_id"), F.get(parts, "first"))).cast("int").alias("shard"), F.lit(False).alias("asks"),
        F.col("vec_id").alias("id"), "label", "vector", F.array("second").alias("cells"), nothing.alias("lows"), nothing.alias("highs"))
    questions = asked.select("vec_id", "label", "vector", "lows", "highs").mapInArrow(routed, _ROUTED)
    # A task holds the rows of one shard, and the anchors stream past them.
    found = stock.unionByName(questions).repartition("shard").sortWithinPartitions("shard", "asks", "id").mapInArrow(scored, _FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _by_cell(batches: list, width: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A shard's rows by their second codeword: ids, labels and vectors."""
    ids, labels = (np.concatenate([b.column(i).to_numpy() for b in batches]) for i in (2, 3))
    vectors = np.concatenate([_matrix(b.column(4), width) for b in batches])
    seconds = np.concatenate([b.column(5).flatten().to_numpy() for b in batches])
    return {int(s): (ids[seconds == s], labels[seconds == s], vectors[seconds == s]) for s in np.unique(seconds)}


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: float = 256, codewords: int = 32, sample_rows: int = 8192, block_rows: int = 16_384) -> DataFrame:
    """For each anchor and each of its nearest ``positives`` (rows of its own
    label), find the ``negatives`` nearest rows of other labels whose score is
    between ``low`` and ``high`` percent of the positive's.

    ``vectors`` holds ``vec_id, embedding, label``; ``anchors`` is a condition
    on its columns.  Components are multiplied by ``scale`` and rounded down, and
    a score is the inner product of such whole numbers, exact below 2**53.
    Higher scores come first and ties go to the smaller id.  The codebooks are
    fitted on ``sample_rows`` rows, but every row is placed in them and the
    result is exact.

    Rows take no part if their id, label or vector is null, if a component is
    null or not finite, or if their vector is of another length than most.
    Repeated rows count once, a positive at or below zero has no window but zero
    itself, and empty tables give an empty result.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, anchors, scale)
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.filter(F.size("vector") == common["width"]).distinct()
    # Of equal vectors of one label, only those with the smallest ids can be
    # among an anchor's nearest; one more, as an anchor never finds itself.
    copies = Window.partitionBy("vector", "label").orderBy("vec_id")
    kept = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= 1 + max(positives, negatives))
    built, placed = build_index(kept, common["width"], codewords, sample_rows, block_rows)
    index = spark.sparkContext.broadcast(built)
    asked = stored(rows.filter("anchor").select("vec_id", "label", "vector"), "anchors")
    everything = [F.array(F.lit(x)).alias(name) for name, x in (("lows", float("-inf")), ("highs", float("inf")))]
    near = stored(search_windows(placed, asked.select("*", *everything), index, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Positives of equal score share a window, and a negative score has none.
    windows = near.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set("positive_score")).alias("scores"))
    limits = [F.transform("scores", lambda s: F.ceil(s * low / 100).cast("double")).alias("lows"),
              F.transform("scores", lambda s: F.floor(s * high / 100).cast("double")).alias("highs")]
    found = search_windows(placed, asked.join(windows.select("vec_id", *limits), "vec_id"), index, negatives, False)
    placed_near = near.join(windows, near["anchor_id"] == windows["vec_id"]).select(
        "anchor_id", "positive_id", "positive_score", (F.array_position("scores", F.col("positive_score")) - 1).cast("int").alias("slot"))
    return placed_near.join(found, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
