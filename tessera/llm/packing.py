"""Best-fit-decreasing packing of token sequences.

Documents become pieces of at most ``capacity`` tokens.  Best-fit decreasing
only looks at lengths, and there are at most ``capacity`` different ones, so
the packing of a corpus of any size is planned from the count of pieces of
each length.  The plan says, for runs of equal pieces, which sequences and
offsets they take; pieces find their place by their rank among the pieces of
their length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.llm.tokens import encoder, shared_definition, text_batches


class OpenBins:
    """Segment tree over remaining capacities: ``tightest(n)`` finds the
    smallest remaining capacity of at least ``n`` that has open bins."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.leaves)

    def set(self, remaining: int, has_bins: bool) -> None:
        node = self.leaves + remaining
        self.tree[node] = has_bins
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        node = self.leaves + length
        if self.tree[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


@dataclass
class Run:
    """``count`` pieces of one length, from rank ``first`` on, that take the
    sequences from ``sequence`` on, one each, at ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over ``counts`` (pieces by length).  Pieces of one
    length are placed in runs, with the result of placing them one by one."""
    tree, groups, runs, sequences = OpenBins(capacity), {}, [], 0

    def reopen(remaining: int, start: int, bins: int) -> None:
        groups.setdefault(remaining, []).append((start, bins))
        tree.set(remaining, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            remaining = tree.tightest(length)
            if remaining is None:
                remaining = capacity
                start, bins = sequences, -(-left // (capacity // length))
                sequences += bins
            else:
                start, bins = groups[remaining].pop()
                tree.set(remaining, bool(groups[remaining]))
            # A bin stays the tightest while it has room, so each takes as
            # many pieces as fit; the last one used takes what is left.
            per_bin = remaining // length
            taken = min(left, bins * per_bin)
            full, rest = divmod(taken, per_bin)
            for at, n, each in ((start, full, per_bin), (start + full, 1, rest)):
                if n and each:
                    for k in range(each):
                        runs.append(Run(length, rank, n, at, capacity - remaining + k * length))
                        rank += n
                    reopen(remaining - each * length, at, n)
            used = full + (rest > 0)
            if used < bins:
                reopen(remaining, start + used, bins - used)
            left -= taken
    return runs


def cut_points(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole ones of ``capacity``
    tokens after a first one that takes the rest."""
    if length <= capacity:
        return [(0, length)]
    first = length % capacity
    return ([(0, first)] if first else []) + [(at, capacity) for at in range(first, length, capacity)]


def piece_schema(id_type: str | None) -> str:
    """Columns of a piece; its ids are an array, or bytes if they have a type."""
    return f"doc_id long, piece int, start long, length long, ids_crc32 long, ids {'binary' if id_type else 'array<int>'}"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_type: str | None = None) -> DataFrame:
    """Pieces of every document, numbered within their task and length."""
    definition = shared_definition(docs.sparkSession, tokenizer)

    def pieces(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = np.array([end_id], dtype="<u4").tobytes()
        encode = encoder(definition.value).encode

        def kept(own: bytes):
            ids = np.frombuffer(own, dtype="<i4")
            if id_type is None:
                return ids
            if ids.max() > np.iinfo(id_type).max:
                raise ValueError(f"token id {ids.max()} does not fit the type {id_type}")
            return ids.astype(id_type).tobytes()

        for batch in text_batches(batches, "text"):
            rows = []
            for doc, packed in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                packed += end
                for piece, (start, length) in enumerate(cut_points(len(packed) // 4, capacity)):
                    own = packed[4 * start:4 * (start + length)]
                    rows.append((doc, piece, start, length, zlib.crc32(own), kept(own), part, seen[length]))
                    seen[length] += 1
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary() if id_type else pa.list_(pa.int32()),
                     pa.int32(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids", "part", "place_in_part")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pieces, piece_schema(id_type) + ", part int, place_in_part long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   id_type: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as
    best-fit decreasing finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null or empty text is one piece holding only ``end_id``; a longer text
    than ``capacity`` is cut, the first piece taking the rest; repeated rows
    are packed each; an empty table gives an empty result.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, ids,
    sequence_id, offset``.  ``ids`` is an array of integers.  With a NumPy
    integer type as ``id_type``, such as ``<u2``, it is the bytes of ids of that
    type, which cost less to write and read; an id that does not fit is an error.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, id_type), "pieces")
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = sorted(plan_packing(counts, capacity), key=lambda r: (r.length, r.first))
    # The plan's size depends on the capacity, not on the number of documents.
    plan = spark.sparkContext.broadcast([(r.length, r.first, r.sequence, r.offset) for r in runs])

    def place(batches):
        import numpy as np
        import pyarrow as pa

        length, first, sequence, offset = np.array(plan.value, dtype=np.int64).reshape(-1, 4).T
        for batch in batches:
            own = batch.column("length").to_numpy()
            rank = batch.column("place_in_part").to_numpy() + batch.column("before").to_numpy()
            run = np.empty(len(own), dtype=np.int64)
            for value in np.unique(own):
                low, high = np.searchsorted(length, [value, value + 1])
                here = own == value
                run[here] = low + np.searchsorted(first[low:high], rank[here], side="right") - 1
            kept = [n for n in batch.schema.names if n not in ("part", "place_in_part", "before")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(sequence[run] + rank - first[run]), pa.array(offset[run])],
                names=[*kept, "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    placed = pieces.select(*columns, "part", "place_in_part").join(parts.select("length", "part", "before"), ["length", "part"])
    return placed.select(*columns, "part", "place_in_part", "before").mapInArrow(
        place, piece_schema(id_type) + ", sequence_id long, offset long")


def packed_index(packed: DataFrame, id_type: str | None = None) -> DataFrame:
    """Where each piece of ``packed`` lies, with ``length`` and ``ids_crc32``
    taken from the ids that it holds: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``.  ``id_type`` is that given to
    ``pack_documents``."""

    def indexed(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            ids = batch.column("ids")
            if id_type:
                pieces = [np.frombuffer(piece, dtype=id_type) for piece in ids.to_pylist()]
            else:
                ends = np.cumsum(ids.value_lengths().to_numpy())
                pieces = np.split(ids.flatten().to_numpy(), ends[:-1])[:len(ends)]
            own = {"length": pa.array(map(len, pieces), pa.int64()),
                   "ids_crc32": pa.array([zlib.crc32(piece.astype("<u4")) for piece in pieces], pa.int64())}
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
            yield pa.RecordBatch.from_arrays([own[n] if n in own else batch.column(n) for n in names], names=names)

    return packed.select("doc_id", "piece", "start", "ids", "sequence_id", "offset").mapInArrow(
        indexed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """Token ids of each packed sequence: ``sequence_id, ids``.  A sequence
    holds ``capacity`` tokens at most, so its pieces fit one row."""
    placed = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(placed, lambda p: p["ids"])).alias("ids"))
