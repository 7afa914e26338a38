"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits are cut into
``max_bits // 2 + 1`` segments, so few that one pair of segments differs in at
most one bit.  Such a pair agrees when the bit is left out.  Each fingerprint
is therefore indexed under every segment as it is and under every segment with
one bit deleted; equal keys are joined and the full distance verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.stored import stored
from tessera.llm.tokens import text_batches

SEED = 42
#: Stands for "no bit deleted" among the bit places of a segment.
WHOLE = 127


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is set if
    more than half of the shingles' XXH64 hashes have it.  A-Z count as a-z;
    words are what ASCII white space parts.  Fewer words than a shingle count
    as one shingle; no words give 0."""
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(size)))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint's 64 bits as a signed long."""

    def hashed(batches):
        import numpy as np
        import pyarrow as pa

        for batch in text_batches(batches, "text"):
            own = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(own, dtype=np.uint64).view(np.int64))], names=["doc_id", "fp"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(hashed, "doc_id long, fp long"))


def _variants(fp: Column, max_bits: int, bit: int) -> Column:
    """Index keys of a fingerprint: its whole segments, and its segments with
    one bit deleted, for each place where that bit is ``bit``.  Of two
    segments that differ in one bit, one has 0 there and the other 1, so they
    meet once, and equal segments meet in the whole one only."""
    count = max_bits // 2 + 1
    keys = []
    for number in range(count):
        low, high = 64 * number // count, 64 * (number + 1) // count
        segment = F.shiftrightunsigned(fp, low)
        if high - low < 64:
            segment = segment.bitwiseAND(F.lit((1 << (high - low)) - 1))
        keys.append(_key(number, F.lit(WHOLE), segment))
        keys += [F.when(F.getbit(segment, F.lit(i)) == bit,
                        _key(number, F.lit(i), segment.bitwiseAND(F.lit(~(1 << i) if i < 63 else (1 << 63) - 1))))
                 for i in range(high - low)]
    return F.array_compact(F.array(*keys))


def _key(segment_number: int, place: Column, rest: Column) -> Column:
    return F.struct((place + 128 * segment_number).cast("short").alias("place"), rest.alias("rest"))


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """All pairs of different fingerprints at most ``max_bits`` bits apart,
    as ``a, b``.  ``distinct`` holds each fingerprint ``fp`` once, with the id
    ``node`` that stands for it.

    Each fingerprint has dozens of keys, so a table that looks small enough to
    broadcast is not; the keys are shuffled whatever the table's size."""
    sides = [distinct.select(F.col("node").alias(name), F.col("fp").alias(f"fp_{name}"),
                             F.explode(_variants(F.col("fp"), max_bits, bit)).alias("key"))
             .select(name, f"fp_{name}", "key.place", "key.rest") for name, bit in (("a", 0), ("b", 1))]
    apart = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b")))
    whole = F.col("place") % 128 == WHOLE
    return (sides[0].join(sides[1].hint("merge"), ["place", "rest"])
            .filter((apart <= max_bits) & (~whole | (F.col("a") < F.col("b"))))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others,
    by at most ``max_bits`` differing bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts have fingerprint zero and link like any other; repeated
    rows return a row each; an empty table gives an empty result.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` of its group.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    # Equal fingerprints are one node, so copies never multiply into pairs.
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    # Groups compress so well on disk that their size in memory is misjudged.
    groups = connected_components(fingerprint_links(nodes, max_bits)).hint("merge")
    named = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group that :func:`near_duplicates` finds, with all
    its columns.  Rows are told apart by a number of their own, so ids may be null
    or repeated."""
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document")), "numbered-documents")
    groups = near_duplicates(numbered.select(F.col("number").alias("doc_id"), "document.text"), shingle_words, max_bits)
    copies = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("number"))
    return numbered.join(copies, "number", "left_anti").select("document.*")
