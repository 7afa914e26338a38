"""Document quality from an n-gram model of trusted text.

An interpolated modified Kneser-Ney model predicts each character from those
before it, whatever its script.  Counts and probabilities are tables keyed by
n-gram, spread over the cluster; they grow with the text and are never gathered.
The n-grams of each block of documents are listed once, joined with the counts,
and come back to the block's documents with their probabilities.  Documents that
are more perplexing than nearly all trusted text of their language are rejected.
"""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.llm.tokens import text_batches

ORDER = 5
#: Text that one task scores, and consecutive rows that stay together.
BLOCK_BYTES, BLOCK_ROWS = 64 << 20, 500
#: Text whose n-grams are worked out at once.
BATCH_CHARS = 500_000
_PLACE = ["_file", "_row"]
_STREAM = "block long, side boolean, number long, gram string, chance double, unseen double, texts binary"


def _located(docs: DataFrame) -> DataFrame:
    """Each document as a struct, and its place: a hash of its ``_file`` and its
    ``_row`` there.  A table that is not read straight from files is written to
    the shared folder first."""
    place = [F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        return docs.select(F.struct("*").alias("document"), *place)
    except AnalysisException:
        return stored(docs, "documents").select(F.struct("*").alias("document"), *place)


def _in_blocks(located: DataFrame) -> DataFrame:
    """Deal runs of documents to blocks of about ``BLOCK_BYTES`` of text."""
    size = located.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return located.withColumn("_block", F.pmod(F.xxhash64("_file", F.floor(F.col("_row") / BLOCK_ROWS)), F.lit(1 + size // BLOCK_BYTES)))


def find_codes(codes: np.ndarray, table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted``, which all occur, stands among the ascending
    ``codes``: mostly where their ``first_bits`` table says."""
    found = table[wanted >> np.uint64(64 - len(table).bit_length() + 1)]
    wrong = np.flatnonzero(codes[found] != wanted)
    found[wrong] = np.searchsorted(codes, wanted[wrong])
    return found


def first_bits(codes: np.ndarray, factor: int = 1) -> np.ndarray:
    """A table from the first bits of codes (times an odd ``factor``) to a place
    where they stand."""
    bits = len(codes).bit_length() + 2
    table = np.zeros(1 << bits, dtype=np.int32)
    table[codes * np.uint64(factor) >> np.uint64(64 - bits)] = np.arange(len(codes))
    return table


def occurrences(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A place in ``text`` for each of ``codes``, which are distinct and all occur
    there.  Codes that share their first bits are told apart by those of a multiple."""
    places, factor = np.full(len(codes), -1), 1
    while (places < 0).any():
        table = first_bits(codes, factor)
        at = table[text * np.uint64(factor) >> np.uint64(64 - len(table).bit_length() + 1)]
        hits = np.flatnonzero(codes[at] == text)
        places[at[hits]] = hits
        factor += 0x4A8BE922
    return places


def distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, in ascending order, and how often it occurs."""
    codes = np.sort(codes)
    edges = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, dtype=np.int64)
    return codes[edges], np.diff(np.append(edges, len(codes)))


def ngram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of all texts: a 64-bit code for each, where it starts among
    the code points of the padded texts, and how many each text has.  Texts begin
    and end with white space, and no n-gram spans two of them."""
    before = " " * (ORDER - 1)
    padded = "".join([f"{before}{text} " for text in texts])
    points = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    sizes = np.array([len(text) + 1 for text in texts])
    starts = np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)) * (ORDER - 1), sizes)
    return code_of([points[i:len(points) - ORDER + 1 + i] for i in range(ORDER)])[starts], starts, sizes


def code_of(characters: list[np.ndarray]) -> np.ndarray:
    """A code for each n-gram, given all first characters, all second ones and so
    on; mixed so that different n-grams differ."""
    codes = np.zeros(len(characters[0]), dtype=np.uint64)
    for own in characters:
        codes ^= own
        codes *= np.uint64(0x9E3779B97F4A7C15)
        codes ^= codes >> np.uint64(29)
    return codes


def _packed(docs: DataFrame) -> DataFrame:
    """Documents as compressed batches, so that little is moved when a block's
    documents meet its n-grams."""

    def packed(batches):
        import pyarrow as pa

        for batch in text_batches(batches, "text", BATCH_CHARS):
            blocks = batch.column("_block").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(batch)]
            for start, end in zip(edges, edges[1:]):
                out = pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
                with pa.ipc.new_stream(out, batch.schema, options=options) as file:
                    file.write_batch(batch.slice(start, end - start))
                yield pa.RecordBatch.from_pydict({
                    "block": [int(blocks[start])], "side": [False], "number": pa.array([None], pa.int64()), "gram": pa.array([None], pa.string()),
                    "chance": pa.array([None], pa.float64()), "unseen": pa.array([None], pa.float64()), "texts": pa.array([out.getvalue().to_pybytes()], pa.binary())})

    return docs.select("_block", F.xxhash64(*_PLACE).alias("_key"), *_PLACE, F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(packed, _STREAM)


def _beside(docs: DataFrame, side: DataFrame, work, schema: str) -> DataFrame:
    """Run ``work(blocks)`` where each block's documents stream past its rows of
    ``side``.  ``blocks`` yields for each block its side rows, as an Arrow table,
    and an iterator of its documents' batches."""
    columns = [F.col(f"`{name}`") if name in side.columns else F.lit(None).cast(kind).alias(name)
               for name, kind in (field.split() for field in _STREAM.split(", ")) if name != "side"]
    side = side.select(columns[0], F.lit(True).alias("side"), *columns[1:])

    def run(batches):
        import itertools

        import pyarrow as pa

        def parts():
            for batch in batches:
                keys = np.stack([batch.column("block").to_numpy(), batch.column("side").to_numpy(zero_copy_only=False)], axis=1)
                edges = [0, *(np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1), len(batch)]
                for start, end in zip(edges, edges[1:]):
                    if end > start:
                        yield int(keys[start, 0]), bool(keys[start, 1]), batch.slice(start, end - start)

        def blocks():
            for _, own in itertools.groupby(parts(), key=lambda part: part[0]):
                known, first = [], None
                for _, is_side, part in own:
                    if not is_side:
                        first = part
                        break
                    known.append(part)
                rest = itertools.chain([] if first is None else [first], (part for _, _, part in own))
                yield known, (batch for part in rest for blob in part.column("texts") for batch in pa.ipc.open_stream(blob.as_buffer()))

        yield from work(blocks())

    # Side rows come first, as false sorts before true in the reverse order.
    return side.unionByName(_packed(docs)).repartition("block").sortWithinPartitions("block", F.desc("side")).mapInArrow(run, schema)


def block_ngrams(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``block, gram, n``: every n-gram in each block of documents, and how often
    it occurs in those that ``trusted`` names by their place."""

    def listed(blocks):
        import pyarrow as pa

        for known, batches in blocks:
            keys = np.concatenate([part.column("number").to_numpy() for part in known]) if known else []
            seen, counts, grams, block = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), [], None
            for batch in batches:
                block = batch.column("_block")[0].as_py()
                texts = [text or "" for text in batch.column("text").to_pylist()]
                codes, starts, sizes = ngram_codes(texts)
                good = np.isin(batch.column("_key").to_numpy(), keys)
                found, _ = distinct(codes)
                new = found[~np.isin(found, seen, assume_unique=True)]
                padded = "".join([" " * (ORDER - 1) + text + " " for text in texts])
                grams.append((new, pa.array([padded[at:at + ORDER] for at in starts[occurrences(new, codes)].tolist()], pa.string())))
                at = np.searchsorted(seen, new)
                seen, counts = np.insert(seen, at, new), np.insert(counts, at, 0)
                own, n = distinct(codes[np.repeat(good, sizes)])
                counts[np.searchsorted(seen, own)] += n
            for codes, strings in grams:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), block)), strings, pa.array(counts[np.searchsorted(seen, codes)])],
                                                 names=["block", "gram", "n"])
            pa.default_memory_pool().release_unused()

    return _beside(docs, trusted, listed, "block long, gram string, n long")


def discounts(ones: int, twos: int, threes: int, fours: int) -> list[float]:
    """Modified Kneser-Ney discounts for n-grams seen once, twice and more
    often, from how many n-grams have the counts 1 to 4."""
    if not (ones and twos and threes):
        return [0.5, 0.75, 0.9]
    share = ones / (ones + 2 * twos)
    raw = [1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes]
    return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1)]


def ngram_chances(grams: DataFrame) -> DataFrame:
    """``gram, chance, unseen``: the log-probability of the last character of each
    n-gram in ``grams`` after the others, under a model of the counts ``n``, and
    what it would be if the n-gram had occurred once less.

    Shorter n-grams count in how many different contexts they occur.  Each level
    gives part of its probability to the level below, and the lowest to all
    characters alike, one of them for those never seen."""
    counts = grams.filter("n > 0").groupBy("gram").agg(F.sum("n").alias("n"))
    levels = [counts]
    for _ in range(ORDER - 1):
        levels.append(levels[-1].groupBy(F.substring("gram", 2, ORDER).alias("gram")).agg(F.count("*").alias("n")))
    seen = levels[0].withColumn("level", F.lit(ORDER))
    for below, level in enumerate(levels[1:], 1):
        seen = seen.unionByName(level.withColumn("level", F.lit(ORDER - below)))
    seen = stored(seen, "ngram-counts")
    of_count = [F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
    # One row per length of n-grams.
    cuts = {r["level"]: (discounts(r["n1"], r["n2"], r["n3"], r["n4"]), r["size"])
            for r in seen.groupBy("level").agg(F.count("*").alias("size"), *of_count).collect()}
    characters = 1 + (cuts[1][1] if cuts else 0)
    chances = None
    for level in range(1, ORDER + 1):
        cut = cuts.get(level, ([0.5, 0.75, 0.9], 0))[0]
        context = F.substring("gram", 1, level - 1)

        def discount(n: Column) -> Column:
            return F.when(n < 1, 0.0).when(n == 1, cut[0]).when(n == 2, cut[1]).otherwise(cut[2])

        own = seen.filter(F.col("level") == level).select("gram", context.alias("context"), "n", discount(F.col("n")).alias("cut"))
        around = own.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("freed"))
        wanted = grams.select(F.substring("gram", ORDER + 1 - level, level).alias("gram")).distinct().withColumn("context", context)
        found = wanted.join(own.select("gram", "n", "cut"), "gram", "left").join(around, "context", "left")
        if chances is None:
            found = found.withColumns({"lower": F.lit(1 / characters), "lower_unseen": F.lit(1 / characters)})
        else:
            found = found.withColumn("shorter", F.substring("gram", 2, ORDER)).join(chances.select(
                F.col("gram").alias("shorter"), F.col("chance").alias("lower"), F.col("unseen").alias("lower_unseen")), "shorter")
        share = F.coalesce((F.col("n") - F.col("cut")) / F.col("total"), F.lit(0.0))
        chance = share + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * F.col("lower")
        # An n-gram seen once leaves its contexts, too, if it goes.
        below = F.when(F.col("n") == 1, F.col("lower_unseen")).otherwise(F.col("lower"))
        less, left = F.col("n") - 1, F.col("total") - 1
        freed = F.col("freed") - F.col("cut") + discount(less)
        unseen = F.when(F.col("n").isNull(), chance).when(left == 0, below).otherwise((less - discount(less) + freed * below) / left)
        chances = found.select("gram", chance.alias("chance"), unseen.alias("unseen"))
    return chances.select("gram", F.log("chance").alias("chance"), F.log("unseen").alias("unseen"))


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Per-character perplexity of each document with text under a model of the
    trusted ones: ``_file, _row, doc_id, lang, size, perplexity``.  Both tables
    name documents by block and place.

    The model knows the trusted documents.  To make them comparable with others,
    each of their n-grams counts as though it had occurred once less."""

    def scored(blocks):
        import pyarrow as pa
        import pyarrow.compute as pc

        for known, batches in blocks:
            if not known:
                continue
            side = pa.Table.from_batches(known).select(["number", "gram", "chance", "unseen"])
            known.clear()
            is_gram = side.column("gram").is_valid()
            keys, side = side.filter(pc.invert(is_gram)).column("number").to_numpy(), side.filter(is_gram)
            joined = "".join([gram for part in side.column("gram").chunks for gram in part.to_pylist()])
            points = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
            codes = code_of(list(points.reshape(-1, ORDER).T))
            chances, unseen = (side.column(name).to_numpy() for name in ("chance", "unseen"))
            order = np.argsort(codes)
            codes, chances, unseen = codes[order], chances[order], unseen[order]
            table = first_bits(codes)
            for batch in batches:
                texts = [text or "" for text in batch.column("text").to_pylist()]
                own, _, sizes = ngram_codes(texts)
                at, firsts = find_codes(codes, table, own), np.cumsum(sizes) - sizes
                trained = np.isin(batch.column("_key").to_numpy(), keys)
                totals = np.where(trained, np.add.reduceat(unseen[at], firsts), np.add.reduceat(chances[at], firsts))
                values = [value if text else None for text, value in zip(texts, np.exp(-totals / sizes).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in (*_PLACE, "doc_id", "lang")), pa.array(sizes - 1, pa.int64()), pa.array(values, pa.float64())],
                    names=[*_PLACE, "doc_id", "lang", "size", "perplexity"])

    keys = trusted.select(F.col("_block").alias("block"), F.xxhash64(*_PLACE).alias("number"))
    grams = stored(block_ngrams(docs, keys), "block-ngrams")
    side = grams.select("block", "gram").join(ngram_chances(grams), "gram").unionByName(keys, allowMissingColumns=True)
    return _beside(docs, side, scored, "_file long, _row long, doc_id long, lang string, size long, perplexity double")


def _judged(located: DataFrame, trusted: DataFrame, quantile: float) -> DataFrame:
    ids = trusted.select(F.col("doc_id").cast("long")).distinct()
    docs = _in_blocks(located.select("document.doc_id", "document.lang", "document.text", *_PLACE))
    known = stored(docs.select("_block", *_PLACE, F.col("doc_id").cast("long").alias("doc_id"))
                   .join(ids, "doc_id", "left_semi").drop("doc_id"), "trusted-places")
    scores = stored(perplexities(docs, known), "perplexities")
    name = F.coalesce("lang", F.lit(""))
    known = scores.join(known, _PLACE, "left_semi").filter("perplexity IS NOT NULL").withColumn("name", name)

    def excess(median: str) -> Column:
        return (F.log("perplexity") - F.col(median)) * F.sqrt("size")

    # Each language's row and, under a null name, that of all together.
    middle = known.rollup("name").agg(F.percentile_approx(F.log("perplexity"), 0.5, 10_000).alias("median"))
    limits = (known.join(middle.filter("name IS NOT NULL"), "name").rollup("name")
              .agg(F.percentile_approx(excess("median"), quantile, 10_000).alias("most")))
    bounds = stored(middle.join(limits, middle["name"].eqNullSafe(limits["name"])).select(middle["name"], "median", "most"),
                    "perplexity-limits")
    overall = bounds.filter("name IS NULL").select(F.col("median").alias("any_median"), F.col("most").alias("any_most")).first()
    any_median, any_most = overall or (0.0, float("inf"))
    judged = scores.withColumn("name", name).join(bounds.filter("name IS NOT NULL"), "name", "left").withColumns(
        {"median": F.coalesce("median", F.lit(any_median)), "most": F.coalesce("most", F.lit(any_most))})
    accepted = F.col("perplexity").isNotNull() & (excess("median") <= F.col("most"))
    return judged.select(*_PLACE, "doc_id", "lang", "perplexity", accepted.alias("accepted"))


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.999) -> DataFrame:
    """Score all documents with a model of the trusted ones and accept those
    that are no more perplexing than the given share of trusted text in their
    language.

    ``docs`` needs ``doc_id, text, lang`` and ``trusted`` holds the
    ``doc_id`` of trusted documents; other columns are ignored.  Documents
    are compared by how far their log-perplexity lies above their language's
    median, times the square root of their length, as chance alone makes short
    texts vary more.  A language without trusted text gets the limits of all
    languages together, and a null language is one of its own.  Null and empty
    texts have no perplexity and are rejected; without any trusted text all
    others are accepted.  The perplexity of trusted documents leaves out what they
    add to the model themselves.  Repeated rows, and rows that share an id or lack one,
    get a row each, judged by their own text.

    Returns ``doc_id, lang, perplexity, accepted``.
    """
    return _judged(_located(docs), trusted, quantile).drop(*_PLACE)


def drop_poor(docs: DataFrame, trusted: DataFrame, quantile: float = 0.999) -> DataFrame:
    """The documents that :func:`judge_quality` accepts, with all their columns.
    Each row stands for itself, also where ids are null or repeated."""
    located = _located(docs)
    poor = _judged(located, trusted, quantile).filter("NOT accepted").select(*_PLACE)
    return located.join(poor, _PLACE, "left_anti").select("document.*")
