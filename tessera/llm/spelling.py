"""Spelling variants: rare words grouped under a common word one edit away.

Two words one edit apart are found by an equality join of unlike signatures.
One word is cut into three disjoint chunks, of which an edit spares at least two;
the other gives its positional grams, and the spared chunks are among them,
shifted by one place at most.  Of pairs that share them, the third is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.llm.tokens import text_batches

#: Latin letters, accented ones included.
WORD = "[A-Za-zÀ-ÿ]+"
#: Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 500_000
#: More chunks leave fewer pairs to compare, but more pieces to shuffle.
CHUNKS = 3


def word_counts(docs: DataFrame, min_length: int) -> DataFrame:
    """``word, n``: how often each word of at least ``min_length`` letters
    occurs in column ``text``.  A-Z count as a-z."""

    def counted(batches):
        import re
        import string
        from collections import Counter

        import pyarrow as pa

        find = re.compile(WORD).findall
        lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

        def passed_on(counts):
            long = [(word.translate(lower), n) for word, n in counts.items() if len(word) >= min_length]
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], names=["word", "n"])

        counts = Counter()
        for batch in text_batches(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(find(text or ""))
            if len(counts) > HELD_WORDS:
                yield passed_on(counts)
                counts = Counter()
        yield passed_on(counts)

    return (docs.select(F.col("text").cast("string")).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _start(size: Column, number: Column | int) -> Column:
    """How many letters of a word of ``size`` letters precede a chunk."""
    return F.floor(size * number / CHUNKS).cast("int")


def _piece(size: Column, number: int, added: int) -> Column:
    """A word without one chunk, as join key, and that chunk.  The word is cut
    like one of ``size`` letters, and the chunk holds ``added`` letters more."""
    start, end = _start(size, number), _start(size, number + 1) + added
    spared = F.concat(F.substring("word", F.lit(1), start), F.substring("word", end + 1, size))
    return F.struct(spared.alias("spared"), size.alias("size"), F.lit(number).alias("number"),
                    F.substring("word", start + 1, end - start).alias("chunk"))


def words_one_edit_apart(words: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of different words in column ``word`` (each there
    once, of at least two letters) that one inserted, deleted or replaced code
    point turns into each other; each pair once, with their counts."""
    size, numbers = F.length("word"), range(CHUNKS)
    cut = words.select(F.col("n").alias("n_a"), F.explode(F.array(*(_piece(size, i, 0) for i in numbers))).alias("piece"))
    whole = words.select(F.col("n").alias("n_b"), F.explode(F.array(*(_piece(size - added, i, added) for i in numbers for added in (0, 1)))).alias("piece"))
    pairs = cut.select("n_a", "piece.*").withColumnRenamed("chunk", "chunk_a").join(
        whole.select("n_b", "piece.*").withColumnRenamed("chunk", "chunk_b"), ["spared", "size", "number"])
    longer = F.length("chunk_b") > F.length("chunk_a")
    # A letter added between two chunks is found with both; the later one counts.
    counts = (F.col("number") == CHUNKS - 1) | ~F.startswith("chunk_b", "chunk_a")
    start = _start(F.col("size"), F.col("number"))

    def word(chunk: str) -> Column:
        return F.concat(F.substring("spared", F.lit(1), start), chunk, F.substring("spared", start + 1, F.col("size")))

    return (pairs.filter((longer | (F.col("chunk_a") < F.col("chunk_b"))) & counts & (F.levenshtein("chunk_a", "chunk_b", 1) == 1))
            .select(word("chunk_a").alias("a"), "n_a", word("chunk_b").alias("b"), "n_b"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a form has none itself: ``word,
    root``.  Each step doubles the way, so a chain takes few of them."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-forms")
        if ways.filter("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.drop("moved")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Find for every word a much more frequent one that differs in one letter.

    Words are runs of Latin letters in column ``text`` with at least
    ``min_length`` (two or more) letters and ``min_count`` occurrences; A-Z
    count as a-z.  A word's form is the most frequent word one edit away (the
    first in code-point order if several are), if that one occurs at least
    ``ratio`` (above 1) times as often; its root is where a chain of forms ends.

    Other columns are ignored, null and empty texts hold no words, repeated
    rows count each time, and an empty table gives an empty result.

    Returns ``word, form, root, n, n_near, form_n``: ``n`` occurrences,
    ``n_near`` words one edit away; ``form`` and ``form_n`` are null for a word
    without a form, which is its own root.
    """
    words = stored(word_counts(docs, min_length).filter(F.col("n") >= min_count), "words")
    pairs = stored(words_one_edit_apart(words), "near-words")
    near = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(
        pairs.select("b", "a", "n_a"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    enough = F.col("form_n") >= ratio * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(enough, F.col("form")).alias("form"), F.when(enough, F.col("form_n")).alias("form_n")), "judged-words")
    roots = last_forms(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
