"""A training corpus from raw documents, in five stages.

Each stage reads what the one before has written: documents of poor quality,
exact copies and near copies go, sources are mixed to target weights, and what
is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.exact_dedup import drop_exact_copies
from tessera.llm.jobs import corpus_margins, word_number
from tessera.llm.mixing import draw_documents
from tessera.llm.packing import pack_documents
from tessera.llm.quality import drop_poor
from tessera.llm.simhash import drop_near_duplicates
from tessera.llm.stored import stored
from tessera.llm.tokens import tokenizer_file
from tessera.storage import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of text labelled good finds odd, null and
    empty ones among them.  Each row is judged by its own text, also where ids are
    null or repeated."""
    return drop_poor(docs, read_table(spark, sf_dir, "labels").filter("quality = 1"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal text, keep that with the largest id."""
    return drop_exact_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep one document.  Rows with null or
    repeated ids are compared like any other."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target
    shares."""
    return draw_documents(docs, corpus_margins(), word_number())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_quality),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_version),
    ("mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read
    again, so a lost executor costs no more than the stage at work."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
