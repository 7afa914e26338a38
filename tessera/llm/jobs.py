"""The subpackage's operators applied to whole stored tables.

Each job reads ``<base_dir>/<table>.parquet`` and returns the operator's
result as plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chat import chat_windows, conversation_digests
from tessera.llm.exact_dedup import exact_copies
from tessera.llm.mixing import mix_documents, topic_of
from tessera.llm.nearest import nearest_vectors
from tessera.llm.packing import pack_documents, packed_index
from tessera.llm.quality import judge_quality
from tessera.llm.simhash import near_duplicates
from tessera.llm.stored import stored
from tessera.llm.surrogates import replace_private
from tessera.llm.token_files import token_index, write_token_files
from tessera.llm.tokens import tokenizer_file
from tessera.llm.toxicity import score_toxicity, train_on_labels
from tessera.llm.web_archive import archive_index, write_archive
from tessera.storage import read_table, scratch_dir


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all documents packed into training sequences of 1,024 tokens, and
    read them back: where each piece lies, with a checksum of its ids."""
    id_type = "<u2"  # The vocabulary has 50,000 tokens.
    packed = pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file(), id_type=id_type)
    return packed_index(stored(packed, "packed"), id_type)


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all documents' token ids as ORC files and read them back: where
    each document's ids start, how many there are, and their checksum."""
    path = scratch_dir(spark, "token-ids")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_file())
    return token_index(spark, path)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints over three-word shingles
    differ in at most three bits, directly or over others."""
    return near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=3)


def quality_perplexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all documents by a character model of those labelled good."""
    good = read_table(spark, base_dir, "labels").filter("quality = 1")
    return judge_quality(read_table(spark, base_dir, "documents"), good)


def exact_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find all documents of equal text and keep that with the largest id."""
    return exact_copies(read_table(spark, base_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for toxicity.  A fifth of the ids is held out: their
    labels are never learned from, so they can measure the classifier."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, base_dir, "documents")
    classifier = train_on_labels(docs, read_table(spark, base_dir, "labels").filter(~held_out))
    return score_toxicity(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def corpus_margins() -> dict[str, Column]:
    """What a mixture of documents balances."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.coalesce("text", F.lit("")))}


def word_number() -> Column:
    """Size of a document in words."""
    return F.regexp_count("text", F.lit(r"\S+"))


def mixture_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have smoothed
    shares of the words: each document's cell, probability and draw."""
    drawn = mix_documents(read_table(spark, base_dir, "documents"), corpus_margins(), word_number())
    return drawn.select("doc_id", "mix.source", "mix.lang", "mix.topic", F.col("mix.tokens").alias("words"), "probability", "drawn")


def private_surrogates(spark: SparkSession, base_dir: str, key: str = "example key") -> DataFrame:
    """All documents with personal data and secrets replaced.  Give a secret
    ``key`` for texts that leave your hands."""
    return replace_private(read_table(spark, base_dir, "documents"), key).select("doc_id", "text", "replaced")


def web_archive_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives and read the archives back: each
    record's type, payload size and digest, and the record it refers to."""
    path = scratch_dir(spark, "web-archive")
    write_archive(read_table(spark, base_dir, "pages"), path)
    return archive_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Store conversations as training windows of 1,024 tokens, and read them
    back: digests of each conversation's turns and of what is trained on."""
    return conversation_digests(stored(chat_windows(conversations, budget=1024), "chat-windows"))
