import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import jobs
from tessera.llm.stored import stored


def test_each_stage_keeps_clean_documents_and_drops_its_own(spark, data_dir, plain_ids):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stored(stage(spark, docs, folder), "stage")
        assert out.columns == docs.columns
        kept = {r["doc_id"]: r["text"] for r in out.collect()}
        assert kept and kept.items() <= left.items()
        if name == "exact copies":
            assert Counter(kept.values()) == Counter(set(left.values()))
        docs, left = out, kept
    packed = corpus_pipeline.pack(spark, docs, folder)
    ids = {}
    for r in sorted(packed.collect(), key=lambda r: (r["doc_id"], r["start"])):
        ids.setdefault(r["doc_id"], []).extend(r["ids"])
    assert ids == {doc: [*plain_ids(text), 2] for doc, text in left.items()}


def test_stages_take_empty_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).collect() == []


def test_stages_take_odd_rows_and_columns_of_any_name(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plain = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["mix", "probability", "drawn", "place", "_place", "_file", "_row", "_block", "document", "number", "component_id", "chance", "cell"]
    docs = plain.withColumns({name: F.col("doc_id") for name in names})
    # A third of the ids are null, and the others there twice.
    docs = stored(docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") - F.col("doc_id") % 3 + 1)), "odd")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stored(stage(spark, docs, folder), "stage")
        assert out.columns == docs.columns and out.exceptAll(docs).isEmpty(), name
        assert 0 < out.count() <= docs.count() and (name == "mixture" or out.filter("doc_id IS NULL").count() > 10)
        if name == "exact copies":
            assert out.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_jobs_return_a_row_per_document(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ids = {r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    for job in (jobs.quality_perplexity, jobs.mixture_draw, jobs.private_surrogates, jobs.toxicity_scores, jobs.exact_copy_groups,
                jobs.token_file_index, jobs.near_copies):
        assert Counter(r["doc_id"] for r in job(spark, folder).collect()) == Counter(ids)
