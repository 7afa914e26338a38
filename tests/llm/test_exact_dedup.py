import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.llm import exact_dedup

TEXTS = [(1, "a"), (2, None), (3, "a"), (4, ""), (5, "a "), (6, "A"), (7, "b" * 300_000), (8, "b" * 300_000), (9, "é"),
         (10, "é"), (9, "é")]


def wanted(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    return sorted((doc, max(groups[text or ""]), len(groups[text or ""]), hashlib.sha256((text or "").encode()).hexdigest())
                  for doc, text in rows)


def test_the_largest_id_of_equal_texts_stays(spark):
    docs = spark.createDataFrame([(*r, "x") for r in TEXTS], "doc_id long, text string, digest string").repartition(3)
    rows = exact_dedup.exact_copies(docs).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["digest"]) for r in rows) == wanted(TEXTS)
    kept = sorted(r["doc_id"] for r in rows if r["kept"])
    assert kept == [3, 4, 5, 6, 8, 9, 10]
    stays = exact_dedup.drop_exact_copies(docs)
    assert stays.columns == docs.columns and sorted(r["doc_id"] for r in stays.collect()) == kept
    assert exact_dedup.exact_copies(docs.limit(0)).collect() == []


def test_colliding_digests_do_not_merge_texts(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = exact_dedup.exact_copies(docs, digest=lambda text: (F.length(text) % 2).cast("string")).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == [r[:3] for r in wanted(TEXTS)]


def test_state_outlives_a_run(spark, tmp_folder):
    place = "named_struct('file_path', 'f', 'row_index', id) AS place"
    first = spark.range(4).selectExpr("string(id % 2) AS digest", "id AS doc_id", place)
    first.write.parquet(f"{tmp_folder}/records")
    exact_dedup.fold_records(spark, f"{tmp_folder}/records", f"{tmp_folder}/state").collect()
    spark.range(7, 8).selectExpr("string(id % 2) AS digest", "id AS doc_id", place).write.mode("append").parquet(f"{tmp_folder}/records")
    groups = exact_dedup.fold_records(spark, f"{tmp_folder}/records", f"{tmp_folder}/state").collect()
    assert sorted((r["digest"], r["group_size"], r["keep"]["doc_id"]) for r in groups) == [("0", 2, 2), ("1", 3, 7)]
