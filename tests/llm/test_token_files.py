import glob
import zlib

import numpy as np

from tessera.llm import token_files


def test_files_give_back_every_id_in_order(spark, tokenizer, plain_ids, tmp_folder):
    texts = {9: "nine", -4: None, 3: "", 5: "a  b\n\n c", 7: "word " * 300, 8: "nine"}
    rows = [(i, t, 7) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(4)
    path = f"{tmp_folder}/ids"
    token_files.write_token_files(docs, path, tokenizer)
    got = {r["doc_id"]: r for r in token_files.token_index(spark, path).collect()}
    start = 0
    for doc in sorted(texts):
        ids = [*plain_ids(texts[doc]), 0]
        assert (got[doc]["start"], got[doc]["n_tokens"]) == (start, len(ids))
        assert got[doc]["ids_crc32"] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert len(got) == len(texts)
    seven = token_files.read_token_files(spark, path).filter("doc_id = 7")
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,7)]" in seven._jdf.queryExecution().toString()
    assert seven.first()["ids"] == [*plain_ids(texts[7]), 0]


def test_repeated_rows_and_empty_tables(spark, tokenizer, tmp_folder):
    twice = spark.createDataFrame([(1, "same"), (1, "same"), (None, "none")], "doc_id long, text string")
    token_files.write_token_files(twice, f"{tmp_folder}/twice", tokenizer)
    rows = token_files.token_index(spark, f"{tmp_folder}/twice").collect()
    assert sorted((r["doc_id"] or 0, r["start"]) for r in rows) == [(0, 0), (1, 2), (1, 4)]
    token_files.write_token_files(twice.limit(0), f"{tmp_folder}/none", tokenizer)
    assert token_files.token_index(spark, f"{tmp_folder}/none").count() == 0


def test_files_hold_bloom_filters_on_document_ids(spark, tokenizer, tmp_folder):
    docs = spark.range(500).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    token_files.write_token_files(docs, f"{tmp_folder}/ids", tokenizer)
    import pyarrow.orc

    for file in glob.glob(f"{tmp_folder}/ids/part-*.orc"):
        assert pyarrow.orc.ORCFile(file).nstripes >= 1
    dump = spark._jvm.org.apache.orc.OrcFile
    path = spark._jvm.org.apache.hadoop.fs.Path(glob.glob(f"{tmp_folder}/ids/part-*.orc")[0])
    reader = dump.createReader(path, dump.readerOptions(spark._jsc.hadoopConfiguration()))
    footer = reader.rows()
    stripe = reader.getStripes().get(0)
    kinds = [str(s.getKind()) for s in footer.readStripeFooter(stripe).getStreamsList()]
    assert any("BLOOM_FILTER" in kind for kind in kinds) and "ROW_INDEX" in kinds
