import json

import pytest
from pyspark.ml.linalg import SparseVector, Vectors
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import files, records, vectors


def test_csv_round_trip_with_quotes_commas_and_nulls(spark, tmp_folder):
    rows = [(1, 'Smith, Mr. "Bob"', None, 1.1), (2, "", "B41 B43", None), (3, "plain", "x", 2.0)]
    df = spark.createDataFrame(rows, "id int, name string, cabin string, fare double")
    path = f"{tmp_folder}/csv"
    files.sink_csv(df.where("id != 2"), path, partition_by=None)
    files.sink_csv(df.where("id != 2"), path)
    back = files.scan_csv_schema(spark, path, df.schema, header=True)
    assert sorted(back.collect()) == sorted(df.where("id != 2").collect())


def test_sampled_inference_nulls_values_that_do_not_fit(spark, tmp_folder):
    lines = ["a,b"] + [f"{i},x" for i in range(200)] + ["oops,y"]
    path = f"{tmp_folder}/t.csv"
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    schema = files.infer_csv_schema_from_head(spark, path, 150)
    assert schema["a"].dataType == T.IntegerType()
    got = files.scan_csv_sampled(spark, path, 150)
    assert got.count() == 201 and got.where(F.col("a").isNull()).count() == 1


def test_libsvm_lines_become_sparse_vectors(spark):
    lines = ["1 1:0.5 3:2 ", "0  2:1.5", "1"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    parsed = vectors.parse_libsvm(df, "line", keep=["line_id"]).orderBy("line_id").collect()
    assert [p.indices for p in parsed] == [[0, 2], [1], []]
    rows = [r.features for r in vectors.libsvm_vectors(df, "line", keep=["line_id"]).orderBy("line_id").collect()]
    assert rows == [Vectors.sparse(3, [0, 2], [0.5, 2.0]), Vectors.sparse(3, [1], [1.5]), Vectors.sparse(3, [], [])]
    assert all(isinstance(v, SparseVector) for v in rows)
    wide = vectors.libsvm_vectors(df.limit(1), width=2_000_000_000).first().features
    assert wide.size == 2_000_000_000 and wide.numNonzeros() == 2
    whole = vectors.libsvm_vectors(spark.createDataFrame([("1 1:5 2:0",), (None,)], "line string")).orderBy("label").collect()
    assert [r.features for r in whole] == [None, Vectors.dense([5.0, 0.0])]


def test_libsvm_files_read_as_their_lines_do(spark, tmp_folder):
    lines = ["1 1:0.5 3:2", "0 2:1.5", "-1 1:1 2:2 3:3"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    df.write.text(f"{tmp_folder}/lines")
    for width in (None, 3):
        scanned = vectors.scan_libsvm(spark, f"{tmp_folder}/lines", width).orderBy("label").collect()
        parsed = vectors.libsvm_vectors(df, width=width).orderBy("label").collect()
        assert [(r.label, r.features.toArray().tolist()) for r in scanned] == [(r.label, r.features.toArray().tolist()) for r in parsed]


def test_records_int_key_round_trip(spark):
    ids = [0, 1, 10, 2**31 - 1, 2**31, 2**32 + 5, -1, -(2**31)]
    df = spark.createDataFrame([(i, f"line {i}") for i in ids], "line_id long, value string")
    enc = records.encode_records(df, "line_id", "value", "lines", keep=("line_id",))
    back = enc.select("line_id", records.decode_int_key("key").alias("k"),
                      F.col("value").cast("string").alias("v")).collect()
    for r in back:
        wrapped = (r.line_id + 2**31) % 2**32 - 2**31
        assert r.k == wrapped and r.v == f"line {r.line_id}"
    assert enc.where(F.octet_length("key") != 4).count() == 0


def test_envelope_round_trip_keeps_exact_lines(spark):
    # Made-up lines with quotes, backslashes, tabs and non-ASCII letters.
    lines = ['say "hi"', "back\\slash", "tab\there", "  spaced  ", "", "naïve ünïcode"]
    df = spark.createDataFrame([(x,) for x in lines] + [(None,)], "line string")
    wrapped = df.select(records.wrap_envelope("line").alias("v"),
                        records.wrap_envelope("line", with_schema=False).alias("b"))
    back = wrapped.select(records.unwrap_envelope("v").alias("l"),
                          records.unwrap_envelope("b", with_schema=False).alias("m")).collect()
    assert [r.l for r in back] == lines + [None]
    assert [r.m for r in back] == lines + [None]
    first = wrapped.first().v
    assert first == '{"schema":{"type":"string","optional":false},"payload":"say \\"hi\\""}'
