"""Small operators against hand-worked results."""

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrays import to_vector, vector_elements
from tessera.operators import aggregates, columns
from tessera.sources import files


def table(spark):
    rows = [(1, "a", 2.0), (2, "b", None), (3, "a", 5.0), (None, None, 1.0)]
    return spark.createDataFrame(rows, "k int, g string, x double")


def test_columns_are_projected_and_renamed(spark):
    df = table(spark)
    got = columns.project(df, "k", "x * 2 AS twice", F.col("g").alias("group"))
    assert got.columns == ["k", "twice", "group"] and got.first() == (1, 4.0, "a")
    assert columns.rename_columns(df, ["a", "b", "c"]).columns == ["a", "b", "c"]
    swapped = columns.rename_columns(df, {"k": "g", "g": "k", "missing": "z"})
    assert swapped.columns == ["g", "k", "x"] and swapped.first() == (1, "a", 2.0)


def test_rows_are_filtered(spark):
    df = table(spark)
    assert [r.k for r in columns.filter_equals(df, "g", "a").collect()] == [1, 3]
    assert [r.k for r in columns.filter_equals(df, "k", F.col("x") - 1).collect()] == [1]
    assert columns.filter_equals(df, "g", None).count() == 0
    assert [r.k for r in columns.filter_not_null(df, "x").collect()] == [1, 3, None]


def test_rows_are_counted_and_averaged(spark):
    df = table(spark).union(spark.createDataFrame([(4, "n", float("nan")), (5, "n", 1.0)], "k int, g string, x double"))
    assert aggregates.count_rows(df).collect() == [(6,)] and aggregates.count_rows(df.limit(0)).first().n == 0
    means = {r.g: r.mean for r in aggregates.group_mean(df, ["g"], "x", "mean").collect()}
    assert means["a"] == 3.5 and means["b"] is None and means[None] == 1.0 and means["n"] != means["n"]


def test_vectors_are_packed_and_taken_apart(spark):
    df = spark.createDataFrame([(1, 2.5, [3.0, 4.0])], "a int, b double, c array<double>")
    row = df.select(to_vector(["a", "b"]).alias("ab"), to_vector("c").alias("c")).first()
    assert row.ab == Vectors.dense(1.0, 2.5) and row.c == Vectors.dense(3.0, 4.0)
    sparse = spark.createDataFrame([(Vectors.sparse(3, [1], [7.0]),)], ["v"])
    assert sparse.select(*vector_elements("v", ["x", "y"])).first().asDict() == {"x": 0.0, "y": 7.0}


def test_text_and_json_files_are_read(spark, tmp_folder):
    lines = ['{"id": 1, "tags": ["x"], "more": true}', '{"id": "two"}', "not json", ""]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{tmp_folder}/lines")
    assert [r.value for r in files.scan_text(spark, f"{tmp_folder}/lines").collect()] == lines
    schema = T.StructType.fromDDL("id int, tags array<string>")
    rows = files.scan_json_schema(spark, f"{tmp_folder}/lines", schema)
    assert rows.schema == schema and (1, ["x"]) in rows.collect() and rows.where("id IS NULL AND tags IS NULL").count() == 2
