"""Text encodings of feature vectors: LIBSVM lines and space-separated
dense lines, parsed with Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.storage import scratch_dir

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_libsvm(df: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``label i:v i:v ...`` (1-based indices) -> label, indices (0-based),
    values.  Lines are trimmed and split on runs of whitespace."""
    parts = F.split(F.regexp_replace(F.col(line), r"^\s+|\s+$", ""), r"\s+")
    items = F.transform(F.slice(parts, 2, 1 << 30), lambda p: F.split(p, ":"))
    return df.select(
        *keep,
        parts[0].cast("double").alias("label"),
        F.transform(items, lambda kv: kv[0].cast("int") - 1).alias("indices"),
        F.transform(items, lambda kv: kv[1].cast("double")).alias("values"),
    )


def with_width(parsed: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Add ``width``: the largest 1-based index within each group.

    The per-group maximum is a small aggregate broadcast back on the group
    keys (after a size check), so a large group never funnels through one
    task."""
    last = F.coalesce(F.array_max("indices") + 1, F.lit(0))
    if not group:
        w = parsed.agg(F.max(last).alias("width")).first()["width"] or 0
        return parsed.withColumn("width", F.lit(int(w)))
    widths = parsed.groupBy(*group).agg(F.max(last).cast("int").alias("width"))
    return parsed.join(widths, list(group), "left")


def sparse_vectors(parsed: DataFrame, width: int, out: str = "features") -> DataFrame:
    """Replace ``indices`` (ascending, from 0) and ``values`` by an ML vector of
    ``width`` slots that holds the given entries only; a row with an entry in
    every slot gets a dense vector.

    Spark SQL cannot make such a vector, but reads one from Parquet files that
    hold its parts.  The rows are therefore written below the shared folder,
    which also saves repeated fits from parsing them again."""
    spark = parsed.sparkSession
    full = F.size("indices") == width
    parts = F.when(F.col("indices").isNotNull(), F.struct(
        full.cast("tinyint").alias("type"), F.when(~full, F.lit(width)).alias("size"),
        F.when(~full, F.col("indices")).alias("indices"), F.col("values").alias("values")))
    rows = parsed.withColumn(out, parts).drop("indices", "values")
    path = scratch_dir(spark, "sparse-vectors")
    rows.write.parquet(path)
    schema = T.StructType([T.StructField(f.name, VectorUDT()) if f.name == out else f for f in rows.schema])
    return spark.read.schema(schema).parquet(path)


def libsvm_vectors(df: DataFrame, line: str = "line", keep: Sequence[str] = (),
                   width: int | None = None) -> DataFrame:
    """LIBSVM lines -> ``label`` and a sparse ML ``features`` vector.

    ``width`` fixes the feature count; by default it is the largest index
    seen over ``df``."""
    parsed = parse_libsvm(df, line, keep)
    if width is None:
        width = parsed.agg(F.max(F.array_max("indices") + 1)).first()[0] or 0
    return sparse_vectors(parsed, width)


def parse_dense_line(line: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, split on single spaces, read doubles."""
    return F.transform(F.split(F.trim(_col(line)), " "), lambda x: x.cast("double"))


def scan_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files -> label and sparse features via Spark's reader;
    ``num_features`` saves the extra pass that finds the width."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def scan_dense_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Text files of space-separated numbers -> dense ``features`` vectors."""
    return spark.read.text(path).select(array_to_vector(parse_dense_line("value")).alias("features"))
