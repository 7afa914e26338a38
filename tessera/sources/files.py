"""File and catalog readers and writers.

Readers take any Hadoop URI (local, HDFS, object stores).  Writers
overwrite their target, as a refreshed extract would; callers choose the
target path.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.storage import scratch_dir

# CSV dialect shared by the writer and the readers: RFC 4180 quoting, so a
# quote inside a field is doubled and any field holding a comma, quote or
# line break is quoted; NULL is an empty field; spaces are data.
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def scan_csv_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Names from the header line; every column is a string."""
    return spark.read.options(**CSV_OPTIONS).option("sep", sep).csv(path, header=True)


def scan_csv_schema(spark: SparkSession, path: str, schema: T.StructType,
                    header: bool = False, sep: str = ",", mode: str = "PERMISSIVE",
                    multi_line: bool = False) -> DataFrame:
    """A declared schema; by default the first line is data.  Values that do
    not fit their type become NULL (``mode='PERMISSIVE'``).  With
    ``multi_line`` fields may hold line breaks; each file is then read by one
    task, so write such data in files of moderate size."""
    return (spark.read.options(**CSV_OPTIONS).schema(schema).option("sep", sep)
            .option("multiLine", multi_line).option("mode", mode).csv(path, header=header))


def scan_csv_infer(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Types inferred by a full extra pass over the data."""
    return spark.read.options(**CSV_OPTIONS).option("sep", sep).csv(
        path, header=True, inferSchema=True)


def infer_csv_schema_from_head(spark: SparkSession, path: str, lines: int = 150,
                               sep: str = ",") -> T.StructType:
    """Infer column types from the first ``lines`` lines (header included).

    Only those lines are read: a bounded sample, however large the input.
    Repeated header lines (when the head spans several files) are dropped.
    The head is written as one small file to a fresh folder and inferred by
    Spark's own CSV reader, so no Python runs in the tasks.
    """
    head = spark.read.text(path).limit(lines)
    first = head.first()
    if first is None:
        return T.StructType([])
    header = first["value"]
    lines_in_order = head.select("value", F.monotonically_increasing_id().alias("seq"))
    rows = spark.createDataFrame([(header, -1)], "value string, seq long").unionByName(
        lines_in_order.where(F.col("value") != header))
    folder = scratch_dir(spark, "csv_head")
    rows.repartition(1).sortWithinPartitions("seq").select("value").write.text(folder)
    inferred = (spark.read.options(**CSV_OPTIONS).option("sep", sep)
                .csv(folder, header=True, inferSchema=True))
    return inferred.schema


def scan_csv_sampled(spark: SparkSession, path: str, lines: int = 150, sep: str = ",",
                     mode: str = "PERMISSIVE") -> DataFrame:
    """Infer types from the first ``lines`` lines, then read everything with
    them; later values that do not fit become NULL."""
    schema = infer_csv_schema_from_head(spark, path, lines, sep)
    return scan_csv_schema(spark, path, schema, header=True, sep=sep, mode=mode)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def scan_json_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with a declared schema."""
    return spark.read.schema(schema).json(path)


def scan_json_infer(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """JSON with an inferred, possibly nested schema.  ``multiline`` reads
    documents spread over several lines (one object or array per file)."""
    reader = spark.read.option("multiLine", multiline)
    if multiline:
        # Each file is one document; folders below are not partitions.
        reader = reader.option("recursiveFileLookup", True)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_from_rows(spark: SparkSession, rows: Iterable[Sequence[Any]] | int,
                    schema: T.StructType | str | None = None) -> DataFrame:
    """Literal rows as a table, or an integer range ``0..rows-1`` as ``id``."""
    if isinstance(rows, int):
        return spark.range(rows)
    return spark.createDataFrame(list(rows), schema)


def sink_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally one folder per
    value of ``partition_by`` (NULL gets its own default folder)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def sink_csv(df: DataFrame, path: str, partition_by: str | None = None, sep: str = ",") -> None:
    """Overwrite ``path`` with delimited text, a header line in every file."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS).option("sep", sep).option(
        "header", True)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def sink_table(df: DataFrame, name: str, partition_by: str | None = None,
               path: str | None = None) -> None:
    """Overwrite catalog table ``name``; with ``path`` the table's data lives
    there (an external table) instead of in the warehouse folder."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def leaf_fields(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Depth-first leaf fields as (dotted path, type)."""
    out = []
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out += leaf_fields(f.dataType, name + ".")
        else:
            out.append((name, f.dataType))
    return out


def schema_report(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per leaf field: position (1-based), dotted field path and
    type name (``long``, ``string``, ... as in JSON schemas)."""
    rows = [(i + 1, name, t.typeName()) for i, (name, t) in enumerate(leaf_fields(schema))]
    return spark.createDataFrame(rows, "position int, field string, data_type string")


def column_report(df: DataFrame, variant: str) -> DataFrame:
    """Per column of ``df``: variant, position, name, type, rows and NULLs,
    from one aggregation pass."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"n{i}").alias("n_null"))
        for i, f in enumerate(df.schema.fields)
    ])
    return counts.select(F.lit(variant).alias("variant"), F.col("__rows").alias("n_rows"),
                         F.inline(entries)).select(
        "variant", F.col("position").cast("int"), "column_name", "data_type", "n_rows",
        F.col("n_null").cast("long"))
