"""Jobs that write tables out and read them back, and reports over
delimited and JSON files read in several ways.

Writes go to a fresh folder below the session's checkpoint folder; each job
writes twice to show that overwriting leaves one copy.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources import files
from tessera.storage import read_table, scratch_dir

READ_VARIANTS = ("header", "declared", "inferred", "sampled")


def csv_read_variants_run(spark: SparkSession, csv_path: str, declared: T.StructType,
                          sample_lines: int = 150) -> tuple[DataFrame, dict, dict]:
    """Read one delimited file four ways.

    Returns the per-column report (variant, position, name, type, rows,
    NULLs), the seconds each read took to produce its first ``sample_lines``
    rows, and those rows as DataFrames."""
    readers = {
        "header": lambda: files.scan_csv_header(spark, csv_path),
        "declared": lambda: files.scan_csv_schema(spark, csv_path, declared, header=True),
        "inferred": lambda: files.scan_csv_infer(spark, csv_path),
        "sampled": lambda: files.scan_csv_sampled(spark, csv_path, sample_lines),
    }
    reports, seconds, heads = [], {}, {}
    for variant in READ_VARIANTS:
        start = time.perf_counter()
        df = readers[variant]()
        heads[variant] = df.limit(sample_lines)
        heads[variant].collect()
        seconds[variant] = time.perf_counter() - start
        reports.append(files.column_report(df, variant))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report, seconds, heads


def json_schema_run(spark: SparkSession, lines_path: str, pretty_path: str | None = None):
    """Infer the nested schema of JSON lines; optionally also of the same
    data pretty-printed over many lines (multi-line mode).  Returns the leaf
    report of the JSON-lines read and the row counts of each read."""
    lines = files.scan_json_infer(spark, lines_path)
    counts = {"lines": lines.count()}
    if pretty_path is not None:
        pretty = files.scan_json_infer(spark, pretty_path, multiline=True)
        counts["multiline"] = pretty.count()
        if pretty.schema != lines.schema:
            raise AssertionError("multi-line read inferred a different schema")
    return files.schema_report(spark, lines.schema), counts


def _passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passengers")


def parquet_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers written as Parquet partitioned by port (twice, overwriting)
    and read back with the table's own columns and types."""
    p = _passengers(spark, base_dir)
    target = scratch_dir(spark, "passengers_by_port")
    files.sink_parquet(p, target, "embarked")
    files.sink_parquet(p, target, "embarked")
    return spark.read.schema(p.schema).parquet(target).select(*p.columns)


def csv_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers written as headed CSV partitioned by class (twice,
    overwriting) and read back with the declared schema."""
    p = _passengers(spark, base_dir)
    target = scratch_dir(spark, "passengers_by_class_csv")
    files.sink_csv(p, target, "pclass")
    files.sink_csv(p, target, "pclass")
    data_cols = [f for f in p.schema.fields if f.name != "pclass"]
    schema = T.StructType(data_cols + [p.schema["pclass"]])
    back = files.scan_csv_schema(spark, target, schema, header=True)
    return back.select(*p.columns)


PASSENGER_TABLE = "passengers_by_class"


def catalog_table_write(spark: SparkSession, base_dir: str, name: str = PASSENGER_TABLE) -> DataFrame:
    """Passengers saved as a catalog table partitioned by class (twice,
    overwriting) and read back by name.  The table's data sits in a fresh
    folder of this run, so no earlier warehouse leftovers get in the way."""
    p = _passengers(spark, base_dir)
    location = scratch_dir(spark, f"table-{name}")
    files.sink_table(p, name, "pclass", location)
    files.sink_table(p, name, "pclass", location)
    return spark.table(name).select(*p.columns)


PASSENGER_COPY_SQL = """
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
FROM passengers
"""
PARQUET_PARTITIONED_WRITE_SQL = PASSENGER_COPY_SQL
CSV_PARTITIONED_WRITE_SQL = PASSENGER_COPY_SQL
CATALOG_TABLE_WRITE_SQL = PASSENGER_COPY_SQL
