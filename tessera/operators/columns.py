"""Projection, renaming, casting, filtering and gap-filling operators.

Each operator builds a single ``select``/``where`` so Catalyst sees one
projection, prunes unused columns and pushes filters to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, *exprs: str | Column) -> DataFrame:
    """Select, copy or derive columns.  Strings containing anything but a
    plain column name are read as SQL expressions."""
    cols = [F.expr(e) if isinstance(e, str) and not e.isidentifier() else e for e in exprs]
    return df.select(*cols)


def rename_columns(df: DataFrame, names: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Rename by position (a list of new names) or by name (old -> new).  All
    names change at once, so two columns can swap theirs."""
    if isinstance(names, Mapping):
        names = [names.get(c, c) for c in df.columns]
    return df.toDF(*names)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name in one step, so ``a, p_a`` become
    ``p_a, p_p_a`` without colliding."""
    return df.toDF(*[prefix + c for c in df.columns])


def cast_column(df: DataFrame, name: str, dtype: str | T.DataType) -> DataFrame:
    """Cast one column in place (its position is kept); bad values become NULL."""
    if name not in df.columns:
        raise ValueError(f"no column {name!r} in {df.columns}")
    target = dtype if isinstance(dtype, str) else dtype.simpleString()
    return df.select(*[
        F.expr(f"try_cast(`{c}` AS {target})").alias(c) if c == name else F.col(c)
        for c in df.columns
    ])


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Every column as text, order kept; arrays render as ``[a, b]`` and NULL
    stays NULL."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def apply_schema(df: DataFrame, schema: T.StructType | Mapping[str, str]) -> DataFrame:
    """Cast the named columns to their target types, keeping column order.

    Other columns pass through.  A target column missing from ``df`` is an
    error; values that cannot be cast become NULL.
    """
    targets = (
        {f.name: f.dataType.simpleString() for f in schema.fields}
        if isinstance(schema, T.StructType) else dict(schema)
    )
    missing = [c for c in targets if c not in df.columns]
    if missing:
        raise ValueError(f"target columns not in the table: {missing}")
    return df.select(*[
        F.expr(f"try_cast(`{c}` AS {targets[c]})").alias(c) if c in targets else F.col(c)
        for c in df.columns
    ])


def add_row_id(df: DataFrame, name: str = "iid") -> DataFrame:
    """A unique, increasing, non-consecutive 64-bit id; no shuffle."""
    return df.withColumn(name, F.monotonically_increasing_id())


def filter_equals(df: DataFrame, col: str, other: Any) -> DataFrame:
    """Rows where ``col`` equals a literal or another column."""
    return df.where(F.col(col) == (other if isinstance(other, Column) else F.lit(other)))


def filter_any_of(df: DataFrame, col: str, values: Sequence[Any]) -> DataFrame:
    """Rows where ``col`` equals any of ``values`` (typed literals)."""
    return df.where(F.col(col).isin(list(values)))


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def filter_range(df: DataFrame, field: str, gt: Any) -> DataFrame:
    """Range query on a (possibly nested) field: ``field > gt``; NULL never matches."""
    return df.where(F.col(field) > F.lit(gt))


def filter_term(df: DataFrame, field: str, value: Any) -> DataFrame:
    """Term query: ``field == value``."""
    return df.where(F.col(field) == F.lit(value))


def bucket_by_ranges(
    df: DataFrame,
    col: str,
    ranges: Sequence[tuple[float, float, bool, str]],
    default: str,
    out: str = "bucket",
) -> DataFrame:
    """Label ``col`` by the first matching range.

    Each range is ``(low, high, high_inclusive, label)`` with an inclusive
    lower bound; anything unmatched, NULL included, gets ``default``.
    """
    c = F.col(col)
    expr = None
    for low, high, high_inclusive, label in ranges:
        cond = (c >= low) & ((c <= high) if high_inclusive else (c < high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)


def recode_values(
    df: DataFrame, col: str, mapping: Mapping[Any, Any], default: Any, out: str
) -> DataFrame:
    """Replace codes by labels (exact match), with a default for the rest and NULL."""
    expr = None
    for k, v in mapping.items():
        cond = F.col(col) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)


def fill_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) per column by a constant."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in df.columns:
        if c not in values or values[c] is None:
            cols.append(F.col(c))
            continue
        value = F.lit(values[c]).cast(types[c])
        cur = F.col(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cur = F.nanvl(cur, F.lit(None).cast(types[c]))
        cols.append(F.coalesce(cur, value).alias(c))
    return df.select(*cols)


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Means of numeric columns ignoring NULL and NaN, in one aggregation.

    Returns one small dict (one value per column) to the driver.
    """
    row = df.agg(*[
        F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))).alias(c)
        for c in cols
    ]).first()
    return {c: row[c] for c in cols}


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL and NaN with each column's mean over the whole table; the
    column becomes double."""
    means = column_means(df, cols)
    out = []
    for c in df.columns:
        if c in means:
            cur = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
            out.append(F.coalesce(cur, F.lit(means[c]).cast("double")).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run SQL text over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)

