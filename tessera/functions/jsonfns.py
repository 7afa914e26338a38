"""JSON decoding and encoding on columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

CORRUPT = "_corrupt_record"
LENIENT_OPTIONS = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true"}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_decode(text: ColumnOrName, schema: T.StructType, lenient: bool = False) -> Column:
    """Parse JSON text into a struct of ``schema`` plus a boolean field ``ok``.

    Lenient mode accepts unquoted names and single quotes and ignores unknown
    fields.  Strict mode accepts only standard JSON objects whose fields are
    all in ``schema``.  Text that is not a complete object fails both; NULL
    text gives NULL ``ok``.
    """
    t = _col(text)
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    options = LENIENT_OPTIONS if lenient else {"allowSingleQuotes": "false"}
    parsed = F.from_json(t, with_corrupt, {"columnNameOfCorruptRecord": CORRUPT, **options})
    # As the only element of a list, the text must be one object and no more.
    alone = F.from_json(F.concat(F.lit("["), t, F.lit("]")), T.ArrayType(schema), options)
    whole = F.coalesce((F.size(alone) == 1) & alone[0].isNotNull(), F.lit(False))
    ok = parsed[CORRUPT].isNull() & t.rlike(r"^\s*\{") & whole
    if not lenient:
        known = F.array(*[F.lit(f.name) for f in schema.fields])
        keys = F.json_object_keys(t)
        ok = ok & keys.isNotNull() & (F.size(F.array_except(keys, known)) == 0)
    fields = [F.when(ok, parsed[f.name]).alias(f.name) for f in schema.fields]
    return F.when(t.isNull(), F.lit(None)).otherwise(
        F.struct(*fields, ok.alias("ok"))
    )


def json_encode(df: DataFrame, cols: Sequence[str], omit_empty: bool = False) -> Column:
    """Encode columns of ``df`` as one JSON object, fields in the given order.

    By default NULL fields are written as ``null``.  With ``omit_empty`` a
    field is left out when it is NULL, an empty string or an empty array; a
    NULL element inside a non-empty array is still written as ``null``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    items = []
    for name in cols:
        col = F.col(name)
        if omit_empty and isinstance(types[name], T.StringType):
            col = F.when(col != "", col)
        elif omit_empty and isinstance(types[name], T.ArrayType):
            col = F.when(F.size(col) > 0, col)
        items.append(col.alias(name))
    return F.to_json(F.struct(*items), {"ignoreNullFields": "true" if omit_empty else "false"})


def json_string_literal(text: ColumnOrName) -> Column:
    """The JSON string literal for a text value, e.g. ``"a \\"b\\""``."""
    wrapped = F.to_json(F.struct(_col(text).alias("v")))
    return F.regexp_extract(wrapped, r'^\{"v":(.*)\}$', 1)
