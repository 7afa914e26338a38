"""Array and vector helpers over columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack_array(cols: Sequence[ColumnOrName], as_double: bool = True) -> Column:
    """Build an array from columns, optionally casting each to double."""
    items = [_col(c).cast("double") if as_double else _col(c) for c in cols]
    return F.array(*items)


def row_sum(arr: ColumnOrName, nan: str = "carry") -> Column:
    """Sum an array from right to left.

    ``nan='carry'`` replaces a NaN element by the running sum of the elements
    to its right, so ``[1, NaN, 4]`` gives 9.  ``nan='zero'`` reads NaN as 0.
    Any NULL element makes the result NULL.
    """
    if nan not in ("carry", "zero"):
        raise ValueError(f"nan must be 'carry' or 'zero', not {nan!r}")

    def merge(acc: Column, x: Column) -> Column:
        fallback = acc if nan == "carry" else F.lit(0.0)
        return acc + F.nanvl(x, fallback)

    return F.aggregate(F.reverse(_col(arr)), F.lit(0.0).cast("double"), merge)


def positive_mean(arr: ColumnOrName) -> Column:
    """Mean of the elements that are > 0 (NULL and NaN excluded); NaN if none.

    A NULL array gives NULL.
    """
    a = _col(arr)
    pos = F.filter(a, lambda x: (x > 0) & ~F.isnan(x))
    total = F.aggregate(pos, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    mean = F.try_divide(total, F.size(pos).cast("double"))
    return F.when(a.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(mean, F.lit(float("nan")))
    )


def geo_point(lat: ColumnOrName, lon: ColumnOrName, lon_shift: float = 360.0) -> Column:
    """``[lat, lon + 360]``: the planar position used for station clustering.

    The shift is unconditional (no modulo)."""
    return F.array(_col(lat).cast("double"), _col(lon).cast("double") + F.lit(lon_shift))


def to_vector(cols_or_array: ColumnOrName | Sequence[ColumnOrName]) -> Column:
    """Numbers (several columns, or one array column) -> dense ML vector."""
    if isinstance(cols_or_array, (list, tuple)):
        return array_to_vector(pack_array(cols_or_array))
    return array_to_vector(_col(cols_or_array))


def vector_elements(vec: ColumnOrName, names: Sequence[str]) -> list[Column]:
    """Vector -> one double column per requested slot, named by ``names``."""
    arr = vector_to_array(_col(vec))
    return [arr[i].alias(n) for i, n in enumerate(names)]
