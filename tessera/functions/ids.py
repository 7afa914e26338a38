"""Identifier validation that classifies instead of throwing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_HEX = "[0-9a-fA-F]"
# Five hyphen-separated hex groups; lenient allows shorter groups.
LENIENT_UUID = rf"\A{_HEX}{{1,8}}-{_HEX}{{1,4}}-{_HEX}{{1,4}}-{_HEX}{{1,4}}-{_HEX}{{1,12}}\z"
STRICT_UUID = rf"\A{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}\z"


def uuid_status(text: ColumnOrName, strict: bool = False) -> Column:
    """'missing' for NULL, 'valid' when the text is a hyphenated hex id,
    else 'malformed'."""
    t = F.col(text) if isinstance(text, str) else text
    pattern = STRICT_UUID if strict else LENIENT_UUID
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(t.rlike(pattern), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )
