"""Column -> Column helpers.  All of them are built-in Spark SQL expressions,
so they stay inside whole-stage code generation and never call Python per row."""

from tessera.functions.arrays import (
    geo_point,
    pack_array,
    positive_mean,
    row_sum,
    to_vector,
    vector_elements,
)
from tessera.functions.ids import uuid_status
from tessera.functions.jsonfns import json_decode, json_encode, json_string_literal
from tessera.functions.text import (
    letter_tokens,
    split_on_spaces,
    split_on_whitespace_runs,
    split_whitespace_chars,
    term_tokens,
)
from tessera.functions.timefns import epoch_millis, epoch_seconds, to_utc, wall_clock_in_zone

__all__ = [
    "epoch_millis",
    "epoch_seconds",
    "geo_point",
    "json_decode",
    "json_encode",
    "json_string_literal",
    "letter_tokens",
    "pack_array",
    "positive_mean",
    "row_sum",
    "split_on_spaces",
    "split_on_whitespace_runs",
    "split_whitespace_chars",
    "term_tokens",
    "to_utc",
    "to_vector",
    "vector_elements",
    "wall_clock_in_zone",
]
