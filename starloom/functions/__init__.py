"""Column expressions: epoch conversions, calendar parts, keys, strict casts."""

from starloom.functions.casts import (
    blank_to_null,
    cast_numeric,
    cast_whole_decimal,
    converts,
    text_to_double,
    text_to_int,
    whole_double_to_bigint,
)
from starloom.functions.keys import hash_key, identity_key, unique_key
from starloom.functions.time import (
    calendar_parts,
    epoch_ms_to_date,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    time_dimension_columns,
    weekday,
)

__all__ = [
    "blank_to_null",
    "calendar_parts",
    "cast_numeric",
    "cast_whole_decimal",
    "converts",
    "epoch_ms_to_date",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "hash_key",
    "identity_key",
    "text_to_double",
    "text_to_int",
    "time_dimension_columns",
    "unique_key",
    "weekday",
    "whole_double_to_bigint",
]
