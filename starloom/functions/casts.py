"""Strict conversions used when staging raw values into declared types.

Staging must tell a missing value from a bad one: ``try_cast`` returns NULL for
both, so every converter here comes with a validity test that is true when the
input is NULL or converts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_int(text) -> Column:
    """Integer value of a text, NULL when it is not a whole number in range."""
    t = _col(text)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def text_to_bigint(text) -> Column:
    t = _col(text)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("bigint"))


def text_to_double(text) -> Column:
    """Double value of a decimal number's text, NULL for anything else ("3f", "0x1p3", "NaN")."""
    t = _col(text)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def converts(raw, converted) -> Column:
    """True when ``raw`` is NULL or its conversion produced a value."""
    return _col(raw).isNull() | _col(converted).isNotNull()


def blank_to_null(text) -> Column:
    """NULL for empty or all-white-space text (tabs included), else the text."""
    t = _col(text)
    return F.when(~t.rlike(r"^\s*$"), t)


def cast_numeric(column, type_name: str) -> Column:
    """Cast text to a number, failing the job on a bad value (ANSI cast)."""
    return _col(column).cast(type_name)


def whole_double_to_bigint(value) -> Column:
    """A double that must hold a whole number, as BIGINT; NULL when it does not."""
    v = _col(value)
    whole = (v == F.floor(v)) & (F.abs(v) < F.lit(9.2e18))
    return F.when(whole, v.cast("bigint"))


def cast_whole_decimal(value, rounding: str = "truncate") -> Column:
    """Fit a number into ``DECIMAL(18,0)``.

    ``truncate`` cuts toward zero, as a bulk load with no rounding option does;
    ``half_up`` rounds, as a direct cast does.
    """
    v = _col(value)
    if rounding == "truncate":
        cut = F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v))
        return cut.cast("decimal(18,0)")
    if rounding == "half_up":
        return v.cast("decimal(18,0)")
    raise ValueError(f"unknown rounding {rounding!r}")


def fits_int(value) -> Column:
    """True when a BIGINT value is NULL or fits a 32-bit INT."""
    v = _col(value)
    return v.isNull() | v.between(-(2**31), 2**31 - 1)
