"""Typing rules for raw text values.

Raw fields arrive as text (JSON numbers in their spelling, strings unquoted).
Every rule returns NULL for text it cannot type, independent of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Text that starts with a calendar date followed by nothing, a 'T' or a space.
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|\z)"

_MAX_DOUBLE = 1.7976931348623157e308


def is_number(text: Column) -> Column:
    return text.rlike(DECIMAL_NUMBER)


def as_double(text: Column) -> Column:
    """Double rule: a decimal number gives the nearest finite double, anything else NULL."""
    d = F.when(is_number(text), text.try_cast("double"))
    return F.when(F.abs(d) <= F.lit(_MAX_DOUBLE), d)


def as_int(text: Column) -> Column:
    """Integer rule: a decimal number truncated toward zero, NULL outside 32-bit range.

    ``3.9`` gives 3, ``"12"`` gives 12, ``"bad"`` and ``3000000000`` give NULL.
    """
    # Without an exponent the digits before the point are the answer; a double could round 0.999... up.
    whole = F.substring_index(text, ".", 1)
    plain = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    d = text.try_cast("double")
    scaled = F.when((d > F.lit(-2147483649.0)) & (d < F.lit(2147483648.0)), d.try_cast("int"))
    return F.when(is_number(text), F.when(F.lower(text).contains("e"), scaled).otherwise(plain))


def as_bool(text: Column) -> Column:
    """JSON ``true``/``false`` or the same words as text in any case; else NULL."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def as_date(text: Column) -> Column:
    """Calendar date written in the first ten characters; any zone offset is ignored.

    ``2024-01-01T23:30:00-05:00`` gives 2024-01-01; junk, ``0000-00-00`` and
    year zero give NULL.
    """
    head = F.substring(text, 1, 10)
    ok = text.rlike(DATE_PREFIX) & (F.substring(text, 1, 4) != "0000")
    return F.when(ok, F.call_function("try_to_date", head, F.lit("yyyy-MM-dd")))
