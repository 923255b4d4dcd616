"""Run stamps and UTC rendering that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_PATTERN = "yyyyMMdd_HHmmss"
SQL_PATTERN = "yyyy-MM-dd HH:mm:ss"
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"
ISO_MICROS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"

_DAY_US = 86_400_000_000


def stamp_to_ts(stamp: Column) -> Column:
    """``yyyyMMdd_HHmmss`` read as UTC; NULL when malformed."""
    return F.call_function("try_to_timestamp", F.concat(stamp, F.lit("Z")), F.lit(STAMP_PATTERN + "X"))


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a TIMESTAMP_NTZ."""
    us = F.unix_micros(ts)
    sod = F.pmod(us, F.lit(_DAY_US))
    day = F.date_from_unix_date(((us - sod) / F.lit(_DAY_US)).cast("int"))
    secs = sod / F.lit(1_000_000)
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (sod / F.lit(3_600_000_000)).cast("int"),
        F.pmod((sod / F.lit(60_000_000)).cast("int"), F.lit(60)),
        (F.pmod(secs, F.lit(60))).cast("decimal(8,6)"),
    )


def utc_text(ts: Column, pattern: str = SQL_PATTERN) -> Column:
    """Render an instant in UTC with a Spark datetime pattern; NULL stays NULL."""
    return F.date_format(utc_wall(ts), pattern)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts))
