"""JSON payloads: decode objects to text fields, encode typed metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.schemas import MEDIA_FIELDS, text_struct

_CORRUPT = "_corrupt_text"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
#: A number that a decoder may spell anew: one with a fraction or an exponent, or a negative zero.
RESPELLED = r'(?:"\s*:|\[|,)\s*(?:-?[0-9]+[.eE]|-0)'
#: A number, and all that stands between it and the number before.
NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}}\]])'


def quote_numbers(text: Column) -> Column:
    """Numbers of a flat JSON object as strings, so that decoding keeps their spelling (``1.10``, ``1e3``).

    Texts whose numbers can't change, objects with nested values and anything but valid numbers stay as they are.
    """
    flat = F.regexp_count(F.regexp_replace(text, _STRING, ""), F.lit(r"[{\[]")) == 1
    return F.when(text.rlike(RESPELLED) & flat, F.regexp_replace(text, NUMBER, '$1"$2"')).otherwise(text)


def parse_object(df: DataFrame, text_col: str, fields: list[str], keep: list[str]) -> DataFrame:
    """Decode ``text_col`` as exactly one JSON object into text columns.

    Each field becomes a text column: strings unquoted, numbers and booleans in
    their JSON spelling, JSON null or an absent field as NULL.  ``corrupt`` is
    true when the text is empty, truncated, not an object (``null``, ``[]``) or
    has trailing text; then every field is NULL.  Each text is decoded once.
    """
    # The text is decoded inside an outer object and an array: the array then holds one object, and
    # the field after it is only reached if the text ended where its object does.
    schema = f"_one array<{text_struct(fields).simpleString()}>, _end string, {_CORRUPT} string"
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false"}
    wrapped = F.concat(F.lit('{"_one":['), quote_numbers(F.col(text_col)), F.lit('],"_end":1}'))
    # The decoded object is a generator output, so filters on it (e.g. ``~corrupt``)
    # stay above the decode instead of being rewritten into a second decode below it.
    decoded = F.struct(F.from_json(wrapped, schema, opts).alias("_outer"))
    parsed = df.select(*keep, F.inline(F.array(decoded))).withColumn("_obj", F.get("_outer._one", F.lit(0)))
    whole = (F.size("_outer._one") == 1) & F.col("_outer._end").isNotNull() & F.col(f"_outer.{_CORRUPT}").isNull()
    corrupt = ~F.coalesce(whole & F.col("_obj").isNotNull(), F.lit(False))
    return parsed.select(
        *keep,
        *[F.when(~corrupt, F.col(f"_obj.{f}")).alias(f) for f in fields],
        corrupt.alias("corrupt"),
    )


def metrics_payload(typed: dict[str, Column]) -> Column:
    """Compact JSON of typed media metrics under their raw names, NULL fields left out."""
    return F.to_json(F.struct(*[typed[f].alias(f) for f in MEDIA_FIELDS]))
