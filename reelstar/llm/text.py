"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of characters other than ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def white_space_words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL and for texts without words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table of constants, built by the SQL engine from a literal."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_key(key: str, text: str) -> list[Column]:
    """Two numbers that identify a row by its key and text: equal rows share them, NULLs included."""
    k, t = F.col(key), F.col(text)
    return [F.xxhash64(k, t).alias("__row"), F.xxhash64(t, k).alias("__row2")]
