"""Enrich engagement facts with visitor attributes over co-located tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = ["browser", "platform", "country", "is_mobile"]


def store_colocated(spark: SparkSession, fact: DataFrame, dim: DataFrame, database: str, location: str,
                    buckets: int | None = None) -> dict[str, str]:
    """Store the fact and the visitor dimension bucketed alike on ``visitor_id``.

    The fact is laid out once, at write time.  Returns the qualified table names.
    """
    from reelstar.operators.warehouse import by_bucket, default_buckets

    buckets = buckets or default_buckets(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = {}
    for label, df in (("fact", fact), ("dim", dim)):
        (by_bucket(df, "visitor_id", buckets)
           .write.bucketBy(buckets, "visitor_id").sortBy("visitor_id")
           .mode("overwrite").option("path", f"{location}/{label}").saveAsTable(f"{database}.{label}"))
        names[label] = f"{database}.{label}"
    return names


def enrich_facts(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact row (repeats stay) with its visitor's browser, platform, country and device.

    A NULL visitor id matches nothing and gets NULL attributes; such rows go around the join, so they
    don't gather in one task.  Over tables bucketed alike on ``visitor_id`` the join plans no exchange.
    """
    attrs = dim.where(F.col("visitor_id").isNotNull()).select("visitor_id", *PROFILE)
    known = fact.where(F.col("visitor_id").isNotNull()).join(attrs, "visitor_id", "left")
    unknown = fact.where(F.col("visitor_id").isNull()).withColumns(
        {name: F.lit(None).cast(dim.schema[name].dataType) for name in PROFILE})
    columns = ["media_id", "visitor_id", "snapshot_ts", "date", "play_count", "load_count", *PROFILE]
    return known.select(*columns).unionByName(unknown.select(*columns))
