"""Reports over the star tables: counts, top visitors and engagement breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.casts import as_date


def row_count(df: DataFrame, label: str | None = None) -> DataFrame:
    """Row count of a table as a one-row DataFrame (optionally labelled)."""
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted if label is None else counted.select(F.lit(label).alias("table_name"), "rows")


def row_count_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, rows) row per table, as the daily load validation reports."""
    parts = [row_count(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_visitors(dim_visitor: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` visitors with the most plays (NULL plays last, ties by id), ranked from 1.

    Planned as a bounded top-k (``TakeOrderedAndProject``): each task keeps its
    best ``k`` rows, so nothing but ``k`` rows per task crosses the network.
    """
    order = [F.col("play_count").desc_nulls_last(), F.col("visitor_id").asc_nulls_last()]
    top = dim_visitor.select("visitor_id", "browser", "platform", "play_count").orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "visitor_id", "browser", "platform", "play_count")


def visitors_by_country(dim_visitor: DataFrame) -> DataFrame:
    """Visitors per exact country value (empty and NULL are their own groups)."""
    return dim_visitor.groupBy("country").agg(F.count(F.lit(1)).alias("visitors"))


def new_visitors_by_date(dim_visitor_profile: DataFrame) -> DataFrame:
    """Visitors per calendar date first seen (unreadable dates form the NULL group)."""
    dated = dim_visitor_profile.select(as_date(F.col("first_seen_at")).alias("date"))
    return dated.groupBy("date").agg(F.count(F.lit(1)).alias("visitors"))


def engagement_by_date_media(fact_latest: DataFrame) -> DataFrame:
    """Current plays and loads per first-seen date and media from each pair's newest row."""
    return fact_latest.groupBy("date", "media_id").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce(F.sum("load_count"), F.lit(0)).cast("bigint").alias("loads"),
    )


def approx_distinct_visitors(candidates: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct visitor keys per media and snapshot (HyperLogLog++).

    ``rsd`` 0.02 (4096 registers, about 3 KB per group) keeps estimates some
    six standard errors inside 10% of the exact count.  Sketches merge
    map-side, so only sketches, never keys, cross the network, and a hot media
    never gathers its keys in one task.
    """
    return candidates.groupBy("media_id", "snapshot_ts").agg(
        F.approx_count_distinct("visitor_key", rsd).cast("bigint").alias("visitors")
    )


def fan_out_visitors(candidates: DataFrame, id_accounts: DataFrame) -> DataFrame:
    """Pair each account's visitors with each listed media of that account.

    The feed is account-wide, so every media of an account carries the same
    visitor list.  Visitors are made distinct per account first (hash on
    account and visitor, so one big account spreads over all tasks); the media
    side is the small listed-id table and is joined by broadcast when bounded.
    """
    accounts = id_accounts.select("media_id", "account_id")
    visitors = (
        candidates.where(F.col("visitor_key").isNotNull())
        .select("media_id", "visitor_key")
        .join(accounts, "media_id")
        .select("account_id", F.col("visitor_key").alias("visitor_id"))
        .distinct()
    )
    return visitors.join(accounts, "account_id").select("account_id", "media_id", "visitor_id")


def fan_out_pairs(feeds: DataFrame, media: DataFrame) -> DataFrame:
    """Give every record of an account's feed to each listed media of that account.

    ``feeds`` has ``account_id`` and ``record``; ``media`` has ``media_id`` and
    ``account_id`` (the small, bounded side).
    """
    return feeds.join(media.select("media_id", "account_id"), "account_id").select("media_id", "account_id",
                                                                                  "record")


def account_engagement_summary(candidates: DataFrame, id_accounts: DataFrame) -> DataFrame:
    """Per account: distinct visitors and their current plays and loads, counted once per visitor.

    The fact repeats an account's visitor list under every media, so summing it
    over-counts; here each (account, visitor) contributes only its newest record
    (newest snapshot, then media id, path and line).  Visitors without a key are
    left out.  The per-visitor pick is a map-side-merged aggregation, so a hot
    account or visitor never lands whole in one task.
    """
    from reelstar.functions.casts import as_bool, as_int
    from reelstar.operators.dedup import first_by_order, newest_first

    keyed = candidates.where(F.col("visitor_key").isNotNull()).join(
        id_accounts.select("media_id", "account_id"), "media_id")
    order = [newest_first(F.col("snapshot_ts")), F.col("media_id"), F.col("path"), F.col("line")]
    latest = first_by_order(keyed, ["account_id", "visitor_key"], order, ["play_count", "load_count", "is_mobile"])
    return latest.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.coalesce(F.sum(as_int(F.col("play_count"))), F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce(F.sum(as_int(F.col("load_count"))), F.lit(0)).cast("bigint").alias("loads"),
        F.count_if(as_bool(F.col("is_mobile"))).cast("bigint").alias("mobile_visitors"),
    )
