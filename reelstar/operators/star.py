"""The star tables: media and visitor dimensions and the engagement fact.

Inputs are the candidate DataFrames of :mod:`reelstar.operators.scan` (readable
records of listed media).  Metrics are typed, never recomputed: the source
sends them pre-aggregated and cumulative.  Dimensions keep each key's newest
record whole; the fact keeps every landed record per media and snapshot.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.functions.casts import as_bool, as_date, as_double, as_int
from reelstar.functions.json import metrics_payload
from reelstar.operators.dedup import first_by_order, newest_first
from reelstar.schemas import (
    DIM_MEDIA_COLUMNS, DIM_VISITOR_COLUMNS, DIM_VISITOR_PROFILE_COLUMNS, FACT_COLUMNS, MEDIA_FIELDS,
    VISITOR_FIELDS,
)


def run_clock(run_ts: datetime | None = None) -> datetime:
    """The run's ingest time: the given one, else now, to the second, in UTC."""
    if run_ts is None:
        run_ts = datetime.now(timezone.utc).replace(microsecond=0)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts


def ts_literal(ts: datetime) -> Column:
    """A timestamp literal that means the same instant in any session time zone."""
    ts = run_clock(ts)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (ts - epoch) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


# ---------------------------------------------------------------- media

def cast_metrics(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the six metrics: counts by the integer rule, rates and hours by the double rule."""
    return files.select(
        *keep,
        "path", "media_id", "snapshot_ts",
        as_int(F.col("load_count")).alias("load_count"),
        as_int(F.col("play_count")).alias("play_count"),
        as_int(F.col("visitors")).alias("visitor_count"),
        as_double(F.col("play_rate")).alias("play_rate"),
        as_double(F.col("hours_watched")).alias("hours_watched"),
        as_double(F.col("engagement")).alias("engagement"),
    )


def dedup_media(candidates: DataFrame) -> DataFrame:
    """The file that represents each media: newest snapshot, then smallest path."""
    order = [newest_first(F.col("snapshot_ts")), F.col("path")]
    return first_by_order(candidates, ["media_id"], order, ["path", "snapshot_ts"])


def dim_media(candidates: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """One row per listed media with the typed metrics of its newest readable snapshot."""
    order = [newest_first(F.col("snapshot_ts")), F.col("path")]
    winners = first_by_order(candidates, ["media_id"], order, ["path", "snapshot_ts", *MEDIA_FIELDS])
    typed = cast_metrics(winners)
    return typed.select(
        "media_id", "play_count", "play_rate",
        F.col("hours_watched").alias("total_watch_time"),
        F.col("engagement").alias("avg_engagement_rate"),
        "visitor_count", "load_count",
        ts_literal(run_clock(run_ts)).alias("ingested_at"),
        "snapshot_ts",
    ).select(*DIM_MEDIA_COLUMNS)


def json_payload_roundtrip(candidates: DataFrame) -> DataFrame:
    """Each readable file's typed metrics encoded back as one compact JSON object."""
    typed = cast_metrics(candidates)
    cols = {f: F.col(f) for f in MEDIA_FIELDS if f != "visitors"}
    cols["visitors"] = F.col("visitor_count")
    return typed.select("path", metrics_payload(cols).alias("payload"))


# ---------------------------------------------------------------- visitors

VISITOR_ORDER = ["snapshot_ts", "media_id", "path", "line"]


def _visitor_order() -> list[Column]:
    return [newest_first(F.col("snapshot_ts")), F.col("media_id"), F.col("path"), F.col("line")]


def dedup_visitors(candidates: DataFrame) -> DataFrame:
    """The record that represents each visitor key: newest snapshot, then media, path, line."""
    return first_by_order(candidates, ["visitor_key"], _visitor_order(), ["media_id", "path", "line", "snapshot_ts"])


def dim_visitor(candidates: DataFrame) -> DataFrame:
    """Visitor dimension as the transform writes it: id, IP, country and first-seen text."""
    winners = first_by_order(candidates, ["visitor_key"], _visitor_order(), ["ip", "country", "created_at"])
    return winners.select(
        F.col("visitor_key").alias("visitor_id"),
        F.col("ip").alias("ip_address"),
        "country",
        F.col("created_at").alias("first_seen_at"),
    ).select(*DIM_VISITOR_COLUMNS)


def newest_visitor_fields(candidates: DataFrame, *fields: str) -> DataFrame:
    """``visitor_id`` and the named fields, as text, of each visitor's newest record.

    Only these fields travel through the merge, unlike those of the full dimension.
    """
    return first_by_order(candidates, ["visitor_key"], _visitor_order(), list(fields)).withColumnRenamed("visitor_key", "visitor_id")


def profile_columns(rec: DataFrame, ingested_at: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape winning visitor records into the full visitor dimension."""
    return rec.select(
        F.col("visitor_key").alias("visitor_id"),
        F.col("ip").alias("ip_address"),
        "country",
        F.col("created_at").alias("first_seen_at"),
        "last_active_at",
        as_int(F.col("load_count")).alias("load_count"),
        as_int(F.col("play_count")).alias("play_count"),
        "browser", "browser_version", "platform",
        as_bool(F.col("is_mobile")).alias("is_mobile"),
        "visitor_name", "visitor_email",
        ingested_at.alias("ingested_at"),
        "snapshot_ts",
        *keep,
    ).select(*DIM_VISITOR_PROFILE_COLUMNS, *keep)


def dim_visitor_profile(candidates: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Full visitor dimension: every declared column of each visitor's newest record."""
    values = [f for f in VISITOR_FIELDS if f != "visitor_key"] + ["snapshot_ts"]
    winners = first_by_order(candidates, ["visitor_key"], _visitor_order(), values)
    return profile_columns(winners, ts_literal(run_clock(run_ts)))


# ---------------------------------------------------------------- fact

FACT_SOURCE = ["media_id", "visitor_key", "created_at", "play_count", "load_count", "last_active_at",
               "snapshot_ts", "path", "line"]


def fact_records(candidates: DataFrame) -> DataFrame:
    """Distinct landed records of the fact, with their (path, line) identity kept."""
    return candidates.select(*FACT_SOURCE).distinct()


def fact_lines(candidates: DataFrame) -> DataFrame:
    """The lines that are rows of the fact, each once, with their visitor keys; for counting."""
    return candidates.select("path", "line", "visitor_key").distinct()


def ids_from(first: int) -> Column:
    """Surrogate ids of one write, each of them ``first`` or above.

    A write takes 2^33 ids for each of its partitions, so a table can take a billion partitions
    over all its writes; past that the sum overflows and the write fails.
    """
    return F.lit(first).cast("bigint") + F.monotonically_increasing_id()


def fact_columns(rec: DataFrame, ingested_at: Column, keep: list[str] | None = None,
                 first_id: int = 0) -> DataFrame:
    """Type fact records and give each row a 64-bit surrogate id."""
    return rec.select(
        "media_id",
        F.col("visitor_key").alias("visitor_id"),
        as_date(F.col("created_at")).alias("date"),
        as_int(F.col("play_count")).alias("play_count"),
        as_int(F.col("load_count")).alias("load_count"),
        "last_active_at",
        ingested_at.alias("ingested_at"),
        ids_from(first_id).alias("engagement_id"),
        "snapshot_ts",
        *(keep or []),
    )


def fact_engagement(candidates: DataFrame, run_ts: datetime | None = None, first_id: int = 0) -> DataFrame:
    """One row per landed visitor record per media and snapshot (sums across media over-count).

    Surrogate ids start at ``first_id``: rows appended to a table go on after its largest id.
    """
    return fact_columns(fact_records(candidates), ts_literal(run_clock(run_ts)), first_id=first_id).select(*FACT_COLUMNS)


def fact_engagement_latest(candidates: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Each media-visitor pair's newest snapshot row of the fact (smallest line among equals)."""
    order = [newest_first(F.col("snapshot_ts")), F.col("line"), F.col("path")]
    values = ["created_at", "play_count", "load_count", "last_active_at", "snapshot_ts"]
    winners = first_by_order(candidates, ["media_id", "visitor_key"], order, values)
    return fact_columns(winners, ts_literal(run_clock(run_ts))).select(*FACT_COLUMNS)
