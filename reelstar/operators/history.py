"""Snapshot histories: how cumulative counts grew from one landed snapshot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.casts import as_int
from reelstar.operators.dedup import first_by_order
from reelstar.operators.star import cast_metrics
from reelstar.schemas import MEDIA_FIELDS


def _gained(key: str) -> F.Column:
    prev = F.lag("play_count").over(Window.partitionBy(key).orderBy("snapshot_ts"))
    return (F.col("play_count").cast("bigint") - prev.cast("bigint")).try_cast("int")


def media_metrics_history(candidates: DataFrame) -> DataFrame:
    """One typed row per media and snapshot (smallest path at a stamp) with plays gained.

    The window is per media over its snapshots only, so its size is the number
    of runs, not the number of visitors.
    """
    per_stamp = first_by_order(candidates, ["media_id", "snapshot_ts"], [F.col("path")], ["path", *MEDIA_FIELDS])
    typed = cast_metrics(per_stamp)
    return typed.select(
        "media_id", "snapshot_ts", "load_count", "play_count", "visitor_count", "play_rate",
        "hours_watched", "engagement", _gained("media_id").alias("plays_gained"),
    )


def visitor_play_deltas(candidates: DataFrame) -> DataFrame:
    """Per visitor and snapshot, cumulative plays and plays gained since the previous snapshot.

    At one stamp the record of the smallest media id, then path, then line is
    used; the window per visitor spans at most one row per run.
    """
    keyed = candidates.where(F.col("visitor_key").isNotNull())
    per_stamp = first_by_order(
        keyed, ["visitor_key", "snapshot_ts"], [F.col("media_id"), F.col("path"), F.col("line")], ["play_count"]
    ).withColumn("play_count", as_int(F.col("play_count")))
    return per_stamp.select("visitor_key", "snapshot_ts", "play_count", _gained("visitor_key").alias("plays_gained"))
