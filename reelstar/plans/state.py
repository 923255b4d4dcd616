"""Ingest bookmarks: read, save, and select what is new since them.

A bookmark is ``state/<media_id>/last_run.json`` holding ``{"last_run": "<ISO 8601>"}``.
As a table it is ``(media_id, last_run)``; saving appends only rows that are
not there yet, so saving twice with nothing new adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.json import parse_object
from reelstar.functions.paths import media_id_of, stamp_of, state_media_id_of
from reelstar.functions.times import stamp_to_ts

ISO_WITH_OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def bookmark_times(run_state: DataFrame) -> DataFrame:
    """(media_id, last_run) from bookmark files; unreadable bodies or times give NULL."""
    parsed = parse_object(run_state, "body", ["last_run"], ["path"])
    text = F.col("last_run")
    ts = F.when(text.rlike(ISO_WITH_OFFSET), text.try_cast("timestamp"))
    return parsed.select(state_media_id_of(F.col("path")).alias("media_id"), ts.alias("last_run")).where(
        F.col("media_id").isNotNull()
    )


def read_run_state(ids: DataFrame, run_state: DataFrame) -> DataFrame:
    """Each listed media's last successful ingest time, NULL when it has none."""
    state = bookmark_times(run_state).groupBy("media_id").agg(F.max("last_run").alias("last_run"))
    return ids.select("media_id").distinct().join(state, "media_id", "left")


def completed_runs(ids: DataFrame, media_files: DataFrame, visitor_lines: DataFrame) -> DataFrame:
    """Per listed media, the newest stamp at which both a stats file and a visitor file landed."""

    def stamps(df: DataFrame) -> DataFrame:
        paths = df.select("path").distinct()
        return paths.select(media_id_of(F.col("path")).alias("media_id"),
                            stamp_to_ts(stamp_of(F.col("path"))).alias("snapshot_ts")).distinct()

    both = stamps(media_files).join(stamps(visitor_lines), ["media_id", "snapshot_ts"]).join(
        ids.select("media_id").distinct(), "media_id", "left_semi")
    return both.groupBy("media_id").agg(F.max("snapshot_ts").alias("last_run"))


def new_bookmarks(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Bookmark rows not yet in the state table (so repeated saves add nothing)."""
    if existing is None:
        return candidates
    return candidates.join(existing.select("media_id", "last_run"), ["media_id", "last_run"], "left_anti")


def incremental_snapshots(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Rows (with media_id and snapshot_ts) of snapshots later than their media's bookmark, or all rows of media without one."""
    joined = rows.join(state.select("media_id", "last_run"), "media_id", "left")
    keep = F.col("last_run").isNull() | (F.col("snapshot_ts") > F.col("last_run"))
    return joined.where(keep).select(*rows.columns)


STATE_TABLE = "run_state"


def save_run_state(tables, bookmarks: DataFrame) -> int:
    """Append bookmarks that are not stored yet to the ``run_state`` table of ``tables``.

    ``bookmarks`` comes from :func:`completed_runs`, so a media is bookmarked only
    at a stamp where both its feeds landed, and each media stands alone: one
    media without a complete run does not hold back the others.  Returns the
    number of rows appended (0 when nothing is new).
    """
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("media_id", T.StringType()), T.StructField("last_run", T.TimestampType())])
    tables.create(STATE_TABLE, schema)
    fresh = new_bookmarks(bookmarks.select("media_id", "last_run"), tables.read(STATE_TABLE))
    return tables.append(STATE_TABLE, fresh)


def latest_saved_state(tables) -> DataFrame:
    """The newest stored bookmark per media."""
    return tables.read(STATE_TABLE).groupBy("media_id").agg(F.max("last_run").alias("last_run"))
