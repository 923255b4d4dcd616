"""Compaction: the landing zone's many small files as one table of few large ones.

Each run adds what landed since.  It rewrites at most the newest segment, as long as that is still small, so
work follows the new files and all older segments have full size.  Readers see the old copy until the
new segment is complete and one manifest names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.paths import stamp_of
from reelstar.sources import files
from reelstar.sources.tables import TableSet

TABLE = "landed"
#: A segment of so many bytes isn't rewritten any more.
SEGMENT_BYTES = 4 << 30
_KEY = ["source", "path", "line"]


def landed_text(media_files: DataFrame, visitor_lines: DataFrame) -> DataFrame:
    """Every landed file and line as (source, path, line, text, modified_at), with ``line`` NULL for whole files."""
    media = media_files.select(F.lit("media_files").alias("source"), "path", F.lit(None).cast("long").alias("line"), F.col("body").alias("text"), "modified_at")
    return media.unionByName(visitor_lines.select(F.lit("visitor_lines").alias("source"), "path", "line", F.col("record").alias("text"), "modified_at"))


def compact(tables: TableSet, landed: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> int:
    """Add to the compact copy what of ``landed`` (see ``landed_text``) it lacks; return the rows added.

    Rows are told apart by source, path and line; repeated ones are stored once.  Text is kept byte for
    byte, also if it is damaged or empty.  A run without new rows changes nothing.  One that fails leaves
    the copy as it was.
    """
    tables.create(TABLE, landed.schema)
    stored = tables.read(TABLE)
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in _KEY]
    fresh = landed.alias("new").join(stored.select(*_KEY).alias("old"), same, "left_anti").dropDuplicates(_KEY)
    # Sorted pieces of a size that adaptive execution chooses: neighbouring paths compress well and can be skipped.
    laid_out = lambda rows: rows.hint("rebalance", "path").sortWithinPartitions(*_KEY)
    segment, rows = tables.write_segment(TABLE, laid_out(fresh))
    if not rows:
        return 0
    segments = tables.manifest()["tables"][TABLE]["segments"]
    if segments and files.size(tables.spark, f"{tables.root}/{TABLE}/{segments[-1]}") < segment_bytes:
        both = tables.spark.read.schema(landed.schema).parquet(*(f"{tables.root}/{TABLE}/{s}" for s in (segments[-1], segment)))
        segment, _ = tables.write_segment(TABLE, laid_out(both))
        segments = segments[:-1]
    tables.commit(replace={TABLE: (landed.schema, [*segments, segment])})
    return rows


def compaction_report(tables: TableSet) -> DataFrame:
    """What the compact copy holds per source and run date: files, records and bytes of text."""
    stored = tables.read(TABLE).select("source", "path", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
    per_file = stored.groupBy("source", "path").agg(F.count("*").alias("records"), F.sum("bytes").alias("text_bytes"))
    run_date = F.to_date(F.substring(stamp_of(F.col("path")), 1, 8), "yyyyMMdd")
    return per_file.groupBy("source", run_date.alias("run_date")).agg(
        F.count("*").alias("files"), F.sum("records").alias("records"), F.sum("text_bytes").alias("text_bytes"))
