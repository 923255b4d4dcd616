"""Scans of the landing zone with fixed schemas.

Payloads are decoded once with an explicit text schema (no inference), so a
bad value or a damaged line never spoils its neighbours.  Scans do not remove
repeated table rows themselves: consumers whose result depends on multiplicity
project what they need and call ``distinct()`` (copies share path, line and
text), while min/max style consumers skip that shuffle altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.json import parse_object
from reelstar.functions.paths import media_id_of, stamp_of
from reelstar.functions.times import ISO_PATTERN, stamp_to_ts, utc_text
from reelstar.schemas import MEDIA_FIELDS, VISITOR_FIELDS

MEDIA_SCAN_COLUMNS = ["path", "media_id", "snapshot_ts", *MEDIA_FIELDS, "corrupt"]
VISITOR_SCAN_COLUMNS = ["path", "line", "media_id", "snapshot_ts", *VISITOR_FIELDS, "corrupt"]


def filter_media_ids(media_list: DataFrame) -> DataFrame:
    """Ids to process: non-NULL, non-empty ids, one row per (media_id, account_id).

    Ids compare exactly (no trimming or case folding); ``added_at`` is the
    earliest listing of the pair.
    """
    return (
        media_list.where(F.col("media_id").isNotNull() & (F.col("media_id") != ""))
        .groupBy("media_id", "account_id")
        .agg(F.min("added_at").alias("added_at"))
    )


def listed_media_ids(media_list: DataFrame) -> DataFrame:
    """Distinct valid media ids, the semi-join side for landed records."""
    return media_list.where(F.col("media_id").isNotNull() & (F.col("media_id") != "")).select("media_id").distinct()


def with_lineage(df: DataFrame) -> DataFrame:
    """Add ``media_id`` and ``snapshot_ts`` read from each row's path."""
    return df.select("*", media_id_of(F.col("path")).alias("media_id"),
                     stamp_to_ts(stamp_of(F.col("path"))).alias("snapshot_ts"))


def scan_media_files(media_files: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per landed statistics file with its six metrics as text and a corrupt flag."""
    keep = ["path", "modified_at"] + (["body"] if keep_body else [])
    parsed = parse_object(media_files, "body", MEDIA_FIELDS, keep)
    return with_lineage(parsed)


def scan_visitor_lines(visitor_lines: DataFrame, keep_record: bool = False) -> DataFrame:
    """One row per landed visitor line with its thirteen fields as text and a corrupt flag."""
    keep = ["path", "line", "modified_at"] + (["record"] if keep_record else [])
    parsed = parse_object(visitor_lines, "record", VISITOR_FIELDS, keep)
    return with_lineage(parsed)


def tag_source_media(visitor_lines: DataFrame) -> DataFrame:
    """Label each distinct visitor line with the media folder and run stamp of its path."""
    return with_lineage(visitor_lines.select("path", "line", "modified_at")).select(
        "path", "line", "media_id", "snapshot_ts", "modified_at"
    ).distinct()


def _listed(landed: DataFrame, ids: DataFrame) -> DataFrame:
    """Landed rows of listed media, told by their paths alone, so that only those are decoded."""
    return landed.withColumn("media_id", media_id_of(F.col("path"))).join(ids, "media_id", "left_semi").drop("media_id")


def media_candidates(media_files: DataFrame, ids: DataFrame) -> DataFrame:
    """Readable statistics files of listed media (repeated table rows kept)."""
    return scan_media_files(_listed(media_files, ids)).where(~F.col("corrupt"))


def visitor_candidates(visitor_lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Readable visitor records of listed media (repeated table rows kept)."""
    return scan_visitor_lines(_listed(visitor_lines, ids)).where(~F.col("corrupt"))


def union_sources(candidates: DataFrame) -> DataFrame:
    """The bag of visitor records over all listed media folders, matched by field name."""
    return candidates.select("media_id", "snapshot_ts", "visitor_key", "path", "line").distinct()


def quarantine_corrupt_records(media_files: DataFrame, visitor_lines: DataFrame) -> DataFrame:
    """Every landed file or line that is not exactly one JSON object: (source, path, line, text)."""
    media = (
        scan_media_files(media_files, keep_body=True)
        .where(F.col("corrupt"))
        .select(F.lit("media_files").alias("source"), "path", F.lit(None).cast("bigint").alias("line"),
                F.col("body").alias("text"))
    )
    visitors = (
        scan_visitor_lines(visitor_lines, keep_record=True)
        .where(F.col("corrupt"))
        .select(F.lit("visitor_lines").alias("source"), "path", "line", F.col("record").alias("text"))
    )
    return media.unionByName(visitors).distinct()


def format_run_stamp(media_files: DataFrame, visitor_lines: DataFrame) -> DataFrame:
    """Run stamp of every landed path as text, as a UTC timestamp and as ISO 8601 text."""
    paths = media_files.select("path").unionByName(visitor_lines.select("path")).distinct()
    stamped = paths.select("path", stamp_of(F.col("path")).alias("stamp"))
    ts = stamped.withColumn("snapshot_ts", stamp_to_ts(F.col("stamp")))
    return ts.withColumn("iso", utc_text(F.col("snapshot_ts"), ISO_PATTERN))
