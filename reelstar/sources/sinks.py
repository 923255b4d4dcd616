"""Sinks: Parquet folders with counts taken from the write, landing folders, JDBC."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelstar.functions.times import STAMP_PATTERN, utc_text

log = logging.getLogger(__name__)

#: Writer options for folders of many small files.  On a disk mounted as a local folder, Hadoop starts a process to set
#: the mode of every new file, and its default file system adds a checksum file to each.  This one leaves that out.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_parquet_overwrite(df: DataFrame, path: str, label: str | None = None) -> int:
    """Replace the Parquet folder at ``path`` with ``df``; return (and log) the rows written.

    The count is observed during the write itself, so the input is not run twice.
    """
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(obs.get["rows"])
    log.info("wrote %d rows of %s to %s", rows, label or "table", path)
    return rows


def land_visitor_records(records: DataFrame, root: str, max_records_per_file: int = 1_000_000) -> None:
    """Land visitor records as JSON Lines under ``media_id=<id>/run=<yyyyMMdd_HHmmss>/``.

    ``records`` has ``media_id``, ``snapshot_ts`` and ``record`` (the payload
    text, written byte for byte as one line).  Files are splittable JSON Lines
    with at most ``max_records_per_file`` lines; a media's folders are written by one
    task, or by several in proportion to their size.  The job commit makes the folders
    visible only once every task has succeeded; it moves a media that one task wrote as a whole.
    """
    out = records.select(
        F.col("media_id"), utc_text(F.col("snapshot_ts"), STAMP_PATTERN).alias("run"), F.col("record").alias("value")
    )
    (out.hint("rebalance", "media_id")
        .write.mode("append")
        .option("maxRecordsPerFile", max_records_per_file)
        .options(**SMALL_FILES)
        .partitionBy("media_id", "run")
        .text(root))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], max_connections: int = 8) -> None:
    """Replace the rows of an external SQL table, keeping the table itself.

    Uses overwrite with ``truncate`` so the table definition survives, and at
    most ``max_connections`` parallel writers.  Credentials travel in
    ``properties`` (never in the URL), so they stay out of logged options.
    """
    parts = df.rdd.getNumPartitions()
    out = df.coalesce(max_connections) if parts > max_connections else df
    (out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("numPartitions", str(max_connections))
        .options(**properties)
        .mode("overwrite")
        .save())
