"""The landing zone as DataFrames.

A landing folder holds four tables: ``media_list`` (ids to ingest),
``media_files`` (one row per landed statistics file: path, body, modified_at),
``visitor_lines`` (one row per line of a landed JSON Lines visitor file: path,
line, record, modified_at) and ``run_state`` (ingest bookmarks: path, body,
modified_at).  :func:`read_raw_media_files` and :func:`read_raw_visitor_files`
build the same shapes straight from landed JSON files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.schemas import MEDIA_FILES, MEDIA_LIST, RUN_STATE, VISITOR_LINES


@dataclass
class Landing:
    """Readers for the four landing tables under ``root`` (each read planned once per instance)."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @cached_property
    def media_list(self) -> DataFrame:
        return self.table(MEDIA_LIST)

    @cached_property
    def media_files(self) -> DataFrame:
        return spread(self.table(MEDIA_FILES), ["path"])

    @cached_property
    def visitor_lines(self) -> DataFrame:
        return spread(self.table(VISITOR_LINES), ["path", "line"])

    @cached_property
    def run_state(self) -> DataFrame:
        return self.table(RUN_STATE)


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Give a parse-heavy scan at least one split per core.

    A landing table stored as a few large row groups scans as a few tasks, and
    decoding JSON would then run on a few cores.  Only such scans are
    redistributed, hashed on ``keys`` (deterministic on task retry without the
    local sort a round-robin split needs; the keys identify a row, so one large
    file is split too); a scan that
    already has a split per core, as any large landing zone does, is returned
    unchanged with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() < cores else df


def read_raw_media_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Landed statistics files, one row per file: (path, body, modified_at).

    Reads whole files as text, so both the one-document layout and pretty-printed
    bodies come through unchanged; typing happens later with a fixed schema.
    Spark's file sources do not list zero-length files, so an empty landed file
    yields no row here (a whitespace-only body does, and is quarantined).
    """
    df = spark.read.option("recursiveFileLookup", True).text(paths, wholetext=True)
    return media_files_of_files(df)


def read_raw_visitor_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Landed visitor files, one row per record: (path, line, record, modified_at).

    JSON Lines files give one row per line (1-based line numbers) and are read in splits, so a large one
    is read by many tasks.  ``.json`` files are read whole: one that holds a JSON array gives one row per
    element, any other one row per line.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    whole = F.col("_metadata.file_path").endswith(".json")
    return numbered_lines(reader.text(paths, lineSep="\n").where(~whole)).unionByName(
        visitor_records_of_files(reader.text(paths, wholetext=True).where(whole)))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of text files that are read in splits: (path, line, record, modified_at).

    ``lines`` is a scan of text files.  Ids rise within a split, so a line's place in it is known where it
    is read; one small row per split tells how many lines the file has before it.
    """
    placed = lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("record"),
        F.col("_metadata.file_modification_time").alias("modified_at"), F.monotonically_increasing_id().alias("id"))
    splits = placed.groupBy("path", "block").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(before, ["path", "block"]).select("path", (F.col("id") + F.col("shift") + 1).alias("line"), "record", "modified_at")


def visitor_records_of_files(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split whole visitor files (``value`` plus file metadata) into numbered records."""
    df = df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("text"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        *keep,
    )
    is_array = F.col("path").endswith(".json") & F.ltrim(F.col("text")).startswith("[")
    elements = F.from_json("text", T.ArrayType(T.StringType()))
    lines = F.split(F.regexp_replace("text", r"\n\z", ""), "\n")
    items = F.when(is_array, F.coalesce(elements, F.array(F.col("text")))).otherwise(lines)
    return df.select("path", "modified_at", *keep, F.posexplode(items).alias("pos", "record")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("line"), "record", "modified_at", *keep
    )


def media_files_of_files(df: DataFrame) -> DataFrame:
    """Whole statistics files (``value`` plus file metadata) as (path, body, modified_at)."""
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def read_partitioned_visitor_files(spark: SparkSession, root: str) -> DataFrame:
    """Visitor files under ``root/media_id=<id>/run=<stamp>/`` with ``media_id`` and ``run`` as partition columns.

    Filters on ``media_id`` or ``run`` prune folders before any file is opened
    (they show as ``PartitionFilters`` in the plan).  Both columns are read as
    text, so ids that look like numbers stay exact.  Returns (path, line,
    record, modified_at, media_id, run).
    """
    df = spark.read.schema("value string, media_id string, run string").text(root, wholetext=True)
    return visitor_records_of_files(df.select("value", "_metadata", "media_id", "run"), keep=("media_id", "run"))


def read_partitioned_visitor_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the JSON Lines files under ``root/media_id=<id>/run=<stamp>/``: (record, media_id, run).

    Files are split between lines, so a large one is read by many tasks.  Ids come from the partition
    columns, which undo the escapes of folder names.
    """
    lines = spark.read.schema("value string, media_id string, run string").text(root, lineSep="\n")
    return lines.withColumnRenamed("value", "record")
