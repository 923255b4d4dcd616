"""The daily batch: transform the landing zone, load the warehouse, report.

``transform_run`` decodes each feed once into a staged columnar table (which
also cuts the lineage, so a lost executor re-reads staged Parquet rather than
re-decoding JSON), builds the three star tables from it, writes them and the
quarantined records, and reports the row counts taken from the writes.
``load_run`` validates the processed tables and replaces the warehouse star
atomically; ``daily_refresh`` runs both and answers the daily question.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.operators import reports, scan, star
from reelstar.operators.warehouse import Warehouse
from reelstar.session import run_dir
from reelstar.sources import files
from reelstar.sources.landing import Landing
from reelstar.sources.sinks import write_parquet_overwrite

STAR_TABLES = ["dim_media", "dim_visitor", "fact_engagement"]

log = logging.getLogger(__name__)


@dataclass
class Staged:
    media: DataFrame      # scan_media_files rows, body kept for corrupt files only
    visitors: DataFrame   # scan_visitor_lines rows, record kept for corrupt lines only


def stage_landing(spark: SparkSession, land: Landing, staging_dir: str) -> Staged:
    """Decode both feeds once into Parquet under ``staging_dir``."""
    media = scan.scan_media_files(land.media_files, keep_body=True).withColumn(
        "body", F.when(F.col("corrupt"), F.col("body")))
    visitors = scan.scan_visitor_lines(land.visitor_lines, keep_record=True).withColumn(
        "record", F.when(F.col("corrupt"), F.col("record")))
    media.write.mode("errorifexists").parquet(f"{staging_dir}/media")
    visitors.write.mode("errorifexists").parquet(f"{staging_dir}/visitors")
    return Staged(spark.read.parquet(f"{staging_dir}/media"), spark.read.parquet(f"{staging_dir}/visitors"))


def quarantine_rows(staged: Staged) -> DataFrame:
    media = staged.media.where(F.col("corrupt")).select(
        F.lit("media_files").alias("source"), "path", F.lit(None).cast("bigint").alias("line"),
        F.col("body").alias("text"))
    visitors = staged.visitors.where(F.col("corrupt")).select(
        F.lit("visitor_lines").alias("source"), "path", "line", F.col("record").alias("text"))
    return media.unionByName(visitors).distinct()


def transform_run(spark: SparkSession, landing_dir: str, processed_dir: str, run_ts: datetime | None = None,
                  quarantine_dir: str | None = None) -> DataFrame:
    """Build and write ``dim_media``, ``dim_visitor`` (full profile) and ``fact_engagement``.

    Every output folder is replaced; corrupt records go to the quarantine
    folder.  Returns (table_name, rows) with counts observed during the writes.
    """
    run_ts = star.run_clock(run_ts)
    land = Landing(spark, landing_dir)
    staging_dir = run_dir(spark, "transform-staging")
    staged = stage_landing(spark, land, staging_dir)
    ids = scan.listed_media_ids(land.media_list)
    media = staged.media.where(~F.col("corrupt")).join(ids, "media_id", "left_semi")
    visitors = staged.visitors.where(~F.col("corrupt")).join(ids, "media_id", "left_semi")
    quarantine_dir = quarantine_dir or f"{processed_dir.rstrip('/')}/quarantine"
    counts = [
        ("dim_media", write_parquet_overwrite(star.dim_media(media, run_ts), f"{processed_dir}/dim_media")),
        ("dim_visitor", write_parquet_overwrite(star.dim_visitor_profile(visitors, run_ts),
                                                f"{processed_dir}/dim_visitor")),
        ("fact_engagement", write_parquet_overwrite(star.fact_engagement(visitors, run_ts),
                                                    f"{processed_dir}/fact_engagement")),
        ("quarantine", write_parquet_overwrite(quarantine_rows(staged), quarantine_dir)),
    ]
    files.remove_own(spark, staging_dir)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def processed_tables(spark: SparkSession, processed_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{processed_dir}/{name}") for name in STAR_TABLES}


def load_run(spark: SparkSession, processed_dir: str, warehouse_root: str, batch: str) -> tuple[DataFrame, DataFrame]:
    """Create the star if absent, validate and replace its contents, then report.

    Returns (row counts per warehouse table, top five visitors from the warehouse).
    """
    wh = Warehouse(spark, warehouse_root)
    wh.create_star_schema()
    wh.full_reload(processed_tables(spark, processed_dir), batch)
    counted = wh.row_counts().collect()
    top = reports.top_visitors(wh.read("dim_visitor"))
    for row in counted:
        log.info("warehouse %s: %d rows", row.table_name, row.rows)
    for row in top.collect():
        log.info("top visitor %d: %s (%s, %s) %s plays", row["rank"], row.visitor_id, row.browser, row.platform,
                 row.play_count)
    return spark.createDataFrame(counted, "table_name string, rows bigint"), top


def daily_refresh(spark: SparkSession, landing_dir: str, processed_dir: str, warehouse_root: str,
                  run_ts: datetime | None = None) -> DataFrame:
    """Transform, load, and return the five loaded visitors with the most plays."""
    run_ts = star.run_clock(run_ts)
    transform_run(spark, landing_dir, processed_dir, run_ts)
    _, top = load_run(spark, processed_dir, warehouse_root, batch=run_ts.strftime("%Y%m%d_%H%M%S"))
    return top
