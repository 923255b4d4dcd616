"""Incremental refresh of the star: each run handles only files not processed before.

The refresh keeps its own bookmark, the set of processed file paths, apart
from the ingest bookmarks, so a file that lands late with an old stamp is
still picked up.  A run writes the fact rows of its new files, the merged
dimensions (newest record winning, see :mod:`reelstar.plans.merge`) and its
processed paths to new segments, then publishes all of them in one manifest
commit: an interrupted run leaves nothing visible and can simply be rerun.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.operators import scan, star
from reelstar.plans import merge
from reelstar.sources.tables import TableSet

PROCESSED = "processed_files"
PROCESSED_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("path", T.StringType()),
                                 T.StructField("batch", T.StringType())])


class IncrementalStar:
    """The three star tables plus the processed-files bookmark under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = TableSet(spark, root)

    def published(self, name: str) -> DataFrame:
        df = merge.read_dimension(self.tables, name)
        return df.drop("_order") if "_order" in df.columns else df

    def row_counts(self) -> DataFrame:
        rows = [(n, self.published(n).count()) for n in ("dim_media", "dim_visitor", "fact_engagement")]
        return self.spark.createDataFrame(rows, "table_name string, rows bigint")

    def refresh(self, media_list: DataFrame, media_files: DataFrame, visitor_lines: DataFrame,
                run_ts: datetime | None = None) -> int:
        """Process every landed file not processed by an earlier run; returns the number of new files."""
        run_ts = star.run_clock(run_ts)
        batch = run_ts.strftime("%Y%m%d_%H%M%S")
        self.tables.create(PROCESSED, PROCESSED_SCHEMA)
        landed = (media_files.select(F.lit("media_files").alias("source"), "path")
                  .unionByName(visitor_lines.select(F.lit("visitor_lines").alias("source"), "path")).distinct())
        new_paths = landed.join(self.tables.read(PROCESSED).select("source", "path"), ["source", "path"], "left_anti")
        new_paths = new_paths.cache()
        n_new = new_paths.count()
        if n_new == 0:
            new_paths.unpersist()
            return 0
        new_media = media_files.join(new_paths.where(F.col("source") == "media_files").select("path"), "path", "left_semi")
        new_visitors = visitor_lines.join(new_paths.where(F.col("source") == "visitor_lines").select("path"), "path",
                                          "left_semi")
        ids = scan.listed_media_ids(media_list)
        media_c = scan.media_candidates(new_media, ids)
        visitor_c = scan.visitor_candidates(new_visitors, ids)

        replace, append = {}, {}
        fact = star.fact_engagement(visitor_c, run_ts, self.tables.next_id("fact_engagement", "engagement_id"))
        if self.tables.exists("fact_engagement"):
            append["fact_engagement"] = [self.tables.write_segment("fact_engagement", fact)[0]]
        else:
            replace["fact_engagement"] = (fact.schema, [self.tables.write_segment("fact_engagement", fact)[0]])
        merged: dict[str, dict] = {"bucketed": {}, "deltas": {}}
        for name, incoming, key in (("dim_media", merge.media_batch(media_c, run_ts), "media_id"),
                                    ("dim_visitor", merge.visitor_batch(visitor_c, run_ts), "visitor_id")):
            for kind, change in merge.write_merge(self.tables, name, incoming, key).items():
                merged[kind] |= change
        done = new_paths.withColumn("batch", F.lit(batch))
        append[PROCESSED] = [self.tables.write_segment(PROCESSED, done)[0]]
        self.tables.commit(replace=replace, append=append, **merged)
        new_paths.unpersist()
        return n_new
