"""The daily ingest: fetch stats and visitor feeds, land them under one run stamp, bookmark.

For every listed media the statistics object is fetched; for every account
its page-numbered visitor list is read once (pages spread over tasks) and
paired with each listed media of the account, since the feed is
account-wide.  Both feeds land under the same ``run=<yyyyMMdd_HHmmss>``
stamp as splittable files, and only then is a bookmark saved for each media
whose two feeds both landed.  A media whose fetch failed keeps its older
bookmark and does not hold back the others.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.times import STAMP_PATTERN, utc_text
from reelstar.operators import reports, star
from reelstar.plans import state
from reelstar.sources import remote
from reelstar.sources.sinks import SMALL_FILES, land_visitor_records
from reelstar.sources.tables import TableSet


def land_media_stats(stats: DataFrame, root: str, run_ts: datetime) -> None:
    """Land fetched statistics bodies as ``media_id=<id>/run=<stamp>/part-*.txt`` (one JSON object each).

    The time goes into creating folders, so the media are dealt to all cores however few bytes they have.
    """
    ok = stats.where(F.col("error").isNull() & F.col("body").isNotNull())
    out = ok.select("media_id", utc_text(star.ts_literal(run_ts), STAMP_PATTERN).alias("run"),
                    F.col("body").alias("value"))
    tasks = stats.sparkSession.sparkContext.defaultParallelism
    (out.repartition(tasks, "media_id").write.mode("append").options(**SMALL_FILES)
        .partitionBy("media_id", "run").text(root))


def ingest_run(spark: SparkSession, id_accounts: DataFrame, transport_for, landing_root: str,
               state_root: str, run_ts: datetime | None = None, slices_per_account: int = 4) -> DataFrame:
    """Fetch, land and bookmark one run; returns (media_id, stats_landed, visitor_records, last_run)."""
    run_ts = star.run_clock(run_ts).replace(microsecond=0)
    ids = id_accounts.select("media_id", "account_id").distinct()
    stats = remote.source_media_stats(ids, transport_for).cache()
    feeds = remote.complete_feed(remote.source_account_feeds(ids, transport_for, slices_per_account)).cache()
    stats.count()
    feeds.count()
    # Both fetches finish before anything lands.
    per_media = reports.fan_out_pairs(feeds, ids)
    land_media_stats(stats, f"{landing_root}/media", run_ts)
    land_visitor_records(per_media.select("media_id", star.ts_literal(run_ts).alias("snapshot_ts"), "record"),
                         f"{landing_root}/visitors")
    landed_stats = stats.where(F.col("error").isNull()).select("media_id")
    visitor_counts = per_media.groupBy("media_id").agg(F.count(F.lit(1)).alias("visitor_records"))
    done = landed_stats.join(visitor_counts, "media_id").select(
        "media_id", star.ts_literal(run_ts).alias("last_run"))
    tables = TableSet(spark, state_root)
    state.save_run_state(tables, done)
    summary = (ids.select("media_id").distinct()
               .join(stats.select("media_id", F.col("error").isNull().alias("stats_landed")), "media_id", "left")
               .join(visitor_counts, "media_id", "left")
               .join(state.latest_saved_state(tables), "media_id", "left"))
    report_path = f"{state_root}/runs/run={run_ts.strftime('%Y%m%d_%H%M%S')}"
    summary.write.mode("errorifexists").parquet(report_path)
    stats.unpersist()
    feeds.unpersist()
    return spark.read.parquet(report_path)
