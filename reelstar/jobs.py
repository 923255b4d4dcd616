"""Named jobs over a landing folder.

Each job takes ``(spark, landing_dir)`` plus optional parameters and returns a
DataFrame; jobs that write (sinks, refreshes, loads) put their outputs in a new
folder under the session's shared folder (``spark.checkpoint.dir``) and return
what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.operators import audience, checks, enrich, history, reports, scan, star, warehouse
from reelstar.functions.casts import as_int
from reelstar.plans import compaction, daily, merge, state
from reelstar.plans.incremental import IncrementalStar
from reelstar.schemas import WAREHOUSE
from reelstar.session import run_dir
from reelstar.sources import sinks
from reelstar.sources.landing import Landing, read_partitioned_visitor_records
from reelstar.sources.tables import TableSet
from reelstar.sources.sinks import write_parquet_overwrite


def _ids(land: Landing) -> DataFrame:
    return scan.listed_media_ids(land.media_list)


def _media(land: Landing) -> DataFrame:
    return scan.media_candidates(land.media_files, _ids(land))


def _visitors(land: Landing) -> DataFrame:
    return scan.visitor_candidates(land.visitor_lines, _ids(land))


# ---------------------------------------------------------------- scans and lineage

def scan_media_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed statistics file, either layout, as one typed-as-text row per file."""
    land = Landing(spark, landing_dir)
    return scan.scan_media_files(land.media_files).select(*scan.MEDIA_SCAN_COLUMNS).distinct()


def scan_visitor_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed visitor line as one row of raw text fields with its media and stamp."""
    land = Landing(spark, landing_dir)
    return scan.scan_visitor_lines(land.visitor_lines).select(*scan.VISITOR_SCAN_COLUMNS).distinct()


def tag_source_media(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each visitor line labelled with the media folder and run stamp of its path."""
    return scan.tag_source_media(Landing(spark, landing_dir).visitor_lines)


def filter_media_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The media ids to process: no NULL or empty ids, each (id, account) once."""
    return scan.filter_media_ids(Landing(spark, landing_dir).media_list)


def union_sources(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All listed media folders' visitor records as one bag."""
    return scan.union_sources(_visitors(Landing(spark, landing_dir)))


def quarantine_corrupt_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed files and lines that are not one complete JSON object, written to a folder of their own."""
    land = Landing(spark, landing_dir)
    folder = f"{run_dir(spark, 'quarantine')}/records"
    write_parquet_overwrite(scan.quarantine_corrupt_records(land.media_files, land.visitor_lines), folder)
    return spark.read.parquet(folder)


def format_run_stamp(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run stamp of every landed path as text, timestamp and ISO 8601 text."""
    land = Landing(spark, landing_dir)
    return scan.format_run_stamp(land.media_files, land.visitor_lines)


# ---------------------------------------------------------------- typing

def cast_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed metrics of every readable statistics file."""
    land = Landing(spark, landing_dir)
    files = scan.scan_media_files(land.media_files).where(~F.col("corrupt")).distinct()
    return star.cast_metrics(files)


def parse_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Calendar date of each readable visitor record's creation time."""
    from reelstar.functions.casts import as_date

    land = Landing(spark, landing_dir)
    recs = scan.scan_visitor_lines(land.visitor_lines).where(~F.col("corrupt"))
    return recs.select("path", "line", "created_at").distinct().withColumn("date", as_date(F.col("created_at")))


def json_payload_roundtrip(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each readable statistics file's typed metrics re-encoded as compact JSON."""
    land = Landing(spark, landing_dir)
    files = scan.scan_media_files(land.media_files).where(~F.col("corrupt")).distinct()
    return star.json_payload_roundtrip(files)


# ---------------------------------------------------------------- dedup and star

def dedup_media(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The newest readable statistics file of each listed media."""
    return star.dedup_media(_media(Landing(spark, landing_dir)))


def dedup_visitors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The newest landed record of each visitor key across media and snapshots."""
    return star.dedup_visitors(_visitors(Landing(spark, landing_dir)))


def build_dim_media(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Media dimension (lazy): newest readable snapshot of each listed media, typed."""
    return star.dim_media(_media(Landing(spark, landing_dir)), run_ts)


def build_dim_visitor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Visitor dimension as the transform writes it (lazy)."""
    return star.dim_visitor(_visitors(Landing(spark, landing_dir)))


def build_dim_visitor_profile(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Full visitor dimension (lazy)."""
    return star.dim_visitor_profile(_visitors(Landing(spark, landing_dir)), run_ts)


def build_fact_engagement(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Engagement fact (lazy)."""
    return star.fact_engagement(_visitors(Landing(spark, landing_dir)), run_ts)


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the Parquet folder ``name`` of a new run folder (replacing it) and read it back."""
    folder = f"{run_dir(spark, name)}/{name}"
    write_parquet_overwrite(df, folder, label=name)
    return spark.read.parquet(folder)


def dim_media(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Media dimension, written as a Parquet folder; the rows written, read back."""
    return _written(spark, "dim_media", build_dim_media(spark, landing_dir, run_ts))


def dim_visitor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Visitor dimension (id, IP, country, first seen), written as a Parquet folder and read back."""
    return _written(spark, "dim_visitor", build_dim_visitor(spark, landing_dir))


def dim_visitor_profile(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Full visitor dimension, written as a Parquet folder and read back."""
    return _written(spark, "dim_visitor", build_dim_visitor_profile(spark, landing_dir, run_ts))


def fact_engagement(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Engagement fact, written as a Parquet folder and read back (one row per landed record per media and snapshot)."""
    return _written(spark, "fact_engagement", build_fact_engagement(spark, landing_dir, run_ts))


def fact_engagement_latest(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Engagement fact reduced to each media-visitor pair's newest snapshot."""
    return star.fact_engagement_latest(_visitors(Landing(spark, landing_dir)), run_ts)


# ---------------------------------------------------------------- reports

def table_row_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row count of the engagement fact as built."""
    return reports.row_count(star.fact_lines(_visitors(Landing(spark, landing_dir))))


def row_count_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row counts of the three star tables as built.

    Both visitor-side counts come from one decode: the distinct landed records
    counted per visitor key give the fact's rows (their sum) and the visitor
    dimension's rows (the number of keys, the NULL key included).
    """
    land = Landing(spark, landing_dir)
    per_key = star.fact_lines(_visitors(land)).groupBy("visitor_key").agg(F.count(F.lit(1)).alias("n"))
    visitors = per_key.agg(F.count(F.lit(1)).alias("dim_visitor"), F.sum("n").cast("bigint").alias("fact_engagement"))
    media = reports.row_count(star.dedup_media(_media(land)), "dim_media")
    pairs = F.explode(F.array(
        F.struct(F.lit("dim_visitor").alias("table_name"), F.col("dim_visitor").alias("rows")),
        F.struct(F.lit("fact_engagement").alias("table_name"),
                 F.coalesce(F.col("fact_engagement"), F.lit(0)).alias("rows"))))
    return media.unionByName(visitors.select(pairs.alias("r")).select("r.table_name", "r.rows"))


def top_visitors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The five visitors with the most plays, with browser and platform."""
    newest = star.newest_visitor_fields(_visitors(Landing(spark, landing_dir)), "browser", "platform", "play_count")
    return reports.top_visitors(newest.withColumn("play_count", as_int(F.col("play_count"))))


def visitors_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Visitors per country code in the visitor dimension."""
    return reports.visitors_by_country(build_dim_visitor(spark, landing_dir))


def new_visitors_by_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Visitors per calendar date first seen."""
    newest = star.newest_visitor_fields(_visitors(Landing(spark, landing_dir)), "created_at")
    return reports.new_visitors_by_date(newest.withColumnRenamed("created_at", "first_seen_at"))


def engagement_by_date_media(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current plays and loads per first-seen date and media."""
    return reports.engagement_by_date_media(fact_engagement_latest(spark, landing_dir))


def approx_distinct_visitors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct visitors per media and snapshot."""
    return reports.approx_distinct_visitors(_visitors(Landing(spark, landing_dir)))


def fan_out_visitors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every visitor of an account's feed paired with every listed media of that account."""
    land = Landing(spark, landing_dir)
    accounts = scan.filter_media_ids(land.media_list)
    return reports.fan_out_visitors(_visitors(land), accounts)


def media_metrics_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed metric history of every listed media with plays gained per snapshot."""
    return history.media_metrics_history(_media(Landing(spark, landing_dir)))


def visitor_play_deltas(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each visitor's cumulative plays per snapshot and the growth since the previous one."""
    return history.visitor_play_deltas(_visitors(Landing(spark, landing_dir)))


def stamp_ingested_at(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Rows per star table and ingest time: every row carries the run's own time."""
    run_ts = star.run_clock(run_ts)
    land = Landing(spark, landing_dir)
    visitors = _visitors(land)
    tables = {
        "dim_media": star.dim_media(_media(land), run_ts),
        "dim_visitor_profile": star.dim_visitor_profile(visitors, run_ts),
        "fact_engagement": star.fact_engagement(visitors, run_ts),
    }
    parts = [df.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "ingested_at", "rows") for name, df in tables.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def surrogate_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summary of the fact's surrogate ids: rows, distinct ids and NULL ids."""
    fact = build_fact_engagement(spark, landing_dir)
    return fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("engagement_id").alias("distinct_ids"),
        F.count_if(F.col("engagement_id").isNull()).cast("bigint").alias("null_ids"),
    )


# ---------------------------------------------------------------- checks

def check_rate_bounds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Media whose play rate lies outside [0, 1]."""
    return checks.check_rate_bounds(build_dim_media(spark, landing_dir))


def check_required_fields(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Media whose newest snapshot lacks a usable value, per metric."""
    return checks.check_required_fields(build_dim_media(spark, landing_dir))


def check_primary_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """NULL or repeated keys in both dimensions."""
    return checks.check_primary_keys({
        "dim_media": (build_dim_media(spark, landing_dir), "media_id"),
        "dim_visitor": (build_dim_visitor(spark, landing_dir), "visitor_id"),
    })


def check_cast_failures(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Present raw values that could not be typed, per feed and field."""
    land = Landing(spark, landing_dir)
    return checks.check_cast_failures(scan.scan_media_files(land.media_files),
                                      scan.scan_visitor_lines(land.visitor_lines))


def check_repeated_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Visitor files in which paging repeated records."""
    land = Landing(spark, landing_dir)
    return checks.check_repeated_records(scan.scan_visitor_lines(land.visitor_lines, keep_record=True))


def check_snapshot_completeness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Media snapshots that landed only one of their two feeds."""
    land = Landing(spark, landing_dir)
    return checks.check_snapshot_completeness(land.media_files, land.visitor_lines)


def late_file_report(spark: SparkSession, landing_dir: str, hours: float = 24.0) -> DataFrame:
    """Landed files written more than a day after their run stamp."""
    land = Landing(spark, landing_dir)
    return checks.late_file_report(land.media_files, land.visitor_lines, hours)


def check_unlanded_media(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Listed media for which no statistics file ever landed."""
    land = Landing(spark, landing_dir)
    return checks.check_unlanded_media(scan.filter_media_ids(land.media_list), land.media_files)


# ---------------------------------------------------------------- bookmarks

def read_run_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each listed media's last successful ingest time from its bookmark, NULL when none."""
    land = Landing(spark, landing_dir)
    return state.read_run_state(scan.listed_media_ids(land.media_list), land.run_state)


def incremental_snapshots(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Fact rows of snapshots newer than each media's ingest bookmark."""
    land = Landing(spark, landing_dir)
    marks = state.read_run_state(scan.listed_media_ids(land.media_list), land.run_state)
    fresh = state.incremental_snapshots(scan.with_lineage(land.visitor_lines), marks).select(land.visitor_lines.columns)
    return star.fact_engagement(scan.visitor_candidates(fresh, _ids(land)), run_ts)


# ---------------------------------------------------------------- warehouse

def _staged_star(spark: SparkSession, landing_dir: str, run_ts: datetime | None) -> dict[str, DataFrame]:
    """The star tables as built; visitor records are decoded once, into a folder that both of their tables read."""
    run_ts = star.run_clock(run_ts)
    land = Landing(spark, landing_dir)
    visitors = _written(spark, "visitor_records", _visitors(land).drop("corrupt", "modified_at"))
    return {
        "dim_media": star.dim_media(_media(land), run_ts),
        "dim_visitor": star.dim_visitor_profile(visitors, run_ts),
        "fact_engagement": star.fact_engagement(visitors, run_ts),
    }


def conform_dim_media(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Media dimension with the warehouse's columns, order and types."""
    return warehouse.conform_dim_media(build_dim_media(spark, landing_dir, run_ts))


def conform_dim_visitor(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Full visitor dimension with the warehouse's twelve columns."""
    return warehouse.conform_dim_visitor(build_dim_visitor_profile(spark, landing_dir, run_ts))


def conform_fact_engagement(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Engagement fact with the warehouse's seven columns, matched by name."""
    return warehouse.conform_fact_engagement(build_fact_engagement(spark, landing_dir, run_ts))


def check_varchar_lengths(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Staged text values longer than their declared warehouse column."""
    staged = _staged_star(spark, landing_dir, run_ts)
    conformed = {name: warehouse.conform(df, WAREHOUSE[name]) for name, df in staged.items()}
    return warehouse.check_varchar_lengths(conformed)


def create_star_schema(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Create the warehouse star (idempotently) and list its declared columns.

    The landing folder is not read: the star's shape is fixed by the declaration.
    """
    wh = warehouse.Warehouse(spark, run_dir(spark, "warehouse"))
    wh.create_star_schema()
    return wh.create_star_schema()


def full_reload(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Replace the warehouse star with the newly built tables; rows that fail are set aside."""
    run_ts = star.run_clock(run_ts)
    wh = warehouse.Warehouse(spark, run_dir(spark, "warehouse"))
    result = wh.full_reload(_staged_star(spark, landing_dir, run_ts), batch=run_ts.strftime("%Y%m%d_%H%M%S"))
    return spark.createDataFrame(result.collect(), result.schema)


def load_parquet_table(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Append the processed fact to the (new, empty) warehouse fact by name; return its rows."""
    run_ts = star.run_clock(run_ts)
    root = run_dir(spark, "load")
    processed = f"{root}/processed/fact_engagement"
    write_parquet_overwrite(star.fact_engagement(_visitors(Landing(spark, landing_dir)), run_ts), processed)
    wh = warehouse.Warehouse(spark, f"{root}/warehouse")
    wh.create_star_schema()
    wh.append("fact_engagement", spark.read.parquet(processed), batch=run_ts.strftime("%Y%m%d_%H%M%S"))
    return wh.read("fact_engagement")


def table_layout(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Store the loaded star bucketed and sorted as declared; return row counts per table."""
    run_ts = star.run_clock(run_ts)
    root = run_dir(spark, "layout")
    wh = warehouse.Warehouse(spark, f"{root}/warehouse")
    wh.full_reload(_staged_star(spark, landing_dir, run_ts), batch=run_ts.strftime("%Y%m%d_%H%M%S"))
    database = "reelstar_" + root.rsplit("-", 1)[-1]
    names = warehouse.store_layout(spark, wh, database, f"{root}/layout")
    return reports.row_count_report({t: spark.table(q) for t, q in names.items()})


def sink_parquet_overwrite(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Write the fact to a Parquet folder, replacing it, and report the rows written."""
    folder = f"{run_dir(spark, 'sink')}/fact_engagement"
    rows = write_parquet_overwrite(build_fact_engagement(spark, landing_dir, run_ts), folder)
    return spark.createDataFrame([("fact_engagement", rows)], "folder string, rows bigint")


def transform_run(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Daily transform into a new processed folder; row counts per written folder."""
    return daily.transform_run(spark, landing_dir, f"{run_dir(spark, 'processed')}", run_ts)


def load_run(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Daily transform then load into a new warehouse; warehouse row counts after the load."""
    run_ts = star.run_clock(run_ts)
    root = run_dir(spark, "daily")
    daily.transform_run(spark, landing_dir, f"{root}/processed", run_ts)
    counts, _ = daily.load_run(spark, f"{root}/processed", f"{root}/warehouse", run_ts.strftime("%Y%m%d_%H%M%S"))
    return counts


def daily_refresh(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Transform and load end to end; the five loaded visitors with the most plays."""
    root = run_dir(spark, "daily")
    top = daily.daily_refresh(spark, landing_dir, f"{root}/processed", f"{root}/warehouse", run_ts)
    return spark.createDataFrame(top.collect(), top.schema)


def fact_with_visitor_profile(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Fact rows enriched with browser, platform, country and device from the visitor dimension.

    Both tables are stored bucketed alike on ``visitor_id`` (the declared
    co-location), so the join itself reads matching buckets side by side
    with no exchange of the fact.
    """
    run_ts = star.run_clock(run_ts)
    land = Landing(spark, landing_dir)
    visitors = _visitors(land)
    root = run_dir(spark, "enrich")
    database = "reelstar_" + root.rsplit("-", 1)[-1]
    names = enrich.store_colocated(
        spark, star.fact_engagement(visitors, run_ts), star.dim_visitor_profile(visitors, run_ts), database, root)
    return enrich.enrich_facts(spark.table(names["fact"]), spark.table(names["dim"]))


# ---------------------------------------------------------------- incremental state and merges

MERGE_CUTOFF = datetime(2025, 3, 20, tzinfo=timezone.utc)


def save_run_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bookmark each listed media at its newest run whose two feeds both landed; saved rows, read back.

    The save runs twice: the second finds nothing new and appends nothing.
    """
    land = Landing(spark, landing_dir)
    marks = state.completed_runs(scan.listed_media_ids(land.media_list), land.media_files, land.visitor_lines)
    tables = TableSet(spark, run_dir(spark, "state"))
    state.save_run_state(tables, marks)
    state.save_run_state(tables, marks)
    return tables.read(state.STATE_TABLE)


def _split_merge(spark, name, build, candidates, key, columns, cutoff, run_ts, run_ts2):
    run_ts = star.run_clock(run_ts)
    run_ts2 = star.run_clock(run_ts2) if run_ts2 is not None else run_ts + timedelta(days=1)
    tables = TableSet(spark, run_dir(spark, f"upsert-{name}"))
    cut = star.ts_literal(cutoff)
    merge.merge_into(tables, name, build(candidates.where(F.col("snapshot_ts") <= cut), run_ts), key)
    incoming = build(candidates.where(F.col("snapshot_ts") > cut), run_ts2)
    for _ in range(2):  # merging the same batch again changes nothing
        merge.merge_into(tables, name, incoming, key)
    return merge.read_dimension(tables, name).select(*columns)


def upsert_dim_media(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None,
                     run_ts2: datetime | None = None, cutoff: datetime = MERGE_CUTOFF) -> DataFrame:
    """Media dimension built from files up to ``cutoff``, then merged with the later files."""
    return _split_merge(spark, "dim_media", merge.media_batch, _media(Landing(spark, landing_dir)), "media_id",
                        merge.MEDIA_COLUMNS, cutoff, run_ts, run_ts2)


def upsert_dim_visitor(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None,
                       run_ts2: datetime | None = None, cutoff: datetime = MERGE_CUTOFF) -> DataFrame:
    """Full visitor dimension built from records up to ``cutoff``, then merged with the later ones."""
    return _split_merge(spark, "dim_visitor", merge.visitor_batch, _visitors(Landing(spark, landing_dir)),
                        "visitor_id", merge.VISITOR_COLUMNS, cutoff, run_ts, run_ts2)


def land_raw_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Re-land readable visitor records as partitioned JSON Lines; records per written folder, read back."""
    land = Landing(spark, landing_dir)
    recs = (scan.scan_visitor_lines(land.visitor_lines, keep_record=True).where(~F.col("corrupt"))
            .select("path", "line", "media_id", "snapshot_ts", "record").distinct())
    root = f"{run_dir(spark, 'landed')}/visitors"
    sinks.land_visitor_records(recs, root)
    back = read_partitioned_visitor_records(spark, root)
    return back.groupBy("media_id", F.col("run").alias("stamp")).agg(F.count(F.lit(1)).alias("records"))


def incremental_refresh(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Refresh the star from files not yet processed; a rerun with nothing new adds nothing."""
    land = Landing(spark, landing_dir)
    inc = IncrementalStar(spark, run_dir(spark, "incremental"))
    for _ in range(2):
        inc.refresh(land.media_list, land.media_files, land.visitor_lines, run_ts)
    return inc.row_counts()


def account_engagement_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per account, distinct visitors with current plays and loads, free of the per-media over-count."""
    land = Landing(spark, landing_dir)
    accounts = scan.filter_media_ids(land.media_list)
    return reports.account_engagement_summary(_visitors(land), accounts)


# ---------------------------------------------------------------- audiences over time

def check_lost_visitors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed feeds that lack visitors the account's earlier feeds held, as paging over a changing list loses them."""
    land = Landing(spark, landing_dir)
    return audience.lost_visitors(_visitors(land), land.visitor_lines, scan.filter_media_ids(land.media_list))


def visitor_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many visitors first seen on a date came back, by number of days since."""
    return audience.visitor_retention(_visitors(Landing(spark, landing_dir)))


def active_visitors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily, weekly and monthly active visitors of each account."""
    land = Landing(spark, landing_dir)
    return audience.active_visitors(_visitors(land), scan.filter_media_ids(land.media_list))


def _account_days(spark: SparkSession, land: Landing) -> DataFrame:
    """Per account, visitor and run date; written, as it is read more than once."""
    return _written(spark, "account_days", audience.account_days(_visitors(land), scan.filter_media_ids(land.media_list)))


def complete_account_snapshots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each account's complete visitor list per run date, with lost visitors carried forward."""
    return audience.complete_account_snapshots(_account_days(spark, Landing(spark, landing_dir)))


def daily_plays_by_audience(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Plays gained per account and day, by country, platform and device."""
    land = Landing(spark, landing_dir)
    return audience.daily_plays_by_audience(_account_days(spark, land), _visitors(land))


def visitor_profile_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each visitor's device, place and identity over time, with validity times."""
    return audience.visitor_profile_history(_visitors(Landing(spark, landing_dir)))


def compact_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rewrite the landed files into a compact copy and report what it holds."""
    land = Landing(spark, landing_dir)
    tables = TableSet(spark, run_dir(spark, "compact-landing"))
    compaction.compact(tables, compaction.landed_text(land.table("media_files"), land.table("visitor_lines")))
    return compaction.compaction_report(tables)
