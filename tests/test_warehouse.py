"""Warehouse load: by-name conforming, validation, atomic replace, append, layout."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstar.operators import warehouse
from reelstar.operators.warehouse import Warehouse
from reelstar.sources import files

RUN = dt.datetime(2025, 3, 31, 6, tzinfo=dt.timezone.utc)


def staged(spark, media_ids=("m1", "m2"), fact_rows=None):
    dm = spark.createDataFrame(
        [(m, 1, 0.5, 1.0, 0.1, 2, 3, RUN, RUN) for m in media_ids],
        "media_id string, play_count int, play_rate double, total_watch_time double, avg_engagement_rate double, "
        "visitor_count int, load_count int, ingested_at timestamp, snapshot_ts timestamp")
    dv = spark.createDataFrame(
        [("v1", "192.0.2.1", "US", "2025-03-01", "2025-03-02", 4, 2, "Chrome", "1", "linux", True, None, None, RUN,
          RUN),
         (None, None, None, None, None, None, None, None, None, None, None, None, None, RUN, RUN)],
        "visitor_id string, ip_address string, country string, first_seen_at string, last_active_at string, "
        "load_count int, play_count int, browser string, browser_version string, platform string, "
        "is_mobile boolean, visitor_name string, visitor_email string, ingested_at timestamp, snapshot_ts timestamp")
    fact_rows = fact_rows or [("m1", "v1", dt.date(2025, 3, 1), 7, 9, "2025-03-02", RUN, 1, RUN)]
    fe = spark.createDataFrame(
        fact_rows, "media_id string, visitor_id string, date date, play_count int, load_count int, "
                   "last_active_at string, ingested_at timestamp, engagement_id bigint, snapshot_ts timestamp")
    return {"dim_media": dm, "dim_visitor": dv, "fact_engagement": fe}


def counts(wh):
    return {r.table_name: r.rows for r in wh.row_counts().collect()}


def test_conform_matches_by_name_never_swaps_counts(spark):
    fact = staged(spark)["fact_engagement"]
    out = warehouse.conform_fact_engagement(fact).collect()[0]
    assert out.asDict() == {"media_id": "m1", "visitor_id": "v1", "date": "2025-03-01", "load_count": 9,
                            "play_count": 7, "last_active_at": "2025-03-02", "ingested_at": "2025-03-31 06:00:00"}


def test_full_reload_rejects_and_is_repeatable(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = {r.table_name: (r.loaded, r.rejected)
             for r in wh.full_reload(staged(spark, media_ids=("m1", "x" * 51)), "b1").collect()}
    assert first == {"dim_media": (1, 1), "dim_visitor": (1, 1), "fact_engagement": (1, 0)}
    wh.full_reload(staged(spark, media_ids=("m1", "x" * 51)), "b2")
    assert counts(wh) == {"dim_media": 1, "dim_visitor": 1, "fact_engagement": 1}
    rejects = spark.read.parquet(str(tmp_path / "wh" / "rejects" / "dim_media" / "batch=b1")).collect()
    assert [r.media_id for r in rejects] == ["x" * 51]


def test_failed_reload_keeps_previous_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.full_reload(staged(spark), "b1")
    before = counts(wh)
    bad = staged(spark)
    # A staged column that fails while it is written: the reload must not touch the targets.
    bad["fact_engagement"] = bad["fact_engagement"].withColumn(
        "media_id", F.when(F.lit(True), F.raise_error(F.lit("boom"))).cast("string"))
    with pytest.raises(Exception):
        wh.full_reload(bad, "b2")
    assert counts(wh) == before
    assert {r.media_id for r in wh.read("dim_media").collect()} == {"m1", "m2"}


def test_stop_before_the_switch_keeps_previous_rows(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.full_reload(staged(spark), "b1")

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(files, "create_text", stop)
        with pytest.raises(OSError):
            wh.full_reload(staged(spark, media_ids=("m9",)), "b2")
    again = Warehouse(spark, str(tmp_path / "wh"))
    assert {r.media_id for r in again.read("dim_media").collect()} == {"m1", "m2"}
    again.full_reload(staged(spark, media_ids=("m9",)), "b2")
    assert {r.media_id for r in wh.read("dim_media").collect()} == {"m9"}


def test_a_control_file_is_never_replaced(spark, tmp_path):
    path = str(tmp_path / "control.json")
    files.create_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_append_twice_doubles(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_star_schema()
    fact = staged(spark)["fact_engagement"]
    wh.append("fact_engagement", fact, "b1")
    wh.append("fact_engagement", fact, "b2")
    assert wh.read("fact_engagement").count() == 2


def test_varchar_lengths_count_characters_not_bytes(spark):
    dm = staged(spark, media_ids=("é" * 50, "é" * 51))["dim_media"]
    out = {r.column_name: r.violations
           for r in warehouse.check_varchar_lengths({"dim_media": warehouse.conform_dim_media(dm)}).collect()}
    assert out == {"media_id": 1, "ingested_at": 0}


def test_layout_buckets_and_join_without_exchange(spark, tmp_path):
    from reelstar.operators import enrich

    s = staged(spark)
    names = enrich.store_colocated(spark, s["fact_engagement"], s["dim_visitor"], "layout_test",
                                   str(tmp_path / "layout"), buckets=4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # as for a dimension too big to broadcast
    try:
        joined = enrich.enrich_facts(spark.table(names["fact"]), spark.table(names["dim"]))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.collect()[0].browser == "Chrome"
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_layout_writes_a_bucket_to_few_files(spark, tmp_path):
    rows = [(f"m{i % 5}", None if i % 3 == 0 else f"v{i}", dt.date(2025, 3, 1), i, i, None, RUN, i, RUN) for i in range(3000)]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.full_reload(staged(spark, fact_rows=rows), "b1")
    names = warehouse.store_layout(spark, wh, "layout_files_test", str(tmp_path / "layout"), buckets=8)
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {names['fact_engagement']}").collect()}
    assert described["Num Buckets"] == "8" and "visitor_id" in described["Bucket Columns"]
    assert described["Sort Columns"] == "[`date`, `media_id`]"
    assert len(list((tmp_path / "layout" / "fact_engagement").glob("part-*"))) <= 16
    assert spark.table(names["fact_engagement"]).count() == 3000
