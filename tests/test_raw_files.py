"""Reading landed files directly: JSON arrays, JSON Lines and pretty-printed statistics."""

import json
from pathlib import Path

from pyspark.sql import functions as F

from reelstar.operators import scan
from reelstar.sources.landing import read_raw_media_files, read_raw_visitor_files


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_visitor_files_in_both_layouts(spark, tmp_path):
    root = tmp_path / "visitors"
    # Made up for the test: visitor records in both layouts, plus an empty and a truncated array.
    write(root / "m1" / "20250301_060000.json", json.dumps([{"visitor_key": "a", "play_count": 1},
                                                           {"visitor_key": "b", "play_count": "2"}]))
    write(root / "m1" / "20250302_060000.json", "[]")
    write(root / "m2" / "20250301_060000.json", '[{"visitor_key": "c", "play_co')
    write(root / "media_id=m3" / "run=20250303_060000" / "part-00000.jsonl",
          '{"visitor_key": "d"}\n{"visitor_key": "e", "is_mobile": true}\n')
    raw = read_raw_visitor_files(spark, str(root))
    rows = scan.scan_visitor_lines(raw).collect()
    good = sorted((r.media_id, r.line, r.visitor_key) for r in rows if not r.corrupt)
    assert good == [("m1", 1, "a"), ("m1", 2, "b"), ("m3", 1, "d"), ("m3", 2, "e")]
    bad = [r for r in rows if r.corrupt]
    assert len(bad) == 1 and bad[0].media_id == "m2" and bad[0].visitor_key is None
    stamps = {r.media_id: r.snapshot_ts.strftime("%Y%m%d_%H%M%S") for r in rows}
    assert stamps == {"m1": "20250301_060000", "m2": "20250301_060000", "m3": "20250303_060000"}


def test_media_files_whole_bodies(spark, tmp_path):
    root = tmp_path / "media"
    write(root / "m1" / "20250301_060000.json", '{\n  "load_count": 10,\n  "play_count": 4\n}\n')
    write(root / "media_id=m1" / "run=20250302_060000" / "part-00000.json", '{"load_count": "12"}')
    write(root / "m2" / "20250301_060000.json", "\n")
    write(root / "m3" / "20250301_060000.json", "")   # zero-length: file sources do not list it
    rows = scan.scan_media_files(read_raw_media_files(spark, str(root))).collect()
    parsed = {(r.media_id, r.load_count, r.play_count, r.corrupt) for r in rows}
    assert parsed == {("m1", "10", "4", False), ("m1", "12", None, False), ("m2", None, None, True)}


def test_relanded_records_read_back_unchanged(spark, tmp_path):
    from reelstar.sources.landing import read_partitioned_visitor_records
    from reelstar.sources.sinks import land_visitor_records

    recs = [("m1", "2025-03-01 06:00:00", '{"visitor_key": "a", "name": "  Zoë  "}'),
            ("m1", "2025-03-01 06:00:00", '{"visitor_key": "b"}'),
            ("m2", "2025-03-02 06:00:00", '{}'), ("a b%:c", "2025-03-02 06:00:00", '{"visitor_key": "d"}')]
    df = spark.createDataFrame(recs, "media_id string, ts string, record string").select(
        "media_id", F.to_timestamp("ts").alias("snapshot_ts"), "record")
    land_visitor_records(df, str(tmp_path / "v"))
    back = read_partitioned_visitor_records(spark, str(tmp_path / "v"))
    got = sorted((r.media_id, r.run, r.record) for r in back.collect())
    assert got == sorted((m, t.replace("-", "").replace(" ", "_").replace(":", ""), rec) for m, t, rec in recs)


def test_partition_columns_prune_folders(spark, tmp_path):
    from reelstar.sources.landing import read_partitioned_visitor_files

    root = tmp_path / "visitors"
    write(root / "media_id=0042" / "run=20250301_060000" / "part-00000.jsonl", '{"visitor_key": "a"}\n')
    write(root / "media_id=m2" / "run=20250302_060000" / "part-00000.jsonl",
          '{"visitor_key": "b"}\n{"visitor_key": "c"}\n')
    df = read_partitioned_visitor_files(spark, str(root)).where(F.col("media_id") == "m2")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(media_id" in plan and "(media_id" in plan
    rows = sorted((r.media_id, r.run, r.line) for r in df.collect())
    assert rows == [("m2", "20250302_060000", 1), ("m2", "20250302_060000", 2)]
    ids = {r.media_id for r in read_partitioned_visitor_files(spark, str(root)).collect()}
    assert ids == {"0042", "m2"}


def test_large_files_keep_their_line_numbers_in_splits(spark, scratch):
    texts = {"a": [f"line {i} " + "x" * (i % 90) for i in range(500)] + ["", ""], "b": ["", "only\r"], "c": ["é" * i for i in range(200)]}
    for name, each in texts.items():
        folder = Path(scratch, f"visitors/media_id={name}/run=20250301_060000")
        folder.mkdir(parents=True)
        (folder / "part-00000.jsonl").write_bytes("\n".join(each).encode() + b"\n")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3000")
    try:
        found = read_raw_visitor_files(spark, f"{scratch}/visitors")
        assert found.rdd.getNumPartitions() > 5
        rows = {(r["path"].split("media_id=")[1][0], r["line"]): r["record"] for r in found.collect()}
    finally:
        spark.conf.set(setting, before)
    assert rows == {(name, n): text for name, each in texts.items() for n, text in enumerate(each, 1)}


def test_landing_deals_folders_to_tasks_by_media(spark, tmp_path):
    from reelstar.sources.sinks import land_visitor_records

    # Made up for the test: 30 media with 6 runs each.
    df = spark.range(180).select(F.format_string("m%d", F.col("id") % 30).alias("media_id"), F.lit("{}").alias("record"),
                                 F.timestamp_seconds(F.col("id") * 86_400).alias("snapshot_ts"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        land_visitor_records(df, str(tmp_path / "visitors"))
    finally:
        spark.conf.unset(setting)
    writers = {m.name: {f.name[:10] for f in m.rglob("part-*")} for m in (tmp_path / "visitors").glob("media_id=*")}
    assert len(writers) == 30 and all(len(tasks) == 1 for tasks in writers.values()) and len(set.union(*writers.values())) > 1
    assert not list((tmp_path / "visitors").rglob(".*.crc"))


def test_small_statistics_are_landed_by_many_tasks(spark, tmp_path):
    from datetime import datetime

    from reelstar.plans.ingest import land_media_stats

    stats = spark.range(30).select(F.format_string("m%d", "id").alias("media_id"), F.lit("{}").alias("body"),
                                   F.lit(None).cast("string").alias("error"))
    land_media_stats(stats, str(tmp_path / "media"), datetime(2025, 3, 1))
    landed = list((tmp_path / "media").rglob("part-*"))
    assert len(landed) == 30 and len({f.name[:10] for f in landed}) > 1
