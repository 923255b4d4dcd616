"""Audience reports and compaction on small landing tables made up for these tests."""

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from reelstar.operators import audience, scan
from reelstar.plans import compaction
from reelstar.sources import files
from reelstar.sources.tables import TableSet

MODIFIED = datetime(2025, 3, 10, tzinfo=timezone.utc)


def lines(spark, feeds):
    """Visitor lines of {(media, day of March): [(visitor, created, last active, plays) or text]}."""
    rows = []
    for (media, day), records in feeds.items():
        for n, record in enumerate(records, 1):
            text = record if isinstance(record, str) else json.dumps(dict(zip(("visitor_key", "created_at", "last_active_at", "play_count", "country"), record)))
            rows.append((f"visitors/media_id={media}/run=202503{day:02d}_060000/part-00000.jsonl", n, text, MODIFIED))
    return spark.createDataFrame(rows, "path string, line long, record string, modified_at timestamp")


@pytest.fixture(scope="module")
def accounts(spark):
    return scan.filter_media_ids(spark.createDataFrame([("a1", 1, MODIFIED), ("a2", 1, MODIFIED), ("b1", 2, MODIFIED), ("b1", 2, MODIFIED), (None, 2, MODIFIED)],
                                                       "media_id string, account_id long, added_at timestamp"))


def readable(landed, accounts):
    return scan.visitor_candidates(landed, accounts.select("media_id").distinct())


def person(key, created="2025-03-01T05:00:00", active="2025-03-01T05:00:00", plays=1, country="DE"):
    return key, created, active, plays, country


def test_lost_visitors_count_against_all_earlier_feeds(spark, accounts):
    x, y, z = map(person, "xyz")
    landed = lines(spark, {("a1", 1): [x, y], ("a2", 1): [x], ("a1", 2): [x, z], ("a2", 3): ["broken"], ("a1", 4): [x, y, z, z], ("b1", 4): [x], ("c", 5): [x]})
    found = audience.lost_visitors(readable(landed, accounts), landed, accounts).collect()
    assert {(r["account_id"], r["media_id"], r["snapshot_ts"].day): (r["expected"], r["lost"]) for r in found} == {
        (1, "a1", 2): (2, 1), (1, "a2", 3): (3, 3)}


def test_retention_keeps_its_laws(spark, accounts):
    landed = lines(spark, {
        ("a1", 2): [person("x", active="2025-03-02T01:00:00"), person("y", active="2025-02-01"), person("bad", created="nope")],
        ("a2", 4): [person("x", active="2025-03-04T01:00:00"), person("z", created="2025-03-03", active="2025-03-04"), person(None)],
        ("b1", 5): [person("x", active="2025-03-04 02:00:00"), person("y", active="junk")]})
    found = {(r[0], r[1]): (r[2], r[3]) for r in audience.visitor_retention(readable(landed, accounts)).collect()}
    first, third = date(2025, 3, 1), date(2025, 3, 3)
    assert found == {(first, 0): (2, 2), (first, 1): (1, 2), (first, 3): (1, 2), (third, 0): (1, 1), (third, 1): (1, 1)}


def test_active_visitors_count_once_per_period(spark, accounts):
    landed = lines(spark, {("a1", 1): [person("x", active="2025-01-01"), person("y", active="2025-01-03"), person("x", active="2025-01-04")],
                           ("a2", 1): [person("x", active="2025-01-01"), person("z", active="2025-03-01")]})
    found = {r["date"].isoformat(): (r["active_1d"], r["active_7d"], r["active_30d"]) for r in
             audience.active_visitors(readable(landed, accounts), accounts).collect()}
    assert [found[f"2025-01-0{d}"] for d in range(1, 6)] == [(1, 1, 1), (0, 1, 1), (1, 2, 2), (1, 2, 2), (0, 2, 2)]
    assert found["2025-01-10"] == (0, 1, 2) and found["2025-01-11"] == (0, 0, 2) and found["2025-02-02"] == (0, 0, 1)
    assert "2025-02-03" not in found and "2025-02-28" not in found and found["2025-03-01"] == (1, 1, 1) and len(found) == 34


def test_complete_snapshots_and_plays(spark, accounts):
    landed = lines(spark, {("a1", 1): [person("x", plays=5), person("old", created="2024-01-01", plays=9)], ("a2", 2): [person("x", plays="bad"), person("old", plays=12)],
                           ("a1", 3): [person("x", plays=8, country=None), person("new", created="2025-03-02", plays=2)]})
    candidates = readable(landed, accounts)
    days = audience.account_days(candidates, accounts)
    found = {(r["run_date"].day, r["visitor_id"]): (r["play_count"], r["carried"]) for r in audience.complete_account_snapshots(days).collect()}
    assert found == {(1, "x"): (5, False), (1, "old"): (9, False), (2, "x"): (5, False), (2, "old"): (12, False),
                     (3, "x"): (8, False), (3, "old"): (12, True), (3, "new"): (2, False)}
    plays = {(r["run_date"].day, r["country"]): (r["visitors"], r["plays"]) for r in audience.daily_plays_by_audience(days, candidates).collect()}
    # "old" is dated by its newest record, which says 2025-03-01.
    assert plays == {(1, None): (1, 5), (1, "DE"): (1, 9), (2, "DE"): (1, 3), (3, None): (1, 3), (3, "DE"): (1, 2)}


def test_a_profile_that_returns_starts_a_new_period(spark, accounts):
    landed = lines(spark, {("a1", d): [person("x", country=c)] for d, c in enumerate(["DE", "DE", None, None, "DE"], 1)})
    found = audience.visitor_profile_history(readable(landed, accounts)).orderBy("valid_from").collect()
    assert [(r["country"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in found] == [("DE", 1, 3), (None, 3, 5), ("DE", 5, None)]


def test_compaction_keeps_every_byte_and_survives_a_failure(spark, scratch):
    tables = TableSet(spark, f"{scratch}/copy")
    media = spark.createDataFrame([("media/m/20250301_060000.json", "", MODIFIED), ("media/m/20250302_060000.json", " {}\n\x00é", MODIFIED)] * 2,
                                  "path string, body string, modified_at timestamp")
    first = compaction.landed_text(media, lines(spark, {("a1", d): ["same", "same", "{"] for d in range(1, 9)}))
    assert compaction.compact(tables, first) == 26
    kept = lambda: sorted(map(str, tables.read("landed").collect()))
    before, manifest = kept(), tables.manifest()
    assert before == sorted(map(str, first.distinct().collect()))
    assert compaction.compact(tables, first) == 0 and tables.manifest() == manifest

    more = first.unionByName(compaction.landed_text(media.limit(0), lines(spark, {("a1", 20): ["late"]})))
    broken = more.withColumn("text", F.when(F.col("text") == "late", F.raise_error(F.lit("stopped"))).otherwise(F.col("text")))
    with pytest.raises(Exception, match="stopped"):
        compaction.compact(tables, broken)
    assert kept() == before
    assert compaction.compact(tables, more) == 1 and len(kept()) == 27
    (segment,) = tables.manifest()["tables"]["landed"]["segments"]  # the small segment was rewritten with the new line
    assert sum(name.endswith(".parquet") for name in files.list_names(spark, f"{scratch}/copy/landed/{segment}")) == 1
    assert compaction.compact(tables, more.withColumn("path", F.concat("path", F.lit("x"))), segment_bytes=0) == 27
    assert len(tables.manifest()["tables"]["landed"]["segments"]) == 2  # full segments stay as they are
