"""Star tables and their checks on small landing folders with odd rows."""

import datetime as dt

import pytest

from reelstar import jobs
from tests.landing_builder import media_body, mpath, ts, visitor_record, vpath, write_landing

S1, S2, S3 = "20250301_060000", "20250302_060000", "20250303_060000"
RUN = dt.datetime(2025, 3, 31, 6, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tiny"))
    media_list = [("m1", 1, ts(S1)), ("m1", 1, ts(S1)), ("m2", 1, ts(S1)), (None, 1, ts(S1)), ("", 1, ts(S1)),
                  ("m9", 2, ts(S1)), ("x" * 51, 2, ts(S1))]
    media_files = [
        (mpath("m1", S1, True), media_body(load_count=10, play_count=5, play_rate=0.5, hours_watched=1.0,
                                           engagement=0.1, visitors=8), ts(S1)),
        # Newer snapshot with lower and missing values still wins whole.
        (mpath("m1", S2), media_body(load_count="12", play_count=3.9, play_rate=1.1, engagement=None,
                                     visitors=3000000000), ts(S2)),
        (mpath("m1", S2), media_body(load_count="12", play_count=3.9, play_rate=1.1, engagement=None,
                                     visitors=3000000000), ts(S2)),
        (mpath("m2", S1), "", ts(S1)),
        (mpath("m2", S2), '{"load_count": 1, "play', ts(S2)),
        (mpath("x" * 51, S1), media_body(load_count=1, play_count=1, play_rate=-0.1, hours_watched=0.0,
                                          engagement=0.0, visitors=1), ts(S1)),
    ]
    visitor_lines = [
        (vpath("m1", S1), 1, visitor_record("a", 5), ts(S1)),
        (vpath("m1", S1), 2, visitor_record(None, 7), ts(S1)),
        (vpath("m1", S1), 3, visitor_record("b", 1, created="nope"), ts(S1)),
        (vpath("m1", S2), 1, visitor_record("a", 2), ts(S2)),   # newer, lower count: wins
        (vpath("m1", S2), 1, visitor_record("a", 2), ts(S2)),   # exact copy of a table row
        (vpath("m1", S2), 2, visitor_record("a", 2), ts(S2)),   # repeated by paging under a new line
        (vpath("m1", S2), 3, visitor_record(None, None), ts(S2)),
        (vpath("m1", S2), 4, "[]", ts(S2)),
        (vpath("m1", S2), 5, "{}", ts(S2)),
        (vpath("m2", S2), 1, visitor_record("b", 9, is_mobile="TRUE"), ts(S2)),
        (vpath("zz", S3), 1, visitor_record("c", 1), ts(S3)),   # media not listed
    ]
    return write_landing(spark, root, media_list, media_files, visitor_lines)


def test_dim_media_newest_wins_whole(spark, tiny):
    rows = {r.media_id: r for r in jobs.dim_media(spark, tiny, RUN).collect()}
    assert set(rows) == {"m1", "x" * 51}
    m1 = rows["m1"]
    assert (m1.load_count, m1.play_count, m1.play_rate, m1.avg_engagement_rate, m1.visitor_count,
            m1.total_watch_time) == (12, 3, 1.1, None, None, None)
    assert m1.snapshot_ts.strftime("%Y%m%d_%H%M%S") == S2


def test_quality_checks_count_seeded_violations(spark, tiny):
    bounds = jobs.check_rate_bounds(spark, tiny).collect()[0]
    assert bounds.violations == 2
    required = {r.check: r.violations for r in jobs.check_required_fields(spark, tiny).collect()}
    assert required == {"load_count": 0, "play_count": 0, "play_rate": 0, "hours_watched": 1, "engagement": 1,
                        "visitors": 1}
    keys = {r.check: r.violations for r in jobs.check_primary_keys(spark, tiny).collect()}
    assert keys == {"dim_media.media_id": 0, "dim_visitor.visitor_id": 1}


def test_visitor_dimension_and_null_key(spark, tiny):
    rows = {r.visitor_id: r for r in jobs.dim_visitor_profile(spark, tiny, RUN).collect()}
    assert set(rows) == {"a", "b", None}
    assert rows["a"].play_count == 2
    assert rows["b"].is_mobile is True and rows["b"].play_count == 9
    assert rows[None].play_count is None


def test_fact_keeps_paging_repeats_but_not_table_copies(spark, tiny):
    fact = jobs.fact_engagement(spark, tiny, RUN).collect()
    assert len(fact) == 8   # 3 + 4 readable lines of m1 (one copy removed, [] dropped) + 1 of m2
    assert len({r.engagement_id for r in fact}) == 8
    latest = jobs.fact_engagement_latest(spark, tiny, RUN).collect()
    assert {(r.media_id, r.visitor_id) for r in latest} == {("m1", "a"), ("m1", None), ("m1", "b"), ("m2", "b")}
    a = [r for r in latest if r.visitor_id == "a"][0]
    assert a.play_count == 2


def test_repeated_records_and_top_visitors(spark, tiny):
    rep = {r.path: (r.lines, r.repeated) for r in jobs.check_repeated_records(spark, tiny).collect()}
    assert rep == {vpath("m1", S2): (4, 1)}
    top = jobs.top_visitors(spark, tiny).collect()
    assert [(r.rank, r.visitor_id, r.play_count) for r in top] == [(1, "b", 9), (2, "a", 2), (3, None, None)]


def test_dedup_independent_of_partitioning(spark, tiny):
    from reelstar.operators import scan, star
    from reelstar.sources.landing import Landing

    land = Landing(spark, tiny)
    ids = scan.listed_media_ids(land.media_list)
    base = sorted(star.dedup_visitors(scan.visitor_candidates(land.visitor_lines, ids)).collect(), key=str)
    for n in (1, 3, 7):
        shuffled = land.visitor_lines.repartition(n).sortWithinPartitions("line", ascending=False)
        assert sorted(star.dedup_visitors(scan.visitor_candidates(shuffled, ids)).collect(), key=str) == base


def test_unlisted_and_unlanded(spark, tiny):
    unlanded = {r.media_id for r in jobs.check_unlanded_media(spark, tiny).collect()}
    assert unlanded == {"m9"}
    ids = {(r.media_id, r.account_id) for r in jobs.filter_media_ids(spark, tiny).collect()}
    assert ids == {("m1", 1), ("m2", 1), ("m9", 2), ("x" * 51, 2)}


def test_approx_distinct_within_ten_percent(spark, sf001):
    import duckdb

    est = {(r.media_id, r.snapshot_ts): r.visitors for r in jobs.approx_distinct_visitors(spark, sf001).collect()}
    from tests.compare import duck_connect
    from reelstar.operators.reference_sql import SQL_DIR

    landing = "\n".join(l for l in (SQL_DIR / "landing.sql").read_text().splitlines() if not l.startswith("--"))
    con = duck_connect(sf001)
    exact = con.execute(f"WITH {landing} SELECT media_id, timezone('UTC', snapshot_ts), count(DISTINCT visitor_key) "
                        f"FROM visitor_ok GROUP BY ALL").fetchall()
    assert len(exact) == len(est)
    for media_id, ts, n in exact:
        assert abs(est[(media_id, ts)] - n) <= 0.1 * n
    del duckdb


def test_hot_visitor_key_and_hot_null_key(spark, tmp_path):
    # Made up for the test: one visitor key holds a third of all lines, NULL keys another third.
    lines = []
    for i in range(90):
        stamp = f"202503{1 + i % 9:02d}_060000"
        key = "hot" if i % 3 == 0 else (None if i % 3 == 1 else f"v{i}")
        lines.append((vpath("m1", stamp), i + 1, visitor_record(key, i), ts(stamp)))
    root = write_landing(spark, str(tmp_path / "hot"), [("m1", 1, ts(S1))], [], lines)
    rows = {r.visitor_key: r for r in jobs.dedup_visitors(spark, root).collect()}
    newest_hot = max((ln for ln in lines if ln[2].startswith('{"visitor_key": "hot"')), key=lambda ln: (ln[3], -ln[1]))
    assert rows["hot"].line == newest_hot[1]
    assert None in rows and len(rows) == 2 + 30
    assert jobs.table_row_count(spark, root).collect()[0].rows == 90


def test_repeated_records_are_told_by_digest(spark, tiny):
    plan = jobs.check_repeated_records(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [path" in plan
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "record#" in line]   # no whole texts in its groups
