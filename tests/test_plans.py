"""Physical plans: pruned scans, broadcast of the bounded id set, top-k, no extra shuffles."""

from reelstar import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_visitors_is_a_bounded_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(jobs.top_visitors(spark, sf0001))


def test_fact_scans_only_needed_columns_and_broadcasts_ids(spark, sf0001):
    p = plan(jobs.build_fact_engagement(spark, sf0001))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    assert "ReadSchema: struct<path:string,line:bigint,record:string>" in p


def test_unlisted_media_and_old_snapshots_are_left_out_before_decoding(spark, sf0001):
    p = plan(jobs.build_fact_engagement(spark, sf0001))
    assert p.index("from_json") < p.index("LeftSemi")   # plans read from the last step to the first
    p = plan(jobs.incremental_snapshots(spark, sf0001))
    assert p.index("from_json") < p.index("LeftOuter")


def test_reports_carry_only_their_own_fields(spark, sf0001):
    p = plan(jobs.top_visitors(spark, sf0001))
    assert "partial_min" in p and "created_at" not in p[p.index("partial_min"):].split("\n")[0]


def test_dimension_dedup_merges_map_side(spark, sf0001):
    p = plan(jobs.build_dim_visitor_profile(spark, sf0001))
    assert "partial_min" in p
    assert "Window" not in p


def test_counts_do_not_decode_unused_fields(spark, sf0001):
    p = plan(jobs.tag_source_media(spark, sf0001))
    assert "from_json" not in p and "record" not in p.split("ReadSchema")[1].split("\n")[0]


def test_staged_star_decodes_visitors_once(spark, odd):
    staged = jobs._staged_star(spark, odd, None)
    for name in ("dim_visitor", "fact_engagement"):
        assert "from_json" not in staged[name]._jdf.queryExecution().optimizedPlan().toString()
