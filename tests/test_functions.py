"""Typing rules, path lineage, time rendering and JSON decoding on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from reelstar.functions.casts import as_bool, as_date, as_double, as_int
from reelstar.functions.json import parse_object
from reelstar.functions.paths import media_id_of, stamp_of, state_media_id_of
from reelstar.functions.times import ISO_PATTERN, SQL_PATTERN, STAMP_PATTERN, stamp_to_ts, utc_text


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"t {typ}")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_integer_rule(spark):
    vals = ["3.9", "12", "bad", "3000000000", "-3.9", "1e3", "2147483647.9", "-2147483648.5", "2147483648",
            None, "", " 12", "0x1A", "1.5d", "Infinity", "NaN", "+7", ".5", "12.", "12\n", "0.99999999999999999999", "-.5"]
    assert one_col(spark, vals, as_int) == [3, 12, None, None, -3, 1000, 2147483647, -2147483648, None,
                                           None, None, None, None, None, None, None, 7, 0, 12, None, 0, 0]


def test_double_rule(spark):
    vals = ["0.435", "1.1", "-0.1", "bad", None, "1e400", "12", "1.5f"]
    assert one_col(spark, vals, as_double) == [0.435, 1.1, -0.1, None, None, None, 12.0, None]


def test_bool_rule(spark):
    assert one_col(spark, ["true", "false", "TRUE", "False", "yes", None, " true"], as_bool) == [
        True, False, True, False, None, None, None]


def test_date_rule_ignores_offset(spark):
    vals = ["2024-01-01T23:30:00-05:00", "nope", "", "0000-00-00", None, "2025-03-22 19:12:28",
            "2025-02-30T00:00:00Z", "2025-03-01", "2025-03-01x", "0000-01-01", "2025-03-01\n"]
    assert one_col(spark, vals, as_date) == [
        dt.date(2024, 1, 1), None, None, None, None, dt.date(2025, 3, 22), None, dt.date(2025, 3, 1), None, None,
        None]


def test_paths_both_layouts(spark):
    paths = [
        "media/abc123defg/20250305_060120.json",
        "media/media_id=abc123defg/run=20250320_112753/part-00000.json",
        "visitors/media_id=abc123defg/run=20250320_112753/part-00003.jsonl",
        "s3://bucket/raw/visitors/media_id=x1/run=20250301_060000/part-00000.jsonl",
        "visitors/abc123defg/20250305_060120.json",
        "junk/path.txt",
    ]
    assert one_col(spark, paths, media_id_of) == ["abc123defg", "abc123defg", "abc123defg", "x1", "abc123defg",
                                                  None]
    assert one_col(spark, paths, stamp_of) == ["20250305_060120", "20250320_112753", "20250320_112753",
                                               "20250301_060000", "20250305_060120", None]
    assert one_col(spark, ["state/m1/last_run.json", "state/last_run.json"], state_media_id_of) == ["m1", None]


def test_stamp_round_trip_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("20250320_112753",), ("20251102_013000",)], "s string")
        out = df.select(
            F.unix_micros(stamp_to_ts(F.col("s"))).alias("us"),
            utc_text(stamp_to_ts(F.col("s")), STAMP_PATTERN).alias("back"),
            utc_text(stamp_to_ts(F.col("s")), ISO_PATTERN).alias("iso"),
            utc_text(stamp_to_ts(F.col("s")), SQL_PATTERN).alias("sql"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out[0].us == 1742470073 * 1_000_000
    assert [r.back for r in out] == ["20250320_112753", "20251102_013000"]
    assert out[0].iso == "2025-03-20T11:27:53+00:00"
    assert out[1].sql == "2025-11-02 01:30:00"


def test_parse_object_flags_everything_but_one_object(spark):
    texts = ['{"a": 12.9, "b": "12", "c": true}', "", "null", "[]", "{}", '{"a": 1, "b"', '{"a":1} junk',
             '{\n  "a": 2\n}\n', "1", '[{"a": 1}]']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = {r.i: r for r in parse_object(df, "t", ["a", "b", "c"], ["i"]).collect()}
    assert (rows[0].a, rows[0].b, rows[0].c, rows[0].corrupt) == ("12.9", "12", "true", False)
    assert [rows[i].corrupt for i in range(len(texts))] == [False, True, True, True, False, True, True, False,
                                                            True, True]
    assert rows[4].a is None and rows[7].a == "2"
    assert all(rows[i].a is None for i in (1, 2, 3, 5, 6, 8, 9))


def test_parse_object_rejects_joined_and_loose_json(spark):
    bad = ['{"a":1} {"b":2}', '{"a":1} junk}', '{"a":1}}', "{'a':1}", '{"a":NaN}', '{"a":1},{"b":2}', '{"a":1},"b":2', '{"a":1}]', None]
    df = spark.createDataFrame([(t,) for t in bad], "t string")
    assert parse_object(df, "t", ["a", "b"], []).where("not corrupt").count() == 0


def test_numbers_keep_their_spelling(spark):
    texts = {'{"play_count": 1.10, "visitor_key":"1.50, 2"}': ("1.10", "1.50, 2"), '{"play_count":1e3}': ("1e3", None), '{"play_count":-0}': ("-0", None),
             '{"play_count":12,"visitor_key":"a\\"1.0"}': ("12", 'a"1.0'), '{"visitor_key":"' + "\\n1" * 20_000 + '","play_count":0.50}': ("0.50", "\n1" * 20_000),
             '{"visitor_key":{"a":1.5}}': (None, '{"a":1.5}'), '{"play_count":01.0}': None, '{"play_count":1.}': None, '{"play_count":NaN}': None, "{1.0:2.0}": None,
             "1.0": None, "[1.0]": None}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r["text"]: None if r["corrupt"] else (r["play_count"], r["visitor_key"])
             for r in parse_object(df, "text", ["play_count", "visitor_key"], ["text"]).collect()}
    assert found == texts
