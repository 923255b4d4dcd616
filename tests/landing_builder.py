"""Build small landing folders from hand-written rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y%m%d_%H%M%S").replace(tzinfo=UTC)


def media_body(**fields) -> str:
    return json.dumps(fields)


def visitor_record(key, plays, loads=1, created="2025-03-01T10:00:00Z", **extra) -> str:
    rec = {"visitor_key": key, "created_at": created, "last_active_at": created, "load_count": loads,
           "play_count": plays, "ip": "192.0.2.1", "country": "US", "browser": "Chrome",
           "browser_version": "1", "platform": "linux", "is_mobile": False, "visitor_name": None,
           "visitor_email": None}
    rec.update(extra)
    return json.dumps(rec)


def write_landing(spark, root: str, media_list, media_files, visitor_lines, run_state=()) -> str:
    spark.createDataFrame(list(media_list), "media_id string, account_id bigint, added_at timestamp") \
        .write.mode("overwrite").parquet(f"{root}/media_list.parquet")
    spark.createDataFrame(list(media_files), "path string, body string, modified_at timestamp") \
        .write.mode("overwrite").parquet(f"{root}/media_files.parquet")
    spark.createDataFrame(list(visitor_lines), "path string, line bigint, record string, modified_at timestamp") \
        .write.mode("overwrite").parquet(f"{root}/visitor_lines.parquet")
    spark.createDataFrame(list(run_state), "path string, body string, modified_at timestamp") \
        .write.mode("overwrite").parquet(f"{root}/run_state.parquet")
    return root


def vpath(media, stamp, part=0):
    return f"visitors/media_id={media}/run={stamp}/part-{part:05d}.jsonl"


def mpath(media, stamp, old_layout=False):
    return f"media/{media}/{stamp}.json" if old_layout else f"media/media_id={media}/run={stamp}/part-00000.json"
