"""URL filters by lists that change over time.

List entries are dated: a domain joins a list on one day and may leave it on another.  The events
become validity intervals, and each capture is judged by the entries that were active when it was
fetched, so a rerun over old captures gives the verdicts of their time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; NULL if there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1))
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def validity_intervals(events: DataFrame) -> DataFrame:
    """Turn dated list events into intervals: domain, list, valid_from, valid_to (exclusive, NULL if open).

    ``events`` has domain, list, listed (false when the domain leaves) and changed_at.  Repeated events
    change nothing.  Of several events of one time leaving wins.  Events with a NULL in any of these
    columns are ignored.
    """
    entry = ["domain", "list"]
    clean = events.select(F.lower(F.trim("domain")).alias("domain"), "list", "listed", "changed_at").dropna()
    by_time = clean.groupBy(*entry, "changed_at").agg(F.min("listed").alias("listed"))
    timeline = Window.partitionBy(*entry).orderBy("changed_at")
    changes = by_time.withColumn("was", F.lag("listed", 1, False).over(timeline)).where("listed <> was")
    return changes.withColumn("valid_to", F.lead("changed_at").over(timeline)).where("listed").select(
        *entry, F.col("changed_at").alias("valid_from"), "valid_to")


def filter_urls(captures: DataFrame, events: DataFrame, key: str = "page_id", url: str = "url",
                fetched_at: str = "fetched_at") -> DataFrame:
    """For each capture: key, url, host, fetched_at, the ``lists`` active for it at fetch time, and ``blocked``.

    An entry covers its domain and all domains below it.  A domain's intervals are gathered in one row
    first, so each capture meets a domain once however often its entries changed.  Captures without a
    host or fetch time are on no list.  Every capture keeps its row, also one that repeats another.
    """
    intervals = validity_intervals(events).groupBy("domain").agg(
        F.collect_list(F.struct("list", "valid_from", "valid_to")).alias("entries"))
    rows = captures.select(F.col(key), F.col(url).alias("url"), url_host(F.col(url)).alias("host"), F.col(fetched_at).alias("fetched_at"))
    # The host and every domain above it: a.b.c, b.c and c.
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = rows.select("host").where("host is not null").distinct().withColumn("domain", F.explode(above))
    listed = hosts.join(intervals, "domain").groupBy("host").agg(F.flatten(F.collect_list("entries")).alias("entries"))
    active = F.filter(F.col("entries"), lambda e: (e["valid_from"] <= F.col("fetched_at")) & (
        e["valid_to"].isNull() | (F.col("fetched_at") < e["valid_to"])))
    names = F.array_sort(F.array_distinct(F.transform(active, lambda e: e["list"])))
    return rows.join(listed, "host", "left").select(
        key, "url", "host", "fetched_at", F.coalesce(names, F.array().cast("array<string>")).alias("lists")).withColumn(
        "blocked", F.size("lists") > 0)
