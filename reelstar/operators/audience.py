"""Audiences over time: who came back, who was active, who is missing from a feed.

Visitor feeds repeat every visitor in every snapshot of every media of an account.  These reports first
reduce that history to one narrow row per visitor and day or snapshot, so repeats cost a map-side merge
and not a shuffle.  Media belong to the accounts that list them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.casts import as_bool, as_date, as_int
from reelstar.functions.times import utc_date
from reelstar.operators.dedup import first_by_order, newest_first
from reelstar.operators.scan import with_lineage
from reelstar.operators.star import newest_visitor_fields

PROFILE = {"ip": "ip_address", "country": "country", "browser": "browser", "browser_version": "browser_version", "platform": "platform",
           "is_mobile": "is_mobile", "visitor_name": "visitor_name", "visitor_email": "visitor_email"}


def of_accounts(landed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Landed rows with ``account_id``, once for each account that lists their media."""
    return landed.join(accounts.select("media_id", "account_id"), "media_id")


def lost_visitors(candidates: DataFrame, visitor_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Snapshots that lack visitors of the account's earlier snapshots: how many were expected, how many are lost.

    What a snapshot should hold is a running count of first appearances, so no snapshot meets the
    visitors of all earlier ones.  A snapshot whose lines are all damaged has lost every visitor.
    """
    snapshot = ["account_id", "media_id", "snapshot_ts"]
    seen = of_accounts(candidates.where("visitor_key is not null").select("media_id", "snapshot_ts", "visitor_key").distinct(), accounts)
    first = F.min("snapshot_ts").over(Window.partitionBy("account_id", "visitor_key"))
    known = seen.withColumn("first_ts", first)
    present = known.groupBy(*snapshot).agg(F.count_if(F.col("first_ts") < F.col("snapshot_ts")).alias("present"))
    # A visitor that is new in several media of one stamp counts once.
    debuts = known.where("first_ts = snapshot_ts").select("account_id", "snapshot_ts", "visitor_key").distinct().groupBy(
        "account_id", "snapshot_ts").agg(F.count("*").alias("debuts"))
    landed = of_accounts(with_lineage(visitor_lines.select("path").distinct()).select("media_id", "snapshot_ts").distinct(), accounts)
    earlier = Window.partitionBy("account_id").orderBy("snapshot_ts").rowsBetween(Window.unboundedPreceding, -1)
    expected = landed.select("account_id", "snapshot_ts").distinct().join(debuts, ["account_id", "snapshot_ts"], "left").select(
        "account_id", "snapshot_ts", F.sum(F.coalesce("debuts", F.lit(0))).over(earlier).alias("expected"))
    return landed.join(expected, ["account_id", "snapshot_ts"]).join(present, snapshot, "left").select(
        *snapshot, "expected", (F.col("expected") - F.coalesce("present", F.lit(0))).alias("lost")).where("lost > 0")


def visitor_retention(candidates: DataFrame) -> DataFrame:
    """Of the visitors first seen on a date, how many were active so many days later.

    A visitor counts as active on its first date, and then on every date that its records name as the
    last active one.  Visitors whose newest record has no readable first date are left out.
    """
    order = F.struct(newest_first(F.col("snapshot_ts")), "media_id", "path", "line", "created_at")
    visitors = candidates.where("visitor_key is not null").groupBy("visitor_key").agg(
        F.min(order).alias("newest"), F.collect_set(as_date(F.col("last_active_at"))).alias("dates"))  # a date each, however many records
    days = visitors.select(as_date(F.col("newest.created_at")).alias("cohort_date"), "dates").where("cohort_date is not null").select(
        "cohort_date", F.explode(F.array_union(F.array(F.lit(0)), F.transform(
            F.filter("dates", lambda d: d > F.col("cohort_date")), lambda d: F.date_diff(d, F.col("cohort_date"))))).alias("days_since"))
    active = days.groupBy("cohort_date", "days_since").agg(F.count("*").alias("active_visitors"))
    everyone = F.max(F.when(F.col("days_since") == 0, F.col("active_visitors"))).over(Window.partitionBy("cohort_date"))
    return active.withColumn("cohort_visitors", everyone)


def active_visitors(candidates: DataFrame, accounts: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct visitors active on each day, and in the days up to it, per account.

    A visitor that is active on a day counts from then on until its span ends or its next active day
    takes over.  Adding up who starts and who ends gives every day's number without comparing days.
    Days appear while the longest span has a visitor, up to the account's last active day.
    """
    seen = candidates.where("visitor_key is not null").select("media_id", "visitor_key", as_date(F.col("last_active_at")).alias("date")).where(
        "date is not null").distinct()
    days = of_accounts(seen, accounts).select("account_id", "visitor_key", "date").distinct()
    following = F.lead("date").over(Window.partitionBy("account_id", "visitor_key").orderBy("date"))
    marks = days.withColumn("next", following).select("account_id", F.explode(F.array(*(
        F.struct(when.alias("date"), *(F.lit(sign if each == span else 0).alias(f"s{each}") for each in spans))
        for span in spans for sign, when in ((1, F.col("date")), (-1, F.least(F.date_add("date", span), "next")))))).alias("m"))
    changes = marks.groupBy("account_id", F.col("m.date").alias("on")).agg(*(F.sum(f"m.s{each}").alias(f"s{each}") for each in spans))
    running = Window.partitionBy("account_id").orderBy("on")
    levels = changes.select("account_id", "on", F.lead("on").over(running).alias("until"),
                            *(F.sum(f"s{each}").over(running).alias(f"active_{each}d") for each in spans))
    last = days.groupBy("account_id").agg(F.max("date").alias("last"))
    # The numbers hold until the next change.
    held = levels.where(f"active_{max(spans)}d > 0").join(last, "account_id").where(F.col("on") <= F.col("last"))
    return held.select("account_id", F.explode(F.sequence("on", F.least(F.date_sub("until", 1), "last"))).alias("date"),
                       *(f"active_{each}d" for each in spans))


def account_days(candidates: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per account, visitor and run date with a record: the day's newest known play and load counts."""
    order = [newest_first(F.col("snapshot_ts")), F.col("media_id"), F.col("path"), F.col("line")]
    newest = lambda field: F.min(F.when(F.col(field).isNotNull(), F.struct(*order, F.col(field))))[field].alias(field)
    typed = candidates.where("visitor_key is not null").withColumns({c: as_int(F.col(c)) for c in ("play_count", "load_count")})
    return of_accounts(typed, accounts).groupBy("account_id", F.col("visitor_key").alias("visitor_id"), utc_date(F.col("snapshot_ts")).alias("run_date")).agg(
        newest("play_count"), newest("load_count"))


def complete_account_snapshots(days: DataFrame) -> DataFrame:
    """Each account's whole visitor list on every run date, with visitors that a feed lost carried forward.

    ``days`` comes from ``account_days``.  A visitor's row of a day stands for all run dates until its next one.
    """
    visitor = Window.partitionBy("account_id", "visitor_id").orderBy("run_date")
    known = days.select("account_id", "visitor_id", F.col("run_date").alias("seen"), F.lead("run_date").over(visitor).alias("next"),
                        *(F.last(c, ignorenulls=True).over(visitor).alias(c) for c in ("play_count", "load_count")))
    runs = days.groupBy("account_id").agg(F.collect_set("run_date").alias("dates"))  # a date for each run
    until = F.filter("dates", lambda d: (d >= F.col("seen")) & (F.col("next").isNull() | (d < F.col("next"))))
    return known.join(runs, "account_id").select("account_id", F.explode(until).alias("run_date"), "visitor_id", "play_count", "load_count", "seen").select(
        "account_id", "run_date", "visitor_id", "play_count", "load_count", (F.col("run_date") > F.col("seen")).alias("carried"))


def daily_plays_by_audience(days: DataFrame, candidates: DataFrame) -> DataFrame:
    """Plays that each account gained per run date, by country, platform and device of the visitors.

    A count can only change on a day with a record, so carried days need no rows.  The first known count
    of a visitor is a gain if the visitor is no older than the account's history.
    """
    visitor = Window.partitionBy("account_id", "visitor_id").orderBy("run_date")
    before = F.last("play_count", ignorenulls=True).over(visitor.rowsBetween(Window.unboundedPreceding, -1))
    began = days.groupBy("account_id").agg(F.min("run_date").alias("began"))
    changed = days.withColumn("before", before).where("play_count is not null and play_count <> coalesce(before, 0)")
    audience = newest_visitor_fields(candidates, "created_at", "country", "platform", "is_mobile").withColumn("is_mobile", as_bool(F.col("is_mobile")))
    fresh = F.coalesce(as_date(F.col("created_at")) >= F.col("began"), F.lit(False))
    gain = F.when(F.col("before").isNotNull() | fresh, F.col("play_count").cast("long") - F.coalesce("before", F.lit(0)))
    return changed.join(began, "account_id").join(audience, "visitor_id").withColumn("gain", gain).where("gain is not null").groupBy(
        "account_id", "run_date", "country", "platform", "is_mobile").agg(F.count("*").alias("visitors"), F.sum("gain").alias("plays"))


def visitor_profile_history(candidates: DataFrame) -> DataFrame:
    """Each visitor's profiles with the times from and until which they held; the last one is open.

    The record of the smallest media id, then path, then line speaks for a snapshot.  Snapshots that change
    nothing are merged; a profile that comes back later is a new row.
    """
    states = first_by_order(candidates.where("visitor_key is not null"), ["visitor_key", "snapshot_ts"],
                            [F.col("media_id"), F.col("path"), F.col("line")], list(PROFILE))
    profile: list[Column] = [(as_bool(F.col(raw)) if raw == "is_mobile" else F.col(raw)).alias(name) for raw, name in PROFILE.items()]
    timeline = Window.partitionBy("visitor_id").orderBy("valid_from")
    shaped = states.select(F.col("visitor_key").alias("visitor_id"), F.col("snapshot_ts").alias("valid_from"), F.struct(*profile).alias("profile"))
    changes = shaped.withColumn("was", F.lag("profile").over(timeline)).where(~F.col("profile").eqNullSafe(F.col("was")))
    return changes.select("visitor_id", "valid_from", F.lead("valid_from").over(timeline).alias("valid_to"), "profile.*")
