"""Incremental and merged refreshes equal one full build, whatever the split."""

import datetime as dt

from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.operators.star import ids_from
from reelstar.plans.incremental import IncrementalStar
from reelstar.sources.landing import Landing
from reelstar.sources.tables import TableSet
from tests.compare import norm_rows

RUN = dt.datetime(2025, 3, 31, 6, tzinfo=dt.timezone.utc)
OPEN = ("ingested_at", "engagement_id")


def rows(df):
    return norm_rows(df.drop(*[c for c in OPEN if c in df.columns]).collect())


def test_incremental_in_three_splits_equals_full_build(spark, odd, tmp_path):
    land = Landing(spark, odd)
    inc = IncrementalStar(spark, str(tmp_path / "inc"))
    edges = [dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 21, tzinfo=dt.timezone.utc)]
    for edge in edges + [None]:
        mf, vl = land.media_files, land.visitor_lines
        if edge is not None:
            mf = mf.where(F.col("modified_at") <= F.lit(edge))
            vl = vl.where(F.col("modified_at") <= F.lit(edge))
        inc.refresh(land.media_list, mf, vl, RUN)
    assert inc.refresh(land.media_list, land.media_files, land.visitor_lines, RUN) == 0
    assert rows(inc.published("dim_media")) == rows(jobs.dim_media(spark, odd, RUN))
    assert rows(inc.published("dim_visitor")) == rows(jobs.dim_visitor_profile(spark, odd, RUN))
    fact = inc.published("fact_engagement")
    assert rows(fact) == rows(jobs.fact_engagement(spark, odd, RUN))
    assert fact.select("engagement_id").distinct().count() == fact.count()


def test_ids_go_on_after_a_batch_of_many_partitions(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path / "ids"))
    assert tables.next_id("fact", "id") == 0
    wide = spark.range(0, 8_200, 1, 8_200).select(ids_from(0).alias("id"))
    last = wide.where(F.spark_partition_id() >= 8_190).coalesce(1)
    tables.replace("fact", last)
    tables.append("fact", last.limit(0))   # a batch without rows changes nothing
    first = tables.next_id("fact", "id")
    tables.append("fact", spark.range(0, 40, 1, 4).select(ids_from(first).alias("id")))
    assert tables.read("fact").distinct().count() == 50
    assert tables.read("fact").where(F.col("id") >= first).count() == 40


def test_upsert_law(spark, odd):
    merged = jobs.upsert_dim_visitor(spark, odd, RUN)
    assert rows(merged) == rows(jobs.dim_visitor_profile(spark, odd, RUN))
    stamps = {r.ingested_at for r in merged.collect()}
    assert stamps <= {RUN.replace(tzinfo=None), (RUN + dt.timedelta(days=1)).replace(tzinfo=None)}
