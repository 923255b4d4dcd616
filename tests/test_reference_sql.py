"""Every job with reference SQL returns exactly the rows the SQL states."""

from datetime import datetime, timezone

import pytest

from reelstar import jobs
from reelstar.operators.reference_sql import available, uses_run_ts
from tests.compare import assert_same

RUN_TS = datetime(2025, 3, 31, 6, 0, 0, tzinfo=timezone.utc)
OPEN_ID = {"fact_engagement", "fact_engagement_latest", "incremental_snapshots"}


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference(spark, name, scale, request):
    landing = request.getfixturevalue(scale)
    job = getattr(jobs, name)
    if uses_run_ts(name):
        df = job(spark, landing, run_ts=RUN_TS)
    else:
        df = job(spark, landing)
    drop = ("engagement_id",) if name in OPEN_ID else ()
    assert_same(df, landing, name, RUN_TS if uses_run_ts(name) else None, drop=drop)
