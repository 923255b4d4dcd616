"""Streams and merged dimensions equal the batch results, and cost in proportion to what arrives."""

import pytest
from reelstar.sources import files
from reelstar.sources.tables import TableSet
from tests.compare import norm_rows

OPEN = ("ingested_at", "engagement_id")


def rows(df):
    return norm_rows(df.drop(*OPEN).collect())


@pytest.fixture()
def batches(spark):
    """Made-up dimension rows: 400 keys and a NULL one, then small batches of newer, older and equal rows."""
    row = lambda key, order, value: (key, value, (order,))
    schema = "id string, value string, _order struct<ts: long>"
    first = [row(f"k{i}", 50, "first") for i in range(400)] + [row(None, 50, "first")]
    later = [[row(f"k{(b * 7 + i) % 410}", [49, 50, 51][i % 3] - b, f"b{b}") for i in range(9)] + [row(None, 50 - b % 2, f"b{b}")]
             for b in range(14)]
    return [spark.createDataFrame(rows, schema) for rows in (first, *later)], [first, *later]


def test_reloads_keep_two_versions(spark, scratch):
    tables, other = TableSet(spark, scratch), TableSet(spark, scratch)
    other.replace("kept", spark.range(3))
    for n in range(10):
        tables.replace("t", spark.range(n))
    segments = [name for name in files.list_names(spark, f"{scratch}/t") if name.startswith("seg-")]
    assert len(segments) == 2 and tables.read("t").count() == 9 and tables.read("kept").count() == 3
