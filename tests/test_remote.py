"""Retry and paging of the remote feeds against in-memory and file-backed transports."""

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstar.sources import remote


class Flaky:
    """Fails ``failures`` times, then returns ``value``; counts calls."""

    def __init__(self, failures, value):
        self.failures, self.value, self.calls = failures, value, 0

    def get(self, path, params=None):
        self.calls += 1
        if self.calls <= self.failures:
            raise TimeoutError("timeout")
        return self.value


class Pages:
    """A feed of ``n`` records, ``v0``..``v{n-1}``, served per page."""

    def __init__(self, n):
        self.n, self.requests = n, []

    def get(self, path, params=None):
        self.requests.append(params["page"])
        size = params["per_page"]
        start = (params["page"] - 1) * size
        return [{"visitor_key": f"v{i}"} for i in range(start, min(start + size, self.n))]


def test_success_first_attempt():
    t = Flaky(0, {"play_count": 1000})
    assert remote.fetch_with_retry(t, "stats/medias/m.json") == {"play_count": 1000}
    assert t.calls == 1


def test_raises_after_three_attempts():
    t = Flaky(10, None)
    with pytest.raises(remote.FetchError):
        remote.fetch_with_retry(t, "x")
    assert t.calls == 3


def test_two_failures_then_success():
    t = Flaky(2, {"ok": 1})
    assert remote.fetch_with_retry(t, "x") == {"ok": 1}
    assert t.calls == 3


def test_single_page():
    assert len(remote.fetch_all_pages(Pages(50), "v")) == 50


def test_two_pages_keep_repeats():
    class Repeat:
        def get(self, path, params=None):
            return [{"visitor_key": f"v{i}"} for i in range(100 if params["page"] == 1 else 40)]

    out = remote.fetch_all_pages(Repeat(), "v")
    assert len(out) == 140 and len({r["visitor_key"] for r in out}) == 100


@pytest.mark.parametrize("n,requests", [(0, 1), (100, 2), (200, 3), (140, 2)])
def test_exact_multiples_cost_one_extra_request(n, requests):
    t = Pages(n)
    assert len(remote.fetch_all_pages(t, "v")) == n
    assert len(t.requests) == requests


def test_short_page_stops_even_if_later_pages_are_full():
    class Odd:
        def get(self, path, params=None):
            return [{"k": i} for i in range(30 if params["page"] == 2 else 100)]

    assert len(remote.fetch_all_pages(Odd(), "v")) == 130


@settings(max_examples=25, deadline=None)
@given(n=st.integers(min_value=0, max_value=750), slices=st.integers(min_value=1, max_value=6))
def test_sliced_pages_equal_serial_reading(n, slices):
    t = Pages(n)
    rows = [r for i in range(slices) for r in remote.slice_rows(t, "v", 1, i, slices)]
    sizes = {}
    for _, page, _, size, _ in rows:
        sizes[page] = size
    last = min(p for p, s in sizes.items() if s < 100)
    kept = [json.loads(rec)["visitor_key"] for _, page, _, _, rec in sorted(rows, key=lambda r: (r[1], r[2] or 0))
            if page <= last and rec is not None]
    assert kept == [f"v{i}" for i in range(n)]


def test_paged_data_source_and_complete_feed(spark, tmp_path):
    folder = tmp_path / "acct" / "stats" / "visitors.json"
    os.makedirs(folder)
    # Made up for the test: 230 visitor records over three pages.
    for page, size in ((1, 100), (2, 100), (3, 30)):
        recs = [{"visitor_key": f"v{(page - 1) * 100 + i}"} for i in range(size)]
        (folder / f"page={page}.json").write_text(json.dumps(recs))
    pages = remote.read_paged_visitors(spark, 7, root=str(tmp_path / "acct"), tasks=3)
    feed = remote.complete_feed(pages).collect()
    assert len(feed) == 230
    assert {r.account_id for r in feed} == {7}


def test_media_stats_in_tasks(spark, tmp_path):
    os.makedirs(tmp_path / "1" / "stats" / "medias")
    (tmp_path / "1" / "stats" / "medias" / "m1.json").write_text(json.dumps({"play_count": 1000}))
    ids = spark.createDataFrame([("m1", 1), ("m2", 1)], "media_id string, account_id bigint")
    root = str(tmp_path)
    out = {r.media_id: r for r in remote.source_media_stats(ids, lambda acc: remote.FileTransport(f"{root}/{acc}"),
                                                             tasks=2).collect()}
    assert json.loads(out["m1"].body) == {"play_count": 1000} and out["m1"].error is None
    assert out["m2"].body is None and "3 attempts" in out["m2"].error
