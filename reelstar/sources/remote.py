"""Remote statistics and visitor feeds, fetched on executors.

* Media statistics: one request per media id, spread over tasks with
  ``mapInArrow``; each request gets three attempts (no back-off, any error
  retried, the last one reported).
* Visitor feed: an account-wide list served 100 records per page.  The
  ``paged_visitors`` Python data source gives task ``i`` of ``n`` the pages
  ``i+1, i+1+n, ...``; a task stops after its first short or empty page.
  :func:`complete_feed` then keeps exactly the pages a serial reader would
  have kept: every page up to and including the first short one.

The transport is injected, so tests and replays use a folder of responses
(:class:`FileTransport`) and production uses HTTP (:class:`HttpTransport`).
Executors import this module; :func:`reelstar.session.ship_package` makes
the package available to them when it is not installed on the cluster.
"""

from __future__ import annotations

import json
import os
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from reelstar.session import ship_package

PAGE_SIZE = 100
ATTEMPTS = 3
#: Records that a task holds before it passes them on.
FETCHED_ROWS = 10_000


class FetchError(RuntimeError):
    pass


@dataclass(frozen=True)
class HttpTransport:
    """GET JSON over HTTPS with a bearer token read from an environment variable on the executor."""

    base_url: str
    token_env: str = "VIDEO_API_TOKEN"
    timeout: float = 30.0

    def get(self, path: str, params: dict | None = None):
        url = f"{self.base_url.rstrip('/')}/{path.lstrip('/')}"
        if params:
            url += "?" + urllib.parse.urlencode(params)
        req = urllib.request.Request(url, headers={"Authorization": f"Bearer {os.environ.get(self.token_env, '')}"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))


@dataclass(frozen=True)
class FileTransport:
    """Responses stored as files: ``<root>/<path>`` and, for paged calls, ``<root>/<path>/page=<n>.json``.

    A missing page file is an empty page (the end of the feed); any other
    missing file or unreadable JSON is an error, as a failed request would be.
    """

    root: str

    def get(self, path: str, params: dict | None = None):
        target = os.path.join(self.root, path.lstrip("/"))
        if params and "page" in params:
            target = os.path.join(target, f"page={params['page']}.json")
            if not os.path.exists(target):
                return []
        with open(target, encoding="utf-8") as fh:
            return json.loads(fh.read())


def fetch_with_retry(transport, path: str, params: dict | None = None, attempts: int = ATTEMPTS):
    """Call ``transport.get`` up to ``attempts`` times; re-raise the last error."""
    last: Exception | None = None
    for _ in range(attempts):
        try:
            return transport.get(path, params)
        except Exception as exc:  # every failure is retried, as the feed's contract requires
            last = exc
    raise FetchError(f"{path}: {attempts} attempts failed: {last}") from last


def fetch_pages(transport, path: str, pages: Iterator[int], per_page: int = PAGE_SIZE):
    """Fetch the given pages in order until one is short or empty; yield (page, records)."""
    for page in pages:
        records = fetch_with_retry(transport, path, {"page": page, "per_page": per_page})
        if not isinstance(records, list):
            raise FetchError(f"{path} page {page}: expected a list")
        yield page, records
        if len(records) < per_page:
            return


def fetch_all_pages(transport, path: str, per_page: int = PAGE_SIZE) -> list:
    """Serial reading of a page-numbered feed: page 1 onwards until a short or empty page."""
    out: list = []

    def numbers():
        n = 1
        while True:
            yield n
            n += 1

    for _, records in fetch_pages(transport, path, numbers(), per_page):
        out.extend(records)
    return out


# ---------------------------------------------------------------- media statistics

STATS_SCHEMA = "media_id string, account_id bigint, body string, error string"


def _stats_task(transport_for, path_for):
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            ids = batch.column("media_id").to_pylist()
            accounts = batch.column("account_id").to_pylist()
            bodies, errors = [], []
            for mid, acc in zip(ids, accounts):
                try:
                    bodies.append(json.dumps(fetch_with_retry(transport_for(acc), path_for(mid)), default=str))
                    errors.append(None)
                except FetchError as exc:
                    bodies.append(None)
                    errors.append(str(exc))
            yield pa.RecordBatch.from_pydict({"media_id": ids, "account_id": accounts, "body": bodies,
                                              "error": errors})
    return run


def media_stats_path(media_id: str) -> str:
    return f"stats/medias/{media_id}.json"


def source_media_stats(ids: DataFrame, transport_for, path_for=media_stats_path, tasks: int | None = None) -> DataFrame:
    """Fetch one statistics object per media id in parallel tasks.

    ``ids`` has ``media_id`` and ``account_id``; ``transport_for(account_id)``
    builds the transport (credentials are per account).  ``tasks`` caps the
    request concurrency.  Returns (media_id, account_id, body, error): the body
    as returned (JSON text) or the error after three failed attempts.  Land the
    result once: every action on the returned DataFrame fetches again.
    """
    ship_package(ids.sparkSession)
    n = tasks or ids.sparkSession.sparkContext.defaultParallelism
    return (ids.select("media_id", "account_id").repartition(n, "media_id")
            .mapInArrow(_stats_task(transport_for, path_for), STATS_SCHEMA))


# ---------------------------------------------------------------- paged visitors

FEED_SCHEMA = "account_id bigint, page int, position int, page_size int, record string"


class PagedVisitorsDataSource(DataSource):
    """Read an account's page-numbered visitor feed, pages spread over tasks.

    Options: ``account_id``, ``root`` (a :class:`FileTransport` folder) or
    ``base_url`` (HTTPS, token from ``token_env`` on the executor), ``path``,
    ``tasks`` and ``per_page``.  Each page yields one row per record, or one
    row with a NULL record when the page is empty.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_visitors"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedVisitorsReader(dict(self.options))


class _Slice(InputPartition):
    def __init__(self, index: int, of: int):
        super().__init__(index)
        self.index = index
        self.of = of


class PagedVisitorsReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        n = int(self.options.get("tasks", "4"))
        return [_Slice(i, n) for i in range(n)]

    def read(self, partition):
        opts = self.options
        if opts.get("root"):
            transport = FileTransport(opts["root"])
        else:
            transport = HttpTransport(opts["base_url"], opts.get("token_env", "VIDEO_API_TOKEN"))
        per_page = int(opts.get("per_page", PAGE_SIZE))
        account = int(opts["account_id"]) if opts.get("account_id") else None
        yield from slice_rows(transport, opts.get("path", "stats/visitors.json"), account, partition.index,
                              partition.of, per_page)


def slice_rows(transport, path: str, account, index: int, of: int, per_page: int = PAGE_SIZE):
    """Rows of pages ``index+1, index+1+of, ...`` of one feed, up to the slice's first short page."""

    def numbers():
        n = index + 1
        while True:
            yield n
            n += of

    for page, records in fetch_pages(transport, path, numbers(), per_page):
        if not records:
            yield (account, page, None, 0, None)
        for pos, rec in enumerate(records):
            yield (account, page, pos, len(records), json.dumps(rec, default=str))


def _feed_task(transport_for, path: str, per_page: int):
    import pyarrow as pa

    names = ["account_id", "page", "position", "page_size", "record"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string()]

    def run(batches):
        for batch in batches:
            work = zip(*(batch.column(c).to_pylist() for c in ("account_id", "slice", "slices")))
            rows = (row for acc, index, of in work for row in slice_rows(transport_for(acc), path, acc, index, of, per_page))
            while block := list(islice(rows, FETCHED_ROWS)):
                yield pa.RecordBatch.from_arrays([pa.array(col, kind) for col, kind in zip(zip(*block), types)], names=names)
    return run


def source_account_feeds(accounts: DataFrame, transport_for, slices_per_account: int = 4,
                         path: str = "stats/visitors.json", per_page: int = PAGE_SIZE) -> DataFrame:
    """Page rows of many accounts' feeds at once: each account's pages spread over ``slices_per_account`` tasks.

    Pass the result to :func:`complete_feed`.  Land it once: every action fetches again.
    """
    work = accounts.select("account_id").distinct().select(
        "account_id", F.explode(F.sequence(F.lit(0), F.lit(slices_per_account - 1))).alias("slice"),
        F.lit(slices_per_account).alias("slices"))
    ship_package(work.sparkSession)
    n = work.sparkSession.sparkContext.defaultParallelism
    return work.repartition(n, "account_id", "slice").mapInArrow(_feed_task(transport_for, path, per_page),
                                                                 FEED_SCHEMA)


def read_paged_visitors(spark: SparkSession, account_id: int, root: str | None = None, base_url: str | None = None,
                        tasks: int = 4, per_page: int = PAGE_SIZE, path: str = "stats/visitors.json") -> DataFrame:
    """The raw page rows of one account's feed (see :func:`complete_feed`)."""
    ship_package(spark)
    spark.dataSource.register(PagedVisitorsDataSource)
    reader = spark.read.format("paged_visitors").option("account_id", str(account_id)).option(
        "tasks", str(tasks)).option("per_page", str(per_page)).option("path", path)
    reader = reader.option("root", root) if root else reader.option("base_url", base_url)
    return reader.load()


def complete_feed(pages: DataFrame, per_page: int = PAGE_SIZE) -> DataFrame:
    """Keep the pages a serial reader keeps: all pages up to the first short or empty one.

    Duplicate records across pages are kept, as the feed returned them.
    """
    sizes = pages.groupBy("account_id", "page").agg(F.max("page_size").alias("size"))
    end = sizes.where(F.col("size") < per_page).groupBy("account_id").agg(F.min("page").alias("last_page"))
    kept = pages.join(end, "account_id", "left").where(
        F.col("last_page").isNull() | (F.col("page") <= F.col("last_page")))
    return kept.where(F.col("record").isNotNull()).select("account_id", "page", "position", "record")
