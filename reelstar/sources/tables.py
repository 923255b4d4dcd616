"""Tables whose contents change atomically: replace and append by manifest.

A table folder holds data segments (``seg-<n>-<id>`` Parquet folders) and a
numbered manifests ``_manifest-<n>.json``; the newest lists the live segments of
each table.  Writers fill new segments first; only the next manifest makes them visible, so
a failed or interrupted write leaves the previous contents readable, and
several tables can be switched together in one manifest.  The newest two manifests stay, with their
segments; of older ones a ``TableSet`` removes what it wrote itself.

A bucketed table may have deltas beside its one base segment: batches that readers merge into it (see
:mod:`reelstar.plans.merge`).
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.sources import files


def next_id(spark: SparkSession, folders: Iterable[str], column: str) -> int:
    """The first free id after those in ``folders``, whose ids rise from the last folder to the first.

    Only the first folder with rows is read, and of it only ``column``.
    """
    for folder in folders:
        highest = spark.read.schema(f"{column} bigint").parquet(folder).agg(F.max(column)).first()[0]
        if highest is not None:
            return highest + 1
    return 0


def _catalog_name(segment: str) -> str:
    return "reelstar_" + segment.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")


class TableSet:
    """A group of tables under ``root`` sharing one manifest.

    One writer at a time per table set: concurrent jobs (e.g. several streams)
    each get their own table set, as each gets its own checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[tuple[str, set[str]]] = []   # manifests of this object and their segments, oldest first
        self._own: set[str] = set()   # segments of this object

    # -- manifest
    def _newest(self) -> int:
        found = (re.fullmatch(r"_manifest-(\d+)\.json", name) for name in files.list_names(self.spark, self.root))
        return max((int(m[1]) for m in found if m), default=0)

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/_manifest-{number:09d}.json"

    def manifest(self) -> dict:
        text = files.read_text(self.spark, self._manifest_path(self._newest()))
        return json.loads(text) if text else {"tables": {}}

    def _commit(self, manifest: dict) -> None:
        """Add the next manifest; the one before it stays, with its segments, for whoever reads it now."""
        path = self._manifest_path(self._newest() + 1)
        files.create_text(self.spark, path, json.dumps(manifest, sort_keys=True))
        live = {f"{table}/{segment.split('/')[0]}" for table, entry in manifest["tables"].items()
                for segment in [*entry["segments"], *(d["segment"] for d in entry.get("deltas", []))]}
        self._written.append((path, live))
        while len(self._written) > 2:
            old, listed = self._written.pop(0)
            files.remove_own(self.spark, old)
            for segment in (listed & self._own) - self._written[0][1] - live:
                self.spark.sql(f"DROP TABLE IF EXISTS {_catalog_name(segment)}")
                files.remove_own(self.spark, f"{self.root}/{segment}")
                self._own.remove(segment)

    def tables(self) -> list[str]:
        return sorted(self.manifest()["tables"])

    def exists(self, table: str) -> bool:
        return table in self.manifest()["tables"]

    # -- reading
    def read(self, table: str) -> DataFrame:
        entry = self.manifest()["tables"][table]
        schema = T.StructType.fromJson(entry["schema"])
        segs = [f"{self.root}/{table}/{s}" for s in entry["segments"]]
        if not segs:
            return self.spark.createDataFrame([], schema)
        bucket = entry.get("bucket")
        if bucket and len(segs) == 1:
            return self._read_bucketed(segs[0], schema, bucket["key"], bucket["buckets"])
        return self.spark.read.schema(schema).parquet(*segs)

    def deltas(self, table: str) -> list[dict]:
        """The deltas of a table, oldest first: ``segment`` and ``rows`` of each."""
        return self.manifest()["tables"].get(table, {}).get("deltas", [])

    def read_deltas(self, table: str) -> DataFrame | None:
        """All rows of a table's deltas, with what columns they were written; None without any."""
        paths = [f"{self.root}/{table}/{d['segment']}" for d in self.deltas(table)]
        return self.spark.read.parquet(*paths) if paths else None

    def next_id(self, table: str, column: str) -> int:
        """The first free id of a table that only grows by appended segments; 0 if it is absent or empty."""
        segments = self.manifest()["tables"].get(table, {"segments": []})["segments"]
        return next_id(self.spark, (f"{self.root}/{table}/{s}" for s in reversed(segments)), column)

    def _read_bucketed(self, path: str, schema: T.StructType, key: str, buckets: int) -> DataFrame:
        """Read a bucketed segment through a catalog entry, so scans keep its hash partitioning."""
        name = _catalog_name(path)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                       f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)

    def bucket_spec(self, table: str) -> dict | None:
        entry = self.manifest()["tables"].get(table)
        return entry.get("bucket") if entry else None

    # -- writing
    def new_segment(self, table: str) -> str:
        """Name for a new segment of ``table``, which this object may remove once no kept manifest lists it."""
        seg = f"seg-{uuid.uuid4().hex[:16]}"
        self._own.add(f"{table}/{seg}")
        return seg

    def write_segment(self, table: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` to a new, not yet visible segment; return (segment, rows written)."""
        seg = self.new_segment(table)
        obs = Observation(f"rows_{seg}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            f"{self.root}/{table}/{seg}")
        return seg, int(obs.get["rows"])

    def create(self, table: str, schema: T.StructType) -> bool:
        """Create an empty table if absent; returns whether it was created."""
        m = self.manifest()
        if table in m["tables"]:
            return False
        m["tables"][table] = {"schema": json.loads(schema.json()), "segments": []}
        self._commit(m)
        return True

    def commit(self, replace: dict[str, tuple[T.StructType, list[str]]] | None = None,
               append: dict[str, list[str]] | None = None,
               bucketed: dict[str, tuple[T.StructType, str, str, int, int]] | None = None,
               deltas: dict[str, list[dict]] | None = None) -> None:
        """Atomically replace some tables' segments, append segments to others, replace tables with
        bucketed segments ((schema, segment, key, buckets, rows)), and set the deltas of others."""
        m = self.manifest()
        for table, (schema, segs) in (replace or {}).items():
            m["tables"][table] = {"schema": json.loads(schema.json()), "segments": list(segs)}
        for table, (schema, seg, key, n, rows) in (bucketed or {}).items():
            m["tables"][table] = {"schema": json.loads(schema.json()), "segments": [seg],
                                  "bucket": {"key": key, "buckets": n, "rows": rows}}
        for table, batches in (deltas or {}).items():
            m["tables"][table]["deltas"] = batches
        for table, segs in (append or {}).items():
            m["tables"][table]["segments"] = m["tables"][table]["segments"] + list(segs)
        self._commit(m)

    def write_bucketed_segment(self, table: str, df: DataFrame, key: str, buckets: int) -> tuple[str, int]:
        """Write ``df`` bucketed and sorted by ``key`` to a new, not yet visible segment."""
        seg = self.new_segment(table)
        path = f"{self.root}/{table}/{seg}"
        name = "reelstar_w_" + seg.replace("-", "_")
        obs = Observation(f"rows_{seg}")
        (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.bucketBy(buckets, key).sortBy(key)
           .option("path", path).mode("errorifexists").saveAsTable(name))
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")   # an external table: the files stay
        return seg, int(obs.get["rows"])

    def replace(self, table: str, df: DataFrame) -> int:
        seg, rows = self.write_segment(table, df)
        self.commit(replace={table: (df.schema, [seg])})
        return rows

    def append(self, table: str, df: DataFrame) -> int:
        seg, rows = self.write_segment(table, df)
        self.commit(append={table: [seg]})
        return rows
