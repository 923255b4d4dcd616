"""The warehouse star: conform, validate, create, reload, append and lay out.

The warehouse declaration (:data:`reelstar.schemas.WAREHOUSE`) fixes each
table's columns, order, types and text lengths.  Conforming is by column name,
so the fact's play and load counts can never be swapped by position; dates and
timestamps become text in UTC.  Staged rows are validated before any target
changes, rejected rows are written aside, and targets switch atomically.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.times import SQL_PATTERN, utc_text
from reelstar.schemas import WAREHOUSE, WAREHOUSE_TABLES, WarehouseTable, warehouse_schema
from reelstar.sources.tables import TableSet


def conform(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Give ``df`` the declared columns, order and types of ``table``, matched by name."""
    cols = []
    types = dict(df.dtypes)
    for c in table.columns:
        src = F.col(c.name)
        if types[c.name] in ("timestamp", "timestamp_ntz"):
            val = utc_text(src, SQL_PATTERN)
        elif types[c.name] == "date":
            val = F.date_format(src, "yyyy-MM-dd")
        elif c.sql_type == "VARCHAR":
            val = src.cast("string")
        elif c.sql_type == "INT":
            val = src.cast("int")
        elif c.sql_type == "DOUBLE":
            val = src.cast("double")
        else:
            val = src.cast("boolean")
        cols.append(val.alias(c.name))
    return df.select(*cols)


def conform_dim_media(dim_media: DataFrame) -> DataFrame:
    return conform(dim_media, WAREHOUSE["dim_media"])


def conform_dim_visitor(dim_visitor_profile: DataFrame) -> DataFrame:
    return conform(dim_visitor_profile, WAREHOUSE["dim_visitor"])


def conform_fact_engagement(fact: DataFrame) -> DataFrame:
    return conform(fact, WAREHOUSE["fact_engagement"])


def too_long(table: WarehouseTable) -> Column:
    """True when any declared text column holds more characters than it allows."""
    conds = [F.coalesce(F.length(c.name) > F.lit(c.length), F.lit(False)) for c in table.text_columns]
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out


def rejected(table: WarehouseTable) -> Column:
    """Rows the warehouse refuses: a text too long, or a NULL key in a dimension."""
    cond = too_long(table)
    if table.key is not None:
        cond = cond | F.col(table.key).isNull()
    return cond


def check_varchar_lengths(staged: dict[str, DataFrame]) -> DataFrame:
    """Per declared text column, staged values longer than allowed (16 rows, zeros included)."""
    parts = []
    for name, df in staged.items():
        table = WAREHOUSE[name]
        counts = df.agg(*[F.count_if(F.length(c.name) > F.lit(c.length)).cast("bigint").alias(c.name)
                          for c in table.text_columns])
        rows = F.explode(F.array(*[
            F.struct(F.lit(c.name).alias("column_name"), F.lit(c.length).alias("max_length"),
                     F.col(c.name).alias("violations"))
            for c in table.text_columns]))
        parts.append(counts.select(F.lit(name).alias("table_name"), rows.alias("r")).select(
            "table_name", "r.column_name", "r.max_length", "r.violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class Warehouse:
    """The warehouse star as a set of atomically switched Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = TableSet(spark, f"{self.root}/tables")
        self.rejects_root = f"{self.root}/rejects"

    def create_star_schema(self) -> DataFrame:
        """Create the three tables if absent (idempotent); return their declared columns."""
        for t in WAREHOUSE_TABLES:
            self.tables.create(t.name, warehouse_schema(t))
        rows = [(t.name, c.name, i + 1, c.sql_type if c.length is None else f"VARCHAR({c.length})")
                for t in WAREHOUSE_TABLES for i, c in enumerate(t.columns)]
        schema = "table_name string, column_name string, position int, data_type string"
        return self.spark.createDataFrame(rows, schema)

    def read(self, name: str) -> DataFrame:
        return self.tables.read(name)

    def _split(self, name: str, staged: DataFrame, batch: str) -> tuple[list[str], int, int]:
        """Validate and write ``staged`` in one pass: accepted rows become a hidden segment,
        rejected rows land under ``rejects/<table>/batch=<batch>``.  Returns (segments, loaded, rejected)."""
        table = WAREHOUSE[name]
        flagged = conform(staged, table).withColumn("_rejected", rejected(table))
        obs = Observation(f"split_{name}_{uuid.uuid4().hex[:8]}")
        counted = flagged.observe(obs, F.count_if(~F.col("_rejected")).alias("loaded"),
                                  F.count_if(F.col("_rejected")).alias("rejected"))
        seg = self.tables.new_segment(name)
        base = f"{self.tables.root}/{name}/{seg}"
        counted.write.mode("errorifexists").partitionBy("_rejected").parquet(base)
        loaded, n_rej = int(obs.get["loaded"]), int(obs.get["rejected"])
        if n_rej:
            rej = self.spark.read.schema(warehouse_schema(table)).parquet(f"{base}/_rejected=true")
            rej.write.mode("overwrite").parquet(f"{self.rejects_root}/{name}/batch={batch}")
        return ([f"{seg}/_rejected=false"] if loaded else []), loaded, n_rej

    def full_reload(self, staged: dict[str, DataFrame], batch: str) -> DataFrame:
        """Replace all three tables with the staged rows that pass validation.

        New segments are written first; one manifest commit then switches all
        three tables, so a failure before it leaves every previous row in place.
        Reloading the same staged rows twice gives the same tables.
        """
        self.create_star_schema()
        results, replace = [], {}
        for name, df in staged.items():
            segs, loaded, n_rej = self._split(name, df, batch)
            replace[name] = (warehouse_schema(WAREHOUSE[name]), segs)
            results.append((name, loaded, n_rej))
        self.tables.commit(replace=replace)
        return self.spark.createDataFrame(results, "table_name string, loaded bigint, rejected bigint")

    def append(self, name: str, staged: DataFrame, batch: str) -> tuple[int, int]:
        """Append the staged rows that fit to table ``name`` by column name; rejects go aside."""
        self.create_star_schema()
        segs, loaded, n_rej = self._split(name, staged, batch)
        self.tables.commit(append={name: segs})
        return loaded, n_rej

    def row_counts(self) -> DataFrame:
        parts = [self.read(t.name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t.name).alias("table_name"), "rows") for t in WAREHOUSE_TABLES]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for co-located tables: the session's shuffle parallelism (at least 8),
    so joins and aggregations on the bucket key reuse the layout instead of reshuffling."""
    return max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))


def by_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Deal rows to writers by their bucket: one task writes a bucket, or several if it is large."""
    numbered = df.withColumn("__bucket", F.pmod(F.hash(key), F.lit(buckets)))
    return numbered.hint("rebalance", "__bucket").drop("__bucket")


def store_layout(spark: SparkSession, warehouse: Warehouse, database: str, location: str,
                 buckets: int | None = None) -> dict[str, str]:
    """Store the warehouse star with its physical layout as catalog tables.

    ``dim_media`` is small and replicated: one sorted file set, joined by
    broadcast.  ``dim_visitor`` and ``fact_engagement`` are bucketed alike on
    ``visitor_id`` and sorted (by ``visitor_id`` and by ``date, media_id``), so
    joins and aggregations on ``visitor_id`` need no exchange.  Returns the
    qualified table names.
    """
    buckets = buckets or default_buckets(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = {}
    for t in WAREHOUSE_TABLES:
        df = warehouse.read(t.name)
        qualified = f"{database}.{t.name}"
        if t.bucket_key is None:
            writer = df.orderBy(*t.sort_keys).write
        else:
            writer = by_bucket(df, t.bucket_key, buckets).write.bucketBy(buckets, t.bucket_key).sortBy(*t.sort_keys)
        writer.mode("overwrite").option("path", f"{location}/{t.name}").saveAsTable(qualified)
        names[t.name] = qualified
    return names
