"""Field lists, table shapes and the warehouse declaration.

Raw payload fields are read as text and typed afterwards, so one bad value
never spoils a record.  The warehouse declaration drives conforming, length
checks and the physical layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Landing tables, one Parquet table each under the landing folder.
MEDIA_LIST = "media_list"
MEDIA_FILES = "media_files"
VISITOR_LINES = "visitor_lines"
RUN_STATE = "run_state"

# Fields of a media statistics object, in payload order.
MEDIA_FIELDS = ["load_count", "play_count", "play_rate", "hours_watched", "engagement", "visitors"]
MEDIA_INT_FIELDS = ["load_count", "play_count", "visitors"]
MEDIA_DOUBLE_FIELDS = ["play_rate", "hours_watched", "engagement"]

# Fields of a visitor record, in payload order.
VISITOR_FIELDS = [
    "visitor_key", "created_at", "last_active_at", "load_count", "play_count", "ip", "country",
    "browser", "browser_version", "platform", "is_mobile", "visitor_name", "visitor_email",
]


def text_struct(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


# Star tables as this library builds them (typed, with the snapshot stamp kept as lineage).
DIM_MEDIA_COLUMNS = [
    "media_id", "play_count", "play_rate", "total_watch_time", "avg_engagement_rate",
    "visitor_count", "load_count", "ingested_at", "snapshot_ts",
]
DIM_VISITOR_COLUMNS = ["visitor_id", "ip_address", "country", "first_seen_at"]
DIM_VISITOR_PROFILE_COLUMNS = [
    "visitor_id", "ip_address", "country", "first_seen_at", "last_active_at", "load_count",
    "play_count", "browser", "browser_version", "platform", "is_mobile", "visitor_name",
    "visitor_email", "ingested_at", "snapshot_ts",
]
FACT_COLUMNS = [
    "media_id", "visitor_id", "date", "play_count", "load_count", "last_active_at",
    "ingested_at", "engagement_id", "snapshot_ts",
]


@dataclass(frozen=True)
class WarehouseColumn:
    name: str
    sql_type: str          # INT, DOUBLE, BOOLEAN or VARCHAR
    length: int | None = None


@dataclass(frozen=True)
class WarehouseTable:
    name: str
    columns: tuple[WarehouseColumn, ...]
    key: str | None
    bucket_key: str | None     # co-location key; None means the table is replicated
    sort_keys: tuple[str, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def text_columns(self) -> list[WarehouseColumn]:
        return [c for c in self.columns if c.sql_type == "VARCHAR"]


def _v(name: str, length: int) -> WarehouseColumn:
    return WarehouseColumn(name, "VARCHAR", length)


# The warehouse star: column order, declared types and lengths, keys and layout.
WAREHOUSE_TABLES = (
    WarehouseTable(
        "dim_media",
        (
            _v("media_id", 50),
            WarehouseColumn("play_count", "INT"),
            WarehouseColumn("play_rate", "DOUBLE"),
            WarehouseColumn("total_watch_time", "DOUBLE"),
            WarehouseColumn("avg_engagement_rate", "DOUBLE"),
            WarehouseColumn("visitor_count", "INT"),
            WarehouseColumn("load_count", "INT"),
            _v("ingested_at", 50),
        ),
        key="media_id", bucket_key=None, sort_keys=("media_id",),
    ),
    WarehouseTable(
        "dim_visitor",
        (
            _v("visitor_id", 200),
            _v("first_seen_at", 50),
            _v("last_active_at", 50),
            WarehouseColumn("load_count", "INT"),
            WarehouseColumn("play_count", "INT"),
            _v("browser", 100),
            _v("browser_version", 50),
            _v("platform", 100),
            WarehouseColumn("is_mobile", "BOOLEAN"),
            _v("visitor_name", 200),
            _v("visitor_email", 200),
            _v("ingested_at", 50),
        ),
        key="visitor_id", bucket_key="visitor_id", sort_keys=("visitor_id",),
    ),
    WarehouseTable(
        "fact_engagement",
        (
            _v("media_id", 50),
            _v("visitor_id", 200),
            _v("date", 50),
            WarehouseColumn("load_count", "INT"),
            WarehouseColumn("play_count", "INT"),
            _v("last_active_at", 50),
            _v("ingested_at", 50),
        ),
        key=None, bucket_key="visitor_id", sort_keys=("date", "media_id"),
    ),
)

WAREHOUSE = {t.name: t for t in WAREHOUSE_TABLES}

SPARK_TYPES = {"INT": T.IntegerType(), "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(), "VARCHAR": T.StringType()}


def warehouse_schema(table: WarehouseTable) -> T.StructType:
    return T.StructType([T.StructField(c.name, SPARK_TYPES[c.sql_type]) for c in table.columns])
