"""Data-quality checks.  Each returns small DataFrames of findings or counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.casts import as_bool, as_date, as_double, as_int
from reelstar.functions.paths import media_id_of, stamp_of
from reelstar.functions.times import stamp_to_ts
from reelstar.schemas import MEDIA_DOUBLE_FIELDS, MEDIA_FIELDS, MEDIA_INT_FIELDS

DIM_MEDIA_FIELD = {
    "load_count": "load_count", "play_count": "play_count", "play_rate": "play_rate",
    "hours_watched": "total_watch_time", "engagement": "avg_engagement_rate", "visitors": "visitor_count",
}


def _unpivot(row: DataFrame, labels: list[str], label_col: str, value_col: str, fixed: dict | None = None) -> DataFrame:
    fixed = fixed or {}
    pairs = F.explode(F.array(*[F.struct(F.lit(l).alias(label_col), F.col(l).alias(value_col)) for l in labels]))
    return row.select(pairs.alias("p")).select(
        *[F.lit(v).alias(k) for k, v in fixed.items()], f"p.{label_col}", f"p.{value_col}"
    )


def check_rate_bounds(dim_media: DataFrame) -> DataFrame:
    """Media whose play rate lies outside [0, 1]; NULL is left to the required-fields check."""
    bad = F.count_if((F.col("play_rate") < 0) | (F.col("play_rate") > 1))
    return dim_media.agg(F.lit("play_rate_bounds").alias("check"), bad.cast("bigint").alias("violations"))


def check_required_fields(dim_media: DataFrame) -> DataFrame:
    """Per raw metric, media whose newest snapshot has no usable value (absent, null or bad)."""
    counts = dim_media.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f) for f, c in DIM_MEDIA_FIELD.items()])
    return _unpivot(counts, MEDIA_FIELDS, "check", "violations")


def check_primary_keys(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per dimension key: NULL keys plus distinct keys found on more than one row."""
    parts = []
    for name, (df, key) in dims.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        bad = F.sum(F.when(F.col(key).isNull(), F.col("n")).when(F.col("n") > 1, F.lit(1)).otherwise(F.lit(0)))
        parts.append(per_key.agg(F.lit(f"{name}.{key}").alias("check"),
                                 F.coalesce(bad, F.lit(0)).cast("bigint").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_cast_failures(media_scan: DataFrame, visitor_scan: DataFrame) -> DataFrame:
    """Per feed and raw field, present values that the typing rules turn into NULL."""

    def failures(text_col: str, typed) -> F.Column:
        return F.count_if(F.col(text_col).isNotNull() & typed.isNull()).cast("bigint").alias(text_col)

    media = media_scan.where(~F.col("corrupt")).select("path", *MEDIA_FIELDS).distinct()
    media_counts = media.agg(
        *[failures(f, as_int(F.col(f))) for f in MEDIA_INT_FIELDS],
        *[failures(f, as_double(F.col(f))) for f in MEDIA_DOUBLE_FIELDS],
    )
    vfields = ["load_count", "play_count", "is_mobile", "created_at"]
    visitors = visitor_scan.where(~F.col("corrupt")).select("path", "line", *vfields).distinct()
    visitor_counts = visitors.agg(
        failures("load_count", as_int(F.col("load_count"))),
        failures("play_count", as_int(F.col("play_count"))),
        failures("is_mobile", as_bool(F.col("is_mobile"))),
        failures("created_at", as_date(F.col("created_at"))),
    )
    return _unpivot(media_counts, MEDIA_INT_FIELDS + MEDIA_DOUBLE_FIELDS, "field", "failures",
                    {"source": "media_files"}).unionByName(
        _unpivot(visitor_counts, vfields, "field", "failures", {"source": "visitor_lines"}))


def check_repeated_records(visitor_scan: DataFrame) -> DataFrame:
    """Visitor files in which paging repeated records: lines in the file and lines repeating an earlier one.

    ``visitor_scan`` must keep the record text.  Counting distinct lines per
    (file, text) gives both numbers without a window or any pairing of lines:
    a text seen on n lines contributes n - 1 repeats.  Texts are told apart by
    their SHA-256, so tasks hold 32 bytes of each instead of the whole record.
    """
    texts = visitor_scan.where(~F.col("corrupt")).select("path", "line", F.unhex(F.sha2("record", 256)).alias("digest"))
    per_text = texts.groupBy("path", "digest").agg(F.countDistinct("line").alias("n"))
    per_file = per_text.groupBy("path").agg(
        F.sum("n").cast("bigint").alias("lines"), F.sum(F.col("n") - 1).cast("bigint").alias("repeated")
    )
    return per_file.where(F.col("repeated") > 0)


def _path_stamps(paths: DataFrame) -> DataFrame:
    return paths.select(media_id_of(F.col("path")).alias("media_id"),
                        stamp_to_ts(stamp_of(F.col("path"))).alias("snapshot_ts"))


def check_snapshot_completeness(media_files: DataFrame, visitor_lines: DataFrame) -> DataFrame:
    """Media snapshots that landed only one of their two feeds."""
    media = _path_stamps(media_files.select("path").distinct()).distinct().withColumn("has_media_file", F.lit(True))
    visitors = _path_stamps(visitor_lines.select("path").distinct()).distinct().withColumn("has_visitor_file", F.lit(True))
    both = media.join(visitors, ["media_id", "snapshot_ts"], "full_outer")
    return both.select(
        "media_id", "snapshot_ts",
        F.coalesce("has_media_file", F.lit(False)).alias("has_media_file"),
        F.coalesce("has_visitor_file", F.lit(False)).alias("has_visitor_file"),
    ).where(F.col("has_media_file") != F.col("has_visitor_file"))


def late_file_report(media_files: DataFrame, visitor_lines: DataFrame, hours: float = 24.0) -> DataFrame:
    """Landed files written more than ``hours`` after the run stamp in their path."""

    def files(df: DataFrame, source: str) -> DataFrame:
        per_path = df.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
        return per_path.select(F.lit(source).alias("source"), "path",
                               stamp_to_ts(stamp_of(F.col("path"))).alias("snapshot_ts"), "modified_at")

    allf = files(media_files, "media_files").unionByName(files(visitor_lines, "visitor_lines"))
    late_h = (F.unix_micros("modified_at") - F.unix_micros("snapshot_ts")) / F.lit(3_600_000_000.0)
    return allf.withColumn("hours_late", late_h).where(F.col("hours_late") > F.lit(hours))


def check_unlanded_media(id_accounts: DataFrame, media_files: DataFrame) -> DataFrame:
    """Listed media with no statistics file in either layout (corrupt files count as landed)."""
    landed = media_files.select(media_id_of(F.col("path")).alias("media_id")).distinct()
    per_id = id_accounts.groupBy("media_id").agg(F.min("account_id").alias("account_id"),
                                                 F.min("added_at").alias("added_at"))
    return per_id.join(landed, "media_id", "left_anti")
