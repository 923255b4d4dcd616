"""Mixing sources to target weights without sorting documents.

Each source gets a share of all words by weight.  A source that is too small for its share is
repeated, three times at most; what it can't take goes to the others by weight.  Whole passes take
every document; the rest of a source's budget is met by a threshold on a hash of the document.
The threshold comes from histograms: words are summed by source and hash bucket, the bucket in
which the budget ends is cut into finer buckets, and so on down to single hashes.  The documents
are only ever filtered, and a rerun takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.llm.text import read_table, white_space_words
from reelstar.session import run_dir

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: A histogram level splits a hash range into 2 ** LEVEL_BITS buckets; LEVELS levels cover HASH_BITS.
LEVEL_BITS, LEVELS = 12, 5
HASH_BITS = LEVEL_BITS * LEVELS


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: columns source, source_size and target.

    ``sizes`` has a row for each source (source, source_size).  Sources ordered by code point, NULL
    last, take ``weights`` in turn.  Targets share out the sum of all sizes by weight, but none is
    above ``most`` times its source's size; the excess is shared again among the rest.  That gives
    each uncapped source the same number of words per weight, found here by going through the
    sources in the order in which they reach their caps.  An empty source has target 0.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())  # one narrow row a source
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights))))
    fills = Window.orderBy("__full", F.col("source").asc_nulls_last())
    before, after = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    capped = (
        sizes.withColumn("__weight", weight.cast("double"))
        .withColumn("__cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("__full", F.col("__cap") / F.col("__weight"))
        .withColumn("__level", (F.sum("source_size").over(whole) - F.coalesce(F.sum("__cap").over(before), F.lit(0.0)))
                    / F.sum("__weight").over(after))
    )
    # The first source that isn't full at its level sets the level of all that follow.
    level = F.min(F.when(F.col("__level") <= F.col("__full"), F.struct("__full", "__level"))).over(whole)["__level"]
    target = F.least(F.col("__cap"), F.coalesce(level, F.col("__full")) * F.col("__weight"))
    return capped.select("source", "source_size", target.alias("target"))


def _join_sources(docs: DataFrame, sources: DataFrame, condition: str = "true") -> DataFrame:
    """Join documents d with rows about their sources s, in as many parts a source as a shuffle has.

    ``row`` of ``docs`` is any number that differs between documents; it deals a source to its parts.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = sources.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return docs.withColumn("part", F.pmod("row", F.lit(parts)).cast("int")).alias("d").join(
        each.alias("s"), F.expr(f"d.source <=> s.source and d.part = s.part and {condition}"))


def hash_thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the hash below which its documents hold about ``budget`` words.

    ``docs``: row (a number of its own), source, size, hash (0 up to 2 ** HASH_BITS).  ``budgets``: source, budget.  Each level
    sums words by source and bucket, keeps the buckets that fit the budget whole and goes on within
    the one that doesn't.  After the last level the documents of one hash remain; they are taken if
    that brings the sum closer to the budget.  Sources with a NULL name are one source.
    """
    edge = budgets.select("source", "budget", F.lit(0).cast("long").alias("low"))
    for level in range(1, LEVELS + 1):
        width = 1 << (HASH_BITS - level * LEVEL_BITS)
        inside = _join_sources(docs, edge, f"d.hash >= s.low and d.hash - s.low < {width << LEVEL_BITS}")
        counts = inside.groupBy("d.source", "budget", (F.col("hash") - F.pmod("hash", F.lit(width))).alias("low")).agg(
            F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("low"))
        # The first bucket that goes over the budget; a source whose words all fit has none.
        over = counts.withColumn("upto", upto).where("upto > budget").groupBy("source").agg(
            F.min_by(F.struct("low", "words", (F.col("budget") - F.col("upto") + F.col("words")).alias("budget")), "low").alias("b"))
        edge = over.select("source", "b.budget", "b.low", "b.words")
    last = F.when(F.col("budget") * 2 >= F.col("words"), F.col("low") + 1).otherwise(F.col("low"))
    return edge.select("source", last.alias("below"))


def mix_sources(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How many words, and how many copies, a mix takes of each document.

    Returns key, source, size, source_size, target, copies and taken (size times copies).  Texts are
    read once; sizes and hashes are kept as a narrow table in ``folder``, which must be new.  Every row
    is taken or left on its own, also if it has no key or repeats another.  NULL and empty texts have
    size 0.
    """
    return _mix(docs, folder, key, text, source, weights).drop("__row", "__row2")


def take_mix(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents of the mix, each in as many rows as ``mix_sources`` takes copies of it."""
    copies = _mix(docs, folder, key, text, source, weights).groupBy("__row", "__row2").agg(
        F.min("copies").alias("__each"), (F.sum("copies") - F.min("copies") * F.count("*")).alias("__more"))
    # Of equal rows, so many are taken once more than the others.
    found = docs.withColumns(_row_names(key, text, source)).join(copies.where("__each + __more > 0"), ["__row", "__row2"])
    times = F.col("__each") + F.when(_nth() <= F.col("__more"), 1).otherwise(0)
    return found.withColumn("__times", times.cast("int")).where("__times > 0").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), "__times"))).select(docs.columns)


def _row_names(*columns: str) -> dict[str, Column]:
    """Two numbers that rows share if they are equal in ``columns``, NULLs included."""
    missing = [F.col(c).isNull() for c in columns]
    return {"__row": F.xxhash64(*columns, *missing), "__row2": F.xxhash64(*missing, *reversed(columns))}


def _nth() -> Column:
    """Numbers equal rows."""
    return F.row_number().over(Window.partitionBy("__row", "__row2").orderBy("__row"))


def _mix(docs: DataFrame, folder: str, key: str, text: str, source: str, weights: tuple[int, ...]) -> DataFrame:
    named = docs.withColumns(_row_names(key, text, source)).select(
        F.col(key), F.col(source).alias("source"), F.size(white_space_words(F.col(text))).cast("long").alias("size"), "__row", "__row2")
    hashed = F.shiftrightunsigned(F.xxhash64("__row", "__row2", "nth"), 64 - HASH_BITS)
    named.withColumn("nth", _nth()).withColumn("hash", hashed).drop("nth").withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(folder)
    sized = docs.sparkSession.read.parquet(folder)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights).withColumn(
        "passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    budgets = targets.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"))
    plan = targets.alias("t").join(hash_thresholds(sized, budgets).alias("h"), F.expr("t.source <=> h.source"), "left").select(
        "t.*", F.coalesce("below", F.lit(0)).alias("below"))
    copies: Column = F.col("passes") + F.when(F.col("hash") < F.col("below"), 1).otherwise(0)
    return _join_sources(sized, plan).select(
        key, "d.source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"), "__row", "__row2")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix of sources takes of every document."""
    mix = mix_sources(read_table(spark, folder, "documents"), run_dir(spark, "mixing"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")
