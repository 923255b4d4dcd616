"""Document fingerprints from spot signatures.

Common words are anchors: each anchor, with the chain of up to three content words after it, is a
signature.  Running text has many anchors and boilerplate has few, so the signatures follow what a
document says.  Fingerprints are sets of signatures.  They are partitioned by size, and only
fingerprints of partitions that can hold a similar one are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.llm.text import read_table

#: Frequent words of English, French, German and Spanish.
ANCHORS = ("the", "a", "is", "was", "that", "there", "le", "la", "un", "une", "est", "der", "die", "ein", "ist", "el", "los", "es")
CHAIN = 3
#: Fingerprints at least so alike belong to similar documents.
LEAST_LIKENESS = 0.8
#: Rows that are put in order together, and the most such groups.
GROUP_ROWS, MOST_GROUPS = 2_048, 100_000


def spot_signatures(text: Column, anchors: tuple[str, ...] = ANCHORS, chain: int = CHAIN) -> Column:
    """The fingerprint of a whole text: its distinct signatures as sorted 32-bit numbers.

    Words are runs of letters and digits, in lower case.  A text without signatures has one that
    stands for all its words; a NULL text equals an empty one.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    anchor = f"(?:{'|'.join(anchors)})"
    found = F.regexp_extract_all(words, F.lit(f" {anchor}(?: (?!{anchor} )[^ ]++){{1,{chain}}}"), F.lit(0))
    return F.sort_array(F.array_distinct(F.transform(
        F.when(F.size(found) > 0, found).otherwise(F.array(F.trim(words))), lambda x: F.crc32(x))))


def size_partition(signatures: Column, least: float = LEAST_LIKENESS) -> Column:
    """Number of a fingerprint's size partition.

    Sizes within a partition differ by a factor of 1 / ``least`` at most, so fingerprints as alike as
    ``least`` are in the same partition or in neighbouring ones.
    """
    return F.floor(F.log(F.size(signatures).cast("double")) / -math.log(least))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def similar_fingerprints(prints: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """All pairs (a, b, likeness) of different fingerprints in column ``signatures`` that are as alike as ``least``.

    Each distinct fingerprint is compared once, however many documents have it.  It is found by its first
    signatures: fingerprints that share none of those can't be alike enough.  Only partitions that can hold
    fingerprints of a similar size meet.  NULL fingerprints have no pairs.
    """
    each = prints.select("signatures").where("signatures is not null").distinct()
    first = F.slice("signatures", 1, F.size("signatures") - F.ceil(F.lit(least) * F.size("signatures")).cast("int") + 1)
    entries = each.select("signatures", size_partition(F.col("signatures"), least).alias("part"), F.explode(first).alias("entry"))
    # Fingerprints of one partition, or of two in a row, meet at the lower of them.
    larger = entries.select(F.col("signatures").alias("b"), F.explode(F.array("part", F.col("part") - 1)).alias("part"), "entry", F.col("part").alias("own"))
    smaller = entries.select(F.col("signatures").alias("a"), "part", "entry")
    possible = (F.col("own") > F.col("part")) | (F.col("a") < F.col("b"))
    near = F.least(F.size("a"), F.size("b")) >= F.lit(least) * F.greatest(F.size("a"), F.size("b"))
    pairs = smaller.join(larger, ["part", "entry"]).where(possible & near).select("a", "b").distinct()
    return pairs.withColumn("likeness", likeness(F.col("a"), F.col("b"))).where(F.col("likeness") >= least)


def with_next(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next smaller ``key``, after the last the first.

    ``key`` is a whole number.  Rows are put in order in groups of neighbouring keys; the first row of
    each group also visits the group before it, so no task sees more than a group and each row moves
    once.  NULL keys come last; rows that repeat a key are next to each other in any order.
    """
    low, high, n = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    low, high = (low or 0) - 1, high or 0
    width = float(max(1, math.ceil((high - low + 1) / min(MOST_GROUPS, 1 + n // GROUP_ROWS))))
    keyed = rows.withColumn("__key", F.coalesce(F.col(key), F.lit(low)).cast("long")).withColumn(
        "__group", F.floor((F.col("__key") - F.lit(low)) / F.lit(width)))
    groups = Window.orderBy("__group")  # one narrow row a group
    tops = keyed.groupBy("__group").agg(F.max("__key").alias("__key")).select(
        "__key", F.coalesce(F.lead("__group").over(groups), F.min("__group").over(Window.partitionBy())).alias("__visits"))
    placed = keyed.join(F.broadcast(tops), "__key", "left").withColumn(  # MOST_GROUPS rows at most
        "__place", F.explode(F.array_compact(F.array(
            F.struct(F.col("__group").alias("group"), F.lit(0).alias("guest")),
            F.when(F.col("__visits").isNotNull(), F.struct(F.col("__visits").alias("group"), F.lit(1).alias("guest")))))))
    order = Window.partitionBy("__place.group").orderBy("__place.guest", F.col("__key").desc())
    following = placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where("__place.guest = 0").drop("__key", "__group", "__visits", "__place")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose second half comes from the next document.

    ``near_edited`` and ``near_next`` tell how like the document's fingerprint is to that of its
    edited version and to that of the next document.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("signatures", spot_signatures(F.col("text"))), "doc_id", "text", "signatures")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    printed = lambda signatures: F.array_join(F.transform(signatures, lambda x: F.hex(x)), " ")
    return (
        pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "signatures", "next_signatures")
        .withColumn("edited_signatures", spot_signatures(F.col("edited")))
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), printed("signatures").alias("fingerprint"),
                printed("edited_signatures").alias("edited_fingerprint"),
                likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
                likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))
    )
