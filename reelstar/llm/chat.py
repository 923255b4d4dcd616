"""Quotation linking: conversations out of messages that quote each other.

Lines that begin with ``>`` quote, ``>>`` quotes a quote, and so on.  Each quoted passage is
normalised, hashed and joined to the message of the same group that wrote it.  A passage that no message
wrote as a whole is looked up by paragraph, line and sentence.  The message quoted at the shallowest level is
the one replied to.  Following replies upwards gives each message its conversation and its place in it; the
quotes themselves are left out.

Texts are parsed once.  What is joined after that are hashes and ids, 64-bit numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.session import run_dir

QUOTE = r"^(?:\x20*>)+"
#: Where a passage is cut into sentences.
SENTENCE_END = r"(?<=[.!?…])\s+|(?<=[。！？])"


def with_passages(messages: DataFrame, text: str = "text") -> DataFrame:
    """Add ``passages``: those of a text in order, each with its quote ``level`` and ``lines``.

    A passage is a run of lines of one level.  The text's own lines have level 0.
    """
    plain = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), "\r\n?", "\n"), "\f", " ")
    lines = F.transform(F.split(plain, "\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, QUOTE, 0), " ", "")).alias("level"),
        F.regexp_replace(x, QUOTE + " ?", "").alias("line")))
    # A form feed, which no line keeps, is put where the level changes; the text is then split there.
    marked = F.transform("__lines", lambda x, i: F.concat(
        F.when((i > 0) & (F.get("__lines", i - 1)["level"] != x["level"]), F.lit("\f")).otherwise(F.lit("")),
        x["level"].cast("string"), F.lit(":"), x["line"]))
    runs = F.transform(F.split(F.array_join("__marked", "\n"), "\n?\f"), lambda run: F.struct(
        F.substring_index(run, ":", 1).cast("int").alias("level"), F.regexp_replace(run, r"(?m)^\d+:", "").alias("lines")))
    return messages.withColumn("__lines", lines).withColumn("__marked", marked).withColumn("passages", runs).drop("__lines", "__marked")


def quotable_parts(lines: Column) -> Column:
    """A passage and its paragraphs, lines and sentences, any of which may be quoted alone."""
    return F.array_distinct(F.concat(F.array(lines), *(F.split(lines, end) for end in (r"\n\s*\n", r"\n", SENTENCE_END))))


def passage_hash(lines: Column) -> Column:
    """Hash of a passage's letters and digits, whatever its case, spacing and line breaks."""
    return F.xxhash64(F.regexp_replace(F.lower(lines), r"[^\p{L}\p{N}]+", ""))


def parse_messages(messages: DataFrame, group: str, order: str, text: str = "text", author: str | None = None) -> DataFrame:
    """Each row's ``message`` (its id), group, order, author, ``own_text``, and hashes of what it wrote and quotes.

    Rows share an id if they are equal in group, order, author and text.  ``written`` has the parts of the
    text's own passages, ``quoted`` the level, hash and parts of each quoted one.
    """
    columns = [F.col(group), F.col(order), F.col(author) if author else F.lit(None).cast("string"), F.col(text)]
    known = [c.isNull() for c in columns]  # a hash passes over NULLs
    message = F.struct(F.xxhash64(*columns, *known).alias("a"), F.xxhash64(*known, *columns[::-1]).alias("b"))
    named = [c.alias(name) for c, name in zip(columns, ("group", "order", "author", "text"))]
    parted = with_passages(messages.select(message.alias("message"), *named))
    nothing = F.xxhash64(F.lit(""))  # passages without letters and digits link nothing
    parts = lambda lines: F.array_remove(F.array_distinct(F.transform(quotable_parts(lines), passage_hash)), nothing)
    mine = F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["lines"])
    quoted = F.transform(F.filter("passages", lambda p: p["level"] > 0), lambda p: F.struct(
        p["level"].alias("level"), passage_hash(p["lines"]).alias("hash"), parts(p["lines"]).alias("parts")))
    return parted.select("message", "group", "order", "author", F.regexp_replace(F.array_join(mine, "\n"), r"^\s+|\s+$", "").alias("own_text"),
                         F.array_distinct(F.flatten(F.transform(mine, parts))).alias("written"), quoted.alias("quoted"))


def link_quotations(parsed: DataFrame) -> DataFrame:
    """The message that each one replies to: ``message``, ``reply_to`` and ``parent`` (that one's order).

    ``parsed`` comes from ``parse_messages``.  A quoted passage belongs to the earliest message of its group
    that wrote it itself; if there is none before the quoting message, its parts belong to those that wrote
    them.  Of the messages before it that a message quotes, it replies to the latest of those at the
    shallowest level.  Messages with a NULL group or order reply to nothing and aren't replied to.
    """
    placed = parsed.where("group is not null and order is not null")
    written = placed.select("group", "order", "message", F.explode("written").alias("hash")).groupBy("group", "hash").agg(
        F.min(F.struct("order", "message")).alias("source"))
    passages = placed.select("message", "group", "order", F.inline("quoted")).join(written, ["group", "hash"], "left")
    earlier = F.coalesce(F.col("source.order") < F.col("order"), F.lit(False))
    in_parts = passages.where(~earlier).select("message", "group", "order", "level", F.explode("parts").alias("hash")).join(
        written, ["group", "hash"]).where(earlier)
    found = passages.where(earlier).select("message", "level", "source").unionByName(in_parts.select("message", "level", "source"))
    return found.groupBy("message").agg(F.max(F.struct((-F.col("level")).alias("near"), "source")).alias("best")).select(
        "message", F.col("best.source.message").alias("reply_to"), F.col("best.source.order").alias("parent"))


def reply_conversations(messages: DataFrame, group: str, order: str, text: str = "text", author: str | None = None) -> DataFrame:
    """Conversations in reply order, without quotes.

    One row per distinct message: group, ``conversation`` (order of the message that began it), ``depth``
    (replies between them), order, parent, own_text, the author if there is such a column, and the ids
    ``message``, ``reply_to`` and ``root`` (of the message that began it).  Messages with a NULL group or
    order are conversations of their own.  Read the rows of a root by depth, then order.
    Each round doubles how far up a message has looked, so a chain of n replies takes log2(n) rounds,
    and no task holds a conversation.  Messages that have reached the beginning take no further part.
    """
    spark = messages.sparkSession
    folder = run_dir(spark, "conversations")
    parse_messages(messages, group, order, text, author).write.parquet(f"{folder}/messages")
    parsed = spark.read.parquet(f"{folder}/messages")
    parsed.select("message", "order").distinct().join(link_quotations(parsed), "message", "left").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    up = links.select("message", F.coalesce("reply_to", "message").alias("root"), F.coalesce("parent", "order").alias("conversation"),
                      F.when(F.col("reply_to").isNotNull(), 1).otherwise(0).alias("depth"), F.col("reply_to").isNull().alias("ended"))
    ended, below = up.where("ended"), up.where("not ended")
    step = 0
    while not below.isEmpty():
        above = ended.unionByName(below).select(
            F.col("message").alias("root"), F.col("root").alias("next"), F.col("conversation").alias("began"), F.col("depth").alias("more"), "ended")
        step += 1
        below.drop("ended").join(above, "root").select(
            "message", F.col("next").alias("root"), F.col("began").alias("conversation"), (F.col("depth") + F.col("more")).alias("depth"), "ended",
        ).write.parquet(f"{folder}/{step}")
        looked = spark.read.parquet(f"{folder}/{step}")
        ended, below = ended.unionByName(looked.where("ended")), looked.where("not ended")
    texts = parsed.select("message", "group", "author", "own_text").dropDuplicates(["message"])
    return texts.join(links.join(ended, "message"), "message").select(
        F.col("group").alias(group), "conversation", "depth", F.col("order").alias(order), "parent", "own_text",
        *([F.col("author").alias(author)] if author else []), "message", "reply_to", "root")
