"""Quality rules: plain text measures and a likelihood-ratio test against trusted text.

Every document gets counts of its words, symbols, repeated lines and repeated three-word windows.
Documents that are too short or too repetitive fail outright.  The rest are judged by how likely
their words and word pairs are in trusted text compared with the corpus as a whole: n-grams are
hashed into a fixed number of buckets, both sides become multinomials over those buckets, and the
document's log-likelihood ratio is divided by its number of n-grams, so long and short documents
meet the same threshold.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.text import read_table, row_key, white_space_words

BUCKETS = 10_000
#: Trusted documents that train the target side; the raw side always counts every document.
TRUSTED_ROWS = 5_000
#: Least mean log-likelihood ratio of a kept document (natural logarithm, per n-gram), and what is
#: added to it for the sampling error of n trusted documents, divided by the root of n.
LEAST_RATIO, SAMPLING_ERROR = -0.04, -1.0
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Three-word windows as 64-bit numbers: the hash above, the window's position below, so that one
# primitive sort brings equal windows together and still tells where they stood.
_WINDOWS = """sort_array(transform(slice(__words, 1, greatest(size(__words) - 2, 0)),
    (w, i) -> coalesce(shiftleft(xxhash64(w, __words[i + 1], __words[i + 2]), __bits) | i, 0L)))"""
_REPEATED = """array_distinct(flatten(filter(
    zip_with(__windows, slice(__windows, 2, size(__windows)),
             (a, b) -> if(shiftright(a ^ b, __bits) = 0, array(a, b), null)), x -> x is not null)))"""
_POSITIONS = "sort_array(transform(__repeated, x -> x & (shiftleft(1L, __bits) - 1)))"
_COVERED = """coalesce(aggregate(__repeated, named_struct('n', 0L, 'end', 0L),
    (a, p) -> named_struct('n', a.n + p + 3 - greatest(a.end, p), 'end', p + 3), a -> a.n), 0L)"""


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to every row.

    * ``word_chars``: characters that belong to words;
    * ``n_symbols``: characters among ``#*$%&|<>``;
    * ``n_dup_lines``: lines holding a word that equal an earlier line of the text;
    * ``n_repeat_words``: words that stand in a three-word window found twice or more in the text.

    A NULL or empty text has zero of everything.  Same-named columns are replaced.  Windows are
    compared by hash, of 64 bits less those that number the words of the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    plain = reduce(lambda t, symbol: F.replace(t, F.lit(symbol), F.lit("")), SYMBOLS, body)
    return (
        docs.withColumns({"__words": white_space_words(F.col(text)), "__lines": lines})
        .withColumn("__bits", F.expr("int(ceil(log2(size(__words) + 2)))"))
        .withColumn("__windows", F.expr(_WINDOWS))
        .withColumn("__repeated", F.expr(_REPEATED))
        .withColumn("__repeated", F.expr(_POSITIONS))
        # Emitted by a generator, so that filters on a measure don't move below it and repeat its work.
        .select(*(c for c in docs.columns if c not in MEASURES), F.inline_outer(F.array(F.struct(
            F.size("__words").cast("long").alias("n_words"),
            F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
            (F.length(body) - F.length(plain)).cast("long").alias("n_symbols"),
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
            F.expr(_COVERED).alias("n_repeat_words")))))
    )


def _grams(docs: DataFrame, text: str, *keep: Column) -> DataFrame:
    """One row for each word: the buckets of the word and of its pair with the next word, if any."""
    words = docs.select(*keep, white_space_words(F.col(text)).alias("__words"))
    each = words.select("*", F.posexplode_outer("__words").alias("__at", "__word")).where("__word is not null")
    following = F.get("__words", F.col("__at") + 1)
    bucket = lambda *words: F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int")
    return each.withColumns({
        "one": bucket(F.col("__word")),
        "two": F.when(following.isNotNull(), bucket(F.col("__word"), following)),
    }).drop("__words", "__at", "__word")


def fit_ratio(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
              trusted_rows: int = TRUSTED_ROWS) -> tuple[list[float], float]:
    """Log-ratio of trusted to raw probability for each n-gram bucket, and the least ratio to keep.

    ``trusted`` lists keys of trusted documents.  At most ``trusted_rows`` of them, chosen by hash,
    make the target side; the raw side counts the n-grams of all of ``docs``.  The target side is
    smoothed towards the raw one by as many counts as there are buckets, so that little evidence
    gives ratios near zero.  Without trusted or raw text every ratio is zero.
    """
    chosen = trusted.select(F.col(key).alias("__key")).where("__key is not null").distinct()
    chosen = chosen.orderBy(F.xxhash64("__key"), "__key").limit(trusted_rows).withColumn("__target", F.lit(1))
    n_chosen = chosen.count()
    marked = docs.select(F.col(key).alias("__key"), F.col(text).alias("__text")).join(
        F.broadcast(chosen), "__key", "left")  # at most trusted_rows keys
    grams = _grams(marked, "__text", F.col("__target")).select("__target", F.explode(F.array("one", "two")).alias("bucket"))
    counts = (grams.where("bucket is not null").groupBy("bucket")
              .agg(F.count("*").alias("raw"), F.count("__target").alias("target")).collect())
    n_raw, n_target = sum(row["raw"] for row in counts), sum(row["target"] for row in counts)
    ratio = [0.0] * BUCKETS
    for row in counts if n_target else []:  # one row a bucket
        share = row["raw"] / n_raw
        ratio[row["bucket"]] = math.log((row["target"] + BUCKETS * share) / (n_target + BUCKETS) / share)
    return ratio, LEAST_RATIO + SAMPLING_ERROR / math.sqrt(max(n_chosen, 1))


def judge_quality(docs: DataFrame, ratio: list[float], least_ratio: float = LEAST_RATIO, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Add ``ratio`` (mean log-likelihood ratio), ``base_failed`` and ``kept`` to measured rows.

    ``docs`` comes from ``measure_text``.  A document fails the base rules with fewer than 50 words,
    or when over half its words stand in repeated windows.  Any other is kept if its ratio reaches
    ``least_ratio``.  A text without words has ratio 0.  Repeated rows get equal verdicts.
    """
    table = F.lit(ratio)
    value = F.get(table, F.col("one")) + F.coalesce(F.get(table, F.col("two")), F.lit(0.0))
    scores = (_grams(docs, text, *row_key(key, text)).groupBy("__row", "__row2")
              .agg((F.sum(value) / (F.count("one") + F.count("two"))).alias("__ratio")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        docs.select("*", *row_key(key, text))
        .join(scores, ["__row", "__row2"], "left")
        .withColumn("ratio", F.coalesce("__ratio", F.lit(0.0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))
        .drop("__row", "__row2", "__ratio")
    )


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure and judge ``docs`` against those that ``labels`` (doc_id, quality) marks as good."""
    return judge_quality(measure_text(docs), *fit_ratio(docs, labels.where("quality = 1")))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict on every document of a corpus."""
    judged = apply_quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio")
