"""Phrase mining with a sample first: frequent word sequences and how strongly their words belong together.

A phrase can only be frequent if the phrases inside it are.  A sample proposes phrases; a pass over the
whole corpus then counts them exactly, along with their border: phrases that the sample didn't propose
although it proposed all parts of them.  Where a phrase of the border turns out frequent, longer phrases
may have been missed, and another pass counts those that became possible.  Passes end when none did, so
the result is exact whatever the sample held; a good sample only spares counting.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.llm.text import read_table
from reelstar.session import run_dir, ship_package

#: Longest phrases, in words, and how often a phrase must stand in a language's texts.
LONGEST, LEAST = 3, 10
#: Share of documents in the sample, and how often a phrase must stand there to be proposed.
SAMPLE, PROPOSED = 0.1, 2
#: Words that a task counts at a time.
BLOCK_WORDS = 800_000
#: Rows that a task hands over at a time.
BATCH_ROWS = 50_000
#: Bits of the filter that tells tasks which phrases may be extended.  It can't grow: a fuller one lets more phrases be counted.
FILTER_BITS = 1 << 26
#: A phrase is left out if a longer one covers this share of its places, in hundredths.
COVERED = 50
REPORTED = 2_000

#: Characters that end a piece, and all others that aren't letters of A-Z, as one table for bytes: 0xFF stands in no UTF-8 text.
_BREAK = b"\xff"
_PIECES = bytes(255 if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_pieces(text: str) -> list[bytes]:
    """The words of a text, in lower case for A-Z, with a break wherever one of ``.,;:!?`` or a line end stands."""
    return text.encode().lower().translate(_PIECES).replace(_BREAK, b" \xff ").split()


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = (left ^ left >> np.uint64(29)) * _MIX + right
    return (x ^ x >> np.uint64(32)) * _MIX


def _word_hashes(words: list[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _inside(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each phrase."""
    at = hashes % np.uint64(len(bits) * 64)
    return bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1) == 1


class _Block:
    """Words of one language as numbers; 0 is a break."""

    def __init__(self):
        self.number: dict[bytes, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.number[_BREAK]
        self.ids: list[np.ndarray] = []
        self.held = 0

    def add(self, text: str) -> None:
        words = [*split_pieces(text), _BREAK]
        self.ids.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        self.held += len(words)


def _count_block(block: _Block, lang: str, longest: int, now: np.ndarray, before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in a block that are due: lang, size, phrase, n.

    Longer phrases are due if the filter ``now`` holds both phrases one word shorter and ``before``, the
    filter of the last pass, did not.  Single words are due in the first pass, and so is their sum.
    """
    ids, letters = np.concatenate(block.ids).astype(np.int64), list(block.number)
    block.ids.clear()
    block.number.clear()
    names, each = pa.array([b"", *letters[1:]], pa.binary()).cast(pa.string()), _word_hashes(letters, lang)
    word = ids != 0

    def rows(size: int, every: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(every), BATCH_ROWS):
            starts = every[at:at + BATCH_ROWS]
            phrase = pc.binary_join_element_wise(*(names.take(pa.array(ids[starts + i])) for i in range(size)), " ")
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(starts), pa.string()), pa.array(np.full(len(starts), size, np.int32)),
                                              phrase, pa.array(counts[at:at + BATCH_ROWS].astype(np.int64))], names=["lang", "size", "phrase", "n"])

    if before is None:
        counts = np.bincount(ids, minlength=len(letters))
        first = np.zeros(len(letters), np.int64)
        first[ids[::-1]] = np.arange(len(ids))[::-1]
        yield from rows(1, first[1:], counts[1:])
        yield pa.RecordBatch.from_arrays([[lang], pa.array([0], pa.int32()), [""], pa.array([int(word.sum())], pa.int64())],
                                         names=["lang", "size", "phrase", "n"])
    # For the phrases of each size: where they start, their number in the block, and what the filters say.
    at, code = np.flatnonzero(word), ids[word]
    hashes = each
    known = _inside(each, now)
    old = np.zeros(len(each), bool) if before is None else _inside(each, before)
    for size in range(2, longest + 1):
        follows = np.flatnonzero(at[1:] == at[:-1] + 1)
        left, right = code[follows], code[follows + 1]
        possible = known[left] & known[right]
        follows, left, right = follows[possible], left[possible], right[possible]
        was = old[left] & old[right]
        start, last = at[follows], ids[at[follows] + size - 1]
        _, first, dense, counts = np.unique(left * len(letters) + last, return_index=True, return_inverse=True, return_counts=True)
        due = ~was[first]
        if due.any():
            yield from rows(size, start[first][due], counts[due])
        hashes = _joined(hashes[left[first]], each[last[first]])
        known, old = _inside(hashes, now), was[first] & (np.zeros(len(first), bool) if before is None else _inside(hashes, before))
        at, code = start, dense


def _counts(longest: int, now: Broadcast, before: Broadcast | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]):
        blocks: dict[str, _Block] = defaultdict(_Block)
        filters = [x and x.value for x in (now, before)]

        def counted() -> Iterator[pa.RecordBatch]:
            while blocks:
                lang, block = blocks.popitem()
                yield from _count_block(block, lang, longest, *filters)
                pa.default_memory_pool().release_unused()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                blocks[lang].add(text.as_py())
                if sum(block.held for block in blocks.values()) > BLOCK_WORDS:
                    yield from counted()
        yield from counted()

    return run


def _filter_rows(bits: int) -> Callable:
    """Phrases as bits of a filter: rows of (slot, bits)."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
                each = _word_hashes(phrase.encode().split(b" "), lang)
                for i in range(1, len(each)):
                    each[i] = _joined(each[i - 1:i], each[i:i + 1])[0]
                found.append(each[-1:])
            at = np.unique(np.concatenate(found) % np.uint64(bits))
            slot, first = np.unique(at >> np.uint64(6), return_index=True)
            mask = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first) if len(at) else at
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64)), pa.array(mask.view(np.int64))], names=["slot", "bits"])

    return run


def _with_phrases(known: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """The filter with ``phrases`` (lang, phrase) added; its size bounds what comes to the driver."""
    rows = phrases.select("lang", "phrase").mapInArrow(_filter_rows(len(known) * 64), "slot long, bits long")
    found = rows.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    more = known.copy()
    more[found["slot"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    return more


def count_phrases(docs: DataFrame, folder: str, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                  least: int = LEAST, sample: float = SAMPLE) -> DataFrame:
    """How often every phrase of up to ``longest`` words stands in each language: lang, size, phrase, n.

    Phrases don't cross the ends of pieces, and overlapping places all count.  Those with fewer than
    ``least`` places are left out.  The row of size 0 has the number of all words.  A NULL language is
    ``und``; NULL texts are empty.  ``folder`` is new and shared by all executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    share = lambda bits: None if bits is None else spark.sparkContext.broadcast(bits)  # FILTER_BITS
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))

    def count(rows: DataFrame, size: int, now: np.ndarray, before: np.ndarray | None) -> DataFrame:
        counted = rows.mapInArrow(_counts(size, share(now), share(before)), "lang string, size int, phrase string, n long")
        return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))

    every = np.full(1, -1, np.int64).view(np.uint64)
    seen = count(texts.sample(sample, seed=1), longest - 1, every, None)
    now = _with_phrases(np.zeros(FILTER_BITS // 64, np.uint64), seen.where((F.col("size") > 0) & (F.col("n") >= PROPOSED)))
    before, passes = None, 0
    while True:
        passes += 1
        count(texts, longest, now, before).where((F.col("size") == 0) | (F.col("n") >= least)).write.parquet(f"{folder}/pass={passes}")
        found = spark.read.parquet(f"{folder}/pass={passes}").where(F.col("size").between(1, longest - 1))
        more = _with_phrases(now, found)
        if np.array_equal(more, now):
            return spark.read.parquet(folder).drop("pass")
        before, now = now, more


def _parts(size: Column, words: Column, least: int, most: Column) -> Column:
    """Every run of ``least`` to ``most`` words in a row of a phrase."""
    return F.flatten(F.transform(F.sequence(F.lit(least), most), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda start: F.array_join(F.slice(words, start, k), " "))))


def score_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with their weakest cut: lang, phrase, a, l, r, n, score.

    ``a``, ``l`` and ``r`` tell how often the phrase and the parts before and after the cut stand, and
    ``score`` is a million times a² / (l r), rounded down.  Of equally weak cuts the first counts.  Phrases
    that a longer one covers in at least COVERED hundredths of their places are left out.
    """
    words, size = F.split("phrase", " "), F.col("size")
    total = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    found = counts.where("size > 1").withColumnRenamed("n", "a")
    inside = found.where("size > 2").select("lang", "a", F.explode(_parts(size, words, 2, size - 1)).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    open_ones = found.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True)))
    cuts = open_ones.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"), size.alias("size"), words.alias("words"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"))
    part = lambda name, n: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    # Up to 10^15 places, the products fit 38 digits.
    score = F.expr("(cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) * 1000000BD) div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))
    return weakest.join(total, "lang").select("lang", "phrase", "a", "w.l", "w.r", F.col("total").alias("n"), "w.score")


def strongest_phrases(scored: DataFrame, most: int = REPORTED) -> DataFrame:
    """The first ``most`` phrases of each language by score, then frequency, then bytes, with their ``rank``.

    Phrases are first ranked within parts of a language, so no task sorts a whole one.
    """
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = scored.withColumn("part", F.pmod(F.hash("phrase"), F.lit(parts)))
    best = best.withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("place") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in the documents of each language."""
    counts = count_phrases(read_table(spark, folder, "documents"), run_dir(spark, "phrases"))
    return strongest_phrases(score_phrases(counts))
