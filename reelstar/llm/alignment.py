"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes, and how usual that is.

Both tokenizers cut the same bytes, so their tokens are linked where their byte ranges overlap.  How many
documents hold a pair of linked tokens is counted across the corpus without keeping the pairs in memory:

1. Each block of documents gives its records (token of A, token of B, document), dealt by A's token into
   PARTS parts.  A part is a run, sorted by A, B and document and compressed.
2. The heads of the runs, which hold their pairs, are merged with a heap: tokens of A come in order, each
   with the counts of all its partners.
3. The counts, again in the order of A, give the highest of each token.  They meet the runs once more, and
   every record hands its document what its pair contributes.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.bpe import ByteBpe, text_blocks
from reelstar.llm.text import read_table
from reelstar.session import run_dir, ship_package

#: Parts by A's token.  The counts of one part are held by a task; vocabularies bound them.
PARTS = 16
#: Runs that are merged at a time, and blocks whose runs of one part go to one task.
MERGED_RUNS = 512
BLOCK_BYTES = 4_000_000

_ALIGNED = "doc long, block long, at int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, part int, head binary, body binary"


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of numbers, compressed; bytes of one place stand together."""
    planes = b"".join(c.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for c in columns)
    return zstandard.ZstdCompressor(level=1).compress(planes)


def _unpack(packed: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 4, -1).transpose(0, 2, 1)).view("<u4")[..., 0].astype(np.int64)


class TokenizerPair:
    """A byte-level vocabulary (A) and a sentencepiece model (B) that cut the same bytes: a space and the text."""

    def __init__(self, vocabulary: ByteBpe, model: bytes):
        self.a, self.model = ByteBpe(vocabulary.tokens, {}, vocabulary.merges), model  # special tokens are plain text

    @classmethod
    def from_folder(cls, folder: str) -> TokenizerPair:
        with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
            return cls(ByteBpe.from_file(os.path.join(folder, "byte_bpe_50k.json")), file.read())

    def cut(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of each text by A and by B; none where either doesn't spell the text's own bytes."""
        pieces, spelled = _pieces(self.model)
        ids_a, ids_b = [], []
        for text, packed in zip(texts, self.a.encode([f" {text}" if text else "" for text in texts])):
            a, b = np.frombuffer(packed, np.int32), pieces.encode(text)
            whole = b" " + text.encode()
            same = b"".join(map(spelled.__getitem__, b)) == whole == b"".join(map(self.a.tokens.__getitem__, a.tolist()))
            ids_a.append(a if same else a[:0])
            ids_b.append(np.array(b if same else [], np.int32))
        return ids_a, ids_b


@cache
def _pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The model, and the bytes that each of its pieces spells."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return pieces, [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]


class _Writer:
    """Turns blocks of documents into rows of their own and runs of records."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        tokens, pieces = pair.a.tokens, _pieces(pair.model)[1]
        self.n_pieces = len(pieces)
        self.sizes = np.array(list(map(len, tokens))), np.array(list(map(len, pieces)))
        # How ids are written in a group: followed by a comma, or by what ends their side of it.
        self.written = [f"{i}{end}".encode() for i in range(len(tokens)) for end in ",|"] + [f"{i}{end}".encode() for i in range(len(pieces)) for end in ",;"]

    def rows(self, docs: pa.Array, texts: list[str], block: int) -> Iterator[dict]:
        each_a, each_b = self.pair.cut(texts)
        a, b = np.concatenate(each_a), np.concatenate(each_b)
        n_a, n_b = (np.fromiter(map(len, each), np.int64, len(each)) for each in (each_a, each_b))
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        size = 1 + (ends_a[-1] if len(a) else 0)
        cut_a, cut_b = np.zeros(size, bool), np.zeros(size, bool)
        cut_a[ends_a], cut_b[ends_b] = True, True
        both = cut_a & cut_b
        # Between two cuts of either side lies the overlap of one token of A with one of B.
        links = np.flatnonzero(cut_a | cut_b)
        before = lambda cut: np.cumsum(cut)[links] - cut[links]
        left, right = a[before(cut_a)], b[before(cut_b)]
        doc_ends = np.append(0, ends_a)[np.cumsum(n_a)]
        doc = np.searchsorted(doc_ends, links)
        per_doc = lambda which: np.bincount(which, minlength=len(texts))
        yield {"doc": docs, "block": np.full(len(texts), block), "at": np.arange(len(texts), dtype=np.int32), "n_a": n_a, "n_b": n_b,
               "n_groups": per_doc(doc[both[links]]), "n_links": per_doc(doc), "groups_sha256": self._digests(a, b, ends_a, ends_b, both, n_a + n_b)}
        yield from self._runs(left.astype(np.int64), right.astype(np.int64), doc, len(texts), block)

    def _digests(self, a, b, ends_a, ends_b, both, n_tokens) -> list[str]:
        group = np.cumsum(both) - both  # of a token, by its last byte
        of_a, of_b = group[ends_a], group[ends_b]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(of_b, of_a)] = 2 * a.astype(np.int64) + both[ends_a]
        order[np.arange(len(b)) + np.searchsorted(of_a, of_b, "right")] = 2 * (b.astype(np.int64) + len(self.sizes[0])) + both[ends_b]
        digests, start = [], 0
        for n in n_tokens.tolist():
            text = b"".join(map(self.written.__getitem__, order[start:start + n].tolist()))[:-1]
            digests.append(hashlib.sha256(text).hexdigest() if n else "")
            start += n
        return digests

    def _runs(self, left, right, doc, n_docs, block) -> Iterator[dict]:
        tokens = len(self.sizes[0])
        pair = (left % PARTS * tokens + left) * self.n_pieces + right
        record, times = np.unique(pair * n_docs + doc, return_counts=True)
        pair, doc = np.divmod(record, n_docs)
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
        held = np.diff(np.append(first, len(pair)))  # documents of each pair
        left, right = np.divmod(pair[first], self.n_pieces)
        part, left = np.divmod(left, tokens)
        cuts, rows = np.searchsorted(part, np.arange(PARTS + 1)), np.append(first, len(pair))
        found = [p for p in range(PARTS) if cuts[p] < cuts[p + 1]]
        pairs, records = [slice(cuts[p], cuts[p + 1]) for p in found], [slice(rows[cuts[p]], rows[cuts[p + 1]]) for p in found]
        yield {"block": np.full(len(found), block), "part": np.array(found, np.int32),
               "head": [_pack(left[s], right[s], held[s]) for s in pairs], "body": [_pack(doc[s], times[s]) for s in records]}


def _batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A batch with NULL in the columns that aren't given."""
    n = len(columns["block"])
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


_ARROW = pa.schema([("doc", pa.int64()), ("block", pa.int64()), ("at", pa.int32()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                    ("groups_sha256", pa.string()), ("part", pa.int32()), ("head", pa.binary()), ("body", pa.binary())])


def _align(pair) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]):
        writer, block = _Writer(pair.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_blocks(batch, "text", BLOCK_BYTES):
                for rows in writer.rows(part.column("doc"), part.column("text").to_pylist(), block):
                    yield _batch(rows, _ARROW)
                block += 1

    return run


def _merge(runs: list[bytes]) -> pa.RecordBatch:
    """Documents (n) of each pair (a, b) in the heads of some runs, by a heap of the runs' next tokens of A."""
    columns = [_unpack(run, 3) for run in runs]
    starts = [np.append(np.flatnonzero(np.append(True, a[1:] != a[:-1])), len(a)) for a, _, _ in columns]
    heap = [(int(a[0]), i, 0) for i, (a, _, _) in enumerate(columns)]
    heapq.heapify(heap)
    merged = []
    while heap:
        token, partners = heap[0][0], []
        while heap and heap[0][0] == token:
            _, i, at = heap[0]
            start, end = starts[i][at:at + 2]
            partners.append(columns[i][1:, start:end])
            if end < len(columns[i][0]):
                heapq.heapreplace(heap, (int(columns[i][0][end]), i, at + 1))
            else:
                heapq.heappop(heap)
        b, n = np.concatenate(partners, axis=1)
        b, which = np.unique(b, return_inverse=True)
        total = np.zeros(len(b), np.int64)
        np.add.at(total, which, n)
        merged.append(np.stack([np.full(len(b), token), b, total]))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(merged, axis=1)], names=["a", "b", "n"])


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[bytes] = []
    for batch in batches:
        for head in batch.column("head").to_pylist():
            held.append(head)
            if len(held) == MERGED_RUNS:
                yield _merge(held)
                held = []
    if held:
        yield _merge(held)


def _contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the pairs of each run give to their documents: block, at, n_best, count_sum.

    Rows come sorted by share; the counts of its part, in the order of A and B, come before its runs.
    """
    current, counts, pairs, total, best = None, [], None, None, None
    for batch in batches:
        share = batch.column("share").to_numpy()
        for start, end in zip(*(np.flatnonzero(x) for x in (np.append(True, share[1:] != share[:-1]), np.append(share[1:] != share[:-1], True)))):
            rows = batch.slice(start, end + 1 - start)
            n_counts = len(rows) - rows.column("a").null_count
            fresh, runs = rows.slice(0, n_counts), rows.slice(n_counts)
            if current != share[start]:  # the counts of a share without runs aren't needed
                current, counts = share[start], []
            if len(fresh):
                counts.append(np.stack([fresh.column(c).to_numpy() for c in ("a", "b", "n")]))
            if not len(runs):
                continue
            if counts:
                a, b, total = np.concatenate(counts, axis=1)
                first = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
                highest = np.repeat(np.maximum.reduceat(total, first), np.diff(np.append(first, len(a))))
                pairs, best, counts = a << 32 | b, total == highest, []
            for block, head, body in zip(*(runs.column(c).to_pylist() for c in ("block", "head", "body"))):
                a, b, held = _unpack(head, 3)
                doc, times = _unpack(body, 2)
                at = np.repeat(np.searchsorted(pairs, a << 32 | b), held)
                given = np.zeros((2, doc.max() + 1), np.int64)
                np.add.at(given[0], doc, times * best[at])
                np.add.at(given[1], doc, times * total[at])
                docs = np.flatnonzero(given[1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), block)), pa.array(docs.astype(np.int32)), *map(pa.array, given[:, docs])],
                                                 names=["block", "at", "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, folder: str, pair: TokenizerPair, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of ``pair`` align in each row's whole text: key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    Where tokens of both sides end together a group ends.  A link is a token of A and one of B whose bytes
    overlap; the count of its pair of ids is the number of rows that hold it.  ``n_best`` counts the links
    whose count is the highest of their A id, ties included, and ``count_sum`` adds up all links' counts.
    ``groups_sha256`` is a digest of the groups' ids.  Texts that are NULL or empty, or that a side doesn't
    spell exactly, have no tokens: zeros and an empty digest.  Every row is a document of its own, also
    without a key or with a repeated one.  ``folder`` is new and shared by all executors; the runs stay there.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    texts.mapInArrow(_align(spark.sparkContext.broadcast(pair)), _ALIGNED).write.parquet(f"{folder}/aligned")  # two vocabularies
    aligned = spark.read.schema(_ALIGNED).parquet(f"{folder}/aligned")
    runs = aligned.where("part is not null")
    slices = 1 + runs.groupBy("part").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0] // MERGED_RUNS
    share = lambda part, nth: (part + PARTS * nth).alias("share")  # a part of some blocks
    runs = runs.select(share(F.col("part"), F.pmod(F.xxhash64("block"), F.lit(slices))), "block", "head", "body")

    merged = runs.select("share", "head").repartition("share").mapInArrow(_merge_runs, "a long, b long, n long")
    merged.groupBy("a", "b").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    each_slice = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long")))
    counts = spark.read.parquet(f"{folder}/counts").withColumn("nth", each_slice).select(share(F.col("a") % PARTS, F.col("nth")), "a", "b", "n")
    together = counts.unionByName(runs, allowMissingColumns=True).repartition("share").sortWithinPartitions("share", F.col("a").asc_nulls_last(), "b")
    given = together.mapInArrow(_contribute, "block long, at int, n_best long, count_sum long").groupBy("block", "at").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("long")
    return aligned.where("part is null").join(given, ["block", "at"], "left").select(
        F.col("doc").alias(key), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer align in every document."""
    pair = TokenizerPair.from_folder(os.environ["TOKENIZER_DIR"])
    return align_tokenizers(read_table(spark, folder, "documents"), run_dir(spark, "alignment"), pair)
