"""Byte-pair encoding and decoding of whole texts.

Texts are cut into words by the tokenizer's split pattern; each distinct word is encoded once.  All
new words of a block are merged together: an index maps every pair of neighbouring tokens to all
its positions in the block, the pairs' ranks are applied in ascending order, each at all its
positions at once, and only the pairs next to a merge are looked up again.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.llm.text import read_table
from reelstar.session import ship_package

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


@cache
def _plane_split() -> re.Pattern:
    """SPLIT for texts of the Basic Multilingual Plane, where the standard library matches faster."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000))))
    letters, numbers, spaces = ("".join(f"{re.escape(m[0][0])}-{re.escape(m[0][-1])}" for m in regex.finditer(p, every))
                                for p in (r"\p{L}+", r"\p{N}+", r"\p{White_Space}+"))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def split_words(text: str) -> list[str]:
    return (_plane_split() if len(text.encode("utf-16-le")) == 2 * len(text) else SPLIT).findall(text)


#: Texts are encoded in blocks of about so many characters, and so many words are remembered.
BLOCK_CHARS = 6_000_000
KNOWN_WORDS = 400_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level vocabulary: token bytes, special tokens, and merges in order of rank."""

    def __init__(self, tokens: list[bytes], special: dict[str, int], merges: np.ndarray):
        self.tokens, self.special, self.merges = tokens, special, merges  # merges: left, right and merged id

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, encoding="utf-8") as file:
            return cls.from_spec(json.load(file))

    @classmethod
    def from_spec(cls, spec: dict) -> ByteBpe:
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            tokens[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        return cls(tokens, special, np.array(merges, np.int64))

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        order = np.argsort(keys)
        return keys[order], order

    @cached_property
    def _single(self) -> np.ndarray:
        ids = np.zeros(256, np.int64)
        for i, token in enumerate(self.tokens):
            if len(token) == 1:
                ids[token[0]] = i
        return ids

    @cached_property
    def _known(self) -> dict[str, bytes]:
        return {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; -1 where it has none."""
        keys, ranks = self._pairs
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, ranks[at], -1)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as packed 32-bit numbers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        token = self._single[np.frombuffer(b"".join(words), np.uint8)]
        n = len(token)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        ends = np.cumsum(sizes)
        after[ends - 1] = n  # n stands for no neighbour
        before[(ends - sizes)] = n
        token, after, before = np.append(token, -1), np.append(after, n), np.append(before, n)
        merging = np.zeros(n + 1, bool)
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            at = at[after[at] < n]
            ranks = self._ranks(token[at], token[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, part in zip(ranks[np.r_[0, cuts]].tolist(), np.split(at, cuts)):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(part)

        index(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank].tolist()
            lists = positions.pop(rank)
            at = lists[0] if len(lists) == 1 else np.sort(np.concatenate(lists))
            at = at[(token[at] == left) & (token[after[at]] == right)]
            if left == right and len(at) > 1:  # of overlapping pairs every second one is merged
                new_run = np.r_[True, after[at[:-1]] != at[1:]]
                start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = merged, -1
            after[at] = after[gone]
            before[after[at]] = at
            before[n] = n
            merging[at] = True
            previous = before[at]
            previous = previous[~merging[previous] & (previous < n)]
            merging[at] = False
            index(np.concatenate([previous, at]))
        kept = token[:n] >= 0
        counts = np.add.reduceat(kept, ends - sizes) if n else []
        packed, cuts = token[:n][kept].astype(np.int32).tobytes(), np.r_[0, np.cumsum(counts)] * 4
        return [packed[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed token ids of each text.  Special tokens in a text keep their own ids."""
        split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda t: [t]
        known = self._known
        if len(known) > KNOWN_WORDS:
            known.clear()
        known.update({s: np.int32(i).tobytes() for s, i in self.special.items()})
        words = [[w for k, part in enumerate(split(t or "")) for w in ([part] if k % 2 else split_words(part))]
                 if any(s in (t or "") for s in self.special) else split_words(t or "") for t in texts]
        new = list(set().union(*words).difference(known))
        known.update(zip(new, self.merge_words([w.encode() for w in new])))
        return [b"".join(map(known.__getitem__, each)) for each in words]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def text_blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of about ``size`` bytes of text, a row at least."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        most = (sizes[start - 1] if start else 0) + size
        end = max(start + 1, int(np.searchsorted(sizes, most, "right")))
        yield batch.slice(start, end - start)
        start = end


def encode(docs: DataFrame, vocabulary: ByteBpe, text: str = "text") -> DataFrame:
    """Add ``token_ids`` to every row: the tokens of its whole text, none for NULL and empty texts.

    All other columns stay; one named ``token_ids`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("token_ids")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # the size of a vocabulary file

    def run(batches):
        for batch in batches:
            for part in text_blocks(batch, text):
                ids = shared.value.encode(part.column(text).to_pylist())
                ends = np.r_[0, np.cumsum([len(x) // 4 for x in ids])].astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, values)],
                                                 names=[*part.schema.names, "token_ids"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, vocabulary: ByteBpe, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Replace column ``ids`` by the text ``out`` that its tokens spell; NULL gives an empty text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def spell(column):
        return column.map(lambda x: shared.value.decode([] if x is None else x.tolist()))

    return encoded.withColumn(out, spell(F.col(ids))).drop(*([ids] if ids != out else []))


def default_vocabulary() -> ByteBpe:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_digests(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Token count and digests of the token ids and of the text decoded from them, for each doc_id."""
    counted = encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "token_ids")
    return decode(counted, vocabulary).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token counts and digests of both."""
    vocabulary = default_vocabulary()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(encode(docs, vocabulary).drop("text"), vocabulary)
