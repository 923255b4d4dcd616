"""Token counts from a cache, so that each distinct text is encoded once per tokenizer.

The cache is a folder of Parquet files with one row per text digest, in one part per tokenizer version.
A run joins the digests of its texts to the stored counts, encodes only the texts that the cache lacks,
each once, and appends their counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.bpe import ByteBpe, text_blocks
from reelstar.llm.text import read_table
from reelstar.session import run_dir, ship_package

#: Up to so many missing digests (32 bytes each) are sent to every executor.
BROADCAST_DIGESTS = 100_000
#: Documents with more tokens than this don't fit one training sequence.
SEQUENCE_TOKENS = 512

_ENTRY = "digest binary, n_tokens long"


class TokenizerFile:
    """A tokenizer file (.json of tokenizers, .model of sentencepiece) that can be sent to executors."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.pieces = path.endswith(".model")

    @property
    def version(self) -> str:
        """Digest of the file and of the library's version: either may change counts."""
        library = f"sentencepiece {sentencepiece.__version__}" if self.pieces else f"tokenizers {tokenizers.__version__}"
        return hashlib.sha256(library.encode() + b"\n" + self.content).hexdigest()

    def counter(self) -> Callable[[list[str]], list[int]]:
        """A function that counts the tokens of texts, without added begin, end or special tokens."""
        return _counter(self.content, self.pieces)


@cache
def _counter(content: bytes, pieces: bool) -> Callable[[list[str]], list[int]]:
    if pieces:
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(model.encode(text)) for text in texts]
    spec = json.loads(content)
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if not spec["normalizer"] and plain.items() <= (spec["pre_tokenizer"] or {}).items() and spec["model"]["type"] == "BPE":
        vocabulary = ByteBpe.from_spec(spec)  # gives the same tokens in half the time
        return lambda texts: [len(ids) // 4 for ids in vocabulary.encode(texts)]
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def plain_text(text: Column) -> Column:
    """A NULL text counts as an empty one."""
    return F.coalesce(text, F.lit(""))


def _digest(text: str, normalise: Callable[[Column], Column]) -> Column:
    return F.unhex(F.sha2(normalise(F.col(text)), 256))


def _part(folder: str, tokenizer: TokenizerFile) -> str:
    return f"{folder}/tokenizer={tokenizer.version}"


def stored_counts(spark: SparkSession, folder: str, tokenizer: TokenizerFile) -> DataFrame:
    """The cached counts (digest, n_tokens) of one tokenizer version."""
    # Two runs at once may have stored the same text.
    return spark.read.schema(_ENTRY).parquet(_part(folder, tokenizer)).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def update_counts(texts: DataFrame, folder: str, tokenizer: TokenizerFile, text: str = "text",
                  normalise: Callable[[Column], Column] = plain_text) -> None:
    """Encode each distinct text that the cache in ``folder`` lacks, once, and append its count.

    ``folder`` is shared by all executors and is made if it doesn't exist.  Few missing texts are picked
    where they are read; of many, each task first drops its own repeats, so a text that a third of all
    rows hold moves once per task.  A run that stops half way appends nothing.
    """
    spark = texts.sparkSession
    ship_package(spark)
    keyed = texts.select(_digest(text, normalise).alias("digest"), normalise(F.col(text)).alias("text"))
    spark.range(0).select(F.lit(b"").alias("digest"), F.col("id").alias("n_tokens")).write.mode("append").parquet(
        _part(folder, tokenizer))  # a new cache can be read
    known = stored_counts(spark, folder, tokenizer)
    lacking = run_dir(spark, "missing-texts")
    keyed.select("digest").distinct().join(known, "digest", "left_anti").write.parquet(lacking)
    missing = spark.read.parquet(lacking)
    one_each = lambda rows: rows.groupBy("digest").agg(F.any_value("text").alias("text"))
    if missing.count() <= BROADCAST_DIGESTS:
        new = one_each(keyed.join(F.broadcast(missing), "digest", "left_semi"))
    else:
        new = one_each(keyed).join(missing, "digest", "left_semi")
    counted = new.mapInArrow(_count_with(spark.sparkContext.broadcast(tokenizer)), _ENTRY)  # the size of a vocabulary file
    counted.write.mode("append").parquet(_part(folder, tokenizer))


def _count_with(tokenizer) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]):
        count = tokenizer.value.counter()
        for batch in batches:
            for part in text_blocks(batch, "text"):
                numbers = pa.array(count(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("digest"), numbers], names=["digest", "n_tokens"])

    return run


def count_tokens(texts: DataFrame, folder: str, tokenizer: TokenizerFile, text: str = "text",
                 normalise: Callable[[Column], Column] = plain_text) -> DataFrame:
    """Add ``n_tokens``, the length of each row's whole text in tokens, by way of the cache in ``folder``.

    NULL and empty texts have 0 tokens.  Repeated rows each get their count; all other columns stay, and
    one named ``n_tokens`` is replaced.  ``normalise`` may give texts one form that surely have the same
    tokens, such as lower case for a tokenizer that ignores case; use one such function per cache.
    """
    update_counts(texts, folder, tokenizer, text, normalise)
    counts = stored_counts(texts.sparkSession, folder, tokenizer).select(F.col("digest").alias("__digest"), F.col("n_tokens").alias("__n"))
    keyed = texts.withColumn("__digest", _digest(text, normalise))
    return keyed.join(counts, "__digest", "left").withColumn("n_tokens", F.col("__n")).drop("__digest", "__n")


def default_tokenizer() -> TokenizerFile:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds one training sequence."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.octet_length(plain_text(F.col("text"))).cast("long").alias("n_bytes"))
    return count_tokens(docs, run_dir(spark, "token-counts"), default_tokenizer()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))
