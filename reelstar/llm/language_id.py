"""Language identification with error-correcting output codes.

Each language gets a codeword of bits.  One linear classifier on hashed character n-grams predicts
each bit; decoding weighs every bit by the loss of its margin and takes the language whose codeword
costs least, so a few wrong bits are outvoted.  A text whose second-best codeword costs nearly as
little is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.text import read_table
from reelstar.session import ship_package

FEATURE_BITS = 12
#: Labelled documents that train the classifiers, per language; chosen by hash.
ROWS_PER_LANGUAGE = 400
UNKNOWN = "und"
#: Share of the best language below which a prediction is ambiguous.
CLEAR = 0.6
_RIDGE = 0.01

# Lower case for ASCII letters, a blank for all other ASCII, and the bytes of other letters as they are.
_FOLD = np.array([ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)] + [*range(128, 256)], np.uint32)


def ngram_features(text: str) -> np.ndarray:
    """Hashed counts of the three-byte windows of a whole text, square-rooted and of unit length."""
    codes = _FOLD[np.frombuffer(f" {text} ".encode(), np.uint8)]
    windows = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
    hashed = windows * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS)
    counts = np.sqrt(np.bincount(hashed, minlength=1 << FEATURE_BITS)).astype(np.float32)
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages: every split in two for up to five, else random ones."""
    if n < 2:
        return np.ones((n, 0), np.float32)
    if n <= 5:
        splits = [[1 if i == 0 or s >> (i - 1) & 1 else -1 for i in range(n)] for s in range(2 ** (n - 1) - 1)]
        return np.array(splits, np.float32).reshape(-1, n).T
    random = np.random.default_rng(0)
    bits = 10 * int(np.ceil(np.log2(n)))
    tries = (random.choice(np.array([-1, 1], np.float32), (n, bits)) for _ in range(200))
    return max(tries, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(n)))  # the farthest apart


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, their codewords, and weights and biases of the bit classifiers."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        known = [t is not None and bool(self.languages) and any(map(str.isalpha, t)) for t in texts]
        out = pd.DataFrame({"language": UNKNOWN, "score": 0.0, "ambiguous": True}, index=range(len(texts)))
        rows = np.flatnonzero(known)
        for part in np.array_split(rows, len(rows) // 256 + 1):
            if not len(part):
                continue
            features = np.stack([ngram_features(texts[i]) for i in part])
            margins = features @ self.weights[:-1] + self.weights[-1]
            loss = np.logaddexp(0, -4 * margins[:, None, :] * self.codes[None]).sum(2)
            share = np.exp(loss.min(1, keepdims=True) - loss)
            share /= share.sum(1, keepdims=True)
            out.loc[part, "language"] = [self.languages[i] for i in share.argmax(1)]
            out.loc[part, "score"] = share.max(1).astype(float)
            out.loc[part, "ambiguous"] = share.max(1) < CLEAR
        return out


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                  rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages of ``labelled``; rows with a NULL text, key or language teach nothing.

    At most ``rows_per_language`` texts of each language are used: the first by hash of each of so
    many hash classes.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    mixed = F.xxhash64("key")
    chosen = rows.groupBy("language", F.pmod(mixed, F.lit(rows_per_language))).agg(F.min_by("key", mixed).alias("key"))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: ngram_features(t).tobytes())

    sample = (rows.join(F.broadcast(chosen.select("key", "language")), ["key", "language"])  # rows_per_language keys a language
              .dropDuplicates(["key", "language"]).select("key", "language", features("text").alias("f")).collect())
    sample.sort(key=lambda row: (row["language"], row["key"]))
    languages = sorted({row["language"] for row in sample})
    codes = codewords(len(languages))
    if not sample:
        return LanguageModel([], codes, np.zeros((1 + (1 << FEATURE_BITS), 0), np.float32))
    x = np.stack([np.frombuffer(row["f"], np.float32) for row in sample])
    x = np.c_[x, np.ones(len(x), np.float32)]
    y = codes[[languages.index(row["language"]) for row in sample]]
    weights = x.T @ np.linalg.solve(x @ x.T + _RIDGE * len(x) * np.eye(len(x), dtype=np.float32), y)
    return LanguageModel(languages, codes, weights.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row, from its whole text alone.

    A text that is NULL or has no letter is ``und``, with score 0.  Same-named columns are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: features times bits

    @F.pandas_udf("language string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts.tolist())

    return docs.withColumn("__p", predict(text)).withColumns(
        {"lang_pred": F.col("__p.language"), "score": F.col("__p.score"), "ambiguous": F.col("__p.ambiguous")}).drop("__p")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = fit_languages(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "text", "held_out"), model).drop("text")
