"""Token counts, alignment and phrases against brute force, on small rows made up for these tests."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelstar.llm import token_cache
from reelstar.session import run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " \n\t ", "a", "Hello, world! It's <|endoftext|> here.", "été 中文 🙂 ▁ </s> <0x41>", "x" * 5000, "word " * 3000, "a", "a", None,
       "  two  spaces  ", "Tab\there\r\nand\x00nul   nbsp　", "the end. The END; the end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 9 else None, t, "extra", "clash") for i, t in enumerate(ODD)] + [(3, "a", "extra", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, digest string").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("few", [0, 100])
def test_token_counts_equal_the_library_and_are_counted_once(spark, docs, monkeypatch, name, few):
    monkeypatch.setattr(token_cache, "BROADCAST_DIGESTS", few)
    path = os.path.join(FOLDER, name)
    if name.endswith(".json"):
        library = Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    else:
        count = lambda text: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))
    folder, tokenizer = run_dir(spark, "counts"), token_cache.TokenizerFile(path)
    found = Counter((r["doc_id"], r["text"], r["n_tokens"]) for r in token_cache.count_tokens(docs, folder, tokenizer).collect())
    assert found == Counter((r["doc_id"], r["text"], count(r["text"] or "")) for r in docs.collect())
    entries = lambda: spark.read.parquet(folder).count()
    assert entries() == len({t or "" for t in ODD})
    more = docs.unionByName(docs.limit(1).selectExpr("doc_id", "'new text' as text", "n_tokens", "digest"))
    token_cache.update_counts(more, folder, tokenizer)
    assert entries() == len({t or "" for t in ODD}) + 1  # only the new text was encoded
    other = token_cache.TokenizerFile(os.path.join(FOLDER, "piece_bpe_32k.model" if name.endswith("json") else "byte_bpe_50k.json"))
    token_cache.update_counts(docs.limit(0), folder, other)
    assert token_cache.stored_counts(spark, folder, other).count() == 0  # counts of another tokenizer don't serve
