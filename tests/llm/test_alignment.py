"""Tokenizer alignment against a plain comparison of all token pairs, on texts made up for these tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from reelstar.llm import alignment
from reelstar.llm.bpe import _byte_letters
from reelstar.session import run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "a", "a", "Hello, world! It's <|endoftext|> here.", "été 中文 🙂", "with ▁ inside", "</s> <0x41>", "x" * 3000, " two  spaces \n\n\t end "]


def plain_alignment(texts):
    first, second = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    first.encode_special_tokens = True
    letters = _byte_letters()
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    rows, held = [], Counter()
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in second.encode(text)] if text else []
        if b"".join(x for _, x in a) != f" {text}".encode() or b"".join(x for _, x in b) != f" {text}".encode():
            a = b = []
        spans = []
        for side in (a, b):
            end, out = 0, []
            for i, x in side:
                out.append((i, end, end + len(x)))
                end += len(x)
            spans.append(out)
        links = [(i, k) for i, s, e in spans[0] for k, t, f in spans[1] if s < f and t < e]
        held.update(set(links))
        shared, groups = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}), []
        for low, high in zip([0, *shared], shared):
            groups.append("|".join(",".join(str(i) for i, s, e in side if low < e <= high) for side in spans))
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    return [(n_a, n_b, groups, len(links), sum(held[x] == highest[x[0]] for x in links), sum(held[x] for x in links), digest)
            for n_a, n_b, groups, links, digest in rows]


def test_alignment_equals_all_pairs(spark, monkeypatch):
    chance = random.Random(4)
    words = ["tokenization", "Über", "straße", "don't", "1234567", "...", "naïve", "the", "of", "\n", "  ", "supercalifragilistic", "中"]
    texts = ODD + [" ".join(chance.choices(words, k=chance.choice([1, 5, 40]))) for _ in range(150)] + ["the of the"] * 30
    rows = [(None if i % 50 == 7 else i // 2, text, "clash", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, part int").repartition(4)
    want = Counter((row[0], *found) for row, found in zip(rows, plain_alignment(texts)))
    pair = alignment.TokenizerPair.from_folder(FOLDER)
    assert Counter(map(tuple, alignment.align_tokenizers(docs, run_dir(spark, "alignment"), pair).collect())) == want
    monkeypatch.setattr(alignment, "MERGED_RUNS", 1)  # many slices
    assert Counter(map(tuple, alignment.align_tokenizers(docs, run_dir(spark, "alignment"), pair).collect())) == want


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(none, run_dir(spark, "alignment"), alignment.TokenizerPair.from_folder(FOLDER)).count() == 0
