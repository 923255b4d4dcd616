"""Phrase mining against a plain count, on small texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from reelstar.llm import phrases
from reelstar.session import run_dir


def plain_phrases(rows, most):
    places, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            places[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, count in places.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= 10}
        covered = {part for p, a in frequent.items() if len(p) > 2 for part in (p[:2], p[1:]) if 2 * a >= count[part]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return found


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(3)
    words = ["new", "york", "city", "New", "é", "中文", "a\x00b", "over", "and", "is"] + [f"w{i}" for i in range(40)]
    texts = []
    for i in range(300):
        text = " ".join(chance.choices(words, weights=[9] * 10 + [1] * 40, k=chance.choice([0, 1, 2, 30, 60])))
        texts.append((["en", "fr", None, "und", ""][i % 5], re.sub(" (?=and|is)", chance.choice([", ", "\n", "\t ", " . ", " "]), text)))
    return texts + [("en", None), (None, None), ("de", "once only"), ("en", "over and over and over " * 400)] + [("en", "the same old row")] * 60


@pytest.mark.parametrize("sample", [0.0, 0.2, 1.0])
def test_phrases_are_exact_whatever_the_sample_holds(spark, rows, monkeypatch, sample):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 1_000)
    docs = spark.createDataFrame([(lang, text, "clash", "clash") for lang, text in rows], "lang string, text string, n string, phrase string").repartition(5)
    counts = phrases.count_phrases(docs, run_dir(spark, "phrases"), sample=sample)
    for most in (2000, 7):
        got = phrases.strongest_phrases(phrases.score_phrases(counts), most).collect()
        assert sorted(map(tuple, got)) == sorted(plain_phrases(rows, most))


def test_scores_of_very_frequent_phrases_are_exact(spark):
    a, left, right = 999_999_999_989, 10**12 + 39, 10**12 + 61
    counts = spark.createDataFrame([("en", 0, "", 10**14), ("en", 1, "x", left), ("en", 1, "y", right), ("en", 2, "x y", a)],
                                   "lang string, size int, phrase string, n long")
    assert phrases.score_phrases(counts).first()["score"] == 10**6 * a * a // (left * right)


def test_no_texts_no_phrases(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert phrases.strongest_phrases(phrases.score_phrases(phrases.count_phrases(none, run_dir(spark, "phrases")))).count() == 0
