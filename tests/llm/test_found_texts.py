"""License labels, similar fingerprints and captures, on rows made up for these tests."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from reelstar.llm import licenses, spotsigs
from reelstar.llm.url_filters import filter_urls


def test_licenses_are_told_apart(spark):
    texts = {"Licensed under the GNU General Public License, version 2": set(), "licensed under the GNU General Public License, version 3.": {"gpl-3"},
             "licensed under the GNU Lesser General Public License, version 3": set(), "licensed under a Creative Commons Attribution license": set(),
             "licensed under a Creative Commons Attribution-ShareAlike license": {"cc-by-sa"},
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": {"lgpl"},
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
             "as published by the Free Software Foundation": {"gpl"}}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["text"]: {m["label"] for m in r["licenses"]} for r in licenses.find_licenses(docs).collect()}
    assert found == texts


def test_similar_fingerprints_equal_all_pairs(spark):
    chance = random.Random(6)
    base = [sorted(chance.sample(range(400), chance.choice([1, 4, 10, 40]))) for _ in range(40)]
    near = [sorted({*chance.sample(x, len(x) - len(x) // 8), *chance.sample(range(400), 1)}) for x in base for _ in range(4)]
    prints = spark.createDataFrame([(x,) for x in [*base, *near, base[0], None]], "signatures array<bigint>")
    for least in (0.5, 0.8):
        found = {frozenset((tuple(r["a"]), tuple(r["b"]))) for r in spotsigs.similar_fingerprints(prints, least).collect()}
        want = {frozenset((a, b)) for a, b in combinations({tuple(x) for x in base + near}, 2) if len({*a} & {*b}) >= least * len({*a, *b})}
        assert want and found == want
    ones = spark.range(1).select(F.sequence(F.lit(1), F.lit(100)).alias("a"), F.sequence(F.lit(100), F.lit(199)).alias("b"))
    assert ones.select(spotsigs.likeness(F.col("a"), F.col("b"))).first()[0] == 1 / 199


def test_every_capture_keeps_its_row(spark):
    captures = spark.createDataFrame([(1, f"http://one.example/{path}", None) for path in "abba"], "page_id long, url string, fetched_at date")
    events = spark.createDataFrame([], "domain string, list string, listed boolean, changed_at date")
    assert sorted(r["url"][-1] for r in filter_urls(captures, events).collect()) == ["a", "a", "b", "b"]
