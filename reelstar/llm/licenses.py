"""License scans: an exact set-similarity join between blocks of text and license templates.

A template is found in a block when the block holds a given share of the template's distinct words.
Words are ordered by how many documents hold them, rarest first.  A block that reaches the share
must hold one of a template's first few words in that order (its prefix), so only words in prefixes
are joined; too short blocks are left out, and so are pairs whose words after the shared one can't
make up the share.  What remains is counted word by word.  Phrase templates must also stand in the
text word for word.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.text import literal_table, read_table, row_key

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words that show a license.  A ``phrase`` must stand in a text as written, word after word.

    Licenses share most of their words.  So a block must hold all words of ``needs``, which tell this one
    from others, and none of ``never``, which name another one.
    """

    label: str
    text: str
    phrase: bool = False
    needs: tuple[str, ...] = ()
    never: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return [w for w in re.split(NOT_WORDS, self.text.lower()) if w]


PHRASES = (
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
)
OTHER_GNU = ("lesser", "library", "affero")
TEMPLATES = (
    *PHRASES,
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the software without restriction"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the license", needs=("apache", "2")),
    Template("gpl-3", "licensed under the GNU General Public License, version 3", needs=("gnu", "general", "3"), never=OTHER_GNU),
    Template("lgpl", "GNU Lesser General Public License as published by the Free Software Foundation", needs=("gnu", "lesser")),
    Template("agpl", "GNU Affero General Public License as published by the Free Software Foundation", needs=("gnu", "affero")),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License as published by the Free Software Foundation", needs=("gnu", "general"), never=OTHER_GNU),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("mpl-2", "This source code form is subject to the terms of the Mozilla Public License, v. 2.0", needs=("mozilla", "2")),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike license", needs=("sharealike",), never=("noncommercial",)),
)
#: Least share of a template's distinct words that a block must hold.
CONTAINMENT = 0.8


def _text_words(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows with __words, the lower-case words of their texts."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_WORDS), "")
    return docs.select(*row_key(key, text), words.alias("__words"))


def template_index(docs: DataFrame, templates: tuple[Template, ...], containment: float, key: str, text: str) -> list[dict]:
    """A row for each prefix word of each template, with the template's words from rare to frequent."""
    vocabulary = sorted({w for t in templates for w in t.words})
    found = F.explode(F.array_intersect("__words", F.lit(vocabulary)))
    counts = _text_words(docs, key, text).select(found.alias("word")).groupBy("word").count()
    frequency = {row["word"]: row["count"] for row in counts.collect()}  # at most the templates' words
    rows = []
    for number, template in enumerate(templates):
        words = sorted(set(template.words), key=lambda w: (frequency.get(w, 0), w))
        need = len(words) if template.phrase else math.ceil(containment * len(words) - 1e-9)
        stride = 1 << (len(template.words) - 1).bit_length()
        rows += [{"word": word, "rank": rank, "template": number, "label": template.label, "need": need, "stride": stride,
                  "words": words, "phrase": template.words if template.phrase else [], "needs": template.needs, "never": template.never}
                 for rank, word in enumerate(words[:len(words) - need + 1])]
    return rows


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, containment: float = CONTAINMENT,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses`` to every row.

    ``licenses`` has an entry for each block and template that match: label, phrase (whether it is a
    phrase template), containment, places (starts of a phrase, in words from 0; for other templates
    the start of the block).  Blocks of a template are windows twice as long as the template rounded
    up to a power of two, and start at every such power: each stretch as long as the template lies
    whole in one.  NULL and empty texts have no words and no entries; repeated rows get equal ones.
    """
    schema = ("word string, rank int, template int, label string, need int, stride int, words array<string>, phrase array<string>, "
              "needs array<string>, never array<string>")
    rows = template_index(docs, templates, containment, key, text)
    index = literal_table(docs.sparkSession, rows, schema)
    prefix = F.lit(sorted({row["word"] for row in rows}))
    hits = (
        _text_words(docs, key, text)
        .where(F.arrays_overlap("__words", prefix))
        .select("*", F.posexplode_outer("__words").alias("at", "word"))
        .join(F.broadcast(index), "word")  # a few words a template
        .withColumn("block", F.explode(F.expr("array(at div stride, at div stride - 1)"))).where("block >= 0")
        .withColumn("start", F.expr("int(block * stride)"))
        .where("least(2 * stride, size(__words) - start) >= need")
        .withColumn("inside", F.expr("slice(__words, start + 1, 2 * stride)"))
        .withColumn("held", F.expr("array_intersect(words, inside)"))
        # The shared word is the first of its pair only if no rarer word of the template is held.
        .where("held[0] = word and size(words) - rank >= need and size(held) >= need")
        .where("size(array_except(needs, inside)) = 0 and not arrays_overlap(never, inside)")
    )
    places = F.expr("""if(size(phrase) = 0, array(start), filter(
        sequence(start, least(start + stride, size(__words)) - 1), p -> slice(__words, p + 1, size(phrase)) = phrase))""")
    found = hits.withColumn("places", places).where("size(places) > 0").select(
        "__row", "__row2", F.struct("start", "template", "label", (F.size("phrase") > 0).alias("phrase"),
                                    (F.size("held") / F.size("words")).alias("containment"), "places").alias("match"))
    grouped = found.groupBy("__row", "__row2").agg(F.sort_array(F.collect_set("match")).alias("licenses"))
    count = F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), NOT_WORDS), ""))
    keyed = docs.drop("licenses").select("*", *row_key(key, text)).withColumn("n_words", count.cast("long"))
    return keyed.join(grouped, ["__row", "__row2"], "left").drop("__row", "__row2").withColumn(
        "licenses", F.coalesce("licenses", F.array().cast(grouped.schema["licenses"].dataType)))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document: places of the known phrases, and labels by phrase and by template."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    phrases = F.filter("licenses", lambda x: x["phrase"])
    places = F.flatten(F.transform(phrases, lambda x: x["places"]))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda x: x["label"]))), ",")
    best = F.array_max(F.transform("licenses", lambda x: x["containment"]))
    return find_licenses(docs).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"), labels(phrases).alias("base_labels"), labels("licenses").alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"))
