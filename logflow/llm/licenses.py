"""License scans: an exact set-similarity join of text blocks with license templates."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.words import BETWEEN_WORDS, keyed, split_words, word_blocks

# Opening sentences of common license notices, by the label they stand for.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files",
    "apache": "you may not use this file except in compliance with the License. "
              "You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the "
           "terms of the GNU General Public License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met",
    "lgpl": "This library is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU Lesser General Public License",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU Affero General Public License",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose "
           "with or without fee is hereby granted",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or "
           "neighboring rights to this work",
    "cc-by": "This work is licensed under a Creative Commons Attribution International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial International License",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives International License",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons "
                   "Attribution-NonCommercial-ShareAlike International License",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons "
                   "Attribution-NonCommercial-NoDerivatives International License",
}
# The words that tell a notice from a more general one, which it otherwise repeats.
MARKS = {
    "lgpl": {"lesser"},
    "agpl": {"affero"},
    "cc-by-sa": {"sharealike"},
    "cc-by-nc": {"noncommercial"},
    "cc-by-nd": {"noderivatives"},
    "cc-by-nc-sa": {"noncommercial", "sharealike"},
    "cc-by-nc-nd": {"noncommercial", "noderivatives"},
}
GENERAL = {"lgpl": ["gpl"], "agpl": ["gpl"], "cc-by-sa": ["cc-by"], "cc-by-nc": ["cc-by"], "cc-by-nd": ["cc-by"],
           "cc-by-nc-sa": ["cc-by", "cc-by-nc", "cc-by-sa"], "cc-by-nc-nd": ["cc-by", "cc-by-nc", "cc-by-nd"]}
# Short phrases that name a license; they count only where their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BLOCK_WORDS = 64


def _split(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


def template_matches(docs: DataFrame, templates: list[tuple[str, str, float]],
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every (text block, template) pair whose containment reaches the template's threshold.

    ``templates`` holds ``(name, text, threshold)``; containment is the share of the
    template's distinct words that the block has. A block is :data:`BLOCK_WORDS` words
    and as many again behind them, so any passage up to that length lies in one.
    Returns ``(id, text_hash, start, words, template, containment)``.

    The words of the templates are ordered by how often the whole corpus uses them,
    rarest first. A pair that reaches an overlap of m must share one of the first
    ``size - m + 1`` words of either side (prefix filter); the places of that first
    shared word bound the overlap that is still possible (positional filter), and a
    block with fewer than m template words is out (length filter). Only then are the two
    sets intersected. The template side is a constant of the program, so it is broadcast.

    Null and empty texts match nothing; repeated rows repeat their matches.
    """
    sets = {name: sorted(set(_split(text))) for name, text, _ in templates}
    need = {name: max(1, math.ceil(share * len(sets[name]) - 1e-9)) for name, _, share in templates}
    vocabulary = sorted(set().union(*sets.values()))
    rows = keyed(docs, id_col, text_col)
    # At most one count for each template word comes back.
    counts = dict(rows.select(F.explode(split_words(F.col("text"))).alias("word"))
                  .where(F.col("word").isin(vocabulary)).groupBy("word").count().collect())
    ranked = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(ranked)}

    index = []
    for name, words in sets.items():
        ordered = sorted(words, key=rank.__getitem__)
        for i, word in enumerate(ordered[:len(ordered) - need[name] + 1]):
            index.append(F.struct(F.lit(name).alias("template"), F.lit(word).alias("token"),
                                  F.lit(i).alias("i"), F.lit(need[name]).alias("need"),
                                  F.array(*map(F.lit, ordered)).alias("wanted")))
    index_rows = docs.sparkSession.range(1).select(F.inline(F.array(*index)))

    # array_intersect keeps the order of its first argument: rarest word first.
    blocks = word_blocks(rows, BLOCK_WORDS, 0, BLOCK_WORDS) \
        .withColumn("tokens", F.array_intersect(F.array(*map(F.lit, ranked)), F.col("words"))) \
        .where(F.size("tokens") >= min(need.values()))
    prefix = F.slice("tokens", 1, F.size("tokens") - min(need.values()) + 1)
    pairs = blocks.select("*", F.posexplode(prefix).alias("j", "token")) \
        .join(F.broadcast(index_rows), "token") \
        .where(F.size("tokens") >= F.col("need")) \
        .where(F.least(F.size("wanted") - F.col("i"), F.size("tokens") - F.col("j")) >= F.col("need")) \
        .withColumn("shared", F.array_intersect("tokens", "wanted"))
    return pairs.where((F.size("shared") >= F.col("need")) & (F.col("shared")[0] == F.col("token"))) \
        .select("id", "text_hash", "start", "words", "template",
                (F.size("shared") / F.size("wanted")).alias("containment"))


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES,
                  phrases: Mapping[str, str] = PHRASES, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The license evidence of each document that has any.

    A notice counts where a block contains ``threshold`` of its words and all of its :data:`MARKS`.
    Of notices in the same or the next block, one that is more general than another does not count,
    so a notice of the Affero license is not one of the GPL too. A phrase must be
    contained in full, and then stand in a row; ``places`` lists ``(place, label)`` for each
    such spot, by its first word. Returns ``(id, text_hash, places, labels, score)``, one row
    per distinct id and text; ``score`` is the best containment.
    """
    templates = [(f"notice:{label}", text, threshold) for label, text in notices.items()]
    templates += [(f"phrase:{text}", text, 1.0) for text in phrases]
    found = template_matches(docs, templates, id_col, text_col)

    name, label = F.lit(None).cast("array<string>"), F.substring_index("template", ":", -1)
    for phrase, own in phrases.items():
        is_own = F.col("template") == f"phrase:{phrase}"
        name = F.when(is_own, F.array(*map(F.lit, _split(phrase)))).otherwise(name)
        label = F.when(is_own, F.lit(own)).otherwise(label)
    found = found.withColumn("phrase", name).withColumn("label", label)
    for marked, words in MARKS.items():
        lacks = F.size(F.array_except(F.array(*map(F.lit, sorted(words))), "words")) > 0
        found = found.where(~((F.col("template") == f"notice:{marked}") & lacks))
    # A block owns the places of its first words; the words behind them belong to the next.
    owned = F.sequence(F.lit(0), F.least(F.size("words"), F.lit(BLOCK_WORDS)) - 1)
    here = F.filter(owned, lambda i: F.slice("words", i + 1, F.size("phrase")) == F.col("phrase"))
    places = F.when(F.col("phrase").isNotNull(), F.transform(
        here, lambda i: F.struct((F.col("start") + i).alias("place"), F.col("label").alias("label"))))
    found = found.withColumn("places", places) \
        .where(F.col("phrase").isNull() | (F.size("places") > 0))
    seen = found.groupBy("id", "text_hash").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"),
        F.collect_set(F.when(F.col("phrase").isNull(), F.struct("start", "label"))).alias("notices"),
        F.max("containment").alias("score"))
    narrower = [f"{special}>{general}" for special, generals in GENERAL.items() for general in generals]
    kept = F.filter("notices", lambda n: ~F.exists("notices", lambda m: (
        (m["start"] - n["start"]).isin(0, BLOCK_WORDS) & F.concat_ws(">", m["label"], n["label"]).isin(narrower))))
    labels = F.concat(F.transform(kept, lambda n: n["label"]), F.transform("places", lambda p: p["label"]))
    return seen.select("id", "text_hash", "places", F.array_sort(F.array_distinct(labels)).alias("labels"), "score")
