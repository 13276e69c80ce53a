"""Licences in texts, by the Dice coefficient of word pairs with licence texts, headers and short notices."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from math import ceil
from pathlib import Path
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
# Headers and short notices by which works state their licence; whole licences are in licence_texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    *((f"CC-{code}-4.0", notice.format(name)) for notice in (
        "This work is licensed under a Creative Commons {} 4.0 International License.", "Creative Commons {} 4.0 International Public License") for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]
# What the Affero licence adds to the text of the GPL, version 3.
_REMOTE = """Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all
users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some
standard or customary means of facilitating copying of software."""
ANCHORS = 300  # word pairs, at least, by which windows are lined up with a template that has so many


def licence_templates() -> list[tuple[str, str]]:
    """Name and text of all whole licences, headers and short notices."""
    whole = {path.stem: path.read_text(encoding="utf-8") for path in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))}
    before, section, after = whole["GPL-3.0"].partition("  13. ")
    return [*NOTICES, *whole.items(), ("AGPL-3.0", f"{before}{section}{_REMOTE}\n{after}")]


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Neighbouring words, joined by a space."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def _templates(notices: list[tuple[str, str]], least: float) -> tuple[Column, Column]:
    """The templates as an array of structs, and pairs of which every similar window holds one.

    A window that reaches ``least`` shares at least ``least / (2 - least)`` of a template's pairs,
    so it can't lack more of them than the rest. That many and one more are always among the
    ``anchors``, which stand at their places in the template with gaps between them.
    """
    known, hints = {}, set()
    for licence, notice in notices:
        words = re.findall(r"[^\W_]+", notice.lower())
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        times = Counter(pairs)
        need = ceil(len(times) * least / (2 - least) - 1e-9)
        spare = len(times) - need + 1
        hints.update(sorted(times, key=lambda p: (p not in hints, -len(p), p))[:spare])
        anchors = set(sorted(times, key=lambda p: (times[p], crc32(p.encode())))[: max(spare, ANCHORS)])
        placed = [p if p in anchors and p not in pairs[:i] else "" for i, p in enumerate(pairs)]
        known[licence, tuple(pairs)] = F.struct(
            F.lit(licence).alias("licence"), F.lit(len(pairs)).alias("length"), F.lit(need).alias("need"),
            F.split(F.lit(",".join(sorted(times))), ",").alias("pairs"), F.split(F.lit(",".join(placed)), ",").alias("anchors"))
    return F.array(*known.values()), F.split(F.lit(",".join(sorted(hints))), ",")


def scan_licences(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """``docs`` with ``licences``: ``array<struct<licence, line, dice>>``, one for each licence stated, in order of position.

    Texts are compared as lower-cased words without punctuation, across line breaks. A window has
    as many words as the template and puts one of its word pairs where the template has it;
    ``dice`` is twice the shared distinct word pairs over the pairs of both. Where several
    templates fit the same words, the one that shares most pairs counts, then the higher
    ``dice``, then the first by name. ``line`` is where the shared words begin, from 1. Null texts
    and texts of fewer than two words have no licence.
    """
    templates, hints = _templates(licence_templates() if notices is None else notices, least)

    def fitting(pairs: Column, t: Column) -> Column:
        """Windows of a text that are similar enough to a template."""
        places = F.transform(pairs, lambda p, i: _named(F.array_position(t.anchors, p).cast("int"), lambda at: F.when(at > 0, i - at + 1)))

        def judged(start: Column) -> Column:
            window = F.slice(pairs, F.greatest(start, F.lit(0)) + 1, t.length + F.least(start, F.lit(0)))
            return _named(window, lambda w: _named(F.array_intersect(w, t.pairs), lambda both: F.struct(
                (-F.size(both)).alias("order"), (-2 * F.size(both) / (F.size(F.array_distinct(w)) + F.size(t.pairs))).alias("unlike"), t.licence.alias("licence"),
                (F.greatest(start, F.lit(0)) + F.array_position(w, F.get(both, F.lit(0))).cast("int") - 1).alias("start"),
                (F.greatest(start, F.lit(0)) + F.size(w)).alias("end"), t.pairs.alias("pairs"))))

        starts = F.array_distinct(F.filter(places, lambda s: s.isNotNull()))
        return F.filter(F.transform(starts, judged), lambda m: -m.unlike >= least)

    def chosen(pairs: Column) -> Column:
        possible = F.filter(templates, lambda t: (F.size(pairs) >= t.need) & (F.size(F.array_intersect(pairs, t.pairs)) >= t.need))
        found = F.array_sort(F.flatten(F.transform(possible, lambda t: fitting(pairs, t))))

        def same(m: Column, k: Column) -> Column:
            """Whether the better window ``k`` covers ``m`` and knows most of its pairs there."""
            from_, to = F.greatest(m.start, k.start), F.least(m.end, k.end)
            shared = F.size(F.array_intersect(F.slice(pairs, from_ + 1, F.greatest(to - from_, F.lit(0))), k.pairs))
            return F.when(from_ < to, 2 * shared > F.least(m.end - m.start, -m.order)).otherwise(False)

        none = F.slice(found, 1, 0)
        return F.aggregate(found, none, lambda kept, m: F.when(F.exists(kept, lambda k: same(m, k)), kept).otherwise(F.array_append(kept, m)))

    def listed(found: Column) -> Column:
        """With lines for words."""
        lines = F.flatten(F.transform(F.split("text", r"\r?\n"), lambda line, i: F.array_repeat(i + 1, F.size(_words(line)))))
        return _named(lines, lambda at: F.transform(F.array_sort(F.transform(found, lambda m: F.struct(m.start, m.licence, m.unlike))), lambda m: F.struct(
            m.licence.alias("licence"), F.get(at, m.start).alias("line"), (-m.unlike).alias("dice"))))

    none = F.array().cast("array<struct<licence:string,line:int,dice:double>>")
    found = _named(_named(_words(F.col("text")), _pairs), lambda pairs: F.when(F.arrays_overlap(pairs, hints), _named(
        chosen(pairs), lambda found: F.when(F.size(found) > 0, listed(found)))))
    return docs.withColumn("licences", F.coalesce(found, none))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences stated in all documents: ``doc_id``, their number, the licences, and each with line and score."""
    found = scan_licences(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.size("licences").alias("n_notices"), F.array_sort(F.array_distinct("licences.licence")).alias("names"), "licences")
