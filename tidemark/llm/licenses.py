"""Find license notices in texts by MinHash over overlapping windows, confirmed by shingle containment.

A notice may stand anywhere in a long text, so each text is cut into overlapping windows. A window that holds a notice
shares a known least part of its word pairs with the template; the number of MinHash bands is worked out from that part,
so that the two collide almost surely. A template found this way is confirmed at every place from which a run of the text
really contains enough of its word pairs. Templates of like length are searched together, each group with windows of its
own. Only windows with enough word pairs of any template are hashed, since no other can hold a notice.
Everything is DataFrame expressions; nothing is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.readers import read_table

# Customary notices, standard headers and opening passages by license.
_PASSAGES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "under the Apache License 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
    ),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "BSD": (
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "BSD-2-Clause": ("under the BSD 2-Clause License",),
    "BSD-3-Clause": (
        "under the BSD 3-Clause License",
        "may be used to endorse or promote products derived from this software without specific prior written permission",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "Zlib": (
        "under the zlib License",
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software",
    ),
    "BSL-1.0": ("under the Boost Software License, Version 1.0",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "under the Mozilla Public License 2.0",
    ),
    "EPL-1.0": ("under the terms of the Eclipse Public License v1.0",),
    "EPL-2.0": ("under the terms of the Eclipse Public License 2.0",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "CC0-1.0": (
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to",
    ),
}
_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def common_notices() -> dict[str, tuple[str, ...]]:
    """The notices of common licenses, by the license's SPDX identifier (``BSD`` where the notice leaves the variant open)."""
    notices = dict(_PASSAGES)
    for name, (kind, version) in _GNU.items():
        notices[name] = (
            f"under the GNU {kind} Public License, version {version}",
            f"under the GNU {kind} Public License v{version}",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
        )
    for terms, title in _CREATIVE_COMMONS.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            notices[f"CC-{terms}-{version}"] = (
                f"under CC {terms} {version}",
                f"under a Creative Commons {title} {version} {scope} License",
                f"creativecommons.org/licenses/{terms}/{version}",
            )
    return {name: (*texts, f"SPDX-License-Identifier: {name}") for name, texts in notices.items()}


def word_pairs(text: str) -> list[str]:
    """The distinct pairs of adjacent words of a template, case aside; words are runs of letters and digits."""
    words = re.findall(r"[^\W_]+", text.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:], strict=False)))


def run_length(pairs: int) -> int:
    """How many word pairs of a text a template of ``pairs`` word pairs may spread over: a quarter more than its own."""
    return math.ceil(1.25 * pairs)


_FOUND = "array<struct<place:int,containment:double,pairs:int,name:string>>"


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, Iterable[str]] | None = None, containment: float = 0.8, miss: float = 1e-4
) -> DataFrame:
    """``doc_id`` and ``licenses`` of every row of ``docs``: name, place and containment of every notice, by place.

    A notice stands at a word if that word and the next begin one of the notice's word pairs, and the run from there, a
    quarter longer than the notice, holds at least ``containment`` of them (words are runs of letters and digits, case
    aside). ``place`` counts words from 0. Of notices that overlap, going through the text, the one with more containment
    stays, then the longer one, then the earlier. ``miss`` bounds the chance that the bands overlook a place.

    ``notices`` gives each license's templates, by default those of :func:`common_notices`. They become part of the query,
    so they should be at most some hundreds of passages; one of a single word is ignored. A null or empty text has no
    notice; repeated rows are scanned alike. Columns but ``doc_id`` and ``text`` are ignored.
    """
    notices = common_notices() if notices is None else notices
    groups: dict[int, list[tuple[str, list[str]]]] = defaultdict(list)
    for name, texts in notices.items():
        for pairs in map(word_pairs, texts):
            if pairs:
                groups[len(pairs).bit_length()].append((name, pairs))
    if not groups:
        return docs.select("doc_id", F.expr("cast(array() as array<struct<name:string,place:int,containment:double>>)").alias("licenses"))

    searched = [_Group(members, containment, miss) for members in groups.values()]
    _hash_templates(docs.sparkSession, searched)
    every = _listed({p for group in searched for p in group.known})
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.transform("words", lambda w, i: F.xxhash64(F.concat_ws(" ", w, F.get("words", i + 1))))
    marks = F.expr(f"filter(transform(pairs, (p, i) -> if(p in ({every}), struct(i as place, p as pair), null)), m -> m is not null)")
    staged = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", words.alias("words"))
    staged = staged.select("doc_id", pairs.alias("pairs")).select("doc_id", "pairs", marks.alias("marks"))
    staged = staged.select("doc_id", "pairs", *(g.own_marks().alias(f"marks_{i}") for i, g in enumerate(searched)))
    staged = staged.select("doc_id", "pairs", *(g.windows(f"marks_{i}").alias(f"windows_{i}") for i, g in enumerate(searched)))
    places = F.array_sort(F.concat(*(g.places(f"windows_{i}") for i, g in enumerate(searched))))
    found = staged.select("doc_id", places.alias("places")).select("doc_id", _best("places").alias("found"))
    return found.select("doc_id", F.transform("found", lambda m: F.struct(m["name"].alias("name"), m["place"].alias("place"), m["containment"].alias("containment"))).alias("licenses"))


class _Group:
    """Templates whose numbers of word pairs lie within a factor of two, and the windows that look for them."""

    def __init__(self, members: list[tuple[str, list[str]]], containment: float, miss: float):
        self.members = members
        sizes = [len(pairs) for _, pairs in members]
        self.containment = containment
        self.stride = run_length(max(sizes))
        self.needed = min(math.ceil(containment * n - 1e-9) for n in sizes)
        alike = min(containment * n / (2 * self.stride + (1 - containment) * n) for n in sizes)
        self.bands = math.ceil(math.log(miss) / math.log(1 - alike)) if alike < 1 else 1
        self.templates: list[Row] = []

    @property
    def known(self) -> set[int]:
        """The hashes of all word pairs of the templates."""
        return {p for t in self.templates for p in t.pairs}

    def own_marks(self) -> Column:
        """Where the text has a word pair of these templates."""
        return F.expr(f"transform(filter(marks, m -> m.pair in ({_listed(self.known)})), m -> m.place)")

    def windows(self, marks: str) -> Column:
        """The windows in whose first half a notice may begin: enough marks follow within a notice's reach."""
        dense = F.filter(marks, lambda at, i: F.coalesce(F.get(marks, i + (self.needed - 1)) - at < self.stride, F.lit(False)))
        cells = F.array_distinct(F.transform(dense, lambda at: F.floor(at / self.stride).cast("int")))
        return F.transform(cells, lambda c: F.struct((c * self.stride).alias("start"), F.slice("pairs", c * self.stride + 1, 2 * self.stride).alias("pairs")))

    def places(self, windows: str) -> Column:
        """Every place where a template that shares a band with a window is contained."""
        rows = (
            f"named_struct('name', {_quoted(t.name)}, 'pairs', array({_listed(t.pairs)}), 'least', array({_listed(t.least)}), "
            f"'size', {len(t.pairs)}, 'run', {run_length(len(t.pairs))})"
            for t in self.templates
        )
        templates = F.expr(f"array({', '.join(rows)})")

        def shared(window: Column, t: Column, i: Column) -> Column:
            return F.size(F.array_intersect(F.slice(window["pairs"], i + 1, t["run"]), t["pairs"]))

        def of_template(window: Column, t: Column) -> Column:
            starts = F.filter(F.sequence(F.lit(0), F.least(F.lit(self.stride), F.size(window["pairs"])) - 1), lambda i: F.array_contains(t["pairs"], F.get(window["pairs"], i)))
            scored = F.transform(starts, lambda i: F.struct((window["start"] + i).alias("place"), (shared(window, t, i) / t["size"]).alias("containment"), t["size"].alias("pairs"), t["name"].alias("name")))
            return F.filter(scored, lambda m: m["containment"] >= self.containment)

        def of_window(w: Column) -> Column:
            near = F.filter(templates, lambda t: F.arrays_overlap(w["least"], t["least"]))
            return F.flatten(F.transform(near, lambda t: of_template(w, t)))

        signed = F.transform(windows, lambda w: F.struct(w["start"].alias("start"), w["pairs"].alias("pairs"), _least(w["pairs"], F.lit(self.bands)).alias("least")))
        return F.flatten(F.transform(signed, of_window)).cast(_FOUND)


def _least(pairs: Column, bands: Column) -> Column:
    """The least hash of the pairs in each band; hashes of different bands differ."""
    return F.transform(F.sequence(F.lit(1), bands), lambda band: F.array_min(F.transform(pairs, lambda p: F.xxhash64(p, band))))


def _hash_templates(spark: SparkSession, groups: list[_Group]) -> None:
    """Give every group its templates, hashed by the functions that hash the texts."""
    members = [(i, group.bands, name, pairs) for i, group in enumerate(groups) for name, pairs in group.members]
    hashed = spark.createDataFrame(members, "of int, bands int, name string, pairs array<string>").withColumn("pairs", F.transform("pairs", lambda p: F.xxhash64(p)))
    for row in hashed.select("of", "name", "pairs", _least(F.col("pairs"), F.col("bands")).alias("least")).collect():
        groups[row.of].templates.append(row)


def _listed(hashes: Iterable[int]) -> str:
    """Hashes as SQL literals, separated by commas."""
    return ", ".join(f"{h}L" for h in hashes)


def _quoted(name: str) -> str:
    """A name as an SQL literal."""
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _best(places: str) -> Column:
    """Of sorted places, those that no better one overlaps, going from first to last."""
    none = F.expr(f"cast(array() as {_FOUND})")
    start = F.struct(none.alias("done"), F.get(places, F.lit(0)).alias("last"))

    def step(state: Column, m: Column) -> Column:
        last = state["last"]
        apart = m["place"] > last["place"] + last["pairs"]
        better = (m["containment"] > last["containment"]) | ((m["containment"] == last["containment"]) & (m["pairs"] > last["pairs"]))
        return F.struct(F.when(apart, F.array_append(state["done"], last)).otherwise(state["done"]).alias("done"), F.when(apart | better, m).otherwise(last).alias("last"))

    kept = F.aggregate(places, start, step, lambda s: F.array_append(s["done"], s["last"]))
    return F.when(F.size(places) > 0, kept).otherwise(none)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The license notices in every document."""
    found = scan_licenses(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")
