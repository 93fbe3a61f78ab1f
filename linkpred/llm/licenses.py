"""Licence notices in documents, by Dice coefficient over word bigrams.

Any run of words may be a notice, wherever it begins or ends and across line
breaks, after lower-casing and dropping punctuation.  The best run for a
template begins and ends with one of the template's bigrams, so only runs
between two of these are compared.  With sets of ``a`` and ``b`` bigrams, a
coefficient of ``t`` needs ``a * t / (2 - t) <= b <= a * (2 - t) / t``, and so many of
the template's bigrams that one of a few chosen ones must be among them.  The
longest are chosen, since those are rare, and other texts are left out at once.

Notices of different licences can be nearly equal.  So a run must also have more
than half of the bigrams that tell its template from each close one of another
licence, and of runs that overlap only the best counts.

Everything is an expression on the row, so the scan neither shuffles nor joins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least coefficient that counts as a match.
LEAST = 0.8
#: Coefficient of two templates from which on they are close.
CLOSE = 0.5

#: Notices as they stand in source files and pages, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "and/or other materials provided with the distribution. This software is provided by the copyright holders and contributors \"as is\""),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
]

_RUNS = "array<struct<minus:double,first:int,last:int,license:string>>"
_SIGNS = r"[^\p{L}\p{N}]+"


def _bigrams(text: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def _dice(a: list[str], b: list[str]) -> float:
    return 2 * len({*a} & {*b}) / (len(a) + len(b))


class _Templates:
    """The templates as a constant column, and what a text must have to match one."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        rows, probes, every = [], set(), set()
        others = [(name, _bigrams(text)) for name, text in templates]
        for name, text in templates:
            found = _bigrams(text)
            if not found:
                raise ValueError(f"a template for {name} has fewer than two words")
            needed = math.ceil(len(found) * least / (2 - least) - 1e-9)
            probes.update(sorted(found, key=lambda b: (-len(b), b))[: len(found) - needed + 1])
            every.update(found)
            close = [b for other, b in others if other != name and _dice(found, b) >= CLOSE]
            apart = {tuple(g for g in found if g not in b) for b in close} - {()}
            rows.append(
                F.struct(
                    F.lit(name).alias("license"),
                    F.array(*map(F.lit, found)).alias("bigrams"),
                    F.array(*[F.array(*map(F.lit, own)) for own in apart]).cast("array<array<string>>").alias("apart"),
                    F.lit(needed).alias("needed"),
                    F.lit(math.floor(len(found) * (2 - least) / least + 1e-9)).alias("most"),
                )
            )
        self.column = F.array(*rows)
        # A text with one of the bigrams has the longer of its words.
        words = sorted({max(b.split(), key=lambda w: (len(w), w)) for b in probes})
        self.words = F.array(*map(F.lit, words))
        self.bigrams = sorted(every)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _runs(hits: Column, template: Column, least: float) -> Column:
    """The best run of words from each bigram of the template on, from a text's ``(bigram, i)`` in order.

    Runs are ``(minus, first, last, license)``, ``minus`` being the negative coefficient.
    """

    def from_here(own: Column, first: Column, k: Column) -> Column:
        near = F.filter(F.slice(own, k + 1, template["most"]), lambda h: h["i"] < first["i"] + template["most"])
        shared = lambda run, j: F.array_distinct(F.transform(F.slice(run, 1, j + 1), lambda h: h["bigram"]))
        size = lambda last: last["i"] - first["i"] + 1 + F.size(template["bigrams"])
        rated = lambda last, found: F.struct(
            (F.lit(2.0) * F.size(found) / size(last)).alias("similarity"), last["i"].alias("last"), found.alias("found")
        )
        best = lambda run: F.array_max(F.transform(run, lambda last, j: _let(shared(run, j), lambda found: rated(last, found))))
        return _let(near, lambda run: F.when(F.size(run) >= template["needed"], best(run)))

    def fits(run: Column) -> Column:
        told = F.forall(template["apart"], lambda own: F.size(F.array_intersect(own, run["found"])) * 2 > F.size(own))
        return (run["similarity"] >= least) & told

    def all_runs(own: Column) -> Column:
        runs = F.transform(own, lambda first, k: _let(
            from_here(own, first, k),
            lambda run: F.when(fits(run), F.struct(
                (-run["similarity"]).alias("minus"), first["i"].alias("first"), run["last"].alias("last"), template["license"].alias("license")
            )),
        ))
        return F.when(F.size(own) >= template["needed"], F.filter(runs, lambda run: run.isNotNull()))

    return _let(F.filter(hits, lambda h: F.array_contains(template["bigrams"], h["bigram"])), all_runs)


def _without_overlaps(runs: Column) -> Column:
    """The best run of each passage, best first; of equal ones the first in the text."""

    def add(kept: Column, run: Column) -> Column:
        # Neighboring bigrams share a word.
        meets = F.exists(kept, lambda k: (k["first"] <= run["last"] + 1) & (run["first"] <= k["last"] + 1))
        return F.when(meets, kept).otherwise(F.concat(kept, F.array(run)))

    return F.aggregate(F.array_sort(runs), F.array().cast(_RUNS), add)


def scan_licenses(
    docs: DataFrame, id_column: str, text_column: str, *, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST
) -> DataFrame:
    """Per row: ``(id, license, similarity, notices)``.

    ``notices`` has each licence found with its best coefficient, best first and
    ties by name; ``license`` and ``similarity`` are the first of them, or null.
    Bigrams that a run of words repeats count to its size, but match once.  A null or
    empty text has no notices.  Repeated rows are scanned each, and other
    columns are ignored.
    """
    known = _Templates(templates, least)
    text = F.regexp_replace(F.lower(F.coalesce(F.col(text_column), F.lit(""))), _SIGNS, " ")
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    rows = rows.select("id", F.split(F.trim("text"), " ").alias("words"))
    bigrams = F.zip_with(F.slice("words", 2, F.size("words")), "words", lambda b, a: F.concat_ws(" ", a, b))
    places = F.transform(bigrams, lambda b, i: F.struct(b.alias("bigram"), i.alias("i")))
    hits = F.filter(places, lambda h: h["bigram"].isin(known.bigrams))
    rows = rows.select("id", F.when(F.arrays_overlap("words", known.words), hits).alias("hits"))
    runs = F.flatten(F.transform(known.column, lambda t: F.coalesce(_runs(F.col("hits"), t, least), F.array().cast(_RUNS))))
    rows = rows.select("id", F.when(F.size("hits") > 0, runs).cast(_RUNS).alias("runs"))
    by_name = lambda run: F.struct(run["minus"].alias("minus"), run["license"].alias("license"))
    rows = rows.select("id", F.when(F.size("runs") > 0, F.array_sort(F.transform(_without_overlaps(F.col("runs")), by_name))).alias("found"))
    # The best of each licence comes first.
    best = F.filter(
        F.transform("found", lambda m, i: F.struct(m["license"].alias("license"), (-m["minus"]).alias("similarity"), i.alias("i"))),
        lambda m: F.array_position(F.transform("found", lambda other: other["license"]), m["license"]) == m["i"] + 1,
    )
    notices = F.transform(best, lambda m: F.struct(m["license"].alias("license"), m["similarity"].alias("similarity")))
    rows = rows.select("id", F.coalesce(notices, F.array().cast("array<struct<license:string,similarity:double>>")).alias("notices"))
    first = F.get("notices", F.lit(0))
    return rows.select("id", first["license"].alias("license"), first["similarity"].alias("similarity"), "notices")
