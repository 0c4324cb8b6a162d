"""Licence notices and texts in documents, found by likeness to known ones.

Texts are taken as lower-case words, whatever lines, comment marks or sentences
they stand in. A template is compared with every run of as many words by the
Dice coefficient of their word pairs: twice the shared pairs over both counts.
Where templates overlap in a text, the most alike counts, so a notice is named
by the words that tell it from its relatives, such as a version number.

A likeness of at least t needs a share of t / (2 - t) of the template's pairs.
So a run is compared only if it begins with a shared pair and has that many,
which the places of the shared pairs tell at once. A few marker words of each
template cannot all be missing either; documents without any marker are left
out before pairs are formed. Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LIKENESS = 0.8

#: Parts of the two BSD licences.
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
       "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
       "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
       "distribution. ")
DISCLAIMER = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
              "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
              "PARTICULAR PURPOSE ARE DISCLAIMED.")

#: Common notices and licence texts by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
            "of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
            "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
            "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
            "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
            "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", BSD + DISCLAIMER),
    ("BSD-3-Clause", BSD + "Neither the name of the copyright holder nor the names of its contributors may be used to "
                           "endorse or promote products derived from this software without specific prior written "
                           "permission. " + DISCLAIMER),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
                     "file."),
    *[(f"GPL-{v}.0", f"This work is licensed under the GNU General Public License, version {v}.") for v in (2, 3)],
    *[(f"{short}-{version}", f"{what} is free software: you can redistribute it and/or modify it under the terms of the "
                             f"GNU {name} General Public License as published by the Free Software Foundation, either "
                             f"version {version.removesuffix('.0')} of the License, or (at your option) any later version.")
      for short, name, version, what in (
          ("GPL", "", "3.0", "This program"), ("GPL", "", "2.0", "This program"), ("AGPL", "Affero", "3.0", "This program"),
          ("LGPL", "Lesser", "2.1", "This library"), ("LGPL", "Lesser", "3.0", "This library"))],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def word_pairs(text: str) -> list[str]:
    """Distinct neighbouring words of a notice, as ``find_licenses`` forms them of a text."""
    words = words_of(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def marker_words(text: str, least: float) -> set[str]:
    """Words of which any text as like the notice as ``least`` has at least one: its longest, which are rare.

    Such a text lacks at most a share of 1 - t / (2 - t) of the notice's
    pairs, so words that touch more pairs than that cannot all be missing.
    """
    pairs, chosen = [p.split(" ") for p in word_pairs(text)], set()
    may_lack = len(pairs) * (1 - least / (2 - least))
    for word in sorted(set(words_of(text)), key=lambda w: (-len(w), w)):
        if sum(a in chosen or b in chosen for a, b in pairs) > may_lack:
            break
        chosen.add(word)
    return chosen


def _alike(pairs: Column, hits: Column, name: str, template: list[str], size: int, least: float) -> Column:
    """Runs of ``size`` ``pairs`` as like the template as ``least``. ``hits`` has the places of all known pairs."""
    need = max(1, math.ceil(len(template) * least / (2 - least) - 1e-9))
    known = F.array(*map(F.lit, template))
    at = F.transform(F.filter(hits, lambda h: h.pair.isin(template)), lambda h: h.place)

    def compared(start: Column) -> Column:
        run = F.array_distinct(F.slice(pairs, start, size))
        likeness = 2 * F.size(F.array_intersect(run, known)) / (F.size(run) + len(template))
        return F.struct(start.alias("start"), (-likeness).alias("unlike"), (start + size - 1).alias("end"),
                        F.lit(name).alias("license"))

    def runs(at: Column) -> Column:
        # The place that the last pair needed has, where there are that many behind this one.
        enough = F.filter(at, lambda start, i: F.get(at, i + need - 1) - start < size)
        return F.filter(F.transform(enough, compared), lambda run: -run.unlike >= least)

    # As an array of one, the places are found once and not again for each start.
    return F.flatten(F.transform(F.array(at), runs))


def _places(runs: Column) -> Column:
    """License and likeness at each place: of runs that overlap, the most alike counts, then the last to end."""
    place = "struct<end:int,license:string,likeness:double>"

    def add(found: Column, run: Column) -> Column:
        now = F.struct(run.end.alias("end"), run.license.alias("license"), (-run.unlike).alias("likeness"))
        last = F.get(found, F.size(found) - 1)
        apart = last.isNull() | (run.start > last.end)
        return (F.when(apart, F.concat(found, F.array(now)))
                .when((-run.unlike > last.likeness) | ((-run.unlike == last.likeness) & (run.end > last.end)), F.concat(F.slice(found, 1, F.size(found) - 1), F.array(now)))
                .otherwise(found))

    return F.aggregate(F.array_sort(runs), F.array().cast(f"array<{place}>"), add)


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least: float = LIKENESS) -> DataFrame:
    """Licences named in ``docs``: doc_id, license, likeness (the best) and n_places.

    A document with notices of several licences has a row for each; one
    without any, or with a null or empty text, has none. Rows that share a
    doc_id count together. Other columns are ignored.
    """
    notices = notices or NOTICES
    known = [(name, word_pairs(text), len(words_of(text)) - 1) for name, text in notices]
    markers = sorted(set().union(*(marker_words(text, least) for _, text in notices)))
    every = sorted(set().union(*(pairs for _, pairs, _ in known)))
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    marked = docs.where(F.exists(words, lambda w: w.isin(markers)))
    # Exploding arrays of one keeps the optimizer from forming words and pairs again for each use.
    marked = marked.select("doc_id", F.explode(F.array(F.filter(words, lambda w: w != ""))).alias("words"))
    following = F.slice("words", 2, F.size("words"))
    pairs = F.zip_with("words", following, lambda a, b: F.concat(a, F.lit(" "), b))  # null after the last word
    paired = marked.select("doc_id", F.explode(F.array(F.filter(pairs, lambda p: p.isNotNull()))).alias("pairs"))
    places = F.transform("pairs", lambda p, i: F.when(p.isin(every), F.struct((i + 1).alias("place"), p.alias("pair"))))
    hits = paired.select("doc_id", "pairs", F.explode(F.array(F.filter(places, lambda h: h.isNotNull()))).alias("hits"))
    runs = F.concat(*[_alike(F.col("pairs"), F.col("hits"), *template, least) for template in known])
    found = hits.where(F.size("hits") > 0).select("doc_id", F.explode(_places(runs)).alias("place"))
    return found.groupBy("doc_id", "place.license").agg(
        F.max("place.likeness").alias("likeness"), F.count("*").alias("n_places"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in the whole corpus."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
