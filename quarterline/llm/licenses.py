"""Licence of every file in source trees, from its own text or the nearest directory above."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.llm.store import stored

#: The disclaimer that all BSD licences end with.
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission."""
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may
obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the License."""


def gnu_header(work: str, license_: str, version: str) -> str:
    """The notice that the GNU licences ask to put at the start of each file."""
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {license_} as published by the "
            f"Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


#: What licences say about themselves by SPDX identifier: short notices, standard file headers, titles of licence files and
#: the whole text of short licences.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", APACHE_HEADER, "Apache License Version 2.0, January 2004"),
    "MIT": ("Released under the MIT License.", "The MIT License (MIT)", "This software is licensed under the MIT License.", MIT_TEXT),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", "GNU General Public License Version 3, 29 June 2007",
                gnu_header("program", "General Public License", "3")),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.", "GNU General Public License Version 2, June 1991",
                gnu_header("program", "General Public License", "2")),
    "LGPL-3.0": ("This library is licensed under the GNU Lesser General Public License, version 3.",
                 "GNU Lesser General Public License Version 3, 29 June 2007", gnu_header("library", "Lesser General Public License", "3")),
    "LGPL-2.1": ("This library is licensed under the GNU Lesser General Public License, version 2.1.",
                 "GNU Lesser General Public License Version 2.1, February 1999", gnu_header("library", "Lesser General Public License", "2.1")),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.",
                 "GNU Affero General Public License Version 3, 19 November 2007", gnu_header("program", "Affero General Public License", "3")),
    "BSD-3-Clause": (BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER, "BSD 3-Clause License",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    "BSD-2-Clause": (BSD_CONDITIONS + BSD_DISCLAIMER, "BSD 2-Clause License"),
    "ISC": ("ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"),
    "EPL-2.0": ("Eclipse Public License - v 2.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    "EPL-1.0": ("Eclipse Public License - v 1.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    "BSL-1.0": ("Boost Software License - Version 1.0", "Distributed under the Boost Software License, Version 1.0."),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0-1.0": ("Released into the public domain under CC0 1.0.",),
}
TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
SIMILARITY = 0.6
#: For words taken out of a longer text.  They were not set apart by their author, so they must be nearly the template's.
SIMILARITY_WITHIN = 0.9
#: Words of a text that are compared at once.
BLOCK = 1 << 15


def terms(text: str) -> Counter:
    return Counter(TERM.findall(text.lower()))


class Matcher:
    """Sparse TF-IDF cosine of passages to all templates at once.

    Words that no template has weigh as much as the rarest template word: they
    lengthen a passage's vector without bringing it closer to any template.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]], found_in: Mapping[str, int], n_files: int):
        idf = lambda n: math.log((n_files + 1) / (n + 1)) + 1
        vocabulary = {w for texts in templates.values() for t in texts for w in terms(t)}
        self.idf = {w: idf(found_in.get(w, 0)) for w in vocabulary}
        self.strange = max(self.idf.values(), default=1.0)
        self.weights: dict[str, list[tuple[int, float]]] = {w: [] for w in vocabulary}
        self.names = [name for name, texts in templates.items() for _ in texts]
        for k, text in enumerate(t for texts in templates.values() for t in texts):
            counts = terms(text)
            norm = math.sqrt(sum((n * self.idf[w]) ** 2 for w, n in counts.items()))
            for w, n in counts.items():
                self.weights[w].append((k, n * self.idf[w] / norm))
        self.lengths = np.array([len(TERM.findall(t.lower())) for texts in templates.values() for t in texts], np.int64)
        self.number = {w: i for i, w in enumerate(vocabulary, 1)}
        # What one occurrence of a word adds to the product with each template, and to the square of a passage's length.
        self.adds = np.zeros((len(vocabulary) + 1, len(self.names)))
        self.squares = np.full(len(vocabulary) + 1, self.strange**2)
        for w, i in self.number.items():
            self.squares[i] = self.idf[w] ** 2
            for k, y in self.weights[w]:
                self.adds[i, k] = self.idf[w] * y
        self.shares = self.adds**2 / self.squares[:, None]

    def reach(self, numbers: np.ndarray) -> np.ndarray:
        """The highest cosine with each template that any passage made of these words can have.

        By the Cauchy-Schwarz inequality that is the length of the template's unit vector in their dimensions.
        """
        return np.sqrt(self.shares[np.unique(numbers)].sum(0)) + 1e-9
    def best(self, passage: str) -> tuple[float, str | None]:
        """Highest cosine and its licence; of equals the first template wins."""
        counts = terms(passage)
        products = [0.0] * len(self.names)
        norm = 0.0
        for w, n in counts.items():
            x = n * self.idf.get(w, self.strange)
            norm += x * x
            for k, y in self.weights.get(w, ()):
                products[k] += x * y
        top = max(products, default=0.0)
        return (top / math.sqrt(norm), self.names[products.index(top)]) if top else (0.0, None)


    def best_within(self, numbers: np.ndarray, words: Sequence[str], least: float) -> tuple[float, str | None]:
        """Highest cosine above ``least`` of as many words in a row as a template has, wherever lines break.

        Repeated words lengthen a passage more than sums over its words say, so
        the sums give an upper bound.  Passages are compared in the order of
        their bounds, until none can be better than the best.
        """
        found, longest = (least, None), int(self.lengths.max(initial=0))
        for start in range(0, len(words), BLOCK):
            part = numbers[start:start + BLOCK + longest]
            near = np.flatnonzero(self.reach(part) > found[0])
            if not len(near):
                continue
            products = np.concatenate([np.zeros((1, len(near))), self.adds[part[:, None], near].cumsum(0)])
            squares = np.append(0.0, self.squares[part].cumsum())
            first = np.arange(min(BLOCK, len(part)))
            for k, length in enumerate(self.lengths[near]):
                end = np.minimum(first + length, len(part))
                bound = (products[end, k] - products[first, k]) / np.sqrt(squares[end] - squares[first])
                likely = np.flatnonzero(bound > found[0])
                for i in likely[np.argsort(-bound[likely], kind="stable")]:
                    if bound[i] <= found[0] + 1e-9:
                        break
                    found = max(found, self.best(" ".join(words[start + i:start + end[i]])), key=lambda m: m[0])
        return found if found[1] else (0.0, None)

    def notice(self, text: str, similarity: float) -> tuple[float, str] | tuple[None, None]:
        """The most similar notice of a text and its licence, if any line or passage is similar enough."""
        words = TERM.findall(text.lower())
        numbers = np.fromiter((self.number.get(w, 0) for w in words), np.int64, len(words))
        if self.reach(numbers).max(initial=0) < similarity:
            return None, None
        line = max(map(self.best, text.split("\n")), key=lambda m: m[0])
        line = line if line[0] >= similarity else (0.0, None)
        found = max(line, self.best_within(numbers, words, max(line[0], similarity, SIMILARITY_WITHIN)), key=lambda m: m[0])
        return found if found[1] else (None, None)


def scan_licenses(files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, similarity: float = SIMILARITY,
                  file_id: str = "doc_id", path: str = "path", text: str = "text") -> DataFrame:
    """The licence that applies to every file.

    Every line of a text is compared with the templates, and so are as many words
    in a row as each template has, so that a notice counts wherever it stands: on
    a line of its own, within a longer one or wrapped over several.  A file with a notice has that licence.  The others take
    the licence of the nearest directory, their own or one above, that has a
    licence file with a recognised text.  Of several notices or licence files, the
    most similar counts, ties to the first name.

    Returns the id, path, ``license``, ``origin`` (own or inherited) and
    ``similarity``; all three are null for files without any.  Null texts are
    empty and a null path is a file outside all directories.  Repeated rows stay.
    """
    vocabulary = sorted({w for texts in templates.values() for t in texts for w in terms(t)})
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(TERM.pattern), F.lit(0))
    counted = files.select(F.explode(F.array_append(F.array_intersect(words, F.array(*map(F.lit, vocabulary))), F.lit(""))).alias("w")).groupBy("w").count()
    found_in = {w: n for w, n in counted.collect()}
    matcher = Matcher(templates, found_in, found_in.pop("", 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [matcher.notice(t.as_py() or "", similarity) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([g[0] for g in good], pa.float64()), pa.array([g[1] for g in good], pa.string())],
                                             names=["id", "path", "similarity", "license"])

    kind = files.schema[file_id].dataType.simpleString()
    scanned = stored(files.select(F.col(file_id).alias("id"), F.col(path).cast("string").alias("path"), F.col(text).alias("text"))
                     .mapInArrow(run, f"id {kind}, path string, similarity double, license string"), "scanned")
    slash = F.length("path") - F.locate("/", F.reverse("path"))
    scanned = scanned.withColumn("dir", F.when(F.col("path").contains("/"), F.substring("path", F.lit(1), slash)).otherwise(""))
    name = F.substring_index("path", "/", -1)
    by_dir = (scanned.filter(name.rlike(LICENCE_FILE) & F.col("license").isNotNull()).groupBy(F.col("dir").alias("above"))
              .agg(F.min_by(F.struct("license", "similarity"), F.struct(-F.col("similarity"), F.col("license"))).alias("given")))
    # Each distinct directory looks up its ancestors once, however many files it holds.
    parts = F.split("dir", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    dirs = scanned.filter("license is null and path is not null").select("dir").distinct().select("dir", F.inline(ancestors))
    nearest = dirs.join(by_dir, "above").groupBy("dir").agg(F.max_by("given", "depth").alias("given"))
    return scanned.join(nearest, "dir", "left").withColumn("given", F.when(F.col("license").isNull() & F.col("path").isNotNull(), F.col("given"))).select(
        F.col("id").alias(file_id), F.col("path").alias(path), F.coalesce("license", "given.license").alias("license"),
        F.when(F.col("license").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited").alias("origin"),
        F.coalesce("similarity", "given.similarity").alias("similarity"))
