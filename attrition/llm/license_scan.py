"""Licences of source files, from their notices and from the directories above them.

The leading comment of a file and the whole text of a licence file are compared
with licence texts and standard headers as sparse TF-IDF vectors by cosine, and
so are the paragraphs and lines elsewhere that speak of a licence. An SPDX tag
is taken as it stands. A file without a licence of its own takes that of the
nearest directory above it that holds a licence file. Every step is a DataFrame
operation.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.storage import save

LEAST_COSINE = 0.6
# A title names one licence of a family whose texts are nearly the same, so it must fit closely.
LEAST_TITLE_COSINE = 0.85

_GNU_GRANT = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, {version}."
)
_GNU_HEADER = _GNU_GRANT + (
    " This {what} is distributed in the hope that it will be useful, but WITHOUT ANY "
    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for "
    "more details. You should have received a copy of the GNU {name} along with this {what}. If not, see <https://www.gnu.org/licenses/>."
)
_GNU = [
    ("GPL", "General Public License", "program", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
    ("LGPL", "Lesser General Public License", "library", {"2.1": "February 1999", "3": "29 June 2007"}),
    ("LGPL", "Library General Public License", "library", {"2": "June 1991"}),
    ("AGPL", "Affero General Public License", "program", {"3": "19 November 2007"}),
]
_CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Standard headers, usual notice lines and titles, by SPDX identifier.
NOTICES = [
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
        "available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    ("ISC", "ISC License"),
    ("ISC", "Released under the ISC License"),
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
]
for _code, _name, _what, _versions in _GNU:
    for _v, _date in _versions.items():
        _id = f"{_code}-{_v if '.' in _v else _v + '.0'}"
        _later = f"either version {_v} of the License, or (at your option) any later version"
        for _text in (_GNU_GRANT, _GNU_HEADER):
            NOTICES += [
                (f"{_id}-or-later", _text.format(what=_what, name=_name, version=_later)),
                (f"{_id}-only", _text.format(what=_what, name=_name, version=f"version {_v} of the License")),
            ]
        NOTICES += [
            (f"{_id}-only", f"This work is licensed under the GNU {_name}, version {_v}"),
            (f"{_id}-only", f"GNU {_name} Version {_v}, {_date}"),
        ]
for _code, _name in _CC.items():
    NOTICES += [
        (f"CC-{_code}-4.0", f"Licensed under CC {_code} 4.0"),
        (f"CC-{_code}-4.0", f"This work is licensed under a Creative Commons {_name} 4.0 International License"),
        (f"CC-{_code}-4.0", f"Creative Commons {_name} 4.0 International Public License"),
        (f"CC-{_code}-4.0", f"{_name} 4.0 International"),
    ]

# Every template but some titles has one of these; a text without any shares only everyday words with them, too few to reach LEAST_COSINE.
NOTICE = r"(?i)licen[cs]e|\bpermission\b|\bcreative commons\b|\bSPDX\b|\bredistribution|\bpublic domain\b"
_CODE = "c|cc|cpp|cs|css|cxx|ejs|go|h|hpp|ipynb|java|js|json|jsx|kt|lua|m|mjs|php|pl|py|pyi|r|rb|rs|scala|sh|sql|swift|ts|tsx|vue|xml|ya?ml"
LICENSE_FILE = rf"(?i)^(?!.*\.({_CODE})$)(licen[cs]e|copying\d*|unlicense)([.\-_].*)?$"
# A tag stands on a line of its own, after nothing but comment marks.
_SPDX = r"(?im)^(?:[^\p{L}\p{N}\n]*|\s*(?:rem|dnl)\s+)SPDX-License-Identifier:[ \t]*((?:\([ \t]*)*[a-z0-9][\w.+:\-]*(?:[ \t)]+(?:and|or|with)[ \t(]+[a-z0-9][\w.+:\-]*)*(?:[ \t]*\))*)"
# The comments a file begins with, whatever their style. Possessive, so that long ones need no deep stack.
_HEADER = (
    r"^(?:[\s\uFEFF]++|/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\(\*[\s\S]*?\*\)|\{-[\s\S]*?-\}|\"\"\"[\s\S]*?\"\"\"|'''[\s\S]*?'''"
    r"|(?:#(?!\s*(?:include|define|if|pragma|import)\w*\b)|//|--|;|%|\.\.|<\?|(?i:rem|dnl)\s)[^\n]*+)++"
)
_PARAGRAPH_END = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
# Dots and hyphens belong to a word only inside it.
_BETWEEN_TERMS = r"(?:[^a-z0-9.\-]|(?<![a-z0-9])[.\-]|[.\-](?![a-z0-9]))+"

# What a text was taken from; the first kind that names a licence decides.
TAG, TITLE, WHOLE, PARAGRAPH, LINE = range(5)


def templates() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of every notice and full licence text."""
    texts = [f for f in resources.files("attrition.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt")]
    return NOTICES + [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted(texts, key=lambda f: f.name)]


def _vocabulary(spark: SparkSession) -> tuple[DataFrame, float]:
    """(term, idf, held: the templates with the term and its weight there) and the idf of a term that no template has."""
    known = templates()
    counts = [Counter(t for t in re.split(_BETWEEN_TERMS, text.lower()) if t) for _, text in known]
    spread = Counter(t for count in counts for t in count)
    idf = {t: math.log((len(known) + 1) / (n + 1)) + 1 for t, n in spread.items()}
    held: dict[str, list] = {t: [] for t in spread}
    for i, count in enumerate(counts):
        weights = {t: (1 + math.log(n)) * idf[t] for t, n in count.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        for t, w in weights.items():
            held[t].append((i, w / length))
    rows = [(t, idf[t], held[t]) for t in sorted(spread)]
    return spark.createDataFrame(rows, "term string, idf double, held array<struct<template: int, weight: double>>"), math.log(len(known) + 1) + 1


def notice_texts(files: DataFrame) -> DataFrame:
    """(file_key, kind, text) for every part of every file (file_key, name, text) that may carry a notice."""

    def parts(kind: int, texts: Column) -> Column:
        return F.transform(texts, lambda text: F.struct(F.lit(kind).alias("kind"), text.alias("text")))

    holds = F.rlike("name", F.lit(LICENSE_FILE))
    paragraphs = F.split(F.trim("text"), _PARAGRAPH_END)
    found = F.concat(
        parts(TITLE, F.when(holds, F.slice(paragraphs, 1, 1)).otherwise(F.array().cast("array<string>"))),
        parts(WHOLE, F.array(F.when(holds, F.col("text")).otherwise(F.regexp_extract("text", _HEADER, 0)))),
        parts(PARAGRAPH, paragraphs),
        parts(LINE, F.split("text", "\r?\n")),
    )
    found = F.filter(found, lambda part: (part["kind"] == TITLE) | F.rlike(part["text"], F.lit(NOTICE)))
    return files.where(F.rlike("text", F.lit(NOTICE))).select("file_key", F.inline(found))


def tagged_licenses(files: DataFrame) -> DataFrame:
    """(file_key, license) of files with SPDX tags. Several tags in one file all hold."""
    tags = F.array_distinct(F.regexp_extract_all("text", F.lit(_SPDX), F.lit(1)))
    joined = F.when(F.size(tags) == 1, tags[0]).otherwise(
        F.array_join(F.transform(tags, lambda tag: F.when(F.rlike(tag, F.lit(r"(?i)\sor\s")), F.concat(F.lit("("), tag, F.lit(")"))).otherwise(tag)), " AND ")
    )
    return files.where(F.contains("text", F.lit("SPDX-License-Identifier:"))).select("file_key", joined.alias("license")).where("license != ''")


def match_texts(texts: DataFrame) -> DataFrame:
    """(text_key, license, cosine) of the closest template of each distinct text (text_key, text).

    Term weights come from the templates alone, so that a text's licence doesn't
    depend on the other files. Equal cosines go to the first identifier by name.
    """
    spark = texts.sparkSession
    names = spark.createDataFrame([(i, license) for i, (license, _) in enumerate(templates())], "template int, license string")
    vocabulary, rare = _vocabulary(spark)
    terms = texts.select("text_key", F.explode(F.split(F.lower("text"), _BETWEEN_TERMS)).alias("term")).where("term != ''")
    weight = (1 + F.log("tf")) * F.coalesce("idf", F.lit(rare))
    terms = terms.groupBy("text_key", "term").agg(F.count("*").alias("tf")).join(F.broadcast(vocabulary), "term", "left")
    terms = terms.select("text_key", "held", weight.alias("own"))
    # Template -1 is the text itself: its product is the square of the text's length.
    itself = F.array(F.struct(F.lit(-1).alias("template"), F.col("own").alias("weight")))
    products = terms.select("text_key", "own", F.inline(F.concat(itself, F.coalesce("held", F.array().cast(vocabulary.schema["held"].dataType)))))
    dots = products.groupBy("text_key", "template").agg(F.sum(F.col("own") * F.col("weight")).alias("dot"))
    best = F.min(F.when(F.col("template") >= 0, F.struct((-F.round("dot", 9)).alias("far"), "license"))).alias("best")
    length = F.sqrt(F.max(F.when(F.col("template") < 0, F.col("dot")))).alias("length")
    closest = dots.join(F.broadcast(names), "template", "left").groupBy("text_key").agg(best, length)
    return closest.where("best is not null").select("text_key", "best.license", F.round(-F.col("best.far") / F.col("length"), 6).alias("cosine"))


def own_licenses(files: DataFrame) -> DataFrame:
    """(file_key, own, own_cosine) of the files (file_key, name, text) that name their licence themselves."""
    parts = save(notice_texts(files).withColumn("text_key", F.md5("text")), "notice-texts")
    matched = save(match_texts(parts.select("text_key", "text").dropDuplicates(["text_key"])).where(F.col("cosine") >= LEAST_COSINE), "matched-texts")
    named = parts.select("file_key", "kind", "text_key").join(matched, "text_key")
    named = named.where((F.col("kind") != TITLE) | (F.col("cosine") >= LEAST_TITLE_COSINE)).select("file_key", "kind", "license", "cosine")
    tagged = tagged_licenses(files).select("file_key", F.lit(TAG).alias("kind"), "license", F.lit(1.0).alias("cosine"))
    first = F.min(F.struct("kind", (-F.col("cosine")).alias("far"), "license")).alias("first")
    own = named.unionByName(tagged).groupBy("file_key").agg(first)
    return own.select("file_key", F.col("first.license").alias("own"), (-F.col("first.far")).alias("own_cosine"))


def file_licenses(files: DataFrame) -> DataFrame:
    """doc_id, path, license, cosine and origin of each row of ``files`` (doc_id, path, text).

    ``origin`` is ``file`` for a licence of the file's own, ``directory`` for an
    inherited one (its cosine is that of the licence file), and null where none
    is known. Of several notices in a file, an SPDX tag counts before the
    title and text of a licence file or the leading comment, and these before
    notices elsewhere; then the closest does. A null text has no notice, and a
    null path no directory.

    A licence file whose licence is unknown leaves the files below it without
    one. A licence file itself never inherits.
    """
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    keyed = files.select("doc_id", "path", "text", folder.alias("folder"), F.element_at(parts, -1).alias("name"))
    holds = F.coalesce(F.rlike("name", F.lit(LICENSE_FILE)), F.lit(False))
    keyed = keyed.withColumns({"file_key": F.xxhash64("doc_id", "path", "text"), "holds": holds, "filled": F.rlike("text", F.lit(r"\S"))})
    own = save(own_licenses(keyed.select("file_key", "name", "text")), "own-licenses")
    placed = save(keyed.drop("text").join(own, "file_key", "left"), "placed-files")

    # A licence file of unknown licence holds too, with a null, but gives way to a known one beside it.
    held = F.struct(F.col("own").isNull().alias("unknown"), (-F.col("own_cosine")).alias("far"), F.col("own").alias("license"))
    holders = placed.where("holds and filled").groupBy("folder").agg(F.min(held).alias("held"))
    holders = save(holders.withColumnRenamed("folder", "above"), "license-folders")
    # Each distinct directory looks for its nearest holder once, whatever number of files it has.
    steps = F.split("folder", "/")
    folders = placed.where("folder is not null").select("folder").distinct()
    climb = folders.select("folder", F.posexplode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))))
    nearest = climb.toDF("folder", "depth", "above").join(holders, "above").groupBy("folder").agg(F.max_by("held", "depth").alias("held"))
    nearest = save(nearest, "inherited-licenses")
    joined = placed.join(nearest, "folder", "left").withColumn("held", F.when(~F.col("holds"), F.col("held")))
    return joined.select(
        "doc_id",
        "path",
        F.coalesce("own", "held.license").alias("license"),
        F.coalesce("own_cosine", -F.col("held.far")).alias("cosine"),
        F.when(F.col("own").isNotNull(), "file").when(F.col("held.license").isNotNull(), "directory").alias("origin"),
    )
