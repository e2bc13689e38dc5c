"""The licence of every file: from its own notice, else from the nearest licence file above it.

Whole licence files are compared with full licence texts, and of every file the blocks
and lines that speak of a licence with standard headers and notices, by the cosine of
their tf-idf weights.  A file without a recognised licence takes that of the nearest
licence file above it, found by joining directories with paths; a licence file that
isn't recognised stops the search.  Everything is DataFrame functions.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: SPDX identifier and the sentence by which files commonly declare the licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD 3-Clause license."),
    ("ISC", "Licensed under the ISC License."),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 Universal license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
#: Standard file headers; the first paragraph names the licence and is also looked for alone.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at",
     "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed "
     'under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
     "implied. See the License for the specific language governing permissions and limitations under the License."),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE "
                   "file distributed with this work for additional information regarding copyright ownership. The ASF licenses this "
                   'file to you under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at", ""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", ""),
]
#: Licences whose headers differ in name and version only.
GNU = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
SPEAKS_OF_LICENCE = r"(?i)licen[cs]|hereby granted|redistribution and use|public domain"
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([.\-_].*)?$"
#: Such files often hold credits only, so an unrecognised one says nothing about the licence.
CREDITS_FILE = r"(?i)^notice"
EMPTY_LINES = r"\n[ \t\r]*\n"
LEAST_COSINE = 0.8


def licence_texts() -> list[tuple[str, str]]:
    """SPDX identifier and full text of the licences in the folder ``license_texts``."""
    found = package_files(__package__).joinpath("license_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in found if f.name.endswith(".txt"))


def templates() -> list[tuple[str, str]]:
    """``(license, text)`` of all that files are compared with: full texts, headers, notices and SPDX lines."""
    gnu = [(name, f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published "
                  f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
            f"of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more details. You should have received a copy "
            f"of the {title} along with this program. If not, see <https://www.gnu.org/licenses/>.") for name, title, version in GNU]
    headers = [(name, text) for name, first, rest in [*HEADERS, *gnu] for text in {first, f"{first} {rest}".strip()}]
    known = [*licence_texts(), *sorted(headers), *NOTICES]
    endings = lambda name: ("", "-only", "-or-later") if "GPL" in name else ("",)
    return known + [(name, f"SPDX-License-Identifier: {name}{end}") for name in sorted({n for n, _ in known}) for end in endings(name)]


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def template_weights(spark, known: list[tuple[str, str]]) -> DataFrame:
    """``(template, license, term, idf, weight)``: unit-length tf-idf vectors of the templates."""
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(known)], "template int, license string, text string")
    terms = rows.select("template", "license", F.explode(_terms(F.col("text"))).alias("term")) \
        .groupBy("template", "license", "term").agg(F.count(F.lit(1)).alias("tf"))
    idf = terms.groupBy("term").agg((1 + F.log(F.lit(1 + len(known)) / (1 + F.count(F.lit(1))))).alias("idf"))
    length = F.sqrt(F.sum(F.pow(F.col("tf") * F.col("idf"), 2)).over(Window.partitionBy("template")))
    return terms.join(F.broadcast(idf), "term").select("template", "license", "term", "idf",
                                                       (F.col("tf") * F.col("idf") / length).alias("weight"))


def _file_name() -> Column:
    return F.regexp_extract("path", "([^/]*)$", 1)


def declared_licences(files: DataFrame, known: list[tuple[str, str]] | None = None,
                      least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``(path, license, cosine)`` of files with a recognised text, header or notice: the most similar one, ties by name.

    ``known`` are the templates, by default those of :func:`templates`.  Equal passages
    are compared once, however many files hold them."""
    known = templates() if known is None else known
    weights = F.broadcast(template_weights(files.sparkSession, known))
    whole = _file_name().rlike(LICENCE_FILE)
    parts = F.filter(F.concat(F.split("text", "\n"), F.split("text", EMPTY_LINES)), lambda p: p.rlike(SPEAKS_OF_LICENCE))
    passages = files.where(F.col("path").isNotNull() & F.col("text").isNotNull() & (F.col("text").rlike(SPEAKS_OF_LICENCE) | whole)) \
        .select("path", F.explode(F.when(whole, F.array_append(parts, F.col("text"))).otherwise(parts)).alias("passage")) \
        .withColumn("key", F.md5("passage"))
    counted = passages.select("key", "passage").distinct().select("key", F.explode(_terms(F.col("passage"))).alias("term")) \
        .groupBy("key", "term").agg(F.count(F.lit(1)).alias("tf"))
    idf = F.coalesce("idf", F.lit(1 + F.log(F.lit(1.0 + len(known)))))
    lengths = counted.join(F.broadcast(weights.select("term", "idf").distinct()), "term", "left") \
        .groupBy("key").agg(F.sqrt(F.sum(F.pow(F.col("tf") * idf, 2))).alias("length"))
    products = counted.join(weights, "term").groupBy("key", "template", "license") \
        .agg(F.sum(F.col("tf") * F.col("idf") * F.col("weight")).alias("product"))
    close = products.join(lengths, "key").withColumn("cosine", F.col("product") / F.col("length")) \
        .where(F.col("cosine") >= least_cosine) \
        .groupBy("key").agg(F.min(F.struct((-F.round("cosine", 9)).alias("below"), "license")).alias("best"))
    return passages.select("path", "key").join(close, "key").groupBy("path").agg(F.min("best").alias("best")) \
        .select("path", F.col("best.license").alias("license"), (-F.col("best.below")).alias("cosine"))


def scan_licences(files: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(path, license, cosine, origin, licence_file)`` for every distinct path of ``files(path, text)``.

    ``origin`` is ``own``, ``inherited``, ``unknown`` (the nearest licence file isn't
    recognised, so there is no ``license``) or ``none``.  Files without text have no
    notice of their own, and licence files without words are passed over; rows without
    a path are left out."""
    declared = declared_licences(files, known)
    folder = F.regexp_extract("path", "^(.*)/", 1)
    above = files.where(_file_name().rlike(LICENCE_FILE) & F.col("text").rlike(r"\w")).select("path").distinct() \
        .join(declared, "path", "left").where(F.col("license").isNotNull() | ~_file_name().rlike(CREDITS_FILE)) \
        .groupBy(folder.alias("above")).agg(F.min(F.struct(F.col("license").isNull().alias("unknown"), "path", "license")).alias("from"))
    parts = F.split("folder", "/")
    levels = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    paths = files.where(F.col("path").isNotNull()).select("path").distinct().withColumn("folder", folder)
    nearest = paths.select("folder").distinct().select("folder", F.inline(levels)).join(above, "above") \
        .groupBy("folder").agg(F.max_by("from", "depth").alias("from"))
    own = F.col("license").isNotNull()
    return paths.join(declared, "path", "left").join(nearest, "folder", "left").select(
        "path", F.coalesce("license", "from.license").alias("license"), "cosine",
        F.when(own, "own").when(F.col("from.unknown"), "unknown").when(F.col("from").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(~own, F.col("from.path")).alias("licence_file"))
