"""Own and inherited licences of small trees of files made up for the test."""

import math
import re
from collections import Counter

from quarry.llm.license_scan import declared_licences, licence_texts, scan_licences, templates

APACHE_HEADER = """#!/bin/sh
# Copyright 2020 Nobody
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.

echo
"""
GPL_HEADER = """// This program is free software; you can redistribute it and/or
// modify it under the terms of the GNU General Public License
// as published by the Free Software Foundation; either version {}
// of the License, or (at your option) any later version.

int x;
"""


def test_tree(spark):
    files = [
        ("LICENSE", "The Tool\n\nReleased under the MIT License.\n"), ("a/b/c/x.py", "print()"), ("top.py", None), ("top.py", None),
        ("a/LICENSE.txt", "Licensed under the Apache License, Version 2.0."), ("a/b/y.py", "# Licensed under CC BY-NC 4.0.\ncode"),
        ("ab/z.py", "A licence to kill is not a notice of any kind at all"), ("a/b/NOTICE", "Thanks to all who helped with the licence."),
        (None, "Released under the MIT License."), ("a/g.c", "/* this work is licensed under the GNU General Public License, version 3. */"),
        ("own/COPYING", "You owe the author a drink."), ("own/deep/er/x.c", "int x;"), ("blank/LICENSE", " \n"), ("blank/x.c", ""),
    ]
    df = spark.createDataFrame([(*f, 1) for f in files], "path string, text string, cosine int")
    got = {r.path: (r.license, r.origin, r.licence_file) for r in scan_licences(df).collect()}
    assert got == {
        "LICENSE": ("MIT", "own", None), "top.py": ("MIT", "inherited", "LICENSE"), "ab/z.py": ("MIT", "inherited", "LICENSE"),
        "a/LICENSE.txt": ("Apache-2.0", "own", None), "a/b/y.py": ("CC-BY-NC-4.0", "own", None),
        "a/b/c/x.py": ("Apache-2.0", "inherited", "a/LICENSE.txt"), "a/b/NOTICE": ("Apache-2.0", "inherited", "a/LICENSE.txt"),
        "a/g.c": ("GPL-3.0", "own", None), "own/COPYING": (None, "unknown", "own/COPYING"),
        "own/deep/er/x.c": (None, "unknown", "own/COPYING"), "blank/LICENSE": ("MIT", "inherited", "LICENSE"),
        "blank/x.c": ("MIT", "inherited", "LICENSE")}
    lonely = spark.createDataFrame([("x/y.py", "")], "path string, text string")
    assert [tuple(r) for r in scan_licences(lonely).collect()] == [("x/y.py", None, None, "none", None)]
    assert scan_licences(lonely.limit(0)).collect() == []


def test_whole_texts_and_headers(spark):
    files = {f"{name}/LICENSE": ("Copyright 2021 Nobody in particular\n\n" + re.sub(r"(?<=\S)[ \n](?=\S)", "\n", text), name)
             for name, text in licence_texts()}
    files |= {"apache.sh": (APACHE_HEADER, "Apache-2.0"), "two.c": (GPL_HEADER.format(2), "GPL-2.0"), "three.c": (GPL_HEADER.format(3), "GPL-3.0"),
              "id.rs": ("// SPDX-License-Identifier: LGPL-2.1-or-later\n", "LGPL-2.1"), "other.rs": ("// SPDX-License-Identifier: Zlib\n", None)}
    df = spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")
    assert {r.path: r.license for r in declared_licences(df).collect()} == {p: n for p, (_, n) in files.items() if n}


def test_cosine_against_plain_python(spark):
    known = templates()
    words = lambda t: Counter(re.findall("[a-z0-9]+", t.lower()))
    held = Counter(w for _, t in known for w in words(t))
    vector = lambda t: {w: n * (1 + math.log((1 + len(known)) / (1 + held[w]))) for w, n in words(t).items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    lines = ["Released under the MIT license, see below", "licensed under CC BY SA 4.0 or later", "Licensed under the ISC license by Nobody", "a licence"]
    want = {}
    for line in lines:
        a = vector(line)
        scores = [(-round(sum(x * b.get(w, 0) for w, x in a.items()) / norm(a) / norm(b), 6), n) for n, t in known for b in [vector(t)]]
        below, name = min(scores)
        if -below >= 0.5:
            want[line] = (name, -below)
    df = spark.createDataFrame([(t, t) for t in lines], "path string, text string")
    assert {r.path: (r.license, round(r.cosine, 6)) for r in declared_licences(df, least_cosine=0.5).collect()} == want
    assert len(want) >= 2
