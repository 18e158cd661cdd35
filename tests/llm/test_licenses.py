"""Full licence texts, headers, and what only quotes them."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from assetlake.llm import licenses

FULL = dict(licenses.full_texts())
APACHE_HEADER = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software is distributed on an "AS IS" BASIS.

import os
"""
GPL_HEADER = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main;
"""


@pytest.fixture(scope="module")
def files():
    """Made-up projects with real licence texts, some with other holders and line breaks."""
    rows = [(f"{name}/LICENSE", text.replace("the copyright holders", "2020 Ada Example and others")) for name, text in FULL.items()]
    rows += [(f"{name}/src/code.c", "int x;") for name in FULL]
    rows += [("wrapped/COPYING", re.sub(r"\s+", " ", FULL["MIT"])), ("bundling/LICENSE", f"{FULL['BSD-3-Clause']}\n\nBundled code:\n\n{APACHE_HEADER}")]
    rows += [("headers/a.py", APACHE_HEADER), ("headers/b.c", GPL_HEADER), ("headers/c.txt", "See below. Released under the MIT License. Have fun with it, and write to us.")]
    rows += [(f"prose/{k}.txt", f"People of town {k} may use the software and its source without any fee or warranty.") for k in range(60)]
    return rows + [("prose/empty.txt", ""), ("prose/null.txt", None)]


@pytest.fixture(scope="module")
def found(spark, files):
    table = spark.createDataFrame(files, "path string, text string")
    return {r["path"]: r for r in licenses.scan_licenses(table).collect()}


def test_full_texts_are_told_apart_and_inherited(found):
    for name in FULL:
        assert (found[f"{name}/LICENSE"]["license"], found[f"{name}/LICENSE"]["license_from"]) == (name, "file")
        assert (found[f"{name}/src/code.c"]["license"], found[f"{name}/src/code.c"]["license_file"]) == (name, f"{name}/LICENSE")
    assert found["wrapped/COPYING"]["license"] == "MIT"


def test_a_licence_that_quotes_a_header_stays_itself(found):
    assert found["bundling/LICENSE"]["license"] == "BSD-3-Clause"


def test_headers_over_several_lines_and_notices_within_lines(found):
    assert [found[f"headers/{name}"]["license"] for name in ("a.py", "b.c", "c.txt")] == ["Apache-2.0", "GPL-3.0-or-later", "MIT"]


def test_prose_about_licences_has_none(found):
    assert {r["license"] for path, r in found.items() if path.startswith("prose/")} == {None}


def test_scores_equal_plain_cosines(files, found):
    held = [Counter(re.findall(r"[^\W_]+", (text or "").lower())) for _, text in files]
    having = Counter(w for words in held for w in words)

    def vector(words):
        return {w: n * math.log((len(files) + 1) / (having[w] + 0.5)) for w, n in words.items()}

    def cosine(a, b):
        return sum(x * b.get(w, 0.0) for w, x in a.items()) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    known = {name: vector(Counter(re.findall(r"[^\W_]+", text.lower()))) for name, text in FULL.items()}
    for (path, _), words in zip(files, held):
        if path.endswith(("LICENSE", "COPYING")):
            best = max((cosine(vector(words), other), name) for name, other in known.items())
            assert found[path]["license"] == best[1] and found[path]["score"] == pytest.approx(best[0])
