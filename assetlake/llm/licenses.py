"""Licences of files: known texts recognised by TF-IDF cosine, and directories'
licence files inherited by what lies below them.

A file is compared whole with full licence texts, and each of its lines,
sentences and paragraphs with standard headers and one-sentence notices.  What
a whole file says goes before what it quotes: a BSD licence file that repeats an
Apache header for bundled code is a BSD licence.  Only texts that can reach the
wanted similarity are compared: passages must hold one of the few weightiest
words of a header, whole files enough of a licence's weight.  Word weights come
from how many of all files hold a word.

Defined results: a NULL text holds no licence; a NULL path lies in no directory
and inherits nothing; below a licence file whose text is not recognised the
licence is NULL and ``license_file`` names that file; of equally similar licences
the last by name wins; rows that repeat a path share what is found in any of
them; input columns named ``license``, ``score``, ``license_from`` or
``license_file`` are replaced; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlake.llm.working import WorkingTables

#: One-sentence notices and standard headers by SPDX identifier, as they stand in the files they cover.
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at""",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "GPL-2.0-or-later",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.""",
    ),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    (
        "LGPL-2.1-or-later",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version.""",
    ),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
]
#: Full licence texts, in files named by SPDX identifier.
LICENSE_TEXTS = Path(__file__).parent / "license_texts"
#: Least cosine of a text and a licence.
SIMILAR = 0.8
#: Files that license their directory.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
#: Of these, files that often only name authors; they count if they hold a known notice.
ATTRIBUTION_FILE = r"(?i)^notice([._-].*)?$"


def full_texts() -> list[tuple[str, str]]:
    return [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(LICENSE_TEXTS.glob("*.txt"))]


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def known_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def weigh(texts: list[tuple[str, str]], files_with: dict[str, int], files: int) -> list[dict[str, float]]:
    """Each known text as a vector of length one."""
    vectors = []
    for _, text in texts:
        found = known_words(text)
        weights = {w: found.count(w) * math.log((files + 1) / (files_with.get(w, 0) + 0.5)) for w in set(found)}
        length = math.sqrt(sum(x * x for x in weights.values()))
        vectors.append({w: x / length for w, x in weights.items()})
    return vectors


def telling_words(vector: dict[str, float], similar: float) -> list[str]:
    """The weightiest words, so many that a passage without any of them is less
    than ``similar``."""
    rest, chosen = 1.0, []
    for word, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
        if rest < similar * similar - 1e-9:
            break
        chosen.append(word)
        rest -= weight * weight
    return chosen


def files_per_word(texts: DataFrame) -> DataFrame:
    """``(word, files)``: how many rows of column ``text`` hold each word."""
    return texts.select(F.explode(F.array_distinct(words(F.col("text")))).alias("word")).groupBy("word").agg(F.count("*").alias("files"))


def passages(text: Column) -> Column:
    """Lines, sentences, and paragraphs: what lies between lines without words."""
    lines = F.split(text, r"[\r\n]+")
    sentences = F.split(text, r"(?<=[.!?])\s+|[\r\n]+")
    paragraphs = F.split(text, r"(\r\n|\r|\n)[^\p{L}\p{N}\r\n]*(\r\n|\r|\n)")
    return F.array_union(F.array_union(lines, sentences), paragraphs)


def vector_table(frame: DataFrame, vectors: list[dict[str, float]]) -> DataFrame:
    """``(word, weights)``, an entry of ``weights`` for each vector; as large as
    the known texts have words."""
    rows = [(w, [v.get(w, 0.0) for v in vectors]) for w in sorted(set().union(*vectors))]
    return F.broadcast(frame.sparkSession.createDataFrame(rows, "word string, weights array<double>"))


def most_similar(terms: DataFrame, frequencies: DataFrame, count: int, texts: list[tuple[str, str]], vectors: list[dict[str, float]]) -> DataFrame:
    """``(path, score, license)`` for each text in ``terms``, which has a row
    ``(path, row, word)`` for each of its words."""
    weight = F.col("times") * F.log((count + 1) / (F.col("files") + 0.5))
    weighed = terms.groupBy("path", "row", "word").agg(F.count("*").alias("times")).join(frequencies, "word").withColumn("weight", weight)
    products = [F.sum(F.col("weight") * F.coalesce(F.col("weights")[k], F.lit(0.0))).alias(f"product_{k}") for k in range(len(texts))]
    scored = weighed.join(vector_table(terms, vectors), "word", "left").groupBy("path", "row").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"), *products)
    options = [F.struct((F.col(f"product_{k}") / F.col("length")).alias("score"), F.lit(name).alias("license")) for k, (name, _) in enumerate(texts)]
    return scored.select("path", F.array_max(F.array(*options)).alias("best")).select("path", "best.*")


def resembling_files(files: DataFrame, vectors: list[dict[str, float]], similar: float) -> DataFrame:
    """``(path, row)`` of files that hold enough words of a full text: the cosine
    is at most the root of the squared weights of the words that both have."""
    held = files.select("path", "row", F.explode(F.array_distinct(words(F.col("text")))).alias("word")).join(vector_table(files, vectors), "word")
    shares = [F.sum(F.col("weights")[k] * F.col("weights")[k]).alias(f"share_{k}") for k in range(len(vectors))]
    shared = held.groupBy("path", "row").agg(*shares)
    return shared.where(F.greatest(*[F.col(f"share_{k}") for k in range(len(vectors))], F.lit(0.0)) >= similar * similar - 1e-9).select("path", "row")


def recognise(files: DataFrame, tables: WorkingTables, headers: list[tuple[str, str]], texts: list[tuple[str, str]], similar: float) -> DataFrame:
    """``(path, own)``: the licence of each file that has one; ``own`` has
    ``whole`` (1 if the file is the licence's text), ``score`` and ``license``."""
    count = files.count()
    frequencies = tables.save("frequencies", files_per_word(files))
    wanted = sorted({w for _, text in headers + texts for w in known_words(text)})
    asked = F.broadcast(files.sparkSession.createDataFrame([(w,) for w in wanted], "word string"))
    files_with = dict(frequencies.join(asked, "word", "left_semi").select("word", "files").collect())

    vectors = weigh(headers, files_with, count)
    telling = sorted({w for vector in vectors for w in telling_words(vector, similar)})
    holds = r"(?iu)(?<![\p{L}\p{N}])(" + "|".join(telling) + r")(?![\p{L}\p{N}])"
    parts = files.where(F.col("text").rlike(holds)).select("path", F.explode(passages(F.col("text"))).alias("text"))
    parts = parts.where(F.col("text").rlike(holds)).withColumn("row", F.monotonically_increasing_id())
    terms = tables.save("passages", parts.select("path", "row", F.explode(words(F.col("text"))).alias("word")))
    quoted = most_similar(terms, frequencies, count, headers, vectors)

    vectors = weigh(texts, files_with, count)
    told = files.where("path is not null").withColumn("row", F.xxhash64("text"))
    alike = tables.save("resembling", resembling_files(told, vectors, similar))
    terms = told.join(alike, ["path", "row"], "left_semi").dropDuplicates(["path", "row"]).select("path", "row", F.explode(words(F.col("text"))).alias("word"))
    whole = most_similar(terms, frequencies, count, texts, vectors)

    found = quoted.withColumn("whole", F.lit(0)).unionByName(whole.withColumn("whole", F.lit(1))).where(F.col("score") >= similar)
    return found.groupBy("path").agg(F.max(F.struct("whole", "score", "license")).alias("own"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def inherited_licenses(paths: DataFrame, own: DataFrame) -> DataFrame:
    """``(directory, inherited)``: for each directory of ``paths``, the licence
    file in it or in its nearest ancestor that has one, known or not."""
    name = F.regexp_extract("path", "[^/]*$", 0)
    files = paths.where(name.rlike(LICENSE_FILE)).distinct().join(own, "path", "left")
    files = files.where(F.col("own").isNotNull() | ~name.rlike(ATTRIBUTION_FILE))
    granted = files.groupBy(_directory(F.col("path")).alias("ancestor")).agg(F.max(F.struct("own.score", "own.license", "path")).alias("grant"))
    parts = F.split("directory", "/")
    up = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), "/").alias("path")))
    ancestors = paths.select(_directory(F.col("path")).alias("directory")).distinct().select("directory", F.explode(up).alias("up"))
    found = ancestors.select("directory", "up.depth", F.col("up.path").alias("ancestor")).join(granted, "ancestor")
    return found.groupBy("directory").agg(F.max(F.struct("depth", "grant")).alias("nearest")).select("directory", F.col("nearest.grant").alias("inherited"))


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", headers: list[tuple[str, str]] = HEADERS, texts: list[tuple[str, str]] | None = None, similar: float = SIMILAR) -> DataFrame:
    """Add ``license``, ``score``, ``license_from`` (``file`` or ``directory``)
    and ``license_file`` to the rows of ``files``.  ``headers`` and full ``texts``
    are pairs of a licence's name and what it says."""
    tables = WorkingTables(files.sparkSession, "licenses")
    told = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    own = tables.save("own", recognise(told, tables, headers, full_texts() if texts is None else texts, similar))
    inherited = tables.save("inherited", inherited_licenses(told.select("path"), own))
    found = files.drop("license", "score", "license_from", "license_file").withColumns({"__path": F.col(path_col), "__directory": _directory(F.col(path_col))})
    found = found.join(own.select(F.col("path").alias("__path"), F.col("own").alias("__own")), "__path", "left")
    found = found.join(inherited.select(F.col("directory").alias("__directory"), F.col("inherited").alias("__inherited")), "__directory", "left")
    has_own = F.col("__own").isNotNull()
    return found.withColumns(
        {
            "license": F.coalesce("__own.license", "__inherited.license"),
            "score": F.coalesce("__own.score", "__inherited.score"),
            "license_from": F.when(has_own, "file").when(F.col("__inherited").isNotNull(), "directory"),
            "license_file": F.when(has_own, F.col("__path")).otherwise(F.col("__inherited.path")),
        }
    ).drop("__path", "__directory", "__own", "__inherited")
