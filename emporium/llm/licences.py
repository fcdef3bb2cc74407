"""Find the licence of every file: by its own notice, header or text, else from the nearest directory.

Lines, paragraphs and comment blocks of a file, and licence files as a whole,
are compared with notices, standard headers and full texts of common licences
by TF-IDF cosine.  A licence file covers its directory; a file without a notice
of its own inherits from the nearest ancestor directory that has one.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files as package_files
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import broadcast_if_small, stored

# Notices and standard headers as they commonly stand in files, by SPDX identifier.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} License
as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."""
NOTICES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        "GNU Affero General Public License Version 3, 19 November 2007",
        _GNU_HEADER.format("Affero General Public", 3),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    ],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license", "Released under the BSD 3-Clause License"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "GNU General Public License, version 2", _GNU_HEADER.format("General Public", 2)],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU General Public License, version 3", _GNU_HEADER.format("General Public", 3)],
    "ISC": ["Released under the ISC License"],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License, version 2.1", _GNU_HEADER.format("Lesser General Public", 2.1)],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License, version 3", _GNU_HEADER.format("Lesser General Public", 3)],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
# Paragraphs that open the full text of a licence and occur in no other.
OPENINGS = {"MIT": "Permission is hereby granted", "ISC": "Permission to use, copy"}
LEAST_COSINE = 0.75
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.[a-z]+)?$"
SPLIT = "[^a-z0-9]+|(?<=[a-z])(?=[0-9])"
# Every template has one of these words, so a part of a file without any is no notice.
TELLING = r"(?i)licen[sc]e|permission|redistribut|copyright"
_PARAGRAPHS = r"\n[^\p{L}\p{N}\n]*(?=\n)"
_SENTENCES = r"\n|(?<=[.!?])\s+(?=\p{Lu})"
_COMMENTS = r"(?m)(?:^[\x20\t]*(?:#|//|/?\*|--|;|%)[^\n]*+\n?)++"


def _tokens(text: str) -> list[str]:
    return [w for w in re.split(SPLIT, text.lower()) if w]


def licence_templates() -> list[tuple[str, str, bool]]:
    """Rows (licence, text, exact): ``exact`` ones count only where all their numbers occur, which tells versions apart."""
    found = [(name, text, True) for name, texts in NOTICES.items() for text in texts]
    for file in sorted(package_files("emporium.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        found.append((name, text, False))
        found += [(name, part, False) for part in text.split("\n\n") if name in OPENINGS and part.startswith(OPENINGS[name])]
    return found


def _parts() -> Column:
    """Parts of a file that may be a notice: sentences, paragraphs, comment blocks, and licence files as a whole."""
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    parts = F.concat(F.split("text", _SENTENCES), F.split("text", _PARAGRAPHS), F.regexp_extract_all("text", F.lit(_COMMENTS), F.lit(0)), whole)
    return F.array_distinct(F.filter(parts, lambda p: p.rlike(TELLING)))


def find_licences(files: DataFrame, templates: list[tuple[str, str, bool]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """Name the licence of every file; one row per input row.

    ``files`` needs path and text; other columns are not read.  Returns ``path,
    licence, similarity, found_in``: found_in is the path itself, or the
    directory a licence was inherited from.  A file without any has NULLs.  Of
    several notices the most similar one counts, ties going to the first name.
    Rows that share a path are one file: a notice in any of them counts for all.
    A NULL text has no notice and a NULL path inherits nothing.
    """
    templates = templates or licence_templates()
    words = sorted({w for _, text, _ in templates for w in _tokens(text)})
    n = files.count()
    own = F.array_intersect(F.split(F.lower(F.coalesce("text", F.lit(""))), SPLIT), F.array(*map(F.lit, words)))
    seen = {r["w"]: r["count"] for r in files.select(F.explode(own).alias("w")).groupBy("w").count().collect()}  # template words only
    idf = {w: log((n + 1) / (seen.get(w, 0) + 1)) + 1 for w in words}
    rows = []
    for t, (licence, text, exact) in enumerate(templates):
        counts = Counter(_tokens(text))
        length = sqrt(sum((c * idf[w]) ** 2 for w, c in counts.items()))
        numbers = {w for w in counts if exact and w.isdigit()}
        rows += [(w, t, licence, c * idf[w] / length, w in numbers, len(numbers)) for w, c in counts.items()]
    spark = files.sparkSession
    weights = spark.createDataFrame(rows, "word string, template int, licence string, weight double, number boolean, numbers int")
    known = spark.createDataFrame(list(idf.items()), "word string, idf double")

    parts = files.where("path is not null").where(F.col("text").rlike(TELLING)).select("path", F.explode(_parts()).alias("part"))
    counted = (
        parts.select("path", F.xxhash64("part").alias("part"), F.array_remove(F.split(F.lower("part"), SPLIT), "").alias("words"))
        .dropDuplicates(["path", "part"])
        .select("path", "part", F.explode("words").alias("word"))
        .groupBy("path", "part", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(known), "word", "left")
        .withColumn("value", F.col("n") * F.coalesce("idf", F.lit(log(n + 1) + 1)))
    )
    counted = stored(counted, "notice-words")
    lengths = counted.groupBy("path", "part").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    products = (
        counted.join(F.broadcast(weights), "word")
        .groupBy("path", "part", "template", "licence", "numbers")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("dot"), F.count_if("number").alias("met"))
        .where("met = numbers")
    )
    found = products.join(lengths, ["path", "part"]).select("path", "licence", F.round(F.col("dot") / F.col("length"), 9).alias("similarity"))
    best = found.where(F.col("similarity") >= least).groupBy("path").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "licence")).alias("own"))
    best = stored(best.select("path", "own.licence", (-F.col("own.far")).alias("similarity")), "notices")

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    covering = best.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(F.max(F.struct("similarity", "licence")).alias("c"))
    covering = broadcast_if_small(stored(covering.select("folder", F.struct("c.licence", "c.similarity").alias("covered")), "covered-folders"), 200)
    levels = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(levels)), lambda d: F.struct(d.alias("depth"), F.array_join(F.slice(levels, F.lit(1), d), "/").alias("folder")))
    paths = files.select("path").where("path is not null").distinct()
    inherited = (
        paths.join(best.select("path"), "path", "left_anti")
        .select("path", F.explode(above).alias("a"))
        .select("path", "a.*")
        .join(covering, "folder")
        .groupBy("path")
        .agg(F.max_by(F.struct("covered", "folder"), "depth").alias("i"))
        .select("path", F.col("i.covered.licence").alias("licence"), F.col("i.covered.similarity").alias("similarity"), F.col("i.folder").alias("found_in"))
    )
    return files.select("path").join(best.withColumn("found_in", F.col("path")).unionByName(inherited), "path", "left")
