"""Licence scan of a file tree: sparse TF-IDF cosine to templates, then inheritance by directory.

Every line of every file that speaks of a licence is compared with the templates, and so are neighbouring
comment lines taken together, as notices are often wrapped.  Of a licence file (``LICENSE``, ``COPYING``, ...)
the title lines together and the whole text are compared too.  A file without a licence of its own inherits that of the
licence file in its directory or else in the nearest directory above, found by joins on directory
paths.  Everything runs in DataFrame operations; templates are the only broadcast data.

A null or empty text has no licence of its own.  A null path has no directory, so it inherits nothing.  Ties
go to the licence that is first in the alphabet.  Repeated rows get the same answer, and extra columns
pass through.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Identifiers of the SPDX list for each licence.
SPDX = {
    "Apache-2.0": ("Apache-2.0",),
    "Artistic-1.0": ("Artistic-1.0", "Artistic-1.0-Perl"),
    "BSD-3-Clause": ("BSD-3-Clause",),
    "CC-BY-4.0": ("CC-BY-4.0",),
    "CC-BY-NC-4.0": ("CC-BY-NC-4.0",),
    "CC-BY-SA-4.0": ("CC-BY-SA-4.0",),
    "CC0-1.0": ("CC0-1.0",),
    "GPL-1.0": ("GPL-1.0", "GPL-1.0-only", "GPL-1.0-or-later"),
    "GPL-2.0": ("GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"),
    "GPL-3.0": ("GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    "ISC": ("ISC",),
    "LGPL-2.0": ("LGPL-2.0", "LGPL-2.0-only", "LGPL-2.0-or-later"),
    "LGPL-2.1": ("LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"),
    "LGPL-3.0": ("LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "MIT": ("MIT",),
    "MPL-1.1": ("MPL-1.1",),
    "MPL-2.0": ("MPL-2.0",),
}
#: First lines of whole licence texts.  They match exactly, so they outweigh any other licence that the text mentions.
TITLES = (
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Artistic-1.0", 'The "Artistic License" Preamble'),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", "ISC License"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", "MIT License"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
)
#: Licence and the notice by which files usually state it.
TEMPLATES = (
    *((k, f"SPDX-License-Identifier: {x}") for k, ids in SPDX.items() for x in ids),
    *TITLES,
    ("GPL-1.0", _GNU_NOTICE.format("General", 1)),
    ("GPL-2.0", _GNU_NOTICE.format("General", 2)),
    ("GPL-3.0", _GNU_NOTICE.format("General", 3)),
    ("LGPL-2.0", _GNU_NOTICE.format("Library General", 2)),
    ("LGPL-2.1", _GNU_NOTICE.format("Lesser General", 2.1)),
    ("LGPL-3.0", _GNU_NOTICE.format("Lesser General", 3)),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
#: A line is compared with the templates if it holds one of these, in any letter case.
CUES = "licen[cs]e|spdx|hereby granted|redistribution and use"
LICENSE_FILE = "(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
#: A comment line and what it says.
_COMMENT = r"^\s*(?:#+|//+|/?\*+|--+|;+|%+)\s*(.*?)\s*$"
_TERM_BREAK = r"[^a-z0-9.-]+|[.-]+(?![a-z0-9])"


def _terms(text: str) -> Counter[str]:
    return Counter(t for t in re.split(_TERM_BREAK, text.lower()) if t)


def template_vectors(templates: Sequence[tuple[str, str]]) -> tuple[list[dict], float]:
    """Sparse unit-length vectors of the templates, by term, and the idf of unknown terms."""
    counted = [_terms(text) for _, text in templates]
    total = len(templates)
    idf = {t: math.log((1 + total) / (1 + sum(t in c for c in counted))) + 1 for c in counted for t in c}
    norms = [math.sqrt(sum((n * idf[t]) ** 2 for t, n in c.items())) for c in counted]
    rows = []
    for t, i in sorted(idf.items()):
        uses = [(n, k, c[t] * i / norms[n]) for n, ((k, _), c) in enumerate(zip(templates, counted, strict=True)) if t in c]
        rows.append({"term": t, "idf": i, "uses": [{"template": n, "license": k, "weight": w} for n, k, w in uses]})
    return rows, math.log(1 + total) + 1


def own_licenses(files: DataFrame, templates: Sequence[tuple[str, str]], least: float) -> DataFrame:
    """(``path``, ``text_key``, ``own``): the best licence with a cosine of ``least`` or more."""
    rows, unknown = template_vectors(templates)
    spark = files.sparkSession
    uses = "array<struct<template: int, license: string, weight: double>>"
    kind = f"array<struct<term: string, idf: double, uses: {uses}>>"
    # A few hundred terms of the templates.
    vectors = F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind))))
    lines = F.filter(F.split("text", "\n"), lambda x: F.lower(x).rlike(CUES))
    name = F.regexp_extract("path", "[^/]*$", 0)
    # Code and blank comment lines become empty, so they end a block.
    said = F.transform(F.split("text", "\n"), lambda x: F.regexp_extract(x, _COMMENT, 1))
    blocks = F.filter(F.split(F.array_join(said, "\n"), "\n{2,}"), lambda x: x.contains("\n") & F.lower(x).rlike(CUES))
    title = F.array_join(F.slice(F.filter(F.split("text", "\n"), lambda x: F.btrim(x) != ""), 1, 2), "\n")
    whole = F.when(name.rlike(LICENSE_FILE), F.array(title, F.col("text"))).otherwise(F.array().cast("array<string>"))
    notices = files.filter(F.lower("text").rlike(CUES)).select(
        "path", "text_key", F.posexplode(F.concat(lines, blocks, F.coalesce(whole, F.array().cast("array<string>")))).alias("unit", "notice")
    )
    terms = notices.select("path", "text_key", "unit", F.explode(F.split(F.lower("notice"), _TERM_BREAK)).alias("term"))
    counted = terms.filter("term != ''").groupBy("path", "text_key", "unit", "term").count().join(vectors, "term", "left")
    weight = F.col("count") * F.coalesce("idf", F.lit(unknown))
    # Template -1 gathers the squared length of the notice itself.
    length = F.struct(F.lit(-1).alias("template"), F.lit("").alias("license"), weight.alias("weight"))
    parts = counted.select(
        "path", "text_key", "unit", weight.alias("w"), F.explode(F.concat(F.array(length), F.coalesce("uses", F.array().cast(uses)))).alias("use")
    )
    unit = ["path", "text_key", "unit"]
    products = parts.groupBy(*unit, "use.template", "use.license").agg(F.sum(F.col("w") * F.col("use.weight")).alias("product"))
    nearest = F.min_by(F.struct("product", "license"), F.when(F.col("template") >= 0, F.struct(-F.round("product", 9), "license")))
    norm = F.sqrt(F.max(F.when(F.col("template") < 0, F.col("product"))))
    scored = products.groupBy(*unit).agg(nearest.alias("n"), norm.alias("norm"))
    scored = scored.select("path", "text_key", F.struct((F.col("n.product") / F.col("norm")).alias("score"), "n.license").alias("o"))
    scored = scored.filter(F.col("o.score") >= least)
    best = F.min_by(F.col("o"), F.struct(-F.col("o.score"), F.col("o.license")))
    return scored.groupBy("path", "text_key").agg(best.alias("own"))


def scan_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = 0.6
) -> DataFrame:
    """``files`` (with ``path`` and ``text``) and their ``license``, ``score`` and ``license_from``.

    ``license_from`` is the file's own path or the directory it inherits from; all three are null
    for a file without a licence.
    """
    columns = files.columns
    files = files.withColumn("text_key", F.xxhash64("text"))
    own = own_licenses(files, templates, least)
    own = own.select(F.col("path").alias("_path"), F.col("text_key").alias("_key"), "own")
    files = files.join(own, F.col("path").eqNullSafe(F.col("_path")) & (F.col("text_key") == F.col("_key")), "left")
    files = files.withColumn("_dir", F.regexp_replace("path", "/?[^/]*$", ""))
    licensed = (
        own.filter(F.regexp_extract("_path", "[^/]*$", 0).rlike(LICENSE_FILE))
        .groupBy(F.regexp_replace("_path", "/?[^/]*$", "").alias("above"))
        .agg(F.min_by("own", F.struct(-F.col("own.score"), F.col("own.license"))).alias("given"))
    )
    folders = files.select("_dir").filter("_dir is not null").distinct()
    parts = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        folders.select("_dir", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy(F.col("_dir").alias("_folder"))
        .agg(F.max_by(F.struct("given", "above"), F.length("above")).alias("_up"))
    )
    files = files.join(inherited, F.col("_dir") == F.col("_folder"), "left")
    return files.select(
        *[c for c in columns if c not in ("license", "score", "license_from")],
        F.coalesce("own.license", "_up.given.license").alias("license"),
        F.coalesce("own.score", "_up.given.score").alias("score"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("_up.above")).alias("license_from"),
    )
