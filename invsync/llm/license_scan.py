"""License scans: find license notices in documents by MinHash and exact containment.

Texts are cut into overlapping windows of words.  A window's signature holds, for
each band, the least two-word shingle under that band's permutation; equal values
retrieve the license templates whose own windows share them.  Each retrieved pair
is then verified exactly: the share of the template's shingles that occur near the
window must reach the threshold.

A window of 8 words taken every 4 words holds any run of 5 words whole.  Such a
run has 4 of the window's 7 shingles, so one band of one row collides with
probability 4/7 and ten bands with 1 - (3/7)**10 = 0.9998; longer notices fill
whole windows and collide with certainty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 8
STRIDE = 4
BANDS = 10
MIN_CONTAINMENT = 0.85
MAX_TEMPLATE_WORDS = 200_000
NOT_WORDS = r"[^\p{L}\p{N}]+"


def _gnu(license: str, name: str, version: str, date: str) -> list[tuple[str, str, str]]:
    """A GNU license's source header (with both usual subjects), short notice and the heading of its full text."""
    telling = f"GNU {name}; version {version}"
    header = (
        "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation, either version {} of the License"
    )
    return [
        *[(license, telling, header.format(subject, name, version)) for subject in ("This program", "This library")],
        (license, telling, f"licensed under the GNU {name} Public License, version {version}."),
        (license, telling, f"GNU {name} Public License Version {version}, {date}"),
    ]


def _creative_commons(code: str, name: str) -> list[tuple[str, str, str]]:
    return [
        (f"CC-{code}-4.0", f"CC {code} 4.0", f"Licensed under CC {code} 4.0."),
        (f"CC-{code}-4.0", f"Commons {name} 4.0", f"Creative Commons {name} 4.0 International"),
    ]


_IDENTIFIERS = (
    "MIT Apache-2.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 AGPL-3.0 MPL-2.0 ISC Zlib Unlicense EPL-1.0 EPL-2.0 BSL-1.0 "
    "CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC-BY-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0"
).split()

# Notices by which common licenses are declared: (license, telling phrases, notice).  The phrases,
# divided by semicolons, tell the license from its relatives and must be there word for word.
LICENSE_NOTICES = (
    ("MIT", "MIT License", "Released under the MIT License."),
    ("MIT", "MIT License", "Licensed under the MIT License."),
    (
        "MIT",
        "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("Apache-2.0", "Version 2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Version 2.0", "Apache License Version 2.0, January 2004"),
    *_gnu("GPL-2.0", "General", "2", "June 1991"),
    *_gnu("GPL-3.0", "General", "3", "29 June 2007"),
    *_gnu("LGPL-2.0", "Library General", "2", "June 1991"),
    *_gnu("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    *_gnu("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    *_gnu("AGPL-3.0", "Affero General", "3", "19 November 2007"),
    ("MPL-2.0", "v 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Version 2.0", "Mozilla Public License Version 2.0"),
    (
        "BSD",
        "",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "ISC",
        "granted provided",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "Zlib",
        "",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software",
    ),
    ("Unlicense", "", "This is free and unencumbered software released into the public domain."),
    ("EPL-1.0", "License v1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-1.0", "v 1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "License 2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "v 2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Version 1.0", "Boost Software License, Version 1.0"),
    *_creative_commons("BY", "Attribution"),
    *_creative_commons("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("CC0-1.0", "CC0 1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "CC0 1.0", "CC0 1.0 Universal"),
    *[(license, f"Identifier {license}", f"SPDX-License-Identifier: {license}") for license in _IDENTIFIERS],
)


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in notices as (license, telling, notice)."""
    return spark.createDataFrame(list(LICENSE_NOTICES), "license string, telling string, notice string")


def _shingles(text: Column) -> Column:
    """Hashes of the text's two-word shingles, in order; words are lower-case letters and digits."""
    words = F.array_remove(F.split(F.lower(text), NOT_WORDS), "")
    return F.transform(F.array(words), lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))),
        F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
        lambda a, b: F.xxhash64(a, b),
    ))[0]


def _window_keys(shingles: Column, start: Column) -> Column:
    """For each band the least of the window's shingles, hashed anew with the band's number."""
    def least(window: Column, band: int) -> Column:
        return F.array_min(F.transform(window, lambda x: F.xxhash64(x, F.lit(band))))

    window = F.slice(shingles, start, WINDOW_WORDS - 1)
    return F.transform(F.array(window), lambda w: F.array(*[least(w, band) for band in range(BANDS)]))[0]


def _windows(shingles: str, stride: int) -> Column:
    """(start, keys) of every window; the last one may be short."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(shingles), F.lit(1)), F.lit(stride))
    cut = F.transform(
        starts, lambda i: F.struct(i.alias("start"), _window_keys(F.col(shingles), i).alias("keys"))
    )
    return F.when(F.size(shingles) > 0, cut)


def scan_licenses(
    docs: DataFrame, templates: DataFrame, doc_id: str = "doc_id", text: str = "text", min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """(doc_id, license, containment, word_start) of each license that a document declares.

    Notices of different licenses may share most of their words, so only the best
    match of each window counts, and the phrases in the templates' column ``telling``,
    if there is one, must all be near.  Null and empty texts declare nothing; repeated ids are merged.  The template table is measured
    first: its window keys are broadcast only below ``MAX_TEMPLATE_WORDS`` words and
    shuffled beyond it."""
    phrases = F.split(F.coalesce(F.col("telling"), F.lit("")) if "telling" in templates.columns else F.lit(""), ";")
    telling = F.flatten(F.transform(phrases, _shingles)).alias("telling")
    prepared = templates.where("notice is not null").select("license", telling, _shingles(F.col("notice")).alias("wanted")).where(F.size("wanted") > 0)
    total = prepared.agg(F.coalesce(F.sum(F.size("wanted")), F.lit(0))).first()[0]
    keys = (
        prepared.select("license", "telling", "wanted", F.explode(_windows("wanted", 1)).alias("w"))
        .select("license", "telling", "wanted", F.posexplode("w.keys").alias("band", "key"))
        .distinct()
    )
    if total <= MAX_TEMPLATE_WORDS:
        keys = F.broadcast(keys)
    windows = (
        docs.select(F.col(doc_id).alias("doc_id"), _shingles(F.coalesce(F.col(text), F.lit(""))).alias("found"))
        .select("doc_id", "found", F.explode(_windows("found", STRIDE)).alias("w"))
        .select("doc_id", "found", F.col("w.start").alias("start"), F.posexplode("w.keys").alias("band", "key"))
    )
    reach = F.size("wanted")
    first = F.greatest(F.col("start") - reach, F.lit(1))
    near = F.slice("found", first, 2 * reach + WINDOW_WORDS)
    share = F.size(F.array_intersect("wanted", near)) / F.size(F.array_distinct("wanted"))
    return (
        windows.join(keys, ["band", "key"])
        .where((share >= min_containment) & (F.size(F.array_except("telling", near)) == 0))
        .select("doc_id", "start", "license", reach.alias("length"), share.alias("containment"))
        .groupBy("doc_id", "start")
        .agg(F.max(F.struct("containment", "length", "license")).alias("best"))
        .select("doc_id", "best.license", "best.containment", (F.col("start") - 1).alias("word_start"))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("word_start").alias("word_start"))
    )
