"""Quality rules, license notices and shards against plain Python versions."""

from __future__ import annotations

import re
import zlib

import pytest
from pyspark.sql import functions as F

from invsync.llm import license_scan, quality_rules, sharding

SCHEMA = "doc_id bigint, text string, kept int"  # one column clashes with a result's name
PROSE = "the cat sat on a mat and it was warm there for the whole of that long day"


def docs(spark, *texts):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], SCHEMA)


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark):
    texts = [None, "", " \n\t", PROSE, f"{PROSE}\n{PROSE}\n\n{PROSE} x", "a b c d e a b c d e f", "é ü # $ x", "w " * 3000, "one", "a b c d e"]
    found = quality_rules.judge(docs(spark, *texts)).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in quality_rules.COUNTS) for r in found] == [counts(t) for t in texts]


def test_only_good_prose_stays(spark):
    symbols = " ".join(f"{w}###" for w in PROSE.split())
    table = docs(spark, PROSE, None, "too short", symbols, f"{PROSE} {PROSE}", "ZXQ!! VBN!! " * 1 + "QWX!! RTP!! LKJ!! MNB!! CVX!! PLM!! OKN!! IJB!!")
    kept = quality_rules.keep_good(table)
    assert kept.columns == table.columns
    assert [r["doc_id"] for r in kept.collect()] == [0]
    assert quality_rules.keep_good(table.limit(0)).count() == 0


def test_clean_prose_stays_in_any_language_and_length(spark):
    short = "Bright kettles hummed while seven patient gardeners watered tall purple lupins"
    polish = " ".join(f"młynarz{i} karmił{i} gołębie{i}" for i in range(20))
    refrain = "\n".join(f"Waves{i} rolled{i} past{i} harbour{i} lights{i}\nHo!" for i in range(6))
    rows = [(0, short, "en"), (1, polish, "pl"), (2, refrain, "en"), (3, polish, "en")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r["doc_id"] for r in quality_rules.keep_good(table).collect()) == [0, 1, 2]


def jump(key: int, shards: int) -> int:
    at, following, key = -1, 0, key % 2**64
    while following < shards:
        at = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_shards_follow_jump_hash_and_slots_have_no_gaps(spark):
    table = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(0).alias("slot"))
    more = spark.createDataFrame([(None, None, 0), (5, "again", 0), (5, "again", 0)], "doc_id bigint, text string, slot int")
    table = table.union(more)
    rows = sharding.shard_documents(table, 12).join(table.select("doc_id", F.xxhash64("doc_id").alias("key")).distinct(), "doc_id").collect()
    assert all((r["shard"], r["grown_shard"]) == (jump(r["key"], 12), jump(r["key"], 13)) for r in rows)
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {12}
    every = sharding.shard_documents(table, 12).collect()
    assert len(every) == 3003
    for shard in range(12):
        slots = sorted(r["slot"] for r in every if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    empty = next(r for r in every if r["doc_id"] is None)
    assert (empty["size"], empty["text_crc32"]) == (16, zlib.crc32(b""))


@pytest.mark.parametrize("before", range(0, 9))
def test_short_notice_is_found_wherever_it_stands(spark, before):
    text = "filler " * before + "Released under the MIT License. " + "tail " * 7
    found = license_scan.scan_licenses(docs(spark, text, None, "", "the license of the work"), license_scan.license_templates(spark))
    assert [(r["doc_id"], r["license"]) for r in found.collect()] == [(0, "MIT")]


def test_similar_notices_are_told_apart(spark):
    text = "This work is licensed under the GNU General Public License, version 3."
    found = license_scan.scan_licenses(docs(spark, text), license_scan.license_templates(spark)).collect()
    assert [r["license"] for r in found] == ["GPL-3.0"]


def test_standard_headers_get_their_own_license(spark):
    header = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    want = {
        header.format("program", "General", "2"): "GPL-2.0",
        header.format("program", "General", "3"): "GPL-3.0",
        header.format("program", "Affero General", "3"): "AGPL-3.0",
        header.format("library", "Lesser General", "3"): "LGPL-3.0",
        header.format("library", "Lesser General", "2.1"): "LGPL-2.1",
        "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n\n Copyright (C) 1989, 1991": "GPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "// SPDX-License-Identifier: ISC": "ISC",
    }
    found = license_scan.scan_licenses(docs(spark, *want), license_scan.license_templates(spark)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["license"]) for r in found] == list(enumerate(want.values()))
