"""Ranked search, packing and vector codes against plain computations; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from tokenizers import Tokenizer

from invsync.llm import lexical_search, packing, vector_codes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    bags = [(i, Counter(plain_terms(t))) for i, t in docs]
    bags = [(i, b, b.total()) for i, b in bags if b]
    count, total = len(bags), sum(n for _, _, n in bags)
    held = Counter(term for _, b, _ in bags for term in b)
    found = []
    for item, text in {(i, t) for i, t in items if t is not None}:
        scores = []
        for doc, bag, n in bags:
            m = 100 - 75 + 75 * n * count // total
            score = 0
            for term in plain_terms(text):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * held[term] + 1)))
                score += weight * (10**9 * bag[term] // (1000 * bag[term] + 8 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return sorted(found)


def search(spark, docs, items):
    rows = lexical_search.search_items(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, rank int, item string"),
        spark.createDataFrame(items, "item_id bigint, text string"),
    )
    assert rows.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    return sorted(tuple(r) for r in rows.collect())


def test_search_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(3)
    words = ["the", "The", "sea", "Ébène", "ébène", "river-bank", "x2", "ſ", "of", "far", "&", "mill_pond", " a"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 12)))) for i in range(300)]
    docs += [(i, "The sea, the sea") for i in range(1000, 1100)]
    docs += [(2000, None), (2001, ""), (2002, "sea " * 30000), (7, "the sea"), (7, "the sea"), (None, "sea")]
    items = [(1, "The sea of x2"), (2, "ébène ébène far"), (3, None), (4, "absent"), (5, "&"), (1, "The sea of x2"), (6, "mill river " * 40)]
    expected = plain_search(docs, items)
    assert search(spark, docs, items) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 40)
    monkeypatch.setattr(lexical_search, "_EXACT", 1)
    assert search(spark, docs, items) == expected


def test_search_of_nothing(spark):
    assert search(spark, [], [(1, "a")]) == []
    assert search(spark, [(1, "a")], []) == []
    assert search(spark, [(1, None)], [(1, "a"), (2, None)]) == []


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_are_powers_of_two():
    for tokens in [1, 2, 3, 4095, 4096, 4097, 12289, 10**6 + 7]:
        lengths = packing.piece_lengths(tokens)
        assert sum(lengths) == tokens and lengths == sorted(lengths, reverse=True)
        assert all(n & (n - 1) == 0 and n <= 4096 for n in lengths)
        assert len(set(lengths) - {4096}) == len([n for n in lengths if n < 4096])


def test_tokenizers_that_keep_white_space_see_whole_texts(tokenizer):
    coder = packing.WordCoder(os.path.join(os.path.dirname(tokenizer), "byte_bpe_50k.json"))
    text = "Some  words\n and more "
    assert not coder.by_word and packing.WordCoder(tokenizer).by_word
    assert np.frombuffer(coder.encode(text), "<u4").tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_forgotten_words_are_encoded_again(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    coder = packing.WordCoder(tokenizer)
    for text in ["one two three four", "one five", "six one seven eight", "two nine", "one two"] * 2:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_new_words_reach_the_tokenizer_in_groups(tokenizer):
    coder = packing.WordCoder(tokenizer)
    library = coder.tokenizer
    coder.tokenizer = Mock(wraps=library)
    odd = ["", "\u0301b", "e\u0301", "İ", "\u1112\u1161\u11ab", "\t", "a\r\u3000", "\u2003", "<|endoftext|>", "x<|endoftext|>y", "\x01", "😀's", "\u00a0"]
    text = " ".join(f"{word}{odd[i % len(odd)]} {odd[i % 11]}" for i, word in enumerate(map(str, range(3000))))
    assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    given = [call.args[0] for call in coder.tokenizer.method_calls]
    assert sum(1 if isinstance(texts, str) else len(texts) for texts in given) < 10


def test_pieces_do_not_depend_on_chunks(spark, tokenizer, monkeypatch):
    texts = ["one two", "", "three " * 50, "four", "", "five six " * 9, "seven"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    expected = sorted(map(tuple, packing.token_pieces(docs, tokenizer).collect()))
    monkeypatch.setattr(packing, "_CHUNK_BYTES", 20)
    assert sorted(map(tuple, packing.token_pieces(docs, tokenizer).collect())) == expected


def test_packed_pieces_restore_every_document(spark, tokenizer):
    texts = ["Hello  World", None, "", "naïve 😀 <b>", "word and more " * 5000, "Hello  World",
        "A\u0301 \u0301b ΟΔΟΣ ΟΔΟΣ. İ\x1cx\u3000y\r\nz <|endoftext|> it's\u00a0'S don't\t'll"]
    docs = spark.createDataFrame([(i, t, "?", 0) for i, t in enumerate(texts)] + [(0, texts[0], "?", 0)], "doc_id bigint, text string, length string, start int")
    library = Tokenizer.from_file(tokenizer)
    pieces = packing.pack_documents(docs, tokenizer).collect()
    digests = packing.packing_digest(docs, tokenizer).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces) == len(digests)
    assert {p["offset"] for p in pieces} == {0}
    by_bucket = sorted(pieces, key=lambda p: p["sequence_id"])
    assert [p["length"] for p in by_bucket] == sorted(p["length"] for p in pieces)
    parts = defaultdict(dict)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        parts[p["doc_id"]][p["start"]] = p["ids"]
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(parts[i][s] for s in sorted(parts[i])), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    crc = {(d["doc_id"], d["start"]): d["ids_crc32"] for d in digests}
    assert crc == {(p["doc_id"], p["start"]): zlib.crc32(p["ids"]) for p in pieces}
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0


def plain_codes(rows: list[tuple], entries: int = 256) -> tuple[dict, str]:
    """Codes by comparing each part with every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    data = np.array([v for _, v in kept])
    parts = np.split(data, 4, axis=1)
    books = [p[:entries].copy() for p in parts]

    def assign(part, book):
        squares = ((part[:, None] - book[None]) ** 2).sum(-1)
        return squares.argmin(1), squares.min(1)

    for _ in range(4):
        for part, book in zip(parts, books):
            nearest = assign(part, book)[0]
            for e in set(nearest):
                book[e] = part[nearest == e].sum(0) // (nearest == e).sum()
    found = [assign(p, b) for p, b in zip(parts, books)]
    codes = {i: ("".join(f"{f[0][row]:02x}" for f in found), int(sum(f[1][row] for f in found))) for row, (i, _) in enumerate(kept)}
    return codes, hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()


@pytest.mark.parametrize("count", [40, 1500])
def test_codes_equal_comparing_all_entries(spark, count):
    draw = np.random.default_rng(5)
    vectors = draw.normal(0, 0.2, (count, 12)).astype(np.float32)
    vectors[count // 2 :] = vectors[: count - count // 2].round(1)
    rows = [(i, v.tolist(), [None, 1, 1, 2][i % 4]) for i, v in enumerate(vectors)]
    rows += [(9001, None, 1), (9002, [0.1] * 11 + [None], 2), (9003, [float("nan")] * 12, 1), (9004, [float("-inf")] * 12, 1), (9005, [50.0] * 12, 3)]
    codes, digest = plain_codes(rows)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, code string")
    found = vector_codes.compress_vectors(table).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == codes
    assert {r["codebooks_sha256"] for r in found} == {digest}
    labels = {i: label for i, _, label in rows}
    sums = Counter()
    for i, (_, error) in codes.items():
        sums[labels[i]] += error
    assert {r["vec_id"]: r["label_error"] for r in found} == {i: sums[labels[i]] for i in codes}


def test_odd_vectors(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1.0, 2.0, 3.0], None), (1, [1.0, 2.0, 3.0], None), (2, [], 1), (None, [3e38, -3e38, 0.0, 1.0, 2.0], 1)]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 4 and all(len(r["code"]) == 8 for r in found)
