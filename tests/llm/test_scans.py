"""Benchmark leaks, secrets and encoded pieces; all credentials here are made up for the tests."""

from __future__ import annotations

import os
import re
import time

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from invsync.llm import decontamination, secret_scan
from invsync.llm.guess_cost import guess_bits
from invsync.llm.sentence_pieces import CharacterMap, PieceCoder, encode_documents

ITEM = "Which of these rivers flows through four capital cities before it reaches the sea, and which sea is it?"


def test_leaks_are_found_with_few_edits_only(spark):
    edited = ITEM.replace("rivers", "river").replace("capital", "capitol")
    other = "Which of those mountains stands between two countries, and how high above the sea is its top today?"
    texts = [f"Intro. {ITEM} More.", f"a  {edited.upper()}\n", other, None, "", ITEM[:50], "x " * 5000 + ITEM]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, item_id int")
    bench = spark.createDataFrame([(7, ITEM), (8, None), (9, "short"), (7, ITEM)], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in decontamination.find_leaks(docs, bench).collect()}
    assert sorted(found) == [0, 1, 6]
    assert (found[0]["edits"], found[1]["edits"]) == (0, 2)
    assert texts[0][found[0]["start"] : found[0]["end"]] == ITEM
    clean = decontamination.drop_leaked(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4, 5]


BASE = [
    (0, re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    (1, re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    (2, re.compile(r"[0-9a-f]+"), 0, 24),
]
SECRETS = [
    "é PassWord = 'abcdef12' x",
    "secret=token:abcdefg token=abc",
    "AKIA" + "Q7" * 9 + " AKIA123",
    "token: " + "0a1b2c3d" * 5,
    "Åan apiKey=zzzzzz ſecret=abcdefgh",
    "",
]


def test_fixed_patterns_match_a_plain_scan():
    for text in SECRETS:
        plain = [(m.start(), kind, m.end()) for kind, p, g, least in BASE for m in p.finditer(text) if len(m[g]) >= least]
        assert [tuple(s[:3]) for s in secret_scan.secret_spans(text) if s.kind < 3] == sorted(plain)
    assert secret_scan.secret_spans(None) == []


def test_hard_passwords_are_found_and_placeholders_are_not():
    assert guess_bits("changeme") < guess_bits("qwerty2024") < 30 < guess_bits("v#9Lq!x7Tz")
    text = 'pwd: "v#9Lq!x7Tz" pwd: changeme pwd: ${FROM_ENV}'
    assert [text[s.start : s.end] for s in secret_scan.secret_spans(text)] == ["v#9Lq!x7Tz"]
    assert guess_bits("") == 0


@pytest.mark.parametrize(
    ("text", "masked"),  # all values are made up for the test
    [
        ("password: Tr0ub4dor&3xyz!Kq", "password: [secret]"),
        ("DB_PASSWORD=x!Kf#92&vQz%7 ok", "DB_PASSWORD=[secret] ok"),
        ('client_secret: "q$8Zr!m2#Lw9&"', 'client_secret: "[secret]"'),
        ("dbPass=v#9Lq,x7)Tz@1, compass: northwestern", "dbPass=[secret], compass: northwestern"),
        ("password=changeme!now ok", "password=[secret] ok"),
        ("https://b:v9@Lq!x7Tz@host/?token=abcdef12&user=b", "https://b:[secret]@host/?token=[secret]&user=b"),
        ("The secret: kindness and patience. Token: abcdefgh", "The secret: kindness and patience. Token: [secret]"),
        ("Authorization: Bearer v9.Lq-x7Tz_1 ok", "Authorization: Bearer [secret] ok"),
        ("-----BEGIN RSA PRIVATE KEY-----\nMIIEabcdefghijklmnopq==\n-----END", "-----BEGIN RSA PRIVATE KEY-----[secret]-----END"),
        ("pwd: ${FROM_ENV} pwd: $DB_PASS token=[REDACTED]", "pwd: ${FROM_ENV} pwd: $DB_PASS token=[REDACTED]"),
    ],
)
def test_values_are_masked_whole(text, masked):
    assert secret_scan.mask_secrets(text) == masked


def test_time_grows_with_the_number_of_secrets():
    """Ten times the secrets take about ten times as long, also beside letters of several bytes."""

    def seconds(count: int) -> float:
        text = "é pwd=v#9Lq!x7Tz token=abcdef12 " * count
        began = time.process_time()
        assert len(secret_scan.secret_spans(text)) == 2 * count
        return time.process_time() - began

    assert min(seconds(5000) for _ in range(3)) < 25 * min(seconds(500) for _ in range(3))


def test_masking_keeps_all_documents(spark):
    docs = spark.createDataFrame([(1, "token=abcdef99 ok", 17), (2, None, None), (3, "plain", 5)], "doc_id bigint, text string, n_chars bigint")
    masked = {r["doc_id"]: (r["text"], r["n_chars"]) for r in secret_scan.mask_documents(docs).collect()}
    assert masked == {1: ("token=[secret] ok", 17), 2: (None, None), 3: ("plain", 5)}


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_match_the_library_and_cover_the_source(spark, model):
    texts = ["Hello  world ", None, "", " ", "naïve 😀\tcafé\n", "▁ a", "word " * 2000]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in encode_documents(docs, model).collect():
        text = texts[row["doc_id"]] or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids)
        bounds, raw = np.frombuffer(row["bounds"], "<u4"), text.encode()
        assert b"".join(raw[a:b] for a, b in zip(bounds[:-1], bounds[1:])) == raw


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_normalises_like_the_library(model, rule):
    """The longest mapped prefixes of a rule's compiled map, with places that lead back to the source."""
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(normaliser.serialized_model_proto())
    coder = PieceCoder(open(model, "rb").read())
    coder.spec, coder.map = proto.normalizer_spec, CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ["ﬁne ＡＢＣ　①", "Ä é x", "plain", "", "㌔ ½"]:
        normal, places = coder.normalise(text.encode())
        assert normal.decode() == normaliser.normalize(text)
        assert len(places) == len(normal) + 1 and (np.diff(places) >= 0).all()
