"""Near-duplicate classes against all pairs compared one by one."""

from __future__ import annotations

import random

from invsync.llm.components import connected_components
from invsync.llm.near_duplicates import keep_one_per_class, near_duplicate_classes, prefix_depth


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def made_up_texts() -> list[str | None]:
    """Random words, with copies of which a few words are changed."""
    rng = random.Random(5)
    texts: list[str | None] = []
    for _ in range(25):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([3, 8, 60, 200]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            changed = words.copy()
            for _ in range(rng.randrange(6)):
                changed[rng.randrange(len(words))] = f"x{rng.randrange(4000)}"
            texts.append(" ".join(changed))
    return [*texts, texts[0], None, None, "", "  \n"]


def expected(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    distinct = sorted({t for t in texts if t and t.split()})
    root, links = {t: t for t in distinct}, dict.fromkeys(distinct, 0)
    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            x, y = shingles(a), shingles(b)
            if len(x & y) >= 0.8 * len(x | y) - 1e-9:
                links[a] += 1
                links[b] += 1
                old, new = root[b], root[a]
                root = {t: new if r == old else r for t, r in root.items()}
    first: dict[str, int] = {}
    for i, t in enumerate(texts):
        if t in root:
            first.setdefault(root[t], i)
    return {i: (first[root[t]], links[t]) if t in root else (i, 0) for i, t in enumerate(texts)}


def test_classes_and_links_match_all_pairs(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id bigint, text string, key string")
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicate_classes(table).collect()}
    assert found == expected(texts)
    kept = keep_one_per_class(table.union(table.limit(2)))
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for c, _ in found.values()})


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicate_classes(table).count() == 0


def test_prefixes_are_shortened_until_the_recall_is_reached():
    assert [prefix_depth(0.8, r) for r in (0.9, 0.9999, 0.9999999)] == [4, 3, 2]


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(41)} | {k: 100 for k in range(100, 130)}
