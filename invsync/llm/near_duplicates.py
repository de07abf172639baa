"""Near-duplicate join: word-shingle Jaccard similarity found by a MinHash LSH forest.

1. Equal texts are joined first; the rest works on distinct texts.
2. Every text gets MinHash values, dealt to ``TREES`` prefix tries.  Two texts of
   similarity s share a prefix of depth d in some trie with probability
   ``1 - (1 - s**d)**TREES``.  Starting from the full depth, prefixes are shortened
   until this reaches the target recall at the similarity threshold.
3. Texts below one prefix are compared by all their MinHash values, which drops
   chance matches and gathers the rest into loose groups.
4. Within each group, all pairs are verified exactly on their shingle sets.

Groups are cut into parts of bounded size, and each pair of parts is compared in a
task of its own; only counts and spanning links leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invsync.llm.components import connected_components
from invsync.llm.shingles import shingle_set

THRESHOLD = 0.8
TARGET_RECALL = 0.9999
TREES = 16
DEPTH = 4
# Estimated similarities may fall this far below the threshold: five standard deviations.
ESTIMATE_MARGIN = 5 * (THRESHOLD * (1 - THRESHOLD) / (TREES * DEPTH)) ** 0.5
PART_TEXTS = 2_000
PART_SHINGLES = 1_000_000

_MASKS = np.random.default_rng(7).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)
_PREFIX_STEP = np.uint64(0x9E3779B97F4A7C15)


def prefix_depth(threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> int:
    """The longest prefix at which pairs at the threshold are still found with the target recall."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_MASKS), 2**32 - 1, np.uint32)
    for k in range(0, len(shingles), 2048):
        values = (shingles[k : k + 2048, None] * _MASKS) >> np.uint64(32)
        np.minimum(least, values.min(0).astype(np.uint32), out=least)
    return least


def _text_bytes(column: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8, one at a time."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def _sign(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    trees = np.arange(TREES, dtype=np.uint64)
    for batch in batches:
        sizes, signatures, prefixes = [], [], []
        for text in _text_bytes(batch.column("text")):
            shingles = shingle_set(text)
            signature = _signature(shingles)
            label = trees.copy()
            for value in signature.reshape(TREES, DEPTH)[:, :depth].T:
                label = (label ^ value) * _PREFIX_STEP
                label ^= label >> np.uint64(31)
            sizes.append(len(shingles))
            signatures.append(signature.tobytes())
            prefixes.append(label.view(np.int64))
        flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, TREES, dtype=np.int32)), pa.array(flat))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("id"), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()), lists],
            ["key", "id", "n_shingles", "signature", "prefixes"],
        )


def _in_blocks(rows: DataFrame, group: str, parts: Column) -> DataFrame:
    """Deals each group's rows to blocks of at most two parts, so that every pair of rows meets in exactly one.

    A block is named by (group, low, high); ``part`` tells which side a row is on."""
    placed = rows.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
    blocks = met.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    names = [group, "low", "high"]
    return blocks.drop("parts", "other").repartition(*names).sortWithinPartitions(*names, "key")


def _blocks(batches: Iterator[pa.RecordBatch], group: str, value: str, read: Callable) -> Iterator[tuple]:
    """(keys, values, part numbers, crossing) of each block of sorted rows, a row for each key."""
    current, keys, values, parts = None, [], [], []
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in (group, "low", "high", "part", "key")]
        for (*name, part, key), item in zip(zip(*columns), batch.column(value)):
            if name != current:
                if len(keys) > 1:
                    yield keys, values, np.array(parts), current[1] != current[2]
                current, keys, values, parts = name, [], [], []
            if not keys or keys[-1] != key:
                keys.append(key)
                values.append(read(item))
                parts.append(part)
    if len(keys) > 1:
        yield keys, values, np.array(parts), current[1] != current[2]


def _estimated(signatures: list[np.ndarray]) -> Callable[[int], np.ndarray]:
    table = np.stack(signatures)
    least = (THRESHOLD - ESTIMATE_MARGIN) * table.shape[1]
    return lambda i: i + 1 + np.flatnonzero((table[i + 1 :] == table[i]).sum(1) >= least)


def _exact(sets: list[np.ndarray]) -> Callable[[int], np.ndarray]:
    """Similar later texts of text i, by counting the texts on the posting lists of its shingles."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        found = np.array([1] if common >= THRESHOLD * (sizes.sum() - common) - 1e-9 else [], int)
        return lambda i: found if i == 0 else found[:0]
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    posted, ranked = owner[order], flat[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, int)
    ends = np.r_[first[1:], len(ranked)].astype(np.int64)
    rank = np.empty(len(flat), np.int64)
    rank[order] = np.arange(len(flat))
    list_end = ends[np.searchsorted(first, rank, "right") - 1] if len(ranked) else rank
    starts = np.r_[0, np.cumsum(sizes)]

    def similar(i: int) -> np.ndarray:
        own = slice(starts[i], starts[i + 1])
        begin, lengths = rank[own] + 1, list_end[own] - rank[own] - 1
        total = int(lengths.sum())
        if not total:
            return np.zeros(0, int)
        offset = np.repeat(begin - np.r_[0, np.cumsum(lengths)[:-1]], lengths)
        common = np.bincount(posted[offset + np.arange(total)], minlength=len(sets))
        return np.flatnonzero((common > 0) & (common >= THRESHOLD * (sizes + sizes[i] - common) - 1e-9))

    return similar


def _linked(batches: Iterator[pa.RecordBatch], group: str, value: str, read: Callable, compare: Callable) -> Iterator[pa.RecordBatch]:
    """For each text with a similar one in its block: (a, b, links) with a text of its cluster and its number of partners."""
    rows: list[tuple] = []
    for keys, values, parts, crossing in _blocks(batches, group, value, read):
        similar, root, links = compare(values), np.arange(len(keys)), np.zeros(len(keys), np.int64)
        for i in range(len(keys) - 1):
            found = similar(i)
            if crossing:
                found = found[parts[found] != parts[i]]
            if len(found):
                links[i] += len(found)
                links[found] += 1
                joined = np.unique(np.r_[root[i], root[found]])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
        rows += [(keys[root[i]], keys[i], int(links[i])) for i in np.flatnonzero(links)]
        if len(rows) >= 10_000:
            yield _link_batch(rows)
            rows = []
    yield _link_batch(rows)


def _link_batch(rows: list[tuple]) -> pa.RecordBatch:
    a, b, links = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(links, pa.int64())], ["a", "b", "links"])


def _signed_texts(keyed: DataFrame) -> DataFrame:
    """One row for each distinct text: its least id, number of shingles, MinHash values and trie prefixes."""
    depth = prefix_depth()
    signed = keyed.where("key is not null").mapInArrow(
        lambda batches: _sign(batches, depth),
        f"key binary, id {dict(keyed.dtypes)['id']}, n_shingles bigint, signature binary, prefixes array<bigint>",
    )
    return (
        signed.groupBy("key")
        .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "signature", "prefixes")])
        .checkpoint()
    )


def _loose_groups(texts: DataFrame) -> DataFrame:
    """(node, component): texts joined through trie prefixes and MinHash estimates."""
    tries = texts.select("key", F.explode("prefixes").alias("prefix"))
    shared = tries.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    members = tries.join(shared, "prefix").join(texts.select("key", "signature"), "key")
    blocks = _in_blocks(members, "prefix", F.ceil(F.col("n") / PART_TEXTS))
    read = lambda item: np.frombuffer(item.as_py(), np.uint32)
    near = blocks.select("prefix", "low", "high", "part", "key", "signature").mapInArrow(
        lambda batches: _linked(batches, "prefix", "signature", read, _estimated), "a binary, b binary, links bigint"
    )
    return connected_components(near.select("a", "b"))


def _verified(keyed: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b, links): exact links inside the loose groups."""
    members = groups.withColumnRenamed("node", "key").join(texts.select("key", "id", "n_shingles"), "key")
    weights = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    placed = members.join(weights, "component").select("key", F.col("id").alias("least_id"), "component", "n", "shingles")
    # The least id picks one copy of each text; copies of a frequent text hash apart by their ids.
    bodies = keyed.alias("d").join(
        placed.alias("m"), (F.col("d.key") == F.col("m.key")) & F.col("d.id").eqNullSafe(F.col("m.least_id"))
    )
    parts = F.ceil(F.greatest(F.col("n") / PART_TEXTS, F.col("shingles") / PART_SHINGLES))
    blocks = _in_blocks(bodies.select("m.key", "text", "component", "n", "shingles"), "component", parts)
    read = lambda item: shingle_set(item.cast(pa.large_binary()).as_py())
    return (
        blocks.select("component", "low", "high", "part", "key", "text")
        .mapInArrow(lambda batches: _linked(batches, "component", "text", read, _exact), "a binary, b binary, links bigint")
        .checkpoint()
    )


def _text_key(text: str) -> Column:
    """A digest of the text, null where it has no words."""
    return F.when(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.unhex(F.md5(F.col(text).cast("binary"))))


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("id"), _text_key(text).alias("key"), F.col(text).alias("text"))


def text_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, id, class_id, n_links) for each distinct text with words.

    ``id`` is the least id among its copies, ``class_id`` the least of all texts
    connected by similarity, ``n_links`` the number of other texts that reach the
    threshold with it."""
    keyed = _keyed(docs, doc_id, text)
    texts = _signed_texts(keyed)
    links = _verified(keyed, texts, _loose_groups(texts))
    classes = connected_components(links.select("a", "b")).withColumnRenamed("node", "key")
    counts = links.groupBy(F.col("b").alias("key")).agg(F.sum("links").alias("links"))
    joined = texts.select("key", "id").join(classes, "key", "left").join(counts, "key", "left")
    whole = joined.select("key", "id", F.coalesce("component", "key").alias("component"), F.coalesce("links", F.lit(0)).alias("n_links"))
    least = whole.groupBy("component").agg(F.min("id").alias("class_id"))
    return whole.join(least, "component").select("key", "id", "class_id", "n_links")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id, n_links) for each document.

    A class holds the documents connected by equal texts or similar ones and is
    named by its least id.  A document whose text is null or has no words is alone
    in its class.  Repeated rows share a class; a null id is returned as it is."""
    keyed = _keyed(docs, doc_id, text).select("id", "key")
    classes = text_classes(docs, doc_id, text).select("key", "class_id", "n_links")
    alone = keyed.where("key is null").select(F.col("id").alias("doc_id"), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return keyed.join(classes, "key").select(F.col("id").alias("doc_id"), "class_id", "n_links").union(alone)


def keep_one_per_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each class, the one with the least id stays.

    Documents without words all stay.  Of rows with equal ids and texts one stays."""
    classes = text_classes(docs, doc_id, text)
    winners = classes.groupBy("class_id").agg(F.min(F.struct("id", "key")).alias("w")).select("w.id", "w.key")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), _text_key(text).alias("key"))
    chosen = rows.alias("r").join(
        winners.alias("w"), (F.col("r.key") == F.col("w.key")) & F.col("r.id").eqNullSafe(F.col("w.id")), "left_semi"
    )
    return chosen.dropDuplicates(["key", "id"]).select("row.*").union(rows.where("key is null").select("row.*"))
