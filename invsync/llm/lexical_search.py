"""Ranked lexical search of a set of items over all documents, with equal bags scored once.

For a set of items only their own terms matter.  Each document is reduced to its bag: how
often it holds each of these terms, with a factor for its length.  Documents
with equal bags score alike for every item, so a bag is scored once, and its documents
are listed by ascending id where it is among an item's best.

Scores are integers: a term that an item holds weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))`` and
adds that times ``10^9 tf div (1000 tf + 8 m)``, with ``m`` the document's length relative to the mean.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from invsync.session import fresh_dir

TOP = 10
# Characters of items that are searched for at once; more of them take several passes.
BLOCK_CHARS = 2_000_000
_CELLS = 1 << 20  # scores that a task holds at once
_EXACT = 1 << 53  # integers below are exact as doubles

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(_FOLD).split()


@dataclass
class ItemTerms:
    """The terms of a block of items: for term t, entries ``first[t]`` to ``first[t + 1]`` of ``item`` and ``times``."""

    ids: list
    places: dict[bytes, int]
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[object, str]]) -> ItemTerms:
        counts = [Counter(terms(text.encode())) for _, text in items]
        places = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
        entries = sorted((places[term], i, n) for i, count in enumerate(counts) for term, n in count.items())
        term, item, times = np.array(entries, np.int64).reshape(-1, 3).T
        return cls([i for i, _ in items], places, np.searchsorted(term, np.arange(len(places) + 1)), item, times)


def _bags(docs: DataFrame, places) -> DataFrame:
    """(doc_id, n, bag) of the documents with terms; a bag holds pairs of a term's place and its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = places.value.get
        for batch in batches:
            lengths, bags = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                held = np.array([p for p in map(find, words) if p is not None], np.int64)
                lengths.append(len(words))
                bags.append(np.stack(np.unique(held, return_counts=True), 1).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    narrow = docs.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(count, f"doc_id {dict(docs.dtypes)['doc_id']}, n bigint, bag binary").where("n > 0")


def _holders(bags: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each of the items' terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")
            held += np.bincount(pairs[::2], minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(held[held > 0])], ["term", "held"])

    totals = bags.select("bag").mapInArrow(count, "term bigint, held bigint").groupBy("term").agg(F.sum("held").alias("held"))
    out = np.zeros(n_terms, np.int64)
    for row in totals.collect():
        out[row["term"]] = row["held"]
    return out


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Places of each item's ``TOP`` highest scores, equal ones by document."""
    order = np.lexsort((doc, -score, item))
    ranked = item[order]
    starts = np.searchsorted(ranked, ranked, "left")
    return order[np.arange(len(order)) - starts < TOP]


class Scorer:
    """Scores bags for all items of a block."""

    def __init__(self, block: ItemTerms, weights: np.ndarray):
        self.block = block
        self.worth = np.repeat(weights, np.diff(block.first)) * block.times
        most = np.bincount(block.item, self.worth.astype(np.float64), minlength=1).max() * 1e6
        self.pieces = (0,) if most < _EXACT else (0, 26)

    def scores(self, bags: list[bytes], m: np.ndarray) -> np.ndarray:
        """(bag, item) matrix of scores."""
        pairs = np.frombuffer(b"".join(bags), "<u4").astype(np.int64)
        term, tf = pairs[::2], pairs[1::2]
        bag = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
        part = 10**9 * tf // (1000 * tf + 8 * m[bag])
        first, count = self.block.first[term], self.block.first[term + 1] - self.block.first[term]
        entry = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        cell = np.repeat(bag * len(self.block.ids), count) + self.block.item[entry]
        value = np.repeat(part, count) * self.worth[entry]
        size = len(bags) * len(self.block.ids)
        if len(self.pieces) == 1:
            total = np.bincount(cell, value, size).astype(np.int64)
        else:
            # Sums of doubles are exact for each half of the digits.
            total = np.bincount(cell, value & (2**26 - 1), size).astype(np.int64) + (np.bincount(cell, value >> 26, size).astype(np.int64) << 26)
        return total.reshape(len(bags), -1)


def _search_block(bags: DataFrame, items: list[tuple[object, str]], block: ItemTerms, item_type: str) -> DataFrame:
    spark = bags.sparkSession
    n_docs, n_terms = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = _holders(bags, len(block.places)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held], np.int64)
    scorer = spark.sparkContext.broadcast(Scorer(block, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best bags of a task's own for each item."""
        rates = scorer.value
        step = max(1, _CELLS // len(rates.block.ids))
        item = value = doc = np.zeros(0, np.int64)
        kept: list[tuple[int, bytes]] = []
        least = np.ones(len(rates.block.ids), np.int64)
        for batch in batches:
            for at in range(0, len(batch), step):
                first, m, bag = (c.to_numpy(zero_copy_only=False) for c in batch.slice(at, step).columns)
                scores = rates.scores(bag.tolist(), m)
                row, column = np.nonzero(scores >= least)
                item, value, doc = np.r_[item, column], np.r_[value, scores[row, column]], np.r_[doc, first[row]]
                kept += [(int(m[r]), bag[r]) for r in row]
                best = _best(item, value, doc)
                item, value, doc, kept = item[best], value[best], doc[best], [kept[b] for b in best]
                full = np.bincount(item, minlength=len(least)) == TOP
                lowest = np.full(len(least), np.iinfo(np.int64).max)
                np.minimum.at(lowest, item, value)
                least = np.where(full, lowest, 1)
        columns = [pa.array(item), pa.array(value), pa.array(doc), pa.array([k[0] for k in kept], pa.int64()), pa.array([k[1] for k in kept], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["item", "score", "first_doc", "m", "bag"])

    sized = bags.where((F.octet_length("bag") > 0) & F.col("doc_id").isNotNull()).select("doc_id", F.expr(f"25 + (75 * n * {n_docs}L) div {n_terms}L").alias("m"), "bag")
    # Grouping hashes the bags and compares them byte by byte.
    classes = sized.groupBy("m", "bag").agg(F.min("doc_id").alias("first_doc")).select("first_doc", "m", "bag")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first_doc")
    scored = classes.mapInArrow(score, "item bigint, score bigint, first_doc bigint, m bigint, bag binary")
    best = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TOP).drop("place", "first_doc").checkpoint()

    # Hashes of the best bags, at most TOP for each item of a block, pick their documents; the bags themselves confirm them.
    key = F.xxhash64("m", "bag").alias("key")
    members = sized.select("doc_id", "m", "bag", key).join(F.broadcast(best.select(key).distinct()), "key", "left_semi")
    ascending = Window.partitionBy("m", "bag").orderBy("doc_id")
    members = members.withColumn("place", F.row_number().over(ascending)).where(F.col("place") <= TOP).drop("place", "key")
    ranked = best.join(members, ["m", "bag"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    )
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"item bigint, item_id {item_type}")
    return ranked.where(F.col("rank") <= TOP).join(names, "item").select("item_id", "rank", "doc_id", "score")


def search_items(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ten best documents for each item, equal scores by ascending id.

    All documents take part, with their whole texts.  Null texts and those without terms match nothing and do
    not count as documents; a document without an id counts, but can't be listed.  Repeated documents are ranked each, repeated items once; items that share an id but not
    their text are ranked each.  Items are searched for in blocks of bounded size, each with one pass over the texts."""
    spark = docs.sparkSession
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    wanted = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    item_type = dict(wanted.dtypes)["item"]
    blocks = wanted.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // BLOCK_CHARS + 1
    found = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {dict(narrow.dtypes)['doc_id']}, score bigint")
    for number in range(blocks):
        rows = [tuple(r) for r in wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()]
        block = ItemTerms.of(rows)
        if block.places:
            folder = fresh_dir(spark, "bags")
            _bags(narrow, spark.sparkContext.broadcast(block.places)).write.parquet(folder)
            found = found.union(_search_block(spark.read.parquet(folder), rows, block, item_type))
    return found
