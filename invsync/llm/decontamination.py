"""Benchmark decontamination by q-gram lemma filtering.

A text region within k edits of a benchmark item of m characters shares at least
``m + 1 - Q * (k + 1)`` of its q-grams with it, and the shared ones lie on at most
k + 1 neighbouring diagonals (position in the text minus position in the item).
Shared q-grams are therefore counted in overlapping bands of diagonals, only bands
that reach the bound are kept, and those are verified by banded alignment.

Texts and items are compared in lower case, with each run of white space as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
EDIT_RATE = 0.07
# Characters of benchmark text that are indexed and broadcast at once; a larger benchmark takes several passes.
BLOCK_CHARS = 20_000_000

_BASE = [np.uint32(pow(0x9E3779B1, n, 2**32)) for n in (1, 2, 4)]
_SPREAD = np.uint32(0x85EBCA6B)
_TABLE_BITS = 22
_STEP = 1 << 32  # one edit, in alignment values that also hold the start of the match


def normalised(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case with single spaces, and the place of each in the text."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower()[0] for c in text)
    points = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (points == 32) | ((points >= 9) & (points <= 13)) | (points == 0xA0)
    keep = ~space
    keep[1:] |= space[1:] & ~space[:-1]
    return np.where(space, np.uint32(32), points)[keep], np.flatnonzero(keep)


def _grams(points: np.ndarray) -> np.ndarray:
    """A hash of the q-gram (of 12 characters) that starts at each place, built by doubling.

    Hashes only count shared q-grams; a chance collision can add a region to verify, never lose one."""
    if len(points) < Q:
        return np.zeros(0, np.uint32)
    two = points[:-1] * _BASE[0] + points[1:]
    four = two[:-2] * _BASE[1] + two[2:]
    eight = four[:-4] * _BASE[2] + four[4:]
    return eight[: len(points) - Q + 1] * _BASE[2] + four[8:]


class BenchmarkIndex:
    """Places of all q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.texts = [], []
        for item_id, text in items:
            points = normalised(text.strip())[0]
            if len(points) >= Q:
                self.ids.append(item_id)
                self.texts.append(points)
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.budget = np.minimum((lengths * EDIT_RATE).astype(np.int64), (lengths - Q) // Q)
        self.needed = lengths + 1 - Q * (self.budget + 1)
        grams = [_grams(t) for t in self.texts]
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint32)
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.grams, first = np.unique(every[order], return_index=True)
        self.first = np.r_[first, len(every)]
        self.present = np.zeros(1 << _TABLE_BITS, bool)
        self.present[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * _SPREAD) >> np.uint32(32 - _TABLE_BITS)

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, edits, start, end) of each region of the text that is a benchmark item up to the edit budget."""
        points, places = normalised(text)
        grams = _grams(points)
        at = np.flatnonzero(self.present[self._slot(grams)])
        if not len(at) or not len(self.grams):
            return
        rank = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[rank] == grams[at]
        at, rank = at[real], rank[real]
        counts = self.first[rank + 1] - self.first[rank]
        posting = np.repeat(self.first[rank] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum()) if len(at) else at
        item, diagonal = self.item[posting], np.repeat(at, counts) - self.place[posting]
        width = self.budget[item] + 1
        # Each half band joins its successor, so that bands overlap by half.
        half = item * (1 << 40) + np.floor_divide(diagonal, width) + (1 << 20)
        halves, hits = np.unique(half, return_counts=True)
        following = np.r_[halves[1:] == halves[:-1] + 1, False] if len(halves) else np.zeros(0, bool)
        joint = hits + np.where(following, np.r_[hits[1:], 0], 0)
        bands = halves[joint >= self.needed[halves >> 40]]
        last = None
        for band in bands.tolist():
            number, low = band >> 40, (band & ((1 << 40) - 1)) - (1 << 20)
            found = self._align(number, low, points)
            if found:
                edits, start, end = found
                if last and last[0] == number and start < last[1]:
                    continue
                last = (number, end)
                yield self.ids[number], edits, int(places[start]), int(places[end - 1]) + 1

    def _align(self, number: int, low: int, points: np.ndarray) -> tuple[int, int, int] | None:
        """(edits, start, end) of the best alignment of the item near two half bands, if within its budget."""
        text, budget = self.texts[number], int(self.budget[number])
        first = low * (budget + 1) - budget
        width = 2 * (budget + 1) + 2 * budget
        padded = np.full(len(text) + width, np.uint32(0xFFFFFFFF))
        begin, end = max(first, 0), min(first + len(padded), len(points))
        padded[begin - first : end - first] = points[begin:end]
        steps = np.arange(width, dtype=np.int64) * _STEP
        cost = np.arange(width, dtype=np.int64)
        for i, character in enumerate(text):
            moved = cost + (padded[i : i + width] != character) * _STEP
            moved[:-1] = np.minimum(moved[:-1], cost[1:] + _STEP)
            cost = np.minimum.accumulate(moved - steps) + steps
        best = int(cost.argmin() if budget == 0 else np.argmin(cost // _STEP))
        edits, start = int(cost[best] // _STEP), int(cost[best] % _STEP)
        start, end = max(first + start, 0), min(first + best + len(text), len(points))
        return (edits, start, end) if edits <= budget and end > start else None


def _indexes(benchmark: DataFrame, item_id: str, text: str) -> Iterator:
    """Broadcast indexes that cover the benchmark, each over at most about ``BLOCK_CHARS`` characters."""
    items = benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in rows]))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(doc_id, item_id, edits, start, end) of each benchmark item found in a document.

    ``start`` and ``end`` are character places in the document's own text.  Null and
    empty texts hold nothing; items shorter than a q-gram match nothing; repeated
    rows are reported each."""
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    types = dict(narrow.dtypes) | {"item_id": dict(benchmark.dtypes)[item_id]}
    schema = f"doc_id {types['doc_id']}, item_id {types['item_id']}, edits int, start int, end int"
    found = None
    for index in _indexes(benchmark, item_id, item_text):

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i.as_py(), *hit) for i, t in zip(*batch.columns) if t.is_valid for hit in index.value.find(t.as_py())]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.column(0).type), pa.array(columns[1]) if rows else pa.array([], pa.int64())]
                    + [pa.array(c, pa.int32()) for c in columns[2:]],
                    ["doc_id", "item_id", "edits", "start", "end"],
                )

        part = narrow.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, unchanged and judged where they are read."""
    clean = docs
    for index in _indexes(benchmark, item_id, item_text):

        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text))
                leaked = [t.is_valid and next(index.value.find(t.as_py()), None) is not None for t in texts]
                yield batch.filter(pa.array([not x for x in leaked], pa.bool_()))

        clean = clean.mapInArrow(keep, docs.schema)
    return clean
