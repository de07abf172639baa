"""Product quantisation of vectors, with nearest codebook entries found by slicing and intersecting bitmasks.

Each vector is cut into parts, and each part is replaced by the nearest entry of that
part's codebook.  A codebook keeps its entries' coordinates sorted in each dimension;
the prefix of each place carries a bitmask of the entries before it.  The entries within
a radius of a vector in one dimension are the difference of two prefixes, and those
within it in all dimensions are the AND of these.  An entry outside that box is farther
than the radius, so the best entry inside is the nearest one once its distance is not
above the radius; otherwise the radius grows to that distance and the box is cut again.

All arithmetic is on integers, so codes do not depend on the order of rows or tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Larger components count as this, so that squared distances fit into 64 bits.
LIMIT = 1 << 26
_ROWS = 2048


class SlicedCodebook:
    """The entries of one part, ready to be sliced by dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        bits = np.zeros((count, (count + 63) // 64), np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        self.prefixes = np.zeros((width, count + 1, bits.shape[1]), np.uint64)
        for dimension in range(width):
            self.prefixes[dimension, 1:] = np.bitwise_or.accumulate(bits[order[:, dimension]])
        self.radius = self._typical_gap() // 2 + 1

    def _typical_gap(self) -> int:
        """The median distance of an entry to its nearest other one: half of it is a box with few entries."""
        nearest = [np.partition(((self.entries - e) ** 2).sum(1), 1)[1] for e in self.entries] if len(self.entries) > 1 else [0]
        return int(np.sqrt(float(np.median(nearest))))

    def within(self, vectors: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each vector the bitmask of the entries that differ by at most its radius in every dimension."""
        masks = np.full((len(vectors), self.prefixes.shape[2]), np.uint64(2**64 - 1))
        for places, prefixes, values in zip(self.sorted, self.prefixes, vectors.T):
            low = np.searchsorted(places, values - radius, "left")
            masks &= prefixes[np.searchsorted(places, values + radius, "right")] ^ prefixes[low]
        return masks

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of each vector's nearest entry, the lower one of equals."""
        entry, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        open_rows, radius = np.arange(len(vectors)), np.full(len(vectors), self.radius, np.int64)
        while len(open_rows):
            masks = self.within(vectors[open_rows], radius)
            row, candidate = np.nonzero(np.unpackbits(masks.view(np.uint8), axis=1, count=len(self.entries), bitorder="little"))
            gap = vectors[open_rows[row]] - self.entries[candidate]
            squares = np.einsum("ij,ij->i", gap, gap)
            found, first = np.unique(row, return_index=True)
            least = np.minimum.reduceat(squares, first) if len(found) else squares
            best = np.flatnonzero(squares == np.repeat(least, np.diff(np.r_[first, len(row)])))
            best = best[np.unique(row[best], return_index=True)[1]]
            entry[open_rows[found]], distance[open_rows[found]] = candidate[best], least
            reached = np.sqrt(least.astype(np.float64)).astype(np.int64) + 1
            settled = np.zeros(len(open_rows), bool)
            settled[found] = least <= radius[found] ** 2
            radius = radius * 2
            radius[found] = reached
            open_rows, radius = open_rows[~settled], radius[~settled]
        return entry, distance


def _integers(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a batch as rows of floor(SCALE * x), with zeros where a vector is shorter."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.clip(np.floor(values * SCALE), -LIMIT, LIMIT).astype(np.int64)
    return out


def _assigned(vectors: np.ndarray, books: list[SlicedCodebook]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(entries, squared distances) of each part of the vectors."""
    for book, part in zip(books, np.split(vectors, len(books), axis=1)):
        steps = [book.nearest(part[i : i + _ROWS]) for i in range(0, len(part), _ROWS)]
        yield np.concatenate([s[0] for s in steps]), np.concatenate([s[1] for s in steps])


def _refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the floored mean of the parts that it is nearest to.

    Tasks add up their own rows; only sums for each entry are shuffled, and the driver
    receives one codebook."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [SlicedCodebook(c) for c in codebooks]
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            rows = _integers(batch.column(0), parts * width)
            if len(rows):
                for part, (entry, _) in enumerate(_assigned(rows, books)):
                    np.add.at(sums[part], entry, np.c_[rows[:, part * width : (part + 1) * width], np.ones(len(rows), np.int64)])
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

    totals = vectors.select("vector").mapInArrow(add_up, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for row in totals.collect():
        sums[row["cell"]] = row["total"]
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) for finite vectors (id, vector), from those with the smallest ids."""
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    first = vectors.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    start = _integers(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), parts * width)
    codebooks = start.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if codebooks.size else 0):
        codebooks = _refined(vectors, codebooks)
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS, entries: int = ENTRIES
) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for each vector that has finite components only.

    ``code`` names the nearest entry of each part with two hexadecimal digits, ``error`` is the
    squared distance to them, and ``label_error`` its sum over the vectors of a label;
    vectors without a label form one group.  Null vectors and those that hold null or non-finite
    components are left out.  Shorter vectors are filled up with zeros, as are
    lengths that the parts do not divide.  Repeated rows are coded each; with fewer vectors than
    entries the codebooks are as short."""
    kept = rows.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label")).where(
        F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    )
    codebooks = fit_codebooks(kept, parts, entries)
    width = codebooks.shape[2] * parts

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [SlicedCodebook(c) for c in codebooks]
        for batch in batches:
            steps = list(_assigned(_integers(batch.column(1), width), books)) if len(batch) and width else []
            codes = np.stack([s[0] for s in steps], 1).astype(np.uint8) if steps else np.zeros((len(batch), 0), np.uint8)
            errors = sum((s[1] for s in steps), np.zeros(len(batch), np.int64))
            columns = [batch.column(0), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "code", "error", "label"])

    types = dict(kept.dtypes)
    coded = kept.mapInArrow(encode, f"id {types['id']}, code string, error bigint, label {types['label']}").checkpoint()
    # A label may hold a third of all rows: its sum is built before the shuffle, and adaptive execution
    # broadcasts the sums while they are small and splits the label's rows otherwise.
    sums = coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("group"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
