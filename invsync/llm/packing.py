"""Packing by powers of two: no sequence crosses documents and none is padded.

A document's tokens are cut into pieces as long as the binary digits of their number:
as many of the full sequence length as fit, then one for each set bit of the rest.
Every piece is a sequence of its own.  Sequences of equal length form a bucket, from
which batches of one shape are drawn (Pouransari et al., 2024).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Sequences of a bucket are numbered in this many independent groups.
NUMBER_GROUPS = 1 << 14
# Once a task knows this many words, it forgets those that it has not met since the last time.
KNOWN_WORDS = 500_000
# Texts are encoded together until they reach this size, and new words in groups of this many.
_CHUNK_BYTES = 8 << 20
_GROUP_WORDS = 1000


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of a document's pieces, longest first: powers of two that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


class WordCoder:
    """Encodes texts as the tokenizer does, but each word only once while it is remembered.

    Where a tokenizer drops white space, a text's ids are those of its words in turn."""

    def __init__(self, path: str):
        # A task has one core; the library would start threads for all of the machine's.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        spaced, *single = self._ids([" a \n b ", "a", "b"])
        self.by_word = spaced == b"".join(single)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [pack(f"<{len(e)}I", *e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """Each word's ids.  A group of words is one text for the tokenizer; a token is of the word that it starts in."""
        for at in range(0, len(words), _GROUP_WORDS):
            group = words[at : at + _GROUP_WORDS]
            found = self.tokenizer.encode(" ".join(group), add_special_tokens=False)
            ids = pack(f"<{len(found)}I", *found.ids)
            begins = np.cumsum([0, *(len(word) + 1 for word in group)])
            cuts = 4 * np.searchsorted([start for start, _ in found.offsets], begins)
            yield from (ids[start:stop] for start, stop in pairwise(cuts.tolist()))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; no text is null."""
        if not self.by_word:
            yield from (self._ids([text.as_py()])[0] for text in texts)
            return
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        places = split.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, words))
        for lookup in (lambda missing: map(self.older.get, missing), self._word_ids):
            gaps = [i for i, ids in enumerate(found) if ids is None]
            for i, ids in zip(gaps, lookup([words[i] for i in gaps])):
                if ids is not None:
                    found[i] = self.known[words[i]] = ids
        ids = pa.array(found, pa.large_binary()).take(places.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, "i8")[split.offsets.to_numpy()].tolist()
        yield from (bytes(memoryview(data or b"")[start:stop]) for start, stop in pairwise(ends))

    def encode(self, text: str) -> bytes:
        """One text's ids."""
        return next(self.encode_all(pa.array([text])))


@lru_cache(2)
def _coder(path: str) -> WordCoder:
    return WordCoder(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", longest: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT
) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens) for each piece of each document.

    ``ids`` holds little-endian unsigned 32-bit integers; ``tokenizer`` is a file that every
    worker can read.  Each document ends with the id ``end``, so a null or empty text is one piece of
    one token.  ``longest`` is a power of two.  Repeated rows are cut each."""
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    names = ["doc_id", "start", "length", "ids", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, last = _coder(tokenizer), np.array([end], "<u4").tobytes()
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
        for batch in batches:
            chunk = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype="i8") // _CHUNK_BYTES
            for first, stop in pairwise([0, *np.flatnonzero(np.diff(chunk)) + 1, len(batch)]):
                rows = []
                for owner, ids in enumerate(coder.encode_all(batch.column(1)[first:stop]), first):
                    ids += last
                    start = 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        rows.append((owner, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4))
                        start += length
                if rows:
                    owners, *columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(owners), *columns], names)

    kind = dict(narrow.dtypes)["doc_id"]
    return narrow.mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint")


def number_sequences(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``sequence_id``, unique and ascending by bucket, and ``offset``, the piece's place in its sequence.

    The id joins the bucket, a hashed group and the place in that group, so that one shuffle
    suffices and no task holds a whole bucket; it follows from the pieces alone."""
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(NUMBER_GROUPS))
    place = F.row_number().over(Window.partitionBy("length", "number_group").orderBy("doc_id", "start"))
    bucket = F.log2("length").cast("bigint")
    number = F.shiftleft(F.shiftleft(bucket, 14) + F.col("number_group"), 40) + place
    return pieces.withColumn("number_group", group).select(
        *pieces.columns, number.alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents' tokens as numbered sequences; ``length`` is the bucket."""
    return number_sequences(token_pieces(docs, tokenizer, doc_id, text))


def packing_digest(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each piece's place in the packed sequences, with a checksum of its ids in their stead."""
    pieces = token_pieces(docs, tokenizer, doc_id, text)
    return number_sequences(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
