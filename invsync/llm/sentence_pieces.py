"""SentencePiece encoding and decoding that keep each piece's place in the source.

A text is normalised the way the model prescribes: at each place the longest prefix
that the compiled character map holds is replaced, spaces are marked, and a leading
mark is added.  The normaliser records for each byte that it writes the source byte
it came from.  Pieces cover the normalised bytes without gaps, so their lengths alone
project each piece to a span of the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE_MARK = "▁".encode()
_FLUSH_BYTES = 4 << 20


class CharacterMap:
    """The compiled map: a double-array trie of byte strings and their replacements.

    The data are the trie's size in bytes, its 32-bit units, and the replacements,
    each ended by a zero byte."""

    def __init__(self, data: bytes):
        size = int.from_bytes(data[:4], "little")
        self.units = np.frombuffer(data[4 : 4 + size], "<u4").tolist()
        self.replacements = data[4 + size :]
        heads = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and self._starts(chr(c).encode())] if size else []
        self.heads = re.compile(b"|".join(re.escape(c.encode()) for c in heads)) if heads else None

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def _walk(self, data: bytes, start: int) -> Iterator[tuple[int, int | None]]:
        """(end, place of the replacement or None) while the trie holds data[start:end]."""
        node = self._children(self.units[0])
        for end in range(start, len(data)):
            node ^= data[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != data[end]:
                return
            node ^= self._children(unit)
            yield end + 1, self.units[node] & 0x7FFFFFFF if unit & 0x100 else None

    def _starts(self, character: bytes) -> bool:
        return any(end == len(character) for end, _ in self._walk(character, 0))

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """The end of the longest mapped prefix at a place and its replacement."""
        found = [step for step in self._walk(data, start) if step[1] is not None]
        if not found:
            return None
        end, at = found[-1]
        return end, self.replacements[at : self.replacements.index(b"\0", at)]


class PieceCoder:
    """Encodes, decodes and aligns texts by one SentencePiece model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.spec = proto.normalizer_spec
        self.map = CharacterMap(self.spec.precompiled_charsmap) if self.spec.precompiled_charsmap else None
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        width = {kinds.CONTROL: 0, kinds.BYTE: 1}
        self.widths = np.array([width.get(p.type, len(p.piece.encode())) for p in proto.pieces], np.int64)
        self.unknown = self.processor.unk_id()

    def normalise(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in the source."""
        data, places = self._mapped(source)
        raw = np.frombuffer(data, np.uint8)
        if self.spec.remove_extra_whitespaces:
            space = raw == 0x20
            keep = ~space | np.r_[False, ~space[:-1]]
            keep[len(data.rstrip(b" ")) :] = False
            raw, places = raw[keep], places[:-1][keep]
            places = np.r_[places, len(source)]
        if not len(raw):
            return b"", np.array([len(source)])
        if self.spec.escape_whitespaces:
            copies = np.where(raw == 0x20, len(SPACE_MARK), 1)
            places = np.r_[np.repeat(places[:-1], copies), places[-1]]
        out, mark = raw.tobytes(), b" "
        if self.spec.escape_whitespaces:
            out, mark = out.replace(b" ", SPACE_MARK), SPACE_MARK
        if self.spec.add_dummy_prefix:
            out, places = mark + out, np.r_[np.full(len(mark), places[0]), places]
        return out, places

    def _mapped(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """The source with each longest mapped prefix replaced; bytes between matches are copied as they are."""
        if not self.map or not self.map.heads:
            return source, np.arange(len(source) + 1)
        out, places, done = [], [], 0
        for head in self.map.heads.finditer(source):
            start = head.start()
            if start < done or not (found := self.map.longest(source, start)):
                continue
            end, text = found
            out += [source[done:start], text]
            places += [np.arange(done, start), np.full(len(text), start)]
            done = end
        return b"".join([*out, source[done:]]), np.concatenate([*places, np.arange(done, len(source) + 1)])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids with begin and end marks, and their bounds: piece i spans source bytes bounds[i] to bounds[i + 1]."""
        ids = np.array(self.processor.encode(text, add_bos=True, add_eos=True), np.uint32)
        normal, places = self.normalise(text.encode())
        widths = self.widths[ids]
        if (ids == self.unknown).any():
            pieces = self.processor.encode(text, out_type=str)
            widths[1:-1] = np.where(ids[1:-1] == self.unknown, [len(p.encode()) for p in pieces], widths[1:-1])
        ends = np.r_[0, np.cumsum(widths)]
        if ends[-1] != len(normal):
            raise ValueError(f"pieces cover {ends[-1]} bytes of a normalised text of {len(normal)}")
        return ids, places[ends].astype(np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


@lru_cache(2)
def _coder(path: str) -> PieceCoder:
    with open(path, "rb") as file:
        return PieceCoder(file.read())


def encode_documents(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids, bounds, decoded) for each document.

    ``ids`` and ``bounds`` hold little-endian unsigned 32-bit integers; bounds has one
    more, and piece i spans the source's bytes from bound i to bound i + 1.  ``model``
    is a file that every worker can read.  A null text is encoded as an empty one;
    repeated rows are encoded each."""
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    names = ["doc_id", "n_tokens", "ids", "bounds", "decoded"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in batches:
            rows, size, first = [], 0, 0
            for i, value in enumerate(batch.column(1)):
                ids, bounds = coder.encode(value.as_py())
                rows.append((len(ids), ids.astype("<u4").tobytes(), bounds.astype("<u4").tobytes(), coder.decode(ids)))
                size += 12 * len(ids)
                if size >= _FLUSH_BYTES or i + 1 == len(batch):
                    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.string())
                    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), *columns], names)
                    rows, size, first = [], 0, i + 1

    kind = dict(narrow.dtypes)["doc_id"]
    return narrow.mapInArrow(encode, f"doc_id {kind}, n_tokens bigint, ids binary, bounds binary, decoded string")


def encoding_digest(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts, with digests of each document's ids, decoded text and piece bounds."""
    return encode_documents(docs, model, doc_id, text).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2("bounds", 256).alias("bounds_sha256"),
    )
