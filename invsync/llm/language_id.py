"""Language identification by multinomial logistic regression on character n-grams.

Texts are reduced to lower-case letters and single spaces; their n-grams of one to
three characters are hashed to buckets and weighted by relative frequency times
inverse document frequency.  The weights are learnt by follow-the-regularised-leader
(FTRL-Proximal) with an elastic-net penalty, and a temperature fitted on texts that
were set aside turns scores into honest probabilities.

Document frequencies cover all training texts.  The weights are fitted on a sample of
at most about ``SAMPLE_PER_LANGUAGE`` texts of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 15
SAMPLE_PER_LANGUAGE = 800
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.01
_SCALE = 30.0
_CHUNK = 1 << 17
_MIX = np.uint32(0x9E3779B1)


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of the text, in bounded pieces."""
    for start in range(0, len(text), _CHUNK):
        points = np.frombuffer(text[start : start + _CHUNK + 2].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where(_letters()[points], points, np.uint32(32))
        points = points[np.r_[True, (points[1:] != 32) | (points[:-1] != 32)]]
        gram = points * _MIX
        yield gram >> np.uint32(17)
        for n in (1, 2):
            gram = (gram[:-1] ^ points[n:]) * _MIX
            yield gram >> np.uint32(17)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each bucket (already times its inverse document frequency) and a column for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability."""
        total, count = np.zeros(len(self.languages)), 0
        for grams in _buckets(text):
            total += self.weights.take(grams, 0).sum(0, dtype=np.float64)
            count += len(grams)
        chances = _softmax((total / max(count, 1) * _SCALE + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int, buckets: int = BUCKETS) -> np.ndarray:
    """FTRL-Proximal over sparse rows (buckets, values, language); the last weight row is the bias."""
    z, n = np.zeros((buckets + 1, languages)), np.zeros((buckets + 1, languages))

    def weights(at: np.ndarray) -> np.ndarray:
        rate = (BETA + np.sqrt(n[at])) / ALPHA + L2
        return np.where(np.abs(z[at]) <= L1, 0.0, (np.sign(z[at]) * L1 - z[at]) / rate)

    order = np.random.default_rng(3)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            at, values, language = rows[k]
            at, values = np.r_[at, buckets], np.r_[values, 1.0][:, None]
            current = weights(at)
            error = _softmax((current * values).sum(0))
            error[language] -= 1
            gradient = values * error
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * current
            n[at] += gradient**2
    return weights(np.arange(buckets + 1))


def fit_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature that gives the right languages the highest likelihood."""
    if not len(truth):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket the number of texts of this task that have it; bucket -1 counts the texts."""
    counts, seen, texts = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, bool), 0
    for batch in batches:
        for text in batch.column(0):
            seen[:] = False
            for grams in _buckets(text.as_py()):
                seen[grams] = True
            counts += seen
            texts += 1
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, at]), pa.array(np.r_[texts, counts[at]])], ["bucket", "n"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            counts = sum(np.bincount(g, minlength=BUCKETS) for g in _buckets(text.as_py()))
            at = np.flatnonzero(counts)
            rows.append((at.astype("<i4").tobytes(), (counts[at] / counts.sum()).astype("<f4").tobytes()))
        columns = [pa.array(c, pa.binary()) for c in (zip(*rows) if rows else ((), ()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(2)], ["lang", "buckets", "shares", "tuning"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Learns from rows with a language and a text with letters; None if there are none.

    The sample is picked by a hash of the text, so it is the same on every run.  The
    number of languages is taken to be that of a code list, not to grow with the rows."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null").where(_has_letters("text"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = tuple(sorted(sizes))
    found = rows.select("text").mapInArrow(_count_buckets, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    counts = {r[0]: r[1] for r in found}
    texts = counts.pop(-1)
    idf = np.full(BUCKETS, np.log(texts + 1.0) + 1)
    idf[list(counts)] = np.log((texts + 1) / (np.array(list(counts.values())) + 1.0)) + 1
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, SAMPLE_PER_LANGUAGE / sizes[name]))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    tuning = F.pmod(F.xxhash64("text", F.lit("tuning")), F.lit(5)) == 0
    sample = rows.where(place < share[F.col("lang")]).select("lang", "text", tuning.alias("tuning"))
    vectors = sample.mapInArrow(_frequencies, "lang string, buckets binary, shares binary, tuning boolean").toPandas()
    vectors = vectors.sort_values(["lang", "buckets", "shares"])
    data: dict[bool, list] = {True: [], False: []}
    for row in vectors.itertuples():
        at = np.frombuffer(row.buckets, "<i4")
        data[row.tuning].append((at, np.frombuffer(row.shares, "<f4") * idf[at] * _SCALE, languages.index(row.lang)))
    weights = fit_weights(data[False] or data[True], len(languages))
    scores = np.array([(weights[at] * values[:, None]).sum(0) + weights[-1] for at, values, _ in data[True]])
    temperature = fit_temperature(scores, np.array([language for *_, language in data[True]], int))
    return LanguageModel(languages, (weights[:-1] * idf[:, None]).astype(np.float32), weights[-1], temperature)


def _has_letters(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text", keep: tuple[Column, ...] = ()) -> DataFrame:
    """(doc_id, kept columns, lang_pred, score) for each document.

    A text that is null or has no letters gets the language ``und`` and the score 0,
    as does every text if the model is None.  Only the text decides."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    readable = F.when(_has_letters(text), F.col(text)) if model else F.lit(None).cast("string")
    rows = docs.select(readable.alias("text"), F.col(doc_id).alias("doc_id"), *keep)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) if t.is_valid else (UNKNOWN, 0.0) for t in batch.column(0)]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], [*batch.schema.names[1:], "lang_pred", "score"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[1:])
    return rows.mapInArrow(score, f"{kinds}, lang_pred string, score double")


def identify_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """(doc_id, held_out, lang_pred, score): learns from two thirds of the documents, predicts all.

    The checksum of the id decides which third is held out; a null id is treated as
    an empty one."""
    fold = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3
    model = train(docs.where(fold != 1), text, lang)
    return predict(docs, model, doc_id, text, ((fold == 1).alias("held_out"),))
