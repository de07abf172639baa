"""Quality rules: a threshold table compiled into one projection.

Each rule bounds one text metric (length, symbol, stop-word and line ratios).
The whole table is compiled into a single expression, so a document is judged in
the task that reads it: no shuffle and no user functions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Frequent function words of English, German, French and Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to a in is it for on that this be by with as was are from or an not have has but they you "
    "der die das und ist in den von zu mit sich auf für im dem nicht ein eine als auch des es an werden "
    "de la le les et en un une du des est que qui dans pour par sur au pas avec plus ce il elle "
    "el los las y del se no por con para su al lo como más o pero sus"
).split()


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio", "bullet_line_ratio", "mark_ratio")


@dataclass(frozen=True)
class Rule:
    """``low <= metric <= high``; a bound of None is open.

    The rule holds for texts of at least ``min_words`` words and, if languages are given, for those alone."""

    metric: str
    low: float | None
    high: float | None
    min_words: int = 0
    languages: tuple[str, ...] = ()


RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbol_ratio", None, 0.05),
    # In fewer than 50 words a single stop word is more than the bound.
    Rule("stop_word_ratio", 0.02, None, 50, STOP_WORD_LANGUAGES),
    Rule("dup_line_ratio", None, 0.30),
    Rule("bullet_line_ratio", None, 0.90),
    Rule("mark_ratio", None, 0.35),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, wherever the optimizer moves the expression."""
    return F.transform(F.array(value), body)[0]


def _covered_words(windows: Column) -> Column:
    """Words covered by windows that occur at least twice.

    In sorted (hash, position) pairs equal windows are neighbours; each further position
    covers the words that the one before it does not."""

    def covered(pairs: Column) -> Column:
        twice = F.filter(
            pairs,
            lambda w, k: ((k > 0) & (F.get(pairs, k - 1)["h"] == w["h"])) | (F.get(pairs, k + 1)["h"] == w["h"]),
        )
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda w: w["i"])),
            F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("total")),
            lambda acc, p: F.struct(
                p.alias("last"), (acc["total"] + F.least(F.lit(WINDOW_WORDS), p - acc["last"])).alias("total")
            ),
            lambda acc: acc["total"],
        )

    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(pairs, covered))


def _repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(_let(windows, _covered_words))


def _metrics(text: Column, words: Column, lines: Column) -> Column:
    """All metrics of a text as one struct."""
    n_words, n_lines = F.size(words), F.size(lines)
    word_chars = F.length(F.regexp_replace(text, WHITE_SPACE, ""))
    n_symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    n_dup_lines = n_lines - F.size(F.array_distinct(lines))
    line_chars = lambda some: F.aggregate(some, F.lit(0), lambda total, line: total + F.length(line))
    n_marks = word_chars - F.length(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", ""))
    n_bullets = F.size(F.filter(lines, lambda line: line.rlike(r"^[\x20\x09]*[-*•·>]")))
    n_stop_words = F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS)))
    counts = F.struct(
        *[
            value.cast("long").alias(name)
            for name, value in {
                "n_words": n_words,
                "word_chars": word_chars,
                "n_symbols": n_symbols,
                "n_dup_lines": n_dup_lines,
                "n_repeat_words": _repeated_words(words),
                "n_lines": n_lines,
                "n_bullets": n_bullets,
                "n_stop_words": n_stop_words,
                "line_chars": line_chars(lines),
                "distinct_line_chars": line_chars(F.array_distinct(lines)),
                "n_marks": n_marks,
            }.items()
        ]
    )
    ratio = lambda part, whole: part / F.greatest(whole, F.lit(1))
    return _let(
        counts,
        lambda c: F.struct(
            *[c[name].alias(name) for name in COUNTS],
            ratio(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
            ratio(c["n_symbols"], c["word_chars"]).alias("symbol_ratio"),
            ratio(c["n_stop_words"], c["n_words"]).alias("stop_word_ratio"),
            ratio(c["line_chars"] - c["distinct_line_chars"], c["line_chars"]).alias("dup_line_ratio"),
            ratio(c["n_bullets"], c["n_lines"]).alias("bullet_line_ratio"),
            ratio(c["n_marks"], c["word_chars"]).alias("mark_ratio"),
        ),
    )


def _verdict(metrics: Column, rules: tuple[Rule, ...], lang: Column) -> Column:
    """The metrics with ``base_failed`` (too short, or mostly repeated) and ``kept``, true where every rule holds too."""
    held = F.lit(True)
    for rule in rules:
        exempt = metrics["n_words"] < rule.min_words
        if rule.languages:
            exempt = exempt | ~F.coalesce(lang.isin(*rule.languages), F.lit(False))
        if rule.low is not None:
            held = held & (exempt | (metrics[rule.metric] >= rule.low))
        if rule.high is not None:
            held = held & (exempt | (metrics[rule.metric] <= rule.high))
    failed = (metrics["n_words"] < MIN_WORDS) | (100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"])
    return F.struct(*[metrics[m].alias(m) for m in (*COUNTS, *RATIOS)], failed.alias("base_failed"), (~failed & held).alias("kept"))


def _language(docs: DataFrame) -> Column:
    return F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")


def judgement(text: str, rules: tuple[Rule, ...], lang: Column) -> Column:
    """The rule table as one expression: a struct of counts, ratios, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail."""
    split_words = lambda t: F.array_remove(F.split(t, WHITE_SPACE), "")
    split_lines = lambda t: F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = lambda t: _let(split_words(t), lambda w: _let(split_lines(t), lambda lines: _metrics(t, w, lines)))
    return _let(_let(F.coalesce(F.col(text), F.lit("")), measured), lambda m: _verdict(m, rules, lang))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, counts, ratios, base_failed, kept) for each document; repeated rows are judged alike."""
    return docs.select(F.col(doc_id).alias("doc_id"), judgement(text, rules, _language(docs)).alias("judged")).select("doc_id", "judged.*")


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, unchanged."""
    return docs.where(judgement(text, rules, _language(docs))["kept"])
