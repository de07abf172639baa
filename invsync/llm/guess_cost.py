"""How many guesses a password takes: the cheapest way to spell it in parts that people choose.

A value is cut into common words, dates, repeats, keyboard walks and spans that only
brute force finds.  Each part costs the logarithm (base 2) of the guesses it takes;
dynamic programming over the value's ends finds the least sum.
"""

from __future__ import annotations

import re
from functools import lru_cache
from math import log2

# Words that lists of leaked passwords put first, in the order of their frequency.
COMMON_WORDS = (
    "password admin welcome login letmein monkey dragon master sunshine princess football baseball shadow "
    "superman batman trustno hello freedom whatever secret test guest root user default changeme change access "
    "example sample dummy placeholder null none true false required optional string value here your enter "
    "summer winter spring autumn january february march april june july august october november december "
    "love pass word token key api my the new old temp demo public private server system database local dev "
    "prod company office home computer internet google apple orange banana coffee chocolate flower cookie "
    "michael jennifer jordan thomas robert daniel andrew charlie george hunter soccer hockey killer pepper "
    "ginger cheese starwars matrix phoenix tiger diamond silver golden purple yellow green black white"
).split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
LOOKALIKES = str.maketrans("@4831!05$7", "aaebiiosst")

_DATE = re.compile(
    r"(?:19|20)\d\d|\d{1,2}[-/.]\d{1,2}[-/.](?:19|20)?\d\d|(?:19|20)\d\d[-/.]?[01]\d[-/.]?[0-3]\d|[0-3]\d[01]\d(?:19|20)\d\d"
)
_PART_BITS = 1.0


def _brute_bits(c: str) -> float:
    return log2(10 if c.isdigit() else 26 if c.isalpha() else 33)


@lru_cache(4)
def _word_bits(words: tuple[str, ...]) -> dict[str, float]:
    return {w: log2(rank + 2) for rank, w in reversed(list(enumerate(words)))}


def _run_starts(value: str, goes_on) -> list[int]:
    """For each character, where the run that holds it began."""
    starts = [0] * len(value)
    for i in range(1, len(value)):
        starts[i] = starts[i - 1] if goes_on(value, i) else i
    return starts


@lru_cache(1)
def _neighbours() -> frozenset[str]:
    return frozenset(pair for row in KEYBOARD_ROWS for way in (row, row[::-1]) for pair in map("".join, zip(way, way[1:])))


def guess_bits(value: str, words: tuple[str, ...] = tuple(COMMON_WORDS)) -> float:
    """The logarithm (base 2) of the guesses for the whole value; 0 for an empty one."""
    known = _word_bits(words)
    longest = max(map(len, known), default=0)
    lower = value.lower()
    plain = lower.translate(LOOKALIKES)
    near = _neighbours()
    repeats = _run_starts(value, lambda v, i: v[i] == v[i - 1])
    # A walk keeps its direction, so "abab" is none.
    walks = _run_starts(lower, lambda v, i: v[i - 1 : i + 1] in near and v[i] != v[i - 2 : i - 1])
    dates: dict[int, int] = {}
    for start in range(len(value)):
        if value[start].isdigit() and (m := _DATE.match(value, start)):
            dates[m.end()] = min(dates.get(m.end(), start), start)
    least = [0.0] * (len(value) + 1)
    for end in range(1, len(value) + 1):
        best = least[end - 1] + _brute_bits(value[end - 1])
        for length in range(1, min(longest, end) + 1):
            start = end - length
            bits = known.get(plain[start:end], known.get(lower[start:end]))
            if bits is not None:
                changed = sum(a != b for a, b in zip(lower[start:end], plain[start:end]))
                capitals = value[start:end] != lower[start:end]
                best = min(best, least[start] + bits + changed + capitals + _PART_BITS)
        for run in (repeats[end - 1], walks[end - 1]):
            if end - run >= 3:
                best = min(best, least[run] + _brute_bits(value[run]) + log2(end - run) + _PART_BITS)
        if end in dates:
            best = min(best, least[dates[end]] + log2(365 * 120) + _PART_BITS)
        least[end] = best
    return least[-1]
