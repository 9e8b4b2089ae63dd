"""Stretches of a text that repeat the same words over and over, found and collapsed.

A run is a longest possible stretch in which the words `period` apart are identical. Two
suffixes of the text, `period` words apart, then share all of the run but its first period,
and have different words before them: they are a maximal pair. The suffixes are sorted, and
the tree of the intervals that share a prefix is walked from the leaves up. Each interval lists
its suffixes with the class of the word to the left. Where two lists join, maximal pairs come up with
their exact shared length, so no run has to be extended word by word.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.wordcodes import byte_chunks, run_codes, word_codes

MIN_WORDS, MIN_REPEATS = 24, 3
FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,kept:string>"


def least_shared(min_words: int, min_repeats: int) -> int:
    """Fewest words that the two suffixes of a run share."""
    return min(max(min_words, min_repeats * p) - p for p in (max(min_words // min_repeats, 1), min_words // min_repeats + 1))


def repeating_texts(codes: np.ndarray, firsts: np.ndarray, shared: int) -> np.ndarray:
    """Texts in which some `shared` consecutive words occur twice."""
    runs = run_codes(codes, shared)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[: len(runs)]
    whole = np.arange(len(runs)) + shared <= firsts[text + 1]
    runs, text = runs[whole], text[whole]
    order = np.lexsort((runs, text))
    same = (runs[order[1:]] == runs[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    return np.unique(text[order[1:][same]])


def sort_suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all texts in order, and how many words each shares with the one before.

    words holds the texts end to end and ends the end of each word's text. Suffixes of
    different texts share nothing. Ranks by the first 1, 2, 4 ... words are refined until no two are equal.
    """
    n = len(words)
    order = np.lexsort((words, ends))
    new = np.r_[True, (words[order[1:]] != words[order[:-1]]) | (ends[order[1:]] != ends[order[:-1]])]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, open_, width = [], np.arange(n), 1
    while True:
        levels.append(rank.astype(np.int32))
        open_ = open_[np.bincount(rank, minlength=n)[rank[open_]] > 1]
        if not len(open_):
            break
        then = open_ + width
        key = rank[open_] * (n + 1) + np.where(then < ends[open_], rank[np.minimum(then, n - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        key, moved = key[by_key], open_[by_key]
        group, at = rank[moved], np.arange(len(moved))
        slot = group + at - np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], at, 0))
        rank = rank.copy()
        rank[moved] = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], slot, 0))
        width *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    a, b, shared = order[:-1], order[1:], np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = (x < ends[a]) & (y < ends[b])
        equal = inside & (levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)])
        shared[equal] += 1 << level
    return order, np.r_[0, shared]


class _Pairs:
    """Maximal pairs of one text or several, collected while the intervals of suffixes are joined."""

    def __init__(self, left: list[int], min_words: int, min_repeats: int):
        self.left, self.min_words, self.min_repeats = left, min_words, min_repeats
        self.runs: dict[tuple[int, int], int] = {}

    def _check(self, a: int, b: int, shared: int) -> None:
        period = b - a
        length = shared + period
        if length >= self.min_repeats * period and length >= self.min_words and self.left[a] != self.left[b]:
            known = self.runs.get((a, length))
            if known is None or period < known:
                self.runs[a, length] = period

    def join(self, some: list[int], more: list[int], shared: int) -> list[int]:
        """One list of two whose suffixes share exactly `shared` words across.

        Only suffixes next to each other in the text are paired: those farther apart would give
        the same run with a multiple of its period.
        """
        if len(some) < len(more):
            some, more = more, some
        for b in more:
            i = bisect_left(some, b)
            if i:
                self._check(some[i - 1], b, shared)
            if i < len(some):
                self._check(b, some[i], shared)
        if len(more) == 1:
            insort(some, more[0])
        else:
            some += more
            some.sort()
        return some

    def walk(self, suffixes: list[int], shared: list[int]) -> None:
        """Join the intervals of neighbouring suffixes, those that share most first."""
        waiting: list[tuple[int, list[int]]] = []
        last = [suffixes[0]]
        for suffix, depth in zip(suffixes[1:], shared[1:], strict=True):
            while waiting and waiting[-1][0] >= depth:
                above, first = waiting.pop()
                last = self.join(first, last, above)
            waiting.append((depth, last))
            last = [suffix]
        while waiting:
            above, first = waiting.pop()
            last = self.join(first, last, above)


def find_runs(words: np.ndarray, firsts: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in that order. Text i has the words from firsts[i] to firsts[i + 1].

    A run has at least min_words words and min_repeats times its smallest period, and the
    words around it don't continue the period.
    """
    shared = least_shared(min_words, min_repeats)
    texts = repeating_texts(words, firsts, shared)
    if not len(texts):
        return np.zeros((0, 4), np.int64)
    lengths = firsts[texts + 1] - firsts[texts]
    starts = np.cumsum(lengths) - lengths
    picked = np.arange(lengths.sum()) - np.repeat(starts - firsts[texts], lengths)
    ids = np.unique(words[picked], return_inverse=True)[1]
    order, common = sort_suffixes(ids, np.repeat(starts + lengths, lengths))
    left = np.r_[-1, ids[:-1]]
    left[starts] = -1
    pairs = _Pairs(left.tolist(), min_words, min_repeats)
    deep = np.r_[False, common[1:] >= shared, False]
    begin, end = np.flatnonzero(~deep[:-1] & deep[1:]), np.flatnonzero(deep[:-1] & ~deep[1:]) + 1
    order, common = order.tolist(), common.tolist()
    for a, b in zip(begin.tolist(), end.tolist(), strict=True):
        pairs.walk(order[a:b], common[a:b])
    found = np.array([(start, length, period) for (start, length), period in pairs.runs.items()], np.int64).reshape(-1, 3)
    text = np.searchsorted(starts, found[:, 0], "right") - 1
    found = np.column_stack([texts[text], found[:, 0] - starts[text], found[:, 1:]])
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapse(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    """The runs of each text and the text without the repeats, its words joined by one space."""
    counts, runs, kept = [np.zeros(1, np.int64)], [np.zeros((0, 4), np.int64)], []
    for first, end, data, offsets in byte_chunks(texts):
        codes, firsts = word_codes(data, offsets)
        found = find_runs(codes, firsts, min_words, min_repeats)
        repeats = np.zeros(len(codes) + 1, np.int64)
        np.add.at(repeats, firsts[found[:, 0]] + found[:, 1] + found[:, 3], 1)
        np.add.at(repeats, firsts[found[:, 0]] + found[:, 1] + found[:, 2], -1)
        stays = np.cumsum(repeats[:-1]) == 0
        here = np.bincount(found[:, 0], minlength=end - first)
        for i in range(end - first):
            words = data[offsets[i] : offsets[i + 1]].tobytes().split()
            if here[i]:
                words = [w for w, stay in zip(words, stays[firsts[i] : firsts[i + 1]].tolist(), strict=True) if stay]
            kept.append(b" ".join(words))
        counts.append(here)
        runs.append(found)
    runs, offsets = np.concatenate(runs), np.cumsum(np.concatenate(counts)).astype(np.int32)
    each = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), each), pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "kept"])


def collapse_runs(text: Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """The runs of a whole text (start, length and period in words, by start) and what is kept of it.

    Of each run only the first period is kept. Words are separated by ASCII white space, and
    those kept are joined by one space. Null and empty texts have no runs and an empty rest.
    """

    @F.arrow_udf(FOUND)
    def collapse(texts: pa.Array) -> pa.Array:
        return _collapse(texts, min_words, min_repeats)

    return collapse(text.cast("binary"))


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats, the first of equal ones; null without runs."""
    stronger = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    return F.aggregate(runs, F.get(runs, 0), stronger)


def document_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its number of runs, the strongest one, and digests of all runs and of the collapsed text.

    A run is written as ``start,length,period`` and a line feed. Repeated rows each get a row;
    without runs, the columns of the strongest one are null.
    """
    found = docs.select(F.col(key), collapse_runs(F.col(text)).alias("found")).select(key, "found.runs", "found.kept")
    best = found.withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return best.select(
        key, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2(F.col("kept"), 256).alias("collapsed_sha256"))
