"""Distinct hashed byte n-grams of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from featurelab.llm.wordcodes import _FOLD, byte_chunks, word_codes

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def fold_letters(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII letters and the accented capitals of UTF-8's Latin-1 block."""
    folded = _FOLD[data]
    after = np.zeros(len(data), bool)
    after[1:] = data[:-1] == 0xC3
    accented = after & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    folded[accented] += 32
    return folded


def byte_ngrams(data: np.ndarray, n: int) -> np.ndarray:
    """The n bytes from each position as one integer; the last n - 1 positions have none."""
    if len(data) < n:
        return np.zeros(0, np.uint64)
    codes = np.zeros(len(data) - n + 1, np.uint64)
    for i in range(n):
        codes = (codes << np.uint64(8)) | data[i : len(codes) + i]
    return codes


def _levels(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the powers of two (as exponents) that its count reaches."""
    reached = np.frexp(counts)[1]
    text = np.repeat(np.arange(len(counts)), reached)
    return text.astype(np.uint64), (np.arange(len(text)) - np.repeat(np.cumsum(reached) - reached, reached)).astype(np.uint64)


def distinct_slots(column: pa.Array, sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram slots of each text, end to end, and where each text's slots begin.

    A slot is a hash below 2**bits of an n-gram's length and bytes. N-grams never cross texts.
    Further slots stand for the orders of magnitude of a text's number of words and of words
    that repeat the word before.
    """
    found, counts = [], []
    for first, end, data, offsets in byte_chunks(column):
        keys = []
        text = np.repeat(np.arange(end - first, dtype=np.uint64), np.diff(offsets))
        last = np.repeat(offsets[1:], np.diff(offsets))
        for n in sizes:
            codes = byte_ngrams(data, n) + (np.uint64(n) << np.uint64(56))
            inside = np.flatnonzero(np.arange(len(codes)) + n <= last[: len(codes)])
            slots = (codes[inside] * _SPREAD) >> np.uint64(64 - bits)
            keys.append((text[inside] << np.uint64(bits)) | slots)
        words, firsts = word_codes(data, offsets)
        repeats = np.zeros(len(words) + 1, np.int64)
        np.cumsum(words[1:] == words[:-1], out=repeats[2:])
        for kind, counts_of in ((1, np.diff(firsts)), (2, repeats[firsts[1:]] - repeats[np.minimum(firsts[:-1] + 1, firsts[1:])])):
            of, level = _levels(counts_of)
            keys.append((of << np.uint64(bits)) | (((np.uint64(kind) << np.uint64(60)) + level) * _SPREAD >> np.uint64(64 - bits)))
        keys = np.sort(np.concatenate(keys))
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
        found.append((keys & np.uint64((1 << bits) - 1)).astype(np.int32))
        counts.append(np.bincount((keys >> np.uint64(bits)).astype(np.int64), minlength=end - first))
    offsets = np.zeros(len(column) + 1, np.int64)
    if counts:
        np.cumsum(np.concatenate(counts), out=offsets[1:])
    return np.concatenate(found) if found else np.zeros(0, np.int32), offsets
