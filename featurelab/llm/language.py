"""Language of a text from Bloom filters of each language's n-grams.

The filters share one bit-sliced table: a slot holds one bit per language, so a single
lookup tells every language that may contain an n-gram. A language's hits in a text are
counted, corrected for the filter's false positives, and the highest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.ngrams import byte_ngrams, fold_letters
from featurelab.llm.quality import held_out
from featurelab.llm.wordcodes import byte_chunks, mix
from featurelab.sources.tables import read_table

NGRAM = 4
HASHES = 2
#: An n-gram belongs to a language if this share of the language's texts contains it.
LEAST_SHARE = 0.02
UNKNOWN = "und"
_LETTER = np.zeros(256, bool)
_LETTER[[32, *range(97, 123), *range(128, 256)]] = True


def _letter_ngrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each run of texts its rows, and text and code of every n-gram of letters and blanks."""
    for first, end, data, offsets in byte_chunks(column):
        data = fold_letters(data)
        data[data < 33] = 32
        codes = byte_ngrams(data, NGRAM)
        other = np.concatenate([[0], np.cumsum(~_LETTER[data])])
        position = np.arange(len(codes))
        last = np.repeat(offsets[1:], np.diff(offsets))[: len(codes)]
        inside = np.flatnonzero((other[NGRAM:] == other[: len(codes)]) & (position + NGRAM <= last))
        yield first, end, np.searchsorted(offsets, inside, "right") - 1, codes[inside]


@dataclass(frozen=True)
class LanguageFilters:
    """table: one row of language bits for each slot, in 64-bit words; languages: by bit."""

    languages: tuple[str, ...]
    table: np.ndarray
    usual: int

    @staticmethod
    def _slots(codes: np.ndarray, size: int) -> list[np.ndarray]:
        return [(mix(codes + np.uint64(k << 40)) % np.uint64(size)).astype(np.int64) for k in range(HASHES)]

    @classmethod
    def build(cls, languages: tuple[str, ...], language: np.ndarray, codes: np.ndarray, usual: int) -> LanguageFilters:
        """language and codes list the n-grams of each language; usual is the language to name in doubt."""
        most = int(np.bincount(language, minlength=1).max()) if len(language) else 0
        table = np.zeros((max(1 << 12, 16 * most), max(1, -(-len(languages) // 64))), np.uint64)
        for slots in cls._slots(codes, len(table)):
            np.bitwise_or.at(table, (slots, language // 64), np.uint64(1) << (language % 64).astype(np.uint64))
        return cls(languages, table, usual)

    def rate(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Best language of each text and its share of all corrected hits."""
        bit = lambda rows, i: (rows[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
        wrong = np.array([bit(self.table, i).mean() ** HASHES for i in range(len(self.languages))])
        best, score = np.full(len(texts), self.usual), np.zeros(len(texts))
        for first, end, text, codes in _letter_ngrams(texts):
            held = np.bitwise_and.reduce([self.table[s] for s in self._slots(codes, len(self.table))])
            hits = np.stack([np.bincount(text, bit(held, i), end - first) for i in range(len(self.languages))], 1)
            total = np.bincount(text, minlength=end - first)[:, None]
            hits = np.maximum(0, (hits - total * wrong) / (1 - wrong))
            known = hits.sum(1) > 0
            best[first:end][known] = hits[known].argmax(1)
            score[first:end][known] = hits[known].max(1) / hits[known].sum(1)
        return best, score


def learn_languages(texts: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Filters from texts of known language; rows with a null text or language are left out."""
    known = texts.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).cast("binary").alias("text"), F.col(lang).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """N-grams of each language with the number of texts that contain them."""
        for batch in batches:
            number = {name: i for i, name in enumerate(languages)}
            lang_of = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)
            found = []
            for first, _, of, codes in _letter_ngrams(batch.column("text")):
                once = np.unique((of.astype(np.uint64) << np.uint64(32)) | codes)
                language = lang_of[first + (once >> np.uint64(32)).astype(np.int64)].astype(np.uint64)
                found.append((language << np.uint64(32)) | (once & np.uint64(0xFFFFFFFF)))
            keys, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))], ["key", "texts"])

    counts = known.mapInArrow(count_texts, "key long, texts long").groupBy("key").agg(F.sum("texts").alias("texts"))
    number = F.shiftright("key", 32)
    least = F.element_at(F.array(*[F.lit(max(1.0, LEAST_SHARE * sizes[x])) for x in languages] or [F.lit(1.0)]), (number + 1).cast("int"))
    kept = counts.where(F.col("texts") >= least).select("key").toPandas()["key"].to_numpy(np.int64)
    usual = max(range(len(languages)), key=lambda i: sizes[languages[i]], default=-1)
    return LanguageFilters.build(languages, kept >> 32, (kept & 0xFFFFFFFF).astype(np.uint64), usual)


def detect_language(filters: LanguageFilters, text: Column) -> Column:
    """Struct of lang_pred and score (0 to 1) for each whole text.

    lang_pred is `und` with score 0 if the text is null or has no letter, or if no language
    was learnt. A text with letters but no known n-gram gets the most usual language and score 0.
    """

    @F.arrow_udf("struct<number:int,score:double>")
    def rate(texts: pa.Array) -> pa.Array:
        best, score = filters.rate(texts)
        return pa.StructArray.from_arrays([pa.array(best, pa.int32()), pa.array(score)], ["number", "score"])

    names = F.array(*[F.lit(x) for x in filters.languages or (UNKNOWN,)])
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(filters.languages))
    rated = rate(text.cast("binary"))
    return F.when(lettered, F.struct(F.element_at(names, rated["number"] + 1).alias("lang_pred"), rated["score"].alias("score"))).otherwise(
        F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    filters = learn_languages(docs.where(~held_out(3, 1)))
    return docs.select("doc_id", held_out(3, 1).alias("held_out"), detect_language(filters, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")
