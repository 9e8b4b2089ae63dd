"""How much the vocabulary of each source differs from that of the other sources of its language.

The vocabulary of a language holds the terms that occur in enough of its documents. Most
distinct terms of a corpus are too rare for it, so they are ruled out by their first bytes:
documents are counted by short prefixes first, and only terms whose prefix occurs in enough documents are
counted by a longer one, until whole terms remain. Rare terms never reach a shuffle as such.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.frames import sized
from featurelab.llm.wordcodes import _BYTE_CODES, _FOLD, _power_tables, byte_chunks, mix, word_spans
from featurelab.session import materialize
from featurelab.sources.tables import read_table

MIN_DOCUMENTS = 10
#: Bytes of the shortest prefix; each level doubles it.
FIRST_BYTES = 4
TOP_TERMS = 10
#: A share of a group's terms is kept as a whole number of parts in so many.
SCALE = 1_000_000_000
CHUNK_BYTES = 1 << 21
#: Counts of terms that one task compares between the sources of a language.
BLOCK_ROWS = 400_000
MATRIX_CELLS = 1 << 20
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[65:91] = _NO_LETTER[97:123] = _NO_LETTER[128:] = False


def _cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The given spans of data as binary values."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])]).cast(pa.binary())


def _count_prefixes(batches: Iterator[pa.RecordBatch], shorter: int, longer: int) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences by the first `longer` bytes of the terms of more than `shorter` bytes.

    Terms that end within them are whole and counted by source; the others have no source yet.
    """
    for batch in batches:
        langs, sources = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
        lang, source = langs.indices.to_numpy().astype(np.int64), sources.indices.to_numpy().astype(np.int64)
        for first, end, data, offsets in byte_chunks(batch.column("text"), CHUNK_BYTES):
            data = _FOLD[data]
            starts, ends, firsts = word_spans(data, offsets, _NO_LETTER)
            text = np.repeat(np.arange(first, end), np.diff(firsts))
            long_ = ends - starts > shorter
            starts, ends, text = starts[long_], ends[long_], text[long_]
            whole = ends - starts <= longer
            ends = np.minimum(ends, starts + longer)
            up, down = _power_tables(len(data) + 1)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
            group = np.where(whole, source[text] + 1, 0) * (len(langs.dictionary) + 1) + lang[text]
            codes = mix((sums[ends] - sums[starts]) * down[starts]) ^ mix(group.astype(np.uint64) + np.uint64(1))
            order = np.argsort(codes, kind="stable")  # texts stay in order within a code
            codes, by_text = codes[order], text[order]
            new = np.ones(len(order), bool)
            new[1:] = codes[1:] != codes[:-1]
            heads = np.flatnonzero(new)
            new[1:] |= by_text[1:] != by_text[:-1]
            seen = np.cumsum(new)
            one = order[heads]
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(lang[text[one]])), sources.dictionary.take(pa.array(source[text[one]], mask=~whole[one])),
                _cut(data, starts[one], ends[one] - starts[one]), pa.array(whole[one]),
                pa.array(np.diff(np.r_[seen[heads] - 1, seen[-1:]])), pa.array(np.diff(np.r_[heads, len(order)])),
            ], ["lang", "source", "prefix", "whole", "documents", "occurrences"])


def _code(prefix: Column) -> Column:
    """A short stand-in for a language's prefix. Equal codes of different prefixes only keep a term in the count for longer."""
    return F.xxhash64("lang", prefix)


def frequent_terms(texts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Terms that occur in at least min_documents texts of their language: lang, source, term and occurrences there.

    texts has lang, source and text (as bytes), none of them null. Terms are runs of letters
    and of characters beyond ASCII, with A-Z lower-cased.
    """
    kept, open_, shorter, longer = None, None, 0, FIRST_BYTES
    while True:
        rows = texts.mapInArrow(lambda batches, a=shorter, b=longer: _count_prefixes(batches, a, b),
                                "lang string, source string, prefix binary, whole boolean, documents long, occurrences long")
        if open_ is not None:
            rows = rows.withColumn("code", _code(F.substring("prefix", 1, shorter))).join(open_, "code", "left_semi")
        level = materialize(rows.groupBy("lang", "prefix", "whole", "source").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")))
        enough = level.groupBy("lang", "prefix", "whole").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
        whole = level.where("whole").join(enough.where("whole").select("lang", "prefix"), ["lang", "prefix"])
        whole = whole.select("lang", "source", F.col("prefix").cast("string").alias("term"), "occurrences")
        kept = kept.unionByName(whole) if kept else whole
        open_ = materialize(enough.where("not whole").select(_code(F.col("prefix")).alias("code")).distinct())
        if open_.isEmpty():
            return kept
        open_, shorter, longer = sized(open_), longer, 2 * longer


def _share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term among a group's terms, in parts of SCALE and never 0."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10,0)) * cast({count} + 2 as decimal(20,0))) div cast({total} + 2 * {terms} as decimal(20,0))")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for a matrix with a column for each group; exact, as the division goes by three digits at a time."""
    rest, share = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // totals
        rest = rest % totals
    return share + 1


def _compare_sources(groups: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum over a block of terms of the divergence of each two sources of a language."""
    order = np.argsort(np.array(groups["source"].to_pylist(), object), kind="stable")
    groups = groups.take(pa.array(order))
    names, totals = groups["source"].combine_chunks(), groups["total"].to_numpy()
    term = np.unique(counts["term"].combine_chunks().dictionary_encode().indices.to_numpy(), return_inverse=True)[1]
    column = pa.compute.index_in(counts["source"].combine_chunks(), names).to_numpy()
    by_term = np.argsort(term, kind="stable")
    term, column, occurrences = term[by_term], column[by_term], counts["occurrences"].to_numpy()[by_term]
    n, step = len(names), max(MATRIX_CELLS // len(names), 1)
    sums = np.zeros((n, n), np.int64)
    for first in range(0, term[-1] + 1 if len(term) else 0, step):
        a, b = np.searchsorted(term, [first, first + step])
        matrix = np.zeros((min(step, term[-1] + 1 - first), n), np.int64)
        matrix[term[a:b] - first, column[a:b]] = occurrences[a:b]
        shares = _shares(matrix, totals)
        for i in range(n - 1):
            p, q = shares[:, i : i + 1], shares[:, i + 1 :]
            sums[i, i + 1 :] += ((p - q) ** 2 // (p + q)).sum(0)
    one, other = np.triu_indices(n, 1)
    return pa.table({"lang": groups["lang"].take(pa.array(one)), "one": names.take(pa.array(one)), "other": names.take(pa.array(other)), "value": sums[one, other]})


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Divergence of each source of a language from every other one, and the terms that set it apart.

    Returns lang, source, part, item, value and rank. With p and q as the shares of a term in
    two groups, its divergence is (p - q)^2 / (p + q), in whole parts of SCALE. Part `pair` has
    the sum over the language's terms for each other source (item). Part `term` has the `top` terms
    that the source uses more than the language as a whole. Ranks start at 1; equal values go by item.

    Null languages, sources and texts count as empty text. Every row is a document, repeated
    rows too. A source without any kept term is compared all the same.
    """
    read = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    terms = materialize(frequent_terms(read.withColumn("text", F.col("text").cast("binary")), min_documents))
    by_lang = terms.groupBy("lang", "term").agg(F.sum("occurrences").alias("in_lang"))
    sizes = by_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = read.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = materialize(groups.na.fill(0, ["total", "terms", "lang_total"]))

    blocks = max(terms.count() // BLOCK_ROWS, groups.sparkSession.sparkContext.defaultParallelism)
    dealt = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    asked = groups.select("lang", "source", F.expr("total + 2 * terms").alias("total"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    halves = asked.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block")).applyInArrow(_compare_sources, "lang string, one string, other string, value long")
    halves = halves.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.inline(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = halves.select("lang", "value", both).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    shares = terms.join(by_lang, ["lang", "term"]).join(sized(groups), ["lang", "source"]).select(
        "lang", "source", "term", _share("occurrences", "total", "terms").alias("p"), _share("in_lang", "lang_total", "terms").alias("q"))
    apart = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(apart.withColumn("rank", rank).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
