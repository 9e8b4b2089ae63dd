"""Score texts by a hierarchical Pitman-Yor model of words.

The word before sends a word to one of CONTEXTS restaurants, all of which share the parent
restaurant of single words; the parent's own base is even over the vocabulary and one
symbol for unseen words. Gibbs sweeps draw the number of tables at which each restaurant
serves each word; predictive probabilities are averaged over the last sweeps.

Every word of the corpus lives in one shard with all its occurrences, so counts, seating and
scores are worked out shard by shard. Only totals of the restaurants, whose number is
fixed, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelab.llm.quality import held_out
from featurelab.llm.wordcodes import byte_chunks, mix, word_codes
from featurelab.session import materialize
from featurelab.sources.tables import read_table

CONTEXTS = 1 << 16
DISCOUNT, STRENGTH = 0.6, 300.0
BASE_DISCOUNT, BASE_STRENGTH = 0.5, 1.0
BURN_IN, SAMPLES = 2, 3
#: Bytes of text whose words one shard holds, about.
SHARD_BYTES = 16 << 20
#: Texts whose tokens are sorted at once.
PACK_ROWS = 5000
#: Tables of a word with more customers are drawn for so many and then grow as expected.
SEATED = 64
_TEXT_END = np.uint64(0x7E57E4D)
#: What a shard adds to a text's sums.
_PARTIAL = np.dtype([("text", "u2"), ("tokens", "u4"), ("known", "u4"), ("base", "f8"), ("score", "f4")])
_SUMS = ("n_tokens", "n_known", "base_score", "score")


def _log_partitions(discount: float) -> np.ndarray:
    """Log weight of all ways to seat n customers at t tables, by n and t up to SEATED."""
    table = np.full((SEATED + 1, SEATED + 1), -np.inf)
    table[1, 1] = 0.0
    for n in range(1, SEATED):
        t = np.arange(1, n + 2)
        with np.errstate(divide="ignore"):
            stay = table[n, t] + np.log(np.maximum(n - discount * t, 0))
        table[n + 1, t] = np.logaddexp(table[n, t - 1], stay)
    return table


_WAYS = _log_partitions(DISCOUNT)


def draw_tables(customers: np.ndarray, pull: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Number of tables for each dish, drawn given its customers and the weight `pull` of a new table."""
    tables = np.minimum(customers, 1).astype(float)
    seated = np.minimum(customers, SEATED)
    order = np.argsort(seated, kind="stable")
    ends = np.searchsorted(seated[order], np.arange(SEATED + 2))
    log_pull = np.log(pull)
    for n in range(2, SEATED + 1):
        of = order[ends[n] : ends[n + 1]]
        if len(of):
            weight = _WAYS[n, 1 : n + 1] + log_pull[of, None] * np.arange(1, n + 1)
            weight = np.cumsum(np.exp(weight - weight.max(1, keepdims=True)), 1)
            tables[of] = 1 + (weight < uniform[of, None] * weight[:, -1:]).sum(1)
    large = np.flatnonzero(customers > SEATED)
    if len(large):
        n, t, a = np.full(len(large), float(SEATED)), tables[large], pull[large]
        growth = (customers[large] / SEATED) ** (1 / 32)
        for _ in range(32):
            step = n * (growth - 1)
            t = t + step * a / (n - DISCOUNT * t + a)
            n = n + step
        tables[large] = t
    return tables


def _pack(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spread the tokens of each batch over shards by word; one of its packs also names its rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(first, PACK_ROWS) for b in batches for first in range(0, b.num_rows, PACK_ROWS)):
            codes, contexts, texts = [], [], []
            for first, end, data, offsets in byte_chunks(batch.column("text")):
                words, at = word_codes(data, offsets, fold_case=True)
                ends = at[1:] + np.arange(end - first)
                tokens = np.full(len(words) + end - first, _TEXT_END)
                tokens[np.delete(np.arange(len(tokens)), ends)] = words
                before = np.r_[_TEXT_END, tokens[:-1]]
                codes.append(tokens)
                contexts.append((mix(before) >> np.uint64(48)).astype(np.uint16))
                texts.append(np.repeat(np.arange(first, end, dtype=np.uint16), np.diff(at) + 1))
            codes, contexts, texts = np.concatenate(codes), np.concatenate(contexts), np.concatenate(texts)
            codes = mix(codes)
            order = np.argsort(codes, kind="stable")
            codes, contexts, texts = codes[order], contexts[order], texts[order]
            new = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
            distinct, counts = codes[new], np.diff(np.r_[new, len(codes)]).astype(np.int32)
            shard = ((distinct >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
            cuts = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
            token_cuts = np.r_[new, len(codes)][cuts]
            rows = batch.column("row").to_numpy().tobytes()
            name = int.from_bytes(hashlib.sha256(rows).digest()[:8], "little", signed=True)
            learnt = np.packbits(batch.column("learn").to_numpy(zero_copy_only=False)).tobytes()
            some = [s for s in range(shards) if cuts[s] < cuts[s + 1]]
            cut = lambda values, at: pa.array([values[at[s] : at[s + 1]].tobytes() for s in some], pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.array(some, pa.int32()), pa.array([name] * len(some)), pa.array([batch.num_rows] * len(some), pa.int32()),
                pa.array([rows if i == name % len(some) else None for i in range(len(some))], pa.binary()), pa.array([learnt] * len(some), pa.binary()),
                cut(distinct, cuts), cut(counts, cuts), cut(contexts, token_cuts), cut(texts, token_cuts)],
                ["shard", "batch", "size", "rows", "learnt", "words", "counts", "contexts", "texts"])

    return pack


@dataclass
class _Shard:
    """All occurrences of a shard's words. Pairs are distinct (word, context) with a training count."""

    packs: list[dict]
    starts: np.ndarray
    row: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    pair_word: np.ndarray
    pair_context: np.ndarray
    pair_code: np.ndarray
    pair_count: np.ndarray
    word_count: np.ndarray

    @classmethod
    def read(cls, packs: list[dict]) -> _Shard:
        part = lambda name, kind: [np.frombuffer(p[name], kind) for p in packs]
        starts = np.cumsum([0] + [p["size"] for p in packs])
        row = np.concatenate([t + s for t, s in zip(part("texts", np.uint16), starts[:-1], strict=True)])
        words, number = np.unique(np.concatenate(part("words", np.uint64)), return_inverse=True)
        word = np.repeat(number, np.concatenate(part("counts", np.int32)))
        learnt = [np.unpackbits(bits, count=p["size"]) for bits, p in zip(part("learnt", np.uint8), packs, strict=True)]
        learn = np.concatenate(learnt)[row] == 1
        pairs, pair = np.unique(word * CONTEXTS + np.concatenate(part("contexts", np.uint16)), return_inverse=True)
        pair_word = pairs // CONTEXTS
        pair_count = np.bincount(pair[learn], minlength=len(pairs))
        return cls(packs, starts, row, word, pair, pair_word, pairs % CONTEXTS, mix(words[pair_word] + (pairs % CONTEXTS).astype(np.uint64)),
                   pair_count, np.bincount(pair_word, pair_count, len(words)).astype(np.int64))


def _by_shard(use: Callable[[_Shard], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply `use` to each shard of a partition that is sorted by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packs: list[dict] = []
        for batch in batches:
            for pack in batch.to_pylist():
                if packs and packs[0]["shard"] != pack["shard"]:
                    yield use(_Shard.read(packs))
                    packs = []
                packs.append(pack)
        if packs:
            yield use(_Shard.read(packs))

    return run


@dataclass(frozen=True)
class Totals:
    """Over the training texts: tokens, distinct words, and by restaurant its customers and the tables it has at least."""

    tokens: int
    words: int
    customers: np.ndarray
    tables: np.ndarray

    def seatings(self, shard: _Shard) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each sample kept, the tables of each pair and of each word."""
        seen = np.flatnonzero(shard.pair_count)
        word, context, count = shard.pair_word[seen], shard.pair_context[seen], shard.pair_count[seen]
        guests = np.bincount(word, minlength=len(shard.word_count))
        for sweep in range(BURN_IN + SAMPLES):
            pull = (STRENGTH + DISCOUNT * self.tables[context]) * self.parent(guests, self.tables.sum())[word]
            drawn = draw_tables(count, pull, _uniform(shard.pair_code[seen], sweep))
            guests = np.bincount(word, drawn, len(guests))
            if sweep >= BURN_IN:
                tables = np.zeros(len(shard.pair_count))
                tables[seen] = drawn
                yield tables, guests

    def parent(self, guests: np.ndarray, total: float) -> np.ndarray:
        """Probability of each word in the parent restaurant, where every table below is a guest.

        The parent seats each word at one table, as interpolated Kneser-Ney smoothing does.
        """
        even = (BASE_STRENGTH + BASE_DISCOUNT * self.words) / (self.words + 1)
        return (guests - BASE_DISCOUNT * np.minimum(guests, 1) + even) / (BASE_STRENGTH + total)

    def chances(self, shard: _Shard, drawn: np.ndarray) -> np.ndarray:
        """Probability of each pair's word in its restaurant, averaged over the samples; drawn has each sample's tables by restaurant."""
        chance, context = np.zeros(len(shard.pair_count)), shard.pair_context
        for (tables, guests), total in zip(self.seatings(shard), drawn, strict=True):
            parent = self.parent(guests, total.sum())[shard.pair_word]
            own = shard.pair_count - DISCOUNT * tables
            chance += (own + (STRENGTH + DISCOUNT * total[context]) * parent) / (STRENGTH + self.customers[context])
        return chance / SAMPLES


def _uniform(codes: np.ndarray, sweep: int) -> np.ndarray:
    """Random numbers that depend only on word, context and sweep, so that a lost task draws them again."""
    return (mix(codes + np.uint64(sweep * 0x1000193)) >> np.uint64(11)) / float(1 << 53)


def _add_up(batch: pa.Table) -> pa.Table:
    """Sums of a batch's texts over all shards. Their number is bounded by the batch's tokens."""
    rows = [np.frombuffer(r, np.int64) for r in batch["rows"].to_pylist() if r is not None]
    parts = np.frombuffer(b"".join(batch["sums"].to_pylist()), _PARTIAL)
    sums = [np.bincount(parts["text"], parts[name], len(rows[0])) / len(rows) for name in ("tokens", "known", "base", "score")]
    return pa.table({"row": np.concatenate(rows)} | {name: np.tile(s, len(rows)) for name, s in zip(_SUMS, sums, strict=True)})


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key with n_tokens, n_known, train_tokens, base_score and score.

    Texts for which `learn` holds train the model. Tokens are the words with A-Z lower-cased
    and one end of text; a null text has only its end. base_score is the log10 probability under
    add-one word frequencies, score that under the model. Without training texts every token is
    unseen. Repeated rows each get a row.
    """
    size = docs.select(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    numbered = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).cast("binary").alias("text"))
    rows = numbered.select(F.xxhash64("key", "text").alias("row"), "learn", "text")
    schema = "shard int, batch long, size int, rows binary, learnt binary, words binary, counts binary, contexts binary, texts binary"
    packs = materialize(rows.mapInArrow(_pack(shards), schema).repartition(shards, "shard").sortWithinPartitions("shard"))

    def count(shard: _Shard) -> pa.RecordBatch:
        seen = shard.pair_count > 0
        customers = np.bincount(shard.pair_context, shard.pair_count, CONTEXTS)
        served = np.bincount(shard.pair_context[seen], minlength=CONTEXTS)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, CONTEXTS)), pa.array(np.r_[(shard.word_count > 0).sum(), customers].astype(float)), pa.array(np.r_[0, served].astype(float))],
            ["context", "customers", "tables"])

    def summed(use: Callable[[_Shard], pa.RecordBatch], columns: list[str]) -> np.ndarray:
        sums = packs.mapInArrow(_by_shard(use), ", ".join(["context long", *(f"{c} double" for c in columns)])).groupBy("context").agg(*[F.sum(c).alias(c) for c in columns])
        return sums.toPandas().sort_values("context")[columns].to_numpy().T

    customers, served = summed(count, ["customers", "tables"]) if size else np.zeros((2, CONTEXTS + 1))
    totals = Totals(int(customers[1:].sum()), int(customers[0]), customers[1:], served[1:])

    def seat(shard: _Shard) -> pa.RecordBatch:
        tables = [np.bincount(shard.pair_context, tables, CONTEXTS) for tables, _ in totals.seatings(shard)]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(CONTEXTS)), *map(pa.array, tables)], ["context", *samples])

    samples = [f"tables{s}" for s in range(SAMPLES)]
    drawn = summed(seat, samples) if size else np.zeros((SAMPLES, CONTEXTS))

    def score(shard: _Shard) -> pa.RecordBatch:
        base = np.log10((shard.word_count + 1) / (totals.tokens + totals.words + 1))
        n = int(shard.starts[-1])
        sums = np.zeros(n, _PARTIAL)
        sums["tokens"] = np.bincount(shard.row, minlength=n)
        sums["known"] = np.bincount(shard.row, shard.word_count[shard.word] > 0, n)
        sums["base"] = np.bincount(shard.row, base[shard.word], n)
        sums["score"] = np.bincount(shard.row, np.log10(totals.chances(shard, drawn))[shard.pair], n)
        sums["text"] = np.arange(n) - np.repeat(shard.starts[:-1], np.diff(shard.starts))
        packed = [part[part["tokens"] > 0].tobytes() for part in np.split(sums, shard.starts[1:-1])]
        column = lambda name, kind: pa.array([p[name] for p in shard.packs], kind)
        return pa.RecordBatch.from_arrays([column("batch", pa.int64()), column("rows", pa.binary()), pa.array(packed, pa.binary())], ["batch", "rows", "sums"])

    scored = packs.mapInArrow(_by_shard(score), "batch long, rows binary, sums binary").groupBy("batch").applyInArrow(_add_up, ", ".join(["row long", *(f"{p} double" for p in _SUMS)]))
    scored = scored.groupBy("row").agg(*[F.sum(p).alias(p) for p in _SUMS])
    held = numbered.select("key", F.xxhash64("key", "text").alias("row"), F.count("*").over(Window.partitionBy("key", F.xxhash64("key", "text"))).alias("copies"))
    share = lambda p: F.col(p) / F.col("copies")
    return held.join(scored, "row").select(
        F.col("key").alias(key), F.round(share("n_tokens")).cast("long").alias("n_tokens"), F.round(share("n_known")).cast("long").alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"), share("base_score").alias("base_score"), share("score").alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of those outside the held-out seventh."""
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out(7, 2))
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
