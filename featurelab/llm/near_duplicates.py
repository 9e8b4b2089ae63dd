"""Near-duplicate texts: MinHash signatures joined within a Hamming distance.

A signature has POSITIONS short hashes. Two signatures that differ in at most DISTANCE of
them differ in at most one position of some chunk (there are CHUNKS, and DISTANCE is below
twice that). Looking up each chunk once with every single position left out therefore
finds all such pairs. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.components import connected_components
from featurelab.llm.frames import sized
from featurelab.llm.wordcodes import byte_chunks, mix, run_codes, word_codes
from featurelab.session import materialize
from featurelab.sources.tables import read_table

SHINGLE_WORDS = 5
CHUNKS, CHUNK_POSITIONS = 10, 4
POSITIONS = CHUNKS * CHUNK_POSITIONS
DISTANCE = 2 * CHUNKS - 1
PARITY_LONGS = 16
_ODD = np.random.default_rng(7).integers(1, 1 << 62, (2, POSITIONS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts their rows, the sorted distinct shingle codes end to end, and offsets.

    Texts with fewer words than a shingle have one shingle of all their words; texts without words have none.
    """
    for first, end, data, offsets in byte_chunks(column):
        words, at = word_codes(data, offsets, fold_case=True)
        n = np.diff(at)
        runs = run_codes(words, SHINGLE_WORDS)
        whole = np.flatnonzero(np.repeat(np.maximum(n - SHINGLE_WORDS + 1, 0), n) > np.arange(len(words)) - np.repeat(at[:-1], n))
        codes, text = [runs[whole]], [np.searchsorted(at, whole, "right") - 1]
        for short in range(1, SHINGLE_WORDS):
            of = np.flatnonzero(n == short)
            codes.append(run_codes(words, short)[at[of]] if len(of) else runs[:0])
            text.append(of)
        codes, text = np.concatenate(codes), np.concatenate(text)
        order = np.lexsort((codes, text)) if end - first > 1 else np.argsort(codes)
        codes, text = codes[order], text[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
        yield first, end, codes[new], np.searchsorted(text[new], np.arange(end - first + 1))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity, signature and parity of each text's shingle set."""
    for batch in batches:
        for first, end, codes, at in shingle_sets(batch.column("text")):
            sizes = np.diff(at)
            some = np.flatnonzero(sizes)
            signature = np.zeros((end - first, POSITIONS), np.uint16)
            identity = np.zeros((end - first, 2), np.uint64)
            if len(some):
                for k in range(POSITIONS):
                    least = np.minimum.reduceat(codes * _ODD[0, k] + _ODD[1, k], at[:-1][some])
                    signature[some, k] = mix(least) >> np.uint64(48)
                for k in range(2):
                    identity[some, k] = np.add.reduceat(mix(codes ^ _ODD[k, 0]), at[:-1][some])
            parity = np.zeros((end - first) * PARITY_LONGS, np.uint64)
            place = mix(codes ^ _ODD[0, 1])
            cell = np.repeat(np.arange(end - first), sizes) * PARITY_LONGS + (place >> np.uint64(6)).astype(np.int64) % PARITY_LONGS
            np.bitwise_xor.at(parity, cell, np.uint64(1) << (place & np.uint64(63)))
            every = pa.array(np.arange(0, len(parity) + 1, PARITY_LONGS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").slice(first, end - first), pa.array(sizes),
                pa.array([x.tobytes() for x in identity], pa.binary()), pa.array([x.tobytes() for x in signature], pa.binary()),
                pa.ListArray.from_arrays(every, pa.array(parity.view(np.int64)))],
                ["id", "n_shingles", "identity", "signature", "parity"])


def _look_ups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys under which a signature meets all others within the distance."""
    for batch in batches:
        signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK_POSITIONS)
        keys = []
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK_POSITIONS):
                key = np.full(len(signature), chunk * CHUNK_POSITIONS + left_out, np.uint64)
                for k in range(CHUNK_POSITIONS):
                    if k != left_out:
                        key = mix(key * np.uint64(1 << 16) + signature[:, chunk, k])
                keys.append(key)
        ids = np.tile(batch.column("id").to_numpy(), len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids)], ["key", "id"])


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, codes, at in shingle_sets(batch.column("text")):
            packed = [codes[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, end - first), pa.array(packed, pa.binary())], ["id", "codes"])


def _may_be_alike(percent: int) -> Column:
    """Whether two shingle sets, seen by size and parity, can share `percent` % of their union.

    A shingle flips one bit of its set's parity, so sets differ in at least as many shingles as
    their parities differ in bits. Pairs that this rules out are never alike.
    """
    bits = [F.bit_count(F.get("parity_x", F.lit(k)).bitwiseXOR(F.get("parity_y", F.lit(k)))) for k in range(PARITY_LONGS)]
    apart = F.greatest(F.abs(F.col("n_x") - F.col("n_y")), sum(bits[1:], bits[0]).cast("long"))
    return (100 + percent) * apart <= (100 - percent) * (F.col("n_x") + F.col("n_y"))


def confirmed_links(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets share at least `percent` % of their union.

    texts has columns id and text (binary); of an id with several texts, any two that are alike link it.
    """
    needed = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = materialize(texts.join(sized(needed), "id").mapInArrow(_pack_sets, "id long, codes binary"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("codes_a"), batch.column("codes_b"), strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    side = lambda name: sets.select(F.col("id").alias(name), F.col("codes").alias(f"codes_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "codes_a", "codes_b")
    return materialize(both.mapInArrow(compare, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Group of each row of docs: its key, n_shingles, component_id and kept.

    Texts link if their sets of five-word shingles share at least `percent` % of their union;
    component_id is the smallest key reachable by links, and kept marks the row that has it.
    Texts without words, nulls among them, link with nothing. Rows with a null key are kept,
    with a null component. Repeated rows each get a row.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    signed = materialize(texts.mapInArrow(_sign, "id long, n_shingles long, identity binary, signature binary, parity array<long>"))
    usable = signed.where("n_shingles > 0 and id is not null")
    # Texts with the same shingles form one class, named by its smallest key.
    same = [F.first(c).alias(c) for c in ("n_shingles", "signature", "parity")]
    classes = materialize(usable.groupBy("identity").agg(F.min("id").alias("id"), *same))

    keys = classes.select("id", "signature").mapInArrow(_look_ups, "key long, id long")
    shared = keys.groupBy("key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last")
    met = materialize(keys.join(shared.select("key", "lead"), "key"))
    # First each text is compared with the smallest key it meets, which settles most groups.
    first = materialize(met.where("lead < id").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct())
    links = confirmed_links(texts, first, percent)
    groups = connected_components(links)
    # Then texts that still lie in different groups are compared wherever they meet.
    grouped = met.join(groups, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    open_keys = grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("key")
    grouped = materialize(grouped.join(open_keys, "key"))
    # Each pair comes from the first key that both texts have, not from every one.
    every = grouped.groupBy("id").agg(F.sort_array(F.collect_set("key")).alias("keys"))
    seen = every.join(classes.select("id", F.col("n_shingles").alias("n"), "parity"), "id")
    grouped = grouped.join(seen, "id")
    x, y = (grouped.select("key", *[F.col(c).alias(f"{c}_{i}") for c in ("id", "component", "n", "parity", "keys")]) for i in "xy")
    alike = (x["key"] == y["key"]) & (F.col("component_x") < F.col("component_y")) & _may_be_alike(percent)
    alike &= F.get(F.array_intersect("keys_x", "keys_y"), F.lit(0)) == x["key"]
    apart = x.join(y, alike).select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")).distinct()
    further = confirmed_links(texts, materialize(apart.join(first, ["a", "b"], "left_anti")), percent)

    # Those links count once between two groups, however many texts of a group they join.
    member = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
    ends = [F.coalesce(f"group_{name}", name).alias(name) for name in "ab"]
    merged = connected_components(further.join(member("a"), "a", "left").join(member("b"), "b", "left").select(*ends).where("a != b").distinct())
    # Copies follow their class.
    known = classes.join(groups, F.col("id") == F.col("node"), "left").select("identity", F.coalesce("component", "id").alias("group"))
    known = known.join(merged, F.col("group") == F.col("node"), "left").select("identity", F.coalesce("component", "group").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.join(known, "identity", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at 85 % common shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)
