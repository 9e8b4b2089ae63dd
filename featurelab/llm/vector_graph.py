"""Near-duplicate vectors by searching a flat neighbour graph.

Vectors go to the shards of their nearest centres, a few each, so that close vectors meet.
Each shard builds a pruned neighbour graph; the lists of a vector from all its shards are
united. A search walks greedily from the shard's medoid towards its vector, and from there
and the vector's own node spreads over everything within range. Where that belongs to other
shards, the search goes on there, until nothing new is in range. Links are verified in double
precision. A sample of the vectors is compared with all others, and the search repeated with
more overlap until it finds enough of the sample's links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.components import connected_components
from featurelab.session import materialize
from featurelab.sources.tables import read_table

#: A centre is drawn for so many vectors; it is one of them, so dense regions get more centres.
SHARD_VECTORS = 1500
OVERLAP = 3
#: Share of the links that a search must find, and the number of vectors it is measured on.
RECALL, AUDITED = 0.9, 2000
DEGREE, NEAREST, RELAX = 24, 48, 1.2
STEPS = 24
#: Pairs of vectors, or links to spread from, that a task handles at once.
PAIRS = 20_000
#: Searches that a task runs in one shard, and those of them that it runs side by side.
SEARCHES, ABREAST = 20_000, 1000


def robust_prune(vectors: np.ndarray, near: np.ndarray, distance: np.ndarray, effort: int = 1) -> np.ndarray:
    """Of each vector's nearest ones (by rising distance) those that no kept one is much closer to; -1 fills up."""
    degree = DEGREE * effort
    kept = np.full((len(near), degree), -1)
    open_, count = np.isfinite(distance), np.zeros(len(near), int)
    for k in range(near.shape[1]):
        rows = np.flatnonzero(open_[:, k] & (count < degree))
        kept[rows, count[rows]] = near[rows, k]
        count[rows] += 1
        if k + 1 < near.shape[1] and len(rows):
            between = 1 - np.einsum("rd,rkd->rk", vectors[near[rows, k]], vectors[near[rows, k + 1 :]])
            open_[rows, k + 1 :] &= RELAX * effort * between > distance[rows, k + 1 :]
    return kept


def build_lists(vectors: np.ndarray, effort: int = 1) -> np.ndarray:
    """Pruned neighbour lists of a shard's vectors (rows of length 1), longer with more effort; -1 fills up."""
    n, step = len(vectors), max(1, 2048 // effort)
    near, distance = np.full((n, min(NEAREST * effort, n)), -1), np.full((n, min(NEAREST * effort, n)), np.inf)
    for first in range(0, n, 512):
        apart = 1 - vectors[first : first + 512] @ vectors.T
        apart[np.arange(len(apart)), first + np.arange(len(apart))] = np.inf
        some = np.argpartition(apart, near.shape[1] - 1, 1)[:, : near.shape[1]]
        order = np.argsort(np.take_along_axis(apart, some, 1), 1, kind="stable")
        near[first : first + 512] = np.take_along_axis(some, order, 1)
        distance[first : first + 512] = np.take_along_axis(apart, near[first : first + 512], 1)
    return np.concatenate([robust_prune(vectors, near[i : i + step], distance[i : i + step], effort) for i in range(0, n, step)])


def _flat(lists: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists in both directions, end to end, with offsets."""
    start = np.repeat(np.arange(n), [len(x) for x in lists])
    to = np.concatenate([*lists, np.zeros(0, np.int64)]).astype(np.int64)
    edges = np.unique(np.r_[start * n + to, to * n + start])
    return edges % n, np.searchsorted(edges, np.arange(n + 1) * n)


def _neighbours(at: np.ndarray, to: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of all nodes in `at`, and which entry of `at` each belongs to."""
    size = offsets[at + 1] - offsets[at]
    entry = np.repeat(np.arange(len(at)), size)
    return to[np.arange(len(entry)) - np.repeat(np.cumsum(size) - size, size) + offsets[at][entry]], entry


def _cosines(vectors: np.ndarray, x: np.ndarray, others: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows x of the vectors and y of the others; hubs have so many neighbours that their vectors aren't all copied at once."""
    parts = range(0, len(x), PAIRS)
    return np.concatenate([np.zeros(0), *(np.einsum("rd,rd->r", vectors[x[i : i + PAIRS]], others[y[i : i + PAIRS]]) for i in parts)])


def search_range(vectors: np.ndarray, to: np.ndarray, offsets: np.ndarray, queries: np.ndarray, seeds: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with a cosine of `least` or more that the searches find; each also starts at a seed, a node in its range."""
    n, m = len(vectors), len(queries)
    medoid = int(np.argmax(vectors @ vectors.mean(0)))
    at = np.full(m, medoid)
    closeness = queries @ vectors[medoid]
    moving = np.arange(m)
    for _ in range(STEPS):  # greedy walk of all queries side by side
        next_, entry = _neighbours(at[moving], to, offsets)
        close = _cosines(vectors, next_, queries, moving[entry])
        order = np.lexsort((close, entry))
        last = order[np.flatnonzero(np.r_[entry[order][1:] != entry[order][:-1], True][: len(order)])]
        better = close[last] > closeness[moving[entry[last]]]
        moving, best = moving[entry[last[better]]], last[better]
        if not len(moving):
            break
        at[moving], closeness[moving] = next_[best], close[best]
    reached = np.flatnonzero(closeness >= least)
    found = np.unique(np.r_[np.arange(m) * n + seeds, reached * n + at[reached]])
    newest = found
    while len(newest):  # spread from everything in range
        fresh = [newest[:0]]
        for part in np.array_split(newest, len(newest) // PAIRS + 1):
            next_, entry = _neighbours(part % n, to, offsets)
            pairs = np.unique((part // n)[entry] * n + next_)
            pairs = pairs[found[np.minimum(np.searchsorted(found, pairs), len(found) - 1)] != pairs]
            fresh.append(pairs[_cosines(vectors, pairs % n, queries, pairs // n) >= least])
        newest = np.unique(np.concatenate(fresh))
        found = np.union1d(found, newest)
    return found // n, found % n


def least_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest of n nodes that each reaches over any number of the links a-b."""
    least = np.arange(n)
    while (least[a] != least[b]).any():
        x, y = least[a], least[b]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        least = least[least]
    return least


def _unpack(shard: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(shard["vector"].to_pylist()), np.float64).reshape(shard.num_rows, -1)


def _search_shard(shard: pa.Table, searches: pa.Table, least: float) -> pa.Table:
    """What the searches find in a shard.

    Rows with a link count and the smallest vector reached over the links found here, and rows
    with another shard to search and a seed there. A link counts only in its node's home shard.
    """
    shard = shard.take(pa.array(np.argsort(shard["id"].to_numpy())))
    ids, copies, home, v = shard["id"].to_numpy(), shard["copies"].to_numpy(), shard["home"].to_numpy(), _unpack(shard)
    lists = []
    for near in shard["near"]:
        near = np.asarray(near.values)
        place = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        lists.append(place[ids[place] == near])
    flat, here = _flat(lists, len(ids)), shard["shard"][0].as_py()
    asked = searches["id"].to_numpy()
    everyone = np.union1d(ids, asked)
    links, reached = np.zeros(len(everyone), np.int64), np.arange(len(everyone))
    further = [np.zeros((3, 0), np.int64)]
    for i in range(0, len(asked), ABREAST):
        part = searches.slice(i, ABREAST)
        query, node = search_range(v, *flat, _unpack(part), np.searchsorted(ids, part["seed"].to_numpy()), least)
        query = asked[i + query]
        query, node = query[query != ids[node]], node[query != ids[node]]
        place = np.searchsorted(everyone, query)
        counted = home[node] == here
        np.add.at(links, place[counted], copies[node[counted]])
        reached = least_reached(len(everyone), np.r_[np.arange(len(everyone)), place], np.r_[reached, np.searchsorted(everyone, ids[node])])
        away = np.stack([query, home[node], ids[node]])[:, ~counted]
        further.append(away[:, np.unique(away[:2], axis=1, return_index=True)[1]])
    new = (links > 0) | (reached < np.arange(len(everyone)))
    more = np.concatenate(further, 1)
    return pa.concat_tables([pa.table({"id": everyone[new], "links": links[new], "least": everyone[reached[new]],
                                       "shard": pa.nulls(new.sum(), pa.int64()), "seed": pa.nulls(new.sum(), pa.int64())}),
                             pa.table({"id": more[0], "links": pa.nulls(more.shape[1], pa.int64()), "least": pa.nulls(more.shape[1], pa.int64()),
                                       "shard": more[1], "seed": more[2]})])


def _find_links(classes: DataFrame, centres: np.ndarray, least: float, overlap: int, effort: int) -> DataFrame:
    """Link counts of the vectors and the smallest vectors they reach, in parts (id, links, least)."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _unpack(pa.Table.from_batches([batch]))
            nearest = np.argsort(-(v @ centres.T), 1, kind="stable")[:, :overlap]
            yield batch.append_column("home", pa.array(nearest[:, 0])).append_column("shards", pa.array(list(nearest), pa.list_(pa.int64())))

    def build(shard: pa.Table) -> pa.Table:
        ids = shard["id"].to_numpy()
        lists = [ids[x[x >= 0]] for x in build_lists(_unpack(shard), effort)]
        return pa.table({"id": ids, "near": pa.array(lists, pa.list_(pa.int64()))})

    placed = classes.select("id", "copies", "vector").mapInArrow(assign, "id long, copies long, vector binary, home long, shards array<long>")
    placed = materialize(placed.select("id", "copies", "vector", "home", F.explode("shards").alias("shard")))
    lists = placed.select("shard", "id", "vector").groupBy("shard").applyInArrow(build, "id long, near array<long>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    members = materialize(placed.join(united, "id"))
    searches = placed.select("id", "shard", F.col("id").alias("seed"))
    done, parts = searches.select("id", "shard"), None
    while True:
        # Many searches in one shard are shared out among tasks, each with the whole shard.
        tasks = searches.groupBy("shard").agg(F.ceil(F.count("*") / SEARCHES).alias("tasks"))
        asked = searches.join(tasks, "shard").join(classes.select("id", "vector"), "id").select(
            *(F.col(x).alias(x) for x in ("shard", "id", "seed", "vector")), F.pmod(F.xxhash64("id"), "tasks").alias("task"))
        there = members.join(tasks, "shard").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
        found = materialize(there.groupBy("shard", "task").cogroup(asked.groupBy("shard", "task")).applyInArrow(
            lambda shard, searches: _search_shard(shard, searches, least), "id long, links long, least long, shard long, seed long"))
        part = found.where("shard is null").select("id", "links", "least")
        parts = parts.unionByName(part) if parts else part
        searches = found.where("shard is not null").groupBy("id", "shard").agg(F.min("seed").alias("seed"))
        searches = materialize(searches.join(done, ["id", "shard"], "left_anti"))
        if searches.isEmpty():
            return parts
        done = done.unionByName(searches.select("id", "shard"))


def link_recall(classes: DataFrame, found: DataFrame, least: float) -> float:
    """Share of the links of a sample of vectors that were found: over all links or as a mean over the vectors, whichever is less."""
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(AUDITED).select("id", "vector").toArrow()
    ids, queries = sample["id"].to_numpy(), _unpack(sample)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(len(ids), np.int64)
        for batch in batches:
            v, at, copies = _unpack(pa.Table.from_batches([batch])), batch["id"].to_numpy(), batch["copies"].to_numpy()
            for i in range(0, len(v), 1024):
                near = (queries @ v[i : i + 1024].T >= least) & (ids[:, None] != at[i : i + 1024])
                links += near @ copies[i : i + 1024]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["id", "all"])

    every = classes.select("id", "copies", "vector").mapInArrow(compare, "id long, all long").groupBy("id").agg(F.sum("all").alias("all")).where("all > 0")
    share = every.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").select("all", F.least("all", F.coalesce("links", F.lit(0))).alias("links"))
    total = share.agg(F.sum("links") / F.sum("all"), F.avg(F.col("links") / F.col("all"))).first()
    return 1.0 if total[0] is None else min(total)


def vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """Each row's key with n_links, component_id and kept.

    Vectors link if their cosine is at least `least`. Null and zero vectors, those with null or
    non-finite components and those of another length than most link with nothing. Rows with a
    null key are kept, with a null component. Keys should be unique; repeated rows count as
    further vectors.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    lengths = rows.where("id is not null and size(v) > 0").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    length = lengths[0]["n"] if lengths else 0

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch.column("v")), length))
            v = usable.column("v").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
            good = np.isfinite(v).all(1) & (v != 0).any(1)
            v = v[good] / np.abs(v[good]).max(1, keepdims=True)
            v /= np.sqrt((v * v).sum(1, keepdims=True))
            yield pa.RecordBatch.from_arrays([usable.column("id").filter(pa.array(good)), pa.array([x.tobytes() for x in v], pa.binary())], ["id", "vector"])

    usable = materialize(rows.where(f"id is not null and size(v) = {length} and {length} > 0").mapInArrow(normalise, "id long, vector binary"))
    # Equal vectors are searched once and count as often as they occur.
    classes = materialize(usable.groupBy("vector").agg(F.min("id").alias("id"), F.max("id").alias("last"), F.count("*").alias("copies")))
    n = classes.count()
    if not n:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    drawn = classes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.lit(int((1 << 30) / SHARD_VECTORS))) if n > 2 * SHARD_VECTORS else classes.orderBy("id").limit(1)
    centres = np.frombuffer(b"".join(r["vector"] for r in drawn.orderBy("id").select("vector").collect()), np.float64).reshape(-1, max(length, 1))

    overlap, effort = OVERLAP, 1
    found = _find_links(classes, centres, least, overlap, effort)
    while link_recall(classes, found, least) < RECALL:
        if overlap < len(centres):
            overlap *= 2
        else:  # every shard already holds every vector
            effort *= 2
        found = _find_links(classes, centres, least, overlap, effort)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    counted = classes.join(counts, "id", "left").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("id").alias("class"))
    counted = usable.join(counted, "vector").select("id", "n_links", "class")
    links = found.where("least < id").select(F.col("least").alias("a"), F.col("id").alias("b")).unionByName(
        counted.where("class < id").select(F.col("class").alias("a"), F.col("id").alias("b")))
    result = rows.select("id").join(counted.groupBy("id").agg(F.max("n_links").alias("n_links")), "id", "left").join(
        connected_components(links), F.col("id") == F.col("node"), "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return vector_groups(read_table(spark, data_dir, "embeddings"))
