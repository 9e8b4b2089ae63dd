"""Near duplicates, repeated passages, vectors and benchmark leaks against brute force."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from featurelab.llm import contamination, near_duplicates, vector_graph
from featurelab.llm.frames import sized


def _groups(nodes, linked):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if a < b and linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def _edited(rng, words, changes):
    words = list(words)
    for i in rng.integers(0, len(words), changes):
        words[i] = f"e{rng.integers(1 << 30)}"
    return " ".join(words)


def test_near_duplicate_groups_match_full_comparison(documents):
    rng = np.random.default_rng(5)
    base = [f"w{x}" for x in rng.integers(0, 50, 300)]
    texts = {i: _edited(rng, base, c) for i, c in enumerate([0, 0, 1, 2, 3, 4, 5, 6, 8, 12, 20])}
    texts |= {20: "Short one", 21: "short ONE", 22: "", 23: None, 24: "short", 25: "x " * 60_000}

    def shingles(t):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = {i: shingles(t) for i, t in texts.items()}
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0
    group = _groups(list(texts), linked)
    found = near_duplicates.near_duplicate_groups(documents(*texts.items(), (None, "short one"), (0, texts[0])), percent=85).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]], group[r["doc_id"]] == r["doc_id"])
    assert near_duplicates.near_duplicate_groups(documents().limit(0)).count() == 0


def test_few_rows_with_long_lists_are_not_broadcast(spark):
    short, long = (spark.range(60).select("id", F.sequence(F.lit(1), F.lit(n)).alias("places")) for n in (10, 250_000))
    assert sized(short) is not short
    assert sized(long) is long


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(9)
    centre = rng.normal(size=(6, 16))
    v = np.concatenate([rng.normal(size=(200, 16)), np.repeat(centre, 30, 0) + rng.normal(size=(180, 16)) * 0.2, centre[:1], centre[:1]])
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0]), (None, v[0].tolist())]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(v))
    while (new := np.array([group[n].min() for n in near])).tolist() != group.tolist():
        group = new
    found = {r["vec_id"]: r for r in vector_graph.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    links = sum(found[i]["n_links"] for i in range(len(v)))
    assert links >= 0.9 * (near.sum() - len(v)) and all(found[i]["n_links"] <= near[i].sum() - 1 for i in range(len(v)))
    assert np.mean([found[i]["component_id"] == group[i] for i in range(len(v))]) > 0.9
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i in range(900, 905))


def test_a_chain_of_close_vectors_is_one_group(spark):
    turned = {1: 0, 5: 20, 6: 40, 2: 60, 9: 180}
    rows = [(i, [float(np.cos(np.radians(x))), float(np.sin(np.radians(x)))]) for i, x in turned.items()]
    found = vector_graph.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 1, True), (5, 2, 1, False), (6, 2, 1, False), (2, 1, 1, False), (9, 0, 9, True)}


def test_links_between_shards_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 40)
    rng = np.random.default_rng(4)
    loose, spread = rng.normal(size=(200, 16)), rng.normal(size=16) + rng.normal(size=(400, 16)) * 0.2
    v = np.concatenate([loose, loose + rng.normal(size=loose.shape) * 0.3, spread])
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = vector_graph.vector_groups(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>"))
    counts = np.array([r["n_links"] for r in found.orderBy("vec_id").collect()])
    assert (counts <= links).all()
    assert counts[:400].sum() >= 0.9 * links[:400].sum() and counts[400:].sum() >= 0.9 * links[400:].sum()


def test_benchmark_windows_are_found_word_for_word(spark, documents):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "Tiny item!"), (3, None), (4, "--"), (None, "common words"), (10, item), (5, "solo")], "item_id long, text string")
    texts = {1: f"before {item.upper()} after", 2: "one two three four five six seven eight nine", 3: "a tiny, item", 4: "tiny other item", 5: None, 6: "",
             7: "common words", 8: f"{item[4:]} -- {item[:-7]} solo", 9: "x " * 50_000}
    docs = documents(*texts.items(), (1, texts[1]), (None, "tiny item"))
    found = contamination.contamination(docs, items)
    rows = found.select(F.col("row.key").alias("k"), "n_words", contamination.covered_words(F.col("spans")).alias("hit"), "items").collect()
    seen = {r["k"]: (r["n_words"], r["hit"], r["items"]) for r in rows}
    assert len(rows) == len(texts) + 2
    assert seen == {1: (14, 12, ["1", "10"]), 2: (9, None, None), 3: (3, 2, ["2"]), 4: (3, None, None), 5: (0, None, None), 6: (0, None, None),
                    7: (2, None, None), 8: (23, 23, ["1", "10", "5"]), 9: (50_000, None, None), None: (2, 2, ["2"])}
    digest = hashlib.sha256(b"1,10").hexdigest()
    assert found.where("row.key = 1").select(F.sha2(F.concat_ws(",", "items"), 256)).first()[0] == digest
    assert contamination.contamination(docs, items.limit(0)).where("items is not null").count() == 0


def test_vectors_that_link_with_nothing(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_graph.vector_groups(spark.createDataFrame([], schema)).collect() == []
    useless = spark.createDataFrame([(2, None), (1, [0.0, 0.0]), (3, [None, 1.0]), (None, [float("nan"), 1.0])], schema)
    assert {tuple(r) for r in vector_graph.vector_groups(useless).collect()} == {(2, 0, 2, True), (1, 0, 1, True), (3, 0, 3, True), (None, 0, None, True)}
