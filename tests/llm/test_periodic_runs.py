"""Runs and collapsed texts against a search that extends every stretch word by word."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featurelab.llm.periodic_runs import collapse_runs, document_runs, find_runs


def _runs(words, min_words, min_repeats):
    """All (start, length, period), each stretch tried with every period."""
    found = []
    for p in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length, stretch = j - i + p, words[i : j + p]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, p))
            if j > i and length >= max(min_words, min_repeats * p) and not smaller:
                found.append((i, length, p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


_part = st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 8), st.text("abcd", max_size=4))
_text = st.lists(_part, max_size=4).map(lambda parts: "".join(unit * times + rest for unit, times, rest in parts))


@settings(max_examples=300, deadline=None)
@given(st.lists(_text, max_size=4), st.sampled_from([(24, 3), (6, 2), (10, 3), (5, 4)]))
def test_runs_equal_brute_force(texts, limits):
    codes = np.array([ord(c) for c in "".join(texts)], np.uint64)
    found = find_runs(codes, np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64), *limits)
    assert [tuple(r) for r in found.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in _runs(t, *limits)]


def test_document_runs_columns(spark, documents):
    menu = "home " + "news sport \t weather\n" * 10 + "end"
    rows = document_runs(documents((1, menu), (1, menu), (2, None), (3, ""), (None, "one two"), (5, "ha " * 30 + "ho " * 60))).collect()
    by_key = {r["doc_id"]: r for r in rows}
    assert len(rows) == 6 and by_key[None]["n_runs"] == 0
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(by_key[1]) == (1, 1, 1, 30, 3, 10000, digest("1,30,3\n"), digest("home news sport weather end"))
    assert tuple(by_key[2])[1:] == (0, None, None, None, None, digest(""), digest("")) == tuple(by_key[3])[1:]
    assert tuple(by_key[5])[1:] == (2, 30, 60, 1, 60000, digest("0,30,1\n30,60,1\n"), digest("ha ho"))


def test_ties_go_to_the_first_run(documents):
    row = document_runs(documents((1, "a " * 24 + "b " * 24))).first()
    assert (row["start"], row["length"], row["period"]) == (0, 24, 1)


def test_empty_table_and_long_text(documents):
    assert document_runs(documents((1, "a")).limit(0)).collect() == []
    long = documents((1, "a b " * 200_000), (2, " ".join(f"w{i}" for i in range(300_000))))
    found = {r["doc_id"]: r for r in long.select("doc_id", collapse_runs(F.col("text")).alias("f")).select("doc_id", "f.runs", F.length("f.kept").alias("n")).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 400_000, 2)] and found[1]["n"] == 3 and found[2]["runs"] == []
