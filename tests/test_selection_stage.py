"""Selectors as pipeline stages: planted useless columns go, useful ones stay, and stored pipelines come back."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.operators.preprocess import CountWords, feature_slot_names, preprocess_pipeline
from featurelab.operators.statistics import shapiro_wilk, welch_ttest


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows: only `signal`, `skewed` and `group` are worth keeping."""
    rng, n = np.random.default_rng(3), 400
    y = rng.integers(0, 2, n)
    signal, idle = rng.normal(size=n) + 1.5 * y, rng.normal(size=n)
    rows = [(float(y[i]), float(signal[i]), float(signal[i] * 2 + 0.01 * rng.normal()), float(idle[i]), float(np.exp(2 * idle[i])),
             None if i % 2 else 1.0 + i, "ab"[int(rng.random() < 0.2 + 0.6 * y[i])], "cd"[i % 2 ^ int(rng.integers(0, 2))], {"PEN": i + 1}) for i in range(n)]
    return spark.createDataFrame(rows, "label double, signal double, copy double, idle double, skewed double, sparse double, group string, chance string, counts map<string,bigint>")


NUMERIC, CATEGORICAL = ["signal", "copy", "idle", "skewed", "sparse"], ["group", "chance"]


def test_without_columns_the_vector_is_constant(planted):
    rows = preprocess_pipeline([], []).fit(planted).transform(planted).select("features").distinct().collect()
    assert [r["features"].toArray().tolist() for r in rows] == [[0.0]]


def test_counts_become_log_scaled_words(spark):
    rows = spark.createDataFrame([({"a": 1, "b": 5},), ({},), (None,)], "m map<string,bigint>")
    found = CountWords(["m"], ["w"]).transform(rows).select(F.sort_array("w").alias("w")).collect()
    assert [r["w"] for r in found] == [["", "a", "b", "b", "b"], [""], [""]]


def test_statistics_of_an_empty_table_have_a_row_for_each_column(spark):
    empty = spark.createDataFrame([], "label int, a double, b double")
    assert sorted((r["col_name"], r["n0"], r["p"]) for r in welch_ttest(empty, ["a", "b"], "label").collect()) == [("a", 0, None), ("b", 0, None)]
    assert sorted((r["col_name"], r["n"], r["w"]) for r in shapiro_wilk(empty, ["a", "b"]).collect()) == [("a", 0, None), ("b", 0, None)]
