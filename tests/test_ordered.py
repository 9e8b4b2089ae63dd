import math
import random

import numpy as np
from pyspark.sql import functions as F

from featurelab.operators.ordered import cumulative_from_top, exact_quantiles, sequence_numbers, values_at_ranks


def test_exact_quantiles_match_numpy_with_duplicates_and_nulls(spark):
    rng = random.Random(3)
    vals = [rng.choice([0.0, 0.0, 0.0, 1.5, 2.0]) if i % 3 else rng.gauss(10, 4) for i in range(3001)]
    rows = [(v,) for v in vals] + [(None,)] * 17
    df = spark.createDataFrame(rows, "x double")
    q = exact_quantiles(df, ["x"], [0.1, 0.25, 0.5, 0.75, 0.99])
    for p in [0.1, 0.25, 0.5, 0.75, 0.99]:
        assert math.isclose(q[("x", p)], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_values_at_ranks_small_brackets_are_exact(spark):
    vals = list(range(1000, 0, -1))
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    at = values_at_ranks(df, {"x": [0, 1, 499, 998, 999]}, accuracy=50)
    assert at == {("x", 0): 1.0, ("x", 1): 2.0, ("x", 499): 500.0, ("x", 998): 999.0, ("x", 999): 1000.0}


def test_cumulative_from_top_matches_running_sum(spark):
    rng = random.Random(5)
    rows = [(float(i), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "s double, c long")
    got = {r["s"]: r["c_cum"] for r in cumulative_from_top(df, "s", ["c"], buckets=7).collect()}
    running, want = 0, {}
    for s, c in sorted(rows, reverse=True):
        running += c
        want[s] = running
    assert got == want


def test_sequence_numbers_gap_free_per_group(spark):
    df = spark.range(2000).select(F.col("id"), (F.col("id") % 7 == 0).cast("int").alias("g"))
    out = sequence_numbers(df, ["g"], F.xxhash64("id"), sub_buckets=13).collect()
    for g in (0, 1):
        seqs = sorted(r["seq"] for r in out if r["g"] == g)
        assert seqs == list(range(len(seqs)))
