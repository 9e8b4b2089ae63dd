import math
import random
import statistics

from pyspark.sql import functions as F

from featurelab.operators import statistics as ST


def test_welch_known_answer(spark):
    df = spark.createDataFrame([(1.0, 0), (3.0, 0), (5.0, 1), (7.0, 1), (100.0, 2)], "x double, y int")
    r = ST.welch_ttest(df, ["x"], "y").first()
    assert math.isclose(r["t"], -2.828427, abs_tol=1e-6) and math.isclose(r["dof"], 2.0)
    assert math.isclose(r["p"], 0.105573, abs_tol=1e-6)


def test_welch_degenerate_groups_give_nulls(spark):
    df = spark.createDataFrame([(1.0, 0), (1.0, 0), (1.0, 1), (1.0, 1), (2.0, 1)], "x double, y int")
    r = ST.welch_ttest(df.where("x = 1.0"), ["x"], "y").first()
    assert r["t"] is None and r["p"] is None


def test_contingency_and_code_score_known_answers(spark):
    rows = [("a", 0), ("a", 0), ("b", 1), ("b", 1), ("c", 0), ("c", 0)]
    df = spark.createDataFrame(rows, "g string, y int")
    r = ST.chi2_independence(df, ["g"], "y").first()
    assert math.isclose(r["stat"], 6.0) and r["dof"] == 2 and math.isclose(r["p"], 0.049787, abs_tol=1e-6)
    c = ST.chi2_code_scores(df, ["g"], "y").first()
    assert math.isclose(c["stat"], 0.0, abs_tol=1e-12) and math.isclose(c["p"], 1.0)


def test_contingency_counts_null_as_category(spark):
    rows = [(None, 0), (None, 0), ("b", 1), ("b", 1)]
    r = ST.chi2_independence(spark.createDataFrame(rows, "g string, y int"), ["g"], "y").first()
    assert r["n_values"] == 2 and math.isclose(r["stat"], 4.0)


def test_shapiro_wilk_separates_normal_from_skewed(spark):
    rng = random.Random(11)
    normal = [rng.gauss(0, 1) for _ in range(400)]
    skewed = [rng.expovariate(1.0) ** 3 for _ in range(400)]
    df = spark.createDataFrame(list(zip(normal, skewed)), "n double, s double")
    got = {r["col_name"]: r for r in ST.shapiro_wilk(df, ["n", "s"]).collect()}
    assert got["n"]["w"] > 0.98 and got["n"]["p"] > 0.01
    assert got["s"]["w"] < 0.8 and got["s"]["p"] < 1e-6
    assert F is not None


def _plain_w(values):
    """W by its definition: all weights written out, in plain Python."""
    x, n = sorted(values), len(values)
    m = [statistics.NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    mm, u = sum(t * t for t in m), n ** -0.5
    poly = lambda coefs: sum(c * u ** k for k, c in enumerate(coefs))
    last, second = poly(ST.SW_LAST_WEIGHT) + m[-1] / mm ** 0.5, poly(ST.SW_SECOND_LAST_WEIGHT) + m[-2] / mm ** 0.5
    phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * last ** 2 - 2 * second ** 2)
    a = [-last, -second, *[t / phi ** 0.5 for t in m[2:-2]], second, last]
    mean = sum(x) / n
    return sum(p * q for p, q in zip(a, x)) ** 2 / sum((q - mean) ** 2 for q in x)


def test_shapiro_wilk_reads_every_value_of_long_columns_with_ties(spark):
    rng = random.Random(5)
    rows = [(float(rng.choice([0, 0, 0, 1, 2, 5])), rng.gauss(50, 3), 7.0, None if k % 2 else math.nan) for k in range(300)]
    base = spark.createDataFrame(rows, "tied double, smooth double, constant double, empty double")
    for copies in (1, 40):
        table = base.crossJoin(spark.range(copies)).drop("id")
        got = {r["col_name"]: r for r in ST.shapiro_wilk(table, base.columns, piece=64).collect()}
        assert set(got) == set(base.columns)
        for k, c in enumerate(["tied", "smooth"]):
            assert got[c]["n"] == 300 * copies and got[c]["extrapolated"] == (copies == 40)
            assert math.isclose(got[c]["w"], _plain_w([r[k] for r in rows] * copies), rel_tol=1e-6)
        assert got["constant"]["w"] is None and got["empty"]["n"] == 0 and got["empty"]["p"] is None
