import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from featurelab.operators import models as M
from featurelab.operators import preprocess as PP


def test_median_impute_then_population_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    imp = PP.MedianImputer(["x"]).fit(df).transform(df)
    out = PP.Standardizer(["x"], ddof=0).fit(imp).transform(imp)
    assert [round(r[0], 12) for r in out.collect()] == [-1.5, -0.5, 0.5, 1.5, 0.0]


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [r[0] for r in PP.Standardizer(["x"]).fit(df).transform(df).collect()] == [0.0, 0.0]


def test_label_encoding_and_frequency_index(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "g string")
    le = {r["value"]: r["code"] for r in PP.label_encoding(df, ["g"]).collect()}
    assert le == {"NaN": 0, "a": 1, "b": 2}
    fi = {r["value"]: (r["cnt"], r["code"]) for r in PP.frequency_index(df, ["g"]).collect()}
    assert fi == {"b": (2, 0), "a": (1, 1)}


def test_one_hot_unknown_and_null_are_zero(spark):
    df = spark.createDataFrame([("PE",), ("PE",), ("VE",), (None,)], "c string")
    rows = PP.one_hot_column(df, "c").collect()
    assert sorted((r["c"] or "", tuple(r["onehot"])) for r in rows) == [
        ("", (0.0, 0.0)), ("PE", (1.0, 0.0)), ("PE", (1.0, 0.0)), ("VE", (0.0, 1.0))]


def test_pipeline_fitted_on_training_rows_only(spark):
    train = spark.createDataFrame([(1.0, "a"), (3.0, "b"), (None, None)], "x double, g string")
    other = spark.createDataFrame([(1000.0, "zzz")], "x double, g string")
    pm = PP.preprocess_pipeline(["x"], ["g"]).fit(train)
    v = pm.transform(other).first()["features"].toArray()
    assert v[-1] == (1000.0 - 2.0) / math.sqrt(2.0 / 3.0)
    assert list(v[:-1]) == [0.0, 0.0, 0.0]
    names = [r["feature"] for r in PP.feature_slot_names(pm.transform(train)).orderBy("slot").collect()]
    assert names[-1] == "x" and all(n.startswith("g=") for n in names[:-1])


def test_logistic_uses_inverse_strength_convention(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 2))
    y = (x[:, 0] + 0.5 * rng.normal(size=300) > 0).astype(float)
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "a double, b double, label double"))
    c = 0.05
    model = M.logistic_for_c(c, 300, max_iter=1000, tol=1e-12).fit(df)
    w = np.zeros(3)
    xa = np.hstack([x, np.ones((300, 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = c * xa.T @ (p - y) + np.r_[w[:2], 0.0]
        hess = c * (xa.T * (p * (1 - p))) @ xa + np.diag([1.0, 1.0, 0.0])
        w -= np.linalg.solve(hess, grad)
    assert np.allclose(list(model.coefficients) + [model.intercept], w, atol=1e-4)


def test_forest_recovers_planted_signal(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(600):
        a, b = float(rng.normal()), float(rng.normal())
        rows.append((a, b, float(a > 0.3)))
    df = spark.createDataFrame(rows, "a double, b double, label double")
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    model = M.forest(20).fit(data)
    from featurelab.operators.evaluation import auc_gini
    scored = M.positive_probability(model.transform(data)).withColumn("y", F.col("label").cast("int"))
    assert auc_gini(scored, "y", "score").first()["auc"] > 0.95


def test_small_tables_share_the_cores_between_more_fits(spark):
    from featurelab.operators.models import fits_at_once

    cores = spark.sparkContext.defaultParallelism
    assert fits_at_once(spark.range(9).coalesce(1), least=1) == min(cores, 12)
    assert fits_at_once(spark.range(9).repartition(cores), least=1) == 1
