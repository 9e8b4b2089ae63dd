"""Registered model and selection jobs: who is scored, in what range, and whether scores tell the labels apart."""

import pytest
from pyspark.sql import functions as F

from featurelab.operators.evaluation import auc_gini
from featurelab.plans import case_models, cases


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def holdout(spark, folder):
    return sorted(r[0] for r in case_models.split_cases(spark, folder)[1].select("cust_intrl_id").collect())


@pytest.mark.parametrize("job, score, low, high", [
    (case_models.aml_holdout_scores, "score", 0, 1), (case_models.decision_tree_fit, "score", 0, 1),
    (case_models.mlp_fit, "score", 0, 1), (case_models.linear_svc_fit, "margin", -1e9, 1e9)])
def test_each_holdout_case_is_scored_once(spark, folder, holdout, job, score, low, high):
    rows = job(spark, folder).persist()
    assert sorted(r[0] for r in rows.select("cust_intrl_id").collect()) == holdout
    assert rows.where(~F.col(score).between(low, high) | F.col(score).isNull()).isEmpty()
    if "predicted" in rows.columns:
        assert rows.where((F.col("margin") > 0).cast("int") != F.col("predicted")).isEmpty()
    assert auc_gini(rows, "flg_lavado", score).first()["auc"] > 0.4


def test_quartiles_hold_equal_shares(spark, folder):
    found = cases.quantile_bins(spark, folder)
    column = found.columns[-1]
    sizes = [r["count"] for r in found.where(F.col(column).isNotNull()).groupBy(column).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.1 * min(sizes)


def test_most_important_features_come_first(spark, folder):
    rows = case_models.feature_importance(spark, folder).orderBy("rnk").collect()
    values = [r["importance"] for r in rows]
    assert [r["rnk"] for r in rows] == list(range(1, 16)) and values == sorted(values, reverse=True) and 0 < sum(values) <= 1


def test_feature_vectors_are_equally_long(spark, folder):
    found = case_models.preprocess_features(spark, folder)
    assert found.select(F.size("features")).distinct().count() == 1
    assert found.count() == case_models.labelled_cases(spark, folder).count()


def test_approximate_counts_and_selectors(spark, small_dir):
    exact = {}
    for table in ("aml_cases", "card_spend"):
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        exact |= {(table, c): df.select(c).where(F.col(c).isNotNull()).distinct().count() for c, kind in df.dtypes if kind == "string"}
    found = cases.approx_distinct_profile(spark, small_dir).toPandas()
    assert len(found) == len(exact)
    assert all(abs(row.iloc[2] - exact[row.iloc[0], row.iloc[1]]) <= 0.05 * exact[row.iloc[0], row.iloc[1]] + 1 for _, row in found.iterrows())
    assert {r["col_name"] for r in cases.ttest_selection(spark, small_dir).collect()} == set(cases.NUMERICS)
    assert {r["kept"] for r in cases.chi2_selection(spark, small_dir).collect()} <= {True, False}
