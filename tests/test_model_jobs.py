import pytest
from pyspark.sql import functions as F

from featurelab import session
from featurelab.operators import models
from featurelab.operators.ordered import sequence_numbers
from featurelab.plans import case_models


def test_refit_on_top_features_covers_every_fold(spark, data_root):
    folds = case_models.refit_top_features(spark, f"{data_root}/sf0.01").collect()
    rows = case_models.labelled_cases(spark, f"{data_root}/sf0.01").count()
    assert sorted(r["fold"] for r in folds) == list(range(5))
    assert sum(r[c] for r in folds for c in ("tp", "tn", "fp", "fn")) == rows
    assert all(0 <= r["accuracy"] <= 1 for r in folds)


def test_parts_of_training_rows_do_not_grow_with_the_table(spark, data_root, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 200, raising=False)
    train, _ = case_models.split_cases(spark, f"{data_root}/sf0.01")
    for rows in (train, case_models._with_folds(train)):
        assert rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 300


def test_row_numbers_do_not_depend_on_shuffle_partitions(spark):
    rows = spark.range(1000).withColumn("g", F.col("id") % 3)
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in (4, 16):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append(sequence_numbers(rows, ["g"], F.col("id")).select("id", "seq").orderBy("id").collect())
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def _amount_cases(spark, monkeypatch, rows):
    """Stand-in for the standardized case amounts, with made-up values."""
    from pyspark.ml.linalg import Vectors

    data = [(int(y), Vectors.dense([x, (i * 7 % 11) / 5.0, (i * 5 % 13) / 6.0][: len(case_models.AMOUNTS)])) for i, (x, y) in enumerate(rows)]
    frame = spark.createDataFrame(data, [case_models.LABEL, "features"])
    monkeypatch.setattr(case_models, "_standardized_amounts", lambda *_: frame)


def test_steep_but_finite_fit_is_reported_and_separation_is_an_error(spark, monkeypatch):
    steep = [(i / 4000, i >= 200 if i % 9 else i < 200) for i in range(400)]
    _amount_cases(spark, monkeypatch, steep)
    assert abs(case_models.glm_fit(spark, "").collect()[0]["coef"]) > 25
    _amount_cases(spark, monkeypatch, [(i / 100, i >= 200) for i in range(400)])
    with pytest.raises(Exception, match="finite maximum|separation"):
        case_models.glm_fit(spark, "").collect()


def test_tuning_finds_a_planted_signal(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    rows = [(float(i % 2), (i % 2) * 2.0 + (i * 7 % 10) / 5.0, float(i * 11 % 13), i // 2 % 5) for i in range(400)]
    table = spark.createDataFrame(rows, "label double, signal double, noise double, fold int")
    settings = [models.Setting("logistic", 0.1), models.Setting("logistic", 1.0), models.Setting("forest", 5.0)]
    for column, low, high in (("signal", 0.9, 1.0), ("noise", 0.3, 0.7)):
        prep = Pipeline(stages=[VectorAssembler(inputCols=[column], outputCol="features")])
        found = models.mark_best(models.cross_validated_auc(table, prep, settings)).collect()
        assert len(found) == 3 and all(low <= r["mean_auc"] <= high and r["std_auc"] >= 0 for r in found)
        assert sorted(r["family"] for r in found if r["best"]) == ["forest", "logistic"]


def test_fits_run_on_stored_vectors(spark):
    """A fit runs a job per step, so the rows it gets must not carry the plan of their preparation."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    rows = [(float(i % 2), float(i * 7 % 10), i // 2 % 5) for i in range(100)]
    table = spark.createDataFrame(rows, "label double, a double, fold int")
    prep = Pipeline(stages=[VectorAssembler(inputCols=["a"], outputCol="features")])
    for part in (part for fold in models.fold_vectors(table, prep) for part in fold):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert plan.startswith("LogicalRDD") and len(plan.splitlines()) == 1 and models.vector_size(part) == 1
