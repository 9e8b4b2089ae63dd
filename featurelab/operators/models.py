"""Classifier fitting, scoring and cross-validation on MLlib.

Estimators are always fitted on training rows only; preprocessing is part of each fitted
pipeline so holdout or out-of-fold rows never shape medians, vocabularies or weights.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, functions as F

from featurelab.operators.evaluation import auc_gini
from featurelab.session import materialize

#: Models, or preparations of folds, that are fitted at the same time at least, and at most on small tables.
PARALLEL_FITS = 4
MOST_PARALLEL_FITS = 12


def fits_at_once(df: DataFrame, least: int = PARALLEL_FITS) -> int:
    """How many models to fit at the same time on stored rows.

    A fit keeps as many cores busy as its rows have parts. So small tables leave most cores idle
    unless more fits share them.
    """
    idle = df.sparkSession.sparkContext.defaultParallelism // max(df.rdd.getNumPartitions(), 1)
    return max(least, min(MOST_PARALLEL_FITS, idle))


def logistic_for_c(c: float, n_rows: int, max_iter: int = 200, tol: float = 1e-7,
                   label: str = "label", features: str = "features") -> LogisticRegression:
    """L2 logistic regression with the inverse-strength convention: minimise
    C * sum(log-loss) + |w|^2 / 2, intercept unpenalised. MLlib averages the loss, so
    regParam = 1 / (C * n)."""
    return LogisticRegression(regParam=1.0 / (c * max(n_rows, 1)), elasticNetParam=0.0, standardization=False,
                              fitIntercept=True, maxIter=max_iter, tol=tol, labelCol=label, featuresCol=features)


def forest(trees: int, seed: int = 42, max_depth: int = 10, label: str = "label",
           features: str = "features") -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=seed, labelCol=label,
                                  featuresCol=features, subsamplingRate=1.0, featureSubsetStrategy="sqrt")


def network(n_inputs: int, hidden: int, seed: int = 42, max_iter: int = 60, label: str = "label",
            features: str = "features") -> MultilayerPerceptronClassifier:
    """Fully connected network with one hidden layer; no dropout and no weight penalty."""
    return MultilayerPerceptronClassifier(layers=[n_inputs, hidden, 2], seed=seed, maxIter=max_iter,
                                          labelCol=label, featuresCol=features)


def tree(max_depth: int = 6, seed: int = 42, label: str = "label", features: str = "features"):
    return DecisionTreeClassifier(maxDepth=max_depth, seed=seed, labelCol=label, featuresCol=features)


def svc(reg: float = 0.01, label: str = "label", features: str = "features") -> LinearSVC:
    return LinearSVC(regParam=reg, maxIter=100, tol=1e-6, labelCol=label, featuresCol=features)


def positive_probability(pred: DataFrame, col: str = "probability", out: str = "score") -> DataFrame:
    return pred.withColumn(out, vector_to_array(F.col(col))[1])


class ProbabilityArray(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Collect the positive class's probabilities of several models into one array."""

    def __init__(self, inputCols=None, outputCol="scores"):
        super().__init__()
        self._set(inputCols=list(inputCols or []), outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), F.array(*[vector_to_array(F.col(c))[1] for c in self.getInputCols()]))


@dataclass(frozen=True)
class Setting:
    family: str
    param: float

    def describe(self) -> str:
        names = {"logistic": "C", "forest": "trees", "network": "hidden"}
        p = int(self.param) if self.family != "logistic" else self.param
        return f"{self.family}({names.get(self.family, 'param')}={p})"


def make_estimator(setting: Setting, n_rows: int, n_inputs: int, label: str = "label"):
    if setting.family == "logistic":
        return logistic_for_c(setting.param, n_rows, label=label)
    if setting.family == "forest":
        return forest(int(setting.param), label=label)
    if setting.family == "network":
        return network(n_inputs, int(setting.param), label=label)
    raise ValueError(setting.family)


def vector_size(df: DataFrame, col: str = "features") -> int:
    meta = df.schema[col].metadata.get("ml_attr", {})
    if "num_attrs" in meta:
        return int(meta["num_attrs"])
    return len(df.select(col).first()[0])


def training_vectors(prepared: DataFrame, label: str = "label", features: str = "features") -> DataFrame:
    """Label and feature vector of each row, stored.

    A fit runs a job per step, and each of its tasks carries the plan of the rows. With stored rows
    that plan is short; a cache alone would keep all of the preparation in it.
    """
    return materialize(prepared.select(label, features))


def fold_vectors(df: DataFrame, prep: Estimator, fold_col: str = "fold", label: str = "label", k: int = 5) -> list[tuple[DataFrame, DataFrame]]:
    """Training and validation vectors of each fold, stored. ``prep`` is fitted on the training rows alone."""
    def prepare(f: int) -> tuple[DataFrame, DataFrame]:
        train, valid = df.where(F.col(fold_col) != f), df.where(F.col(fold_col) == f)
        fitted = prep.fit(train)
        return training_vectors(fitted.transform(train), label), training_vectors(fitted.transform(valid), label)

    with ThreadPoolExecutor(fits_at_once(df)) as pool:
        return list(pool.map(prepare, range(k)))


def out_of_fold_scores(folds: list[tuple[DataFrame, DataFrame]], settings: list[Setting], label: str = "label") -> dict[Setting, list[DataFrame]]:
    """For each setting, ``(label, score)`` of each fold's validation rows, stored.

    A row is scored by a model that never saw it. All settings are fitted on the same vectors of a
    fold, as many at a time as fits_at_once gives.
    """
    sizes = [tr.count() for tr, _ in folds]

    def scores_of(fit: tuple[int, Setting]) -> DataFrame:
        f, setting = fit
        tr, va = folds[f]
        model = make_estimator(setting, sizes[f], vector_size(tr), label).fit(tr)
        return materialize(positive_probability(model.transform(va)).select(label, "score"))

    fits = [(f, s) for f in range(len(folds)) for s in settings]
    scores = {s: [] for s in settings}
    with ThreadPoolExecutor(fits_at_once(folds[0][0])) as pool:
        for (_, s), scored in zip(fits, pool.map(scores_of, fits), strict=True):
            scores[s].append(scored)
    return scores


def cross_validated_auc(df: DataFrame, prep: Estimator, settings: list[Setting], fold_col: str = "fold",
                        label: str = "label", k: int = 5, scores: dict[Setting, list[DataFrame]] | None = None) -> DataFrame:
    """Mean and population std of per-fold ROC AUC for each setting: ``(family, param, mean_auc, std_auc)``.

    ``scores`` are those of out_of_fold_scores; without them, they come from folds that ``prep`` prepares.
    """
    scores = scores or out_of_fold_scores(fold_vectors(df, prep, fold_col, label, k), settings, label)
    judged = [(s, part) for s in settings for part in scores[s]]
    results = {(s.family, s.param): [] for s in settings}
    with ThreadPoolExecutor(MOST_PARALLEL_FITS) as pool:
        for (s, _), auc in zip(judged, pool.map(lambda j: auc_gini(j[1], label, "score").first()["auc"], judged), strict=True):
            results[(s.family, s.param)].append(auc)
    rows = []
    for s in settings:
        vals = [v for v in results[(s.family, s.param)] if v is not None]
        mean = sum(vals) / len(vals) if vals else None
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals)) if vals else None
        rows.append((s.family, float(s.param), mean, std))
    return df.sparkSession.createDataFrame(rows, "family string, param double, mean_auc double, std_auc double")


def mark_best(results: DataFrame) -> DataFrame:
    """``best`` is true for the highest mean AUC of each family, ties to the smaller parameter."""
    from pyspark.sql import Window

    w = Window.partitionBy("family").orderBy(F.col("mean_auc").desc_nulls_last(), F.col("param").asc())
    return results.withColumn("best", F.row_number().over(w) == 1)


def fit_pipeline(train: DataFrame, prep: Pipeline, estimator) -> PipelineModel:
    prepared = prep.fit(train)
    return PipelineModel([prepared, estimator.fit(training_vectors(prepared.transform(train), estimator.getLabelCol()))])


def fold_confusion(df: DataFrame, prep: Pipeline, estimator_for, fold_col: str = "fold", label: str = "label",
                   threshold: float = 0.5, k: int = 5, extra_stage=None) -> DataFrame:
    """Out-of-fold predictions at a probability threshold, then counts and rates per fold.

    ``estimator_for(n_train_rows, n_inputs)`` builds the model for each fold.
    ``(fold, tp, tn, fp, fn, accuracy, sensitivity, specificity)``.
    """
    from featurelab.operators.evaluation import accuracy, sensitivity, specificity

    def predictions(f: int) -> DataFrame:
        train = df.where(F.col(fold_col) != f)
        valid = df.where(F.col(fold_col) == f)
        pm = prep.fit(train)
        tr = pm.transform(train)
        va = pm.transform(valid)
        if extra_stage is not None:
            tr, va = extra_stage.transform(tr), extra_stage.transform(va)
        tr = training_vectors(tr, label)
        model = estimator_for(tr.count(), vector_size(tr)).fit(tr)
        p = positive_probability(model.transform(va.select(label, "features")))
        return p.select(F.lit(f).alias("fold"), F.col(label).alias("y"), (F.col("score") > threshold).cast("int").alias("pred"))

    with ThreadPoolExecutor(fits_at_once(df)) as pool:
        preds = reduce(DataFrame.unionByName, pool.map(predictions, range(k)))
    y, p = F.col("y"), F.col("pred")
    g = preds.groupBy("fold").agg(
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"))
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return g.select(F.col("fold").cast("int"), "tp", "tn", "fp", "fn", accuracy(tp, tn, fp, fn).alias("accuracy"),
                    sensitivity(tp, fn).alias("sensitivity"), specificity(tn, fp).alias("specificity"))
