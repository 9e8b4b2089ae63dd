"""Laundering-risk models: fits, holdout scores, tuning by cross-validated AUC, importances.

Rows are the cleaned cases; the holdout is a seeded hash split of 20%; folds are
label-stratified. Preprocessing (imputation, encoding, scaling) is fitted on training rows
only, inside each fold when cross-validating.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from featurelab.operators import models as M
from featurelab.operators import preprocess as PP
from featurelab.operators import splits as SP
from featurelab.operators.cleaning import clean_cases
from featurelab.operators.evaluation import auc_gini, best_f1_threshold, metrics_by_group, threshold_sweep
from featurelab.operators.selection import SelectedFeatures
from featurelab.plans.cases import AMOUNTS, ENCODED
from featurelab.session import materialize, materialize_in_parts
from featurelab.sources.tables import read_table

NUMERIC_FEATURES = ["edad", "mto_efectivo", "mto_total_in", "mto_total_out", "nro_trx_in", "nro_trx_out",
                    "flg_pep", "flg_no_residente"]
LABEL = "label"
LOGISTIC_GRID = [0.001, 0.01, 0.1, 1.0]
FOREST_GRID = [30, 50]
NETWORK_GRID = [8, 16]
CHOSEN_C = 0.001
CHOSEN_TREES = 50


def labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean_cases(read_table(spark, data_dir, "aml_cases"))
    return c.withColumn(LABEL, F.col("flg_lavado").cast("double"))


def split_cases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    c = materialize_in_parts(SP.holdout_split(labelled_cases(spark, data_dir), 0.2, 42, exclude=("flg_lavado", LABEL)))
    return c.where(F.col("side") == "train").drop("side"), c.where(F.col("side") == "test").drop("side")


def prep():
    """Preprocessing of all case columns; medians for imputation are approximate and take one pass."""
    return PP.preprocess_pipeline(NUMERIC_FEATURES, ENCODED, exact_median=False)


def selected_prep() -> SelectedFeatures:
    """The same for the columns that the selectors keep."""
    return SelectedFeatures(NUMERIC_FEATURES, ENCODED, LABEL)


def _holdout(model, test: DataFrame, col="probability") -> DataFrame:
    out = M.positive_probability(model.transform(test), col)
    return out.select("cust_intrl_id", "flg_lavado", "score")


# ---------------------------------------------------------------- single fits

def _standardized_amounts(spark, data_dir):
    rows = materialize(labelled_cases(spark, data_dir))
    imp = PP.MedianImputer(AMOUNTS).fit(rows).transform(rows)
    std = PP.Standardizer(AMOUNTS, ddof=0).fit(imp).transform(imp)
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=AMOUNTS, outputCol="features").transform(std).select(LABEL, "features")


def logistic_regression_fit(spark: SparkSession, data_dir: str, c: float = CHOSEN_C) -> DataFrame:
    """Coefficients of C * sum(log-loss) + |w|^2/2 on median-imputed, standardised amounts."""
    data = _standardized_amounts(spark, data_dir).persist()
    n = data.count()
    model = M.logistic_for_c(c, n, max_iter=1000, tol=1e-12).fit(data)
    data.unpersist()
    rows = [(f, float(w)) for f, w in zip(AMOUNTS, model.coefficients.toArray())] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coef double")


def glm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised binomial GLM (logit link) by iteratively reweighted least squares.

    Separation leaves the likelihood without a finite maximum: the fit runs off to where the
    curve is flat, so standard errors dwarf the coefficients. The job reports that as an error
    instead of returning rows.
    """
    data = _standardized_amounts(spark, data_dir)
    glr = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0, fitIntercept=True,
                                      maxIter=100, tol=1e-10, labelCol=LABEL, featuresCol="features")
    model = glr.fit(data)
    s = model.summary
    coefs = list(model.coefficients.toArray()) + [model.intercept]
    errs = s.coefficientStandardErrors
    if s.numIterations >= 100 or not all(e < 50 * max(1.0, abs(c)) for c, e in zip(coefs, errs)):
        raise ValueError("binomial likelihood has no finite maximum (separation); no coefficients reported")
    names = AMOUNTS + ["intercept"]
    return spark.createDataFrame([(n, float(c), float(e)) for n, c, e in zip(names, coefs, errs)],
                                 "feature string, coef double, std_err double")


def aml_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen logistic model (C = 0.001) on all encoded features; probability per holdout case."""
    train, test = split_cases(spark, data_dir)
    pm = prep().fit(train)
    tr = M.training_vectors(pm.transform(train), LABEL)
    model = M.logistic_for_c(CHOSEN_C, tr.count()).fit(tr)
    return _holdout(model, pm.transform(test))


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_cases(spark, data_dir)
    model = M.fit_pipeline(train, prep(), M.forest(CHOSEN_TREES, label=LABEL))
    return _holdout(model, test)


def decision_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_cases(spark, data_dir)
    model = M.fit_pipeline(train, prep(), M.tree(label=LABEL))
    return _holdout(model, test)


def mlp_fit(spark: SparkSession, data_dir: str, hidden: int = 16) -> DataFrame:
    train, test = split_cases(spark, data_dir)
    pm = prep().fit(train)
    tr = M.training_vectors(pm.transform(train), LABEL)
    model = M.network(M.vector_size(tr), hidden, label=LABEL).fit(tr)
    return _holdout(model, pm.transform(test))


def linear_svc_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_cases(spark, data_dir)
    model = M.fit_pipeline(train, prep(), M.svc(label=LABEL))
    out = model.transform(test).withColumn("margin", vector_to_array("rawPrediction")[1])
    return out.select("cust_intrl_id", "flg_lavado", "margin", (F.col("margin") > 0).cast("int").alias("predicted"))


# ---------------------------------------------------------------- preprocessing views

def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection and preprocessing, fitted on training cases, applied to every cleaned case: id, label and feature vector."""
    train, _ = split_cases(spark, data_dir)
    rows = labelled_cases(spark, data_dir)
    pm = selected_prep().fit(train)
    return pm.transform(rows).select("cust_intrl_id", "flg_lavado", vector_to_array("features").alias("features"))


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = split_cases(spark, data_dir)
    out = prep().fit(train).transform(train)
    return PP.feature_slot_names(out)


# ---------------------------------------------------------------- tuning and fold metrics

def _with_folds(df: DataFrame) -> DataFrame:
    return materialize_in_parts(SP.stratified_folds(df, "flg_lavado", 5, 42))


def _settings(families=("logistic", "forest")):
    grid = {"logistic": LOGISTIC_GRID, "forest": FOREST_GRID, "network": NETWORK_GRID}
    return [M.Setting(f, float(p)) for f in families for p in grid[f]]


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = split_cases(spark, data_dir)
    res = M.cross_validated_auc(_with_folds(train), prep(), _settings(), label=LABEL)
    return M.mark_best(res).select("family", "param", "mean_auc", "std_auc", "best")


def cross_validate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _with_folds(labelled_cases(spark, data_dir))
    return M.fold_confusion(rows, prep(), lambda n, k: M.logistic_for_c(CHOSEN_C, n, label=LABEL), label=LABEL)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each family by five-fold AUC on training rows, pick the best family, refit it on
    all training rows and report its holdout AUC."""
    train, test = split_cases(spark, data_dir)
    res = M.mark_best(M.cross_validated_auc(_with_folds(train), prep(), _settings(("logistic", "forest", "network")),
                                            label=LABEL))
    best = [r for r in res.where("best").collect()]
    top = max(best, key=lambda r: (r["mean_auc"] if r["mean_auc"] is not None else -1.0))
    pm = prep().fit(train)
    tr = M.training_vectors(pm.transform(train), LABEL)
    setting = M.Setting(top["family"], top["param"])
    model = M.make_estimator(setting, tr.count(), M.vector_size(tr), LABEL).fit(tr)
    scored = M.positive_probability(model.transform(pm.transform(test)))
    holdout_auc = auc_gini(scored, LABEL, "score").first()["auc"]
    rows = [(r["family"], M.Setting(r["family"], r["param"]).describe(), r["mean_auc"], r["family"] == top["family"],
             holdout_auc if r["family"] == top["family"] else None) for r in best]
    return spark.createDataFrame(rows, "family string, setting string, cv_auc double, chosen boolean, holdout_auc double")


def tuned_trees(train: DataFrame) -> int:
    """Number of trees with the best cross-validated AUC."""
    results = M.mark_best(M.cross_validated_auc(_with_folds(train), prep(), _settings(("forest",)), label=LABEL))
    return int(results.where("best").first()["param"])


def _forest_importances(train: DataFrame, trees: int) -> list[tuple[int, str, str, float]]:
    model = M.fit_pipeline(train, prep(), M.forest(trees, label=LABEL))
    transformed = model.stages[0].transform(train.limit(1))
    names = PP.feature_slot_names(transformed).collect()
    imps = model.stages[-1].featureImportances.toArray()
    return [(int(r["slot"]), r["feature"], r["source_col"], float(imps[r["slot"]])) for r in names]


def feature_importance(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k most important slots of the tuned forest, most important first (a top-k report)."""
    train, _ = split_cases(spark, data_dir)
    slots = sorted(_forest_importances(train, tuned_trees(train)), key=lambda t: (-t[3], t[1]))[:k]
    rows = [(i + 1, name, src, imp) for i, (_, name, src, imp) in enumerate(slots)]
    return spark.createDataFrame(rows, "rnk int, feature string, source_col string, importance double")


def refit_top_features(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Per-fold metrics of the tuned forest restricted to the k most important slots of the full fit."""
    train, _ = split_cases(spark, data_dir)
    trees = tuned_trees(train)
    slots = sorted(_forest_importances(train, trees), key=lambda t: (-t[3], t[1]))[:k]
    wanted = {s[1] for s in slots}

    class _Slice:
        """Keeps the wanted features by name: each fold has its own slots, and a category it never saw has none."""

        def transform(self, df):
            kept = [r["slot"] for r in PP.feature_slot_names(df).collect() if r["feature"] in wanted]
            slicer = VectorSlicer(inputCol="features_all", outputCol="features", indices=kept)
            return slicer.transform(df.withColumnRenamed("features", "features_all"))

    rows = _with_folds(labelled_cases(spark, data_dir))
    return M.fold_confusion(rows, prep(), lambda n, d: M.forest(trees, label=LABEL), label=LABEL,
                            extra_stage=_Slice())


WORKFLOW_SETTINGS = [M.Setting("logistic", CHOSEN_C), M.Setting("forest", 30.0), M.Setting("network", 8.0)]


def risk_workflow(train: DataFrame, test: DataFrame, features: SelectedFeatures, segment: str, settings: list[M.Setting]) -> DataFrame:
    """Select, preprocess, compare settings, choose a threshold, refit and judge on the test rows.

    Each of five folds selects its own columns. The setting with the best mean AUC over the folds
    wins, and the threshold with the best F1 comes from its out-of-fold scores, so neither rests on rows a model has seen.
    ``(model, cv_auc, threshold, n_selected, <segment>, n, tp, fp, fn, f1)`` with a row per segment and one
    called ``ALL``. n_selected is the number of columns that the final fit kept; if it is 0, the scores are the share
    of positives.
    """
    folds = M.fold_vectors(_with_folds(train), features, label=LABEL)
    scores = M.out_of_fold_scores(folds, settings, LABEL)
    results = M.cross_validated_auc(train, features, settings, label=LABEL, scores=scores).collect()
    top = max(results, key=lambda r: (r["mean_auc"] if r["mean_auc"] is not None else -1.0, -r["param"]))
    setting = M.Setting(top["family"], top["param"])
    unseen = reduce(DataFrame.unionByName, scores[setting]).select(F.col(LABEL).cast("int").alias("y"), "score")
    best = best_f1_threshold(threshold_sweep(unseen, "y", "score")).first()
    threshold = float(best["threshold"]) if best else 0.5
    fitted = features.fit(train)
    n_selected = len(features.getOrDefault("numericCols") + features.getOrDefault("categoricalCols")) - len(fitted.stages[0].dropped())
    vectors = M.training_vectors(fitted.transform(train), LABEL)
    model = M.make_estimator(setting, vectors.count(), M.vector_size(vectors), LABEL).fit(vectors)
    scored = M.positive_probability(model.transform(fitted.transform(test.withColumn("_segment", F.col(segment)))))
    scored = scored.select("_segment", F.col(LABEL).cast("int").alias("y"), (F.col("score") > threshold).cast("int").alias("predicted"))
    metrics = [metrics_by_group(scored, group, segment, "y", "predicted") for group in (F.col("_segment"), F.lit("ALL"))]
    return metrics[0].unionByName(metrics[1]).select(F.lit(setting.describe()).alias("model"), F.lit(top["mean_auc"]).alias("cv_auc"),
                                                     F.lit(threshold).alias("threshold"), F.lit(n_selected).alias("n_selected"), "*")


def aml_risk_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole path from cleaned cases to holdout metrics per occupation, for the logistic, forest and network families."""
    train, test = split_cases(spark, data_dir)
    return risk_workflow(train, test, selected_prep(), "cd_ocupacion", WORKFLOW_SETTINGS)
