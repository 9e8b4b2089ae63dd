"""Classifier evaluation over a table of (label, score) rows.

Counts are single aggregations; curves aggregate to one row per distinct score first and
then take running sums over score ranges, so no step sorts all rows in one task.
Positive class is label 1; rows whose label is neither 0 nor 1 are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from featurelab.operators.ordered import cumulative_from_top


def apply_threshold(df: DataFrame, threshold: float, score: str = "score", out: str = "predicted") -> DataFrame:
    """Predict 1 when the score is strictly above the threshold."""
    return df.withColumn(out, (F.col(score) > F.lit(threshold)).cast("int"))


def _binary(df: DataFrame, label: str) -> DataFrame:
    return df.where(F.col(label).isin(0, 1))


def confusion_counts(df: DataFrame, label: str = "y", predicted: str = "predicted") -> DataFrame:
    """One row: tp, fp, tn, fn."""
    y, p = F.col(label), F.col(predicted)
    return _binary(df, label).agg(
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"))


def ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def accuracy(tp, tn, fp, fn) -> Column:
    return ratio(tp + tn, tp + tn + fp + fn)


def sensitivity(tp, fn) -> Column:
    return ratio(tp, tp + fn)


def specificity(tn, fp) -> Column:
    return ratio(tn, tn + fp)


def precision(tp, fp) -> Column:
    return ratio(tp, tp + fp)


def f1(tp, fp, fn) -> Column:
    return ratio(2 * tp, 2 * tp + fp + fn)


def classification_rates(counts: DataFrame) -> DataFrame:
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return counts.select(accuracy(tp, tn, fp, fn).alias("accuracy"), sensitivity(tp, fn).alias("sensitivity"),
                         specificity(tn, fp).alias("specificity"))


def precision_recall_f1(counts: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(precision(tp, fp).alias("precision"), sensitivity(tp, fn).alias("recall"),
                         f1(tp, fp, fn).alias("f1"))


def log_loss(df: DataFrame, label: str = "y", score: str = "score", eps: float = 1e-15) -> DataFrame:
    """One row: rows used and mean binary cross-entropy with scores clipped to [eps, 1-eps]."""
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    return _binary(df, label).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                  F.avg(-(y * F.log(p) + (1.0 - y) * F.log(1.0 - p))).alias("log_loss"))


def score_counts(df: DataFrame, label: str = "y", score: str = "score") -> DataFrame:
    """``(score, pos, neg)``: one row per distinct score (map-side combined)."""
    y = F.col(label)
    return (_binary(df, label).groupBy(F.col(score).cast("double").alias("score"))
            .agg(F.count_if(y == 1).cast("bigint").alias("pos"), F.count_if(y == 0).cast("bigint").alias("neg")))


def roc_curve(df: DataFrame, label: str = "y", score: str = "score") -> DataFrame:
    """``(threshold, tpr, fpr)`` at every distinct score t: shares with score >= t."""
    sc = score_counts(df, label, score)
    cum = cumulative_from_top(sc, "score", ["pos", "neg"], descending=True)
    tot = sc.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    big_p, big_n = F.lit(tot["P"] or 0), F.lit(tot["N"] or 0)
    ok = (big_p > 0) & (big_n > 0)
    return cum.select(F.col("score").alias("threshold"),
                      F.when(ok, ratio(F.col("pos_cum"), big_p)).alias("tpr"),
                      F.when(ok, ratio(F.col("neg_cum"), big_n)).alias("fpr"))


def auc_gini(df: DataFrame, label: str = "y", score: str = "score") -> DataFrame:
    """One row: AUC (ties count one half; equals the trapezoid area) and Gini = 2 AUC - 1.

    Sum over distinct scores of pos(s) * (negatives below s + neg(s) / 2), over P * N.
    """
    sc = score_counts(df, label, score)
    cum = cumulative_from_top(sc, "score", ["neg"], descending=False)
    below = F.col("neg_cum") - F.col("neg")
    agg = cum.agg(F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("_a"),
                  F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (F.col("P").cast("double") * F.col("N")))
    return agg.select(auc.alias("auc")).withColumn("gini", 2.0 * F.col("auc") - 1.0)


def threshold_sweep(df: DataFrame, label: str = "y", score: str = "score", steps: int = 100,
                    step: str = "0.01") -> DataFrame:
    """tp, fp, fn, recall, precision and F1 at thresholds 0, step, ..., (steps-1)*step.

    Each score is mapped, in exact decimal arithmetic, to the number of grid thresholds it
    strictly exceeds; counts per bucket (at most steps + 1 rows) are then accumulated.
    """
    y = F.col(label)
    scale = F.lit(step).cast("decimal(20,10)")
    s = F.col(score).cast("decimal(30,10)")
    above = F.least(F.greatest(F.ceil(s / scale).cast("bigint"), F.lit(0)), F.lit(steps))
    b = (_binary(df, label).where(F.col(score).isNotNull())
         .groupBy(above.alias("k")).agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))
    positives = b.agg(F.sum("pos")).first()[0] or 0
    # both sides hold at most steps + 1 rows: the threshold grid against per-bucket counts
    grid = df.sparkSession.range(steps).select(F.col("id").alias("j"))
    j = grid.join(F.broadcast(b), b["k"] > grid["j"], "left").groupBy("j").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"), F.coalesce(F.sum("neg"), F.lit(0)).alias("fp"))
    tp, fp = F.col("tp").cast("bigint"), F.col("fp").cast("bigint")
    fn = (F.lit(positives) - F.col("tp")).cast("bigint")
    thr = (F.col("j").cast("decimal(20,0)") * scale).cast("double")
    return j.select(thr.alias("threshold"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
                    sensitivity(tp, fn).alias("recall"), precision(tp, fp).alias("precision"),
                    f1(tp, fp, fn).alias("f1"))


def best_f1_threshold(sweep: DataFrame) -> DataFrame:
    """The threshold with the highest non-null F1, the lowest on a tie (a top-1 report)."""
    return (sweep.where(F.col("f1").isNotNull()).orderBy(F.col("f1").desc(), F.col("threshold").asc())
            .limit(1).select("threshold", "f1"))


def metrics_by_group(df: DataFrame, group: Column, group_name: str, label: str = "y",
                     predicted: str = "predicted") -> DataFrame:
    """n, tp, fp, fn and F1 per group value (null is its own group)."""
    y, p = F.col(label), F.col(predicted)
    g = _binary(df, label).groupBy(group.alias(group_name)).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"))
    return g.withColumn("f1", f1(F.col("tp"), F.col("fp"), F.col("fn")))
