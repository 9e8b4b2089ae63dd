"""Statistical tests used for feature selection, as aggregations with closed-form tails.

Every test reduces the table to a few sums per column (or per column and category) in one
pass; statistics and p-values are then column expressions over those sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from featurelab.functions.stats import chi2_sf, normal_cdf, normal_ppf, student_t_two_sided
from featurelab.session import materialize


def by_column(df: DataFrame, cols: list[str], aggs: list, keep: tuple = (), by: tuple = ()) -> DataFrame:
    """Aggregates of the values ``v`` of each column: one row per column, also for an empty table.

    With the columns ``by``, which must not be null, there is a row per group and column.

    Columns become rows first. One aggregate per column and statistic would make an expression
    too long for Spark to compile, which slows wide tables down.
    """
    values = F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).cast("double").alias("v")) for c in cols])
    found = df.select(*by, *keep, F.explode(values).alias("cv")).select("*", "cv.*").groupBy(*by, "col_name").agg(*aggs)
    if by:
        return found
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("col_name"))
    return names.join(found, "col_name", "left")


def welch_ttest(df: DataFrame, cols: list[str], label: str, g0=0, g1=1, by: tuple = ()) -> DataFrame:
    """Unequal-variance two-sided t-test of each column between label ``g0`` and ``g1``.

    ``(col_name, n0, n1, t, dof, p)``; t, dof and p are null when a group has fewer than 2
    values or both variances are 0. Other labels and nulls are ignored. With the columns ``by``, each
    of their groups is tested on its own and the result starts with them.
    """
    groups = [(n, F.when(F.col("y") == value, F.col("v"))) for n, value in (("0", g0), ("1", g1))]
    aggs = [f(x).alias(f"{name}{n}") for n, x in groups for name, f in (("n", F.count), ("m", F.avg), ("v", F.var_samp))]
    sums = by_column(df, cols, aggs, (F.col(label).alias("y"),), by)
    n0, n1, m0, m1, v0, v1 = (F.col(c) for c in ("n0", "n1", "m0", "m1", "v0", "v1"))
    a, b = v0 / n0, v1 / n1
    ok = (n0 >= 2) & (n1 >= 2) & ~((v0 == 0) & (v1 == 0))
    dof = (a + b) * (a + b) / (a * a / (n0 - 1) + b * b / (n1 - 1))
    count = lambda n: F.coalesce(n, F.lit(0)).cast("bigint")
    out = sums.select(*by, "col_name", count(n0).alias("n0"), count(n1).alias("n1"),
                      F.when(ok, (m0 - m1) / F.sqrt(a + b)).alias("t"), F.when(ok, dof).alias("dof"))
    return out.withColumn("p", student_t_two_sided(F.col("t"), F.col("dof")))


def contingency_counts(df: DataFrame, cols: list[str], label: str, by: tuple = ()) -> DataFrame:
    """``(col_name, value, y, o)``: rows per category value and label, for each group of the columns ``by``.

    Null is a category of its own: ``value`` is a join-safe key, the text prefixed by ``v:``
    or the single marker ``n`` for null.
    """
    arr = F.array(*[F.struct(F.lit(c).alias("col_name"),
                             F.when(F.col(c).isNull(), F.lit("n"))
                             .otherwise(F.concat(F.lit("v:"), F.col(c).cast("string"))).alias("value"))
                    for c in cols])
    return (df.select(*by, F.col(label).alias("y"), F.explode(arr).alias("cv"))
            .groupBy(*by, "cv.col_name", "cv.value", "y").agg(F.count(F.lit(1)).alias("o")))


def chi2_independence(df: DataFrame, cols: list[str], label: str, by: tuple = ()) -> DataFrame:
    """Contingency chi-square of each categorical column against the label.

    stat = N * (sum o^2 / (row * col) - 1), which includes the empty cells;
    dof = (r - 1)(c - 1) over present values and labels; p null when dof = 0.
    ``(col_name, n_values, stat, dof, p)``, after the columns ``by`` if each of their groups is tested on its own.
    """
    cells = contingency_counts(df, cols, label, by)
    column = [*by, "col_name"]
    rows_t = cells.groupBy(*column, "value").agg(F.sum("o").alias("rt"))
    cols_t = cells.groupBy(*column, "y").agg(F.sum("o").alias("ct"))
    j = cells.join(rows_t, [*column, "value"]).join(cols_t, [*column, "y"])
    per = j.groupBy(*column).agg(F.sum(F.col("o") * F.col("o") / (F.col("rt") * F.col("ct"))).alias("s"),
                                 F.sum("o").alias("n"))
    r = rows_t.groupBy(*column).agg(F.count(F.lit(1)).alias("r"))
    c = cols_t.groupBy(*column).agg(F.count(F.lit(1)).alias("c"))
    out = per.join(r, column).join(c, column)
    dof = ((F.col("r") - 1) * (F.col("c") - 1)).cast("bigint")
    stat = F.col("n") * (F.col("s") - 1.0)
    out = out.select(*column, F.col("r").cast("bigint").alias("n_values"),
                     F.greatest(stat, F.lit(0.0)).alias("stat"), dof.alias("dof"))
    return out.withColumn("p", F.when(F.col("dof") > 0, chi2_sf(F.col("stat"), F.col("dof"))))


def chi2_code_scores(df: DataFrame, cols: list[str], label: str, null_text: str = "NaN") -> DataFrame:
    """Chi-square score over ordinal category codes, as a univariate scorer computes it.

    Null becomes ``null_text``; values are coded 0..k-1 in code-point order. Per class c:
    O_c = sum of codes, E_c = share of rows in c * total code sum. stat = sum (O-E)^2/E,
    dof = classes - 1, p the upper tail; both null when the code sum is 0.
    """
    cells = (df.select(F.col(label).alias("y"), F.explode(F.array(
        *[F.struct(F.lit(c).alias("col_name"), F.coalesce(F.col(c).cast("string"), F.lit(null_text)).alias("value"))
          for c in cols])).alias("cv"))
        .groupBy("cv.col_name", "cv.value", "y").agg(F.count(F.lit(1)).alias("o")))
    values = cells.select("col_name", "value").distinct()
    codes = values.withColumn("code", F.dense_rank().over(Window.partitionBy("col_name").orderBy("value")) - 1)
    j = cells.join(codes, ["col_name", "value"])
    per_class = j.groupBy("col_name", "y").agg(F.sum(F.col("o") * F.col("code")).alias("O"), F.sum("o").alias("nc"))
    w = Window.partitionBy("col_name")
    per_class = (per_class.withColumn("total", F.sum("O").over(w)).withColumn("N", F.sum("nc").over(w))
                 .withColumn("k", F.count(F.lit(1)).over(w)))
    e = F.col("nc") / F.col("N") * F.col("total")
    per_class = per_class.withColumn("term", F.when(e > 0, (F.col("O") - e) * (F.col("O") - e) / e).otherwise(0.0))
    out = per_class.groupBy("col_name").agg(F.sum("term").alias("s"), F.first("total").alias("total"),
                                            F.first("k").alias("k"))
    stat = F.when(F.col("total") > 0, F.col("s"))
    dof = (F.col("k") - 1).cast("int")
    return out.select("col_name", stat.alias("stat"), dof.alias("dof")).withColumn(
        "p", F.when(F.col("stat").isNotNull(), chi2_sf(F.col("stat"), F.col("dof"))))


# Royston (1992, 1995) polynomial approximations for the Shapiro-Wilk W test, valid for 3..5000
# observations: coefficients for the last two weights, and for the mean and log-sd of the
# normalising transform of W (small n: 4..11, large n: 12 and more).
SW_LAST_WEIGHT = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_SECOND_LAST_WEIGHT = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_SMALL_GAMMA = [-2.273, 0.459]
SW_SMALL_MEAN = [0.5440, -0.39978, 0.025054, -0.0006714]
SW_SMALL_SD = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_LARGE_MEAN = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_LARGE_SD = [-0.4803, -0.082676, 0.0030302]
SW_FITTED_TO = 5000


def _poly(coefs, x):
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def _ranked_values(df: DataFrame, cols: list[str], piece: int, by: tuple = ()) -> DataFrame:
    """``(*by, col_name, v, i)``: every value of each column with its rank from 1; nulls and NaN are left out.

    Equal values are counted first. Running counts go by value range, and the ranks of a frequent
    value are dealt out in pieces, so no task needs a whole column or a whole value.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).cast("double").alias("v")) for c in cols])
    values = df.select(*by, F.explode(pairs).alias("cv")).select(*by, "cv.*").where("v is not null and not isnan(v)")
    column = [*by, "col_name"]
    counts = values.groupBy(*column, "v").agg(F.count(F.lit(1)).alias("cnt"))
    counts = materialize(counts.repartitionByRange(*column, "v").withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy(*column).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy(*column, "part").agg(F.sum("cnt").alias("total")).select(
        *column, "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("off"))
    inside = Window.partitionBy(*column, "part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("upto", F.sum("cnt").over(inside)).join(offsets, [*column, "part"])
    last = F.col("off") + F.col("upto")
    pieces = ranked.select(*column, "v", last.alias("last"),
                           F.explode(F.sequence(last - F.col("cnt") + 1, last, F.lit(piece).cast("long"))).alias("start"))
    end = F.least(F.col("start") + (piece - 1), F.col("last"))
    return pieces.repartition(*column, "start").select(*column, "v", F.explode(F.sequence("start", end)).alias("i"))


def shapiro_wilk(df: DataFrame, cols: list[str], piece: int = 1000, by: tuple = ()) -> DataFrame:
    """Shapiro-Wilk W and p-value of each column over all its values (Royston's approximation).

    ``(col_name, n, w, p, extrapolated)``. Nulls and NaN do not count. W and p are null below 3
    values or for a constant column. ``extrapolated`` marks columns with more than SW_FITTED_TO
    values: their p comes from the same formula, outside the range it was fitted to. With the columns
    ``by``, each of their groups is tested on its own and the result starts with them.
    """
    column = [*by, "col_name"]
    usable = F.when(~F.isnan("v"), F.col("v"))
    sizes = by_column(df, cols, [F.count(usable).alias("n"), (F.var_pop(usable) * F.count(usable)).alias("ssq")], by=by)
    sizes = sizes.withColumn("n", F.coalesce("n", F.lit(0)))
    sizes = materialize(sizes)  # one row per group and column
    n, i, v = F.col("n").cast("double"), F.col("i"), F.col("v")
    score = lambda rank: normal_ppf((rank - 0.375) / (n + 0.25))
    ranked = _ranked_values(df, cols, piece, by).join(F.broadcast(sizes), column).withColumn("m", score(i))
    sums = ranked.groupBy(*column).agg(
        F.sum(F.col("m") * v).alias("mv"), F.sum(F.col("m") * F.col("m")).alias("mm"),
        (F.max(F.when(i == F.col("n"), v)) - F.max(F.when(i == 1, v))).alias("ends"),
        (F.max(F.when(i == F.col("n") - 1, v)) - F.max(F.when(i == 2, v))).alias("next"))
    out = sizes.join(sums, column, "left").withColumn("m_n", score(n)).withColumn(
        "m_n1", F.when(F.col("n") > 5, score(n - 1)).otherwise(0.0))
    # The outermost weights (and the next ones above 5 values) have formulas of their own; the rest follow the scores.
    root, unit = F.sqrt("mm"), 1.0 / F.sqrt(n)
    an = _poly(SW_LAST_WEIGHT, unit) + F.col("m_n") / root
    an1 = F.when(F.col("n") > 5, _poly(SW_SECOND_LAST_WEIGHT, unit) + F.col("m_n1") / root).otherwise(0.0)
    phi = (F.col("mm") - 2 * F.col("m_n") ** 2 - 2 * F.col("m_n1") ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
    inner = F.col("mv") - F.col("m_n") * F.col("ends") - F.col("m_n1") * F.col("next")
    av = (F.when(F.col("n") == 3, math.sqrt(0.5) * F.col("ends"))
          .when(F.col("n") > 3, an * F.col("ends") + an1 * F.col("next") + inner / F.sqrt(phi)))
    out = out.withColumn("av", av)
    nd = F.col("n").cast("double")
    wstat = F.when((F.col("n") >= 3) & (F.col("ends") > 0), F.least(F.col("av") ** 2 / F.col("ssq"), F.lit(1.0)))
    out = out.select(*column, F.col("n").cast("bigint").alias("n"), wstat.alias("w"))
    ln = F.log(nd)
    w1 = F.log(1.0 - F.col("w"))
    gamma = _poly(SW_SMALL_GAMMA, nd)
    z_small = (-F.log(gamma - w1) - _poly(SW_SMALL_MEAN, nd)) / F.exp(_poly(SW_SMALL_SD, nd))
    z_large = (w1 - _poly(SW_LARGE_MEAN, ln)) / F.exp(_poly(SW_LARGE_SD, ln))
    p3 = F.greatest(F.lit(0.0), F.lit(6.0 / math.pi) * (F.asin(F.sqrt(F.col("w"))) - F.lit(math.asin(math.sqrt(0.75)))))
    p = (F.when(F.col("w").isNull(), F.lit(None).cast("double"))
         .when(F.col("w") >= 1.0, F.lit(1.0))
         .when(F.col("n") == 3, p3)
         .when(F.col("n") <= 11, 1.0 - normal_cdf(z_small))
         .otherwise(1.0 - normal_cdf(z_large)))
    return out.withColumn("p", p).withColumn("extrapolated", F.col("n") > SW_FITTED_TO)
