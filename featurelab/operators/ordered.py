"""Order-dependent results computed without sorting a whole column in one task.

* ``values_at_ranks`` / ``exact_quantiles``: exact order statistics. An approximate
  quantile sketch (one pass, mergeable) brackets each wanted rank; one more pass counts the
  values below the bracket and keeps only the distinct values inside it, which are few
  (about ``n / accuracy`` plus the two endpoints, duplicates compressed). Only those are
  ranked. Exactness does not depend on the sketch: a bracket that misses is widened.
* ``cumulative_from_top``: running sums over a value ordering (ROC curves) by range
  buckets: each bucket is summed on its own and bucket offsets, one number per bucket,
  are added after.
* ``sequence_numbers``: gap-free 0..n-1 numbering within groups (balanced fold
  assignment) by hash sub-buckets plus per-sub-bucket offsets, so a group holding most
  rows is still spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).cast("double").alias("v")) for c in cols])
    return df.select(F.explode(arr).alias("_cv")).select("_cv.col_name", "_cv.v").where(F.col("v").isNotNull())


def non_null_counts(df: DataFrame, cols: list[str]) -> dict[str, int]:
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def values_at_ranks(df: DataFrame, wanted: dict[str, list[int]], counts: dict[str, int] | None = None,
                    accuracy: int = 100_000) -> dict[tuple[str, int], float]:
    """Exact value at each 0-based rank among the non-null values of each column.

    Returns ``{(column, rank): value}``; ranks outside ``0..n-1`` are skipped. The result is
    sized by the number of requested ranks.
    """
    cols = [c for c, rs in wanted.items() if rs]
    if not cols:
        return {}
    counts = counts or non_null_counts(df, cols)
    targets = [(c, r) for c in cols for r in sorted(set(wanted[c])) if 0 <= r < counts[c]]
    if not targets:
        return {}
    margin = 3.0 / accuracy
    fracs = {}
    for c, r in targets:
        n = counts[c]
        f = r / max(n - 1, 1)
        fracs[(c, r)] = (max(f - margin, 0.0), min(f + margin, 1.0))
    probs = {c: sorted({p for (cc, r), pair in fracs.items() if cc == c for p in pair}) for c in cols}
    approx_row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs[c], accuracy).alias(c)
                          for c in cols]).first()
    bounds = {}
    for c, r in targets:
        lo_p, hi_p = fracs[(c, r)]
        vals = dict(zip(probs[c], approx_row[c]))
        lo = None if lo_p <= 0.0 else vals[lo_p]
        hi = None if hi_p >= 1.0 else vals[hi_p]
        bounds[(c, r)] = (lo, hi)
    result = {}
    pending = dict(bounds)
    while pending:
        found = _rank_in_brackets(df, pending)
        nxt = {}
        for key, (lo, hi) in pending.items():
            if key in found:
                result[key] = found[key]
            else:
                nxt[key] = (None, None)
        if nxt == pending:
            raise RuntimeError("order statistic not found even without bounds")
        pending = nxt
    return result


def _rank_in_brackets(df: DataFrame, brackets: dict[tuple[str, int], tuple]) -> dict[tuple[str, int], float]:
    """For each (column, rank) with bracket [lo, hi]: count values below lo, rank the
    distinct values inside the bracket and pick the one covering the rank.

    The brackets form a small table (one row per requested rank) joined to the value stream
    by column name with a broadcast; values outside every bracket are dropped map-side, and
    duplicates inside a bracket are counted before the per-rank window.
    """
    keys = list(brackets)
    below_aggs = []
    for i, ((c, r), (lo, hi)) in enumerate(brackets.items()):
        x = F.col(c).cast("double")
        below_aggs.append(F.count(F.when(x < F.lit(lo), 1)).alias(f"b{i}") if lo is not None
                          else F.lit(0).alias(f"b{i}"))
    below_row = df.agg(*below_aggs).first()
    spark = df.sparkSession
    rows = [(i, c, r, lo, hi, int(below_row[f"b{i}"])) for i, ((c, r), (lo, hi)) in enumerate(brackets.items())]
    targets = spark.createDataFrame(rows, "t int, col_name string, r long, lo double, hi double, below long")
    long = _long(df, sorted({c for c, _ in brackets}))
    cond = ((long["col_name"] == targets["col_name"])
            & (targets["lo"].isNull() | (long["v"] >= targets["lo"]))
            & (targets["hi"].isNull() | (long["v"] <= targets["hi"])))
    inside = (long.join(F.broadcast(targets), cond)
              .groupBy("t", "v").agg(F.count(F.lit(1)).alias("cnt"), F.first("below").alias("below"),
                                     F.first("r").alias("r")))
    w = Window.partitionBy("t").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = (inside.withColumn("cum", F.col("below") + F.sum("cnt").over(w))
           .where((F.col("cum") - F.col("cnt") <= F.col("r")) & (F.col("r") < F.col("cum")))
           .select("t", "v").collect())
    return {keys[row["t"]]: row["v"] for row in hit}


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                    counts: dict[str, int] | None = None) -> dict[tuple[str, float], float | None]:
    """Quantiles by linear interpolation between order statistics at position p*(n-1).

    ``{(column, p): value}``; None for a column without values.
    """
    counts = counts or non_null_counts(df, cols)
    wanted = {}
    for c in cols:
        n = counts[c]
        rs = []
        for p in probs:
            pos = p * (n - 1)
            rs += [math.floor(pos), math.ceil(pos)]
        wanted[c] = rs if n > 0 else []
    at = values_at_ranks(df, wanted, counts)
    out = {}
    for c in cols:
        n = counts[c]
        for p in probs:
            if n == 0:
                out[(c, p)] = None
                continue
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = at[(c, lo)], at[(c, hi)]
            out[(c, p)] = a + (b - a) * (pos - lo) if hi != lo else a
    return out


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Median of the non-null values (mean of the two middle values for an even count)."""
    q = exact_quantiles(df, cols, [0.5])
    return {c: q[(c, 0.5)] for c in cols}


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """One-pass approximate medians: the returned value's rank is within n/accuracy of n/2."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def cumulative_from_top(df: DataFrame, order_col: str, sum_cols: list[str], buckets: int = 64,
                        descending: bool = True) -> DataFrame:
    """Add ``<c>_cum`` = sum of ``c`` over all rows whose ``order_col`` ranks at or before
    this row's (descending by default). ``df`` should hold one row per distinct order value.

    Rows are split into value-range buckets from an approximate quantile sketch; each
    bucket's running sums use a window over that bucket only, and per-bucket offsets (one
    row per bucket) are added with a broadcast join.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(order_col, probs, 0.001) if buckets > 1 else []
    splits = [-math.inf] + sorted(set(x for x in cuts if x is not None and math.isfinite(x))) + [math.inf]
    bz = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bkt", handleInvalid="keep")
    b = bz.transform(df.withColumn(order_col, F.col(order_col).cast("double")))
    sign = -1 if descending else 1
    b = b.withColumn("_bkey", F.col("_bkt") * sign)
    okey = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy("_bkey").orderBy(okey).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.select(*b.columns, *[F.sum(c).over(w).alias(f"_{c}_in") for c in sum_cols])
    totals = b.groupBy("_bkey").agg(*[F.sum(c).alias(f"_{c}_tot") for c in sum_cols])
    ow = Window.orderBy("_bkey").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bkey", *[F.coalesce(F.sum(f"_{c}_tot").over(ow), F.lit(0)).alias(f"_{c}_off")
                                       for c in sum_cols])
    j = b.join(F.broadcast(offsets), "_bkey")
    out = j.select(*df.columns, *[(F.col(f"_{c}_off") + F.col(f"_{c}_in")).alias(f"{c}_cum") for c in sum_cols])
    return out


def sequence_numbers(df: DataFrame, group_cols: list[str], order_expr, out: str = "seq",
                     sub_buckets: int = 64) -> DataFrame:
    """Number rows 0..n-1 within each group, ordered by ``order_expr`` inside hash sub-buckets.

    Each group is split into ``sub_buckets`` slices by a hash of ``order_expr``; rows are
    numbered within a slice and slice offsets (one row per group and slice) are added, so a
    group holding most of the table is still numbered by many tasks.
    """
    d = df.withColumn("_ord", order_expr).withColumn("_sb", F.pmod(F.xxhash64(F.col("_ord"), F.lit(7)), F.lit(sub_buckets)))
    w = Window.partitionBy(*group_cols, "_sb").orderBy("_ord")
    d = d.withColumn("_in", F.row_number().over(w) - 1)
    sizes = d.groupBy(*group_cols, "_sb").agg(F.count(F.lit(1)).alias("_n"))
    ow = Window.partitionBy(*group_cols).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.select(*group_cols, "_sb", F.coalesce(F.sum("_n").over(ow), F.lit(0)).alias("_off"))
    j = d.join(offs, group_cols + ["_sb"], "inner") if group_cols else d.join(offs, ["_sb"])
    return j.withColumn(out, (F.col("_off") + F.col("_in")).cast("bigint")).drop("_ord", "_sb", "_in", "_off")
