"""Row and value cleaning for the laundering case table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from featurelab.session import materialize

#: Largest table of frequent values that is sent to every task.
BROADCAST_BYTES = 32 << 20
#: Parts that the rows of one value are dealt to when both sides of a join are shuffled.
SALTS = 64


def nullify_out_of_range(df: DataFrame, col: str, lo: float = 0, hi: float = 100) -> DataFrame:
    """Values below ``lo`` or at/above ``hi`` become null; the row stays."""
    c = F.col(col)
    return df.withColumn(col, F.when((c >= lo) & (c < hi), c))


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.dropna(subset=keys)


def category_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value, a map-side-combined aggregation."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))


def rare_category_map(df: DataFrame, col: str, min_count: int = 1000, other: str = "Otros") -> DataFrame:
    """``(value, cnt, mapped_to)``: values seen fewer than ``min_count`` times map to ``other``."""
    return category_counts(df, col).withColumn(
        "mapped_to", F.when(F.col("cnt") >= min_count, F.col(col)).otherwise(F.lit(other)))


def collapse_rare_categories(df: DataFrame, col: str, min_count: int = 1000, other: str = "Otros") -> DataFrame:
    """Replace rare values by ``other``; null stays null.

    Only the frequent values are joined back. They are counted and measured first: up to
    BROADCAST_BYTES they go to every task and the rows stay where they are. Beyond that both sides are
    shuffled, each value's rows over SALTS parts, so that no value is one task's work.
    """
    frequent = materialize(category_counts(df, col).where(F.col("cnt") >= min_count).select(F.col(col).alias("_v")))
    size = frequent.agg(F.sum(F.octet_length(F.col("_v").cast("string")) + 32)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        joined = df.join(F.broadcast(frequent), df[col] == F.col("_v"), "left")
    else:
        salted = df.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
        copies = frequent.withColumn("_s", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = salted.join(copies, (salted[col] == F.col("_v")) & (F.col("_salt") == F.col("_s")), "left").drop("_salt", "_s")
    return joined.withColumn(col, F.when(F.col(col).isNotNull(), F.coalesce("_v", F.lit(other)))).drop("_v")


def fill_constant(df: DataFrame, cols: list[str], value: str = "Missing") -> DataFrame:
    return df.fillna(value, subset=cols)


CASE_CATEGORICALS = ["cd_act_giro", "ctzshp_cntry1_cd", "ctzshp_cntry2_cd", "res_cntry_cd", "cd_ocupacion"]


def clean_cases(cases: DataFrame, age_col: str = "edad", id_col: str = "cust_intrl_id",
                activity_col: str = "cd_act_giro", min_count: int = 1000,
                drop_cols: tuple = ("cd_suc_alta_cte",), fill_cols: list[str] | None = None) -> DataFrame:
    """Cleaning of flagged cases, in order: out-of-range ages to null, rows without id
    removed, fully repeated rows merged, rare activities collapsed to 'Otros', the branch
    column dropped, and null categoricals spelled 'Missing'."""
    df = nullify_out_of_range(cases, age_col, 0, 100)
    df = drop_null_keys(df, [id_col])
    df = df.distinct()
    df = collapse_rare_categories(df, activity_col, min_count)
    df = df.drop(*drop_cols)
    return fill_constant(df, fill_cols or CASE_CATEGORICALS, "Missing")
