"""Loan quote requests: typing, request merging and the one-quote-per-month spine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from featurelab.functions.dates import parse_day_first

QUOTE_KEY = ["cod_cliente", "mes_cotizacion"]
REQUEST_VALUES = ["garantia", "importe", "plazo", "tea_minima"]


def type_quotes(quotes: DataFrame, strict: bool = True) -> DataFrame:
    """Quote month text to a date; every other column is kept as stored."""
    return quotes.withColumn("mes_cotizacion", parse_day_first("mes_cotizacion", strict))


def nulls_last_key(cols: list[str]) -> list[Column]:
    """Struct fields that sort ascending with nulls last under ``min``."""
    out = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c)]
    return out


def merge_requests(quotes: DataFrame) -> DataFrame:
    """Identical requests (same client, month and request values; nulls equal) become one.

    The merged request is accepted if any copy was (max of the label, null only if all are
    null); ``lote`` is shared by a client's rows, so any copy's value serves.
    """
    return quotes.groupBy(*QUOTE_KEY, *REQUEST_VALUES).agg(
        F.max("flg_desembolso").alias("flg_desembolso"), F.max("lote").alias("lote"))


def first_request_per_month(requests: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One request per (client, month): the first by garantia, importe, plazo, tea_minima, nulls last.

    Written as a ``min`` of a struct so the choice is a map-side-combined aggregation; a
    client with very many requests in a month is reduced before the shuffle.
    """
    extra = extra or ["flg_desembolso", "lote"]
    best = F.min(F.struct(*nulls_last_key(REQUEST_VALUES), *[F.col(c) for c in extra])).alias("_b")
    return (requests.groupBy(*QUOTE_KEY).agg(best)
            .select(*QUOTE_KEY, *[F.col(f"_b.{c}").alias(c) for c in REQUEST_VALUES + extra]))


def quote_spine(typed_quotes: DataFrame) -> DataFrame:
    """One quote per (client, quote month), identical requests merged first."""
    return first_request_per_month(merge_requests(typed_quotes))


def latest_quote_per_client(typed_quotes: DataFrame) -> DataFrame:
    """Each client's latest month and, among that month's rows, the first by the request
    values then ``cod_solicitud`` (nulls last); one aggregation per client."""
    from featurelab.functions.dates import month_index

    key = F.struct((-month_index("mes_cotizacion")).alias("_neg_month"),
                   *nulls_last_key(REQUEST_VALUES + ["cod_solicitud"]),
                   F.col("mes_cotizacion"), F.col("flg_desembolso"))
    out = ["mes_cotizacion", "cod_solicitud"] + REQUEST_VALUES + ["flg_desembolso"]
    return (typed_quotes.groupBy("cod_cliente").agg(F.min(key).alias("_b"))
            .select("cod_cliente", *[F.col(f"_b.{c}").alias(c) for c in out]))


def request_counts(typed_quotes: DataFrame) -> DataFrame:
    """Rows per (client, month) before any merging, repeats and twins included."""
    return typed_quotes.groupBy(*QUOTE_KEY).agg(F.count(F.lit(1)).alias("n_requests"))


def cumulative_quote_months(typed_quotes: DataFrame) -> DataFrame:
    """For each distinct (client, month), how many of the client's quote months are at or
    before it. Distinct pairs first, so each client's window holds one row per month."""
    from pyspark.sql import Window

    pairs = typed_quotes.select(*QUOTE_KEY).distinct()
    w = Window.partitionBy("cod_cliente").orderBy("mes_cotizacion")
    return pairs.withColumn("num_sols", F.row_number().over(w).cast("bigint"))


def walk_forward_split(typed_quotes: DataFrame, months: list, cols: list[str]) -> DataFrame:
    """For each month m in ``months``: train rows with month <= m and test rows of month m.

    ``months`` is the (calendar-sized) list of test months. Each train row is expanded into
    the months it serves with a generator, so no join against the month list is needed.
    """
    arr = F.array(*[F.lit(m).cast("date") for m in months]) if months else F.array().cast("array<date>")
    train = typed_quotes.where(F.col("lote") == "train").select(
        *cols, F.explode(F.filter(arr, lambda m: m >= F.col("mes_cotizacion"))).alias("split_month"),
        F.lit("train").alias("side"))
    test = typed_quotes.where((F.col("lote") == "test") & F.col("mes_cotizacion").isin(*months) if months
                              else F.lit(False)).select(
        *cols, F.col("mes_cotizacion").alias("split_month"), F.lit("test").alias("side"))
    return train.unionByName(test)
