"""Loan-acceptance jobs: typed quotes, the quote spine and point-in-time client features.

Each job takes the folder holding the bank's tables and returns a DataFrame; jobs that
publish a table also take an output folder. Months in the raw tables are day-first text.
The ``*_SQL`` constants state the same results in plain SQL over the raw tables (used to
check the jobs on small data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from featurelab.functions.dates import month_slug, parse_day_first, roll_to_month_start
from featurelab.operators import history as H
from featurelab.operators import quotes as Q
from featurelab.session import materialize, output_dir
from featurelab.sources.tables import read_table

PRODUCT_BANDS = [f"rng_{kind}_{p}" for p in ["ahorro", "cte", "ffmm", "plazo", "cts", "pld", "hip", "tc"]
                 for kind in ["smed", "margen"]] + ["rng_smed_veh"]
BALANCE_BANDS = ["rng_sdo_tc", "rng_sdo_pp", "rng_sdo_hip", "rng_sdo_veh"]
DEMOGRAPHIC_CODES = ["rng_ingreso", "uso_bi_m0", "uso_bi_m1", "uso_bi_m2", "uso_bm_m0", "uso_bm_m1", "uso_bm_m2"]
HISTORY_CATEGORIES = [("balances", ["cod_entidad", "st_credito"]), ("card_spend", ["cd_divisa", "tp_tarjeta"])]
KEY = ["cod_cliente"]


# ---------------------------------------------------------------- typed inputs

def typed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.type_quotes(read_table(spark, data_dir, "quotes"))


def quote_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (client, quote month) pairs of all quotes: the spine of the history jobs."""
    return typed_quotes(spark, data_dir).select(*Q.QUOTE_KEY).distinct()


def dated_history(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A history table with its quote month and data month parsed."""
    df = read_table(spark, data_dir, name)
    df = df.withColumn("mes_cotizacion", parse_day_first("mes_cotizacion"))
    if "mes_data" in df.columns:
        df = df.withColumn("mes_data", parse_day_first("mes_data"))
    return df


def typed_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with their integer codes as category text ('3'); null stays null."""
    d = dated_history(spark, data_dir, "demographics")
    return d.select("cod_cliente", "mes_cotizacion", *[F.col(c).cast("string").alias(c) for c in DEMOGRAPHIC_CODES])


# ---------------------------------------------------------------- quote jobs

def quote_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the raw quotes and publish them as Parquet under ``out_dir`` (by default the
    session's output folder for this job).

    All rows are typed and stored aside first: a month text that does not parse fails the job
    there, and the table published before stays as it was. A rerun replaces that table.
    """
    typed = typed_quotes(spark, data_dir).select(
        "cod_solicitud", "cod_cliente", "mes_cotizacion", "garantia", "importe",
        F.col("plazo").cast("bigint"), "tea_minima", "flg_desembolso", "lote")
    out_dir = out_dir or output_dir(spark, "quote_ingest")
    path = f"{out_dir.rstrip('/')}/quotes_typed"
    materialize(typed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quote_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quote_spine(typed_quotes(spark, data_dir)).withColumn("plazo", F.col("plazo").cast("bigint"))


def request_count_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.request_counts(typed_quotes(spark, data_dir))


def cumulative_quote_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.cumulative_quote_months(typed_quotes(spark, data_dir))


def latest_quote_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.latest_quote_per_client(typed_quotes(spark, data_dir)).withColumn("plazo", F.col("plazo").cast("bigint"))


def quote_month_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    q = read_table(spark, data_dir, "quotes")
    ms = roll_to_month_start(parse_day_first("mes_cotizacion"))
    return (q.select("cod_solicitud", ms.alias("month_start"))
            .select("cod_solicitud", "month_start",
                    F.year("month_start").cast("string").alias("year_txt"),
                    F.month("month_start").cast("string").alias("month_txt")))


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month start between the earliest and latest quote month, with its Spanish slug."""
    q = typed_quotes(spark, data_dir)
    bounds = q.agg(F.min("mes_cotizacion").alias("lo"), F.max("mes_cotizacion").alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month")))
        .alias("month_start"))
    return months.select("month_start", month_slug("month_start").alias("slug"))


def walk_forward_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test month m: train quotes up to m and test quotes of m.

    The test months are a calendar-sized list, fetched once and inlined as literals.
    """
    q = typed_quotes(spark, data_dir)
    months = sorted(r[0] for r in q.where(F.col("lote") == "test").select("mes_cotizacion").distinct().collect())
    return Q.walk_forward_split(q, months, ["cod_solicitud", "mes_cotizacion"]).select(
        "split_month", "cod_solicitud", "mes_cotizacion", "side")


def quote_snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each quote's client appears at all in each of the four client tables.

    The four tables are reduced to distinct clients with a source flag in one union and one
    aggregation, then joined to the spine once.
    """
    flags = None
    for name, flag in [("demographics", "has_demo"), ("products", "has_prod"),
                       ("balances", "has_bal"), ("card_spend", "has_card")]:
        part = read_table(spark, data_dir, name).select("cod_cliente", F.lit(flag).alias("src"))
        flags = part if flags is None else flags.unionByName(part)
    seen = flags.groupBy("cod_cliente").agg(
        *[F.max(F.col("src") == f).alias(f) for f in ["has_demo", "has_prod", "has_bal", "has_card"]])
    out = quote_points(spark, data_dir).join(seen, "cod_cliente", "left")
    cols = ["has_demo", "has_prod", "has_bal", "has_card"]
    out = out.select(*Q.QUOTE_KEY, *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in cols])
    return out.withColumn("has_none", ~(F.col("has_demo") | F.col("has_prod") | F.col("has_bal") | F.col("has_card")))


def quote_twin_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that appear under more than one request code with identical client, month and
    request values (nulls equal), and whether their acceptance labels disagree.

    One row per such request: ``(cod_cliente, mes_cotizacion, garantia, importe, plazo,
    tea_minima, n_codes, n_rows, labels_disagree)``. Exact repeats of a row share a code and do
    not make a twin. A single grouped aggregation; codes are counted, never paired.
    """
    q = typed_quotes(spark, data_dir)
    g = q.groupBy(*Q.QUOTE_KEY, *Q.REQUEST_VALUES).agg(
        F.count_distinct("cod_solicitud").alias("n_codes"), F.count(F.lit(1)).alias("n_rows"),
        (F.min("flg_desembolso") != F.max("flg_desembolso")).alias("labels_disagree"))
    return g.where(F.col("n_codes") > 1).select(
        *Q.QUOTE_KEY, *Q.REQUEST_VALUES[:2], F.col("plazo").cast("bigint"), "tea_minima",
        F.col("n_codes").cast("bigint"), F.col("n_rows").cast("bigint"),
        F.coalesce(F.col("labels_disagree"), F.lit(False)).alias("labels_disagree"))


# ---------------------------------------------------------------- point-in-time features

def demographics_asof_drop_future(spark: SparkSession, data_dir: str) -> DataFrame:
    feat = H.AsOf(typed_demographics(spark, data_dir), "mes_cotizacion", DEMOGRAPHIC_CODES,
                  name="demo", drop_future=True)
    return H.point_in_time(quote_points(spark, data_dir), KEY, "mes_cotizacion", [feat])


def products_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    prods = dated_history(spark, data_dir, "products").select(
        "cod_cliente", "mes_data", *[F.col(c).cast("double").alias(c) for c in PRODUCT_BANDS])
    feat = H.AsOf(prods, "mes_data", PRODUCT_BANDS, name="prod", match_col="snap_month")
    return H.point_in_time(quote_points(spark, data_dir), KEY, "mes_cotizacion", [feat])


def balance_history_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    bal = dated_history(spark, data_dir, "balances")
    feat = H.RunningStats(bal, "mes_data", BALANCE_BANDS, name="bal")
    return H.point_in_time(quote_points(spark, data_dir), KEY, "mes_cotizacion", [feat])


def card_history_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    card = dated_history(spark, data_dir, "card_spend")
    feat = H.RunningStats(card, "mes_data", ["rng_importe"], name="card", count_name="n_hist")
    return H.point_in_time(quote_points(spark, data_dir), KEY, "mes_cotizacion", [feat])


def history_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = [(dated_history(spark, data_dir, t), "mes_data", cols) for t, cols in HISTORY_CATEGORIES]
    return H.history_category_counts(quote_points(spark, data_dir), KEY, "mes_cotizacion", sources)


def card_spend_trailing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    card = dated_history(spark, data_dir, "card_spend")
    return H.trailing_monthly_series(card, KEY, "mes_cotizacion", "mes_data", "rng_importe", months=12)


def quote_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: one row per (client, quote month) with every point-in-time client feature.

    Columns: the deduplicated quote (request values, label, lote), the number of requests
    that month, the number of quote months so far, the latest profile and product snapshot
    at or before the month, mean/max/min of balance bands and card spend over all history up
    to the month, a map of counts so far for each of bank, credit status, currency and card
    type, and the twelve trailing monthly card-spend sums delivered for that quote month.

    All history features ride a single sweep keyed by client over pre-aggregated history.
    """
    tq = typed_quotes(spark, data_dir)
    spine = Q.quote_spine(tq).join(Q.request_counts(tq), Q.QUOTE_KEY, "left")
    card = dated_history(spark, data_dir, "card_spend")
    bal = dated_history(spark, data_dir, "balances")
    prods = dated_history(spark, data_dir, "products").select(
        "cod_cliente", "mes_data", *[F.col(c).cast("double").alias(c) for c in PRODUCT_BANDS])
    series = H.trailing_monthly_series(card, KEY, "mes_cotizacion", "mes_data", "rng_importe", months=12)
    features = [
        H.SpineRunningCount(out="num_sols"),
        H.AsOf(typed_demographics(spark, data_dir), "mes_cotizacion", DEMOGRAPHIC_CODES, name="demo"),
        H.AsOf(prods, "mes_data", PRODUCT_BANDS, name="prod", match_col="snap_month"),
        H.RunningStats(bal, "mes_data", BALANCE_BANDS, name="bal"),
        H.RunningStats(card, "mes_data", ["rng_importe"], name="card", count_name="n_card_hist"),
        *(H.RunningCounts({"balances": bal, "card_spend": card}[table], "mes_data", cols, name=f"{table}_counts")
          for table, cols in HISTORY_CATEGORIES),
        H.SameDateRow(series, "mes_cotizacion", [f"m{k:02d}" for k in range(1, 13)], name="series"),
    ]
    out = H.point_in_time(spine, KEY, "mes_cotizacion", features)
    return out.withColumn("plazo", F.col("plazo").cast("bigint"))


# ---------------------------------------------------------------- SQL statements of the same results

_PARSE = "strptime({c}, '%d/%m/%Y')::DATE"

QUOTE_SPINE_SQL = f"""
WITH q AS (SELECT cod_cliente, {_PARSE.format(c='mes_cotizacion')} AS mes_cotizacion, garantia, importe, plazo,
                  tea_minima, flg_desembolso, lote FROM quotes),
req AS (SELECT cod_cliente, mes_cotizacion, garantia, importe, plazo, tea_minima,
               max(flg_desembolso) AS flg_desembolso, max(lote) AS lote
        FROM q GROUP BY cod_cliente, mes_cotizacion, garantia, importe, plazo, tea_minima),
r AS (SELECT *, row_number() OVER (PARTITION BY cod_cliente, mes_cotizacion
             ORDER BY garantia ASC NULLS LAST, importe ASC NULLS LAST, plazo ASC NULLS LAST,
                      tea_minima ASC NULLS LAST) AS rn FROM req)
SELECT cod_cliente, mes_cotizacion, garantia, importe, CAST(plazo AS BIGINT) AS plazo, tea_minima, flg_desembolso, lote
FROM r WHERE rn = 1
"""

QUOTE_TWIN_REQUESTS_SQL = f"""
WITH q AS (SELECT *, {_PARSE.format(c='mes_cotizacion')} AS m FROM quotes)
SELECT cod_cliente, m AS mes_cotizacion, garantia, importe, CAST(plazo AS BIGINT) AS plazo, tea_minima,
       count(DISTINCT cod_solicitud) AS n_codes, count(*) AS n_rows,
       coalesce(min(flg_desembolso) <> max(flg_desembolso), false) AS labels_disagree
FROM q GROUP BY cod_cliente, m, garantia, importe, plazo, tea_minima
HAVING count(DISTINCT cod_solicitud) > 1
"""

REQUEST_COUNT_MONTH_SQL = f"""
SELECT cod_cliente, {_PARSE.format(c='mes_cotizacion')} AS mes_cotizacion, count(*) AS n_requests
FROM quotes GROUP BY 1, 2
"""

CUMULATIVE_QUOTE_MONTHS_SQL = f"""
WITH p AS (SELECT DISTINCT cod_cliente, {_PARSE.format(c='mes_cotizacion')} AS mes_cotizacion FROM quotes)
SELECT a.cod_cliente, a.mes_cotizacion, count(*) AS num_sols
FROM p a JOIN p b ON a.cod_cliente = b.cod_cliente AND b.mes_cotizacion <= a.mes_cotizacion
GROUP BY 1, 2
"""

LATEST_QUOTE_PER_CLIENT_SQL = f"""
WITH q AS (SELECT *, {_PARSE.format(c='mes_cotizacion')} AS m FROM quotes),
r AS (SELECT *, row_number() OVER (PARTITION BY cod_cliente ORDER BY m DESC, garantia ASC NULLS LAST,
             importe ASC NULLS LAST, plazo ASC NULLS LAST, tea_minima ASC NULLS LAST,
             cod_solicitud ASC NULLS LAST) AS rn FROM q)
SELECT cod_cliente, m AS mes_cotizacion, cod_solicitud, garantia, importe, CAST(plazo AS BIGINT) AS plazo,
       tea_minima, flg_desembolso
FROM r WHERE rn = 1
"""

QUOTE_MONTH_ROLL_SQL = f"""
WITH q AS (SELECT cod_solicitud, {_PARSE.format(c='mes_cotizacion')} AS d FROM quotes),
r AS (SELECT cod_solicitud, CASE WHEN day(d) = 1 THEN d
                                 ELSE (date_trunc('month', d) + INTERVAL 1 MONTH)::DATE END AS month_start FROM q)
SELECT cod_solicitud, month_start, CAST(year(month_start) AS VARCHAR) AS year_txt,
       CAST(month(month_start) AS VARCHAR) AS month_txt FROM r
"""

MONTH_CALENDAR_SQL = f"""
WITH b AS (SELECT min({_PARSE.format(c='mes_cotizacion')}) AS lo, max({_PARSE.format(c='mes_cotizacion')}) AS hi FROM quotes),
m AS (SELECT unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH))::DATE AS month_start FROM b)
SELECT month_start,
       ['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'][month(month_start)]
       || '-' || CAST(year(month_start) AS VARCHAR) AS slug
FROM m
"""

WALK_FORWARD_SPLIT_SQL = f"""
WITH q AS (SELECT cod_solicitud, lote, {_PARSE.format(c='mes_cotizacion')} AS mes_cotizacion FROM quotes),
m AS (SELECT DISTINCT mes_cotizacion AS split_month FROM q WHERE lote = 'test')
SELECT m.split_month, q.cod_solicitud, q.mes_cotizacion, 'train' AS side
FROM m JOIN q ON q.lote = 'train' AND q.mes_cotizacion <= m.split_month
UNION ALL
SELECT m.split_month, q.cod_solicitud, q.mes_cotizacion, 'test' AS side
FROM m JOIN q ON q.lote = 'test' AND q.mes_cotizacion = m.split_month
"""

QUOTE_SNAPSHOT_COVERAGE_SQL = f"""
WITH s AS (SELECT DISTINCT cod_cliente, {_PARSE.format(c='mes_cotizacion')} AS mes_cotizacion FROM quotes),
f AS (SELECT s.*,
        cod_cliente IN (SELECT cod_cliente FROM demographics) AS has_demo,
        cod_cliente IN (SELECT cod_cliente FROM products) AS has_prod,
        cod_cliente IN (SELECT cod_cliente FROM balances) AS has_bal,
        cod_cliente IN (SELECT cod_cliente FROM card_spend) AS has_card FROM s)
SELECT *, NOT (has_demo OR has_prod OR has_bal OR has_card) AS has_none FROM f
"""

DEMOGRAPHICS_ASOF_DROP_FUTURE_SQL = f"""
WITH s AS (SELECT DISTINCT cod_cliente, {_PARSE.format(c='mes_cotizacion')} AS mes_cotizacion FROM quotes),
d AS (SELECT DISTINCT cod_cliente, {_PARSE.format(c='mes_cotizacion')} AS m,
             CAST(rng_ingreso AS VARCHAR) rng_ingreso, CAST(uso_bi_m0 AS VARCHAR) uso_bi_m0,
             CAST(uso_bi_m1 AS VARCHAR) uso_bi_m1, CAST(uso_bi_m2 AS VARCHAR) uso_bi_m2,
             CAST(uso_bm_m0 AS VARCHAR) uso_bm_m0, CAST(uso_bm_m1 AS VARCHAR) uso_bm_m1,
             CAST(uso_bm_m2 AS VARCHAR) uso_bm_m2 FROM demographics),
best AS (SELECT s.cod_cliente, s.mes_cotizacion, max(d.m) AS m FROM s JOIN d
         ON d.cod_cliente = s.cod_cliente AND d.m <= s.mes_cotizacion GROUP BY 1, 2)
SELECT s.cod_cliente, s.mes_cotizacion, d.rng_ingreso, d.uso_bi_m0, d.uso_bi_m1, d.uso_bi_m2,
       d.uso_bm_m0, d.uso_bm_m1, d.uso_bm_m2
FROM s LEFT JOIN best b ON b.cod_cliente = s.cod_cliente AND b.mes_cotizacion = s.mes_cotizacion
LEFT JOIN d ON d.cod_cliente = b.cod_cliente AND d.m = b.m
WHERE b.m IS NOT NULL OR s.cod_cliente NOT IN (SELECT cod_cliente FROM demographics)
"""

_BAL_AGGS = ",\n       ".join(
    f"coalesce(avg(h.{b}), 0) AS {b}_mean, coalesce(max(h.{b}), 0) AS {b}_max, coalesce(min(h.{b}), 0) AS {b}_min"
    for b in BALANCE_BANDS)

BALANCE_HISTORY_NUMERIC_SQL = f"""
WITH s AS (SELECT DISTINCT cod_cliente, {_PARSE.format(c='mes_cotizacion')} AS mes_cotizacion FROM quotes),
h AS (SELECT cod_cliente, {_PARSE.format(c='mes_data')} AS mes_data, {', '.join(BALANCE_BANDS)} FROM balances)
SELECT s.cod_cliente, s.mes_cotizacion,
       {_BAL_AGGS}
FROM s LEFT JOIN h ON h.cod_cliente = s.cod_cliente AND h.mes_data <= s.mes_cotizacion
GROUP BY 1, 2
"""

CARD_HISTORY_NUMERIC_SQL = f"""
WITH s AS (SELECT DISTINCT cod_cliente, {_PARSE.format(c='mes_cotizacion')} AS mes_cotizacion FROM quotes),
h AS (SELECT cod_cliente, {_PARSE.format(c='mes_data')} AS mes_data, rng_importe FROM card_spend
      WHERE mes_data IS NOT NULL)
SELECT s.cod_cliente, s.mes_cotizacion, count(h.mes_data) AS n_hist,
       coalesce(avg(h.rng_importe), 0) AS rng_importe_mean, coalesce(max(h.rng_importe), 0) AS rng_importe_max,
       coalesce(min(h.rng_importe), 0) AS rng_importe_min
FROM s LEFT JOIN h ON h.cod_cliente = s.cod_cliente AND h.mes_data <= s.mes_cotizacion
GROUP BY 1, 2
"""

HISTORY_CATEGORY_COUNTS_SQL = f"""
WITH s AS (SELECT DISTINCT cod_cliente, {_PARSE.format(c='mes_cotizacion')} AS mes_cotizacion FROM quotes),
h AS (
  SELECT cod_cliente, {_PARSE.format(c='mes_data')} AS d, 'cod_entidad' AS col_name, cod_entidad AS value FROM balances
  UNION ALL SELECT cod_cliente, {_PARSE.format(c='mes_data')}, 'st_credito', st_credito FROM balances
  UNION ALL SELECT cod_cliente, {_PARSE.format(c='mes_data')}, 'cd_divisa', cd_divisa FROM card_spend
  UNION ALL SELECT cod_cliente, {_PARSE.format(c='mes_data')}, 'tp_tarjeta', tp_tarjeta FROM card_spend)
SELECT s.cod_cliente, s.mes_cotizacion, h.col_name, h.value, count(*) AS cnt
FROM s JOIN h ON h.cod_cliente = s.cod_cliente AND h.d <= s.mes_cotizacion
WHERE h.value IS NOT NULL AND h.d IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

_SERIES = ",\n       ".join(
    f"coalesce(sum(CASE WHEN lag = {12 - k} THEN rng_importe END), 0) AS m{k:02d}" for k in range(1, 13))

CARD_SPEND_TRAILING_SERIES_SQL = f"""
WITH c AS (SELECT cod_cliente, {_PARSE.format(c='mes_cotizacion')} AS mes_cotizacion,
                  (year({_PARSE.format(c='mes_cotizacion')}) * 12 + month({_PARSE.format(c='mes_cotizacion')}))
                - (year({_PARSE.format(c='mes_data')}) * 12 + month({_PARSE.format(c='mes_data')})) AS lag,
                  rng_importe FROM card_spend)
SELECT cod_cliente, mes_cotizacion,
       {_SERIES}
FROM c GROUP BY 1, 2
"""

_PROD_COLS = ", ".join(PRODUCT_BANDS)

PRODUCTS_ASOF_SNAP_MONTH_SQL = f"""
WITH s AS (SELECT DISTINCT cod_cliente, {_PARSE.format(c='mes_cotizacion')} AS mes_cotizacion FROM quotes),
p AS (SELECT cod_cliente, {_PARSE.format(c='mes_data')} AS d FROM products),
b AS (SELECT s.cod_cliente, s.mes_cotizacion, max(p.d) AS snap_month FROM s LEFT JOIN p
      ON p.cod_cliente = s.cod_cliente AND p.d <= s.mes_cotizacion GROUP BY 1, 2)
SELECT cod_cliente, mes_cotizacion, snap_month FROM b
"""
