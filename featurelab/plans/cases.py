"""Anti-laundering case jobs: cleaning, splits, profiling, encoders and statistical tests.

Every job reads the whole ``aml_cases`` table (or the product and quote tables for the
profiles that need them) from a data folder. ``*_SQL`` constants state the same results in
plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from featurelab.operators import cleaning as C
from featurelab.operators import profile as P
from featurelab.operators import preprocess as PP
from featurelab.operators import selection as S
from featurelab.operators import splits as SP
from featurelab.operators import statistics as ST
from featurelab.operators.moments import correlation_pairs_wide
from featurelab.operators.ordered import approx_medians, exact_medians, non_null_counts, values_at_ranks
from featurelab.plans.loan import PRODUCT_BANDS
from featurelab.session import output_dir
from featurelab.sources.tables import read_table

CATEGORICALS = ["cd_act_giro", "cd_suc_alta_cte", "ctzshp_cntry1_cd", "ctzshp_cntry2_cd", "res_cntry_cd", "cd_ocupacion"]
ENCODED = ["cd_act_giro", "ctzshp_cntry1_cd", "ctzshp_cntry2_cd", "res_cntry_cd", "cd_ocupacion"]
NUMERICS = ["edad", "mto_efectivo", "mto_total_in", "mto_total_out", "nro_trx_in", "nro_trx_out"]
AMOUNTS = ["mto_efectivo", "mto_total_in", "mto_total_out", "nro_trx_in", "nro_trx_out"]


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aml_cases")


def cleaned_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_cases(cases(spark, data_dir))


# ---------------------------------------------------------------- cleaning and splits

def aml_case_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the cases and publish the training table plus a one-row report of removed rows
    under ``out_dir`` (by default the session's output folder for this job).

    The report counts rows without id and rows merged as repeats; the table is written with
    overwrite, so a rerun replaces it.
    """
    raw = cases(spark, data_dir)
    out_dir = out_dir or output_dir(spark, "aml_case_cleaning")
    path = f"{out_dir.rstrip('/')}/aml_cases_clean"
    C.clean_cases(raw).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    stats = raw.agg(F.count(F.lit(1)).alias("n_raw"), F.count_if(F.col("cust_intrl_id").isNull()).alias("n_null_id"))
    report = stats.select("n_raw", "n_null_id", F.lit(written.count()).alias("n_clean")).withColumn(
        "n_repeats", F.col("n_raw") - F.col("n_null_id") - F.col("n_clean"))
    report.write.mode("overwrite").json(f"{out_dir.rstrip('/')}/aml_cases_clean_report")
    return written


def rare_activity_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rare_category_map(cases(spark, data_dir), "cd_act_giro", 1000, "Otros").select(
        "cd_act_giro", F.col("cnt").cast("bigint"), "mapped_to")


def high_cardinality_drop(spark: SparkSession, data_dir: str, max_distinct: int = 2000) -> DataFrame:
    d = P.distinct_counts(cases(spark, data_dir), CATEGORICALS)
    return d.withColumn("dropped", F.col("n_distinct") > max_distinct)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cases(spark, data_dir).where(F.col("cust_intrl_id").isNotNull())
    return SP.holdout_split(df, 0.2, 42, exclude=("flg_lavado",)).select("cust_intrl_id", "flg_lavado", "side")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cases(spark, data_dir).where(F.col("cust_intrl_id").isNotNull()).distinct()
    return SP.stratified_folds(df, "flg_lavado", 5, 42).select("cust_intrl_id", "flg_lavado", "fold")


# ---------------------------------------------------------------- imputation and encoding

def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["edad", "mto_efectivo", "mto_total_out"]
    df = cases(spark, data_dir)
    meds = exact_medians(df, cols)
    return df.select("cust_intrl_id", *[F.coalesce(F.col(c).cast("double"), F.lit(meds[c])).alias(c) for c in cols])


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["edad", "mto_efectivo", "mto_total_out"]
    df = cases(spark, data_dir)
    meds = approx_medians(df, cols, accuracy=10_000)
    return df.select("cust_intrl_id", *[F.coalesce(F.col(c).cast("double"), F.lit(meds[c])).alias(c) for c in cols])


def categorical_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.fill_constant(cases(spark, data_dir), ENCODED, "Missing")
    return df.select("cust_intrl_id", *ENCODED)


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cases(spark, data_dir)
    imp = PP.MedianImputer(AMOUNTS).fit(df).transform(df)
    out = PP.Standardizer(AMOUNTS, ddof=0).fit(imp).transform(imp)
    return out.select("cust_intrl_id", *[F.col(c).cast("double") for c in AMOUNTS])


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.label_encoding(cases(spark, data_dir), CATEGORICALS, "NaN")


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.frequency_index(cases(spark, data_dir), ENCODED).select(
        "col_name", "value", F.col("cnt").cast("bigint"), "code")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cases(spark, data_dir).select("cust_intrl_id", "res_cntry_cd")
    return PP.one_hot_column(df, "res_cntry_cd", "onehot").select("cust_intrl_id", "res_cntry_cd", "onehot")


def quantile_bins(spark: SparkSession, data_dir: str, col: str = "mto_total_in", buckets: int = 4) -> DataFrame:
    """Equal-frequency buckets: cut points are the values at ranks ceil(j*N/buckets)
    (1-based), equal cut points merge, and bucket = number of cut points <= x."""
    import math

    df = cases(spark, data_dir)
    n = non_null_counts(df, [col])[col]
    ranks = [math.ceil(j * n / buckets) - 1 for j in range(1, buckets)]
    at = values_at_ranks(df, {col: ranks}, {col: n})
    cuts = sorted({at[(col, r)] for r in ranks if (col, r) in at})
    x = F.col(col).cast("double")
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + (x >= F.lit(c)).cast("int")
    return df.select("cust_intrl_id", x.alias(col), F.when(x.isNotNull(), bucket).cast("int").alias("bucket"))


# ---------------------------------------------------------------- profiles

def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    checks = [("quotes", ["cod_solicitud", "cod_cliente"]), ("aml_cases", ["cust_intrl_id"]),
              ("card_spend", ["id_tarjeta"]), ("demographics", ["cod_cliente"])]
    out = None
    for t, cols in checks:
        part = P.key_uniqueness(read_table(spark, data_dir, t), t, cols)
        out = part if out is None else out.unionByName(part)
    return out


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for t in ["quotes", "card_spend", "aml_cases"]:
        part = P.null_profile(read_table(spark, data_dir, t), t)
        out = part if out is None else out.unionByName(part)
    return out


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for t in ["aml_cases", "card_spend"]:
        df = read_table(spark, data_dir, t)
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        part = P.approx_distinct(df, t, cols, rsd=0.01)
        out = part if out is None else out.unionByName(part)
    return out


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.numeric_summary(cases(spark, data_dir), NUMERICS)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.histogram(cases(spark, data_dir), NUMERICS, 10)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(cases(spark, data_dir), CATEGORICALS).select(
        "col_name", "value", F.col("cnt").cast("bigint"), "rnk")


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_roles(spark, cases(spark, data_dir).schema, ["cust_intrl_id"], ["flg_lavado"])


# ---------------------------------------------------------------- tests and selection on cases

def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.welch_ttest(cases(spark, data_dir), NUMERICS, "flg_lavado")


def shapiro_wilk_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.shapiro_wilk(cases(spark, data_dir), NUMERICS)


def ttest_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.ttest_selection(cases(spark, data_dir), NUMERICS, "flg_lavado", 0.05)


def chi2_code_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.chi2_code_scores(cases(spark, data_dir), CATEGORICALS, "flg_lavado")


def chi2_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.chi2_independence(cases(spark, data_dir), CATEGORICALS, "flg_lavado")


def chi2_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.chi2_selection(cases(spark, data_dir), CATEGORICALS, "flg_lavado", 0.05)


# ---------------------------------------------------------------- product band selection

def null_ratio_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.null_ratio_selection(read_table(spark, data_dir, "products"), PRODUCT_BANDS, 0.40)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_pairs_wide(read_table(spark, data_dir, "products"), PRODUCT_BANDS)


def correlation_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.correlation_pruning(read_table(spark, data_dir, "products"), PRODUCT_BANDS, 0.9)


# ---------------------------------------------------------------- SQL statements of the same results

_CAT_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS col_name, {c} AS value, flg_lavado AS y FROM aml_cases" for c in CATEGORICALS)
_ENC_UNION = "\n  UNION ALL ".join(f"SELECT '{c}' AS col_name, {c} AS value FROM aml_cases" for c in ENCODED)

AML_CASE_CLEANING_SQL = """
WITH a AS (SELECT DISTINCT cust_intrl_id, CASE WHEN edad >= 0 AND edad < 100 THEN edad END AS edad, cd_act_giro,
             cd_suc_alta_cte, ctzshp_cntry1_cd, ctzshp_cntry2_cd, res_cntry_cd, cd_ocupacion, fec_alta, mto_efectivo,
             mto_total_in, mto_total_out, nro_trx_in, nro_trx_out, flg_pep, flg_no_residente, flg_lavado
           FROM aml_cases WHERE cust_intrl_id IS NOT NULL),
c AS (SELECT cd_act_giro, count(*) AS n FROM a WHERE cd_act_giro IS NOT NULL GROUP BY 1)
SELECT a.cust_intrl_id, a.edad,
       coalesce(CASE WHEN a.cd_act_giro IS NULL THEN NULL WHEN c.n >= 1000 THEN a.cd_act_giro ELSE 'Otros' END, 'Missing') AS cd_act_giro,
       coalesce(a.ctzshp_cntry1_cd, 'Missing') AS ctzshp_cntry1_cd, coalesce(a.ctzshp_cntry2_cd, 'Missing') AS ctzshp_cntry2_cd,
       coalesce(a.res_cntry_cd, 'Missing') AS res_cntry_cd, coalesce(a.cd_ocupacion, 'Missing') AS cd_ocupacion,
       a.fec_alta, a.mto_efectivo, a.mto_total_in, a.mto_total_out, a.nro_trx_in, a.nro_trx_out, a.flg_pep,
       a.flg_no_residente, a.flg_lavado
FROM a LEFT JOIN c ON a.cd_act_giro = c.cd_act_giro
"""

RARE_ACTIVITY_COLLAPSE_SQL = """
SELECT cd_act_giro, count(*) AS cnt, CASE WHEN count(*) >= 1000 THEN cd_act_giro ELSE 'Otros' END AS mapped_to
FROM aml_cases WHERE cd_act_giro IS NOT NULL GROUP BY cd_act_giro
"""

HIGH_CARDINALITY_DROP_SQL = f"""
WITH l AS ({_CAT_UNION})
SELECT col_name, count(DISTINCT value) AS n_distinct, count(DISTINCT value) > 2000 AS dropped FROM l GROUP BY col_name
"""

CATEGORICAL_IMPUTE_SQL = """
SELECT cust_intrl_id, coalesce(cd_act_giro, 'Missing') AS cd_act_giro,
       coalesce(ctzshp_cntry1_cd, 'Missing') AS ctzshp_cntry1_cd, coalesce(ctzshp_cntry2_cd, 'Missing') AS ctzshp_cntry2_cd,
       coalesce(res_cntry_cd, 'Missing') AS res_cntry_cd, coalesce(cd_ocupacion, 'Missing') AS cd_ocupacion
FROM aml_cases
"""

MEDIAN_IMPUTE_SQL = """
WITH m AS (SELECT median(edad) AS e, median(mto_efectivo) AS me, median(mto_total_out) AS mo FROM aml_cases)
SELECT cust_intrl_id, coalesce(CAST(edad AS DOUBLE), m.e) AS edad, coalesce(mto_efectivo, m.me) AS mto_efectivo,
       coalesce(mto_total_out, m.mo) AS mto_total_out
FROM aml_cases, m
"""

IMPUTE_AND_SCALE_SQL = "WITH m AS (SELECT " + ", ".join(f"median({c}) AS md_{c}" for c in AMOUNTS) + """ FROM aml_cases),
i AS (SELECT cust_intrl_id, """ + ", ".join(f"coalesce(CAST({c} AS DOUBLE), m.md_{c}) AS {c}" for c in AMOUNTS) + """ FROM aml_cases, m),
s AS (SELECT """ + ", ".join(f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in AMOUNTS) + """ FROM i)
SELECT cust_intrl_id, """ + ", ".join(
    f"CASE WHEN sd_{c} > 0 THEN ({c} - mu_{c}) / sd_{c} ELSE 0.0 END AS {c}" for c in AMOUNTS) + """
FROM i, s
"""

LABEL_ENCODE_SQL = "WITH l AS (" + "\n  UNION ".join(
    f"SELECT DISTINCT '{c}' AS col_name, coalesce({c}, 'NaN') AS value FROM aml_cases" for c in CATEGORICALS) + """)
SELECT col_name, value, CAST(row_number() OVER (PARTITION BY col_name ORDER BY value) - 1 AS INTEGER) AS code FROM l
"""

FREQUENCY_INDEX_SQL = f"""
WITH l AS ({_ENC_UNION}),
c AS (SELECT col_name, value, count(*) AS cnt FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT col_name, value, cnt,
       CAST(row_number() OVER (PARTITION BY col_name ORDER BY cnt DESC, value ASC) - 1 AS INTEGER) AS code FROM c
"""

VALUE_COUNTS_SQL = f"""
WITH l AS ({_CAT_UNION}),
c AS (SELECT col_name, value, count(*) AS cnt FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT col_name, value, cnt,
       CAST(row_number() OVER (PARTITION BY col_name ORDER BY cnt DESC, value ASC) AS INTEGER) AS rnk FROM c
"""

KEY_UNIQUENESS_SQL = """
SELECT 'quotes' AS table_name, 'cod_solicitud' AS col_name, count(*) AS n_rows,
       count(DISTINCT cod_solicitud) + max(CASE WHEN cod_solicitud IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM quotes
UNION ALL SELECT 'quotes', 'cod_cliente', count(*), count(DISTINCT cod_cliente) + max(CASE WHEN cod_cliente IS NULL THEN 1 ELSE 0 END) FROM quotes
UNION ALL SELECT 'aml_cases', 'cust_intrl_id', count(*), count(DISTINCT cust_intrl_id) + max(CASE WHEN cust_intrl_id IS NULL THEN 1 ELSE 0 END) FROM aml_cases
UNION ALL SELECT 'card_spend', 'id_tarjeta', count(*), count(DISTINCT id_tarjeta) + max(CASE WHEN id_tarjeta IS NULL THEN 1 ELSE 0 END) FROM card_spend
UNION ALL SELECT 'demographics', 'cod_cliente', count(*), count(DISTINCT cod_cliente) + max(CASE WHEN cod_cliente IS NULL THEN 1 ELSE 0 END) FROM demographics
"""
KEY_UNIQUENESS_SQL = f"SELECT *, n_distinct / n_rows AS ratio FROM ({KEY_UNIQUENESS_SQL})"

NUMERIC_SUMMARY_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS col_name, count({c}) AS n, avg({c}) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max,
       round(1.0 - count({c}) / count(*), 4) AS missing_share FROM aml_cases""" for c in NUMERICS)

HISTOGRAM_SQL = "WITH l AS (" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS col_name, CAST({c} AS DOUBLE) AS v FROM aml_cases WHERE {c} IS NOT NULL" for c in NUMERICS) + """),
r AS (SELECT col_name, min(v) AS mn, max(v) AS mx FROM l GROUP BY 1),
g AS (SELECT col_name, mn, mx, unnest(range(1, 11)) AS bin FROM r),
b AS (SELECT l.col_name, CASE WHEN r.mx = r.mn THEN 1 ELSE least(CAST(floor((v - r.mn) / (r.mx - r.mn) * 10) AS BIGINT) + 1, 10) END AS bin,
             count(*) AS cnt FROM l JOIN r USING (col_name) GROUP BY 1, 2)
SELECT g.col_name, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN mx = mn THEN mn ELSE mn + (g.bin - 1) * (mx - mn) / 10 END AS lo,
       CASE WHEN mx = mn THEN mn WHEN g.bin = 10 THEN mx ELSE mn + g.bin * (mx - mn) / 10 END AS hi,
       coalesce(b.cnt, 0) AS cnt
FROM g LEFT JOIN b ON b.col_name = g.col_name AND b.bin = g.bin
"""

WELCH_TTEST_SQL = "WITH s AS (SELECT " + ", ".join(
    f"count(CASE WHEN flg_lavado = 0 THEN {c} END) AS n0_{c}, count(CASE WHEN flg_lavado = 1 THEN {c} END) AS n1_{c}, "
    f"avg(CASE WHEN flg_lavado = 0 THEN {c} END) AS m0_{c}, avg(CASE WHEN flg_lavado = 1 THEN {c} END) AS m1_{c}, "
    f"var_samp(CASE WHEN flg_lavado = 0 THEN {c} END) AS v0_{c}, var_samp(CASE WHEN flg_lavado = 1 THEN {c} END) AS v1_{c}"
    for c in NUMERICS) + " FROM aml_cases)\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS col_name, n0_{c} AS n0, n1_{c} AS n1,
       CASE WHEN n0_{c} >= 2 AND n1_{c} >= 2 AND NOT (v0_{c} = 0 AND v1_{c} = 0)
            THEN (m0_{c} - m1_{c}) / sqrt(v0_{c} / n0_{c} + v1_{c} / n1_{c}) END AS t,
       CASE WHEN n0_{c} >= 2 AND n1_{c} >= 2 AND NOT (v0_{c} = 0 AND v1_{c} = 0)
            THEN power(v0_{c} / n0_{c} + v1_{c} / n1_{c}, 2)
                 / (power(v0_{c} / n0_{c}, 2) / (n0_{c} - 1) + power(v1_{c} / n1_{c}, 2) / (n1_{c} - 1)) END AS dof
FROM s""" for c in NUMERICS)

CHI2_INDEPENDENCE_STAT_SQL = f"""
WITH l AS ({_CAT_UNION}),
o AS (SELECT col_name, value, y, count(*) AS o FROM l GROUP BY ALL),
rt AS (SELECT col_name, value, sum(o) AS rt FROM o GROUP BY ALL),
ct AS (SELECT col_name, y, sum(o) AS ct FROM o GROUP BY ALL),
n AS (SELECT col_name, sum(o) AS n FROM o GROUP BY ALL),
cells AS (SELECT rt.col_name, rt.value, ct.y, rt.rt, ct.ct, coalesce(o.o, 0) AS o FROM rt JOIN ct USING (col_name)
          LEFT JOIN o ON o.col_name = rt.col_name AND o.value IS NOT DISTINCT FROM rt.value AND o.y = ct.y)
SELECT c.col_name, (SELECT count(*) FROM rt WHERE rt.col_name = c.col_name) AS n_values,
       sum(power(o - rt * ct / n.n, 2) / (rt * ct / n.n)) AS stat,
       ((SELECT count(*) FROM rt WHERE rt.col_name = c.col_name) - 1) * ((SELECT count(*) FROM ct WHERE ct.col_name = c.col_name) - 1) AS dof
FROM cells c JOIN n USING (col_name) GROUP BY c.col_name
"""

NULL_RATIO_SELECTION_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS col_name, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) <= 0.40 AS kept FROM products" for c in PRODUCT_BANDS)

CORRELATION_MATRIX_SQL = "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n, "
    f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
    f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r FROM products"
    for a in PRODUCT_BANDS for b in PRODUCT_BANDS if a != b)
