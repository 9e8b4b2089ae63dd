"""Each job with a SQL statement of its result is compared with DuckDB on the smallest tables."""

import pytest

from featurelab.plans import cases, geo, loan, rates
from helpers import assert_same_rows

PAIRS = [
    (loan.quote_spine, loan.QUOTE_SPINE_SQL),
    (loan.request_count_month, loan.REQUEST_COUNT_MONTH_SQL),
    (loan.quote_twin_requests, loan.QUOTE_TWIN_REQUESTS_SQL),
    (loan.cumulative_quote_months, loan.CUMULATIVE_QUOTE_MONTHS_SQL),
    (loan.latest_quote_per_client, loan.LATEST_QUOTE_PER_CLIENT_SQL),
    (loan.quote_month_roll, loan.QUOTE_MONTH_ROLL_SQL),
    (loan.month_calendar, loan.MONTH_CALENDAR_SQL),
    (loan.walk_forward_split, loan.WALK_FORWARD_SPLIT_SQL),
    (loan.quote_snapshot_coverage, loan.QUOTE_SNAPSHOT_COVERAGE_SQL),
    (loan.demographics_asof_drop_future, loan.DEMOGRAPHICS_ASOF_DROP_FUTURE_SQL),
    (loan.balance_history_numeric, loan.BALANCE_HISTORY_NUMERIC_SQL),
    (loan.card_history_numeric, loan.CARD_HISTORY_NUMERIC_SQL),
    (loan.history_category_counts, loan.HISTORY_CATEGORY_COUNTS_SQL),
    (loan.card_spend_trailing_series, loan.CARD_SPEND_TRAILING_SERIES_SQL),
    (cases.aml_case_cleaning, cases.AML_CASE_CLEANING_SQL),
    (cases.rare_activity_collapse, cases.RARE_ACTIVITY_COLLAPSE_SQL),
    (cases.high_cardinality_drop, cases.HIGH_CARDINALITY_DROP_SQL),
    (cases.categorical_impute, cases.CATEGORICAL_IMPUTE_SQL),
    (cases.median_impute, cases.MEDIAN_IMPUTE_SQL),
    (cases.impute_and_scale, cases.IMPUTE_AND_SCALE_SQL),
    (cases.label_encode, cases.LABEL_ENCODE_SQL),
    (cases.frequency_index, cases.FREQUENCY_INDEX_SQL),
    (cases.value_counts, cases.VALUE_COUNTS_SQL),
    (cases.key_uniqueness, cases.KEY_UNIQUENESS_SQL),
    (cases.numeric_summary, cases.NUMERIC_SUMMARY_SQL),
    (cases.histogram, cases.HISTOGRAM_SQL),
    (cases.null_ratio_selection, cases.NULL_RATIO_SELECTION_SQL),
    (cases.correlation_matrix, cases.CORRELATION_MATRIX_SQL),
    (rates.rate_page_manifest, rates.RATE_PAGE_MANIFEST_SQL),
    (geo.mercator_projection, geo.MERCATOR_PROJECTION_SQL),
    (geo.map_tile_grid, geo.MAP_TILE_GRID_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, small_dir, duck, job, sql):
    assert_same_rows(job(spark, small_dir).toPandas(), duck.sql(sql).df())


def test_products_asof_snap_month(spark, small_dir, duck):
    got = loan.products_asof(spark, small_dir).select("cod_cliente", "mes_cotizacion", "snap_month").toPandas()
    assert_same_rows(got, duck.sql(loan.PRODUCTS_ASOF_SNAP_MONTH_SQL).df())


def test_chi2_statistics(spark, small_dir, duck):
    got = cases.chi2_independence(spark, small_dir).drop("p").toPandas()
    assert_same_rows(got, duck.sql(cases.CHI2_INDEPENDENCE_STAT_SQL).df())


def test_welch_statistics(spark, small_dir, duck):
    got = cases.welch_ttest(spark, small_dir).drop("p").toPandas()
    assert_same_rows(got, duck.sql(cases.WELCH_TTEST_SQL).df())


@pytest.fixture(scope="module")
def odd_duck(data_root):
    import glob
    import os

    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(data_root, "odd", "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql_on_dirty_tables(spark, data_root, odd_duck, job, sql):
    """The same statements on the small copy with nulls, repeated rows and repeated keys."""
    import os

    assert_same_rows(job(spark, os.path.join(data_root, "odd")).toPandas(), odd_duck.sql(sql).df())
