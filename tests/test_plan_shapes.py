"""Physical plans: filters and columns reach the scan, no row-at-a-time Python, no cartesian products."""

from featurelab.plans import cases, loan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small_dir):
    p = _plan(loan.quote_feature_table(spark, small_dir))
    assert "BatchEvalPython" not in p and "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_history_scan_prunes_columns(spark, small_dir):
    p = _plan(loan.balance_history_numeric(spark, small_dir))
    assert "ReadSchema: struct<cod_cliente:string,mes_data:string,rng_sdo_tc" in p
    assert "cod_entidad" not in p


def test_case_filters_are_pushed(spark, small_dir):
    p = _plan(cases.holdout_split(spark, small_dir))
    assert "PushedFilters: [IsNotNull(cust_intrl_id)]" in p
