"""Published outputs: overwrite on rerun, failure publishes nothing, run-date naming, encodings."""

import datetime as dt
import os

import numpy as np
import pytest

from featurelab.plans import cases, geo, loan, rates

QUOTE_SCHEMA = ("cod_solicitud string, cod_cliente string, mes_cotizacion string, garantia string, importe double, "
                "plazo long, tea_minima double, flg_desembolso int, lote string")


def _write_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_quote_ingest_reruns_replace_and_bad_month_fails(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    rows = [("s1", "A", "1/3/2019", " Hipotecaria ", 10.0, 6, None, None, "test"),
            ("s1", "A", "1/3/2019", " Hipotecaria ", 10.0, 6, None, None, "test")]
    _write_table(spark, data, "quotes", rows, QUOTE_SCHEMA)
    first = loan.quote_ingest(spark, data, out).collect()
    second = loan.quote_ingest(spark, data, out).collect()
    assert len(first) == len(second) == 2
    assert second[0]["garantia"] == " Hipotecaria " and second[0]["mes_cotizacion"] == dt.date(2019, 3, 1)
    _write_table(spark, data, "quotes", rows + [("s2", "B", "2019-03-01", "x", 1.0, 1, None, 0, "train")], QUOTE_SCHEMA)
    bad_out = str(tmp_path / "bad")
    with pytest.raises(Exception):
        loan.quote_ingest(spark, data, bad_out)
    published = os.path.join(bad_out, "quotes_typed")
    assert not os.path.exists(os.path.join(published, "_SUCCESS"))
    with pytest.raises(Exception):
        loan.quote_ingest(spark, data, out)
    assert spark.read.parquet(os.path.join(out, "quotes_typed")).count() == 2


def test_case_cleaning_report_and_overwrite(spark, small_dir, tmp_path):
    out = str(tmp_path / "clean")
    a = cases.aml_case_cleaning(spark, small_dir, out).count()
    b = cases.aml_case_cleaning(spark, small_dir, out).count()
    report = spark.read.json(os.path.join(out, "aml_cases_clean_report")).first()
    assert a == b == report["n_clean"]
    assert report["n_raw"] == report["n_null_id"] + report["n_repeats"] + report["n_clean"]


def test_exchange_rates_csv_named_by_run_date(spark, small_dir, tmp_path):
    out = str(tmp_path / "rates")
    day = dt.date(2026, 5, 4)
    first = rates.exchange_rate_extraction(spark, small_dir, out, day).count()
    second = rates.exchange_rate_extraction(spark, small_dir, out, day).count()
    assert first == second > 0
    assert os.listdir(out) == ["exchange_rates_20260504"]
    header = [f for f in os.listdir(os.path.join(out, "exchange_rates_20260504")) if f.endswith(".csv")]
    with open(os.path.join(out, "exchange_rates_20260504", header[0])) as fh:
        assert fh.readline().strip() == "par,date,rate,month"


def test_street_view_url_encoding(spark, tmp_path):
    data = str(tmp_path / "data")
    _write_table(spark, data, "addresses", [(1, "C1", "Av. Ñaña 12, Lima*_-", 0.0, 0.0), (2, "C2", None, None, None)],
                 "address_id long, cod_cliente string, direccion string, lat double, lon double")
    rows = geo.street_view_manifest(spark, data).collect()
    assert len(rows) == 1 and rows[0]["file_name"] == "1.jpg"
    assert rows[0]["url"].endswith("location=Av.+%C3%91a%C3%B1a+12%2C+Lima*_-")
