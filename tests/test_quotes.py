import datetime as dt

import pytest

from featurelab.functions.dates import parse_day_first, roll_to_month_start
from featurelab.operators import quotes as Q

D = dt.date
SCHEMA = ("cod_solicitud string, cod_cliente string, mes_cotizacion string, garantia string, importe double, "
          "plazo long, tea_minima double, flg_desembolso int, lote string")


def test_day_first_parsing_with_and_without_padding(spark):
    df = spark.createDataFrame([("01/03/2019",), ("1/3/2019",), (None,)], "m string")
    assert [r[0] for r in df.select(parse_day_first("m")).collect()] == [D(2019, 3, 1), D(2019, 3, 1), None]


def test_unparseable_month_fails(spark):
    df = spark.createDataFrame([("2019-03-01",)], "m string")
    with pytest.raises(Exception):
        df.select(parse_day_first("m")).collect()


def test_month_roll(spark):
    df = spark.createDataFrame([(D(2019, 3, 1),), (D(2019, 3, 2),), (D(2019, 12, 31),)], "d date")
    assert [r[0] for r in df.select(roll_to_month_start("d")).collect()] == [D(2019, 3, 1), D(2019, 4, 1), D(2020, 1, 1)]


def test_spine_merges_identical_requests_and_orders_nulls_last(spark):
    rows = [
        ("s1", "A", "1/3/2019", "sin garantia", 100.0, 12, 0.2, 0, "train"),
        ("s2", "A", "01/03/2019", "sin garantia", 100.0, 12, 0.2, 1, "train"),   # twin: accepted
        ("s3", "A", "1/3/2019", None, 50.0, 6, 0.1, 0, "train"),                 # null guarantee sorts last
        ("s4", "B", "1/3/2019", "X", 10.0, 6, None, None, "test"),
        ("s5", "B", "1/3/2019", "X", 10.0, 6, 0.5, None, "test"),                # null rate sorts last
    ]
    q = Q.type_quotes(spark.createDataFrame(rows, SCHEMA))
    got = {r["cod_cliente"]: r for r in Q.quote_spine(q).collect()}
    assert got["A"]["garantia"] == "sin garantia" and got["A"]["flg_desembolso"] == 1
    assert got["B"]["tea_minima"] == 0.5 and got["B"]["flg_desembolso"] is None


def test_latest_quote_per_client(spark):
    rows = [("s1", "A", "1/1/2019", "b", 1.0, 1, 0.1, 0, "train"), ("s2", "A", "1/2/2019", "b", 5.0, 1, 0.1, 1, "train"),
            ("s3", "A", "1/2/2019", "a", 9.0, 1, 0.1, 0, "train")]
    r = Q.latest_quote_per_client(Q.type_quotes(spark.createDataFrame(rows, SCHEMA))).first()
    assert (r["mes_cotizacion"], r["cod_solicitud"]) == (D(2019, 2, 1), "s3")


def test_walk_forward_split(spark):
    rows = [("t1", "A", "1/1/2019", "a", 1.0, 1, 0.1, 0, "train"), ("t2", "A", "1/3/2019", "a", 1.0, 1, 0.1, 0, "train"),
            ("x1", "B", "1/2/2019", "a", 1.0, 1, 0.1, None, "test")]
    q = Q.type_quotes(spark.createDataFrame(rows, SCHEMA))
    out = Q.walk_forward_split(q, [D(2019, 2, 1)], ["cod_solicitud"]).collect()
    assert sorted((r["cod_solicitud"], r["side"]) for r in out) == [("t1", "train"), ("x1", "test")]
