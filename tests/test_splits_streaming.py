import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from featurelab.streaming import card_spend as CS
from featurelab.streaming import spine_upsert as SU


QUOTE_SCHEMA = ("cod_solicitud string, cod_cliente string, mes_cotizacion string, garantia string, importe double, "
                "plazo long, tea_minima double, flg_desembolso int, lote string")


def test_spine_merge_is_idempotent_and_order_free(spark):
    from featurelab.operators.quotes import quote_spine, type_quotes

    rows = [("s1", "A", "1/3/2019", "a", 10.0, 6, 0.1, 0, "train"), ("s2", "A", "1/3/2019", "a", 10.0, 6, 0.1, 1, "train"),
            ("s3", "A", "1/3/2019", None, 1.0, 6, 0.1, 0, "train"), ("s4", "B", "1/4/2019", "b", 5.0, 6, None, None, "test"),
            ("s5", "A", "1/4/2019", "z", 1.0, 1, 0.1, 0, "train")]
    q = spark.createDataFrame(rows, QUOTE_SCHEMA)
    table = tempfile.mkdtemp(prefix="spine-") + "/t"
    for b in [[0, 3], [2], [0, 3], [1, 4], [1]]:
        SU.merge_quote_batch(spark, q.where(F.col("cod_solicitud").isin([rows[i][0] for i in b])), table, buckets=4)
    got = sorted(tuple(r) for r in SU.read_spine(spark, table).collect())
    want = sorted(tuple(r) for r in quote_spine(type_quotes(q)).collect())
    assert got == want


def test_card_stream_counts_repeats_once_across_restarts(spark, tmp_path):
    ts = dt.datetime(2020, 1, 1)
    rows = [("A", "1/1/2020", "1/12/2019", "t1", "PEN", "C", 10.0, ts),
            ("A", "1/1/2020", "1/12/2019", "t1", "PEN", "C", 10.0, ts),      # repeat in the same file
            ("A", "1/1/2020", None, "t1", "PEN", "C", 99.0, ts),             # no data month: skipped
            ("A", "1/2/2020", "1/12/2019", "t1", None, "C", -2.0, ts + dt.timedelta(days=40))]
    late = [("A", "1/1/2020", "1/12/2019", "t1", "PEN", "C", 10.0, ts),      # re-sent months later
            ("B", "1/3/2020", "1/11/2019", "t9", "USD", "D", None, ts + dt.timedelta(days=90))]
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    spark.createDataFrame(rows, CS.CARD_SCHEMA).coalesce(1).write.parquet(src + "/0001")
    CS.start_monthly_totals(spark, src + "/*", table, ckpt).awaitTermination()
    spark.createDataFrame(late, CS.CARD_SCHEMA).coalesce(1).write.parquet(src + "/0002")
    CS.start_monthly_totals(spark, src + "/*", table, ckpt).awaitTermination()
    got = {(r["cod_cliente"], r["data_month"]): (r["n_rows"], r["total"]) for r in CS.read_totals(spark, table).collect()}
    assert got == {("A", dt.date(2019, 12, 1)): (2, 8.0), ("B", dt.date(2019, 11, 1)): (1, 0.0)}
    assert os.path.isdir(ckpt)


def test_a_batch_leaves_one_small_file_per_month(spark, tmp_path):
    month = F.concat(F.lit("1/"), (F.col("id") % 6 + 1).cast("string"), F.lit("/2020"))
    rows = spark.range(0, 600, 1, 4).select(F.col("id").cast("string").alias("cod_cliente"), month.alias("mes_data"))
    rows = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CS.CARD_SCHEMA])
    CS.fold_batch(spark, rows, str(tmp_path))
    assert [len(list(tmp_path.glob(f"{table}/*/*.parquet"))) for table in ("rows", "totals")] == [6, 6]
    assert CS.read_totals(spark, str(tmp_path)).count() == 600


def test_card_rows_are_told_apart_by_microseconds_and_not_by_time_zone(spark):
    row = "'A' cod_cliente, '01/03/2019' mes_cotizacion, '01/02/2019' mes_data, 't' id_tarjeta, 'PEN' cd_divisa, cast(null as string) tp_tarjeta, 1.5D rng_importe"
    times = "timestamp_micros(1550000000000001), timestamp_micros(1550000000000002), timestamp_micros(1550000000000002)"
    batch = spark.sql(f"select {row}, explode(array({times})) ts_carga")
    zone = spark.conf.get("spark.sql.session.timeZone")
    keys = {r["row_key"] for r in CS.keyed_rows(batch).collect()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Lima")
        again = {r["row_key"] for r in CS.keyed_rows(batch).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(keys) == 2 and keys == again
