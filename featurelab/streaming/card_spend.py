"""Monthly card-spend totals kept current from a stream of arriving card rows.

Rows arrive as Parquet files (in load order) and are folded in with Structured Streaming.
Each micro-batch, in ``foreachBatch``:

1. drops rows without a data month and keys every row by a SHA-256 of all its values, so
   fully repeated rows, in the same batch or months apart, count once;
2. anti-joins the batch against the stored row table, reading only the data-month
   partitions the batch touches, and appends the rows not seen before;
3. recomputes the totals of the touched months from the row table and overwrites just
   those month partitions of the totals table.

A replayed batch finds its rows already stored and rewrites the same totals, so a restart
from the stream checkpoint neither loses nor double-counts rows. Late rows simply touch an
older month; nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from featurelab.functions.dates import parse_day_first

CARD_SCHEMA = T.StructType([
    T.StructField("cod_cliente", T.StringType()), T.StructField("mes_cotizacion", T.StringType()),
    T.StructField("mes_data", T.StringType()), T.StructField("id_tarjeta", T.StringType()),
    T.StructField("cd_divisa", T.StringType()), T.StructField("tp_tarjeta", T.StringType()),
    T.StructField("rng_importe", T.DoubleType()), T.StructField("ts_carga", T.TimestampType()),
])
RAW_COLS = [f.name for f in CARD_SCHEMA.fields]
#: Rows of a month that one batch writes to one file, about.
FILE_ROWS = 2_000_000


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def keyed_rows(batch: DataFrame) -> DataFrame:
    """Distinct rows with a data month, their parsed month and a content key.

    The key holds the load time in microseconds since 1970, which no session time zone changes.
    """
    rows = batch.select(*RAW_COLS).where(F.col("mes_data").isNotNull())
    exact = [F.unix_micros(c).alias(c) if c == "ts_carga" else F.col(c) for c in RAW_COLS]
    key = F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256)
    return (rows.withColumn("row_key", key).dropDuplicates(["row_key"])
            .withColumn("data_month", parse_day_first("mes_data")))


def monthly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cod_cliente", "data_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("rng_importe"), F.lit(0.0)).alias("total"),
        F.max("ts_carga").alias("last_load"))


def fold_batch(spark: SparkSession, batch: DataFrame, table_dir: str) -> None:
    """Fold one batch of raw card rows into the stored row and totals tables."""
    rows_path, totals_path = f"{table_dir}/rows", f"{table_dir}/totals"
    rows = keyed_rows(batch).persist()
    months = [r[0] for r in rows.select("data_month").distinct().collect()]
    if not months:
        rows.unpersist()
        return
    if _exists(spark, rows_path):
        seen = spark.read.parquet(rows_path).where(F.col("data_month").isin(months)).select("data_month", "row_key")
        fresh = rows.join(seen, ["data_month", "row_key"], "left_anti")
    else:
        fresh = rows
    # A month's rows meet in a few tasks; otherwise each task would leave a small file in every month.
    parts = F.pmod(F.xxhash64("row_key"), F.lit(rows.count() // FILE_ROWS + 1))
    fresh.repartition("data_month", parts).write.mode("append").partitionBy("data_month").parquet(rows_path)
    rows.unpersist()
    stored = spark.read.parquet(rows_path).where(F.col("data_month").isin(months))
    (monthly_totals(stored).hint("rebalance", F.col("data_month")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("data_month").parquet(totals_path))


def start_monthly_totals(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_location: str,
                         files_per_batch: int = 1, available_now: bool = True):
    """Start the stream from Parquet files in ``source_dir``; returns the StreamingQuery."""
    stream = (spark.readStream.schema(CARD_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(lambda df, _id: fold_batch(spark, df, table_dir))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/totals").select("cod_cliente", "data_month", "n_rows", "total", "last_load")
