"""Keep the deduplicated quote spine current by merging new quote batches into a stored table.

The stored table holds one row per (client, quote month) and is partitioned by quote month
and a hash bucket of the client. Merging a batch reads only the partitions its rows touch,
treats the stored rows as already-merged requests, recomputes the spine for those
partitions and overwrites exactly those partitions. Because merging takes a maximum of the
label and a minimum over request values, applying a batch twice, or in any split or order,
gives the same table as one pass over all rows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, functions as F

from featurelab.operators import quotes as Q
from featurelab.session import materialize

SPINE_COLS = ["cod_cliente", "mes_cotizacion", "garantia", "importe", "plazo", "tea_minima", "flg_desembolso", "lote"]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("cod_cliente")), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def merge_quote_batch(spark: SparkSession, batch: DataFrame, table_path: str, buckets: int = 16) -> None:
    """Merge raw quote rows (month as day-first text) into the spine stored at ``table_path``."""
    typed = Q.type_quotes(batch).select(*SPINE_COLS).withColumn("plazo", F.col("plazo").cast("bigint"))
    typed = typed.withColumn("_bucket", _bucket(buckets))
    touched = typed.select("mes_cotizacion", "_bucket").distinct()
    if _exists(spark, table_path):
        stored = spark.read.parquet(table_path).join(F.broadcast(touched), ["mes_cotizacion", "_bucket"])
        rows = stored.select(*SPINE_COLS, "_bucket").unionByName(typed)
    else:
        rows = typed
    merged = Q.first_request_per_month(Q.merge_requests(rows.drop("_bucket"))).withColumn("_bucket", _bucket(buckets))
    merged = materialize(merged.select(*SPINE_COLS, "_bucket"))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("mes_cotizacion", "_bucket").parquet(table_path))


def read_spine(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*SPINE_COLS)


