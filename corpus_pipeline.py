"""Prepare a text corpus for training: from raw documents to a clean, deduplicated mix.

``run(spark, data_dir)`` applies all stages to ``<data_dir>/documents.parquet``. Each stage
takes (spark, docs, data_dir) and works on whatever the stage before kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.contamination import contamination, document_row
from featurelab.llm.frames import sized
from featurelab.llm.mixing import mix_sources
from featurelab.llm.near_duplicates import near_duplicate_groups
from featurelab.llm.personal_data import mask_personal_data
from featurelab.llm.quality import fit_quality, labelled_texts, quality_score
from featurelab.session import checkpoint_dir, materialize
from featurelab.sources.tables import read_table


#: Rows that go to Python at once. Spark's default of 10,000 takes a lot of memory with long texts.
BATCH_ROWS = 1000


def _bound_batches(spark: SparkSession) -> None:
    """Set the session's batch size, which holds when the stage's result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from the labelled ones, rejects."""
    _bound_batches(spark)
    model = fit_quality(labelled_texts(docs, read_table(spark, data_dir, "labels"), "quality"))
    return docs.where(quality_score(model, F.col("text")) >= 0.5)


def _free_name(docs: DataFrame) -> str:
    """A column name that docs doesn't have."""
    name = "_row"
    while name.lower() in (c.lower() for c in docs.columns):
        name = "_" + name
    return name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, and one of equal rows.

    Different texts with one doc_id are documents of their own. Documents without a doc_id all stay.
    """
    _bound_batches(spark)
    row = _free_name(docs)
    rows = docs.withColumn(row, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    groups = materialize(near_duplicate_groups(rows, key=row))
    repeated = materialize(groups.where(F.col(row).isNotNull()).groupBy(row).count().where("count > 1").select(row))
    copied = groups.where("not kept").select("component_id").distinct()
    members = groups.join(copied, "component_id").select(row, "component_id").distinct()
    members = materialize(members.join(rows.select(row, "doc_id"), row))
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", row)).alias("first")).select(f"first.{row}")
    rest = rows.join(sized(members.select(row).distinct().join(first, row, "left_anti")), row, "left_anti")
    if repeated.isEmpty():
        return rest.select(docs.columns)
    once = rest.join(sized(repeated), row, "left_semi").select(docs.columns).dropDuplicates()
    return rest.join(sized(repeated), row, "left_anti").select(docs.columns).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a window of any benchmark item. Null and empty texts contain none."""
    row = _free_name(docs)
    found = contamination(docs, read_table(spark, data_dir, "benchmark")).where("items is not null")
    leaks = materialize(found.select(F.col("row").alias(row)).distinct())
    return docs.select("*", document_row().alias(row)).join(sized(leaks), row, "left_anti").select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters again."""
    _bound_batches(spark)
    masked = docs.withColumn("text", mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents for the target weights, with the epochs that include each."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_private_data),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus after all stages; each stage's result is stored in the shared checkpoint folder."""
    docs, folder = read_table(spark, data_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
