"""Matching staff-written activity mentions to the economic activity catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from featurelab.operators.fuzzy import banded_minhash_join, fuzzy_top_k
from featurelab.sources.tables import read_table


def _inputs(spark, data_dir):
    return read_table(spark, data_dir, "activity_mentions"), read_table(spark, data_dir, "activity_catalog")


def activity_fuzzy_match(spark: SparkSession, data_dir: str, threshold: int = 90, limit: int = 2) -> DataFrame:
    """The best ``limit`` catalog descriptions scoring at least ``threshold`` for each mention."""
    mentions, catalog = _inputs(spark, data_dir)
    top = fuzzy_top_k(mentions, "mention_id", "texto", catalog, "cd_act_giro", "des_giro", threshold, limit)
    return top.join(catalog.select("cd_act_giro", "des_giro"), "cd_act_giro").select(
        "mention_id", "rnk", "cd_act_giro", "des_giro", "score")


def activity_match_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mention with its matched descriptions joined by ', ' best first ('' when none)."""
    mentions, _ = _inputs(spark, data_dir)
    m = activity_fuzzy_match(spark, data_dir)
    lists = m.groupBy("mention_id").agg(F.array_sort(F.collect_list(F.struct("rnk", "des_giro"))).alias("l"))
    out = mentions.select("mention_id", "texto").join(lists, "mention_id", "left")
    return out.select("mention_id", "texto",
                      F.coalesce(F.array_join(F.transform("l", lambda x: x["des_giro"]), ", "), F.lit("")).alias("matches"))


def activity_minhash_match(spark: SparkSession, data_dir: str, min_jaccard: float = 0.6) -> DataFrame:
    mentions, catalog = _inputs(spark, data_dir)
    return banded_minhash_join(mentions, "mention_id", "texto", catalog, "cd_act_giro", "des_giro", min_jaccard)
