from pyspark.sql import Window, functions as F

from featurelab.operators.fuzzy import (banded_minhash_join, candidate_pairs, fuzzy_top_k, jaccard, match_score, normalized,
                                       with_trigrams)
from featurelab.plans import activities


def _frames(spark, left, right):
    l = spark.createDataFrame(list(enumerate(left)), "lid long, t string")
    r = spark.createDataFrame(list(enumerate(right)), "rid long, t string")
    return l, r


def _brute(spark, l, r, threshold, limit):
    L = normalized(l, "lid", "t")
    R = normalized(r, "rid", "t")
    pairs = L.select(F.col("id").alias("lid"), F.col("t").alias("lt")).crossJoin(
        R.select(F.col("id").alias("rid"), F.col("t").alias("rt")))
    s = pairs.select("lid", "rid", match_score(F.col("lt"), F.col("rt"), threshold).alias("score")).where(
        F.col("score") >= threshold)
    w = Window.partitionBy("lid").orderBy(F.col("score").desc(), F.col("rid"))
    return {(x["lid"], x["rnk"], x["rid"], x["score"]) for x in
            s.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= limit).collect()}


def test_scores_worked_out_by_hand(spark):
    # made-up texts: one edit in 12 or 13 characters, a text inside a longer one, and 21 edits in 200, which is 89.5
    left, right = ["molino", "granja", "pan", "a" * 100], ["molina", "granjas", "pan dulce", "a" * 79 + "b" * 21]
    l, r = _frames(spark, left, right)
    got = {(x["lid"], x["rid"], x["score"]) for x in fuzzy_top_k(l, "lid", "t", r, "rid", "t", 90, 2).collect()}
    assert got == {(0, 0, 92), (1, 1, 92), (2, 2, 90), (3, 3, 90)}


def test_candidates_lose_nothing_against_all_pairs(spark):
    # made-up activity texts with typos, word swaps, containment and junk
    left = ["venta de autos", "VENTA  DE AUTOS usados!!", "autos venta de", "reparacion de motos y venta de autos",
            "pan", "x", "", None, "elaboracion de pan " * 6, "ventaa de autoss", "cultivo de arroz"]
    right = ["venta de autos", "venta de autos usados", "reparacion de motos", "panaderia", "pan",
             "elaboracion de pan", "cultivo de arroz y trigo", "cultivo de arroz"]
    l, r = _frames(spark, left, right)
    for threshold in (90, 80):
        got = {(x["lid"], x["rnk"], x["rid"], x["score"]) for x in
               fuzzy_top_k(l, "lid", "t", r, "rid", "t", threshold, 2).collect()}
        assert got == _brute(spark, l, r, threshold, 2)


def test_minhash_outputs_only_true_pairs_and_most_of_them(spark, small_dir):
    mentions, catalog = activities._inputs(spark, small_dir)
    a, b = (with_trigrams(normalized(df, *cols)).alias(x) for x, df, cols in (("a", mentions, ("mention_id", "texto")), ("b", catalog, ("cd_act_giro", "des_giro"))))
    true = {(x["i"], x["j"]): x["s"] for x in a.crossJoin(b).select(F.col("a.id").alias("i"), F.col("b.id").alias("j"),
            jaccard(F.col("a.grams"), F.col("b.grams")).alias("s")).where("s >= 0.6").collect()}
    rows = activities.activity_minhash_match(spark, small_dir).collect()
    got = {(r["mention_id"], r["cd_act_giro"]): r["jaccard"] for r in rows}
    assert len(rows) == len(got) >= 0.9 * len(true) > 0 and got.items() <= true.items()


def test_match_list_joins_the_best_descriptions(spark, small_dir):
    matches = {}
    for r in sorted(activities.activity_fuzzy_match(spark, small_dir).collect(), key=lambda r: r["rnk"]):
        matches.setdefault(r["mention_id"], []).append(r["des_giro"])
    found = activities.activity_match_list(spark, small_dir).collect()
    assert len(found) == activities._inputs(spark, small_dir)[0].count() and matches
    assert all(r["matches"] == ", ".join(matches.get(r["mention_id"], [])) for r in found)


def test_few_pairs_are_scored_and_copies_once(spark, small_dir):
    mentions, catalog = activities._inputs(spark, small_dir)
    left, right = normalized(mentions, "mention_id", "texto"), normalized(catalog, "cd_act_giro", "des_giro")
    pairs = candidate_pairs(left, right, 90).count()
    assert pairs < 0.05 * left.select("t").distinct().count() * right.count()
    assert candidate_pairs(left.unionByName(left), right, 90).count() == pairs
