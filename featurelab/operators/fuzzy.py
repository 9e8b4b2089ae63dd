"""Fuzzy top-k matching of free text against a catalog of texts, exact at a score threshold.

Score of two normalised texts a, b (0..100):

* ``sim(a, b) = 100 * (1 - lev(a, b) / (len a + len b))`` with character edit distance;
* the same on the texts with their tokens sorted, times 0.95;
* when the longer text is at least 1.5 times the shorter, the best ``sim`` of the shorter
  against every equal-length window of the longer, times 0.9;

and the score is the rounded maximum. Equal texts are matched once, and only pairs that can
reach the threshold are scored:

* the full and token-sorted terms allow some number k of edits. Of k + 1 pieces of one text,
  one survives in the other, moved by at most k characters (an equi-join on pieces, with a
  bound on their distance), and each text lacks at most k letters of the other;
* the window term needs the shorter text to match a window of the longer with at most k edits,
  so one of its k + 1 pieces occurs anywhere in the longer text.

Edit distances use Spark's bounded ``levenshtein``, which stops once the bound is exceeded.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from featurelab.functions.text import normalize_text
from featurelab.session import materialize

#: Pieces are cut to this length before they are looked up.
PIECE_CHARS = 8
WINDOW_RATIO = 1.5
#: Occurrences of a letter that its text's letter bits tell apart.
LEVELS = 4


def normalized(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    t = normalize_text(F.col(text_col))
    out = df.select(F.col(id_col).alias("id"), t.alias("t")).where(F.col("t").isNotNull() & (F.length("t") > 0))
    return out.withColumn("n", F.length("t"))


def _full_edits(total: Column, threshold: int) -> Column:
    """Most edits between texts of ``total`` characters together whose score still rounds up to threshold."""
    return F.floor(total * (201 - 2 * threshold) / 200).cast("int")


def _sorted_edits(total: Column, threshold: int) -> Column:
    """The same between the texts with sorted tokens, whose score is at most 95; negative if that is too low."""
    return F.floor(total * (191 - 2 * threshold) / 190).cast("int")


def _window_edits(short: Column, threshold: int) -> Column:
    """The same for the shorter text inside a longer one, whose score is at most 90."""
    return F.floor(short * max(0, 181 - 2 * threshold) / 90).cast("int")


def _pieces(df: DataFrame, edits: Column) -> DataFrame:
    """``(t, n, at, piece)``: edits + 1 disjoint pieces of each text, of about equal length."""
    count = F.least(edits + 1, F.col("n"))
    parts = df.select("*", count.alias("c"), F.explode(F.sequence(F.lit(0), count - 1)).alias("i"))
    start, end = (F.floor((F.col("i") + k) * F.col("n") / F.col("c")).cast("int") for k in (0, 1))
    return parts.select(*df.columns, start.alias("at"), F.substring("t", start + 1, F.least(end - start, F.lit(PIECE_CHARS))).alias("piece"))


def _substrings(df: DataFrame, lengths: list[int]) -> DataFrame:
    """``(t, n, at, piece)`` for every substring of the given lengths."""
    cut = df.select("*", F.explode(F.array(*[F.lit(q) for q in lengths]).cast("array<int>")).alias("q")).where("n >= q")
    return cut.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - F.col("q"))).alias("at")).select(
        *df.columns, "at", F.substring("t", F.col("at") + 1, F.col("q")).alias("piece"))


def with_letters(df: DataFrame) -> DataFrame:
    """Add a bitmap ``letters_i`` of the letters that occur more than i times in each text, for a few i.

    An edit takes at most one letter away and adds one, so it clears at most one bit and sets one.
    Letters share a bit if need be, which only weakens the bound.
    """
    letters = F.array_sort(F.transform(F.split("t", ""), lambda c: F.ascii(c) % 63))
    bits = lambda i: F.aggregate(F.sequence(F.lit(i), F.col("n") - 1), F.lit(0).cast("bigint"), lambda all_, k: F.when(
        F.get("_l", k) == F.get("_l", k - i), all_.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.get("_l", k)))).otherwise(all_))
    known = df.withColumn("_l", letters)
    return known.select(*df.columns, *[F.when(F.col("n") > i, bits(i)).otherwise(F.lit(0).cast("bigint")).alias(f"letters_{i}") for i in range(LEVELS)])


def _letters_lost(a: str, b: str) -> Column:
    """A lower bound of the edits from a to b: the letters that b lacks."""
    lost = [F.bit_count(F.col(f"letters_{i}_{a}").bitwiseAND(F.bitwise_not(f"letters_{i}_{b}"))) for i in range(LEVELS)]
    return sum(lost[1:], lost[0])


def _meet(whole: DataFrame, cut: DataFrame, near) -> DataFrame:
    """``(a, b)``: texts of ``whole`` that hold a piece of ``cut``'s texts, if ``near`` allows it."""
    lengths = sorted(r[0] for r in cut.select(F.length("piece")).distinct().collect())  # PIECE_CHARS at most
    a, b = (df.select("piece", *[F.col(c).alias(x if c == "t" else f"{c}_{x}") for c in df.columns if c != "piece"])
            for x, df in (("a", _substrings(whole, lengths)), ("b", cut)))
    return a.join(b, "piece").where(near).select("a", "b").distinct()


def alike_candidates(left: DataFrame, right: DataFrame, threshold: int, edits) -> DataFrame:
    """Pairs (a, b) of texts that ``edits`` of their joint length may turn into each other."""
    k = edits(F.col("n_a") + F.col("n_b"), threshold)
    longest = F.col("n") * 2 + 2 * edits(F.col("n") * 2, threshold) + 2  # joint length with the longest text in reach, generously
    near = (F.abs(F.col("at_a") - F.col("at_b")) <= k) & (F.abs(F.col("n_a") - F.col("n_b")) <= k)
    return _meet(left, _pieces(right, edits(longest, threshold)), near & (_letters_lost("a", "b") <= k) & (_letters_lost("b", "a") <= k))


def containment_candidates(long: DataFrame, short: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) where a is at least WINDOW_RATIO times as long as b and may hold it."""
    k = _window_edits(F.col("n_b"), threshold)
    near = (F.col("n_a") >= WINDOW_RATIO * F.col("n_b")) & (_letters_lost("b", "a") <= k) & ((k > 0) | F.contains("a", "b"))
    return _meet(long, _pieces(short, _window_edits(F.col("n"), threshold)), near)


def sorted_tokens(t: Column) -> Column:
    return F.array_join(F.array_sort(F.split(t, " ")), " ")


def match_score(a: Column, b: Column, threshold: int) -> Column:
    """Rounded fuzzy score, exact whenever it reaches ``threshold``; pairs that cannot reach it
    may come out lower (bounded edit distances stop early) and are filtered anyway."""
    la, lb = F.length(a), F.length(b)

    def sim(x, y, lx, ly):
        d = F.call_function("levenshtein", x, y, _full_edits(lx + ly, threshold))
        return F.when(d >= 0, 100.0 * (lx + ly - d) / (lx + ly)).otherwise(F.lit(0.0))

    full = sim(a, b, la, lb)
    srt = 0.95 * sim(sorted_tokens(a), sorted_tokens(b), la, lb)
    short = F.when(la <= lb, a).otherwise(b)
    long = F.when(la <= lb, b).otherwise(a)
    ls, ll = F.least(la, lb), F.greatest(la, lb)
    kb = _window_edits(ls, threshold)
    dists = F.transform(F.sequence(F.lit(0), ll - ls),
                        lambda i: F.call_function("levenshtein", short, F.substring(long, i + 1, ls), kb))
    best = F.array_min(F.filter(dists, lambda d: d >= 0))
    partial = F.when((ll >= WINDOW_RATIO * ls) & best.isNotNull(), 90.0 * (2 * ls - best) / (2 * ls))
    return F.round(F.greatest(full, srt, F.coalesce(partial, F.lit(0.0))), 0).cast("int")


def fuzzy_top_k(left: DataFrame, left_id: str, left_text: str, right: DataFrame, right_id: str, right_text: str,
                threshold: int = 90, limit: int = 2) -> DataFrame:
    """For each left text, the best ``limit`` right rows scoring at least ``threshold``.

    ``(left_id, rnk, right_id, score)``; ties broken by right id ascending. Left texts that
    normalise to nothing, or have no match, give no rows. ``threshold`` must be at least 50.
    """
    if threshold < 50:
        raise ValueError("fuzzy matching below a score of 50 matches unrelated texts")
    L = materialize(normalized(left, left_id, left_text))
    R = materialize(normalized(right, right_id, right_text))
    scored = candidate_pairs(L, R, threshold).withColumn("score", match_score(F.col("a"), F.col("b"), threshold)).where(F.col("score") >= threshold)
    # Of the right rows only the first few of a text can be among the best, so equal ones don't multiply.
    rows = R.groupBy("t").agg(F.slice(F.array_sort(F.collect_set("id")), 1, limit).alias("ids"))
    best = scored.join(rows, F.col("b") == F.col("t")).select("a", "score", F.explode("ids").alias("rid"))
    w = Window.partitionBy("a").orderBy(F.col("score").desc(), F.col("rid").asc())
    top = best.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= limit)
    return L.join(top, F.col("a") == F.col("t")).select(F.col("id").alias(left_id), F.col("rnk").cast("int"), F.col("rid").alias(right_id), "score")


def candidate_pairs(left: DataFrame, right: DataFrame, threshold: int) -> DataFrame:
    """``(a, b)``: distinct normalised texts of both sides that may score at least ``threshold``."""
    a, b = (materialize(with_letters(df.select("t", "n").distinct())) for df in (left, right))
    by_token = lambda df: df.withColumn("t", sorted_tokens(F.col("t"))).distinct()
    pairs = alike_candidates(a, b, threshold, _full_edits)
    if 2 * threshold < 191:
        ordered = alike_candidates(by_token(a), by_token(b), threshold, _sorted_edits)
        names = [df.select(F.col("t").alias(x), sorted_tokens(F.col("t")).alias(f"sorted_{x}")) for x, df in (("a", a), ("b", b))]
        ordered = ordered.select(F.col("a").alias("sorted_a"), F.col("b").alias("sorted_b")).join(names[0], "sorted_a").join(names[1], "sorted_b")
        pairs = pairs.unionByName(ordered.select("a", "b"))
    inside = containment_candidates(b, a, threshold).select(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.unionByName(containment_candidates(a, b, threshold)).unionByName(inside).distinct()


def with_trigrams(texts: DataFrame) -> DataFrame:
    """Add ``grams``, the distinct 3-character substrings of ``t``; texts shorter than that go."""
    grams = F.array_distinct(F.transform(F.sequence(F.lit(0), F.length("t") - 3), lambda i: F.substring(F.col("t"), i + 1, 3)))
    return texts.where(F.length("t") >= 3).withColumn("grams", grams)


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def banded_minhash_join(left: DataFrame, left_id: str, left_text: str, right: DataFrame, right_id: str,
                        right_text: str, min_jaccard: float = 0.6, bands: int = 20, rows: int = 3,
                        seed: int = 42) -> DataFrame:
    """Approximate Jaccard similarity join on character-trigram sets by banded MinHash.

    Each distinct text gets ``bands * rows`` min-hashes. A trigram is hashed once; its other hashes
    are that one with different bits flipped. A band is the hash of ``rows`` consecutive min-hashes, and two
    texts become candidates when any band matches (an equi-join on (band, value)). A pair with
    similarity J is proposed with probability ``1 - (1 - J**rows)**bands`` (0.99 at J = 0.6 for 20 x 3),
    while unrelated texts sharing one common trigram rarely collide on a whole band. Every
    candidate is checked with the exact set Jaccard, so all output pairs are true pairs.
    ``(left_id, right_id, jaccard)``.
    """
    flips = [int(v) for v in np.random.default_rng(seed).integers(-(1 << 63), (1 << 63) - 1, bands * rows)]

    def prepare(df, id_col, text_col):
        known = materialize(normalized(df, id_col, text_col).select("id", "t"))
        return known, materialize(with_trigrams(known.select("t").distinct()))

    def banded(sets, name):
        hashed = sets.select("t", F.transform("grams", lambda g: F.xxhash64(g)).alias("h"))
        flipped = lambda flip: F.array_min(F.transform("h", lambda h: h.bitwiseXOR(F.lit(flip).cast("bigint"))))
        keys = [F.xxhash64(F.lit(b), *[flipped(f) for f in flips[b * rows:(b + 1) * rows]]) for b in range(bands)]
        return hashed.select(F.col("t").alias(name), F.explode(F.array(*keys)).alias("key"))

    (left_rows, left_sets), (right_rows, right_sets) = prepare(left, left_id, left_text), prepare(right, right_id, right_text)
    met = banded(left_sets, "a").join(banded(right_sets, "b"), "key").select("a", "b").distinct()
    side = lambda sets, name: sets.select(F.col("t").alias(name), F.col("grams").alias(f"grams_{name}"))
    alike = met.join(side(left_sets, "a"), "a").join(side(right_sets, "b"), "b").select("a", "b", jaccard(F.col("grams_a"), F.col("grams_b")).alias("jaccard"))
    alike = alike.where(F.col("jaccard") >= min_jaccard)
    return alike.join(left_rows.select(F.col("id").alias(left_id), F.col("t").alias("a")), "a").join(
        right_rows.select(F.col("id").alias(right_id), F.col("t").alias("b")), "b").select(left_id, right_id, "jaccard")
