"""Find benchmark items inside documents, word for word.

Every run of item-sized length is a window. A document can only contain a window if it
contains the window's rarest shingle, so documents and windows first meet on that one.
Candidates that fit the document's length are then checked on all shingles in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.session import materialize
from featurelab.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BROADCAST_SHINGLES = 500_000
#: Documents are first sifted by a bitmap of the wanted shingles of 2**MARK_BITS bits.
MARK_BITS = 18
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: letters, digits and all characters beyond ASCII. None for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), _WORD_GAP), "")


def _bound(value: Column, use) -> Column:
    """use(value) with the value worked out once, although `use` refers to it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _shingles(words: Column, width: int) -> Column:
    """Code of each run of `width` words, in order."""
    code = lambda w, i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])
    runs = lambda w: F.when(F.size(w) >= width, F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: code(w, i)))
    return _bound(words, runs)


def item_windows(items: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct windows of all items: window (code of its words), length, width and shingles, with the items that hold it."""
    held = items.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("item"), plain_words(F.col(text)).alias("words")).where("size(words) > 0")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))).alias("start")
    cut = held.select("item", "words", start).select("item", F.slice("words", F.col("start"), WINDOW_WORDS).alias("words"))
    windows = cut.groupBy("words").agg(F.collect_set("item").alias("items")).select(F.sha2(F.concat_ws(" ", "words"), 256).alias("window"), "items", "words")
    narrow = F.coalesce(*[F.when(F.size("words") == n, _shingles(F.col("words"), n)) for n in range(1, SHINGLE_WORDS)], _shingles(F.col("words"), SHINGLE_WORDS))
    return windows.select("window", "items", F.size("words").alias("length"), F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("width"), narrow.alias("shingles"))


def _marks(codes: list[int]) -> Column:
    """A bitmap of 2**MARK_BITS bits with one set for each code, as an array of longs."""
    words = [0] * (1 << (MARK_BITS - 6))
    for code in codes:
        words[(code >> 6) % len(words)] |= 1 << (code & 63)
    return F.split(F.lit(" ".join(str(w - (1 << 64) if w >> 63 else w) for w in words)), " ").cast("array<bigint>")


def _marked_shingles(words: Column, width: int, marks: Column) -> Column:
    """Position and code of the shingles of `width` words whose bit is marked."""
    word = lambda c: F.shiftright(c, 6).bitwiseAND((1 << (MARK_BITS - 6)) - 1).cast("int")
    marked = lambda c: F.getbit(F.get(marks, word(c)), c.bitwiseAND(63).cast("int")) == 1
    sifted = lambda codes: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(codes) - 1), lambda i: marked(F.get(codes, i))),
        lambda i: F.struct(i.alias("at"), F.lit(width).alias("width"), F.get(codes, i).alias("code")))
    codes = F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
    some = _bound(codes, sifted)
    return F.when(F.size(words) >= width, some).otherwise(F.array().cast("array<struct<at:int,width:int,code:bigint>>"))


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each row of docs its words and the item windows found in it.

    Returns row (key and hash of the text), n_words, spans (windows found, as start and end
    word from 0) and items (keys as text, sorted); the last two are null where nothing is
    found. Texts without words, nulls among them, hold nothing. Items with a null key or no
    word are left out. Repeated rows of docs each get a row.
    """
    windows = materialize(item_windows(items, item_key, item_text))
    wanted = windows.select("width", F.explode("shingles").alias("code")).distinct().persist()
    if wanted.count() <= BROADCAST_SHINGLES:  # else all shingles go on, and Spark decides how to join
        marks, wanted = _marks([r["code"] for r in wanted.select("code").collect()]), F.broadcast(wanted)
    else:
        marks = F.array_repeat(F.lit(-1).cast("bigint"), 1 << (MARK_BITS - 6))
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect()) or [SHINGLE_WORDS]
    scan = lambda w: F.struct(F.size(w).alias("n_words"), F.concat(*[_marked_shingles(w, n, marks) for n in widths]).alias("marked"))
    read = materialize(docs.select(document_row(key, text), _bound(plain_words(F.col(text)), scan).alias("scan"))).select("row", "scan.*")
    met = read.select("row", F.inline("marked"))
    found = materialize(met.join(wanted, ["width", "code"]).select("row", "at", "width", "code").distinct())

    rarity = found.groupBy("width", "code").agg(F.count("*").alias("n"))
    offered = windows.select("window", "length", "width", F.posexplode("shingles").alias("offset", "code")).join(rarity, ["width", "code"])
    rarest = offered.groupBy("window", "length", "width").agg(F.min(F.struct("n", "offset", "code")).alias("first"), F.count("*").alias("present"))
    rarest = rarest.where(F.col("present") == F.col("length") - F.col("width") + 1)
    met = found.join(rarest.select("window", "length", "width", F.col("first.code").alias("code"), F.col("first.offset").alias("offset")), ["width", "code"])
    candidates = met.select("row", "window", "length", (F.col("at") - F.col("offset")).alias("start")).where("start >= 0")
    parts = candidates.join(windows.select("window", "width", F.posexplode("shingles").alias("offset", "code")), "window")
    checked = parts.withColumn("at", F.col("start") + F.col("offset")).join(found, ["row", "width", "at", "code"])
    whole = checked.groupBy("row", "window", "start", "length", "width").count().where(F.col("count") == F.col("length") - F.col("width") + 1)
    hits = whole.join(windows.select("window", "items"), "window").groupBy("row").agg(
        F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return read.select("row", "n_words").join(hits, "row", "left")


def document_row(key: str = "doc_id", text: str = "text") -> Column:
    """What tells rows of documents apart: key and text."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text")).alias("row")


def covered_words(spans: Column) -> Column:
    """Number of words that any of the spans covers."""
    step = lambda seen, s: F.struct(
        (seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["upto"]), F.lit(0))).alias("n"), F.greatest(s["end"], seen["upto"]).alias("upto"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), step, lambda seen: seen["n"])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in each document, and the words they cover."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.coalesce(covered_words(F.col("spans")), F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        F.col("row.key").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
