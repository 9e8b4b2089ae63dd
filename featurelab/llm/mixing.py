"""Choose documents so that domains, languages and sources reach target weights.

The budget in tokens runs down a tree: domains share it by weight, a domain's languages
share the domain's part, a language's sources share the language's. A node that cannot
fill its part passes the shortage to its siblings, and only what they cannot take goes up
to the parent's siblings. Each source then gives a prefix of its documents in seeded
order, over several epochs where its part exceeds what it holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelab.llm.frames import sized
from featurelab.session import materialize
from featurelab.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
_WORD_GAP = r"[\x20\x09-\x0D]+"
#: Documents of a source are laid out by hash over 2**SLOT_BITS slots, so that only the slot in
#: which a budget ends has to be put in order.
SLOT_BITS = 12


@dataclass(frozen=True)
class MixTargets:
    """share: tokens to choose, of all tokens. weights: by level and name; names not listed weigh 1.

    domains: domain of each source; sources not listed belong to `other`.
    """

    share: float = 0.5
    epochs: int = 2
    seed: int = 17
    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)


CORPUS_TARGETS = MixTargets(
    domains={f"src{i}": "web" if i < 10 else "books" if i < 15 else "forums" for i in range(20)},
    weights={"domain": {"web": 5.0, "books": 3.0, "forums": 2.0}, "lang": {"en": 4.0}},
)


def _listed(names: Mapping[str, object], name: Column, other: object) -> Column:
    """What a parameter lists for a name, or `other`."""
    if not names:
        return F.lit(other)
    return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), name), F.lit(other))


def share_out(children: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Add `part`: the share by `weight` of the parent's `amount`, never above the child's `room`.

    What one child can't take goes to its siblings by weight. As all parts grow in proportion to
    the weights, children fill up in the order of room by weight; a child is full if the amount
    lasts until then.
    """
    siblings = Window.partitionBy(F.lit(0), *parents)
    sooner = siblings.orderBy("fills").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    spent = F.sum("room").over(sooner) + F.col("fills") * (F.sum("weight").over(siblings) - F.sum("weight").over(sooner))
    filled = children.withColumn("fills", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(0.0)).withColumn("full", spent <= F.col("amount"))
    left = F.col("amount") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(siblings), F.lit(0.0))
    unit = F.try_divide(left, F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings))
    return filled.withColumn("part", F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * unit)).drop("fills", "full")


def source_budgets(held: DataFrame, targets: MixTargets) -> DataFrame:
    """Budget in tokens of each (domain, lang, source), from the tokens n that each holds."""
    weight = {level: _listed(targets.weights.get(level, {}), F.col(level), 1.0).cast("double") for level in LEVELS}
    room = F.when(F.least(*weight.values()) > 0, F.col("n") * targets.epochs).otherwise(0).cast("double")
    amount = targets.share * (held.agg(F.sum("n")).first()[0] or 0)
    parts = None
    for depth, level in enumerate(LEVELS):
        children = held.groupBy(*LEVELS[: depth + 1]).agg(F.sum(room).alias("room")).withColumn("weight", weight[level])
        children = children.join(parts, list(LEVELS[:depth])) if parts else children.withColumn("amount", F.lit(amount))
        parts = share_out(children, LEVELS[:depth]).select(*LEVELS[: depth + 1], F.col("part").alias("amount"))
    return parts.select(*LEVELS, F.round("amount").cast("long").alias("budget"))


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    trimmed = F.regexp_replace(text, r"\A" + _WORD_GAP, "")
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, _WORD_GAP)) - F.when(trimmed.rlike(_WORD_GAP + r"\z"), 1).otherwise(0)).otherwise(0).cast("long")


def mix_sources(docs: DataFrame, targets: MixTargets = CORPUS_TARGETS) -> DataFrame:
    """The chosen documents with domain, n_tokens and copies (the epochs that include them).

    A source's documents follow each other in an order drawn from the seed; an epoch takes them
    from the start until its budget is met, and includes the one that crosses it. Repeated rows
    share a place and are taken together. Null sources and languages form leaves of their own,
    named ``unknown``. Documents without words are never chosen. Columns that docs itself names
    domain, n_tokens or copies are replaced.
    """
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
    place = F.xxhash64(F.lit(targets.seed), "doc_id", "text")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("domain", "n_tokens", "copies")])
    laid = docs.select(row.alias("row"), F.col("text").alias("text"), _listed(targets.domains, known("source"), "other").alias("domain"),
                       known("lang").alias("lang"), known("source").alias("source"), place.alias("place"))
    laid = laid.withColumn("slot", F.shiftrightunsigned("place", 64 - SLOT_BITS))
    counted = lambda frame: frame.withColumn("n", word_count(F.col("text"))).drop("text")

    # At most 2**SLOT_BITS rows for each source, whatever its number of documents.
    slots = materialize(counted(laid).groupBy(*LEVELS, "slot").agg(F.sum("n").alias("n")).where("n > 0"))
    held = slots.groupBy(*LEVELS).agg(F.sum("n").alias("n"))
    parts = held.join(source_budgets(held, targets), list(LEVELS)).selectExpr(*LEVELS, "budget div n as epochs", "budget % n as rest")

    # The slot in which a source's last epoch ends, what is left for it there, and the place of the last document taken.
    upto = F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("slot"))
    ends = slots.join(parts, list(LEVELS)).withColumn("upto", upto).where("upto >= rest")
    ends = ends.groupBy(*LEVELS, "epochs").agg(F.min(F.struct("slot", F.expr("rest - upto + n").alias("left"))).alias("end"))
    ends = materialize(ends.select(*LEVELS, "epochs", "end.*"))
    near_end = counted(laid.drop("row").join(sized(ends.where("left > 0").drop("epochs")), [*LEVELS, "slot"])).groupBy(*LEVELS, "place", "left").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("place")) - F.col("n")
    last = near_end.withColumn("before", before).where("before < left").groupBy(*LEVELS).agg(F.max("place").alias("last"))
    taken = materialize(ends.select(*LEVELS, "epochs").join(last, list(LEVELS), "left").where("epochs > 0 or last is not null"))

    # Places are compared as unsigned numbers, in the order of their slots.
    unsigned = lambda c: F.col(c).bitwiseXOR(F.lit(-(2**63)))
    copies = F.col("epochs") + F.when(F.col("last").isNotNull() & (unsigned("place") <= unsigned("last")), 1).otherwise(0)
    chosen = laid.join(sized(taken), list(LEVELS)).withColumn("copies", copies).where("copies > 0")
    return counted(chosen).where("n > 0").select("row.*", "domain", F.col("n").alias("n_tokens"), "copies")


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen for the target mix, with the number of epochs that include each."""
    chosen = mix_sources(read_table(spark, data_dir, "documents"))
    return chosen.select("doc_id", "domain", "lang", "source", "n_tokens", "copies")
