"""Mix the sources of a corpus to target shares of its words.

Every document gets a random but repeatable key from its id. Within a source,
the documents in key order form the mix: whole passes over the source first,
then documents up to the word at which the source's budget is spent. The cut
is found from sums over key ranges, so only the one range per source that
holds the cut is ever sorted, and applying the mix is a comparison with the
source's cut key: document texts are not shuffled.

Defined results for odd rows: a null text has size 0; rows without a source
form a source of their own, last in order; documents that share a key (the
same id twice) split the words at the cut in proportion to their sizes; an
empty corpus gives an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.positions import materialize

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows that one key range holds on average.
RANGE_ROWS = 50_000
#: Parts into which each source is dealt when it meets its row of the plan.
PARTS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(doc_id: Column, seed: int) -> Column:
    """A key of 63 random bits that depends on the id and the seed only."""
    return F.xxhash64(F.lit(seed), doc_id).bitwiseAND(F.lit((1 << 63) - 1))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Sources in code point order take the weights in turn. They share the sum of
    all sizes by weight; no target exceeds ``max_epochs`` times its source, and
    what is cut off there is shared again by weight. This is the level at which
    ``min(cap, weight * level)`` adds up to the total. With the sources ordered
    by cap per weight, it is the highest of the levels that result when all
    earlier sources are at their caps. One row per source passes through here.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    out = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    out = out.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    out = out.withColumn("room", F.col("cap") / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    out = out.withColumn("level", left / heavy)
    target = F.least("cap", F.col("weight") * F.max("level").over(everything))
    return out.select("source", "source_size", target.alias("target"))


def mix_plan(sized: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """One row per source: its size and target, the whole passes the mix takes,
    and the key (``cut``) up to which one more pass goes. Of the ``cut_words``
    at that key, the mix takes ``cut_taken``.

    ``sized`` has source, size and key, and is read several times."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    targets = materialize(
        targets.withColumn("passes", passes)
        .withColumn("rest", budget - F.col("passes") * F.col("source_size"))
    )

    bits = max(1, math.ceil(math.log2(max(2, sized.count() / RANGE_ROWS))))
    span = F.shiftright("key", 63 - bits)
    ranges = _cut_group(sized.groupBy("source", span.alias("span")).agg(F.sum("size").alias("words")), targets, "span")
    ranges = ranges.select(F.col("source").alias("s"), F.col("span").alias("p"), F.col("before").alias("skip"))
    inside = sized.withColumn("span", span).join(
        ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("span") == F.col("p")))
    # Documents of one key count together, so the order among them is of no account.
    keys = inside.groupBy("source", "key").agg(F.sum("size").alias("words"), F.first("skip").alias("skip"))
    cuts = _cut_group(keys, targets, "key").select(
        F.col("source").alias("s"), F.col("key").alias("cut"), F.col("words").alias("cut_words"),
        (F.col("rest") - F.col("before")).alias("cut_taken"))
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "rest")


def _cut_group(groups: DataFrame, targets: DataFrame, order: str) -> DataFrame:
    """Per source, the group in which the running sum of words passes ``rest``;
    ``before`` is the sum up to that group."""
    start = F.col("skip") if "skip" in groups.columns else F.lit(0)
    running = F.sum("words").over(Window.partitionBy("source").orderBy(order))
    groups = groups.withColumn("before", start + running - F.col("words"))
    rest = targets.select(F.col("source").alias("t"), "rest")
    return groups.join(rest, F.col("source").eqNullSafe(F.col("t"))).where(
        (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))).drop("t")


def words_taken(size: Column, key: Column) -> Column:
    """Words of a document in the mix, given its source's row of the plan."""
    share = F.floor(size * F.col("cut_taken") / F.col("cut_words"))
    last = F.when(key < F.col("cut"), size).when(key == F.col("cut"), share).otherwise(F.lit(0))
    return (F.col("passes") * size + last).cast("long")


def _planned(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (source, key, ...) with their source's row of the plan. A source
    with much of the corpus is spread over ``PARTS`` tasks."""
    parts = plan.withColumnRenamed("source", "s").withColumn("p", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    met = F.col("source").eqNullSafe(F.col("s")) & (F.pmod("key", F.lit(PARTS)) == F.col("p"))
    return docs.join(parts, met).drop("s", "p")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """Per document its size in words, its source's size and target, and the
    words that the mix takes of it (repeats counted)."""
    sized = materialize(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), random_key(F.col("doc_id"), seed).alias("key")))
    mixed = _planned(sized, mix_plan(sized, weights, max_epochs))
    return mixed.select("doc_id", "source", "size", "source_size", "target",
                        words_taken(F.col("size"), F.col("key")).alias("taken"))


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """The documents of the mix, whole, with ``taken``, the words that it takes
    of each (a column of that name in ``docs`` is replaced). Documents of which
    it takes none are left out."""
    own = docs.select(
        F.struct("*").alias("doc"), F.col("source").alias("source"),
        word_count(F.col("text")).alias("size"), random_key(F.col("doc_id"), seed).alias("key"))
    mixed = _planned(own, mix_plan(materialize(own.drop("doc")), weights, max_epochs))
    mixed = mixed.withColumn("mix_taken", words_taken(F.col("size"), F.col("key"))).where("mix_taken > 0")
    keep = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "taken"]
    return mixed.select(*keep, F.col("mix_taken").alias("taken"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a 5:2:1 mix of the corpus takes of each document."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
