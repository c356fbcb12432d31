"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. If the target is a source's size
or more, all its documents first enter whole, once for each full time that the
target holds the size. The rest of the target comes from a sample in which each
document has an inclusion chance of its own:

1. A document's chance grows with its length (mixes that keep sources in
   proportion but prefer long texts train long contexts better), is 1 at most,
   and the chances add up to the words that are still wanted.
2. Documents are ranked by the odds of a random number over the odds of their
   chance (Pareto order sampling), and the sample is the head of that ranking
   whose words come nearest to the rest. So its size is fixed, which drawing
   each document by itself would not give.

No source is sorted as a whole. Its ranking is cut into about as many ranges as
each then holds documents; their sums show in which one the head ends, and only
that range is ranked.

Random numbers are hashes of id and text, so reruns agree on any cluster.
Null and blank texts have size 0 and take nothing. A null source is a source of
its own. Rows that repeat an id and its text are separate copies with equal
rank. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import written
from reelrank.llm.words import word_list
from reelrank.session import bounded_broadcast

# Sources in order of their names weigh so much, over and over.
SOURCE_WEIGHTS = (5, 2, 1)
# The mix's words as a share of all words, and how often a document may enter at most.
MIX_SHARE, MOST_COPIES = 1.5, 2
# A text twice as long as another is 2 to this power times as likely to be drawn.
LENGTH_POWER = 0.25


def share_out(rows: DataFrame, within: Sequence[str], total: Column, weight: str, cap: str) -> DataFrame:
    """``rows`` with ``share``: its part of ``total`` by ``weight``, none above its ``cap``.

    What a cap cuts off is shared among the others by weight, until none is
    above. ``within`` names the columns of rows that share one total.

    The level that weights are multiplied with is the largest that results when
    only the first rows, by cap per weight, are held at their caps.
    """
    order = Window.partitionBy(*within).orderBy(F.col(cap) / F.col(weight), *[c for c in rows.columns if c not in (cap, weight)])
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum(weight).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = rows.withColumn("_level", (total - capped) / weights)
    level = F.max("_level").over(Window.partitionBy(*within))
    return levels.withColumn("share", F.least(F.col(cap).cast("double"), level * F.col(weight))).drop("_level")


def source_targets(sources: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS, share: float = MIX_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (``source``, ``source_size``: one row each) with ``target``, the words that the mix takes of each."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights))).withColumn("cap", most * F.col("source_size"))
    total = share * F.sum("source_size").over(Window.partitionBy())
    return share_out(weighted.withColumn("total", total), [], F.col("total"), "weight", "cap").select("source", "source_size", F.col("share").alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most: int = MOST_COPIES,
    length_power: float = LENGTH_POWER,
    seed: int = 42,
) -> DataFrame:
    """How often each row of ``docs`` (``doc_id``, ``source``, ``text``) enters the mix.

    Columns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted of its source) and ``copies``.
    """
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 11) + 0.5) / float(1 << 53)
    size = F.size(word_list(docs["text"])).cast("long")
    rows = docs.select(docs["doc_id"].alias("doc_id"), docs["source"].alias("source"), size.alias("size"), random.alias("random"))
    # Texts of like length share a chance: 64 lengths at most for each source.
    rows = written(rows.withColumn("length", F.when(F.col("size") > 0, F.floor(F.log2("size"))).otherwise(-1).cast("int")), "text-sizes")

    lengths = written(rows.groupBy("source", "length").agg(F.sum("size").alias("words"), F.count("*").alias("n")), "length-sums")
    sizes = lengths.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("n").alias("n_docs"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most)
    # Half a word more or less is rounding: no ranking could tell which document it belongs to.
    whole = F.when(F.col("source_size") > 0, F.floor((F.col("target") + 0.5) / F.col("source_size"))).otherwise(0).cast("int")
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    targets = targets.withColumn("whole", whole).withColumn("rest", F.when(rest >= 0.5, rest).otherwise(0.0))
    wanted = lengths.where("words > 0").join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    wanted = wanted.withColumn("weight", F.col("words") * F.pow(F.lit(2.0), length_power * F.col("length")))
    wanted = share_out(wanted.select("source", "length", "words", "weight", "rest"), ["source"], F.col("rest"), "weight", "words")
    chances = wanted.select(F.col("source").alias("s"), F.col("length").alias("l"), (F.col("share") / F.col("words")).alias("chance"))
    per_source = targets.join(sizes.select(F.col("source").alias("s"), "n_docs"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    per_source = written(per_source.withColumnRenamed("source", "s"), "source-targets")

    same_source = F.col("source").eqNullSafe(F.col("s"))
    ranked = rows.join(bounded_broadcast(written(chances, "chances")), same_source & (F.col("length") == F.col("l")), "left").drop("s", "l")
    ranked = ranked.join(bounded_broadcast(per_source), same_source).drop("s")
    # The ratio q of both odds as q / (1 + q), which lies from 0 to 1. Texts without words have no chance.
    chance = F.least(F.coalesce("chance", F.lit(0.0)), F.lit(1.0))
    drawn, missed = F.col("random") * (1 - chance), (1 - F.col("random")) * chance
    ranked = ranked.withColumn("rank", drawn / (drawn + missed))
    ranked = ranked.withColumn("range", F.floor(F.col("rank") * F.ceil(F.sqrt("n_docs"))))

    sums = ranked.where("rest > 0").groupBy("source", "range", "rest").agg(F.sum("size").alias("words"))
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    ends = sums.withColumn("up_to", up_to).where("up_to >= rest").groupBy("source").agg(F.min(F.struct("range", (F.col("up_to") - F.col("words")).alias("before"))).alias("end"))
    ranked = ranked.join(bounded_broadcast(written(ends.withColumnRenamed("source", "s"), "range-ends")), same_source, "left").drop("s")
    # Without an end, nothing is left to draw, or rounding left the whole source a little short of the rest.
    settled = ranked.where("end is null or range <> end.range").withColumn("drawn", F.expr("end is null or range < end.range"))
    head = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    # A document belongs to the head if the sum is nearer to the rest with it than without it.
    last = ranked.where("range = end.range").withColumn("drawn", F.col("end.before") + head - F.col("size") / 2 <= F.col("rest"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.when(F.col("drawn") & (F.col("chance") > 0), 1).otherwise(0)).otherwise(0)
    return settled.unionByName(last).select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
