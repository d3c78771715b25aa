"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words. A source with a target of r times its size takes every
document floor(r) times; the rest of the target is a random sample of its documents, in which long
documents have better chances than short ones. Documents are ranked by their random odds over the
odds of being included, and taken in that order until the target is reached, which fixes the size
of the sample while keeping the chances. The order statistic comes from a hash, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import never_null, stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Words that each source should give, from ``source`` and ``source_size``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and share the words
    of all sources. No target exceeds ``most`` times its source; what is cut there goes to the
    others by weight. That ends at one rate per unit of weight: the largest one that is reached
    when sources are cut in order of their size per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighted = sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1) \
        .withColumn("room", most * F.col("source_size") / F.col("weight"))
    left = F.sum("source_size").over(everything) - (F.sum(most * F.col("source_size")).over(by_room) - most * F.col("source_size"))
    weights = F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight")
    return weighted.withColumn("rate", left / weights).withColumn("rate", F.max("rate").over(everything)) \
        .select(*sizes.columns, F.least(most * F.col("source_size"), F.col("rate") * F.col("weight")).alias("target"))


def inclusion_chance(rate: Column, size: Column, mean_size: Column) -> Column:
    """Chance of a document to be sampled: its odds are those of ``rate``, in proportion to its size.

    One more word on both sides gives documents without words a chance too.
    """
    odds = rate / (1 - rate) * (size + 1) / (mean_size + 1)
    return odds / (1 + odds)


def pareto_rank(chance: Column, draw: Column) -> Column:
    """Random odds over inclusion odds, mapped to 0..1; ``draw`` is uniform in 0..1."""
    ratio = draw / (1 - draw) * (1 - chance) / chance
    return ratio / (1 + ratio)


def mix_sources(docs: DataFrame, most: float = 3.0, seed: int = 1, steps: int = 4096) -> DataFrame:
    """How often each document of ``docs`` enters the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns a row per row: ``doc_id``,
    ``text_key`` (hash of the text), ``source``, ``size`` (words of the text, null: 0),
    ``source_size``, ``target`` (words wanted of its source), ``copies`` (0 to ``most``, whole) and
    ``taken`` (``size`` times ``copies``). The words taken from a source differ from its target by
    half of one document's size at most. Null is a source of its own. Documents without words count
    with copies like the others of their source, but take no words; a source without words has
    target 0 and gives nothing.

    The running total that ends a source's sample is built from totals of ``steps`` rank ranges,
    so only the range that holds the end is ever ordered.
    """
    text_key = F.xxhash64("text")
    rows = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_key.alias("text_key"), "source",
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    targets = stored(source_targets(sizes, most), "targets").withColumnRenamed("source", "name")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A target within rounding of a whole number of copies needs no sample.
    whole = F.floor(rate + 1e-9)
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text_key", F.lit(seed)), 11) + 0.5) / F.lit(2.0**53)
    ranked = rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name") \
        .withColumn("whole", whole).withColumn("chance", inclusion_chance(F.greatest(rate - F.col("whole"), F.lit(0.0)), F.col("size"), F.col("mean_size"))) \
        .withColumn("rank", F.when(F.col("chance") > 0, pareto_rank(F.col("chance"), draw))) \
        .withColumn("step", F.floor(F.col("rank") * steps))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    totals = ranked.where("chance > 0").groupBy("source", "step").agg(F.sum("size").alias("words"), F.first(wanted).alias("wanted"))
    running = totals.withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("step")) - F.col("words"))
    last = running.where("before < wanted and before + words >= wanted").select(
        F.col("source").alias("name"), F.col("step").alias("last"), F.col("before"), F.col("wanted")).groupBy("name").agg(
        F.min("last").alias("last"), F.min("before").alias("before"), F.min("wanted").alias("wanted"))
    placed = ranked.join(last, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    order = Window.partitionBy("source", "step").orderBy("rank", "size", "doc_id")
    ending = placed.where(F.col("step") == F.col("last")).withColumn("middle", F.col("before") + F.sum("size").over(order) - F.col("size") / 2) \
        .withColumn("copies", F.col("whole") + (F.col("middle") < F.col("wanted")).cast("bigint")).drop("middle")
    rest = placed.where(~F.coalesce(F.col("step") == F.col("last"), F.lit(False))).withColumn(
        "copies", F.col("whole") + F.coalesce((F.col("chance") > 0) & (F.col("last").isNull() | (F.col("step") < F.col("last"))), F.lit(False)).cast("bigint"))
    return ending.unionByName(rest).select("doc_id", "text_key", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix_sources`` takes it."""
    keys = ["id", "key", "from"]
    copies = mix_sources(docs, **options).select(never_null("doc_id").alias("id"), F.col("text_key").alias("key"), never_null("source").alias("from"), "copies") \
        .groupBy(*keys).agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).where("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"), never_null("doc_id").alias("id"), F.xxhash64("text").alias("key"), never_null("source").alias("from"))
    found = rows.join(copies, keys)
    # Rows repeated in full share their copies: the first ones take what does not divide evenly.
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0)))
    own = F.floor((F.col("copies") + F.col("rows") - F.col("place")) / F.col("rows")).cast("int")
    return found.withColumn("place", place).withColumn("own", own).where("own > 0").select(F.explode(F.array_repeat("row", F.col("own"))).alias("row")).select("row.*")
