"""Mixing sources to target weights along a curriculum that changes over the training run.

A source's weight at time t of the run (0 to 1) is a straight line; its
integral is the source's share of all training words.  The words of a source,
read in a fixed random order and started over when they run out, meet that
demand one after another, so inverting the integral gives each document the
time at which it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from strata.llm.running_totals import with_running_total
from strata.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (1.0, 2.0, 3.0)
#: How far each of these weights moves from start to end: -0.5 starts at 1.5 times and ends at half of it.
SLOPES = (-0.5, 0.0, 0.5)
#: No source is read more often than this.
MOST_PASSES = 3


def _share_level(sources: DataFrame) -> float:
    """Words per unit of weight, so that all targets together make up all words though none exceeds its limit."""
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    if not total:
        return 0.0
    level, before = total / weight, -1.0
    limit = F.col("source_size") * MOST_PASSES
    while level > before:  # each step limits at least one more source, or ends
        before, full = level, limit <= F.col("weight") * F.lit(level)
        limited, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        level = (total - (limited or 0)) / free if free else level
    return level


def time_of(share: Column, slope: Column) -> Column:
    """When ``share`` of a source's demand is met: the inverse of (1 - slope) * t + slope * t**2."""
    root = F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share)
    return F.when(slope == 0, share).otherwise((root - (1 - slope)) / (2 * slope) + 0.0)


def mix_sources(documents: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = WEIGHTS, slopes: Sequence[float] = SLOPES) -> DataFrame:
    """One row per input row: id, source, size, source_size, target, taken, starts_at and slope.

    ``size`` counts words.  A source's ``target`` is its weight's share of all
    words, at most ``MOST_PASSES`` times its size; what it can't use goes to the
    others by weight.  ``taken`` is how many words of the document the mix
    reads, repeats counted: whole passes, and a last one that ends within one
    document.  ``starts_at`` is the run's time at which it is first read, null
    if it is never read.  A null text has size 0, a null source is a source of
    its own, after the others.  The order within a source comes from a hash of
    id and size, so reruns agree; repeated rows are read alike.
    """
    sized = documents.select(F.col(id).alias("id"), F.col(source).alias("source"),
                             F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    # Sources follow each other and hot ones are spread over many ranges; the id settles equal hashes.
    order = [F.col("source").asc_nulls_last(), F.xxhash64("id", "size"), F.col("id")]
    placed = stored(with_running_total(sized, order, F.col("size"), "place"))
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("source_start"))
    numbered = with_running_total(sources, [F.col("source").asc_nulls_last()], F.lit(1), "number")
    pick = lambda values: F.element_at(F.array(*map(F.lit, map(float, values))), (F.col("number") % len(values) + 1).cast("int"))
    numbered = stored(numbered.withColumns({"weight": pick(weights), "slope": pick(slopes)}))
    target = F.least(F.col("source_size") * F.lit(float(MOST_PASSES)), F.col("weight") * F.lit(_share_level(numbered)))
    targets = numbered.select(F.col("source").alias("s"), "source_size", "source_start", "slope", target.alias("target"))

    demand, at = F.round("target").cast("long"), F.col("place") - F.col("source_start")
    passes = F.when(F.col("source_size") > 0, F.floor(demand / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.lit(0), F.least(F.col("size"), demand - passes * F.col("source_size") - at))
    taken = (passes * F.col("size") + last).cast("long")
    return placed.join(targets, F.expr("source <=> s")).select(
        F.col("id").alias(id), "source", "size", "source_size", "target", taken.alias("taken"),
        F.when(taken > 0, time_of(F.try_divide(at, demand), F.col("slope"))).alias("starts_at"),
        "slope", F.try_divide("source_size", demand).alias("pass_share"), F.try_divide(at, demand).alias("share_before"))


def in_training_order(documents: DataFrame, mix: DataFrame, id: str = "doc_id") -> DataFrame:
    """The documents as the mix reads them, once per pass, range-sorted by the time of reading.

    Columns are those of ``documents``; the last, partial reading is a whole row.
    """
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    reads = (mix.where("taken > 0").select(F.col(id).alias("__id"), "slope", "pass_share", "share_before",
                                           F.explode(F.sequence(F.lit(0), copies - 1)).alias("__pass"))
             .select("__id", time_of(F.least(F.lit(1.0), F.col("share_before") + F.col("__pass") * F.col("pass_share")), F.col("slope")).alias("__time")))
    joined = documents.join(reads, F.col(id).eqNullSafe(F.col("__id")))
    return joined.repartitionByRange("__time", "__id").sortWithinPartitions("__time", "__id").select(*documents.columns)
