"""Mixing sources to target weights by repeating documents.

Words are summed per source, targets follow from the weights, and each source
gets a repetition rate: target over size. A document is taken ``floor(rate)``
times, plus once more when a seeded hash of its id falls under the fraction, so
a rerun takes the same copies. Of several hash seeds each source uses the one
whose taken words come nearest to its target; their sums come from one aggregate.

Everything that iterates works on one row per source. Rates are joined back to
the documents on the source, where adaptive execution broadcasts them when they
are small and splits a source that holds much of the corpus when they are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.core import materialize
from tessera.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources of ``sizes`` (one row per source) these weights in code point order, over and over, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))


def share_out(sizes: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target``: the total of ``source_size`` shared by ``weight``, at most ``max_repeats`` times each size.

    What sources cannot take is shared among the others by weight until no
    target is above its limit. Each step reads one row of sums.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = limit <= F.col("weight") * F.lit(level)
        n, taken, weight = sizes.agg(F.count_if(capped), F.sum(F.when(capped, limit)),
                                     F.sum(F.when(~capped, F.col("weight")))).first()
        if not weight:
            return sizes.withColumn("target", limit)
        if n == full:
            return sizes.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        full, level = n, (total - (taken or 0.0)) / weight


def drawn_by(docs: DataFrame) -> Column:
    """What a document's draw depends on: its id, or its text where it has none."""
    return F.coalesce(docs["doc_id"], F.xxhash64(docs["text"]))


def copies_of(key: Column, rate: Column, seed: Column) -> Column:
    """``floor(rate)`` copies, plus one when the seeded hash of the key, as a number in [0, 1), is under the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(key, seed), 11).cast("double") / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def source_rates(sized: DataFrame, weights: Sequence[float], max_repeats: float, seeds: int = SEEDS) -> DataFrame:
    """One row per source of ``sized`` (key, source, size): its size, target, repetition rate and hash seed.

    ``sized`` is read twice, so it should be a stored table.
    A source without words has target and rate 0. A NULL source is a source of its own.
    """
    sizes = materialize(cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights),
                        "mixing-sources")
    rate = F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))
    rates = share_out(sizes, max_repeats).select(
        F.col("source").alias("rated_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, rate).otherwise(0.0).alias("rate"))
    taken = sized.join(rates, sized["source"].eqNullSafe(rates["rated_source"])).groupBy(*rates.columns).agg(
        *[F.sum(F.col("size") * copies_of(F.col("key"), F.col("rate"), F.lit(s))).alias(f"t{s}") for s in range(seeds)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"t{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed"))
                                    for s in range(seeds)]))
    return materialize(taken.select(*rates.columns, nearest["seed"].alias("seed")), "mixing-rates")


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as its source's rate asks, with its own columns.

    Rows without words are part of no source's size; they follow their source's rate.
    """
    sized = docs.select(drawn_by(docs).alias("key"), "source", word_count(docs["text"]).alias("size"))
    rates = source_rates(materialize(sized, "mixing-documents"), weights, max_repeats)
    copies = copies_of(drawn_by(docs), rates["rate"], rates["seed"]).cast("int")
    numbered = docs.join(rates, docs["source"].eqNullSafe(rates["rated_source"])).select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.explode(F.array_repeat(F.lit(0), copies)))
    return numbered.select("doc.*")


def mixing_plan(spark: SparkSession, base: str) -> DataFrame:
    """Words taken of every document when sources weigh 5, 2, 1 in turn and none repeats over three times."""
    docs = read_table(spark, base, "documents")
    sized = materialize(docs.select("doc_id", drawn_by(docs).alias("key"), "source",
                                    word_count(docs["text"]).alias("size")), "mixing-documents")
    rates = source_rates(sized, (5, 2, 1), 3.0)
    taken = F.col("size") * copies_of(F.col("key"), F.col("rate"), F.col("seed"))
    return sized.join(rates, sized["source"].eqNullSafe(rates["rated_source"])).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"))
