"""Shards in Hilbert order, so that a filter on any of several columns skips files.

Each of the columns source, language and text size is cut into equal-depth bins.
The bins are coordinates on a grid, and the Hilbert curve through that grid puts
rows next to each other that are close in all of them. Cutting the order into
runs of equal length gives shards that each cover a small box of the grid, so
the minima and maxima in their Parquet footers exclude most files.

All of it is DataFrame work. The global position of a row is its place in its
range partition plus the rows of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.core import global_rank, materialize, with_scalar
from tessera.sources.tables import read_table

BITS = 5


def hilbert_index(axes: Sequence[Column], bits: int = BITS) -> Column:
    """Position of a grid cell on the Hilbert curve; each axis holds ``bits`` bits.

    Skilling's transform: from the highest bit down, exchange or invert the
    lower bits of the first axis by each axis's bit; then Gray-code the axes and
    read their bits in turn.
    """
    n = len(axes)
    steps = F.array(*[F.struct(F.lit(1 << bit).alias("q"), F.lit(axis).alias("i"))
                      for bit in range(bits - 1, 0, -1) for axis in range(n)])

    def step(x: Column, s: Column) -> Column:
        low = s["q"] - 1
        first, own = F.element_at(x, 1), F.element_at(x, s["i"] + 1)
        swapped = first.bitwiseXOR(own).bitwiseAND(low)
        is_set = own.bitwiseAND(s["q"]) != 0
        return F.transform(x, lambda v, k: F.when(
            is_set, F.when(k == 0, v.bitwiseXOR(low)).otherwise(v)
        ).otherwise(F.when((k == 0) | (k == s["i"]), v.bitwiseXOR(swapped)).otherwise(v)))

    turned = F.aggregate(steps, F.array(*[a.cast("int") for a in axes]), step)
    gray = F.aggregate(turned, F.array().cast("array<int>"), lambda done, v: F.array_append(
        done, v.bitwiseXOR(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)))))

    def correction(last: Column) -> Column:
        flip = F.lit(0)
        for bit in range(bits - 1, 0, -1):
            flip = flip.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << bit)) != 0, (1 << bit) - 1).otherwise(0))
        return flip

    def interleave(x: Column) -> Column:
        flip, index = correction(F.element_at(x, -1)), F.lit(0).cast("long")
        for bit in range(bits - 1, -1, -1):
            for axis in range(n):
                one = F.shiftright(F.element_at(x, axis + 1).bitwiseXOR(flip), bit).bitwiseAND(F.lit(1))
                index = index * 2 + one
        return index

    return F.element_at(F.transform(F.array(gray), interleave), 1)


def _edges_below(edges: Column, code: Column) -> Column:
    return F.coalesce(F.size(F.filter(edges, lambda edge: edge < code)), F.lit(0))


def _with_value_ranks(packed: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the rank of the row's value of ``column`` among its distinct values, NULL first."""
    values = packed.select(F.col(f"row.{column}").alias("value")).distinct()
    ranks = materialize(global_rank(values, [F.asc_nulls_first("value")], name), "value-ranks")
    return packed.join(ranks, packed[f"row.{column}"].eqNullSafe(ranks["value"])).drop("value")


def hilbert_positions(rows: DataFrame, text_columns: Sequence[str], number_columns: Sequence[str], key: str,
                      bits: int = BITS) -> DataFrame:
    """Add ``position`` (from 0) of every row in Hilbert order and ``total``, the number of rows.

    Ties in the curve index are ordered by ``key`` and then by all other
    columns. NULL falls into the lowest bin. ``rows`` is read several times, so
    it should be a stored table.
    """
    coded = rows.select(F.struct(*[F.col(c) for c in rows.columns]).alias("row"), *[
        F.coalesce(F.col(c).cast("long"), F.lit(-1)).alias(f"number_{i}") for i, c in enumerate(number_columns)])
    for i, c in enumerate(text_columns):
        coded = _with_value_ranks(coded, c, f"text_{i}")
    names = [*[f"text_{i}" for i in range(len(text_columns))], *[f"number_{i}" for i in range(len(number_columns))]]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    edges = coded.agg(*[F.percentile_approx(n, shares, 10_000).alias(f"edges_{n}") for n in names])
    bins = [_edges_below(F.col(f"edges_{n}"), F.col(n)) for n in names]
    indexed = with_scalar(coded, edges).select("row", hilbert_index(bins, bits).alias("curve_index"))
    order = [F.col("curve_index"), F.col(f"row.{key}"), *[F.col(f"row.{c}") for c in rows.columns if c != key]]
    ranked = global_rank(indexed, order, "position", total_name="total")
    return ranked.select("row.*", (F.col("position") - 1).alias("position"), "total")


def even_runs(position: Column, total: Column, shards: int) -> tuple[Column, Column]:
    """Shard and slot of a position when ``total`` rows are cut into ``shards`` runs that differ by one row at most."""
    short, longer = F.floor(total / F.lit(shards)), total % F.lit(shards)
    edge = longer * (short + 1)
    shard = F.when(position < edge, F.floor(position / (short + 1))).otherwise(
        longer + F.floor((position - edge) / F.greatest(short, F.lit(1))))
    start = F.when(shard < longer, shard * (short + 1)).otherwise(edge + (shard - longer) * short)
    return shard.cast("int"), (position - start).cast("long")


def hilbert_shards(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document; shards hold equal row counts, at most one apart."""
    docs = read_table(spark, base, "documents")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", "source", "lang", (F.length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    placed = hilbert_positions(materialize(rows, "shard-rows"), ["source", "lang"], ["size"], "doc_id")
    shard, slot = even_runs(F.col("position"), F.col("total"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), shard.alias("shard"),
                         slot.alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
