"""Exact top-k search by inner product with a pivot table instead of an index tree.

Distances from every vector to a few pivots are computed once. For a query
q and a vector v, no pivot p lets their distance be less than |d(q, p) - d(v, p)|;
the largest of these lower bounds gives an upper bound of their inner product,
because q.v = (|q|^2 + |v|^2 - d(q, v)^2) / 2. Candidates are scored in the order
of that bound, and a query stops at the first one whose bound is under its k-th
best score, so the result is exact.

Queries and candidates are packed into blocks of bounded size. A task scores one
pair of blocks and returns the k best of each query, which a ranked window merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.grouping import whole_groups
from tessera.operators.core import materialize
from tessera.sources.tables import read_table

PIVOTS = 32
QUERY_BLOCK = 1_024
CANDIDATE_BLOCK = 16_384
FIRST_STEP = 256


def usable(vector: Column) -> Column:
    """True for vectors without NULL, NaN or infinite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd


def quantised(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _packed(rows: DataFrame, block: int, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Blocks of about ``block`` rows: ids, vectors and distances to the pivots as binary values."""
    blocks = max(1, -(-rows.count() // block))
    dealt = rows.withColumn("width", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, number in whole_groups(batches, ["width", "block"]):
            for _, part in batch.groupby(number):
                part = part.sort_values("vec_id")
                vectors = np.stack(part["vector"].tolist()).astype("float64")
                width = vectors.shape[1]
                yield pd.DataFrame({
                    "width": [width], "block": [part["block"].iloc[0]],
                    "ids": [part["vec_id"].to_numpy("int64").tobytes()], "vectors": [vectors.tobytes()],
                    "table": [distances(vectors, pivots[width]).tobytes()]})

    return materialize(dealt.repartition("width", "block").sortWithinPartitions("width", "block")
                       .select("width", "block", "vec_id", "vector")
                       .mapInPandas(pack, "width int, block long, ids binary, vectors binary, table binary"), "vectors")


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances, one row per pivot."""
    squares = (pivots**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1) - 2 * pivots @ vectors.T
    return np.sqrt(np.maximum(squares, 0))


def best_in_block(query: np.ndarray, query_table: np.ndarray, own: int, k: int, ids: np.ndarray, vectors: np.ndarray,
                  norms: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates of one query, ties to the smaller id. ``ids`` ascend."""
    nearest = np.zeros(len(ids))
    for to_query, to_candidates in zip(query_table, table):
        np.maximum(nearest, np.abs(to_candidates - to_query), out=nearest)
    bounds = (query @ query + norms - nearest**2) / 2 + 0.5  # scores are whole numbers; the half covers rounding
    bounds[ids == own] = -np.inf
    left = np.flatnonzero(bounds > -np.inf)
    best, scores, step = np.zeros(0, dtype="int64"), np.zeros(0), max(FIRST_STEP, k)
    while len(left):
        if len(left) > step:
            order = np.argpartition(-bounds[left], step)
            now, left = left[order[:step]], left[order[step:]]
        else:
            now, left = left, left[:0]
        best, scores = np.concatenate([best, now]), np.concatenate([scores, vectors[now] @ query])
        if len(best) > 2 * k:  # drop what is under the k-th score before sorting
            high = scores >= np.partition(scores, -k)[-k]
            best, scores = best[high], scores[high]
        order = np.lexsort((best, -scores))[:k]
        best, scores, step = best[order], scores[order], step * 2
        if len(best) == k:
            left = left[bounds[left] >= scores[-1]]
    return ids[best], scores.astype("int64")


def top_k_search(queries: DataFrame, candidates: DataFrame, k: int, pivots: int = PIVOTS) -> DataFrame:
    """The k candidates with the highest inner product of every query: query_id, rank, vec_id, score.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers. Rows
    with a NULL id take no part, a query never finds its own id, and vectors are
    only compared with others of their length. Ties go to the smaller id.
    """
    queries, candidates = (t.where("vec_id is not null and size(vector) > 0") for t in (queries, candidates))
    widths = [r[0] for r in candidates.select(F.size("vector")).distinct().collect()]
    chosen = {}
    for width in widths:
        rows = candidates.where(F.size("vector") == width).orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
        chosen[width] = np.array([r["vector"] for r in rows], dtype="float64")
    asked = _packed(queries.where(F.size("vector").isin(widths)), QUERY_BLOCK, chosen)
    known = _packed(candidates, CANDIDATE_BLOCK, chosen)
    blocks = (asked.agg(F.max("block")).first()[0] or 0) + 1
    pairs = known.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(
        asked.select("width", F.col("block").alias("asked"), F.col("ids").alias("query_ids"),
                     F.col("vectors").alias("query_vectors"), F.col("table").alias("query_table")), ["width", "asked"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                ids, query_ids = np.frombuffer(pair.ids, "int64"), np.frombuffer(pair.query_ids, "int64")
                vectors = np.frombuffer(pair.vectors).reshape(len(ids), -1)
                table, norms = np.frombuffer(pair.table).reshape(-1, len(ids)), (vectors**2).sum(axis=1)
                asked_vectors = np.frombuffer(pair.query_vectors).reshape(len(query_ids), -1)
                asked_table = np.frombuffer(pair.query_table).reshape(-1, len(query_ids))
                found = [best_in_block(asked_vectors[i], asked_table[:, i], query_ids[i], k, ids, vectors, norms, table)
                         for i in range(len(query_ids))]
                yield pd.DataFrame({"query_id": np.repeat(query_ids, [len(f[0]) for f in found]),
                                    "vec_id": np.concatenate([f[0] for f in found]),
                                    "score": np.concatenate([f[1] for f in found])})

    found = pairs.repartition("width", "asked", "block").mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on components scaled to whole numbers."""
    table = read_table(spark, base, "embeddings")
    vectors = materialize(table.where(usable(F.col("embedding"))).select(
        "vec_id", quantised(F.col("embedding"), 64).alias("vector")), "embeddings")
    return top_k_search(vectors.where("vec_id % 20 = 0"), vectors, k)
