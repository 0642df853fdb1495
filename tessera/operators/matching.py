"""For every vector of one table, the vectors of another with the largest inner products.

The vectors looked for are compared in order of their length. An inner product is at
most the product of both lengths, so a row is done once the remaining vectors are too
short to enter its list. The result is that of comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 1 << 17
STEP_ROWS = 512


def _ranked(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Numbers in the order of the scores, equal ones in that of the ids; they hold both."""
    bits = (scores + np.float32(0)).view("int32")
    return np.where(bits < 0, bits ^ 0x7FFFFFFF, bits).astype("int64") << 32 | (ids.astype("int64") + (1 << 31))


def _unranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = (keys >> 32).astype("int32")
    return ((keys & 0xFFFFFFFF) - (1 << 31)).astype("int32"), np.where(bits < 0, bits ^ 0x7FFFFFFF, bits).view("float32")


class _Lists:
    """The best matches so far of the rows of one group."""

    def __init__(self, k: int):
        self.k, self.ids, self.vectors, self.best = k, [], [], None

    def add_rows(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids.append(ids)
        self.vectors.append(vectors)

    def close(self) -> None:
        self.ids, self.vectors = np.concatenate(self.ids), np.concatenate(self.vectors)
        self.lengths = np.linalg.norm(self.vectors.astype("float64"), axis=1)
        self.best = np.full((len(self.ids), self.k), _ranked(np.array(0), np.array(-np.inf, dtype="float32")))
        self.lowest = np.full(len(self.ids), -np.inf, dtype="float32")

    def offer(self, ids: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        most = self.lengths * longest
        margin = most * 1e-5  # covers the rounding of single precision
        open_rows = np.flatnonzero(most + margin >= self.lowest)
        for start in range(0, len(open_rows), STEP_ROWS):
            rows = open_rows[start:start + STEP_ROWS]
            rows = rows[(self.vectors[rows] @ vectors.T).max(axis=1) + margin[rows] >= self.lowest[rows]]
            # Summed in a fixed order, so that equal vectors have equal scores wherever they stand.
            scores = np.zeros((len(rows), len(ids)), dtype="float32")
            for left, right in zip(self.vectors[rows].T, vectors.T):
                scores += left[:, None] * right
            keys = np.concatenate([self.best[rows], _ranked(ids, scores)], axis=1)
            self.best[rows] = np.partition(keys, -self.k, axis=1)[:, -self.k:]
            self.lowest[rows] = _unranked(self.best[rows].min(axis=1))[1]

    def result(self) -> pa.RecordBatch:
        matches, scores = _unranked(np.sort(self.best, axis=1)[:, ::-1].ravel())
        found = np.isfinite(scores)
        ranks = np.tile(np.arange(1, self.k + 1, dtype="int32"), len(self.ids))
        return pa.RecordBatch.from_arrays(
            [pa.array(a[found]) for a in (np.repeat(self.ids, self.k), ranks, matches, scores)],
            names=["id", "rank", "match", "score"])


def _matched(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, lists = None, None
        for batch in batches:
            groups, lengths, ids = (batch.column(c).to_numpy() for c in ("group", "length", "id"))
            vectors = batch.column("features").flatten().to_numpy().reshape(len(ids), -1)
            looking = np.isinf(lengths)
            cuts = np.flatnonzero((np.diff(groups) != 0) | (np.diff(looking.astype("int8")) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(ids)]):
                if groups[start] != current:
                    if lists and lists.best is not None:
                        yield lists.result()
                    current, lists = groups[start], _Lists(k)
                if looking[start]:
                    lists.add_rows(ids[start:end], vectors[start:end])
                elif len(lists.ids):
                    if lists.best is None:
                        lists.close()
                    lists.offer(ids[start:end], vectors[start:end], lengths[start])
        if lists and lists.best is not None:
            yield lists.result()

    return run


def best_matches(rows: DataFrame, others: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of ``others`` with the largest inner product for each of ``rows``: id, rank, match, score.

    Both tables have an int ``id`` and ``features``, an array of floats. Equal
    scores are listed by descending id. The rows are dealt
    into groups of at most about 131,000; every group reads the other table once, in a stream.
    """
    groups = max(2 * rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // GROUP_ROWS))
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    looking = rows.select(F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"),
                          F.lit(float("inf")).alias("length"), "id", "features")
    offered = others.select("id", "features", length.alias("length")).select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "length", "id", "features")
    return looking.unionByName(offered).repartitionByRange(groups, "group").sortWithinPartitions(
        "group", F.desc("length"), "id").mapInArrow(_matched(k), "id int, rank int, match int, score float")
