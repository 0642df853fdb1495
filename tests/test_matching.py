"""Best matches between vectors against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import matching


@pytest.mark.parametrize("k", [3, 60])
def test_best_matches_equal_those_of_all_pairs(spark, k):
    rng = np.random.default_rng(1)
    rows, others = rng.normal(size=(70, 5)), rng.normal(size=(40, 5)) * rng.exponential(size=(40, 1))
    tables = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(t)], "id int, features array<float>")
              for t in (rows, others)]
    found = {(r["id"], r["rank"]): r["match"] for r in matching.best_matches(*tables, k).collect()}
    order = np.argsort(-(rows @ others.T), axis=1)[:, :k]
    assert found == {(i, r + 1): int(m) for i, ms in enumerate(order) for r, m in enumerate(ms)}


def test_vectors_too_short_for_a_list_are_not_compared():
    lists = matching._Lists(1)
    lists.add_rows(np.array([7]), np.array([[3.0, 4.0]], dtype="float32"))
    lists.close()
    lists.offer(np.array([1]), np.array([[1.0, 1.0]], dtype="float32"), 2 ** 0.5)
    lists.offer(np.array([2]), None, 1.0)  # at most 5, and the list holds 7
    assert lists.result().to_pylist() == [{"id": 7, "rank": 1, "match": 1, "score": 7.0}]


def test_equal_scores_are_listed_by_descending_id(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.3])], "id int, features array<float>")
    others = spark.createDataFrame([(i, [0.7, 0.1]) for i in (5, 3, 9, 4)], "id int, features array<float>")
    assert [r["match"] for r in matching.best_matches(rows, others, 3).orderBy("rank").collect()] == [9, 5, 4]
