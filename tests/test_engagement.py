"""Engagement models: topics among the features, shares kept by the split, and the evaluated models saved."""

from __future__ import annotations

import os
import tempfile

from tessera.operators import learning as ML


def test_stratified_split_keeps_every_class_share(spark):
    sizes = {"common": 1000, "rare": 10, "rarer": 3, "single": 1, None: 20}
    rows = [(i, kind) for i, kind in enumerate(k for k, n in sizes.items() for _ in range(n))]
    df = spark.createDataFrame(rows, "i int, kind string")
    train, test = (dict(side.groupBy("kind").count().collect())
                   for side in ML.split_train_test(df, ["i"], 0.2, stratify="kind"))
    assert test == {"common": 200, "rare": 2, "rarer": 1, None: 4}
    assert {k: train[k] + test.get(k, 0) for k in train} == sizes
