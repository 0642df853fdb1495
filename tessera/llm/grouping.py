"""Helpers for work on groups of rows: batches that end between groups, blocks of large groups, parts joined by links."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Batches of a partition sorted by ``keys``, cut between groups, each with its rows' group numbers."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        changes = _changes(batch, keys)
        if held and _same_key(held[-1], batch, keys) and not changes.any():
            held.append(batch)
            continue
        cut = int(np.flatnonzero(changes)[-1]) + 1 if changes.any() else 0
        ready = pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
        held = [batch.iloc[cut:]]
        if len(ready):
            yield ready, _numbers(ready, keys)
    if held:
        ready = pd.concat(held, ignore_index=True)
        yield ready, _numbers(ready, keys)


def _changes(rows: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """True at i where row i + 1 starts another group."""
    return np.logical_or.reduce([rows[k].to_numpy()[1:] != rows[k].to_numpy()[:-1] for k in keys])


def _same_key(before: pd.DataFrame, after: pd.DataFrame, keys: Sequence[str]) -> bool:
    return all(before[k].iloc[-1] == after[k].iloc[0] for k in keys)


def _numbers(rows: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(_changes(rows, keys))])


def in_block_pairs(rows: DataFrame, key: str, size: str, member: str, block: int) -> DataFrame:
    """Split large groups: a group of over ``block`` members goes to every pair of its blocks.

    Adds ``low`` and ``high``, the pair, and ``own``, the row's own block. Any
    two members of a group meet: in the pair of their two blocks, or in pair
    (b, b) if they share block b.
    """
    blocks = F.ceil(F.col(size) / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64(F.col(member)), blocks).cast("int")
    return (rows.withColumn("own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("own", "_other")).withColumn("high", F.greatest("own", "_other")).drop("_other"))


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and the given links: the smallest node of each one's component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = f"_{name}"
    return name
