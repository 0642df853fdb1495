"""Removal of byte strings that occur earlier in the corpus, with suffix arrays.

A string of ``length`` bytes is a window. All windows are dealt into runs: the
windows of a run share the smallest hash of a short byte string inside them, their
anchor. Equal windows have equal anchors, so they meet in the same shard when runs
are dealt by anchor. There, equal runs are settled at once: all but the first
start earlier. What is left are anchors with different runs. Their bytes are
fetched, each shard sorts the suffixes of its runs by induced sorting, and the
permuted common prefixes show which windows are equal; all but the first go.

Anchors under a very common passage would gather in one shard. If an anchor has
more than ``CROWD`` different runs, they are cut into single windows, and the
window's hash becomes the key. Equal runs and windows are reduced within each
task before they are dealt. Most of these windows stay alone under their key;
they have no equal, so only the others are sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.grouping import whole_groups
from tessera.llm.suffixes import permuted_common_prefixes, suffix_array
from tessera.operators.core import materialize
from tessera.sources.tables import read_table

LENGTH = 100
ANCHOR = 24
CROWD = 4_096
PIECE = 1 << 20
RUNS = "anchor long, run long, doc_id long, start long, windows int"
_BASE = 0x5851F42D4C957F2D


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random byte codes, and the powers of the hash base and of its inverse modulo 2**64."""
    codes = np.random.default_rng(11).integers(0, 2**64, size=256, dtype="uint64")
    up, down = np.full(2 * PIECE + 1, _BASE, dtype="uint64"), np.full(2 * PIECE + 1, pow(_BASE, -1, 2**64), dtype="uint64")
    up[0] = down[0] = 1
    return codes, np.cumprod(up), np.cumprod(down)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - width + reach], values[width - reach:]) if width > reach else values


def anchored_runs(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows in texts that stand end to end: anchor, hash of the run's bytes, start and number of windows."""
    byte_codes, up, down = _powers()
    codes = byte_codes[data]
    sums = np.concatenate([np.zeros(1, dtype="uint64"), np.cumsum(codes * up[:len(codes)])])
    grams = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(sums) - ANCHOR])
    lowest = _lowest(grams, length - ANCHOR + 1)
    n = len(lowest)
    ends = np.cumsum(sizes)
    inside = np.zeros(len(data) + 1, dtype="int32")
    fits = sizes >= length
    np.add.at(inside, (ends - sizes)[fits], 1)
    np.add.at(inside, (ends - length + 1)[fits], -1)
    inside = np.cumsum(inside)[:n] > 0
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = (lowest[1:] != lowest[:-1]) | (grams[:n - 1] == lowest[:-1]) | ~inside[:-1]
    fresh[np.minimum((ends - sizes)[fits], n - 1)] = True
    start = np.flatnonzero(inside & fresh)
    stops = np.flatnonzero(fresh | ~inside)
    following = np.searchsorted(stops, start, side="right")
    stop = np.append(stops, n)[following]
    run = _mixed((sums[stop + length - 1] - sums[start]) * down[start] + (stop - start).astype("uint64"))
    return lowest[start].view("int64"), run.view("int64"), start, stop - start


def _pieces(batch: pd.DataFrame, length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts as (doc_id, offset, bytes) in lots of about a megabyte; long texts are cut with an overlap."""
    lot, held = [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        raw = text.encode()
        for offset in range(0, max(1, len(raw) - length + 1), PIECE):
            piece = raw[offset:offset + PIECE + length - 1]
            if len(piece) < length:
                continue
            if held + len(piece) > PIECE and lot:
                yield lot
                lot, held = [], 0
            lot.append((doc_id, offset, piece))
            held += len(piece)
    if lot:
        yield lot


def _settle(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by keys, document and start: where a key begins, and which rows have an earlier equal."""
    first = np.ones(len(doc), dtype=bool)
    first[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    leader = np.flatnonzero(first)[np.cumsum(first) - 1]
    return first, (doc != doc[leader]) | (start != start[leader])


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """All runs of all texts. Runs with an earlier equal in the same lot are settled: their ``windows`` is negative."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lot in _pieces(batch, length):
                sizes = np.array([len(p[2]) for p in lot])
                data = np.frombuffer(b"".join(p[2] for p in lot), dtype="uint8")
                anchor, run, at, windows = anchored_runs(data, sizes, length)
                begin = np.cumsum(sizes) - sizes
                piece = np.searchsorted(begin, at, side="right") - 1
                doc = np.array([p[0] for p in lot], dtype="int64")[piece]
                start = at - begin[piece] + np.array([p[1] for p in lot])[piece]
                order = np.lexsort((start, doc, run, anchor))
                anchor, run, doc, start, windows = (x[order] for x in (anchor, run, doc, start, windows))
                _, repeated = _settle([anchor, run], doc, start)
                yield pd.DataFrame({"anchor": np.where(repeated, run + start + doc, anchor), "run": run, "doc_id": doc,
                                    "start": start, "windows": np.where(repeated, -windows, windows).astype("int32")})

    return docs.mapInPandas(cut, RUNS)


def _compare_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From runs sorted by anchor: those with an earlier equal, ``anchor`` NULL, and one of each kind where an anchor has several.

    Carries one row from batch to batch, so an anchor may have any number of runs.
    """
    held, told = None, False  # the first of the latest equal runs; whether it was returned already
    for batch in batches:
        settled = batch[batch["windows"] < 0]
        rows = batch[batch["windows"] > 0]
        if len(settled):
            yield settled.assign(anchor=None, windows=-settled["windows"])
        if not len(rows):
            continue
        if held is not None:
            rows = pd.concat([held, rows])
        anchor, run, doc, start = (rows[c].to_numpy() for c in ("anchor", "run", "doc_id", "start"))
        first, repeated = _settle([anchor, run], doc, start)
        new = np.append(True, anchor[1:] != anchor[:-1])
        group = np.cumsum(new) - 1
        several = np.bincount(group, first) > 1
        several[0] |= told
        open_runs = first & several[group]
        open_runs[0] &= not told
        yield rows[repeated].assign(anchor=None)
        yield rows[open_runs]
        told = bool(several[-1])
        latest = int(np.flatnonzero(first)[-1])
        held = rows.iloc[latest:latest + 1]


def single_windows(pieces: list[tuple[int, int, bytes]], length: int) -> pd.DataFrame:
    """The windows of ``pieces`` (doc_id, start, bytes), keyed by their hash; those with an earlier equal have no bytes."""
    byte_codes, up, down = _powers()
    sizes = np.array([len(p[2]) for p in pieces])
    text = b"".join(p[2] for p in pieces)
    codes = byte_codes[np.frombuffer(text, dtype="uint8")]
    sums = np.concatenate([np.zeros(1, dtype="uint64"), np.cumsum(codes * up[:len(codes)])])
    counts = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[piece] + offset
    key = _mixed((sums[at + length] - sums[at]) * down[at]).view("int64")
    doc = np.array([p[0] for p in pieces], dtype="int64")[piece]
    start = np.array([p[1] for p in pieces], dtype="int64")[piece] + offset
    order = np.lexsort((start, doc, key))
    key, doc, start, at = (x[order] for x in (key, doc, start, at))
    _, repeated = _settle([key], doc, start)
    return pd.DataFrame({"key": np.where(repeated, key + start + doc, key), "doc_id": doc, "start": start,
                         "piece": [None if r else text[i:i + length] for i, r in zip(at.tolist(), repeated.tolist())]})


def _fetched(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of the given runs, keyed by anchor, or by window where an anchor has too many runs."""
    crowds = runs.groupBy("anchor").agg((F.count(F.lit(1)) > CROWD).alias("crowded"))
    wanted = runs.join(crowds, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, crowded, held = [], [], 0
            for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
                raw = text.encode()
                for run in runs:
                    start = run["start"]
                    piece = raw[start:start + run["windows"] + length - 1]
                    if not run["crowded"]:
                        found.append((run["anchor"], doc_id, start, piece))
                        continue
                    if held + len(piece) > PIECE and crowded:
                        yield single_windows(crowded, length)
                        crowded, held = [], 0
                    crowded.append((doc_id, start, piece))
                    held += len(piece)
            if crowded:
                yield single_windows(crowded, length)
            yield pd.DataFrame(found, columns=["key", "doc_id", "start", "piece"])

    return docs.join(wanted.hint("merge"), "doc_id").select("doc_id", "text", "runs").mapInPandas(
        cut, "key long, doc_id long, start long, piece binary")


def repeated_windows(pieces: list[bytes], doc: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows in ``pieces`` that stand earlier in another one: index of the piece and offset in it."""
    sizes = np.array([len(p) for p in pieces])
    codes = np.frombuffer(b"\0".join(pieces) + b"\0", dtype="uint8").astype("uint16") + 1
    ends = np.cumsum(sizes + 1) - 1
    codes[ends] = 0
    array = suffix_array(codes, 2 * length)
    shared = permuted_common_prefixes(codes, array)
    piece = np.searchsorted(ends, array, side="left")
    offset = array - (ends - sizes)[piece]
    whole = offset + length <= sizes[piece]
    array, piece, offset = array[whole], piece[whole], offset[whole]
    group = np.cumsum(shared[array] < length)
    order = np.lexsort((start[piece] + offset, doc[piece], group))
    piece, offset, group = piece[order], offset[order], group[order]
    _, repeated = _settle([group], doc[piece], start[piece] + offset)
    return piece[repeated], offset[repeated]


def _sorted_shards(fetched: DataFrame, length: int) -> DataFrame:
    """Windows with an earlier equal, found with one suffix array per lot of whole shards."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, _ in whole_groups(batches, ["key"]):
            settled = rows["piece"].isna()
            yield rows[settled].assign(windows=1)[["doc_id", "start", "windows"]]
            rows = rows[~settled]
            rows = rows[rows["key"].duplicated(keep=False)]  # a piece alone under its key has no equal
            if len(rows):
                doc, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
                piece, offset = repeated_windows(rows["piece"].tolist(), doc, start, length)
                place = pd.DataFrame({"doc_id": doc[piece], "start": start[piece] + offset}).sort_values(["doc_id", "start"])
                fresh = (place.diff() != [0, 1]).any(axis=1).to_numpy()
                cuts = np.flatnonzero(fresh)
                yield place[fresh].assign(windows=np.diff(np.append(cuts, len(place))))

    return (fetched.repartition("key").sortWithinPartitions("key", "doc_id", "start")
            .mapInPandas(search, "doc_id long, start long, windows int"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document with repeats: doc_id and ``repeats``, runs (start, windows) of windows that start earlier elsewhere."""
    known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    runs = _runs(known, length).repartition("anchor").sortWithinPartitions("anchor", "run", "doc_id", "start")
    compared = materialize(runs.mapInPandas(_compare_runs, RUNS), "runs")
    unsettled = compared.where("anchor is not null").select("anchor", "doc_id", "start", "windows")
    found = _sorted_shards(_fetched(known, unsettled, length), length)
    return compared.where("anchor is null").select("doc_id", "start", "windows").unionByName(found).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("repeats"))


def covered(size: int, repeats: list, length: int) -> np.ndarray:
    """Mask of the bytes that lie in a repeated window."""
    change = np.zeros(size + 1, dtype="int64")
    for run in repeats:
        change[min(run["start"], size)] += 1
        change[min(run["start"] + run["windows"] + length - 1, size)] -= 1
    return np.cumsum(change)[:size] > 0


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``kept`` (the bytes that stay), n_bytes, n_removed and n_spans.

    A byte goes if a ``length``-byte string that covers it also starts earlier:
    in a smaller doc_id, or before in the same document. A NULL text is empty.
    Rows without a doc_id keep everything and count for no other row; rows that
    share a doc_id are one document and should share their text.
    """

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, repeats in zip(batch["text"], batch["repeats"]):
                raw = (text or "").encode()
                if repeats is None or not len(repeats):
                    rows.append((raw, len(raw), 0, 0))
                    continue
                gone = covered(len(raw), repeats, length)
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((np.frombuffer(raw, dtype="uint8")[~gone].tobytes(), len(raw), int(gone.sum()), spans))
            out = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.join(repeated_spans(docs, length).hint("merge"), "doc_id", "left").select(
        "doc_id", "text", "repeats").mapInPandas(
        clean, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document when each string of 100 bytes is kept only where it first occurs."""
    cleaned = remove_repeats(read_table(spark, base, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
