"""Near duplicates by the Jaccard similarity of word n-grams.

Texts with the same set of n-grams are one node. Each node has a MinHash
signature, read from several starting places. Each place gives a trie, in which the
nodes lie sorted by their values, so that those with a long common prefix are near
each other. Nodes meet under their longest common prefixes first. Prefixes are then
shortened value by value for all nodes that are not joined yet, until a pair at the
threshold has met in some trie with the target recall. Nodes that meet are joined if
their whole signatures are close, which leaves groups of nodes that may be similar,
and within these groups every pair's similarity is computed exactly from the n-grams.

No pair is ever written. A task compares the members of a group, or of a pair of
blocks of a large group, and returns for each member its number of links and one
link into its part of the group, from which the classes follow as connected
components. Work inside a group is quadratic in its distinct texts, because each
one's links are counted; copies are not expanded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.grouping import forest, in_block_pairs, unused_name, whole_groups
from tessera.operators.components import connected_components
from tessera.operators.core import materialize
from tessera.sources.tables import read_table

BLOCK = 1024


@dataclass(frozen=True)
class JoinSettings:
    """What counts as similar, and the shape of the forest: ``branches`` tries with prefixes of up to ``deepest`` values."""

    words: int = 5
    similarity: float = 0.8
    recall: float = 0.9995
    branches: int = 16
    deepest: int = 8

    @property
    def depth(self) -> int:
        """Where shortening ends: the longest prefix under which a pair at the threshold meets with probability ``recall``."""
        depth = self.deepest
        while depth > 1 and 1 - (1 - self.similarity ** depth) ** self.branches < self.recall:
            depth -= 1
        return depth

    @property
    def hashes(self) -> int:
        return self.branches * self.depth

    @property
    def least_matches(self) -> int:
        """Equal signature values that a pair at the threshold has but for once in millions."""
        spread = math.sqrt(self.similarity * (1 - self.similarity) / self.hashes)
        return math.floor(self.hashes * (self.similarity - 5 * spread))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams; a shorter text is one n-gram, one without words has none."""
    tokens = text.encode().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), dtype="uint64", count=len(tokens))
    if not len(codes):
        return codes
    width = min(words, len(codes))
    grams = np.zeros(len(codes) - width + 1, dtype="uint64")
    for i in range(width):
        grams = (grams ^ codes[i:i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    return np.unique(grams)


def signature(grams: np.ndarray, hashes: int, chunk: int = 65_536) -> np.ndarray:
    """MinHash values of a set of n-gram hashes."""
    factors = np.random.default_rng(7).integers(0, 2**63, size=(hashes, 1), dtype="uint64") * np.uint64(2) + np.uint64(1)
    lowest = np.full(hashes, 2**32 - 1, dtype="uint64")
    for start in range(0, len(grams), chunk):
        lowest = np.minimum(lowest, ((grams[None, start:start + chunk] * factors) >> np.uint64(32)).min(axis=1))
    return lowest.astype("<u4")


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` as a stored table with a number for every row, and the name of that column."""
    number = unused_name(docs, "row_number")
    return materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered"), number


def _signed(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Per row: its number and id, a 128-bit hash of its n-gram set (NULL without words) and the signature.

    A missing id is 0 and ``unnamed``, as pandas would turn a column with NULLs into floats.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t or "", settings.words) for t in batch["text"]]
            yield pd.DataFrame({
                "row": batch["row"], "unnamed": batch["unnamed"], "doc_id": batch["doc_id"],
                "gram_set": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "signature": [signature(s, settings.hashes).tobytes() if len(s) else None for s in sets],
            })

    doc_id = F.col("doc_id").cast("long")
    return rows.select("row", doc_id.isNull().alias("unnamed"), F.coalesce(doc_id, F.lit(0)).alias("doc_id"), "text").mapInPandas(
        sign, "row long, unnamed boolean, doc_id long, gram_set binary, signature binary")


def _linked(rows: pd.DataFrame, label: np.ndarray) -> pd.DataFrame:
    """One link per row that is not the first of its part."""
    node = rows["node"].to_numpy()
    moved = np.flatnonzero((label != np.arange(len(rows))) & (node != node[label]))
    return pd.DataFrame({"a": node[moved], "b": node[label[moved]]})


def common_prefixes(keys: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For sorted rows of ``keys``: how many first values each row shares with the next one of its group."""
    same = np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(axis=1)
    return np.where(group[1:] == group[:-1], same, 0)


def joined_in_trie(values: np.ndarray, shared: np.ndarray, own: np.ndarray, across: np.ndarray,
                   settings: JoinSettings) -> np.ndarray:
    """The part of each row of a sorted trie, named by its first row; rows with close signatures are in one part.

    ``shared`` holds the common prefixes of neighbours. A pair is compared once, under its longest common
    prefix, and not at all if longer prefixes have joined its rows already. Where ``across`` is set, only
    rows of different ``own`` blocks are compared.
    """
    n, left, right = len(values), np.zeros(0, int), np.zeros(0, int)
    label = np.arange(n)
    for depth in range(settings.deepest, settings.depth - 1, -1):
        at, prefix, step = np.arange(n), np.full(n, settings.deepest), 0
        while len(at):
            step += 1
            inside = at + step < n
            at, prefix = at[inside], prefix[inside]
            prefix = np.minimum(prefix, shared[at + step - 1])
            at, prefix = at[prefix >= depth], prefix[prefix >= depth]
            new = at[(prefix == depth) & (label[at] != label[at + step]) & (~across[at] | (own[at] != own[at + step]))]
            new = new[(values[new] == values[new + step]).sum(axis=1) >= settings.least_matches]
            left, right = np.append(left, new), np.append(right, new + step)
        label = forest(n, left, right)
    return label


def _possible_links(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links (a, b) that join all nodes whose signatures are close and meet in a trie of the forest."""
    width = 4 * settings.depth
    prefixes = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", b * width + 1, width))
                         for b in range(settings.branches)])
    met = nodes.select("node", F.posexplode(prefixes).alias("branch", "prefix"))
    crowded = met.groupBy("prefix").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = materialize(in_block_pairs(met.join(crowded, "prefix"), "prefix", "members", "node", BLOCK), "forest")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, group in whole_groups(batches, ["prefix", "low", "high"]):
            values = np.frombuffer(b"".join(rows["signature"]), dtype="<u4").reshape(len(rows), -1)
            places = rows["branch"].to_numpy()[:, None] * settings.depth + np.arange(settings.deepest)
            keys = np.take_along_axis(values, places % settings.hashes, axis=1)
            order = np.lexsort((*keys.T[::-1], group))
            rows = rows.iloc[order]
            yield _linked(rows, joined_in_trie(
                values[order], common_prefixes(keys[order], group[order]), rows["own"].to_numpy(),
                (rows["low"] != rows["high"]).to_numpy(), settings))

    signed = members.join(nodes.select("node", "signature"), "node")
    return (signed.repartition("prefix", "low", "high").sortWithinPartitions("prefix", "low", "high")
            .select("prefix", "low", "high", "own", "branch", "node", "signature").mapInPandas(compare, "a long, b long"))


def similar_pairs(sets: list[np.ndarray], own: np.ndarray, across: bool, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``sets`` whose Jaccard similarity reaches the threshold; across: only of different blocks."""
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts, marked, found = np.cumsum(sizes) - sizes, np.zeros(len(values), dtype="int32"), []
    for i in range(len(sets) - 1):
        mine = codes[starts[i]:starts[i] + sizes[i]]
        marked[mine] = 1
        shared = np.add.reduceat(marked[codes[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
        marked[mine] = 0
        close = shared >= similarity * (sizes[i] + sizes[i + 1:] - shared) - 1e-9
        if across:
            close &= own[i + 1:] != own[i]
        other = np.flatnonzero(close) + i + 1
        found.append((np.full(len(other), i), other))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, int), np.zeros(0, int))


def _verified(rows: DataFrame, nodes: DataFrame, groups: DataFrame, settings: JoinSettings) -> DataFrame:
    """Exact comparison inside each group: per member and task, its linked documents and a link (a, b) into its part."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    wanted = materialize(groups.join(sizes, "component").join(nodes.drop("signature"), "node"), "candidates")
    # A merge join at every size: the candidates grow with the corpus, so a broadcast would only suit small ones.
    texts = rows.select(F.col("row").alias("first_row"), "text").join(
        wanted.withColumn("first_row", F.col("first.row")).hint("merge"), "first_row")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, number in whole_groups(batches, ["component", "low", "high"]):
            for _, members in batch.groupby(number):
                sets = [shingles(t or "", settings.words) for t in members["text"]]
                across = members["low"].iloc[0] != members["high"].iloc[0]
                left, other = similar_pairs(sets, members["own"].to_numpy(), across, settings.similarity)
                copies, n = members["copies"].to_numpy().astype("float64"), len(members)
                links = np.bincount(left, copies[other], n) + np.bincount(other, copies[left], n)
                node = members["node"].to_numpy()
                yield pd.DataFrame({"a": node, "b": node[forest(n, left, other)], "links": links.astype("int64")})

    return (in_block_pairs(texts, "component", "members", "node", BLOCK)
            .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "node")
            .select("component", "low", "high", "own", "node", "copies", "text")
            .mapInPandas(verify, "a long, b long, links long"))


def _classes(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Per row of a stored table (row, doc_id, text): row, doc_id, n_links and ``first``, the first row of its class.

    Rows are ordered by id, those without one last. ``first`` is NULL for a text without words.
    """
    signed = materialize(_signed(rows, settings), "signatures")
    nodes = materialize(signed.where("gram_set is not null").groupBy("gram_set").agg(
        F.min(F.struct("unnamed", "doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("copies"),
        F.first("signature").alias("signature"),
    ).withColumn("node", F.monotonically_increasing_id()), "nodes")
    groups = connected_components(_possible_links(nodes, settings))
    verified = materialize(_verified(rows, nodes, groups, settings), "verified")
    classes = connected_components(verified.select("a", "b"))
    links = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = (nodes.drop("signature").join(classes, "node", "left").join(links, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    names = placed.groupBy("component").agg(F.min("first").alias("first"))
    told = placed.drop("first").join(names, "component").select(
        "gram_set", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("row", "unnamed", "doc_id", "gram_set").join(told, "gram_set", "left").select(
        "row", F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"), "first",
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_classes(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id and n_links.

    A class is a connected component of similar documents, named by its smallest
    doc_id; ``n_links`` counts the other documents that are similar to this one,
    copies included. A text without words is similar to none and its own class.
    Rows without a doc_id are compared like all others; a class of only such rows
    has no name.
    """
    rows, number = _numbered(docs.select("doc_id", "text"))
    named = F.when(~F.col("first.unnamed"), F.col("first.doc_id"))
    return _classes(rows.withColumnRenamed(number, "row"), settings).select(
        "doc_id", F.coalesce(named, "doc_id").alias("class_id"), "n_links")


def keep_one_per_class(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """``docs`` without near duplicates: of each class the document with the smallest id stays, once."""
    rows, number = _numbered(docs)
    classes = _classes(rows.select(F.col(number).alias("row"), "doc_id", "text"), settings)
    others = classes.where("row != first.row").select(F.col("row").alias(number))
    return rows.join(others, number, "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Class and number of links of every document, at five-word n-grams and a similarity of 0.8."""
    return near_duplicate_classes(read_table(spark, base, "documents"))
