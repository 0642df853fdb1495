"""A Merkle manifest of a dataset: one digest for everything, and for every row a proof that it belongs to it.

Rows are leaves. In each group, ordered by a key, every three consecutive nodes
become one until a single node, the group's root, remains. The group roots become
the root of the dataset in the same way.

The tree is swept by time-forward processing. Nodes are labelled by level and
place; a node puts its digest into a priority queue under the label of its
parent, so that all children of a node lie at the head of the queue when its turn
comes. A second sweep in reversed order hands the siblings above a node down to
its children, until each leaf holds its whole proof.

Spark sorts and stores what waits between sweeps. Leaves are packed into blocks
that are whole subtrees. A task sweeps one block at a time and sends up its top
alone, and the tops are the leaves of the next round. A group that holds much of
the data is many blocks, and the rounds grow with the logarithm of its size.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tessera.operators.core import global_rank, materialize
from tessera.sources.tables import read_table

FANOUT = 3
BLOCK_LEVELS = 7  # a block is a subtree of 3 ** 7 leaves

# A step of a proof: the digests before and after a node in its run of siblings.
PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 over every field as its UTF-8 byte count, a colon and its text; ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the dataset's root if the leaf is genuine."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _levels(size: Column, most: int) -> Column:
    """Levels that the tree over ``size`` leaves has above them, at most ``most``."""
    return F.size(F.filter(F.array(*[F.lit(FANOUT**i) for i in range(most)]), lambda width: width < size))


def sweep_up(leaves: Sequence[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest on top of a block, and every node above the leaves: level, place and the digests of its children."""
    queue = [(0, place, digest) for place, digest in enumerate(leaves)]  # sorted, which makes it a heap
    nodes = []
    while queue[0][0] < levels:
        level, place = queue[0][0], queue[0][1] // FANOUT
        children = []
        while queue and queue[0][0] == level and queue[0][1] // FANOUT == place:
            children.append(heapq.heappop(queue)[2])
        nodes.append((level + 1, place, children))
        heapq.heappush(queue, (level + 1, place, hashlib.sha256("".join(children).encode()).hexdigest()))
    return queue[0][2], nodes


def sweep_down(leaves: int, levels: int, nodes: Sequence[tuple[int, int, list[str]]], above: list[dict]) -> list[list[dict]]:
    """The proof of each leaf of a block; ``above`` is the proof of the block's top."""
    proofs = {(levels, 0): above}
    for level, place, children in reversed(nodes):
        rest = proofs.pop((level, place))
        for i in range(len(children)):
            step = {"before": "".join(children[:i]), "after": "".join(children[i + 1:])}
            proofs[level - 1, place * FANOUT + i] = [step, *rest]
    return [proofs[0, place] for place in range(leaves)]


@F.pandas_udf(StringType())
def _top(leaves: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([sweep_up(block, height)[0] for block, height in zip(leaves, levels)], dtype="object")


def _proved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of every block, each with its proof."""
    for batch in batches:
        for i in range(batch.num_rows):
            entries = batch.column("entries").slice(i, 1).flatten()
            levels = batch.column("levels")[i].as_py()
            _, nodes = sweep_up(entries.field("leaf").to_pylist(), levels)
            proofs = sweep_down(len(entries), levels, nodes, batch.column("above")[i].as_py())
            kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
            yield pa.RecordBatch.from_arrays([entries, pa.array(proofs, kind)], names=["entry", "proof"])


def prove(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> tuple[DataFrame, DataFrame]:
    """Proofs of ``leaves`` within their groups, and the roots of the groups.

    ``leaves`` holds ``group``, ``place`` (from 0 within the group), ``size`` (leaves of the
    group), ``leaf`` and ``row``, which is handed on. Returns (group, place, leaf, row, proof)
    and (group, root).
    """
    width = FANOUT**block_levels
    blocks = materialize(leaves.groupBy("group", F.floor(F.col("place") / width).alias("block"), "size").agg(
        F.array_sort(F.collect_list(F.struct("place", "leaf", "group", "row")),
                     lambda a, b: (a["place"] - b["place"]).cast("int")).alias("entries")
    ).withColumn("levels", _levels(F.col("size"), block_levels)), "manifest-blocks")
    tops = materialize(blocks.select("group", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"),
                                     _top("entries.leaf", "levels").alias("leaf"), F.lit(0).alias("row")), "manifest-tops")
    if tops.where("size > 1").isEmpty():
        roots = tops.select("group", F.col("leaf").alias("root"))
        under = blocks.withColumn("above", F.array().cast(PROOF))
    else:
        proved, roots = prove(tops, block_levels)
        known = proved.select(F.col("group").alias("of"), F.col("place").alias("at"), F.col("proof").alias("above"))
        under = blocks.join(known, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    entry = StructField("entry", blocks.schema["entries"].dataType.elementType)
    found = under.select("entries", "levels", "above").mapInArrow(_proved, StructType([entry, StructField("proof", PROOF)]))
    return found.select("entry.group", "entry.place", "entry.leaf", "entry.row", "proof"), roots


def merkle_manifest(rows: DataFrame, group: str, key: str, leaf: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``rows``.

    ``leaf`` is a column of digests as hex text. Leaves of a group ascend by ``key``, NULL first, and rows with
    equal keys by ``leaf``. Groups ascend by their bytes, NULL first. A lone leaf is its own root. ``proof`` lists
    from the leaf upwards what stands before and after a node among its siblings. An empty table has no root.
    """
    packed = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("leaf"),
                         F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    ranked = global_rank(packed, [F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("leaf")], "rank")
    groups = ranked.groupBy(F.col("group").alias("of")).agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size"))
    proved, subroots = prove(ranked.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        "group", (F.col("rank") - F.col("first")).alias("place"), "size", "leaf", "row"), block_levels)
    listed = global_rank(subroots, [F.asc_nulls_first("group")], "rank", total_name="size")
    upper, roots = prove(listed.select(F.lit(0).alias("group"), (F.col("rank") - 1).alias("place"), "size",
                                       F.col("root").alias("leaf"), F.struct("group").alias("row")), block_levels)
    known = upper.crossJoin(F.broadcast(roots.select("root"))).select(
        F.col("row.group").alias("of"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("above"))
    return proved.join(known, F.col("group").eqNullSafe(F.col("of"))).select(
        "row.*", "subroot", "root", F.concat("proof", "above").alias("proof"))


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of all documents by source, and a check of it.

    Documents whose id has an even checksum lose their line breaks before the check,
    which must find exactly those that had any.
    """
    docs = read_table(spark, base, "documents")
    fields = [docs["doc_id"], docs["source"], docs["lang"], docs["n_chars"]]
    altered = F.coalesce((F.crc32(docs["doc_id"].cast("string")) % 2 == 0) & docs["text"].contains("\n"), F.lit(False))
    rows = docs.select("doc_id", "source", leaf_digest([*fields, docs["text"]]).alias("leaf"), F.when(
        altered, leaf_digest([*fields, F.replace(docs["text"], F.lit("\n"), F.lit(""))])).alias("altered_leaf"))
    proved = merkle_manifest(rows, "source", "doc_id", "leaf")
    return proved.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded_root(F.coalesce("altered_leaf", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
