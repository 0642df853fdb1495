"""Byte-level BPE encoding and decoding of whole texts, for any text length.

A text is encoded as a tree: short stretches are encoded directly, longer ones
are halved, encoded and joined. Token lists form a monoid under that join. Only
the tokens around the seam can differ from those of the whole text, so a join
encodes a window around the seam again. The window grows on both sides until it
meets a place where the split pattern always starts a new piece: a space or line
break right after a character that is not white space. No piece crosses such a
place and no piece on either side looks across it, so the tokens outside the
window are final. Decoding concatenates the halves up the same tree.

The vocabulary travels to the executors as a broadcast of the rank file, whose
size is that of the vocabulary and does not depend on the data.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384
PORTION = 256
DIGESTS = ("n_tokens", "ids_sha256", "decoded_sha256")


class TreeTokenizer:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file (``base64 rank`` lines)."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN, leaf: int = LEAF_CHARS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.leaf = leaf

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` as unsigned 32-bit integers."""
        if len(text) <= self.leaf:
            return self._encode_stretch(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _encode_stretch(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def _join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        start = stop = middle
        while start > 0 and not _is_settled(text, start):
            start -= 1
        while stop < len(text) and not _is_settled(text, stop):
            stop += 1
        if start == stop:
            return np.concatenate([left, right])
        redone_left = len(self._encode_stretch(text[start:middle]))
        redone_right = len(self._encode_stretch(text[middle:stop]))
        seam = self._encode_stretch(text[start:stop])
        return np.concatenate([left[:len(left) - redone_left], seam, right[redone_right:]])


def _is_settled(text: str, at: int) -> bool:
    """True if the split pattern starts a new piece at ``at`` whatever surrounds it."""
    return text[at] in " \n" and not text[at - 1].isspace()


@lru_cache(maxsize=4)
def _tokenizer(rank_lines: bytes, pattern: str) -> TreeTokenizer:
    return TreeTokenizer(rank_lines, pattern)


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _in_portions(batches: Iterable[pa.Array], convert: Callable[..., bytes]) -> Iterator[pa.Array]:
    """``convert`` of every value, in arrays of at most ``PORTION`` values, so that few results are held at once."""
    for values in batches:
        for start in range(0, len(values), PORTION):
            yield pa.array([convert(v.as_py()) for v in values.slice(start, PORTION)], pa.binary())


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids``: the tokens of ``text`` as little-endian unsigned 32-bit integers in one binary value.

    NULL and empty texts give an empty value. ``ids`` replaces a column of that name.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_rank_file(rank_file))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(ranks.value, pattern)
        return _in_portions(batches, lambda t: tokenizer.encode(t or "").astype("<u4").tobytes())

    return df.withColumn(ids, encode(F.coalesce(F.col(text), F.lit(""))))


def decode_tokens(df: DataFrame, rank_file: str, ids: str = "token_ids", out: str = "decoded",
                  pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``out``: the bytes that the binary token value ``ids`` stands for; NULL gives empty bytes."""
    ranks = df.sparkSession.sparkContext.broadcast(read_rank_file(rank_file))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(ranks.value, pattern)
        return _in_portions(batches, lambda v: tokenizer.decode(np.frombuffer(v or b"", dtype="<u4")))

    return df.withColumn(out, decode(F.col(ids)))


def token_count(ids: Column) -> Column:
    return (F.length(ids) / 4).cast("long")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenized_corpus(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The tokens of every row of ``docs`` with its id, language and source, and their count and digests."""
    return _with_digests(docs.select("doc_id", "lang", "source", "text"), rank_file).select(
        "doc_id", "lang", "source", "token_ids", *DIGESTS)


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the tokens and of the decoded bytes, one row per row of ``docs``."""
    return _with_digests(docs.select("doc_id", "text"), rank_file).select("doc_id", *DIGESTS)


def _with_digests(docs: DataFrame, rank_file: str | None) -> DataFrame:
    path = rank_file or default_rank_file()
    return decode_tokens(encode_texts(docs, path), path).withColumns({
        "n_tokens": token_count(F.col("token_ids")),
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    })


def tokenize_documents(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, encoded and decoded again, as counts and digests."""
    return token_digests(read_table(spark, base, "documents"))
