"""Token ids in length-delimited binary files, with an offset index for shuffled reads.

A record holds the ids of one document: eight bytes with the length of its payload,
a masked checksum of those bytes, the payload, and a masked checksum of the payload.
Checksums are CRC-32C. This is the record layout that common training data loaders
read. Ids are little-endian unsigned integers of two bytes, or of four where the
vocabulary needs them.

Rows are range-partitioned by key, and each task writes one file in key order. What
a task writes has a name of its own, and only files of tasks that succeeded get into
the index, so a task that runs twice does no harm. The index is a Parquet table with
the place of every record. A reader follows it in any order, which is how an epoch is
shuffled without touching the files.
"""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from tessera.operators.core import materialize
from tessera.session import scratch_path
from tessera.sources.tables import read_table

WORDS_KEPT = 600_000  # words whose ids a worker remembers
LINES = 100
SPACE_AFTER_SPACE = re.compile(r"\s ")
WHITE_SPACE = re.compile(r"\s|^$")
TEXT_BYTES = 1 << 22
WRITE_BYTES = 1 << 24
CHECKSUM_ROW = 256
INDEX = "key long, shard int, file string, offset long, length long, id_bytes int"


class WordTokenizer:
    """Encodes with a byte-level ``tokenizers`` file, frequent words once.

    A space after a character that is not white space always starts a new piece, so
    the words between such spaces can be encoded one by one. Ids are remembered for the
    first words met, up to a limit, which holds nearly all words that return often.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.line_end = self._ids(["\n"])[0][0]
        self.numbers: dict[str | tuple[str], int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids = np.zeros(0, dtype="<u4")
        self.spans = np.zeros((2, 0), dtype="int64")  # of each word: where its ids start, and how many they are

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        known = len(self.numbers)
        places = []
        for text in texts:
            words = re.split(r"(?<=\S) ", text) if SPACE_AFTER_SPACE.search(text) else text.split(" ")
            words[0] = (words[0],)  # no space stands before it
            places.append(np.fromiter(map(self.numbers.__getitem__, words), "int64", len(words)))
        new = list(islice(self.numbers, known, None))
        more, spans = self._encode_words(new)
        ids = np.concatenate([self.ids, more])
        starts, lengths = spans = np.concatenate([self.spans, spans + [[len(self.ids)], [0]]], axis=1)
        if len(self.numbers) <= WORDS_KEPT:
            self.ids, self.spans = ids, spans
        else:
            for word in new:
                del self.numbers[word]
        return [ids[_ranges(starts[words], lengths[words])] for words in places]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [coded.ids for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str | tuple[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words and their spans. Plain words are encoded as lines of a text, which is quicker."""
        plain = np.array([isinstance(w, str) and not WHITE_SPACE.search(w) for w in words], dtype=bool)
        lines = [f" {w}\n" for w, is_plain in zip(words, plain) if is_plain]
        others = self._ids([w[0] if isinstance(w, tuple) else f" {w}" for w, is_plain in zip(words, plain) if not is_plain])
        coded = self._ids(["".join(lines[i:i + LINES]) for i in range(0, len(lines), LINES)])
        ids = np.fromiter(chain.from_iterable([*coded, *others]), "<u4")
        ends = np.flatnonzero(ids[:sum(map(len, coded))] == self.line_end)
        starts = np.concatenate([[0], ends + 1])
        spans = np.zeros((2, len(words)), dtype="int64")
        spans[:, plain] = starts[:-1], ends - starts[:-1]
        lengths = np.array([len(o) for o in others], dtype="int64")
        spans[:, ~plain] = starts[-1] + np.cumsum(lengths) - lengths, lengths
        return ids, spans


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all given ranges, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return WordTokenizer(definition)


# ------------------------------------------------------------------ checksums

def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype="uint32")
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ 0x82F63B78, table >> 1).astype("uint32")
    return table


def _times(state: np.ndarray, image: np.ndarray) -> np.ndarray:
    """Apply a linear map of 32 bits, given by its images of single bits, to every state."""
    out = np.zeros_like(state)
    for bit in range(32):
        out ^= np.where(state >> np.uint32(bit) & 1, image[bit], np.uint32(0))
    return out


BYTE_TABLE = _byte_table()
_BITS = np.uint32(1) << np.arange(32, dtype="uint32")
ZEROS = [BYTE_TABLE[_BITS & 0xFF] ^ (_BITS >> 8)]  # ZEROS[k] moves a checksum over 2 ** k zero bytes
while len(ZEROS) < 32:
    ZEROS.append(_times(ZEROS[-1], ZEROS[-1]))


def _over_zeros(state: np.ndarray, count: np.ndarray) -> np.ndarray:
    for k in range(int(count.max(initial=0)).bit_length()):
        state = np.where(count >> k & 1, _times(state, ZEROS[k]), state)
    return state


def crc32c(values: Sequence[bytes]) -> np.ndarray:
    """CRC-32C of every value.

    All values are cut into rows of equal width, whose checksums advance together.
    Checksums are linear, so those of a value's rows are moved to their places and
    combined.
    """
    lengths = np.array([len(v) for v in values], dtype="int64")
    rows = np.maximum(-(-lengths // CHECKSUM_ROW), 1)
    ends = np.cumsum(rows)
    laid = np.zeros((int(rows.sum()), CHECKSUM_ROW), dtype="uint8")
    for value, end in zip(values, ends):
        flat = laid[:end].reshape(-1)
        flat[len(flat) - len(value):] = np.frombuffer(value, dtype="uint8")
    state = np.zeros(len(laid), dtype="uint32")
    for column in np.ascontiguousarray(laid.T):
        state = BYTE_TABLE[(state ^ column) & 0xFF] ^ (state >> np.uint32(8))
    after = (np.repeat(ends, rows) - 1 - np.arange(len(laid))) * CHECKSUM_ROW
    joined = np.bitwise_xor.reduceat(_over_zeros(state, after), ends - rows) if len(values) else state
    return joined ^ _over_zeros(np.full(len(values), 0xFFFFFFFF, dtype="uint32"), lengths) ^ np.uint32(0xFFFFFFFF)


def masked(checksums: np.ndarray) -> np.ndarray:
    """Checksums turned and shifted, so that data which holds checksums itself keeps a good one."""
    return ((checksums >> np.uint32(15)) | (checksums << np.uint32(17))) + np.uint32(0xA282EAD8)


def framed(payloads: Sequence[bytes]) -> list[bytes]:
    """Payloads as records."""
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    marks = zip(masked(crc32c(lengths)).tolist(), masked(crc32c(payloads)).tolist())
    return [length + struct.pack("<I", of_length) + payload + struct.pack("<I", of_payload)
            for length, payload, (of_length, of_payload) in zip(lengths, payloads, marks)]


def unframed(records: Sequence[bytes]) -> list[bytes]:
    """Payloads of records; fails on the first that is damaged."""
    payloads = [record[12:-4] for record in records]
    for record, again in zip(records, framed(payloads)):
        if record != again:
            raise ValueError(f"damaged record of {len(record)} bytes")
    return payloads


# ------------------------------------------------------------------ files

def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri).replace("s3a://", "s3://", 1))


def write_records(docs: DataFrame, path: str, definition: str, key: str = "doc_id", text: str = "text",
                  end_id: int | None = 0) -> DataFrame:
    """Write the token ids of ``text`` to record files under ``path``; returns their index.

    ``definition`` is the content of a ``tokenizers`` file. Rows ascend by ``key``, NULL first, over all files,
    whose order is that of ``shard``. ``end_id`` is appended to every document. NULL counts as empty text. The index
    is kept in ``path``/index.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = _tokenizer(shared.value), TaskContext.get()
        kind, end = f"<u{tokenizer.id_bytes}", [] if end_id is None else [end_id]
        store, folder = _file_system(path)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.records"
        store.create_dir(folder, recursive=True)
        offset = 0
        with store.open_output_stream(f"{folder}/{name}", buffer_size=WRITE_BYTES) as out:
            for batch in (part for whole in batches for part in _portions(whole)):
                texts = batch.column("text").to_pylist()
                records = framed([np.append(ids, end).astype(kind).tobytes() for ids in tokenizer.encode(texts)])
                out.write(b"".join(records))
                lengths = np.array([len(r) for r in records], dtype="int64")
                yield pa.RecordBatch.from_arrays([
                    batch.column("key"), pa.array(np.full(len(records), task.partitionId(), dtype="int32")),
                    pa.array([name] * len(records), pa.string()), pa.array(offset + np.cumsum(lengths) - lengths),
                    pa.array(lengths), pa.array(np.full(len(records), tokenizer.id_bytes, dtype="int32"))],
                    names=["key", "shard", "file", "offset", "length", "id_bytes"])
                offset += int(lengths.sum())

    # The row number spreads rows that share a key, or have none, over partitions.
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    ordered.select("key", "text").mapInArrow(write, INDEX).write.parquet(f"{path}/index")
    return docs.sparkSession.read.parquet(f"{path}/index")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """``index`` with ``token_ids``, little-endian unsigned 32-bit integers in one binary value, read from the files.

    Records are read in the order of the index, those that follow each other in one go. Order it by a
    hash for a shuffled epoch. A damaged record fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _file_system(path)
        for batch in batches:
            for part in _stretches(batch):
                offsets, lengths = part.column("offset").to_numpy(), part.column("length").to_numpy()
                with store.open_input_file(f"{folder}/{part.column('file')[0].as_py()}") as file:
                    data = file.read_at(int(lengths.sum()), int(offsets[0]))
                records = [data[at:at + n] for at, n in zip(offsets - offsets[0], lengths)]
                ids = [np.frombuffer(p, f"<u{part.column('id_bytes')[0].as_py()}").astype("<u4").tobytes()
                       for p in unframed(records)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())],
                                                 names=[*part.schema.names, "token_ids"])

    return index.mapInArrow(read, StructType([*index.schema, StructField("token_ids", BinaryType())]))


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``TEXT_BYTES`` of text, or a single longer one."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype="int64")
    edges = np.flatnonzero(np.diff(ends // TEXT_BYTES)) + 1
    for start, stop in zip([0, *edges], [*edges, batch.num_rows]):
        yield batch.slice(start, stop - start)


def _stretches(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of records that follow each other in one file, of bounded size unless a single record is larger."""
    files, offsets, lengths = (index.column(c).to_pylist() for c in ("file", "offset", "length"))
    start = 0
    for i in range(1, len(files) + 1):
        if (i == len(files) or files[i] != files[start] or offsets[i] != offsets[i - 1] + lengths[i - 1]
                or offsets[i] + lengths[i] - offsets[start] > WRITE_BYTES):
            yield index.slice(start, i - start)
            start = i


def default_definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_records(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place, length and checksum in the token stream, as read back from the files."""
    path = scratch_path(spark, "token-records")
    index = write_records(read_table(spark, base, "documents"), path, default_definition())
    files = (index.agg(F.max("shard")).first()[0] or 0) + 1
    placed = index.repartition(files, "shard").sortWithinPartitions("shard", "offset")
    read = materialize(read_records(placed, path).select(
        F.col("key").alias("doc_id"), "shard", "offset", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32")), "read-records")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = read.groupBy("shard").agg(F.sum("n_tokens").alias("held")).select(
        "shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))  # one row for each file
    within = Window.partitionBy("shard").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return read.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")
