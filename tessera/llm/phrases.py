"""Collocations: phrases of two to four words that stand together more often than their parts would suggest.

Words are ranked by frequency, and the rank is a word's id. A pair of neighbouring
ids then lies in a tile of a square table, with the frequent pairs in its first
tiles. Those are counted by direct address, one cell for each pair; pairs in sparse
tiles are sorted and counted as coordinates. Four neighbouring words are a pair of
pairs and are counted in the same way.

A phrase is frequent only if all its words are, so rare words end a phrase like
punctuation does, and counts stay exact. Texts are encoded once, in chunks of a
bounded number of words. Each chunk counts its windows of four words, and all windows
that begin with the same pair are brought together once: their beginnings hold every
phrase of two, three and four words. What is shuffled grows with the number of words,
not with the number of frequent phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.core import global_rank, materialize
from tessera.sources.tables import read_table

CHUNK_WORDS = 1 << 20
TILE = 512
LONGEST = 4
PART_CHUNKS = 4  # windows of so many chunks are counted in one task
COMMON = 256  # pairs of two words up to this rank are spread over several tasks
SCORE_SCALE = 2_000_000

BREAKS = b".,;:!?\n\x0b\x0c\r"
# Lower-cases A to Z, ends a piece at every break and separates words by spaces.
LETTERS = bytes.maketrans(BREAKS + b"\t" + bytes(range(65, 91)), b"\n" * len(BREAKS) + b" " + bytes(range(97, 123)))

WORD_CHUNKS = "chunk long, symbols binary, entries array<struct<lang:string,word:string,count:long>>"
WINDOWS = "part int, windows binary"
PHRASES = "words array<int>, count long"


def words_of(text: str) -> list[bytes]:
    """Words in lower case, with ``.`` where one piece of text ends and the next begins."""
    return text.encode().translate(LETTERS).replace(b"\n", b" . ").split()


def tile_counts(left: np.ndarray, right: np.ndarray, tile: int = TILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs as ``left << 32 | right``, their counts, and the place of every given pair among them."""
    size = tile * tile
    across = int(max(left.max(initial=0), right.max(initial=0))) // tile + 1
    tiles = left // tile * across + right // tile
    numbers, held = np.unique(tiles, return_counts=True)
    sparse = np.ones(len(left), dtype=bool)
    codes, counts, place, found = [], [], np.zeros(len(left), dtype="int64"), 0
    for number in numbers[held * 8 >= size]:
        inside = np.flatnonzero(tiles == number)
        cells = left[inside] % tile * tile + right[inside] % tile
        n = np.bincount(cells, minlength=size)
        used = np.flatnonzero(n)
        address = np.zeros(size, dtype="int64")
        address[used] = np.arange(found, found + len(used))
        place[inside], sparse[inside], found = address[cells], False, found + len(used)
        codes.append((number // across * tile + used // tile) << 32 | (number % across * tile + used % tile))
        counts.append(n[used])
    listed, where, n = np.unique(left[sparse] << 32 | right[sparse], return_inverse=True, return_counts=True)
    place[sparse] = where + found
    return np.concatenate([*codes, listed]), np.concatenate([*counts, n]), place


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers as four runs of bytes; the runs of high bytes are mostly zeros and compress well."""
    return numbers.astype("<i4").reshape(-1, 1).view("u1").T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, "u1").reshape(4, -1).T).view("<i4").ravel().astype("int64")


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts: the word at each place (0 where a piece ends), and what the words 1, 2, ... stand for."""
    number = TaskContext.get().partitionId() << 32
    streams, held = [], 0

    def finished() -> pa.RecordBatch:
        symbols = np.concatenate(streams)
        words = [(lang, word.decode(), i) for lang, known in numbers.items() for word, i in known.items() if i]
        words.sort(key=lambda w: w[2])
        entries = pa.StructArray.from_arrays([
            pa.array([w[0] for w in words], pa.string()), pa.array([w[1] for w in words], pa.string()),
            pa.array(np.bincount(symbols, minlength=len(words) + 1)[1:])], ["lang", "word", "count"])
        return pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([packed(symbols)], pa.binary()),
            pa.ListArray.from_arrays([0, len(entries)], entries)], names=["chunk", "symbols", "entries"])

    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            if not streams:
                following = count(1)
                numbers = defaultdict(lambda: defaultdict(following.__next__, {b".": 0}))
            words = [*words_of(text.as_py()), b"."]
            streams.append(np.fromiter(map(numbers[lang.as_py()].__getitem__, words), "int64", len(words)))
            held += len(words)
            if held >= CHUNK_WORDS:
                yield finished()
                streams, held, number = [], 0, number + 1
    if streams:
        yield finished()


def _windows(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct windows of four words with their counts, dealt to ``parts`` parts by their first two words.

    A window holds 0 from the first end of a piece or rare word on. Very common pairs are dealt by three words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                symbols = unpacked(batch.column("symbols")[i].as_py())
                ranked = batch.column("ranked").slice(i, 1).flatten()
                place, ids = (ranked.field(f).to_numpy() for f in ("place", "id"))
                order = np.argsort(ids)  # the more frequent a word, the smaller its number within the chunk too
                local = np.zeros(int(max(symbols.max(), place.max() + 1)) + 1, dtype="int64")
                local[place[order] + 1] = np.arange(1, len(order) + 1)
                stream, ids = np.concatenate([local[symbols], np.zeros(LONGEST, "int64")]), np.concatenate([[0], ids[order]])
                at = np.flatnonzero((stream[:-1] > 0) & (stream[1:] > 0))
                if not len(at):
                    continue
                third = stream[at + 2]
                pairs, _, pair = tile_counts(stream[at], stream[at + 1])
                rests, _, rest = tile_counts(third, np.where(third > 0, stream[at + 3], 0))
                windows, counts, _ = tile_counts(pair, rest)
                pairs, rests = pairs[windows >> 32], rests[windows & 0xFFFFFFFF]
                words = [ids[w] for w in (pairs >> 32, pairs & 0xFFFFFFFF, rests >> 32, rests & 0xFFFFFFFF)]
                part = _part(*words[:3], parts)
                order = np.argsort(part, kind="stable")
                rows = np.stack([*words, counts])[:, order]
                used, first = np.unique(part[order], return_index=True)
                held = [packed(rows[:, a:b].ravel()) for a, b in zip(first, [*first[1:], len(order)])]
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(held, pa.binary())], names=["part", "windows"])

    return run


def _part(first: np.ndarray, second: np.ndarray, third: np.ndarray, parts: int) -> np.ndarray:
    spread = np.where((first <= COMMON) & (second <= COMMON), third, 0).astype("uint64")
    mixed = (first << 32 | second).astype("uint64") * np.uint64(0x9E3779B97F4A7C15) + spread * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype("int64") % parts


def _phrases(min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases found at least ``min_count`` times among the windows of a part; very common pairs with their share of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [unpacked(w.as_py()).reshape(LONGEST + 1, -1).astype("int32") for batch in batches for w in batch.column("windows")]
        if not held:
            return
        rows = np.concatenate(held, axis=1)
        held.clear()
        rows = rows[:, np.lexsort(rows[LONGEST - 1::-1])]
        changed = np.zeros(rows.shape[1], dtype=bool)
        changed[0] = True
        changed[1:] = rows[0, 1:] != rows[0, :-1]
        for n in range(2, LONGEST + 1):
            changed[1:] |= rows[n - 1, 1:] != rows[n - 1, :-1]
            starts = np.flatnonzero(changed)
            counts, words = np.add.reduceat(rows[LONGEST], starts, dtype="int64"), rows[:n, starts]
            kept = (words[-1] > 0) & ((counts >= min_count) | (n == 2) & (words <= COMMON).all(axis=0))
            found = np.ascontiguousarray(words[:, kept].T)
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(np.arange(0, found.size + 1, n, dtype="int32"), found.ravel()),
                pa.array(counts[kept])], names=["words", "count"])

    return run


def _entries(chunks: DataFrame) -> DataFrame:
    return chunks.select("chunk", F.posexplode("entries").alias("place", "entry")).select("chunk", "place", "entry.*")


def _frequent_words(chunks: DataFrame, min_count: int) -> DataFrame:
    """Words found at least ``min_count`` times over all chunks; ``id`` is their rank by frequency, from 1."""
    totals = _entries(chunks).groupBy("lang", "word").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
    return materialize(global_rank(totals, [F.desc("count"), "lang", "word"], "id"), "frequent-words")


def _frequent_phrases(chunks: DataFrame, frequent: DataFrame, min_count: int) -> DataFrame:
    """Phrases of two to four words, as the ids of their words, found at least ``min_count`` times over all chunks."""
    ranked = _entries(chunks).drop("count").join(frequent, ["lang", "word"]).groupBy("chunk").agg(
        F.collect_list(F.struct("place", "id")).alias("ranked"))
    parts = max(chunks.sparkSession.sparkContext.defaultParallelism, chunks.count() // PART_CHUNKS)
    windows = chunks.select("chunk", "symbols").join(ranked, "chunk").mapInArrow(_windows(parts), WINDOWS)
    found = windows.repartitionById(parts, "part").mapInArrow(_phrases(min_count), PHRASES)
    return materialize(found.groupBy("words").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count),
                       "frequent-phrases")


def _extended(phrases: DataFrame, parts: DataFrame, words: int) -> DataFrame:
    """Phrases of so many words, with what is known of the two shorter ones that overlap in all but their outer words.

    ``heads`` and ``tails`` hold the counts of a phrase's first and last 1, 2, ... words.
    """
    first = parts.select(F.col("words").alias("left"), "lang", "phrase", "heads")
    second = parts.select(F.col("words").alias("right"), "last", "tails")
    halves = phrases.where(F.size("words") == words).select(
        "*", F.slice("words", 1, words - 1).alias("left"), F.slice("words", 2, words - 1).alias("right"))
    return materialize(halves.join(first, "left").join(second, "right").select(
        "words", "left", "right", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "count",
        F.array_append("heads", F.col("count")).alias("heads"), F.array_append("tails", F.col("count")).alias("tails")), "phrases")


def _scored(phrases: DataFrame, words: int) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the cut that binds the two parts of a phrase least, ties to the first cut."""
    cuts = []
    for k in range(1, words):
        left, right = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(words - k - 1))
        score = F.call_function("div", F.col("count").cast("decimal(20,0)") * F.lit(SCORE_SCALE).cast("decimal(10,0)"),
                                (left + right).cast("decimal(20,0)"))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    lowest = F.array_min(F.array(*cuts))
    return phrases.select("lang", "phrase", F.col("count").alias("a"), lowest["l"].alias("l"), lowest["r"].alias("r"),
                          lowest["score"].alias("score"))


def collocations(docs: DataFrame, min_count: int = 30, covered: int = 80, most: int = 2000, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n`` all words of the language. The score is
    ``2,000,000 * a / (l + r)``, rounded down. A phrase is left out if a longer one that contains it has ``covered``
    percent of its count. Phrases do not cross punctuation or line ends. NULL texts are empty, and texts without a
    language form the language ``und``. A language without a frequent phrase has no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    chunks = materialize(texts.mapInArrow(_encoded, WORD_CHUNKS), "word-chunks")
    sizes = _entries(chunks).groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = _frequent_words(chunks, min_count)
    phrases = _frequent_phrases(chunks, frequent, min_count)
    level = frequent.select(F.array(F.col("id").cast("int")).alias("words"), "lang", F.col("word").alias("phrase"),
                            F.col("word").alias("last"), F.array("count").alias("heads"), F.array("count").alias("tails"))
    levels = []
    for words in range(2, LONGEST + 1):
        level = _extended(phrases, level, words)
        levels.append(level)
    found = []
    for i, level in enumerate(levels):
        if i + 1 < len(levels):
            longer = levels[i + 1].select(F.explode(F.array("left", "right")).alias("words"), F.col("count").alias("longer"))
            level = level.join(longer.groupBy("words").agg(F.max("longer").alias("longer")), "words", "left").where(
                F.coalesce(F.col("longer") * 100 < F.col("count") * covered, F.lit(True)))
        found.append(_scored(level, i + 2))
    candidates = found[0]
    for more in found[1:]:
        candidates = candidates.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The best collocations of every language over all documents."""
    return collocations(read_table(spark, base, "documents"))
