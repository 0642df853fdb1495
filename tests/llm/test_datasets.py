"""Manifest, phrase and record file operators against plain versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import manifest, phrases, records
from tessera.session import ensure_checkpoint_dir


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_tree(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, block_levels):
    sizes = {None: 5, "a": 1, "b": 28, "ä": 10, "": 3}
    rows = [(source, i, _digest(str(source), str(i)), i) for source, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "source string, doc_id int, leaf string, rank int").repartition(5)
    found = manifest.merkle_manifest(table, "source", "doc_id", "leaf", block_levels)
    got = found.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "other", manifest.folded_root(F.sha2("leaf", 256), F.col("proof"))).collect()
    subroots = {s: _plain_tree([r[2] for r in rows if r[0] == s]) for s in sizes}
    root = _plain_tree([subroots[s] for s in (None, "", "a", "b", "ä")])
    assert sorted(map(str, rows)) == sorted(str(tuple(r)[:4]) for r in got)
    assert all((r["subroot"], r["root"], r["folded"]) == (subroots[r["source"]], root, root) for r in got)
    assert not any(r["other"] == root for r in got)


def test_manifest_takes_repeated_rows_and_missing_keys(spark):
    leaves = sorted([_digest("x")] * 3 + [_digest("y")])
    table = spark.createDataFrame([(None, None, leaf) for leaf in leaves], "source string, doc_id int, leaf string")
    got = manifest.merkle_manifest(table, "source", "doc_id", "leaf").select("root").distinct().collect()
    assert [r["root"] for r in got] == [_plain_tree(leaves)]


def test_leaf_digest_keeps_fields_apart(spark):
    row = spark.createDataFrame([(12, None, "é")], "a int, b string, c string")
    got = row.select(manifest.leaf_digest([F.col("a"), F.col("b"), F.col("c")]).alias("leaf")).first()["leaf"]
    assert got == _digest("2:12", "-", "2:é")


def _plain_collocations(rows: list[tuple], min_count: int, most: int) -> dict:
    """Counts every phrase of one to four words in memory."""
    counts, result = defaultdict(Counter), {}
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, held in counts.items():
        total, scored = sum(c for p, c in held.items() if len(p) == 1), []
        frequent = {p: c for p, c in held.items() if len(p) > 1 and c >= min_count}
        inside = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * c >= 80 * held[p[i:j]]}
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * held[p] // (held[p[:k]] + held[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -held[p], " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            result[lang, rank] = (phrase.decode(), -a, l, r, total, -score)
    return result


@pytest.mark.parametrize("most", [2000, 7])
def test_collocations_equal_plain_counts(spark, most):
    rng = random.Random(3)
    words = ["New", "york", "city", "hall", "the", "of", "É", "a\x1cb", "x"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice("     \t.\n") for _ in range(60)))
            for _ in range(200)] + [("en", None), ("en", ""), ("fr", "new york"), ("de", "new york city hall " * 300)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(6).withColumn("count", F.lit(1))
    got = {(r["lang"], r["rank"]): tuple(r)[2:] for r in phrases.collocations(docs, 20, 80, most).collect()}
    assert got == _plain_collocations(rows, 20, most)


def test_texts_are_stored_once_however_many_phrases_are_frequent(spark):
    rng = random.Random(5)
    lines = [" ".join(f"w{rng.randrange(600)}" for _ in range(6)) for _ in range(200)]
    rows = [("en", "\n".join(rng.choices(lines, k=50))) for _ in range(150)]
    folder = urlparse(ensure_checkpoint_dir(spark)).path
    before = set(os.listdir(folder))
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(4), 20, 80, 5000)
    assert {("en", r["rank"]): tuple(r)[2:] for r in found.collect()} == _plain_collocations(rows, 20, 5000)
    stored = [spark.read.parquet(f"{folder}/{name}").columns for name in set(os.listdir(folder)) - before]
    assert sum("symbols" in columns for columns in stored) == 1


def test_only_very_common_pairs_are_spread():
    third = np.arange(1000)
    parts = {pair: set(phrases._part(*(np.full(1000, w) for w in pair), third, 8).tolist()) for pair in ((1, 2), (1, 300), (300, 1))}
    assert {pair: len(p) for pair, p in parts.items()} == {(1, 2): 8, (1, 300): 1, (300, 1): 1}


def test_tiles_count_dense_and_sparse_pairs():
    rng = np.random.default_rng(2)
    left, right = (np.concatenate([rng.integers(0, 4, 300), rng.integers(0, 1000, 200)]) for _ in range(2))
    codes, counts, place = phrases.tile_counts(left, right, tile=4)
    assert dict(zip(codes.tolist(), counts.tolist())) == Counter((left << 32 | right).tolist())
    assert (codes[place] == left << 32 | right).all() and len(set(codes.tolist())) == len(codes)


def test_checksums_match_published_values():
    values = {b"": 0, b"123456789": 0xE3069283, b"\0" * 32: 0x8A9136AA, b"\xff" * 32: 0x62A8AB43, bytes(range(32)): 0x46DD794E}
    assert records.crc32c(list(values)).tolist() == list(values.values())
    long = bytes(random.Random(1).randbytes(5000))
    state = 0xFFFFFFFF
    for byte in long:  # one byte at a time
        state = int(records.BYTE_TABLE[(state ^ byte) & 255]) ^ state >> 8
    assert records.crc32c([b"x", long]).tolist()[1] == state ^ 0xFFFFFFFF


def test_words_encode_as_whole_texts_do():
    definition = records.default_definition()
    texts = ["", " ", "a  b\n c \x1c d\x1ce", "　 x  y", "don't  <|endoftext|> stop", "\r\n \t tab", "x " * 5000 + "é🎉 " * 9]
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    got = records.WordTokenizer(definition).encode(texts)
    assert [ids.tolist() for ids in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_records_are_read_back_in_any_order(spark, tmp_path):
    texts = ["some words", None, "", "long " * 30_000, *[f"text {i}" for i in range(200)]]
    docs = spark.createDataFrame([(1000 - i, t) for i, t in enumerate(texts)] + [(None, "no id"), (None, "no id")],
                                 "doc_id long, text string")
    index = records.write_records(docs, str(tmp_path), records.default_definition())
    placed = sorted((r["shard"], r["offset"], r["key"]) for r in index.collect())
    assert [p[2] for p in placed] == [None, None, *range(1001 - len(texts), 1001)]
    shuffled = records.read_records(index.orderBy(F.xxhash64("key", "offset")), str(tmp_path))
    plain = Tokenizer.from_str(records.default_definition())
    for row in shuffled.collect():
        text = "no id" if row["key"] is None else texts[1000 - row["key"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == [*plain.encode(text).ids, 0]


def test_a_damaged_record_fails_the_read(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    index = records.write_records(docs, str(tmp_path), records.default_definition())
    file = os.path.join(tmp_path, index.first()["file"])
    data = bytearray(open(file, "rb").read())
    assert struct.unpack_from("<Q", data)[0] == len(data) - 16
    data[13] ^= 1  # damage made for the test
    open(file, "wb").write(data)
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(index, str(tmp_path)).collect()


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for job in (manifest.document_manifest, phrases.document_collocations, records.document_records):
        assert job(spark, str(tmp_path)).count() == 0
