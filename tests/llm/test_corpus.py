"""Operators on whole corpora against brute force on small tables with odd rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import grouping, mixing, neardup, pii, quality, repeats, rules, search, shards, suffixes, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _varied_texts(n: int, words: int, seed: int) -> list[str]:
    """Texts of which many are edited copies of earlier ones."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        if texts and rng.random() < 0.6:
            text = rng.choice(texts[:4]).split()
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = str(rng.random())
        else:
            text = [str(rng.randrange(50)) for _ in range(words)]
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("block", [neardup.BLOCK, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK", block)
    texts = _varied_texts(60, 60, 1) + ["", None, "one two", "one  two"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    sets = [set(neardup.shingles(t or "", 5).tolist()) for t in texts]
    pairs = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    links = Counter(i for pair in pairs for i in pair)
    label = grouping.forest(len(texts), *np.array(pairs).T)
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in neardup.near_duplicate_classes(docs).collect()}
    assert got == {i: (label[i], links[i]) for i in range(len(texts))}
    assert {r["doc_id"] for r in neardup.keep_one_per_class(docs.union(docs)).collect()} == set(label.tolist())


def test_sorted_tries_join_what_all_pairs_join():
    settings, rng = neardup.JoinSettings(), np.random.default_rng(3)
    values = np.repeat(rng.integers(0, 2**32, (12, settings.hashes), dtype="uint32"), 25, axis=0)
    changed = rng.random(values.shape) < rng.choice([0.02, 0.1, 0.3], (len(values), 1))
    values[changed] = rng.integers(0, 2**32, changed.sum(), dtype="uint32")
    values = values[np.lexsort(values.T[::-1])]
    shared = neardup.common_prefixes(values[:, :settings.deepest], np.zeros(len(values)))
    left, right = np.triu_indices(len(values), 1)
    met = (values[left, :settings.depth] == values[right, :settings.depth]).all(axis=1)
    close = (values[left] == values[right]).sum(axis=1) >= settings.least_matches
    wanted = grouping.forest(len(values), left[met & close], right[met & close])
    one_block = np.zeros(len(values), dtype=bool)
    got = neardup.joined_in_trie(values, shared, one_block, one_block, settings)
    assert got.tolist() == wanted.tolist() and 12 <= len(set(got.tolist())) < len(values)


def test_near_duplicates_without_ids_are_found(spark):
    text = [" ".join(f"{name}{i}" for i in range(100)) for name in "abc"]
    large = 2**60 + 1
    docs = spark.createDataFrame([(None, text[0]), (None, text[0] + " end"), (None, text[1]), (large, text[1] + " end"),
                                  (None, text[2]), (5, " ")], "doc_id long, text string").coalesce(1)
    got = Counter(tuple(r) for r in neardup.near_duplicate_classes(docs).collect())
    assert got == Counter({(None, None, 1): 2, (None, large, 1): 1, (large, large, 1): 1, (None, None, 0): 1, (5, 5, 0): 1})
    kept = [tuple(r) for r in neardup.keep_one_per_class(docs).collect()]
    assert len(kept) == 4 and {(large, text[1] + " end"), (None, text[2]), (5, " ")} < set(kept)


def test_suffix_arrays_equal_sorted_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(400):
        codes = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 50)), 0).astype("uint16")
        codes[2:-2:7] = 0
        array = suffixes.suffix_array(codes, 100)
        assert array.tolist() == sorted(range(len(codes)), key=lambda i: codes[i:].tolist())
        shared = suffixes.permuted_common_prefixes(codes, array)
        for a, b in zip(array, array[1:]):
            n = 0
            while codes[a + n] == codes[b + n] > 0:
                n += 1
            assert shared[b] == n


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = [*_varied_texts(40, 50, 4), "ab" * 300, "é" * 150, "short", "", None, "x" * 99 + "y"]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)] + [(None, texts[0])], "doc_id long, text string")
    seen, expected = set(), {None: texts[0].encode()}
    for i, text in enumerate(texts):
        raw, gone = (text or "").encode(), set()
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(raw[at:at + 100])
        expected[i * 3] = bytes(b for at, b in enumerate(raw) if at not in gone)
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()} == expected


def test_single_windows_meet_their_equals_by_key():
    pieces = [(7, 10, b"abcdefgh"), (3, 0, b"xxbcdefx"), (7, 40, b"bcdef")]
    rows = repeats.single_windows(pieces, 5)
    places = {(doc, at + i): raw[i:i + 5] for doc, at, raw in pieces for i in range(len(raw) - 4)}
    assert set(zip(rows["doc_id"], rows["start"])) == set(places) and len(rows) == len(places)
    bare = rows[rows["piece"].isna()]
    assert set(zip(bare["doc_id"], bare["start"])) == {(7, 11), (7, 40)}  # "bcdef" starts earlier in document 3
    kept = rows[rows["piece"].notna()]
    assert all(places[doc, at] == piece for doc, at, piece in zip(kept["doc_id"], kept["start"], kept["piece"]))
    assert kept["key"].is_unique
    assert set(repeats.single_windows([(9, 0, b"bcdef")], 5)["key"]) <= set(kept["key"])


@pytest.mark.parametrize("block", [search.CANDIDATE_BLOCK, 40])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(search, "QUERY_BLOCK", 2 if block == 40 else search.QUERY_BLOCK)
    rng = random.Random(6)
    rows = [(i, [rng.randrange(-3, 4) for _ in range(4)]) for i in range(300)] + [(None, [9, 9, 9, 9]), (301, [5, 5])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = search.top_k_search(vectors.where("vec_id % 50 = 0 or vec_id = 301"), vectors, 7).collect()
    for query in range(0, 300, 50):
        scores = sorted((-sum(map(int.__mul__, rows[query][1], v)), i) for i, v in rows[:300] if i != query)[:7]
        assert [(-r["score"], r["vec_id"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query] == scores
    assert not [r for r in got if r["query_id"] == 301]


def test_targets_stop_at_three_sizes(spark):
    sizes = spark.createDataFrame([("a", 100, 5.0), ("b", 1000, 2.0), ("c", 900, 1.0), (None, 0, 1.0)],
                                  "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.share_out(sizes, 3.0).collect()}
    assert got["a"] == 300 and got[None] == 0  # 1,700 words are left for weights 2 and 1
    assert abs(got["b"] - 1700 * 2 / 3) < 1e-9 and abs(got["c"] - 1700 / 3) < 1e-9


def test_mixed_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (1 + i % 9), None, [None, "a", "b"][i % 3], i) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = mixing.mix_documents(docs).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n"))
    got = {r["source"]: r["n"] for r in taken.collect()}
    total = sum(1 + i % 9 for i in range(3000))
    for source, weight in (("a", 5), ("b", 2), (None, 1)):
        assert abs(got[source] - total * weight / 8) < 0.01 * total


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"w{i} w", None, "ab"[i % 2], i) for i in range(2000)], SCHEMA)
    got = {r["source"]: r["count"] for r in mixing.mix_documents(docs).groupBy("source").count().collect()}
    assert abs(got["a"] - 2000 * 5 / 7) < 60 and abs(got["b"] - 2000 * 2 / 7) < 60


def test_hilbert_order_moves_one_cell_at_a_time(spark):
    cells = spark.range(512).select(*[F.shiftright("id", 3 * i).bitwiseAND(F.lit(7)).cast("int").alias(f"x{i}") for i in range(3)])
    path = sorted(tuple(r) for r in cells.select(shards.hilbert_index([F.col(f"x{i}") for i in range(3)], 3), "*").collect())
    assert [p[0] for p in path] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in zip(path, path[1:]))


def test_shards_hold_equal_counts(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else "t" * i, None if i % 5 == 0 else "en", f"s{i % 4}", i) for i in range(103)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = shards.hilbert_shards(spark, str(tmp_path)).collect()
    counts = Counter(r["shard"] for r in got)
    assert set(counts) == set(range(40)) and max(counts.values()) - min(counts.values()) == 1
    assert {(r["shard"], r["slot"]) for r in got} == {(s, i) for s, n in counts.items() for i in range(n)}


def test_sources_with_a_long_shared_start_stay_apart(spark):
    rows = [(i, f"https://www.site.example/archive/{i % 4}/page", i, i, i) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long, code_size long, min_lang long")
    placed = shards.hilbert_positions(table, ["source"], [], "doc_id")
    quarters = placed.groupBy(F.floor(F.col("position") / 100)).agg(F.count_distinct("source").alias("n")).collect()
    assert [r["n"] for r in quarters] == [1, 1, 1, 1] and set(table.columns) < set(placed.columns)


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    for result in (neardup.near_duplicate_classes(docs), repeats.remove_repeats(docs), pii.replace_personal_data(docs),
                   mixing.mix_documents(docs), quality.keep_good(docs, labels), tokens.token_digests(docs),
                   rules.rule_ledger(docs), search.top_k_search(vectors, vectors, 3), shards.hilbert_shards(spark, str(tmp_path))):
        assert result.count() == 0


def test_pipeline_stages_pass_documents_on(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("rate", F.lit(1)).withColumn("node", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf0001), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "rate", "node"] and docs.count() > 50
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() == docs.count()


def test_pipeline_ends_with_the_tokens_of_every_document(spark, sf0001):
    docs = spark.createDataFrame([(1, "some words", "en", "web", 10), (None, None, None, "b", None)], SCHEMA)
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    got = {r["doc_id"]: r for r in tokens.decode_tokens(coded, tokens.default_rank_file()).collect()}
    assert bytes(got[1]["decoded"]) == b"some words" and len(got[1]["token_ids"]) == 4 * got[1]["n_tokens"] > 0
    assert (got[1]["lang"], got[1]["source"], got[None]["source"], bytes(got[None]["token_ids"])) == ("en", "web", "b", b"")
