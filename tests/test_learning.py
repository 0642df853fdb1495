"""Model jobs: seeded invariants on planted signal, repeatable splits, and save/load."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from tessera.operators import commerce as C
from tessera.operators import learning as ML
from tessera.plans import learning
from tessera.sources.tables import read_table


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r["k"] for r in ML.split_train_test(df.repartition(3), ["k"])[1].collect()}
    b = {r["k"] for r in ML.split_train_test(df.repartition(11), ["k"])[1].collect()}
    assert a == b and 800 < len(a) < 1200


def test_kmeans_recovers_planted_clusters(spark):
    centres = [(0.0, 0.0), (10.0, 10.0), (-10.0, 10.0)]
    rows = [(i, cx + ((i * 7) % 10) / 10.0, cy + ((i * 3) % 10) / 10.0, c)
            for c, (cx, cy) in enumerate(centres) for i in range(60)]
    df = ML.assemble(["x", "y"]).transform(spark.createDataFrame(rows, "i int, x double, y double, truth int"))
    _, clustered = ML.kmeans_fit(df, 3)
    pairs = clustered.select("truth", "cluster").distinct().count()
    assert pairs == 3
    assert ML.silhouette(clustered) > 0.9


def test_classifier_beats_majority_and_reloads(spark):
    rows = [(i, float(i % 2) + (i % 7) / 20.0, float(i % 2)) for i in range(400)]
    df = ML.assemble(["x"]).transform(spark.createDataFrame(rows, "i int, x double, label double"))
    train, test = ML.split_train_test(df, ["i"])
    model = ML.fit_pipeline([LogisticRegression(maxIter=50)], train)
    acc = ML.classification_metrics(model.transform(test))["accuracy"]
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority
    path = ML.save_model(model, tempfile.mkdtemp(prefix="tessera-model-") + "/lr")
    again = ML.load_model(path).transform(test).select("i", "prediction").orderBy("i").collect()
    assert again == model.transform(test).select("i", "prediction").orderBy("i").collect()


def test_regression_metrics_on_exact_fit(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)], "label double, prediction double")
    m = ML.regression_metrics(df).first()
    assert (m["rmse"], m["mae"], m["r2"]) == (0.0, 0.0, 1.0)


def test_tweet_models_beat_majority(spark, sf001):
    metrics = {(r["model"], r["metric"]): r["value"]
               for r in learning.tweet_classifier_training(spark, sf001, out=tempfile.mkdtemp()).collect()}
    tweets = spark.read.parquet(f"{sf001}/tweets.parquet").where(F.col("sentiment").isNotNull())
    share = tweets.groupBy("sentiment").count().agg(F.max("count")).first()[0] / tweets.count()
    assert metrics[("naive_bayes", "accuracy")] > share
    assert metrics[("logistic_regression", "accuracy")] > share


@pytest.mark.parametrize("k", [2, 4])
def test_user_segments_sizes_add_up(spark, sf001, k):
    profile = learning.user_kmeans_segments(spark, sf001, k=k)
    users = spark.read.parquet(f"{sf001}/click_events.parquet").where(
        "user_id IS NOT NULL AND product_id IS NOT NULL AND price > 0").select("user_id").distinct().count()
    assert profile.agg(F.sum("size")).first()[0] == users


def test_every_short_text_gets_a_label(spark, sf001):
    rows = learning.label_short_texts(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/tweets.parquet").count()
    for r in rows:
        shares = {p["label"]: p["probability"] for p in r["probabilities"]}
        assert list(shares) == sorted(shares) and abs(sum(shares.values()) - 1) < 1e-6
        assert shares[r["predicted"]] == max(shares.values())


def test_split_sets_keep_label_shares(spark, sf001):
    parts = learning.tweet_train_test_split(spark, sf001)
    assert parts.columns == ["id", "text_clean", "sentiment", "part"]
    shares = parts.groupBy("sentiment").agg(F.count("part").alias("n"), F.count_if(F.col("part") == "test").alias("t"))
    assert all(abs(r["t"] - 0.2 * r["n"]) < 1 for r in shares.collect())
    again = learning.tweet_train_test_split(spark, sf001)
    assert parts.exceptAll(again).count() == 0 and again.count() == parts.count()


def test_product_audiences_know_their_products(spark, sf0001):
    listed = learning.product_audiences(spark, sf0001)
    known = C.event_ratings(C.clean_events(read_table(spark, sf0001, "click_events")))
    hits = listed.join(known, ["product_id", "user_id"]).count() / listed.count()
    users, products = known.select("user_id").distinct().count(), known.select("product_id").distinct().count()
    assert listed.select("product_id").distinct().count() == products
    assert hits > known.count() / (users * products)


def test_recommender_tuning_picks_the_smallest_error(spark, sf0001, tmp_path):
    rows = learning.recommender_tuning(spark, sf0001, (2, 4), (0.1, 1.0), str(tmp_path / "best")).collect()
    assert [r["rmse"] for r in rows if r["is_best"]] == [min(r["rmse"] for r in rows)] and len(rows) == 4
    assert len({r["test_ratings"] for r in rows}) == 1 and all(r["rmse"] >= r["mae"] >= 0 for r in rows)


def test_recommender_tuning_copies_factors_to_few_blocks(spark, sf0001, tmp_path, monkeypatch):
    used, fit = [], ALS.fit
    monkeypatch.setattr(ALS, "fit", lambda als, train: used.append((als.getNumUserBlocks(), als.getNumItemBlocks())) or fit(als, train))
    learning.recommender_tuning(spark, sf0001, (2,), (0.1, 1.0), str(tmp_path / "best"))
    assert used == [(2, 2), (2, 2)]
    assert learning.factor_blocks(100_000_000) == 3
