"""Model jobs on tables made up for the test, whose pattern the models must find again."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tessera.operators import learning as ML
from tessera.plans import learning

CITY = "country string, city string, accent_city string, region string, population int, latitude double, longitude double"


def _values(metrics) -> dict:
    return {(r["model"], r["metric"]): r["value"] for r in metrics.collect()}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Cities that grow towards the north-east, and countries whose rate is the mean of both sexes."""
    base, rng = str(tmp_path_factory.mktemp("planted")), random.Random(5)
    cities = []
    for i in range(400):
        lat, lon = rng.uniform(-50, 50), rng.uniform(-100, 100)
        cities.append(("xx", f"c{i}", f"C{i}", "01", round(10 ** (4.5 + 0.02 * lat + 0.005 * lon)), lat, lon))
    spark.createDataFrame(cities, CITY).coalesce(1).write.parquet(f"{base}/world_cities.parquet")
    rates = []
    for i in range(120):
        male, female = rng.uniform(0, 40), rng.uniform(0, 20)
        rates.append((f"land {i}", *[(male + female) / 2, male, female] * 3))
    columns = ", ".join(f"SuicideRate_{sex}_RatePer100k_{year} double" for year in (2021, 2020, 2019)
                        for sex in ("BothSexes", "Male", "Female"))
    spark.createDataFrame(rates, f"country string, {columns}").coalesce(1).write.parquet(f"{base}/country_rates.parquet")
    tweets = [(1, "coffee coffee tea", "good"), (2, "tea", "bad")]
    spark.createDataFrame(tweets, "id long, text string, sentiment string").coalesce(1).write.parquet(f"{base}/tweets.parquet")
    return base


def test_population_follows_the_coordinates(spark, planted):
    found = _values(learning.city_population_regression(spark, planted))
    assert found["linear", "coef_latitude"] == pytest.approx(0.02, abs=1e-4)
    assert found["linear", "coef_longitude"] == pytest.approx(0.005, abs=1e-4)
    assert found["linear", "intercept"] == pytest.approx(4.5, abs=1e-3) and found["linear", "r2"] > 0.999


def test_large_cities_are_told_apart(spark, planted):
    found = _values(learning.large_city_classifier(spark, planted))
    confusion = {m: v for (_, m), v in found.items() if m.startswith("confusion_")}
    right = confusion["confusion_0_0"] + confusion["confusion_1_1"]
    assert found["random_forest", "accuracy"] == pytest.approx(right / sum(confusion.values())) and right > 0.85 * sum(confusion.values())
    assert found["random_forest", "roc_auc"] > 0.9


def test_largest_cities_of_each_cluster(spark, planted):
    rows = learning.city_cluster_top_cities(spark, planted, k=4, n=3).collect()
    assert len(rows) == 12 and sum(r["cluster_size"] for r in rows if r["rank"] == 1) == 400
    largest = spark.read.parquet(f"{planted}/world_cities.parquet").agg(F.max("population")).first()[0]
    assert largest in {r["population"] for r in rows if r["rank"] == 1}
    for cluster in {r["cluster"] for r in rows}:
        ranked = [r["population"] for r in sorted(rows, key=lambda r: r["rank"]) if r["cluster"] == cluster]
        assert ranked == sorted(ranked, reverse=True)


def test_rates_are_the_mean_of_both_sexes(spark, planted):
    found = _values(learning.rate_linear_regression(spark, planted))
    assert found["least_squares", "r2"] > 0.999 and found["ridge", "r2"] > 0.99
    assert found["least_squares", "rmse"] <= found["ridge", "rmse"]


def test_forest_names_the_rates_as_its_reason(spark, planted):
    found = _values(learning.risk_band_forest(spark, planted))
    weights = {m: v for (_, m), v in found.items() if m.startswith("importance_")}
    assert sum(weights.values()) == pytest.approx(1) and found["random_forest", "accuracy"] > 0.8
    assert set(sorted(weights, key=weights.get)[-2:]) == {"importance_rate_2019", "importance_rate_2020"}


def test_ngram_weights_by_hand(spark, planted):
    rows = {r["id"]: sorted(x for x in r["w"] if x) for r in learning.tweet_ngram_tfidf(spark, planted).select(
        "id", vector_to_array("features").alias("w")).collect()}
    rare = math.log(3 / 2) + 1  # in one of two texts: coffee, "coffee coffee" and "coffee tea"
    length = math.sqrt(1 + 2 * rare ** 2 + (2 * rare) ** 2)
    assert rows[1] == pytest.approx([1 / length, rare / length, rare / length, 2 * rare / length]) and rows[2] == [1.0]


def test_sweep_prefers_the_planted_number_of_clusters(spark):
    rows = [(float(c * 20 + i % 5), float(c % 2 * 30 + i % 3)) for c in range(3) for i in range(40)]
    data = ML.assemble_scale(spark.createDataFrame(rows, "x double, y double"), ["x", "y"])
    sweep = {r["k"]: r for r in ML.kmeans_sweep(data, range(2, 6)).collect()}
    assert max(sweep, key=lambda k: sweep[k]["silhouette"]) == 3 and sweep[3]["training_cost"] < sweep[2]["training_cost"]


def test_products_carry_their_usual_brand(spark):
    events = [(1, "acme", "toys")] * 3 + [(1, "other", "toys")] + [(2, None, None)] * 2
    items = learning.item_attributes(spark.createDataFrame(events, "product_id int, brand string, category_code string"))
    assert sorted(map(tuple, items.collect())) == [(1, "acme", "toys"), (2, "Unknown", "Unknown")]
