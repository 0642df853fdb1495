"""Urban areas against a comparison of all pairs, the churn forecast on a planted pattern, and a caller's emotion model."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import forum as Fo
from tessera.operators import regional as G
from tessera.operators.components import connected_components
from tessera.operators.core import materialize
from tessera.plans import learning, regional
from tessera.sources.tables import read_table

PLACE = "country string, city string, population int, latitude double, longitude double"


def areas_by_all_pairs(rows, max_km):
    """Areas by comparing every two rows with the haversine formula."""
    rows = [r for r in rows if (r[2] or 0) > 0 and r[3] is not None and r[4] is not None]
    lat, lon = np.radians([r[3] for r in rows]), np.radians([r[4] for r in rows])
    left, areas = set(range(len(rows))), []
    while left:
        area, fresh = set(), {left.pop()}
        while fresh:
            i = fresh.pop()
            area.add(i)
            h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * math.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
            near = left.intersection(np.flatnonzero(2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1))) <= max_km).tolist())
            left -= near
            fresh |= near
        main = min((rows[i] for i in area), key=lambda r: (-r[2], r[0], r[1], r[3], r[4]))
        largest = {}
        for i in area:
            largest[rows[i][:2]] = max(largest.get(rows[i][:2], 0), rows[i][2])
        areas.append((*main[:2], *main[3:], len(largest), sum(largest.values())))
    return sorted(areas)


@pytest.mark.parametrize("folder,max_km", [("sf0.01", 10.0), ("sf0.01", 150.0), ("odd", 10.0)])
def test_areas_equal_all_pairs(spark, folder, max_km):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [tuple(r) for r in read_table(spark, base, "world_cities").select(
        "country", "city", "population", "latitude", "longitude").collect()]
    got = sorted(tuple(r) for r in regional.city_agglomerations(spark, base, max_km).collect())
    assert got == areas_by_all_pairs(rows, max_km)


def test_areas_cross_borders_poles_and_the_date_line(spark):
    rows = [("a", "east", 50, 10.0, 179.98), ("b", "west", 40, 10.0, -179.98),
            ("a", "pole", 5, 89.97, 0.0), ("a", "pole", 7, 89.97, 180.0), ("c", "alone", 1, -40.0, 0.0), ("c", "empty", 0, -40.0, 0.0)]
    # A chain of villages, each 8 km from the next, is one area.
    rows += [("d", f"v{i:02}", 10 + i, 0.0, 20 + i * 0.072) for i in range(30)]
    got = sorted(tuple(r) for r in G.agglomerations(spark.createDataFrame(rows, PLACE)).collect())
    assert got == areas_by_all_pairs(rows, 10.0)
    assert [(r[1], r[4]) for r in got] == [("east", 2), ("pole", 1), ("alone", 1), ("v29", 30)]
    assert G.agglomerations(spark.createDataFrame([], PLACE)).count() == 0


def test_near_cubes_are_found_without_a_broadcast(spark):
    spots = [(0, 0, 0), (2, -2, 1), (3, 0, 0), (-9, 9, 9)]
    cubes = spark.createDataFrame([(i, spot) for i, spot in enumerate(spots)], "node long, cube struct<x:long,y:long,z:long>")
    # As a table read from a file, whose small size tempts the planner.
    near = G.near_cubes(materialize(cubes, "cubes"))
    assert sorted(tuple(sorted(r)) for r in near.collect()) == [(0, 1), (1, 2)]
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


EVENT = ("event_time timestamp, event_type string, product_id int, category_id long, category_code string, brand string, "
         "price float, user_id int, user_session string")


def _shop(spark, path, returns) -> str:
    """Users made up for the test: user ``u`` views ``u % 10 + 1`` products in October and comes back if ``returns(u)``."""
    days = spark.range(400).select(F.col("id").cast("int").alias("user_id")).withColumn("n", F.explode(F.sequence(F.lit(0), F.col("user_id") % 10)))
    late = spark.createDataFrame([(u, 31) for u in range(400) if returns(u)], "user_id int, n int")
    days.unionByName(late).selectExpr(
        "timestamp'2025-10-02 12:00:00+00:00' + make_dt_interval(n) as event_time", "'view' as event_type", "n as product_id",
        "1L as category_id", "'a.b' as category_code", "'x' as brand", "cast(5 as float) as price", "user_id",
        "cast(user_id as string) as user_session").write.parquet(f"{path}/click_events.parquet")
    return str(path)


def test_churn_is_learned_from_the_past(spark, tmp_path):
    base = _shop(spark, tmp_path, lambda u: u % 10 >= 5)
    rows = learning.churn_forecast(spark, base).collect()
    assert len(rows) == 400 and all(r["churned"] == (r["user_id"] % 10 < 5) for r in rows)
    assert 280 < sum(r["in_training"] for r in rows) < 360
    assert all((r["churn_probability"] > 0.5) == r["churned"] for r in rows)
    alike = {}
    for r in rows:
        alike.setdefault(r["user_id"] % 10, set()).add(r["churn_probability"])
    assert all(len(values) == 1 for values in alike.values())
    quality = {r["in_training"]: r for r in learning.churn_forecast_quality(spark, base).collect()}
    assert quality[False]["auc"] == 1.0 and quality[False]["users"] + quality[True]["users"] == 400


def test_one_outcome_is_certain(spark, tmp_path):
    base = _shop(spark, tmp_path, lambda u: False)
    assert {r[0] for r in learning.churn_forecast(spark, base).select("churn_probability").collect()} == {1.0}
    assert all(r["auc"] is None for r in learning.churn_forecast_quality(spark, base).collect())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (102, 101)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_callers_emotion_model_gets_clean_batches(spark):
    def model(texts: pd.Series) -> pd.Series:
        assert not texts.str.contains("http|[A-Z]", regex=True).any()
        return texts.str.strip().where(texts != "", "none")

    # Comments made up for the test; the second one landed twice, and the last one has no text.
    rows = [("p", "1", "JOY https://x.example/A"), ("p", "2", "anger"), ("p", "2", "anger"), ("p", "3", "joy"), ("q", "4", None)]
    got = Fo.reaction_emotions(spark.createDataFrame(rows, "post_id string, id string, body string"), model)
    assert sorted(map(tuple, got.collect())) == [("p", 3, "joy", 2), ("q", 1, "none", 1)]
