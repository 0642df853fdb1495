"""Reading exports without a schema, writing small reports, grouped histograms and review reports."""

from __future__ import annotations

import glob
import json
import statistics

import pandas as pd
from pyspark.sql import functions as F

from tessera.operators import core
from tessera.operators import reviews as R
from tessera.plans import regional
from tessera.sources import files


def _written(folder) -> str:
    return "".join(open(path, encoding="utf-8").read() for path in sorted(glob.glob(f"{folder}/part-*")))


def test_csv_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'n,big,x,text,none,mixed\n007,3000000000,1.5,"a, ""b""\nc",,1\n-1,1,2e3,,,x\n+2,,.5,"",,2\n', encoding="utf-8")
    profile = files.profile_csv_exports(spark, {"a": str(tmp_path / "a.csv")}).orderBy("position").collect()
    assert [tuple(r) for r in profile] == [
        ("a", 1, "n", "int", 3, 0), ("a", 2, "big", "bigint", 2, 1), ("a", 3, "x", "double", 3, 0),
        ("a", 4, "text", "string", 1, 2), ("a", 5, "none", "string", 0, 3), ("a", 6, "mixed", "string", 3, 0)]
    rows = files.read_csv_inferred(spark, str(tmp_path / "a.csv"))
    assert [t for _, t in rows.dtypes] == ["int", "bigint", "double", "string", "string", "string"]
    assert [tuple(r) for r in rows.collect()] == [(7, 3000000000, 1.5, 'a, "b"\nc', None, "1"), (-1, 1, 2000.0, None, None, "x"),
                                                  (2, None, 0.5, None, None, "2")]


def test_quoted_lines_keep_their_commas(spark, tmp_path):
    lines = ["country,both,male,female", '"Korea, ""South""",1.5,2,', '"",3,,4', '" x ",,1,2', '"b",n/a,1,2', ""]
    (tmp_path / "lines.txt").write_text("\n".join(lines))
    got = [tuple(r) for r in regional.country_rates_intake(spark, str(tmp_path / "lines.txt")).collect()]
    assert got == [('Korea, "South"', 1.5, 2.0, None), ("", 3.0, None, 4.0)]


def test_grouped_histograms_with_medians(spark):
    groups = {"a": [0, 1, 2, 3, 4, 10], "b": [5, 5, 5], None: [1, 2, 2, 9], "c": [7] * 500 + [1] * 499}
    rows = [(g, x) for g, values in groups.items() for x in values] + [("a", None)]
    table = spark.createDataFrame(rows, "g string, x int").repartition(7)
    got = {}
    for r in core.histogram_by(table, ["g"], "x", 5).orderBy("bin").collect():
        got.setdefault(r["g"], []).append(r)
    assert {g: r[0]["median"] for g, r in got.items()} == {g: statistics.median(v) for g, v in groups.items()}
    assert [r["count"] for r in got["a"]] == [2, 2, 1, 0, 1]  # 2 and 4 lie on edges and belong to the upper bin
    assert [r["count"] for r in got["b"]] == [0, 0, 3, 0, 0] and (got["b"][0]["bin_low"], got["b"][4]["bin_high"]) == (4.5, 5.5)


def test_small_reports_are_written_in_order(spark, tmp_path):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 30)], "key string, count long")
    files.write_text_counts(counts, f"{tmp_path}/colon")
    files.write_text_counts(counts, f"{tmp_path}/tuple", style="tuple")
    assert _written(f"{tmp_path}/colon") == "c: 30\na: 2\nb: 2\n" and _written(f"{tmp_path}/tuple").startswith("('c', 30)\n")
    files.export_csv(counts.where("count = 30"), f"{tmp_path}/csv", ["name", "n"])
    assert _written(f"{tmp_path}/csv") == "name,n\nc,30\n"
    files.export_json(counts.where("count = 30"), f"{tmp_path}/json")
    assert json.loads(_written(f"{tmp_path}/json")) == {"key": "c", "count": 30}


def test_sql_leaves_the_views_of_the_caller(spark):
    spark.range(3).createOrReplaceTempView("numbers")
    assert files.sql_query(spark, {"numbers": spark.range(7), "others": spark.range(2)},
                           "select count(*) as n from numbers cross join others").first()["n"] == 14
    assert spark.table("numbers").count() == 3 and not spark.catalog.tableExists("others")
    spark.catalog.dropTempView("numbers")


def test_review_sentiment_reports(spark):
    def mood(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: 1.0 if "fine" in t else -1.0 if "poor" in t else 1 / 0)  # fails on other texts

    # Made-up reviews.
    rows = [(1, "p", "u", 5, "a fine and long text"), (2, "p", "v", 5, "a poor and long text"), (3, "q", "u", 1, "a fine and long text"),
            (4, "q", "v", 1, "neither of the two words"), (5, "q", "w", 5, "fine")]
    clean = spark.createDataFrame(rows, "Id int, ProductId string, UserId string, Score int, Text string").withColumn(
        "ReviewDate", F.format_string("2025-01-0%d 00:00:00", "Id"))
    scored = R.polarity(clean, mood, max_chars=None)
    assert [r["polarity"] for r in scored.orderBy("Id").collect()] == [1.0, -1.0, 1.0, 0.0, 0.0]
    by_score = {r["Score"]: (r["mean_polarity"], r["reviews"]) for r in R.sentiment_by_score(scored).collect()}
    assert by_score == {5: (0.0, 3), 1: (0.5, 2)}
    assert sorted(r["Id"] for r in R.rating_sentiment_mismatch(scored).collect()) == [2, 3]
    summary = R.review_summary(clean, R.flag_suspicious(clean), scored).first()
    assert (summary["total_reviews"], summary["total_products"], summary["total_users"], summary["mean_score"]) == (5, 2, 3, 3.4)
    assert summary["suspect_reviews"] == 5  # extreme scores with under 25 characters
    stars, moods = [5, 5, 1, 1, 5], [1.0, -1.0, 1.0, 0.0, 0.0]
    assert summary["score_sentiment_correlation"] == round(statistics.correlation(stars, moods), 3)
