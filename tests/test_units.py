"""Small hand-built tables for each rule and edge case of the operators."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.text import clean_forum_text, clean_short_text, remove_stop_words
from tessera.operators import commerce as C
from tessera.operators import core
from tessera.operators import forum as Fo
from tessera.operators import logs as L
from tessera.operators import quotes as Q
from tessera.operators import regional as G
from tessera.operators import reviews as R

UTC = dt.timezone.utc
EVENT_SCHEMA = ("event_time timestamp, event_type string, product_id int, category_id long, category_code string, "
                "brand string, price float, user_id int, user_session string")


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def t(day, hour=12):
    return dt.datetime(2025, 10, day, hour, 0, tzinfo=UTC)


def test_bands(spark):
    df = spark.createDataFrame([(5.0,), (10.0,), (20.0,), (None,)], "x double")
    got = [r[0] for r in df.select(G.risk_level(F.col("x"))).collect()]
    assert got[:3] == ["Modéré", "Élevé", "Très élevé"]
    pop = spark.createDataFrame([(10,), (100,), (1000,), (None,), (-3,)], "s long")
    assert [r[0] for r in pop.select(Fo.popularity_band(F.col("s"))).collect()] == ["Low", "Medium", "High", None, "Low"]


def test_clean_events_rules(spark):
    rows = [
        (t(1), "view", 1, 1, "a.b.c", "x", 0.0, 7, "s"),
        (t(1), "view", 1, 1, "a.b.c", "x", 5.0, None, "s"),
        (t(1), "view", 1, 1, "a.b.c", "x", 5.0, 7, "s"),
        (t(1), "view", 1, 1, None, "x", 5.0, 7, "s"),
        (t(1), "view", 1, 1, "plain", "x", None, 7, "s"),
    ]
    clean = C.clean_events(events(spark, rows)).collect()
    assert [r["main_category"] for r in clean] == ["a", None]
    assert clean[0]["day_of_week"] == 4 and clean[0]["hour"] == 12  # 1 October 2025 is a Wednesday


def test_rfm_rules(spark):
    seg = C.rfm_rule_segment(F.col("r"), F.col("f"), F.col("m"))
    df = spark.createDataFrame([(6, 6, 1001.0), (6, 6, 1000.0), (29, 2, 1.0), (30, 9, 5000.0), (0, 1, 1.0)],
                               "r int, f long, m double")
    assert [r[0] for r in df.select(seg).collect()] == ["Champion", "Loyal", "Potential", "At Risk", "New"]


def test_global_ntile_matches_window(spark):
    rows = [(i, (i * 37) % 11) for i in range(1, 101)]
    df = spark.createDataFrame(rows, "id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    want = {r["id"]: r["q"] for r in df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("q")).collect()}
    for parts in (1, 3, 7):
        got = {r["id"]: r["q"] for r in core.global_ntile(df, order, 4, "q", partitions=parts).collect()}
        assert got == want


def test_quartile_tile_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "id int")
    tiled = core.global_ntile(df, [F.col("id").asc()], 4, "q", partitions=3)
    sizes = sorted((r["q"], r["count"]) for r in tiled.groupBy("q").count().collect())
    assert [s for _, s in sizes] == [3, 3, 2, 2]


def test_rfm_quartiles_polarity(spark):
    rows = []
    for u in range(10):
        for k in range(u + 1):
            rows.append((t(2 + u), "purchase", 1, 1, "a", "b", float(100 * (u + 1)), u, f"s{u}"))
    q = {r["user_id"]: r for r in C.rfm_quartiles(C.clean_events(events(spark, rows))).collect()}
    best = q[9]
    assert (best["r_quartile"], best["f_quartile"], best["m_quartile"]) == (1, 1, 1) and best["segment"] == "Lost"
    corrected = {r["user_id"]: r for r in C.rfm_quartiles(C.clean_events(events(spark, rows)), "corrected").collect()}
    assert corrected[9]["segment"] == "Champions"


def test_product_without_views(spark):
    rows = [(t(1), "purchase", 5, 1, "a", "b", 10.0, 1, "s")]
    r = C.product_performance(C.clean_events(events(spark, rows))).first()
    assert (r["conversion_rate"], r["cart_rate"], r["cart_to_purchase_rate"], r["performance_class"]) == \
        (0.0, 0.0, 0.0, "New")


def test_cart_abandonment_can_be_negative(spark):
    rows = [(t(1), "cart", 5, 1, "a", "b", 10.0, 1, "s")] * 2 + [(t(1), "purchase", 5, 1, "a", "b", 10.0, 1, "s")] * 3
    k = C.commerce_kpis(C.clean_events(events(spark, rows))).first()
    assert k["cart_abandonment"] == pytest.approx(-50.0) and k["conversion_rate"] == 0.0


def test_session_baskets_keep_repeats(spark):
    rows = [(t(1), "purchase", p, 1, "a", "b", 1.0, 1, "s1") for p in (3, 1, 3)] + \
           [(t(1), "purchase", 9, 1, "a", "b", 1.0, 2, "s2")] + \
           [(t(1), "purchase", p, 1, "a", "b", 1.0, 3, None) for p in (2, 4)]
    got = {r["user_session"]: list(r["products"]) for r in C.session_baskets(C.clean_events(events(spark, rows))).collect()}
    assert got == {"s1": [1, 3, 3], None: [2, 4]}


def review(spark, rows):
    return spark.createDataFrame(rows, "Id long, ProductId string, UserId string, ProfileName string, "
                                       "HelpfulnessNumerator long, HelpfulnessDenominator long, Score int, Time long, "
                                       "Summary string, Text string")


def test_clean_reviews_rules(spark):
    # Made-up reviews for the cleaning rules.
    rows = [
        (1, "p", "u", "n", 0, 0, 5, 0, "s", "Great <b>stuff</b> here"),
        (2, "p", "u", "n", 0, 0, 5, 0, "s", "Great stuff here"),
        (3, "p", "u", "n", 0, 0, 5, 0, "s", "Great <b>stuff</b> here"),
        (4, "p", "u", "n", 0, 0, 5, 0, "s", "123456789"),
        (5, "p", "u", "n", 0, 0, 7, 0, "s", "invalid score text"),
        (6, "p", "u", "n", 0, 0, 4, 0, "s", "Café  crème é"),
    ]
    got = {r["Id"]: r["Text"] for r in R.clean_reviews(review(spark, rows)).collect()}
    assert got == {1: "Great stuff here", 2: "Great stuff here", 6: "Caf  crme "}


def test_suspicious_rules(spark):
    # Made-up reviews: short extreme-score texts and runs of one character.
    rows = [
        (1, "p", "u", "n", 0, 0, 5, 0, "s", "x" * 24),
        (2, "p", "u", "n", 0, 0, 5, 0, "s", "ab" * 12 + "c"),
        (3, "p", "u", "n", 0, 0, 3, 0, "s", "a" * 15 + " tail of text"),
        (4, "p", "u", "n", 0, 0, 3, 0, "s", "a" * 16 + " tail of text"),
    ]
    got = {r["Id"]: r["suspicion_reason"] for r in R.flag_suspicious(R.clean_reviews(review(spark, rows))).collect()}
    assert got == {1: "TEXTE_TROP_COURT|CARACTERES_REPETES", 2: "", 3: "", 4: "CARACTERES_REPETES"}


def test_reviewer_diversity(spark):
    rows = [(i, f"p{i % 3}", "u", "n", 0, 0, 4, i, "s", f"review number {i} text") for i in range(15)]
    r = R.reviewer_stats(R.clean_reviews(review(spark, rows))).first()
    assert r["diversity_pct"] == pytest.approx(20.0)


def test_describe_and_population_stddev(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    stats = {r["statistic"]: r["value"] for r in core.describe_columns(df, ["x"]).collect()}
    assert stats["stddev"] == pytest.approx(1.0)
    assert core.numeric_stats(df, "x").first()["stddev"] == pytest.approx(0.816496, rel=1e-5)


def test_log_histogram_classes(spark):
    df = spark.createDataFrame([(0,), (9,), (10,), (1000,)], "population int")
    got = sorted((r["magnitude"], r["cities"]) for r in G.log_histogram(df).collect())
    assert got == [(0, 2), (1, 1), (3, 1)]


def test_tree_heights(spark):
    lines = spark.createDataFrame([("a;b;Acer;x;y;2000;10",), ("a;b;Acer;x;y;2000;",), ("short;line",)], "value string")
    zero = {r["genus"]: r["mean_height"] for r in G.mean_height_by_genus(G.tree_heights(lines)).collect()}
    skip = {r["genus"]: r["mean_height"] for r in G.mean_height_by_genus(G.tree_heights(lines), "skip").collect()}
    assert zero == {"Acer": 5.0, "Autres": 0.0} and skip == {"Acer": 10.0}


def test_geo_cells(spark):
    schema = "country string, city string, accent_city string, region string, population int, latitude double, longitude double"
    rows = [("a", "x", "X", "r", 10, 10.01, 5.0), ("a", "y", "Y", "r", 20, 10.04, 5.0),
            ("b", "z", "Z", "r", 5, 10.06, 5.0), ("c", "w", "W", "r", 7, None, 5.0), ("c", "v", "V", "r", 8, None, 5.0),
            ("d", "h", "H", "r", 1, 31.25, 0.0)]
    kept = G.geo_dedup(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["city"] for r in kept) == ["h", "v", "w", "y", "z"]
    assert [r["lat_cell"] for r in kept if r["city"] == "h"] == [31.3]


def test_log_dialects(spark):
    lines = spark.createDataFrame([
        (1, "03-01 14:12:33.123  1234  5678 I ActivityManager: started"),
        (2, "03-01 14:12:33.123 1234 5678 F Crash: boom"),
        (3, "garbage without anything"),
        (4, "03-01 14:12:33.123 1234 5678 W Tag: fine"),
    ], "line_id long, value string")
    strict = {r["line_id"]: r["level"] for r in L.parse_strict(lines).collect()}
    positional = {r["line_id"]: r["level"] for r in L.parse_positional(lines).collect()}
    tolerant = {r["line_id"]: (r["level"], r["minute_bucket"]) for r in L.parse_tolerant(lines).collect()}
    assert strict == {1: "I", 4: "W"}
    assert positional == {1: None, 2: "F", 3: None, 4: "W"}
    assert tolerant[3] == ("UNKNOWN", "UNKNOWN") and tolerant[1] == ("I", "14:12")


def test_short_text_and_forum_text(spark):
    # Made-up sample texts for the cleaning rules.
    df = spark.createDataFrame([("Loving @sam the #new App http://x.y 42!",), (None,),
                                ("**Hi** [doc](http://a.b) &amp; a_b www.c.d",), ("[removed]",)], "t string")
    short = [r[0] for r in df.select(remove_stop_words(clean_short_text(F.col("t")))).collect()]
    forum = [r[0] for r in df.select(clean_forum_text(F.col("t"))).collect()]
    assert short[0] == "loving app" and short[1] == ""
    assert forum[2] == "Hi doc & ab" and forum[3] == "[removed]" and forum[1] is None


def test_routing_and_loose_numbers(spark):
    # Made-up broker messages: bad JSON, an unknown type and a number sent as text.
    msgs = spark.createDataFrame([
        ("forum.posts", 0, 1, "{not json", ),
        ("forum.posts", 0, 2, json.dumps({"id": "a", "content_type": "poll"})),
        ("forum.posts", 0, 3, json.dumps({"id": "b", "content_type": "post", "score": "7", "edited": 1.7e9,
                                          "author": "None", "title": "x"})),
        ("forum.comments", 0, 4, json.dumps({"id": "c", "content_type": "comment", "body": "http://only.url"})),
    ], "topic string, partition int, offset long, value string").withColumn("kafka_ts", F.current_timestamp())
    routed = Fo.route_messages(msgs)
    reasons = {r["offset"]: (r["route"], r["reason"]) for r in routed.collect()}
    assert reasons[1] == ("dead_letter", "bad_json") and reasons[2] == ("dead_letter", "unknown_type")
    post = Fo.normalize_posts(routed).first()
    assert (post["score"], post["edited"], post["author"]) == (7, True, "[deleted]")
    comment = Fo.normalize_comments(routed).first()
    assert comment["body"] == "" and comment["is_deleted"]


def test_image_urls_first_seen(spark):
    # Made-up API post records with direct, gallery and preview images.
    raw = [
        json.dumps({"id": "1", "url": "https://h.example/a.PNG",
                    "preview": {"images": [{"source": {"url": "https://p.example/a.jpg?x=1&amp;y=2"}}]}}),
        json.dumps({"id": "2", "url": "https://h.example/page", "is_gallery": True,
                    "media_metadata": {"z": {"status": "valid", "s": {"u": "https://g.example/1.jpg"}},
                                       "a": {"status": "valid", "s": {"u": "", "gif": "https://g.example/2.gif"}},
                                       "m": {"status": "failed", "s": {"u": "https://g.example/3.jpg"}},
                                       "b": {"status": "valid", "s": {"u": "https://g.example/1.jpg"}}}}),
    ]
    msgs = spark.createDataFrame([("forum.raw_posts", 0, i, v) for i, v in enumerate(raw)],
                                 "topic string, partition int, offset long, value string")
    got = {r["offset"]: list(r["image_urls"]) for r in Fo.raw_posts(msgs).collect()}
    assert got == {0: ["https://h.example/a.PNG"], 1: ["https://g.example/1.jpg", "https://g.example/2.gif"]}


def test_lexicon_substrings(spark):
    df = spark.createDataFrame([("families",), ("good good bad",)], "text string")
    from tessera.functions.text import lexicon_sentiment
    got = [r[0] for r in df.select(lexicon_sentiment(F.col("text"), Q.POSITIVE_WORDS, Q.NEGATIVE_WORDS)).collect()]
    assert got == ["Negative", "Neutral"]


def test_join_posts_updates_multiplies(spark):
    posts = spark.createDataFrame([("p1", "t", "s", "c", 5, 1, 0.5, "i")],
                                  "id string, title string, subreddit string, created_utc string, score long, "
                                  "num_comments long, upvote_ratio double, ingested_at string")
    ups = spark.createDataFrame([("p1", "2026-01-01", None, 10, 2, 0.6), ("p1", "2026-01-02", 3, 20, 4, 0.7)],
                                "id string, updated_at string, original_score long, updated_score long, "
                                "updated_num_comments long, updated_upvote_ratio double")
    assert Fo.join_posts_updates(posts, ups).count() == 2
    latest = Fo.join_posts_updates(posts, ups, latest_only=True).collect()
    assert len(latest) == 1 and latest[0]["score_growth"] == 17


def test_global_rank_of_a_large_table_with_carried_columns(spark):
    rows = 1_200_000
    df = spark.range(rows).select(F.col("id"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("v"),
                                  F.concat(F.lit("row "), F.col("id")).alias("carried"))
    ranked = core.global_rank(df, [F.col("v"), F.col("id")], "r", partitions=7)
    plain = df.select("id", F.row_number().over(Window.orderBy("v", "id")).alias("expected"))
    wrong = ranked.join(plain, "id").where("r != expected or carried != concat('row ', id)")
    assert ranked.count() == rows and wrong.count() == 0


def test_partitioned_writer_and_file_listing(spark, tmp_path):
    from tessera.sources.files import list_files, write_partitioned
    df = spark.createDataFrame([("a", "2026-02-03T04:05:06+00:00", ["u1"]), ("b", "not a time", None)],
                               "id string, ingested_at string, image_urls array<string>")
    root = str(tmp_path / "posts")
    write_partitioned(df, root, "ingested_at", ["image_urls"])
    back = {r["id"]: (r["year"], r["month"], r["day"], r["image_urls"]) for r in spark.read.parquet(root).collect()}
    assert back["a"] == (2026, 2, 3, '["u1"]') and back["b"] == (None, None, None, "[]")
    listed = list_files(spark, root, "*.parquet")
    assert listed.count() >= 2 and listed.where("size > 0").count() == listed.count()


def test_per_class_report(spark):
    from tessera.operators.learning import per_class_report
    pred = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    rep = {r["class"]: (r["precision"], r["recall"], r["support"]) for r in per_class_report(pred).collect()}
    assert rep[0.0] == (1.0, 0.5, 1 + 1) and rep[1.0][0] == pytest.approx(2 / 3) and rep[1.0][1] == 1.0


def test_project_conform_and_sample(spark):
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
    df = spark.createDataFrame([("1", "x", "extra"), ("oops", "y", "more")], "a string, b string, c string")
    projected = core.project(df, {"a": "id"}, {"id": "int"}, ["a", "b"]).collect()
    assert [tuple(r) for r in projected] == [(1, "x"), (None, "y")]
    schema = StructType([StructField("a", LongType()), StructField("z", DoubleType()), StructField("b", StringType())])
    conformed = core.conform_schema(df, schema)
    assert conformed.columns == ["a", "z", "b"] and conformed.first()["z"] is None
    rows = spark.range(0, 20000).withColumnRenamed("id", "k")
    first = {r["k"] for r in core.sample_rows(rows.repartition(5), 0.1, ["k"]).collect()}
    second = {r["k"] for r in core.sample_rows(rows.repartition(13), 0.1, ["k"]).collect()}
    assert first == second and 1700 < len(first) < 2300
    assert core.sample_rows(rows, 0.1, ["k"], cap=50).count() == 50


def test_capped_sample_equals_plain_top_k(spark):
    rows = spark.range(0, 100000).withColumnRenamed("id", "k")
    got = sorted(r["k"] for r in core.sample_rows(rows, 0.09, ["k"], cap=700).collect())
    u = F.pmod(F.xxhash64("k", F.lit(42)), F.lit(1 << 40)).cast("double") / float(1 << 40)
    plain = rows.withColumn("_u", u).where(F.col("_u") < 0.09).orderBy("_u", "k").limit(700)
    assert got == sorted(r["k"] for r in plain.collect())


def test_empty_inputs_do_not_fail(spark):
    empty_events = C.clean_events(events(spark, []))
    kpis = C.commerce_kpis(empty_events).first()
    assert kpis["total_orders"] == 0 and kpis["aov"] == 0.0 and kpis["cart_abandonment"] == 0.0
    assert C.rfm_quartiles(empty_events).count() == 0
    assert C.funnel(empty_events).count() == 0
    lines = spark.createDataFrame([], "line_id long, value string")
    assert L.parse_strict(lines).count() == 0 and L.overview(L.parse_strict(lines)).first()["lines_per_minute"] == 0.0
    bins = core.histogram(spark.createDataFrame([], "x double"), "x", 5).collect()
    assert len(bins) == 5 and all(b["count"] == 0 for b in bins)
    flagged = R.flag_suspicious(R.clean_reviews(review(spark, [])))
    assert R.suspicion_summary(flagged).count() == 0
