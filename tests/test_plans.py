"""Plan properties: filters and column pruning reach the scan, native jobs run no Python, and the
results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from tessera.plans import commerce, forum, logs, regional, reviews


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_events_filters_reach_the_scan(spark, sf001):
    plan = plan_text(commerce.commerce_kpis(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(price), IsNotNull(user_id), IsNotNull(product_id), GreaterThan(price,0.0)]" in scan
    assert "ReadSchema: struct<event_type:string,product_id:int,price:float,user_id:int>" in scan


def test_posts_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(forum.join_comments_posts(spark, sf001))
    posts_scan = [line for line in plan.split("\n") if "forum_posts.parquet" in line][0]
    read = posts_scan.split("ReadSchema: struct<", 1)[1]
    assert "selftext" not in read and "permalink" not in read


@pytest.mark.parametrize("job", [reviews.product_review_stats, reviews.reviewer_stats, reviews.monthly_review_trend,
                                 reviews.suspicion_summary])
def test_review_reports_read_only_what_they_use(spark, sf001, job):
    scans = [line for line in plan_text(job(spark, sf001)).split("\n") if "FileScan parquet" in line]
    assert scans and not any(c in line for line in scans for c in ("ProfileName", "Helpfulness", "Summary"))


@pytest.mark.parametrize("job", [forum.normalize_posts, forum.normalize_comments, forum.normalize_updates])
def test_messages_are_parsed_once(spark, sf001, job):
    assert job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


@pytest.mark.parametrize("job", [commerce.user_metrics, commerce.product_performance, logs.parse_logs_tolerant,
                                 logs.log_overview, regional.geo_dedup_cities, reviews.product_review_stats])
def test_native_jobs_run_no_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("job", [commerce.rfm_quartile_segments, regional.geo_dedup_cities,
                                 reviews.clean_reviews, forum.replay_unique_messages, commerce.session_baskets])
def test_same_result_under_other_partition_counts(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(str, job(spark, sf001).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("job", [commerce.clean_click_events, commerce.rfm_segments, reviews.monthly_review_trend,
                                 forum.flatten_raw_posts])
def test_calendar_fields_do_not_depend_on_session_zone(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = job(spark, sf001)
            cols = [c for c, t in df.dtypes if t != "timestamp"]
            results.append(sorted(map(str, df.select(*cols).collect())))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
