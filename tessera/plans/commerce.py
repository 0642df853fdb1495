"""Clickstream jobs: each reads ``click_events`` under a base folder and returns one report.

Every job is ``job(spark, base) -> DataFrame`` and stays lazy. The ``*_SQL``
constants state the same reports in DuckDB SQL over a view named
``click_events``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import commerce as C
from tessera.operators.core import describe_columns, null_profile, value_shares
from tessera.sources.tables import read_table


def load_clean(spark: SparkSession, base: str) -> DataFrame:
    return C.clean_events(read_table(spark, base, "click_events"))


def clean_click_events(spark, base):
    return load_clean(spark, base)


def click_funnel(spark, base):
    return C.funnel(load_clean(spark, base))


def event_type_shares(spark, base):
    return value_shares(load_clean(spark, base), "event_type", "event_count", "pct")


def category_price_stats(spark, base):
    return C.category_prices(load_clean(spark, base))


def peak_hours(spark, base):
    return C.peak_hours(load_clean(spark, base))


def user_metrics(spark, base):
    return C.user_metrics(load_clean(spark, base))


def product_performance(spark, base):
    return C.product_performance(load_clean(spark, base))


def rfm_segments(spark, base):
    return C.rfm_segments(load_clean(spark, base))


def rfm_segment_report(spark, base):
    return C.segment_summary(C.rfm_segments(load_clean(spark, base)))


def rfm_quartile_segments(spark, base):
    return C.rfm_quartiles(load_clean(spark, base))


def churn_exposure(spark, base):
    return C.churn_exposure(C.rfm_quartiles(load_clean(spark, base)))


def commerce_kpis(spark, base):
    return C.commerce_kpis(load_clean(spark, base))


def category_revenue(spark, base):
    return C.category_revenue(load_clean(spark, base))


def daily_revenue(spark, base):
    return C.daily_revenue(load_clean(spark, base))


def hour_type_activity(spark, base):
    return C.activity_by_type(load_clean(spark, base), "hour")


def day_type_activity(spark, base):
    return C.activity_by_type(load_clean(spark, base), "day")


def hour_weekday_activity(spark, base):
    return C.hour_weekday_activity(load_clean(spark, base))


def session_baskets(spark, base):
    return C.session_baskets(load_clean(spark, base))


def interaction_totals(spark, base):
    return C.interaction_totals(load_clean(spark, base))


def price_ratings(spark, base):
    return C.price_ratings(load_clean(spark, base))


def event_ratings(spark, base):
    return C.event_ratings(load_clean(spark, base))


def top_products_by_views(spark, base):
    return C.top_products_by_views(load_clean(spark, base))


def top_products_by_conversion(spark, base):
    return C.top_products_by_conversion(load_clean(spark, base))


def top_products_by_revenue(spark, base):
    return C.top_products_by_revenue(load_clean(spark, base))


def top_spenders(spark, base):
    return C.top_spenders(load_clean(spark, base))


def price_describe(spark, base):
    """count, mean, sample stddev, min and max of the raw price column."""
    raw = read_table(spark, base, "click_events")
    return describe_columns(raw, ["price"]).select("statistic", "value")


def click_null_profile(spark, base):
    return null_profile(read_table(spark, base, "click_events"))


# ---------------------------------------------------------------- DuckDB SQL

CLEAN_EVENTS_CTE = """
clean AS (
  SELECT *,
         hour(event_time AT TIME ZONE 'UTC') AS hour,
         dayofweek(event_time AT TIME ZONE 'UTC') + 1 AS day_of_week,
         day(event_time AT TIME ZONE 'UTC') AS day,
         month(event_time AT TIME ZONE 'UTC') AS month,
         split_part(category_code, '.', 1) AS main_category,
         CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d
  FROM click_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND price > 0
)"""

CLEAN_CLICK_EVENTS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       CAST(hour AS INT) AS hour, CAST(day_of_week AS INT) AS day_of_week, CAST(day AS INT) AS day,
       CAST(month AS INT) AS month, main_category FROM clean"""

CLICK_FUNNEL_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users FROM clean GROUP BY event_type"""

EVENT_TYPE_SHARES_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT event_type, count(*) AS event_count, 100.0 * count(*) / (SELECT count(*) FROM clean) AS pct
FROM clean GROUP BY event_type"""

CATEGORY_PRICE_STATS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT main_category, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       count(*) AS product_count FROM clean GROUP BY main_category"""

PEAK_HOURS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT CAST(hour AS INT) AS hour, count(*) AS activity_count FROM clean GROUP BY hour"""

USER_METRICS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT user_id, count(*) AS total_events, count(DISTINCT product_id) AS unique_products_viewed,
       count_if(event_type = 'purchase') AS purchases, count_if(event_type = 'cart') AS cart_additions,
       avg(price) AS avg_price_interest, max(price) AS max_price_interest,
       100.0 * count_if(event_type = 'purchase') / count(*) AS conversion_rate
FROM clean GROUP BY user_id"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {CLEAN_EVENTS_CTE},
s AS (
  SELECT product_id, brand, category_code,
         count_if(event_type = 'view') AS total_views, count_if(event_type = 'cart') AS total_cart,
         count_if(event_type = 'purchase') AS total_purchases, avg(price) AS avg_price,
         count(DISTINCT user_id) AS unique_users
  FROM clean GROUP BY product_id, brand, category_code
), r AS (
  SELECT *,
    CASE WHEN total_views = 0 THEN 0.0 ELSE 100.0 * total_purchases / total_views END AS conversion_rate,
    CASE WHEN total_views = 0 THEN 0.0 ELSE 100.0 * total_cart / total_views END AS cart_rate,
    CASE WHEN total_cart = 0 THEN 0.0 ELSE 100.0 * total_purchases / total_cart END AS cart_to_purchase_rate
  FROM s
)
SELECT *, CASE WHEN conversion_rate >= 5 THEN 'Star' WHEN conversion_rate >= 3 THEN 'Good'
               WHEN total_views >= 50 THEN 'Potential' ELSE 'New' END AS performance_class
FROM r"""

RFM_CTE = f"""{CLEAN_EVENTS_CTE},
rfm AS (
  SELECT user_id,
         CAST(date_diff('day', max(d), (SELECT max(d) FROM clean)) AS INT) AS recency,
         count(*) AS frequency, sum(price) AS monetary
  FROM clean WHERE event_type = 'purchase' GROUP BY user_id
),
seg AS (
  SELECT *, CASE WHEN recency < 7 AND frequency > 5 AND monetary > 1000 THEN 'Champion'
                 WHEN recency < 14 AND frequency > 3 THEN 'Loyal'
                 WHEN recency < 30 AND frequency > 1 THEN 'Potential'
                 WHEN recency >= 30 THEN 'At Risk' ELSE 'New' END AS rfm_segment
  FROM rfm
)"""

RFM_SEGMENTS_SQL = f"WITH {RFM_CTE} SELECT * FROM seg"

RFM_SEGMENT_REPORT_SQL = f"""WITH {RFM_CTE}
SELECT rfm_segment, count(*) AS customers, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       avg(monetary) AS avg_monetary, sum(monetary) AS total_revenue FROM seg GROUP BY rfm_segment"""

RFM_QUARTILES_CTE = f"""{RFM_CTE},
q AS (
  SELECT user_id, recency, frequency, monetary,
    CAST(ntile(4) OVER (ORDER BY recency ASC, user_id ASC) AS INT) AS r_quartile,
    CAST(ntile(4) OVER (ORDER BY frequency DESC, user_id ASC) AS INT) AS f_quartile,
    CAST(ntile(4) OVER (ORDER BY monetary DESC, user_id ASC) AS INT) AS m_quartile
  FROM rfm
), qs AS (
  SELECT *, CAST(r_quartile + f_quartile + m_quartile AS INT) AS rfm_score FROM q
), qseg AS (
  SELECT *, CASE WHEN rfm_score >= 10 THEN 'Champions' WHEN rfm_score >= 8 THEN 'Loyal'
                 WHEN rfm_score >= 6 THEN 'Potential' WHEN rfm_score >= 4 THEN 'At Risk'
                 ELSE 'Lost' END AS segment FROM qs
)"""

RFM_QUARTILE_SEGMENTS_SQL = f"WITH {RFM_QUARTILES_CTE} SELECT * FROM qseg"

CHURN_EXPOSURE_SQL = f"""WITH {RFM_QUARTILES_CTE}
SELECT segment, count(*) AS customers, sum(monetary) AS total_value FROM qseg
WHERE segment IN ('At Risk', 'Lost') GROUP BY segment"""

COMMERCE_KPIS_SQL = f"""WITH {CLEAN_EVENTS_CTE},
k AS (
  SELECT coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS total_revenue,
         count_if(event_type = 'purchase') AS total_orders,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS unique_customers,
         count_if(event_type = 'view') AS total_views, count_if(event_type = 'cart') AS total_carts
  FROM clean
)
SELECT CAST(total_revenue AS DOUBLE) AS total_revenue, total_orders, unique_customers, total_views, total_carts,
  CASE WHEN total_orders = 0 THEN 0.0 ELSE total_revenue / total_orders END AS aov,
  CASE WHEN total_views = 0 THEN 0.0 ELSE 100.0 * total_orders / total_views END AS conversion_rate,
  CASE WHEN total_carts = 0 THEN 0.0 ELSE 100.0 * (total_carts - total_orders) / total_carts END AS cart_abandonment
FROM k"""

CATEGORY_REVENUE_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT coalesce(main_category, 'Unknown') AS main_category, sum(price) AS revenue, count(*) AS transactions
FROM clean WHERE event_type = 'purchase' GROUP BY 1"""

DAILY_REVENUE_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT CAST(day AS INT) AS day, sum(price) AS revenue FROM clean WHERE event_type = 'purchase' GROUP BY day"""


def _pivot_sql(rows: str) -> str:
    return f"""WITH {CLEAN_EVENTS_CTE}
SELECT CAST({rows} AS INT) AS {rows}, count_if(event_type = 'cart') AS cart,
       count_if(event_type = 'purchase') AS purchase, count_if(event_type = 'view') AS view
FROM clean GROUP BY {rows}"""


HOUR_TYPE_ACTIVITY_SQL = _pivot_sql("hour")
DAY_TYPE_ACTIVITY_SQL = _pivot_sql("day")

HOUR_WEEKDAY_ACTIVITY_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT CAST(hour AS INT) AS hour, {", ".join(f"count_if(day_of_week = {d}) AS dow_{d}" for d in range(1, 8))}
FROM clean GROUP BY hour"""

SESSION_BASKETS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT user_session, list_sort(list(product_id)) AS products, count(*) AS items_count
FROM clean WHERE event_type = 'purchase' GROUP BY user_session HAVING count(*) > 1"""

INTERACTION_TOTALS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT user_id, product_id, event_type, count(*) AS count, sum(price) AS total_price, avg(price) AS avg_price
FROM clean GROUP BY user_id, product_id, event_type"""

PRICE_RATINGS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT user_id, product_id, price,
  CASE WHEN price > 1000 THEN 5.0 WHEN price > 500 THEN 4.0 WHEN price > 200 THEN 3.0
       WHEN price > 50 THEN 2.0 ELSE 1.0 END::DOUBLE AS rating
FROM clean WHERE event_type = 'purchase'"""

EVENT_RATINGS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT user_id, product_id,
  sum(CASE event_type WHEN 'view' THEN 1.0 WHEN 'cart' THEN 2.0 WHEN 'purchase' THEN 3.0 ELSE 0.0 END)::DOUBLE
    AS rating
FROM clean GROUP BY user_id, product_id"""

TOP_PRODUCTS_BY_VIEWS_SQL = f"""WITH {CLEAN_EVENTS_CTE},
g AS (SELECT product_id, brand, category_code, count(*) AS view_count FROM clean WHERE event_type = 'view'
      GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, product_id, brand NULLS FIRST,
       category_code NULLS FIRST) AS INT) AS rank, * FROM g
ORDER BY rank LIMIT 10"""

TOP_PRODUCTS_BY_CONVERSION_SQL = f"""WITH {CLEAN_EVENTS_CTE},
g AS (SELECT product_id, brand, category_code, count_if(event_type = 'view') AS total_views,
             count_if(event_type = 'purchase') AS total_purchases FROM clean GROUP BY ALL),
c AS (SELECT *, 100.0 * total_purchases / total_views AS conversion_rate FROM g WHERE total_views >= 50)
SELECT CAST(row_number() OVER (ORDER BY conversion_rate DESC, product_id, brand NULLS FIRST,
       category_code NULLS FIRST) AS INT) AS rank, * FROM c
ORDER BY rank LIMIT 10"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH {CLEAN_EVENTS_CTE},
g AS (SELECT product_id, brand, main_category, sum(price) AS total_revenue, count(*) AS sales_count
      FROM clean WHERE event_type = 'purchase' GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id, brand NULLS FIRST,
       main_category NULLS FIRST) AS INT) AS rank, * FROM g
ORDER BY rank LIMIT 10"""

TOP_SPENDERS_SQL = f"""WITH {CLEAN_EVENTS_CTE},
g AS (SELECT user_id, sum(price) AS total_spent FROM clean WHERE event_type = 'purchase' GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, user_id) AS INT) AS rank, * FROM g
ORDER BY rank LIMIT 5"""

PRICE_DESCRIBE_SQL = """
SELECT 'count' AS statistic, CAST(count(price) AS DOUBLE) AS value FROM click_events
UNION ALL SELECT 'mean', avg(price) FROM click_events
UNION ALL SELECT 'stddev', stddev_samp(price) FROM click_events
UNION ALL SELECT 'min', CAST(min(price) AS DOUBLE) FROM click_events
UNION ALL SELECT 'max', CAST(max(price) AS DOUBLE) FROM click_events"""

CLICK_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_count FROM click_events"
    for c in ["event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price",
              "user_id", "user_session"]
)


def daily_revenue_by_date(spark, base):
    """Purchase revenue per UTC calendar date (the day-of-month report merges months)."""
    return C.daily_revenue(load_clean(spark, base), key="date")


def rfm_corrected_quartile_segments(spark, base):
    """Quartile RFM with each quartile flipped (5 - q), so the best buyers are named Champions."""
    return C.rfm_quartiles(load_clean(spark, base), polarity="corrected")


DAILY_REVENUE_BY_DATE_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT d AS date, sum(price) AS revenue FROM clean WHERE event_type = 'purchase' GROUP BY d"""

RFM_CORRECTED_QUARTILE_SEGMENTS_SQL = f"""WITH {RFM_CTE},
q AS (
  SELECT user_id, recency, frequency, monetary,
    CAST(5 - ntile(4) OVER (ORDER BY recency ASC, user_id ASC) AS INT) AS r_quartile,
    CAST(5 - ntile(4) OVER (ORDER BY frequency DESC, user_id ASC) AS INT) AS f_quartile,
    CAST(5 - ntile(4) OVER (ORDER BY monetary DESC, user_id ASC) AS INT) AS m_quartile
  FROM rfm
), qs AS (SELECT *, CAST(r_quartile + f_quartile + m_quartile AS INT) AS rfm_score FROM q)
SELECT *, CASE WHEN rfm_score >= 10 THEN 'Champions' WHEN rfm_score >= 8 THEN 'Loyal'
               WHEN rfm_score >= 6 THEN 'Potential' WHEN rfm_score >= 4 THEN 'At Risk' ELSE 'Lost' END AS segment
FROM qs"""


def weekday_best_sellers(spark, base, k: int = 10):
    return C.weekday_best_sellers(load_clean(spark, base), k)


WEEKDAY_BEST_SELLERS_SQL = """
WITH s AS (
  SELECT dayofweek(event_time) + 1 AS day_of_week, product_id, count(*) AS sales FROM click_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND price > 0 AND event_type = 'purchase' AND event_time IS NOT NULL
  GROUP BY ALL)
SELECT day_of_week, row_number() OVER (PARTITION BY day_of_week ORDER BY sales DESC, product_id) AS rank, product_id, sales
FROM s QUALIFY rank <= 10"""


def weekly_cohort_retention(spark, base):
    return C.weekly_retention(load_clean(spark, base))


WEEKLY_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM click_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND price > 0 AND event_time IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY ALL),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY ALL)
SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_since, cohort_users, count(*) AS active_users,
       100.0 * count(*) / cohort_users AS retention
FROM a JOIN f USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_users"""


def products_bought_together(spark, base):
    return C.products_bought_together(load_clean(spark, base))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT user_session, product_id FROM click_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND price > 0 AND event_type = 'purchase' AND user_session IS NOT NULL),
t AS (SELECT product_id, count(*) AS n FROM b GROUP BY ALL),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS sessions
      FROM b x JOIN b y ON x.user_session = y.user_session AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, sessions, ta.n AS sessions_a, tb.n AS sessions_b
FROM p JOIN t ta ON ta.product_id = product_a JOIN t tb ON tb.product_id = product_b"""


def average_hourly_sales(spark, base):
    """Sales of an average day by hour, for planning staff and campaigns."""
    return C.average_hourly_sales(load_clean(spark, base))


AVERAGE_HOURLY_SALES_SQL = f"""WITH {CLEAN_EVENTS_CTE},
span AS (SELECT max(d) - min(d) + 1 AS days FROM clean)
SELECT CAST(h AS INT) AS hour,
       coalesce((SELECT sum(CAST(price AS DOUBLE)) FROM clean WHERE event_type = 'purchase' AND clean.hour = h), 0) / days
         AS mean_revenue,
       (SELECT count(*) FROM clean WHERE event_type = 'purchase' AND clean.hour = h) / days AS mean_purchases
FROM span, range(24) r(h) WHERE days IS NOT NULL"""


def time_to_purchase(spark, base):
    """How long buyers take from first viewing a product to buying it."""
    return C.time_to_purchase(load_clean(spark, base))


TIME_TO_PURCHASE_SQL = f"""WITH {CLEAN_EVENTS_CTE},
viewed AS (SELECT user_id, product_id, min(event_time) AS first_view FROM clean WHERE event_type = 'view' GROUP BY ALL),
bought AS (
  SELECT main_category, CASE WHEN first_view <= event_time THEN (epoch_us(event_time) - epoch_us(first_view)) / 3.6e9 END AS hours
  FROM clean LEFT JOIN viewed USING (user_id, product_id) WHERE event_type = 'purchase')
SELECT main_category, count(*) AS purchases, count(hours) AS viewed_first, median(hours) AS median_hours
FROM bought GROUP BY main_category"""
