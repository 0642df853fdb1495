"""Clickstream analytics: cleaning, funnel, product and user metrics, RFM, KPIs.

Input is the shop clickstream (``event_time, event_type, product_id,
category_id, category_code, brand, price, user_id, user_session``). Every
report except the raw profiles works on :func:`clean_events`.

Scale notes. All reports are hash aggregates with map-side partial
aggregation, so a crawler user holding a tenth of the rows sends one partial
row per map task, not its raw rows. Distinct counts are planned by Spark as a
two-level aggregate on (group, value) first. The quartile scoring uses an
exact distributed rank instead of an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import ratio_or_zero
from tessera.functions.time import utc_date, utc_wallclock
from tessera.operators.core import global_ntile, group_medians, top_k, with_scalar, zero_filled_pivot

EVENT_TYPES = ["cart", "purchase", "view"]


def main_category(code: F.Column) -> F.Column:
    """Text before the first ``.`` of a dotted category code (whole code without a dot)."""
    return F.substring_index(code, ".", 1)


def clean_events(events: DataFrame) -> DataFrame:
    """Usable events: known user and product, positive price; adds time and category fields.

    ``hour``, ``day_of_week`` (Sunday 1 .. Saturday 7), ``day`` (of month) and
    ``month`` come from ``event_time`` in UTC. Repeated rows are kept.
    """
    wall = utc_wallclock(F.col("event_time"))
    return (
        events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("price") > 0))
        .withColumn("hour", F.hour(wall))
        .withColumn("day_of_week", F.dayofweek(wall))
        .withColumn("day", F.dayofmonth(wall))
        .withColumn("month", F.month(wall))
        .withColumn("main_category", main_category(F.col("category_code")))
    )


def is_type(name: str) -> F.Column:
    return F.col("event_type") == F.lit(name)


def funnel(clean: DataFrame) -> DataFrame:
    """Events and distinct users per event type."""
    return clean.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def category_prices(clean: DataFrame) -> DataFrame:
    """Mean, min and max price and event count per main category (NULL is a group)."""
    return clean.groupBy("main_category").agg(
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("product_count"),
    )


def peak_hours(clean: DataFrame) -> DataFrame:
    return clean.groupBy("hour").agg(F.count(F.lit(1)).alias("activity_count"))


def user_metrics(clean: DataFrame) -> DataFrame:
    """Per-user volume, breadth, purchases, carts, price interest and conversion."""
    return (
        clean.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("product_id").alias("unique_products_viewed"),
            F.count_if(is_type("purchase")).alias("purchases"),
            F.count_if(is_type("cart")).alias("cart_additions"),
            F.avg("price").alias("avg_price_interest"),
            F.max("price").alias("max_price_interest"),
        )
        .withColumn("conversion_rate", ratio_or_zero(F.col("purchases"), F.col("total_events"), 100.0))
    )


def product_performance(clean: DataFrame) -> DataFrame:
    """Funnel counts, conversion rates and a performance class per product."""
    stats = clean.groupBy("product_id", "brand", "category_code").agg(
        F.count_if(is_type("view")).alias("total_views"),
        F.count_if(is_type("cart")).alias("total_cart"),
        F.count_if(is_type("purchase")).alias("total_purchases"),
        F.avg("price").alias("avg_price"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    conv = ratio_or_zero(F.col("total_purchases"), F.col("total_views"), 100.0)
    return (
        stats.withColumn("conversion_rate", conv)
        .withColumn("cart_rate", ratio_or_zero(F.col("total_cart"), F.col("total_views"), 100.0))
        .withColumn("cart_to_purchase_rate", ratio_or_zero(F.col("total_purchases"), F.col("total_cart"), 100.0))
        .withColumn(
            "performance_class",
            F.when(F.col("conversion_rate") >= 5, "Star")
            .when(F.col("conversion_rate") >= 3, "Good")
            .when(F.col("total_views") >= 50, "Potential")
            .otherwise("New"),
        )
    )


def rfm_scores(clean: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every buyer.

    Recency counts days from the UTC date of the buyer's last purchase to the
    UTC date of the latest clean event of any type; that date is a one-row
    aggregate attached by broadcast.
    """
    latest = clean.agg(F.max(utc_date(F.col("event_time"))).alias("_ref_date"))
    buyers = (
        clean.where(is_type("purchase"))
        .groupBy("user_id")
        .agg(
            F.max(utc_date(F.col("event_time"))).alias("_last_purchase"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("price").alias("monetary"),
        )
    )
    return with_scalar(buyers, latest).select(
        "user_id",
        F.datediff(F.col("_ref_date"), F.col("_last_purchase")).alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_rule_segment(recency: F.Column, frequency: F.Column, monetary: F.Column) -> F.Column:
    """First matching rule: Champion, Loyal, Potential, At Risk, else New."""
    return (
        F.when((recency < 7) & (frequency > 5) & (monetary > 1000), "Champion")
        .when((recency < 14) & (frequency > 3), "Loyal")
        .when((recency < 30) & (frequency > 1), "Potential")
        .when(recency >= 30, "At Risk")
        .otherwise("New")
    )


def rfm_segments(clean: DataFrame) -> DataFrame:
    rfm = rfm_scores(clean)
    return rfm.withColumn("rfm_segment", rfm_rule_segment(F.col("recency"), F.col("frequency"), F.col("monetary")))


def segment_summary(segmented: DataFrame, segment_col: str = "rfm_segment") -> DataFrame:
    """Customers, mean R, F and M, and revenue per segment."""
    return segmented.groupBy(segment_col).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
        F.sum("monetary").alias("total_revenue"),
    )


def quartile_segment(score: F.Column) -> F.Column:
    return (
        F.when(score >= 10, "Champions")
        .when(score >= 8, "Loyal")
        .when(score >= 6, "Potential")
        .when(score >= 4, "At Risk")
        .otherwise("Lost")
    )


def rfm_quartiles(clean: DataFrame, polarity: str = "classic") -> DataFrame:
    """Quartiles of R (ascending), F and M (descending), ties by user id; score and segment.

    With ``polarity="classic"`` quartile 1 is the best buyer while the
    highest score sum is still named Champions, so the best buyers end up
    Lost; with ``"corrected"`` each quartile is flipped (5 - q) so high
    scores are good.

    Each quartile is an exact distributed ntile over the buyer table, which has
    one row per buyer.
    """
    tiled = rfm_scores(clean)
    uid = F.col("user_id").asc()
    for col, order in (("r_quartile", F.col("recency").asc()), ("f_quartile", F.col("frequency").desc()),
                       ("m_quartile", F.col("monetary").desc())):
        tiled = global_ntile(tiled, [order, uid], 4, col)
    if polarity == "corrected":
        for c in ("r_quartile", "f_quartile", "m_quartile"):
            tiled = tiled.withColumn(c, (F.lit(5) - F.col(c)).cast("int"))
    score = (F.col("r_quartile") + F.col("f_quartile") + F.col("m_quartile")).cast("int")
    return (
        tiled.withColumn("rfm_score", score)
        .withColumn("segment", quartile_segment(F.col("rfm_score")))
        .select("user_id", "recency", "frequency", "monetary", "r_quartile", "f_quartile", "m_quartile",
                "rfm_score", "segment")
    )


def churn_exposure(quartiles: DataFrame, segments=("At Risk", "Lost")) -> DataFrame:
    return (
        quartiles.where(F.col("segment").isin(list(segments)))
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("total_value"))
    )


def commerce_kpis(clean: DataFrame) -> DataFrame:
    """One-row shop KPIs from a single conditional aggregate."""
    purchase = is_type("purchase")
    base = clean.agg(
        F.coalesce(F.sum(F.when(purchase, F.col("price"))), F.lit(0.0)).alias("total_revenue"),
        F.count_if(purchase).alias("total_orders"),
        F.count_distinct(F.when(purchase, F.col("user_id"))).alias("unique_customers"),
        F.count_if(is_type("view")).alias("total_views"),
        F.count_if(is_type("cart")).alias("total_carts"),
    )
    return base.select(
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "total_orders", "unique_customers", "total_views", "total_carts",
        ratio_or_zero(F.col("total_revenue"), F.col("total_orders")).alias("aov"),
        ratio_or_zero(F.col("total_orders"), F.col("total_views"), 100.0).alias("conversion_rate"),
        ratio_or_zero(F.col("total_carts") - F.col("total_orders"), F.col("total_carts"), 100.0).alias("cart_abandonment"),
    )


def purchases(clean: DataFrame) -> DataFrame:
    return clean.where(is_type("purchase"))


def category_revenue(clean: DataFrame) -> DataFrame:
    return (
        purchases(clean)
        .groupBy(F.coalesce(F.col("main_category"), F.lit("Unknown")).alias("main_category"))
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )


def daily_revenue(clean: DataFrame, key: str = "day") -> DataFrame:
    """Revenue per day of month (``key="day"``) or per calendar date (``key="date"``)."""
    p = purchases(clean)
    if key == "date":
        p = p.withColumn("date", utc_date(F.col("event_time")))
    return p.groupBy(key).agg(F.sum("price").alias("revenue"))


def activity_by_type(clean: DataFrame, rows: str) -> DataFrame:
    """Zero-filled event counts per ``rows`` value and event type."""
    return zero_filled_pivot(clean, rows, "event_type", EVENT_TYPES)


def hour_weekday_activity(clean: DataFrame) -> DataFrame:
    return zero_filled_pivot(clean, "hour", "day_of_week", list(range(1, 8)), [f"dow_{d}" for d in range(1, 8)])


def session_baskets(clean: DataFrame) -> DataFrame:
    """Sorted purchased products per session with more than one purchase row.

    Purchases are first counted per (session, product) with partial
    aggregation, so a session's list is built from distinct products and their
    counts, then expanded back to one entry per purchase row.
    """
    pairs = purchases(clean).groupBy("user_session", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    baskets = pairs.groupBy("user_session").agg(
        F.sort_array(F.collect_list(F.struct("product_id", "_n"))).alias("_items"),
        F.sum("_n").alias("items_count"),
    )
    return baskets.where(F.col("items_count") > 1).select(
        "user_session",
        F.flatten(F.transform("_items", lambda x: F.array_repeat(x["product_id"], x["_n"].cast("int")))).alias("products"),
        F.col("items_count").cast("long").alias("items_count"),
    )


def interaction_totals(clean: DataFrame) -> DataFrame:
    """Count, spend and mean price per (user, product, event type)."""
    return clean.groupBy("user_id", "product_id", "event_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("price").alias("total_price"),
        F.avg("price").alias("avg_price"),
    )


def price_rating(price: F.Column) -> F.Column:
    return (
        F.when(price > 1000, 5.0).when(price > 500, 4.0).when(price > 200, 3.0).when(price > 50, 2.0).otherwise(1.0)
    )


def price_ratings(clean: DataFrame) -> DataFrame:
    """One explicit rating per purchase row from its price band."""
    return purchases(clean).select("user_id", "product_id", "price", price_rating(F.col("price")).alias("rating"))


def event_weight(event_type: F.Column) -> F.Column:
    return (
        F.when(event_type == "view", 1.0).when(event_type == "cart", 2.0).when(event_type == "purchase", 3.0)
        .otherwise(0.0)
    )


def event_ratings(clean: DataFrame) -> DataFrame:
    """Implicit strength per (user, product): sum of event weights."""
    return clean.groupBy("user_id", "product_id").agg(F.sum(event_weight(F.col("event_type"))).alias("rating"))


def _product_order(third: str) -> list:
    return [F.col("product_id").asc(), F.col("brand").asc_nulls_first(), F.col(third).asc_nulls_first()]


def top_products_by_views(clean: DataFrame, k: int = 10) -> DataFrame:
    views = clean.where(is_type("view")).groupBy("product_id", "brand", "category_code").agg(
        F.count(F.lit(1)).alias("view_count"))
    return top_k(views, [F.col("view_count").desc()] + _product_order("category_code"), k)


def top_products_by_conversion(clean: DataFrame, k: int = 10, min_views: int = 50) -> DataFrame:
    stats = clean.groupBy("product_id", "brand", "category_code").agg(
        F.count_if(is_type("view")).alias("total_views"),
        F.count_if(is_type("purchase")).alias("total_purchases"),
    ).where(F.col("total_views") >= min_views)
    stats = stats.withColumn("conversion_rate", F.col("total_purchases") * 100.0 / F.col("total_views"))
    return top_k(stats, [F.col("conversion_rate").desc()] + _product_order("category_code"), k)


def top_products_by_revenue(clean: DataFrame, k: int = 10) -> DataFrame:
    stats = purchases(clean).groupBy("product_id", "brand", "main_category").agg(
        F.sum("price").alias("total_revenue"), F.count(F.lit(1)).alias("sales_count"))
    return top_k(stats, [F.col("total_revenue").desc()] + _product_order("main_category"), k)


def top_spenders(clean: DataFrame, k: int = 5) -> DataFrame:
    spend = purchases(clean).groupBy("user_id").agg(F.sum("price").alias("total_spent"))
    return top_k(spend, [F.col("total_spent").desc(), F.col("user_id").asc()], k)


def weekday_best_sellers(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most purchases of each weekday, ties to the smaller product id."""
    sales = purchases(clean).where(F.col("day_of_week").isNotNull()).groupBy("day_of_week", "product_id").agg(
        F.count(F.lit(1)).alias("sales"))
    order = Window.partitionBy("day_of_week").orderBy(F.desc("sales"), "product_id")
    return sales.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "day_of_week", "rank", "product_id", "sales")


def weekly_retention(clean: DataFrame) -> DataFrame:
    """Users of each week's cohort (their first week, from Monday) who are active again in it and in later weeks."""
    week = F.trunc(utc_date(F.col("event_time")), "week")
    active = clean.select("user_id", week.alias("week")).where(F.col("week").isNotNull()).distinct()
    joined = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    counts = joined.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    first = F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))
    sized = counts.withColumn("cohort_users", F.max(first).over(Window.partitionBy("cohort_week")))
    return sized.select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
                        "cohort_users", "active_users",
                        (F.col("active_users") * 100.0 / F.col("cohort_users")).alias("retention"))


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Sessions that buy both products of a pair, and each of the two; a session counts once however much it buys."""
    bought = purchases(clean).where(F.col("user_session").isNotNull()).select("user_session", "product_id").distinct()
    one, other = (bought.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = one.join(other, "user_session").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("sessions"))
    totals = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(totals.toDF(f"product_{side}", f"sessions_{side}"), f"product_{side}")
    return pairs.select("product_a", "product_b", "sessions", "sessions_a", "sessions_b")


def average_hourly_sales(clean: DataFrame) -> DataFrame:
    """Revenue and purchases of an average day in each UTC hour, 0 to 23.

    The days run from the first event's date to the last one's, days without sales
    included. No rows without events.
    """
    day, bought = utc_date(F.col("event_time")), is_type("purchase")
    hours = clean.where(F.col("event_time").isNotNull()).groupBy("hour").agg(
        F.coalesce(F.sum(F.when(bought, F.col("price").cast("double"))), F.lit(0.0)).alias("revenue"),
        F.count_if(bought).alias("purchases"), F.min(day).alias("first"), F.max(day).alias("last"))
    # At most 24 rows are left, which fit into one map; so the events are read once.
    whole = hours.agg(
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("revenue", "purchases")))).alias("sales"),
        (F.datediff(F.max("last"), F.min("first")) + 1).alias("days")).where("days is not null")
    sold = F.try_element_at("sales", F.col("hour"))
    return whole.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).select(
        "hour", (F.coalesce(sold["revenue"], F.lit(0.0)) / F.col("days")).alias("mean_revenue"),
        (F.coalesce(sold["purchases"], F.lit(0)) / F.col("days")).alias("mean_purchases"))


def time_to_purchase(clean: DataFrame) -> DataFrame:
    """Per main category: purchases, those whose buyer had viewed the product before, and the median hours in between.

    The first view of a user and product counts, in whatever session it was. Views
    shrink to one row per user and product before they meet the purchases.
    """
    first = clean.where(is_type("view")).groupBy("user_id", "product_id").agg(F.min("event_time").alias("first_view"))
    waited = F.unix_micros("event_time") - F.unix_micros("first_view")
    bought = clean.where(is_type("purchase")).join(first, ["user_id", "product_id"], "left").select(
        "main_category", F.when(waited >= 0, waited / F.lit(3_600_000_000.0)).alias("hours"))
    totals = bought.groupBy("main_category").agg(F.count(F.lit(1)).alias("purchases"), F.count("hours").alias("viewed_first"))
    medians = group_medians(bought, ["main_category"], "hours").withColumnRenamed("main_category", "_category")
    return totals.join(medians, F.col("main_category").eqNullSafe(F.col("_category")), "left").select(
        "main_category", "purchases", "viewed_first", F.col("median").alias("median_hours"))


def churn_examples(clean: DataFrame, cutoff: str) -> DataFrame:
    """Users seen before ``cutoff``: whether they stayed away from then on, and what they did before.

    The features do not depend on the order of events, and sums of prices are exact,
    so users with the same past have the same features.
    """
    end = F.lit(cutoff).cast("timestamp")
    before, time = F.col("event_time") < end, F.unix_micros("event_time")

    def past(value) -> F.Column:
        return F.when(before, value)

    def days(since: F.Column) -> F.Column:
        return (F.unix_micros(end) - since) / F.lit(86_400_000_000.0)

    counts = {name: F.count_if(before & is_type(name)) for name in EVENT_TYPES}
    spent = F.sum(past(F.when(is_type("purchase"), F.col("price").cast("decimal(18,2)"))))
    return clean.groupBy("user_id").agg(
        F.count_if(~before).alias("later"), F.count_if(before).alias("earlier"),
        *[F.log1p(n.cast("double")).alias(name) for name, n in counts.items()],
        F.log1p(F.coalesce(spent, F.lit(0)).cast("double")).alias("spent"),
        F.log1p(F.count_distinct(past(F.col("product_id"))).cast("double")).alias("products"),
        F.count_distinct(past(utc_date(F.col("event_time")))).cast("double").alias("active_days"),
        days(F.max(past(time))).alias("days_since_last"), days(F.min(past(time))).alias("days_since_first"),
    ).where("earlier > 0").withColumn("churned", F.col("later") == 0).drop("earlier", "later")
