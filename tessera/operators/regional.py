"""Geographic and statistical profiling: city gazetteer, country rates, tree register.

All reports are single-pass aggregates. The geographic dedup keeps one row
per rounded coordinate cell with a ``min_by`` aggregate instead of a ranked
window, so a crowded cell is merged map-side and never gathered on one task.
"""

from __future__ import annotations

from itertools import product
from math import pi, sin, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import round_half_up
from tessera.operators.components import connected_components
from tessera.operators.core import histogram, materialize, top_k, value_shares

CITY_COLUMNS = ["country", "city", "accent_city", "region", "population", "latitude", "longitude"]
# Risk levels of a rate per 100,000: below 5, below 10, below 20, above.
RISK_LEVELS = ["Faible", "Modéré", "Élevé", "Très élevé"]
RISK_EDGES = [5, 10, 20]


# ------------------------------------------------------------------ trees

def tree_heights(lines: DataFrame, value: str = "value") -> DataFrame:
    """Genus and height of each ``;``-separated register line.

    Trailing empty fields are dropped, as Java's ``split`` does. A line with
    fewer than three fields has the genus ``Autres``; a missing or non-numeric
    height is NULL here and handled by :func:`mean_height_by_genus`.
    """
    parts = F.split(F.regexp_replace(F.col(value), ";+$", ""), ";", -1)
    genus = F.when(F.size(parts) >= 3, F.get(parts, 2)).otherwise(F.lit("Autres"))
    height = F.get(parts, 6).try_cast("double")
    return lines.select(genus.alias("genus"), height.alias("height"))


def mean_height_by_genus(trees: DataFrame, invalid: str = "zero") -> DataFrame:
    """Mean height per genus; ``invalid="zero"`` counts bad heights as 0.0, ``"skip"`` leaves them out."""
    if invalid == "skip":
        trees = trees.where(F.col("height").isNotNull())
    else:
        trees = trees.withColumn("height", F.coalesce(F.col("height"), F.lit(0.0)))
    return trees.groupBy("genus").agg(F.avg("height").alias("mean_height"))


# ------------------------------------------------------------------ cities

def is_valid_city() -> F.Column:
    return (F.col("population").isNotNull() & (F.col("population") > 0)
            & ~F.col("country").isin("country", "Country"))


def valid_cities(cities: DataFrame) -> DataFrame:
    return cities.where(is_valid_city())


def city_validation(cities: DataFrame) -> DataFrame:
    return cities.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(is_valid_city()).alias("valid_rows")) \
        .withColumn("rejected_rows", F.col("total_rows") - F.col("valid_rows"))


def population_stats(valid: DataFrame) -> DataFrame:
    p = F.col("population")
    return valid.agg(
        F.count(F.lit(1)).alias("cities"), F.min(p).alias("min_population"), F.max(p).alias("max_population"),
        F.sum(p.cast("long")).alias("sum_population"), F.avg(p).alias("mean_population"),
        F.stddev_pop(p).alias("stddev_population"),
    )


def log_histogram(valid: DataFrame, col: str = "population") -> DataFrame:
    """Count per order of magnitude ``floor(log10(x))``; x <= 0 is class 0."""
    x = F.col(col)
    mag = F.when(x <= 0, F.lit(0)).otherwise(F.floor(F.log10(x.cast("double")))).cast("int")
    return valid.groupBy(mag.alias("magnitude")).agg(F.count(F.lit(1)).alias("cities"))


def top_cities(valid: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("population").desc()] + [F.col(c).asc_nulls_first()
                                            for c in ("country", "city", "region", "latitude", "longitude", "accent_city")]
    return top_k(valid.select(*CITY_COLUMNS), order, k)


def geo_dedup(valid: DataFrame, lat: str = "latitude", lon: str = "longitude", weight: str = "population",
              digits: int = 1) -> DataFrame:
    """Most populous row per rounded (lat, lon) cell; rows without coordinates are kept apart.

    Cells round half away from zero on the printed value (31.25 gives 31.3).
    Ties go to the smallest (country, city, accent_city, region, latitude,
    longitude).
    """
    has = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    located = valid.where(has).withColumn("lat_cell", round_half_up(F.col(lat), digits)) \
        .withColumn("lon_cell", round_half_up(F.col(lon), digits))
    order = F.struct((-F.col(weight)).alias("w"), *[F.col(c) for c in ("country", "city", "accent_city", "region", lat, lon)])
    kept = located.groupBy("lat_cell", "lon_cell").agg(F.min_by(F.struct(*CITY_COLUMNS), order).alias("_r"))
    kept = kept.select(*[F.col(f"_r.{c}").alias(c) for c in CITY_COLUMNS], "lat_cell", "lon_cell")
    loose = valid.where(~has).select(*CITY_COLUMNS, F.lit(None).cast("double").alias("lat_cell"),
                                     F.lit(None).cast("double").alias("lon_cell"))
    return kept.unionByName(loose)


EARTH_KM = 6371.0


def _within(a: F.Column, b: F.Column, reach: float) -> F.Column:
    """Whether two points (x, y, z) are at most ``reach`` apart."""
    return sum((a[c] - b[c]) * (a[c] - b[c]) for c in "xyz") <= reach * reach


def near_cubes(cubes: DataFrame) -> DataFrame:
    """Pairs (a, b) of the nodes of cubes at most two steps apart in x, y and z, each pair once.

    Every cube looks in 62 directions. The planner takes that table for no larger than
    the cubes and would broadcast it, so the join is told to shuffle.
    """
    steps = F.array(*[F.struct(*[F.lit(n).alias(c) for n, c in zip(step, "xyz")])
                      for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)])
    beside = F.struct(*[(F.col("cube")[c] + F.col("step")[c]).alias(c) for c in "xyz"])
    looking = cubes.select(F.col("node").alias("a"), "cube", F.explode(steps).alias("step")).select("a", beside.alias("cube"))
    return looking.hint("merge").join(cubes.select(F.col("node").alias("b"), "cube"), "cube").select("a", "b")


def agglomerations(cities: DataFrame, max_km: float = 10.0) -> DataFrame:
    """Urban areas: cities joined by steps of at most ``max_km``, each named by its most populous row.

    Only rows with a population and coordinates count. ``places`` counts the area's
    distinct cities by country and name, and ``population`` adds the largest figure
    of each.

    Positions are points of a unit sphere in a grid of cubes, so neither the poles
    nor the date line are special. Points of one cube are always neighbours, which
    leaves the cubes to be joined. First two near cubes are compared by their
    outermost points alone. That joins crowded regions, and all points are compared
    only between cubes that are still apart.
    """
    reach = 2 * sin(min(max_km / EARTH_KM, pi) / 2)
    side = reach / sqrt(3) * (1 - 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    cube = F.struct(*[F.floor(F.col("point")[c] / side).alias(c) for c in "xyz"])
    placed = cities.where("population > 0 and latitude is not null and longitude is not null").select(
        "country", "city", "population", "latitude", "longitude", point.alias("point")).withColumn("cube", cube)
    outer = [pick("point", F.col("point")[c]) for c in "xyz" for pick in (F.min_by, F.max_by)]
    cubes = materialize(placed.groupBy("cube").agg(F.array_distinct(F.array(*outer)).alias("outer")).withColumn(
        "node", F.monotonically_increasing_id()), "cubes")

    outer_of = {end: cubes.select(F.col("node").alias(end), F.col("outer").alias(f"outer_{end}")) for end in "ab"}
    near = materialize(near_cubes(cubes).join(outer_of["a"], "a").join(outer_of["b"], "b").select(
        "a", "b", F.exists("outer_a", lambda p: F.exists("outer_b", lambda q: _within(p, q, reach))).alias("joined")), "near-cubes")
    joined = near.where("joined").select("a", "b")
    areas = connected_components(joined)

    def area_of(end: str) -> DataFrame:
        return areas.select(F.col("node").alias(end), F.col("component").alias(f"area_{end}"))

    apart = near.where("not joined").join(area_of("a"), "a", "left").join(area_of("b"), "b", "left").where(
        "not area_a <=> area_b or area_a is null").select("a", "b")
    points = placed.select("cube", "point").distinct().join(cubes.select("cube", "node"), "cube")
    late = apart.join(points.select(F.col("node").alias("a"), F.col("point").alias("p")), "a").join(
        points.select(F.col("node").alias("b"), F.col("point").alias("q")), "b").where(
        _within(F.col("p"), F.col("q"), reach)).select("a", "b").distinct()
    areas = connected_components(joined.unionByName(late))

    largest = F.min(F.struct((-F.col("population")).alias("less"), "country", "city", "latitude", "longitude")).alias("main")
    named = placed.join(cubes.select("cube", "node"), "cube").join(areas, "node", "left").groupBy(
        F.coalesce("component", "node").alias("area"), "country", "city").agg(F.max("population").alias("population"), largest)
    return named.groupBy("area").agg(
        F.min("main").alias("main"), F.count(F.lit(1)).alias("places"), F.sum("population").alias("population")).select(
        *[f"main.{c}" for c in ("country", "city", "latitude", "longitude")], "places", "population")


# ------------------------------------------------------------------ country rates

def rename_rates(rates: DataFrame) -> DataFrame:
    """``SuicideRate_{BothSexes,Male,Female}_RatePer100k_Y`` to ``rate_Y``, ``male_Y``, ``female_Y``."""
    cols = [F.col("country")]
    for y in (2021, 2020, 2019):
        for src, dst in (("BothSexes", "rate"), ("Male", "male"), ("Female", "female")):
            cols.append(F.col(f"SuicideRate_{src}_RatePer100k_{y}").cast("double").alias(f"{dst}_{y}"))
    return rates.select(*cols)


def risk_level(rate: F.Column) -> F.Column:
    return (F.when(rate < RISK_EDGES[0], RISK_LEVELS[0]).when(rate < RISK_EDGES[1], RISK_LEVELS[1])
            .when(rate < RISK_EDGES[2], RISK_LEVELS[2]).otherwise(RISK_LEVELS[3]))


def enrich_rates(rates: DataFrame) -> DataFrame:
    """Complete 2021 rows, one per country, with gender gap, ratio, 2019-2021 change and risk level."""
    r = rename_rates(rates).dropna(subset=["rate_2021", "male_2021", "female_2021"]).dropDuplicates(["country"])
    return (
        r.withColumn("gender_gap_2021", round_half_up(F.col("male_2021") - F.col("female_2021"), 2))
        .withColumn("gender_ratio_2021", round_half_up(F.try_divide(F.col("male_2021"),
                                                                     F.nullif(F.col("female_2021"), F.lit(0.0))), 2))
        .withColumn("evolution_2019_2021", round_half_up(F.col("rate_2021") - F.col("rate_2019"), 2))
        .withColumn("risk_level", risk_level(F.col("rate_2021")))
    )


def band_summary(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("countries"),
        round_half_up(F.avg("rate_2021"), 2).alias("mean_rate"),
        round_half_up(F.min("rate_2021"), 2).alias("min_rate"),
        round_half_up(F.max("rate_2021"), 2).alias("max_rate"),
        round_half_up(F.avg("gender_gap_2021"), 2).alias("mean_gap"),
    )


def band_shares(enriched: DataFrame) -> DataFrame:
    return value_shares(enriched, "risk_level", "countries", "pct")


def period_change(enriched: DataFrame, first: str = "rate_2019", last: str = "rate_2021") -> DataFrame:
    """Rounded change and ``Hausse`` (rise) or ``Baisse`` (fall, also for equal or NULL rates)."""
    return enriched.select(
        "country", "rate_2019", "rate_2020", "rate_2021",
        round_half_up(F.col(last) - F.col(first), 2).alias("variation"),
        F.when(F.col(last) > F.col(first), "Hausse").otherwise("Baisse").alias("tendance"),
    )


def correlation(df: DataFrame, a: str, b: str) -> DataFrame:
    """Row count and Pearson coefficient; NULL for fewer than 2 rows or a constant column."""
    c = F.corr(a, b)
    return df.agg(F.count(F.lit(1)).alias("countries"), F.when(~F.isnan(c), c).alias("correlation"))


def rate_histogram(enriched: DataFrame, bins: int = 25) -> DataFrame:
    h = histogram(enriched, "rate_2021", bins)
    return h.select("bin", "bin_low", "bin_high", F.col("count").alias("countries"),
                    F.col("mean_value").alias("mean_rate"), F.col("median_value").alias("median_rate"))


def top_countries(enriched: DataFrame, k: int = 10) -> DataFrame:
    cols = ["country", "rate_2021", "male_2021", "female_2021", "risk_level"]
    return top_k(enriched.select(*cols), [F.col("rate_2021").desc(), F.col("country").asc()], k)


def top_gender_gap(enriched: DataFrame, k: int = 10) -> DataFrame:
    cols = ["country", "gender_gap_2021", "gender_ratio_2021"]
    return top_k(enriched.select(*cols), [F.col("gender_gap_2021").desc(), F.col("country").asc()], k)
