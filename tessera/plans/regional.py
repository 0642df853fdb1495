"""Jobs over ``tree_lines``, ``world_cities`` and ``country_rates``.

``*_SQL`` constants restate the reports in DuckDB SQL over views named after
the tables.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import regional as G
from tessera.sources.files import read_text_lines, split_fields
from tessera.sources.tables import read_table


def tree_height_by_genus(spark, base, invalid: str = "zero"):
    """Mean tree height per genus from the raw register lines (every line counts, header lines included)."""
    return G.mean_height_by_genus(G.tree_heights(read_table(spark, base, "tree_lines")), invalid)


def _valid_cities(spark, base):
    return G.valid_cities(read_table(spark, base, "world_cities"))


def clean_cities(spark, base):
    return G.city_validation(read_table(spark, base, "world_cities"))


def city_population_stats(spark, base):
    return G.population_stats(_valid_cities(spark, base))


def population_log_histogram(spark, base):
    return G.log_histogram(_valid_cities(spark, base))


def top_cities_by_population(spark, base):
    return G.top_cities(_valid_cities(spark, base))


def geo_dedup_cities(spark, base):
    return G.geo_dedup(_valid_cities(spark, base))


def _enriched(spark, base):
    return G.enrich_rates(read_table(spark, base, "country_rates"))


def enrich_country_rates(spark, base):
    return _enriched(spark, base)


def risk_band_summary(spark, base):
    return G.band_summary(_enriched(spark, base))


def risk_band_shares(spark, base):
    return G.band_shares(_enriched(spark, base))


def rate_period_change(spark, base):
    return G.period_change(_enriched(spark, base))


def rate_gender_correlation(spark, base):
    return G.correlation(_enriched(spark, base), "male_2021", "female_2021")


def rate_histogram(spark, base):
    return G.rate_histogram(_enriched(spark, base))


def top_countries_by_rate(spark, base):
    return G.top_countries(_enriched(spark, base))


def top_gender_gap(spark, base):
    return G.top_gender_gap(_enriched(spark, base))


# ---------------------------------------------------------------- DuckDB SQL

def _r2(expr: str) -> str:
    """Half-up rounding to 2 decimals on the printed value of a double."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)"


TREE_HEIGHT_BY_GENUS_SQL = r"""
WITH p AS (SELECT string_split(regexp_replace(value, ';+$', ''), ';') AS f FROM tree_lines)
SELECT CASE WHEN len(f) >= 3 THEN f[3] ELSE 'Autres' END AS genus,
       avg(coalesce(TRY_CAST(trim(f[7]) AS DOUBLE), 0.0)) AS mean_height
FROM p GROUP BY 1"""

VALID_CITIES_CTE = """
v AS (SELECT * FROM world_cities WHERE population IS NOT NULL AND population > 0
      AND country NOT IN ('country', 'Country'))"""

CLEAN_CITIES_SQL = """
SELECT count(*) AS total_rows,
       count_if(population IS NOT NULL AND population > 0 AND country NOT IN ('country', 'Country')) AS valid_rows,
       count(*) - count_if(population IS NOT NULL AND population > 0 AND country NOT IN ('country', 'Country'))
         AS rejected_rows
FROM world_cities"""

CITY_POPULATION_STATS_SQL = f"""WITH {VALID_CITIES_CTE}
SELECT count(*) AS cities, min(population) AS min_population, max(population) AS max_population,
       CAST(sum(population) AS BIGINT) AS sum_population, avg(population) AS mean_population,
       stddev_pop(population) AS stddev_population FROM v"""

POPULATION_LOG_HISTOGRAM_SQL = f"""WITH {VALID_CITIES_CTE}
SELECT CAST(floor(log10(population)) AS INT) AS magnitude, count(*) AS cities FROM v GROUP BY 1"""

TOP_CITIES_BY_POPULATION_SQL = f"""WITH {VALID_CITIES_CTE}
SELECT CAST(row_number() OVER (ORDER BY population DESC, country NULLS FIRST, city NULLS FIRST, region NULLS FIRST,
            latitude NULLS FIRST, longitude NULLS FIRST, accent_city NULLS FIRST) AS INT) AS rank,
       country, city, accent_city, region, population, latitude, longitude
FROM v ORDER BY rank LIMIT 10"""

GEO_DEDUP_CITIES_SQL = f"""WITH {VALID_CITIES_CTE},
c AS (SELECT *, {_r2("latitude").replace(", 2)", ", 1)")} AS lat_cell,
                {_r2("longitude").replace(", 2)", ", 1)")} AS lon_cell
      FROM v WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY population DESC,
        country NULLS FIRST, city NULLS FIRST, accent_city NULLS FIRST, region NULLS FIRST, latitude, longitude) = 1)
SELECT * FROM k
UNION ALL
SELECT *, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM v WHERE latitude IS NULL OR longitude IS NULL"""

ENRICHED_CTE = f"""
rn AS (
  SELECT country,
    SuicideRate_BothSexes_RatePer100k_2021 AS rate_2021, SuicideRate_Male_RatePer100k_2021 AS male_2021,
    SuicideRate_Female_RatePer100k_2021 AS female_2021,
    SuicideRate_BothSexes_RatePer100k_2020 AS rate_2020, SuicideRate_Male_RatePer100k_2020 AS male_2020,
    SuicideRate_Female_RatePer100k_2020 AS female_2020,
    SuicideRate_BothSexes_RatePer100k_2019 AS rate_2019, SuicideRate_Male_RatePer100k_2019 AS male_2019,
    SuicideRate_Female_RatePer100k_2019 AS female_2019
  FROM country_rates
  WHERE SuicideRate_BothSexes_RatePer100k_2021 IS NOT NULL AND SuicideRate_Male_RatePer100k_2021 IS NOT NULL
    AND SuicideRate_Female_RatePer100k_2021 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country) = 1
), e AS (
  SELECT *, {_r2("male_2021 - female_2021")} AS gender_gap_2021,
    {_r2("male_2021 / nullif(female_2021, 0.0)")} AS gender_ratio_2021,
    {_r2("rate_2021 - rate_2019")} AS evolution_2019_2021,
    CASE WHEN rate_2021 < 5 THEN 'Faible' WHEN rate_2021 < 10 THEN 'Modéré' WHEN rate_2021 < 20 THEN 'Élevé'
         ELSE 'Très élevé' END AS risk_level
  FROM rn
)"""

ENRICH_COUNTRY_RATES_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM e"

RISK_BAND_SUMMARY_SQL = f"""WITH {ENRICHED_CTE}
SELECT risk_level, count(*) AS countries, {_r2("avg(rate_2021)")} AS mean_rate, {_r2("min(rate_2021)")} AS min_rate,
       {_r2("max(rate_2021)")} AS max_rate, {_r2("avg(gender_gap_2021)")} AS mean_gap
FROM e GROUP BY risk_level"""

RISK_BAND_SHARES_SQL = f"""WITH {ENRICHED_CTE}
SELECT risk_level, count(*) AS countries, 100.0 * count(*) / (SELECT count(*) FROM e) AS pct FROM e GROUP BY 1"""

RATE_PERIOD_CHANGE_SQL = f"""WITH {ENRICHED_CTE}
SELECT country, rate_2019, rate_2020, rate_2021, {_r2("rate_2021 - rate_2019")} AS variation,
       CASE WHEN rate_2021 > rate_2019 THEN 'Hausse' ELSE 'Baisse' END AS tendance FROM e"""

RATE_GENDER_CORRELATION_SQL = f"""WITH {ENRICHED_CTE}
SELECT count(*) AS countries,
       CASE WHEN count(*) < 2 OR stddev_samp(male_2021) = 0 OR stddev_samp(female_2021) = 0 THEN NULL
            ELSE corr(male_2021, female_2021) END AS correlation FROM e"""

RATE_HISTOGRAM_SQL = f"""WITH {ENRICHED_CTE},
s AS (SELECT CASE WHEN min(rate_2021) = max(rate_2021) THEN min(rate_2021) - 0.5 ELSE min(rate_2021) END AS lo,
             CASE WHEN min(rate_2021) = max(rate_2021) THEN max(rate_2021) + 0.5 ELSE max(rate_2021) END AS hi,
             avg(rate_2021) AS mean_rate, median(rate_2021) AS median_rate FROM e),
b AS (SELECT CAST(least(floor((rate_2021 - lo) / ((hi - lo) / 25)) + 1, 25) AS INT) AS bin, count(*) AS n
      FROM e, s GROUP BY 1)
SELECT CAST(g.i AS INT) AS bin, lo + (g.i - 1) * ((hi - lo) / 25) AS bin_low, lo + g.i * ((hi - lo) / 25) AS bin_high,
       coalesce(b.n, 0) AS countries, mean_rate, median_rate
FROM range(1, 26) g(i) CROSS JOIN s LEFT JOIN b ON b.bin = g.i"""

TOP_COUNTRIES_BY_RATE_SQL = f"""WITH {ENRICHED_CTE}
SELECT CAST(row_number() OVER (ORDER BY rate_2021 DESC, country) AS INT) AS rank, country, rate_2021, male_2021,
       female_2021, risk_level FROM e ORDER BY rank LIMIT 10"""

TOP_GENDER_GAP_SQL = f"""WITH {ENRICHED_CTE}
SELECT CAST(row_number() OVER (ORDER BY gender_gap_2021 DESC, country) AS INT) AS rank, country, gender_gap_2021,
       gender_ratio_2021 FROM e ORDER BY rank LIMIT 10"""


def tree_height_by_genus_skip_invalid(spark, base):
    """Mean tree height per genus over lines with a numeric height only."""
    return tree_height_by_genus(spark, base, invalid="skip")


TREE_HEIGHT_BY_GENUS_SKIP_INVALID_SQL = r"""
WITH p AS (SELECT string_split(regexp_replace(value, ';+$', ''), ';') AS f FROM tree_lines)
SELECT CASE WHEN len(f) >= 3 THEN f[3] ELSE 'Autres' END AS genus, avg(TRY_CAST(trim(f[7]) AS DOUBLE)) AS mean_height
FROM p WHERE TRY_CAST(trim(f[7]) AS DOUBLE) IS NOT NULL GROUP BY 1"""


RATE_COLUMNS = ["rate_2021", "male_2021", "female_2021"]


def rate_describe(spark, base):
    """count, mean, sample stddev, min and max of the 2021 rates of the enriched countries."""
    from tessera.operators.core import describe_columns
    return describe_columns(_enriched(spark, base), RATE_COLUMNS)


def country_rate_null_profile(spark, base):
    """NULL count of every column of the raw country rates."""
    from tessera.operators.core import null_profile
    return null_profile(read_table(spark, base, "country_rates"))


def rate_2021_stats(spark, base):
    """count, min, max, sum, mean and population stddev of the 2021 rate of the enriched countries."""
    from tessera.operators.core import numeric_stats
    return numeric_stats(_enriched(spark, base), "rate_2021")


RATE_DESCRIBE_SQL = f"WITH {ENRICHED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{s}' AS statistic, CAST({f}({c}) AS DOUBLE) AS value FROM e"
    for c in RATE_COLUMNS
    for s, f in (("count", "count"), ("mean", "avg"), ("stddev", "stddev_samp"), ("min", "min"), ("max", "max")))

COUNTRY_RATE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_count FROM country_rates"
    for c in ["country"] + [f"SuicideRate_{g}_RatePer100k_{y}" for y in (2021, 2020, 2019)
                            for g in ("BothSexes", "Male", "Female")])

RATE_2021_STATS_SQL = f"""WITH {ENRICHED_CTE}
SELECT count(rate_2021) AS count, min(rate_2021) AS min, max(rate_2021) AS max, sum(rate_2021) AS sum,
       avg(rate_2021) AS mean, stddev_pop(rate_2021) AS stddev FROM e"""


# Fields of a register line, in order.
REGISTER_FIELDS = ["geo_point", "district", "genus", "species", "family", "planting_year", "height", "circumference",
                   "address", "common_name", "object_id"]


def country_rates_intake(spark: SparkSession, src: str) -> DataFrame:
    """Read quoted text lines of country, overall, male and female rate into a typed table.

    Names keep their commas, quotes and white space. Lines without an overall rate are left out, headers among them.
    """
    fields = F.from_csv("value", "country string, rate_2021 double, male_2021 double, female_2021 double",
                        {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return read_text_lines(spark, src).select(fields.alias("row")).select("row.*").where(
        "rate_2021 is not null").fillna("", ["country"])  # the reader takes an empty text for a missing one


def tree_register_intake(spark, src: str, dst: str):
    """Read the register's semicolon-separated text files into a typed table at ``dst``, replacing an earlier one.

    Header lines are dropped. Years and heights that are missing or not numbers
    are 0.0, a missing genus is ``Autres``, other missing fields are NULL.
    """
    lines = read_text_lines(spark, src).where(F.col("value") != ";".join(REGISTER_FIELDS))
    filled = F.nullif(F.regexp_replace("value", ";+$", ""), F.lit(""))
    fields = lines.select(*split_fields(filled, ";", [(i, name, "string") for i, name in enumerate(REGISTER_FIELDS)]))

    def number(name: str) -> F.Column:
        text = F.trim(name)
        plain = text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
        return F.coalesce(F.when(plain, text.try_cast("double")), F.lit(0.0))

    typed = fields.withColumns({"planting_year": number("planting_year"), "height": number("height"),
                                "genus": F.coalesce("genus", F.lit("Autres"))})
    typed.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def city_agglomerations(spark, base, max_km: float = 10.0):
    """Urban areas across grids and borders, with their total population."""
    return G.agglomerations(read_table(spark, base, "world_cities"), max_km)
