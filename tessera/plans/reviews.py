"""Review jobs over the ``food_reviews`` table (or a quoted CSV export of it).

``*_SQL`` constants state the same reports in DuckDB SQL over a view named
``food_reviews``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tessera.functions.scorers import word_list_polarity
from tessera.operators import reviews as R
from tessera.operators.core import materialize
from tessera.operators.inference import Scorer
from tessera.operators.quotes import NEGATIVE_WORDS, POSITIVE_WORDS
from tessera.session import scratch_path
from tessera.sources.files import export_csv, export_json, read_csv_permissive
from tessera.sources.tables import read_table

REVIEW_SCHEMA = StructType([
    StructField("Id", LongType()), StructField("ProductId", StringType()), StructField("UserId", StringType()),
    StructField("ProfileName", StringType()), StructField("HelpfulnessNumerator", LongType()),
    StructField("HelpfulnessDenominator", LongType()), StructField("Score", IntegerType()),
    StructField("Time", LongType()), StructField("Summary", StringType()), StructField("Text", StringType()),
])


def load_clean(spark: SparkSession, base: str, columns: Sequence[str] = ("Id",)) -> DataFrame:
    """Clean reviews with product, user, score, time and text, and the given other columns."""
    return R.clean_reviews(read_table(spark, base, "food_reviews"), columns=columns)


def quality_report_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Intake check of a quoted review CSV: corrupt, missing, distinct and retained counts.

    The raw read is persisted once because Spark refuses a query that reads
    only the corrupt-record column, and the report reads the same rows twice.
    """
    raw = read_csv_permissive(spark, csv_path, REVIEW_SCHEMA).cache()
    good = raw.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    return R.quality_report(raw, R.clean_reviews(good))


def clean_reviews(spark, base):
    return load_clean(spark, base, R.REVIEW_COLUMNS)


def product_review_stats(spark, base):
    return R.product_review_stats(load_clean(spark, base))


def top_rated_products(spark, base):
    return R.top_rated_products(R.product_review_stats(load_clean(spark, base)))


def reviewer_stats(spark, base):
    return R.reviewer_stats(load_clean(spark, base))


def top_reviewers(spark, base):
    return R.top_reviewers(R.reviewer_stats(load_clean(spark, base)))


def monthly_review_trend(spark, base):
    return R.monthly_trend(load_clean(spark, base))


def review_trend_summary(spark, base):
    return R.trend_summary(R.monthly_trend(load_clean(spark, base)))


def flag_suspicious_reviews(spark, base):
    return R.flag_suspicious(load_clean(spark, base))


def suspicion_summary(spark, base):
    return R.suspicion_summary(R.flag_suspicious(load_clean(spark, base)))


def review_sample(spark, base):
    return R.sample_reviews(load_clean(spark, base)).select("Id", "ProductId", "UserId", "Score", "Text")


def review_polarity(spark, base, scorer: Scorer = word_list_polarity):
    """Polarity of every clean review's first 300 characters (0 for blank, short or failing texts)."""
    return R.polarity(load_clean(spark, base), scorer).select("Id", "ProductId", "Score", "polarity")


def sentiment_by_score(spark, base, scorer: Scorer = word_list_polarity):
    """Mean polarity and count per star rating on the repeatable 9 % sample (at most 50,000 reviews)."""
    return R.sentiment_by_score(R.polarity(R.sample_reviews(load_clean(spark, base)), scorer))


def rating_sentiment_mismatch(spark, base, scorer: Scorer = word_list_polarity):
    """Clean reviews whose stars contradict their text polarity."""
    scored = R.polarity(load_clean(spark, base), scorer, max_chars=None)
    return R.rating_sentiment_mismatch(scored).select("Id", "ProductId", "UserId", "Score", "polarity", "Text")


def review_summary_export(spark, base, out: str | None = None, scorer: Scorer = word_list_polarity):
    """Whole review report: a global statistics JSON plus top products and top reviewers CSV files.

    The score-sentiment correlation covers the whole text of every clean review.
    Returns the one-row statistics.
    """
    out = out or scratch_path(spark, "review-report")
    clean = materialize(load_clean(spark, base), "clean-reviews")  # four reports read it
    flagged = R.flag_suspicious(clean)
    scored = R.polarity(clean, scorer, max_chars=None)
    summary = R.review_summary(clean, flagged, scored)
    export_json(summary, f"{out}/global_stats")
    export_csv(R.top_rated_products(R.product_review_stats(clean), 100).orderBy("rank"), f"{out}/top_products")
    export_csv(R.top_reviewers(R.reviewer_stats(clean), 50).orderBy("rank"), f"{out}/top_reviewers")
    return spark.read.json(f"{out}/global_stats")


# ---------------------------------------------------------------- DuckDB SQL

CLEAN_REVIEWS_CTE = r"""
dedup AS (
  SELECT * FROM food_reviews
  WHERE Score IS NOT NULL AND Text IS NOT NULL AND ProductId IS NOT NULL AND UserId IS NOT NULL
    AND Time IS NOT NULL AND Score BETWEEN 1 AND 5
  QUALIFY row_number() OVER (PARTITION BY UserId, ProductId, Time, Text ORDER BY Id) = 1
), cleaned AS (
  SELECT * REPLACE (regexp_replace(trim(regexp_replace(Text, '<[^\n\r]*?>', '', 'g'), ' '),
                                   '[^a-zA-Z0-9 \t\n\r\f\v.,!?'']', '', 'g') AS Text)
  FROM dedup
), clean AS (
  SELECT *, strftime(to_timestamp(Time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS ReviewDate,
         CAST(length(Text) AS INT) AS TextLength
  FROM cleaned WHERE length(Text) >= 10
)"""

CLEAN_REVIEWS_SQL = f"WITH {CLEAN_REVIEWS_CTE} SELECT * FROM clean"

PRODUCT_STATS_CTE = f"""{CLEAN_REVIEWS_CTE},
ps AS (
  SELECT ProductId, count(*) AS reviews, avg(Score) AS mean_score, count_if(Score >= 4) AS positives,
         count_if(Score <= 2) AS negatives,
         CAST(round(CAST(count_if(Score >= 4) AS DECIMAL(20,6)) * 100 / count(*), 2) AS DECIMAL(5,2))
           AS positive_pct
  FROM clean GROUP BY ProductId HAVING count(*) >= 25
)"""

PRODUCT_REVIEW_STATS_SQL = f"WITH {PRODUCT_STATS_CTE} SELECT * FROM ps"

TOP_RATED_PRODUCTS_SQL = f"""WITH {PRODUCT_STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC, reviews DESC, ProductId) AS INT) AS rank,
       ProductId, reviews, mean_score, positive_pct FROM ps ORDER BY rank LIMIT 15"""

REVIEWER_STATS_CTE = f"""{CLEAN_REVIEWS_CTE},
rs AS (
  SELECT UserId, count(*) AS reviews, avg(Score) AS mean_score, count(DISTINCT ProductId) AS products,
         100.0 * count(DISTINCT ProductId) / count(*) AS diversity_pct
  FROM clean GROUP BY UserId HAVING count(*) >= 15
)"""

REVIEWER_STATS_SQL = f"WITH {REVIEWER_STATS_CTE} SELECT * FROM rs"

TOP_REVIEWERS_SQL = f"""WITH {REVIEWER_STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, UserId) AS INT) AS rank, UserId, reviews, mean_score,
       diversity_pct FROM rs ORDER BY rank LIMIT 10"""

MONTHLY_CTE = f"""{CLEAN_REVIEWS_CTE},
m AS (
  SELECT substr(ReviewDate, 1, 7) AS period, CAST(substr(ReviewDate, 1, 4) AS INT) AS year,
         CAST(substr(ReviewDate, 6, 2) AS INT) AS month, count(*) AS volume, avg(Score) AS mean_score
  FROM clean GROUP BY ALL
)"""

MONTHLY_REVIEW_TREND_SQL = f"WITH {MONTHLY_CTE} SELECT * FROM m"

REVIEW_TREND_SUMMARY_SQL = f"""WITH {MONTHLY_CTE}
SELECT min(period) AS first_period, max(period) AS last_period,
       arg_min(period, (-volume, period)) AS peak_period, max(volume) AS peak_volume,
       arg_min(mean_score, period) AS first_mean_score, arg_max(mean_score, period) AS last_mean_score
FROM m"""

_RUN_CHARS = [chr(c) for c in range(ord("a"), ord("z") + 1)] + [chr(c) for c in range(ord("A"), ord("Z") + 1)] + \
    [str(d) for d in range(10)] + [" ", "\t", "\x0b", "\x0c", ".", ",", "!", "?", "'"]
_RUN_PATTERN = "|".join(("\\" + c if c in ".?" else c.replace("'", "''")) * 16 for c in _RUN_CHARS)

FLAGS_CTE = f"""{CLEAN_REVIEWS_CTE},
f AS (
  SELECT Id, ProductId, Score, CAST(length(Text) AS INT) AS text_length,
         (length(Text) < 25 AND Score IN (1, 5)) AS r1,
         regexp_matches(Text, '{_RUN_PATTERN}') AS r2
  FROM clean
), flags AS (
  SELECT Id, ProductId, Score, text_length, (r1 OR r2) AS is_suspect,
         concat_ws('|', CASE WHEN r1 THEN 'TEXTE_TROP_COURT' END, CASE WHEN r2 THEN 'CARACTERES_REPETES' END)
           AS suspicion_reason
  FROM f
)"""

FLAG_SUSPICIOUS_REVIEWS_SQL = f"WITH {FLAGS_CTE} SELECT * FROM flags"

SUSPICION_SUMMARY_SQL = f"""WITH {FLAGS_CTE},
per AS (SELECT suspicion_reason, count(*) AS reviews FROM flags WHERE is_suspect GROUP BY 1
        ORDER BY reviews DESC, suspicion_reason LIMIT 5),
u AS (SELECT * FROM per UNION ALL SELECT 'ANY', count_if(is_suspect) FROM flags)
SELECT suspicion_reason, reviews, 100.0 * reviews / (SELECT count(*) FROM flags) AS pct FROM u"""


def review_score_describe(spark, base):
    """count, mean, sample stddev, min and max of the raw review score."""
    from tessera.operators.core import describe_columns
    return describe_columns(read_table(spark, base, "food_reviews"), ["Score"]).select("statistic", "value")


REVIEW_SCORE_DESCRIBE_SQL = """
SELECT 'count' AS statistic, CAST(count(Score) AS DOUBLE) AS value FROM food_reviews
UNION ALL SELECT 'mean', avg(Score) FROM food_reviews
UNION ALL SELECT 'stddev', stddev_samp(Score) FROM food_reviews
UNION ALL SELECT 'min', CAST(min(Score) AS DOUBLE) FROM food_reviews
UNION ALL SELECT 'max', CAST(max(Score) AS DOUBLE) FROM food_reviews"""


def review_polarity_whole_text(spark, base, scorer: Scorer = R.mention_polarity):
    """Polarity of every clean review over its whole text (0 for short or failing texts)."""
    return R.polarity(load_clean(spark, base), scorer, max_chars=None).select("Id", "Score", "polarity")


def _mentions(words: list[str]) -> str:
    return " + ".join(f"CAST(contains(lower(Text), '{word}') AS INT)" for word in words)


REVIEW_POLARITY_WHOLE_TEXT_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
m AS (SELECT *, {_mentions(POSITIVE_WORDS)} AS good, {_mentions(NEGATIVE_WORDS)} AS bad FROM clean)
SELECT Id, Score, CASE WHEN length(regexp_replace(Text, '^\\s+|\\s+$', '', 'g')) < 15 OR good + bad = 0 THEN 0.0
                       ELSE (good - bad) / (good + bad) END AS polarity FROM m"""
