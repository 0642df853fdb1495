"""Jobs over the labelled short texts table ``tweets`` (``id, text, sentiment``)."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.text import BATCH_STOP_WORDS
from tessera.operators import shorttext as S
from tessera.operators.core import histogram_by
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def tweet_preprocess(spark, base, out: str | None = None):
    """Clean texts, drop stop words and short tokens, drop emptied rows, write Parquet (replacing it)."""
    out = out or scratch_path(spark, "tweets-clean")
    S.preprocess(read_table(spark, base, "tweets")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def tweet_text_stats(spark, base):
    return S.text_stats(read_table(spark, base, "tweets"))


def tweet_label_shares(spark, base):
    return S.label_shares(read_table(spark, base, "tweets"))


def tweet_keyword_search(spark, base, keyword: str = "coffee", labels=None):
    return S.search(read_table(spark, base, "tweets"), keyword, labels).select("id", "text", "sentiment")


def tweet_length_histograms(spark, base):
    """Histograms of characters and words for every label, with the label's median."""
    stats = S.text_stats(read_table(spark, base, "tweets")).where("sentiment is not null and char_count is not null")
    measured = [histogram_by(stats, ["sentiment"], column, bins).select(
        "sentiment", F.lit(measure).alias("measure"), "bin", "bin_low", "bin_high", F.col("count").alias("texts"), "median")
        for measure, column, bins in (("characters", "char_count", 20), ("words", "word_count", 15))]
    return measured[0].unionByName(measured[1])


# ---------------------------------------------------------------- DuckDB SQL

_SPACE = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_STOP = ", ".join(f"'{w}'" for w in BATCH_STOP_WORDS)

TWEET_PREPROCESS_SQL = rf"""
WITH c AS (
  SELECT id, text, sentiment,
    trim(regexp_replace(
      regexp_replace(
        regexp_replace(
          regexp_replace(lower(coalesce(text, '')), 'http[^{_SPACE}]+|www[^{_SPACE}]+', '', 'g'),
          '[@#][\p{{L}}\p{{N}}_]+', '', 'g'),
        '[^a-z{_SPACE}]', '', 'g'),
      '[{_SPACE}]+', ' ', 'g')) AS c1
  FROM tweets
), s AS (
  SELECT id, text, sentiment,
    array_to_string(list_filter(string_split(c1, ' '), lambda x: length(x) > 2 AND NOT list_contains([{_STOP}], x)), ' ')
      AS text_clean
  FROM c
)
SELECT * FROM s WHERE text_clean <> ''"""

TWEET_TEXT_STATS_SQL = rf"""
SELECT id, sentiment, CAST(length(text) AS INT) AS char_count,
       CAST(len(regexp_extract_all(text, '[^{_SPACE}]+')) AS INT) AS word_count
FROM tweets"""

TWEET_LABEL_SHARES_SQL = """
SELECT sentiment, count(*) AS texts, 100.0 * count(*) / (SELECT count(sentiment) FROM tweets) AS pct
FROM tweets WHERE sentiment IS NOT NULL GROUP BY sentiment"""

TWEET_KEYWORD_SEARCH_SQL = """
SELECT id, text, sentiment FROM tweets WHERE contains(lower(text), 'coffee')"""
