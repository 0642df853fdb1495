"""Product review analysis: intake quality, cleaning, rankings, trends, suspicious reviews.

Input columns: ``Id, ProductId, UserId, ProfileName, HelpfulnessNumerator,
HelpfulnessDenominator, Score, Time (epoch seconds), Summary, Text``.
The regular expressions are Java patterns evaluated on the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.quotes import NEGATIVE_WORDS, POSITIVE_WORDS
from tessera.functions.time import epoch_seconds_utc_text
from tessera.operators.core import sample_rows, top_k, with_scalar
from tessera.operators.inference import Scorer, score_polarity

# Review cleaning patterns: markup tags (shortest match), and the characters kept.
TAG_PATTERN = r"<.*?>"
DISALLOWED_CHARS = r"[^a-zA-Z0-9\s\.,!?']"
# A character other than a line break repeated 16 or more times in a row.
REPEATED_CHAR_PATTERN = r"(.)\1{15,}"

REVIEW_COLUMNS = ["Id", "ProductId", "UserId", "ProfileName", "HelpfulnessNumerator", "HelpfulnessDenominator",
                  "Score", "Time", "Summary", "Text"]


def clean_reviews(reviews: DataFrame, min_length: int = 10, columns: Sequence[str] = REVIEW_COLUMNS) -> DataFrame:
    """Complete, valid, de-duplicated reviews with markup and odd characters removed.

    Duplicates are rows equal in (UserId, ProductId, Time, raw Text); the
    smallest Id survives, picked with a ``min_by`` aggregate. ``columns`` names
    those that the caller needs, because whatever the aggregate carries is read.
    """
    base = reviews.dropna(subset=["Score", "Text", "ProductId", "UserId", "Time"]).where(F.col("Score").between(1, 5))
    keys = ["UserId", "ProductId", "Time", "Text"]
    rest = [c for c in REVIEW_COLUMNS if c not in keys and c in (*columns, "Score")]
    deduped = base.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col("Id")).alias("_r"))
    deduped = deduped.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])
    deduped = deduped.select(*[c for c in REVIEW_COLUMNS if c in deduped.columns])
    text = F.regexp_replace(F.trim(F.regexp_replace(F.col("Text"), TAG_PATTERN, "")), DISALLOWED_CHARS, "")
    return (
        deduped.withColumn("Text", text)
        .withColumn("ReviewDate", epoch_seconds_utc_text(F.col("Time")))
        .withColumn("TextLength", F.length("Text"))
        .where(F.col("TextLength") >= min_length)
    )


def quality_report(raw: DataFrame, clean_rows: DataFrame, corrupt_col: str = "_corrupt_record") -> DataFrame:
    """Total, corrupt, NULL and distinct counts of an intake, plus the share kept by cleaning."""
    ok = F.col(corrupt_col).isNull()
    stats = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~ok).alias("corrupt_rows"),
        F.count_if(ok & F.col("Score").isNull()).alias("null_score"),
        F.count_if(ok & F.col("Text").isNull()).alias("null_text"),
        F.count_distinct(F.when(ok, F.col("ProductId"))).alias("distinct_products"),
        F.count_distinct(F.when(ok, F.col("UserId"))).alias("distinct_users"),
    )
    kept = clean_rows.agg(F.count(F.lit(1)).alias("retained_rows"))

    def pct(c):
        return F.col(c) * 100.0 / F.col("total_rows")

    return with_scalar(stats, kept).select(
        "total_rows", "corrupt_rows", "null_score", "null_text",
        pct("corrupt_rows").alias("corrupt_pct"), pct("null_score").alias("null_score_pct"),
        pct("null_text").alias("null_text_pct"), "distinct_products", "distinct_users",
        "retained_rows", pct("retained_rows").alias("retained_pct"),
    )


def product_review_stats(clean: DataFrame, min_reviews: int = 25) -> DataFrame:
    stats = clean.groupBy("ProductId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("Score").alias("mean_score"),
        F.count_if(F.col("Score") >= 4).alias("positives"),
        F.count_if(F.col("Score") <= 2).alias("negatives"),
    ).where(F.col("reviews") >= min_reviews)
    share = F.col("positives").cast("decimal(20,0)") * F.lit(100) / F.col("reviews").cast("decimal(20,0)")
    return stats.withColumn("positive_pct", F.round(share, 2).cast("decimal(5,2)"))


def top_rated_products(stats: DataFrame, k: int = 15) -> DataFrame:
    order = [F.col("mean_score").desc(), F.col("reviews").desc(), F.col("ProductId").asc()]
    return top_k(stats.select("ProductId", "reviews", "mean_score", "positive_pct"), order, k)


def reviewer_stats(clean: DataFrame, min_reviews: int = 15) -> DataFrame:
    """Volume, mean score and product diversity (distinct products / reviews) per reviewer."""
    return (
        clean.groupBy("UserId")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("Score").alias("mean_score"),
             F.count_distinct("ProductId").alias("products"))
        .where(F.col("reviews") >= min_reviews)
        .withColumn("diversity_pct", F.col("products") * 100.0 / F.col("reviews"))
    )


def top_reviewers(stats: DataFrame, k: int = 10) -> DataFrame:
    return top_k(stats.select("UserId", "reviews", "mean_score", "diversity_pct"),
                 [F.col("reviews").desc(), F.col("UserId").asc()], k)


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Volume and mean score per ``YYYY-MM`` of the review date."""
    with_month = clean.select(
        F.substring("ReviewDate", 1, 7).alias("period"), F.col("Score"))
    return with_month.groupBy("period").agg(
        F.count(F.lit(1)).alias("volume"), F.avg("Score").alias("mean_score")
    ).select(
        "period",
        F.substring("period", 1, 4).cast("int").alias("year"),
        F.substring("period", 6, 2).cast("int").alias("month"),
        "volume", "mean_score",
    )


def trend_summary(monthly: DataFrame) -> DataFrame:
    """First and last period, peak period (earliest on ties) and first versus last mean score."""
    return monthly.agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.min_by(F.col("period"), F.struct((-F.col("volume")).alias("v"), F.col("period").alias("p"))).alias("peak_period"),
        F.max("volume").alias("peak_volume"),
        F.min_by("mean_score", "period").alias("first_mean_score"),
        F.max_by("mean_score", "period").alias("last_mean_score"),
    )


def flag_suspicious(clean: DataFrame) -> DataFrame:
    """Extreme score with a text under 25 characters, or a 16-character run of one character."""
    length = F.length("Text")
    short = (length < 25) & F.col("Score").isin(1, 5)
    repeated = F.col("Text").rlike(REPEATED_CHAR_PATTERN)
    reason = F.concat_ws("|", F.when(short, F.lit("TEXTE_TROP_COURT")), F.when(repeated, F.lit("CARACTERES_REPETES")))
    return clean.select(
        "Id", "ProductId", "Score", length.alias("text_length"),
        (short | repeated).alias("is_suspect"), reason.alias("suspicion_reason"),
    )


def suspicion_summary(flagged: DataFrame, top: int = 5) -> DataFrame:
    """Suspects per reason combination (the five most frequent) plus an ``ANY`` row.

    One ``rollup`` over (is_suspect, reason) yields the per-reason counts,
    the suspect total and the grand total in a single pass; the ranking and
    the shares are then read off that table of at most a few rows.
    """
    rolled = flagged.rollup("is_suspect", "suspicion_reason").agg(
        F.count(F.lit(1)).alias("reviews"), F.grouping_id().alias("_g"))
    everything = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level0 = (F.col("_g") == 0) & F.col("is_suspect")
    ranked = (rolled
              .withColumn("_clean", F.max(F.when(F.col("_g") == 3, F.col("reviews"))).over(everything))
              .withColumn("_any", F.coalesce(F.max(F.when((F.col("_g") == 1) & F.col("is_suspect"), F.col("reviews")))
                                             .over(everything), F.lit(0)))
              .withColumn("_r", F.row_number().over(Window.orderBy(
                  (~level0).alias("_not_reason"), F.col("reviews").desc(), F.col("suspicion_reason").asc()))))
    keep = (level0 & (F.col("_r") <= top)) | (F.col("_g") == 3)
    out = ranked.where(keep).select(
        F.when(F.col("_g") == 3, F.lit("ANY")).otherwise(F.col("suspicion_reason")).alias("suspicion_reason"),
        F.when(F.col("_g") == 3, F.col("_any")).otherwise(F.col("reviews")).alias("reviews"), "_clean")
    return out.select("suspicion_reason", "reviews",
                      F.try_divide(F.col("reviews") * 100.0, F.col("_clean")).alias("pct"))


def sample_reviews(clean: DataFrame, fraction: float = 0.09, seed: int = 42, cap: int | None = 50_000) -> DataFrame:
    """Repeatable Bernoulli sample keyed on ``Id``, capped at ``cap`` rows (see :func:`core.sample_rows`)."""
    return sample_rows(clean, fraction, ["Id"], seed, cap)


def polarity(clean: DataFrame, scorer: Scorer, max_chars: int | None = 300) -> DataFrame:
    return score_polarity(clean, "Text", scorer, "polarity", max_chars=max_chars)


def sentiment_by_score(scored: DataFrame) -> DataFrame:
    return scored.groupBy("Score").agg(F.avg("polarity").alias("mean_polarity"), F.count(F.lit(1)).alias("reviews"))


def rating_sentiment_mismatch(scored: DataFrame, low: float = 0.3, high: float = -0.2) -> DataFrame:
    """One-star reviews above ``low`` polarity, five-star reviews below ``high``."""
    return scored.where(((F.col("Score") == 1) & (F.col("polarity") > low)) |
                        ((F.col("Score") == 5) & (F.col("polarity") < high)))


def review_summary(clean: DataFrame, flagged: DataFrame, scored: DataFrame) -> DataFrame:
    """One-row global statistics of the review report."""
    base = clean.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_distinct("ProductId").alias("total_products"),
        F.count_distinct("UserId").alias("total_users"),
        F.avg("Score").alias("mean_score"),
        F.min("ReviewDate").alias("period_start"),
        F.max("ReviewDate").alias("period_end"),
    )
    sus = flagged.agg(F.count_if("is_suspect").alias("suspect_reviews"))
    corr = scored.agg(F.round(F.try_divide(F.covar_samp(F.col("Score").cast("double"), "polarity"),
                                           F.stddev_samp(F.col("Score").cast("double")) * F.stddev_samp("polarity")), 3)
                      .alias("score_sentiment_correlation"))
    return with_scalar(with_scalar(base, sus), corr)


def mention_polarity(texts: pd.Series) -> pd.Series:
    """Balance of the positive and negative words of the quote feed's lexicon that occur anywhere in a text."""
    def balance(text: str | None) -> float:
        low = (text or "").lower()
        good, bad = (sum(word in low for word in words) for words in (POSITIVE_WORDS, NEGATIVE_WORDS))
        return (good - bad) / (good + bad) if good + bad else 0.0

    return texts.map(balance)
