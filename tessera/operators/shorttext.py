"""Labelled short texts: preprocessing, length profile, class balance and keyword search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (BATCH_STOP_WORDS, clean_short_text, keyword_match, remove_stop_words,
                                    word_count)
from tessera.operators.core import value_shares


def preprocess(texts: DataFrame, col: str = "text", dialect: str = "batch", stop_words=BATCH_STOP_WORDS,
               keep_empty: bool = False) -> DataFrame:
    """Add ``text_clean`` (cleaned, stop words and short tokens removed) and, by default, drop rows left empty."""
    cleaned = remove_stop_words(clean_short_text(F.col(col), dialect), stop_words)
    prepared = texts.withColumn("text_clean", cleaned)
    return prepared if keep_empty else prepared.where(F.col("text_clean") != "")


def text_stats(texts: DataFrame, col: str = "text") -> DataFrame:
    """Character count (code points) and whitespace word count per text."""
    return texts.select("id", "sentiment", F.length(col).alias("char_count"), word_count(F.col(col)).alias("word_count"))


def label_shares(texts: DataFrame, label: str = "sentiment") -> DataFrame:
    return value_shares(texts.where(F.col(label).isNotNull()), label, "texts", "pct")


def search(texts: DataFrame, keyword: str = "", labels: Sequence[str] | None = None, col: str = "text",
           label: str = "sentiment", regex: bool = False) -> DataFrame:
    """Rows whose text contains ``keyword`` (case-insensitive, literal by default), optionally of chosen labels."""
    out = texts.where(keyword_match(F.col(col), keyword, regex))
    if labels:
        out = out.where(F.col(label).isin(list(labels)))
    return out
