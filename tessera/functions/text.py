"""Text cleaning as native column expressions, plus one small Arrow helper for HTML entities.

Patterns that come from Python code use explicit character classes for
Python's Unicode whitespace, so the JVM regex engine treats the same
characters as blanks.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters Python's str.isspace() accepts, as the body of a regex character class.
PY_SPACE = r"\t\n\x0B\f\r\x1C-\x1F \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
SPACE_RUN = f"[{PY_SPACE}]+"
NON_SPACE = f"[^{PY_SPACE}]"

# English function words dropped by the short-text preprocessing step (64 words).
BATCH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "you", "your", "he", "him",
    "his", "she", "her", "it", "its", "they", "them", "their", "what",
    "which", "who", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "do",
    "does", "did", "will", "would", "could", "should", "may", "might",
    "a", "an", "the", "and", "but", "if", "or", "as", "at", "by",
    "for", "with", "about", "of", "to", "in", "on", "not", "no",
]
# Stop words of the stand-alone training script.
TRAINING_STOP_WORDS = [
    "i", "me", "my", "we", "our", "you", "your", "he", "him", "his", "she", "her",
    "it", "its", "they", "them", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "have", "has", "had", "do", "does", "did", "will",
    "would", "could", "should", "a", "an", "the", "and", "but", "or", "as", "at",
    "by", "for", "with", "of", "to", "in", "on", "not", "no",
]
# Stop words of the stream-scoring step.
SERVING_STOP_WORDS = [
    "i", "me", "my", "we", "you", "he", "him", "she", "her", "it", "they", "this",
    "that", "am", "is", "are", "was", "were", "have", "has", "do", "does", "a",
    "an", "the", "and", "but", "or", "for", "with", "of", "to", "in", "on", "not",
]

# Forum text patterns: markdown link, markdown marks, URLs.
MARKDOWN_LINK = r"\[([^\]]+)\]\([^)]+\)"
MARKDOWN_MARKS = r"[*_~^]+"
FORUM_URL = f"https?://{NON_SPACE}+|www\\.{NON_SPACE}+"
# Short-text patterns: links, mentions and hashtags, anything but a-z and blanks.
SHORT_URL = f"http{NON_SPACE}+|www{NON_SPACE}+"
MENTION_OR_TAG = r"(?U)[@#]\w+"
NOT_LETTER_OR_SPACE = f"[^a-z{PY_SPACE}]"
DELETION_MARKERS = ["[deleted]", "[removed]"]


def _unescape_series(s: pd.Series) -> pd.Series:
    return s.map(lambda t: None if t is None else html.unescape(t))


_unescape_udf = F.pandas_udf(_unescape_series, StringType())


def decode_entities(col: Column) -> Column:
    """Decode HTML character references once (named, decimal, hex, and legacy names without ``;``).

    Only texts holding ``&`` are sent to the Arrow UDF; the rest go as NULL
    and keep their value, so the Python side sees just the rows that need it.
    """
    return F.coalesce(_unescape_udf(F.when(col.contains("&"), col)), col)


def collapse_space(col: Column) -> Column:
    """Every run of (Unicode) whitespace becomes one space; ends trimmed."""
    return F.trim(F.regexp_replace(col, SPACE_RUN, " "))


def strip_space(col: Column) -> Column:
    """Remove leading and trailing (Unicode) whitespace only."""
    return F.regexp_replace(col, f"^{SPACE_RUN}|{SPACE_RUN}$", "")


def clean_short_text(col: Column, dialect: str = "batch") -> Column:
    """Lower-case, drop links, mentions, hashtags and non-letters; NULL gives ``""``.

    ``batch`` runs the passes one after another; ``stream`` is the serving
    form, one pass without the ``www`` rule.
    """
    text = F.lower(F.coalesce(col, F.lit("")))
    if dialect == "stream":
        text = F.regexp_replace(text, "(?U)" + f"http{NON_SPACE}+|[@#]\\w+|{NOT_LETTER_OR_SPACE}", "")
    else:
        text = F.regexp_replace(text, SHORT_URL, "")
        text = F.regexp_replace(text, MENTION_OR_TAG, "")
        text = F.regexp_replace(text, NOT_LETTER_OR_SPACE, "")
    return collapse_space(text)


def remove_stop_words(col: Column, words=BATCH_STOP_WORDS, min_len: int = 3) -> Column:
    """Drop listed words and tokens shorter than ``min_len``; join with one space."""
    stop = F.array(*[F.lit(w) for w in words])
    tokens = F.split(col, " ", -1)
    kept = F.filter(tokens, lambda t: (F.length(t) >= min_len) & ~F.array_contains(stop, t))
    return F.array_join(kept, " ")


def clean_forum_text(col: Column) -> Column:
    """Decode entities, unwrap ``[text](target)``, strip marks, then URLs, collapse blanks.

    NULL, empty and deletion markers pass unchanged. Marks go before URLs, so
    ``a_b`` becomes ``ab`` and underscores inside links are lost first.
    """
    text = decode_entities(col)
    text = F.regexp_replace(text, MARKDOWN_LINK, "$1")
    text = F.regexp_replace(text, MARKDOWN_MARKS, "")
    text = F.regexp_replace(text, FORUM_URL, "")
    text = F.trim(F.regexp_replace(text, SPACE_RUN, " "))
    passthrough = col.isNull() | (col == "") | col.isin(DELETION_MARKERS)
    return F.when(passthrough, col).otherwise(text)


def clean_for_inference(col: Column, placeholder: str) -> Column:
    """Deleted or NULL gives empty; URLs stripped; blanks collapsed; empty gives ``placeholder``."""
    base = F.when(col.isNull() | col.isin(DELETION_MARKERS), F.lit("")).otherwise(col)
    text = collapse_space(F.regexp_replace(base, f"http{NON_SPACE}+|www\\.{NON_SPACE}+", ""))
    return F.when(text == "", F.lit(placeholder)).otherwise(text)


def lexicon_sentiment(col: Column, positive, negative) -> Column:
    """Positive, Negative or Neutral by how many lexicon words occur as substrings (each once)."""
    low = F.lower(F.coalesce(col, F.lit("")))
    pos = sum((F.when(low.contains(w), 1).otherwise(0) for w in positive), F.lit(0))
    neg = sum((F.when(low.contains(w), 1).otherwise(0) for w in negative), F.lit(0))
    return F.when(pos > neg, "Positive").when(neg > pos, "Negative").otherwise("Neutral")


def word_count(col: Column) -> Column:
    """Number of maximal runs of non-whitespace characters; NULL stays NULL."""
    return F.regexp_count(col, F.lit(f"{NON_SPACE}+")).cast("int")


def keyword_match(col: Column, keyword: str, regex: bool = False) -> Column:
    """Case-insensitive literal substring (or regex) test; an empty keyword keeps all."""
    if not keyword:
        return F.lit(True)
    if regex:
        return F.coalesce(col.rlike(f"(?i){keyword}"), F.lit(False))
    return F.coalesce(F.lower(col).contains(keyword.lower()), F.lit(False))
