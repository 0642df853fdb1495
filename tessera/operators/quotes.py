"""Quote feed: extraction from stored pages, enrichment, recent buffer and dashboard summaries.

Pages are read by an HTML parser in Arrow batches, one page per row, so they
never leave their partition. Everything after that is column expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import keyword_match, lexicon_sentiment, strip_space
from tessera.functions.time import iso_utc, utc_format
from tessera.operators.core import label_timeseries, top_k

# Lexicon of the feed's sentiment: words counted once each when found as substrings.
POSITIVE_WORDS = ["love", "good", "great", "happy", "life", "best", "hope", "wisdom", "truth", "beautiful", "success"]
NEGATIVE_WORDS = ["hate", "bad", "death", "fail", "wrong", "lies", "stupid", "pain", "fear", "worst", "sorrow"]
TITLE_PREFIX = "Citation de "
TITLE_PREFIXES_REMOVED = ["Citation de ", "Quote by "]
FEED_SOURCE = "QuotesBot"

# Element name -> its class attribute in a quote block.
QUOTE_PARTS = {"div": "quote", "span": "text", "small": "author"}


class QuoteReader(HTMLParser):
    """Collects the quote blocks of a page, each with the text of its first text and author elements."""

    def __init__(self):
        super().__init__()
        self.blocks: list[dict[str, str]] = []
        self._open: list[tuple[str, str | None, list[dict[str, str]]]] = []

    def handle_starttag(self, tag, attrs):
        if tag not in QUOTE_PARTS:
            return
        part = QUOTE_PARTS[tag] if dict(attrs).get("class") == QUOTE_PARTS[tag] else None
        filled = []
        if part == "quote":
            filled = [{}]
            self.blocks += filled
        elif part:
            filled = [b for _, kind, blocks in self._open if kind == "quote" for b in blocks if part not in b]
            for block in filled:
                block[part] = ""
        self._open.append((tag, part, filled))

    def handle_endtag(self, tag):
        for at in reversed(range(len(self._open))):
            if self._open[at][0] == tag:
                del self._open[at:]
                break

    def handle_data(self, data):
        for _, part, blocks in self._open:
            if part != "quote":
                for block in blocks:
                    block[part] += data


@F.pandas_udf(T.ArrayType(T.StructType().add("position", T.IntegerType()).add("author", T.StringType())
                          .add("text", T.StringType())))
def _page_quotes(pages: pd.Series) -> pd.Series:
    def read(page: str | None) -> list[dict]:
        reader = QuoteReader()
        reader.feed(page or "")
        reader.close()
        return [{"position": i, "author": b["author"], "text": b["text"]}
                for i, b in enumerate(reader.blocks, start=1) if len(b) == 2]

    return pages.map(read)


def extract_quotes(pages: DataFrame) -> DataFrame:
    """One row per complete quote block: its 1-based position among the page's blocks, text and author."""
    found = pages.select("page_id", "url", "fetched_at", F.explode(_page_quotes("html")).alias("q"))
    return found.select("page_id", "q.position", "url", "fetched_at", strip_space(F.col("q.author")).alias("author"),
                        strip_space(F.col("q.text")).alias("text"))


def to_messages(quotes: DataFrame) -> DataFrame:
    """Feed messages: source, title ``Citation de`` + author, summary, url and ISO timestamp."""
    return quotes.select(
        "page_id", "position", F.lit(FEED_SOURCE).alias("source"),
        F.concat(F.lit(TITLE_PREFIX), F.col("author")).alias("title"),
        F.col("text").alias("summary"), "url",
        iso_utc(F.col("fetched_at")).alias("timestamp"),
    )


def author_from_title(title: F.Column) -> F.Column:
    out = title
    for prefix in TITLE_PREFIXES_REMOVED:
        out = F.replace(out, F.lit(prefix), F.lit(""))
    return F.coalesce(out, F.lit("Unknown"))


def enrich_quotes(quotes: DataFrame) -> DataFrame:
    """Author from the message title, lexicon sentiment of the text and UTC time of day."""
    title = F.concat(F.lit(TITLE_PREFIX), F.col("author"))
    return quotes.select(
        "page_id", "position", "fetched_at", author_from_title(title).alias("author"), "text",
        lexicon_sentiment(F.col("text"), POSITIVE_WORDS, NEGATIVE_WORDS).alias("sentiment"),
        utc_format(F.col("fetched_at"), "HH:mm:ss").alias("time_of_day"),
    )


def feed_order() -> list:
    """Newest first: fetch time, then page id, then position, all descending."""
    return [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("position").desc()]


FEED_COLUMNS = ["page_id", "position", "fetched_at", "author", "text", "sentiment", "time_of_day"]


def latest(enriched: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` newest messages, newest first, ranked 1..n (a per-partition top-k)."""
    return top_k(enriched.select(*FEED_COLUMNS), feed_order(), n)


def feed_summary(recent: DataFrame, keyword: str = "") -> DataFrame:
    """Count, top five authors and sentiment shares of the recent feed, optionally keyword-filtered."""
    kept = recent.where(keyword_match(F.col("text"), keyword) | keyword_match(F.col("author"), keyword))
    per_author = kept.groupBy("author").agg(F.count(F.lit(1)).alias("quotes"))
    ranked = per_author.withColumn("_r", F.row_number().over(Window.orderBy(F.col("quotes").desc(), F.col("author"))))
    authors = ranked.where(F.col("_r") <= 5).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "author", "quotes"))),
                    lambda s: F.struct(s["author"].alias("author"), s["quotes"].alias("quotes"))).alias("top_authors"))
    counts = kept.agg(
        F.count(F.lit(1)).alias("total_filtered"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive"),
        F.count_if(F.col("sentiment") == "Negative").alias("negative"),
        F.count_if(F.col("sentiment") == "Neutral").alias("neutral"),
    )

    def share(c: str) -> F.Column:
        return F.when(F.col("total_filtered") == 0, F.lit(0)).otherwise(
            F.floor(F.col(c) * 100.0 / F.col("total_filtered") + 0.5)).cast("int")

    both = counts.crossJoin(F.broadcast(authors))
    return both.select(
        "total_filtered",
        F.coalesce(F.col("top_authors"), F.array().cast("array<struct<author:string,quotes:bigint>>")).alias("top_authors"),
        "positive", "negative", "neutral",
        share("positive").alias("pos_pct"), share("negative").alias("neg_pct"),
        (F.lit(100) - share("positive") - share("negative")).cast("int").alias("neu_pct"),
    )


def csv_rows(recent: DataFrame) -> DataFrame:
    """The feed as report rows with the quote made safe for a naive CSV reader."""
    return recent.select("rank", F.col("time_of_day").alias("timestamp"), "author", "sentiment",
                         F.translate(F.col("text"), '",', "';").alias("quote"))


def sentiment_timeseries(enriched: DataFrame, every: str = "1 hour") -> DataFrame:
    """Quotes per tumbling window and sentiment, one zero-filled column per label."""
    return label_timeseries(enriched, "fetched_at", "sentiment", ["Positive", "Negative", "Neutral"], every)
