"""Batch jobs over stored quote-site pages (``quote_pages``).

The streaming forms (archive and live buffer) are in
:mod:`tessera.streaming.jobs`; the batch results here are what those
streams must converge to.
"""

from __future__ import annotations

from tessera.operators import quotes as Q
from tessera.session import scratch_path
from tessera.sources.files import export_csv
from tessera.sources.tables import read_table


def _quotes(spark, base):
    return Q.extract_quotes(read_table(spark, base, "quote_pages"))


def extract_quotes(spark, base):
    return _quotes(spark, base)


def enrich_quotes(spark, base):
    return Q.enrich_quotes(_quotes(spark, base))


def recent_quotes_batch(spark, base, n: int = 200):
    """The newest ``n`` enriched quotes computed directly over the table."""
    return Q.latest(Q.enrich_quotes(_quotes(spark, base)), n)


def quote_feed_summary(spark, base, keyword: str = ""):
    return Q.feed_summary(recent_quotes_batch(spark, base), keyword)


def quote_feed_csv_export(spark, base, out: str | None = None):
    """The live feed as a sanitized CSV file (header Timestamp,Author,Sentiment,Quote); returns its rows."""
    out = out or scratch_path(spark, "quote-feed-csv")
    rows = Q.csv_rows(recent_quotes_batch(spark, base))
    export_csv(rows.orderBy("rank").drop("rank"), out, ["Timestamp", "Author", "Sentiment", "Quote"])
    return rows


def quote_sentiment_timeseries(spark, base):
    return Q.sentiment_timeseries(Q.enrich_quotes(_quotes(spark, base)))


def quote_feed_keyword_summary(spark, base, keyword: str = "Su"):
    """Count, top authors and sentiment shares of all quotes with ``keyword`` in their text or author."""
    return Q.feed_summary(Q.enrich_quotes(_quotes(spark, base)), keyword)
