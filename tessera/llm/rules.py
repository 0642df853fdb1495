"""Quality rules as a ledger: measure every text once, keep one failure bit per rule.

``rule_ledger`` adds the measurements and a ``failures`` bit mask. A policy is a
named set of rules; applying one, changing it or asking what a single rule costs
only reads the mask, never the texts. ``policy_ablation`` counts, in one
aggregate over the distinct masks, what each rule removes alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_doubled_words")


def _rules() -> dict[str, Column]:
    """Rule name -> condition under which a text fails it. A rule's bit is its position, so rules are only appended."""
    c = F.col
    return {
        "too_short": c("n_words") < 50,
        "repeated_windows": 100 * c("n_repeat_words") > 50 * c("n_words"),
        "symbols": 10 * c("n_symbols") > c("n_words"),
        "doubled_words": 5 * c("n_doubled_words") > c("n_words"),
        "capitals": 10 * c("n_capitals") > 4 * c("word_chars"),
        "repeated_lines": 10 * c("n_dup_lines") > 6 * c("n_lines"),
        "word_length": (c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 25 * c("n_words")),
    }


# Policies by version; a released policy is never changed.
POLICIES: dict[str, Sequence[str]] = {
    "base": ("too_short", "repeated_windows"),
    "v1": ("too_short", "repeated_windows", "symbols", "doubled_words", "capitals", "repeated_lines", "word_length"),
}


def measure(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text. Words are runs without ASCII white space."""
    raw = text.encode()
    words = raw.split()
    blanks = len(raw) - len(raw.translate(None, WHITE_SPACE))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - blanks,
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, CAPITALS)),
        sum(map(bytes.__eq__, words, words[1:])),
    )


def repeated_window_words(words: Sequence[bytes], width: int = 3) -> int:
    """Words covered by a window of ``width`` words that the text holds at least twice."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t or "") for t in texts], columns=list(MEASURES), dtype="int64")


def rule_ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of ``text`` and ``failures``, a mask with one bit per failed rule.

    A NULL text counts as an empty one. Columns named like a measurement or
    ``failures`` are replaced.
    """
    measured = df.drop(*MEASURES, "failures", "_m").withColumn("_m", _measures(F.coalesce(df[text], F.lit(""))))
    flat = measured.select("*", *[F.col(f"_m.{name}").alias(name) for name in MEASURES]).drop("_m")
    bits = [F.when(failed, F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, failed in enumerate(_rules().values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return flat.withColumn("failures", mask)


def policy_mask(policy: str) -> int:
    names = list(_rules())
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failures: str = "failures") -> Column:
    """True where the ledger row fails no rule of ``policy``."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: texts that fail it, and texts that it alone removes.

    Rows are first counted per distinct mask, of which there are at most two to
    the power of the number of rules.
    """
    masks = ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("_n"))
    names, whole = list(_rules()), policy_mask(policy)
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
                                for rule in POLICIES[policy]])).alias("r")
    seen = masks.select("_n", F.col("failures").bitwiseAND(F.lit(whole).cast("long")).alias("_f"), rules)
    return seen.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("_f").bitwiseAND(F.col("r.bit")) != 0, F.col("_n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("_f") == F.col("r.bit"), F.col("_n")).otherwise(0)).alias("n_removed_alone"),
    )


def documents_by_rules(spark: SparkSession, base: str, policy: str = "v1") -> DataFrame:
    """Measurements, failure mask and verdict of every document."""
    ledger = rule_ledger(read_table(spark, base, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), (passes("base") & passes(policy)).alias("kept"),
                         "failures")
