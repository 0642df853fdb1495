"""Document quality from a linear-chain conditional random field over lines.

Every line with a word is labelled good or bad. Its features describe the line
and its two neighbours, and transition weights tie the labels of adjacent lines
together. A document's quality is the mean of the lines' forward-backward
marginals, weighted by line length and mapped to a probability by a logistic
curve.

The field is trained on the driver from a bounded, hash-chosen sample of labelled
documents, whose lines all take their document's label. Scoring needs one pass
over the texts; the model is a few dozen numbers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rules import CAPITALS, SYMBOLS
from tessera.sources.tables import read_table

DIGITS = b"0123456789"
OWN_FEATURES = 8
SAMPLE_DOCUMENTS = 3_000
SAMPLE_LINES = 2_000
THRESHOLD = 0.3


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and length of every line of ``text`` that has a word."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        raw = line.encode()
        words = raw.split()
        n, size = len(words), len(raw)
        if not n:
            continue
        rows.append((
            math.log1p(n) / 5,
            min(1.0, (size - len(raw.translate(None, SYMBOLS))) / n),
            (size - len(raw.translate(None, CAPITALS))) / size,
            (size - len(raw.translate(None, DIGITS))) / size,
            sum(map(eq, words, words[1:])) / n,
            1 - len(set(words)) / n,
            float(line in seen),
            min(size / n, 40) / 40,
        ))
        sizes.append(size)
        seen.add(line)
    own = np.array(rows, dtype="float64").reshape(-1, OWN_FEATURES)
    around = np.zeros_like(own)
    around[1:] += own[:-1] / 2
    around[:-1] += own[1:] / 2
    return np.hstack([np.ones((len(own), 1)), own, around]), np.array(sizes, dtype="float64")


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray):
    """Marginals of the good label, expected label pairs and the summed log partition of many chains.

    ``scores`` holds the chains' log odds end to end, ``lengths`` their sizes.
    All chains advance together, one position at a time.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = [int(np.searchsorted(-lengths[order], -t, side="left")) for t in range(int(lengths.max(initial=0)))]
    good = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    local = np.stack([1 - good, good], axis=1)
    move = np.exp(transitions)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    scale = np.empty(len(local))
    for t, n in enumerate(active):
        at = starts[:n] + t
        value = local[at] * (ahead[at - 1] @ move if t else 1)
        scale[at] = value.sum(axis=1)
        ahead[at] = value / scale[at][:, None]
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        arriving = local[at] * behind[at] / scale[at][:, None]
        behind[at - 1] = arriving @ move.T
        pairs += (ahead[at - 1].T @ arriving) * move
    log_partition = np.log(scale).sum() + np.logaddexp(0, np.clip(scores, -30, 30)).sum()
    return ahead[:, 1] * behind[:, 1], pairs, log_partition


@dataclass
class LineField:
    """Weights of the field and of the logistic curve over a document's mean marginal."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float
    offset: float

    def good_share(self, features: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Length-weighted mean marginal of each chain; every chain has a line."""
        marginals, _, _ = forward_backward(features @ self.weights, lengths, self.transitions)
        first = np.cumsum(lengths) - lengths
        return np.add.reduceat(marginals * sizes, first) / np.add.reduceat(sizes, first)

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of the good label per text; 0 for a text without a word."""
        out = np.zeros(len(texts))
        parts = [(i, *line_features(text)) for i, text in enumerate(texts)]
        parts = [p for p in parts if len(p[2])]
        if parts:
            share = self.good_share(np.vstack([p[1] for p in parts]), np.concatenate([p[2] for p in parts]),
                                    np.array([len(p[2]) for p in parts]))
            out[[p[0] for p in parts]] = 1 / (1 + np.exp(-(self.slope * share + self.offset)))
        return out


def minimise(value_and_slope, start: np.ndarray, steps: int = 60) -> np.ndarray:
    """Quasi-Newton descent with halved steps; for a few dozen weights."""
    x, inverse = start, np.eye(len(start))
    value, slope = value_and_slope(x)
    for _ in range(steps):
        direction, step = -inverse @ slope, 1.0
        while True:
            moved = x + step * direction
            new_value, new_slope = value_and_slope(moved)
            if new_value <= value + 1e-4 * step * (slope @ direction):
                break
            step /= 2
            if step < 1e-8:
                return x
        s, y = moved - x, new_slope - slope
        if s @ y > 1e-12:
            left = np.eye(len(x)) - np.outer(s, y) / (s @ y)
            inverse = left @ inverse @ left.T + np.outer(s, s) / (s @ y)
        done = value - new_value < 1e-6 * abs(value)
        x, value, slope = moved, new_value, new_slope
        if done:
            break
    return x


def train_field(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, penalty: float = 1e-6) -> LineField:
    """Fit the field to labelled documents, given as features and sizes of their lines."""
    features = np.vstack([d[0] for d in documents])
    sizes = np.concatenate([d[1] for d in documents])
    lengths = np.array([len(d[1]) for d in documents])
    width, lines = features.shape[1], len(features)
    line_labels = np.repeat(labels, lengths)
    pairs = np.diag([np.sum((lengths - 1)[labels == 0]), np.sum((lengths - 1)[labels == 1])]).astype("float64")

    def loss(x: np.ndarray):
        weights, transitions = x[:width], x[width:].reshape(2, 2)
        scores = features @ weights
        marginals, expected, log_partition = forward_backward(scores, lengths, transitions)
        told = np.clip(scores, -30, 30) @ line_labels + (pairs * transitions).sum()
        slope = np.concatenate([features.T @ (marginals - line_labels), (expected - pairs).ravel()])
        return (log_partition - told) / lines + penalty * x @ x, slope / lines + 2 * penalty * x

    x = minimise(loss, np.zeros(width + 4))
    field = LineField(x[:width], x[width:].reshape(2, 2), 1.0, 0.0)
    share = field.good_share(features, sizes, lengths)

    def curve(x: np.ndarray):
        logit = x[0] * share + x[1]
        error = 1 / (1 + np.exp(-logit)) - labels
        return (np.logaddexp(0, logit) - labels * logit).mean() + penalty * x @ x, np.array(
            [(error * share).mean(), error.mean()]) + 2 * penalty * x

    field.slope, field.offset = minimise(curve, np.zeros(2))
    return field


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS,
                max_lines: int = SAMPLE_LINES) -> LineField:
    """Train on at most ``sample`` rows of ``labels`` (doc_id, quality), chosen by a hash of their id.

    The sample is fitted in one place, so documents of ``max_lines`` lines or more are not part of it. They are
    scored like all others.

    Without a labelled text of either kind every weight is 0, so all texts with a word score one half.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select(F.col("doc_id"), F.col("text")).where("text is not null")

    @F.pandas_udf("binary")
    def lines(values: pd.Series) -> pd.Series:
        return values.map(lambda t: np.column_stack(line_features(t)).astype("<f4").tobytes())

    width = 2 + 2 * OWN_FEATURES
    rows = (texts.join(F.broadcast(chosen), "doc_id")
            .where(F.length("text") - F.length(F.translate("text", "\n", "")) < max_lines)
            .select("doc_id", "good", lines("text").alias("lines")).collect())
    rows = sorted((r for r in rows if r["lines"]), key=lambda r: r["doc_id"])
    documents = [np.frombuffer(r["lines"], dtype="<f4").reshape(-1, width).astype("float64") for r in rows]
    good = np.array([r["good"] for r in rows])
    if len(set(good)) < 2:
        return LineField(np.zeros(width - 1), np.zeros((2, 2)), 0.0, 0.0)
    return train_field([(d[:, :-1], d[:, -1]) for d in documents], good)


def quality_score(text: Column, field: LineField) -> Column:
    """Probability that ``text`` is good; 0 for NULL and texts without a word."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(field.score(texts.tolist()))

    return score(F.coalesce(text, F.lit("")))


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """One fold of the documents, by the checksum of the id; never used in training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with their own columns."""
    field = fit_quality(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return docs.where(quality_score(docs["text"], field) >= threshold)


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, with the fold that training never saw marked."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels")
    field = fit_quality(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                       quality_score(F.col("text"), field).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
