"""Toxicity scores from a character n-gram classifier.

Character n-grams of words are hashed to a fixed number of features.  Each
feature is scaled by its naive Bayes log-count ratio between toxic and other
labelled texts, and a logistic regression is fitted on the scaled features.
A text's features are averages over its words, so texts of any length compare.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import groupby
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import text_batches

BUCKETS = 1 << 18
ORDERS = (3, 4, 5)
REMEMBERED_WORDS = 200_000
_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Hashed character n-grams of a word with its edges marked."""
    edged = f" {word} "
    if edged.isascii():
        # Encoded once, as each character is one byte.
        edged = edged.encode()
        return [crc32(edged[i:i + n]) % BUCKETS for n in ORDERS for i in range(len(edged) - n + 1)]
    return [crc32(edged[i:i + n].encode()) % BUCKETS for n in ORDERS for i in range(len(edged) - n + 1)]


def feature_rates(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's features and how often each occurs per word."""
    known: dict[str, np.ndarray] = {}
    rates = []
    for text in texts:
        words = _WORD.findall((text or "").lower())
        for word in words:
            if word not in known:
                known[word] = np.array(word_features(word), dtype=np.int32)
        own = np.concatenate([known[word] for word in words]) if words else np.array([], dtype=np.int32)
        found, counts = np.unique(own, return_counts=True)
        rates.append((found, (counts / max(1, len(words))).astype(np.float32)))
    return rates


@dataclass
class Classifier:
    """``weights`` of the hashed features and the ``bias``."""

    weights: np.ndarray
    bias: float


def fit_classifier(rows: list[tuple[int, str]], toxic_share: float, steps: int = 60,
                   strength: float = 1e-4) -> Classifier:
    """Fit on ``rows`` of (label, text).  ``toxic_share`` is the share of
    toxic texts where the classifier is to be used; without texts of both
    labels every text gets that share as its score."""
    labels = np.array([label for label, _ in rows], dtype=np.float32)
    share = min(max(toxic_share, 1e-3), 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    if not 0 < labels.sum() < len(labels):
        return Classifier(np.zeros(BUCKETS, dtype=np.float32), prior)
    features = feature_rates([text for _, text in rows])
    columns = np.concatenate([f for f, _ in features])
    values = np.concatenate([v for _, v in features])
    lines = np.repeat(np.arange(len(rows)), [len(f) for f, _ in features])
    toxic = labels[lines] == 1
    counts = [1 + np.bincount(columns[side], minlength=BUCKETS) for side in (toxic, ~toxic)]
    ratio = np.log(counts[0] / (1 + labels.sum())) - np.log(counts[1] / (1 + len(labels) - labels.sum()))
    # Words number tens to thousands; the factor brings rates near one.
    scaled = (values * ratio[columns] * 20).astype(np.float32)
    balance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    weights, bias = np.full(BUCKETS, 0.05), 0.0
    speed, size = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(lines, scaled * weights[columns], len(rows)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels)
        slope = np.append(np.bincount(columns, scaled * error[lines], BUCKETS) + strength * weights, error.sum())
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        move = 0.05 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Classifier((20 * weights * ratio).astype(np.float32), float(bias))


def train_on_labels(docs: DataFrame, labels: DataFrame, per_label: int = 1200) -> Classifier:
    """Fit on at most ``per_label`` texts of each value of ``toxic``, chosen
    by a hash of their ids.  Labels that are null take no part."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select(F.col("doc_id").cast("long"), "toxic")
    chosen = [known.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
              for value in (0, 1)]
    # The bound on the sample bounds what is broadcast and what is collected.
    sample = F.broadcast(chosen[0].union(chosen[1]).dropDuplicates(["doc_id"]))
    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(sample, "doc_id")
            .select("toxic", "text").collect())
    share = known.agg(F.avg("toxic")).first()[0]
    return fit_classifier([(r["toxic"], r["text"]) for r in rows], share or 0.0)


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every whole text.

    Null and empty texts, and those without letters, get the score of a text
    without any known feature.  Repeated rows get a row each; other columns
    are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def scored(batches):
        import pyarrow as pa

        weights, bias, known = shared.value.weights, shared.value.bias, {}
        for batch in text_batches(batches, "text", chars=100_000):
            if len(known) > REMEMBERED_WORDS:
                known = {}
            texts = [_WORD.findall((text or "").lower()) for text in batch.column("text").to_pylist()]
            new = {word for words in texts for word in words if word not in known}
            # Words of one length have equally many features, so they are summed up together.
            for _, alike in groupby(sorted(new, key=len), len):
                alike = list(alike)
                known.update(zip(alike, weights[[word_features(word) for word in alike]].sum(axis=1).tolist()))
            margins = [bias + sum(map(known.__getitem__, words)) / max(1, len(words)) for words in texts]
            scores = 1 / (1 + np.exp(-np.clip(np.array(margins, dtype=np.float64), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(scored, "doc_id long, score double"))
