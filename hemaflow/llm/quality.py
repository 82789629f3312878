"""Text quality scores learned from preference pairs.

The Bradley-Terry model gives every document a worth; of two documents the one with the greater
worth is preferred with the logistic function of their difference as probability. The worth is
linear in measures of the text, so logistic loss on feature differences of labelled pairs fits it.
The threshold is a quantile of the worths of the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemaflow.llm.words import text_slices, word_hashes

#: At most so many labelled documents are learned from, those with the lowest hashes of their id.
LABELLED = 20_000
#: Each worse document is compared with so many better ones.
RIVALS = 20
#: Losing a good text is so many times as bad as keeping a worse one.
LOSS = 5
#: The score of a document at the threshold.
THRESHOLD = 0.3

MARKS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
MEASURES = 9 + len(MARKS)


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: its length, letters, case, repeated words and passages, and every ASCII mark's share."""
    words, first = word_hashes(data, offsets)
    out = np.zeros((len(offsets) - 1, MEASURES))
    windows = words[: len(words) - 4] * np.uint64(3) if len(words) > 4 else words[:0]
    for k in range(1, 5):
        windows = windows * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(windows)]
    for row, (a, b, i, j) in enumerate(zip(offsets[:-1], offsets[1:], first[:-1], first[1:], strict=True)):
        if i == j:
            continue
        seen = np.bincount(data[a:b], minlength=256) / (b - a)
        own, passages = words[i:j], windows[i : max(j - 4, i)]
        upper, other = seen[0x41:0x5B].sum(), seen[0x61:0x7B].sum() + seen[0x80:].sum()
        out[row, :9] = (
            np.log(j - i),
            np.log((b - a) / (j - i)),
            # Digits count as letters: a text is no worse for its numbers.
            upper + other + seen[0x30:0x3A].sum(),
            upper / max(upper + other, 1e-9),
            np.sqrt(seen[0x0A]),
            len(np.unique(own)) / len(own) ** 0.8,
            np.mean(own[1:] == own[:-1]) if len(own) > 1 else 0,
            1 - len(np.unique(passages)) / max(len(passages), 1),
            len(own) < 20,
        )
        out[row, 9:] = np.sqrt(seen[MARKS] * np.sqrt((b - a) / (b - a + 200)))
    return out


def _batch_measures(texts: pa.Array) -> np.ndarray:
    parts = [measures(data, offsets) for _, data, offsets in text_slices(texts)]
    return np.concatenate([np.zeros((0, MEASURES)), *parts])


@dataclass(frozen=True)
class QualityModel:
    """Worth of a text: ``weights`` on its standardised measures. ``threshold`` has the score ``THRESHOLD``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        worth = ((rows - self.mean) / self.scale) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(worth + np.log(THRESHOLD / (1 - THRESHOLD)), -700, 700)))


def fit_pairs(rows: np.ndarray, good: np.ndarray, rivals: int = RIVALS) -> QualityModel:
    """Fit worths to the preference of every good text over every other, on ``rivals`` pairs for each worse text.

    The threshold is the quantile of all worths that judges these texts best, where good and worse
    ones count the same in total but for ``LOSS``. Without both kinds there is nothing to compare and
    every text scores above the threshold.
    """
    mean, scale = rows.mean(0) if len(rows) else np.zeros(MEASURES), np.ones(MEASURES)
    if good.all() or not good.any():
        return QualityModel(mean, scale, np.zeros(MEASURES), -1.0)
    scale = np.maximum(rows.std(0), 1e-6)
    x = (rows - mean) / scale
    better, worse = x[good], x[~good]
    rnd = np.random.default_rng(0)
    differences = better[rnd.integers(0, len(better), len(worse) * rivals)] - np.repeat(worse, rivals, axis=0)
    weights = np.zeros(MEASURES)
    for _ in range(25):
        missed = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
        slope = differences.T @ missed / len(differences) - 1e-3 * weights
        curve = (differences.T * (missed * (1 - missed))) @ differences / len(differences)
        weights += np.linalg.solve(curve + 1e-3 * np.eye(MEASURES), slope)
    worths = x @ weights
    levels = np.quantile(worths, np.linspace(0, 1, 1001))
    errors = [LOSS * np.mean(worths[good] < t) + np.mean(worths[~good] >= t) for t in levels]
    return QualityModel(mean, scale, weights, float(levels[int(np.argmin(errors))]))


def train_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 1 or 0) of ``docs`` (doc_id, text).

    Null labels and labels without a document are left out; a document with several labels counts with each.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(labelled)
    )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(_batch_measures(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.record_batch([rows, batch.column("quality")], ["measures", "quality"])

    # The sample's size is bounded by its limit.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality")
    found = texts.mapInArrow(measured, "measures array<double>, quality int").toArrow()
    rows = np.array(found.column("measures").to_pylist(), float).reshape(-1, MEASURES)
    good = found.column("quality").to_numpy() == 1
    order = np.lexsort((*rows.T, good))  # rows arrive in any order
    return fit_pairs(rows[order], good[order])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1, higher for better texts.

    Whole texts are measured, and nothing but the text. An empty or null text, or one of white
    space only, has measures of 0 and a score like any other.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_batch_measures(texts)))

    return docs.withColumn("quality_score", score(F.col("text").cast("string")))
