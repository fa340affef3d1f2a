"""Text quality learned from trusted good documents and unlabelled ones (positive-unlabelled learning)."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_features import add_predictions, fit_on_sample, in_training_part, ngram_profile

SAMPLE_DOCUMENTS = 3000
THRESHOLD = 0.3

# the shape of a text: capitals, small letters (also beyond ASCII) and digits as one symbol each, all else as it is
SHAPES = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b > 127 else 48 if 48 <= b <= 57 else b
               for b in range(256))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def quality_profile(text: str | None) -> np.ndarray:
    """Character patterns of the text's shape, and the shares of words that repeat the last word or any before."""
    words = (text or "").lower().split()
    again = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.r_[ngram_profile(text, SHAPES, 1024), again, 1 - len(set(words)) / max(1, len(words))].astype(np.float32)


def fit_pu(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.2,
           penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) that minimise the non-negative unbiased risk with logistic loss.

    With `prior` the share of good texts among the unlabelled, the loss on bad ones is estimated as the loss of calling
    unlabelled texts bad, less the prior times that of calling good texts bad. It can't truly be negative; once the
    estimate is, the fit has gone too far, and the step is taken back along that part alone.
    """
    good, unlabelled = (np.c_[x, np.ones(len(x), np.float32)] for x in (good, unlabelled))
    weights = np.zeros(good.shape[1], np.float32)
    mean, spread, middle = np.zeros_like(weights), np.zeros_like(weights), good.mean(axis=0)
    for step in range(1, steps + 1):
        g, u = good @ weights, unlabelled @ weights
        bad_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
        slope = sigmoid(u) @ unlabelled / len(u)
        if bad_risk >= 0:  # the slopes of both losses on good texts add up to their mean
            slope = slope - prior * middle + penalty * weights
        else:
            slope = prior * sigmoid(g) @ good / len(g) - slope
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        change = (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        weights = (weights - rate * (1 - step / (steps + 1)) * change).astype(np.float32)
    return weights


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled.

    A first model separates the two sets, fitted on half of each. Among the other halves' texts above a score, bad ones
    are rare, so the ratio of the two sets' shares above it comes near the prior. The score is chosen where that ratio
    plus its sampling error is smallest.
    """
    weights = fit_pu(good[::2], unlabelled[::2], 0.5, steps=150)
    g, u = (np.sort(x[1::2] @ weights[:-1]) for x in (good, unlabelled))
    if not len(g) or not len(u):
        return 0.5
    above_g = 1 - np.searchsorted(g, g) / len(g)
    above_u = 1 - np.searchsorted(u, g) / len(u)
    error = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(g)) + 1 / np.sqrt(len(u)))
    best = np.argmin((above_u + error) / above_g)
    return float(np.clip(above_u[best] / above_g[best], 0.01, 0.99))


def fit_quality(trusted: list[bool], profiles: np.ndarray) -> np.ndarray | None:
    """Weights from trusted and unlabelled profiles; None if there are none of either."""
    trusted = np.array(trusted, bool)
    if trusted.all() or not trusted.any():
        return None
    random = np.random.default_rng(0)
    good, other = (random.permutation(profiles[x]) for x in (trusted, ~trusted))
    return fit_pu(good, other, estimate_prior(good, other))


def learn_quality(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
                  ) -> np.ndarray | None:
    """The model's weights; None without trusted documents or without any others.

    Trusted good documents are those that `labels` gives quality 1; unlabelled ones have no label. If all documents are
    rated, they count once more without their ratings. Only documents that
    aren't held out are learned from, at most `sample_documents` of either kind, picked by a hash of their id.
    """
    rated = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    ids = documents.select("doc_id").filter(in_training_part(F.col("doc_id"))).distinct().join(
        rated, "doc_id", "left_outer")
    def pick(rows, label):
        return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents).select(
            "doc_id", F.lit(label).alias("label"))
    unlabelled = ids.filter(F.col("quality").isNull())
    good = pick(ids.filter(F.col("quality") == 1), True)
    weights = fit_on_sample(documents, good.unionByName(pick(unlabelled, False)), quality_profile, fit_quality)
    if weights is None and unlabelled.isEmpty():
        weights = fit_on_sample(documents, good.unionByName(pick(ids, False)), quality_profile, fit_quality)
    return weights


def quality_of(text: str | None, weights: np.ndarray) -> float:
    return float(sigmoid(quality_profile(text) @ weights[:-1] + weights[-1]))


def score_quality(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Per input row: doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from a score of 0.3 on).

    Scores depend on the whole text alone. Null and empty texts are scored like a text without any character pattern.
    If nothing can be learned, all documents score 1.
    """
    weights = learn_quality(documents, labels, sample_documents)
    if weights is not None:
        found = add_predictions(documents, lambda texts: [[quality_of(t, weights) for t in texts]], "score double")
    else:
        found = documents.select("doc_id", F.lit(1.0).alias("score"))
    return found.select("doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The documents that the quality model doesn't reject, in one pass; each row is judged by its own text."""
    weights = learn_quality(documents, labels, **settings)
    if weights is None:
        return documents

    def good_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            good = [quality_of(t.as_py(), weights) >= THRESHOLD for t in b.column("text")]
            yield b.filter(pa.array(good, pa.bool_()))
    return documents.mapInArrow(good_rows, documents.schema)
