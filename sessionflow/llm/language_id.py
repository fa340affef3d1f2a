"""Language identification in two steps: the language family first, then the languages inside it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text_features import add_predictions, fit_on_sample, in_training_part, ngram_profile

SAMPLE_DOCUMENTS = 6000
UNDETERMINED = "und"

# ISO 639-1 codes by family
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
    "sino-tibetan": ("my", "yue", "zh"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

# letters in lower case; every other ASCII character becomes a space
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine with squared hinge loss.

    Accelerated gradient descent; the two classes weigh the same, whatever their sizes.
    """
    x = np.c_[x, np.ones(len(x), np.float32)]
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        slope = penalty * ahead - 2 * x.T @ (share * y * slack)
        new = ahead - slope / 4
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


@dataclass
class Duels:
    """One support vector machine for each pair of classes; the class with the best average chance wins."""

    classes: list[str]
    weights: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Duels:
        classes = sorted(set(labels.tolist()))
        weights = {}
        for (i, a), (j, b) in combinations(enumerate(classes), 2):
            either = (labels == a) | (labels == b)
            weights[i, j] = fit_svm(x[either], labels[either] == a)
        return cls(classes, weights)

    def chances(self, x: np.ndarray) -> np.ndarray:
        if len(self.classes) == 1:
            return np.ones((len(x), 1))
        out = np.zeros((len(x), len(self.classes)))
        for (i, j), w in self.weights.items():
            chance = 1 / (1 + np.exp(-4 * (x @ w[:-1] + w[-1])))
            out[:, i] += chance
            out[:, j] += 1 - chance
        return out / (len(self.classes) - 1)


class LanguageModel:
    """Duels between families, and duels between the languages of each family."""

    def __init__(self, labels: list[str], x: np.ndarray, family_of: Mapping[str, str]):
        names = np.array(labels, object)
        families = np.array([family_of.get(c.split("-")[0].lower(), "other") for c in labels], object)
        self.families = Duels.fit(x, families)
        self.languages = {f: Duels.fit(x[families == f], names[families == f]) for f in self.families.classes}

    def predict(self, texts: list[str | None]) -> list[list]:
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        rows = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        for start in range(0, len(rows), 1000):
            some = np.array(rows[start:start + 1000])
            x = np.stack([ngram_profile(texts[i], LETTERS) for i in some])
            chances = self.families.chances(x)
            family = chances.argmax(axis=1)
            for k in np.unique(family):
                own = family == k
                duels = self.languages[self.families.classes[k]]
                inner = duels.chances(x[own])
                score = inner.max(axis=1) * chances[own, k]
                for i, best, p in zip(some[own], inner.argmax(axis=1), score, strict=True):
                    names[i], scores[i] = duels.classes[best], float(p)
        return [names, scores]


def predict_languages(documents: DataFrame, family_of: Mapping[str, str] = FAMILY_OF,
                      sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Per input row: doc_id, held_out, lang_pred and score (0 to 1), from the whole text alone.

    The models learn from `lang` of at most `sample_documents` documents that aren't held out, spread evenly over the
    languages; null languages teach nothing, and languages missing in `family_of` form one family of their own. Null
    texts and texts without letters are 'und' with score 0, as is everything when no document has a language.
    """
    known = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & in_training_part(F.col("doc_id")))
    picked = known.groupBy("doc_id").agg(F.min("lang").alias("label")).withColumn(
        "mixed", F.xxhash64("doc_id")).withColumn("part", F.pmod("mixed", F.lit(256)))
    for group in (["label", "part"], ["label"]):  # first in parts, as one language may hold most documents
        order = Window.partitionBy(*group).orderBy("mixed", "doc_id")
        picked = picked.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= sample_documents)
    picked = picked.orderBy("turn", "label").limit(sample_documents).select("doc_id", "label")
    fitted = fit_on_sample(documents, picked, lambda text: ngram_profile(text, LETTERS),
                           lambda labels, x: LanguageModel(labels, x, family_of))
    if fitted:
        model = documents.sparkSession.sparkContext.broadcast(fitted)
        found = add_predictions(documents, lambda texts: model.value.predict(texts), "lang_pred string, score double")
    else:
        found = documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return found.select("doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")
