"""Language identification by the nearest of several centroids per language.

A text becomes a vector: counts of its letter n-grams of length one to three, weighted by how
few texts of the sample have them, and normalised. Each language has several
centroids, found by clustering its sample texts, because a language looks different
in headings, prose and lists. The language of the closest centroid by cosine is the
prediction. A text is rejected if it is farther from every centroid than nearly all sample
texts of similar length were from centroids learned without them: short texts have few
n-grams and are far from everything, so one limit for all lengths would fit none.

Null texts and texts without a letter get ``und`` and score 0, and are rejected.
With no labelled text at all, every text does. Texts count whole, however long. Rows
are judged one by one, so repeated rows and extra columns have no influence; equal
distances go to the language that comes first in the alphabet.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.common import sample_of_each

UNKNOWN = "und"
SLOTS = 1 << 12          # places of the hashed n-gram vector
SLICE = 1 << 20          # characters looked at together, to bound memory
NEAREST_CODES = 1 << 16  # code points with a table entry; the letters above count as one
SIMILAR = 200            # sample texts, at least, that set the limit for a length


@functools.cache
def letter_codes() -> np.ndarray:
    """For each code point below 65,536: the lower-case letter, or 0 where there is none."""
    codes = np.zeros(NEAREST_CODES, np.uint32)
    for k in range(NEAREST_CODES):
        if chr(k).isalpha():
            codes[k] = ord(chr(k).lower()[0])
    return codes


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of a text's n-grams of one to three characters, words set apart
    by a space; None if the text has no letter."""
    total, any_letter = np.zeros(SLOTS), False
    for start in range(0, len(text or ""), SLICE):
        code = np.frombuffer(text[start:start + SLICE + 2].encode("utf-32-le", "replace"), np.uint32)
        far = code >= NEAREST_CODES
        letters = letter_codes()[np.where(far, 0, code)]
        if far.any():
            high = [c for c in np.unique(code[far]) if chr(c).isalpha()]
            letters[np.isin(code, high)] = NEAREST_CODES
        keep = letters > 0
        keep[1:] |= keep[:-1].copy()          # one space behind each word
        any_letter = any_letter or bool(letters.any())
        a = np.concatenate([np.zeros(1, np.uint32), letters[keep], np.zeros(1, np.uint32)])
        two = a[:-1] * np.uint32(2654435761) + a[1:]
        three = two[:-1] * np.uint32(2246822519) + a[2:] * np.uint32(3266489917)
        for h in (a[1:-1] * np.uint32(668265263), two * np.uint32(374761393), three * np.uint32(2654435761)):
            total += np.bincount(h >> np.uint32(20), minlength=SLOTS)
    return total if any_letter else None


@dataclass
class Limits:
    """The least cosine of an accepted text: by the logarithm of its length, times a share
    for its language, which is below 1 where the sample shows a language only loosely."""

    lengths: np.ndarray
    scores: np.ndarray
    shares: dict[str, float]

    def least(self, length: np.ndarray | float, language: str | None = None) -> np.ndarray | float:
        """Below the shortest sample text the limit falls with the square root of the length."""
        short = np.exp2(np.minimum(0, length - self.lengths[0]) / 2)
        return np.interp(length, self.lengths, self.scores) * short * self.shares.get(language, 1.0)


@dataclass
class Centroids:
    """Weights of the n-grams, centroids as rows, the language of each row, and its limits."""

    weights: np.ndarray
    rows: np.ndarray
    languages: list[str]
    limits: Limits

    def vector(self, counts: np.ndarray) -> np.ndarray:
        v = np.log1p(counts) * self.weights
        return v / max(float(np.linalg.norm(v)), 1e-12)

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine with its closest centroid, and whether that is too far."""
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0, True
        scores = self.rows @ self.vector(counts)
        k = int(scores.argmax())
        score = float(min(1.0, max(0.0, scores[k])))
        return self.languages[k], score, bool(score < self.limits.least(np.log2(counts.sum()), self.languages[k]))


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors: each start is the vector that is
    farthest from the starts before it, then spherical k-means."""
    starts = [vectors.mean(axis=0)]
    for _ in range(k - 1):
        starts.append(vectors[(vectors @ np.array(starts).T).max(axis=1).argmin()])
    centroids = np.array(starts)
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.array([vectors[nearest == j].mean(axis=0) for j in range(len(centroids)) if (nearest == j).any()])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def clusters(vectors: np.ndarray, languages: np.ndarray, k: int) -> dict[str, np.ndarray]:
    return {lang: cluster(vectors[languages == lang], k) for lang in sorted(set(languages))}


def learn_limits(vectors: np.ndarray, lengths: np.ndarray, languages: np.ndarray, k: int,
                 rejected_below: float) -> Limits:
    """Limits from the cosines that each half of the texts has with centroids of the other half."""
    scores, half = np.zeros(len(vectors)), np.arange(len(vectors)) % 2
    for h in set(half) if len(vectors) > 1 else ():
        other = np.concatenate([*clusters(vectors[half != h], languages[half != h], k).values()])
        scores[half == h] = (vectors[half == h] @ other.T).max(axis=1)
    steps = np.arange(lengths.min(), lengths.max() + 1)
    least = []
    for step in steps:
        away = np.abs(lengths - step)
        similar = np.argsort(away, kind="stable")[:max(SIMILAR, int((away <= 0.5).sum()))]
        least.append(rejected_below * np.quantile(scores[similar], 0.01, method="lower"))
    limits = Limits(steps, np.array(least), {})
    reached = rejected_below * scores / np.maximum(limits.least(lengths), 1e-12)
    limits.shares = {lang: min(1.0, float(np.quantile(reached[languages == lang], 0.01, method="lower")))
                     for lang in set(languages)}
    return limits


def learn_centroids(labelled: DataFrame, per_language: int = 4, most_documents: int = 6000,
                    rejected_below: float = 0.8) -> Centroids:
    """Centroids from rows of (doc_id, text, lang).

    Fits on a sample of about ``most_documents`` rows, drawn for each language, so that rare
    ones are learned too. Texts are rejected whose score is below
    ``rejected_below`` times what 99 of 100 sample texts of similar length reached.
    """
    sample = sample_of_each(labelled.filter("text is not null and lang is not null"), "lang", "doc_id", most_documents)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        counts = [ngram_counts(t) for t in texts]
        return pd.Series([None if c is None else np.minimum(c, 65_000).astype(np.uint16).tobytes() for c in counts],
                         dtype=object)

    # Filtered here: Spark would move a filter on the counts before the sampling, and count every text.
    rows = [r for r in sample.select("doc_id", "lang", packed("text").alias("counts")).orderBy("lang", "doc_id").collect()
            if r["counts"] is not None]
    if not rows:
        return Centroids(np.ones(SLOTS), np.zeros((0, SLOTS)), [], Limits(np.zeros(1), np.zeros(1), {}))
    counts = np.stack([np.frombuffer(r["counts"], np.uint16) for r in rows]).astype(np.float32)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    lengths = np.log2(counts.sum(axis=1))
    np.log1p(counts, out=counts)
    counts *= weights
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)
    languages = np.array([r["lang"] for r in rows])
    found = clusters(counts, languages, per_language)
    limits = learn_limits(counts, lengths, languages, per_language, rejected_below)
    return Centroids(weights, np.concatenate([*found.values()]), [lang for lang, c in found.items() for _ in c], limits)


def language(text: Column, centroids: Centroids) -> Column:
    """Struct of lang_pred, score and rejected for a text column."""
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([centroids.nearest(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    return judged(text)
