"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled documents: words, and beginnings of words for
languages that bend and join them, that are far more common in toxic documents than
in clean ones. Texts are folded before matching, so that look-alike letters and
digits in place of letters don't hide a word, and one Aho-Corasick automaton finds
all entries in one pass. A match inside an exception phrase, a pair of words in
which the entry is harmless, doesn't count. The summed weights are set against the
length of the text and turned into a score between 0 and 1.

Null and empty texts score as texts without a match. Rows are scored one by one, so
repeated rows score the same, and extra columns have no influence. Without toxic
examples the lexicon is empty and every score is the same low value.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.common import bounded_sample, cut_lineage

# Look-alikes of Latin letters: Greek, Cyrillic and digits, each beside the letter it stands for.
LOOK_ALIKES = {
    "a": "αаａ@4", "b": "βьｂ", "c": "сϲｃ", "e": "еεｅ3", "h": "һｈ", "i": "іιｉ1", "k": "κкｋ",
    "m": "мｍ", "n": "ηｎ", "o": "οоｏ0", "p": "ρрｐ", "s": "ѕｓ5", "t": "τтｔ7", "u": "υｕ",
    "w": "ωｗ", "x": "хχｘ", "y": "уγｙ",
}
SHORTEST, LONGEST = 4, 7   # letters in a word beginning that can be an entry
WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """Lower case, with look-alikes and digits replaced by the letters they stand for."""
    text = text.lower()
    for letter, others in LOOK_ALIKES.items():
        for other in others:
            text = text.replace(other, letter)
    return text


def terms(text: str) -> tuple[set[str], set[str]]:
    """Entries that a text could match (words end in a space) and its pairs of words."""
    found = WORD.findall(fold(text))
    distinct = set(found)
    entries = {w + " " for w in distinct if len(w) > 2}
    entries |= {w[:n] for w in distinct for n in range(SHORTEST, min(LONGEST, len(w) - 1) + 1)}
    return entries, {f"{a} {b}" for a, b in zip(found, found[1:])}


@dataclass
class Lexicon:
    """Weights of entries, exception phrases, and the line that turns density into a score."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = -3.0

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            plain = entry.rstrip(" ")
            whole = found.get(plain, (plain, 0.0, 0.0))
            found.add_word(plain, (plain, *((weight, whole[2]) if entry != plain else (whole[1], weight))))
        for phrase in self.exceptions:
            if phrase not in found:
                found.add_word(phrase, (phrase, 0.0, 0.0))
        if len(found):
            found.make_automaton()
        return found

    def matched(self, text: str) -> float:
        """Summed weights of the words that match, the best entry of each word."""
        if not len(self.automaton):
            return 0.0
        text = " ".join(WORD.findall(fold(text)))      # a phrase may go on behind a line break or a comma
        best: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (entry, whole, beginning) in self.automaton.iter(text):
            start = end + 1 - len(entry)
            if start and text[start - 1].isalnum():
                continue
            ends = end + 1 == len(text) or not text[end + 1].isalnum()
            if entry in self.exceptions and ends:
                harmless.append((start, end))
            weight = max(whole, beginning) if ends else beginning
            if weight:
                best[start] = max(weight, best.get(start, 0.0))
        for start, end in harmless:
            for at in [k for k in best if start <= k <= end]:
                del best[at]
        return sum(best.values())

    def density(self, text: str | None) -> float:
        """Matched weight set against the square root of the length: a long text needs
        more matches than a short one, but not in proportion."""
        text = text or ""
        return math.log1p(10 * self.matched(text) / math.sqrt(len(text) + 200)) if text else 0.0

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * self.density(text) + self.offset))))


def _term_counts(sample: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """In how many toxic and clean documents each entry stands; with ``wanted``, each
    pair of words that holds one of these words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                entries, pairs = terms(text or "")
                seen[int(toxic)].update(entries if wanted is None else
                                        [p for p in pairs if not wanted.isdisjoint(p.split(" "))])
            if len(seen[0]) + len(seen[1]) > 500_000:
                yield from rows(seen)
                seen = (Counter(), Counter())
        yield from rows(seen)

    def rows(seen: tuple[Counter, Counter]) -> Iterator[pd.DataFrame]:
        for toxic in (0, 1):
            if seen[toxic]:
                yield pd.DataFrame({"term": pd.Series([*seen[toxic]], dtype=object),
                                    "n": [*seen[toxic].values()], "toxic": toxic})

    counted = sample.select("text", "toxic").mapInPandas(count, "term string, n long, toxic int")
    return counted.groupBy("term").agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
                                       F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"))


def learn_lexicon(labelled: DataFrame, most_documents: int = 20_000, least_evidence: float = 14.0,
                  least_odds: float = 8.0) -> Lexicon:
    """A lexicon from rows of (doc_id, text, toxic 0 or 1).

    Fits on a sample of about ``most_documents`` rows, copies of a text counted once.
    Entries are ``least_odds`` times likelier in toxic documents, in so many of them
    that chance would do this once in exp(``least_evidence``) tries. The sample
    bounds how many there can be.
    """
    sample = bounded_sample(labelled.filter("text is not null and toxic is not null"), "doc_id", most_documents)
    sample = cut_lineage(sample.select("text", "toxic").dropDuplicates(["text"]))
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon()
    odds = ((F.col("toxic") + 0.1) / n_toxic) / ((F.col("clean") + 0.1) / n_clean)
    share = n_toxic / (n_toxic + n_clean)
    evidence = F.col("toxic") * F.log(F.col("toxic") / (F.col("toxic") + F.col("clean")) / share)
    entries = (_term_counts(sample).filter("toxic > 0").withColumns({"odds": odds, "evidence": evidence})
               .filter((F.col("odds") >= least_odds) & (F.col("evidence") >= least_evidence)).collect())
    lexicon = Lexicon(weights={r["term"]: math.log(r["odds"]) for r in entries})
    # Words of the lexicon that clean documents use too: the pairs in which they do are exceptions.
    shared = frozenset(r["term"].strip() for r in entries if r["term"].endswith(" ") and r["clean"] > 0)
    if shared:
        harmless = (_term_counts(sample, shared).filter((F.col("clean") >= 3) & (F.col("toxic") == 0)).collect())
        lexicon.exceptions = frozenset(r["term"] for r in harmless)

    density = F.pandas_udf(lambda texts: texts.map(lexicon.density), "double")
    rows = sample.select(density("text").alias("x"), "toxic").toPandas()
    lexicon.slope, lexicon.offset = fit_line(rows["x"].to_numpy(float), rows["toxic"].to_numpy(float))
    return lexicon


def fit_line(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression on one variable by Newton's method, slightly regularised."""
    rows, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        pull = np.diag([0.1, 0.001])
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + pull, rows.T @ (p - y) + pull @ w)
    return float(w[0]), float(w[1])


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The score of a text column."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([lexicon.score(t) for t in texts], dtype=float)

    return score(text)
