"""Toxicity scores by weak supervision.

Many weak voters each say whether a text looks toxic: one for each word or word beginning
that is far more frequent in toxic texts, and a few for patterns of shouting and abuse.
A generative label model estimates how often each voter fires in toxic and in clean texts
and which voters repeat each other; repeated evidence counts less. Its posterior labels
then train a linear classifier over the same signs, which scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.tables import text_session
from fleetscope.llm.training import labelled_sample, sigmoid

SAMPLE_PER_CLASS = 6000
#: How much better, in nats, "more frequent in toxic texts" must explain a sign's counts
#: than chance for it to vote. Chance alone takes a sign that far in fewer than 1 of 10,000 cases.
EVIDENCE = 8
BEGINNINGS = (3, 4, 5, 6)
REMEMBERED_WORDS = 400_000

WORD = re.compile(r"[^\W\d_]+")
PATTERNS = (
    re.compile(r"\b(?:shut up|go away|hate you|kill yourself|nobody likes you)\b", re.I),
    re.compile(r"[A-Z]{4,}[^\w\n]+[A-Z]{4,}[^\w\n]*!"),
    re.compile(r"[!?]{3,}"),
)


def signs_of(word: str) -> list[str]:
    """The word itself and its beginnings, which end in a star."""
    return [word, *(word[:size] + "*" for size in BEGINNINGS if len(word) > size)]


class Voters:
    """Finds which voters fire in a text."""

    def __init__(self, lexicon: list[str]) -> None:
        self.number = {sign: at for at, sign in enumerate(lexicon)}
        self.count = len(lexicon) + len(PATTERNS)
        self.known: dict[str, tuple[int, ...]] = {}

    def _votes(self, word: str) -> tuple[int, ...]:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        found = self.known[word] = tuple(self.number[s] for s in signs_of(word) if s in self.number)
        return found

    def fired(self, text: str | None) -> list[int]:
        if not text:
            return []
        known, found = self.known, set()
        for word in set(WORD.findall(text.lower())):
            votes = known.get(word)
            found.update(self._votes(word) if votes is None else votes)
        first = len(self.number)
        return sorted(found) + [first + k for k, p in enumerate(PATTERNS) if p.search(text)]


def _sign_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"], strict=True):
            counts[int(label > 0)].update({s for w in set(WORD.findall((text or "").lower())) for s in signs_of(w)})
        toxic = list(counts[1])
        clean = [s for s in counts[0] if s not in counts[1]]
        yield pd.DataFrame({"sign": toxic + clean, "toxic": [counts[1][s] for s in toxic] + [0] * len(clean), "clean": [counts[0][s] for s in toxic + clean]})


def mined_lexicon(sample: DataFrame, toxic: int, clean: int) -> list[str]:
    """All signs that are clearly more frequent in toxic texts, by a likelihood-ratio test."""
    counts = sample.mapInPandas(_sign_counts, "sign string, toxic long, clean long").groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.log((F.col("toxic") + 0.1) / (toxic + 0.2)) - F.log((F.col("clean") + 0.1) / (clean + 0.2))
    share, all_in = toxic / max(1, toxic + clean), F.col("toxic") + F.col("clean")
    part = lambda count, expected: F.when(count > 0, count * F.log(count / (all_in * expected))).otherwise(0)
    evidence = part(F.col("toxic"), share or 1) + part(F.col("clean"), 1 - share or 1)
    chosen = counts.where((ratio > 2) & (evidence >= EVIDENCE)).orderBy("sign")
    return [r["sign"] for r in chosen.select("sign").collect()]


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Chances that rows are toxic by a generative model of the voters.

    The given labels are one more voter, and so is the sign that no other voter fires; a
    silent voter says nothing else. Each round estimates how often every voter fires in
    either class, and from what that leaves over the correlation between voters. A voter's
    evidence is divided by the sum of its correlations, so a group of voters that always
    fire together counts about once.
    """
    votes = np.hstack([votes, votes.sum(1, keepdims=True) == 0]).astype(np.float32)
    given = (np.where(labels > 0, 1, -1) * np.log(0.97 / 0.03)).astype(np.float32)
    chance = sigmoid(given)
    for _ in range(rounds):
        prior = np.clip(chance.mean(), 1e-3, 1 - 1e-3)
        in_toxic = (chance @ votes + 0.1) / (chance.sum() + 0.2)
        in_clean = ((1 - chance) @ votes + 0.1) / ((1 - chance).sum() + 0.2)
        left = votes - chance[:, None] * in_toxic - (1 - chance[:, None]) * in_clean
        spread = np.sqrt((left**2).mean(0)) + 1e-6
        left /= spread
        share = np.ones(votes.shape[1])
        for first in range(0, len(share), 512):  # never all pairs at once
            together = np.abs(left.T @ left[:, first : first + 512] / len(left))
            share[first : first + 512] = 1 / np.maximum(1, np.where(together > 0.2, together, 0).sum(0))
        chance = sigmoid(np.log(prior / (1 - prior)) + given + votes @ (share * np.log(in_toxic / in_clean)).astype(np.float32))
    return chance


@dataclass
class LinearClassifier:
    weights: np.ndarray
    bias: float

    def score(self, fired: list[int]) -> float:
        return float(sigmoid(self.bias + self.weights[fired].sum()))


def trained_classifier(votes: np.ndarray, target: np.ndarray, weight: np.ndarray, steps: int = 400) -> LinearClassifier:
    """Logistic regression on posterior labels; signs only ever speak for toxicity."""
    rows = np.hstack([votes, np.ones((len(votes), 1), votes.dtype)])
    penalty = np.append(np.full(votes.shape[1], 2e-4), 0)
    weight = weight / weight.sum()
    pace = 1 / (0.25 * (weight * (rows**2).sum(1)).sum() + 2e-4)
    at = ahead = np.append(np.zeros(votes.shape[1]), -2.0)
    for step in range(steps):
        error = weight * (sigmoid(rows @ ahead.astype(rows.dtype)) - target)
        slope = rows.T @ error.astype(rows.dtype) + penalty * ahead
        before, at = at, ahead - pace * slope
        at[:-1] = np.maximum(at[:-1], 0)
        ahead = at + step / (step + 3) * (at - before)
    return LinearClassifier(at[:-1], float(at[-1]))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[Voters, LinearClassifier]:
    """Voters and classifier from a bounded sample of labelled documents."""
    sample = labelled_sample(docs, labels, SAMPLE_PER_CLASS)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    voters = Voters(mined_lexicon(sample, toxic, clean))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "fired": [voters.fired(t) for t in batch["text"]]})

    found = sample.mapInPandas(vote, "label int, fired array<int>").toPandas()
    if not toxic or not clean:
        return voters, LinearClassifier(np.zeros(voters.count), 4.0 if toxic else -4.0)
    votes = np.zeros((len(found), voters.count), np.float32)
    for row, fired in zip(votes, found["fired"], strict=True):
        row[np.asarray(fired, int)] = 1
    truth = found["label"].to_numpy(float)
    target = posterior_labels(votes, truth)
    all_sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    weight = np.where(truth > 0, all_sizes[1] / toxic, all_sizes[0] / clean)
    return voters, trained_classifier(votes, target, weight)


def toxicity_scores(docs: DataFrame, labels: DataFrame, column: str = "toxicity_score") -> DataFrame:
    """`docs` with a score in `column`, from 0 to 1; higher: label 1 is likelier.

    `docs` has doc_id and text; `labels` has doc_id and label (0 or 1) of rows to learn
    from, of which at most `SAMPLE_PER_CLASS` of each class are used. Null and empty texts
    get the score of a text in which no voter fires. Other columns of `docs` are kept;
    one named `column` is replaced.
    """
    text_session(docs.sparkSession)
    voters, classifier = toxicity_model(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([classifier.score(voters.fired(t)) for t in texts], texts.index, float)

    return docs.withColumn(column, score("text"))
