"""Language identification in two steps: the family first, then the language in it.

Texts become hashed counts of letter pairs and triples. Linear support vector machines,
one for each family against the rest, choose the family; within it, one machine for
every pair of languages votes, so that close relatives are told apart by what
separates them and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.tables import text_session
from fleetscope.llm.training import labelled_sample, sigmoid

#: Language codes by family; a language of no listed family is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tr tt uz",
    "Indo-Aryan": "bn gu hi mr ne pa ur",
}
FEATURES = 4096
SAMPLE_PER_LANGUAGE = 700
UNKNOWN = "und"

_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])


def letter_counts(text: str | None) -> np.ndarray | None:
    """Hashed letter pairs and triples of a text as a unit vector; None without letters.
    Any run of other characters counts as one blank."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _LETTER[np.minimum(points, 0xFFFF)]
    high = points > 0xFFFF
    if high.any():
        distinct, place = np.unique(points[high], return_inverse=True)
        letter[high] = np.array([chr(c).isalpha() for c in distinct])[place]
    if not letter.any():
        return None
    points = np.where(letter, points, 32)
    points = np.concatenate([[32], points[letter | np.append(True, letter[:-1])], [32]]).astype(np.uint32)
    pairs = points[:-1] * np.uint32(0x9E3779B1) + points[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA77) + points[2:]
    mix = lambda x: (x * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    counts = np.sqrt(np.bincount(mix(pairs), minlength=FEATURES) + np.bincount(mix(triples), minlength=FEATURES))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def support_vector_machine(rows: np.ndarray, signs: np.ndarray, cost: float = 30.0, steps: int = 200) -> np.ndarray:
    """Weights (the last is the bias) of a linear machine with squared hinge loss.

    Both classes weigh the same. Minimized by accelerated gradient steps.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    signs = signs.astype(np.float32)
    weight = (np.where(signs > 0, 1 / (signs > 0).sum(), 1 / (signs < 0).sum()) * cost).astype(np.float32)
    pace = np.float32(1 / (1 + 2 * (weight * np.einsum("ij,ij->i", rows, rows)).sum()))
    at = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - signs * (rows @ ahead))
        before, at = at, ahead - pace * (ahead - 2 * rows.T @ (weight * signs * slack))
        ahead = at + np.float32(step / (step + 3)) * (at - before)
    return at


@dataclass
class LanguageModel:
    families: dict[str, np.ndarray | None] = field(default_factory=dict)
    languages: dict[str, list[str]] = field(default_factory=dict)
    between: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        row = letter_counts(text)
        if row is None or not self.families:
            return UNKNOWN, 0.0
        row = np.append(row, 1)
        margins = {name: 0.0 if w is None else float(row @ w) for name, w in self.families.items()}
        family = max(margins, key=margins.get)
        sure = 1.0 if len(margins) == 1 else float(sigmoid(3 * margins[family]))
        support = dict.fromkeys(self.languages[family], 0.0)
        least = dict.fromkeys(support, 1.0)
        for one, other in combinations(self.languages[family], 2):
            chance = float(sigmoid(3 * (row @ self.between[one, other])))
            for name, share in ((one, chance), (other, 1 - chance)):
                support[name] += (share > 0.5) + share / 1000  # votes first, then margins
                least[name] = min(least[name], share)
        best = max(support, key=support.get)
        return best, sure * least[best]


def trained_model(rows: np.ndarray, languages: np.ndarray) -> LanguageModel:
    known = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
    names = np.array([known.get(x, x) for x in languages])
    model = LanguageModel()
    for family in sorted(set(names)):
        own = np.where(names == family, 1.0, -1.0)
        model.families[family] = None if (own > 0).all() else support_vector_machine(rows, own)
        model.languages[family] = sorted(set(languages[names == family]))
        for one, other in combinations(model.languages[family], 2):
            chosen = (languages == one) | (languages == other)
            model.between[one, other] = support_vector_machine(rows[chosen], np.where(languages[chosen] == one, 1.0, -1.0))
    return model


def language_model(docs: DataFrame, known: DataFrame) -> LanguageModel:
    """A model fitted on at most `SAMPLE_PER_LANGUAGE` documents of each language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [letter_counts(t) for t in batch["text"]]
            has = [r is not None for r in rows]
            yield pd.DataFrame({"label": batch["label"][has], "row": [r.astype(np.float16).tobytes() for r in rows if r is not None]})

    sample = labelled_sample(docs, known, SAMPLE_PER_LANGUAGE).mapInPandas(count, "label string, row binary").toPandas()
    if not len(sample):
        return LanguageModel()
    rows = np.stack([np.frombuffer(r, np.float16) for r in sample["row"]]).astype(np.float32)
    return trained_model(rows, sample["label"].to_numpy(str))


def predicted_languages(docs: DataFrame, known: DataFrame) -> DataFrame:
    """`docs` with lang_pred and score (0 to 1), which replace columns of these names.

    `docs` has doc_id and text; `known` has doc_id and label, the languages of documents
    to learn from. Texts that are null or have no letter get `und` and 0, as does every
    text if there is nothing to learn from.
    """
    text_session(docs.sparkSession)
    model = language_model(docs, known)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("__found", predict("text"))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")
