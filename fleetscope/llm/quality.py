"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a sparse random index vector, drawn from its hash; the
sum of the index vectors of a word's neighbours, over every document of the corpus, is its
word vector. Words too rare for the shared table get theirs from the text at hand, which
holds most or all of their neighbours. The same is done for word endings (the last three
bytes), which keep case, punctuation and inflection. A document is the mean of its words'
vectors and of its endings' vectors, beside its length and the share of distinct words. A two-layer network turns that into a score, and a temperature fitted on
rows kept apart makes the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.shingles import mixed, word_hashes
from fleetscope.llm.tables import stored, text_session
from fleetscope.llm.training import labelled_sample, sigmoid

TYPES = 8192
SIZE = 48
#: Most words in the shared table, the most widespread ones.
WORDS = 1 << 16
#: Types whose sums travel together.
BLOCK = 256
SAMPLE_PER_CLASS = 6000
HIDDEN = 32


def word_types(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The ending's type and the hash of each word, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts, words = word_hashes(data)
    if not len(starts):
        return np.zeros(0, np.int64), words
    padded = np.concatenate([np.zeros(2, np.uint64), data.astype(np.uint64)])
    blank = np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13)))
    ends = np.append(blank, len(data))[np.searchsorted(blank, starts)]
    size = np.minimum(ends - starts, 3)
    last = padded[ends + 1] + (padded[ends] << np.uint64(8)) * (size > 1) + (padded[ends - 1] << np.uint64(16)) * (size > 2)
    return (mixed(last + np.uint64(1)) % np.uint64(TYPES)).astype(np.int64), words


def index_places(draw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, the places of +1 and of -1 in its index vector."""
    plus = draw % np.uint64(SIZE)
    return plus.astype(np.int64), ((plus + np.uint64(1) + (draw >> np.uint64(32)) % np.uint64(SIZE - 1)) % np.uint64(SIZE)).astype(np.int64)


def add_neighbours(total: np.ndarray, rows: np.ndarray, draw: np.ndarray) -> None:
    """Add to the vector in each word's row the index vectors of the words beside it; words
    with a negative row have none."""
    plus, minus = index_places(draw)
    for own, beside in ((slice(1, None), slice(None, -1)), (slice(None, -1), slice(1, None))):
        has = rows[own] >= 0
        at = rows[own][has] * SIZE
        np.add.at(total, at + plus[beside][has], 1)
        np.subtract.at(total, at + minus[beside][has], 1)


def table_rows(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted `table`, or -1."""
    if not len(table):
        return np.full(len(words), -1)
    place = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return np.where(table[place] == words, place, -1)


def _spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [np.unique(word_types(text)[1]) for text in batch["text"]]
        words, docs = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        yield pd.DataFrame({"word": words.view(np.int64), "docs": docs})


def widespread_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the words in most documents: at most `WORDS`, each in two or more."""
    counts = docs.select("text").mapInPandas(_spread, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    counts = stored(counts.where("docs > 1").withColumn("level", F.floor(F.log2("docs") * 16)), "word-counts")
    held, least = 0, None
    for row in sorted(counts.groupBy("level").count().collect(), reverse=True):
        held += row["count"]
        if held > WORDS:
            break
        least = row["level"]
    chosen = [] if least is None else counts.where(F.col("level") >= least).select("word").toPandas()["word"]
    return np.sort(np.array(chosen, np.int64).view(np.uint64))


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch["block"], batch["sums"], strict=True):
            total[block] = total.get(block, 0) + np.frombuffer(sums, "<i8")
    yield pd.DataFrame({"block": list(total), "sums": [s.tobytes() for s in total.values()]})


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


@dataclass
class WordVectors:
    """Vectors of all endings, and of the words in the sorted `table` after them."""

    table: np.ndarray
    vectors: np.ndarray

    def pooled(self, text: str | None) -> np.ndarray:
        types, words = word_types(text)
        if not len(types):
            return np.zeros(2 * SIZE + 2, np.float32)
        endings = np.bincount(types, minlength=TYPES).astype(np.float32) @ self.vectors[:TYPES]
        rows = table_rows(words, self.table)
        whole = self.vectors[TYPES + rows[rows >= 0]].sum(0)
        distinct = len(np.unique(words))
        if (rows < 0).any():
            _, place, times = np.unique(words[rows < 0], return_inverse=True, return_counts=True)
            own, rare = np.zeros(len(times) * SIZE), np.full(len(words), -1)
            rare[rows < 0] = place
            add_neighbours(own, rare, words)
            whole = whole + times @ unit(own.reshape(-1, SIZE))
        return np.concatenate([endings / len(types), whole / len(types), [np.log1p(len(types)) / 10, distinct / len(types)]]).astype(np.float32)


def word_vectors(docs: DataFrame) -> WordVectors:
    """The vectors of endings and words, from every document of `docs`.

    Tasks send sums of bounded size, however many documents they read.
    """
    table = widespread_words(docs)
    blocks = -(-(TYPES + len(table)) // BLOCK)

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw = mixed(np.arange(1, TYPES + 1, dtype=np.uint64))
        total = np.zeros(blocks * BLOCK * SIZE, np.int64)
        for batch in batches:
            for text in batch["text"]:
                types, words = word_types(text)
                add_neighbours(total, types, draw[types])
                rows = table_rows(words, table)
                add_neighbours(total, np.where(rows < 0, -1, TYPES + rows), words)
        sums = total.reshape(-1, BLOCK * SIZE)
        for block in np.flatnonzero(sums.any(1)):
            yield pd.DataFrame({"block": [block], "sums": [sums[block].astype("<i8").tobytes()]})

    parts = docs.select("text").mapInPandas(neighbours, "block int, sums binary")
    sums = parts.repartition(TYPES // BLOCK, "block").mapInPandas(_summed, "block int, sums binary")
    out = np.zeros((blocks, BLOCK * SIZE), np.float32)
    for row in sums.collect():
        out[row["block"]] = np.frombuffer(row["sums"], "<i8")
    return WordVectors(table, unit(out.reshape(-1, SIZE)))


@dataclass
class Network:
    """Two dense layers over standardized inputs, and the temperature of their output."""

    centre: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        hidden = np.tanh((rows - self.centre) / self.spread @ self.first + self.first_bias)
        return hidden @ self.second + self.second_bias

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(rows) / self.temperature)


def trained_network(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 1500) -> Network:
    """Fit by Adam on four fifths of the rows; the rest sets the temperature."""
    draw = np.random.default_rng(7)
    order = draw.permutation(len(rows))
    apart, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    width = rows.shape[1]
    net = Network(rows.mean(0), rows.std(0) + 1e-3, draw.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, HIDDEN), 0.0)
    values = [net.first, net.first_bias, net.second, np.zeros(1)]
    first_moment, second_moment = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        batch = draw.choice(used, min(len(used), 256))
        inputs = (rows[batch] - net.centre) / net.spread
        hidden = np.tanh(inputs @ values[0] + values[1])
        error = (sigmoid(hidden @ values[2] + values[3][0]) - labels[batch]) * weights[batch] / len(batch)
        back = error[:, None] * values[2] * (1 - hidden**2)
        slopes = [inputs.T @ back + 1e-4 * values[0], back.sum(0), hidden.T @ error + 1e-4 * values[2], np.array([error.sum()])]
        for k, slope in enumerate(slopes):
            first_moment[k] = 0.9 * first_moment[k] + 0.1 * slope
            second_moment[k] = 0.999 * second_moment[k] + 0.001 * slope**2
            values[k] -= 0.01 * (first_moment[k] / (1 - 0.9**step)) / (np.sqrt(second_moment[k] / (1 - 0.999**step)) + 1e-8)
    net.first, net.first_bias, net.second, net.second_bias = values[0], values[1], values[2], float(values[3][0])
    if len(apart):
        logits, truth = net.logits(rows[apart]), labels[apart]
        loss = lambda t: -(weights[apart] * np.log(np.where(truth == 1, sigmoid(logits / t), sigmoid(-logits / t)))).sum()
        net.temperature = min(np.geomspace(0.5, 8, 40), key=loss)
    return net


def quality_model(docs: DataFrame, labels: DataFrame) -> tuple[WordVectors, Network | None]:
    """Word vectors of all of `docs`, and a network fitted on a sample of `labels`."""
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "row": [vectors.pooled(t) for t in batch["text"]]})

    sample = labelled_sample(docs, labels, SAMPLE_PER_CLASS)
    found = sample.mapInPandas(pool, "label int, row array<float>").toPandas()
    if not len(found):
        return vectors, None
    truth = found["label"].to_numpy(float)
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    weights = found["label"].map(lambda x: counts[x] / (found["label"] == x).sum()).to_numpy(float)
    return vectors, trained_network(np.stack(found["row"].to_numpy()), truth, weights / weights.mean())


def quality_scores(docs: DataFrame, labels: DataFrame, column: str = "quality_score") -> DataFrame:
    """`docs` with a score in `column`, from 0 to 1; higher: label 1 is likelier.

    `docs` has doc_id and text; `labels` has doc_id and label (0 or 1) of rows to learn
    from, of which at most `SAMPLE_PER_CLASS` of each class are used. Null and empty
    texts get the score of a text without words. Without labels every score is 0.5.
    Columns that `docs` has besides are kept; one named `column` is replaced.
    """
    text_session(docs.sparkSession)
    vectors, network = quality_model(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if network is None or not len(texts):
            return pd.Series(0.5, texts.index)
        return pd.Series(network.probabilities(np.stack([vectors.pooled(t) for t in texts])), texts.index)

    return docs.withColumn(column, score("text"))
