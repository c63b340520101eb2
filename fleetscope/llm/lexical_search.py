"""Ranked search of whole documents for many items by an Aho-Corasick scan.

The terms of all items form one automaton, each guarded by a blank on both sides, and so
does every text once all that is no term character has become a blank. One pass of the
automaton over a text finds how often each of the terms occurs in it, so documents need no
index. A first scan gathers what term weights depend on; a second one scores each document
for every item whose terms it holds and keeps the best.

The automaton is sent to every task. Items are therefore dealt out into blocks whose terms
are of bounded number, and each block is searched by scans of its own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fleetscope.llm.tables import stored, text_session

#: Distinct terms (counted once for each item that has them) of a block of items, on average.
TERMS_PER_BLOCK = 500_000
ITEMS_PER_BLOCK = 4096
#: Documents scored together.
DOCS_PER_STEP = 256

#: Digits, letters and all that is not ASCII form terms; only A to Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLAIN = bytes(b + 32 if chr(b) in UPPER else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: Column) -> Column:
    """Distinct terms of a text: array<string>."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TERM), F.lit(0)))


def guarded(text: str) -> tuple[str, int]:
    """A text's terms with a blank before and after each, and how many there are.

    Each byte of the text is one character.
    """
    plain = text.encode("utf-8", "surrogatepass").translate(_PLAIN)
    return f" {plain.decode('latin-1')} ", len(plain.split())


def automaton(words: list[str]) -> ahocorasick.Automaton:
    """Finds every guarded word and gives its place in `words`."""
    found = ahocorasick.Automaton()
    for place, word in enumerate(words):
        found.add_word(guarded(word)[0], place)
    found.make_automaton()
    return found


def _counted(words: list[str]):
    """How many documents and terms there are, and how many documents hold each word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scan, holding, documents, total = automaton(words), Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                plain, own = guarded(text)
                documents += own > 0
                total += own
                holding.update(set(map(itemgetter(1), scan.iter(plain))))
        yield pd.DataFrame({"place": [-2, -1, *holding], "n": [documents, total, *holding.values()]})

    return count


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores above 0, of equal ones those with the smallest ids."""
    places = np.flatnonzero(scores)
    if len(places) > k:
        least = np.partition(scores[places], len(places) - k)[len(places) - k]
        places = places[scores[places] >= least]
        places = places[np.lexsort((ids[places], -scores[places]))[:k]]
    return places


def _scored(words: list[str], items_of: list[np.ndarray], items: int, weights: np.ndarray, documents: int, total: int, k: int):
    """The k best documents of a task for each item, by the item's place."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scan = automaton(words)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * items
        for batch in batches:
            for first in range(0, len(batch), DOCS_PER_STEP):
                step = batch.iloc[first : first + DOCS_PER_STEP]
                ids, scores = step["doc_id"].to_numpy(np.int64), np.zeros((len(step), items), np.int64)
                for row, text in zip(scores, step["text"], strict=True):
                    plain, own = guarded(text)
                    length = 10 + 90 * own * documents // max(1, total)
                    for place, times in Counter(map(itemgetter(1), scan.iter(plain))).items():
                        row[items_of[place]] += weights[place] * (1_000_000_000 * times // (1000 * times + 8 * length))
                for item in np.flatnonzero(scores.any(0)):
                    column = scores[:, item]
                    new = _best(column, ids, k)
                    merged_scores = np.concatenate([best[item][0], column[new]])
                    merged_ids = np.concatenate([best[item][1], ids[new]])
                    kept = _best(merged_scores, merged_ids, k)
                    best[item] = merged_scores[kept], merged_ids[kept]
        sizes = [len(s) for s, _ in best]
        yield pd.DataFrame({"item": np.repeat(np.arange(items), sizes), "doc_id": np.concatenate([i for _, i in best]), "score": np.concatenate([s for s, _ in best])})

    return score


def _searched(texts: DataFrame, asked: list[Row], k: int) -> DataFrame:
    """item_id, doc_id and score of the best documents of every task for a block of items."""
    words = sorted({word for item in asked for word in item.terms})
    place = {word: k for k, word in enumerate(words)}
    holding = {r.place: r.n for r in texts.select("text").mapInPandas(_counted(words), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()}
    documents, total = holding.get(-2, 0), holding.get(-1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(p, 0) + 1))) for p in range(len(words))], np.int64)
    items_of: list[list[int]] = [[] for _ in words]
    for at, item in enumerate(asked):
        for word in item.terms:
            items_of[place[word]].append(at)
    score = _scored(words, [np.array(i) for i in items_of], len(asked), weights, documents, total, k)
    found = texts.where("doc_id is not null").mapInPandas(score, "item long, doc_id long, score long")
    names = texts.sparkSession.createDataFrame([(at, item.item_id) for at, item in enumerate(asked)], "item long, item_id long")
    return found.join(names, "item").select("item_id", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, terms_per_block: int = TERMS_PER_BLOCK) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best documents for each item.

    `docs` has doc_id and text, `items` item_id and text. An item asks for its distinct
    terms; the rarer a term and the more often it occurs in a short document, the more it
    adds to the document's score. All sums are integers, so scores are exact and ties
    real; these go to the smaller doc_id. Only scores above 0 count.

    Null, empty and blank texts have no terms: such documents are never found, such items
    find nothing. Rows that share an item_id are one item with the terms of all;
    rows without item_id take no part. Repeated documents are ranked each; those without
    doc_id count for the weights, but are not returned.
    """
    text_session(docs.sparkSession)
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    each = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.explode(terms(F.col("text"))).alias("term"))
    asked = stored(each.groupBy("item_id").agg(F.array_sort(F.collect_set("term")).alias("terms")), "items")
    count, rows = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0)), F.count("*")).first()
    blocks = max(1, -(-count // terms_per_block), -(-rows // ITEMS_PER_BLOCK))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        held = asked.where(F.expr(f"pmod(xxhash64(item_id), {blocks}) = {block}")).orderBy("item_id").collect()
        if held:
            found = found.unionByName(_searched(texts, held, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
