"""Ranked search against a plain computation of every score.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from fleetscope.llm import lexical_search

DOCS = "doc_id long, text string, item_id string, score string"
ITEMS = "item_id int, text string, rank string"


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    documents, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scored = []
        for doc, own in counted:
            m = 10 + (90 * own.total() * documents) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in set(terms(text)))
            if score > 0:
                scored.append((-score, doc))
        found += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("terms_per_block", [lexical_search.TERMS_PER_BLOCK, 12])
def test_ranking_equals_every_score_computed(spark, terms_per_block):
    draw = random.Random(3)
    words = "a ab abc B2 é É straße x_y 3.5 don't 你好 \U0001f600 the THE zebra".split()
    docs = [(k * 3 % 97, "".join(draw.choice(words) + draw.choice([" ", "  ", "-", "\n", "\x7f", "\xa0"]) for _ in range(draw.randint(0, 30)))) for k in range(97)]
    docs += [(100, None), (101, ""), (102, " \n.-"), (103, "abc " * 30_000), (104, docs[0][1]), (105, docs[0][1])]
    items = [(k, " ".join(draw.sample(words, 4))) for k in range(12)] + [(20, None), (21, ""), (22, "nowhere"), (23, "the the THE")]
    got = lexical_search.ranked_documents(spark.createDataFrame([(i, t, "own", "own") for i, t in docs], DOCS).repartition(4), spark.createDataFrame([(i, t, "own") for i, t in items], ITEMS), 5, terms_per_block)
    assert sorted(map(tuple, got.collect())) == expected(docs, items, 5)


def test_no_documents_no_items_and_shared_ids(spark):
    docs, items = spark.createDataFrame([(1, "one two", "", ""), (None, "two", "", ""), (2, "three", "", ""), (3, "other", "", "")], DOCS), spark.createDataFrame([(7, "one", ""), (7, "three", ""), (None, "two", "")], ITEMS)
    assert [(r.item_id, r.doc_id) for r in lexical_search.ranked_documents(docs, items).orderBy("doc_id").collect()] == [(7, 1), (7, 2)]
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
