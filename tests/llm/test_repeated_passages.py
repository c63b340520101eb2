"""Removal of repeated passages against a plain search through all windows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from fleetscope.llm import repeated_passages

DOCS = "doc_id long, text string, id string, passages string"


def expected(docs, size):
    first, found = {}, []
    for doc, text in sorted(docs, key=lambda d: d[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - size + 1):
            if first.setdefault(tuple(words[start : start + size]), (doc, start)) != (doc, start):
                gone.update(range(start, start + size))
        found.append((doc, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return found


def made_up(draw):
    """Passages shared by many documents, copies, near copies and short texts."""
    words = [f"word{k}" for k in range(300)] + ["É", "straße", "\U0001f600", "\xa0", "Word1"]
    passage = lambda n: [draw.choice(words) for _ in range(n)]
    shared = [passage(n) for n in (5, 19, 20, 21, 60, 200)]
    texts = [None, "", " \t\n", "one", " ".join(["same"] * 500), " ".join(["a", "b"] * 300)]
    for _ in range(120):
        parts = [draw.choice([passage(draw.randint(0, 30)), draw.choice(shared)]) for _ in range(draw.randint(1, 6))]
        texts.append(draw.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    texts += [texts[20]] * 30 + [texts[21] + " end", "start " + texts[21], texts[21].upper()]
    ids = draw.sample(range(-50, 500), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("size, frequent", [(20, 1000), (20, 3), (5, 1000)])
def test_removal_equals_a_plain_search(spark, size, frequent):
    docs = made_up(random.Random(size + frequent))
    frame = spark.createDataFrame([(i, t, "own", "own") for i, t in docs], DOCS).repartition(5)
    got = repeated_passages.without_repeated_passages(frame, size, frequent).orderBy("doc_id").collect()
    assert list(map(tuple, got)) == expected(docs, size)


def test_batches_of_few_rows(spark):
    docs = made_up(random.Random(1))
    frame = spark.createDataFrame([(i, t, "", "") for i, t in docs], DOCS).repartition(40)
    got = repeated_passages.without_repeated_passages(frame).orderBy("doc_id").collect()
    assert list(map(tuple, got)) == expected(docs, 20)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text, other = (" ".join(f"{w}{k}" for k in range(25)) for w in "ab")
    rows = [(2, text, "", ""), (2, text, "", ""), (2, other, "", ""), (None, text, "", ""), (3, other + " end", "", "")]
    got = repeated_passages.without_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert sorted((r.doc_id or 9, r.n_words, r.n_removed) for r in got) == [(2, 25, 0), (2, 25, 0), (2, 25, 0), (3, 26, 25), (9, 25, 25)]
    assert repeated_passages.without_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_sketch_never_counts_too_low(spark):
    docs = [text for _, text in made_up(random.Random(5)) if text]
    frame = spark.createDataFrame([(t,) for t in docs], "text string").repartition(6)
    cells_log, sketch = repeated_passages._sketch(frame, 20)
    seen, repeated = set(), []
    for text in docs:
        _, _, hashes, anchors, _ = repeated_passages.windows([text.encode()], 20)
        for window, anchor in zip(hashes.tolist(), anchors):
            if window in seen:
                repeated.append(anchor)
            seen.add(window)
    assert repeated and repeated_passages._estimated(repeated_passages.np.array(repeated), sketch.value[0], cells_log).all()
