"""The Merkle manifest against a tree built in one place.

All documents are made up for the tests.
"""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from fleetscope.llm import jobs

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree string"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def tree(leaves):
    """Root, and the siblings of each leaf by place, built level by level."""
    proofs, under, row = [[] for _ in leaves], [[k] for k in range(len(leaves))], list(leaves)
    while len(row) > 1:
        runs = [range(a, min(a + 3, len(row))) for a in range(0, len(row), 3)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf].append([row[other] if other != k else None for other in run])
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
        row = [hashed(*(row[k] for k in run)) for run in runs]
    return row[0], proofs


def expected(rows):
    """What the digest query returns, by doc_id."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups[row[1]].append(row)
    trees = {source: tree([leaf_of(r, r[4]) for r in group]) for source, group in groups.items()}
    root, above = tree([subroot for subroot, _ in trees.values()])
    found = {}
    for (source, group), upper in zip(groups.items(), above):
        subroot, proofs = trees[source]
        for row, proof in zip(group, proofs):
            changed = row[4] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0
            folded = leaf_of(row, row[4].replace("\n", "") if changed else row[4])
            for run in proof + upper:
                folded = hashed(*(folded if node is None else node for node in run))
            siblings = [node for run in proof + upper for node in run if node is not None]
            found[row[0]] = (leaf_of(row, row[4]), subroot, root, hashed(*siblings), folded, folded == root)
    return found


def result(frame):
    return {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in frame.collect()}


def made_up(count, sources, draw):
    texts = [None, "", "one line", "two\nlines é\n", "\n", "x" * 50_000]
    return [(k * 3 - 5, draw.choice(sources), draw.choice(["en", None, "é"]), draw.choice([None, 7]), draw.choice(texts), "own", "own") for k in range(count)]


@pytest.mark.parametrize("count, sources", [(1, ["a"]), (5, [None]), (80, [None, "", "a", "é", "ab", "￿", "\U0001f600"]), (300, ["big"] * 9 + ["b", "c"])])
def test_manifest_equals_a_tree_built_in_one_place(spark, count, sources):
    rows = made_up(count, sources, random.Random(count))
    got = jobs.proof_digests(spark.createDataFrame(rows, DOCS).repartition(3), block_levels=2)  # several superblocks and rows of them
    assert result(got) == expected(rows)


def test_whole_superblocks(spark):
    rows = made_up(800, ["a", "a", "b"], random.Random(9))
    assert result(jobs.proof_digests(spark.createDataFrame(rows, DOCS))) == expected(rows)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(None, "a", None, None, "x\n", "", ""), (1, "a", None, None, "y", "", ""), (1, "a", None, None, "y", "", "")]
    got = jobs.proof_digests(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == 3 and len({r.root for r in got}) == 1 and all(r.verified for r in got)
    assert jobs.proof_digests(spark.createDataFrame([], DOCS)).count() == 0
