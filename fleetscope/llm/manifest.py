"""Merkle manifest of a corpus: every document's hash and its proof of membership.

Documents are the leaves of one tree for each group (such as a source), in order of their
id, and the trees' roots are the leaves of a last tree. Every `ARITY` consecutive nodes
become their hash until one remains.

Leaves are dealt out by superblock, a run whose nodes have one common ancestor a few
levels up. On the way up, each superblock is reduced to that ancestor, and
the ancestors are the next, much shorter row of nodes. On the way down, each superblock is
cogrouped with the one path that leads from its ancestor to the root; there its own levels
are built, joined to that path, and each leaf's claimed hash is folded along the whole
of it. So no task holds more than a superblock, whatever the size of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.tables import stored

ARITY = 3
#: Levels of a superblock: 729 leaves.
BLOCK_LEVELS = 6

NODES = "tree string, place long, total long, hash string"
#: The way from a node to the root: its siblings from level to level, how many stand
#: before and after it on each, and the hashes of its tree and of the whole.
PATH = "proof array<string>, before array<int>, after array<int>, subroot string, root string"


def digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(row: list[str], total: int, most: int) -> list[list[str]]:
    """Up to `most` rows of nodes above a superblock's, which are some of `total` in their tree.

    A single node of a larger row is still hashed, as the last run of that row.
    """
    rows, height = [row], 0
    while total > 1 and height < most:
        row = [digest(row[at : at + ARITY]) for at in range(0, len(row), ARITY)]
        rows.append(row)
        total, height = -(-total // ARITY), height + 1
    return rows


def folded(leaf: str, proof: list[str], before: list[int], after: list[int]) -> str:
    """The root that follows from a leaf and its siblings."""
    at = 0
    for left, right in zip(before, after, strict=True):
        leaf = digest([*proof[at : at + left], leaf, *proof[at + left : at + left + right]])
        at += left + right
    return leaf


def _reduced(most: int):
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("place"), ARITY**most
        total = int(block["total"].iloc[0])
        top = levels(block["hash"].tolist(), total, most)[-1]
        return pd.DataFrame({"tree": [block["tree"].iloc[0]], "place": [int(block["place"].iloc[0]) // size], "total": [-(-total // size)], "hash": top})

    return reduce


def _way_up(rows: list[list[str]], at: int) -> tuple[list[str], list[int], list[int]]:
    """Siblings of the node at place `at` of the lowest row, and their numbers."""
    proof, before, after = [], [], []
    for row in rows[:-1]:
        first = at - at % ARITY
        run = row[first : first + ARITY]
        proof += run[: at - first] + run[at - first + 1 :]
        before.append(at - first)
        after.append(len(run) - 1 - (at - first))
        at //= ARITY
    return proof, before, after


def _proved(leaves: bool, most: int):
    """Join each node of a superblock to the path above it; leaves are folded as well."""

    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        if not len(block):
            return pd.DataFrame({name: [] for name in ("tree", "place", "proof", "before", "after", "subroot", "root", *(["doc_id", "leaf", "folded_root"] if leaves else []))})
        block, over = block.sort_values("place"), above.iloc[0]
        rows = levels(block["hash"].tolist(), int(block["total"].iloc[0]), most)
        outer = [list(over[name]) for name in ("proof", "before", "after")]
        ways = [[own + rest for own, rest in zip(_way_up(rows, at), outer, strict=True)] for at in range(len(block))]
        found = {"tree": block["tree"], "place": block["place"]} | {name: [w[k] for w in ways] for k, name in enumerate(("proof", "before", "after"))}
        found |= {"subroot": over["subroot"], "root": over["root"]}
        if leaves:
            found |= {"doc_id": block["doc_id"], "leaf": block["hash"], "folded_root": [folded(claimed, *way) for claimed, way in zip(block["claimed"], ways, strict=True)]}
        return pd.DataFrame(found)

    return prove


def _placed(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number rows within their tree by `order`: adds place (from 0) and total.

    Rows are dealt out and kept by ranges of tree and order; a range's rows follow each
    other, so only where each tree begins in each range has to be looked up.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    kept = stored(dealt.withColumn("row", F.monotonically_increasing_id()), name)
    part = F.shiftright("row", 33).alias("part")
    runs = kept.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")  # one row for each range
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("total"))
    return kept.withColumn("part", part).join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _block(most: int) -> Column:
    return F.expr(f"place div {ARITY**most}").alias("block")


def _rows_of_nodes(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The given nodes, then ever shorter rows up to one node for each tree."""
    rows = [nodes]
    while True:
        above = rows[-1].select("tree", "place", "total", "hash").groupBy("tree", _block(most)).applyInPandas(_reduced(most), NODES)
        rows.append(stored(above, "tree-nodes"))
        if rows[-1].where("total > 1").isEmpty():
            return rows


def _paths(rows: list[DataFrame], above: DataFrame, leaves: bool, most: int) -> DataFrame:
    """Paths from the first of `rows`, given those of the trees' roots (tree, place 0)."""
    for row in reversed(rows[:-1]):
        lowest = leaves and row is rows[0]
        out = f"tree string, place long, {PATH}" + (", doc_id long, leaf string, folded_root string" if lowest else "")
        above = row.groupBy("tree", _block(most)).cogroup(above.groupBy("tree", F.col("place").alias("block"))).applyInPandas(_proved(lowest, most), out)
    return above


def field(value: Column) -> Column:
    """A value as it enters a leaf: `-` if null, else its length in bytes, `:` and itself."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def document_hash(text: Column) -> Column:
    """SHA-256 of a document's fields, with `text` in the place of its text."""
    return F.sha2(F.concat(*(field(F.col(name)) for name in ("doc_id", "source", "lang", "n_chars")), field(text)), 256)


def merkle_manifest(docs: DataFrame, claimed_text: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row for each row of `docs` (doc_id, source, lang, n_chars, text).

    Columns: doc_id; leaf, the document's hash; subroot, that of its source's tree; root,
    that of all sources, in order of their bytes with a null source first; proof, the
    siblings from the leaf up to the root; before and after, how many of them stand on
    each side on each level; and folded_root, what follows from the proof and the hash of
    the document with `claimed_text` (by default its own text) as text. It equals
    root only if nothing was changed.

    Rows of one source are in order of doc_id, null first, then of their hash, so
    repeated rows are leaves of their own. A source's only document is its tree's root.
    An empty table gives no rows.
    """
    own = document_hash(F.col("text"))
    # a null source comes first, and no source's name equals its mark
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree")
    leaves = docs.select(tree, F.col("doc_id").cast("long").alias("doc_id"), own.alias("hash"), (own if claimed_text is None else document_hash(claimed_text)).alias("claimed"))
    rows = _rows_of_nodes(_placed(leaves, ["doc_id", "hash", "claimed"], "leaves"), block_levels)
    subroots = rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash")
    tops = _rows_of_nodes(_placed(subroots, ["source"], "subroots"), block_levels)
    start = tops[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"), *(F.array().cast("array<int>").alias(n) for n in ("before", "after")), F.lit("").alias("subroot"), F.col("hash").alias("root"))
    named = tops[0].select("place", "source", "hash")
    above = _paths(tops, start, False, block_levels).drop("subroot", "tree").join(named, "place").select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "before", "after", F.col("hash").alias("subroot"), "root")
    return _paths(rows, stored(above, "subroot-paths"), True, block_levels).select("doc_id", "leaf", "subroot", "root", "proof", "before", "after", "folded_root")
