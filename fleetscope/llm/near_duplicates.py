"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A text's signature holds, for each of `PLACES` hash functions, `BITS` bits of the
smallest hash among its word shingles. Two texts of Jaccard similarity s agree in a
place with probability s, so similar texts have signatures at a small Hamming
distance (the number of places that differ). The signature is cut into `CHUNKS`
chunks. Of two signatures that differ in at most `MOST_DIFFERENT` places, some chunk
differs in at most `MOST_DIFFERENT // CHUNKS` = 1 place. Every chunk is therefore
indexed once for each place that may differ, without that place, and two such
signatures meet in at least one bucket, for certain.

Texts with equal shingle sets are one node from the start. In a bucket of up to
`SMALL_BUCKET` nodes, pairs within the distance are kept. Of a larger one, all nodes
within the distance of its smallest are tied to it, so a group of near copies never makes
pairs that grow with its square. Only nodes that are not, as where many texts share a
passage, are compared with the whole bucket, by signature and in blocks of bounded size.
These ties only say whose texts must be compared: within each family that they connect,
links are decided on the full shingle sets, again in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.components import connected_components
from fleetscope.llm.shingles import mixed, shingle_sets
from fleetscope.llm.tables import stored, text_session

BITS = 16
PLACES = 40
CHUNKS = 10
#: At similarity 0.8, 19 of 40 places or fewer differ but for 2 in 100,000 pairs.
MOST_DIFFERENT = 19
SMALL_BUCKET = 32
#: Nodes, and shingles in all, that one block of a family holds at most, on average.
BLOCK_NODES = 1024
BLOCK_SHINGLES = 4_000_000

#: In how many places the signatures x and y differ.
DIFFERENT = "aggregate(zip_with(x, y, (p, q) -> int(p <> q)), 0, (s, d) -> s + d)"


def _multipliers() -> np.ndarray:
    return mixed(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """`PLACES` values of `BITS` bits of a non-empty shingle set."""
    factors, lowest = _multipliers(), np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(lowest, (shingles[at : at + 2048, None] * factors).min(0), out=lowest)
    return (mixed(lowest) >> np.uint64(64 - BITS)).astype(np.int32)


def node_of(shingles: np.ndarray) -> int:
    """The 64-bit hash that stands for a non-empty shingle set."""
    return int(mixed(shingles).sum().view(np.int64))


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, `PLACES` bucket keys: each chunk without each of its places."""
    width = PLACES // CHUNKS
    values, keys = signatures.astype(np.uint64), []
    for left_out in range(PLACES):
        first = left_out - left_out % width
        key = np.full(len(values), left_out + 1, np.uint64)
        for place in range(first, first + width):
            if place != left_out:
                key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + values[:, place])
        keys.append(key)
    return np.stack(keys, 1).view(np.int64)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each shingle set, the first set of its component.

    Sets are linked if 100 * intersection >= percent * union. Intersections are counted
    exactly, as products of membership matrices over a few thousand shingles at a time.
    """
    count, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = shared > 1
    number = np.cumsum(common) - 1
    keep = common[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((count, count), np.float64)
    step = 4096
    for first in range(0, int(common.sum()), step):
        low, high = np.searchsorted(column, [first, first + step])
        members = np.unique(owner[low:high])
        part = np.zeros((len(members), step), np.float32)
        part[np.searchsorted(members, owner[low:high]), column[low:high] - first] = 1
        both[np.ix_(members, members)] += part @ part.T
    near = 100 * both >= percent * (sizes[:, None] + sizes[None] - both)
    np.fill_diagonal(near, True)
    labels = np.arange(count)
    while True:
        lower = np.where(near, labels[None], count).min(1)
        if (lower == labels).all():
            return labels
        labels = lower[lower]


def _described(size: int):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, nodes, signatures = [], [], []
            for shingles in shingle_sets(batch["text"], size):
                counts.append(len(shingles))
                if len(shingles):
                    nodes.append(node_of(shingles))
                    signatures.append(signature(shingles))
                else:
                    nodes.append(None)
                    signatures.append(None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_id": batch["text_id"], "n_shingles": counts, "node": pd.array(nodes, "Int64"), "signature": signatures})

    return describe


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            keys = bucket_keys(np.stack(batch["signature"].to_numpy()))
            yield pd.DataFrame({"key": keys.ravel(), "node": np.repeat(batch["node"].to_numpy(), PLACES)})


def _runs(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Nodes and shingle sets of each cell; a cell's rows follow each other."""
    cell, nodes, sets = None, [], []
    for batch in batches:
        cells = zip(batch["family"], batch["i"], batch["j"], strict=True)
        for at, node, shingles in zip(cells, batch["node"], shingle_sets(batch["text"], size), strict=True):
            if at != cell:
                if len(nodes) > 1:
                    yield np.array(nodes), sets
                cell, nodes, sets = at, [], []
            if node_of(shingles) == node:  # else another text under a repeated doc_id
                nodes.append(node)
                sets.append(shingles)
    if len(nodes) > 1:
        yield np.array(nodes), sets


def _confirmed(size: int, percent: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for nodes, sets in _runs(batches, size):
            first = linked(sets, percent)
            moved = first != np.arange(len(first))
            yield pd.DataFrame({"a": nodes[moved], "b": nodes[first[moved]]})

    return confirm


def _near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Tie together the nodes of a cell that are connected by pairs within the distance.

    Pairs are made of one node that asks and any other one.
    """
    asks = cell["asks"].to_numpy()
    places = np.stack(cell["signature"].to_numpy()).astype(np.uint16)
    nodes, asking, others = cell["node"].to_numpy(), np.flatnonzero(asks), np.flatnonzero(~asks)
    equal = np.zeros((len(asking), len(others)), np.uint8)
    for place in range(PLACES):
        equal += places[asking, place][:, None] == places[others, place]
    near = equal >= PLACES - MOST_DIFFERENT
    labels, before = np.arange(len(cell)), None
    while before is None or (labels != before).any():
        before = labels.copy()
        lowest = np.where(near, labels[others], len(cell)).min(1, initial=len(cell))
        labels[asking] = np.minimum(labels[asking], lowest)
        lowest = np.where(near, labels[asking][:, None], len(cell)).min(0, initial=len(cell))
        labels[others] = np.minimum(labels[others], lowest)
    tied = labels != np.arange(len(cell))
    return pd.DataFrame({"a": nodes[tied], "b": nodes[labels[tied]]})


def _ties_in_large_buckets(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ties (a, b) that connect all nodes within the distance of each other in the buckets
    `members` (key, node, smallest)."""
    signed = lambda node, signature: nodes.select(F.col("node").alias(node), F.col("signature").alias(signature))
    pairs = members.select("smallest", "node").distinct().join(signed("smallest", "x"), "smallest").join(signed("node", "y"), "node")
    near = stored(pairs.where(F.expr(DIFFERENT) <= MOST_DIFFERENT).select("smallest", "node"), "near-smallest")
    rest = stored(members.join(near, ["smallest", "node"], "left_anti").select("key", "node"), "far-from-smallest")
    blocks = lambda: F.ceil(F.count("*") / BLOCK_NODES).cast("int")
    sizes = members.join(rest.groupBy("key").agg(blocks().alias("rows")), "key").groupBy("key", "rows").agg(blocks().alias("columns"))
    own = lambda count: F.expr(f"cast(pmod(node, {count}) as int)")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    cells = rest.join(sizes, "key").select("key", "node", own("rows").alias("i"), every("columns").alias("j"), F.lit(True).alias("asks"))
    cells = cells.unionByName(members.join(sizes, "key").select("key", "node", every("rows").alias("i"), own("columns").alias("j"), F.lit(False).alias("asks")))
    found = cells.join(signed("node", "signature"), "node").groupBy("key", "i", "j").applyInPandas(_near_in_cell, "a long, b long")
    return near.select(F.col("smallest").alias("a"), F.col("node").alias("b")).unionByName(found)


def _candidates(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that tie together all that must be compared."""
    keys = nodes.select("node", "signature").mapInPandas(_keyed, "key long, node long")
    keys = stored(keys, "bucket-keys")
    buckets = keys.groupBy("key").agg(F.count("*").alias("members"), F.min("node").alias("smallest")).where("members > 1")
    met = stored(keys.join(buckets, "key"), "shared-buckets")
    small = met.where(F.col("members") <= SMALL_BUCKET).groupBy("key").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    pairs = small.select(F.posexplode("nodes").alias("at", "a"), "nodes").select("a", F.explode(F.expr("slice(nodes, at + 2, size(nodes))")).alias("b")).distinct()
    of_a = nodes.select(F.col("node").alias("a"), F.col("signature").alias("x"), F.col("n_shingles").alias("m"))
    of_b = nodes.select(F.col("node").alias("b"), F.col("signature").alias("y"), F.col("n_shingles").alias("n"))
    close = pairs.join(of_a, "a").join(of_b, "b").where(F.expr(DIFFERENT) <= MOST_DIFFERENT).select("a", "b")
    return close.unionByName(_ties_in_large_buckets(met.where(F.col("members") > SMALL_BUCKET).select("key", "node", "smallest"), nodes))


def text_id(text: Column) -> Column:
    return F.xxhash64(text)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_id for every row of `docs` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their sets of shingles of
    `shingle_words` words is at least `percent` / 100; `component_id` is the smallest
    doc_id that links lead to, the document's own included, and `kept` is true for that
    document. A text that is null, empty or without words has no shingles and is linked
    with nothing. Repeated rows each get their row, and `text_id`, the text's xxhash64,
    tells apart different texts that share a doc_id. Rows without doc_id have a null
    component_id and are kept. An empty table gives no rows.
    """
    spark: SparkSession = text_session(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = texts.select("doc_id", text_id(F.col("text")).alias("text_id"), "text")
    described = stored(described.mapInPandas(_described(shingle_words), "doc_id long, text_id long, n_shingles long, node long, signature array<int>"), "signatures")
    known = described.where("node is not null and doc_id is not null")
    nodes = stored(known.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "nodes")

    families = connected_components(_candidates(nodes)).withColumnRenamed("component", "family")
    members = nodes.select("node", "doc_id", "n_shingles").join(families, "node")
    sizes = members.groupBy("family").agg(F.greatest(F.ceil(F.count("*") / BLOCK_NODES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = members.join(sizes, "family").withColumn("block", F.expr("cast(pmod(node, blocks) as int)"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = members.select("family", "node", "doc_id", "block", others).select("family", "node", "doc_id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    cells = cells.join(texts, "doc_id")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = cells.repartition(parts, "family", "i", "j").sortWithinPartitions("family", "i", "j", "node")
    links = cells.select("family", "i", "j", "node", "text").mapInPandas(_confirmed(shingle_words, percent), "a long, b long")

    groups = connected_components(links)
    grouped = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("node", "component_id")
    found = described.drop("signature").join(named, "node", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "text_id")
