"""Removal of passages that occur more than once in a corpus.

A passage repeats if some window of `WINDOW` consecutive words also starts earlier in the
corpus. Most windows occur once, so a count-min sketch comes first. A window is counted
by its anchor, the run of `ANCHOR` words in it with the smallest hash: equal windows have
equal anchors in different places, and neighbouring windows mostly share theirs, so there
is one count for about seven windows. Each task sends its sketch in slices, and the
merged sketch never counts too low. A second pass takes only windows whose anchor is
estimated to repeat, groups these exactly, and finds all but the first of each.

Neighbouring windows travel together to where their anchor's are grouped. Anchors
that the sketch estimates as very frequent are dealt out by window instead, and of a
window that occurs several times in one batch of documents only the first travels, so no
passage makes one task's work grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.shingles import AS_IS, CHUNK_BYTES, mixed, runs_of_words, texts_words
from fleetscope.llm.tables import text_session

WINDOW = 20
ANCHOR = 8
#: Rows of the sketch, and the logarithm of the most cells that one of them may have. The
#: merged sketch is sent to every task as two bits for each cell: 256 MB at most.
#: Beyond that, estimates rise and more windows are grouped exactly; results are the same.
SKETCH_ROWS = 2
MOST_CELLS_LOG = 29
SLICE_LOG = 20
#: Anchors that occur about so often are dealt out by window.
FREQUENT = 1000
#: Takes the place of a missing doc_id: after all others.
NO_ID = (1 << 63) - 1


def windows(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some texts: text number, first word in it, hash, anchor's hash and
    anchor's place. A window has `size` words."""
    words, bounds = texts_words(texts, AS_IS)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    at = np.arange(max(0, len(words) - size + 1))
    at = at[text[at] == text[at + size - 1]]
    whole, short = runs_of_words(words, size), runs_of_words(words, min(ANCHOR, size))
    lowest, place = short[at], at.copy()
    for step in range(1, size - min(ANCHOR, size) + 1):
        other = short[at + step]
        lower = other < lowest  # of equal ones the first stays
        lowest, place = np.where(lower, other, lowest), np.where(lower, at + step, place)
    return text[at], at - bounds[text[at]], whole[at], lowest, place


def _chunks(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of together about `CHUNK_BYTES`, with the first one's number."""
    first, waiting, held = 0, [], 0
    for number, text in enumerate(texts):
        waiting.append(text.encode("utf-8", "surrogatepass"))
        held += len(waiting[-1])
        if held >= CHUNK_BYTES:
            yield first, waiting
            first, waiting, held = number + 1, [], 0
    if waiting:
        yield first, waiting


def cells(anchors: np.ndarray, cells_log: int) -> Iterator[np.ndarray]:
    """The cell of each anchor in each row of the sketch; rows follow each other."""
    for row in range(SKETCH_ROWS):
        yield (mixed(anchors + np.uint64(row)) >> np.uint64(64 - cells_log)) + np.uint64(row << cells_log)


def _sketched(size: int, cells_log: int, frequent: int):
    """A task's sketch: for each slice, the cells that are not zero and their counts."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for batch in batches:
            for _, texts in _chunks(batch["text"].tolist()):
                *_, anchor, place = windows(texts, size)
                once = np.flatnonzero(np.diff(place, prepend=-1))  # places never fall
                found += [c.astype(np.uint32) for c in cells(anchor[once], cells_log)]
        cell, count = np.unique(np.concatenate([np.zeros(0, np.uint32), *found]), return_counts=True)
        slices, starts = np.unique(cell >> SLICE_LOG, return_index=True)
        inside, count = cell & np.uint32((1 << SLICE_LOG) - 1), np.minimum(count, frequent).astype(np.uint16)
        ends = [*starts[1:], len(cell)]
        yield pd.DataFrame({"slice": slices.astype(np.int32), "cells": [inside[a:b].tobytes() for a, b in zip(starts, ends)], "counts": [count[a:b].tobytes() for a, b in zip(starts, ends)]})

    return sketch


def _merged(frequent: int):
    """Sum up the sketches of each slice, whose rows follow each other, and keep for every
    cell whether it counts two or more, and whether `frequent` or more."""

    def row(number: int, total: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"slice": [number], "repeated": [np.packbits(total > 1).tobytes()], "frequent": [np.packbits(total >= frequent).tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, np.zeros(0, np.int64)
        for batch in batches:
            for number, inside, counts in zip(batch["slice"], batch["cells"], batch["counts"], strict=True):
                if number != current:
                    if current is not None:
                        yield row(current, total)
                    current, total = number, np.zeros(1 << SLICE_LOG, np.int64)
                total[np.frombuffer(inside, np.uint32)] += np.frombuffer(counts, np.uint16)
        if current is not None:
            yield row(current, total)

    return merge


def _sketch(texts: DataFrame, size: int, frequent: int = FREQUENT) -> tuple[int, Broadcast]:
    """The merged sketch of all windows' anchors, as two bits for each cell."""
    spark = texts.sparkSession
    length = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    cells_log = min(MOST_CELLS_LOG, max(SLICE_LOG, math.ceil(math.log2(length / 16))))
    parts = texts.select("text").mapInPandas(_sketched(size, cells_log, frequent), "slice int, cells binary, counts binary")
    dealt = parts.repartition("slice").sortWithinPartitions("slice")
    bits = np.zeros((2, SKETCH_ROWS << cells_log - 3), np.uint8)
    width = 1 << SLICE_LOG - 3
    for row in dealt.mapInPandas(_merged(frequent), "slice int, repeated binary, frequent binary").toLocalIterator():
        for kind, found in enumerate((row.repeated, row.frequent)):
            bits[kind, row.slice * width : (row.slice + 1) * width] = np.frombuffer(found, np.uint8)
    return cells_log, spark.sparkContext.broadcast(bits)


def _estimated(anchors: np.ndarray, bits: np.ndarray, cells_log: int) -> np.ndarray:
    """Whether all of an anchor's cells have their bit."""
    found = np.ones(len(anchors), bool)
    for cell in cells(anchors, cells_log):
        found &= (bits[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return found


CANDIDATES = "key long, id long, copy long, start long, hashes array<long>, until long"


def _candidates(size: int, cells_log: int, sketch: Broadcast):
    """Runs of windows that may repeat, and passages that do within the batch.

    A run has the hashes of neighbouring windows that are dealt out by the same key. A
    passage has no hashes, but ends before word `until`.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, frequent = sketch.value
        for batch in batches:
            ids, copies = batch["id"].to_numpy(), batch["copy"].to_numpy()
            parts = []
            for first, texts in _chunks(batch["text"].to_pylist()):
                text, start, whole, anchor, _ = windows(texts, size)
                some = np.flatnonzero(_estimated(anchor, repeated, cells_log))
                anchor, whole = anchor[some], whole[some]
                parts.append((text[some] + first, start[some], whole, np.where(_estimated(anchor, frequent, cells_log), whole, anchor)))
            if not parts:
                continue
            text, start, whole, key = (np.concatenate(p) for p in zip(*parts, strict=True))
            # documents in their order; repeated rows share a place
            _, rank = np.unique(np.array([ids, copies]), axis=1, return_inverse=True)
            position = (rank.ravel()[text] << 32) + start
            order = np.lexsort((position, whole))
            new = np.append(True, whole[order][1:] != whole[order][:-1])[: len(order)]
            earliest = np.empty(len(order), np.int64)
            earliest[order] = position[order][np.flatnonzero(new)][np.cumsum(new) - 1]
            later = position > earliest
            if len(text):  # the earliest of them is always chosen
                yield _runs(ids, copies, text, start, whole, key, ~later, size)
            if later.any():
                yield _runs(ids, copies, text, start, None, np.zeros(len(text), np.uint64), later, size)

    return find


def _runs(ids, copies, text, start, whole, key, chosen, size) -> pa.RecordBatch:
    """One row for each run of neighbouring chosen windows with the same key."""
    text, start, key = text[chosen], start[chosen], key[chosen]
    goes_on = (text[1:] == text[:-1]) & (start[1:] == start[:-1] + 1) & (key[1:] == key[:-1])
    first = np.flatnonzero(np.append(True, ~goes_on))
    ends = np.append(first[1:], len(text)).astype(np.int64)
    if whole is None:
        # passages need no key; one of their own spreads them
        key = mixed(ids[text].view(np.uint64) + start.astype(np.uint64))
        hashes, until = pa.nulls(len(first), pa.list_(pa.int64())), pa.array(start[ends - 1] + size, pa.int64())
    else:
        hashes = pa.ListArray.from_arrays(np.append(first, len(text)).astype(np.int32), whole[chosen].view(np.int64))
        until = pa.nulls(len(first), pa.int64())
    columns = [key[first].view(np.int64), ids[text[first]], copies[text[first]], start[first].astype(np.int64)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), hashes, until], ["key", "id", "copy", "start", "hashes", "until"])


def _removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without their repeated passages, given as start << 32 | end."""
    for batch in batches:
        totals, gone, texts = [], [], []
        for text, passages in zip(batch["text"], batch["passages"], strict=True):
            words = text.encode("utf-8", "surrogatepass").split()  # at ASCII white space
            change = np.zeros(len(words) + 1, np.int64)
            if passages is not None:
                np.add.at(change, passages >> 32, 1)
                np.add.at(change, passages & 0xFFFFFFFF, -1)
            kept = np.cumsum(change)[:-1] == 0
            totals.append(len(words))
            gone.append(len(words) - int(kept.sum()))
            texts.append(b" ".join(compress(words, kept)).decode("utf-8", "surrogatepass"))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": totals, "n_removed": gone, "kept_text": texts})


def without_repeated_passages(docs: DataFrame, size: int = WINDOW, frequent: int = FREQUENT) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text for every row of `docs` (doc_id, text).

    Words are runs without ASCII white space, unchanged. A word goes if it lies in a
    window of `size` words that also starts earlier: in a document with a smaller doc_id,
    or earlier in the same one. Windows are those of the whole texts as given.
    `kept_text` has the words that stay, joined by blanks; null texts count as empty.

    A row without doc_id comes after all others. Different texts that share a doc_id are
    documents of their own, in a fixed order; repeated rows are one document, and each of
    them keeps what it would keep alone. An empty table gives no rows.
    """
    text_session(docs.sparkSession)
    copy = F.shiftright(F.crc32("text"), 1).alias("copy")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), copy, "text")
    found = texts.select("id", "copy", "text").mapInArrow(_candidates(size, *_sketch(texts, size, frequent)), CANDIDATES).repartition("key")
    each = found.select("key", "id", "copy", "start", "until", F.posexplode_outer("hashes").alias("at", "hash"))
    each = each.select("key", "id", "copy", (F.col("start") + F.coalesce("at", F.lit(0))).alias("start"), "until", "hash")
    times = F.rank().over(Window.partitionBy("key", "hash").orderBy("id", "copy", "start"))
    later = each.withColumn("times", times).where("until is not null or times > 1")
    passage = F.shiftleft("start", 32) + F.coalesce("until", F.col("start") + size)
    passages = later.groupBy("id", "copy").agg(F.collect_list(passage).alias("passages"))
    return texts.join(passages, ["id", "copy"], "left").select("doc_id", "text", "passages").mapInPandas(_removed, "doc_id long, n_words long, n_removed long, kept_text string")
