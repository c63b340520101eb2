"""Packing of tokenized documents into training sequences by bounded-space best fit.

Documents are placed one after another. A fixed number of sequences is open at a time,
and a bitset records which amounts of free space occur among them, so the open sequence
that a piece fills best is found by one shift. If a piece fits nowhere, a sequence is
opened; when too many are open, the fullest one closes first.

Pieces are spread over tasks at random and come in falling order of length, so that
short ones fill what long ones leave. A task packs so many pieces that the few
sequences it ends with half empty do not count.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm.bpe import byte_letters
from fleetscope.llm.tables import stored, text_session

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
OPEN_SEQUENCES = 32_768
PIECES_PER_TASK = 60_000
#: Pieces of one task; a task's sequences are numbered from its share of this range.
TASK_RANGE = 1 << 40

#: How the byte-level vocabulary splits texts before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: The split pattern steps back through white space, which longer runs than about a million exhaust.
LONG_BLANK = 200_000
BLANKS = re.compile(r"\s+")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"


@lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer file whose ids follow its merge ranks."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    byte_of = {letter: value for value, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, text)): token for text, token in data["model"]["vocab"].items() if text not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _whole_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text by the tokenizer file at `path`.

    Texts with very long runs of white space go to the slower tokenizer, which can take them.
    """
    if len(text) >= LONG_BLANK and any(len(run[0]) >= LONG_BLANK for run in BLANKS.finditer(text)):
        return np.array(_whole_tokenizer(path).encode(text, add_special_tokens=False).ids, "<u4")
    return byte_level_encoding(path).encode_to_numpy(text, allowed_special="all").astype("<u4")


class OpenSequences:
    """The open sequences, by free space."""

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.occurring = 0  # bit f is set if a sequence with f free places is open
        self.open = self.opened = 0

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.occurring &= ~(1 << free)
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of 1 to `capacity` tokens."""
        fitting = self.occurring >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.opened
            self.opened += 1
        left = free - length
        if left:
            if self.open >= self.most_open:  # the fullest closes
                self._take((self.occurring & -self.occurring).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.occurring |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def _pieces(path: str, capacity: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(token_ids(text or "", path), np.uint32(SEPARATOR_ID)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1  # only the first piece may be shorter
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return cut


def _placed(capacity: int, most_open: int):
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences, first = OpenSequences(capacity, most_open), TaskContext.get().partitionId() * TASK_RANGE
        for batch in batches:
            places = [sequences.place(length) for length in batch["length"].tolist()]
            yield batch.assign(sequence_id=[first + s for s, _ in places], offset=[o for _, o in places])

    return place


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of each document of `docs` (doc_id, text), with its place.

    A document's tokens are its text's ids and a closing `SEPARATOR_ID`, so a null or
    empty text takes one place. Documents of more than `capacity` tokens are cut from the
    end into full pieces, the first one holding the rest. Columns: doc_id, piece (from
    0), start (tokens of the document before it), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), sequence_id, and offset in the sequence. Repeated rows
    are documents of their own. An empty table gives no rows.
    """
    text_session(docs.sparkSession)
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_pieces(tokenizer_path, capacity), PIECES)
    pieces = stored(pieces, "pieces")
    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))
    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
    ordered = dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
    return ordered.mapInPandas(_placed(capacity, OPEN_SEQUENCES), PLACED)
