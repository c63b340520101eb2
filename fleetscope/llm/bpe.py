"""Exact byte-pair encoding by dynamic programming over the prefixes of a word.

Merging pairs by rank gives every prefix of a word one encoding, and the encoding of a
whole word ends, at each of its token boundaries, in the last token of that prefix's own
encoding. So it is enough to know each prefix's last token: the one vocabulary entry that
ends there and can stand beside the last token of the prefix before it. An automaton
over the vocabulary lists the entries that end at each letter, a test of neighbouring
tokens picks the right one, and following the last tokens backwards gives the ids.

`TokenizerFile` reads a Hugging Face tokenizer file of this kind: NFC, white space and
case folding, words split by pattern, bytes as letters, and a suffix that marks word ends.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm.tables import text_session

#: Letters at word ends are moved up by this much, so that they are letters of their own.
END_SHIFT = 0x1000
#: Words whose encodings a worker remembers before it starts anew.
REMEMBERED_WORDS = 400_000
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself
    where it is printable, else the next letter from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PairEncoder:
    """Encodes words, given as strings of letters, by ranked merges of token pairs."""

    def __init__(self, letters: dict[str, int], merges: list[tuple[str, str]], ids: dict[str, int]) -> None:
        """letters: ids of single letters; merges: pairs by rank; ids: of all tokens."""
        self.born = dict.fromkeys(letters.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, made = (ids[left], ids[right]), ids[left + right]
            self.rank.setdefault(pair, rank)
            if made not in self.born:
                self.born[made], self.parts[made] = rank, pair
        self.beside = lru_cache(maxsize=1 << 18)(self._beside)
        self.automaton = ahocorasick.Automaton()
        for text, token in ids.items():
            if token in self.born and self._whole(token):
                self.automaton.add_word(text, (token, len(text)))
        self.automaton.make_automaton()

    def _whole(self, token: int) -> bool:
        """Whether a token's own text is encoded as that token."""
        return token not in self.parts or self._beside(*self.parts[token], below=self.born[token])

    def _beside(self, left: int, right: int, below: int = NEVER) -> bool:
        """Whether two tokens can stand side by side, as no merge ever crosses between them.

        Merges are undone from the latest on: at each time, the letters beside the
        boundary belong to one token on either side, and that pair must not have merged
        before one of them went into a larger token. Equal ranks merge from the left.
        """
        left_ends = right_ends = below
        while True:
            met = self.rank.get((left, right), NEVER)
            if met < left_ends and met <= right_ends and met < below:
                return False
            left_born, right_born = self.born[left], self.born[right]
            if left_born < 0 and right_born < 0:
                return True
            if right_born >= left_born:
                right, right_ends = self.parts[right][0], right_born
            else:
                left, left_ends = self.parts[left][1], left_born

    def encode(self, word: str) -> list[int]:
        last, before = [-1] * len(word), [0] * len(word)
        beside, done = self.beside, -1
        for end, (token, size) in self.automaton.iter(word):
            if end != done:
                start = end - size
                if start < 0 or (last[start] >= 0 and beside(last[start], token)):
                    last[end], before[end], done = token, start, end
        out, at = [], len(word) - 1
        while at >= 0:
            out.append(last[at])
            at = before[at]
        return out[::-1]


class TokenizerFile:
    """A word-level BPE tokenizer read from its JSON file.

    `encode` gives the ids joined by blanks and the tokens joined by blanks; the latter
    is what decoding gives for files without a decoder.
    """

    #: The file's own word pattern, and a faster one that means the same in plain texts.
    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    PLAIN_WORDS = re.compile(r"[^\W\d_]+|'(?:[stmd]|re|ve|ll)|\d|(?:[^\w\s]|_)+")
    NOT_PLAIN = re.compile("[^\t-\r -~\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027]")

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model = data["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        split = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        if split != self.WORDS or not self.suffix or data["decoder"] or data["post_processor"]:
            raise ValueError(f"{path} is not a word-level BPE tokenizer of the expected kind")
        whole = Tokenizer.from_file(path)
        self.normalizer, self.splitter = whole.normalizer, whole.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.names = {token: text for text, token in model["vocab"].items()}
        ids = {self._letters(text): token for text, token in model["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merges = [(self._letters(a), self._letters(b)) for a, b in pairs]
        self.encoder = PairEncoder({t: i for t, i in ids.items() if len(t) == 1}, merges, ids)
        self.of_byte = byte_letters()
        self.known: dict[str, tuple[str, str]] = {}

    def _letters(self, token: str) -> str:
        if not token.endswith(self.suffix) or token == self.suffix:
            return token
        token = token.removesuffix(self.suffix)
        return token[:-1] + chr(ord(token[-1]) + END_SHIFT)

    def _encoded(self, letters: str) -> tuple[str, str]:
        ids = self.encoder.encode(letters[:-1] + chr(ord(letters[-1]) + END_SHIFT))
        return " ".join(map(str, ids)), " ".join([self.names[i] for i in ids])

    def _word(self, word: str) -> tuple[str, str]:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        letters = word if word.isascii() else "".join([self.of_byte[b] for b in word.encode()])
        found = self.known[word] = self._encoded(letters)
        return found

    def _part(self, text: str) -> list[tuple[str, str]]:
        if self.NOT_PLAIN.search(text):  # the file's own normalizer and word pattern
            pieces = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))
            return [self._encoded(letters) for letters, _ in pieces]
        known = self.known.get
        return [known(w) or self._word(w) for w in self.PLAIN_WORDS.findall(unicodedata.normalize("NFC", text).lower())]

    def encode(self, text: str) -> tuple[str, str]:
        found: list[tuple[str, str]] = []
        for part in self.at_special.split(text) if "<|" in text else [text]:
            if part in self.special:
                found.append((str(self.special[part]), part))
            elif part:
                found += self._part(part)
        ids, tokens = zip(*found, strict=True) if found else ((), ())
        return " ".join(ids), " ".join(tokens)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> TokenizerFile:
    """The tokenizer of a file, built once per worker."""
    return TokenizerFile(path)


def _round_trips(path: str):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = tokenizer(path)
        for batch in batches:
            rows = [read.encode(text or "") for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [r[0] for r in rows], "decoded": [r[1] for r in rows]})

    return encode


def encoded_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, ids and decoded for every row of `docs` (doc_id, text), in any order.

    `ids` holds the text's token ids in decimal, joined by blanks; `decoded` is the text
    that they decode to. A null text counts as an empty one, which has no ids; repeated
    rows each get their row. Special tokens' strings in a text become their ids, as the
    tokenizers library does.
    """
    text_session(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_round_trips(tokenizer_path), "doc_id long, ids string, decoded string")
