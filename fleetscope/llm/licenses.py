"""License notices in documents, found by patience alignment with known notices.

A notice and a stretch of text are aligned on the words that are unique in both: the
longest run of them that rises in both is kept, and the gaps between them are aligned the
same way. The share of the notice's words that find a partner is its coverage, so changed
names, dropped words or other line breaks do not hide a notice. The words that name the
license and its version, and clauses that only one of several variants has, must match exactly.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from math import floor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.license_texts import NOTICES, TELLING
from fleetscope.llm.tables import text_session

LEAST_COVERAGE = 0.8
WORD = re.compile(r"\w+(?:[.-]\w+)*")


def longest_rise(values: list[int]) -> list[int]:
    """Places of a longest strictly increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for at, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [value], [at]
    out, at = [], piles[-1] if piles else -1
    while at >= 0:
        out.append(at)
        at = before[at]
    return out[::-1]


def aligned(one: list[str], other: list[str], first: int = 0, second: int = 0) -> list[tuple[int, int]]:
    """Pairs of places of equal words in two lists, rising in both."""
    head = 0
    while head < min(len(one), len(other)) and one[head] == other[head]:
        head += 1
    tail = 0
    while tail < min(len(one), len(other)) - head and one[-1 - tail] == other[-1 - tail]:
        tail += 1
    out = [(first + k, second + k) for k in range(head)]
    a, b = one[head : len(one) - tail], other[head : len(other) - tail]
    if a and b:
        in_a, in_b = Counter(a), Counter(b)
        place = {w: k for k, w in enumerate(b) if in_b[w] == 1}
        unique = [(k, place[w]) for k, w in enumerate(a) if in_a[w] == 1 and w in place]
        anchors = [unique[k] for k in longest_rise([p for _, p in unique])]
        at_a = at_b = 0
        for x, y in [*anchors, (len(a), len(b))] if anchors else []:
            out += aligned(a[at_a:x], b[at_b:y], first + head + at_a, second + head + at_b)
            if x < len(a):
                out.append((first + head + x, second + head + y))
            at_a, at_b = x + 1, y + 1
    return out + [(first + len(one) - k, second + len(other) - k) for k in range(tail, 0, -1)]


class Notice:
    """A notice's words, the phrases in it that must stand word for word, and anchors.

    An anchor is a word with its places in the notice; any text that covers the notice has
    one of them: a word of the first phrase, or else rare words of the notice.
    """

    def __init__(self, name: str, text: str, coverage: float) -> None:
        self.name, spans = name, [m.span() for m in WORD.finditer(text)]
        self.words = [text[a:b].lower() for a, b in spans]
        within = lambda m: [k for k, (a, b) in enumerate(spans) if a < m.end() and b > m.start()]
        self.phrases = [within(m) for m in re.finditer(TELLING, text)]
        self.anchors: dict[str, list[int]] = {}
        if self.phrases:
            place = max(self.phrases[0], key=lambda k: len(self.words[k]))
            self.anchors[self.words[place]] = [place]
            return
        spare = floor((1 - coverage) * len(self.words) + 1e-9)
        for word in sorted(set(self.words), key=lambda w: (-len(w), w)):
            if sum(map(len, self.anchors.values())) <= spare:  # more places than may be missing
                self.anchors[word] = [k for k, w in enumerate(self.words) if w == word]

    def begins(self, words: list[str], places: dict[str, list[int]]) -> set[int]:
        """Where the notice may begin in a text; the first phrase must stand there whole."""
        found = {at - k for word, own in self.anchors.items() for k in own for at in places.get(word, [])}
        if not self.phrases:
            return found
        first, last = self.phrases[0][0], self.phrases[0][-1] + 1
        return {b for b in found if b + first >= 0 and words[b + first : b + last] == self.words[first:last]}

    def pairs(self, words: list[str], begin: int) -> list[tuple[int, int]]:
        """Places of the notice's words and their partners in a text; none if a phrase differs."""
        size, slack = len(self.words), len(self.words) // 4 + 1
        low, high = max(0, begin - slack), begin + size + slack
        if not self.phrases:
            return aligned(self.words, words[low:high], 0, low)
        first, last = self.phrases[0][0], self.phrases[0][-1] + 1
        out = aligned(self.words[:first], words[low : begin + first], 0, low) + [(k, begin + k) for k in range(first, last)]
        out += aligned(self.words[last:], words[begin + last : high], last, begin + last)
        partner = dict(out)
        whole = all(partner.get(k, -1) == partner.get(phrase[0], -2) + k - phrase[0] for phrase in self.phrases for k in phrase)
        return out if whole else []


class Scanner:
    def __init__(self, notices: dict[str, list[str]], coverage: float) -> None:
        self.coverage = coverage
        self.notices = [Notice(name, text, coverage) for name, texts in notices.items() for text in texts]
        self.anchors = {word for notice in self.notices for word in notice.anchors}

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """License, coverage, start and end of every notice in a text, none overlapping."""
        lower = (text or "").lower()
        if not any(word in lower for word in self.anchors):
            return []
        spans = [(m.start(), m.end()) for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        places: dict[str, list[int]] = {}
        for at, word in enumerate(words):
            if word in self.anchors:
                places.setdefault(word, []).append(at)
        found = set()
        for notice in self.notices if places else []:
            size = len(notice.words)
            for begin in notice.begins(words, places):
                pairs = notice.pairs(words, begin)
                if len(pairs) >= self.coverage * size:
                    found.add((-sum(map(len, notice.phrases)), -len(pairs) / size, -len(pairs), spans[pairs[0][1]][0], spans[pairs[-1][1]][1], notice.name))
        taken: list[tuple[str, float, int, int]] = []
        for _, share, _, start, end, name in sorted(found):
            if all(end <= s or start >= e for _, _, s, e in taken):
                taken.append((name, -share, start, end))
        return sorted(taken, key=lambda t: t[2])


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, coverage: float = LEAST_COVERAGE) -> DataFrame:
    """One row for each license notice in `docs` (doc_id, text).

    Columns: doc_id, license, coverage (share of the notice's words found, at least
    `coverage`), start and end (characters of the text), and notice, the text found. Where
    notices overlap, the one with the most telling words counts, then the best covered one. Null, empty and other texts without
    notices give no rows; repeated rows each give theirs.
    """
    text_session(docs.sparkSession)
    given = notices or NOTICES

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(given, coverage)
        for batch in batches:
            rows = [(d, *hit, t[hit[2] : hit[3]]) for d, t in zip(batch["doc_id"], batch["text"], strict=True) for hit in scanner.scan(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end", "notice"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(scan, "doc_id long, license string, coverage double, start long, end long, notice string")
