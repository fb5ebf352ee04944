"""Finds and removes benchmark text with a suffix automaton of the test items.

The automaton accepts every run of words of every item.  While a document
streams through it, the length of the longest match that ends at each word is
known, and so is each window of item words that occurs there.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matframe.llm.texts import UPPER, map_texts, packed, unpacked
from matframe.session import ship_with_tasks

ship_with_tasks(__name__)

#: ASCII letters, digits and every character beyond ASCII make up words.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: The same as a byte table: A-Z lower-cased, all other ASCII characters blank.
BLANKED = bytes(b + 32 if chr(b) in UPPER else b if b >= 128 or chr(b).isalnum() else 32
                for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(BLANKED).split()


class ItemAutomaton:
    """Suffix automaton over the words of all items, kept apart by unique separators."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.window, self.names = window, [name for name, _ in items]
        texts = [words_of(text) for _, text in items]
        self.ids = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
        self.pairs = np.unique([self.ids[a] * len(self.ids) + self.ids[b]
                                for t in texts for a, b in zip(t, t[1:])]).astype(np.int64)
        self.maybe = np.zeros(1 << 22, bool)  # no pair that is absent here needs a search
        self.maybe[self.pairs & (len(self.maybe) - 1)] = True
        self.step, self.link, self.size = [{}], [-1], [0]
        last = 0
        coded = [[self.ids[w] for w in t] for t in texts]
        for i, words in enumerate(coded):
            for word in [*words, -2 - i]:
                last = self._extend(last, word)
        self.windows: dict[int, set[int]] = {}
        self.short: dict[int, dict[int, set[int]]] = {}
        self.least = min([window, *(len(t) for t in coded if t)])
        for i, words in enumerate(coded):
            state = length = 0
            for word in words:
                state, length = self.advance(state, length, word)
                if length >= window:
                    self.windows.setdefault(state, set()).add(i)
            if 0 < len(words) < window:
                self.short.setdefault(state, {}).setdefault(len(words), set()).add(i)
        self.has_short = [state in self.short for state in range(len(self.link))]
        for state in sorted(range(1, len(self.link)), key=self.size.__getitem__):
            self.has_short[state] |= self.has_short[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        step, link, size = self.step, self.link, self.size
        new = len(step)
        step.append({})
        link.append(0)
        size.append(size[last] + 1)
        at = last
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at >= 0:
            target = step[at][word]
            if size[target] != size[at] + 1:
                copy = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                size.append(size[at] + 1)
                link[target] = copy
                while at >= 0 and step[at].get(word) == target:
                    step[at][word] = copy
                    at = link[at]
                target = copy
            link[new] = target
        return new

    def advance(self, state: int, length: int, word: int) -> tuple[int, int]:
        """Follow one word; matches are cut to the window, the longest one needed."""
        while state and word not in self.step[state]:
            state = self.link[state]
            length = self.size[state]
        if word not in self.step[state]:
            return 0, 0
        state, length = self.step[state][word], min(length + 1, self.window)
        while self.size[self.link[state]] >= length:
            state = self.link[state]
        return state, length

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words lie in an occurring window, and the items of those windows.

        A match cannot cross two neighbours that no item holds side by side,
        so only stretches between such borders are followed.
        """
        coded = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        hit, found = np.zeros(len(words) + 1, np.int64), set()
        pair = np.where((coded[:-1] >= 0) & (coded[1:] >= 0),
                        coded[:-1] * len(self.ids) + coded[1:], -1)
        linked = self.maybe[pair & (len(self.maybe) - 1)]
        at = np.flatnonzero(linked)
        found_at = np.minimum(np.searchsorted(self.pairs, pair[at]), max(len(self.pairs) - 1, 0))
        linked[at] = self.pairs[found_at] == pair[at]
        borders = np.concatenate([[0], np.flatnonzero(~linked) + 1, [len(words)]])
        long = np.flatnonzero(np.diff(borders) >= self.least)
        for start, end in zip(borders[long].tolist(), borders[long + 1].tolist()):
            state = length = 0
            for i, word in enumerate(coded[start:end].tolist(), start + 1):
                state, length = self.advance(state, length, word)
                if length == self.window and state in self.windows:
                    hit[i - length] += 1
                    hit[i] -= 1
                    found |= self.windows[state]
                at = state
                while at and self.has_short[at]:
                    for size, items in self.short.get(at, {}).items():
                        if size <= length:
                            hit[i - size] += 1
                            hit[i] -= 1
                            found |= items
                    at = self.link[at]
        return np.cumsum(hit[:-1]) > 0, found


def automaton(docs: DataFrame, items: DataFrame, window: int, max_words: int):
    """Build the automaton on the driver and broadcast it, within ``max_words`` item words."""
    rows = items.filter("text is not null").selectExpr("string(item_id) as name", "text")
    words = rows.selectExpr("sum(size(split(text, ' ')))").first()[0] or 0
    if words > max_words:
        raise ValueError(f"the items hold {words} words; at most {max_words} fit one automaton")
    found = sorted((r.name or "", r.text) for r in rows.collect())
    built = ItemAutomaton(found, window)
    return docs.sparkSession.sparkContext.broadcast(vars(built))


def restore(state: dict) -> ItemAutomaton:
    out = ItemAutomaton.__new__(ItemAutomaton)
    out.__dict__ = state
    return out


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10,
                       max_words: int = 5_000_000) -> DataFrame:
    """Match every whole text of ``docs`` (doc_id, text) with ``items`` (item_id, text).

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  Returns doc_id, n_words, n_hit (words inside an occurring
    window) and item_ids (of those windows, sorted as strings).  A null text has
    no words; without items nothing is hit.
    """
    shared = automaton(docs, items, window, max_words)

    def scan(texts):
        known = restore(shared.value)
        sizes, hits, names = [], [], []
        for text in texts:
            words = words_of(text)
            hit, found = known.scan(words)
            sizes.append(len(words))
            hits.append(int(hit.sum()))
            names.append(sorted(known.names[i] for i in found))
        return sizes, hits, pa.array(names, pa.list_(pa.string()))

    return map_texts(docs, scan, "n_words bigint, n_hit bigint, item_ids array<string>")


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = 10,
                         max_share: float = 0.5, max_words: int = 5_000_000) -> DataFrame:
    """Cut benchmark windows out of ``docs``, keeping its columns.

    A document of which more than ``max_share`` of the words are hit is
    dropped.  Untouched texts, nulls among them, stay exactly as they are.
    """
    shared = automaton(docs, items, window, max_words)

    def clean(texts):
        known = restore(shared.value)
        out = []
        for text in texts:
            hit, _ = known.scan(words_of(text))
            if hit.any():
                spans = [m.span() for m in WORD.finditer(text)]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
                kept, start = [], 0
                for first, end in edges.reshape(-1, 2).tolist():
                    kept.append(text[start:spans[first][0]])
                    start = spans[end - 1][1]
                text = "".join([*kept, text[start:]]) if hit.mean() <= max_share else None
            out.append((text, bool(hit.any())))
        return pa.array([t for t, _ in out], pa.string()), [h for _, h in out]

    cleaned = map_texts(packed(docs), clean, "cleaned string, hit boolean", ("row",))
    return unpacked(cleaned.filter("cleaned is not null"), "cleaned", "hit")
