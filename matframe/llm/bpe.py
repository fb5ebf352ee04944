"""Byte-pair encoding and decoding of documents by speculation and verification.

For every distinct word a greedy longest match proposes tokens.  A proposal is
the true encoding exactly when no merge would ever have joined two neighbouring
tokens, so one vectorized check over all adjacent pairs settles most words.
Only words that fail it are merged pair by pair.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from matframe.llm.texts import map_texts
from matframe.session import ship_with_tasks

ship_with_tasks(__name__)

WORD_END = "</w>"
NEVER = np.int64(1 << 40)
#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


def load_vocabulary(path: str) -> dict:
    """Read a word-level BPE file (lower case, word ends marked ``</w>``) into plain tables."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids: dict[str, int] = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    size = max([*ids.values(), *special.values()]) + 1
    first, last = np.arange(size), np.arange(size)
    made = np.full(size, -1, np.int64)
    merges = {}
    for rank, merge in enumerate(spec["model"]["merges"]):
        a, b = merge if isinstance(merge, list) else merge.split(" ")
        whole = ids[a + b]
        merges[ids[a] * size + ids[b]] = (rank, whole)
        if made[whole] < 0:
            first[whole], last[whole], made[whole] = ids[a], ids[b], rank
    codes = np.array(sorted(merges), np.int64)
    shown = [""] * size
    for token, i in chain(ids.items(), special.items()):
        shown[i] = token
    table = {"ids": ids, "special": special, "size": size, "merges": merges, "shown": shown,
             "first": first, "last": last, "made": made, "codes": codes,
             "ranks": np.array([merges[c][0] for c in codes.tolist()], np.int64),
             "wholes": np.array([merges[c][1] for c in codes.tolist()], np.int64),
             "bytes": {b: c for b, c in byte_characters().items() if chr(b) != c}, "words": {}}
    inner, closing = {}, {}
    for token, i in ids.items():
        ends = token.endswith(WORD_END) and token != WORD_END
        text = token[:-len(WORD_END)] if ends else token
        if len(text) == 1 or merge_exactly(text, table, ends) == (i,):
            (closing if ends else inner)[text] = i
    reach: dict[str, int] = {}
    for text in chain(inner, closing):
        reach[text[:2]] = max(reach.get(text[:2], 1), len(text))
    alone, last_one = np.zeros(512, np.int64), np.zeros(512, np.int64)
    for c in byte_characters().values():
        alone[ord(c)], last_one[ord(c)] = ids[c], ids[c + WORD_END]
    return table | {"inner": inner, "closing": closing, "reach": reach,
                    "alone": alone, "last_one": last_one}


def merge_exactly(word: str, table: dict, ends: bool = True) -> tuple[int, ...]:
    """Merge a word's characters pair by pair, lowest rank first, leftmost first."""
    ids, merges, size = table["ids"], table["merges"], table["size"]
    parts = [ids[c] for c in word[:-1]] + [ids[word[-1] + WORD_END if ends else word[-1]]]
    count = len(parts)
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    heap = []
    for i in range(count - 1):
        if found := merges.get(parts[i] * size + parts[i + 1]):
            heap.append((found[0], i, parts[i], parts[i + 1], found[1]))
    heapq.heapify(heap)
    while heap:
        _, i, a, b, whole = heapq.heappop(heap)
        j = after[i]
        if parts[i] != a or j >= count or parts[j] != b:
            continue
        parts[i], parts[j], after[i] = whole, -1, after[j]
        if after[j] < count:
            before[after[j]] = i
            if found := merges.get(whole * size + parts[after[j]]):
                heapq.heappush(heap, (found[0], i, whole, parts[after[j]], found[1]))
        if (k := before[i]) >= 0 and (found := merges.get(parts[k] * size + whole)):
            heapq.heappush(heap, (found[0], k, parts[k], whole, found[1]))
    return tuple(p for p in parts if p >= 0)


def pair_ranks(left: np.ndarray, right: np.ndarray, table: dict):
    """Merge rank of each pair of tokens (NEVER if they do not merge) and its place."""
    code = left * table["size"] + right
    at = np.minimum(np.searchsorted(table["codes"], code), len(table["codes"]) - 1)
    return np.where(table["codes"][at] == code, table["ranks"][at], NEVER), at


def merge_together(words: list[str], table: dict) -> list[list[int]]:
    """Merge many short words at once: each step joins the best pair of every word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    symbols = table["alone"][code]
    symbols[ends - 1] = table["last_one"][code[ends - 1]]
    width = int(lengths.max())
    parts = np.full((len(words), width + 1), -1, np.int64)
    parts[:, :width][np.arange(width) < lengths[:, None]] = symbols
    ranks = pair_ranks(parts[:, :-1], parts[:, 1:], table)[0]
    ranks[np.arange(width) >= lengths[:, None] - 1] = NEVER
    ranks = np.pad(ranks, ((0, 0), (0, 1)), constant_values=NEVER)
    done, rows, columns = np.empty_like(parts), np.arange(len(words)), np.arange(width + 1)
    while len(rows):
        at = ranks.argmin(1)
        live = ranks[np.arange(len(rows)), at] < NEVER
        if not live.all():
            done[rows[~live]] = parts[~live]
            rows, at, parts, ranks = rows[live], at[live], parts[live], ranks[live]
        own = np.arange(len(rows))
        whole = table["wholes"][pair_ranks(parts[own, at], parts[own, at + 1], table)[1]]
        source = np.minimum(columns + (columns > at[:, None]), width)
        parts, ranks = (np.take_along_axis(x, source, 1) for x in (parts, ranks))
        parts[:, -1], parts[own, at] = -1, whole
        after = parts[own, at + 1]
        ranks[own, at] = np.where(after >= 0, pair_ranks(whole, after, table)[0], NEVER)
        inner = np.flatnonzero(at)
        ranks[inner, at[inner] - 1] = pair_ranks(parts[inner, at[inner] - 1], whole[inner], table)[0]
    ends = np.cumsum((done >= 0).sum(1)).tolist()
    flat = done[done >= 0].tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


def propose(word: str, table: dict) -> list[int]:
    """Greedy longest match from the left."""
    inner, closing, reach = table["inner"], table["closing"], table["reach"]
    out, start, end = [], 0, len(word)
    while start < end:
        stop = start + reach.get(word[start:start + 2], 1)
        if stop >= end:
            stop = end
            if (token := closing.get(word[start:])) is not None:
                out.append(token)
                break
            stop -= 1 if stop - start > 1 else 0
        while (token := inner.get(word[start:stop])) is None:
            stop -= 1
        out.append(token)
        start = stop
    return out


def joined_by_merge(left: np.ndarray, right: np.ndarray, table: dict) -> np.ndarray:
    """Whether merging would ever have joined each left token to its right neighbour.

    While a token grows, the symbol at its edge runs through its last (or
    first) parts.  Two edge symbols merge across the border if their merge
    ranks before the merge that absorbs either; on equal ranks the leftmost
    pair goes first.
    """
    clash = np.zeros(len(left), bool)
    a, a_gone = left, np.full(len(left), NEVER)
    while (a_gone >= 0).any():
        b, b_gone = right, np.full(len(left), NEVER)
        while (b_gone >= 0).any():
            rank, _ = pair_ranks(a, b, table)
            clash |= (rank < a_gone) & (rank <= b_gone)
            b, b_gone = table["first"][b], np.where(b_gone >= 0, table["made"][b], -1)
        a, a_gone = table["last"][a], np.where(a_gone >= 0, table["made"][a], -1)
    return clash


def encode_words(words: list[str], table: dict) -> list[tuple[int, ...]]:
    """Tokens of each word: greedy proposals, one check of all neighbours, exact repairs."""
    plain = lambda w: w.isascii() and w.isprintable()
    spelled = [w if plain(w) else w.encode().decode("latin-1").translate(table["bytes"])
               for w in words]
    proposed = [propose(w, table) for w in spelled]
    lengths = np.fromiter(map(len, proposed), np.int64, len(words))
    tokens = np.fromiter(chain.from_iterable(proposed), np.int64, int(lengths.sum()))
    owner = np.repeat(np.arange(len(words)), lengths)
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    pairs, where = np.unique(tokens[inside] * table["size"] + tokens[inside + 1],
                             return_inverse=True)
    if len(pairs):
        clash = joined_by_merge(pairs // table["size"], pairs % table["size"], table)
        failed = np.unique(owner[inside[clash[where]]]).tolist()
        failed.sort(key=lambda i: len(spelled[i]))
        short = [i for i in failed if len(spelled[i]) <= 40]
        for start in range(0, len(short), 5000):
            part = short[start:start + 5000]
            for i, merged in zip(part, merge_together([spelled[i] for i in part], table)):
                proposed[i] = merged
        for i in failed[len(short):]:
            proposed[i] = merge_exactly(spelled[i], table)
    return list(map(tuple, proposed))


#: A word is a contraction, a run of letters, one digit or a run of other characters.
WORD = r"{letter}+|{digit}|'(?:s|t|re|ve|m|ll|d)|[^\s{rest}]+"
ASCII_WORD = re.compile(WORD.format(letter="[a-z]", digit="[0-9]", rest="a-z0-9"), re.ASCII)
ANY_WORD = regex.compile(WORD.format(letter=r"\p{L}", digit=r"\p{N}", rest=r"\p{L}\p{N}"))


def learn_pieces(pieces: list[str], table: dict) -> None:
    """Split pieces that are new to this worker into words and remember their tokens."""
    known = table["words"]
    split = [(ASCII_WORD if p.isascii() else ANY_WORD).findall(p) for p in pieces]
    if new := list(set(chain.from_iterable(split)).difference(known)):
        known.update(zip(new, encode_words(new, table)))
    for piece, words in zip(pieces, split):
        if words != [piece]:
            known[piece] = tuple(chain.from_iterable(map(known.__getitem__, words)))


def text_pieces(text: str, special: re.Pattern, ids: dict[str, int]) -> list:
    """Normalized stretches between spaces; a special token stands as its id."""
    pieces: list = []
    start = 0
    for found in [*special.finditer(text), None]:
        part = text[start:found.start() if found else len(text)]
        if not part.isascii():  # sigma: character by character, so without its final form
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
        pieces += part.lower().replace("\n", " ").split(" ")
        if found:
            pieces.append(ids[found[0]])
            start = found.end()
    return pieces


def encode_texts(texts: list[str], table: dict) -> list[list[int]]:
    """Token ids of each text."""
    special = re.compile("|".join(map(re.escape, table["special"])) or r"(?!)")
    split = [text_pieces(text, special, table["special"]) for text in texts]
    known = table["words"]
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    if not known:
        known.update({i: (i,) for i in table["special"].values()})
    found = [list(map(known.get, pieces)) for pieces in split]
    new = {p for pieces, tokens in zip(split, found) for p, t in zip(pieces, tokens) if t is None}
    if new:
        learn_pieces(list(new), table)
        found = [[known[p] if t is None else t for p, t in zip(pieces, tokens)]
                 for pieces, tokens in zip(split, found)]
    return [list(chain.from_iterable(tokens)) for tokens in found]


def encode_documents(docs: DataFrame, vocabulary: str,
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode the whole ``text`` of every document and decode the ids again.

    Returns the columns ``keep``, ``token_ids`` and ``decoded`` (the tokens joined by
    spaces, as the vocabulary defines no other decoder).  A null or empty text
    has no tokens and decodes to the empty text.  Only the driver reads the
    file ``vocabulary``; its tables, bounded by the vocabulary's size, are
    broadcast.
    """
    table = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary))

    def encode(texts):
        tokens = encode_texts(texts, table.value)
        ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
        flat = np.fromiter(chain.from_iterable(tokens), np.int32, int(ends[-1]))
        shown = table.value["shown"].__getitem__
        return pa.ListArray.from_arrays(ends, flat), [" ".join(map(shown, t)) for t in tokens]

    return map_texts(docs, encode, "token_ids array<int>, decoded string", keep)
