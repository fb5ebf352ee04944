"""Removes byte strings that a document shares with an earlier one.

Each string of ``width`` bytes belongs to the smallest hash among its shorter
substrings, so equal strings meet at the task that owns this hash.  Documents
are cut into segments of neighbouring strings that belong together, and only
segments whose hash occurs in more than one document travel.  Owners sort the
suffixes of different segments by the difference-cover method and compare the
prefixes of neighbours; equal segments need no more than their smallest doc_id.
Where very many segments share a hash, as at the edges of a common passage, each
of their strings goes to the owner of its own hash instead, so no task gets them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matframe.llm.texts import ask_owners, block_count, by_owner, in_blocks, mix
from matframe.session import ship_with_tasks

ship_with_tasks(__name__)

#: Bytes whose hash places a string.
ANCHOR = 16
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))


def eight_bytes(data: bytes) -> np.ndarray:
    """The 64-bit number that starts at each byte; the end is padded."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,)).copy()


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Order of all suffixes of positive integers, by the difference cover {1, 2} modulo 3."""
    n = len(s)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    s = np.concatenate([s, np.zeros(4, np.int64)])
    pair = s[:-1] * (int(s.max()) + 1) + s[1:]
    if pair.max() >= 1 << 31:
        pair = np.unique(pair, return_inverse=True)[1]
    more = n % 3 == 1  # keeps the two halves of the sample apart
    sample = np.concatenate([np.arange(1, n + more, 3), np.arange(2, n + more, 3)])
    triple = pair[sample] * (int(s.max()) + 1) + s[sample + 2]
    names = np.unique(triple, return_inverse=True)[1] + 1
    if names.max() < len(names):
        order = suffix_array(names)
        names = np.empty(len(order), np.int64)
        names[order] = np.arange(1, len(order) + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    ordered = np.empty(len(sample), np.int64)
    ordered[names - 1] = sample
    ordered = ordered[ordered < n]
    rest = np.arange(0, n, 3)
    one = lambda at: s[at] * (n + 4) + rank[at + 1]
    two = lambda at: pair[at] * (n + 4) + rank[at + 2]
    rest = rest[np.argsort(one(rest), kind="stable")]
    before = (np.searchsorted(one(ordered[ordered % 3 == 1]), one(rest))
              + np.searchsorted(two(ordered[ordered % 3 == 2]), two(rest)))
    return np.insert(ordered, before, rest)


def segments(texts: list[bytes], width: int):
    """Cut texts, laid end to end, into segments of strings with one smallest hash.

    Returns the joined text and per segment its text number, first byte, end,
    hash and digest.
    """
    data = b"".join(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    count = len(data) - width + 1
    if count < 1:
        empty = np.zeros(0, np.int64)
        return data, empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    grams = mix(eight_bytes(data))
    least = mix(grams[:-8] ^ (grams[8:] * FACTOR))[:len(data) - ANCHOR + 1]
    span, wanted = 1, width - ANCHOR + 1
    while span < wanted:
        shift = min(span, wanted - span)
        least = np.minimum(least[:-shift], least[shift:])
        span += shift
    owner = np.repeat(np.arange(len(texts)), lengths)
    inside = owner[:count] == owner[width - 1:]
    cut = np.flatnonzero((least[1:] != least[:-1]) | (owner[1:count] != owner[:count - 1])
                         | (inside[1:] != inside[:-1])) + 1
    start, end = np.concatenate([[0], cut]), np.concatenate([cut, [count]])
    start, end = start[inside[start]], end[inside[start]] + width - 1
    powers = np.multiply.accumulate(np.full(len(data) + 1, FACTOR))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(grams * powers[:-1])])
    back = np.multiply.accumulate(np.full(len(data) + 1, INVERSE))
    digest = mix((sums[end - 7] - sums[start]) * back[start] + (end - start).astype(np.uint64))
    return data, owner[start], start, end, mix(least[start]), digest  # spread evenly again


def cut_block(table, width: int):
    """Segments of all documents of a block, slice by slice."""
    ids, texts = table["doc_id"].to_numpy(), table["text"]
    first = size = 0
    lengths = np.diff(np.append(0, np.cumsum([len(t.as_py() or "") for t in texts])))
    for i, length in enumerate(lengths.tolist()):
        size += length
        if size >= 500_000 or i == len(ids) - 1:
            part = [(t or "").encode() for t in texts.slice(first, i + 1 - first).to_pylist()]
            yield ids[first:i + 1], part, segments(part, width)
            first, size = i + 1, 0


def smallest(keys: np.ndarray, values: np.ndarray):
    """Distinct keys, where each key is among them, first places and smallest values."""
    distinct, first, where = np.unique(keys, return_index=True, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, where, values)
    return distinct, where, first, least


def earliest_by_string(data: bytes, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray,
                       width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of the segments of ``data``: its segment, and the smallest doc with it."""
    counts = ends - starts - width + 1
    segment = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[segment]
    number = np.full(len(data), -1)
    number[at] = np.arange(len(at))
    order = number[suffix_array(np.frombuffer(data, np.uint8).astype(np.int64) + 1)]
    order = order[order >= 0]
    grams, same = eight_bytes(data), np.ones(len(order) - 1, bool)
    for offset in [*range(0, width - 7, 8), width - 8]:
        value = grams[at[order] + offset]
        same &= value[1:] == value[:-1]
    heads = np.concatenate([[0], np.flatnonzero(~same) + 1])
    least = np.minimum.reduceat(docs[segment[order]], heads)
    out = np.empty(len(order), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(heads, len(order))))
    return segment, out


def match_segments(table, width: int):
    """At the owner: tell each block which of its strings an earlier document holds."""
    blocks = table["block"].to_pylist()
    fields = {name: [np.frombuffer(v, kind) for v in table[name].to_pylist()] for name, kind in (
        ("hashes", np.uint64), ("digests", np.uint64), ("docs", np.int64), ("lengths", np.int64))}
    source = np.repeat(np.arange(len(blocks)), [len(d) for d in fields["digests"]])
    hashes, digests, docs, lengths = (np.concatenate(v) for v in fields.values())
    ends = np.cumsum(lengths)
    data = b"".join(table["text"].to_pylist())
    distinct, where, first, least = smallest(digests, docs)
    order = np.argsort(hashes[first], kind="stable")
    group = hashes[first][order]
    heads = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1])
    sizes = np.diff(np.append(heads, len(group)))
    runs = [(np.flatnonzero(np.ones(len(distinct), bool)), np.zeros(len(distinct), np.int64), least)]
    mixed = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    if len(mixed):
        total = np.cumsum(lengths[first[mixed]])
        borders = np.cumsum(sizes)
        step = np.searchsorted(total, np.arange(1, total[-1] // 300_000 + 1) * 300_000)
        borders = np.unique(np.append(borders[np.searchsorted(borders, step)], len(mixed)))
        runs[0] = tuple(x[np.isin(runs[0][0], mixed, invert=True)] for x in runs[0])
        for a, b in zip([0, *borders.tolist()], borders.tolist()):
            part = mixed[a:b]
            size, end = lengths[first[part]], ends[first[part]]
            joined = b"".join(data[e - n:e] for e, n in zip(end.tolist(), size.tolist()))
            stops = np.cumsum(size)
            segment, found = earliest_by_string(joined, stops - size, stops, least[part], width)
            new = np.append(True, (segment[1:] != segment[:-1]) | (found[1:] != found[:-1]))
            at = np.flatnonzero(new)
            offset = at - np.searchsorted(segment, segment[at])
            runs.append((part[segment[at]], offset, found[at]))
    entry, offset, found = (np.concatenate(x) for x in zip(*runs))
    order = np.lexsort([offset, entry])
    entry, offset, found = entry[order], offset[order], found[order]
    begin = np.searchsorted(entry, np.arange(len(distinct)))
    count = np.diff(np.append(begin, len(entry)))
    lowest = np.minimum.reduceat(found, begin)
    told = lowest[where] < docs
    out = []
    for i, block in enumerate(blocks):
        mine = np.flatnonzero(told & (source == i)) if len(blocks) < 64 else None
        if mine is None:
            a, b = np.searchsorted(source, [i, i + 1])
            mine = a + np.flatnonzero(told[a:b])
        kinds = where[mine]
        rows = np.repeat(begin[kinds], count[kinds]) + (
            np.arange(count[kinds].sum()) - np.repeat(np.cumsum(count[kinds]) - count[kinds], count[kinds]))
        out.append((np.repeat(digests[mine], count[kinds]).tobytes(), offset[rows].tobytes(),
                    found[rows].tobytes()))
    digests, offsets, found = zip(*out)
    return pa.table({"block": table["block"], "digests": digests, "offsets": offsets, "found": found})


def strings_of(data: bytes, lengths: np.ndarray, digests: np.ndarray, docs: np.ndarray,
               width: int) -> np.ndarray:
    """Rows (hash, digest of the segment, offset there, doc) of all strings, sorted by hash."""
    counts = lengths - width + 1
    segment = np.repeat(np.arange(len(lengths)), counts)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(lengths) - lengths)[segment] + offset
    grams, key = eight_bytes(data), np.zeros(len(at), np.uint64)
    for step in [*range(0, width - 7, 8), width - 8]:
        key = mix(key * FACTOR + grams[at + step])
    rows = np.stack([key, digests[segment], offset.astype(np.uint64), docs[segment].view(np.uint64)], 1)
    return rows[np.argsort(key)]


def match_strings(table):
    """At the owner of single strings: tell each block which of them an earlier document holds.

    What lies before and after such a string in its segment is told to be the block's own.
    """
    rows = [np.frombuffer(v, np.int64).reshape(-1, 4) for v in table["strings"].to_pylist()]
    keys, docs = (np.concatenate([r[:, i] for r in rows]) for i in (0, 3))
    _, where, _, least = smallest(keys, docs)
    out, done = [], 0
    for part in rows:
        found = least[where[done:done + len(part)]]
        done += len(part)
        told = found < part[:, 3]
        _, digest, offset, own = part[told].T
        out.append((np.tile(digest, 3).tobytes(),
                    np.concatenate([np.zeros_like(offset), offset, offset + 1]).tobytes(),
                    np.concatenate([own, found[told], own]).tobytes()))
    digests, offsets, found = zip(*out)
    return pa.table({"block": table["block"], "digests": digests, "offsets": offsets, "found": found})


def match(table, width: int):
    """Answers of an owner to the segments and the single strings it was sent."""
    single = pc.greater(pc.binary_length(table["strings"]), 0)
    parts = [(match_strings, table.filter(single)),
             (lambda rows: match_segments(rows, width), table.filter(pc.invert(single)))]
    return pa.concat_tables([work(rows) for work, rows in parts if rows.num_rows])


def remove_shared_strings(docs: DataFrame, width: int = 50, crowd: int = 1 << 15) -> DataFrame:
    """Cut every byte out of ``docs`` (doc_id, text) that lies in a repeated string.

    A string of ``width`` bytes counts as repeated where a document with a
    smaller doc_id holds it too.  Strings are judged on the input and never
    cross documents.  Returns doc_id, n_bytes, n_removed, n_spans and kept (the
    remaining bytes).  A null text is empty.  A row without doc_id is left out.
    About ``crowd`` segments with one hash, at most, are compared in one task.
    """
    docs = docs.filter("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))
    blocks = block_count(docs)
    rows = in_blocks(docs, blocks)

    def ask(table):
        hashes, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for own, _, (_, owner, _, _, found, _) in cut_block(table, width):
            hashes.append(found)
            ids.append(own[owner])
        keys, where, first, least = smallest(np.concatenate(hashes), np.concatenate(ids))
        several = np.zeros(len(keys), np.uint8)
        several[where[np.concatenate(ids) != least[where]]] = 1
        # The lowest bit says whether several documents have the hash, the others how many
        # segments do, as a power of two.
        several += 2 * np.ceil(np.log2(np.bincount(where, minlength=len(keys)))).astype(np.uint8)
        parts = by_owner(keys, blocks)
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(parts), pa.int32()),
                         "owner": pa.array([i for i, _ in parts], pa.int32()),
                         "keys": pa.array([keys[s].tobytes() for _, s in parts], pa.binary()),
                         "values": pa.array([several[s].tobytes() for _, s in parts], pa.binary())})

    def in_several(keys, several):
        _, where, count = np.unique(keys, return_inverse=True, return_counts=True)
        shared = count + np.bincount(where, several & 1) > 1
        crowded = np.bincount(where, 2.0 ** (several >> 1)) > crowd
        return (shared * (1 + crowded))[where].astype(np.uint8), []

    asked = rows.groupBy("block").applyInArrow(ask, "block int, owner int, keys binary, values binary")
    shared = ask_owners(asked, in_several, np.uint8).drop("sums")

    def send(table, replies):
        flags = np.frombuffer(b"".join(replies.sort_by("owner")["reply"].to_pylist()), np.uint8)
        cuts = [(own[owner], data, start, end, found, digest)
                for own, _, (data, owner, start, end, found, digest) in cut_block(table, width)]
        keys = np.unique(np.concatenate([c[4] for c in cuts])) if cuts else np.zeros(0, np.uint64)
        crowded, keys = keys[flags == 2], keys[flags > 0]
        kept = []
        for ids, data, start, end, found, digest in cuts:
            place = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
            at = np.flatnonzero(keys[place] == found) if len(keys) else place[:0]
            distinct, _, first, least = smallest(digest[at], ids[at])
            at = at[first]
            kept.append((found[at], distinct, least, end[at] - start[at],
                         [data[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())]))
        hashes, digests, ids, lengths = (np.concatenate([k[i] for k in kept]) for i in range(4))
        texts = [t for k in kept for t in k[4]]
        distinct, _, first, least = smallest(digests, ids)
        order = np.argsort(hashes[first], kind="stable")
        first, least = first[order], least[order]
        single = np.isin(hashes[first], crowded)
        some = first[single]
        strings = strings_of(b"".join(texts[j] for j in some.tolist()), lengths[some], digests[some],
                             least[single], width)
        first, least = first[~single], least[~single]
        out = [(i, hashes[first[s]].tobytes(), digests[first[s]].tobytes(), least[s].tobytes(),
                lengths[first[s]].tobytes(), b"".join(texts[j] for j in first[s].tolist()), b"")
               for i, s in by_owner(hashes[first], blocks)]
        out += [(i, b"", b"", b"", b"", b"", strings[s].tobytes())
                for i, s in by_owner(strings[:, 0], blocks)]
        names = ["owner", "hashes", "digests", "docs", "lengths", "text", "strings"]
        columns = dict(zip(names, zip(*out))) if out else {name: [] for name in names}
        block = pa.array([table["block"][0].as_py()] * len(out), pa.int32())
        return pa.table({"block": block, "owner": pa.array(columns.pop("owner"), pa.int32()),
                         **{n: pa.array(v, pa.binary()) for n, v in columns.items()}})

    sent = rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        send, "block int, owner int, hashes binary, digests binary, docs binary, lengths binary, "
              "text binary, strings binary")
    earlier = sent.groupBy("owner").applyInArrow(
        lambda table: match(table, width),
        "block int, digests binary, offsets binary, found binary")

    def cut(table, replies):
        told, offsets, found = (np.frombuffer(b"".join(replies[name].to_pylist()), kind) for name, kind in (
            ("digests", np.uint64), ("offsets", np.int64), ("found", np.int64)))
        order = np.lexsort([found, offsets, told])
        told, offsets, found = told[order], offsets[order], found[order]
        new = np.append(True, (told[1:] != told[:-1]) | (offsets[1:] != offsets[:-1]))[:len(told)]
        told, offsets, found = told[new], offsets[new], found[new]
        cuts = list(cut_block(table, width))
        ids = np.concatenate([own[c[1]] for own, _, c in cuts])
        _, where, _, least = smallest(np.concatenate([c[5] for _, _, c in cuts]), ids)
        least, out, done = least[where], [], 0
        for own, texts, (data, owner, start, end, _, digest) in cuts:
            first, last = np.searchsorted(told, digest), np.searchsorted(told, digest, "right")
            count = last - first
            at = np.repeat(np.arange(len(start)), count)
            row = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + first[at]
            a = start[at] + offsets[row]
            following = np.append(row[1:], -1) == row + 1
            b = np.where(following & (np.append(at[1:], -1) == at),
                         start[at] + np.append(offsets, 0)[row + 1] + width - 1, end[at])
            gone = found[row] < own[owner[at]]
            whole = (count == 0) & (least[done:done + len(start)] < own[owner])
            done += len(start)
            edge = (np.bincount(np.concatenate([a[gone], start[whole]]), minlength=len(data) + 1)
                    - np.bincount(np.concatenate([b[gone], end[whole]]), minlength=len(data) + 1))
            removed, raw, begin = np.cumsum(edge)[:-1] > 0, np.frombuffer(data, np.uint8), 0
            for text in texts:
                mask = removed[begin:begin + len(text)]
                spans = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + int(mask[:1].sum())
                kept = raw[begin:begin + len(text)][~mask].tobytes() if spans else text
                out.append((len(text), len(text) - len(kept), spans, kept))
                begin += len(text)
        names = ["n_bytes", "n_removed", "n_spans", "kept"]
        return pa.table({"doc_id": table["doc_id"], **dict(zip(names, zip(*out)))})

    return rows.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
