"""Near copies: documents whose sets of word shingles have a high Jaccard similarity.

Candidates come from chosen paths.  Starting from the run's number, a document
extends each of its paths by the few shingles that a hash of path and shingle
selects; similar documents select the same ones.  Where few documents end on a
common path, they are compared by sketches.  Where many do, those nearly equal
to another one are linked to it and leave, and if many are left, they extend
the path further.  Each run adds to the recall.  Sets that hang together this
way are then compared exactly, a block at a time.
"""

from __future__ import annotations

from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matframe.llm.texts import map_texts, mix, packed, unpacked
from matframe.session import ensure_checkpoint_dir, ship_with_tasks

ship_with_tasks(__name__)

#: Values in a sketch, 16 bits each, and the share of equal ones that makes a candidate.
SKETCH, PROMISING = 32, 0.5
#: Share of equal values from which one set can stand for another.  Sets with a similarity
#: of 0.8 then have stand-ins with one of at least 0.6, which still makes them candidates.
INTERCHANGEABLE = 0.9
#: Crowded paths or their sets, up to 16 bytes each, that may be sent to every task instead of
#: joined by a shuffle.
SMALL_TABLE = 500_000


def shingles(text: str, words: int) -> np.ndarray:
    """Distinct hashes of runs of ``words`` lower-cased words; a shorter text is one run."""
    found = text.lower().encode().split()
    codes = np.fromiter(map(crc32, found), np.uint64, len(found))
    if not len(codes):
        return codes
    size = min(words, len(codes))
    out = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(31) + codes[i:len(out) + i])
    return np.unique(out)


def chosen_paths(tokens: np.ndarray, runs: int, depth: int,
                 similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All paths of ``depth`` tokens that a set chooses, over every run.

    Returns for each of them the path without its last token, and the path.
    """
    limit = np.uint64(min(2.0 ** 63 / (similarity * len(tokens)) * 2, 2.0 ** 64 - 2048))
    before = paths = mix(np.arange(1, runs + 1, dtype=np.uint64))
    for _ in range(depth):
        values = mix(paths[:, None] ^ tokens)
        chosen = values < limit
        before = paths[np.nonzero(chosen)[0]]
        paths = mix(values[chosen] ^ np.uint64(0x9E3779B97F4A7C15))
    return before.view(np.int64), paths.view(np.int64)


def linked_groups(alike, count: int, chain: bool = True) -> np.ndarray:
    """First member of each member's group.

    ``alike(some, others)`` tells which of the others are like any of some.  A
    member with a group is not compared with later ones again, so one large
    group takes about one comparison a member.  Without ``chain``, all members
    are like the first one itself.
    """
    group = np.full(count, -1)
    for first in range(count):
        if group[first] >= 0:
            continue
        group[first] = first
        front, rest = np.array([first]), np.flatnonzero(group < 0)
        while len(front) and len(rest):
            near = alike(front[:64], rest)
            group[rest[near]] = first
            front = np.concatenate([front[64:], rest[near]]) if chain else front[64:]
            rest = rest[~near]
    return group


def grouped_by_sketch(sketches: list[bytes], share: float, chain: bool = True) -> np.ndarray:
    """Groups of sets that have at least ``share`` of their sketches in common."""
    values = np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, SKETCH)
    return linked_groups(lambda some, others: (
        (values[some][:, None] == values[others]).mean(2) >= share).any(0), len(values), chain)


def linked_on_paths(paths: DataFrame) -> DataFrame:
    """Links (a, b) between sets (path, id, sketch) that are promising and share a path."""

    def link(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            path = table["path"].to_numpy()
            last = int(np.searchsorted(path, path[-1])) if len(path) else 0
            yield from pairs_in(table.slice(0, last))
            rest = table.slice(last).combine_chunks()
        if rest is not None:
            yield from pairs_in(rest)

    def pairs_in(table):
        path, ids = table["path"].to_numpy(), table["id"].to_numpy()
        borders = np.concatenate([[0], np.flatnonzero(path[1:] != path[:-1]) + 1, [len(path)]])
        found = []
        for i in np.flatnonzero(np.diff(borders) > 1).tolist():
            members = slice(int(borders[i]), int(borders[i + 1]))
            group = grouped_by_sketch(table["sketch"][members].to_pylist(), PROMISING)
            other = group != np.arange(len(group))
            found.append((ids[members][other], ids[members][group[other]]))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    rows = paths.select("path", "id", "sketch").repartition("path").sortWithinPartitions("path")
    return rows.mapInArrow(link, "a bigint, b bigint").distinct()


def with_stand_ins(crowded: DataFrame, bucket: int) -> DataFrame:
    """Find for each set (path, id, sketch, sets) one that can stand for it, perhaps itself.

    The sets of a path are dealt to groups of about ``bucket``, so no task gets them all.
    """

    def choose(table):
        group = grouped_by_sketch(table["sketch"].to_pylist(), INTERCHANGEABLE, chain=False)
        return table.select(["path", "id", "sketch"]).append_column(
            "stand_in", pa.array(table["id"].to_numpy()[group]))

    part = F.expr(f"pmod(xxhash64(id), cast(ceil(sets / {bucket}) as bigint))")
    return crowded.withColumn("part", part).groupBy("path", "part").applyInArrow(
        choose, "path bigint, id bigint, sketch binary, stand_in bigint")


def candidate_links(paths: DataFrame, extend, bucket: int, levels: int) -> DataFrame:
    """Links (a, b) between sets (path, id, sketch) that may be similar.

    A path with more than ``bucket`` sets is split: ``extend(paths, level)``
    makes its paths one token longer, up to ``levels`` times.  What is still
    together then is compared whole.
    """

    def split(rows):
        crowds = rows.groupBy("path").agg(F.count("*").alias("sets")).filter(
            F.col("sets") > bucket).checkpoint()
        number = crowds.count()
        if not number:
            return rows, None
        if number <= SMALL_TABLE:
            crowds = F.broadcast(crowds)
        return rows.join(crowds, "path", "left_anti"), rows.join(crowds, "path")

    links = []
    for level in range(1, levels + 1):
        few, many = split(paths)
        links.append(linked_on_paths(few))
        if many is None:
            break
        dealt = with_stand_ins(many, bucket).checkpoint()
        links.append(dealt.filter("id != stand_in").select(
            F.col("id").alias("a"), F.col("stand_in").alias("b")))
        few, many = split(dealt.filter("id = stand_in").drop("stand_in"))
        links.append(linked_on_paths(few))
        if many is None:
            break
        paths = extend(many.drop("sets"), level).checkpoint()
    else:
        links.append(linked_on_paths(paths))
    return reduce(DataFrame.union, links).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest id (root) that each id of ``links`` (a, b) is connected with."""
    both = links.select(F.inline(F.expr(
        "array(named_struct('a', a, 'b', b), named_struct('a', b, 'b', a))"))).checkpoint()
    roots = both.groupBy(F.col("a").alias("id")).agg(
        F.least("id", F.min("b")).alias("root")).checkpoint()
    while True:
        near = both.join(roots, both.b == roots.id).groupBy("a").agg(F.min("root").alias("near"))
        step = roots.join(near, roots.id == near.a).select(
            "id", F.least("root", "near").alias("root"), (F.col("near") < F.col("root")).alias("moved"))
        # A root that has itself moved on takes its followers along.
        ahead = step.select(F.col("id").alias("at"), F.col("root").alias("next"))
        step = step.join(ahead, step.root == ahead["at"], "left").select(
            "id", F.coalesce("next", "root").alias("root"), "moved").checkpoint()
        if step.filter("moved").isEmpty():
            return step.select("id", "root")
        roots = step.select("id", "root")


def exact_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Compare sets (first, second, side, id, copies, tokens) within each pair of blocks.

    Returns id, n_links (documents, copies included) and the smallest id that
    it hangs together with there.
    """

    def compare(table):
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        tokens = [np.frombuffer(t, np.uint64) for t in table["tokens"].to_pylist()]
        sizes = np.array([len(t) for t in tokens])
        _, codes, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(ids)), sizes)
        shared = counts[codes] > 1
        place = np.cumsum(counts > 1) - 1
        owner, column = owner[shared], place[codes[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            part = slice(*np.searchsorted(column, [start, start + 4096]))
            has = np.zeros((len(ids), 4096), np.float32)
            has[owner[part], column[part] - start] = 1
            common += has @ has.T
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
        np.fill_diagonal(linked, False)
        if table["first"][0].as_py() != table["second"][0].as_py():
            side = table["side"].to_numpy()
            linked &= side[:, None] != side
        group = linked_groups(lambda some, others: linked[np.ix_(some, others)].any(0), len(ids))
        root = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(root, group, ids)
        return pa.table({"id": ids, "n_links": (linked @ copies).astype(np.int64), "root": root[group]})

    return sets.groupBy("component", "first", "second").applyInArrow(
        compare, "id bigint, n_links bigint, root bigint")


def near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8, runs: int = 14,
                depth: int = 3, block: int = 1000, bucket: int = 1000,
                levels: int = 4) -> DataFrame:
    """Class and number of links of each document of ``docs`` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their shingles of
    ``words`` words is at least ``similarity``; classes are what links connect.
    Returns doc_id, class_id (the smallest doc_id of the class) and n_links.
    Texts without a word, nulls among them, are copies of one another.  A row
    without doc_id is left out.  A pair just at the limit is missed by all
    ``runs`` with a chance of about 0.56 ** runs.  Paths start with ``depth``
    shingles and take up to ``levels`` more while over ``bucket`` different
    sets share them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.filter("doc_id is not null")
    seeds = mix(np.arange(1000, 1000 + SKETCH, dtype=np.uint64))[:, None]

    def summarise(texts):
        keys, sketches, paths = [], [], []
        for text in texts:
            tokens = shingles(text, words)
            sums = [tokens.sum(dtype=np.uint64), mix(tokens).sum(dtype=np.uint64)]
            keys.append(np.array(sums, np.uint64).tobytes())
            if len(tokens):
                lowest = mix(tokens ^ seeds).min(1)
                sketches.append((lowest & np.uint64(0xFFFF)).astype(np.uint16).tobytes())
                paths.append(np.unique(chosen_paths(tokens, runs, depth, similarity)[1]))
            else:
                sketches.append(b"")
                paths.append(np.zeros(0, np.int64))
        return keys, sketches, pa.array(paths, pa.list_(pa.int64()))

    seen = map_texts(docs, summarise, "set binary, sketch binary, paths array<bigint>").checkpoint()
    sets = seen.groupBy("set").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    firsts = seen.join(sets, "set").filter("doc_id = id").dropDuplicates(["id"])
    paths = firsts.select("id", "sketch", F.explode("paths").alias("path"))
    whole = docs.select("doc_id", "text").dropDuplicates(["doc_id"])

    def extend(crowded, level):
        def steps(texts):
            found = [chosen_paths(shingles(t, words), runs, depth + level, similarity) for t in texts]
            return [pa.array(part, pa.list_(pa.int64())) for part in zip(*found)]

        # Only texts that are still crowded move, and none where the ids fit into every task.
        ids = crowded.select(F.col("id").alias("doc_id")).distinct().checkpoint()
        if ids.count() <= SMALL_TABLE:
            ids = F.broadcast(ids)
        texts = docs.select("doc_id", "text").join(ids, "doc_id")
        longer = map_texts(texts, steps, "path array<bigint>, next array<bigint>")
        longer = longer.select(F.col("doc_id").alias("id"), F.inline(F.arrays_zip("path", "next"))).distinct()
        return crowded.join(longer, ["id", "path"]).select(F.col("next").alias("path"), "id", "sketch")

    found = components(candidate_links(paths, extend, bucket, levels))
    width = found.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    found = found.join(width, "root").join(sets, "id")
    texts = whole.join(found, F.expr("doc_id = id"))
    tokens = map_texts(texts, lambda ts: [[shingles(t, words).tobytes() for t in ts]],
                       "tokens binary", ("id", "root", "blocks", "copies"))
    tokens = tokens.withColumn("side", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    tokens = tokens.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    compared = exact_links(tokens.select(
        F.col("root").alias("component"), F.least("side", "other").alias("first"),
        F.greatest("side", "other").alias("second"), "side", "id", "copies", "tokens"),
        similarity).checkpoint()
    classes = components(compared.filter("id != root").select(F.col("id").alias("a"),
                                                              F.col("root").alias("b")))
    links = compared.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    known = sets.join(links, "id", "left").join(classes, "id", "left").select(
        "set", F.coalesce("root", "id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return seen.select("doc_id", "set").join(known, "set").select("doc_id", "class_id", "n_links")


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest doc_id of each class, and rows without doc_id."""
    others = near_copies(docs, **options).filter("doc_id != class_id").select("doc_id")
    return unpacked(packed(docs).join(others, "doc_id", "left_anti"))
