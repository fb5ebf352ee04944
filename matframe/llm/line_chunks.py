"""Removes runs of lines that repeat across a corpus.

A run counts if it has two lines or one long line.  Every place where such a
chunk can start is looked at, so a repeated passage is found whole wherever it
stands.  Of equal chunks only the first stays, and its lines are never cut, not
even as part of another chunk: all that is removed still stands whole elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matframe.llm.texts import packed, text_slices, unpacked
from matframe.session import ship_with_tasks

ship_with_tasks(__name__)


def chunks_of(text: str, least: int, words: int) -> Iterator[tuple[int, int, bytes]]:
    """First line, number of lines and digest of every chunk of a text.

    Any ``least`` neighbouring lines are a chunk, unless all are blank, and so
    is any line of ``words`` words or more.
    """
    lines = text.split("\n")
    for place, line in enumerate(lines):
        if len(line) >= 2 * words - 1 and len(line.split()) >= words:
            yield place, 1, blake2b(line.encode(), digest_size=16).digest()
        chunk = "\n".join(lines[place:place + least])
        if place + least <= len(lines) and chunk.strip():
            yield place, least, blake2b(chunk.encode(), digest_size=16).digest()


def line_chunks(docs: DataFrame, least: int, words: int) -> DataFrame:
    """One row per chunk: doc_id, place of its first line, number of lines, digest."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                ids = batch.column(0).slice(start, len(texts))
                found = [(row, *chunk) for row, text in enumerate(texts)
                         for chunk in chunks_of(text, least, words)]
                rows, places, lines, digests = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()),
                     pa.array(lines, pa.int32()), pa.array(digests, pa.binary())],
                    ["doc_id", "place", "lines", "digest"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, place int, lines int, digest binary")


def repeated_chunks(docs: DataFrame, least: int = 2, words: int = 50) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) in runs that repeat an earlier one.

    A run has ``least`` lines or more, or one line of ``words`` words or more.
    Returns doc_id, places (numbers of the lines to remove, from 0) and
    n_repeated (how many).  The first copy, by doc_id and then by place in the
    text, stays.  Rows that repeat a doc_id count as one document.  Null and
    empty texts have no chunks.
    """
    chunks = line_chunks(docs, least, words)
    first = chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("first"),
                                         F.count("*").alias("copies")).filter("copies > 1")
    stays = F.struct("doc_id", "place").eqNullSafe(F.col("first"))
    repeated = chunks.join(first.select("first", "digest"), "digest").select(
        "doc_id", stays.alias("stays"), F.expr("sequence(place, place + lines - 1)").alias("run"))
    runs = lambda test: F.flatten(F.collect_set(F.when(test, F.col("run"))))
    places = F.sort_array(F.array_except(runs(~F.col("stays")), runs(F.col("stays"))))
    return repeated.groupBy("doc_id").agg(places.alias("places")).withColumn(
        "n_repeated", F.size("places").cast("long")).filter("n_repeated > 0")


def remove_repeated_chunks(docs: DataFrame, least: int = 2, words: int = 50) -> DataFrame:
    """Cut repeated runs of lines out of ``docs``, keeping its columns.

    A document of which no text is left is dropped: all its lines stay
    elsewhere.  Every other document stays, unchanged if nothing in it repeats.
    """
    found = repeated_chunks(docs, least, words).select(F.col("doc_id").alias("id"), "places")
    marked = packed(docs).join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "row", "text", "places")

    def cut(batches):
        for batch in batches:
            texts, places = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for i, gone in enumerate(map(set, (p or [] for p in places))):
                if gone:
                    texts[i] = "\n".join(line for k, line in enumerate((texts[i] or "").split("\n")) if k not in gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array([bool(p) for p in places], pa.bool_())],
                ["row", "left", "changed"])

    schema = StructType([marked.schema["row"], *StructType.fromDDL("left string, changed boolean").fields])
    rows = marked.mapInArrow(cut, schema).filter("not changed or trim(left) != ''")
    return unpacked(rows, "left", "changed")
