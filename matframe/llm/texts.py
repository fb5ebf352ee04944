"""Helpers shared by the text operators: Arrow batches, blocks and hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matframe.session import ship_with_tasks

ship_with_tasks(__name__)

#: A-Z as one string, for lower-casing that leaves every other character alone.
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(column) -> Column:
    """Lower-case A-Z only; null counts as the empty text."""
    return F.translate(F.coalesce(column, F.lit("")), UPPER, UPPER.lower())


def text_slices(column, limit: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Split a column of texts into lists of about ``limit`` characters.

    Yields each list with its first row number.  A null text becomes the empty
    text.  One longer text forms its own list.
    """
    texts = ["" if text is None else text for text in column.to_pylist()]
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit or i == len(texts) - 1:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0


def block_count(docs: DataFrame, text: str = "text", block_bytes: int = 24 << 20) -> int:
    """How many blocks of about ``block_bytes`` of text the documents fill."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    spread = docs.sparkSession.sparkContext.defaultParallelism
    return max(spread, math.ceil(total / block_bytes))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def map_texts(docs: DataFrame, work, schema: str, keep: tuple[str, ...] = ("doc_id",),
              text_col: str = "text") -> DataFrame:
    """Apply ``work`` to lists of whole texts inside tasks; one output row per document.

    ``work`` takes a list of texts (null counts as empty) and returns one
    Arrow array or sequence per column of ``schema``; the columns ``keep``
    pass through unchanged.
    """
    output = StructType([docs.schema[c] for c in keep] + StructType.fromDDL(schema).fields)
    rows = docs.select(*keep, F.col(text_col).alias("_text"))

    def run(batches):
        for batch in batches:
            for start, texts in text_slices(batch.column(len(keep))):
                columns = [batch.column(i).slice(start, len(texts)) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, work(texts))], output.names)

    return rows.mapInArrow(run, output)


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all columns as one, ``row``, so that none clashes with a work column."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def unpacked(rows: DataFrame, text: str | None = None, changed: str | None = None) -> DataFrame:
    """The columns inside ``row``; where ``changed`` holds, with the new ``text`` and its length."""
    row = F.col("row")
    if text:
        fields = {f.name: f.dataType for f in rows.schema["row"].dataType.fields}
        new = {"text": F.col(text), "n_chars": F.length(text)}
        for name in new.keys() & fields.keys():
            row = row.withField(name, F.when(F.col(changed), new[name]).otherwise(
                F.col("row")[name]).cast(fields[name]))
    return rows.select(row.alias("row")).select("row.*")


def labelled_sample(docs: DataFrame, label: str, per_label: int, seed: int = 0) -> DataFrame:
    """At most ``per_label`` different texts of each label, chosen by a hash of text and seed.

    Labels with many rows are thinned before the choice, so no task gathers more
    than a few times ``per_label`` rows of one label.
    """
    rows = docs.filter(F.col(label).isNotNull()).select(label, "text")
    rows = rows.withColumn("_order", F.xxhash64(F.lit(seed), "text"))
    counts = rows.groupBy(label).agg(F.count_distinct("_order").alias("_count"))
    near = F.pmod("_order", F.lit(1_000_003)) < 1_000_003 * (4 * per_label + 100) / F.col("_count")
    order = Window.partitionBy(label).orderBy("_order", "text")
    return rows.join(F.broadcast(counts), label).filter(near).select(
        label, "text", "_order").distinct().withColumn(
        "_rank", F.row_number().over(order)).filter(F.col("_rank") <= per_label).select(label, "text")


def in_blocks(docs: DataFrame, blocks: int, *more: Column) -> DataFrame:
    """doc_id, text and ``more`` columns with a block number that spreads hot ids and texts."""
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    return docs.select("doc_id", "text", *more, block.alias("block"))


def by_owner(keys: np.ndarray, owners: int) -> list[tuple[int, slice]]:
    """Slices of sorted 64-bit keys that belong to each owner of a range of keys."""
    width = np.uint64(2 ** 64 // owners)
    starts = np.searchsorted(keys, np.arange(owners, dtype=np.uint64) * width)
    ends = [*starts[1:].tolist(), len(keys)]
    return [(i, slice(a, b)) for i, (a, b) in enumerate(zip(starts.tolist(), ends)) if a < b]


def ask_owners(questions: DataFrame, answer, values: type) -> DataFrame:
    """Answer what blocks ask about keys, each key by the one task that owns it.

    ``questions`` (block, owner, keys, values) packs sorted 64-bit keys and one
    value for each.  ``answer(keys, values)`` gets those of all blocks at once
    and returns one reply per key and a list of sums.  Returns block, owner,
    reply (packed in the order of the keys) and sums (once per owner).
    """

    def reply(table):
        keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        found, sums = answer(np.concatenate(keys), np.concatenate(
            [np.frombuffer(v, values) for v in table["values"].to_pylist()]))
        ends = np.cumsum([len(k) for k in keys])
        parts = [part.tobytes() for part in np.split(found, ends[:-1])]
        sums = pa.array([sums] + [None] * (len(parts) - 1), pa.list_(pa.int64()))
        return pa.table({"block": table["block"], "owner": table["owner"], "reply": parts,
                         "sums": sums})

    return questions.groupBy("owner").applyInArrow(
        reply, "block int, owner int, reply binary, sums array<bigint>")
