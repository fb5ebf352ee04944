"""Exact duplicates of whole texts, found through an extendible-hash index.

Every distinct text has one entry, filed under the leading bits of its hash.
The directory doubles where a bucket would hold too many entries, so buckets
stay small at any size of the corpus.  The index lies in the shared checkpoint
folder, from where the lookup reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matframe.llm.texts import lower_ascii
from matframe.session import ensure_checkpoint_dir

#: The directory can double this often; it has at most 2 ** DEPTH places.
DEPTH = 16


def split_buckets(counts: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """Directory as (place, bucket): double wherever a bucket has over ``capacity`` entries."""
    out, open_buckets = [], [(0, 1 << DEPTH)]
    while open_buckets:
        first, width = open_buckets.pop()
        if width > 1 and sum(counts.get(i, 0) for i in range(first, first + width)) > capacity:
            half = width // 2
            open_buckets += [(first, half), (first + half, half)]
        else:
            out += [(place, first) for place in range(first, first + width)]
    return out


def exact_duplicates(docs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) that agree after lower-casing A-Z.

    Null counts as the empty text.  Returns per row doc_id, keep_id (the
    largest doc_id of the group), group_size, kept and text_sha256.  Rows that
    repeat both doc_id and text share one verdict; a null doc_id is kept only
    where its whole group has none.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select("doc_id", lower_ascii(F.col("text")).alias("body"))
    hashed = texts.withColumn("key", F.xxhash64("body"))
    place = F.shiftrightunsigned("key", 64 - DEPTH).cast("int")
    entries = hashed.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256")).checkpoint()
    counts = entries.groupBy(place.alias("place")).agg(F.approx_count_distinct("key").alias("n"))
    directory = spark.createDataFrame(
        split_buckets({r.place: r.n for r in counts.collect()}, capacity), "place int, bucket int")
    # Grouping by the bytes themselves tells texts apart whose hashes collide.
    links = hashed.groupBy("key", "body").agg(F.max("doc_id").alias("keep_id"),
                                              F.count("*").alias("group_size"))
    index = (links.select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
             .withColumn("place", place).join(F.broadcast(directory), "place")
             .repartition("bucket").sortWithinPartitions("bucket", "key").drop("place")
             .checkpoint())
    return entries.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
