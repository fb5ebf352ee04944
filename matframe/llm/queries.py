"""Jobs over a folder of tables: each applies one text operator to whole tables.

They need a folder of tokenizer files, which the environment variable
``TOKENIZER_DIR`` names unless a path is passed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matframe.llm.bpe import encode_documents
from matframe.llm.clusters import cluster_vectors
from matframe.llm.contamination import find_contamination
from matframe.llm.exact import exact_duplicates
from matframe.llm.language import identify_languages
from matframe.llm.line_chunks import repeated_chunks
from matframe.llm.near_copies import near_copies
from matframe.llm.neighbours import nearest_neighbours
from matframe.llm.quality import score_quality
from matframe.llm.substrings import remove_shared_strings
from matframe.llm.token_counts import count_tokens
from matframe.llm.whitening import whiten

#: A text counts as good from this score on.
GOOD_QUALITY = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """Stable fold of a document, from 0 to ``folds`` - 1."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def digest_of(words: Column) -> Column:
    return F.sha2(words, 256)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in 50-byte strings of an earlier one."""
    found = remove_shared_strings(table(spark, data_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near copies of every document."""
    return near_copies(table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts, and which document of each stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of lines in each document that an earlier one already holds."""
    return repeated_chunks(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; learned on three folds of four."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    found = identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items."""
    found = find_contamination(table(spark, data_dir, "documents"),
                               table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        digest_of(F.array_join("item_ids", ",")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_token_counts(spark: SparkSession, data_dir: str,
                          vocabulary: str | None = None) -> DataFrame:
    """Unigram token count of every document."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, data_dir, "documents"), path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; learned on four folds of five."""
    held_out = fold(5) == 0
    found = score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"),
                          ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode_documents(table(spark, data_dir, "documents"), path)
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        digest_of(F.array_join("token_ids", " ")).alias("ids_sha256"),
                        digest_of(F.col("decoded")).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, after ten rounds of moving their centroids."""
    return cluster_vectors(table(spark, data_dir, "embeddings"), clusters=8, rounds=10)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along its sixteen leading components, each of unit variance."""
    return whiten(table(spark, data_dir, "embeddings"), components=16)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0, k=10)
