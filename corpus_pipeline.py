"""Cleans and encodes a corpus: each stage reads what the one before it kept.

The first four stages return the columns of the documents table; the last one
returns token ids.  Stage results lie as Parquet in the session's shared
checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from matframe.llm.bpe import encode_documents
from matframe.llm.contamination import remove_contamination
from matframe.llm.language import UNDETERMINED, identify_languages
from matframe.llm.line_chunks import remove_repeated_chunks
from matframe.llm.near_copies import drop_near_copies
from matframe.llm.texts import packed, unpacked
from matframe.session import ensure_checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and texts without a letter.

    Documents of every language stay.  Texts with letters stay too where no row
    is labelled, so that no language can be told.
    """
    found = identify_languages(packed(docs), docs, keep=("row",))
    readable = (found.lang_pred != UNDETERMINED) | found.row.text.rlike(r"\p{L}")
    return unpacked(found.filter(readable))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out runs of lines that an earlier document holds."""
    return remove_repeated_chunks(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out windows of benchmark items."""
    return remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, vocabulary).select("doc_id", "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
