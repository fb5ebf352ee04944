"""Run the streaming jobs over a data folder and return their final tables.

Each call streams the whole source table to completion (``availableNow``)
into tables under the session's checkpoint folder, then reads them back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from matframe.functions.elements import ElementLookup
from matframe.plans import molecules as molecule_jobs
from matframe.session import ensure_checkpoint_dir
from matframe.sources.tables import read_table, table_path
from matframe.streaming import jobs


def _workdir(spark: SparkSession, name: str) -> str:
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def incremental_materials_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials table kept current from the streamed source collection."""
    work = _workdir(spark, "materials-upsert")
    jobs.upsert_materials(spark, table_path(data_dir, "summary"), os.path.join(work, "table"),
                          os.path.join(work, "checkpoint"))
    return jobs.current_materials(spark, os.path.join(work, "table"))


def stream_structure_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure feature table kept current from streamed structure lines."""
    work = _workdir(spark, "structure-ingest")
    jobs.ingest_structure_lines(spark, table_path(data_dir, "structure_lines"), os.path.join(work, "table"),
                                os.path.join(work, "quarantine"), os.path.join(work, "checkpoint"))
    return jobs.current_structure_features(spark, os.path.join(work, "table"))


def answer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to the streamed lookup requests, one per request."""
    work = _workdir(spark, "lookups")
    elements = ElementLookup.from_table(read_table(spark, data_dir, "elements"))
    jobs.answer_lookups(spark, table_path(data_dir, "lookups"), read_table(spark, data_dir, "examples"),
                        molecule_jobs.distinct_molecules(spark, data_dir), elements, os.path.join(work, "answers"),
                        os.path.join(work, "checkpoint"))
    return jobs.current_answers(spark, os.path.join(work, "answers"))
