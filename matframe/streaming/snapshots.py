"""Versioned table snapshots written by streaming micro-batches.

A table folder holds one sub-folder per committed version, ``v=<n>``,
where ``n`` is the micro-batch id that produced it; Spark's ``_SUCCESS``
marker shows that a version is complete.  A micro-batch that Spark replays
after a failure finds its version already committed and does nothing, so
every batch is applied once across stops and restarts.  Merges used here
are idempotent anyway (earliest version wins), so a replay could not
change the result either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The newest committed version, or an empty table with ``schema``."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/v={versions[-1]}")


def merge_earliest(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: int, key: str,
                   order: list[str]) -> bool:
    """Merge ``batch`` into the table keeping, per key, the row smallest in ``order``.

    Returns False when this batch id was already committed.
    """
    versions = committed_versions(spark, table_dir)
    if versions and versions[-1] >= batch_id:
        return False
    current = latest(spark, table_dir, batch.schema)
    both = current.unionByName(batch)
    others = [c for c in batch.columns if c != key]
    merged = both.groupBy(key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_r")) \
        .select(key, *[F.col("_r")[c].alias(c) for c in others])
    merged.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")
    return True


def append_once(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Append a batch as its own partition; a replay overwrites the same partition."""
    batch.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def read_appended(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir)
