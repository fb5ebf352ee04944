import os
import tempfile

from pyspark.sql import functions as F

from matframe.operators import cleaning, structures
from matframe.sources.tables import read_table
from matframe.streaming import jobs


def _write_chunks(df, folder, n, seed):
    chunked = df.withColumn("_c", F.pmod(F.xxhash64(F.lit(seed), *df.columns[:2]), F.lit(n)))
    for c in range(n):
        chunked.where(F.col("_c") == c).drop("_c").coalesce(1).write.mode("append").parquet(folder)


def test_upsert_resumes_and_matches_batch(spark, sf01):
    summary = read_table(spark, sf01, "summary")
    work = tempfile.mkdtemp(prefix="upsert-test-")
    src = os.path.join(work, "src")
    # First run sees three chunks; the second run, on the same checkpoint,
    # must pick up only the chunks added afterwards.
    _write_chunks(summary, src, 3, 7)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    jobs.upsert_materials(spark, src, table, ckpt, max_files_per_trigger=1)
    _write_chunks(summary.orderBy(F.rand(3)), src, 2, 11)
    jobs.upsert_materials(spark, src, table, ckpt, max_files_per_trigger=1)
    got = jobs.current_materials(spark, table)
    want = cleaning.build_materials(summary)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_structure_ingest_matches_batch(spark, sf01):
    lines = read_table(spark, sf01, "structure_lines")
    work = tempfile.mkdtemp(prefix="ingest-test-")
    src = os.path.join(work, "src")
    _write_chunks(lines, src, 4, 5)
    table, quarantine = os.path.join(work, "table"), os.path.join(work, "quarantine")
    jobs.ingest_structure_lines(spark, src, table, quarantine, os.path.join(work, "ckpt"), max_files_per_trigger=1)
    got = jobs.current_structure_features(spark, table)
    want, rejected = structures.structure_features(lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    q = spark.read.parquet(quarantine)
    assert q.count() == rejected.count()
