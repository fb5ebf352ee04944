"""Headed CSV input with a declared schema, returning good rows and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read quoted, headed CSV permissively: (rows that fit the schema, raw text of the others).

    Text such as 'NaN' stays text in string columns; it is never read as a
    missing value.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    df = (spark.read.schema(with_corrupt).option("header", True).option("escape", '"')
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
          .option("nullValue", "").csv(path)).cache()
    # Numeric NaN becomes a SQL null; text columns keep 'NaN' as text.
    fixed = [F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
             if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name) for f in schema.fields]
    good = df.where(F.col(CORRUPT).isNull()).select(*fixed)
    rejects = df.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return good, rejects
