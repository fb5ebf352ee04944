"""Writers for result tables, JSON lines and per-record documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, order_by: str | None = None, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df``; ``order_by`` gives a globally sorted table (range-partitioned)."""
    out = df.orderBy(order_by) if order_by else df
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def write_json_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Overwrite ``path`` with one text line per row of ``column``."""
    df.select(column).write.mode("overwrite").text(path)


def write_documents(df: DataFrame, path: str, id_col: str) -> None:
    """One JSON document per record, in a folder named by its id (``<id_col>=<id>``)."""
    docs = df.select(F.col(id_col).alias("_doc"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))
    docs.withColumnRenamed("_doc", id_col).repartition(id_col).write.mode("overwrite").partitionBy(id_col).text(path)
