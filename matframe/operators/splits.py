"""Seeded train/test splits and cross-validation folds.

Rows are ordered by a hash of (seed, key), so a split depends only on the
seed and the ids, never on partitioning or row order.  Exact split sizes
need each row's global rank in that order; instead of a single-partition
window, the hash range is cut into 2^bits buckets, bucket counts (a table
of at most 2^bits rows) give each bucket's offset, and rows are numbered
within their bucket.  Buckets are uniform in size because the hash is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matframe.functions.hashing import hash_order

HASH_BITS = 60


def hash_rank(df: DataFrame, key: str, seed: int = 42, by: list[str] | None = None,
              bucket_bits: int = 12) -> DataFrame:
    """Add ``_rank`` (0-based) and ``_n`` (group size) in seeded hash order.

    With ``by``, ranks restart in each group of those columns.
    """
    by = by or []
    h = hash_order(F.col(key), seed)
    keyed = df.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), HASH_BITS - bucket_bits))
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    gw = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    # ``counts`` has at most 2^bucket_bits rows per group, so these windows are small.
    offsets = counts.select(
        *by, "_bucket",
        (F.sum("_c").over(gw.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_c").over(gw).alias("_n"))
    offsets = offsets.fillna({"_off": 0})
    joined = keyed.join(F.broadcast(offsets), [*by, "_bucket"], "inner")
    w = Window.partitionBy(*by, "_bucket").orderBy("_h", key)
    return joined.withColumn("_rank", F.col("_off") + F.row_number().over(w) - 1) \
        .drop("_h", "_bucket", "_off")


def _ceil_share(n, percent: int):
    return F.floor((n * percent + 99) / 100).cast("bigint")


def holdout_split(df: DataFrame, target: str | None, key: str = "material_id", test_percent: int = 20,
                  seed: int = 42) -> DataFrame:
    """Rows with a non-null target, labelled 'test' (exactly ceil(p n)) or 'train'."""
    rows = df.where(F.col(target).isNotNull()) if target else df
    ranked = hash_rank(rows, key, seed)
    split = F.when(F.col("_rank") < _ceil_share(F.col("_n"), test_percent), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_rank", "_n")


def stratified_split(df: DataFrame, label: str = "is_stable", key: str = "material_id",
                     test_percent: int = 20, seed: int = 42) -> DataFrame:
    """Holdout split that keeps each class's share on both sides.

    Exactly ceil(p n) rows are 'test'; each class gets floor(p n_c) test rows,
    and the classes with the largest remainders get one more until the total
    is reached, so every class is within one row of p n_c.
    """
    rows = df.where(F.col(label).isNotNull())
    classes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    all_w = Window.partitionBy(F.lit(0))
    scaled = F.col("n_c") * test_percent
    quota = classes.select(
        label, "n_c", F.floor(scaled / 100).cast("bigint").alias("_base"), (scaled % 100).alias("_rem"),
        _ceil_share(F.sum("n_c").over(all_w), test_percent).alias("_total"))
    quota = quota.withColumn("_extra_rank", F.row_number().over(all_w.orderBy(F.desc("_rem"), label)))
    quota = quota.withColumn("_spare", F.col("_total") - F.sum("_base").over(all_w))
    quota = quota.select(label, (F.col("_base") + F.when(F.col("_extra_rank") <= F.col("_spare"), 1)
                                 .otherwise(0)).alias("_t"))
    ranked = hash_rank(rows, key, seed, by=[label]).join(F.broadcast(quota), label, "inner")
    split = F.when(F.col("_rank") < F.col("_t"), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_rank", "_n", "_t")


def grouped_split(df: DataFrame, group: str = "formula", train_percent: int = 80, seed: int = 42) -> DataFrame:
    """Split by group: the first floor(p g) of g shuffled groups train, the rest test.

    Rows follow their group; rows with a null group are on neither side.
    Groups are ranked once as distinct values, so a group holding a third
    of all rows still moves as one small row of the group table.
    """
    groups = df.where(F.col(group).isNotNull()).select(group).distinct()
    ranked = hash_rank(groups, group, seed)
    side = ranked.select(group, F.when(F.col("_rank") < F.floor(F.col("_n") * train_percent / 100),
                                       F.lit("train")).otherwise(F.lit("test")).alias("split"))
    return df.join(side, group, "inner")


def leakage(split_df: DataFrame, group: str = "formula") -> DataFrame:
    """Groups found on both sides of a split (must be empty)."""
    train = split_df.where(F.col("split") == "train").select(group)
    test = split_df.where(F.col("split") == "test").select(group)
    return train.intersect(test)


def check_no_leakage(split_df: DataFrame, group: str = "formula") -> None:
    """Raise when any group is on both sides."""
    if not leakage(split_df, group).isEmpty():
        raise ValueError(f"split leaks: some {group} values are on both sides")


def split_report(split_df: DataFrame, group: str = "formula") -> DataFrame:
    """Groups and rows on each side, and the groups that the other side has too."""
    on = {side: F.count_if(F.col("split") == side).alias(side) for side in ("train", "test")}
    groups = split_df.groupBy(group).agg(*on.values())
    shared = F.count_if((F.col("train") > 0) & (F.col("test") > 0)).alias("shared")
    counts = groups.agg(shared, *[x for side in on for x in (
        F.count_if(F.col(side) > 0).alias(f"{side}_groups"), F.coalesce(F.sum(side), F.lit(0)).alias(f"{side}_rows"))])
    return counts.select(F.explode(F.array(*[F.struct(
        F.lit(side).alias("split"), F.col(f"{side}_groups").alias(f"{group}s"), F.col(f"{side}_rows").alias("rows"),
        F.col("shared").alias(f"shared_{group}s")) for side in on])).alias("r")).select("r.*")


def kfold_assign(df: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold 0..k-1 per row; fold sizes differ by at most one."""
    ranked = hash_rank(df, key, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("bigint")).drop("_rank", "_n")
