"""Read-only quality reports over a table.

Each report folds its measures into a single aggregation (partial on the
map side, one small exchange) and reshapes the one-row result into tidy
rows afterwards.  Reports never collect table rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matframe.operators.cleaning import MATERIAL_COLUMNS, sanity_rules
from matframe.operators.preprocess import exact_medians

NUMERIC_COLUMNS = ["band_gap_ev", "formation_energy_per_atom", "energy_above_hull",
                   "density", "volume", "nsites", "nelements"]
EXTREME_COLUMNS = ["band_gap_ev", "formation_energy_per_atom", "energy_above_hull", "density", "volume"]


def _rows(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Explode a list of struct expressions over a one-row frame into rows."""
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def table_profile(df: DataFrame) -> DataFrame:
    """Row count plus each column's position, name and SQL type."""
    counted = df.agg(F.count(F.lit(1)).alias("n"))
    structs = [F.struct(F.lit(i + 1).cast("bigint").alias("column_no"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("n").cast("bigint").alias("row_count"))
               for i, f in enumerate(df.schema.fields)]
    return _rows(counted, structs)


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """SQL nulls per column, in table order (0 when none)."""
    cols = columns or df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _rows(agg, [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
                       for c in cols])


def nonzero_null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The printed variant: only columns with nulls, largest count first."""
    return null_counts(df, columns).where(F.col("null_count") > 0) \
        .orderBy(F.desc("null_count"), "column_name")


def duplicate_counts(df: DataFrame, subsets: dict[str, list[str]] | None = None) -> DataFrame:
    """Surplus rows per subset: rows minus distinct values, null counting as a value."""
    subsets = subsets or {"row": df.columns, "material_id": ["material_id"], "formula": ["formula"]}
    aggs = [F.count(F.lit(1)).alias("_n")]
    # A struct is never null, so count_distinct over it counts null fields as values.
    aggs += [F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias(f"_d{i}")
             for i, cols in enumerate(subsets.values())]
    agg = df.agg(*aggs)
    return _rows(agg, [F.struct(F.lit(name).alias("subset"), (F.col("_n") - F.col(f"_d{i}")).cast("bigint")
                                .alias("duplicates")) for i, name in enumerate(subsets)])


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column."""
    cols = columns or df.columns
    agg = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
    return _rows(agg, [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("distinct_count"))
                       for c in cols])


def approx_distinct_counts(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.01,
                           exact_below: int = 1000) -> DataFrame:
    """Distinct counts from HyperLogLog++ sketches, exact for small columns.

    One pass builds a sketch per column (bounded memory per task).  Columns
    whose estimate is at most ``exact_below`` are then counted exactly in a
    second pass, which is cheap because map-side aggregation leaves few
    values per task.  Sketches are deterministic, so equal input gives
    equal estimates.
    """
    cols = columns or df.columns
    est = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in cols]).first()
    small = [c for c in cols if est[c] <= exact_below]
    exact = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in small]).first() if small else {}
    values = {c: (exact[c] if c in small else est[c]) for c in cols}
    spark = df.sparkSession
    return spark.createDataFrame([(c, int(values[c])) for c in cols],
                                 "column_name string, distinct_count bigint")


def numeric_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """n, min, max, mean, median, sample std and distinct count per numeric column."""
    cols = columns or [c for c in NUMERIC_COLUMNS if c in df.columns]
    aggs, medians = [], exact_medians(df, cols)
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"),
                 F.avg(x).alias(f"av{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 F.count_distinct(x).alias(f"dc{i}")]
    agg = df.agg(*aggs)
    return _rows(agg, [F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n"),
        F.col(f"mn{i}").alias("min"), F.col(f"mx{i}").alias("max"), F.col(f"av{i}").alias("mean"),
        F.lit(medians[c]).cast("double").alias("median"),
        F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("std"),
        F.col(f"dc{i}").cast("bigint").alias("distinct_count")) for i, c in enumerate(cols)])


def quartile_summary(df: DataFrame, column: str = "nsites") -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of a column."""
    x = F.col(column).cast("double")
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                 F.min(x).alias("min"), q.alias("q"), F.max(x).alias("max"))
    return agg.select(F.col("n").cast("bigint").alias("n"), "mean",
                      F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
                      F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def approx_quartiles(df: DataFrame, column: str = "nsites", accuracy: int = 10000) -> DataFrame:
    """Quartiles from a quantile sketch: each is a data value within n/accuracy ranks."""
    x = F.col(column).cast("double")
    agg = df.agg(F.count(x).alias("n"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("q"))
    return agg.select(F.col("n").cast("bigint").alias("n"), F.col("q")[0].alias("q25"),
                      F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def stability_distribution(df: DataFrame, column: str = "is_stable") -> DataFrame:
    """Rows per value (null its own row) and their percentage of all rows."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    # ``counts`` has at most three rows, so the total over it is trivial.
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select(column, F.col("rows").cast("bigint").alias("rows"),
                         (F.lit(100.0) * F.col("rows") / total).alias("percent"))


def sanity_counts(df: DataFrame) -> DataFrame:
    """Rows breaking each physical rule; a null never counts."""
    rules = sanity_rules()
    agg = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules])
    return _rows(agg, [F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations"))
                       for name, _ in rules])


def formation_sign_counts(df: DataFrame, column: str = "formation_energy_per_atom") -> DataFrame:
    """Positive, exactly zero and negative values (nulls in none)."""
    x = F.col(column)
    return df.agg(F.count_if(x > 0).cast("bigint").alias("positive"),
                  F.count_if(x == 0).cast("bigint").alias("zero"),
                  F.count_if(x < 0).cast("bigint").alias("negative"))


def hull_band_counts(df: DataFrame, column: str = "energy_above_hull", near: float = 1e-8,
                     band: float = 0.05) -> DataFrame:
    """Overlapping bands: below zero, about zero and within ``band``."""
    x = F.col(column)
    return df.agg(F.count_if(x < 0).cast("bigint").alias("below_zero"),
                  F.count_if(F.abs(x) <= near).cast("bigint").alias("near_zero"),
                  F.count_if(x <= band).cast("bigint").alias("within_0_05"))


def element_count_distribution(df: DataFrame, column: str = "nelements", top: int = 20) -> DataFrame:
    """Frequencies of the ``top`` smallest values (not the commonest)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.orderBy(column).limit(top)


def extreme_values(df: DataFrame, columns: list[str] | None = None, k: int = 5,
                   id_col: str = "material_id", label_col: str = "formula") -> DataFrame:
    """The ``k`` lowest and highest rows per column, ties by id.

    Spark plans the ``row_number() <= k`` filter as a partial group limit
    before the exchange, so each task ships only its own top ``k`` per
    (column, direction).
    """
    cols = columns or EXTREME_COLUMNS
    long = df.select(id_col, label_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]))
        .alias("u")).select(id_col, label_col, "u.*").where(F.col("value").isNotNull())
    both = long.select("*", F.explode(F.array(F.lit("lowest"), F.lit("highest"))).alias("direction"))
    key = F.when(F.col("direction") == "lowest", F.col("value")).otherwise(-F.col("value"))
    w = Window.partitionBy("column_name", "direction").orderBy(key, F.col(id_col))
    ranked = both.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("column_name", "direction", F.col("position").cast("bigint").alias("position"),
                         id_col, label_col, "value")


def audit_report(df: DataFrame) -> DataFrame:
    """All audit sections as (section, column_name, metric, value, detail) rows."""
    def tidy(section, frame, column, metrics, detail=None):
        return frame.select(F.explode(F.array(*[
            F.struct(F.lit(section).alias("section"),
                     (F.col(column) if column else F.lit(None).cast("string")).alias("column_name"),
                     F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                     (F.col(detail).cast("string") if detail else F.lit(None).cast("string")).alias("detail"))
            for m in metrics])).alias("r")).select("r.*")

    parts = [
        tidy("profile", table_profile(df), "column_name", ["row_count", "column_no"], "data_type"),
        tidy("nulls", null_counts(df), "column_name", ["null_count"]),
        tidy("duplicates", duplicate_counts(df), "subset", ["duplicates"]),
        tidy("statistics", numeric_summary(df), "column_name",
             ["n", "min", "max", "mean", "median", "std", "distinct_count"]),
        tidy("stability", stability_distribution(df).withColumn("label", F.col("is_stable").cast("string")),
             None, ["rows", "percent"], "label"),
        tidy("sanity", sanity_counts(df), "rule", ["violations"]),
        tidy("formation_sign", formation_sign_counts(df), None, ["positive", "zero", "negative"]),
        tidy("hull_bands", hull_band_counts(df), None, ["below_zero", "near_zero", "within_0_05"]),
        tidy("element_counts", element_count_distribution(df), None, ["rows"], "nelements"),
        tidy("nsites_quartiles", quartile_summary(df), None,
             ["n", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        tidy("extremes", extreme_values(df).withColumn(
            "label", F.concat_ws(" ", "direction", F.col("position").cast("string"), "material_id", "formula")),
            "column_name", ["value"], "label"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
