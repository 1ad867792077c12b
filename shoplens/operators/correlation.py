"""Pearson correlation between numeric columns.

``corr = regr_sxy / sqrt(regr_sxx * regr_syy)`` over the rows where both
values are present.  Unlike ``corr`` under ANSI mode this gives null, not an
error, when one side is constant or fewer than two rows remain.  All pairs
come out of a single aggregation pass.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the numeric columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def _pair_corr(a: str, b: str):
    y, x = F.col(a).cast("double"), F.col(b).cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Long table ``row_column, col_column, corr`` of every ordered pair (the matrix is symmetric)."""
    cols = cols or numeric_columns(df)
    pairs = [(a, a) for a in cols] + list(combinations(cols, 2))
    wide = df.agg(*[_pair_corr(a, b).alias(f"{i}") for i, (a, b) in enumerate(pairs)])
    cells = []
    for i, (a, b) in enumerate(pairs):
        cells.append(F.struct(F.lit(a).alias("row_column"), F.lit(b).alias("col_column"), F.col(f"{i}").alias("corr")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("row_column"), F.lit(a).alias("col_column"), F.col(f"{i}").alias("corr")))
    diag = [F.when(F.col("row_column") == F.col("col_column"), F.when(F.col("corr").isNotNull(), F.lit(1.0)))]
    out = wide.select(F.inline(F.array(*cells)))
    return out.select("row_column", "col_column", F.coalesce(*diag, F.col("corr")).alias("corr"))


def correlation_ranking(df: DataFrame, target: str = "clv", cols: list[str] | None = None) -> DataFrame:
    """Columns ranked by their correlation with ``target`` (itself included), nulls last, ties by name."""
    cols = cols or numeric_columns(df)
    wide = df.agg(*[_pair_corr(target, c).alias(c) for c in cols])
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("corr")) for c in cols]
    long = wide.select(F.inline(F.array(*cells)))
    long = long.select(
        "feature", F.when(F.col("feature") == target, F.when(F.col("corr").isNotNull(), F.lit(1.0))).otherwise(F.col("corr")).alias("corr")
    )
    rank = F.row_number().over(Window.orderBy(F.col("corr").desc_nulls_last(), F.col("feature").asc()))
    return long.select(rank.cast("int").alias("rank"), "feature", "corr")
