"""Shape checks and the cell view of a matrix DataFrame ``(key, features array<double>)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix_shape(df: DataFrame, features: str = "features") -> DataFrame:
    """One row: rows, null lists, least and greatest list width (null elements count).

    Catches ragged input before training; a single aggregate.
    """
    f = F.col(features)
    width = F.when(f.isNotNull(), F.size(f))
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.sum(F.when(f.isNull(), 1).otherwise(0)).cast("bigint").alias("n_null"),
                  F.min(width).cast("int").alias("min_width"),
                  F.max(width).cast("int").alias("max_width"))


def to_cells(df: DataFrame, key: str = "row_id", features: str = "features") -> DataFrame:
    """One row per cell: (key, col_id, value), in a narrow map."""
    return (df.select(key, F.posexplode(features).alias("col_id", "value"))
            .withColumn("col_id", F.col("col_id").cast("int")))
