"""Reordering the matrix so that its blocks lie together.

Rows are sorted by (row cluster, key) and numbered with a global 0-based
position; columns are permuted by (column cluster, channel id).

Positions come from a range-partitioned sort, not from a window over the
whole table or over a cluster (one cluster can hold a large share of the
rows, and a window would put it in one task).  After the sort each row carries
its partition id and its index inside the partition; the per-partition counts
(one number per partition) give every partition its offset.  The sorted rows
are checkpointed to the shared checkpoint folder first, so the numbering is
computed from one fixed copy even if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockweave.functions.vectors import permute, truncate_array_to_int
from blockweave.operators.model import CoclusterModel
from blockweave.sources.tables import work_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the in-partition index in its low 33 bits
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def range_partitions(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Partitions for a range-partitioned sort: Spark's size estimate over ``target_bytes``.

    Never fewer than ``spark.sql.shuffle.partitions``; the estimate comes from
    the optimised plan (file sizes for scans), so nothing is computed.
    """
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:  # an estimate is optional; keep the configured count without it
        return base
    if size >= 2 ** 60:  # Spark's marker for an unknown size
        return base
    return int(max(base, -(-size // target_bytes)))


def with_positions(df: DataFrame, order_cols: list[str], position: str = "position") -> DataFrame:
    """Add the 0-based rank of each row under ``order_cols`` (which must be a unique key).

    The rows come back in that order, partition by partition, so writing them as they are
    gives files in order.
    """
    spark = df.sparkSession
    work_root(spark)
    n_parts = range_partitions(df)
    ranged = (df.repartitionByRange(n_parts, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_index", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _INDEX_BITS)))
    fixed = ranged.checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = fixed.groupBy("_part").count()
    # one row per partition: small enough for one task and for a broadcast, which keeps the rows' order
    offsets = counts.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    return (fixed.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_offset") + F.col("_index")).alias(position)))


def exact_medians(rows: DataFrame, groups: list[str], values: list[str], key: str) -> DataFrame:
    """The exact median of each of ``values`` in every group; the mean of the middle two where their number is even.

    Values are sorted over all tasks and picked by their position, so a group can be of
    any size.  ``key`` tells equal values apart.  Nulls do not count.
    """
    named = F.explode(F.array(*(F.struct(F.lit(v).alias("name"), F.col(v).cast("double").alias("value")) for v in values)))
    long = rows.select(*groups, key, named.alias("_v")).select(*groups, key, "_v.*").where("value IS NOT NULL")
    placed = with_positions(long, [*groups, "name", "value", key], "_at")
    spans = placed.groupBy(*groups, "name").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    offset = F.col("_at") - F.col("_first")
    middle = (offset == F.floor((F.col("_n") - 1) / 2)) | (offset == F.floor(F.col("_n") / 2))
    return placed.join(spans, [*groups, "name"]).where(middle).groupBy(*groups).pivot("name", values).agg(F.avg("value"))


def order_rows(assigned: DataFrame, key_cols: list[str], cluster: str = "row_cluster") -> DataFrame:
    """Rows with their global position under (cluster, key...)."""
    return with_positions(assigned, [cluster, *key_cols])


def reorganize_features(df: DataFrame, model: CoclusterModel, features: str = "features",
                        truncate: bool = False) -> DataFrame:
    """Permute every row's values into the model's column order; optionally truncate to int."""
    permuted = permute(features, model.column_order())
    if truncate:
        permuted = truncate_array_to_int(permuted)
    return df.withColumn(features, permuted)


def column_order_frame(spark, model: CoclusterModel) -> DataFrame:
    """(position, channel_id, col_cluster) of the reordered columns."""
    rows = [(p, j, int(model.col_clusters[j])) for p, j in enumerate(model.column_order())]
    return spark.createDataFrame(rows, "position int, channel_id int, col_cluster int")
