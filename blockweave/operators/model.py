"""The co-clustering model: block prototypes ``G`` and the column partition ``w``.

``G[r, l]`` is the prototype of block (row cluster r, column cluster l) and
``w[j]`` the column cluster of channel j.  The model is model-sized, never
data-sized: ``Kr * Kc`` prototypes and ``D`` cluster ids.  It lives on the
driver between rounds (as MLlib keeps k-means centres) and is inlined into row
expressions, which is a broadcast whose size is checked here.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on blocks we accept in a model; the model is collected to the
# driver and inlined into expressions, so its size must be bounded.
MAX_BLOCKS = 1_000_000
MAX_CHANNELS = 100_000

BLOCKS_SCHEMA = T.StructType([
    T.StructField("row_cluster", T.IntegerType(), False),
    T.StructField("col_cluster", T.IntegerType(), False),
    T.StructField("prototype", T.DoubleType(), False),
])
COLUMNS_SCHEMA = T.StructType([
    T.StructField("channel_id", T.IntegerType(), False),
    T.StructField("col_cluster", T.IntegerType(), False),
])


@dataclass(frozen=True)
class CoclusterModel:
    """Prototypes ``G`` (Kr x Kc) and column partition ``w`` (length D)."""

    prototypes: np.ndarray
    col_clusters: np.ndarray

    def __post_init__(self):
        g = np.asarray(self.prototypes, dtype=float)
        w = np.asarray(self.col_clusters, dtype=np.int64)
        if g.ndim != 2 or g.size == 0:
            raise ValueError("prototypes must be a non-empty Kr x Kc matrix")
        if w.ndim != 1 or w.size == 0:
            raise ValueError("col_clusters must be a non-empty vector")
        if (w < 0).any() or (w >= g.shape[1]).any():
            raise ValueError("column cluster ids must lie in [0, Kc)")
        if not np.isfinite(g).all():
            raise ValueError("prototypes must be finite")
        object.__setattr__(self, "prototypes", g)
        object.__setattr__(self, "col_clusters", w)

    @property
    def n_row_clusters(self) -> int:
        return int(self.prototypes.shape[0])

    @property
    def n_col_clusters(self) -> int:
        return int(self.prototypes.shape[1])

    @property
    def width(self) -> int:
        return int(self.col_clusters.shape[0])

    def centers(self) -> np.ndarray:
        """``centers[r, j] = G[r, w[j]]``: the row prototype each row is compared with."""
        return self.prototypes[:, self.col_clusters]

    def column_order(self) -> list[int]:
        """Channels sorted by (column cluster, channel id)."""
        return sorted(range(self.width), key=lambda j: (int(self.col_clusters[j]), j))

    def with_prototypes(self, g: np.ndarray) -> "CoclusterModel":
        return CoclusterModel(g, self.col_clusters)

    def with_col_clusters(self, w: np.ndarray) -> "CoclusterModel":
        return CoclusterModel(self.prototypes, w)

    def blocks_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(int(r), int(l), float(self.prototypes[r, l]))
                for r in range(self.n_row_clusters) for l in range(self.n_col_clusters)]
        return spark.createDataFrame(rows, BLOCKS_SCHEMA)

    def columns_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(j, int(self.col_clusters[j])) for j in range(self.width)]
        return spark.createDataFrame(rows, COLUMNS_SCHEMA)

    def save(self, spark: SparkSession, path: str, **extra) -> None:
        """Write the blocks and the column partition as two small parquet tables."""
        blocks = self.blocks_frame(spark)
        columns = self.columns_frame(spark)
        for name, value in extra.items():
            blocks = blocks.withColumn(name, F.lit(value))
            columns = columns.withColumn(name, F.lit(value))
        blocks.coalesce(1).write.mode("overwrite").parquet(f"{path}/blocks")
        columns.coalesce(1).write.mode("overwrite").parquet(f"{path}/col_clusters")


def model_from_frames(blocks: DataFrame, columns: DataFrame) -> CoclusterModel:
    """Collect a model from (row_cluster, col_cluster, prototype) and (channel_id, col_cluster).

    Both inputs are checked to be model-sized before they are collected.
    """
    block_rows = blocks.select("row_cluster", "col_cluster", "prototype").limit(MAX_BLOCKS + 1).collect()
    if len(block_rows) > MAX_BLOCKS:
        raise ValueError(f"model has more than {MAX_BLOCKS} blocks")
    if not block_rows:
        raise ValueError("model has no blocks")
    col_rows = columns.select("channel_id", "col_cluster").limit(MAX_CHANNELS + 1).collect()
    if len(col_rows) > MAX_CHANNELS:
        raise ValueError(f"model has more than {MAX_CHANNELS} channels")
    if not col_rows:
        raise ValueError("model has no column partition")
    kr = max(r.row_cluster for r in block_rows) + 1
    kc = max(max(r.col_cluster for r in block_rows), max(c.col_cluster for c in col_rows)) + 1
    g = np.full((kr, kc), np.nan)
    for r in block_rows:
        g[r.row_cluster, r.col_cluster] = r.prototype
    if np.isnan(g).any():
        raise ValueError("model does not define every block of its grid")
    d = max(c.channel_id for c in col_rows) + 1
    w = np.full(d, -1, dtype=np.int64)
    for c in col_rows:
        w[c.channel_id] = c.col_cluster
    if (w < 0).any():
        raise ValueError("column partition misses channels")
    return CoclusterModel(g, w)


def load_coclust_model(coclust_models: DataFrame, column_clusters: DataFrame,
                       model_id: str) -> CoclusterModel:
    """The stored model ``model_id`` of the coclust_models and column_clusters tables."""
    blocks = coclust_models.filter(F.col("model_id") == model_id)
    columns = column_clusters.filter(F.col("model_id") == model_id)
    try:
        return model_from_frames(blocks, columns)
    except ValueError as err:
        raise ValueError(f"model {model_id!r}: {err}") from None


def read_coclust_model(spark: SparkSession, data_dir: str, model_id: str) -> CoclusterModel:
    from blockweave.sources.tables import read_table
    return load_coclust_model(read_table(spark, data_dir, "coclust_models"),
                              read_table(spark, data_dir, "column_clusters"), model_id)


def list_model_ids(coclust_models: DataFrame) -> list[str]:
    return sorted(r.model_id for r in coclust_models.select("model_id").distinct().collect())
