"""Assignment of rows and columns to clusters, and the per-cluster moments.

Row assignment is a narrow map: every row is compared with the ``Kr`` row
prototypes, which travel with the task (they are model-sized), so it needs no
join and no shuffle.  The comparison runs on Arrow batches (see
``blockweave.operators.vectorized``).

Everything the column step and the prototype updates need follows from one
aggregate over the assigned rows (``moments``): per row cluster r and channel
j, the count ``n``, sum ``s`` and sum of squares ``q`` of the values.  That
table has ``Kr * D`` entries whatever the number of rows; partial aggregation
in every task means each task ships at most ``Kr`` rows to the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockweave.operators.model import CoclusterModel
from blockweave.operators.vectorized import (
    partial_moments,
    reduce_moments,
    with_distances,
    with_nearest,
)


def with_row_cluster(df: DataFrame, model: CoclusterModel, features: str = "features",
                     cluster: str = "row_cluster", dist: str = "dist", keep=None) -> DataFrame:
    """Add the nearest row cluster and its squared distance (lowest id on ties) to the columns ``keep`` names, or to all."""
    return with_nearest(df, model.centers(), features, cluster, dist, keep=keep)


def row_distances(df: DataFrame, model: CoclusterModel, key: str = "row_id",
                  features: str = "features") -> DataFrame:
    """One row per (key, row cluster) with the squared distance to that cluster."""
    d = with_distances(df.select(key, features), model.centers(), features, "_d")
    return (d.select(key, F.posexplode("_d").alias("row_cluster", "dist"))
            .withColumn("row_cluster", F.col("row_cluster").cast("int")))


@dataclass(frozen=True)
class RowMoments:
    """Per row cluster: row count ``n`` (Kr), sums ``s`` and sums of squares ``q`` (Kr x D)."""

    n: np.ndarray
    s: np.ndarray
    q: np.ndarray

    @property
    def n_cells(self) -> float:
        return float(self.n.sum()) * self.s.shape[1]


def row_cluster_moments(data: DataFrame, model: CoclusterModel,
                        features: str = "features") -> DataFrame:
    """Long form: one row per (row_cluster, channel_id) with n, s, q, under the model's rows."""
    return (reduce_moments(partial_moments(data, [model.centers()], features))
            .select("row_cluster", F.col("channel_id").cast("int"), "n", "s", "q"))


def moments_from_long(rows, kr: int, width: int) -> tuple[RowMoments, int]:
    """Moments from collected (row_cluster, channel_id, n, moved, s, q) rows."""
    n = np.zeros(kr)
    moved = np.zeros(kr)
    s = np.zeros((kr, width))
    q = np.zeros((kr, width))
    for row in rows:
        r, j = row["row_cluster"], row["channel_id"]
        n[r] = row["n"]
        moved[r] = row["moved"]
        s[r, j] = row["s"]
        q[r, j] = row["q"]
    return RowMoments(n, s, q), int(moved.sum())


def collect_moments_many(data: DataFrame, models: list[CoclusterModel], features: str = "features",
                         previous: list[CoclusterModel | None] | None = None):
    """One data pass for several models: (moments, moved rows) per model.

    Every task reduces its rows to at most ``Kr`` partial rows per model; Spark
    sums them, and ``Kr * D`` numbers per model come back.
    """
    prev = None
    if previous is not None:
        prev = [None if p is None else p.centers() for p in previous]
    partials = partial_moments(data, [m.centers() for m in models], features, prev)
    rows = reduce_moments(partials).collect()
    out = []
    for s, model in enumerate(models):
        mine = [r for r in rows if r["model"] == s]
        out.append(moments_from_long(mine, model.n_row_clusters, model.width))
    return out


def collect_moments(data: DataFrame, model: CoclusterModel, features: str = "features") -> RowMoments:
    """Assign rows under ``model`` and collect their moments (one data pass, Kr x D numbers back)."""
    return collect_moments_many(data, [model], features)[0][0]


def column_costs(moments: RowMoments, prototypes: np.ndarray) -> np.ndarray:
    """``cost[j, l] = sum_i (G[z_i, l] - x_ij)^2`` from the moments (D x Kc).

    Each column cluster is evaluated with the same operations in the same
    order, so clusters with identical prototypes get bit-identical costs and
    the lowest id wins their tie.
    """
    n, s, q = moments.n, moments.s, moments.q
    kc = prototypes.shape[1]
    cost = np.empty((s.shape[1], kc))
    for l in range(kc):
        g = prototypes[:, l][:, None]
        cost[:, l] = (q - 2.0 * g * s + n[:, None] * (g * g)).sum(axis=0)
    return cost


def best_columns(cost: np.ndarray) -> np.ndarray:
    """The cluster of least cost per channel; ``argmin`` keeps the lowest id on ties."""
    return np.argmin(cost, axis=1).astype(np.int64)


def block_stats(moments: RowMoments, col_clusters: np.ndarray, kc: int):
    """Cell count and value total of every block (Kr x Kc each)."""
    kr = moments.n.shape[0]
    sizes = np.bincount(col_clusters, minlength=kc).astype(float)
    counts = moments.n[:, None] * sizes[None, :]
    totals = np.zeros((kr, kc))
    for j, l in enumerate(col_clusters):
        totals[:, l] += moments.s[:, j]
    return counts, totals


def squared_error(moments: RowMoments, model: CoclusterModel) -> float:
    """``sum over cells of (G[z_i, w_j] - x_ij)^2`` from the moments."""
    c = model.centers()
    return float((moments.q - 2.0 * c * moments.s + moments.n[:, None] * c * c).sum())


COSTS_SCHEMA = T.StructType([
    T.StructField("channel_id", T.IntegerType(), False),
    T.StructField("col_cluster", T.IntegerType(), False),
    T.StructField("cost", T.DoubleType(), False),
])
