"""Arrow-batched kernels for the distance-heavy steps.

Comparing every row with every prototype is ``N * K * D`` multiply-adds.
Written as Spark expressions with the prototypes as literals, the comparison
becomes one generated method too large for the JVM to compile to machine
code; it then runs interpreted, about eight times slower than the same work
done on Arrow batches with NumPy (measured on 600,000 rows of 40 channels).
So these steps run through ``mapInArrow``: Spark still partitions the rows and
schedules the tasks, each task receives Arrow record batches, and the model,
which is small, travels in the function's closure.

For training, each batch is also reduced to per-cluster moments before
anything leaves the task (``Kr`` rows per batch), so the shuffle carries only
partial sums.
"""

from __future__ import annotations

import sys
from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The batch functions below are shipped to the Python workers by value, so
# executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def batch_matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """The list column of a batch as an ``n x width`` float64 matrix (rows already validated)."""
    arr = batch.column(batch.schema.get_field_index(column))
    n = len(arr)
    if n == 0:
        return np.zeros((0, width))
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    offsets = arr.offsets.to_numpy(zero_copy_only=False)
    values = arr.values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    start = int(offsets[0])
    if int(offsets[-1]) - start != n * width or not (np.diff(offsets) == width).all():
        raise ValueError(f"every row of {column!r} must hold exactly {width} values")
    return values[start:start + n * width].reshape(n, width)


def squared_distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """``n x K`` squared distances, one center at a time.

    Identical centers go through identical arithmetic and so tie exactly,
    which lets ``argmin`` keep the lowest id.
    """
    out = np.empty((x.shape[0], centers.shape[0]))
    for k in range(centers.shape[0]):
        d = x - centers[k]
        out[:, k] = np.einsum("ij,ij->i", d, d)
    return out


def nearest_ids(x: np.ndarray, centers: np.ndarray, ids: np.ndarray | None = None):
    """Nearest center per row (lowest position on equal distances) and its distance."""
    # a running minimum: memory does not grow with the number of centers
    pos, dist = np.zeros(x.shape[0], dtype=np.int64), np.full(x.shape[0], np.inf)
    for k in range(centers.shape[0]):
        d = x - centers[k]
        d = np.einsum("ij,ij->i", d, d)
        nearer = d < dist
        pos[nearer], dist[nearer] = k, d[nearer]
    cluster = pos if ids is None else np.asarray(ids)[pos]
    return cluster.astype(np.int32), dist


def with_nearest(df: DataFrame, centers: np.ndarray, features: str = "features",
                 cluster: str = "row_cluster", dist: str = "dist",
                 ids: Sequence[int] | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Append the nearest center id and its squared distance to every row.

    ``keep`` names the columns that come back from Python (all by default).
    """
    centers = np.asarray(centers, dtype=np.float64)
    width = centers.shape[1]
    id_arr = None if ids is None else np.asarray(ids, dtype=np.int64)
    keep = list(df.columns if keep is None else keep)
    schema = T.StructType([df.schema[c] for c in keep] + [
        T.StructField(cluster, T.IntegerType(), False),
        T.StructField(dist, T.DoubleType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = batch_matrix(b, features, width)
            z, d = nearest_ids(x, centers, id_arr)
            yield pa.RecordBatch.from_arrays(
                [b[c] for c in keep] + [pa.array(z, pa.int32()), pa.array(d, pa.float64())],
                names=keep + [cluster, dist])

    return df.mapInArrow(run, schema)


def with_gaps_filled(df: DataFrame, centers: np.ndarray, features: str = "features",
                     cluster: str = "row_cluster", filled: str = "n_filled", keep: Sequence[str] = ()) -> DataFrame:
    """Columns ``keep``, the nearest center by usable values only, and the values with their gaps filled from it.

    Null, NaN and infinite values are gaps; ``filled`` counts them.  Rows must hold one
    value per channel.  Equal distances go to the lowest center; a row without any usable
    value is equally near to all.
    """
    centers = np.asarray(centers, dtype=np.float64)
    keep = list(keep)
    schema = T.StructType([df.schema[c] for c in keep] + [
        T.StructField(cluster, T.IntegerType(), False),
        T.StructField(features, T.ArrayType(T.DoubleType(), False), False),
        T.StructField(filled, T.IntegerType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = batch_matrix(b, features, centers.shape[1])
            gap = ~np.isfinite(x)
            known = np.where(gap, 0.0, x)
            best, dist = np.zeros(len(x), dtype=np.int32), np.full(len(x), np.inf)
            for k, center in enumerate(centers):
                d = np.where(gap, 0.0, known - center)
                d = np.einsum("ij,ij->i", d, d)
                nearer = d < dist
                best[nearer], dist[nearer] = k, d[nearer]
            values = np.where(gap, centers[best], x)
            yield pa.RecordBatch.from_arrays(
                [b[c] for c in keep] + [pa.array(best), _list_array(values), pa.array(gap.sum(axis=1).astype(np.int32))],
                names=keep + [cluster, features, filled])

    return df.mapInArrow(run, schema)


def with_nearest_many(df: DataFrame, models: Sequence[tuple[np.ndarray, str, str]],
                      features: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """Nearest center under several center sets in one pass.

    ``models`` holds (centers, cluster column, distance column) triples; ``keep``
    names the columns of ``df`` that come back with them.
    """
    models = [(np.asarray(c, dtype=np.float64), zc, dc) for c, zc, dc in models]
    width = models[0][0].shape[1]
    fields, names, keep = [df.schema[c] for c in keep], [], list(keep)
    for _, zc, dc in models:
        fields += [T.StructField(zc, T.IntegerType(), False), T.StructField(dc, T.DoubleType(), False)]
        names += [zc, dc]

    def run(batches):
        for b in batches:
            x = batch_matrix(b, features, width)
            extra = []
            for c, _, _ in models:
                z, d = nearest_ids(x, c)
                extra += [pa.array(z, pa.int32()), pa.array(d, pa.float64())]
            yield pa.RecordBatch.from_arrays([b[c] for c in keep] + extra, names=keep + names)

    return df.mapInArrow(run, T.StructType(fields))


def with_distances(df: DataFrame, centers: np.ndarray, features: str = "features",
                   out: str = "distances") -> DataFrame:
    """Append the array of squared distances to every center."""
    centers = np.asarray(centers, dtype=np.float64)
    width = centers.shape[1]
    schema = T.StructType(list(df.schema.fields) + [
        T.StructField(out, T.ArrayType(T.DoubleType(), False), False)])

    def run(batches):
        for b in batches:
            x = batch_matrix(b, features, width)
            d = squared_distances(x, centers)
            k = centers.shape[0]
            offsets = pa.array(np.arange(0, (len(b) + 1) * k, k, dtype=np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(d.reshape(-1), pa.float64()))
            yield pa.RecordBatch.from_arrays(list(b.columns) + [lists],
                                             names=list(b.schema.names) + [out])

    return df.mapInArrow(run, schema)


PARTIAL_MOMENTS_SCHEMA = T.StructType([
    T.StructField("model", T.IntegerType(), False),
    T.StructField("row_cluster", T.IntegerType(), False),
    T.StructField("n", T.LongType(), False),
    T.StructField("moved", T.LongType(), False),
    T.StructField("s", T.ArrayType(T.DoubleType(), False), False),
    T.StructField("q", T.ArrayType(T.DoubleType(), False), False),
])


def _list_array(m: np.ndarray) -> pa.ListArray:
    k, w = m.shape
    offsets = pa.array(np.arange(0, (k + 1) * w, w, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(m.reshape(-1), pa.float64()))


def partial_moments(df: DataFrame, centers: Sequence[np.ndarray], features: str = "features",
                    previous: Sequence[np.ndarray | None] | None = None) -> DataFrame:
    """Per task and model: rows, moved rows, sums and sums of squares per nearest cluster.

    ``centers[s]`` is the ``Kr x D`` matrix of model s.  With ``previous``,
    ``moved`` counts rows whose nearest cluster differs from the one under
    the previous centers (all rows when there is none).  The sums of all
    batches of a task are accumulated in the task, so each task emits at most
    ``Kr`` rows per model, whatever its size.
    """
    centers = [np.asarray(c, dtype=np.float64) for c in centers]
    prev = list(previous) if previous is not None else [None] * len(centers)
    width = centers[0].shape[1]
    schema = pa.schema([("model", pa.int32()), ("row_cluster", pa.int32()), ("n", pa.int64()),
                        ("moved", pa.int64()), ("s", pa.list_(pa.float64())), ("q", pa.list_(pa.float64()))])

    def run(batches):
        acc = [(np.zeros(c.shape[0]), np.zeros(c.shape[0]), np.zeros((c.shape[0], width)),
                np.zeros((c.shape[0], width))) for c in centers]
        for b in batches:
            x = batch_matrix(b, features, width)
            if x.shape[0] == 0:
                continue
            xx = x * x
            for s, c in enumerate(centers):
                n_acc, moved_acc, sums, sq = acc[s]
                z, _ = nearest_ids(x, c)
                n = np.bincount(z, minlength=c.shape[0])
                if prev[s] is not None:
                    z_prev, _ = nearest_ids(x, prev[s])
                    moved = np.bincount(z[z != z_prev], minlength=c.shape[0])
                else:
                    moved = n
                keep = n > 0
                order = np.argsort(z, kind="stable")
                starts = np.searchsorted(z[order], np.nonzero(keep)[0])
                sums[keep] += np.add.reduceat(x[order], starts, axis=0)
                sq[keep] += np.add.reduceat(xx[order], starts, axis=0)
                n_acc += n
                moved_acc += moved
        for s, (n_acc, moved_acc, sums, sq) in enumerate(acc):
            keep = n_acc > 0
            if not keep.any():
                continue
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(int(keep.sum()), s, dtype=np.int32)),
                pa.array(np.nonzero(keep)[0].astype(np.int32)),
                pa.array(n_acc[keep].astype(np.int64)),
                pa.array(moved_acc[keep].astype(np.int64)),
                _list_array(sums[keep]),
                _list_array(sq[keep]),
            ], schema=schema)

    return df.select(features).mapInArrow(run, PARTIAL_MOMENTS_SCHEMA)


def reduce_moments(partials: DataFrame) -> DataFrame:
    """Final sums of the partial moments: one row per (model, row_cluster, channel_id)."""
    from pyspark.sql import functions as F
    return (partials
            .select("model", "row_cluster", "n", "moved",
                    F.posexplode(F.arrays_zip("s", "q")).alias("channel_id", "sq"))
            .groupBy("model", "row_cluster", "channel_id")
            .agg(F.sum("n").alias("n"), F.sum("moved").alias("moved"),
                 F.sum("sq.s").alias("s"), F.sum("sq.q").alias("q")))


PARTIAL_GRAM_SCHEMA = T.StructType([
    T.StructField("n", T.LongType(), False),
    T.StructField("gram", T.ArrayType(T.DoubleType(), False), False),
])


def partial_gram(df: DataFrame, means: np.ndarray, features: str = "features") -> DataFrame:
    """Per batch: row count and the centred cross-product matrix ``(X - m)^T (X - m)``, flattened."""
    means = np.asarray(means, dtype=np.float64)
    width = means.shape[0]

    def run(batches):
        for b in batches:
            x = batch_matrix(b, features, width)
            if x.shape[0] == 0:
                continue
            c = x - means
            g = c.T @ c
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.shape[0]], pa.int64()), _list_array(g.reshape(1, -1))],
                names=["n", "gram"])

    return df.select(features).mapInArrow(run, PARTIAL_GRAM_SCHEMA)


def reduce_gram(partials: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Sum the partial matrices in Spark; only the ``D x D`` total reaches the driver."""
    from pyspark.sql import functions as F
    rows = (partials.select("n", F.posexplode("gram").alias("k", "v"))
            .groupBy("k").agg(F.sum("v").alias("v"), F.sum("n").alias("n")).collect())
    gram = np.zeros(width * width)
    n = 0
    for r in rows:
        gram[r["k"]] = r["v"]
        n = r["n"]
    return int(n), gram.reshape(width, width)
