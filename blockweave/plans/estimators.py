"""``pyspark.ml`` wrappers: co-clustering as an Estimator whose Model scores rows.

They make the training loops usable inside ML pipelines; the work is done by
``blockweave.plans.training`` and the assignment kernels.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame

from blockweave.operators.assign import with_row_cluster
from blockweave.operators.init import seeded_start
from blockweave.operators.model import CoclusterModel
from blockweave.plans.training import fit


class _CoclusterParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "array<double> column", TypeConverters.toString)
    keyCol = Param(Params._dummy(), "keyCol", "row key used for seeded draws", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "row cluster column", TypeConverters.toString)
    distanceCol = Param(Params._dummy(), "distanceCol", "squared distance column", TypeConverters.toString)
    rowClusters = Param(Params._dummy(), "rowClusters", "number of row clusters", TypeConverters.toInt)
    colClusters = Param(Params._dummy(), "colClusters", "number of column clusters", TypeConverters.toInt)
    maxIter = Param(Params._dummy(), "maxIter", "rounds", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the random start", TypeConverters.toInt)
    method = Param(Params._dummy(), "method", "hard, topological, as_coded or grid", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", keyCol="row_id", predictionCol="row_cluster",
                         distanceCol="dist", rowClusters=10, colClusters=10, maxIter=10, seed=42,
                         method="topological")


class CoclusteringModel(Model, _CoclusterParams):
    """Adds the nearest row cluster and its distance to every row."""

    def __init__(self, model: CoclusterModel | None = None):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_row_cluster(dataset, self.model, self.getOrDefault("featuresCol"),
                                self.getOrDefault("predictionCol"), self.getOrDefault("distanceCol"))


class Coclustering(Estimator, _CoclusterParams):
    """Fits a co-clustering (double k-means or topological) from a seeded random start."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> CoclusteringModel:
        features = self.getOrDefault("featuresCol")
        width = len(dataset.select(features).first()[0])
        start = seeded_start(dataset, self.getOrDefault("rowClusters"), self.getOrDefault("colClusters"),
                             self.getOrDefault("seed"), width, self.getOrDefault("keyCol"), features)
        result = fit(dataset.select(features), start, self.getOrDefault("maxIter"),
                     self.getOrDefault("method"), features=features)
        out = CoclusteringModel(result.model)
        return self._copyValues(out)
