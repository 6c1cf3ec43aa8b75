"""blockweave: co-clustering of large numeric tables on Spark.

The library clusters the rows and the columns of a dense numeric matrix at
the same time, summarises every resulting block (row cluster x column
cluster) by one prototype value, and reorders the matrix so that its block
structure shows.  Two algorithms share one training loop: a topological
(self-organising map) co-clustering and double k-means.  Around them sit
nearest-prototype assignment for vector codebooks, validated loaders for the
raw inputs (wide readings, CSV and labelled text exports, a stream of single
cells), and exporters.

Every operator takes and returns DataFrames.  Work that grows with the data
runs as Spark jobs; only model-sized results (prototypes, column partitions,
per-cluster sufficient statistics) travel to the driver between rounds, the
way MLlib's k-means does.
"""

from blockweave.operators.model import CoclusterModel, load_coclust_model

__all__ = ["CoclusterModel", "load_coclust_model"]
