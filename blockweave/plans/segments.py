"""Grouping the two sides of a trade together: who spends on what.

The matrix has a row per buyer and a column per thing bought; both come from the data.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.functions.vectors import INF
from blockweave.operators.model import MAX_CHANNELS, CoclusterModel
from blockweave.operators.vectorized import with_nearest
from blockweave.plans.training import fit
from blockweave.sources.tables import new_run_dir, read_table

def spending_matrix(spend: DataFrame) -> tuple[DataFrame, list[str]]:
    """buyer, spent and features of every buyer with a positive total, and the columns' names.

    ``spend`` has buyer, item and revenue.  ``spent`` holds a buyer's revenue per item, in
    the items' code-point order, and ``features`` its shares of the buyer's total, times
    the number of items: 1 is what an even spread would give.
    """
    items = [r.item for r in spend.select("item").distinct().orderBy("item").limit(MAX_CHANNELS + 1).collect()]
    if len(items) > MAX_CHANNELS:
        raise ValueError(f"more than {MAX_CHANNELS} items; group them first")
    totals = spend.groupBy("buyer", "item").agg(F.sum("revenue").alias("revenue"))
    own = totals.groupBy("buyer").agg(F.map_from_entries(F.collect_list(F.struct("item", "revenue"))).alias("own"), F.sum("revenue").alias("total"))
    spent = F.transform(F.lit(items), lambda item: F.coalesce(F.try_element_at("own", item), F.lit(0.0)))
    rows = own.where("total > 0").select("buyer", "total", spent.alias("spent"))
    return rows.select("buyer", "spent", F.transform("spent", lambda x: x / F.col("total") * len(items)).alias("features")), items


def coclustered_spending(spend: DataFrame, n_clusters: int, rounds: int, out_dir: str) -> DataFrame:
    """Blocks of buyers and items after double k-means: prototype, members on both sides, and revenue.

    Starts with the items dealt to the clusters in turn, and one cluster of buyers leaning
    towards each of them.  Every buyer's and every item's cluster is written to the new
    folder ``out_dir``.
    """
    spark = spend.sparkSession
    rows, items = spending_matrix(spend)
    rows.write.parquet(os.path.join(out_dir, "matrix"))
    rows = spark.read.parquet(os.path.join(out_dir, "matrix"))
    models = [CoclusterModel(1.0 + np.eye(n_clusters), np.arange(len(items)) % n_clusters)]
    final = fit(rows, models[0], rounds, "hard", on_round=lambda t, found: models.append(found[0])).model

    # the last round dealt the buyers to clusters by the model that it began with
    buyers = with_nearest(rows, models[-2].centers(), keep=["buyer", "spent"]).drop("dist")
    buyers.write.parquet(os.path.join(out_dir, "buyers"))
    buyers = spark.read.parquet(os.path.join(out_dir, "buyers"))
    columns = [(j, item, int(c)) for j, (item, c) in enumerate(zip(items, final.col_clusters, strict=True))]
    spark.createDataFrame(columns, "position int, item string, col_cluster int").coalesce(1).write.parquet(os.path.join(out_dir, "items"))
    columns = spark.read.parquet(os.path.join(out_dir, "items"))

    sums = buyers.select("row_cluster", F.posexplode("spent").alias("position", "revenue")).groupBy("row_cluster", "position").agg(F.sum("revenue").alias("revenue"))
    revenue = sums.join(columns, "position").groupBy("row_cluster", "col_cluster").agg(F.sum("revenue").alias("revenue"))
    n_buyers = buyers.groupBy("row_cluster").agg(F.count("*").alias("buyers"))
    n_items = columns.groupBy("col_cluster").agg(F.count("*").alias("items"))
    blocks = final.blocks_frame(spark).join(n_buyers, "row_cluster", "left").join(n_items, "col_cluster", "left").join(revenue, ["row_cluster", "col_cluster"], "left")
    return blocks.na.fill(0).select("row_cluster", "col_cluster", "prototype", "buyers", "items", "revenue")


def customer_brand_coclusters(spark: SparkSession, data_dir: str, n_clusters: int = 4, rounds: int = 10) -> DataFrame:
    """Groups of customers and groups of brands, and what the ones spend on the others."""
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
    orders = read_table(spark, data_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("buyer"))
    parts = read_table(spark, data_dir, "part").select(F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("item"))
    spend = lines.where(F.abs("revenue") < F.lit(INF)).join(parts.where("item IS NOT NULL"), "l_partkey").join(orders.where("buyer IS NOT NULL"), "l_orderkey")
    blocks = coclustered_spending(spend.select("buyer", "item", "revenue"), n_clusters, rounds, new_run_dir(spark, "customer_brand_coclusters"))
    return blocks.toDF("customer_cluster", "brand_cluster", "prototype", "customers", "brands", "revenue")
