"""Connected components of large graphs, and the tables that iterative jobs leave between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockweave.sources.tables import new_run_dir


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet in the shared folder and read again: their lineage ends there, so a lost executor costs little."""
    spark = rows.sparkSession
    path = new_run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


#: Bits of the table by which ``marked`` tells rows apart (8 MB, whatever the input's size).
FILTER_BITS = 1 << 26


def marked(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with ``_possible``: true wherever their keys are in ``wanted``, and for few others.

    A join behind it then shuffles only these rows. Each wanted key sets a bit of a table
    that every task gets.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS)) + 1
    bits = (wanted.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("_bucket"), "left").select(*rows.columns, found.alias("_possible"))


def components(edges: DataFrame) -> DataFrame:
    """node, component (its smallest reachable label) for every node of ``edges``, which has long columns a and b.

    Each round, every node takes the smallest label next to it, and the edges then
    join labels instead of nodes. Their number at least halves, so few rounds do.
    """
    edges, levels = saved(edges.where("a <> b").distinct(), "edges"), []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        labels = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
        levels.append(labels)
        of_b = labels.select(F.col("a").alias("b"), F.col("label").alias("to"))
        moved = edges.join(labels, "a").join(of_b, "b").select(F.least("label", "to").alias("a"), F.greatest("label", "to").alias("b"))
        edges = saved(moved.where("a <> b").distinct(), "edges")
    if not levels:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = levels[0].select(F.col("a").alias("node"), F.col("label").alias("component"))
    for labels in levels[1:]:
        found = found.join(labels.withColumnRenamed("a", "component"), "component", "left").select("node", F.coalesce("label", "component").alias("component"))
    return saved(found, "components")
