"""Shuffling a corpus into training shards with a two-pass external shuffle.

Pass one scatters the rows uniformly into buckets that fit in memory, by a
seeded hash. Pass two shuffles each bucket (Fisher-Yates, Spark's ``shuffle``)
and deals its rows to the shards in turn, carrying on where the bucket before
it stopped. The shards so hold a random order of the whole corpus and their row
counts differ by one at most. Only places are shuffled, never the texts, and each
bucket's shuffled places are written before any row takes one, so a task that runs
again deals the same places. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockweave.llm.graph import saved
from blockweave.sources.tables import read_table

BUCKET_BYTES = 8 << 20


def text_bytes(text: str = "text") -> F.Column:
    """UTF-8 bytes of a text and one for its end; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffled_shards(docs: DataFrame, n_shards: int = 8, seed: int = 20, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs`` with the shard each belongs to and its slot there.

    All columns stay; columns of ``docs`` named ``shard`` or ``slot`` give way to
    the new ones. Slots run from 0 without gaps. An empty table gives an empty
    result. The same rows and seed always fill the same buckets; rows that agree
    in ``doc_id`` and ``text`` share one.
    """
    total = docs.agg(F.sum(text_bytes())).first()[0] or 0
    n_buckets = -(-total // bucket_bytes) or 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(n_buckets))
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    counts = docs.groupBy(bucket.alias("bucket")).count()
    # one row per bucket, so this window stays small: a row for every BUCKET_BYTES of text
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("bucket", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")).repartition("bucket")
    places = F.shuffle(F.sequence(F.lit(0), F.col("count").cast("int") - 1), F.lit(seed))
    buckets = saved(starts.select("bucket", "start", places.alias("places")), "places")

    # rows that agree in all columns may swap places; no others do when a task runs again
    order = Window.partitionBy("bucket").orderBy(F.xxhash64("row.doc_id", "row.text"), F.xxhash64("row"))
    rows = docs.select(bucket.alias("bucket"), F.struct(*kept).alias("row")).withColumn("nth", F.row_number().over(order) - 1)
    place = F.col("start") + F.get("places", F.col("nth"))
    dealt = rows.join(buckets, "bucket").select("row", place.alias("place"))
    return dealt.select("row.*", (F.col("place") % n_shards).cast("int").alias("shard"), F.floor(F.col("place") / n_shards).alias("slot"))


def write_shards(docs: DataFrame, path: str, n_shards: int = 8, seed: int = 20) -> None:
    """Write the shuffled rows as Parquet under ``path``, one folder per shard, in slot order within a file."""
    rows = shuffled_shards(docs, n_shards, seed)
    span = F.floor(F.col("slot") / 100_000)
    rows.repartition("shard", span).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shuffled shards of equal row counts."""
    rows = shuffled_shards(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                       F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
