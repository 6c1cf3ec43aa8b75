"""Merging observation deliveries into a current table keyed by obs_id.

The target table has two parts: ``current``, every column of the latest
version of each obs_id (greatest ``ingested_at``), and ``versions``, the
distinct (obs_id, ingested_at) pairs seen so far.  A merge takes the union of
stored rows with one delivery; one aggregate picks the latest version per obs_id
and de-duplicates the pairs.  It is commutative and idempotent, so applying a delivery twice, or deliveries in another order,
gives the same table.  Nothing is collected per key.

The target keeps its rows by obs_id range (``bucket``) in runs.  Most merges write
only their delivery, as a new run.  Every eighth merge takes in the runs of the seven
before it, every 64th those of the 63 before it, and so on, so a row is written again
only a few times however many deliveries follow and wherever their ids lie.  Readers
merge the few runs that are left.

A merge writes to a folder of its own, and records its buckets in ``commits`` last,
with the first merge whose rows it holds.  A merge that stops half-way so leaves the
table as it was, and running it again completes it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockweave.functions.time import utc_date
from blockweave.sources.tables import new_run_dir, path_exists, read_table

COLUMNS = ("obs_id", "instrument_id", "recorded_at", "ingested_at", "features", "label", "note")
BUCKET_WIDTH = 1 << 20  # obs_ids per bucket of a new target; a target keeps the width it began with
RUNS_MERGED = 8  # so many runs of about one size become one


def merged_rows(stored: DataFrame | None, delivery: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Both parts of the stored rows after a delivery, by bucket, from one aggregate.

    Part ``current`` has the latest version of each obs_id, part ``versions`` a row
    per distinct (obs_id, ingested_at) with no other column filled.
    """
    current, rest = F.col("part") == "current", [c for c in COLUMNS if c != "obs_id"]
    incoming = delivery.select(*COLUMNS, F.explode(F.array(F.lit("current"), F.lit("versions"))).alias("part"))
    incoming = incoming.select("obs_id", "ingested_at", "part", *[F.when(current, F.col(c)).alias(c) for c in rest if c != "ingested_at"])
    rows = incoming if stored is None else stored.select(*COLUMNS, "part").unionByName(incoming)
    latest = F.max_by(F.struct(*rest), "ingested_at")
    # dealt as they are written, so the aggregate needs no shuffle of its own
    dealt = rows.withColumn("bucket", bucket_of("obs_id", bucket_width)).repartition("bucket", "part")
    return (dealt.groupBy("bucket", "part", "obs_id", F.when(~current, F.col("ingested_at")).alias("_version")).agg(latest.alias("v"))
            .select("obs_id", *[F.col(f"v.{c}").alias(c) for c in rest], "bucket", "part"))


def bucket_of(obs_id: str, width: int = BUCKET_WIDTH) -> F.Column:
    return F.coalesce(F.floor(F.col(obs_id) / F.lit(width)).cast("bigint"), F.lit(-1))


def _commits(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """bucket, merge, width and since (the first merge whose rows it holds) of every bucket that a merge recorded."""
    path = os.path.join(target_dir, "commits")
    if not path_exists(spark, path):
        return None
    found = spark.read.schema("bucket bigint, merge bigint, width bigint, since bigint").option("recursiveFileLookup", True).parquet(path)
    return found.withColumn("since", F.coalesce("since", F.lit(0)))  # without it, a merge holds its whole bucket


def _runs(commits: DataFrame) -> DataFrame:
    """bucket and merge of the runs that no later merge took in."""
    later = Window.partitionBy("bucket").orderBy(F.desc("merge")).rowsBetween(Window.unboundedPreceding, -1)
    return commits.withColumn("_taken", F.min("since").over(later)).where("_taken IS NULL OR merge < _taken").select("bucket", "merge")


def _stored(spark: SparkSession, target_dir: str, runs: DataFrame, since: int = 0, like: DataFrame | None = None) -> DataFrame:
    """The rows of ``runs``, none of which is older than merge ``since``.

    ``like`` has the table's columns; with it no file is opened to find their types.
    """
    read = spark.read
    if like is not None:
        no_rows = like.select(*COLUMNS, F.lit(0).cast("bigint").alias("merge"), F.lit(0).cast("bigint").alias("bucket"), F.lit("").alias("part"))
        read = read.schema(no_rows.schema)
    rows = read.parquet(os.path.join(target_dir, "rows")).where(F.col("merge") >= since)
    rows = rows.withColumns({"bucket": F.col("bucket").cast("bigint"), "merge": F.col("merge").cast("bigint")})
    return rows.join(runs, ["bucket", "merge"], "left_semi")


def apply_delivery(spark: SparkSession, target_dir: str, delivery: DataFrame, bucket_width: int = BUCKET_WIDTH) -> None:
    """Merge one delivery into the target table, together with the runs that are due."""
    commits, merge, stored = _commits(spark, target_dir), 0, None
    last = commits.agg(F.max("merge"), F.max("width")).first() if commits is not None else (None, None)
    if last[0] is not None:
        merge, bucket_width = last[0] + 1, last[1]
    touched, span = delivery.select(bucket_of("obs_id", bucket_width).alias("bucket")).distinct(), 1
    while (merge + 1) % (span * RUNS_MERGED) == 0:
        span *= RUNS_MERGED
    since = merge + 1 - span
    if since < merge:
        due = _runs(commits).where(F.col("merge") >= since)
        stored = _stored(spark, target_dir, due, since, delivery)
        touched = touched.union(due.select("bucket")).distinct()
    (merged_rows(stored, delivery, bucket_width).write.mode("overwrite").partitionBy("bucket", "part")
     .parquet(os.path.join(target_dir, "rows", f"merge={merge}")))
    recorded = {"merge": merge, "width": bucket_width, "since": since}
    (touched.select("bucket", *[F.lit(v).cast("bigint").alias(k) for k, v in recorded.items()]).coalesce(1)
     .write.mode("overwrite").parquet(os.path.join(target_dir, "commits", f"of={merge}")))


def current_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current rows with ``versions``, the number of distinct ingest times of the obs_id."""
    table, rest = _stored(spark, target_dir, _runs(_commits(spark, target_dir))), [c for c in COLUMNS if c != "obs_id"]
    current = (table.filter(F.col("part") == "current")
               .groupBy("obs_id").agg(F.max_by(F.struct(*rest), "ingested_at").alias("v")))
    counts = (table.filter(F.col("part") == "versions").select("obs_id", "ingested_at").distinct()
              .groupBy("obs_id").agg(F.count(F.lit(1)).cast("int").alias("versions")))
    return current.join(counts, "obs_id").select("obs_id", *[F.col(f"v.{c}").alias(c) for c in rest], "versions")


def stage_deliveries(spark: SparkSession, observations: DataFrame, staging_dir: str) -> DataFrame:
    """Split the observations into daily deliveries once, partitioned by delivery date.

    Each merge then reads only its own partition instead of scanning the
    whole table again.
    """
    (observations.withColumn("delivery_date", utc_date("ingested_at"))
     .write.mode("overwrite").partitionBy("delivery_date").parquet(staging_dir))
    return spark.read.parquet(staging_dir)


def observations_upsert(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Apply the observations as daily deliveries, in date order, to an initially empty target."""
    obs = read_table(spark, data_dir, "observations")
    run_dir = run_dir or new_run_dir(spark, "observations_upsert")
    target_dir = os.path.join(run_dir, "target")
    staged = stage_deliveries(spark, obs, os.path.join(run_dir, "deliveries"))
    for (day,) in sorted(staged.select("delivery_date").distinct().collect()):  # a row per day
        apply_delivery(spark, target_dir, staged.filter(F.col("delivery_date") == F.lit(day)).drop("delivery_date"))
    if not path_exists(spark, target_dir):
        return obs.select(*COLUMNS, F.lit(0).alias("versions")).limit(0)
    return current_table(spark, target_dir)
