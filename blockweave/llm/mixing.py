"""Mixing sources to target weights by Pareto order sampling.

The sources share all words of the corpus by weight, and each source deals its share to
its documents. A document so has an expected number of copies, say 2.3. Two copies are
certain. For the third, the documents of a source are ranked by the odds of a random
number divided by the odds of their own fraction (0.3), and the first ones get it until
the source has its words. That makes a sample of fixed size in which every document's
chance is close to its fraction.

Everything runs as DataFrame operations. No source has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockweave.functions.seeds import seeded_hash
from blockweave.llm.graph import saved
from blockweave.llm.places import numbered
from blockweave.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: No source and no document comes more often than this.
MOST_COPIES = 3
#: Texts with fewer words than this are drawn less often, in proportion to their length.
FULL_WORDS = 100
#: Rows of a source that one task ranks, about, to find where its sample ends.
RANKED_ROWS = 10_000
#: A source is filled up while it lacks more than this share of its target.
NEAR = 0.0005


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def dealt(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with ``part``: each group's ``total`` dealt out by ``weight``, but to none more than its ``cap``.

    What is above a cap is dealt out again to the others, until none is above.
    """
    level = saved(rows.groupBy(group).agg(F.try_divide(F.max("total"), F.sum("weight")).alias("level")), "levels")
    while True:
        full = F.col("cap") < F.col("level") * F.col("weight")
        left = F.max("total") - F.sum(F.when(full, F.col("cap")).otherwise(0.0))
        higher = rows.join(level, group).groupBy(group).agg(F.max("level").alias("before"), F.try_divide(left, F.sum(F.when(~full, F.col("weight")))).alias("after"))
        higher = saved(higher.select(group, "before", F.greatest("before", "after").alias("level")), "levels")
        level = higher.drop("before")
        if higher.where(F.col("level") > F.col("before") * (1 + 1e-12)).isEmpty():
            part = F.least(F.col("level") * F.col("weight"), F.col("cap"))
            return rows.join(level, group).withColumn("part", F.coalesce(part, F.lit(0.0))).drop("level")


def _first_fitting(rows: DataFrame, n_buckets: int) -> DataFrame:
    """of, cut and gained: per source, the last rank up to which its rows fit its ``gap``, and their words.

    Ranks are cut into buckets. Sums per bucket tell in which one a source's sample ends,
    and only the rows of that bucket are looked at one by one.
    """
    rows = rows.withColumn("bucket", F.floor(F.col("rank") * n_buckets))
    before = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("of", "bucket").agg(F.sum("size").alias("words"), F.max("gap").alias("gap"))
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    ends = sums.groupBy("of").agg(F.min(F.when(F.col("before") + F.col("words") > F.col("gap"), F.struct("bucket", "before"))).alias("end"), F.sum("words").alias("all"))
    last = rows.join(ends.select("of", "end.*"), ["of", "bucket"]).groupBy("of", "rank").agg(F.sum("size").alias("words"), F.max("gap").alias("gap"), F.max("before").alias("before"))
    upto = F.col("before") + F.sum("words").over(Window.partitionBy("of").orderBy("rank"))
    last = last.withColumn("upto", upto).where("upto <= gap").groupBy("of").agg(F.max("rank").alias("rank"), F.max("upto").alias("upto"))
    start = F.col("end.bucket") / F.lit(float(n_buckets))
    return ends.join(last, "of", "left").select(
        "of", F.when(F.col("end").isNull(), 2.0).otherwise(F.coalesce("rank", start - 1e-15)).alias("cut"),
        F.when(F.col("end").isNull(), F.col("all")).otherwise(F.coalesce("upto", "end.before")).alias("gained"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, preference: Column | None = None, seed: int = 13) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies`` (how often the mix takes each document).

    ``docs`` has doc_id, source and size (a whole number); pass only columns that are
    needed, as the rows are written to the shared folder. In code-point order, null last,
    the sources take the ``weights`` in turn. A source's target is its share of all sizes,
    but at most ``most`` times its own. ``preference`` says how much likelier some
    documents are than others of their source; without it all are alike.

    The copies depend on ``seed``, ids, sources and sizes alone. Rows of one source with
    the same id and size are taken equally often. Documents of size 0 or null are never
    taken. Columns of ``docs`` with the names of the new ones give way to them.
    """
    docs = saved(docs.drop("source_size", "target", "copies", "of"), "sizes")
    sources = docs.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    sources = numbered(sources, F.asc_nulls_last("source"), name="of")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("of") % len(weights) + 1).cast("int"))
    total = float(docs.agg(F.sum("size")).first()[0] or 0)
    shares = sources.select("source", "of", "source_size", weight.alias("weight"), (F.col("source_size") * float(most)).alias("cap"), F.lit(total).alias("total"), F.lit(0).alias("all"))
    sources = saved(dealt(shares, "all").select("source", "of", "source_size", F.col("part").alias("target")), "sources")

    names = sources.withColumnRenamed("source", "_source")
    rows = docs.join(names, docs["source"].eqNullSafe(names["_source"])).drop("_source")
    liked = F.lit(1.0) if preference is None else preference.cast("double")
    wanted = rows.withColumns({"weight": F.coalesce(liked * F.col("size"), F.lit(0.0)), "cap": F.coalesce(F.col("size"), F.lit(0)) * float(most), "total": F.col("target")})
    wanted = dealt(saved(wanted, "wanted"), "of").drop("weight", "cap", "total")

    expected = F.coalesce(F.try_divide("part", "size"), F.lit(0.0))
    certain = F.floor(expected + 1e-9)
    fraction = F.greatest(expected - certain, F.lit(0.0))
    chance = (F.pmod(seeded_hash(seed, "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = F.try_divide(chance * (1 - fraction), (1 - chance) * fraction)
    # x / (1 + x) keeps the order and lies between 0 and 1
    rank = F.when(fraction > 1e-9, F.least(ratio / (1 + ratio), F.lit(1 - 1e-12)))
    ranked = saved(wanted.withColumns({"certain": certain, "rank": rank}).drop("part"), "ranked")

    n_buckets = -(-ranked.count() // RANKED_ROWS) or 1
    state = ranked.groupBy("of").agg((F.max("target") - F.sum(F.coalesce(F.col("certain") * F.col("size"), F.lit(0)))).alias("gap"))
    state = saved(state.withColumn("cuts", F.array().cast("array<struct<gap:double,cut:double>>")), "gaps")
    taken = F.exists("cuts", lambda c: (F.col("size") <= c["gap"]) & (F.col("rank") <= c["cut"]))
    while True:
        # the gap that is left is smaller than the next document, so only shorter ones are ranked then
        open_rows = ranked.where("rank IS NOT NULL").join(state, "of").where((F.col("gap") > F.col("target") * NEAR) & (F.col("size") <= F.col("gap")) & ~taken)
        found = saved(_first_fitting(open_rows, n_buckets), "cuts")
        if found.isEmpty():
            break
        cuts = F.when(F.col("cut").isNull(), F.col("cuts")).otherwise(F.concat("cuts", F.array(F.struct("gap", "cut"))))
        state = saved(state.join(found, "of", "left").select("of", (F.col("gap") - F.coalesce("gained", F.lit(0))).alias("gap"), cuts.alias("cuts")), "gaps")
    copies = F.col("certain") + F.coalesce(taken, F.lit(False)).cast("long")
    return ranked.join(state.select("of", "cuts"), "of").select(*docs.columns, "source_size", "target", copies.alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by the weights 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    rows = mixed(docs, preference=F.least(F.col("size"), F.lit(FULL_WORDS)))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
