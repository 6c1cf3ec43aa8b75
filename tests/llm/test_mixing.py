"""Mixing sources: targets against a plain calculation, and what the samples hold."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blockweave.llm import mixing
from conftest import data_dir

SCHEMA = "doc_id bigint, source string, size bigint, target string, copies string, of string"


def targets(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight; what a full source can't take goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, found, open_ = float(sum(sizes.values())), {}, set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return found | {s: level * weight[s] for s in open_}
        found |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return found


@pytest.mark.parametrize("liked", [None, "least(size, 100)"])
def test_sources_take_their_share(spark, liked):
    preference = liked and F.expr(liked)
    rng = random.Random(3)
    rows = [(i, source, rng.choice([None, 0, 1, 7, 90, 500, 20_000]), "x", "x", "x")
            for source, n in {None: 300, "a": 4000, "B": 30, "": 3, "é": 500, "z": 400}.items() for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mixed(docs, preference=preference).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter(r[:3] for r in rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r.size or 0
        taken[r.source] += r.copies * (r.size or 0)
        assert 0 <= r.copies <= 3 and (r.size or r.copies == 0)
    wanted = targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
    for source, words in taken.items():
        assert abs(words - wanted[source]) <= max(0.001 * wanted[source], 500)
    again = mixing.mixed(docs.repartition(7, "size"), preference=preference).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_chances_follow_the_preference(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "if(id % 4 = 0, 'a', 'b') AS source", "10L AS size", "id % 3 AS liked")
    rows = mixing.mixed(docs, weights=(1, 3), preference=F.col("liked") + 1).groupBy("source", "liked").agg(F.avg("copies").alias("n")).collect()
    # both sources are taken once on average
    assert {(r.source, r.liked): round(r.n, 1) for r in rows} == {(s, k): (k + 1) / 2 for s in "ab" for k in range(3)}


def test_words_are_counted_as_the_pattern_says(spark):
    texts = [None, "", " \n ", "one", " two\twords ", "a\x0bb\x0cc\rd\ne f", "no break space é", "x" * 100_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mixing.word_count().alias("n")).collect()
    assert [r.n for r in rows] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_all_documents_are_mixed(spark):
    folder = data_dir("sf0.01")
    rows = mixing.mixed_documents(spark, folder).collect()
    assert len({r.doc_id for r in rows}) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert sum(r.taken for r in rows) == pytest.approx(sum(r.size for r in rows), rel=0.005)


def test_no_documents(spark):
    assert mixing.mixed(spark.createDataFrame([], SCHEMA)).collect() == []
