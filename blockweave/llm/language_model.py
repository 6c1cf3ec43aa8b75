"""Stupid-backoff scores of documents under a bigram model of the whole corpus.

The model's counts are tables: words by count, and bigrams by their two words. A
document's bigrams meet their counts and are summed per document. A document does
not vouch for itself: its own bigrams are taken off their counts first. A bigram
that no other document has backs off to its second word.

Every word of the corpus counts by itself. The commonest have short ids and their
counts are sent to every task; each other word is known by its 64-bit hash, and its
count is joined where a score needs it. Bigrams of two very frequent words, which
most documents have, are counted in a small table that every task holds, and scored
where the text is read. So no key of the shuffle that holds all other bigrams has
more than a small share of the rows. That shuffle partitions the documents' bigrams
by hash, and counts and scores them in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockweave.llm.graph import saved
from blockweave.llm.words import hashes, lowered, mix, runs, spans
from blockweave.sources.tables import read_table

#: A word is common if it is at least one in so many words of the corpus. So there are never more common words than this.
COMMON = 1 << 22
#: Bigrams of two of these words, the most frequent, are counted in one table of FREQUENT squared numbers.
FREQUENT = 1000
BACKOFF = 0.4
#: The id of a text's start; the commonest word has the next one.
START, FIRST = 0, 1
#: Ids of common words take so many bits at most.
ID_BITS = 23

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Of each run of texts: words' hashes and texts, and how many texts it has."""
    for _, data, offsets in runs(texts):
        data = lowered(data)
        starts, ends, row = spans(data, offsets, _LETTERS)
        yield hashes(data, starts, ends).view(np.int64), row, len(offsets) - 1


def word_counts(docs: DataFrame) -> DataFrame:
    """word (its hash) and n for every word of the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(np.concatenate([np.zeros(0, np.int64), *(h for h, _, _ in _word_hashes(batch["text"]))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    return saved(docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def _word_pairs(texts: pa.Array, common: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Of each run of texts: the ids of every word and of the one before it, their texts, and how many texts it has.

    A word's id is that of ``ids`` at its place in ``common`` (sorted hashes), or else its hash.
    """
    for word, row, n_texts in _word_hashes(texts):
        place = np.minimum(np.searchsorted(common, word), max(0, len(common) - 1))
        own = np.where(common[place] == word, ids[place], word) if len(common) else word
        before = np.append(START, own[:-1])[: len(own)]
        before[np.append(True, row[1:] != row[:-1])[: len(own)]] = START
        yield before, own, row, n_texts


def _per_text(row: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of every distinct pair of each text, in order, and how often the text has it."""
    _, at, count = np.unique(mix(mix(row.astype(np.uint64) + np.uint64(1)) + pair.view(np.uint64)), return_index=True, return_counts=True)
    order = np.argsort(at)  # rows of one document together compress better
    return at[order], count[order]


def _is_frequent(before: np.ndarray, own: np.ndarray, n: int) -> np.ndarray:
    return (before.view(np.uint64) < n) & (own.view(np.uint64) < n)


def frequent_bigrams(docs: DataFrame, words: Broadcast, n: int) -> np.ndarray:
    """How often the corpus has each bigram of ids below ``n``, as a matrix of n x n numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n * n, np.int64)
        for batch in batches:
            for before, own, _, _ in _word_pairs(batch["text"], *words.value):
                both = _is_frequent(before, own, n)
                pair, times = np.unique(before[both] * n + own[both], return_counts=True)
                found[pair] += times
        pair = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(found[pair])], ["pair", "n"])

    totals = docs.select("text").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(n * n, np.int64)
    table[totals["pair"].to_numpy(np.int64)] = totals["n"].to_numpy(np.int64)
    return table


def frequent_scores(docs: DataFrame, words: Broadcast, model: Broadcast, n: int) -> DataFrame:
    """doc_id, n and logs: number and summed scores of a text's bigrams of ids below ``n``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, logs, n_total = model.value
        for batch in batches:
            at = 0
            for before, own, row, n_texts in _word_pairs(batch["text"], *words.value):
                both = _is_frequent(before, own, n)
                before, own, row = before[both], own[both], row[both]
                found, count = _per_text(row, before * n + own)
                before, own, row = before[found], own[found], row[found]
                elsewhere = totals[before * n + own] - count
                score = np.where(elsewhere > 0, np.log(np.maximum(elsewhere, 1)) - logs[before], np.log(BACKOFF / n_total) + logs[own])
                sums = np.bincount(row, count, n_texts).astype(np.int64), np.bincount(row, count * score, n_texts).astype(float)  # whole numbers where no text has any
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, n_texts), *map(pa.array, sums)], ["doc_id", "n", "logs"])
                at += n_texts

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id bigint, n bigint, logs double").where("n > 0")


def other_bigrams(docs: DataFrame, words: Broadcast, n: int) -> DataFrame:
    """doc_id, bigram (two words in turn as one number), first, second and how often the document has it.

    Bigrams of ids below ``n`` are left to ``frequent_scores``. A bigram of common words
    is made of their ids, and its ``first`` and ``second`` are 0; any other is a 64-bit
    hash beside the two ids.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for before, own, row, n_texts in _word_pairs(batch["text"], *words.value):
                ids = batch["doc_id"].slice(at, n_texts)
                at += n_texts
                rest = ~_is_frequent(before, own, n)
                before, own, row = before[rest], own[rest], row[rest]
                short = (before >> ID_BITS == 0) & (own >> ID_BITS == 0)
                pair = np.where(short, before << ID_BITS | own, mix(mix(before.view(np.uint64)) + own.view(np.uint64)).view(np.int64))
                found, count = _per_text(row, pair)
                first, second = (np.where(short[found], 0, x[found]) for x in (before, own))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row[found])), *map(pa.array, (pair[found], first, second, count.astype(np.int32)))], ["doc_id", "bigram", "first", "second", "n"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id bigint, bigram bigint, first bigint, second bigint, n int")


def scored(docs: DataFrame, one_in: int = COMMON, n_frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score`` for every row of ``docs``.

    The score is the mean natural logarithm of the words' backoff scores: nearer to 0
    is likelier. Texts without words, null ones too, have 0 words and a null score.
    Rows that share a doc_id are scored as one document. ``one_in`` (``COMMON`` at
    most) says which words are common. It and ``n_frequent`` move work between tasks
    and joins; the scores do not depend on them.
    """
    send = docs.sparkSession.sparkContext.broadcast
    counts = word_counts(docs)
    n_total = float(counts.agg(F.sum("n")).first()[0] or 1)
    top = counts.where(F.col("n") * one_in >= n_total).toPandas().sort_values(["n", "word"], ascending=False)
    of_id = np.append(docs.count(), top["n"].to_numpy(np.int64))  # a text's start counts once for every text
    common, order = top["word"].to_numpy(np.int64), np.argsort(top["word"].to_numpy(np.int64))
    words = send((common[order], order + FIRST))  # a number each for every common word
    n_frequent = min(n_frequent, len(of_id))
    model = send((frequent_bigrams(docs, words, n_frequent), np.log(np.maximum(of_id[:n_frequent], 1)), n_total))
    of_common = F.broadcast(docs.sparkSession.createDataFrame(pa.table({"id": np.arange(len(of_id)), "count": of_id})))

    short = F.col("second") == 0
    first = F.when(short, F.shiftrightunsigned("bigram", ID_BITS)).otherwise(F.col("first"))
    second = F.when(short, F.col("bigram").bitwiseAND((1 << ID_BITS) - 1)).otherwise(F.col("second"))
    elsewhere = F.col("total") - F.col("n")
    # the score of a bigram asks for the count of one word: the first, or the second after backing off
    needed = other_bigrams(docs, words, n_frequent).withColumn("total", F.sum("n").over(Window.partitionBy("bigram"))).select(
        "doc_id", "n", F.when(elsewhere > 0, first).otherwise(second).alias("id"),
        F.when(elsewhere > 0, -1).otherwise(1).alias("sign"),
        F.when(elsewhere > 0, F.log(elsewhere)).otherwise(float(np.log(BACKOFF / n_total))).alias("log"))
    rare = F.col("count").isNull()
    # the sums over common words need no further count; their key only spreads them over the tasks
    parts = needed.join(of_common, "id", "left").groupBy("doc_id", F.when(rare, F.col("id")).otherwise(F.col("doc_id")).alias("word")).agg(
        F.sum("n").alias("n"), F.sum(F.when(rare, F.col("n") * F.col("sign")).otherwise(0)).alias("times"),
        F.sum(F.col("n") * (F.col("log") + F.when(rare, 0.0).otherwise(F.col("sign") * F.log("count")))).alias("logs"))
    of_word = counts.withColumnRenamed("n", "count")
    parts = parts.join(of_word, "word", "left").select("doc_id", "n", (F.col("logs") + F.col("times") * F.log(F.coalesce("count", F.lit(1)))).alias("logs"))
    sums = parts.union(frequent_scores(docs, words, model, n_frequent)).groupBy(F.col("doc_id").alias("of")).agg(
        F.sum("n").alias("n_words"), (F.sum("logs") / F.sum("n")).alias("score"))
    ids = docs.select(F.col("doc_id").cast("long"))
    return ids.join(sums, ids["doc_id"].eqNullSafe(sums["of"]), "left").select("doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's mean stupid-backoff score under the corpus's own bigrams."""
    return scored(read_table(spark, data_dir, "documents"))
