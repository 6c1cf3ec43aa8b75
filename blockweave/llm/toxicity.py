"""Toxicity scores from a bag of subwords, averaged into a linear softmax.

Each word is the mean of the vectors of its character n-grams and of the word
itself, so an unseen misspelling shares most of its vector with the word it
distorts. A passage of a few words is the mean of its words, and a softmax over the
two classes reads it. A text is as toxic as its most toxic passage: one insult in a
long article would vanish in a mean over all of it. Vectors and softmax are trained
together by gradient descent in numpy, on a bounded sample of labelled texts.

Because everything between the n-grams and a passage's score is linear, a trained
model comes down to one number per n-gram. Tasks score texts with that table, which
never grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.llm.words import hashes, lowered, runs, spans
from blockweave.sources.tables import read_table

N_BUCKETS = 1 << 18
N_GRAMS = (3, 4, 5, 6)
#: Words in a passage; a shorter text counts as one with empty places.
PASSAGE = 2
#: An n-gram is learnt if so many training texts have it.
MIN_TEXTS = 3
#: The squared gradient that each vector starts with, so that rare n-grams take small steps.
FIRST_SQUARE = 1e-5
#: A model learns from so many labelled texts at most.
MAX_TRAINING_TEXTS = 3000
THRESHOLD = 0.3
#: Texts are read in runs of about so many bytes: a word's n-grams take many times its own memory.
RUN_BYTES = 1 << 19

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' n-grams, and the word that each belongs to."""
    lengths = ends - starts
    size = lengths + 2
    first = np.cumsum(size) - size
    # every word between two marks, so that a stem and an ending differ from the same letters inside a word
    marked = np.full(int(size.sum()), 1, np.uint8)
    marked[first + size - 1] = 2
    inside = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    marked[np.repeat(first + 1, lengths) + inside] = data[np.repeat(starts, lengths) + inside]
    of = np.repeat(np.arange(len(starts)), size)
    left = np.repeat(first + size, size) - np.arange(len(marked))
    found, owners = [hashes(marked, first, first + size)], [np.arange(len(starts))]
    for n in N_GRAMS:
        at = np.flatnonzero(left >= n)
        at = at[size[of[at]] > n]
        found.append(hashes(marked, at, at + n))
        owners.append(of[at])
    buckets = (np.concatenate(found) >> np.uint64(40)).astype(np.int64) % N_BUCKETS
    return buckets, np.concatenate(owners)


@dataclass
class _Words:
    """The words of some texts: distinct words with their n-gram buckets, and passages of the texts."""

    word: np.ndarray  # of each place in the texts, its distinct word
    first: np.ndarray  # of each passage, its first place
    row: np.ndarray  # of each passage, its text
    buckets: np.ndarray  # of all distinct words, one after the other
    sizes: np.ndarray  # how many buckets each distinct word has

    @staticmethod
    def read(data: np.ndarray, offsets: np.ndarray) -> _Words:
        data = lowered(data)
        starts, ends, row = spans(data, offsets, _LETTERS)
        _, first, word = np.unique(hashes(data, starts, ends), return_index=True, return_inverse=True)
        buckets, owners = _subwords(data, starts[first], ends[first]) if len(first) else (np.zeros(0, np.int64),) * 2
        counts = np.bincount(row, minlength=len(offsets) - 1)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = np.flatnonzero(place % PASSAGE == 0)
        return _Words(word.astype(np.int32), begin, row[begin], buckets[np.argsort(owners, kind="stable")].astype(np.int32), np.bincount(owners, minlength=len(first)))

    @staticmethod
    def joined(parts: list[tuple[_Words, int]]) -> _Words:
        """The words of several runs of texts, given with their numbers of texts. Runs do not share distinct words."""
        before = np.cumsum([[0, 0, 0], *([len(w.sizes), len(w.word), n] for w, n in parts)], axis=0)
        return _Words(np.concatenate([w.word + b[0] for (w, _), b in zip(parts, before, strict=False)]),
                      np.concatenate([w.first + b[1] for (w, _), b in zip(parts, before, strict=False)]),
                      np.concatenate([w.row + b[2] for (w, _), b in zip(parts, before, strict=False)]),
                      np.concatenate([w.buckets for w, _ in parts]), np.concatenate([w.sizes for w, _ in parts]))

    def texts_with(self) -> np.ndarray:
        """For each bucket, in how many of the texts it occurs."""
        begin, found = np.cumsum(self.sizes) - self.sizes, np.zeros(N_BUCKETS, np.int64)
        ends = np.append(self.first[np.append(True, self.row[1:] != self.row[:-1])[: len(self.row)]], len(self.word))
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            own = np.unique(self.word[a:b])
            n = self.sizes[own]
            found[np.unique(self.buckets[np.arange(n.sum()) + np.repeat(begin[own] - (np.cumsum(n) - n), n)])] += 1
        return found

    def passages(self, weights: np.ndarray) -> np.ndarray:
        """The mean of each passage, given one number per bucket."""
        if not len(self.first):
            return np.zeros(0)
        own = np.add.reduceat(weights[self.buckets], np.cumsum(self.sizes) - self.sizes) / self.sizes
        return np.add.reduceat(own[self.word], self.first) / PASSAGE


@dataclass
class Model:
    """One number per n-gram bucket and a bias; the score is the logistic function of a text's mean."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        scores = [np.zeros(0)]
        for _, data, offsets in runs(texts, RUN_BYTES):
            words, most = _Words.read(data, offsets), np.full(len(offsets) - 1, -30.0)
            found, begin = np.unique(words.row, return_index=True)
            if len(found):
                most[found] = np.maximum.reduceat(words.passages(self.weights), begin)
            scores.append(np.where(most > -30, most + self.bias, most))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(scores), -30, 30)))


def train(texts: list[str], labels: np.ndarray, dims: int = 8, epochs: int = 40, batch: int = 64, rate: float = 0.5, seed: int = 8) -> Model:
    """Learn vectors and softmax together, with a step size of its own for each number (Adagrad).

    In the first third of the epochs each text lends some passages at random, then the
    passage that looks most toxic so far, so that the label settles where it belongs.
    """
    rng = np.random.default_rng(seed)
    parts, texts_with = [], np.zeros(N_BUCKETS, np.int64)
    for _, data, offsets in runs(pa.array(texts, pa.string()), RUN_BYTES):
        parts.append((_Words.read(data, offsets), len(offsets) - 1))
        texts_with += parts[-1][0].texts_with()
    words = _Words.joined(parts)
    del parts
    begin = np.cumsum(words.sizes) - words.sizes
    last = np.minimum(words.first + PASSAGE, np.append(words.first[1:], len(words.word)))
    vectors = rng.uniform(-1 / dims, 1 / dims, (N_BUCKETS, dims)).astype(np.float32)
    # n-grams of a few texts tell those texts apart, not their kind: they stay at nothing
    learnt = texts_with >= MIN_TEXTS
    vectors[~learnt] = 0
    softmax, bias = rng.normal(0, 1, (dims, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen_v, seen_s, seen_b = np.full(N_BUCKETS, FIRST_SQUARE, np.float32), np.full((dims, 2), 1e-8, np.float32), np.full(2, 1e-8, np.float32)
    wanted = np.eye(2, dtype=np.float32)[labels.astype(int)]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        if epoch < epochs // 3:
            order, lent = rng.random(len(words.first)), 4
        else:
            order, lent = -words.passages(vectors @ (softmax[:, 1] - softmax[:, 0])), 1
        order = np.lexsort((order, words.row))
        rank = np.arange(len(order)) - np.searchsorted(words.row, words.row[order])
        chosen = rng.permutation(order[rank < lent])
        for part in np.array_split(chosen, -(-len(chosen) // batch)) if len(chosen) else []:
            sizes = last[part] - words.first[part]
            places = np.arange(sizes.sum()) + np.repeat(words.first[part] - (np.cumsum(sizes) - sizes), sizes)
            own, at = np.unique(words.word[places], return_inverse=True)
            of = np.repeat(np.arange(len(part)), sizes)
            n = words.sizes[own]
            index = words.buckets[np.arange(n.sum()) + np.repeat(begin[own] - (np.cumsum(n) - n), n)]
            word_vectors = np.add.reduceat(vectors[index], np.cumsum(n) - n) / n[:, None]
            hidden = np.add.reduceat(word_vectors[at], np.cumsum(sizes) - sizes) / PASSAGE
            logits = hidden @ softmax + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - wanted[words.row[part]]) / len(part)
            back = (error @ softmax.T / PASSAGE)[of]
            of_word = np.stack([np.bincount(at, back[:, d], len(own)) for d in range(dims)], 1) / n[:, None]
            moved, at = np.unique(index, return_inverse=True)
            spread = np.repeat(of_word, n, 0)
            change = np.stack([np.bincount(at, spread[:, d], len(moved)) for d in range(dims)], 1).astype(np.float32)
            seen_v[moved] += (change**2).mean(1)
            vectors[moved] -= (step * learnt[moved] / np.sqrt(seen_v[moved]))[:, None] * change
            for x, seen, g in ((softmax, seen_s, hidden.T @ error), (bias, seen_b, error.sum(0))):
                seen += g**2
                x -= step * 0.1 * g / np.sqrt(seen)
    return Model((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by id, that training leaves alone."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_TEXTS) -> pd.DataFrame:
    """Texts and labels to learn from: ``limit`` labelled documents at most, in an order that only their ids decide."""
    ids = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # limit rows at most
    return rows.where(F.length("text") > 0).orderBy(F.xxhash64("doc_id", "text")).limit(limit).select("text", "toxic").toPandas()


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is likelier toxic), in place of a column of that name.

    Null texts and texts without words score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # N_BUCKETS numbers

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.withColumn("score", score("text"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Model:
    """A model learnt from labelled documents; without any, every text scores 0."""
    sample = training_sample(docs, labels)
    if sample.empty:
        return Model(np.zeros(N_BUCKETS, np.float32), -30.0)
    return train(sample["text"].tolist(), sample["toxic"].to_numpy())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it reaches the threshold."""
    docs = read_table(spark, data_dir, "documents")
    rows = scored(docs.select("doc_id", "text"), toxicity_model(docs, read_table(spark, data_dir, "labels")))
    return rows.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
