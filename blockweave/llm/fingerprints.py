"""Document fingerprints from closed syncmers.

A stretch of K bytes is an anchor if the smallest of its inner stretches of S bytes
(by hash) lies at its start or end. That depends on nothing outside the stretch, so
an edit moves only the anchors that it touches. A fingerprint is all anchors of a text,
each once, in text order. Two fingerprints are compared by the anchors that they share
in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.llm.words import hashes, runs
from blockweave.sources.tables import read_table

#: So many documents are held with their edits and fingerprints at a time.
ROWS_AT_ONCE = 500

K = 24
S = 8


def anchors(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's fingerprint: 32-bit hashes in text order. A text without any, as one under K bytes, is one anchor itself; an empty text has none."""
    for _, data, offsets in runs(texts):
        n = len(data)
        begin = np.arange(max(0, n - S + 1))
        inner = hashes(data, begin, begin + S)
        smallest, width, window = inner, 1, K - S + 1
        while width < window:  # the smallest of ever wider windows
            step = min(width, window - width)
            smallest = np.minimum(smallest[:-step], smallest[step:]) if len(smallest) > step else smallest[:0]
            width += step
        count = len(smallest)
        at = np.flatnonzero((inner[:count] == smallest) | (inner[window - 1 : window - 1 + count] == smallest))
        found = (hashes(data, at, at + K) >> np.uint64(32)).astype(np.uint32)
        first, last = np.searchsorted(at, offsets[:-1]), np.searchsorted(at, offsets[1:] - K, "right")
        for a, b, start, end in zip(first.tolist(), last.tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if b <= a:
                yield (hashes(data, np.array([start]), np.array([end])) >> np.uint64(32)).astype(np.uint32) if end > start else np.zeros(0, np.uint32)
                continue
            _, place = np.unique(found[a:b], return_index=True)
            yield found[a:b][np.sort(place)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of anchors that two fingerprints have in common and in the same order, from 0 to 1.

    Texts of equal fingerprints, two empty ones too, are alike by 1. Half a text kept gives about a half.
    """
    if len(a) == len(b) and (a == b).all():
        return 1.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    tails: list[int] = []  # longest rising sequence of places in b, going through a in order
    for place in in_b[np.argsort(in_a)].tolist():
        at = bisect_left(tails, place)
        tails[at : at + 1] = [place]
    return 2 * len(tails) / max(1, len(a) + len(b))


def in_order(docs: DataFrame, n_buckets: int) -> DataFrame:
    """doc_id and text by falling doc_id, so that each partition also has the document after its last.

    Ranges of ids are dealt to partitions. A range's first document goes to the range
    before it too, marked ``guest``; the first of all follows the last of all.
    """
    spark = docs.sparkSession
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    bounds = ids.agg(F.percentile_approx("doc_id", [i / n_buckets for i in range(1, n_buckets)] or [0.5], 100 * n_buckets)).first()[0] or []
    bounds = np.unique(np.array(bounds, np.int64))[::-1]
    bucket_of = lambda ids: np.where(ids.isna(), len(bounds), np.searchsorted(-bounds, -ids.fillna(0).astype("int64").to_numpy(), "right"))
    bucket = F.pandas_udf(lambda ids: pd.Series(bucket_of(ids)), "int")
    # one row per bucket: its first id, which the bucket before it needs too
    firsts = {r[0]: r[1] for r in docs.groupBy(bucket(F.col("doc_id")).alias("b")).agg(F.max("doc_id")).collect()}
    used = sorted(firsts)
    before = {firsts[b]: used[i - 1] for i, b in enumerate(used)}

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        return pd.Series([[int(b), before[i]] if i in before else [int(b)] for i, b in zip(ids.astype(object).where(ids.notna(), None), bucket_of(ids), strict=True)])

    rows = docs.select("doc_id", "text", F.posexplode(places(F.col("doc_id").cast("long"))).alias("guest", "bucket"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "bucket").sortWithinPartitions("bucket", "guest", F.desc_nulls_last("doc_id"), "text")


def with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its second half replaced.

    The replacement is as much of the next document's beginning, by falling doc_id
    (after the last comes the first). Null texts count as empty, null ids come last,
    and documents of one id follow each other by text. One row per document.
    """
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the last row so far, which waits for its next one
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            texts = batch["text"].fill_null("")
            rows = [*held, *zip(batch["doc_id"].to_pylist(), texts.to_pylist(), batch["guest"].to_pylist(), batch["bucket"].to_pylist(), anchors(texts), strict=True)]
            held = rows[-1:]
            pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if not a[2] and a[3] == b[3]]
            edited = [a[1][: len(a[1]) - len(a[1]) // 2] + b[1][: len(a[1]) // 2] for a, b in pairs]
            out = [(a[0], len(a[1]), hashlib.sha256(text.encode()).hexdigest(), a[4].tobytes().hex(), own.tobytes().hex(), likeness(a[4], own), likeness(a[4], b[4]))
                   for (a, b), text, own in zip(pairs, edited, anchors(pa.array(edited, pa.large_string())), strict=True)]
            if out:
                names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
                kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_order(docs.select(F.col("doc_id").cast("long"), "text"), 4 * n).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, its edited text's, and how alike they and the next document's are."""
    return with_edits(read_table(spark, data_dir, "documents"))
