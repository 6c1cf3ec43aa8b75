"""Exact Jaccard join of documents on word n-grams, as a blocked sparse matrix product.

The matrix has a row per distinct n-gram set and a column per n-gram; its product with
its own transpose counts the n-grams that two documents share. Most of the product is
never worked out:

1. Columns are cut into blocks by hash. Two sets alike enough differ in fewer n-grams
   than there are blocks (the bound follows from their sizes), so some block of columns
   is the same in both. Sets that agree in a whole block fall into one group; no pair
   across groups can be a link.
2. Inside a group, overlaps are counted row by row through the shared columns, and pairs
   below the bound are discarded. A row once linked is not compared again, so a group of
   near copies gives a spanning forest instead of all its pairs. Groups too large for one
   task are cut into blocks of rows, and each pair of blocks is a task.
3. Links are joined into components.

Equal sets are one row from the start. The result is exact but for 64-bit hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.llm.graph import components, marked, saved
from blockweave.llm.words import hashes, lowered, mix, runs, spans
from blockweave.sources.tables import read_table

#: n-grams (entries of the matrix) that one task compares, about.
TASK_ENTRIES = 1_000_000
#: Signatures are compared in 2 to the power of so many ranges.
RANGE_BITS = 12
_SHORT = np.uint64((1 << 40) - 1)

_PLACE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def ngram_sets(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of each run of texts: the sorted distinct n-grams text by text, and how many each text has.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    A text of fewer than ``n`` words (but any) has their whole sequence as its one n-gram.
    """
    for _, data, offsets in runs(texts):
        data = lowered(data)
        starts, ends, row = spans(data, offsets)
        word = np.append(hashes(data, starts, ends), np.zeros(n, np.uint64))
        counts = np.bincount(row, minlength=len(offsets) - 1)
        last = np.cumsum(counts)
        place = np.arange(len(row)) - (last - counts)[row]
        begin = np.flatnonzero((place + n <= counts[row]) | (place == 0))
        grams = np.zeros(len(begin), np.uint64)
        for j in range(n):
            grams += np.where(place[begin] + j < counts[row[begin]], word[begin + j], np.uint64(j)) * _PLACE[j]
        grams, row = mix(grams), row[begin]
        edges = np.searchsorted(row, np.arange(len(offsets)))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            grams[a:b].sort()
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
        yield grams[new], np.bincount(row[new], minlength=len(offsets) - 1)


def size_classes(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First sizes of classes such that linked sets lie in one class or two neighbours, and the most n-grams by which such sets differ."""
    first = [1, 2]
    while first[-3:][0] <= largest or len(first) < 4:
        # the largest partner of a set below first[-1] lies in the next class
        first.append(max((first[-1] - 1) * 100 // percent, first[-1]) + 1)
    bounds = np.array(first)
    return bounds, (bounds[2:] + bounds[1:-1] - 2) * (100 - percent) // (100 + percent)


def block_signatures(grams: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of column blocks, and the set that each belongs to.

    Two different sets whose Jaccard likeness is at least ``percent`` share one at least.
    Sets of neighbouring size classes are cut into the same blocks: some more than the
    n-grams by which they may differ, so that each set can keep its fullest blocks, which
    chance rarely repeats, and leave out the rest.
    """
    bounds, differ = size_classes(int(sizes.max(initial=1)), percent)
    own_class = np.searchsorted(bounds, sizes, "right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found, owners = [], []
    for shift in (0, 1):
        k = own_class - shift
        used = (sizes > 0) & (k >= 0)
        d = np.where(used, differ[np.clip(k, 0, len(differ) - 1)], 0)
        used &= d > 0
        if not used.any():
            continue
        n_blocks = d + 1 + -(-(d + 1) // 6)
        at = used[owner]
        g, of = grams[at], owner[at]
        block = (((g >> np.uint64(32)) * n_blocks[of].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (of[1:] != of[:-1])))
        count, of, block = np.diff(np.append(first, len(g))), of[first], block[first]
        content = mix(np.add.reduceat(mix(g), first) + k[of].astype(np.uint64) * _PLACE[0])
        order = np.lexsort((content, -count, of))
        rank = np.arange(len(order)) - np.searchsorted(of, of[order])
        kept = order[rank <= d[of[order]]]
        found.append(content[kept])
        owners.append(of[kept])
        full = np.bincount(of, minlength=len(sizes))
        for i in np.flatnonzero(used & (full <= d)).tolist():  # too few blocks have an n-gram: empty ones count too
            empty = np.setdiff1d(np.arange(n_blocks[i]), block[of == i])[: d[i] + 1 - full[i]]
            found.append(mix(mix(empty.astype(np.uint64) + np.uint64(1)) + k[i : i + 1].astype(np.uint64) * _PLACE[1]))
            owners.append(np.full(len(empty), i))
    return (np.concatenate(found), np.concatenate(owners)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def forest(grams: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Edges that join all sets linked directly or through others: (set, the first set of its tree)."""
    _, column, count = np.unique(grams, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    shared = count[column] > 1
    row, column = row[shared], column[shared]
    by_column = row[np.argsort(column, kind="stable")]
    count = np.where(count > 1, count, 0)
    first = np.cumsum(count) - count
    begin = np.searchsorted(row, np.arange(len(sizes) + 1))
    free = np.ones(len(sizes), bool)
    for root in range(len(sizes)):
        if not free[root]:
            continue
        free[root], waiting = False, [root]
        while waiting:
            x = waiting.pop()
            own = column[begin[x] : begin[x + 1]]
            n = count[own]
            met = by_column[np.arange(n.sum()) + np.repeat(first[own] - (np.cumsum(n) - n), n)]
            overlap = np.bincount(met, minlength=len(sizes))
            near = np.flatnonzero(free & (overlap > 0))
            overlap = overlap[near]
            linked = near[100 * overlap >= percent * (sizes[x] + sizes[near] - overlap)]
            free[linked] = False
            waiting += linked.tolist()
            for y in linked.tolist():
                yield y, root


def _packed_signatures(nodes: np.ndarray, signatures: np.ndarray) -> pa.RecordBatch:
    """The signatures by range, each with its node: five bytes of either per signature.

    Shortened values that agree by chance join two groups, which costs comparisons and changes no link.
    """
    order = np.argsort(signatures)
    signatures, nodes = signatures[order], nodes[order]
    part = (signatures >> np.uint64(64 - RANGE_BITS)).astype(np.int32)
    first = np.flatnonzero(np.append(len(part) > 0, part[1:] != part[:-1]))
    both = np.stack([signatures >> np.uint64(24 - RANGE_BITS) & _SHORT, nodes & _SHORT], 1)
    packed = np.ascontiguousarray(both.astype("<u8").view(np.uint8).reshape(-1, 2, 8)[:, :, :5])
    ends = np.append(first, len(part)).astype(np.int32) * 10
    return pa.RecordBatch.from_arrays([pa.array(part[first]), pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(packed)])], ["part", "packed"])


def _groups(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """short_node, component: sets that agree in a block of columns, directly or through others."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, sizes in ngram_sets(batch["text"], n):
                node = set_hashes(grams, sizes)
                # of equal sets in a run, the first speaks for all
                speaks = np.zeros(len(sizes), bool)
                speaks[np.unique(node, return_index=True)[1]] = True
                found, owner = block_signatures(grams[np.repeat(speaks, sizes)], np.where(speaks, sizes, 0), percent)
                yield _packed_signatures(node[owner], found)

    def chains(table: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(table["packed"].to_pylist()), np.uint8).reshape(-1, 2, 5)
        wide = np.zeros((len(values), 2, 8), np.uint8)
        wide[:, :, :5] = values
        signature, node = wide.view("<i8")[:, :, 0].T
        order = np.lexsort((node, signature))
        signature, node = signature[order], node[order]
        new = np.append(True, signature[1:] != signature[:-1])
        of = node[new][np.cumsum(new) - 1]
        pairs = np.unique(np.stack([node, of], 1)[node != of], axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    rows = texts.select("text").mapInArrow(signed, "part int, packed binary")
    return components(rows.groupBy("part").applyInArrow(chains, "a bigint, b bigint")).withColumnRenamed("node", "short_node")


def set_hashes(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each n-gram set; 0 for empty ones."""
    sums = np.zeros(len(sizes), np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        sums[some] = mix(np.add.reduceat(mix(grams ^ _PLACE[2]), (np.cumsum(sizes) - sizes)[some]) + sizes[some].astype(np.uint64))
    return sums


def linked_documents(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``.

    Documents link when 100 * (n-grams in both) >= percent * (n-grams in either).
    ``component_id`` is the smallest doc_id that links reach. Texts without words,
    null ones too, link with nothing and keep their own id. Repeated rows stay.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for grams, sizes in ngram_sets(batch["text"], n):
                part = batch.slice(at, len(sizes))
                at += len(sizes)
                node = set_hashes(grams, sizes).view(np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_hash"], pa.array(sizes), pa.array(node, mask=sizes == 0)], ["doc_id", "text_hash", "n_shingles", "node"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    sets = saved(texts.select("doc_id", "text_hash", "text").mapInArrow(read, "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint"), "ngram-sets")
    groups = _groups(texts, n, percent)

    # one document speaks for each set; its text is read again to compare it
    short = F.col("node").bitwiseAND(int(_SHORT)).alias("short_node")
    speakers = sets.select("*", short).join(groups, "short_node").groupBy("node", "component").agg(F.min(F.struct("doc_id", "text_hash")).alias("by"), F.max("n_shingles").alias("n"))
    speakers = saved(speakers.select("node", "component", "n", "by.*"), "speakers")
    totals = speakers.groupBy("component").agg(F.sum("n").alias("total"))
    n_tasks = -(-(speakers.agg(F.sum("n")).first()[0] or 0) // TASK_ENTRIES) or 1
    n_blocks = F.ceil(F.col("total") / TASK_ENTRIES)
    block = F.pmod(F.xxhash64("node"), n_blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), n_blocks - 1), lambda j: F.xxhash64("component", F.least(block, j), F.greatest(block, j)))
    task = F.when(n_blocks == 1, F.array(F.pmod(F.xxhash64("component"), F.lit(n_tasks)))).otherwise(pairs)
    dealt = speakers.join(totals, "component").select("doc_id", "text_hash", "node", task.alias("tasks"))
    some = marked(texts, speakers, "doc_id", "text_hash").where("_possible")
    same = some["doc_id"].eqNullSafe(dealt["doc_id"]) & (some["text_hash"] == dealt["text_hash"])
    # the same plan at every size: neither side is small where it matters
    compared = some.join(dealt.hint("merge"), same).select("node", "text", F.explode("tasks").alias("task"))

    def compare(table: pa.Table) -> pa.Table:
        node, first = np.unique(table["node"].to_numpy(), return_index=True)
        found = list(ngram_sets(table["text"].take(pa.array(first)), n))
        edges = np.array(list(forest(np.concatenate([g for g, _ in found]), np.concatenate([s for _, s in found]), percent)), np.int64).reshape(-1, 2)
        return pa.table({"a": node[edges[:, 0]], "b": node[edges[:, 1]]})

    links = components(compared.groupBy("task").applyInArrow(compare, "a bigint, b bigint"))
    rows = sets.select("doc_id", "n_shingles", "node").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near copies on four-word shingles, at a likeness of 0.85."""
    return linked_documents(read_table(spark, data_dir, "documents"))
