"""A prefix tree of conversations that are rebuilt from stored turns.

A rebuilt conversation is the head of one stored conversation and the rest of another.
Its text is never put together. Every sequence of turns has a fingerprint, the sum of
its turns' hashes times powers of a fixed number, and a length; such pairs form a monoid.
The fingerprint of every prefix of a rebuilt conversation so follows from the running
fingerprints of the two stored ones by one multiplication and one addition. Prefixes
with one fingerprint are a node of the tree. Where they refer to different stored turns,
the texts of those are compared, and the work starts again with other numbers should
they differ.

All sums over subtrees come from a rule about members. Of all conversations that share a
node, the one with the smallest id owns it. A conversation owns all its nodes from some
depth on, so each node has one owner, and a subtree's sum is a sum over its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.llm.graph import saved
from blockweave.sources.tables import read_table

#: A prime; fingerprints are numbers below it.
MODULUS = (1 << 61) - 1
#: A rebuilt conversation takes fewer turns than this from another one.
HEADS = 9
#: Neighbouring ids form families of this size; the first member lends its head to all.
FAMILY = 5
NODE = ["depth", "f0", "f1"]
PARENT = ["depth", "p0", "p1"]


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of 64-bit numbers below MODULUS, modulo MODULUS."""
    low, half = np.uint64((1 << 31) - 1), np.uint64((1 << 30) - 1)
    a_high, a_low, b_high, b_low = a >> np.uint64(31), a & low, b >> np.uint64(31), b & low
    middle = a_high * b_low + a_low * b_high
    total = a_high * b_high * np.uint64(2) + (middle >> np.uint64(30)) + ((middle & half) << np.uint64(31)) + a_low * b_low
    return total % np.uint64(MODULUS)


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    found = np.ones(1, np.uint64)
    while len(found) < n:
        found = np.append(found, times(found, np.full(len(found), pow(base, len(found), MODULUS), np.uint64)))
    return found


def _sums(terms: np.ndarray) -> np.ndarray:
    """Running sums modulo MODULUS."""
    high, low = np.cumsum(terms >> np.uint64(31)), np.cumsum(terms & np.uint64((1 << 31) - 1))
    return (times(high, np.full(len(high), 1 << 31, np.uint64)) + low) % np.uint64(MODULUS)


def _product(a: Column, b: Column) -> Column:
    exact = "decimal(19,0)"
    return (a.cast(exact) * b.cast(exact) % F.lit(MODULUS).cast(exact)).cast("long")


def _sum(a: Column, b: Column) -> Column:
    return (a + b) % MODULUS


def running(turns: DataFrame, bases: tuple[int, int]) -> DataFrame:
    """Turns in order, with the fingerprints of their conversation up to and before each one.

    Ranges of turns are scanned by different tasks, so a conversation of any length is
    spread over many. Where one goes on in the next range, that gets what came before.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, count, size, sums = TaskContext.get().partitionId(), None, 0, 0, [np.uint64(0)] * 2
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, own = batch["conv_id"].to_numpy(), np.arange(batch.num_rows)
            first = np.maximum.accumulate(np.where(np.append(conv[0] != last, conv[1:] != conv[:-1]), own, -1))
            goes_on = first < 0
            at = own - np.maximum(first, 0) + np.where(goes_on, count, 0)
            sizes = np.append(0, np.cumsum(batch["size"].to_numpy()))
            upto = sizes[1:] - sizes[np.maximum(first, 0)] + np.where(goes_on, size, 0)
            columns = {}
            for k, base in enumerate(bases):
                terms = times(batch[f"v{k}"].to_numpy().view(np.uint64), _powers(base, 1 << int(at.max() + 1).bit_length())[at])
                added = np.append(np.uint64(0), _sums(terms))
                since = (added[1:] + np.uint64(MODULUS) - added[np.maximum(first, 0)] + np.where(goes_on, sums[k], np.uint64(0))) % np.uint64(MODULUS)
                columns |= {f"f{k}": since.view(np.int64), f"p{k}": ((since + np.uint64(MODULUS) - terms) % np.uint64(MODULUS)).view(np.int64)}
                sums[k] = since[-1]
            last, count, size = conv[-1], int(at[-1]) + 1, int(upto[-1])
            yield pa.RecordBatch.from_pydict({"part": np.full(len(own), part), "conv_id": conv, "at": at, "upto": upto, "size": batch["size"], "turn_ref": batch["turn_ref"], **columns})

    order = ["conv_id", F.asc_nulls_first("turn"), "v0", "v1", "row"]
    rows = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "size", "turn_ref", "v0", "v1")
    rows = saved(rows.mapInArrow(scan, "part bigint, conv_id bigint, at bigint, upto bigint, size bigint, turn_ref bigint, f0 bigint, p0 bigint, f1 bigint, p1 bigint"), "running")
    # a row per task: the conversations at its edges
    edges = rows.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "at", "upto", "f0", "f1")).alias("last")).orderBy("part").collect()
    carried, before = [], None
    for edge in edges:
        conv, n, upto, *f = edge["last"]
        n += 1
        if before and before[0] == edge["first"]:
            powers = [pow(base, before[1], MODULUS) for base in bases]
            carried.append((edge["part"], *before, *powers))
            if conv == edge["first"]:
                n, upto, f = n + before[1], upto + before[2], [(x + power * y) % MODULUS for x, power, y in zip(before[3:], powers, f, strict=True)]
        before = (conv, n, upto, *f)
    names = ["c_n", "c_upto", "c_f0", "c_f1", "c_power0", "c_power1"]
    carry = rows.sparkSession.createDataFrame(carried, ", ".join(f"{c} bigint" for c in ["part", "conv_id", *names]))
    goes_on = F.col("c_n").isNotNull()
    moved = {"at": F.col("at") + F.coalesce("c_n", F.lit(0)), "upto": F.col("upto") + F.coalesce("c_upto", F.lit(0))}
    for k in (0, 1):
        moved |= {f"{x}{k}": F.when(goes_on, _sum(F.col(f"c_f{k}"), _product(F.col(f"{x}{k}"), F.col(f"c_power{k}")))).otherwise(F.col(f"{x}{k}")) for x in "fp"}
    return rows.join(F.broadcast(carry), ["part", "conv_id"], "left").withColumns(moved).drop("part", *names)


def members(turns: DataFrame, bases: tuple[int, int]) -> DataFrame:
    """Every prefix of every rebuilt conversation: its node, parent node, last turn, bytes so far and whether it is whole."""
    rows = running(turns, bases)
    n_head = F.crc32(F.col("conv_id").cast("string")) % HEADS
    cut = {f"cut_{c}": F.coalesce(F.max(F.when(F.col("at") == n_head - 1, F.col(c))), F.lit(0)) for c in ("upto", "f0", "f1")}
    convs = saved(rows.groupBy("conv_id").agg(F.count("*").alias("n"), F.max("upto").alias("total"), *(v.alias(k) for k, v in cut.items())), "conversations")
    heads = saved(rows.where((F.col("conv_id") % FAMILY == 0) & (F.col("at") < HEADS - 1)).withColumnRenamed("conv_id", "lender"), "heads")

    lender = F.col("conv_id") - F.col("conv_id") % FAMILY
    lent = convs.select(F.col("conv_id").alias("lender"), F.col("n").alias("n_lent"))
    convs = convs.withColumns({"lender": lender, "skip": n_head}).join(lent, "lender", "left")
    convs = convs.withColumn("n_head", F.least("skip", F.coalesce("n_lent", F.lit(0))))
    ends = heads.select("lender", (F.col("at") + 1).alias("n_head"), *(F.col(c).alias(f"head_{c}") for c in ("upto", "f0", "f1")))
    convs = convs.join(ends, ["lender", "n_head"], "left").na.fill(0, ["head_upto", "head_f0", "head_f1"])
    # a fingerprint x of the own turns becomes x * shift + add behind the head
    add = {}
    for k, base in enumerate(bases):
        inverse = F.array(*(F.lit(pow(base, -i, MODULUS)) for i in range(HEADS)))
        add[f"shift{k}"] = F.get(inverse, (F.col("skip") - F.col("n_head")).cast("int"))
        add[f"add{k}"] = _sum(F.col(f"head_f{k}"), F.lit(MODULUS) - _product(F.col(f"cut_f{k}"), add[f"shift{k}"]))
    n_own = F.greatest(F.col("n") - F.col("skip"), F.lit(0))
    length = F.col("n_head") + n_own
    own_bytes = F.when(n_own > 0, F.col("total") - F.col("cut_upto")).otherwise(0)
    convs = saved(convs.withColumns(add | {"length": length, "whole": F.col("head_upto") + own_bytes}), "conversations")

    zero = F.lit(0).cast("long")
    common = ["conv_id", "depth", "f0", "f1", "p0", "p1", "turn_ref", "size", "upto", "whole", (F.col("depth") == F.col("length")).alias("ends")]
    roots = convs.withColumns(dict.fromkeys(("depth", "f0", "f1", "p0", "p1", "turn_ref", "size", "upto"), zero))
    of_head = convs.select("conv_id", "lender", "n_head", "length", "whole").join(heads, "lender").where("at < n_head").withColumn("depth", F.col("at") + 1)
    placed = {"depth": F.col("n_head") + F.col("at") - F.col("skip") + 1, "upto": F.col("head_upto") + F.col("upto") - F.col("cut_upto")}
    for k in (0, 1):
        shifted = lambda c, k=k: F.when(F.col("skip") == F.col("n_head"), F.col(c)).otherwise(_product(F.col(c), F.col(f"shift{k}")))
        placed |= {f"{x}{k}": _sum(shifted(f"{x}{k}"), F.col(f"add{k}")) for x in "fp"}
    known = ["conv_id", "skip", "n_head", "length", "whole", "head_upto", "cut_upto", "shift0", "shift1", "add0", "add1"]
    of_own = rows.join(convs.select(*known), "conv_id").where("at >= skip").withColumns(placed)
    return saved(reduce(DataFrame.union, (rows.select(*common) for rows in (roots, of_head, of_own))), "members")


def _differ(nodes: DataFrame, found: DataFrame, turns: DataFrame) -> bool:
    """Whether some node joins turns that are not the same."""
    if not nodes.where("NOT one_parent").isEmpty():
        return True
    several = nodes.where("first_ref < last_ref").select(*NODE)
    refs = found.join(several, NODE).select(*NODE, "turn_ref").distinct()
    turn = F.struct("role", "text")
    texts = turns.select("turn_ref", "role", "text").join(refs, "turn_ref").groupBy(*NODE).agg(F.min(turn).alias("first"), F.max(turn).alias("last"))
    return not texts.where(F.col("first") != F.col("last")).isEmpty()


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of each node's whole conversations, ascending and joined by commas.

    Many tasks write the lists in parts; the task that hashes a node's list reads part by part.
    """
    node = lambda batch: zip(*(batch[c].to_pylist() for c in NODE), strict=True)
    table = lambda rows, names: pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows, strict=True), strict=True)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, group in groupby(zip(node(batch), batch["conv_id"].to_pylist(), strict=True), lambda r: r[0]):
                ids = [conv for _, conv in group]
                rows.append((*key, ids[0], ",".join(map(str, ids))))
            if rows:
                yield table(rows, [*NODE, "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(node(batch), batch["ids"].to_pylist(), strict=True):
                if key == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = key, sha256(ids.encode())
            if done:
                yield table(done, [*NODE, "ends_sha256"])
        if last:
            yield table([(*last, digest.hexdigest())], [*NODE, "ends_sha256"])

    key = ", ".join(f"{c} bigint" for c in NODE)
    parts = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(listed, f"{key}, first bigint, ids string")
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(hashed, f"{key}, ends_sha256 string")


def prefix_tree(conversations: DataFrame, seed: int = 1) -> DataFrame:
    """The nodes of the prefix tree of all rebuilt conversations.

    ``conversations`` has conv_id, turn, role and text. Conversation c begins with the
    first h turns of conversation c - c % FAMILY, where h is the CRC-32 of c as text modulo
    HEADS, and goes on with its own turns after the first h. A node is a distinct sequence
    of first turns; the root has none.

    Returns conv_id (the smallest of the node's conversations), depth, parent_conv_id (that
    of the parent, null for the root), n_convs, n_children, n_leaves (childless nodes in its
    subtree), saved_tokens (bytes that storing every node of the subtree once saves) and
    ends_sha256 (a digest of the ids of conversations that end here).

    Null roles and texts are empty, null turns come first, and turns of one number follow
    each other by a hash of their content. Rows without a conv_id belong to no
    conversation. An empty table gives an empty result.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = turns.withColumn("turn_ref", F.xxhash64("conv_id", "turn", "role", "text"))
    while True:
        value = lambda k: F.pmod(F.xxhash64(F.lit(2 * seed + k), "role", "text"), F.lit(MODULUS))
        hashed = turns.select("conv_id", "turn", "turn_ref", F.octet_length("text").cast("long").alias("size"), value(0).alias("v0"), value(1).alias("v1"))
        hashed = saved(hashed.withColumn("row", F.monotonically_increasing_id()), "turns")
        bases = tuple(pow(3, 1_000_003 * seed + k + 5, MODULUS) for k in (0, 1))
        found = members(hashed, bases)
        one_parent = (F.min("p0") == F.max("p0")) & (F.min("p1") == F.max("p1"))
        nodes = found.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.min("p0").alias("p0"), F.min("p1").alias("p1"), one_parent.alias("one_parent"), F.min("turn_ref").alias("first_ref"),
                                         F.max("turn_ref").alias("last_ref"), F.min(F.col("upto") - F.col("size")).alias("before"))
        nodes = saved(nodes, "nodes")
        if not _differ(nodes, found, turns):
            break
        seed += 1

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p0").alias("f0"), F.col("p1").alias("f1")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, NODE, "left").na.fill(0, ["n_children"]).select(*NODE, "conv_id", "p0", "p1", "before", "n_children"), "nodes")
    # from this depth on a conversation owns its nodes; the last of them may be a leaf
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_depth"), F.min("before").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    owned = saved(owned, "owners")
    shared = F.when(F.col("own_depth").isNull(), F.col("whole") - F.col("upto") + F.col("size")).when(F.col("depth") < F.col("own_depth"), F.col("shared") - F.col("upto") + F.col("size"))
    sums = found.join(owned, "conv_id", "left").groupBy(*NODE).agg(F.count("*").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.coalesce(F.sum(shared), F.lit(0)).alias("saved_tokens"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f0").alias("p0"), F.col("f1").alias("p1"), F.col("conv_id").alias("parent_conv_id"))
    ends = _id_digests(found.where("ends").select(*NODE, "conv_id"))
    tree = nodes.join(parents, PARENT, "left").join(sums, NODE).join(ends, NODE, "left")
    nobody = F.lit(sha256().hexdigest())
    return tree.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256"))


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of all conversations, each rebuilt behind the head of its family's first."""
    return prefix_tree(read_table(spark, data_dir, "conversations"))
