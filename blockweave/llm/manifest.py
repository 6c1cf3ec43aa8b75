"""A Merkle manifest of a corpus: one digest for all documents, and a proof for each of them.

Every source has a tree over its documents in id order, and the trees' roots are the
leaves of a last tree. Three neighbours make a parent. The trees are worked through by
time-forward processing: nodes carry labels (level, place), and a node's digest is a
message to its parent. Spark's sorted exchanges hold the messages between blocks of
neighbouring nodes, and a priority queue in label order delivers those within a block.
A second sweep, in reversed order, hands every node the siblings on its way to the root.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.llm.graph import saved
from blockweave.llm.places import numbered
from blockweave.sources.tables import read_table

FANOUT = 3
#: Levels that are worked through at once; such a block has 2187 nodes at most.
BLOCK_LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Siblings to the left and right of a node, level by level up to the root.
PATH = "lefts array<string>, rights array<string>"

#: (siblings to the left, siblings to the right, the parent's path); None at the root
Path = tuple[str, str, "Path"] | None


def document_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes, or "-" for null."""
    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def _joined(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(places: list[int], digests: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest ``levels`` above neighbouring nodes, and all runs of siblings as (level, first place, digests)."""
    queue = [(0, *node) for node in sorted(zip(places, digests, strict=True))]
    runs = []
    while queue[0][0] < levels:
        level, first, _ = queue[0]
        run = []
        while queue and queue[0][0] == level and queue[0][1] // FANOUT == first // FANOUT:
            run.append(heappop(queue)[2])
        runs.append((level, first, run))
        heappush(queue, (level + 1, first // FANOUT, _joined(run)))
    return queue[0][2], runs


def paths(places: list[int], digests: list[str], levels: int, above: Path) -> list[Path]:
    """Every node's path to the root, where ``above`` is the path of the node ``levels`` above them."""
    _, runs = climb(places, digests, levels)
    known = {(levels, places[0] // FANOUT**levels): above}
    for level, first, run in reversed(runs):
        parent = known.pop((level + 1, first // FANOUT))
        for i in range(len(run)):
            known[level, first + i] = ("".join(run[:i]), "".join(run[i + 1 :]), parent)
    return [known[0, place] for place in places]


def _steps(path: Path) -> list[tuple[str, str]]:
    steps = []
    while path:
        steps.append(path[:2])
        path = path[2]
    return steps


def _blocks(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.floor(F.col("place") / FANOUT**levels).alias("block"))


def _upward(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each block of ``nodes``."""
    def up(key: tuple, block: pa.Table) -> pa.Table:
        height = block["height"][0].as_py()
        digest, _ = climb(block["place"].to_pylist(), block["digest"].to_pylist(), min(levels, height))
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "height": pa.array([max(0, height - levels)], pa.int32()), "digest": [digest]})

    return _blocks(nodes.select("tree", "place", "height", "digest"), levels).applyInArrow(up, "tree bigint, place bigint, height int, digest string")


def _received(nodes: pa.Table, message: pa.Table, levels: int) -> list[Path]:
    above = None
    for left, right in zip(reversed(message["lefts"][0].as_py()), reversed(message["rights"][0].as_py()), strict=True):
        above = (left, right, above)
    return paths(nodes["place"].to_pylist(), nodes["digest"].to_pylist(), min(levels, nodes["height"][0].as_py()), above)


def _downward(nodes: DataFrame, messages: DataFrame, levels: int) -> DataFrame:
    """The path of every node, which is a message to the block below it."""
    def down(block: pa.Table, message: pa.Table) -> pa.Table:
        steps = [_steps(path) for path in _received(block, message, levels)]
        sides = {name: pa.array([[s[side] for s in found] for found in steps], pa.list_(pa.string())) for side, name in enumerate(("lefts", "rights"))}
        return pa.table({"tree": block["tree"], "block": block["place"], **sides})

    return _blocks(nodes, levels).cogroup(messages.groupBy("tree", "block")).applyInArrow(down, f"tree bigint, block bigint, {PATH}")


def _proofs(leaves: DataFrame, messages: DataFrame, levels: int) -> DataFrame:
    """For every leaf, the digest of its siblings and the root that its ``shown`` digest leads to."""
    def prove(block: pa.Table, message: pa.Table) -> pa.Table:
        proof, folded = [], []
        for path, digest in zip(_received(block, message, levels), block["shown"].to_pylist(), strict=True):
            steps = _steps(path)
            proof.append(_joined([side for step in steps for side in step]))
            for left, right in steps:
                digest = _joined([left, digest, right])
            folded.append(digest)
        return pa.table({"doc_id": block["doc_id"], "leaf": block["digest"], "tree": block["tree"], "proof_sha256": pa.array(proof, pa.string()), "folded_root": pa.array(folded, pa.string())})

    kinds = "doc_id bigint, leaf string, tree bigint, proof_sha256 string, folded_root string"
    return _blocks(leaves, levels).cogroup(messages.groupBy("tree", "block")).applyInArrow(prove, kinds)


def _height(n: Column) -> Column:
    """Levels of a tree over ``n`` leaves."""
    return F.size(F.filter(F.array(*(F.lit(FANOUT**k) for k in range(39))), lambda p: p < n))


def _grown(leaves: DataFrame, height: int, levels: int) -> list[DataFrame]:
    """``leaves`` and the nodes above them, a table for each ``levels`` levels; the last one has a node per tree."""
    tables = [leaves]
    for _ in range(max(1, -(-height // levels))):
        tables.append(saved(_upward(tables[-1], levels), "manifest-nodes"))
    return tables


def manifest(docs: DataFrame, shown: Column | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified for every row of ``docs``.

    ``docs`` has the columns FIELDS; others are ignored. ``shown`` is the digest of the
    document as a reader has it, which may differ from the one in the manifest: it leads
    to ``folded_root``, and ``verified`` says whether that is the root. Without it every
    document is shown as it is. Any number of ``levels`` a block gives the same result.

    Null values have a digest of their own. Null sources and ids come first, and rows of
    one id follow each other by digest. An empty table gives an empty result.
    """
    leaf = document_digest()
    rows = docs.select(F.col("doc_id").cast("long"), "source", leaf.alias("digest"), (leaf if shown is None else shown).alias("shown"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "leaves")
    if rows.isEmpty():
        return rows.select("doc_id", *(F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")), F.lit(True).alias("verified"))
    first = F.asc_nulls_first
    rows = numbered(rows, first("source"), first("doc_id"), "digest", "row")
    sources = rows.groupBy("source").agg(F.min("place").alias("start"), F.count("*").alias("n"))
    sources = saved(numbered(sources, first("source"), name="tree").withColumnRenamed("source", "_source"), "sources")
    n_sources, longest = sources.agg(F.count("*"), F.max(_height(F.col("n")))).first()

    leaves = rows.join(sources, rows["source"].eqNullSafe(sources["_source"]))
    leaves = saved(leaves.select("tree", (F.col("place") - F.col("start")).alias("place"), _height(F.col("n")).alias("height"), "digest", "shown", "doc_id"), "leaves")
    trees = _grown(leaves, longest, levels)
    subroots = trees[-1].select("tree", F.col("digest").alias("subroot"))
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), _height(F.lit(n_sources)).alias("height"), F.col("subroot").alias("digest"))
    crown = _grown(tops, sum(FANOUT**k < n_sources for k in range(39)), levels)
    root = crown[-1].first()["digest"]

    messages = docs.sparkSession.createDataFrame([(0, 0, [], [])], f"tree bigint, block bigint, {PATH}")
    for nodes in reversed(crown[:-1]):
        messages = saved(_downward(nodes, messages, levels), "manifest-paths")
    messages = messages.select(F.col("block").alias("tree"), F.lit(0).cast("long").alias("block"), "lefts", "rights")
    for nodes in reversed(trees[1:-1]):
        messages = saved(_downward(nodes, messages, levels), "manifest-paths")
    found = _proofs(leaves, messages, levels).join(subroots, "tree")
    return found.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def without_some_line_ends() -> Column:
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return document_digest(text=F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which some have lost their line ends.

    Those are the copies of documents whose id, as text, has an even CRC-32.
    """
    return manifest(read_table(spark, data_dir, "documents"), without_some_line_ends())
