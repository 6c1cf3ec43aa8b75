"""The corpus manifest against a plain tree over lists."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from blockweave.llm import manifest
from conftest import data_dir

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and each leaf's list of (left siblings, right siblings)."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            steps[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 3])))
            at[i] = place // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], steps


def expected(rows):
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        by_source[name].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        trees[name] = tree([leaf(r, r["text"]) for r in by_source[name]])
    root, tops = tree([trees[name][0] for name in names])
    found = []
    for name, top in zip(names, tops, strict=True):
        for r, steps in zip(by_source[name], trees[name][1], strict=True):
            steps, text = steps + top, r["text"]
            if r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0 and text:
                text = text.replace("\n", "")
            folded = leaf(r, text)
            for left, right in steps:
                folded = digest(left, folded, right)
            found.append((r["doc_id"], leaf(r, r["text"]), trees[name][0], root, digest(*(side for s in steps for side in s)), folded, folded == root))
    return found


def collected(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    sizes = {None: 4, "": 1, "a": 27, "Z": 28, "é": 2, "\U0001f600": 3, "￮": 10}
    rows, ids = [], iter(rng.sample(range(1000), 200))
    for source, n in sizes.items():
        rows += [(next(ids), source, rng.choice([None, "en"]), rng.choice([None, 7]), rng.choice([None, "", "one", "two\nlines é", "\n"]), "x", "x") for _ in range(n)]
    rows += [rows[0], rows[0], (None, "a", None, None, "no id", "x", "x"), (rows[8][0], "a", "en", 1, "same id", "x", "x")]
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA), manifest.without_some_line_ends(), levels).collect()
    names = SCHEMA.replace(" bigint", "").replace(" string", "").split(", ")
    assert collected(found) == collected(expected([dict(zip(names, r, strict=True)) for r in rows]))


def test_manifest_of_all_documents(spark):
    folder = data_dir("sf0.01")
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert collected(manifest.document_manifest(spark, folder).collect()) == collected(expected(rows))


def test_one_document_and_none(spark):
    one = [(5, "a", "en", 1, "x", "x", "x")]
    rows = manifest.manifest(spark.createDataFrame(one, SCHEMA)).collect()
    assert [(r.root == r.leaf == r.subroot, r.proof_sha256 == digest(), r.verified) for r in rows] == [(True, True, True)]
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
