"""Merkle manifests against a plain tree built in memory."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from linkpred.llm import merkle, queries


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def spelled(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    """The top over ``nodes``, and for each the side and digest of its neighbor on every level that has one."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            if i ^ 1 < len(nodes):
                way.append((i & 1, nodes[i ^ 1]))
        at = [i // 2 for i in at]
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def brute(rows):
    """``id -> (leaf, subroot, root, digests beside the way)``."""
    groups = defaultdict(list)
    for i, group, text in rows:
        groups[group].append((i, spelled(i, group, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: climb([leaf for _, leaf in sorted(groups[g])]) for g in names}
    root, upper = climb([tops[g][0] for g in names])
    out = {}
    for g, up in zip(names, upper):
        for (i, leaf), way in zip(sorted(groups[g]), tops[g][1]):
            out[i] = leaf, tops[g][0], root, [d for _, d in way + up]
    return out


def manifest(spark, rows, schema="id bigint, g string, t string"):
    df = spark.createDataFrame(rows, schema)
    return merkle.build_manifest(df, "id", "g", merkle.record_digest(F.col("id"), F.col("g"), F.col("t")))


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1024, 1025, 2500])
def test_equals_plain_tree(spark, size):
    rnd = random.Random(size)
    ids = rnd.sample(range(-5 * size, 3_000_000 * size), size)
    rows = [(i, rnd.choice(["en", "en", "en", "é", None, ""]), rnd.choice([None, "", "ab", "ü" * 9])) for i in ids]
    want = brute(rows)
    found = manifest(spark, rows).withColumn("folded", merkle.fold(F.col("leaf"), F.col("way"))).collect()
    assert len(found) == size
    for r in found:
        beside = [s.left + s.right for s in r.way if s.left + s.right]
        assert (r.leaf, r.subroot, r.root, beside) == want[r.id]
        assert r.folded == r.root


def test_copies_of_an_id_can_each_be_proven(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (2, "a", "z"), (None, "a", "no id")]
    df = manifest(spark, rows)
    found = df.select("id", "root", merkle.fold(F.col("leaf"), F.col("way")).alias("folded")).collect()
    assert sorted(r.id for r in found) == [1, 1, 1, 2]
    assert {r.folded for r in found} == {found[0].root}
    forged = df.select("root", merkle.fold(F.lit(digest("forged")), F.col("way")).alias("folded")).collect()
    assert all(r.folded != r.root for r in forged)


def test_empty_table(spark):
    assert manifest(spark, []).collect() == []


def test_changed_lengths_are_found(spark, tiny):
    from zlib import crc32

    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "n_chars").collect()
    touched = {r.doc_id for r in docs if crc32(str(r.doc_id).encode()) % 7 == 0 and r.n_chars is not None}
    found = queries.dataset_manifest(spark, tiny).collect()
    assert touched and {r.doc_id for r in found if not r.verified} == touched
    assert len(found) == len(docs)
