"""The manifest's trees and proofs against plain hashing."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from staryard.llm.merkle_manifest import folded_root, merkle_manifest, proof_digest, record_digest

RECORD = "doc_id long, source string, text string, root string, place int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes, arity):
    """The root over the nodes, and for each node its siblings on the way up."""
    proofs, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), arity)
        for start in starts:
            run = nodes[start:start + arity]
            for k in range(len(run)):
                for leaf in below[start + k]:
                    proofs[leaf] += run[:k] + run[k + 1:]
        below = [sum(below[start:start + arity], []) for start in starts]
        nodes = [digest(*nodes[start:start + arity]) for start in starts]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_manifest_matches_plain_hashing(spark, arity):
    chooser = random.Random(arity)
    rows = [(k, chooser.choice([None, "", "a", "a", "a", "bé", "zz"]), None if k % 9 == 0 else f"téxt {k}", "x", k) for k in range(90)]
    rows += [(200, "alone", "", "x", 1), rows[1], (None, "a", None, None, None)]
    frame = spark.createDataFrame(rows, RECORD).withColumn("leaf", record_digest("doc_id", "source", "text"))
    other = record_digest("doc_id", "source", F.concat("text", F.lit("!")))
    found = merkle_manifest(frame.withColumn("other", other), "source", "doc_id", arity=arity)
    assert found.columns == ["doc_id", "source", "text", "place", "leaf", "other", "subroot", "root", "proof"]
    found = found.select("doc_id", "source", "leaf", "subroot", "root", proof_digest(F.col("proof")),
                         folded_root(F.col("leaf"), F.col("proof")), folded_root(F.col("other"), F.col("proof")), "text").collect()
    groups = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups.setdefault(row[1], []).append(digest(*map(written, row[:3])))
    order = sorted(groups, key=lambda source: (source is not None, (source or "").encode()))
    trees = [tree(groups[source], arity) for source in order]
    root, above = tree([top for top, _ in trees], arity)
    expected = [(source, leaf, top, root, digest(*proof, *rest)) for source, (top, proofs), rest in zip(order, trees, above)
                for leaf, proof in zip(groups[source], proofs)]
    assert sorted(map(str, expected)) == sorted(str(tuple(row)[1:6]) for row in found)
    assert all(row[6] == root and (row[7] != root) == (row.text is not None) for row in found)


def test_small_manifests(spark):
    frame = spark.createDataFrame([(1, "a", "b", None, None)], RECORD).withColumn("leaf", record_digest("text"))
    row = merkle_manifest(frame, "source", "doc_id").first()
    assert row.leaf == row.subroot == row.root == digest("1:b") and row.proof == []
    assert merkle_manifest(frame.limit(0), "source", "doc_id").count() == 0
