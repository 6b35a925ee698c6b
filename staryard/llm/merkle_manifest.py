"""Merkle trees over the rows of a table: proofs that a row is in it, unchanged.

Rows become leaves, one tree for each group, and the groups' roots are the leaves of one
more tree. A level's nodes find their siblings by equi-joins of the level with itself on
computed places. The node in the first place of each run then emits the parent, so no task
ever holds a tree, however many rows a group has. Only digests are moved, never the rows' text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staryard.llm.numbering import group_key, number_rows
from staryard.llm.scratch import staged

ARITY = 3
RESULTS = ("subroot", "root", "proof")
_PROOF = "array<struct<before:binary,after:binary>>"


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 (lower-case hex) of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for NULL."""
    def written(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, columns)), 256)


def parent_digest(before: Column, digest: Column, after: Column) -> Column:
    """SHA-256 (hex) of a run of nodes: ``digest`` in hex between its siblings' binary digests."""
    return F.sha2(F.concat(_hex(before), digest, _hex(after)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf (hex) leads to with the siblings of its proof; the true one if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: parent_digest(step["before"], digest, step["after"]))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, in hex, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), ""), 256)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the digests of the nodes before and after each one in its run of ``arity`` nodes."""
    slot = F.col("place") % arity
    for shift in range(1, arity):
        others = nodes.select("tree", F.col("place").alias("sibling"), F.col("digest").alias(f"sibling_{shift}"))
        left = nodes if shift == 1 else joined
        joined = (left.withColumn("sibling", F.col("place") - slot + (slot + shift) % arity)
                  .join(others, ["tree", "sibling"], "left").drop("sibling"))

    def digests(places: range, wanted: Column) -> Column:
        """The siblings in these places of the run; the one in place p is the node's (p - slot)th, counted round the run."""
        nothing = F.lit(b"")
        found = [reduce(lambda rest, shift: F.when((slot + shift) % arity == p, F.col(f"sibling_{shift}")).otherwise(rest),
                        range(1, arity), F.lit(None).cast("binary")) for p in places]
        return F.concat(*[F.when(wanted(p), F.coalesce(one, nothing)).otherwise(nothing) for p, one in zip(places, found)])
    return joined.select(*nodes.columns, digests(range(arity - 1), lambda p: slot > p).alias("before"),
                         digests(range(1, arity), lambda p: slot < p).alias("after"))


def _levels(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees, from the leaves up, with siblings; and the root of each tree."""
    levels, nodes, roots = [], leaves, [leaves.where("size = 1").select("tree", "digest")]
    widest = leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        widest = -(-widest // arity)
        levels.append(staged(_with_siblings(nodes.where("size > 1"), arity), "level"))
        nodes = levels[-1].where(F.col("place") % arity == 0).select(
            "tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("size") / arity).alias("size"),
            F.unhex(parent_digest(F.col("before"), _hex(F.col("digest")), F.col("after"))).alias("digest"))
        roots.append(nodes.where("size = 1").select("tree", "digest"))
    return levels, reduce(DataFrame.union, roots)


def _proofs(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Lead what is known of each tree's root (``tops``: tree, known, proof) down to the leaves.

    A tree's root meets its ``tops`` row at the level where it stands alone. Each level is stored,
    so that no plan grows with the height of the trees.
    """
    above = None
    for level in reversed(levels):
        parent = level.withColumn("parent", F.floor(F.col("place") / arity))
        ends = tops.join(parent.where(F.col("size") <= arity).select("tree").distinct(), "tree", "left_semi").select(
            "tree", F.lit(0).cast("long").alias("parent"), "known", F.col("proof").alias("rest"))
        above = ends if above is None else above.union(ends)
        own = F.array(F.struct("before", "after"))
        found = parent.join(above, ["tree", "parent"]).withColumn("proof", F.concat(own, "rest"))
        if level is not levels[0]:
            above = staged(found.select("tree", F.col("place").alias("parent"), "known", F.col("proof").alias("rest")), "proofs")
    return found


def merkle_manifest(records: DataFrame, group_column: str, order_column: str, leaf_column: str = "leaf",
                    arity: int = ARITY) -> DataFrame:
    """Prove each row's place in a two-step Merkle tree.

    ``leaf_column`` holds a SHA-256 digest of each row in hex (see ``record_digest``). The rows of a
    group, ordered by ``order_column``, are hashed in runs of ``arity`` until one digest is left:
    the group's ``subroot``, which for a single row is its leaf. The subroots, ordered by the
    group's text, give the ``root`` in the same way. The last run of a level may be shorter.

    Returns all input columns, and ``subroot`` and ``root`` in hex and ``proof``: for each level up to
    the root the digests ``before`` and ``after`` in the run, as 32 bytes each. Input columns of these
    names are replaced. NULL comes first among groups and in the order; rows that tie are
    ordered by their leaf. A row whose leaf is NULL is an error. An empty table gives no rows.
    """
    leaf = F.coalesce(F.unhex(F.col(leaf_column)), F.raise_error(F.lit("a row has no leaf digest")).cast("binary"))
    leaves = staged(number_rows(records.select(
        group_key(F.col(group_column)).alias("tree"), F.col(order_column).alias("position"),
        leaf.alias("digest"), F.struct(*[F.col(f"`{name}`") for name in records.columns]).alias("row")), "tree", ["position", "digest"]), "placed")
    levels, subroots = _levels(leaves.drop("row"), arity)
    subroots = staged(subroots, "subroots")

    top = staged(number_rows(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("position"), "digest",
                                         F.struct("tree", "digest").alias("row")), "tree", ["position", "digest"]), "placed")
    top_levels, root = _levels(top.drop("row"), arity)
    known = root.select("tree", F.struct(F.col("digest").alias("root")).alias("known"), F.array().cast(_PROOF).alias("proof"))
    proofs = _down(top, top_levels, known, arity)
    tops = staged(proofs.select(F.col("row.tree").alias("tree"), F.struct(F.col("row.digest").alias("subroot"), "known.root").alias("known"),
                                "proof"), "tops")
    found = _down(leaves, levels, tops, arity)
    kept = [F.col(f"row.`{name}`") for name in records.columns if name not in RESULTS]
    return found.select(*kept, _hex(F.col("known.subroot")).alias("subroot"), _hex(F.col("known.root")).alias("root"), "proof")


def _down(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The rows of all leaves with what is known of their tree's root, and their proofs."""
    alone = leaves.where("size = 1").join(tops, "tree").select("row", "known", "proof")
    if not levels:
        return alone
    proofs = _proofs(levels, tops, arity).select("tree", "place", "known", "proof")
    return leaves.where("size > 1").join(proofs, ["tree", "place"]).select("row", "known", "proof").union(alone)
