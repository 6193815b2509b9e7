"""A Merkle tree over a dataset's rows, with proofs for single rows.

Each source has a tree over its rows' hashes, and a tree over the sources'
roots gives one root for the dataset.  A parent has up to 16 children.  It
keeps a copy of its hash state before each child, so that the root for a
changed row is found by resuming the state at the child's slot with the new
hash and the children to its right; what lies to the left is not hashed again.

Nodes are handled in blocks of two levels, 256 nodes at most, so a large
source spreads over many tasks.  The trees are built upwards, then the paths
to the root are handed down, one for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.components import stored
from daybook.operators.joins import skew_aware_lookup
from daybook.operators.ranking import global_positions

FANOUT = 16
BLOCK = FANOUT**2

_PATH = "array<struct<slot: int, run: array<string>>>"
_ROWS_SCHEMA = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


class Parent:
    """A node with its children's hashes, and the hash state before each of them."""

    def __init__(self, children: list[str]):
        self.children = [c.encode() for c in children]
        self.states = [hashlib.sha256()]
        for child in self.children:
            self.states.append(self.states[-1].copy())
            self.states[-1].update(child)
        self.hash = self.states[-1].hexdigest()

    def fold(self, slot: int, child: str) -> str:
        """This node's hash if ``child`` stood in ``slot``."""
        state = self.states[slot].copy()
        state.update(b"".join([child.encode(), *self.children[slot + 1 :]]))
        return state.hexdigest()

    def siblings(self, slot: int) -> bytes:
        """The hashes of all children but the one in ``slot``."""
        return b"".join(self.children[:slot] + self.children[slot + 1 :])


def block_levels(hashes: list[str], size: int) -> list[list[Parent]]:
    """The parents above a block of nodes, level by level, in a tree level of ``size`` nodes."""
    levels = []
    for _ in range((size > 1) + (size > FANOUT)):
        levels.append([Parent(hashes[a : a + FANOUT]) for a in range(0, len(hashes), FANOUT)])
        hashes = [p.hash for p in levels[-1]]
    return levels


def _blocks(nodes: DataFrame, *columns: str) -> DataFrame:
    """(tree, size, block, nodes): up to ``BLOCK`` neighbouring nodes of (tree, place, size, ...) in a row."""
    return nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", *columns))).alias("nodes")
    )


def _grow(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """``nodes`` (tree, place, size, hash) and what stands above them, until each tree has one node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees, sizes, blocks, found = (c.to_pylist() for c in batch.columns)
            hashes = []
            for size, children in zip(sizes, found):
                levels = block_levels([c["hash"] for c in children], size)
                hashes.append(levels[-1][0].hash if levels else children[0]["hash"])
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array(trees, pa.string()), "place": pa.array(blocks, pa.int64()),
                "size": pa.array([-(-size // BLOCK) for size in sizes], pa.int64()), "hash": pa.array(hashes, pa.string()),
            })

    levels = [nodes]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        above = _blocks(levels[-1], "hash").mapInArrow(run, "tree string, place long, size long, hash string")
        levels.append(stored(above, f"{folder}/{len(levels)}"))
    return levels


def _hand_down(levels: list[DataFrame], paths: DataFrame, folder: str) -> DataFrame:
    """The path to the root of every node on the lowest of ``levels``, from the ``paths`` (tree, place, path) of the highest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, size, nodes, path in zip(*(c.to_pylist() for c in batch.columns)):
                levels = block_levels([n["hash"] for n in nodes], size)
                found = []
                for at in range(len(nodes)):
                    own = []
                    for parents in levels:
                        at, slot = divmod(at, FANOUT)
                        own.append({"slot": slot, "run": [c.decode() for c in parents[at].children]})
                    found.append(own + path)
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([tree] * len(nodes), pa.string()), "place": pa.array([n["place"] for n in nodes], pa.int64()),
                    "path": pa.array(found, pa.list_(pa.struct({"slot": pa.int32(), "run": pa.list_(pa.string())}))),
                })

    for n, level in reversed(list(enumerate(levels[:-1]))):
        rows = _blocks(level, "hash").join(paths.withColumnRenamed("place", "block"), ["tree", "block"]).select("tree", "size", "nodes", "path")
        paths = stored(rows.mapInArrow(run, f"tree string, place long, path {_PATH}"), f"{folder}/paths-{n}")
    return paths


def build_manifest(rows: DataFrame, folder: str) -> DataFrame:
    """The tree over ``rows`` (source, doc_id, leaf, offered), and a check of each row's ``offered`` hash.

    Rows of a source stand in the order of ``doc_id``, those with one id in
    the order of their hash; nulls come first.  ``offered`` is the hash of the
    row as it is now, null where it is unchanged.  Returns per row its
    doc_id, leaf, the source's root as ``subroot``, the dataset's ``root``,
    ``proof_sha256`` over the siblings' hashes on the way to the root,
    ``folded_root``, the root that follows from the offered hash, and
    ``verified``, whether that is the root.  An empty table gives no rows.
    ``folder`` takes the tree's levels and must be shared by all executors.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null sources are a tree of their own, the first
    placed = global_positions(
        rows.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), "leaf", "offered"), [F.col(c) for c in ("tree", "doc_id", "leaf", "offered")]
    )
    trees = stored(placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size")), f"{folder}/trees")
    leaves = stored(
        skew_aware_lookup(placed, trees, "tree", how="inner").select(
            "tree", (F.col("position") - F.col("first")).alias("place"), "size", F.col("leaf").alias("hash"), "doc_id", "offered"
        ),
        f"{folder}/leaves",
    )
    levels = _grow(leaves, f"{folder}/sources")
    subroots = global_positions(levels[-1].select(F.col("tree").alias("source_tree"), "hash"), [F.col("source_tree")])
    subroots = stored(
        subroots.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("place"), F.lit(trees.count()).alias("size"), "hash", "source_tree"),
        f"{folder}/subroots",
    )
    tops = _grow(subroots, f"{folder}/dataset")
    root = (tops[-1].select("hash").first() or [None])[0]
    top_paths = _hand_down(tops, tops[-1].select("tree", "place", F.array().cast(_PATH).alias("path")), f"{folder}/dataset")
    above = top_paths.join(subroots, ["tree", "place"]).select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("hash").alias("subroot")
    )
    block_paths = _hand_down(levels[1:], above.drop("subroot"), f"{folder}/sources") if len(levels) > 1 else above.drop("subroot")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, nodes, path, subroot in zip(*(c.to_pylist() for c in batch.columns)):
                levels = block_levels([n["hash"] for n in nodes], size)
                upper = [(Parent(step["run"]), step["slot"]) for step in path]
                upper_siblings = b"".join(parent.siblings(slot) for parent, slot in upper)
                proofs, folded = [], []
                for at, node in enumerate(nodes):
                    way = []
                    for parents in levels:
                        at, slot = divmod(at, FANOUT)
                        way.append((parents[at], slot))
                    proofs.append(hashlib.sha256(b"".join([*(parent.siblings(slot) for parent, slot in way), upper_siblings])).hexdigest())
                    found = node["offered"] or node["hash"]
                    for parent, slot in way + upper:
                        found = parent.fold(slot, found)
                    folded.append(found)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([n["doc_id"] for n in nodes], pa.int64()), "leaf": pa.array([n["hash"] for n in nodes], pa.string()),
                    "subroot": pa.array([subroot] * len(nodes), pa.string()),
                    "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
                })

    # one row for each block of leaves
    blocks = _blocks(leaves, "hash", "doc_id", "offered").join(block_paths.withColumnRenamed("place", "block"), ["tree", "block"])
    blocks = blocks.join(above.select("tree", "subroot"), "tree").select("size", "nodes", "path", "subroot")
    return blocks.mapInArrow(run, _ROWS_SCHEMA).select(
        "doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified")
    )


def row_hash(*fields: str | Column) -> Column:
    """SHA-256 over the fields, each as its number of bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def check_documents(documents: DataFrame, folder: str, current_text: str = "text") -> DataFrame:
    """Manifest of ``documents``, checked against the texts in the column ``current_text``.

    A row's hash covers doc_id, source, lang, n_chars and text.  See
    ``build_manifest`` for the result.
    """
    others = ["doc_id", "source", "lang", "n_chars"]
    return build_manifest(documents.select(
        "source", "doc_id", row_hash(*others, "text").alias("leaf"),
        F.when(~F.col("text").eqNullSafe(F.col(current_text)), row_hash(*others, current_text)).alias("offered"),
    ), folder)
