"""A Merkle tree over a table of documents, with the proof that each of them is part of it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlab.session import ensure_checkpoint_dir

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
#: So many consecutive nodes become one.
FANOUT = 8
#: Levels of the subtrees, or blocks, that are built in one go.
LEVELS = 3
_STEPS = "array<struct<left string, right string>>"


def digest(parts: Iterable[str]) -> str:
    """SHA-256 of the parts in a row, in lower-case hexadecimal digits."""
    return sha256("".join(parts).encode()).hexdigest()


class GrowingTree:
    """A tree that takes one node after the other, and the witness of each of them.

    A witness is the list of its siblings' digests to the `left` and `right`, level by level. It is
    partial while a run of siblings is open. When the run is complete, it becomes a node of the next
    level, and the witnesses of all nodes below it grow by a step.
    """

    def __init__(self) -> None:
        self.steps: list[list[dict[str, str]]] = []
        self._open: list[list[tuple[str, range]]] = [[]]

    def append(self, node: str) -> None:
        self.steps.append([])
        self._add(0, node, range(len(self.steps) - 1, len(self.steps)))

    def _add(self, level: int, node: str, below: range) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append((node, below))
        if len(self._open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        nodes = [node for node, _ in run]
        for k, (_, below) in enumerate(run):
            step = {"left": "".join(nodes[:k]), "right": "".join(nodes[k + 1 :])}
            for member in below:
                self.steps[member].append(step)
        self._add(level + 1, digest(nodes), range(run[0][1].start, run[-1][1].stop))

    def root(self, levels: int | None = None) -> str:
        """Completes the open runs up to the given level, or until one node is left."""
        level = 0
        while level != levels and (levels or len(self._open[level]) != 1 or any(self._open[level + 1 :])):
            if self._open[level]:
                self._complete(level)
            level += 1
        return self._open[level][0][0]


def _grown(nodes: list[str], count: int, levels: int) -> tuple[str, list[list[dict[str, str]]]]:
    """Root and witnesses of one block of a tree that has `count` nodes at this level."""
    tree = GrowingTree()
    for node in nodes:
        tree.append(node)
    return tree.root(levels if count > FANOUT**levels else None), tree.steps


def leaves(docs: DataFrame, columns: list[str] = LEAF_COLUMNS) -> DataFrame:
    """(doc_id, lang, leaf): the digest of each row. A value is written as its number of bytes, a
    colon and its text, a null as a dash."""
    text = lambda c: F.col(c).cast("string")
    fields = [F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-")) for c in columns]
    return docs.select("doc_id", "lang", F.sha2(F.concat(*fields), 256).alias("leaf"))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's `position` in its `branch` (from 0) and the branch's `count` of rows, however
    large the branch is: sorted parts are counted, and rows are then numbered within their part."""
    parts = rows.repartitionByRange("branch", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    branch = Window.partitionBy("branch")
    before = branch.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("branch", "part").agg(F.count("*").alias("size")).select(
        "branch", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"), F.sum("size").over(branch).alias("count")
    )
    place = F.row_number().over(Window.partitionBy("branch", "part").orderBy(*order))
    return parts.join(sizes, ["branch", "part"]).withColumn("position", F.col("before") + place - 1).drop("part", "before")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """(branch, block, count, nodes): the consecutive nodes of each block of a branch."""
    values = [c for c in nodes.columns if c not in ("branch", "position", "count")]
    return nodes.groupBy("branch", F.expr(f"position DIV {FANOUT**levels}").alias("block")).agg(
        F.max("count").alias("count"), F.array_sort(F.collect_list(F.struct("position", *values))).alias("nodes")
    )


def _tops(blocks: DataFrame, levels: int) -> DataFrame:
    """(branch, position, count, node): the roots of blocks, which are the next nodes of their branch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["count"].to_pylist()
            roots = [_grown(nodes.as_py(), n, levels)[0] for nodes, n in zip(batch["nodes"], counts, strict=True)]
            counts = pa.array([-(-n // FANOUT**levels) for n in counts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["branch"], batch["block"], counts, pa.array(roots, pa.string())], ["branch", "position", "count", "node"]
            )

    narrow = blocks.select("branch", "block", "count", F.col("nodes.node").alias("nodes"))
    return narrow.mapInArrow(run, "branch string, position long, count long, node string")


def witnesses(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(branch, position, steps, root) for the nodes (branch, position, count, node) of many trees.

    Blocks of nodes grow on their own, and their roots are appended to the level above in turn.
    """
    if nodes.where("count > 1").isEmpty():
        return nodes.select("branch", "position", F.expr(f"CAST(array() AS {_STEPS})").alias("steps"), F.col("node").alias("root"))
    blocks = _blocks(nodes, levels).checkpoint()
    above = witnesses(_tops(blocks, levels).checkpoint(), levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, steps = _grown([n["node"] for n in row["nodes"]], row["count"], levels)
                found = {
                    "branch": [row["branch"]] * len(steps),
                    "position": [n["position"] for n in row["nodes"]],
                    "steps": [own + row["steps"] for own in steps],
                    "root": [row["root"]] * len(steps),
                }
                yield pa.RecordBatch.from_pydict(found, schema)

    step = pa.struct({"left": pa.string(), "right": pa.string()})
    schema = pa.schema({"branch": pa.string(), "position": pa.int64(), "steps": pa.list_(step), "root": pa.string()})
    joined = blocks.join(above.withColumnRenamed("position", "block"), ["branch", "block"])
    return joined.mapInArrow(run, f"branch string, position long, steps {_STEPS}, root string")


def manifest(docs: DataFrame, received: DataFrame | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of `docs`.

    The leaves of a language ascend by doc_id, and every FANOUT consecutive nodes become their digest
    until one is left, the language's `subroot`. The subroots, in the order of their languages (null
    first), make the `root` in the same way. `proof_sha256` is the digest of all siblings on the way
    from the leaf to the root.

    `received` is a copy of the table to be checked: `folded_root` is the root that follows from its
    row and the original siblings, and `verified` tells whether this is the true root. Without it the
    rows prove themselves. A document that is missing in the copy has a null folded_root and is not
    verified. Rows of the same doc_id are ordered by their digest, and all of them are compared with the
    copy's smallest digest for that id, so of rows that differ only one can be verified. Nulls are
    values like any other; an empty table gives an empty result. Columns other than LEAF_COLUMNS play
    no part.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    branch = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("branch")
    own = leaves(docs).select(branch, "doc_id", F.col("leaf").alias("node"))
    if received is None:
        own = own.withColumn("received", F.col("node"))
    else:
        copy = leaves(received).groupBy(F.col("doc_id").alias("copy_id")).agg(F.min("leaf").alias("received"))
        own = own.join(copy, F.col("doc_id").eqNullSafe(F.col("copy_id")), "left").drop("copy_id")
    blocks = _blocks(_numbered(own, "doc_id", "node"), LEVELS).checkpoint()
    above = witnesses(_tops(blocks, LEVELS).checkpoint()).checkpoint()
    subroots = above.where("position = 0").select("branch", F.col("root").alias("node"))
    top = _numbered(subroots.select(F.lit("").alias("branch"), F.col("branch").alias("of"), "node"), "of").checkpoint()
    to_root = witnesses(top.drop("of")).select("position", F.col("steps").alias("last_steps"), F.col("root"))
    of_branch = top.select(F.col("of").alias("branch"), "position").join(to_root, "position").drop("position")
    proofs = above.select("branch", F.col("position").alias("block"), "steps", F.col("root").alias("subroot")).join(of_branch, "branch")
    proofs = proofs.withColumn("steps", F.concat("steps", "last_steps")).drop("last_steps")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, steps = _grown([n["node"] for n in row["nodes"]], row["count"], LEVELS)
                found = []
                for leaf, own in zip(row["nodes"], steps, strict=True):
                    way, folded = own + row["steps"], leaf["received"]
                    for step in way if folded else ():
                        folded = digest((step["left"], folded, step["right"]))
                    proof = digest(side for step in way for side in (step["left"], step["right"]))
                    found.append((leaf["doc_id"], leaf["node"], row["subroot"], row["root"], proof, folded, folded == row["root"]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)

    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    types = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
    result = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return blocks.join(proofs, ["branch", "block"]).mapInArrow(run, result)
