"""Hash trees over a table's rows: proofs for every row, and the versions that edited rows lead to.

The tree is persistent.  An edited row does not change it but starts a version of its own,
which copies the nodes from the row up to the root and shares all others with the original.
Nodes are worked on in aligned blocks of BLOCK neighbours, each within one task; the tops of
the blocks are the nodes of the next round, so no task sees more than a block whatever the
table's size.  The versions of a block's rows climb the upper levels beside those rows, over
the few siblings that the block hands down, so a changed corpus never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamelens.operators.numbering import number_rows

#: Neighbouring nodes that are hashed into one parent.
RUN = 8
#: Levels within a block.
LEVELS = 3
BLOCK = RUN**LEVELS
#: Characters of a digest.
_HEX = 64
_NODE = "tree long, size long, position long, digest string"
_PATH = "array<struct<place: int, others: string>>"


def row_digest(*values: Column) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    coded = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*coded), 256)


def _levels(block: pa.Table) -> list[list[str]]:
    """The digests of a block, given in order, and level by level the nodes over them.

    Blocks of a larger tree all have the same height; a tree of one block ends at its first single node.
    """
    levels = [block["digest"].to_pylist()]
    while len(levels[-1]) > 1 or block["size"][0].as_py() > BLOCK and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
    return levels


def _steps(nodes: list[str]) -> Iterator[tuple[int, str]]:
    """For each node its place in its run and the run's other nodes, joined."""
    for i in range(0, len(nodes), RUN):
        run = "".join(nodes[i : i + RUN])
        for place in range(len(run) // _HEX):
            yield place, run[: place * _HEX] + run[(place + 1) * _HEX :]


def _blocks(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of every block, as nodes of smaller trees."""

    def top(block: pa.Table) -> pa.Table:
        first = block.slice(0, 1).to_pylist()[0]
        node = first | {"size": -(-first["size"] // BLOCK), "position": first["position"] // BLOCK, "digest": _levels(block.sort_by("position"))[-1][0]}
        return pa.Table.from_pylist([node])

    return _blocks(nodes.select("tree", "size", "position", "digest")).applyInArrow(top, _NODE).checkpoint()


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes and the tops over them, round by round, until every tree has one node."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        rounds.append(_tops(rounds[-1]))
    return rounds


def _hand_down(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every node of the first round with its path and what ``above`` tells of its tree's top.

    ``above`` has the columns tree, position and path, and others that are passed on.
    """
    told = [name for name in above.columns if name not in ("tree", "position")]
    for nodes in reversed(rounds[:-1]):

        def paths(block: pa.Table, top: pa.Table) -> pa.Table:
            block = block.sort_by("position")
            levels = [list(_steps(level)) for level in _levels(block)[:-1]]
            upper = [(step["place"], step["others"]) for step in top["path"][0].as_py()]
            steps = [step for i in range(len(block)) for step in (*(level[i // RUN**k] for k, level in enumerate(levels)), *upper)]
            places, others = pa.array([x[0] for x in steps], pa.int32()), pa.array([x[1] for x in steps], pa.string())
            ends = pa.array(range(0, len(steps) + 1, len(levels) + len(upper)), pa.int32())
            path = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([places, others], ["place", "others"]))
            passed = [path if name == "path" else pa.repeat(top[name][0], len(block)) for name in told]
            return pa.table([*block.columns, *passed], [*block.column_names, *told])

        schema = StructType([*nodes.schema, *above.select(told).schema])
        above = _blocks(nodes).cogroup(above.groupBy("tree", "position")).applyInArrow(paths, schema)
    return above


def prove(rows: DataFrame, group: str, key: str, digest: str = "digest", received: str = "received") -> DataFrame:
    """Adds to every row its proof, the roots above it and the version that its received digest leads to.

    Each ``group`` has a tree over its rows' ``digest`` in order of ``key``; the trees' roots, in
    order of ``group``, are the leaves of a tree over the whole table.  Nulls come first and form a
    group of their own; rows with equal keys are ordered by digest, and repeated rows are leaves of
    their own.  No rows give no rows.

    Added columns: ``subroot`` and ``root``; ``path``, from the row up to the root the place in
    each run of siblings and the others' digests, joined; ``proof``, all these digests in one text;
    ``version``, the nodes that the ``received`` digest puts in place of the original ones, from the
    row's own to the root.  The received row is the original one if the last of them equals ``root``.
    Input columns of these names are replaced.
    """
    added = ("subroot", "root", "path", "proof", "version")
    own = [name for name in rows.columns if name not in added]
    placed = number_rows(rows.select(F.struct(*own).alias("row")), f"row.{group}", f"row.{key}", f"row.{digest}")
    trees = placed.groupBy(F.col(f"row.{group}").alias("group")).agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    leaves = placed.join(trees, F.col(f"row.{group}").eqNullSafe(F.col("group"))).select(
        "row", "tree", "size", (F.col("position") - F.col("tree")).alias("position"), F.col(f"row.{digest}").alias("digest")
    )
    groups = _grow(leaves)
    subroots = number_rows(groups[-1].select(F.col("tree").alias("group"), F.col("digest").alias("subroot")), "group")
    top = subroots.select("group", F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).alias("size").cast("long"), "position", F.col("subroot").alias("digest"), "subroot")
    whole = _grow(top)
    root = whole[-1].select("tree", "position", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    upper = _hand_down(whole, root) if len(whole) > 1 else top.join(root, ["tree", "position"])
    upper = upper.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "path", "subroot", "root").checkpoint()
    proven = _hand_down(groups, upper) if len(groups) > 1 else leaves.join(upper, ["tree", "position"])
    return proven.select("row.*", "subroot", "root", "path", _proof().alias("proof"), _version(F.col(f"row.{received}")).alias("version"))


def _proof() -> Column:
    return F.array_join(F.transform("path", lambda step: step["others"]), "")


def _version(leaf: Column) -> Column:
    """The leaf and the copied nodes over it."""

    def copied(version: Column, step: Column) -> Column:
        before = step["place"] * _HEX
        run = F.concat(F.substring(step["others"], F.lit(1), before), F.element_at(version, -1), F.substring(step["others"], before + 1, F.length(step["others"])))
        return F.concat(version, F.array(F.sha2(run, 256)))

    return F.aggregate("path", F.array(leaf), copied)
