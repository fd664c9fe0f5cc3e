"""Prefix trie of conversations: which openings they share, and what is saved by storing each once.

A conversation is the sequence of its turns' keys, and every distinct opening of d turns is a node
of depth d.  Nodes are found by peeling from the longest conversations down: at each depth the
conversations that end there join the nodes that survive from below, the last turn is taken off,
and what has become equal is one node.  Counts and sums are carried along, so one pass finds the
nodes and what each of them has beneath it.

Conversations are sorted and dealt out by range, which keeps equal openings together.  Each task
peels its range; only the openings of its first and last conversation can go on in a neighbouring
range, so only they are left over, with what they have so far, for the next round.  A popular
opening is thus shared by many tasks, and deep conversations cost no more rounds than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn within a conversation's path: a hash of its role and text, and the text's length.
_TURN = np.dtype([("hash", "V16"), ("length", ">u4")])
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_VALUES = f"depth: long, conv_id: long, {', '.join(f'{name}: long' for name in _SUMS)}, ends_sha256: string"
_FOUND = f"node struct<{_VALUES}, parent_conv_id: long, parent: binary, own: binary>, path binary, parts array<struct<{_VALUES}>>"
_VALUE_TYPE = pa.struct([("depth", pa.int64()), ("conv_id", pa.int64()), *[(name, pa.int64()) for name in _SUMS], ("ends_sha256", pa.string())])
_NODE_TYPE = pa.struct([*_VALUE_TYPE, ("parent_conv_id", pa.int64()), ("parent", pa.binary()), ("own", pa.binary())])
#: Left-over openings that are merged in one task; more are first merged in ranges of this many.
LEFT_OVER = 1000


def turn_key(role: Column, text: Column) -> Column:
    """What a turn is compared by; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(content, F.lpad(F.hex(F.char_length(text)), 8, "0"))


def conversations(turns: DataFrame) -> DataFrame:
    """conv_id and turns, the keys of its turns in order, of every conversation.

    ``turns`` has the columns conv_id, turn, role and text.  Null turn numbers come first; equal
    ones are ordered by key.  Rows without a conv_id belong to no conversation and are left out.
    """
    keyed = turns.where("conv_id is not null").select("conv_id", "turn", turn_key(F.col("role"), F.col("text")).alias("key"))
    in_order = F.sort_array(F.collect_list(F.struct("turn", "key")))
    return keyed.groupBy("conv_id").agg(F.transform(in_order, lambda turn: turn["key"]).alias("turns"))


def _runs(values: list) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal neighbours."""
    start = 0
    for i in range(1, len(values) + 1):
        if i == len(values) or values[i] != values[start]:
            yield start, i
            start = i


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """Each path once: its smallest conv_id, the number of its conversations and the digest of their ids.

    SHA-256 reads the ids in order, so they are joined in sorted chunks first, and the chunks of a
    path are then hashed one after the other.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, ids = batch["path"].to_pylist(), batch["conv_id"].to_pylist()
            rows = [(path[a], ids[a], b - a, ",".join(map(str, ids[a:b]))) for a, b in _runs(path)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["path", "conv_id", "n", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_path, digest = None, None
        for batch in batches:
            done = []
            for path, conv_id, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if path == open_path:
                    total += n
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((open_path, first, total, digest.hexdigest()))
                open_path, first, total, digest = path, conv_id, n, sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["path", "conv_id", "n", "ends"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (open_path, first, total, digest.hexdigest())], ["path", "conv_id", "n", "ends"])

    ranged = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    chunked = ranged.mapInArrow(chunks, "path binary, conv_id long, n long, ids string")
    return chunked.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(digests, "path binary, conv_id long, n long, ends string")


def _shared_turns(a: bytes, b: bytes) -> int:
    """Length of the common opening of two paths."""
    n = min(len(a), len(b)) // _TURN.itemsize
    differ = np.frombuffer(a, "V20", n) != np.frombuffer(b, "V20", n)
    return int(differ.argmax()) if differ.any() else n


def _opening_keys(path: bytes) -> list[bytes]:
    """A key for every opening of a path, from none to all of its turns."""
    digest, keys = md5(), []
    for at in range(0, len(path) + 1, _TURN.itemsize):
        keys.append(digest.digest())
        digest.update(path[at : at + _TURN.itemsize])
    return keys


def _peel(batches: Iterator[pa.RecordBatch], first_round: bool, last: bool) -> Iterator[pa.RecordBatch]:
    """Finds the nodes over sorted paths.

    Unless this is the last round, openings of the first and last path are left over.  After the
    first round nodes get a key, by which children that were finished before them find them.
    """
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    paths = table["path"].to_pylist()
    joined = np.frombuffer(b"".join(paths), _TURN)["length"].astype(np.int64)
    sizes = np.array([len(path) for path in paths]) // _TURN.itemsize
    ends_at = np.cumsum(sizes)
    shared = np.array([-1, *map(_shared_turns, paths, paths[1:])])
    parts = table["parts"].combine_chunks()
    part_of, values = pc.list_parent_indices(parts).to_numpy(), parts.flatten()
    part_depth, part_first = (values.field(name).to_numpy() for name in ("depth", "conv_id"))
    part_sums = np.stack([values.field(name).to_numpy() for name in _SUMS], axis=1)
    part_ends = np.array(values.field("ends_sha256").to_pylist(), object)
    by_depth, by_size = np.argsort(part_depth, kind="stable"), np.argsort(sizes, kind="stable")
    depths = range(sizes.max() + 2)
    part_cuts, size_cuts = np.searchsorted(part_depth[by_depth], depths), np.searchsorted(sizes[by_size], depths)
    keys: dict[int, list[bytes]] = {}
    left_over: dict[int, list[tuple]] = {0: [], len(paths) - 1: []}

    def key(path: int, depth: int) -> bytes:
        if path not in keys:
            keys[path] = _opening_keys(paths[path])
        return keys[path][depth]

    def found(depth: int, parent_ids: list, parent_keys: list) -> pa.RecordBatch:
        """The finished nodes of a depth, of which ``below`` has the values."""
        at, first, sums, ends = below
        own = [None if first_round else key(i, depth) for i in at]
        columns = [np.full(len(at), depth), first, *sums.T, ends, parent_ids, parent_keys, own]
        node = pa.StructArray.from_arrays([pa.array(x, field.type, from_pandas=True) for x, field in zip(columns, _NODE_TYPE)], fields=list(_NODE_TYPE))
        return pa.RecordBatch.from_arrays([node, pa.nulls(len(at), pa.binary()), pa.nulls(len(at), pa.list_(_VALUE_TYPE))], ["node", "path", "parts"])

    surviving = np.zeros(0, np.int64)  # every node is known by the first path that runs through it
    below = surviving, surviving, np.zeros((0, len(_SUMS)), np.int64), np.zeros(0, object)
    for depth in reversed(depths[:-1]):
        merged = np.union1d(surviving, by_size[size_cuts[depth] : size_cuts[depth + 1]])
        surviving = merged[shared[merged] < depth]
        ended = by_depth[part_cuts[depth] : part_cuts[depth + 1]]
        parent, own = (np.searchsorted(surviving, places, "right") - 1 for places in (below[0], part_of[ended]))
        first = np.full(len(surviving), np.iinfo(np.int64).max)
        np.minimum.at(first, parent, below[1])
        np.minimum.at(first, own, part_first[ended])
        sums = np.zeros((len(surviving), len(_SUMS)), np.int64)
        np.add.at(sums, parent, below[2] * [1, 0, 1, 1] + [0, 1, 0, 0])
        np.add.at(sums, own, part_sums[ended])
        ends = np.full(len(surviving), None, object)
        for node, digest in zip(own, part_ends[ended]):
            ends[node] = digest or ends[node]
        goes_on = np.zeros(len(surviving), bool)
        if not last:
            goes_on[0] |= depth <= sizes[0]
            goes_on[-1] |= depth <= sizes[-1]
        if len(below[0]):
            waits = goes_on[parent]
            ids = np.where(waits, None, first[parent])
            yield found(depth + 1, ids, [key(surviving[p], depth) if w else None for p, w in zip(parent, waits)])
        for i in np.flatnonzero(goes_on):
            path = 0 if i == 0 and depth <= sizes[0] else len(paths) - 1
            left_over[path].append((depth, first[i], *sums[i], ends[i]))
        sums[:, 2] = np.where(sums[:, 1] == 0, 1, sums[:, 2])
        if depth:
            sums[:, 3] += (sums[:, 0] - 1) * joined[ends_at[surviving] - sizes[surviving] + depth - 1]
        done = ~goes_on
        below = surviving[done], first[done], sums[done], ends[done]
    if last:
        yield found(0, [None], [None])
    else:
        rest = [(paths[i], [dict(zip((x.name for x in _VALUE_TYPE), part)) for part in parts]) for i, parts in left_over.items() if parts]
        columns = [pa.nulls(len(rest), _NODE_TYPE), pa.array([x[0] for x in rest], pa.binary()), pa.array([x[1] for x in rest], pa.list_(_VALUE_TYPE))]
        yield pa.RecordBatch.from_arrays(columns, ["node", "path", "parts"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct opening of the conversations, the empty one included.

    ``conversations`` has a conv_id (never null) and the array ``turns`` of its turns' keys, which
    may be empty; ``conversations()`` makes it.  Conversations with equal turns are all members.
    Columns: conv_id, the smallest member's; depth; parent_conv_id (null for the empty opening);
    n_convs, the members; n_children; n_leaves, the nodes without children in its subtree, itself
    included; saved_tokens, the code points that its subtree saves by keeping each node's last text
    once; ends_sha256, a digest of the ids of the conversations that end here, in ascending order.
    No conversations give no rows.
    """
    paths = conversations.select(F.unhex(F.array_join("turns", "")).alias("path"), "conv_id")
    nothing = F.lit(0).cast("long")
    own = F.struct((F.octet_length("path") / _TURN.itemsize).cast("long").alias("depth"), "conv_id", F.col("n").alias("n_convs"),
                   nothing.alias("n_children"), nothing.alias("n_leaves"), nothing.alias("saved_tokens"), F.col("ends").alias("ends_sha256"))
    rest = _distinct_paths(paths.checkpoint()).select("path", F.array(own).alias("parts")).checkpoint()

    def peel(ranged: DataFrame, first_round: bool = False, last: bool = False) -> DataFrame:
        return ranged.sortWithinPartitions("path").mapInArrow(lambda batches: _peel(batches, first_round, last), _FOUND).checkpoint()

    rounds = [peel(rest.repartitionByRange("path"), first_round=True)]
    while True:
        rest = rounds[-1].where("path is not null").select("path", "parts")
        if (n := rest.count()) <= LEFT_OVER:
            break
        rounds.append(peel(rest.repartitionByRange(n // LEFT_OVER + 1, "path")))
    rounds.append(peel(rest.coalesce(1), last=True))
    first, *later = [x.where("node is not null").select("node.*") for x in rounds]
    late = reduce(DataFrame.unionAll, later)
    every = first.unionAll(late)
    linked = every.where("parent is not null").join(late.select(F.col("own").alias("parent"), F.col("conv_id").alias("_parent_id")), "parent")
    linked = linked.withColumn("parent_conv_id", F.col("_parent_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return every.where("parent is null").select(columns).unionAll(linked.select(columns))
