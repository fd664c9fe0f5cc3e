"""The most similar sets of tokens, and which tokens go together."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.workspace import checkpoint_root

#: Sets that one task holds, the orders in which it lays them side by side, and how many neighbours are compared in each.
TOGETHER, ORDERS, NEIGHBOURS = 1 << 16, 3, 1 << 12
#: Tokens and sets that are compared at once, which bounds a task's memory.
_TOKENS, _SETS = 1024, 32


def _pick(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of the tokens of some sets, one set after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])


def _nearest(sizes: np.ndarray, tokens: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set of a block its ``count`` most similar others and their similarity, 0 where no token is shared."""
    n, owner = len(sizes), np.repeat(np.arange(len(sizes)), sizes)
    both = np.zeros((n, n), np.float32)
    _, token, held = np.unique(tokens, return_inverse=True, return_counts=True)
    column = np.where(held > 1, np.cumsum(held > 1) - 1, -1)[token]  # a token of one set is shared with none
    for at in range(0, column.max() + 1, _TOKENS):
        part = (column >= at) & (column < at + _TOKENS)
        holds = np.zeros((n, min(_TOKENS, column.max() + 1 - at)), np.float32)
        holds[owner[part], column[part] - at] = 1
        both += holds @ holds.T
    np.fill_diagonal(both, 0)
    near, similarity, place = [], [], np.arange(n, dtype=np.int32)
    for at in range(0, n, _SETS):
        common, own = both[at : at + _SETS], sizes[at : at + _SETS, None]
        keys = (common / (own + sizes).astype(np.float32) * np.float32(1 << 19)).astype(np.int32)  # at most half of that
        keys = keys * np.int32(NEIGHBOURS) + place
        best = np.partition(keys, max(n - count, 0), axis=1)[:, -count:] % NEIGHBOURS
        shared = np.take_along_axis(common, best, axis=1).astype(np.float64)
        near.append(best)
        similarity.append(shared / (own + sizes[best] - shared))
    return np.concatenate(near), np.concatenate(similarity)


def _side_by_side(starts: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, seed: int) -> np.ndarray:
    """The sets in the order of their foremost tokens, for a random order of all tokens."""
    place = np.random.default_rng(seed).permutation(tokens.max() + 1)[tokens]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = place[np.lexsort((place, owner))]
    foremost = [np.where(sizes > i, place[np.minimum(starts + i, len(place) - 1)], -1) for i in range(8)]
    return np.lexsort(foremost[::-1])


def _suggest(table: pa.Table, count: int) -> pa.Table:
    """item, similar, similarity, and the tokens of items with too few suggestions."""
    item, lists = table["item"].to_numpy(), table["tokens"].combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    starts, tokens = np.cumsum(sizes) - sizes, np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    rows, near, similarity = [], [], []
    for order in range(ORDERS):
        laid = _side_by_side(starts, sizes, tokens, order) if order else np.arange(len(item))
        for at in range(0, len(item), NEIGHBOURS):
            block = laid[at : at + NEIGHBOURS]
            best, found = _nearest(sizes[block], tokens[_pick(starts[block], sizes[block])], count)
            row, place = np.nonzero(found)
            rows.append(block[row]), near.append(item[block[best[row, place]]]), similarity.append(found[row, place])
    rows, near, similarity = (np.concatenate(x) for x in (rows, near, similarity))
    ranked = np.lexsort((near, -similarity, rows))
    rows, near, similarity = rows[ranked], near[ranked], similarity[ranked]
    new = np.append(True, (rows[1:] != rows[:-1]) | (near[1:] != near[:-1]))[: len(rows)]
    rows, near, similarity = rows[new], near[new], similarity[new]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    found = np.bincount(rows[first], minlength=len(item))
    offsets = pa.array(np.append(0, np.cumsum(found)), pa.int32())
    listed = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values[first]))
    few = pa.array(np.where(found < count, np.arange(len(item)), -1), mask=found >= count)
    return pa.table({"item": item, "similar": listed(near), "similarity": listed(similarity), "tokens": lists.take(few)})


def _suggestions(count: int):
    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held, rows = [*held, batch], rows + len(batch)
            if rows >= 2 * TOGETHER:
                yield from _suggest(pa.Table.from_batches(held), count).to_batches()
                held, rows = [], 0
        if rows:
            yield from _suggest(pa.Table.from_batches(held), count).to_batches()

    return suggest


def _first_of_each(df: DataFrame, group: str, *order: str, count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") <= count).drop("_place")


def similar_items(items: DataFrame, count: int = 10) -> DataFrame:
    """For each item the ``count`` others whose token sets are most like its own.

    ``items`` has one row per ``item`` (a long) with its distinct ``tokens``; items without tokens
    give no rows.  Similarity is the number of common tokens over that of all tokens of both.
    Columns: item, similar, similarity and rank (from 1, ties by ``similar``).  Every item gets
    ``count`` suggestions, or as many as there are items that share a token with it.

    Sets are sorted by their tokens in a random order, which brings similar ones close, and dealt
    to tasks by ranges.  Each task lays its sets side by side in several more orders and compares
    each with its neighbours only, so the work grows with the number of sets, they are exchanged
    once, and a token that most items have pairs nothing by itself.  Better suggestions may be
    missed now and then.  Items with too few neighbours that share a token also get the items with
    the fewest tokens for each of theirs.
    """
    spark = items.sparkSession
    tasks = items.select("item").count() // TOGETHER + 1
    hashed = items.select("item", F.sort_array(F.transform("tokens", lambda x: F.xxhash64(x))).alias("tokens")).where(F.size("tokens") > 0)
    laid = hashed.repartitionByRange(tasks, "tokens", "item").sortWithinPartitions("tokens", "item")
    folder = f"{checkpoint_root(spark)}/gamelens/similar_items/{uuid.uuid4().hex}"
    laid.mapInArrow(_suggestions(count), "item long, similar array<long>, similarity array<double>, tokens array<long>").write.parquet(folder)
    lists = spark.read.parquet(folder)

    pairs = lambda df: df.select("item", F.posexplode(F.arrays_zip("similar", "similarity")).alias("place", "x")).select("item", "x.similar", "x.similarity", (F.col("place") + 1).alias("rank"))
    short = lists.where("tokens is not null")
    if short.isEmpty():
        return pairs(lists)
    by_token = hashed.select(F.col("item").alias("similar"), F.col("tokens").alias("other"), F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    shared = short.select("item", "tokens", F.explode("tokens").alias("token")).join(_first_of_each(by_token, "token", "size", "similar", count=count + 1), "token")
    both = F.size(F.array_intersect("tokens", "other"))
    more = shared.where("item != similar").select("item", "similar", (both / (F.size("tokens") + F.size("other") - both)).alias("similarity"))
    every = pairs(short).drop("rank").unionAll(more).distinct()
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity"), "similar"))
    return pairs(lists.where("tokens is null")).unionAll(every.withColumn("rank", rank).where(F.col("rank") <= count))


def token_pairs(rows: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Pairs of different tokens that rows have together: token_a, token_b, rows and lift.

    lift is the number of rows with both, over what chance would give among the rows with any
    token.  Pairs are counted within each task before they are exchanged.
    """
    known = rows.select(F.sort_array(tokens).alias("tokens")).where(F.size("tokens") > 0)
    later = lambda x, i: F.transform(F.slice("tokens", i + 2, F.size("tokens")), lambda y: F.struct(x.alias("token_a"), y.alias("token_b")))
    pairs = known.select(F.explode(F.flatten(F.transform("tokens", later))).alias("pair")).groupBy("pair").agg(F.count("*").alias("rows"))
    single = known.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    side = lambda name: single.select(F.col("token").alias(f"token_{name}"), F.col("n").alias(name))
    counted = pairs.select("pair.*", "rows").join(side("a"), "token_a").join(side("b"), "token_b")
    lift = F.col("rows").cast("double") * known.count() / (F.col("a").cast("double") * F.col("b"))
    return counted.select("token_a", "token_b", "rows", lift.alias("lift"))
