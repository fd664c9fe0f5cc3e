"""Conversations rebuilt from messages that quote each other, as in mail and forum archives.

Quoted lines start with one ">" per level.  Every run of lines at one level is a passage; a
message's own passages and its first-level quotes are hashed after white space, case and
quote marks are removed: with the quote above them, alone, and line by line.  A quote points
to the last earlier message that wrote the same passage below the same quote, else the same
passage, else at least half of its text line by line, so a common line such as a greeting
decides nothing within a longer quote.  The replies found that way form trees, whose roots name the
conversations.

Only DataFrame operations are used.  A passage that very many messages quote or write, such
as a greeting, is split by message id over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.text import SPACES, let

_MARKS = "^[ \\t]*(?:>[ \\t]?)*"
#: What a hash covers; the higher one says more about who wrote a quote.
_LINE, _PASSAGE, _IN_CONTEXT = 0, 1, 2


def _passages(messages: DataFrame, text: str) -> DataFrame:
    """Adds ``passages``: (level, body) of each run of lines at one quote level, in order."""
    lines = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.struct(
        F.char_length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), "[^>]", "")).alias("level"), F.regexp_replace(x, _MARKS, "").alias("body"),
    ))
    level = lambda i: F.get(F.col("lines"), i)["level"]
    starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | (level(i) != level(i - 1)))
    ends = lambda i: F.coalesce(F.get(F.col("starts"), i + 1), F.size("lines"))
    passage = lambda start, i: F.struct(
        level(start).alias("level"), F.array_join(F.slice(F.col("lines.body"), start + 1, ends(i) - start), "\n").alias("body"),
    )
    return (
        messages.withColumn("lines", lines).withColumn("starts", starts)
        .withColumn("passages", F.transform("starts", passage)).drop("lines", "starts")
    )


def _normal(body: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(body, SPACES, " ")))


def _hashed(passages: Column) -> Column:
    """(run, writes, kind, size, total, h1, h2) of own passages and first-level quotes and of their lines.

    ``total`` is the size of the whole passage.
    """

    def parts(passage: Column, i: Column) -> Column:
        above = F.get(passages, i - 1)
        context = F.when(above["level"] == passage["level"] + 1, _normal(above["body"])).otherwise("")
        part = lambda kind, total, body, *more: F.struct(
            i.alias("run"), (passage["level"] == 0).alias("writes"), F.lit(kind).alias("kind"), F.char_length(body).alias("size"), total.alias("total"),
            F.xxhash64(F.lit(kind), body, *more).alias("h1"), F.xxhash64(body, F.lit(kind), *more).alias("h2"),
        )
        lines = lambda total: F.transform(F.split(passage["body"], "\n"), lambda line: let(_normal(line), lambda body: part(_LINE, total, body)))
        whole = lambda body, total: F.concat(F.array(part(_IN_CONTEXT, total, body, context), part(_PASSAGE, total, body)), lines(total))
        parsed = let(_normal(passage["body"]), lambda body: let(F.char_length(body), lambda total: whole(body, total)))
        return F.when(passage["level"] < 2, parsed).otherwise(F.array().cast("array<struct<run:int,writes:boolean,kind:int,size:int,total:int,h1:bigint,h2:bigint>>"))

    return F.filter(F.flatten(F.transform(passages, parts)), lambda x: x["size"] > 0)


def _last_writers(parts: DataFrame) -> DataFrame:
    """Adds parent_id to the quoted parts: the last message before theirs that wrote the same part.

    The rows are sorted into ranges by hash and message, so a part that very many messages
    hold is shared by many tasks; the last writer before a range is carried into it.
    """
    order = ["h1", "h2", "message_id", "writes"]
    ranged = parts.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    ends = ranged.groupBy("range").agg(
        F.min(F.struct("h1", "h2")).alias("first"), F.max(F.when(F.col("writes"), F.struct("h1", "h2", "message_id"))).alias("writer"),
    )
    before = F.last("writer", ignorenulls=True).over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    carried = (
        ends.withColumn("before", before).where("before.h1 = first.h1 and before.h2 = first.h2")
        .select("range", "first.h1", "first.h2", F.col("before.message_id").alias("carried"))
    )
    within = Window.partitionBy("range", "h1", "h2").orderBy("message_id", "writes").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("parent_id", F.last(F.when(F.col("writes"), F.col("message_id")), ignorenulls=True).over(within))
        .where("not writes").join(F.broadcast(carried), ["range", "h1", "h2"], "left")
        .withColumn("parent_id", F.coalesce("parent_id", "carried")).where("parent_id is not null")
    )


def link_replies(messages: DataFrame, text: str = "text", message_id: str = "message_id") -> DataFrame:
    """(message_id, parent_id) of every message that quotes an earlier one, in whole or in part.

    Ids order the messages in time.  A message that quotes several others answers the one it
    quotes most of; ties go to the later one.  Lines count only for a message that wrote at
    least half of the quote they stand in.
    """
    parts = (
        _passages(messages.select(F.col(message_id).alias("message_id"), F.col(text).alias("text")), "text")
        .where("message_id is not null")
        # explode would have Spark test the passages first, with a second copy of their parsing
        .select("message_id", F.explode_outer(_hashed(F.col("passages"))).alias("part")).select("message_id", "part.*")
        .where("size > 0")
    )
    best = F.max("kind").over(Window.partitionBy("message_id", "run"))
    quotes = _last_writers(parts).withColumn("best", best).where("kind = best")
    agreed = quotes.groupBy("message_id", "run", "parent_id").agg(F.sum("size").alias("size"), F.max("total").alias("total")).where("2 * size >= total")
    sizes = agreed.groupBy("message_id", "parent_id").agg(F.sum("size").alias("size"))
    return sizes.groupBy("message_id").agg(F.max_by("parent_id", F.struct("size", "parent_id")).alias("parent_id"))


def conversation_roots(messages: DataFrame, replies: DataFrame, message_id: str = "message_id") -> DataFrame:
    """(message_id, parent_id, conversation_id, depth) of every message.

    Each round doubles the distance that a message looks up its chain of parents, so the
    number of rounds is the logarithm of the longest chain.  A message that has reached its
    first one takes no part in later rounds.  Rounds are checkpointed.
    """
    ids = messages.select(F.col(message_id).alias("message_id")).where("message_id is not null").distinct()
    found = ids.join(replies, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"), F.col("parent_id").isNotNull().alias("climbs"),
    ).checkpoint()
    arrived, climbing = found.where("not climbs"), found.where("climbs")
    while climbing.take(1):
        above = arrived.union(climbing).select(
            F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("climbs").alias("goes_on"),
        )
        found = climbing.join(above, "top").select(
            "message_id", "parent_id", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("goes_on").alias("climbs"),
        ).checkpoint()
        arrived, climbing = arrived.union(found.where("not climbs")), found.where("climbs")
    return arrived.drop("climbs").withColumnRenamed("top", "conversation_id")


def rebuild_conversations(messages: DataFrame, text: str = "text", message_id: str = "message_id") -> DataFrame:
    """All messages in reply order, without their quotes.

    Adds conversation_id (the first message of the tree), parent_id, depth (replies from the
    first message) and n_quotes, and sorts by conversation, depth and id.  A message without
    quotes, or whose quotes nobody wrote, starts a conversation; one without an id keeps a
    null conversation.  Null texts stay null.  Repeated rows are kept.  Columns of the input
    with the names of added ones are replaced.
    """
    roots = conversation_roots(messages, link_replies(messages, text, message_id), message_id).withColumnRenamed("message_id", "_id")
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["body"]), "\n")
    plain = messages.drop(*[c for c in ("conversation_id", "parent_id", "depth", "n_quotes", "passages", "lines", "starts") if c in messages.columns])
    return (
        _passages(plain, text)
        .withColumn("n_quotes", F.size(F.filter("passages", lambda p: p["level"] > 0)))
        .withColumn(text, F.when(F.col(text).isNotNull(), F.btrim(own, F.lit("\n")))).drop("passages")
        .join(roots, F.col(message_id) == F.col("_id"), "left").drop("_id")
        .orderBy("conversation_id", "depth", message_id)
    )
