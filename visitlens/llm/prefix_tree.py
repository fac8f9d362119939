"""The tree of shared conversation beginnings, with totals of every subtree.

Conversations that begin with the same turns share the nodes of those turns. What a
cache of prompts would save, and where conversations branch, are sums over subtrees.

1. A prefix is named by the XOR of its turns' hashes, each salted with its place, so
   names are worked out in blocks of a conversation and never in one long pass.
2. Depths are cut into bands of a fixed height. Each node adds its values to its
   ancestors within its band only, so a node is copied at most `BAND` times.
3. The tops of bands form a tree that is `BAND` times lower, which is summed the same
   way. Their finished totals then go down once: each is added to its ancestors in
   the band above. Rounds grow with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.common import join_heavy, word_count
from visitlens.operators.ranking import row_numbers
from visitlens.session import checkpoint

BAND = 16
BLOCK_TURNS = 1024
# Ids joined to one text before they move to the task that digests a node's list.
JOINED_IDS = 4096
VALUES = ("n_leaves", "saved_tokens")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, depth, node and words of the last turn, for every beginning of every conversation."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    digests = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("h"),
        F.xxhash64(text, F.lit(1), role).alias("g"), word_count(text).alias("words"))
    placed = row_numbers(digests, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("h"), F.col("g")], "depth")
    placed = placed.select("conv_id", "depth", "words", ((F.col("depth") - 1) / BLOCK_TURNS).cast("long").alias("block"),
                           F.xxhash64("depth", "h", "g").alias("x"), F.xxhash64("g", "depth", "h").alias("y"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("bx"), F.bit_xor("y").alias("by"))
              .select("conv_id", "block", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("bx", "by")]))
    named = (placed.withColumns({"x": F.bit_xor("x").over(so_far), "y": F.bit_xor("y").over(so_far)})
             .join(blocks, ["conv_id", "block"])
             .select("conv_id", "depth", F.struct(F.col("x").bitwiseXOR(F.col("bx")).alias("x"),
                                                  F.col("y").bitwiseXOR(F.col("by")).alias("y")).alias("node"), "words"))
    root = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    starts = conversations.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(0).cast("long").alias("words"))
    return checkpoint(starts.union(named))


def band_paths(members: DataFrame) -> DataFrame:
    """node, its ancestors in its band with itself (`path`), and for the top of a band those in the band above (`above`).

    `members` has conv_id, place (0 at the root, then without gaps) and node.
    """
    band = (F.col("place") / BAND).cast("long")
    own = members.select("conv_id", "place", "node", band.alias("band"), F.lit(False).alias("next"))
    tops = own.where((F.col("place") % BAND == 0) & (F.col("place") > 0)).select(
        "conv_id", "place", "node", (F.col("band") - 1).alias("band"), F.lit(True).alias("next"))
    down = Window.partitionBy("conv_id", "band").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    paths = own.union(tops).withColumn("path", F.collect_list("node").over(down))
    return paths.groupBy("node").agg(
        F.min("place").alias("place"), F.first(F.when(~F.col("next"), F.col("path")), ignorenulls=True).alias("path"),
        F.first(F.when(F.col("next"), F.slice("path", 1, F.size("path") - 1)), ignorenulls=True).alias("above"))


def _add_up(rows: DataFrame, ancestors: str) -> DataFrame:
    return (rows.select(F.explode(ancestors).alias("node"), *VALUES)
            .groupBy("node").agg(*[F.sum(v).alias(v) for v in VALUES]))


def subtree_totals(members: DataFrame, paths: DataFrame, values: DataFrame) -> DataFrame:
    """node and the sum of each of `VALUES` over the node's subtree."""
    rows = values.join(paths, "node")
    within = checkpoint(_add_up(rows, "path"))
    tops = members.where(F.col("place") % BAND == 0).withColumn("place", (F.col("place") / BAND).cast("long"))
    if tops.where("place > 0").isEmpty():
        return within
    tops = checkpoint(tops)
    done = checkpoint(subtree_totals(tops, checkpoint(band_paths(tops)), within.join(tops.select("node").distinct(), "node", "left_semi")))
    # The top of the band above has its whole total already.
    given = done.join(paths.where("above is not null"), "node").withColumn("above", F.slice("above", 2, BAND))
    inner = within.join(done, "node", "left_anti").union(_add_up(given, "above"))
    return done.union(inner.groupBy("node").agg(*[F.sum(v).alias(v) for v in VALUES]))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (x, y, conv_id) to one row for each run of up to JOINED_IDS ids of a node."""
    key, ids = None, []

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"x": key[0], "y": key[1], "first": ids[0], "ids": ",".join(map(str, ids))}] if ids else [],
            schema=pa.schema([("x", pa.int64()), ("y", pa.int64()), ("first", pa.int64()), ("ids", pa.string())]))

    rows = []
    for batch in batches:
        for x, y, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if (x, y) != key or len(ids) == JOINED_IDS:
                rows.append(row())
                key, ids = (x, y), []
            ids.append(conv_id)
        if rows:
            yield from pa.Table.from_batches(rows).combine_chunks().to_batches()
            rows = []
    yield row()


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (x, y, first, ids) to the SHA-256 of each node's whole list, fed piece by piece."""
    key, digest = None, None
    for batch in batches:
        found = []
        for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
            if (x, y) == key:
                digest.update(b",")
            else:
                if key:
                    found.append((*key, digest.hexdigest()))
                key, digest = (x, y), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(found)
    yield _digest_rows([(*key, digest.hexdigest())] if key else [])


def _digest_rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
    x, y, digests = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(digests, pa.string())],
                                      ["x", "y", "ends_sha256"])


def ends_digests(members: DataFrame) -> DataFrame:
    """node and the digest of the ascending ids of the conversations that end there."""
    ends = members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).select("node.x", "node.y", "conv_id")
    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = (ends.repartitionByRange(n, "x", "y", "conv_id").sortWithinPartitions("x", "y", "conv_id")
              .mapInArrow(_joined, "x long, y long, first long, ids string"))
    return (pieces.repartition("x", "y").sortWithinPartitions("x", "y", "first")
            .mapInArrow(_digested, "x long, y long, ends_sha256 string")
            .select(F.struct("x", "y").alias("node"), "ends_sha256"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one on.

    `turns` has conv_id (a whole number), turn, role and text. Turns come in the order of `turn`,
    NULL first, equal ones by role and text digest; a repeated row is a turn of its own.
    NULL roles and texts are empty. Turns without conv_id belong to no conversation and count nowhere.
    `conversations` names conversations that may have no turns; they end at the root.
    An empty table has no nodes.

    A node is told by its depth and `conv_id`, the smallest of its members. Returned besides:
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words that members after the
    first repeat, over the subtree) and ends_sha256 (ids of the conversations that end there).
    """
    members = prefixes(turns, turns if conversations is None else conversations)
    places = members.withColumnRenamed("depth", "place")
    paths = checkpoint(band_paths(places))
    parent = F.coalesce(F.try_element_at("path", F.lit(-2)), F.try_element_at("above", F.lit(-1)))
    nodes = (members.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                         F.count("*").alias("n_convs"), F.max("words").alias("words"))
             .join(paths.select("node", parent.alias("parent")), "node"))
    nodes = checkpoint(nodes)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = checkpoint(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    values = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(places, paths, values)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return (join_heavy(nodes, parents, "parent").join(totals, "node").join(ends_digests(members), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *VALUES,
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
