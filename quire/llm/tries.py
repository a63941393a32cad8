"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are dealt to shards of neighbouring ids. Each shard has a vertical index that
maps a position and a turn to the bitset of its conversations with that turn there. A walk
down the trie intersects a node's bitset with these postings. Equal nodes of all shards are
added up afterwards, so a widely shared opening costs one row for each shard that has it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import bounded_batches, stored

#: A shard is closed at so many conversations or turns. A conversation is never cut.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 18
_NODES = ("shard bigint, at int, up int, node binary, depth int, conv_id bigint, members bigint, size bigint, ends array<bigint>")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns as ``conv_id, position, turn, size`` from rows ``conv_id, turn, role, text``.

    ``position`` counts from 1 in order of ``turn``, null first; ties follow by role and text.
    ``turn`` is a digest of role and text, ``size`` the bytes of the text. Null roles and texts are empty.
    """
    told = conversations.select("conv_id", F.col("turn").alias("place"), F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    return told.select(
        "conv_id", F.expr("row_number() OVER (PARTITION BY conv_id ORDER BY place NULLS FIRST, role, text)").alias("position"),
        F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("turn"),
        F.octet_length("text").cast("bigint").alias("size"))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[list[tuple[bytes, int]]]]]:
    """Ids and turns of the conversations of each shard."""
    ids, paths, turns = [], [], 0
    for batch in batches:
        for conv_id, turn, size in zip(*(c.to_pylist() for c in batch.columns)):
            if not ids or conv_id != ids[-1]:
                if len(ids) >= SHARD_CONVERSATIONS or turns >= SHARD_TURNS:
                    yield ids, paths
                    ids, paths, turns = [], [], 0
                ids.append(conv_id)
                paths.append([])
            if turn is not None:
                paths[-1].append((turn, size))
                turns += 1
    if ids:
        yield ids, paths


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _members(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard's trie, depth first."""
    for ids, paths in _shards(batches):
        postings: dict[tuple, int] = defaultdict(int)
        finished: dict[int, int] = defaultdict(int)
        for i, path in enumerate(paths):
            for place in enumerate(path):
                postings[place] |= 1 << i
            finished[len(path)] |= 1 << i
        nodes = []
        waiting = [((1 << len(ids)) - 1, b"", -1, 0, 0)]
        while waiting:
            members, node, up, depth, size = waiting.pop()
            at, ends = len(nodes), members & finished.get(depth, 0)
            nodes.append((ids[0], at, up, node, depth, ids[_lowest(members)], members.bit_count(), size, [ids[i] for i in _members(ends)]))
            rest = members ^ ends
            while rest:  # the next turn of any member left names the posting that holds a whole child
                turn = paths[_lowest(rest)][depth]
                child = rest & postings[depth, turn]
                waiting.append((child, blake2b(node + turn[0], digest_size=16).digest(), at, depth + 1, turn[1]))
                rest ^= child
        yield _batch(nodes, [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())],
                     ["shard", "at", "up", "node", "depth", "conv_id", "members", "size", "ends"])


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types)], names)


def _sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard adds to the figures of its nodes. A node counts in the shard of its smallest conversation."""
    def flush() -> pa.RecordBatch:
        children, leaves, saved = [0] * len(rows), [r[4] for r in rows], [r[5] for r in rows]
        for i in range(len(rows) - 1, 0, -1):
            up = rows[i][1]
            children[up] += rows[i][6]
            leaves[up] += leaves[i]
            saved[up] += saved[i]
        above = [rows[r[1]][3] if r[1] >= 0 else None for r in rows]
        return _batch(list(zip([r[2] for r in rows], above, children, leaves, saved)),
                      [pa.binary()] + [pa.int64()] * 4, ["node", "parent_conv_id", "n_children", "n_leaves", "saved_bytes"])

    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and row[0] != rows[0][0]:
                yield flush()
                rows = []
            rows.append(row)
    if rows:
        yield flush()


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A running SHA-256 over each node's end lists, which arrive in order of their ids."""
    node, running, done = None, None, []
    for batch in batches:
        for at, ends in zip(*(c.to_pylist() for c in batch.columns)):
            if at != node:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = at, sha256()
            else:
                running.update(b",")
            running.update(",".join(map(str, ends)).encode())
        yield _batch(done, [pa.binary(), pa.string()], ["node", "ends_sha256"])
        done = []
    if running:
        yield _batch([(node, running.hexdigest())], [pa.binary(), pa.string()], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``conv_id, position, turn, size``.

    ``conversations`` lists the ``conv_id`` of all conversations, for those without turns. Turns
    follow by ``position``, which may have gaps. The root, at depth 0, is the empty opening.

    Returns ``conv_id`` (the smallest that starts so), ``depth``, ``parent_conv_id`` (of the
    opening one turn shorter), ``n_convs``, ``n_children``, ``n_leaves`` (childless openings in
    the subtree), ``saved_bytes`` (text that need not be stored again where openings are shared,
    in the subtree) and ``ends_sha256`` (hash of the comma-joined ids that end here, or of an empty text).
    Rows without ``conv_id`` are ignored; no rows give no root.
    """
    bounded_batches(turns.sparkSession)
    rows = turns.select("conv_id", "position", "turn", "size")
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    rows = stored(rows.where("conv_id IS NOT NULL"), "trie-turns")
    dealt = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "turn", "size")
    shards = stored(dealt.mapInArrow(_grow, _NODES), "trie-shards")
    nodes = stored(shards.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.sum("members").alias("n_convs"), F.min("size").alias("size"),
        (F.sum("members") == F.sum(F.size("ends"))).alias("leaf")), "trie-nodes")
    own = F.col("conv_id") == F.col("least")
    counted = (shards.select("shard", "at", "up", "node", "conv_id")
               .join(nodes.select("node", F.col("conv_id").alias("least"), "n_convs", "size", "leaf"), "node")
               .select("shard", "at", "up", "node", "least", (own & F.col("leaf")).cast("bigint").alias("leaf"),
                       F.when(own, (F.col("n_convs") - 1) * F.col("size")).otherwise(0).alias("saved"), own.cast("bigint").alias("own"))
               .repartition("shard").sortWithinPartitions("shard", "at")
               .select("shard", "up", "node", "least", "leaf", "saved", "own"))
    sums = (counted.mapInArrow(_sum_subtrees, "node binary, parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_bytes bigint")
            .groupBy("node").agg(F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_bytes")]))
    ends = (shards.where("size(ends) > 0").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
            .select("node", "ends").mapInArrow(_digest_ends, "node binary, ends_sha256 string"))
    return (nodes.join(sums, "node").join(ends, "node", "left")
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
