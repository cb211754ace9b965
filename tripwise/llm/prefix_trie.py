"""The trie of conversations that begin alike, found with vertical bitmaps.

Conversations are dealt into shards of neighbouring ids. A shard keeps, for each
turn at each position, a bitmap of the conversations that say it there. A
node's children are the intersections of its own bitmap with those of the next
position, so a depth-first walk finds each shard's part of the trie. Nodes
of different shards are the same if the digests of their paths agree.

Most figures of a node add up over the shards. What a node adds to those above it is
counted by one shard alone, the one that holds its smallest conversation: all nodes above
are there too.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.scratch import Scratch

#: Conversations of a shard, the width of its bitmaps.
SHARD_CONVERSATIONS = 4096

_NODES = pa.schema(
    [
        ("shard", pa.int64()),
        ("number", pa.int64()),
        ("parent", pa.int64()),
        ("last", pa.int64()),
        ("path", pa.binary()),
        ("depth", pa.int64()),
        ("turn_bytes", pa.int64()),
        ("low", pa.int64()),
        ("members", pa.int64()),
        ("ended", pa.int64()),
        ("ends", pa.string()),
    ]
)
_NODES_DDL = (
    "shard long, number long, parent long, last long, path binary, depth long, turn_bytes long, low long, "
    "members long, ended long, ends string"
)


def _set_bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> list[tuple]:
    """The trie of a few conversations in depth-first order.

    Each conversation is its id and the digest and size of every turn; ids ascend. A
    node's subtree has the numbers from its own to ``last``.
    """
    says, stops = defaultdict(int), defaultdict(int)
    for i, (_, turns) in enumerate(conversations):
        for position, (turn, _) in enumerate(turns):
            says[position, turn] |= 1 << i
        stops[len(turns)] |= 1 << i

    shard, nodes = conversations[0][0], []
    waiting = [((1 << len(conversations)) - 1, 0, -1, b"", 0)]
    while waiting:
        members, depth, parent, path, size = waiting.pop()
        number, first = len(nodes), next(_set_bits(members))
        ended = members & stops.get(depth, 0)
        ends = ",".join(str(conversations[i][0]) for i in _set_bits(ended)) if ended else None
        nodes.append(
            [shard, number, parent, number, path, depth, size]
            + [conversations[first][0], members.bit_count(), ended.bit_count(), ends]
        )
        left = members ^ ended
        while left:
            turn, size = conversations[(left & -left).bit_length() - 1][1][depth]
            child = members & says[depth, turn]
            waiting.append((child, depth + 1, number, hashlib.md5(path + turn).digest(), size))
            left ^= child
    for node in reversed(nodes):
        if node[2] >= 0:
            above = nodes[node[2]]
            above[3] = max(above[3], node[3])
    return nodes


def _walk_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted stream of turns into shards, and return the nodes of each."""
    shard: list[tuple[int, list[tuple[bytes, int]]]] = []

    def nodes() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*shard_nodes(shard)), _NODES)], schema=_NODES)

    for batch in batches:
        for conv, turn, size in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "said", "size"))):
            if not shard or shard[-1][0] != conv:
                if len(shard) == SHARD_CONVERSATIONS:
                    yield nodes()
                    shard = []
                shard.append((conv, []))
            if turn is not None:
                shard[-1][1].append((turn, size))
    if shard:
        yield nodes()


def _add_up(rows: pa.Table) -> pa.Table:
    """Add up what the nodes of one shard count for the nodes above them."""
    rows = rows.sort_by("number")
    column = lambda name: rows.column(name).to_numpy()
    own, parent, number, last = column("own"), column("parent"), column("number"), column("last")

    def below(values: np.ndarray) -> np.ndarray:
        upto = np.cumsum(values)
        return upto[last] - upto[number] + values

    children = np.bincount(parent[1:], weights=own[1:], minlength=len(own)).astype(np.int64)
    leaf = own & (column("n_convs") == column("n_ended"))
    saved = own * (column("n_convs") - 1) * column("turn_bytes")
    above = pa.array(column("conv_id")[parent], mask=parent < 0)
    return pa.table(
        {
            "path": rows.column("path"),
            "parent_conv_id": above,
            "n_children": children,
            "n_leaves": below(leaf.astype(np.int64)),
            "saved_bytes": below(saved),
        }
    )


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each path's ends; they arrive in order, in lists of one shard each."""
    path, sha, done = None, None, []
    for batch in batches:
        for now, ends in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist()):
            if now != path:
                if sha:
                    done.append((path, sha.hexdigest()))
                path, sha = now, hashlib.sha256(ends.encode())
            else:
                sha.update(b"," + ends.encode())
        yield _ends_batch(done)
        done = []
    if sha:
        yield _ends_batch([(path, sha.hexdigest())])


def _ends_batch(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    paths, digests = zip(*done) if done else ((), ())
    return pa.record_batch([pa.array(paths, pa.binary()), pa.array(digests, pa.string())], names=["path", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one at depth 0.

    ``turns`` needs conv_id, turn, role and text. Turns are ordered by ``turn``, null
    first, equal ones by a digest of role and text; null roles and texts are empty,
    and rows without a conv_id are left out. ``conversations`` may name further ids,
    of conversations without any turn. Repeated rows are turns of their own; other
    columns are ignored, and an empty table gives an empty result.

    Returns conv_id (the smallest of the conversations that begin so), depth,
    parent_conv_id (that of the node above), n_convs, n_children, n_leaves (nodes
    without children in the subtree), saved_bytes (text that need not be
    computed again if equal beginnings are shared, over the subtree) and ends_sha256
    (digest of the ids that end here, in order, joined by commas).
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    said = F.unhex(F.md5(F.concat_ws(" ", F.octet_length(blank("role")), blank("role"), blank("text"))))
    ids = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(ids, F.col("turn"), said.alias("said"), F.octet_length(blank("text")).cast("long").alias("size"))
    if conversations is not None:
        none = [F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in ("turn", "said", "size")]
        rows = rows.unionByName(conversations.select(ids, *none))
    ordered = rows.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "said")

    with Scratch(turns.sparkSession, "conversation-trie") as scratch:
        parts = scratch.save(ordered.drop("turn").mapInArrow(_walk_shards, _NODES_DDL), "parts")
        totals = parts.groupBy("path").agg(
            F.min("depth").alias("depth"),
            F.min("low").alias("conv_id"),
            F.sum("members").alias("n_convs"),
            F.sum("ended").alias("n_ended"),
        )
        known = parts.select("shard", "number", "parent", "last", "path", "turn_bytes", "low").join(totals, "path")
        known = known.withColumn("own", F.expr("low = conv_id"))
        summed = known.groupBy("shard").applyInArrow(
            _add_up, "path binary, parent_conv_id long, n_children long, n_leaves long, saved_bytes long"
        )
        sums = summed.groupBy("path").agg(
            F.min("parent_conv_id").alias("parent_conv_id"),
            *[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_bytes")],
        )
        ends = parts.where("ends is not null").select("path", "shard", "ends")
        ends = ends.repartition("path").sortWithinPartitions("path", "shard").select("path", "ends")
        ends = ends.mapInArrow(_hash_ends, "path binary, ends_sha256 string")
        nodes = totals.join(sums, "path").join(ends, "path", "left")
        nodes = nodes.select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_bytes",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
        return scratch.save(nodes, "nodes", keep=True)
