"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share the nodes of these turns, so
the tree shows how much a model or cache can reuse. Every turn becomes an id of
fixed width, and a conversation the byte string of its ids. These are sorted into
ranges, and each task builds radix trees over blocks of its range, one after the
other, in bounded memory. Only nodes on the border between two blocks occur in
both; all their figures are sums, so the blocks' parts and a correction for what
both counted are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.radix_tree import RadixTree
from sluice.llm.store import stored

# A turn's id: 12 bytes of a digest of its role and text, 4 with the text's length in characters.
DIGEST_BYTES, LENGTH_BYTES = 12, 4
WIDTH = DIGEST_BYTES + LENGTH_BYTES
# A tree is finished when its keys reach this size, if not their number before.
BLOCK_BYTES = 4 << 20
# Ids of equal conversations are joined in ranges of this many bits before they meet in one task.
_ID_BITS = 16

_NO_ENDS = hashlib.sha256().hexdigest()
_PART = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("border", pa.bool_()),
    ("first_key", pa.binary()), ("last_key", pa.binary())])
_PART_FIELDS = ("node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
                "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, border boolean, "
                "first_key binary, last_key binary")


def gather_turns(messages: DataFrame) -> DataFrame:
    """One row per conversation, ``conv_id, turns``, from one row per message.

    ``messages`` has ``conv_id, turn, role, text``. Turns are ordered by number,
    null first, and by role and text where numbers repeat. Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return messages.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _key(turns: Column) -> Column:
    """The ids of all turns as one byte string; a null role or text counts as empty."""
    def turn_id(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
        return F.concat(F.substring(digest, 1, 2 * DIGEST_BYTES), F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"))
    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array()), turn_id), ""))


def _characters(key: bytes, depth: int) -> int:
    """The length of the text of turn ``depth``, counted from 1."""
    return int.from_bytes(key[depth * WIDTH - LENGTH_BYTES:depth * WIDTH])


def _node_id(parent: bytes, key: bytes, depth: int) -> bytes:
    """The id of the node for the first ``depth`` turns of ``key``."""
    return hashlib.blake2b(parent + key[(depth - 1) * WIDTH:depth * WIDTH], digest_size=16).digest()


def _shared_depth(a: bytes, b: bytes) -> int:
    depth = 0
    while (depth + 1) * WIDTH <= min(len(a), len(b)) and a[depth * WIDTH:(depth + 1) * WIDTH] == b[depth * WIDTH:(depth + 1) * WIDTH]:
        depth += 1
    return depth


def _block_parts(ends: dict[bytes, tuple[int, int, str]]) -> pa.RecordBatch:
    """Figures of all nodes of one block of keys, as if there were no other block.

    ``ends`` maps each key, ascending, to the number of its conversations, the
    smallest of their ids and the digest of all of them.
    """
    tree = RadixTree(WIDTH)
    for key, end in ends.items():
        tree[key] = end
    keys = list(ends)
    edges = (keys[0], keys[-1])
    parents, ids, depths, n, least, saved, digests, border = [], [], [], [], [], [], [], []
    for parent, key, length, end in tree.prefixes():
        depth = length // WIDTH
        parents.append(parent)
        depths.append(depth)
        ids.append(_node_id(ids[parent], key, depth) if depth else b"")
        n.append(end[0] if end else 0)
        least.append(end[1] if end else None)
        digests.append(end[2] if end else None)
        saved.append(_characters(key, depth) if depth else 0)
        border.append(not depth or border[parent] and any(key[:length] == edge[:length] for edge in edges))
    children, leaves = [0] * len(ids), [0] * len(ids)
    for at in range(len(ids) - 1, -1, -1):
        leaves[at] = leaves[at] or 1
        saved[at] = saved[at] * (n[at] - 1)
        parent = parents[at]
        if parent >= 0:
            n[parent] += n[at]
            least[parent] = least[at] if least[parent] is None else min(least[parent], least[at])
            children[parent] += 1
            leaves[parent] += leaves[at]
    for at in range(len(ids) - 1, 0, -1):
        saved[parents[at]] += saved[at]
    nothing = pa.nulls(len(ids), pa.binary())
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.binary()), pa.array([ids[p] if p >= 0 else None for p in parents], pa.binary()),
        pa.array(depths, pa.int64()), pa.array(least, pa.int64()),
        pa.array([least[p] if p >= 0 else None for p in parents], pa.int64()), pa.array(n, pa.int64()),
        pa.array(children, pa.int64()), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64()),
        pa.array(digests, pa.string()), pa.array([p < 0 or border[p] for p in parents]), nothing, nothing], schema=_PART)


def _corrections(last: bytes, first: bytes) -> pa.RecordBatch:
    """What two neighbouring blocks, ending with ``last`` and beginning with ``first``, both counted."""
    depth = _shared_depth(last, first)
    ids = [b""]
    for at in range(1, depth + 1):
        ids.append(_node_id(ids[-1], first, at))
    twice = [0] * (depth + 2)
    for at in range(depth, 0, -1):
        twice[at] = twice[at + 1] + _characters(first, at)
    twice[0] = twice[1]
    # The last conversation is no leaf after all if the next block goes on from it.
    no_leaf = -1 if len(last) == depth * WIDTH else 0
    return pa.RecordBatch.from_pylist([
        {"node": ids[at], "parent": ids[at - 1] if at else None, "depth": at, "n_convs": 0,
         "n_children": -1 if at < depth else 0, "n_leaves": no_leaf, "saved_tokens": twice[at], "border": True}
        for at in range(depth + 1)], schema=_PART)


def _parts(batches: Iterator[pa.RecordBatch], block_keys: int) -> Iterator[pa.RecordBatch]:
    """Figures of the nodes of a task's keys, which come in order, equal ones in order of their ids."""
    ends: dict[bytes, tuple[int, int, str]] = {}
    first = key = digest = None
    count = least = size = 0
    for batch in batches:
        for found, _, ids, n, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if found == key:
                digest.update(b"," + ids.encode())
                count, least = count + n, min(least, conv_id)
                continue
            if key is None:
                first = found
            else:
                ends[key] = count, least, digest.hexdigest()
                if len(ends) == block_keys or size >= BLOCK_BYTES:
                    yield _block_parts(ends)
                    yield _corrections(key, found)
                    ends, size = {}, 0
            key, digest, count, least = found, hashlib.sha256(ids.encode()), n, conv_id
            size += len(found)
    if key is not None:
        ends[key] = count, least, digest.hexdigest()
        yield _block_parts(ends)
        yield pa.RecordBatch.from_pylist([{"first_key": first, "last_key": key}], schema=_PART)


def _border_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for last, first in zip(*(column.to_pylist() for column in batch.columns)):
            yield _corrections(last, first)


def prefix_tree(conversations: DataFrame, block_keys: int = 20_000) -> DataFrame:
    """Every distinct sequence of first turns of the ``conversations``, as the node of a tree.

    ``conversations`` has a bigint ``conv_id`` and ``turns``, an array of ``role,
    text``; :func:`gather_turns` makes it. A node's members are the conversations that
    begin with its turns; the root has none, and all are its members. Returns per node

    - ``conv_id``, its smallest member, ``depth``, its number of turns, and
      ``parent_conv_id``, the smallest member of the node above (root: null);
    - ``n_convs``, its members, ``n_children``, and ``n_leaves``, the childless nodes
      from it downwards, itself included;
    - ``saved_tokens``: over the same nodes, the characters of their last texts that
      repeat because several conversations share them;
    - ``ends_sha256``: digest of the ids, ascending and joined by commas, of the members
      that have no further turn.

    A null role or text counts as empty, null ``turns`` as no turn. Repeated rows are
    conversations of their own. Rows without a ``conv_id`` are left out, an empty table
    gives no nodes, and other columns are ignored. A task holds at most ``block_keys``
    different conversations at a time; the number changes no result.
    """
    ranges = (conversations.where("conv_id is not null")
              .select("conv_id", _key(F.col("turns")).alias("key"), F.shiftright("conv_id", _ID_BITS).alias("range"))
              .groupBy("key", "range").agg(
                  F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
                  F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")))
    parts = stored(ranges.repartitionByRange("key").sortWithinPartitions("key", "range")
                   .mapInArrow(partial(_parts, block_keys=block_keys), _PART_FIELDS), "tree-parts")

    # One row per task, which names the keys on its borders.
    neighbours = parts.where("first_key is not null").select(
        F.lag("last_key").over(Window.orderBy("first_key")).alias("last_key"), "first_key").where("last_key is not null")
    shared = stored(
        parts.where("border").union(neighbours.mapInArrow(_border_corrections, _PART_FIELDS))
        .groupBy("node").agg(
            F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            F.min("ends_sha256").alias("ends_sha256")), "tree-borders")
    above = shared.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")]
    return parts.where("not border").select(*columns).union(shared.join(above, "parent", "left").select(*columns))
