"""The tree of all conversation beginnings: which conversations share their first turns, and what sharing saves.

A conversation is a path of turn digests.  Equal conversations are merged, then
all paths are sorted and cut into shards, so that a beginning shared by a third of
all conversations is spread over many of them.  Each shard packs its paths into a
double-array trie: turns get dense ids, and the child of node ``s`` by turn ``c``
stands at ``BASE[s] + c``, where ``CHECK`` names its parent.

Sorted paths meet in neighbouring shards only along the first and the last path of
each.  Nodes there are counted in parts that add up: how deep neighbours agree is known before,
so that only the first shard of a node counts it as a child or subtracts its one kept copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from barflow.llm.components import stored
from barflow.session import shared_dir

DIGEST_BYTES = 16
#: Ids of conversations that end at one node are listed in blocks of so many.
ID_BLOCK = 1 << 16
TURNS_PER_SHARD, TURNS_PER_SMALL_SHARD = 1_000_000, 10_000
NODES = ("shard long, owner long, depth long, shared boolean, parent_owner long, parent_conv_id long, conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def turn_paths(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, its ``path`` (16 bytes for each turn) and ``chars`` (code points of each text).

    Turns stand in the order of ``turn``, null first; equal ones by role, then in an order that their content fixes.  Null
    roles and texts count as empty, repeated rows as further turns.  Rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn"), role.alias("role"), digest.alias("digest"), F.length(text).alias("chars"))
    listed = conversations.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.chars").alias("chars"))


@F.arrow_udf(LongType())
def common_turns(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many turns two paths begin with alike; -1 if one is null."""
    def count(a: bytes | None, b: bytes | None) -> int:
        if a is None or b is None:
            return -1
        size = min(len(a), len(b)) // DIGEST_BYTES * DIGEST_BYTES
        differ = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
        return int(differ[0] if len(differ) else size) // DIGEST_BYTES
    return pa.array([count(a, b) for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.int64())


@dataclass(frozen=True)
class Borders:
    """For each shard in order: its number, the turns its first path shares with the shard before, and its first with its last path."""

    shards: np.ndarray
    before: np.ndarray
    within: np.ndarray

    def of(self, shard: int) -> tuple[np.ndarray, int]:
        """The shard in which each node of the first path that began earlier did so, and how deep the last path goes on."""
        at = int(np.searchsorted(self.shards, shard))
        through = np.minimum.accumulate(np.minimum(self.before, self.within)[:at][::-1])
        owners = at - 1 - np.searchsorted(-through, -np.arange(self.before[at] + 1), "right")
        return self.shards[owners], int(self.before[at + 1]) if at + 1 < len(self.shards) else -1


class DoubleArray:
    """A trie in two arrays, filled level by level."""

    def __init__(self, codes: int):
        self.codes = codes
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0], self.top = 0, 1

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.pad(self.base, (0, more)), np.pad(self.check, (0, more), constant_values=-1)

    def _place(self, parent: int, turns: np.ndarray, free: np.ndarray) -> None:
        """Puts the children of ``parent`` into the first gaps that take all of them, or behind the end."""
        self._reach(self.top + int(turns[-1] - turns[0]) + 1)
        base = self.top - turns[0]
        for at in range(0, len(free), 4096):
            tried = free[at : at + 4096] - turns[0]
            fits = np.flatnonzero((self.check[np.minimum(tried[:, None] + turns[:8], self.top)] < 0).all(axis=1))
            good = next((tried[i] for i in fits if tried[i] + turns[-1] < self.top and (self.check[tried[i] + turns] < 0).all()), None)
            if good is not None:
                base = good
                break
        self.base[parent] = base
        self.check[base + turns] = parent
        self.top = max(self.top, int(base + turns[-1]) + 1)

    def add_level(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The nodes reached from ``parents`` by ``turns``; new ones are made."""
        pairs, inverse = np.unique(parents * self.codes + turns, return_inverse=True)
        parents, turns = np.divmod(pairs, self.codes)
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff(np.append(first, len(parents)))
        free = np.flatnonzero(self.check[: self.top] < 0)
        several = np.flatnonzero(sizes > 1)
        for i in several[np.argsort(-sizes[several], kind="stable")]:
            self._place(int(parents[first[i]]), turns[first[i] : first[i] + sizes[i]], free)
        single = first[sizes == 1]
        self._reach(self.top + len(single))
        slots = np.flatnonzero(self.check[: self.top + len(single)] < 0)[: len(single)]
        self.base[parents[single]], self.check[slots] = slots - turns[single], parents[single]
        self.top = max(self.top, int(slots[-1]) + 1 if len(slots) else 0)
        return (self.base[parents] + turns)[inverse]


def _dense_ids(digests: np.ndarray, level_order: np.ndarray) -> tuple[np.ndarray, int]:
    """Ids from 0 for equal digests, numbered in ``level_order``, so that most children of a node have neighbouring ids."""
    _, first, inverse = np.unique(digests[level_order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    ids = np.empty(len(digests), np.int64)
    ids[level_order] = rank[inverse]
    return ids, len(first)


def _shard_nodes(shard: int, paths: list[bytes], chars: list[np.ndarray], counts: np.ndarray, smallest: np.ndarray,
                 ends: list[str], borders: Borders) -> pa.RecordBatch:
    """The nodes of one shard's sorted, different paths, with what it knows of each."""
    lengths = np.array([len(p) // DIGEST_BYTES for p in paths])
    begins = np.cumsum(lengths) - lengths
    depth = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    turns, codes = _dense_ids(np.frombuffer(b"".join(paths), f"S{DIGEST_BYTES}"), np.argsort(depth, kind="stable"))
    turn_chars = np.concatenate(chars).astype(np.int64)
    trie = DoubleArray(max(codes, 1))
    at = np.zeros(len(paths), np.int64)
    levels, reached, sizes, first_path, last_path = [np.zeros(1, np.int64)], [at.copy()], [np.zeros(1, np.int64)], [0], [0]
    active = np.flatnonzero(lengths > 0)
    while len(active):
        places = begins[active] + len(levels) - 1
        at[active] = trie.add_level(at[active], turns[places])
        nodes, some = np.unique(at[active], return_index=True)
        levels.append(nodes)
        sizes.append(turn_chars[places[some]])
        reached.append(at[active])
        if active[0] == 0:
            first_path.append(int(at[0]))
        if active[-1] == len(paths) - 1:
            last_path.append(int(at[-1]))
        active = active[lengths[active] > len(levels) - 1]

    members, least = np.zeros(trie.top, np.int64), np.full(trie.top, np.iinfo(np.int64).max)
    text, children, leaves = (np.zeros(trie.top, np.int64) for _ in range(3))
    for level, here in enumerate(reached):
        on = np.flatnonzero(lengths >= level)
        np.add.at(members, here, counts[on])
        np.minimum.at(least, here, smallest[on])
        text[levels[level]] = sizes[level]
    owners, goes_on = borders.of(shard)
    owner = np.full(trie.top, shard)
    owner[first_path[: len(owners)]] = owners
    begun, continued = np.ones(trie.top, bool), np.zeros(trie.top, bool)
    begun[first_path[: len(owners)]] = False
    continued[last_path[: goes_on + 1]] = True
    shared = continued | ~begun

    saved = (members - begun) * text
    has_child = np.zeros(trie.top, bool)
    for nodes in levels[1:]:
        np.add.at(children, trie.check[nodes], begun[nodes])
        has_child[trie.check[nodes]] = True
    leaves[~has_child & ~continued] = 1
    for nodes in levels[:0:-1]:
        np.add.at(leaves, trie.check[nodes], leaves[nodes])
        np.add.at(saved, trie.check[nodes], saved[nodes])

    nodes = np.concatenate(levels)
    depths = np.repeat(np.arange(len(levels)), [len(n) for n in levels])
    parents = trie.check[nodes]
    ended = np.full(trie.top, None, object)
    ended[at] = ends
    open_parent = shared[parents] & (depths > 0)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(nodes), shard)), pa.array(owner[nodes]), pa.array(depths), pa.array(shared[nodes]),
        pa.array(owner[parents], mask=~open_parent), pa.array(least[parents], mask=open_parent | (depths == 0)), pa.array(least[nodes]),
        pa.array(members[nodes]), pa.array(children[nodes]), pa.array(leaves[nodes]), pa.array(saved[nodes]),
        pa.array(ended[nodes], pa.string())], names=[c.split()[0] for c in NODES.split(", ")])


def _build(borders: Borders):
    """Turns a shard's sorted rows into nodes; ids of conversations with one path are hashed as they come."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, paths, chars, counts, smallest, ends, ids = None, [], [], [], [], [], None
        for batch in batches:
            for row in zip(*[batch.column(i) for i in range(6)], strict=True):
                number, path, turn_chars, count, least, listed = row
                shard, path, listed = number.as_py(), path.as_py(), listed.as_py().encode()
                if paths and paths[-1] == path:
                    counts[-1] += count.as_py()
                    smallest[-1] = min(smallest[-1], least.as_py())
                    ids.update(b"," + listed)
                    continue
                if ids:
                    ends.append(ids.hexdigest())
                ids = hashlib.sha256(listed)
                paths.append(path)
                chars.append(turn_chars.values.to_numpy(zero_copy_only=False))
                counts.append(count.as_py())
                smallest.append(least.as_py())
        if paths:
            ends.append(ids.hexdigest())
            yield _shard_nodes(shard, paths, chars, np.array(counts), np.array(smallest), ends, borders)
    return build


def _shards(paths: DataFrame) -> DataFrame:
    """Different paths with their number of conversations and listed ids, sorted and cut into shards."""
    spark = paths.sparkSession
    same = paths.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.any_value("chars").alias("chars"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    turns = paths.agg(F.sum(F.size("chars"))).first()[0] or 0
    shards = 1 + max(turns // TURNS_PER_SHARD, min(spark.sparkContext.defaultParallelism, turns // TURNS_PER_SMALL_SHARD))
    shared_dir(spark)
    cut = same.repartitionByRange(shards, "path").sortWithinPartitions("path", "block")
    return cut.select(F.spark_partition_id().cast("long").alias("shard"), "path", "chars", "n", "least", "ids").checkpoint()


def _borders(shards: DataFrame) -> Borders:
    """How shards meet: three numbers for each of them."""
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    previous = F.lag("last").over(Window.orderBy("shard"))
    rows = ends.withColumn("previous", previous).select(
        "shard", common_turns("previous", "first").alias("before"), common_turns("first", "last").alias("within")).collect()
    return Borders(*np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 3).T)


def prefix_tree(paths: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations in ``paths`` (as ``turn_paths`` makes them, each id once).

    A node's members are the conversations that begin with it, those without turns only with the root.  Returns for each node
    ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in its subtree, itself included), ``saved_tokens`` (code points of last turns that members beyond the first
    repeat, over its subtree) and ``ends_sha256`` (over the ascending, comma-joined ids of the conversations that end there).
    No conversations give no nodes.
    """
    shards = _shards(paths)
    nodes = stored(shards.mapInArrow(_build(_borders(shards)), NODES), "prefix-nodes")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    parts = nodes.where("shared")
    merged = parts.groupBy("owner", "depth").agg(
        F.min("parent_owner").alias("parent_owner"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums],
        F.max("ends_sha256").alias("ends_sha256"))
    merged = stored(merged, "shared-nodes")
    names = merged.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_parent"))

    def finished(rows: DataFrame, parent: Column) -> DataFrame:
        ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
        return rows.select("conv_id", "depth", parent.alias("parent_conv_id"), *sums, ends.alias("ends_sha256"))

    upper = finished(merged.join(names, ["parent_owner", "depth"], "left"), F.col("_parent"))
    seen_in = parts.select("shard", F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"))
    local_names = seen_in.join(names, ["parent_owner", "depth"])
    own = nodes.where("not shared").join(local_names, ["shard", "parent_owner", "depth"], "left")
    return upper.unionByName(finished(own, F.coalesce("parent_conv_id", "_parent")))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """``prefix_tree`` of stored turns: ``conv_id, turn, role, text``."""
    return prefix_tree(turn_paths(conversations))
