"""The trie of conversation prefixes: what could be computed once for many conversations.

Conversations that open with the same turns share a node for each of these turns. The trie
of a large corpus doesn't fit one machine, so it is built in shards:

1. each turn becomes a code of fixed width, a digest of its role and text and its number of
   words, and a conversation the *path* of its codes. Equal paths are combined at once, so a
   conversation that a third of the corpus repeats is one row from then on;
2. paths are sorted over the cluster, and each shard encodes the trie of its range as
   balanced parentheses. ``close`` finds where a node's subtree ends, from the smallest
   excess in blocks of growing size; counting ``()`` pairs gives its leaves, and differences
   of running sums all else;
3. only nodes on the first and the last path of a shard, its *spines*, can go on in other
   shards. They are cut out with what hangs off them, and merged the same way, level by
   level, until one shard is left.
"""

from __future__ import annotations

import math
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.hashing import flat
from bizlens.sources.store import new_version_name, shared_dir

WIDTH = 32  # characters of a turn's code: 24 of its digest and 8 for its words, in hexadecimal
SHARD_BYTES = 16 << 20
NONE = np.iinfo(np.int64).max

#: What a path brings to the nodes at its end: the smallest conversation, the smallest that
#: ends there, and numbers of conversations, children, leaves and saved words.
PARTS = ["conv_id", "ends_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"]
#: Finished nodes have a depth. The other rows are spines: a path and what it brings to the
#: nodes on it. Keys tell nodes on a spine apart until their smallest conversation is known.
SHARD = pa.schema([("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("parent_key", pa.binary()), ("key", pa.binary()),
                   ("path", pa.string())] + [(c, pa.int64()) for c in PARTS]
                  + [(f"{c}_parts", pa.list_(pa.int64())) for c in PARTS])
SHARD_DDL = ", ".join(f"{f.name} " + {"int64": "long", "binary": "binary", "string": "string"}.get(str(f.type), "array<long>")
                      for f in SHARD)


def paths(turns: DataFrame) -> DataFrame:
    """conv_id and path of each conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; turns without a conv_id are
    ignored. They are ordered by turn (null first), then by role and the text's beginning. A
    null role or text is the same as an empty one. Repeated rows are turns of their own.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.left(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")), F.lit(24))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    coded = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(
            "turn", role.alias("role"), F.left(text, F.lit(64)).alias("begin"),
            F.concat(digest, F.lpad(F.hex(words), 8, "0")).alias("code")).alias("turn"))
    return coded.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list("turn"))["code"], "").alias("path"))


class SmallestInBlocks:
    """The smallest values in blocks of 1, 2, 4, ... positions, for searches that skip blocks."""

    def __init__(self, values: np.ndarray):
        self.size = 1 << max(len(values) - 1, 0).bit_length()
        self.tree = np.full(2 * self.size, np.iinfo(values.dtype).max, values.dtype)
        self.tree[self.size:self.size + len(values)] = values
        step = self.size
        while step > 1:
            self.tree[step // 2:step] = np.minimum(self.tree[step:2 * step:2], self.tree[step + 1:2 * step:2])
            step //= 2

    def first_at_most(self, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The first position from each start on whose value is at most its bound (there
        must be one): past blocks of growing size, then into the one that has it."""
        at = starts + self.size
        at //= at & -at  # the largest block that begins here
        while (past := self.tree[at] > bounds).any():
            following = at[past] + 1
            at[past] = following // (following & -following)
        while (inner := at < self.size).any():
            left = 2 * at[inner]
            at[inner] = left + (self.tree[left] > bounds[inner])
        return at - self.size

    def smallest(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The smallest value from each start up to its end."""
        low, high = starts + self.size, ends + self.size
        found = np.full(len(starts), np.iinfo(self.tree.dtype).max, self.tree.dtype)
        while (inside := low < high).any():
            take = inside & (low & 1 == 1)
            found[take] = np.minimum(found[take], self.tree[low[take]])
            low = low + take
            take = inside & (high & 1 == 1)
            high = high - take
            found[take] = np.minimum(found[take], self.tree[high[take]])
            low, high = low >> 1, high >> 1
        return found


class Trie:
    """The trie of sorted paths, its nodes in preorder: the first is the root.

    ``parts`` has, for each path, what it brings to the last nodes on it (one or more).
    """

    def __init__(self, texts: pa.Array, parts: dict[str, pa.Array]):
        data, offsets = flat(texts)
        codes, offsets = data.reshape(-1, WIDTH), offsets // WIDTH
        depths = np.diff(offsets)
        shared = self._shared(codes.view(np.uint64), offsets[:-1], depths)
        new = depths - shared
        self.count = int(new.sum())
        nodes, row = np.arange(self.count), np.repeat(np.arange(len(depths)), new)
        self.last_of = np.cumsum(new) - 1  # the node at the end of each path
        self.depth = nodes - (self.last_of - depths)[row]
        self.code = codes[np.minimum(offsets[row] + self.depth - 1, len(codes) - 1)] if len(codes) else np.zeros((1, WIDTH), np.uint8)
        digits = self.code[:, -8:].astype(np.int64)
        self.words = (digits - 48 - 7 * (digits > 57)) @ 16 ** np.arange(7, -1, -1)
        self.words[0] = 0
        self.by_depth = np.sort(self.depth * self.count + nodes)
        self.parent = np.append(-1, self.above(self.depth[1:] - 1, nodes[1:]))

        # balanced parentheses: a node opens after all nodes before it, and after those of them that have closed
        opens = 2 * nodes - self.depth
        step = np.full(2 * self.count, -1, np.int32)
        step[opens] = 1
        closes = SmallestInBlocks(np.cumsum(step, dtype=np.int32)).first_at_most(opens + 1, self.depth)
        self.end = nodes + (closes - opens + 1) // 2  # the node after the subtree
        self.childless = step[opens + 1] == -1

        sizes = np.asarray(pc.list_value_length(parts["n_convs"]))
        path = np.repeat(np.arange(len(sizes)), sizes)
        back = np.repeat(np.cumsum(sizes), sizes) - 1 - np.arange(len(path))
        target = self.above(depths[path] - back, self.last_of[path])
        self.own = {}
        for name, column in parts.items():
            smallest = name.endswith("conv_id")
            self.own[name] = np.full(self.count, NONE if smallest else 0)
            (np.minimum if smallest else np.add).at(self.own[name], target, np.asarray(column.flatten()))

    @staticmethod
    def _shared(codes: np.ndarray, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """How many turns each path shares with the one before it; -1 for the first, which
        also brings the root."""
        most = np.minimum(depths[1:], depths[:-1])
        begin = np.cumsum(most) - most
        turn = np.arange(most.sum()) - np.repeat(begin, most)
        differ = (codes[np.repeat(starts[1:], most) + turn] != codes[np.repeat(starts[:-1], most) + turn]).any(axis=1)
        stops = np.append(np.flatnonzero(differ), len(turn))
        return np.append(-1, np.minimum(stops[np.searchsorted(stops, begin)] - begin, most))

    def above(self, depth: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The ancestor at ``depth`` of each node (or itself): the last node there by then."""
        return self.by_depth[np.searchsorted(self.by_depth, depth * self.count + nodes, side="right") - 1] % self.count

    def within(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree."""
        sums = np.append(0, np.cumsum(values))
        return sums[self.end] - sums[:-1]

    def spines(self) -> list[np.ndarray]:
        """The nodes on the first path, and those on the last that aren't on the first."""
        first, last = np.arange(self.last_of[0] + 1), np.flatnonzero(self.end == self.count)
        return [s for s in (first, last[last > self.last_of[0]]) if len(s)]

    def keys(self, nodes: np.ndarray) -> list[bytes]:
        """Digests of the paths of some nodes, in preorder and with all their ancestors."""
        line, found = [], []
        for depth, code in zip(self.depth[nodes].tolist(), self.code[nodes]):
            state = line[depth - 1].copy() if depth else blake2b(digest_size=16)
            if depth:
                state.update(code.tobytes())
            line[depth:] = [state]
            found.append(state.digest())
        return found


def _rows(count: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.record_batch([columns.get(f.name, pa.nulls(count, f.type)) for f in SHARD], schema=SHARD)


def _encode(level: int, last: bool):
    """Build a shard's trie: returns its finished nodes and, unless it is the last, its spines."""
    def run(batches):
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        texts = rows.column("path").chunk(0)
        trie = Trie(texts, {c: rows.column(f"{c}_parts").chunk(0) for c in PARTS})
        spines = [] if last else trie.spines()
        unfinished = np.zeros(trie.count, bool)
        for spine in spines:
            unfinished[spine] = True

        own = trie.own
        leaf = trie.childless & (own["n_children"] == 0) & ~unfinished
        total = {"conv_id": SmallestInBlocks(own["conv_id"]).smallest(np.arange(trie.count), trie.end),
                 "ends_conv_id": own["ends_conv_id"], "n_convs": trie.within(own["n_convs"]),
                 "n_children": own["n_children"] + np.bincount(trie.parent[1:], minlength=trie.count),
                 "n_leaves": trie.within(own["n_leaves"] + leaf)}
        saved = np.where(unfinished, 0, (total["n_convs"] - 1) * trie.words)
        total["saved_words"] = trie.within(own["saved_words"] + saved)

        # only nodes that were on a spine, or still are, need a key
        keyed = np.arange(trie.count) if level else np.flatnonzero(unfinished)
        keys = np.full(trie.count, None)
        keys[keyed] = trie.keys(keyed)
        done = np.flatnonzero(~unfinished)
        for a in range(0, len(done), 1 << 16):
            some = done[a:a + (1 << 16)]
            parent = trie.parent[some]
            waits = (parent >= 0) & unfinished[parent]
            yield _rows(len(some), {
                "depth": pa.array(trie.depth[some]),
                "parent_conv_id": pa.array(total["conv_id"][parent], mask=waits | (parent < 0)),
                "parent_key": pa.array(np.where(waits, keys[parent], None), pa.binary()),
                "key": pa.array(keys[some], pa.binary()),
                **{c: pa.array(total[c][some], mask=total[c][some] == NONE) for c in PARTS}})

        for c in PARTS[2:]:  # a spine takes along what hangs off its nodes, but not the next node on a spine
            taken = total[c].copy()
            for spine in spines:
                inner = spine[spine > 0]
                np.subtract.at(taken, trie.parent[inner], 1 if c == "n_children" else total[c][inner])
            total[c] = taken
        for spine, text in zip(spines, (texts[0], texts[-1])):
            yield _rows(1, {"path": pa.array([text.as_py()])} | {
                f"{c}_parts": pa.array([total[c][spine]], pa.list_(pa.int64())) for c in PARTS})
    return run


def prefix_nodes(conversations: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every distinct prefix of the conversations, from the empty one at the root.

    ``conversations`` has ``conv_id`` and ``path`` as ``paths`` returns them; a path may be
    empty. Returns one row for each node: conv_id (the smallest that begins so), depth,
    parent_conv_id (the parent's conv_id; null at the root), n_convs, n_children, n_leaves
    (nodes without children in its subtree, itself included), saved_words (over its subtree,
    the words of each node's last turn for all conversations but one) and ends_conv_id (the
    smallest conversation that ends there, null if none). conv_id and depth identify a node.
    No conversations have no nodes.
    """
    spark = conversations.sparkSession
    folder, one = f"{shared_dir(spark)}/conversation_tries/{new_version_name()}", F.array(F.lit(0).cast("long"))
    whole = conversations.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    level = whole.select("path", *[(F.array(c) if c else one).alias(f"{name}_parts") for name, c in zip(
        PARTS, ("conv_id", "conv_id", "n_convs", None, None, None))]).checkpoint()
    levels, shards = [], int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        needed = math.ceil((level.agg(F.sum(F.length("path"))).first()[0] or 0) / shard_bytes)
        shards = max(1, min(needed, shards // 2)) if levels else max(shards, needed)
        spread = level.repartitionByRange(shards, "path") if shards > 1 else level.repartition(1)
        spread.sortWithinPartitions("path").mapInArrow(_encode(len(levels), shards == 1), SHARD_DDL) \
            .write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))
        if shards == 1:
            break
        level = levels[-1].where("path is not null").select("path", *[f"{c}_parts" for c in PARTS])

    nodes = reduce(DataFrame.union, levels).where("depth is not null").drop("path", *[f"{c}_parts" for c in PARTS])
    columns = ["conv_id", "depth", "parent_conv_id", *PARTS[2:], "ends_conv_id"]
    merged = reduce(DataFrame.union, levels[1:] or levels).where("key is not null").select(
        F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    waiting = nodes.where("parent_key is not null").drop("parent_conv_id") \
        .join(merged, "parent_key").withColumnRenamed("found", "parent_conv_id")
    return nodes.where("parent_key is null").select(columns).union(waiting.select(columns))
