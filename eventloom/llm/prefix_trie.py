"""The trie of shared conversation beginnings, for training on every shared turn only once.

A conversation is a sequence of turns, a node a sequence that at least one conversation begins with.

1. Turns become digests of fixed width, so a conversation is one short binary path. Conversations with
   equal turns are collapsed by aggregation.
2. The paths are partitioned by range, in their order. However many conversations share a first turn,
   they spread over as many tasks as they need.
3. Each task inserts its paths in batches into a z-fast trie. A compacted node is filed under its
   handle, the prefix of its path whose length is the number with most trailing zero bits on its edge.
   A binary search over such lengths finds the place of a path in as many lookups as its length has bits.
4. The edges are expanded into one node for each turn. Neighbouring tasks share only the beginnings
   that the last path of one has in common with the first path of the next. Counts there are written
   so that they add up, by one small aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import materialize

WIDTH = 16  # bytes of a turn's digest
TURNS = 200_000  # turns of different conversations that one task holds
IDS = 1024  # ids joined into one text before they are hashed


def turn_sequences(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``id`` and ``turns``, an array of ``(digest, chars)``, for each conversation.

    Turns are sorted by ``order``, null first, then by role and text. Null roles and texts count as
    empty. Rows without a key are left out; repeated rows are turns of their own. ``chars`` counts the
    code points of the text. The digests of one conversation, 16 bytes a turn, must fit into a task.
    """
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(order).alias("turn"), role.alias("role"), text.alias("text"))
    whole = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    digest = F.substring(F.sha2(whole, 256), 1, 2 * WIDTH)
    rows = rows.select("id", F.struct(place.alias("place"), digest.alias("digest"), F.length("text").alias("chars")).alias("turn"))
    found = rows.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return found.select("id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars"))).alias("turns"))


def _agreed(a: bytes, b: bytes, low: int, high: int) -> int:
    """The largest depth up to ``high`` at which two paths agree that agree at ``low``."""
    while low < high:
        middle = (low + high + 1) // 2
        if a[WIDTH * low : WIDTH * middle] == b[WIDTH * low : WIDTH * middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` with most trailing zero bits."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie of paths. Node 0 is the root; each other one has the depths after ``top`` up to ``depth``."""

    def __init__(self) -> None:
        self.top, self.depth, self.parent = [-1], [0], [-1]
        self.path, self.chars = [b""], [()]  # of any conversation that passes the node
        self.count, self.first, self.ends = [0], [None], [None]
        self.handles: dict[bytes, int] = {}
        self.names: dict[bytes, int] = {}  # by the first depth after ``top``

    def _file(self, node: int) -> None:
        path, top = self.path[node], self.top[node]
        self.handles[path[: WIDTH * _fattest(top, self.depth[node])]] = node
        self.names[path[: WIDTH * (top + 1)]] = node

    def _add(self, top: int, depth: int, parent: int, path: bytes, chars: np.ndarray) -> int:
        for column, value in zip(
            (self.top, self.depth, self.parent, self.path, self.chars, self.count, self.first, self.ends), (top, depth, parent, path, chars, 0, None, None)
        ):
            column.append(value)
        self._file(len(self.top) - 1)
        return len(self.top) - 1

    def exit_node(self, path: bytes) -> int:
        """The node on whose edge, or at whose end, ``path`` leaves the trie."""
        node, low, high = 0, 0, len(path) // WIDTH
        while low < high:
            middle = _fattest(low, high)
            found = self.handles.get(path[: WIDTH * middle])
            if found is None:
                high = middle - 1
            else:
                node, low = found, self.depth[found]
        end = WIDTH * self.depth[node]
        if len(path) > end and path[:end] == self.path[node][:end]:
            return self.names.get(path[: end + WIDTH], node)
        return node

    def insert(self, path: bytes, chars: np.ndarray) -> int:
        """The node that ends where ``path`` does; edges are split as needed."""
        node, length = self.exit_node(path), len(path) // WIDTH
        agreed = _agreed(path, self.path[node], max(0, self.top[node]), min(length, self.depth[node]))
        if agreed < self.depth[node]:
            top, whole = self.top[node], self.path[node]
            del self.handles[whole[: WIDTH * _fattest(top, self.depth[node])]]
            upper = self._add(top, agreed, self.parent[node], whole, self.chars[node])
            self.top[node], self.parent[node] = agreed, upper
            self._file(node)
            node = upper
        return self._add(agreed, length, node, path, chars) if length > agreed else node


COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long"


def _nodes(trie: ZFastTrie, before: tuple[bytes, int], after: tuple[bytes, int]) -> Iterator[tuple]:
    """A row for each depth of each edge.

    ``before`` is the first path of this task and the depth down to which the last path of the task
    before agrees with it; ``after`` the last path and the depth shared with the next task. Nodes shared
    with other tasks are named by their path, and so are parents; the root always is. The first task that has a node counts
    it as a child, as a leaf and as text to train on.
    """
    n, deepest = len(trie.top), sorted(range(len(trie.top)), key=lambda i: -trie.depth[i])
    count, first, inner = trie.count[:], trie.first[:], [False] * n
    children, leaves, saved, old, shared = ([0] * n for _ in range(5))
    for node in deepest:
        path, depth, up = trie.path[node], trie.depth[node], trie.parent[node]
        old[node] = _agreed(path, before[0], 0, min(depth, before[1]))
        late = min(after[1], _agreed(path, after[0], 0, min(depth, after[1])))
        shared[node] = max(old[node], late)
        if not inner[node]:  # the next task may go on where the last path ends
            leaves[node] = int(not late == depth == len(after[0]) // WIDTH)
        if up >= 0:
            inner[up], begin = True, trie.top[node]
            chars = trie.chars[node][begin:depth]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            count[up] += count[node]
            leaves[up] += leaves[node]
            children[up] += begin + 1 > old[node]
            saved[up] += saved[node] + count[node] * int(chars.sum()) - int(chars[max(0, old[node] - begin) :].sum())
    for node in deepest:
        path, top, up = trie.path[node], trie.top[node], trie.parent[node]
        below, total = children[node], saved[node]
        for d in range(trie.depth[node], top, -1):
            if d:
                total += (count[node] - (d > old[node])) * int(trie.chars[node][d - 1])
            yield (
                path[: WIDTH * d] if d <= shared[node] or not d else None,
                path[: WIDTH * (d - 1)] if d and d <= shared[node] + 1 else None,
                first[node], d, first[node] if d > top + 1 or not d else first[up],
                count[node], below, leaves[node], total, trie.ends[node] if d == trie.depth[node] else None,
            )
            below = int(d > old[node])


def prefix_trie(sequences: DataFrame, turns: int = TURNS) -> DataFrame:
    """Every node of the trie of ``sequences``, which have the columns of ``turn_sequences``.

    A node has the smallest id of a conversation that begins with it (``conv_id``), so its last turn is
    turn ``depth`` of that conversation. ``n_convs`` conversations begin with it, and ``parent_conv_id``
    is its parent's id. ``n_children`` and ``n_leaves`` count children and childless nodes below or at
    it. ``saved_tokens`` are the code points that needn't be trained on again in its subtree, and
    ``ends_sha256`` is the SHA-256 of the ids of conversations that end at it, sorted and joined by
    commas. The root has depth 0 and no parent; conversations without turns end there. Ids must be
    whole numbers, each occurring once. Without conversations there are no nodes.
    """
    spark, kind = sequences.sparkSession, dict(sequences.dtypes)["id"]
    rows = materialize(sequences.select("id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.chars").alias("chars")))
    # Ids of a path are joined in pieces of bounded size, so that no row grows with the number of copies.
    pieces = rows.groupBy("path", F.floor(F.col("id") / IDS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",").alias("ids"), F.min("id").alias("first"), F.count("*").alias("n"), F.first("chars").alias("chars")
    )
    total = rows.agg(F.sum(F.size("chars") + 1)).first()[0]
    parts = max(spark.sparkContext.defaultParallelism, -(-(total or 0) // turns))
    pieces = pieces.repartitionByRange(parts, "path").sortWithinPartitions("path", "piece").withColumn("part", F.spark_partition_id())
    pieces = materialize(pieces)
    # Two paths for each task tell what it shares with its neighbours.
    bounds = sorted(pieces.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).collect())
    bounds = [(part, bytes(low), bytes(high)) for part, low, high in bounds]
    agreed = [_agreed(a[2], b[1], 0, min(len(a[2]), len(b[1])) // WIDTH) for a, b in zip(bounds, bounds[1:])]
    shared = {part: ((low, b), (high, a)) for (part, low, high), b, a in zip(bounds, [0, *agreed], [*agreed, -1])}
    columns = f"node binary, parent binary, conv_id {kind}, depth long, parent_conv_id {kind}, {COUNTS}, ends_sha256 string"

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, node, last, digest, part = ZFastTrie(), 0, None, None, None
        for batch in batches:
            part = batch.part.iloc[0] if len(batch) else part
            for path, ids, first, n, chars in zip(batch.path, batch.ids, batch["first"], batch.n, batch.chars):
                if path != last:
                    if digest:
                        trie.ends[node] = digest.hexdigest()
                    node, last, digest = trie.insert(path, chars), path, hashlib.sha256()
                    trie.first[node] = first
                else:
                    digest.update(b",")
                digest.update(ids.encode())
                trie.count[node] += n
        if digest:
            trie.ends[node] = digest.hexdigest()
            found = _nodes(trie, *shared[part])
            while rows := list(islice(found, 20_000)):
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])

    found = materialize(pieces.select("path", "ids", "first", "n", "chars", "part").mapInPandas(build, columns))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    sums = [F.sum(c).alias(c) for c in names[3:7]]
    merged = found.where("node is not null").groupBy("node", "depth").agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    merged = materialize(merged)
    nodes = found.where("node is null and parent is not null").select("parent", *names).unionByName(
        merged.where("parent is not null").withColumn("parent_conv_id", F.lit(None).cast(kind)).select("parent", *names)
    )
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    nodes = nodes.join(parents, "parent").withColumn("parent_conv_id", F.col("above")).select(*names)
    alone = found.where("node is null and parent is null").select(*names)
    root = merged.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast(kind)).select(*names)
    out = alone.unionByName(nodes).unionByName(root)
    return out.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
