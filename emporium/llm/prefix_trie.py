"""The trie of all beginnings that conversations share, and what sharing them saves.

Conversations are sorted by their turns and cut into shards of neighbours.  In
each shard the trie is a sequence of parentheses: a node opens before its
subtree and closes behind it.  The closing parenthesis is found with the least
excess per block of positions, which delimits the subtree; all figures of a
subtree are then differences of running totals.

Only nodes on a shard's edge can continue in the next shard.  Such a node counts
as a node where it closes, and its figures are summed over its shards.  Turns
travel as hashes, so a row of this operator is a few numbers a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import work_dir
from emporium.sources.tables import materialize

SHARD_TURNS = 1 << 20
BLOCK = 64

_FIGURES = ["n_convs", "n_children", "n_leaves", "used_bytes", "stored_bytes"]
_PIECES = pa.schema([("node", pa.binary()), ("edge", pa.bool_()), ("up", pa.binary()), ("shard", pa.int32()),
                     *[(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", *_FIGURES)],
                     ("ends", pa.list_(pa.int64()))])


class Parentheses:
    """A balanced sequence of opening (True) and closing parentheses that finds partners by block minima."""

    def __init__(self, opening: np.ndarray):
        self.excess = np.cumsum(np.where(opening, 1, -1))
        blocks = -(-len(opening) // BLOCK)
        padded = np.full(blocks * BLOCK, np.iinfo(np.int64).max)
        padded[:len(opening)] = self.excess
        self.minima = [padded.reshape(blocks, BLOCK).min(axis=1)]
        while len(self.minima[-1]) > 1:  # each level holds the minima of pairs of the level below
            level = self.minima[-1]
            if len(level) % 2:
                level = np.append(level, np.iinfo(np.int64).max)
            self.minima.append(level.reshape(-1, 2).min(axis=1))
        self.padded = padded

    def _in_block(self, start: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first position from ``start`` to the end of its block with less excess than ``below``, else -1."""
        found = np.full(len(start), -1)
        at, seeking = start.copy(), np.arange(len(start))
        while len(seeking):
            hit = self.padded[at] < below[seeking]
            found[seeking[hit]] = at[hit]
            on = ~hit & ((at + 1) % BLOCK > 0)
            at, seeking = at[on] + 1, seeking[on]
        return found

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing partner of each opening position."""
        below = self.excess[opens]
        closes = self._in_block(opens, below)
        seeking = np.flatnonzero(closes < 0)
        block, target = opens[seeking] // BLOCK, below[seeking]
        level = np.zeros(len(seeking), np.int64)
        climbing = np.arange(len(seeking))
        depth = 0
        while len(climbing):  # up, until the neighbour on the right reaches below
            own = block[climbing]
            minima = self.minima[depth]
            right = np.minimum(own + 1, len(minima) - 1)
            hit = (own % 2 == 0) & (own + 1 < len(minima)) & (minima[right] < target[climbing])
            block[climbing[hit]] += 1
            level[climbing[hit]] = depth
            climbing = climbing[~hit]
            block[climbing] //= 2
            depth += 1
        for depth in range(len(self.minima) - 1, 0, -1):  # down, to the leftmost block that does
            at = np.flatnonzero(level == depth)
            left = 2 * block[at]
            block[at] = left + (self.minima[depth - 1][left] >= target[at])
            level[at] -= 1
        closes[seeking] = self._in_block(block * BLOCK, target)
        return closes


def _prefix_ids(path: np.ndarray) -> list[bytes]:
    """A digest for each beginning of a path, the root's first."""
    running = hashlib.blake2b(digest_size=16)
    out = [running.digest()]
    for turn in path.astype("<i8"):
        running.update(turn.tobytes())
        out.append(running.digest())
    return out


def _shared_lengths(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each sorted sequence, how many leading values it has in common with the one before it."""
    row = np.repeat(np.arange(len(size)), size)
    offset = np.arange(len(values)) - start[row]
    before = np.minimum(start[row - 1] + offset, len(values) - 1)
    same = (row > 0) & (offset < size[row - 1]) & (values[before] == values)
    return np.minimum.reduceat(np.where(same, size[row], offset), start)


def _shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes that a shard's conversations reach; the row without an id begins the next shard."""
    table = table.take(pa.array(np.argsort(table.column("place").to_numpy())))
    paths, sizes = table.column("path").combine_chunks(), table.column("sizes").combine_chunks()
    size = paths.value_lengths().to_numpy() + 1  # with the root in front
    start = np.cumsum(size) - size
    turn = np.ones(size.sum(), bool)
    turn[start] = False
    values, weight = np.zeros((2, len(turn)), np.int64)
    values[turn], weight[turn] = paths.flatten().to_numpy(), sizes.flatten().to_numpy()
    shared = _shared_lengths(values, start, size)
    convs = table.num_rows
    continued = 0
    if table.column("conv_id")[-1].as_py() is None:
        convs -= 1
        continued = int(shared[-1])
        values, weight, size, start, shared = values[:start[-1]], weight[:start[-1]], size[:-1], start[:-1], shared[:-1]
    ids = table.column("conv_id").combine_chunks().slice(0, convs).to_numpy(zero_copy_only=False)

    row = np.repeat(np.arange(convs), size)
    offset = np.arange(len(values)) - start[row]
    fresh = np.flatnonzero(offset >= shared[row])
    depth, weight, row = offset[fresh], weight[fresh], row[fresh]
    count = len(fresh)
    node = np.arange(count)
    closed_before = np.cumsum(np.append(0, size[:-1] - shared[1:]))
    opens = node + closed_before[row]
    opening = np.zeros(2 * count, bool)
    opening[opens] = True
    tree = Parentheses(opening)
    closes = tree.find_close(opens)
    end = (tree.excess[closes] + closes + 1) // 2  # opening parentheses up to there: the node behind the subtree

    order = np.lexsort((node, depth))
    by_depth = depth[order] * (count + 1) + node[order]
    parent = order[np.searchsorted(by_depth, (depth - 1) * (count + 1) + node) - 1]
    parent[0] = 0
    last_at = np.searchsorted(by_depth, np.arange(1, continued + 1) * (count + 1)) - 1
    going_on = order[last_at]
    closing = np.ones(count, bool)
    closing[going_on] = False

    def total(values: np.ndarray) -> np.ndarray:
        running = np.append(0, np.cumsum(values))
        return running[end] - running[node]

    ends_at = np.cumsum(np.bincount(row, minlength=convs)) - 1
    first_conv = np.searchsorted(ends_at, node)
    members = np.bincount(ends_at, minlength=count)
    n_convs = total(members)
    # Members stand next to each other; summed over nodes, these ranges are as long as all conversations together.
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max),
                                   np.stack((first_conv, first_conv + n_convs), 1).ravel())[::2]
    children = np.bincount(parent[closing & (node > 0)], minlength=count)
    leaf = ~opening[opens + 1] & closing

    names = np.stack((smallest, depth), 1).astype("<i8").tobytes()
    names = [names[i:i + 16] for i in range(0, len(names), 16)]
    edge = np.zeros(count, bool)
    edge[:size[0]] = edge[going_on] = True
    for path, on_path in ((values[1:size[0]], range(size[0])), (values[start[-1] + 1:start[-1] + continued], going_on)):
        for name, i in zip(_prefix_ids(path), on_path):
            names[i] = name
    ends = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(members)), pa.int32()), pa.array(ids))
    up = [names[p] if e and i else None for i, (p, e) in enumerate(zip(parent.tolist(), edge[parent].tolist()))]
    parent_id = pa.array(smallest[parent], pa.int64(), mask=node == 0)
    shard = table.column("shard")[0].as_py()
    return pa.Table.from_arrays(
        [pa.array(names, pa.binary()), pa.array(edge), pa.array(up, pa.binary()), pa.array([shard] * count, pa.int32()),
         pa.array(smallest), pa.array(depth), parent_id, pa.array(n_convs), pa.array(children), pa.array(total(leaf)),
         pa.array(total(n_convs * weight)), pa.array(total(weight * closing)), ends], schema=_PIECES)


def _sorted_shards(paths: DataFrame, folder: str) -> DataFrame:
    """Conversations dealt into shards of neighbours; each shard also gets the first row of the next one."""
    conf = paths.sparkSession.conf
    turns = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(int(conf.get("spark.sql.shuffle.partitions")), -(-turns // SHARD_TURNS))
    dealt = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    dealt = materialize(dealt.withColumns({"shard": F.spark_partition_id(), "place": F.monotonically_increasing_id()}),
                        "shards", folder)
    # One row per shard.
    firsts = dealt.groupBy("shard").agg(F.min_by(F.struct("path", "sizes", "place"), "place").alias("first"))
    before = F.lag("shard").over(Window.orderBy("shard"))
    following = firsts.select(before.alias("shard"), "first.*").where(F.col("shard").isNotNull())
    return dealt.unionByName(following.withColumn("conv_id", F.lit(None).cast("bigint")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of conversations given as rows ``(conv_id, turn, role, text)``.

    A node of depth ``d`` is a distinct sequence of ``d`` first turns, equal in
    role and text; its members are the conversations that begin with it.
    Turns are taken in ascending order, nulls first; equal ones in an order that
    depends on their content alone.  Null roles and texts count as empty, and rows
    without ``conv_id`` are left out.  ``conversations`` may list further ids,
    which have no turns.  Other columns are ignored.  Without conversations
    there is no node.

    Returns the nodes: ``node`` (a binary id), ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree) and ``saved_bytes`` (text bytes in the subtree
    that need not be stored again); and the conversations that end at a node
    as rows ``(node, piece, ends)``: ascending ids, piece after piece.
    """
    folder = work_dir(turns.sparkSession, "trie")
    text = F.coalesce("text", F.lit(""))
    items = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.struct(
        "turn", F.xxhash64(F.coalesce("role", F.lit("")), text).alias("hash"), F.octet_length(text).alias("size")).alias("item"))
    if conversations is not None:
        items = items.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")),
                                  allowMissingColumns=True)
    paths = items.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    paths = materialize(paths.select("conv_id", F.col("items.hash").alias("path"), F.col("items.size").alias("sizes")),
                        "paths", folder)
    pieces = _sorted_shards(paths, folder).groupBy("shard").applyInArrow(
        _shard_nodes, "node binary, edge boolean, up binary, shard int, conv_id bigint, depth bigint, parent_conv_id bigint, "
        + ", ".join(f"{n} bigint" for n in _FIGURES) + ", ends array<bigint>")
    pieces = materialize(pieces, "pieces", folder)

    merged = pieces.where("edge").groupBy("node").agg(
        F.max("up").alias("up"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(n).alias(n) for n in _FIGURES])
    merged = materialize(merged, "merged", folder)
    nodes = pieces.where("not edge").select(*merged.columns).unionByName(merged)
    parents = merged.select(F.col("node").alias("up"), F.col("conv_id").alias("_parent"))
    below_edge = nodes.where("up is not null").join(parents, "up").withColumn("parent_conv_id", F.col("_parent"))
    nodes = nodes.where("up is null").unionByName(below_edge.select(*nodes.columns)).select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("used_bytes") - F.col("stored_bytes")).alias("saved_bytes"))
    return nodes, pieces.where(F.size("ends") > 0).select("node", F.col("shard").alias("piece"), "ends")


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its comma-joined ids; rows come sorted by node and piece."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            joined = ",".join(map(str, ends)).encode()
            if node == current:
                digest.update(b"," + joined)
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(joined)
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                          pa.array([d[1] for d in done], pa.string())], names=["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])],
                                         names=["node", "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of :func:`prefix_trie`, with a digest of the conversations that end there."""
    nodes, endings = prefix_trie(turns, conversations)
    digests = endings.repartition("node").sortWithinPartitions("node", "piece").select("node", "ends").mapInArrow(
        _digest_ends, "node binary, ends_sha256 string")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
