"""The prefix trie of conversations, with totals of every subtree.

Conversations that begin with the same turns share nodes, so the trie shows what a cache of prefixes
saves. Totals are rolled up by centroid decomposition of the parent edges. A component of the forest
is split at its centroid, the deepest node whose subtree is in the same power of two of turns as the
whole. What hangs off the path from there to the component's top is a component of a lower power.
Each component's total is added where it hangs and then along that path, so the steps grow with the
logarithm of the number of turns, however deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import materialize

#: Turns under a node up to which one task rolls up its whole subtree.
LOCAL_TURNS = 1 << 19
#: Conversation ids in this range are joined into one string before they are hashed.
_IDS = 16
_SUMS = ("n_leaves", "saved_tokens")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """A row for every turn: ``conv_id``, ``depth``, the conversation's ``length``, a 128-bit key ``a``, ``b`` of the prefix up to it,
    that of its parent (``up_a``, ``up_b``), and the ``bytes`` of its text.

    Turns are dealt out by ranges, so a long conversation is spread over many tasks, each of which
    numbers its part. Texts are hashed before they are moved.
    """
    said = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.xxhash64(*said).alias("h"), F.xxhash64(F.lit(1), *said).alias("g"), F.octet_length(said[1]).cast("bigint").alias("bytes"))
    order = [F.col("turn").asc_nulls_first(), "h", "g"]
    rows = materialize(rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "turns")
    inside, parts = Window.partitionBy("conv_id", "part").orderBy(*order), Window.partitionBy("conv_id").orderBy("part")
    earlier = parts.rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    sizes = sizes.select("conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("conv_id")).alias("length"))
    placed = rows.join(sizes, ["conv_id", "part"]).withColumn("depth", F.col("before") + F.row_number().over(inside))
    keyed = placed.withColumn("own_a", F.xxhash64("depth", "h", "g")).withColumn("own_b", F.xxhash64("h", "g", "depth"))
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    keyed = materialize(keyed.select("conv_id", "part", "length", "depth", "bytes", "own_a", "own_b", *(F.bit_xor(f"own_{k}").over(so_far).alias(k) for k in "ab")), "turn-keys")
    starts = keyed.groupBy("conv_id", "part").agg(*(F.bit_xor(f"own_{k}").alias(k) for k in "ab"))
    starts = starts.select("conv_id", "part", *(F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"start_{k}") for k in "ab"))
    whole = keyed.join(starts, ["conv_id", "part"]).withColumns({k: F.col(k).bitwiseXOR(F.col(f"start_{k}")) for k in "ab"})
    return whole.select("conv_id", "depth", "length", "a", "b", *(F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"up_{k}") for k in "ab"), "bytes")


def roll_up(size: np.ndarray, parent: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
    """Sums of ``values`` over the subtree of every node of a forest.

    ``parent`` holds places, -1 for a top. ``size`` may be any measure of a subtree to which each node
    adds at least 1.
    """
    level = np.frexp(size.astype(np.float64))[1]
    above = np.where(parent >= 0, level[parent], -1)
    totals = [v.copy() for v in values]
    for k in np.unique(level):
        on = np.flatnonzero(level == k)
        inner = on[above[on] == k]
        below = np.full(len(size), -1)  # the next node down the path; a node has one child of its own level at most
        below[parent[inner]] = inner
        while len(more := on[below[on] >= 0]):
            for total in totals:
                total[more] += total[below[more]]
            below[more] = below[below[more]]
        tops = on[(above[on] != k) & (parent[on] >= 0)]
        for total in totals:
            np.add.at(total, parent[tops], total[tops])
    return totals


def _parents(conv: np.ndarray, depth: np.ndarray, up: np.ndarray) -> np.ndarray:
    """The place of each node's parent, which ``up`` names by its conversation; -1 if it isn't among the nodes."""
    names, own = np.unique(conv, return_inverse=True)
    above = np.minimum(np.searchsorted(names, up), len(names) - 1)
    width = int(depth.max()) + 1
    key = own * width + depth
    wanted = np.where((names[above] == up) & (depth > 0), above * width + depth - 1, -1)
    order = np.argsort(key)
    found = order[np.minimum(np.searchsorted(key, wanted, sorter=order), len(key) - 1)]
    return np.where(key[found] == wanted, found, -1)


def _roll_up_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Roll up components whose rows follow one another, as many at a time as ``LOCAL_TURNS`` allows."""

    def done(table: pa.Table) -> pa.RecordBatch:
        column = {name: table[name].to_numpy() for name in table.column_names}
        parent = _parents(column["conv_id"], column["depth"], column["up"])
        totals = roll_up(column["size"], parent, [column[name] for name in _SUMS])
        return pa.record_batch([column["conv_id"], column["depth"], *totals], ["conv_id", "depth", *_SUMS])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) > LOCAL_TURNS:
            table = pa.Table.from_batches(waiting)
            last = np.flatnonzero((table["top"].to_numpy() != table["top"][-1].as_py()) | (table["top_depth"].to_numpy() != table["top_depth"][-1].as_py()))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield done(table[:cut])
            waiting = table[cut:].to_batches()
    if sum(map(len, waiting)):
        yield done(pa.Table.from_batches(waiting))


def _along_paths(nodes: DataFrame) -> DataFrame:
    """Add to each node of one power what lies below it on its path, in steps that double in length."""
    inner = nodes.where("level = up_level").select(F.col("up").alias("conv_id"), (F.col("depth") - 1).alias("depth"), F.col("conv_id").alias("below"), F.col("depth").alias("below_depth"))
    state = materialize(nodes.join(inner, ["conv_id", "depth"], "left"), "paths")
    while not state.where("below is not null").isEmpty():
        step = state.select(F.col("conv_id").alias("below"), F.col("depth").alias("below_depth"), *(F.col(c).alias(f"more_{c}") for c in _SUMS), F.col("below").alias("next"), F.col("below_depth").alias("next_depth"))
        longer = state.join(step, ["below", "below_depth"], "left").withColumns({c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in _SUMS})
        longer = longer.drop("below", "below_depth", *(f"more_{c}" for c in _SUMS)).withColumnsRenamed({"next": "below", "next_depth": "below_depth"})
        state = materialize(longer.select(*state.columns), "paths")
    return state.drop("below", "below_depth")


def _hung(totals: DataFrame) -> DataFrame:
    """What the tops of components add to the nodes that they hang from."""
    return totals.groupBy(F.col("up").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(*(F.sum(c).alias(f"hung_{c}") for c in _SUMS))


def _with_hung(nodes: DataFrame, hung: DataFrame) -> DataFrame:
    joined = nodes.join(hung, ["conv_id", "depth"], "left")
    return joined.withColumns({c: F.col(c) + F.coalesce(f"hung_{c}", F.lit(0)) for c in _SUMS}).drop(*(f"hung_{c}" for c in _SUMS))


def subtree_totals(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and the sums of ``n_leaves`` and ``saved_tokens`` over every node's subtree.

    Subtrees of up to ``LOCAL_TURNS`` turns go to one task each; ``tops`` names the top of that in which a
    conversation ends. The nodes above them are rolled up power by power.
    """
    columns = ["conv_id", "depth", "up", "size", *_SUMS]
    small = nodes.where(F.col("size") <= LOCAL_TURNS).join(tops, "conv_id").select(*columns, "top", "top_depth")
    small = small.withColumn("up", F.coalesce("up", "conv_id")).repartition("top", "top_depth").sortWithinPartitions("top", "top_depth")
    done = materialize(small.mapInArrow(_roll_up_whole, "conv_id bigint, depth bigint, n_leaves bigint, saved_tokens bigint"), "small-subtrees")
    power = lambda size: F.floor(F.log2(size))
    rest = nodes.where(F.col("size") > LOCAL_TURNS).select(*columns, power("size").alias("level"), power("up_size").alias("up_level"))
    edges = nodes.where((F.col("size") <= LOCAL_TURNS) & (F.col("up_size") > LOCAL_TURNS)).select("conv_id", "depth", "up")
    rest = materialize(_with_hung(rest, _hung(edges.join(done, ["conv_id", "depth"]))), "large-subtrees")
    for level in sorted(r[0] for r in rest.select("level").distinct().collect()):  # 63 at most
        own = _along_paths(rest.where(F.col("level") == level))
        done = done.union(own.select(*done.columns))
        above = rest.where(F.col("level") > level)
        rest = materialize(_with_hung(above, _hung(own.where("up_level > level"))), "large-subtrees")
    return done


def _digests(ends: DataFrame) -> DataFrame:
    """For each node ``depth``, ``a``, ``b``, the digest of the ids of conversations that end there, in order.

    Ids are joined in ranges of bounded size first; a task then hashes a node's ranges one after another.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = ends.groupBy("depth", "a", "b", F.shiftright("conv_id", _IDS).alias("range")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        row = lambda: pa.RecordBatch.from_pylist([dict(zip("dab", node)) | {"ends_sha256": digest.hexdigest()}], schema)
        schema = pa.schema([("d", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for depth, a, b, ids in zip(*(batch[c].to_pylist() for c in ("depth", "a", "b", "ids"))):
                if (depth, a, b) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append(row())
                    node, digest = (depth, a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield from done
        if node:
            yield row()

    dealt = ranges.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "range")
    return dealt.mapInArrow(run, "depth bigint, a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """A row for every node: each different sequence of first turns, from the root of no turns down.

    ``conv_id`` is the smallest conversation that starts so and ``parent_conv_id`` its parent's; with ``depth``
    each names a node. ``n_convs`` counts the conversations, ``n_children`` the nodes right below and ``n_leaves``
    those without any in the subtree. ``saved_tokens`` sums, over the subtree, the bytes of each node's last
    text for every conversation but the first. ``ends_sha256`` is the digest of the ids that end here.

    Turns are ordered by ``turn``, null first, and equal ones by a hash of what was said; null roles
    and texts are empty. Turns without a ``conv_id`` belong to no conversation. ``ids`` may name
    conversations that have no turns. Without conversations there is no node, not even the root.
    """
    prefixes = turn_prefixes(turns)
    lengths = prefixes.where("depth = 1").select("conv_id", "length")
    if ids is not None:
        empty = ids.select("conv_id").where("conv_id is not null").distinct().join(lengths, "conv_id", "left_anti")
        lengths = lengths.union(empty.select("conv_id", F.lit(0).cast("bigint")))
    zero = F.lit(0).cast("bigint")
    roots = lengths.select("conv_id", zero.alias("depth"), "length", *(zero.alias(c) for c in ("a", "b", "up_a", "up_b", "bytes")))
    paths = materialize(prefixes.union(roots), "prefixes")
    key = ["depth", "a", "b"]
    nodes = paths.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("size"),
        F.max("bytes").alias("bytes"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"),
    )
    nodes = materialize(nodes, "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("up"), F.col("size").alias("up_size"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    whole = nodes.join(parents, ["depth", "up_a", "up_b"], "left").join(children, key, "left").withColumn("n_children", F.coalesce("n_children", zero))
    whole = whole.withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes"))
    whole = materialize(whole, "trie")
    first_small = whole.where((F.col("size") <= LOCAL_TURNS) & (F.coalesce("up_size", F.lit(LOCAL_TURNS + 1)) > LOCAL_TURNS))
    tops = paths.select("conv_id", *key).join(first_small.select(*key, F.col("conv_id").alias("top")), key).select("conv_id", "top", F.col("depth").alias("top_depth"))
    totals = subtree_totals(whole, tops)
    ends = _digests(paths.where("depth = length").select(*key, "conv_id"))
    found = whole.drop(*_SUMS).join(totals, ["conv_id", "depth"]).join(ends, key, "left")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return found.select("conv_id", "depth", F.col("up").alias("parent_conv_id"), "n_convs", "n_children", *_SUMS, digest)
