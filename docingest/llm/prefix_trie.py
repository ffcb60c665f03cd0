"""The trie of conversations that begin alike: how many share each beginning, and what sharing it would save.

Every turn becomes an id of fixed width (a digest of its role and text, then the text's length), so a conversation is one
byte string. Workers put these into adaptive radix trees (:mod:`radix`), each over the conversations it holds, and Spark adds
up the trees' nodes by the digest of their path. A beginning that most conversations share is thus one row per tree,
and no task holds all its members.

Sums over subtrees need no pass per depth. A node belongs to its smallest member, and from the first node a conversation owns
it owns all deeper ones on its path. Sums along such a chain are a window over it; its total then counts for all nodes
above the chain, which a second round of trees adds up.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docingest.llm.common import checkpointed, on_workers, shuffle_partitions
from docingest.llm.radix import RadixTree

WIDTH = 24  # 16 bytes of digest, 8 bytes of text length
ENDS_BLOCK = 1000
HEAVY_PARENTS = 10_000
NODE = "node binary, parent binary, depth bigint, size bigint, count bigint, total bigint, least bigint"


def digest(data: Column) -> Column:
    """The first 16 bytes of the SHA-256 of ``data``."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, key, n_turns``: each conversation's turn ids in order, as one byte string."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    known = digest(F.concat_ws(":", F.octet_length(role), role, text).cast("binary"))
    size = F.lpad(F.hex(F.octet_length(text).cast("bigint")), 16, "0")
    rows = turns.select(F.col("conv_id").cast("bigint"), F.struct(F.col("turn"), F.concat(F.hex(known), size).alias("id")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    ids = F.sort_array(F.collect_list("t"))["id"]
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key"), F.count("t").alias("n_turns"))


def _tree_sums(max_bytes: int = 64 << 20):
    """Put rows of ``key, count, total, least`` into trees and give out their nodes; a tree over ``max_bytes`` is given out early."""
    def nodes(tree: RadixTree):
        rows = []
        for node, parent, depth, last, *sums in tree.prefixes():
            rows.append((node, parent, depth, int.from_bytes(last[16:], "big"), *sums))
            if len(rows) == 10_000:
                yield batch(rows)
                rows = []
        yield batch(rows)

    def batch(rows: list) -> pa.RecordBatch:
        types = [pa.binary(), pa.binary(), *[pa.int64()] * 5]
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in NODE.split(", ")])

    def run(batches):
        tree = RadixTree(WIDTH)
        for rows in batches:
            for row in zip(*(rows.column(c).to_pylist() for c in ("key", "count", "total", "least"))):
                tree.insert(*row)
                if tree.size > max_bytes:
                    yield from nodes(tree)
                    tree = RadixTree(WIDTH)
        yield from nodes(tree)
    return run


def _ends_digest(batches):
    """SHA-256 of each node's members, which arrive in order and in blocks; only one running digest is held."""
    node, running = None, None

    def batch(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.string()))], names=["node", "ends_sha256"])

    for rows in batches:
        done = []
        for own, ids in zip(rows.column("node").to_pylist(), rows.column("ids").to_pylist()):
            if own == node:
                running.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, running.hexdigest()))
            node, running = own, hashlib.sha256(ids.encode())
        yield batch(done)
    if node is not None:
        yield batch([(node, running.hexdigest())])


def _ends(keys: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of all nodes at which conversations end.

    Ids are joined in blocks of neighbouring numbers first, so the one task that must digest a node's ids in order reads few
    rows, as a stream.
    """
    blocks = keys.groupBy(digest(F.col("key")).alias("node"), F.floor(F.col("conv_id") / ENDS_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = blocks.repartition(shuffle_partitions(keys.sparkSession), "node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInArrow(_ends_digest, "node binary, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. Parents of over a ten-thousandth of all nodes, of which there are at most ten thousand, are broadcast."""
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.lit(nodes.count() // HEAVY_PARENTS)
    heavy = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children"))
    light = parents.where(F.col("n_children") <= many).drop("n_children")
    below = nodes.where("depth > 0")
    return below.join(heavy, "parent").unionByName(below.join(heavy, "parent", "left_anti").join(light, "parent")).unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning (node) of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the node's smallest member and ``depth`` its number of turns, which together name it; ``parent_conv_id``
    names the node one turn up. ``n_convs`` counts members, ``n_children`` and ``n_leaves`` the nodes right below and the
    childless ones in the subtree, ``saved_tokens`` the bytes of text that storing every shared turn once would save in the
    subtree. ``ends_sha256`` is the digest of the members that end here, as ascending decimal ids joined by commas.

    Turns follow each other by ``turn``, null first, equal ones by digest, so repeated rows are repeated turns. Null roles and
    texts count as empty. Rows without ``conv_id`` belong to no conversation. ``conversations`` (``conv_id``) may name
    conversations without turns, which end at the root. No conversations give no rows. Other columns are ignored. Texts
    are not shuffled; a conversation's ids, 24 bytes a turn, make one value.
    """
    keys = checkpointed(_keys(turns, conversations))
    sums = on_workers(keys.select("key", F.lit(1).cast("bigint").alias("count"), F.lit(0).cast("bigint").alias("total"), F.col("conv_id").alias("least")))
    nodes = checkpointed(sums.mapInArrow(_tree_sums(), NODE).groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"), F.sum("count").alias("n_convs"), F.min("least").alias("conv_id")))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    chain = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = checkpointed(
        nodes.join(children, "node", "left").fillna(0, ["n_children"])
        .withColumn("leaves", F.sum((F.col("n_children") == 0).cast("bigint")).over(chain))
        .withColumn("saved", F.sum((F.col("n_convs") - 1) * F.col("size")).over(chain)))
    # The top of a chain holds the chain's totals; they count for every node above it too.
    tops = nodes.groupBy("conv_id").agg(F.min_by(F.struct("depth", "leaves", "saved"), "depth").alias("top")).select("conv_id", "top.*").where("depth > 0")
    above = keys.join(tops, "conv_id").select(
        F.expr(f"substring(key, 1, cast((depth - 1) * {WIDTH} as int))").alias("key"), F.col("leaves").alias("count"), F.col("saved").alias("total"), F.col("conv_id").alias("least"))
    above = above.mapInArrow(_tree_sums(), NODE).groupBy("node").agg(F.sum("count").alias("more_leaves"), F.sum("total").alias("more_saved"))
    return _with_parents(nodes).join(above, "node", "left").join(_ends(keys), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
