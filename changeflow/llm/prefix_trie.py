"""The trie of all conversations: which beginnings they share, and what sharing them saves.

Conversations that begin alike can be encoded once up to where they part. A node of the
trie is a distinct sequence of first turns.

The trie is built by van Emde Boas recursion on the depth. Conversations are cut at half
depth; the cut prefix gets a name, and what follows it belongs to a lower trie below that
name. The upper trie and all lower ones are cut the same way, side by side, until they are
one turn deep. The recursion runs from the smallest tries upward: with each doubling of
the depth, the turns of a lower half take on the name of the upper half before them, so a
conversation of n turns takes log n steps and a name never depends on how long a
conversation is. Totals are then grafted upward: each conversation owns the nodes that no
smaller id reaches, which form one branch, and the sums of that branch are added to all
prefixes above it.

Long conversations are handled in chunks, so no task needs to hold a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import stored
from changeflow.sources.topics import small_or_plain

#: Turns of one conversation that a task handles together; a power of two.
CHUNK = 4096

#: Nodes with a larger share of all conversations, and more of them than this, are joined apart from the rest.
HOT_SHARE, LEAST_HOT = 0.001, 20

#: Ids are listed in ranges of this width, so that a list is bounded however many conversations end alike.
ID_RANGE = 1 << 16


def _name(text: Column) -> Column:
    """A 128-bit name for a string or binary value."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def number_turns(conversations: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``(conv_id, pos, item, n_bytes)`` for every turn, ``pos`` from 0.

    ``item`` names the turn's role and text, ``n_bytes`` is the length of its text in
    UTF-8; null counts as empty. Turns are ordered by ``turn``, null first; equal ones, also
    repeated rows, are all kept, in the order of their names. Rows without ``conv_id`` are
    left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    block = F.coalesce(F.floor(F.col("turn") / chunk), F.lit(-(1 << 62)))
    turns = stored(conversations.where("conv_id is not null").select(
        "conv_id", "turn", block.alias("block"), _name(F.concat(F.length(role), F.lit(":"), role, text)).alias("item"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
    ), "turns")
    sizes = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = sizes.withColumn("before", F.sum("n").over(earlier)).where("before > 0").drop("n")
    place = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "item")) - 1
    return turns.withColumn("place", place).join(later_blocks, ["conv_id", "block"], "left").select(
        "conv_id", (F.coalesce("before", F.lit(0)) + F.col("place")).alias("pos"), "item", "n_bytes"
    )


def name_prefixes(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Replace ``item`` by ``name``, the name of all turns of the conversation up to this one."""
    longest = (turns.agg(F.max("pos")).first()[0] or 0) + 1
    rows = turns.withColumnRenamed("item", "name").withColumn("chunk", F.floor(F.col("pos") / chunk))

    def with_upper(upper: Column, half: int) -> Column:
        lower = F.col("pos") % (2 * half) >= half
        return F.when(lower, _name(F.concat(upper, F.col("name")))).otherwise(F.col("name"))

    half = 1
    while half < min(longest, chunk):
        last_of_upper = F.when(F.col("pos") % (2 * half) == half - 1, F.col("name"))
        segment = Window.partitionBy("conv_id", "chunk", F.floor(F.col("pos") / (2 * half)))
        rows = rows.withColumn("upper", F.max(last_of_upper).over(segment)).withColumn("name", with_upper(F.col("upper"), half))
        half *= 2
    rows = rows.drop("upper", "chunk")
    while half < longest:
        rows = stored(rows, "prefixes").withColumn("segment", F.floor(F.col("pos") / (2 * half)))
        last_of_upper = rows.where(F.col("pos") % (2 * half) == half - 1).select("conv_id", "segment", F.col("name").alias("upper"))
        rows = rows.join(last_of_upper, ["conv_id", "segment"], "left").withColumn("name", with_upper(F.col("upper"), half))
        rows = rows.drop("upper", "segment")
        half *= 2
    return rows


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its parts, which arrive in order; only one part is held at a time."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for owner, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if node != (owner, depth):
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (owner, depth), hashlib.sha256()
            else:
                state.update(b",")
            state.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["owner", "depth", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([v]) for v in (*node, state.hexdigest())], names=["owner", "depth", "ends_sha256"]
        )


def _with_nodes(prefixes: DataFrame, members: DataFrame) -> DataFrame:
    """Each prefix with its node. Nodes that many conversations share are few, and joined where the prefixes are."""
    key = ["depth", "name"]
    most = members.agg(F.max("n_convs")).first()[0] or 0
    shared = F.col("n_convs") > max(HOT_SHARE * most, LEAST_HOT)
    hot = small_or_plain(members.where(shared))
    others = prefixes.join(hot.select(*key), key, "left_anti").join(members.where(~shared), key)
    return prefixes.join(hot, key).unionByName(others)


def _ends(paths: DataFrame) -> DataFrame:
    """The hash of the ids that end at each node, in numerical order."""
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "owner")).alias("last"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = last.select("last.owner", "last.depth", "conv_id", F.floor(F.col("conv_id") / ID_RANGE).alias("part")).groupBy(
        "owner", "depth", "part"
    ).agg(ids.alias("ids"))
    in_order = parts.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "part").select("owner", "depth", "ids")
    return in_order.mapInArrow(_hash_lists, "owner bigint, depth bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per node of the trie of numbered turns (see :func:`number_turns`).

    A node is named by ``conv_id``, the smallest id that begins with it, and ``depth``;
    the root has depth 0. ``parent_conv_id`` names its parent, ``n_convs`` counts the
    conversations that begin with it and ``n_children`` the nodes below. ``n_leaves`` counts
    the nodes without children in its subtree, itself included, and ``saved_tokens`` sums over
    that subtree the bytes of each node's last text, times the conversations that need not
    repeat it. ``ends_sha256`` is the SHA-256 of the ids that end here, joined by commas.

    A row with a null ``pos`` only says that its conversation exists. A table without
    conversations gives no row.
    """
    named = name_prefixes(turns.where("pos is not null"), chunk)
    root = turns.select("conv_id").distinct().select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(b"").alias("name"), F.lit(0).cast("bigint").alias("n_bytes")
    )
    prefixes = stored(root.unionByName(named.select("conv_id", (F.col("pos") + 1).alias("depth"), "name", "n_bytes")), "prefixes")

    members = prefixes.groupBy("depth", "name").agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes")
    )
    paths = stored(_with_nodes(prefixes.drop("n_bytes"), stored(members, "members")).drop("name"), "paths")

    node = ["owner", "depth"]
    above = paths.select(F.col("conv_id").alias("owner"), (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent"))
    nodes = stored(paths.where("conv_id = owner").drop("conv_id").join(above, node, "left"), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("owner"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    saved = (F.col("n_convs") - 1) * F.col("n_bytes")
    valued = stored(nodes.join(children, node, "left").select(
        *node, "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), saved.alias("saved"),
        F.col("n_children").isNull().cast("bigint").alias("leaf"), F.floor(F.col("depth") / chunk).alias("chunk"),
    ), "nodes")

    # What each node has below it on its owner's own branch.
    sums = [F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf")]
    stretches = valued.groupBy("owner", "chunk").agg(*sums)
    deeper = Window.partitionBy("owner").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    deeper_chunks = stretches.select(
        "owner", "chunk", F.sum("saved").over(deeper).alias("deeper_saved"), F.sum("leaf").over(deeper).alias("deeper_leaf")
    ).where("deeper_leaf is not null")
    downward = Window.partitionBy("owner", "chunk").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    own = valued.withColumn("saved", F.sum("saved").over(downward)).withColumn("leaf", F.sum("leaf").over(downward))

    # What the branches of other conversations add to the prefixes they start from.
    branches = stretches.groupBy(F.col("owner").alias("conv_id")).agg(
        F.sum("saved").alias("grafted_saved"), F.sum("leaf").alias("grafted_leaf")
    )
    grafted = paths.where("conv_id <> owner").select("conv_id", *node).join(branches, "conv_id").groupBy(*node).agg(
        F.sum("grafted_saved").alias("grafted_saved"), F.sum("grafted_leaf").alias("grafted_leaf")
    )

    def total(name: str) -> Column:
        parts = [F.coalesce(F.col(c), F.lit(0)) for c in (name, f"deeper_{name}", f"grafted_{name}")]
        return parts[0] + parts[1] + parts[2]

    joined = own.join(deeper_chunks, ["owner", "chunk"], "left").join(grafted, node, "left").join(_ends(paths), node, "left")
    return joined.select(
        F.col("owner").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        total("leaf").alias("n_leaves"), total("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The trie of a table of turns with ``conv_id``, ``turn``, ``role`` and ``text``."""
    return prefix_trie(number_turns(conversations, chunk), chunk)
