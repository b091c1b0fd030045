"""Merge conversations that begin alike into one trie of turns, and tell what each shared beginning saves.

The trie is a burst trie. Conversations start in one container under the root. A container of too many turns bursts: each
conversation in it moves to the container of its next turn. A container that is left is sorted in one task and swept once,
which yields its nodes. Equal conversations enter the trie as one, with their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.words import groups
from quarry.operators.keys import ordered_index

#: Turns in one container at most, unless they belong to a single conversation.
CONTAINER = 20_000

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ended long, top boolean"
_NO_MEMBERS = hashlib.sha256().hexdigest()


def _numbered(turns: DataFrame) -> DataFrame:
    """(conv, pos, id, chars): turns in order from 1. ``id`` stands for role and text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv"), "turn", F.length(text).cast("long").alias("chars"),
                                                     F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("id"))
    placed = stored(ordered_index(stored(slim, "turns"), ["conv", "turn", "id"], "at"), "ordered-turns")
    first = placed.groupBy("conv").agg(F.min("at").alias("first"))
    return stored(placed.join(first, "conv").select("conv", (F.col("at") - F.col("first") + 1).alias("pos"), "id", "chars"), "numbered-turns")


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the members of each class, which follow each other in order. Only one hash is held, whatever a class's size."""
    last, digest = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rep, conv = batch.column("rep").to_numpy(), batch.column("conv").to_numpy()
        cuts = [0, *(np.flatnonzero(rep[1:] != rep[:-1]) + 1).tolist(), len(rep)]
        done = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = ",".join(map(str, conv[a:b].tolist())).encode()
            if rep[a] == last:
                digest.update(b"," + part)
                continue
            if digest:
                done.append((last, digest.hexdigest()))
            last, digest = int(rep[a]), hashlib.sha256(part)
        yield pa.RecordBatch.from_pydict({"ended": pa.array([r for r, _ in done], pa.int64()), "ends_sha256": pa.array([h for _, h in done], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"ended": pa.array([last], pa.int64()), "ends_sha256": [digest.hexdigest()]})


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each container from its conversations in sorted order."""
    for table in groups(batches, ["head"]):
        yield _nodes(table)


def _nodes(table: pa.Table) -> pa.RecordBatch:
    rep = table["rep"].to_numpy()
    cuts = np.flatnonzero(np.concatenate([[True], rep[1:] != rep[:-1], [True]])).tolist()
    first = table.slice(0, 1).to_pylist()[0]
    codes = table["id"].combine_chunks().dictionary_encode().indices.fill_null(0).to_numpy().astype(">u4").tobytes()
    chars, copies, size = table["chars"].to_pylist(), table["copies"].to_pylist(), table["size"].to_pylist()
    top = first["depth"]
    members = sorted((codes[4 * a:4 * (a + size[a] - top)], int(rep[a]), a) for a in cuts[:-1])
    out: list[list] = []
    # An open node: smallest member, members, children, leaves, saved, characters, the conversation that ends here, its children's places in ``out``.
    stack: list[list] = [[None, 0, 0, 0, 0, first["head_chars"], None, []]]

    def close() -> None:
        conv, n, children, leaves, saved, length, ended, own = stack.pop()
        leaves, saved = leaves or 1, saved + (n - 1) * length
        for k in own:
            out[k][2] = conv
        if stack:
            up = stack[-1]
            up[0] = conv if up[0] is None else min(up[0], conv)
            up[1] += n
            up[2] += 1
            up[3] += leaves
            up[4] += saved
            up[7].append(len(out))
        out.append([conv, top + len(stack), first["parent"], n, children, leaves, saved, ended, not stack])

    before = b""
    for sequence, conv, a in members:
        shared = 0
        while before[4 * shared:4 * shared + 4] == sequence[4 * shared:4 * shared + 4] and 4 * shared < len(sequence):
            shared += 1
        while len(stack) > shared + 1:
            close()
        stack.extend([None, 0, 0, 0, 0, chars[a + k], None, []] for k in range(shared, len(sequence) // 4))
        here = stack[-1]
        here[0] = conv if here[0] is None else min(here[0], conv)
        here[1] += copies[a]
        here[6] = conv
        before = sequence
    while stack:
        close()
    columns = list(zip(*out))
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.bool_())], [f.split()[0] for f in _NODE.split(", ")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), from the empty one at depth 0.

    A beginning is known by its ``depth`` in turns and its smallest conversation, ``conv_id``; ``parent_conv_id`` is that of the beginning
    one turn shorter. ``n_convs`` conversations begin so, in ``n_children`` ways to go on and ``n_leaves`` ends of the tree.
    ``saved_tokens`` are the characters that need no second reading in all of the subtree; ``ends_sha256`` is a hash of the
    conversations that end here.

    ``turn`` gives the order, NULL first; turns of the same number are ordered by a hash of their content. A NULL role or text is empty. Rows without a conv_id
    play no part, nor do other columns; repeated rows are turns of their own. ``conversations`` (conv_id) adds conversations that
    may have no turns. Without any conversation there is no row.
    """
    turns = _numbered(turns)
    same = ["size", "x", "y"]
    lists = turns.groupBy("conv").agg(F.count("*").alias("size"), *[F.bit_xor(F.xxhash64(F.lit(k), "pos", "id")).alias(k) for k in same[1:]])
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv")).distinct().join(lists, "conv", "left_anti")
        lists = lists.unionByName(silent.select("conv", *[F.lit(0).cast("long").alias(k) for k in same]))
    lists = stored(lists, "conversations")
    classes = stored(lists.groupBy(*same).agg(F.min("conv").alias("rep"), F.count("*").alias("copies")), "distinct-conversations")
    ends = lists.join(classes, same).select("rep", "conv").repartition("rep").sortWithinPartitions("rep", "conv").mapInArrow(_hash_members, "ended long, ends_sha256 string")

    none = F.lit(None).cast("long")
    members = classes.select("rep", "copies", "size", F.lit(0).cast("long").alias("depth"), F.lit("").alias("head"), F.lit(0).cast("long").alias("head_chars"), none.alias("parent"))
    settled, burst = [], []
    while True:
        sizes = members.groupBy("head").agg(
            F.min("rep").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent_conv_id"), F.sum("copies").alias("n_convs"), F.max("head_chars").alias("chars"),
            F.min(F.when(F.col("size") == F.col("depth"), F.col("rep"))).alias("ended"), F.count("*").alias("n"), F.sum(F.col("size") - F.col("depth")).alias("held"))
        large = stored(sizes.where((F.col("held") > container) & (F.col("n") > 1)), "burst-containers")
        if large.isEmpty():
            settled.append(members)
            break
        burst.append(large)
        settled.append(members.join(large, "head", "left_anti"))
        moving = members.join(large.select("head", "conv_id"), "head").where(F.col("size") > F.col("depth"))
        following = turns.where(F.col("pos") == len(burst)).select(F.col("conv").alias("rep"), "id", "chars")
        members = stored(moving.join(following, "rep").select(
            "rep", "copies", "size", (F.col("depth") + 1).alias("depth"), F.md5(F.concat(F.encode("head", "utf-8"), "id")).alias("head"), F.col("chars").alias("head_chars"), F.col("conv_id").alias("parent")), "moved-conversations")
    settled = _union(settled)

    # A container of one conversation is a path, however long.
    alone = settled.groupBy("head").agg(F.count("*").alias("n"), F.max(F.struct(*[c for c in settled.columns if c != "head"])).alias("c")).where("n = 1").select("head", "c.*")
    rest = turns.withColumnRenamed("conv", "rep")
    path = alone.join(rest, "rep").where("pos > depth").select("rep", "copies", "size", "depth", "parent", "pos", "chars").unionByName(
        alone.select("rep", "copies", "size", "depth", "parent", F.col("depth").alias("pos"), F.col("head_chars").alias("chars")))
    top = F.col("pos") == F.col("depth")
    saved = F.expr("sum((copies - 1) * chars) over (partition by rep order by pos desc rows unbounded preceding)")
    path = path.select(F.col("rep").alias("conv_id"), F.col("pos").alias("depth"), F.when(top, F.col("parent")).otherwise(F.col("rep")).alias("parent_conv_id"), F.col("copies").alias("n_convs"),
                       (F.col("pos") < F.col("size")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), saved.alias("saved_tokens"),
                       F.when(F.col("pos") == F.col("size"), F.col("rep")).alias("ended"), top.alias("top"))
    shared = settled.join(alone.select("head"), "head", "left_anti")
    shared = shared.join(rest, (shared["rep"] == rest["rep"]) & (rest["pos"] > shared["depth"]), "left").drop(rest["rep"])
    swept = shared.repartition("head").sortWithinPartitions("head", "rep", "pos").mapInArrow(_sweep, _NODE)
    nodes = stored(path.unionByName(swept), "trie-nodes")

    # Containers that burst are nodes, too: they add up what lies below them, from the deepest upwards.
    below = nodes.where("top")
    upper = []
    for depth in reversed(range(len(burst))):
        level = below if not upper else below.unionByName(upper[-1])
        sums = level.where(F.col("depth") == depth + 1).groupBy(F.col("parent_conv_id").alias("conv_id")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"))
        upper.append(stored(burst[depth].join(sums, "conv_id").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("below") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"), "ended", F.lit(True).alias("top")), "burst-nodes"))
    return _union([nodes, *upper]).join(ends, "ended", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_MEMBERS))).drop("ended", "top")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
