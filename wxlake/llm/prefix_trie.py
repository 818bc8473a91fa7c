"""The trie of conversations by their first turns: what training could save by reading shared beginnings once.

Conversations that begin alike go to one shard, of at most ``CROWD``. Per position and turn, a shard
keeps a bitmap of the conversations that have the turn there. Depth first, a node's bitmap and those of
the next turns give its children, their sizes and the conversations that end there.

Beginnings of more conversations than a shard holds lie above the shards. There are few of these
nodes. They are counted by Spark, and take in what the shards below them add up to.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wxlake.llm.common import staged

#: The most conversations in a shard.
CROWD = 4096
NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
STEPS = "row bigint, conv_id bigint, depth bigint, beginning binary, turn binary, words bigint"


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's beginnings, from the one without a turn on, with digests of the beginning and its last turn."""
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part, out = batch.slice(k, 500), []
            for row, conv, turns in zip(*(part[c].to_pylist() for c in ("row", "conv_id", "turns"))):
                beginning = b""
                out.append((row, conv, 0, beginning, b"", 0))
                for depth, t in enumerate(turns or (), 1):
                    role, text = ((t and t[f] or "").encode() for f in ("role", "text"))
                    turn = blake2b(len(role).to_bytes(8) + role + text, digest_size=16).digest()
                    beginning = blake2b(beginning + turn, digest_size=16).digest()
                    out.append((row, conv, depth, beginning, turn, len(text.split())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()))],
                                             [f.split()[0] for f in STEPS.split(", ")])


def _places(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def _listed(ids: list[int]) -> str:
    return sha256(",".join(map(str, ids)).encode()).hexdigest()


def shard_nodes(ids: list[int], turns: list[list], words: list[list[int]]) -> list[list]:
    """Nodes of the trie of conversations with ascending ``ids``: least id, depth, parent's place, members, children, leaves, saved words and ends.

    All conversations share the first of their ``turns``, which is the top node.
    """
    having, ending = {}, {}
    for i, own in enumerate(turns):
        bit = 1 << i
        for at, turn in enumerate(own):
            having[at, turn] = having.get((at, turn), 0) | bit
        ending[len(own) - 1] = ending.get(len(own) - 1, 0) | bit
    nodes, open_ = [], [((1 << len(ids)) - 1, 0, None)]
    while open_:
        members, at, parent = open_.pop()
        place, ends = len(nodes), members & ending.get(at, 0)
        first = next(_places(members))
        saved = (members.bit_count() - 1) * words[first][at]
        nodes.append([ids[first], at, parent, members.bit_count(), 0, 0, saved, _listed([ids[i] for i in _places(ends)])])
        left = members ^ ends
        while left:
            child = members & having[at + 1, turns[next(_places(left))][at + 1]]
            open_.append((child, at + 1, place))
            nodes[place][4] += 1
            left &= ~child
    # A node's descendants all come after it.
    for node in reversed(nodes):
        node[5] += node[4] == 0
        if node[2] is not None:
            nodes[node[2]][5] += node[5]
            nodes[node[2]][6] += node[6]
    return nodes


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each shard; they are sorted by shard."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row["shard"] != held[0]["shard"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _lower_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every shard; its top node names the beginnings ``above`` it."""
    kinds = [*[pa.int64()] * 7, pa.string(), pa.list_(pa.binary())]
    names = [*(f.split()[0] for f in NODES.split(", ")), "above"]
    out = []
    for rows in _shards(batches):
        first, above = rows[0], rows[0]["above"]
        for conv, at, parent, *counts, ends in (nodes := shard_nodes(*([r[c] for r in rows] for c in ("conv_id", "turns", "words")))):
            outside = first["parent"] if parent is None else nodes[parent][0]
            out.append((conv, at + len(above), outside, *counts, ends, above if parent is None else None))
        if len(out) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)


def _end_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the ids of each beginning, which come sorted; only one id is held at a time."""
    beginning, digest = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([beginning], pa.binary()), pa.array([digest.hexdigest()])], ["beginning", "ends"])
    for batch in batches:
        for b, conv in zip(batch["beginning"].to_pylist(), batch["conv_id"].to_pylist()):
            if digest is None or b != beginning:
                if digest is not None:
                    yield row()
                beginning, digest = b, sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
    if digest is not None:
        yield row()


def conversation_trie(conversations: DataFrame, crowd: int = CROWD) -> DataFrame:
    """One row for each distinct beginning of ``conversations`` (``conv_id``, ``turns`` with ``role`` and ``text``).

    ``conv_id`` is the least member, one that begins so, and ``parent_conv_id`` that of the beginning without the last
    turn. ``n_children`` are one turn longer, ``n_leaves`` the ends of branches from here on, and ``saved_tokens`` the
    words that need not be read again below and here, as members share them. ``ends_sha256`` is over the members that have
    no further turn, in ascending order with commas between. A missing role or text is empty; a null or empty list of
    turns is a conversation without turns. Rows without a ``conv_id`` are left out, and rows that repeat one count each. An
    empty table has no beginnings. Other columns are ignored.
    """
    numbered = conversations.where("conv_id IS NOT NULL").select(F.monotonically_increasing_id().alias("row"), F.col("conv_id").cast("bigint"), "turns")
    steps = staged(numbered.mapInArrow(_steps, STEPS), "beginnings")
    upper = staged(
        steps.groupBy("beginning").agg(F.count("*").alias("members"), F.min(F.struct("conv_id", "row")).alias("least")).where(f"members > {crowd}"), "common-beginnings")
    paths = staged(
        steps.join(upper, "beginning", "left").groupBy("row", "conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "beginning", "turn", "words", "members", "least"))).alias("path"))
        .withColumn("high", F.size(F.filter("path", lambda s: s["members"].isNotNull()))), "paths")
    sharded = paths.where("high < size(path)").select(
        "conv_id", F.expr("path[high].beginning").alias("shard"), F.expr("get(path, high - 1).least.conv_id").alias("parent"),
        F.expr("slice(path.beginning, 1, high)").alias("above"),
        *(F.expr(f"slice(path.{c}, high + 1, size(path) - high)").alias(f"{c}s" if c == "turn" else c) for c in ("turn", "words")),
    )
    lower = staged(sharded.repartition("shard").sortWithinPartitions("shard", "conv_id").mapInArrow(_lower_nodes, f"{NODES}, above array<binary>"), "lower-nodes")
    return lower.drop("above").unionByName(_upper_nodes(paths, lower.where("above IS NOT NULL AND size(above) > 0")))


def _upper_nodes(paths: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes above the shards, from the path of each one's least member and the ``tops`` of the shards."""
    own = paths.select(F.expr(
        "transform(filter(path, s -> s.least.row = row), s -> struct(s.least.conv_id, s.depth, get(path, int(s.depth) - 1).least.conv_id AS parent_conv_id, "
        "s.members AS n_convs, (s.members - 1) * s.words AS saved, slice(path.beginning, 1, int(s.depth) + 1) AS above))"
    ).alias("nodes")).select(F.inline("nodes")).withColumn("beginning", F.element_at("above", -1))
    parents = own.where("depth > 0").select(F.expr("above[int(depth) - 1]").alias("beginning")).unionByName(tops.select(F.element_at("above", -1).alias("beginning")))
    own = own.join(parents.groupBy("beginning").agg(F.count("*").alias("n_children")), "beginning", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    parts = own.select("above", "saved", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint").alias("leaves")).unionByName(
        tops.select("above", F.col("saved_tokens").alias("saved"), F.col("n_leaves").alias("leaves")))
    sums = parts.select(F.explode("above").alias("beginning"), "saved", "leaves").groupBy("beginning").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = paths.where("high = size(path)").select(F.element_at("path.beginning", -1).alias("beginning"), "conv_id")
    ends = ends.repartition("beginning").sortWithinPartitions("beginning", "conv_id").mapInArrow(_end_lists, "beginning binary, ends string")
    return own.join(sums, "beginning").join(ends, "beginning", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(_listed([]))).alias("ends_sha256"))
