"""Near duplicates: documents whose word sequences overlap by Jaccard similarity.

1. Every text becomes a set of word shingles. Documents with equal sets are one
   node from here on.
2. In any order that all sets follow, linked sets share one of their first elements.
   Nodes meet by those, from rare shingles to common ones, so that a passage which many
   texts quote brings few of them together. Where several do, a signature tree over them drops all that cannot be
   similar enough. What is left ties nodes into clusters.
3. The texts of each cluster come together once. A second tree finds the pairs
   that may be linked, and the sets themselves decide.

Only ties that join groups are passed on, never all pairs of a group. Groups over a
size are dealt into parts, and every two parts meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wxlake.llm.common import documents, split_by, staged
from wxlake.llm.components import components
from wxlake.llm.hashing import shingle_sets
from wxlake.llm.signature_tree import WORDS, SignatureTree, Similarity, overlaps, signature

#: Nodes of a group that one task holds at once, for signatures and for texts.
PART, TEXT_PART = 8192, 2048
#: Groups up to this size are compared pair by pair, many groups at a time.
SMALL = 12
#: Shingles are counted in so many cells, as a power of two, and the counts added up in so many parts.
CELL_BITS, PARTS = 18, 64


def _cells(s: np.ndarray) -> np.ndarray:
    return (s >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _cell_counts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """How many sets of a task have a shingle in each cell, in ``PARTS`` lists."""
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        for s in shingle_sets(batch["text"], words):
            np.add.at(counts, _cells(s), 1)
    yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(counts.reshape(PARTS, -1).tolist(), pa.list_(pa.int64()))], ["part", "counts"])


def _commonness(texts: DataFrame, words: int) -> np.ndarray:
    """For each cell of shingles, how many times the usual number of sets have one there, as a power of two.

    The table has a fixed size. It only sets the order of shingles, which may be any, so cells need no care for chance.
    """
    def added(part: pa.Table) -> pa.Table:
        total = np.sum([np.asarray(c) for c in part["counts"].to_pylist()], axis=0)
        return pa.table({"part": part["part"][:1], "counts": pa.array([total.tolist()], pa.list_(pa.int64()))})

    schema = "part int, counts array<bigint>"
    found = texts.mapInArrow(partial(_cell_counts, words=words), schema).groupBy("part").applyInArrow(added, schema).toArrow().sort_by("part")
    counts = found["counts"].combine_chunks().flatten().to_numpy() if found.num_rows else np.zeros(1 << CELL_BITS)
    return np.maximum(np.log2(np.maximum(counts, 1) / max(1.0, counts.mean())), 0).astype(np.int8)


def _profiles(batches: Iterator[pa.RecordBatch], words: int, similarity: Similarity, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, sums, firsts, bits = [], [], [], []
        for s in shingle_sets(batch["text"], words):
            n.append(len(s))
            k = np.arange(1, len(s) + 1, dtype=np.uint64)
            sums.append((int((s * (s >> np.uint64(7))).sum().view(np.int64)), int((s ^ k * np.uint64(0x9E3779B97F4A7C15)).sum().view(np.int64))))
            rare_first = s[np.argsort(common[_cells(s)], kind="stable")]
            firsts.append(rare_first[: similarity.prefix(len(s))].view(np.int64) if len(s) else s.view(np.int64))
            bits.append(signature(s).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array([a for a, _ in sums], pa.int64()), pa.array([b for _, b in sums], pa.int64()),
             pa.array(firsts, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
            ["doc_id", "n", "sum1", "sum2", "firsts", "bits"],
        )


def _met(rows: DataFrame, group: str, part: int, *order: str) -> DataFrame:
    """Deal groups of over ``part`` rows into parts; every row comes once for each part it meets. ``members`` is its group's size."""
    parts = F.ceil(F.col("members") / part)
    own = F.pmod(F.xxhash64("node"), parts)
    return (
        rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("meeting", F.struct(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
        .withColumn("meeting", F.xxhash64(group, "meeting"))
        .drop("own", "other", "members")
        .repartition("meeting").sortWithinPartitions("meeting", *order)
    )


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables in which every meeting is complete."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch["meeting"].to_numpy()
        last = int(np.flatnonzero(keys == keys[-1])[0])
        if last or held and held[-1]["meeting"][0].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _ties(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1) if len(a) else np.zeros((2, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _possible_ties(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """Ties among the nodes of each meeting, judged by signatures."""
    for table in _whole(batches):
        meeting, node, n = (table[c].to_numpy() for c in ("meeting", "node", "n"))
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(-1, WORDS)
        starts = np.flatnonzero(np.concatenate(([True], meeting[1:] != meeting[:-1])))
        sizes = np.diff(np.append(starts, len(meeting)))
        small = np.repeat(sizes <= SMALL, sizes)
        found = []
        for apart in range(1, min(SMALL, len(meeting))):
            i = np.flatnonzero(small[:-apart] & (meeting[apart:] == meeting[:-apart]))
            i = i[similarity.possible(n, bits, i, i + apart)]
            found.append((node[i], node[i + apart]))
        for s, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
            own = slice(s, s + size)
            found.append((node[own], node[own][SignatureTree(n[own], bits[own], similarity).groups()]))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (node[:0], node[:0])
        yield _ties(a[a != b], b[a != b])


def _true_ties(batches: Iterator[pa.RecordBatch], words: int, similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """Ties among the texts of each meeting, judged by their sets."""
    for table in _whole(batches):
        meeting, node = table["meeting"].to_numpy(), table["node"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], meeting[1:] != meeting[:-1])))
        found = [node[:0]], [node[:0]]
        for s, e in zip(starts, [*starts[1:], len(meeting)]):
            sets = list(shingle_sets(table["text"].slice(s, e - s).combine_chunks(), words))
            by_size = np.argsort(list(map(len, sets)), kind="stable")
            sets, own = [sets[i] for i in by_size], node[s:e][by_size]
            n, shared = np.array(list(map(len, sets))), overlaps(sets)
            tree = SignatureTree(n, np.array([signature(x) for x in sets]), similarity)
            first = tree.groups(lambda p, q: shared(p, q) >= similarity.shared(n[p], n[q]))
            found[0].append(own)
            found[1].append(own[first])
        a, b = map(np.concatenate, found)
        yield _ties(a[a != b], b[a != b])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when the shingles they share are at least ``percent`` of
    those in either; A-Z count as a-z. A text of fewer words is one shingle.
    ``component_id`` is the smallest document reachable over links, itself included.
    Null texts and texts without words are linked with nothing. Rows that repeat a
    ``doc_id`` count as one document with several texts, and rows without one are
    linked with nothing and have no component. Other columns are left out.
    """
    similarity, texts = Similarity(percent), docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    profiles = staged(
        texts.mapInArrow(
            partial(_profiles, words=words, similarity=similarity, common=_commonness(texts, words)),
            "doc_id bigint, n bigint, sum1 bigint, sum2 bigint, firsts array<bigint>, bits binary",
        ).withColumn("row", F.monotonically_increasing_id()),
        "profiles",
    )
    # One row stands for each set, however often its document comes; a document with several texts may stand for several sets.
    sets = staged(
        profiles.where("n > 0 AND doc_id IS NOT NULL").groupBy("n", "sum1", "sum2")
        .agg(F.min("doc_id").alias("node"), F.min_by("row", "doc_id").alias("row")),
        "sets",
    )
    nodes = profiles.join(sets.select("row"), "row", "left_semi")
    firsts = nodes.select("row", F.explode("firsts").alias("first"))
    common = firsts.groupBy("first").agg(F.count("*").alias("members")).where("members > 1").select("first")
    shared = staged(firsts.join(common, "first"), "shared")
    # Near copies share many first elements, and meet once for all that exactly the same sets have.
    same = [F.bit_xor(F.xxhash64(F.lit(seed), "row")).alias(f"rows{seed}") for seed in (1, 2)]
    alike = shared.groupBy("first").agg(F.count("*").alias("members"), *same).groupBy("members", "rows1", "rows2")
    met = shared.join(alike.agg(F.min("first").alias("first")).select("first", "members"), "first").join(
        nodes.select("row", F.col("doc_id").alias("node"), "n", "bits"), "row"
    )
    ties = _met(met, "first", PART, "n").select("meeting", "node", "n", "bits").mapInArrow(
        partial(_possible_ties, similarity=similarity), "a bigint, b bigint"
    )
    clusters = components(ties)
    members = clusters.join(clusters.groupBy("component").agg(F.count("*").alias("members")), "component")
    # Most texts are in no cluster, and stay where they are.
    gathered = split_by(texts.withColumnRenamed("doc_id", "node"), clusters, "node")[0].join(members, "node")
    links = _met(gathered, "component", TEXT_PART).select("meeting", "node", "text").mapInArrow(
        partial(_true_ties, words=words, similarity=similarity), "a bigint, b bigint"
    )
    copies = profiles.where("n > 0").join(sets, ["n", "sum1", "sum2"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = components(links.unionByName(copies))
    return profiles.select("doc_id", F.col("n").alias("n_shingles")).join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, by sequences of four words and a similarity of 0.85."""
    return near_duplicates(documents(spark, data_dir), words=4, percent=85)
