"""Packing documents into training windows online, by the sum-of-squares rule.

Whole windows are cut off a long document first. What remains goes into a partly
filled window or a new one: of all fill levels it fits, the one after which the
sum of squared numbers of windows at each level is least. That keeps the levels
evenly spread, so that some window nearly always fits exactly. When a task ends,
documents in the windows still open are cut to fill each other up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, types as T

from wxlake.llm.common import documents, extended
from wxlake.llm.tokens import slices, tokenizer

WINDOW = 2048
END = 1
#: Ids that are handed over together.
BATCH_IDS = 1 << 20
PIECES = "start bigint, length bigint, ids array<int>, doc_tokens bigint, sequence_id bigint, offset bigint"


class SumOfSquares:
    """Open windows by fill level; ``put`` returns a window's items once it is full."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(size)]

    def put(self, item, length: int) -> list | None:
        # Moving a window from level h to h + length changes the sum of squares by this, halved.
        # Level 0 stands for a new window and level ``size`` for a closed one; neither counts.
        levels = np.arange(self.size - length + 1)
        gain = self.counts[length:] - self.counts[levels] + 1
        gain[0] = self.counts[length]
        gain[-1] = -self.counts[levels[-1]] if levels[-1] else 0
        gain[1:][self.counts[1: len(levels)] == 0] = np.iinfo(np.int64).max
        level = len(gain) - 1 - int(gain[::-1].argmin())
        items = self.open[level].pop() if level else []
        items.append(item)
        self.counts[level] -= level > 0
        if level + length == self.size:
            return items
        self.counts[level + length] += 1
        self.open[level + length].append(items)
        return None

    def rest(self) -> Iterator:
        """Items of the windows still open, fullest first."""
        for windows in reversed(self.open):
            for items in windows:
                yield from items


def _windows(documents: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    """Windows as lists of pieces (document, start, length), from pairs of document and length."""
    packer = SumOfSquares(size)
    for doc, length in documents:
        for start in range(0, length - size + 1, size):
            yield [(doc, start, size)]
        if left := length % size:
            if full := packer.put((doc, length - left, left), left):
                yield full
    window, room = [], size
    for doc, start, length in packer.rest():
        while length:
            take = min(room, length)
            window.append((doc, start, take))
            start, length, room = start + take, length - take, room - take
            if not room:
                yield window
                window, room = [], size
    # The last tokens of a task stand in windows of powers of two, which need no padding.
    room = 0
    total = sum(n for _, _, n in window)
    short = []
    for doc, start, length in window:
        while length:
            room = room or 1 << (total.bit_length() - 1)
            take = min(room, length)
            short.append((doc, start, take))
            start, length, room, total = start + take, length - take, room - take, total - take
            if not room:
                yield short
                short = []


def packed(docs: DataFrame, tokenizer_path: str, size: int = WINDOW, end: int = END) -> DataFrame:
    """Pieces of the rows of ``docs``, which has ``doc_id`` and ``text``, in windows of ``size`` ids.

    A row's ids are those of its text and then ``end``; a null or empty text is
    ``end`` alone. Each id lies in one piece. ``sequence_id`` names the window and
    ``offset`` the piece's place in it, so a window is its pieces' ``ids`` in order of
    ``offset``. Each task packs its own rows and holds only documents that have a
    piece in an open window. Repeated rows are packed each; other columns are left out.
    """

    def pack(batches):
        encoder = tokenizer(tokenizer_path)
        held: dict[int, tuple] = {}
        first = TaskContext.get().partitionId() << 33

        def sizes():
            at = 0
            for batch in batches:
                for part in slices(batch):
                    ids, ends = encoder.encode(part["text"], end)
                    for doc, a, b in zip(part["doc_id"].to_pylist(), ends[:-1], ends[1:]):
                        held[at] = (doc, ids[a:b].copy())
                        yield at, int(b - a)
                        at += 1

        out, left, ids_held = [], {}, 0
        for k, window in enumerate(_windows(sizes(), size)):
            offset = 0
            for at, start, length in window:
                doc, ids = held[at]
                out.append((doc, start, length, ids[start: start + length].astype(np.int32), len(ids), first + k, offset))
                offset += length
                ids_held += length
                left[at] = left.get(at, len(ids)) - length
                if not left[at]:
                    del held[at], left[at]
            if ids_held >= BATCH_IDS:
                yield _batch(out, schema)
                out, ids_held = [], 0
        yield _batch(out, schema)

    given = docs.select("doc_id", "text")
    schema = extended(given.schema, PIECES)
    schema = type(schema)([f for f in schema if f.name != "text"])
    return given.mapInArrow(pack, schema)


def _batch(rows: list[tuple], schema) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    kinds = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(kinds)], schema=kinds)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, over ids of four bytes each, in place of ``ids``."""
    at = pieces.columns.index("ids")
    schema = T.StructType([T.StructField("ids_crc32", T.LongType()) if f.name == "ids" else f for f in pieces.schema])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            values, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            columns = [*batch.columns]
            columns[at] = pa.array([crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return pieces.mapInArrow(summed, schema)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents in windows of 2048 tokens of the byte-level vocabulary, with checksums of the ids."""
    return with_checksums(packed(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
