"""Token ids in raw shard files, with constant-time access by document.

``write_store`` lays out a folder:

* ``shard-N.ids``: the ids of consecutive documents as little-endian integers and
  nothing else, in ascending order of their keys within and across shards
* ``index-N.npz``: for the keys whose hash falls in bucket N, a minimal perfect
  hash. Each key has a slot of its own, with a fingerprint of the key, the shard,
  where its ids begin there and how many they are
* ``store.json``: how many buckets there are, the bytes of an id, and the end id

A perfect hash sends every other key to some slot as well; the fingerprint tells.
"""

from __future__ import annotations

import io
import json
import os
import uuid
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from wxlake.llm.common import documents, staged
from wxlake.llm.hashing import mixed_bits
from wxlake.llm.tokens import slices, tokenizer
from wxlake.sources.tables import work_dir

END = 2
BUCKET_KEYS = 1_000_000
#: Ids that one task reads from a shard at a time.
STRETCH = 8_000_000
PLACE = "doc_id bigint, copy bigint, shard bigint, at bigint, n bigint"


class PerfectHash:
    """Slots 0 to n - 1 for n distinct hashes.

    At each level, hashes that are alone at their place in a bit array keep it; the
    others go on to the next level. A slot is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.cumsum(bits) - bits for bits in levels]
        self.first = np.cumsum([0, *(int(bits.sum()) for bits in levels)])

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed_bits(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels, rest = [], hashes
        while len(rest):
            size = 2 * len(rest) + 1
            at = cls._places(rest, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            rest = rest[~alone[at]]
            if len(levels) > 200:
                raise ValueError("two keys have the same hash")
        return cls(levels)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        out, rest = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        for level, bits in enumerate(self.levels):
            at = self._places(hashes[rest], level, len(bits))
            out[rest[bits[at]]] = self.first[level] + self.before[level][at[bits[at]]]
            rest = rest[~bits[at]]
        return out


def _hashes(table: pa.Table) -> np.ndarray:
    """Of each key with its number among equal keys; null is a key of its own."""
    key = table["doc_id"].combine_chunks()
    number = key.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    again = table["copy"].to_numpy().astype(np.uint64) * np.uint64(2) + key.is_null().to_numpy(zero_copy_only=False)
    return mixed_bits(mixed_bits(number) + again * np.uint64(0xC2B2AE3D27D4EB4F))


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or not uri.startswith("file:") else uri.replace("file:", "file://", 1))


def _put(files: fs.FileSystem, path: str, write) -> None:
    """A file appears whole or not at all, also when a task runs twice."""
    draft = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        write(out)
    files.move(draft, path)


def write_store(docs: DataFrame, uri: str, tokenizer_path: str, end: int = END) -> DataFrame:
    """Encode ``doc_id`` and ``text`` of ``docs`` into the new folder ``uri``; returns the keys stored.

    A row's ids are those of its text and then ``end``; null and empty texts are
    ``end`` alone. Of rows with equal keys, each is stored, and the column ``copy``
    of the returned keys numbers them from 0. Null keys come first. Other columns
    are left out. An empty table makes a store without documents.
    """

    def shard(batches):
        files, folder = _folder(uri)
        encoder, number, rows = tokenizer(tokenizer_path), TaskContext.get().partitionId(), []

        def write(out):
            at, last, copy = 0, (), 0
            for batch in batches:
                for part in slices(batch):
                    ids, ends = encoder.encode(part["text"], end)
                    out.write(ids.tobytes())
                    keys, copies = part["doc_id"].to_pylist(), []
                    for key in keys:
                        copy, last = (copy + 1 if (key,) == last else 0), (key,)
                        copies.append(copy)
                    n = np.diff(ends)
                    rows.append(pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.array(copies, pa.int64()), pa.array([number] * len(n), pa.int64()), pa.array(at + ends[:-1]), pa.array(n)],
                        ["doc_id", "copy", "shard", "at", "n"]))
                    at += len(ids)

        _put(files, f"{folder}/shard-{number}.ids", write)
        yield from rows

    keys = "doc_id bigint, copy bigint"
    stored = staged(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(shard, f"{keys}, shard bigint, at bigint, n bigint"),
        "token-places",
    )

    def index(table: pa.Table) -> pa.Table:
        hashes = _hashes(table)
        perfect = PerfectHash.build(hashes)
        order = np.argsort(perfect.slots(hashes))
        content = io.BytesIO()
        np.savez(content, fingerprint=(hashes[order] >> np.uint64(32)).astype(np.uint32), **{c: table[c].to_numpy()[order] for c in ("shard", "at", "n")},
                 **{f"level{i}": np.packbits(bits) for i, bits in enumerate(perfect.levels)}, sizes=[len(b) for b in perfect.levels])
        files, folder = _folder(uri)
        _put(files, f"{folder}/index-{table['bucket'][0]}.npz", lambda out: out.write(content.getvalue()))
        return table.select(["doc_id", "copy"])

    buckets = stored.count() // BUCKET_KEYS + 1
    done = staged(_in_buckets(stored, buckets).applyInArrow(index, keys), "token-keys")
    files, folder = _folder(uri)
    settings = {"buckets": buckets, "id_bytes": tokenizer(tokenizer_path).dtype.itemsize, "end": end}
    _put(files, f"{folder}/store.json", lambda out: out.write(json.dumps(settings).encode()))
    return done


def _in_buckets(keys: DataFrame, buckets: int):
    return keys.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(buckets))).groupBy("bucket")


def settings_of(uri: str) -> dict[str, int]:
    files, folder = _folder(uri)
    with files.open_input_file(f"{folder}/store.json") as f:
        return json.loads(f.read())


def places(keys: DataFrame, uri: str) -> DataFrame:
    """Look keys up in the index: shard, first id there and number of ids.

    ``keys`` has ``doc_id`` and, to reach further rows of a repeated one, ``copy``;
    without it the first is meant. Keys not stored are left out, apart from one in
    four billion, whose fingerprint agrees by chance. Keys asked for twice come twice.
    """
    copy = F.col("copy").cast("bigint") if "copy" in keys.columns else F.lit(0).cast("bigint")
    wanted = keys.select(F.col("doc_id").cast("bigint").alias("doc_id"), copy.alias("copy"))

    def look_up(table: pa.Table) -> pa.Table:
        files, folder = _folder(uri)
        path = f"{folder}/index-{table['bucket'][0]}.npz"
        if files.get_file_info(path).type == fs.FileType.NotFound:
            return none
        with files.open_input_file(path) as f:
            slots = np.load(io.BytesIO(f.read()))
        hashes = _hashes(table)
        at = PerfectHash([np.unpackbits(slots[f"level{i}"], count=n).astype(bool) for i, n in enumerate(slots["sizes"])]).slots(hashes)
        found = slots["fingerprint"][at] == (hashes >> np.uint64(32)).astype(np.uint32)
        out = table.select(["doc_id", "copy"])
        for c in ("shard", "at", "n"):
            out = out.append_column(c, pa.array(slots[c][at]))
        return out.filter(pa.array(found))

    none = pa.schema([(c, pa.int64()) for c in ("doc_id", "copy", "shard", "at", "n")]).empty_table()
    return _in_buckets(wanted, settings_of(uri)["buckets"]).applyInArrow(look_up, PLACE)


def _read(found: DataFrame, uri: str, column: str, kind: str, made) -> DataFrame:
    """``found`` with ``column``: what ``made`` returns for the ids of all documents in a stretch of a shard."""
    width = settings_of(uri)["id_bytes"]

    def read(table: pa.Table) -> pa.Table:
        files, folder = _folder(uri)
        at, n = table["at"].to_numpy(), table["n"].to_numpy()
        with files.open_input_file(f"{folder}/shard-{table['shard'][0]}.ids") as f:
            f.seek(int(at.min()) * width)
            ids = np.frombuffer(f.read(int((at + n).max() - at.min()) * width), f"<u{width}")
        return table.select(["doc_id", "copy", "shard", "at", "n"]).append_column(column, made([ids[a: a + k] for a, k in zip(at - at.min(), n)]))

    stretches = found.groupBy("shard", F.expr(f"at div {STRETCH}").alias("stretch"))
    return stretches.applyInArrow(read, f"{PLACE}, {column} {kind}")


def token_digests(found: DataFrame, uri: str) -> DataFrame:
    """The places ``found`` with ``ids_crc32``, the checksum of the ids that stand there."""
    return _read(found, uri, "ids_crc32", "bigint", lambda each: pa.array([crc32(ids.astype("<u4")) for ids in each], pa.int64()))


def token_ids(keys: DataFrame, uri: str) -> DataFrame:
    """The ids of the documents that ``keys`` names, as ``places`` takes them: doc_id, copy and ``ids``."""
    read = _read(places(keys, uri), uri, "ids", "array<bigint>", lambda each: pa.array(each, pa.list_(pa.int64())))
    return read.select("doc_id", "copy", "ids")


def stored_documents(spark, data_dir: str) -> DataFrame:
    """Store all documents' ids of the word-level vocabulary, then read every document back by its key."""
    uri, path = work_dir(spark, "token-store"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    keys = write_store(documents(spark, data_dir), uri, path)
    found = staged(places(keys, uri), "token-found")
    sizes = found.groupBy("shard").agg(F.sum("n").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    return token_digests(found, uri).join(first, "shard").select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), F.col("n").alias("n_tokens"), "ids_crc32"
    )
