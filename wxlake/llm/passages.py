"""Passages of many words that occur more than once in a corpus, and texts without them.

A window is so many consecutive words. Its minimiser is the group of ``SEED`` words
in it with the least hash, the first of these. Consecutive windows that share a
minimiser travel as one packed string, a super-k-mer, to the bucket named by it.
Equal windows have equal minimisers, so each bucket sorts its windows and finds
exactly those that occur again. A minimiser that no other string shares has no equal
windows, and its string stays at home.

Texts that share a very common passage would crowd one bucket. In a bucket of over ``CROWD``
strings, equal ones are counted first, and then the windows of different ones by their digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from wxlake.llm.common import documents, extended, staged
from wxlake.llm.hashing import mixed_bits, word_hashes

#: Words in a minimiser. Fewer make longer strings; more are shared by chance less often.
SEED = 8
#: The most strings that a bucket compares at once; they take about 200 MB of a task.
CROWD = 50_000
#: Words that a task compares at a time, in whole buckets.
TOGETHER = 1 << 20
_FACTORS = np.random.default_rng(35).integers(1, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
_KEY = ["place", "doc_id"]


def _hashed(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values."""
    n = max(0, len(values) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out += values[k: k + n] * _FACTORS[k % 256] ** np.uint64(k // 256 + 1)
    return mixed_bits(out)


def _strings_of(hashes: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Super-k-mers of consecutive texts: text, first word, number of windows and minimiser of each."""
    seed = min(SEED, size)
    n = len(hashes) - size + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int32, np.int64))
    seeds = _hashed(hashes, seed)
    at = np.arange(n) + np.lib.stride_tricks.sliding_window_view(seeds, size - seed + 1).argmin(axis=1)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    whole = text[:n] == text[size - 1:]
    first = whole.copy()
    first[1:] &= ~whole[:-1] | (at[1:] != at[:-1])
    begins = np.flatnonzero(first)
    windows = np.diff(np.append(np.cumsum(whole)[begins] - 1, whole.sum()))
    return text[begins], (begins - ends[text[begins]]).astype(np.int32), windows.astype(np.int32), seeds[at[begins]].view(np.int64)


def _super_kmers(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for hashes, ends in word_hashes(batch["text"]):
            text, first, windows, minimiser = _strings_of(hashes, ends, size)
            at = pa.array(text + done)
            yield pa.RecordBatch.from_arrays(
                [batch["place"].take(at), batch["doc_id"].take(at), pa.array(first), pa.array(windows), pa.array(minimiser)],
                [*_KEY, "first", "windows", "minimiser"],
            )
            done += len(ends) - 1


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The words of each listed super-k-mer as one string."""
    for batch in batches:
        for k in range(0, batch.num_rows, 200):
            part = batch.slice(k, 200)
            row, first, minimiser, packed = [], [], [], []
            for i, (text, strings) in enumerate(zip(part["text"].cast(pa.binary()).to_pylist(), part["strings"].to_pylist())):
                words = text.split()
                for s in strings:
                    row.append(i)
                    first.append(s["first"])
                    minimiser.append(s["minimiser"])
                    packed.append(b" ".join(words[s["first"]: s["first"] + s["windows"] + size - 1]))
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part["place"].take(at), part["doc_id"].take(at), pa.array(first, pa.int32()), pa.array(minimiser, pa.int64()), pa.array(packed, pa.binary())],
                [*_KEY, "first", "minimiser", "packed"],
            )


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A digest of every window of the packed strings, as often as its string occurs."""
    for batch in batches:
        for k in range(0, batch.num_rows, 2000):
            part = batch.slice(k, 2000)
            row, at, digests = [], [], []
            for i, packed in enumerate(part["packed"].to_pylist()):
                words = packed.split()
                for a in range(len(words) - size + 1):
                    row.append(i)
                    at.append(a)
                    digests.append(blake2b(b" ".join(words[a: a + size]), digest_size=16).digest())
            rows = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part["name"].take(rows), part["copies"].take(rows), pa.array(at, pa.int32()), pa.array(digests, pa.binary())], ["name", "copies", "at", "digest"])


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of complete buckets, each of about ``TOGETHER`` words; batches are sorted by minimiser."""
    held, words = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch["minimiser"].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if words > TOGETHER and (last or held[-1]["minimiser"][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, words, batch = [], 0, batch.slice(last)
        held.append(batch)
        words += batch["packed"].nbytes // 6
    if held:
        yield pa.Table.from_batches(held)


def _equal_neighbours(ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``ids`` have an equal one among those at ``starts``. Hashes sort them, and the words themselves decide."""
    hashes = _hashed(mixed_bits(ids.astype(np.uint64) + np.uint64(1)), size)[starts]
    order = np.argsort(hashes, kind="stable")
    near = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    a, b = starts[order[near]], starts[order[near + 1]]
    equal = np.ones(len(near), bool)
    for k in range(size):
        equal &= ids[a + k] == ids[b + k]
    found = np.zeros(len(starts), bool)
    if equal.all():
        found[order[near]] = found[order[near + 1]] = True
        return found
    rows = np.unique(np.concatenate([near, near + 1]))
    _, group, count = np.unique(ids[starts[order[rows]][:, None] + np.arange(size)], axis=0, return_inverse=True, return_counts=True)
    found[order[rows]] = count[group.ravel()] > 1
    return found


def _found_again(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Stretches of words covered by windows that their bucket has more than once."""
    for table in _whole_buckets(batches):
        table = table.combine_chunks()
        words = pc.split_pattern(table["packed"].combine_chunks().cast(pa.large_string()), " ")
        lengths = pc.list_value_length(words).to_numpy()
        ids = words.flatten().dictionary_encode().indices.to_numpy()
        ends = np.cumsum(lengths)
        row = np.repeat(np.arange(len(lengths)), lengths - size + 1)
        within = np.arange(len(row)) - np.repeat(np.cumsum(lengths - size + 1) - (lengths - size + 1), lengths - size + 1)
        again = _equal_neighbours(ids, (ends - lengths)[row] + within, size)
        row, within = row[again], within[again]
        begins = np.ones(len(row), bool)
        begins[1:] = (row[1:] != row[:-1]) | (within[1:] != within[:-1] + 1)
        stops = np.append(begins[1:], True)[: len(row)]
        at, first = pa.array(row[begins]), table["first"].to_numpy()[row[begins]]
        yield pa.RecordBatch.from_arrays(
            [*(table[k].combine_chunks().take(at) for k in _KEY),
             pa.array(first + within[begins], pa.int32()), pa.array(first + within[stops] + size, pa.int32())],
            [*_KEY, "a", "b"],
        )


def _cut(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their stretches, nor the white space behind these."""
    for batch in batches:
        texts, n_words, n_removed = [], [], []
        for text, stretches in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["stretches"].to_pylist()):
            words = (text or b"").split()
            gone = np.zeros(len(words), bool)
            for s in stretches or ():
                gone[s["a"]: s["b"]] = True
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            texts.append(_without(text, words, gone) if gone.any() else text)
        columns = [pa.array(texts, pa.binary()).cast(pa.string()) if c == "text" else batch[c] for c in names]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], [*names, "n_words", "n_removed"])


def _without(text: bytes, words: list[bytes], gone: np.ndarray) -> bytes:
    begins, at = [], 0
    for w in words:
        begins.append(at := text.index(w, at))
        at += len(w)
    begins.append(len(text))
    edges = np.flatnonzero(np.diff(gone, prepend=True, append=True))
    kept = [text[begins[a]: begins[b]] for a, b in zip(edges[::2], edges[1::2])]
    return (text[: begins[0]] if not gone[0] else b"") + b"".join(kept)


def without_repeated_passages(docs: DataFrame, size: int = 50, crowd: int = CROWD) -> DataFrame:
    """The rows of ``docs`` without the words of passages that occur more than once, with ``n_words`` and ``n_removed``.

    ``docs`` has ``doc_id`` and ``text``. A passage is ``size`` or more consecutive words that begin anywhere
    else too, in the same text or another; all its occurrences go. Words compare as they are, and white space
    does not count. Null texts stay null and have no words. Repeated rows repeat each other's passages. Other
    columns pass through, except ``n_words`` and ``n_removed``, which are replaced.
    """
    given = docs.drop("n_words", "n_removed")
    # Rows that agree in both number and text have the same passages, so they share a place.
    others = [c for c in given.columns if c not in ("doc_id", "text")]
    rest = [F.struct(*others).alias("rest")] if others else []
    placed = given.select(F.xxhash64("doc_id", "text").alias("place"), "doc_id", "text", *rest)
    key = placed.schema["doc_id"].dataType.simpleString()
    strings = staged(
        placed.where("text IS NOT NULL").select(*_KEY, "text").mapInArrow(
            partial(_super_kmers, size=size), f"place bigint, doc_id {key}, first int, windows int, minimiser bigint"),
        "super-k-mers",
    )
    met = staged(strings.groupBy("minimiser").agg(F.count("*").alias("members")).where("members > 1"), "shared-minimisers")
    shared = strings.join(met, "minimiser")

    def packed(which: str) -> DataFrame:
        listed = shared.where(which).groupBy(*_KEY).agg(F.collect_set(F.struct("first", "windows", "minimiser")).alias("strings"))
        # The same rows as in the last join, so that Spark shuffles the texts once.
        return _at_place(placed, listed, "inner").mapInArrow(
            partial(_packed, size=size), f"place bigint, doc_id {key}, first int, minimiser bigint, packed binary")

    met_again = packed(f"members <= {crowd}").repartition("minimiser").sortWithinPartitions("minimiser")
    found = met_again.mapInArrow(partial(_found_again, size=size), f"place bigint, doc_id {key}, a int, b int").select(
        *_KEY, F.array(F.struct("a", "b")).alias("stretches"))
    if not met.where(f"members > {crowd}").isEmpty():
        found = found.unionByName(_found_in_crowds(packed(f"members > {crowd}").withColumn("name", F.md5("packed")), size))
    stretches = found.groupBy(*_KEY).agg(F.flatten(F.collect_list("stretches")).alias("stretches"))
    whole = placed.drop("place")
    return _at_place(placed, stretches, "left").mapInArrow(
        partial(_cut, names=whole.columns), extended(whole.schema, "n_words bigint, n_removed bigint")
    ).select(*(F.col(f"rest.`{c}`" if c in others else c) for c in given.columns), "n_words", "n_removed")


def _found_in_crowds(strings: DataFrame, size: int) -> DataFrame:
    """As ``_found_again``, for packed strings with a ``name``. Equal strings are judged once, and their windows one by one."""
    kinds = strings.groupBy("name", "packed").agg(F.count("*").alias("copies"))
    windows = kinds.mapInArrow(partial(_windows, size=size), "name string, copies bigint, at int, digest binary")
    again = windows.groupBy("digest").agg(F.sum("copies").alias("n")).where("n > 1")
    spots = windows.join(again, "digest", "left_semi").groupBy("name").agg(F.collect_list("at").alias("spots"))
    stretch = lambda at: F.struct((F.col("first") + at).alias("a"), (F.col("first") + at + size).alias("b"))
    return strings.select(*_KEY, "first", "name").join(spots, "name").select(*_KEY, F.transform("spots", stretch).alias("stretches"))


def _at_place(rows: DataFrame, more: DataFrame, how: str) -> DataFrame:
    """``rows`` with the last column of ``more`` for the same place; a missing number equals itself."""
    other = more.toDF("other_place", "other_id", more.columns[-1])
    same = (F.col("place") == F.col("other_place")) & F.col("doc_id").eqNullSafe(F.col("other_id"))
    return rows.join(other, same, how).drop("other_place", "other_id")


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur again, as a digest of its words."""
    left = without_repeated_passages(documents(spark, data_dir).select("doc_id", "text"), size=35)
    # Runs of white space become one space, and none stays at either end.
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
