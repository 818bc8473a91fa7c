"""Exactly-once batch commits into the partitioned table.

``foreachBatch`` runs a batch at least once. Each batch is therefore
committed in four idempotent steps:

1. stage: write the batch's rows under ``_staging/<tag>-<batch>/attempt-*``;
   an attempt that finished (``_SUCCESS``) is reused on replay, an
   unfinished one is ignored (paths starting with '_' are invisible);
2. publish: list the staged files' moves into their partition directories in
   ``moves.json``, then carry them out; a replay works from the same list and
   skips files already moved;
3. register: add the touched partitions (taken from that list, no extra pass
   over the data or the table) to the catalog;
4. mark: write ``_commits/<tag>-<batch>``. A replay of a marked batch does
   nothing.

A batch is visible to catalog readers only after step 3, and complete only
after step 4; nothing is ever written twice, so a replay adds no rows.
"""

from __future__ import annotations

import json
import urllib.parse
import uuid

from pyspark.sql import DataFrame, SparkSession

from wxlake import spec
from wxlake.operators import table as tbl
from wxlake.sources.fs import Files


def _partition_value(text: str, numeric: bool):
    if text == spec.NULL_PARTITION_DIR:
        return None
    text = urllib.parse.unquote(text)
    return int(text) if numeric else text


def keys_of_dir(rel_dir: str) -> tuple:
    """(country_code, year, month) of a 'country_code=C/year=Y/month=M' path."""
    parts = dict(p.split("=", 1) for p in rel_dir.strip("/").split("/"))
    return (
        _partition_value(parts["country_code"], False),
        _partition_value(parts["year"], True),
        _partition_value(parts["month"], True),
    )


class TableCommitter:
    """Commits DataFrames of table rows into ``table`` once per batch id."""

    def __init__(self, spark: SparkSession, table: str, location: str, tag: str = "stream",
                 columns=spec.TABLE_COLUMNS):
        self.spark = spark
        self.table = table
        self.files = Files(spark)
        self.location = self.files.qualify(location.rstrip("/"))
        self.tag = tag
        self.columns = tuple(columns)

    def marker(self, batch_id: int) -> str:
        return f"{self.location}/_commits/{self.tag}-{batch_id}"

    def is_committed(self, batch_id: int) -> bool:
        return self.files.exists(self.marker(batch_id))

    def _stage(self, rows: DataFrame, batch_id: int) -> str:
        base = f"{self.location}/_staging/{self.tag}-{batch_id}"
        finished = sorted(self.files.glob(f"{base}/attempt-*/_SUCCESS"))
        if finished:
            return finished[0].rsplit("/", 1)[0]
        attempt = f"{base}/attempt-{uuid.uuid4().hex[:12]}"
        tbl.write_partitioned(rows, attempt, mode="errorifexists", columns=self.columns)
        return attempt

    def _moves(self, rows: DataFrame, batch_id: int) -> list:
        """The batch's file moves, staging its rows unless that was done before."""
        listed = f"{self.location}/_staging/{self.tag}-{batch_id}/moves.json"
        if not self.files.exists(listed):
            attempt = self._stage(rows, batch_id)
            moves = []
            for path in self.files.glob(f"{attempt}/country_code=*/year=*/month=*/part-*"):
                rel_dir, name = path[len(attempt) + 1:].rsplit("/", 1)
                moves.append((path, f"{self.location}/{rel_dir}/{self.tag}-b{batch_id}-{name}"))
            self.files.put(listed, json.dumps(moves))
        return json.loads(self.files.read_text(listed))

    def commit(self, rows: DataFrame, batch_id: int) -> bool:
        """Commit one batch; returns False when it was committed before."""
        if self.is_committed(batch_id):
            return False
        moves = self._moves(rows, batch_id)
        self.files.move_all(moves)
        keys = {keys_of_dir(to[len(self.location) + 1:].rsplit("/", 1)[0]) for _, to in moves}
        tbl.register_partitions(self.spark, self.table, list(keys))
        self.files.touch(self.marker(batch_id), json.dumps({"batch_id": batch_id, "partitions": len(keys)}))
        return True

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        self.commit(rows, batch_id)


class GroupCommitter:
    """Commits small batches in groups, so that not each of them leaves a file in every partition it touches.

    A batch's rows are first written down as they are, once. ``publish`` then commits all
    batches that wait, in the name of the last one: its marker covers those before it too.
    It runs after every ``size`` batches; whoever runs the stream calls it at the end.
    A run that was cut short leaves its batches waiting, and the next one publishes them.
    """

    def __init__(self, committer: TableCommitter, size: int = 500):
        self.committer, self.size, self.files = committer, size, committer.files
        self.folder = f"{committer.location}/_waiting/{committer.tag}"

    def _ids(self, pattern: str) -> set[int]:
        found = (p.rsplit("/", 2)[-2 if pattern.endswith("moves.json") else -1] for p in self.files.glob(f"{self.committer.location}/{pattern}"))
        return {int(name.rsplit("-", 1)[1]) for name in found}

    def is_committed(self, batch_id: int) -> bool:
        return batch_id <= max(self._ids(f"_commits/{self.committer.tag}-*"), default=-1)

    def _waiting(self) -> dict[int, str]:
        """The folder of each batch that is written down and not committed. Of several attempts, one counts."""
        last = max(self._ids(f"_commits/{self.committer.tag}-*"), default=-1)
        found = sorted(self.files.glob(f"{self.folder}/*/attempt-*/_SUCCESS"), reverse=True)
        return {int(p.rsplit("/", 3)[1]): p.rsplit("/", 1)[0] for p in found if int(p.rsplit("/", 3)[1]) > last}

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        waiting = self._waiting()
        if batch_id not in waiting and not self.is_committed(batch_id):
            rows.select(*self.committer.columns).write.parquet(f"{self.folder}/{batch_id}/attempt-{uuid.uuid4().hex[:12]}")
        if len({*waiting, batch_id}) >= self.size:
            self.publish()

    def publish(self) -> None:
        tag = self.committer.tag
        # A group that had begun to enter the table is finished as it was.
        for begun in sorted(self._ids(f"_staging/{tag}-*/moves.json") - self._ids(f"_commits/{tag}-*")):
            self.committer.commit(None, begun)
        if waiting := self._waiting():
            schema = self.committer.spark.table(self.committer.table).select(*self.committer.columns).schema
            self.committer.commit(self.committer.spark.read.schema(schema).parquet(*waiting.values()), max(waiting))

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        self.commit(rows, batch_id)
