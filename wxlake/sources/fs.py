"""Thin helpers over the Hadoop FileSystem API for commit markers and
file moves (metadata operations only; data never passes the driver)."""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


#: File moves under way at a time; each is a metadata call.
MOVE_THREADS = 16
#: Names that Spark gives only to files, with or without the prefix of a batch.
_SURELY_FILE = re.compile(r"(part-\d{5,}-[^/]*|/_SUCCESS)$")


class Files:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        # Looked up once: each dot of such a name is a call to the JVM.
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def _fs(self, p):
        return p.getFileSystem(self._conf)

    def qualify(self, path: str) -> str:
        """The fully qualified form of ``path`` (scheme and authority added)."""
        p = self._path(path)
        return self._fs(p).makeQualified(p).toString()

    def exists(self, path: str) -> bool:
        p = self._path(path)
        return bool(self._fs(p).exists(p))

    def touch(self, path: str, text: str = "") -> None:
        p = self._path(path)
        out = self._fs(p).create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def put(self, path: str, text: str) -> None:
        """Write a small text file that appears whole or not at all."""
        draft = f"{path}.{uuid.uuid4().hex}"
        self.touch(draft, text)
        self.move(draft, path)

    def read_text(self, path: str) -> str:
        p = self._path(path)
        stream = self._fs(p).open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def glob(self, pattern: str) -> list[str]:
        """The files that match; one call brings all names, however many."""
        p = self._path(pattern)
        fs = self._fs(p)
        st = fs.globStatus(p)
        if not st:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(st)
        # "{a,b}": each path starts with the scheme, and no name in a path holds one.
        scheme = re.escape(paths[0].toString().split("/", 1)[0] + "/")
        found = re.split(f",(?={scheme})", self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1])
        return [f for f in found if _SURELY_FILE.search(f) or fs.getFileStatus(self._path(f)).isFile()]

    def mkdirs(self, path: str) -> None:
        p = self._path(path)
        self._fs(p).mkdirs(p)

    def move(self, src: str, dst: str) -> bool:
        """Rename ``src`` to ``dst`` unless ``dst`` already exists; a failed rename raises."""
        d = self._path(dst)
        self._fs(d).mkdirs(d.getParent())
        return self._rename(self._fs(d), src, dst)

    def _rename(self, fs, src: str, dst: str) -> bool:
        d = self._path(dst)
        if fs.exists(d):
            return False
        if not fs.rename(self._path(src), d):
            raise OSError(f"could not move {src} to {dst}")
        return True

    def move_all(self, moves: list) -> None:
        """Carry out (source, destination) moves; those done before are skipped."""
        if not moves:
            return
        fs = self._fs(self._path(moves[0][1]))
        with ThreadPoolExecutor(max_workers=MOVE_THREADS) as pool:
            list(pool.map(self.mkdirs, {dst.rsplit("/", 1)[0] for _, dst in moves}))
            list(pool.map(lambda m: self._rename(fs, *m), moves))

    def list_files(self, path: str) -> list[tuple[str, int]]:
        """(path, size) of every file below ``path``, recursively."""
        p = self._path(path)
        fs = self._fs(p)
        if not fs.exists(p):
            return []
        it = fs.listFiles(p, True)
        out = []
        while it.hasNext():
            s = it.next()
            out.append((s.getPath().toString(), int(s.getLen())))
        return out
