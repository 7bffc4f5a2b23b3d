"""Exactly-once batch outputs for ``foreachBatch`` sinks.

Every micro-batch writes its outputs under a fresh attempt folder and then a
small commit marker naming that attempt.  Readers only see committed
attempts, so a replayed batch (after a crash or restart) writes a new attempt
and commits it at most once: nothing is read twice, nothing is lost, and no
file is ever deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mintaka.session import path_exists, read_text_file, write_text_file


class CommitLog:
    """Committed micro-batch outputs under one root folder."""

    # Markers are grouped in folders of this many batches; a full folder gets
    # a manifest holding all its markers, so readers list only the open folder.
    FOLDER_SIZE = 1000

    def __init__(self, spark: SparkSession, root: str, folder_size: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder_size = folder_size or self.FOLDER_SIZE
        # Markers and manifests never change once written, so each is read once.
        self._seen: dict[int, dict] = {}
        self._manifests: set[int] = set()

    def _folder(self, batch_id: int) -> int:
        return batch_id // self.folder_size

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{self._folder(batch_id):06d}/{batch_id:012d}"

    def _manifest(self, folder: int) -> str:
        return f"{self.root}/_commits/{folder:06d}.json"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, fs, path) -> list[str]:
        """Names in a folder, without hidden files that an interrupted write left."""
        return [n for n in (st.getPath().getName() for st in fs.listStatus(path)) if not n.startswith(".")]

    def is_committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, self._marker(batch_id))

    def new_attempt(self, batch_id: int) -> str:
        return f"{self.root}/batches/{batch_id:012d}-{uuid.uuid4().hex}"

    def commit(self, batch_id: int, attempt: str, ranges: dict[str, tuple] | None = None) -> None:
        """Publish a batch's attempt, with the value ranges its outputs cover.

        Ranges (for example the earliest and latest candle time) let later
        batches skip every committed batch that cannot hold a key they look up.
        The last batch of a folder also writes the folder's manifest.
        """
        body = {"attempt": attempt, "ranges": {k: list(v) for k, v in (ranges or {}).items()}}
        write_text_file(self.spark, self._marker(batch_id), json.dumps(body))
        if (batch_id + 1) % self.folder_size == 0:
            folder = self._folder(batch_id)
            self.markers(before=batch_id + 1)
            entries = {str(b): m for b, m in self._seen.items() if self._folder(b) == folder}
            if len(entries) == self.folder_size:
                write_text_file(self.spark, self._manifest(folder), json.dumps(entries))
                self._manifests.add(folder)

    def markers(self, before: int | None = None) -> list[dict]:
        """Committed batches, oldest first (optionally only those before a batch)."""
        p, fs = self._fs(f"{self.root}/_commits")
        if not fs.exists(p):
            return []
        entries = self._names(fs, p)
        manifests = {int(n[:-5]) for n in entries if n.endswith(".json")}
        folders = sorted(int(n) for n in entries if not n.endswith(".json"))
        for folder in folders:
            if before is not None and folder * self.folder_size >= before:
                break
            if folder in manifests:
                if folder not in self._manifests:
                    body = json.loads(read_text_file(self.spark, self._manifest(folder)))
                    self._seen.update({int(b): m for b, m in body.items()})
                    self._manifests.add(folder)
                continue
            fp, _ = self._fs(f"{self.root}/_commits/{folder:06d}")
            for b in map(int, self._names(fs, fp)):
                if b not in self._seen:
                    self._seen[b] = json.loads(read_text_file(self.spark, self._marker(b)))
        return [self._seen[b] for b in sorted(self._seen) if before is None or b < before]

    def attempts(self, before: int | None = None, overlapping: tuple[str, object, object] | None = None) -> list[str]:
        """Committed attempt folders, oldest batch first.

        ``overlapping=(name, lo, hi)`` keeps only batches whose recorded range
        ``name`` meets ``[lo, hi]`` (batches without that range are kept).
        """
        out = []
        for m in self.markers(before):
            if overlapping is not None:
                name, lo, hi = overlapping
                rng = m["ranges"].get(name)
                if rng is not None and (rng[0] is None or rng[1] < lo or rng[0] > hi):
                    continue
            out.append(m["attempt"])
        return out

    def _nothing(self, schema: T.StructType) -> DataFrame:
        """No rows; the limit tells Spark so, which then plans no join or union with them."""
        return self.spark.createDataFrame([], schema).limit(0)

    def latest(self, output: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """The given output of the most recent committed batch that wrote it."""
        for m in reversed(self.markers(before)):
            path = f"{m['attempt']}/{output}"
            if path_exists(self.spark, path):
                return self.spark.read.schema(schema).parquet(path)
        return self._nothing(schema)

    def read(
        self,
        output: str,
        schema: T.StructType,
        before: int | None = None,
        overlapping: tuple[str, object, object] | None = None,
    ) -> DataFrame:
        """One output of the committed batches, as a single DataFrame."""
        paths = [
            f"{a}/{output}"
            for a in self.attempts(before, overlapping)
            if path_exists(self.spark, f"{a}/{output}")
        ]
        if not paths:
            return self._nothing(schema)
        return self.spark.read.schema(schema).parquet(*paths)
