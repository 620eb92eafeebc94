"""Versioned parquet tables with an atomic commit log.

A table set is a folder of tables and a commit log. Each table is a list of
immutable segment folders (``<root>/<table>/seg-000007-1f3a.../``); each commit
(``<root>/_commits/000007.json``) records the segment list of every table. A
commit record is written to a temporary name and renamed into place, so it
appears whole or not at all, and it is written after all the data it names
(each segment is complete once Spark's job commit has run). So readers
always see a complete, consistent state: a run that stops before its commit
changes nothing, and several tables are replaced (or appended to) together or
not at all.

Replacing a table writes one new segment; appending adds a segment, so an
incremental load writes only its new rows. A plan never overwrites a path that
it reads, and no folder is ever overwritten or deleted. One writer per table
set is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMITS = "_commits"


class TableSet:
    """A folder of versioned tables sharing one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _committed(self) -> list[int]:
        fs, p = self._fs(f"{self.root}/{COMMITS}")
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                found.append(int(name[:-5]))
        return sorted(found)

    def _record(self) -> dict:
        commits = self._committed()
        if not commits:
            return {}
        fs, path = self._fs(f"{self.root}/{COMMITS}/{commits[-1]:06d}.json")
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def state(self) -> dict[str, list[str]]:
        """Table name to its segment folders, as of the latest commit."""
        return self._record().get("tables", {})

    def meta(self) -> dict:
        """The metadata stored with the latest commit (such as a stream batch id)."""
        return self._record().get("meta", {})

    def version(self) -> int:
        """Number of the latest commit, 0 before the first."""
        commits = self._committed()
        return commits[-1] if commits else 0

    def _next_number(self) -> int:
        return self.version() + 1

    def read(self, table: str) -> DataFrame | None:
        """The committed content of ``table``, or None if it was never committed."""
        record = self._record()
        if table not in record.get("schemas", {}):
            return None
        schema = StructType.fromJson(record["schemas"][table])
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{table}/{s}" for s in record["tables"][table]))

    def commit(self, replace: dict[str, DataFrame] | None = None,
               append: dict[str, DataFrame] | None = None, meta: dict | None = None) -> int:
        """Write new segments and publish them in one commit; returns the commit number.

        ``replace`` tables get one new segment as their whole content;
        ``append`` tables keep their segments and gain one more; ``meta`` is
        stored with the commit.
        """
        number = self._next_number()
        state = self.state()
        for name, df in (replace or {}).items():
            state[name] = [self._write(name, number, df)]
        for name, df in (append or {}).items():
            state[name] = state.get(name, []) + [self._write(name, number, df)]
        schemas = self._record().get("schemas", {}) | {
            name: df.schema.jsonValue() for name, df in {**(replace or {}), **(append or {})}.items()}
        record = json.dumps({"commit": number, "tables": state, "schemas": schemas, "meta": meta or {}})
        self._publish_record(number, record)
        return number

    def commit_written(self, writers: dict, meta: dict | None = None) -> int:
        """Publish segments written by the caller, replacing each named table.

        ``writers`` maps a table name to a function that writes its segment to
        the folder path it is given (for formats other than parquet).
        """
        number = self._next_number()
        state = self.state()
        for name, write in writers.items():
            segment = f"seg-{number:06d}-{uuid.uuid4().hex[:10]}"
            write(f"{self.root}/{name}/{segment}")
            state[name] = [segment]
        self._publish_record(number, json.dumps({"commit": number, "tables": state, "meta": meta or {}}))
        return number

    def segment_paths(self, table: str) -> list[str]:
        """Folder paths of the committed segments of ``table``."""
        return [f"{self.root}/{table}/{s}" for s in self.state().get(table, [])]

    def _publish_record(self, number: int, record: str) -> None:
        """Write the commit record under a temporary name, then rename it into place."""
        fs, final = self._fs(f"{self.root}/{COMMITS}/{number:06d}.json")
        _, temp = self._fs(f"{self.root}/{COMMITS}/.{number:06d}-{uuid.uuid4().hex[:10]}.tmp")
        out = fs.create(temp, False)
        try:
            out.write(bytearray(record.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(temp, final):
            raise RuntimeError(f"commit {number} of {self.root} already exists or could not be published")

    def _write(self, table: str, number: int, df: DataFrame) -> str:
        segment = f"seg-{number:06d}-{uuid.uuid4().hex[:10]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{table}/{segment}")
        return segment
