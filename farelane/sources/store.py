"""A store of named Parquet tables under one shared root folder.

Layers (bronze, silver, history, gold, quality) are folders; a table is one or
more folders of files that never change. One record names the folders of every
table. Writing a table writes new folders first and a new record last, so a
table can be rebuilt from its own contents (an upsert reads the target it
replaces), and readers see either the old rows or the new ones.

Tables written inside ``run()`` share one record: they change together, or not
at all if the run fails or is stopped. The next run then starts from the tables
that the last whole one left. The newest record alone counts; older ones may be
deleted. The store assumes one writer at a time, and a second one gets an error.
"""

from __future__ import annotations

import datetime as _dt
import json
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECORDS = "_tables"


class TableStore:
    """Named, versioned Parquet tables under ``root``.

    ``on_change`` is called with the store and the (layer, name) of each table
    that has new rows: of all tables first, then after every record.
    """

    def __init__(self, spark: SparkSession, root: str,
                 on_change: Callable[[TableStore, list[tuple[str, str]]], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.on_change = on_change
        self._number, self._tables = self._newest()
        self._in_run = False
        self._lock = threading.RLock()
        self._tell({})

    # ------------------------------------------------------------ records

    def _files(self):
        """The file system of the root, and the folder of records in it."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{RECORDS}")
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        """The number of the newest record and the folders that it names for each table."""
        files, folder = self._files()
        if not files.exists(folder):
            return 0, {}
        numbers = [int(name[:-5]) for f in files.listStatus(folder) if (name := f.getPath().getName()).endswith(".json")]
        if not numbers:
            return 0, {}
        stream = files.open(self._record(folder, max(numbers)))
        try:
            return max(numbers), json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _record(self, folder, number: int, ending: str = "json"):
        return self.spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:09d}.{ending}")

    def _write_record(self) -> None:
        """Write the record under a passing name, then give it its own, which makes it count."""
        files, folder = self._files()
        draft, record = self._record(folder, self._number + 1, uuid.uuid4().hex), self._record(folder, self._number + 1)
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(self._tables).encode()))
        stream.close()
        if files.exists(record) or not files.rename(draft, record):
            raise RuntimeError(f"another writer has changed the tables under {self.root}")
        self._number += 1

    def _tell(self, before: dict[str, list[str]]) -> None:
        changed = [key for key in self.names() if self.folders(*key) != before.get("/".join(key))]
        if self.on_change and changed:
            self.on_change(self, changed)

    @contextmanager
    def run(self) -> Iterator[TableStore]:
        """A run whose tables all become current together at its end; a run inside another is part of it."""
        if self._in_run:
            yield self
            return
        before = dict(self._tables)
        self._in_run = True
        try:
            yield self
            if self._tables != before:
                self._write_record()
        except BaseException:
            self._tables = before
            raise
        finally:
            self._in_run = False
        self._tell(before)

    def _set(self, layer: str, name: str, folders: list[str]) -> None:
        with self._lock:
            before = dict(self._tables)
            self._tables[f"{layer}/{name}"] = folders
            if not self._in_run:
                try:
                    self._write_record()
                except BaseException:
                    self._tables = before
                    raise
                self._tell(before)

    # ------------------------------------------------------------ tables

    def base(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def data_folder(self, layer: str, name: str) -> str:
        """The fixed folder that a stream appends the table's rows to."""
        return f"{self.base(layer, name)}/data"

    def checkpoint(self, layer: str, name: str) -> str:
        """A stream checkpoint folder that belongs to one table."""
        return f"{self.root}/_checkpoints/{layer}/{name}"

    def names(self) -> list[tuple[str, str]]:
        """(layer, name) of every table."""
        return [tuple(key.split("/", 1)) for key in sorted(self._tables)]

    def exists(self, layer: str, name: str) -> bool:
        return f"{layer}/{name}" in self._tables

    def folders(self, layer: str, name: str) -> list[str]:
        """Where the table's current rows are."""
        if not self.exists(layer, name):
            raise LookupError(f"no table {layer}.{name} under {self.root}")
        return self._tables[f"{layer}/{name}"]

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.folders(layer, name))

    def _written(self, df: DataFrame, layer: str, name: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        folder = f"{self.base(layer, name)}/v-{stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        return folder

    def overwrite(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write ``df`` as the table's new rows and return them as stored."""
        self._set(layer, name, [self._written(df, layer, name)])
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Add a batch of rows to a table, creating the table on the first batch."""
        added = self._written(df, layer, name)
        self._set(layer, name, [*self._tables.get(f"{layer}/{name}", []), added])
        return self.read(layer, name)

    def adopt(self, folder: str, layer: str, name: str) -> DataFrame:
        """Make an existing folder of Parquet files (e.g. a stream sink) the current table."""
        if self._tables.get(f"{layer}/{name}") != [folder]:
            self._set(layer, name, [folder])
        return self.read(layer, name)

    def overwrite_all(self, tables: list[tuple[DataFrame, str, str]]) -> list[DataFrame]:
        """Write several independent tables at once, as concurrent Spark jobs; they change together."""
        if not tables:
            return []
        with self.run(), ThreadPoolExecutor(max_workers=len(tables)) as pool:
            return [f.result() for f in [pool.submit(self.overwrite, df, layer, name) for df, layer, name in tables]]
