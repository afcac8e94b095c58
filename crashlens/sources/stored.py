"""Versioned Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Every write goes to a new subfolder and is committed once a numbered manifest in ``_versions``
lists it. Nothing is overwritten or deleted, so readers always see a consistent snapshot, and they
scan only the subfolders of the latest version. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.operators.joins import KeySet
from crashlens.operators.ranking import get_latest_per_key
from crashlens.runtime import collect_bounded, create_literal_df
from crashlens.sources import paths

MAX_PARTS = 16


class TablePart(NamedTuple):
    """A data subfolder, with its latest write number and its compaction group."""

    name: str
    number: int
    group: int


class TableVersion(NamedTuple):
    """A snapshot of the table after write ``number``. Compaction increments only ``serial``."""

    serial: int = -1
    number: int = -1
    schema: dict | None = None
    parts: Sequence[TablePart] = ()


class VersionedTable:
    """A table that is overwritten or appended to through sequential, numbered writes.

    Passing a stream's batch ID as the write number makes a write idempotent. With a ``schema``,
    the table reads as empty before its first write. Once a tier accumulates ``max_parts`` parts,
    they are compacted into one part in the next tier, so a million appends leave under 80 parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        max_parts: int = MAX_PARTS,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.max_parts = max_parts
        self._declared_schema = schema

    def version(self) -> TableVersion:
        """Return the latest version.

        Serials are contiguous, so an exponential search finds it without a directory listing.
        """

        def is_missing(serial: int) -> bool:
            return not paths.exists(self.spark, self._version_path(serial))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        serial = (
            bisect_left(
                range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
            )
            - 1
        )
        if serial < 0:
            return TableVersion()
        version = TableVersion(
            **json.loads(paths.read_text(self.spark, self._version_path(serial)))
        )
        return version._replace(parts=[TablePart(*part) for part in version.parts])

    def last_number(self) -> int:
        """Return the latest write number, or -1 if nothing has been written."""
        return self.version().number

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return paths.exists(self.spark, self._version_path(0))

    def superseded(self) -> list[str]:
        """List subfolders of old versions and aborted writes that a retention job may delete."""
        version = self.version()
        in_use = {part.name.partition("/")[0] for part in version.parts}
        names = paths.list_child_names(self.spark, self.folder, "[0-9]*-*")
        candidates = [
            name for name in names if int(name.partition("-")[0]) <= version.serial
        ]
        return [f"{self.folder}/{name}" for name in candidates if name not in in_use]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self.version()
        return self._read_parts(version, version.parts)

    def replace(
        self,
        df: DataFrame,
        write_number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``df``."""
        if version := self._numbered(df, write_number):
            self._write(df, version._replace(parts=()), partition_by=partition_by)

    def append(self, df: DataFrame, write_number: int | None = None) -> None:
        """Append ``df`` to the table."""
        self.compact()
        if version := self._numbered(df, write_number):
            self._write(df, version)

    def compact(self) -> None:
        """Compact the groups with at least ``max_parts`` parts, leaving the rest untouched."""
        version = self.version()
        group_sizes = Counter(part.group for part in version.parts)
        if to_compact := [
            part for part in version.parts if group_sizes[part.group] >= self.max_parts
        ]:
            retained = [
                part
                for part in version.parts
                if group_sizes[part.group] < self.max_parts
            ]
            tier = max(part.group for part in to_compact) + 1
            self._write(
                self._read_parts(version, to_compact),
                version._replace(parts=retained),
                tier,
            )

    def _numbered(self, df: DataFrame, write_number: int | None) -> TableVersion | None:
        """Return the current version with the new write number; ``None`` if already committed."""
        version = self.version()
        if write_number is not None and write_number <= version.number:
            # A replayed micro-batch must still run, or its state would not be committed.
            df.write.format("noop").mode("append").save()
            return None
        return version._replace(
            number=version.number + 1 if write_number is None else write_number
        )

    def _write(
        self,
        df: DataFrame,
        base: TableVersion,
        tier: int = 0,
        partition_by: Sequence[str] = (),
    ) -> None:
        serial = base.serial + 1
        part = TablePart(f"{serial:010d}-{uuid.uuid4().hex}", base.number, tier)
        parts = [*base.parts, *self._write_parts(df, part, partition_by)]
        version = TableVersion(serial, base.number, df.schema.jsonValue(), parts)
        paths.create_text_atomically(
            self.spark, self._version_path(serial), json.dumps(version._asdict())
        )

    def _write_parts(
        self, df: DataFrame, part: TablePart, partition_by: Sequence[str]
    ) -> list[TablePart]:
        df.write.parquet(
            f"{self.folder}/{part.name}", partitionBy=list(partition_by) or None
        )
        return [part]

    def _read_parts(
        self, version: TableVersion, parts: Sequence[TablePart]
    ) -> DataFrame:
        return self._scan(self._schema(version), parts)

    def _schema(self, version: TableVersion) -> StructType:
        if version.schema:
            return StructType.fromJson(version.schema).toNullable()
        if self._declared_schema is None:
            raise FileNotFoundError(f"No table has been written to {self.folder}.")
        return StructType.fromDDL(self._declared_schema)

    def _scan(self, schema: StructType, parts: Sequence[TablePart]) -> DataFrame:
        if not parts:
            return create_literal_df(self.spark, [], schema)
        folders = (paths.escape_glob(f"{self.folder}/{part.name}") for part in parts)
        return self.spark.read.schema(schema).parquet(*folders)

    def _version_path(self, serial: int) -> str:
        return f"{self.folder}/_versions/{serial:010d}.json"


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per integer key. Upserts write only the changed rows.

    Blocks of ``RANGE_WIDTH`` consecutive keys are assigned round-robin to ``RANGES`` key ranges,
    and every write is partitioned by key range. Reads return the latest row for each key. Lookups
    scan only the ranges of their keys, and compaction rewrites only frequently updated ranges.
    """

    RANGES = 1024
    RANGE_WIDTH = 2**20
    _RANGE, _WRITE = "key_range", "write_no"

    def __init__(
        self, spark: SparkSession, folder: str, key: str, max_parts: int = MAX_PARTS
    ):
        super().__init__(spark, folder, max_parts=max_parts)
        self.key = key

    def upsert(self, changes_df: DataFrame, write_number: int | None = None) -> None:
        """Insert or replace rows by key. Keys in ``changes_df`` must be unique."""
        if version := self._numbered(changes_df, write_number):
            self._write(changes_df, version)

    def lookup(self, keys: KeySet, columns: Sequence[str]) -> DataFrame:
        """Return the key column and ``columns`` of the current rows matching ``keys``."""
        ranges_df = keys.distinct.select(self._range()).distinct()
        ranges = {
            row[0] for row in collect_bounded(ranges_df, self.RANGES, "key ranges")
        }
        version = self.version()
        parts = [part for part in version.parts if part.group in ranges]
        matched_df = keys.pick(
            self._history(version, parts).select(self.key, self._WRITE, *columns)
        )
        if len(parts) > len({part.group for part in parts}):
            matched_df = get_latest_per_key(matched_df, self.key, [self._WRITE])
        return matched_df.drop(self._WRITE)

    def changes_after(self, write_number: int) -> DataFrame:
        """Return all rows upserted after ``write_number``, assuming no compaction has run since."""
        version = self.version()
        return self._scan(
            self._schema(version), [p for p in version.parts if p.number > write_number]
        )

    def _range(self) -> Column:
        return F.expr(f"pmod(`{self.key}` div {self.RANGE_WIDTH}, {self.RANGES})")

    def _history(self, version: TableVersion, parts: Sequence[TablePart]) -> DataFrame:
        return self._scan(self._schema(version).add(self._WRITE, "long"), parts)

    def _read_parts(
        self, version: TableVersion, parts: Sequence[TablePart]
    ) -> DataFrame:
        base_parts = set({part.group: part for part in reversed(parts)}.values())
        df = self._history(version, sorted(base_parts))
        if delta_parts := [part for part in parts if part not in base_parts]:
            changes_df = self._history(version, delta_parts)
            if len(delta_parts) > len({part.group for part in delta_parts}):
                changes_df = get_latest_per_key(changes_df, self.key, [self._WRITE])
            unchanged_df = df.join(changes_df.select(self.key), self.key, "left_anti")
            df = unchanged_df.unionByName(changes_df).select(*df.columns)
        return df.drop(self._WRITE)

    def _write_parts(
        self, df: DataFrame, part: TablePart, partition_by: Sequence[str]
    ) -> list[TablePart]:
        metadata_columns = {
            self._WRITE: F.lit(part.number).cast("long"),
            self._RANGE: self._range(),
        }
        partitioned_df = df.withColumns(metadata_columns).hint("rebalance", self._RANGE)
        folder = f"{self.folder}/{part.name}"
        writer = partitioned_df.sortWithinPartitions(self._RANGE, self.key).write
        writer.parquet(folder, partitionBy=self._RANGE)
        return [
            TablePart(f"{part.name}/{name}", part.number, int(name.partition("=")[2]))
            for name in paths.list_child_names(self.spark, folder, f"{self._RANGE}=*")
        ]


def overwrite_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, folder)
    table.replace(df, partition_by=partition_by)
    return table.read()
