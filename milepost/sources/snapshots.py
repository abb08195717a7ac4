"""Versioned table storage with atomic multi-table commits.

Parquet cannot be updated in place, so each change is written to a new folder, called a *part*. A
version is a small JSON manifest listing the parts of each table. The manifest is written last, so
interrupted writes are never visible and earlier versions remain readable. Only one job at a time
may publish to a folder.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.concurrency import map_concurrently
from milepost.sources.files import HadoopFileSystem
from milepost.sources.scratch import OutputPath, resolve_output_folder

# Tiered compaction: merge this many parts into one when they hold the same number of changes. This
# keeps the part count low however often a table changes, while limiting write amplification.
PARTS_PER_MERGE = 16


@dataclass
class Append:
    """Rows to append to a table."""

    rows: DataFrame


@dataclass
class Upsert:
    """Rows to upsert on a non-null ``key``, plus optional other keys to delete."""

    rows: DataFrame
    key: list[str]
    deleted: DataFrame | None = None


# A plain DataFrame overwrites the whole table.
TableChange = DataFrame | Append | Upsert


@dataclass
class _TableEntry:
    """A table's entry in a version manifest.

    ``parts`` maps each folder, oldest first, to its change count. If ``key`` is set, all parts
    after the first contain upserts and have the extra columns ``_version`` and ``_deleted``.
    """

    schema: dict
    parts: dict[str, int]
    key: list[str] | None = None


class SnapshotStore:
    """Versioned tables stored in one folder.

    ``version`` is the latest version (0 if none), and ``last_batch`` is the ID of the last
    committed streaming batch (-1 if none). ``sources`` lists the input folders that these versions
    were derived from, most recent first.
    """

    def __init__(self, spark: SparkSession, folder: OutputPath = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        self._files = HadoopFileSystem(spark)
        names = self._files.names_in(f"{self.folder}/versions")
        committed = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.version = max(committed, default=0)
        latest_state = self._load(self.version) if committed else (-1, {}, [])
        self.last_batch, self._tables, self.sources = latest_state

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table as of the given version, defaulting to the latest."""
        tables = self._tables if version is None else self._load(version)[1]
        return self._rows(tables[name])

    def read_or(self, name: str, initial: DataFrame) -> DataFrame:
        return self.read(name) if name in self else initial

    def publish(
        self,
        changes: dict[str, TableChange],
        version: int | None = None,
        batch: int | None = None,
    ) -> SnapshotStore:
        """Commit ``changes`` as a new version. All other tables carry over unchanged."""
        version = self.version + 1 if version is None else version
        batch = self.last_batch if batch is None else batch
        if version <= self.version:
            raise FileExistsError(
                f"{self.folder} has already reached version {version}"
            )

        def write_table(name: str) -> tuple[str, _TableEntry]:
            return name, self._merged(name, self._changed(name, changes[name], version))

        tables = self._tables | dict(map_concurrently(self.spark, write_table, changes))
        entries = {name: asdict(tables[name]) for name in tables}
        manifest = {"batch": batch, "tables": entries, "sources": self.sources}
        self._files.create_text(self._listing_path(version), json.dumps(manifest))
        self.version, self.last_batch, self._tables = version, batch, tables
        return self

    def _listing_path(self, version: int) -> str:
        return f"{self.folder}/versions/{version:08d}.json"

    def _load(self, version: int) -> tuple[int, dict[str, _TableEntry], list[str]]:
        manifest = json.loads(self._files.read_text(self._listing_path(version)))
        tables = {
            name: _TableEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return manifest["batch"], tables, manifest.get("sources", [])

    def _write_part(self, name: str, df: DataFrame) -> str:
        part = f"{name}/{uuid4().hex}"
        df.write.parquet(f"{self.folder}/{part}")
        return part

    def _changed(self, name: str, change: TableChange, version: int) -> _TableEntry:
        df = change if isinstance(change, DataFrame) else change.rows
        if isinstance(change, DataFrame) or name not in self:
            return _TableEntry(df.schema.jsonValue(), {self._write_part(name, df): 1})

        table = self._tables[name]
        key = change.key if isinstance(change, Upsert) else None
        if len(table.parts) > 1 and key != table.key:
            raise ValueError(
                f"{name} cannot mix appends and upserts, or upserts by different keys"
            )
        if key:
            df = df.withColumn("_deleted", F.lit(False))
            if change.deleted is not None:
                tombstones = change.deleted.select(*key, F.lit(True).alias("_deleted"))
                df = df.unionByName(tombstones, allowMissingColumns=True)
            df = df.withColumn("_version", F.lit(version).cast("bigint"))
        return _TableEntry(
            table.schema, table.parts | {self._write_part(name, df): 1}, key
        )

    def _merged(self, name: str, table: _TableEntry) -> _TableEntry:
        parts = list(table.parts.items())
        older_parts = dict(parts[:-PARTS_PER_MERGE])
        recent_parts = dict(parts[-PARTS_PER_MERGE:])
        if len(recent_parts) < PARTS_PER_MERGE or len(set(recent_parts.values())) > 1:
            return table
        if table.key and older_parts:
            df = self._latest_upserts(table, list(recent_parts))
        else:
            df = self._rows(replace(table, parts=recent_parts))
        compacted_part = {self._write_part(name, df): sum(recent_parts.values())}
        return self._merged(name, replace(table, parts=older_parts | compacted_part))

    def _scan(self, schema: StructType, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )

    def _latest_upserts(self, table: _TableEntry, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        upserts = self._scan(
            schema.add("_deleted", "boolean").add("_version", "long"), parts
        )
        # Keep the key columns outside the struct so that filters on them are pushed down.
        latest = F.max_by(F.struct(*upserts.drop(*table.key).columns), "_version")
        return (
            upserts.groupBy(*table.key)
            .agg(latest.alias("row"))
            .select(*table.key, "row.*")
        )

    def _rows(self, table: _TableEntry) -> DataFrame:
        schema, (base_part, *delta_parts) = (
            StructType.fromJson(table.schema),
            table.parts,
        )
        if not (table.key and delta_parts):
            return self._scan(schema, [base_part, *delta_parts])
        changed_keys = self._scan(schema, delta_parts).select(*table.key)
        unchanged = self._scan(schema, [base_part]).join(
            changed_keys, table.key, "left_anti"
        )
        upserted = self._latest_upserts(table, delta_parts).filter("NOT _deleted")
        return unchanged.select(*schema.names).union(upserted.select(*schema.names))


def write_snapshot(
    df: DataFrame, name: str, store: SnapshotStore, version: int | None = None
) -> DataFrame:
    """Publish ``df`` as a new version of one table and read it back."""
    return store.publish({name: df}, version).read(name)
