"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses data if a job fails between the delete and the write. Instead,
each change is written to a new directory and committed by a numbered JSON manifest listing the
directories that make up the table. Until that manifest exists, readers and reruns see the previous
version. Each table supports only one writer at a time.
"""

import dataclasses
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import CheckpointError, ConcurrentWriteError, MissingInputError
from riskloom.functions.sql import over, with_columns
from riskloom.sources.files import Location

VERSIONS_DIR = "versions"


@dataclasses.dataclass(frozen=True)
class Version:
    """The manifest of a table version. Version 0 means the table has never been written.

    If ``keys`` is set, reads return only the row from each key's latest micro-batch.
    """

    number: int = 0
    schema: dict | None = None
    folders: list[str] = dataclasses.field(default_factory=list)
    batch_id: int = -1
    keys: list[str] = dataclasses.field(default_factory=list)


class VersionedTable:
    """A table that supports atomic appends, full overwrites and partition overwrites."""

    partition_by: Sequence[str] = ()
    write_options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)
        self._made: set[str] = set()

    def exists(self) -> bool:
        return self._current().number > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given top-level partitions."""
        version = self._current()
        if partitions is not None:
            folders = [
                name
                for name in version.folders
                if _parse_partition_value(name) in partitions
            ]
            version = dataclasses.replace(version, folders=folders)
        return self._rows(version).drop("batch_id")

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed. Only the latest may be replayed."""
        last_batch_id = self._current().batch_id
        if batch_id < last_batch_id:
            raise CheckpointError(
                f"{self._root} is at batch {last_batch_id}, but the stream at {batch_id}"
            )
        return batch_id == last_batch_id

    def partitions(self) -> set[str]:
        """Return the top-level partition values as they appear in directory names."""
        return {_parse_partition_value(folder) for folder in self._current().folders}

    def folder_pattern(self) -> str:
        """Return a glob matching the current version's directories, for streaming reads."""
        return f"{self._root}/{{{','.join(self._current().folders) or 'none'}}}"

    def overwrite(self, df: DataFrame, batch_id: int = -1) -> None:
        base_version = self._current()
        self._commit(base_version, df.schema, self._write(df), batch_id)

    def append(self, df: DataFrame) -> None:
        self.replace(df, partitions=())

    def replace(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Drop the given top-level partitions and append ``df`` without rewriting other data."""
        base_version = self._current()
        retained_folders = [
            folder
            for folder in base_version.folders
            if _parse_partition_value(folder) not in partitions
        ]
        self._commit(base_version, df.schema, retained_folders + self._write(df))

    def reclaim(self) -> None:
        """Delete obsolete data and manifests, limited to those written by this instance."""
        current_version = self._current()
        for name in self._made - {
            *current_version.folders,
            _version_file(current_version.number),
        }:
            (self._root / name).remove()
            self._made.remove(name)

    def unused_folders(self) -> list[str]:
        """List directories the table no longer references, for the storage owner to delete."""
        referenced_folders = set(self._current().folders)
        write_dirs = [f"data/{name}" for name in (self._root / "data").children()]
        folders = [
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        ]
        return [
            f"{self._root}/{folder}"
            for folder in folders
            if folder not in referenced_folders
        ]

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df

    def _current(self) -> Version:
        version_files = (self._root / VERSIONS_DIR).children()
        if not version_files:
            return Version()
        return Version(
            **(self._root / f"{VERSIONS_DIR}/{version_files[-1]}").read_json()
        )

    def _rows(self, version: Version) -> DataFrame:
        if version.schema is None:
            raise MissingInputError(f"no table at {self._root}")
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema)
        if version.folders:
            reader = reader.option("basePath", f"{self._root}/data")
        paths = [f"{self._root}/{folder}" for folder in version.folders]
        df = reader.parquet(*paths).selectExpr(*schema.names)
        if not version.keys or len(paths) < 2:
            return df
        row_number_expr = f"row_number() {over(version.keys, 'batch_id DESC')}"
        return with_columns(df, _age=row_number_expr).filter("_age = 1").drop("_age")

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"data/write_id=w{uuid.uuid4().hex}"
        writer = self._arrange(df).write.options(**self.write_options)
        writer.partitionBy(*self.partition_by).parquet(f"{self._root}/{write_dir}")
        folders = self._folders_of(write_dir)
        self._made.update(folders)
        return folders

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        return [f"{write_dir}/{name}" for name in (self._root / write_dir).children()]

    def _commit(
        self,
        base_version: Version,
        schema: StructType,
        folders: list[str],
        batch_id: int = -1,
    ) -> None:
        if self._current().number != base_version.number:
            raise ConcurrentWriteError(
                f"{self._root} changed during this write; run it again"
            )
        version = Version(
            base_version.number + 1,
            schema.jsonValue(),
            folders,
            batch_id,
            base_version.keys,
        )
        (self._root / _version_file(version.number)).create_json(
            dataclasses.asdict(version)
        )
        self._made.add(_version_file(version.number))


class UpsertTable(VersionedTable):
    """A merge-on-read table holding the latest row per key from a stream of updates.

    Each micro-batch writes only its changed rows, and reads deduplicate to the latest row per key.
    Change sets are compacted periodically, so a key never has more than ``MAX_CHANGE_SETS`` rows.
    """

    MAX_CHANGE_SETS = 16

    def create(self, schema: StructType, keys: Sequence[str]) -> None:
        """Create an empty table if none exists, so it can be read before the first batch."""
        if not self.exists():
            schema_with_batch_id = StructType(list(schema.fields)).add(
                "batch_id", "long"
            )
            self._commit(Version(keys=list(keys)), schema_with_batch_id, [])

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch idempotently. Can be passed directly to ``foreachBatch``."""
        if self.has_applied(batch_id):
            # A stateful query commits its state only when the batch is evaluated.
            updates_df.write.format("noop").mode("append").save()
            return
        base_version = self._current()
        df = with_columns(updates_df, batch_id=f"{batch_id}L")
        retained_folders = base_version.folders
        if len(retained_folders) >= self.MAX_CHANGE_SETS:
            # Readers have had time to finish with the files replaced by the previous compaction.
            self.reclaim()
            retained_folders = self._write(self._rows(base_version))
        self._commit(
            base_version, df.schema, retained_folders + self._write(df), batch_id
        )


def _version_file(version_number: int) -> str:
    return f"{VERSIONS_DIR}/{version_number:012d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
