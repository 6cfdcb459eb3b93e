"""A versioned Parquet table for results that are computed from their own previous state.

Overwriting such a table in place loses data if the job fails mid-write. Instead, changed partitions
are written to a new directory, and a small JSON manifest then lists the paths of the new version.
Until the manifest exists, readers and reruns see the previous version. Concurrent writers are not
supported.
"""

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tripforge.operators.lookup import join_lookup
from tripforge.schema import Schema, to_ddl, quoted
from tripforge.sources import storage
from tripforge.sources.tables import collect_partition_dates, create_empty_df

FILE_COL = "_file"

PartitionFolders = dict[str, list[str]]

_UNPARTITIONED_KEY = ""
_FILE_NAME_PATTERN = re.compile(r"/[^/]+\.parquet\Z")


@dataclass(frozen=True)
class Version:
    """A version manifest: the paths of each partition and the input offset (``consumed``)."""

    number: int = 0
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    consumed: int = 0

    def changed_since(self, base_version: "Version") -> set[str]:
        """Return the partitions added, rewritten or removed since ``base_version``."""
        names = self.folders.keys() | base_version.folders.keys()
        return {
            name
            for name in names
            if self.folders.get(name) != base_version.folders.get(name)
        }

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the directory and file paths of ``partitions`` (default: all)."""
        names = self.folders if partitions is None else partitions
        return [path for name in names for path in self.folders.get(name, ())]


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``root``, optionally partitioned by the date column ``partition_by``."""

    spark: SparkSession
    root: str
    schema: Schema
    partition_by: str | None = None
    rows_per_file: int = 250_000

    def version(self, number: int | None = None) -> Version:
        """Load version ``number`` (default: latest). Version 0 is the empty table."""
        if number is None:
            names = storage.list_names(self.spark, f"{self.root}/versions")
            number = max(
                (int(name[:-5]) for name in names if name.endswith(".json")), default=0
            )
        if number == 0:
            return Version()
        return Version(
            **json.loads(storage.read_text(self.spark, self._version_file(number)))
        )

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read ``partitions`` (default: all) as of ``version`` (default: latest)."""
        return self.read_paths((version or self.version()).paths(partitions)).drop(
            FILE_COL
        )

    def read_paths(self, paths: Collection[str]) -> DataFrame:
        """Read the given directories or files, adding each row's source file as ``FILE_COL``."""
        if not paths:
            return create_empty_df(self.spark, {**self.schema, FILE_COL: "string"})
        reader = self.spark.read.schema(to_ddl({**self.schema, "write": "string"}))
        reader = reader.option("basePath", self._data)
        df = reader.parquet(*(f"{self._data}/{path}" for path in paths))
        path_depth = 3 if self.partition_by else 2
        file_expr = (
            f"substring_index(_metadata.file_path, '/', -{path_depth}) AS {FILE_COL}"
        )
        return df.selectExpr(*map(quoted, self.schema), file_expr)

    def commit(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        consumed: int = 0,
    ) -> None:
        """Commit a new version that overwrites ``partitions`` (default: all) with ``df``."""
        previous = self.version()
        base_folders = {} if partitions is None else previous.folders
        folders = {
            name: paths
            for name, paths in base_folders.items()
            if name not in partitions
        }
        self._publish(Version(previous.number + 1, folders | self._write(df), consumed))

    def stage(self, df: DataFrame) -> PartitionFolders:
        """Write ``df`` without committing it and return the staged paths to pass to ``amend``.

        The data is not shuffled, so each task should span few table partitions. Columns outside
        the schema are also written. Empty input leaves no files behind in a partitioned table.
        """
        with storage.own_folder(self.spark, self._data, "_draft") as staging_dir:
            folder = _new_write_folder_name()
            if folders := self._write_as_dealt(df, staging_dir, folder):
                storage.publish(
                    self.spark, f"{staging_dir}/{folder}", f"{self._data}/{folder}"
                )
        return folders

    def amend(
        self, staged: Sequence[PartitionFolders], replaced_files: Collection[str] = ()
    ) -> None:
        """Commit a version that adds ``staged``, removes ``replaced_files`` and keeps the rest."""
        previous = self.version()
        affected_dirs = {file.rpartition("/")[0] for file in replaced_files}
        folders: PartitionFolders = {}
        for partition, paths in chain(
            previous.folders.items(), *(write.items() for write in staged)
        ):
            expanded = (
                self._files_in(path) if path in affected_dirs else [path]
                for path in paths
            )
            if retained := [
                path
                for path in chain.from_iterable(expanded)
                if path not in replaced_files
            ]:
                folders.setdefault(partition, []).extend(retained)
        self._publish(Version(previous.number + 1, folders))

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> set[str]:
        """Upsert ``updates_df`` on ``keys`` and return the affected partitions.

        The partition value of a key must not change.
        """
        if affected_partitions := collect_partition_dates(
            updates_df, self.partition_by
        ):
            unmatched_df = join_lookup(
                self.read(affected_partitions), updates_df, keys, "left_anti"
            )
            self.commit(unmatched_df.unionByName(updates_df), affected_partitions)
        return affected_partitions

    def retired_folders(self, versions_kept: int = 2) -> list[str]:
        """List directories referenced only by older versions, for a retention policy to expire."""
        versions = (self.version(number) for number in range(self.version().number + 1))
        referenced = [
            {_FILE_NAME_PATTERN.sub("", path) for path in version.paths()}
            for version in versions
        ]
        obsolete = (
            set()
            .union(*referenced[:-versions_kept])
            .difference(*referenced[-versions_kept:])
        )
        return sorted(f"{self._data}/{folder}" for folder in obsolete)

    def _write(self, df: DataFrame) -> PartitionFolders:
        rebalanced_df = df.selectExpr(*map(quoted, self.schema)).hint(
            "rebalance", *self._by
        )
        return self._write_as_dealt(rebalanced_df, self._data, _new_write_folder_name())

    def _write_as_dealt(
        self, df: DataFrame, parent_dir: str, folder: str
    ) -> PartitionFolders:
        path = f"{parent_dir}/{folder}"
        writer = df.write.option("maxRecordsPerFile", self.rows_per_file)
        writer.partitionBy(*self._by).parquet(path)
        if not self.partition_by:
            return {_UNPARTITIONED_KEY: [folder]}
        partition_dates = storage.list_partition_values(
            self.spark, path, self.partition_by
        )
        return {day: [f"{folder}/{self.partition_by}={day}"] for day in partition_dates}

    def _files_in(self, folder: str) -> list[str]:
        names = storage.list_names(self.spark, f"{self._data}/{folder}")
        return [f"{folder}/{name}" for name in names if name.endswith(".parquet")]

    def _publish(self, version: Version) -> None:
        manifest = json.dumps(asdict(version), indent=2)
        storage.write_text_atomically(
            self.spark, self._version_file(version.number), manifest
        )

    @property
    def _by(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    @property
    def _data(self) -> str:
        return f"{self.root}/data"

    def _version_file(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"


def _new_write_folder_name() -> str:
    return f"write={uuid.uuid4().hex}"
