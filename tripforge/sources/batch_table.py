"""A table partitioned by batch date, where each batch can be overwritten independently."""

import logging
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tripforge.concurrency import run_concurrently
from tripforge.schema import BATCH_COL, Schema, to_ddl, quoted
from tripforge.sources import storage
from tripforge.sources.tables import create_empty_df
from tripforge.sources.workspace import scratch_tables, session_setting

log = logging.getLogger(__name__)

_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_BATCH_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Each batch adds its own row count metric, so limit the number of batches per write.
_BATCHES_PER_WRITE = 64

# Partition values that are valid in directory names on any file system and round-trip in Spark.
_SAFE_PARTITION_VALUE_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9 _.-]{0,63}\z"
_PLACEHOLDER_MARKER = "~"


class MissingBatchError(FileNotFoundError):
    """Raised when a requested batch has no partition directory."""


@dataclass(frozen=True)
class WriteResult:
    """Output path and row count of a written batch."""

    path: str
    rows: int


def count_rows_by_batch(df: DataFrame) -> dict[date, int]:
    """Return the row count of each batch, oldest first. Collects at most one row per day."""
    return dict(sorted(df.groupBy(BATCH_COL).count().collect()))


def get_batch_date_range(df: DataFrame) -> tuple[date, date]:
    """Return the minimum and maximum batch dates, or the epoch for both if ``df`` is empty."""
    min_date, max_date = df.agg(F.min(BATCH_COL), F.max(BATCH_COL)).first()
    epoch = date(1970, 1, 1)
    return min_date or epoch, max_date or epoch


def get_last_week_start(df: DataFrame) -> date:
    """Return the first day of the 7-day window ending on the latest batch date."""
    return get_batch_date_range(df)[1] - timedelta(days=6)


def in_batches(batches: Collection[date]) -> Column:
    """Return a predicate matching rows whose batch date is in ``batches``."""
    date_literals = ", ".join(f"DATE'{batch}'" for batch in batches)
    return F.expr(f"{BATCH_COL} IN ({date_literals})" if batches else "false")


def batch_date_from_folder(value: Column) -> Column:
    """Parse a partition value as a batch date; null unless it is a valid ``yyyy-MM-dd`` date."""
    return F.when(value.rlike(rf"\A{_BATCH_DATE_PATTERN}\z"), value.try_cast("date"))


def _parse_batch_date(value: str) -> date | None:
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(_BATCH_DATE_PATTERN, value)
            else None
        )
    except ValueError:
        return None


@dataclass(frozen=True)
class BatchTable:
    """A table stored under ``root/<folder_key>=<date>/`` and subpartitioned by ``partition_by``.

    ``schema`` lists all columns, including ``batch_date``. Reads always apply it, so empty batches
    are readable and the partition value ``01`` stays a string. Values that are unsafe in directory
    names (too long, empty, non-ASCII) are hashed in the path and preserved in the data files.
    """

    spark: SparkSession
    root: str
    schema: Schema
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    folder_key: str = BATCH_COL

    def folder(self, batch: date | str) -> str:
        """Return the partition path of a batch."""
        return f"{self.root}/{self.folder_key}={batch}"

    def batches(self) -> list[date]:
        """List the stored batch dates, oldest first, including empty batches."""
        batches = []
        for value in storage.list_partition_values(
            self.spark, self.root, self.folder_key
        ):
            if batch := _parse_batch_date(value):
                batches.append(batch)
            else:
                log.warning(
                    "skipping %s: it is not named after a date", self.folder(value)
                )
        return batches

    def folders(self, batches: Collection[date] | None = None) -> list[str]:
        """Return the partition paths of ``batches`` (default: all). Raise if any is missing."""
        if batches is None:
            return [self.folder(batch) for batch in self.batches()]
        batch_paths = [self.folder(batch) for batch in batches]
        if missing := [
            path for path in batch_paths if not storage.exists(self.spark, path)
        ]:
            raise MissingBatchError(f"there is no batch at {', '.join(missing)}")
        return batch_paths

    def read(
        self, batches: Collection[date] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read ``batches`` (default: all) without listing files in other partitions.

        ``with_file`` adds each row's source ``file_path``.
        """
        schema = {**self.schema, "file_path": "string"} if with_file else self.schema
        batch_paths = self.folders(batches)
        if not batch_paths:
            return create_empty_df(self.spark, schema)

        data_schema = {**self.schema, **dict.fromkeys(self._in_full.values(), "string")}
        del data_schema[BATCH_COL]

        def load(read_schema: Schema, base_path: str, paths: list[str]) -> DataFrame:
            reader = self.spark.read.schema(to_ddl(read_schema)).options(
                basePath=base_path, **self.options
            )
            df = reader.format(self.format).load(paths)
            return df.select("*", "_metadata.file_path") if with_file else df

        if self.folder_key in data_schema:
            # Partition discovery would shadow the data column that shares the partition key's name.
            batch_dfs = (
                load(data_schema, path, [path]).withColumn(
                    BATCH_COL, F.lit(path[-10:]).cast("date")
                )
                for path in batch_paths
            )
            df = reduce(DataFrame.union, batch_dfs)
        else:
            df = load({**data_schema, self.folder_key: "date"}, self.root, batch_paths)
            df = df.withColumnRenamed(self.folder_key, BATCH_COL)
        return self._without_stand_ins(df).selectExpr(*map(quoted, schema))

    def replace(
        self, df: DataFrame, batches: Collection[date]
    ) -> dict[date, WriteResult]:
        """Overwrite each of ``batches`` with its rows from ``df``, even if there are none.

        Batches are written together to a staging directory and then moved into place, so a failed
        write loses no data and ``df`` can safely read from the batches being overwritten.
        """
        row_counts: dict[date, int] = {}
        for chunk in batched(sorted(batches), _BATCHES_PER_WRITE):
            with storage.own_folder(self.spark, self.root, "_draft") as staging_dir:
                row_counts |= self._write_draft(df, chunk, f"{staging_dir}/rows")
                commit_tasks = (
                    partial(self._put_in_place, f"{staging_dir}/rows", batch)
                    for batch in chunk
                )
                run_concurrently(self.spark, commit_tasks)
        for batch in batches:
            log.info("stored %d rows at %s", row_counts[batch], self.folder(batch))
        return {
            batch: WriteResult(self.folder(batch), row_counts[batch])
            for batch in batches
        }

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the leaf partitions present in ``df`` (dynamic partition overwrite)."""

        def overwrite(
            output_df: DataFrame, path: str, partition_cols: Sequence[str]
        ) -> None:
            writer = self._writer(output_df, partition_cols).option(
                "partitionOverwriteMode", "dynamic"
            )
            self._save(writer.mode("overwrite"), path)

        if self.folder_key == BATCH_COL or self.folder_key not in self.schema:
            rebalanced_df = self._spread(df).withColumnRenamed(
                BATCH_COL, self.folder_key
            )
            overwrite(rebalanced_df, self.root, [self.folder_key, *self.partition_by])
            return
        # The partition key is also a data column, so each batch must be written separately.
        with scratch_tables(self.spark, "partitions") as scratch:
            df = scratch.store(df)
            for batch in count_rows_by_batch(df):
                batch_df = self._spread(df.filter(in_batches([batch]))).drop(BATCH_COL)
                overwrite(batch_df, self.folder(batch), self.partition_by)

    def _write_draft(
        self, df: DataFrame, batches: Sequence[date], staging_dir: str
    ) -> dict[date, int]:
        """Stage ``batches`` in a single scan of ``df`` and return their observed row counts."""
        observation = Observation()
        count_exprs = (
            F.expr(f"count_if({BATCH_COL} = DATE'{batch}') AS `{batch}`")
            for batch in batches
        )
        observed_df = self._spread(df.filter(in_batches(batches))).observe(
            observation, *count_exprs
        )
        self._save(
            self._writer(observed_df, [BATCH_COL, *self.partition_by]), staging_dir
        )
        return {
            date.fromisoformat(batch): count for batch, count in observation.get.items()
        }

    def _put_in_place(self, staging_dir: str, batch: date) -> None:
        staging_path = f"{staging_dir}/{BATCH_COL}={batch}"
        target_path = self.folder(batch)
        storage.make_folder(self.spark, staging_path)
        if not storage.exists(self.spark, target_path):
            storage.publish(self.spark, staging_path, target_path)
            return
        truncate_writer = (
            create_empty_df(self.spark, self.schema)
            .write.partitionBy(BATCH_COL)
            .mode("overwrite")
        )
        truncate_writer.option("partitionOverwriteMode", "static").json(target_path)
        for name in storage.list_names(self.spark, staging_path):
            storage.publish(
                self.spark, f"{staging_path}/{name}", f"{target_path}/{name}"
            )

    def _spread(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns, letting Spark split skewed partitions across tasks."""
        df = df.selectExpr(*map(quoted, self.schema))
        return df.hint("rebalance", BATCH_COL, *self.partition_by)

    def _writer(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrameWriter:
        writer = self._with_stand_ins(df).write.format(self.format)
        return writer.options(**self.options).partitionBy(*partition_cols)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        # Creating a directory has a fixed cost, so even tiny partitions benefit from parallel tasks.
        with session_setting(self.spark, _MIN_PARTITION_SIZE_SETTING, "1b"):
            writer.save(path)

    @property
    def _in_full(self) -> dict[str, str]:
        """Mapping from each string partition column to the data column storing its unsafe values."""
        string_cols = (
            name for name in self.partition_by if self.schema[name] == "string"
        )
        return {name: f"{name}_in_full" for name in string_cols}

    def _with_stand_ins(self, df: DataFrame) -> DataFrame:
        for name, full_value_col in self._in_full.items():
            unsafe_value = F.when(
                ~F.col(name).rlike(_SAFE_PARTITION_VALUE_PATTERN), F.col(name)
            )
            placeholder = F.concat(F.lit(_PLACEHOLDER_MARKER), F.md5(unsafe_value))
            df = df.withColumns(
                {full_value_col: unsafe_value, name: F.coalesce(placeholder, name)}
            )
        return df

    def _without_stand_ins(self, df: DataFrame) -> DataFrame:
        # Union two scans of disjoint partitions so that partition pruning still works on the first.
        for name, full_value_col in self._in_full.items():
            is_placeholder = (
                F.col(name).startswith(_PLACEHOLDER_MARKER).eqNullSafe(True)
            )
            restored_df = df.filter(is_placeholder).withColumn(
                name, F.coalesce(full_value_col, name)
            )
            df = df.filter(~is_placeholder).unionByName(restored_df)
        return df
