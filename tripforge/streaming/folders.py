"""Append-only Parquet tables used as streaming sources and sinks."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripforge.schema import Schema, to_ddl, quoted
from tripforge.sources import storage
from tripforge.sources.tables import create_empty_df

INCREMENT_COL = "increment"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table. Do not mix batch, file sink and ``foreachBatch`` writes."""

    spark: SparkSession
    root: str
    schema: Schema

    def deliver(self, df: DataFrame) -> None:
        """Atomically append rows from a batch job, so streams never see a partial write."""
        self.release(self.stage(df))

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a staging path hidden from readers; return the path for ``release``."""
        staging_path = storage.new_staging_path(self.root)
        df.write.parquet(staging_path)
        return staging_path

    def release(self, staging_path: str) -> None:
        """Make a staged write visible to readers."""
        storage.publish(
            self.spark, staging_path, f"{self.root}/delivery-{uuid.uuid4().hex}"
        )

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each row of ``stream`` exactly once."""
        return stream.writeStream.format("parquet").option("path", self.root)

    def put_increment(self, df: DataFrame, batch_id: int) -> None:
        """Write a ``foreachBatch`` micro-batch idempotently: a replay overwrites its own files."""
        df = df.selectExpr(*map(quoted, self.schema))
        df.write.mode("overwrite").parquet(f"{self.root}/{INCREMENT_COL}={batch_id}")

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        if not storage.exists(self.spark, self.root):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema))
        return reader.option("recursiveFileLookup", True).parquet(self.root)

    def stream(self, **source_options: str) -> DataFrame:
        """Stream the table, oldest files first, passing ``source_options`` to the file source."""
        storage.make_folder(self.spark, self.root)
        reader = self.spark.readStream.schema(to_ddl(self.schema)).options(
            **source_options
        )
        return reader.option("recursiveFileLookup", True).parquet(self.root)


@dataclass(frozen=True)
class DatePartitionedLog:
    """A log of the rows added by each micro-batch, partitioned by the date column ``day``.

    It holds the state of jobs that must retain every row indefinitely. A state store would grow
    unbounded and need a lookup per row; here a micro-batch joins only the relevant date partitions.
    """

    spark: SparkSession
    root: str
    schema: Schema
    day: str

    def put_increment(self, df: DataFrame, batch_id: int) -> None:
        """Write a ``foreachBatch`` micro-batch idempotently: a replay overwrites its own files."""
        df = df.selectExpr(*map(quoted, self.schema)).hint("rebalance", self.day)
        writer = df.withColumn(INCREMENT_COL, F.lit(batch_id)).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.day, INCREMENT_COL).parquet(self.root)

    def read(
        self, dates: Collection[date | str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the rows for ``dates`` (default: all), with their micro-batch ID in ``increment``.

        ``with_file`` adds a ``file_path`` column; filtering on it prunes all other files.
        """
        schema = {**self.schema, INCREMENT_COL: "bigint"}
        metadata_schema = {"file_path": "string"} if with_file else {}
        existing_dates = set(
            storage.list_partition_values(self.spark, self.root, self.day)
        )
        selected_dates = (
            existing_dates
            if dates is None
            else existing_dates.intersection(map(str, dates))
        )
        if not selected_dates:
            return create_empty_df(self.spark, schema | metadata_schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.root)
        df = reader.parquet(
            *(f"{self.root}/{self.day}={day}" for day in sorted(selected_dates))
        )
        return df.selectExpr(
            *map(quoted, schema), *(f"_metadata.{name}" for name in metadata_schema)
        )
