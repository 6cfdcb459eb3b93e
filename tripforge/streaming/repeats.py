"""Streaming deduplication."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripforge.operators.lookup import join_lookup
from tripforge.plans.silver import SILVER_SCHEMA, route_date
from tripforge.plans.validation import valid_rows
from tripforge.schema import MESSAGE_FIELDS
from tripforge.sources.tables import collect_partition_dates
from tripforge.sources.workspace import scratch_tables
from tripforge.streaming.folders import INCREMENT_COL, DatePartitionedLog
from tripforge.streaming.job import StreamJob

_MESSAGE_HASH_COL = "message_hash"


def deduplicate_locally(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` within each Arrow record batch, without state or a shuffle.

    On a stream, ``dropDuplicates`` has no map-side step and shuffles all duplicates of a row to
    one task. Running this first prevents skew from a producer's retry loop from stalling the job.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


class MessageDeduplicationJob(StreamJob):
    """Emits each valid trip message exactly once, in the micro-batch where it first appears.

    Duplicates can arrive at any time, so history is retained indefinitely. A duplicate has the
    same pickup time as the original, so each micro-batch checks only the stored hashes for its own
    pickup dates. Full messages are read only from files with a hash match and compared only where
    the hashes are equal.
    """

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        messages_df = valid_rows(stream, self.rules).select(*MESSAGE_FIELDS)
        dated_df = messages_df.withColumn("route_date", route_date())
        return {"messages": dated_df.writeStream.foreachBatch(self._append_new)}

    def result(self) -> DataFrame:
        return self.messages.read().select(*MESSAGE_FIELDS)

    @property
    def messages(self) -> DatePartitionedLog:
        """The deduplicated message log. Consumers filter on ``increment`` to read new messages."""
        schema = {name: SILVER_SCHEMA[name] for name in (*MESSAGE_FIELDS, "route_date")}
        schema[_MESSAGE_HASH_COL] = "bigint"
        return DatePartitionedLog(
            self.spark, f"{self.root}/messages", schema, "route_date"
        )

    def _append_new(self, df: DataFrame, batch_id: int) -> None:
        with scratch_tables(df.sparkSession, "messages") as scratch:
            incoming_df = scratch.store(
                df.distinct().withColumn(_MESSAGE_HASH_COL, F.xxhash64(*MESSAGE_FIELDS))
            )
            existing_df = self.messages.read(
                collect_partition_dates(incoming_df, "route_date"), with_file=True
            )
            history_df = existing_df.filter(F.col(INCREMENT_COL) < batch_id)
            hash_matches_df = history_df.join(
                incoming_df.select(_MESSAGE_HASH_COL), _MESSAGE_HASH_COL, "left_semi"
            )
            files = [
                file
                for (file,) in hash_matches_df.select("file_path").distinct().collect()
            ]
            candidates_df = hash_matches_df.filter(F.col("file_path").isin(files))
            new_df = join_lookup(
                incoming_df, candidates_df, MESSAGE_FIELDS, "left_anti"
            )
            self.messages.put_increment(new_df, batch_id)
