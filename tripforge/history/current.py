"""Incrementally maintained tables based on the latest valid version of each trip."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions.times import hour_start
from tripforge.operators.latest import keep_latest
from tripforge.operators.rules import Rules
from tripforge.plans.gold import DAILY_VENDOR_REVENUE
from tripforge.plans.silver import (
    CATEGORY_COLUMNS,
    FEATURE_SCHEMA,
    SILVER_SCHEMA,
    route_date,
    with_features,
)
from tripforge.plans.validation import STANDARD_RULES, valid_rows
from tripforge.schema import (
    BATCH_COL,
    DROPOFF_TIME_COL,
    PICKUP_TIME_COL,
    TRIP_SCHEMA,
    Schema,
    quoted,
)
from tripforge.sources.tables import create_empty_df
from tripforge.sources.versioned_table import (
    FILE_COL,
    PartitionFolders,
    Version,
    VersionedTable,
)
from tripforge.sources.workspace import ScratchTables, scratch_tables

FIRST_BATCH = "first_batch_date"

# Deduplication ranks versions by their raw values, so the raw category values are stored too.
_RAW_CATEGORY_COLUMNS = {name: f"{name}_as_sent" for name in CATEGORY_COLUMNS}
# Existing rows are looked up by this hash of the id, which is a quarter of the id's size.
_ID_HASH = "trip_id_hash"
# An updated trip is written with the file path of the row it replaces, so no extra copy is needed.
_MATCHED_FILE = "rival_file"
_MOST_IDS_BROADCAST = 250_000


@dataclass(frozen=True)
class CurrentTrips:
    """One row per trip across all batches, with its features, partitioned by ``route_date``.

    ``feed`` lists the stored fields. ``rows_per_file`` caps the file size, and therefore the number
    of rows rewritten when a single trip is updated.
    """

    spark: SparkSession
    root: str
    rules: Rules = STANDARD_RULES
    feed: Schema = field(default_factory=lambda: TRIP_SCHEMA)
    rows_per_file: int = 250_000

    @property
    def table(self) -> VersionedTable:
        """The versioned table that stores the trips."""
        raw_category_schema = dict.fromkeys(_RAW_CATEGORY_COLUMNS.values(), "string")
        schema = {
            **self._silver_schema,
            FIRST_BATCH: "date",
            **raw_category_schema,
            _ID_HASH: "bigint",
        }
        return VersionedTable(
            self.spark, self.root, schema, "route_date", self.rows_per_file
        )

    def silver(self) -> DataFrame:
        """Return the trips in the silver schema."""
        return self.table.read().selectExpr(*map(quoted, self._silver_schema))

    def as_sent(self) -> DataFrame:
        """Return each trip's raw values and the first batch that contained a valid version of it."""
        return self._as_sent(self.table.read())

    def merge(self, raw_df: DataFrame) -> None:
        """Upsert the valid rows of ``raw_df``, keeping the latest version of each trip.

        The merge is idempotent and order-independent. Only the target's id hash column is scanned
        in full, and only incoming rows and their matches are deduplicated. New trips are appended,
        only files with superseded rows are rewritten, and all changes are committed atomically.
        Rows that change nothing cause no write.

        ``raw_df`` is read twice, first for its ids, and must return the same rows both times.
        """
        fields = map(quoted, self.feed)
        valid_df = valid_rows(raw_df, self.rules).selectExpr(
            BATCH_COL, *fields, f"{BATCH_COL} AS {FIRST_BATCH}"
        )
        if not self.table.version().folders:
            self.table.amend(
                [self.table.stage(_prepare_for_write(self._winners(valid_df)))]
            )
            return
        with scratch_tables(self.spark, "merge") as scratch:
            changes_df = self._changes(valid_df, self._rivals(valid_df, scratch))
            if staged := self.table.stage(_prepare_for_write(changes_df)):
                superseded_df = scratch.store(self._beaten(staged))
                stale_files = _files(superseded_df, _MATCHED_FILE)
                retained_df = _drop_superseded_rows(
                    self.table.read_paths(stale_files).drop(FILE_COL),
                    superseded_df.select("trip_id"),
                )
                self.table.amend([self.table.stage(retained_df), staged], stale_files)

    def _rivals(self, incoming_df: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Return the stored trips whose id hash appears in ``incoming_df``, with their file paths.

        The matching hashes are materialized so that Spark knows their size and can broadcast them
        when there are few, regardless of the number of incoming trips.
        """
        stored_hashes_df = self.table.read_paths(self.table.version().paths()).select(
            _ID_HASH, FILE_COL
        )
        incoming_hashes_df = incoming_df.select(
            F.xxhash64("trip_id").alias(_ID_HASH)
        ).distinct()
        matches_df = scratch.store(
            stored_hashes_df.join(incoming_hashes_df, _ID_HASH, "left_semi")
        )
        candidates_df = self.table.read_paths(_files(matches_df, FILE_COL))
        return self._as_sent(
            candidates_df.join(matches_df.select(_ID_HASH), _ID_HASH, "left_semi"),
            FILE_COL,
        )

    def _changes(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the inserts and updates from ``incoming_df``, with each replaced row's file path."""
        # The file path is the last tie-breaker, so a stored row outranks an incoming duplicate.
        latest_df = self._winners(
            existing_df.unionByName(incoming_df, allowMissingColumns=True),
            **{_MATCHED_FILE: F.max(FILE_COL)},
            rival_first_batch=F.max(F.when(F.isnotnull(FILE_COL), F.col(FIRST_BATCH))),
        )
        is_change = F.isnull(FILE_COL) | (
            F.col(FIRST_BATCH) < F.col("rival_first_batch")
        )
        return latest_df.filter(is_change).drop(FILE_COL, "rival_first_batch")

    def _beaten(self, staged: PartitionFolders) -> DataFrame:
        """Return the id and file path of each stored row superseded by the ``staged`` changes."""
        projected_table = replace(
            self.table,
            schema={"trip_id": self.feed["trip_id"], _MATCHED_FILE: "string"},
        )
        return projected_table.read(version=Version(folders=staged)).filter(
            F.isnotnull(_MATCHED_FILE)
        )

    @staticmethod
    def _winners(versions_df: DataFrame, **aggregates: Column) -> DataFrame:
        ranking_columns = [name for name in versions_df.columns if name != FIRST_BATCH]
        projected_df = versions_df.selectExpr(
            *map(quoted, ranking_columns), FIRST_BATCH
        )
        aggregates = {FIRST_BATCH: F.min(FIRST_BATCH), **aggregates}
        return keep_latest(
            projected_df, ["trip_id"], [DROPOFF_TIME_COL], ranking_columns, aggregates
        )

    def _as_sent(self, stored_df: DataFrame, *extra_columns: str) -> DataFrame:
        fields = (
            f"{quoted(_RAW_CATEGORY_COLUMNS.get(name, name))} AS {quoted(name)}"
            for name in self.feed
        )
        return stored_df.selectExpr(BATCH_COL, *fields, FIRST_BATCH, *extra_columns)

    @property
    def _silver_schema(self) -> Schema:
        return {BATCH_COL: "date", **self.feed, **FEATURE_SCHEMA}


@dataclass(frozen=True)
class TripSummary:
    """A materialized aggregate of ``trips``, refreshed incrementally by route date partition.

    ``summarize`` takes silver rows and must include ``route_date`` in its grouping keys.
    """

    trips: CurrentTrips
    root: str
    summarize: Callable[[DataFrame], DataFrame]

    @cached_property
    def table(self) -> VersionedTable:
        """The versioned table that stores the summary."""
        schema = dict(
            self.summarize(create_empty_df(self.trips.spark, SILVER_SCHEMA)).dtypes
        )
        return VersionedTable(self.trips.spark, self.root, schema, "route_date")

    def refresh(self) -> set[str]:
        """Recompute and return the route dates whose trips were rewritten since the last refresh.

        Recomputing a whole partition also retracts superseded versions and drops empty groups.
        If a refresh is missed after a merge, the next one catches up.
        """
        source = self.trips.table
        latest_version = source.version()
        stale_dates = latest_version.changed_since(
            source.version(self.table.version().consumed)
        )
        if stale_dates:
            self.table.commit(
                self.summarize(source.read(stale_dates, latest_version)),
                stale_dates,
                latest_version.number,
            )
        return stale_dates

    def apply(self, raw_df: DataFrame) -> set[str]:
        """Merge ``raw_df`` into the trips, refresh the summary and return the rewritten dates."""
        self.trips.merge(raw_df)
        return self.refresh()


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Aggregate fares, tips and trip counts by route date and vendor."""
    return DAILY_VENDOR_REVENUE.summarize(silver, ["route_date"])


def hourly_revenue(silver: DataFrame) -> DataFrame:
    """Aggregate fares, tips and trip counts by pickup hour and vendor."""
    hour = hour_start(PICKUP_TIME_COL).alias("hour_start")
    return DAILY_VENDOR_REVENUE.summarize(silver, ["route_date", hour])


def _prepare_for_write(trips_df: DataFrame) -> DataFrame:
    """Rebalance by route date before adding derived columns, to reduce the shuffle size."""
    rebalanced_df = trips_df.withColumn("route_date", route_date()).hint(
        "rebalance", "route_date"
    )
    raw_categories = {
        raw_name: F.col(name) for name, raw_name in _RAW_CATEGORY_COLUMNS.items()
    }
    return with_features(
        rebalanced_df.withColumns({**raw_categories, _ID_HASH: F.xxhash64("trip_id")})
    )


def _drop_superseded_rows(
    stored_df: DataFrame, superseded_ids_df: DataFrame
) -> DataFrame:
    """Drop superseded rows, keeping the rest clustered by date; only large id sets need a shuffle."""
    if superseded_ids_df.count() <= _MOST_IDS_BROADCAST:
        return stored_df.join(F.broadcast(superseded_ids_df), "trip_id", "left_anti")
    return stored_df.join(superseded_ids_df, "trip_id", "left_anti").hint(
        "rebalance", "route_date"
    )


def _files(df: DataFrame, file_column: str) -> set[str]:
    return {file for (file,) in df.select(file_column).distinct().collect()}
