"""Input tables, each stored as a ``<name>.parquet`` file or directory in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripforge.schema import BATCH_COL, RAW_TRIP_SCHEMA, Schema, to_ddl, quoted

TABLE_SCHEMAS: dict[str, Schema] = {
    "trips_raw": RAW_TRIP_SCHEMA,
    "trips_resent": RAW_TRIP_SCHEMA,
    "bronze_lines": {
        BATCH_COL: "date",
        "file_name": "string",
        "line_no": "bigint",
        "raw_line": "string",
    },
    "run_reports": {"site_id": "bigint", "file_name": "string", "body": "string"},
    "rule_profiles": {
        "profile_name": "string",
        "passenger_count_min": "integer",
        "passenger_count_max": "integer",
        "min_trip_distance": "double",
        "min_fare_amount": "double",
    },
    "known_codes": {"column_name": "string", "code": "string"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid inferring it from Parquet footers."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def collect_partition_dates(df: DataFrame, column: str) -> set[str]:
    """Collect the distinct dates in ``column`` as partition value strings, at most one per day."""
    dates_df = df.select(column).distinct()
    return {
        day for (day,) in dates_df.selectExpr(f"string({quoted(column)})").collect()
    }


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_small_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
