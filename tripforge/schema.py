"""Declared schemas: ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping, Sequence
from typing import Any

Schema = Mapping[str, str]

BATCH_COL = "batch_date"
PICKUP_TIME_COL = "tpep_pickup_datetime"
DROPOFF_TIME_COL = "tpep_dropoff_datetime"
CORRUPT_RECORD_COL = "_corrupt_record"

# Trip fields, in source file order.
TRIP_SCHEMA: Schema = {
    "trip_id": "string",
    "vendor_id": "string",
    PICKUP_TIME_COL: "timestamp",
    DROPOFF_TIME_COL: "timestamp",
    "passenger_count": "integer",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "pickup_zone": "string",
    "dropoff_zone": "string",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "payment_type": "string",
    "trip_type": "string",
    "ingestion_date": "date",
}

# Ingestion output: the batch date, the trip fields and, for corrupt records, the raw line.
RAW_TRIP_SCHEMA: Schema = {
    BATCH_COL: "date",
    **TRIP_SCHEMA,
    CORRUPT_RECORD_COL: "string",
}

# Trip payload fields. Excludes the ingestion date, which is updated on every resend.
MESSAGE_FIELDS = tuple(name for name in TRIP_SCHEMA if name != "ingestion_date")

ROUTE_COLUMNS = ("pickup_zone", "dropoff_zone")
PICKUP_COORD_COLUMNS = ("pickup_longitude", "pickup_latitude")
DROPOFF_COORD_COLUMNS = ("dropoff_longitude", "dropoff_latitude")

# Supported data types for CSV feed fields.
FEED_DATA_TYPES = ("string", "double", "integer", "timestamp", "date")

SchemaDeclarations = Mapping[str, Sequence[Mapping[str, Any]]]

BUILT_IN_DECLARATIONS: SchemaDeclarations = {
    "trip_schema": [
        {"name": name, "type": data_type} for name, data_type in TRIP_SCHEMA.items()
    ],
}


def get_declared_schema(
    name: str, declarations: SchemaDeclarations = BUILT_IN_DECLARATIONS
) -> Schema:
    """Look up a feed's schema among named lists of ``{"name": ..., "type": ...}`` fields.

    Raises ``KeyError`` for an unknown schema and ``ValueError`` for an unsupported type. All
    fields are nullable; required fields are enforced by the quality rules.
    """
    schema = {field["name"]: field["type"].lower() for field in declarations[name]}
    if unknown_types := sorted(set(schema.values()).difference(FEED_DATA_TYPES)):
        raise ValueError(
            f"schema {name!r} uses the types {unknown_types}; choose from {FEED_DATA_TYPES}"
        )
    return schema


def quoted(column: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
