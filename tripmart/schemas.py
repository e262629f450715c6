"""Schemas for the input and stored tables, and column groups shared across models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Ordered mapping of column name to SQL type.
Schema = Mapping[str, str]

# The raw zone lookup and code tables, keyed by table name.
Lookups = Mapping[str, DataFrame]

RAW_TRIPS: Schema = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
    "total_amount": "double",
    "file_month": "date",
}

RAW_PICKUP = "tpep_pickup_datetime"
RAW_DROPOFF = "tpep_dropoff_datetime"

# Vendor-supplied columns. file_month is metadata that identifies the record's delivery.
RECORD_COLUMNS = tuple(name for name in RAW_TRIPS if name != "file_month")

# Older deliveries have no CBD fee and store two of the integer columns as doubles.
ARCHIVE_TRIPS: Schema = {
    **{
        name: dtype for name, dtype in RAW_TRIPS.items() if name != "cbd_congestion_fee"
    },
    "passenger_count": "double",
    "ratecodeid": "double",
}

ZONE_LOOKUP: Schema = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

CODE_TABLES: Mapping[str, Schema] = {
    "vendor_codes": {"id": "bigint", "description": "string"},
    "rate_codes": {"id": "bigint", "description": "string"},
    "payment_codes": {"id": "bigint", "description": "string"},
    "store_flags": {"flag": "string", "description": "string"},
}

LOOKUP_TABLES: Mapping[str, Schema] = {"zone_lookup": ZONE_LOOKUP, **CODE_TABLES}

LOOKUP_LINES: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

# The nine fare components, which should sum to total_amount.
FARE_COMPONENTS = (
    "fare_amount",
    "extra_charges",
    "tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

MONEY_COLUMNS = (
    *FARE_COMPONENTS,
    "total_amount",
    "calculated_total_amount",
    "payment_discrepancy",
)

STAGED_TRIPS: Schema = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "meter_on": "timestamp_ntz",
    "meter_off": "timestamp_ntz",
    "passenger_count": "smallint",
    "trip_distance": "decimal(8,2)",
    "rate_code_id": "bigint",
    "stored_flag": "string",
    "meter_on_zone_id": "bigint",
    "meter_off_zone_id": "bigint",
    "payment_type": "bigint",
    **dict.fromkeys(FARE_COMPONENTS, "decimal(8,2)"),
    "total_amount": "decimal(8,2)",
}

RECOMPUTED_TOTALS: Schema = {
    "calculated_total_amount": "decimal(8,2)",
    "payment_discrepancy": "decimal(9,2)",
}

CLEANED_TRIPS: Schema = {**STAGED_TRIPS, **RECOMPUTED_TOTALS}

TRIP_FACT: Schema = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "vendor_name": "string",
    "meter_on": "timestamp_ntz",
    "meter_off": "timestamp_ntz",
    "duration_time": "interval day to second",
    "trip_distance": "decimal(8,2)",
    "average_speed": "double",
    "passenger_count": "smallint",
    "meter_on_zone_id": "bigint",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "pickup_service_zone": "string",
    "pickup_zone_status": "string",
    "meter_off_zone_id": "bigint",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "dropoff_service_zone": "string",
    "dropoff_zone_status": "string",
    "rate_code_id": "bigint",
    "rate_code_description": "string",
    "payment_type": "bigint",
    "payment_type_description": "string",
    **dict.fromkeys(FARE_COMPONENTS, "decimal(8,2)"),
    "total_amount": "decimal(8,2)",
    **RECOMPUTED_TOTALS,
    "is_suspicious": "boolean",
    "is_returned": "boolean",
    "stored_flag": "string",
    "stored_flag_description": "string",
}

ROUTE = ("meter_on_zone_id", "meter_off_zone_id")

# Natural key of a physical ride. A charge, its correction and its reversal are three trips that share it.
RIDE = ("vendor_id", "meter_on", "meter_off", *ROUTE)


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def lookup_key(table_name: str) -> str:
    """Return the key column of a lookup table, which is always its first column."""
    return next(iter(LOOKUP_TABLES[table_name]))
