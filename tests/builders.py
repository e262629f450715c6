"""Builders for small test tables. All trips and labels are synthetic."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tripmart.schemas import LOOKUP_TABLES, RAW_TRIPS, RECORD_COLUMNS, to_ddl

NOON = datetime(2025, 3, 10, 12)

# Upstream source files have no file_month column.
SOURCE_SCHEMA = {name: RAW_TRIPS[name] for name in RECORD_COLUMNS}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

LOOKUP_ROWS = {
    "zone_lookup": [
        (1, "North", "Harbour", "Core"),
        (2, "South", "Market", "Core"),
        (3, None, "Edge", None),
        (264, "?", "?", None),
        (265, None, "far away", "-"),
    ],
    "vendor_codes": [(1, "First Meters"), (2, "Second Meters")],
    "rate_codes": [(1, "Metered"), (99, "Not reported")],
    "payment_codes": [(0, "Quoted"), (1, "Card"), (2, "Cash"), (3, "Free"), (5, None)],
    "store_flags": [("Y", "Held"), ("N", "Sent at once")],
}


def trip(on=NOON, seconds=600, fare=10.0, **changes):
    """Build a raw record for a valid two-mile card trip whose total equals its fare. `changes` overrides fields."""
    record = {name: 0.0 for name, dtype in RAW_TRIPS.items() if dtype == "double"} | {
        "vendorid": 1,
        "tpep_pickup_datetime": on,
        "tpep_dropoff_datetime": (
            None if None in (on, seconds) else on + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": fare,
        "total_amount": fare,
        "file_month": date(2025, 3, 1),
    }
    assert changes.keys() <= record.keys()
    return record | changes


def after(**offset):
    return NOON + timedelta(**offset)


def arrow_table(rows, column_types):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark, rows, column_types):
    return spark.createDataFrame(arrow_table(rows, column_types), to_ddl(column_types))


def raw(spark, *records):
    return table(spark, records, RAW_TRIPS)


def lookups(spark, **changes):
    return {
        name: table(spark, rows, LOOKUP_TABLES[name])
        for name, rows in (LOOKUP_ROWS | changes).items()
    }


def write_parquet(path, rows, column_types=RAW_TRIPS):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, column_types), path)
    return str(path)


def write_data_folder(folder, raw_trips, **lookup_overrides):
    write_parquet(folder / "raw_trips.parquet", raw_trips)
    for name, rows in (LOOKUP_ROWS | lookup_overrides).items():
        write_parquet(folder / f"{name}.parquet", rows, LOOKUP_TABLES[name])
    return str(folder)


def rows(df, *expressions):
    """Collect rows as sorted tuples, nulls first, optionally selecting the given SQL expressions."""
    selected_df = df.selectExpr(*expressions) if expressions else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def values(df, expression):
    return [value for (value,) in rows(df, expression)]


def collect_values(df, expression):
    """Collect one value per row without sorting, for transformations that preserve input order."""
    return [row[0] for row in df.selectExpr(expression).collect()]
