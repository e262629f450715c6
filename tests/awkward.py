"""Sample tables extended with synthetic edge-case trips and injected data quality issues."""

import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import after, trip
from tripmart.schemas import LOOKUP_TABLES

# Different zones and totals that produce the same trip id. Deduplication keeps the lower fare, though it arrives later.
DUPLICATE_ID_TRIPS = [
    trip(
        after(hours=9), pulocationid=-7, dolocationid=None, file_month=date(2024, 12, 1)
    ),
    trip(after(hours=9), pulocationid=None, dolocationid=7, fare=-10.0),
]

EDGE_CASES = [
    *DUPLICATE_ID_TRIPS,
    trip(fare=0.0),
    trip(fare=0.0, total_amount=-0.0),
    trip(after(hours=1), total_amount=10.001),
    trip(after(hours=1), total_amount=10.002),
    trip(after(hours=2), fare=1.005, tip_amount=-0.125, trip_distance=2.675),
    trip(after(hours=3), seconds=63, trip_distance=1.75),
    trip(after(hours=4, microseconds=100), seconds=0.5),
    trip(datetime(2025, 3, 9, 1, 59, 59, 900000), seconds=1800),
    trip(datetime(2025, 3, 9, 2, 30)),
    trip(datetime(2024, 11, 3, 1, 30), seconds=3600),
    trip(datetime(1969, 12, 31, 23, 59, 58, 900000)),
    trip(
        datetime(2021, 1, 3, 23), seconds=4 * 366 * 86400, file_month=date(2024, 10, 1)
    ),
    trip(datetime(2021, 1, 4, 1)),
    trip(
        after(hours=5),
        vendorid=2**62,
        pulocationid=-7,
        ratecodeid=-(2**63),
        store_and_fwd_flag="'\\",
    ),
    *(trip(after(hours=6), total_amount=float(total), fare=None) for total in range(3)),
    *(trip(after(hours=7, seconds=4 * step)) for step in range(12)),
    *(
        trip(after(hours=8), trip_distance=2 + i % 7 / 100, tip_amount=i % 3)
        for i in range(1500)
    ),
]


def write_edge_case_dataset(source_dir, output_dir):
    """Copy a dataset, adding random nulls, duplicate rows, edge cases and one heavily skewed trip key."""
    rng = random.Random(0)
    for name in ("raw_trips", "inbox_trips", "archive_trips"):
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        records = [_inject_nulls(record, rng) for record in source_table.to_pylist()]
        records += rng.sample(records, len(records) // 20)
        if name == "raw_trips":
            records += EDGE_CASES
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, source_table.schema),
            output_dir / f"{name}.parquet",
        )
    for name in (*LOOKUP_TABLES, "lookup_lines"):
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _inject_nulls(record, rng):
    return {
        name: None if name != "file_month" and rng.random() < 0.01 else value
        for name, value in record.items()
    }
