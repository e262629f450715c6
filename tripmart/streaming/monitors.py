"""Running counts over incoming records.

The state of these streaming aggregations grows with the time range, not the number of trips. Each
micro-batch emits the updated groups, which are upserted into the result table. The number of state
partitions is fixed by ``spark.sql.shuffle.partitions`` when a job first starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, window

from tripmart.functions.expressions import named_columns, with_columns
from tripmart.operators.fact import lookup_pickup_zone
from tripmart.operators.staging import stage_trips
from tripmart.operators.zones import enrich_zones
from tripmart.quality.checks import join_parents, violates_any
from tripmart.quality.suites import source_checks
from tripmart.schemas import RAW_PICKUP, Lookups
from tripmart.streaming.job import StreamingJob


class _RunningCounts(StreamingJob):
    """Base class for streaming aggregations whose results are upserted on ``key``."""

    key: tuple[str, ...]
    output_mode = "update"

    def store(self, batch: DataFrame) -> None:
        # Stateful micro-batches run without adaptive query execution, so they cannot be rebalanced.
        partitioned_by_day = batch.repartition(to_date(self.time_column))
        self.result.upsert(partitioned_by_day, self.key, rebalance=False)


class QualityMonitor(_RunningCounts):
    """Count rows that fail the source data quality checks, per pickup date and vendor."""

    layout = {
        "date": "date",
        "vendor_id": "bigint",
        "row_count": "bigint",
        "null_rows": "bigint",
        "orphan_rows": "bigint",
        "violating_rows": "bigint",
        "violation_share": "double",
    }
    time_column = "date"
    key = ("date", "vendor_id")

    def __init__(self, spark: SparkSession, folder: str, lookups: Lookups) -> None:
        super().__init__(spark, folder)
        self._checks = source_checks(lookups)

    def transform(self, raw_stream: DataFrame) -> DataFrame:
        def count_violations(check_name: str) -> str:
            return f"count_if({violates_any(check for check in self._checks if check.name == check_name)})"

        counts = named_columns(
            row_count="count(*)",
            null_rows=count_violations("not_null"),
            orphan_rows=count_violations("relationships"),
            violating_rows=f"count_if({violates_any(self._checks)})",
        )
        group_columns = named_columns(date=f"date({RAW_PICKUP})", vendor_id="vendorid")
        totals = (
            join_parents(raw_stream, self._checks).groupBy(*group_columns).agg(*counts)
        )
        return with_columns(totals, violation_share="violating_rows / row_count")


class BoroughDemand(_RunningCounts):
    """Count reported pickups per borough over one-hour windows that slide every 15 minutes."""

    layout = {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "pickup_borough": "string",
        "pickups": "bigint",
    }
    time_column = "window_start"
    key = ("window_start", "pickup_borough")

    def __init__(self, spark: SparkSession, folder: str, lookups: Lookups) -> None:
        super().__init__(spark, folder)
        self._zones = enrich_zones(lookups["zone_lookup"])

    def transform(self, raw_stream: DataFrame) -> DataFrame:
        return (
            lookup_pickup_zone(stage_trips(raw_stream), self._zones)
            .groupBy(window("meter_on", "60 minutes", "15 minutes"), "pickup_borough")
            .agg(*named_columns(pickups="count(*)"))
            .selectExpr("window.start AS window_start", "window.end AS window_end", "*")
            .drop("window")
        )
