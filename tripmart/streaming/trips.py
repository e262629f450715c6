"""Streaming jobs that need per-trip state: cleaning, daily totals and reversal matching.

``dropDuplicates`` would keep the first record rather than the highest-ranked, shuffle all duplicates
of a record to one task, and hold the full history in the state store. These jobs instead merge each
micro-batch into a table partitioned by pickup date, reading only the partitions in the batch. The
merge is idempotent and independent of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.expressions import all_not_null, named_columns, with_columns
from tripmart.functions.keys import fingerprint
from tripmart.functions.numbers import MONEY_SUM
from tripmart.operators.cleaning import (
    TIEBREAK_COLUMNS,
    records_to_trips,
    deduplicate_trip_records,
    select_valid_records,
)
from tripmart.operators.fact import lookup_pickup_zone
from tripmart.operators.flags import flag_reversals, split_reversal_candidates
from tripmart.operators.joins import broadcast_if_few_rows, force_shuffle_join
from tripmart.operators.marts import aggregate_trip_totals
from tripmart.operators.sieve import BloomFilter
from tripmart.operators.zones import enrich_zones
from tripmart.schemas import CLEANED_TRIPS, RIDE, ROUTE, STAGED_TRIPS, Lookups
from tripmart.sources.scratch import materialize
from tripmart.sources.stored import DAY, PartitionedTable
from tripmart.streaming.job import StreamingJob

_CONTENT_HASH = fingerprint(*STAGED_TRIPS)

# Columns that match across all duplicates of a trip, in both incoming and stored records.
_METER_RUN_KEY = ("vendor_id", "meter_on", "meter_off")

# Each task reads only a few deliveries, so it can keep one file open per day of their months. Only
# late-arriving trips, which are spread across all other partitions, need a shuffle.
_ON_TIME = "(trunc(date(meter_on), 'month') <=> trunc(file_month, 'month'))"


def _upsert_deduplicated_trips(batch: DataFrame, table: PartitionedTable) -> set[int]:
    """Append new trips, rewriting a partition only when a higher-ranked duplicate replaces one of its trips.

    The batch must include ``file_month``. Returns all partitions in the batch, whether or not they changed.
    """
    partitions = table.periods_of(batch)
    existing = table.read_periods(partitions)
    duplicate_candidates, unique_records = BloomFilter.of_repeated(
        _METER_RUN_KEY, batch, existing
    ).sift(batch)
    duplicate_candidates = materialize(
        deduplicate_trip_records(records_to_trips(duplicate_candidates, table.layout)),
        "resent",
    )
    existing_hashes = (
        BloomFilter.of(["trip_id"], duplicate_candidates)
        .sift(existing)
        .candidates.selectExpr("trip_id", f"{_CONTENT_HASH} AS held")
    )
    incoming = materialize(
        duplicate_candidates.join(
            force_shuffle_join(existing_hashes), "trip_id", "left"
        ),
        "batch",
    )

    conflicts = incoming.filter(f"held <> {_CONTENT_HASH}").drop("held")
    if conflict_partitions := table.periods_of(conflicts):
        conflict_ids = broadcast_if_few_rows(conflicts.select("trip_id"))
        existing_matches = table.read_periods(conflict_partitions).join(
            conflict_ids, "trip_id", "left_semi"
        )
        combined = with_columns(existing_matches, is_new="false").unionByName(
            with_columns(conflicts, is_new="true")
        )
        table.upsert(deduplicate_trip_records(combined).filter("is_new"), ["trip_id"])
    on_time, late = (
        records_to_trips(unique_records.filter(predicate), table.layout)
        for predicate in (_ON_TIME, f"NOT {_ON_TIME}")
    )
    to_rebalance = late.unionByName(incoming.filter("held IS NULL").drop("held"))
    table.append(on_time.unionByName(table.arranged(to_rebalance)), rebalance=False)
    return partitions


class CleanTrips(StreamingJob):
    """Maintain the cleaned trips table. A later duplicate replaces the stored record if it ranks higher."""

    layout = CLEANED_TRIPS
    time_column = "meter_on"
    period = DAY

    def transform(self, raw_stream: DataFrame) -> DataFrame:
        return select_valid_records(raw_stream, self.layout, carry=["file_month"])

    def store(self, batch: DataFrame) -> None:
        _upsert_deduplicated_trips(batch, self.result)


class _DeduplicatedTripsJob(StreamingJob):
    """Base class for jobs that maintain a deduplicated trips table alongside their result table.

    The result is recomputed for every partition in a batch, not just those that changed, so a
    failure between the two table writes is recovered by replaying the batch.
    """

    period = DAY

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._trips = PartitionedTable(
            spark, f"{folder}/trips", STAGED_TRIPS, "meter_on", DAY
        )

    def transform(self, raw_stream: DataFrame) -> DataFrame:
        return select_valid_records(
            raw_stream, self._trips.layout, carry=["file_month"]
        )


class ReversalFlags(_DeduplicatedTripsJob):
    """Maintain the trips flagged ``is_returned``. A match is retracted if a later record invalidates the pair."""

    layout = {
        name: CLEANED_TRIPS[name]
        for name in ("trip_id", *RIDE, "fare_amount", "total_amount")
    }
    time_column = "meter_on"

    def store(self, batch: DataFrame) -> None:
        partitions = _upsert_deduplicated_trips(batch, self._trips)
        reversal_candidates = split_reversal_candidates(
            self._trips.read_periods(partitions).select(*self.layout)
        ).candidates
        self.result.replace_periods(
            flag_reversals(reversal_candidates)
            .filter("is_returned")
            .drop("is_returned"),
            partitions,
        )


class DailyTotals(_DeduplicatedTripsJob):
    """Aggregate deduplicated trips into counts and revenue per pickup date and borough."""

    layout = {
        "date": "date",
        "pickup_borough": "string",
        "total_trips": "bigint",
        "total_amount": MONEY_SUM,
    }
    time_column = "date"

    def __init__(self, spark: SparkSession, folder: str, lookups: Lookups) -> None:
        super().__init__(spark, folder)
        self._zones = enrich_zones(lookups["zone_lookup"])

    def transform(self, raw_stream: DataFrame) -> DataFrame:
        # Duplicates with both zones set match on every aggregated value. Nulling their tiebreak columns
        # saves space and avoids a partition rewrite when a higher-ranked duplicate arrives.
        tiebreak_exprs = {
            name: f"if({all_not_null(ROUTE)}, NULL, {name})"
            for name in TIEBREAK_COLUMNS
        }
        return with_columns(super().transform(raw_stream), **tiebreak_exprs)

    def store(self, batch: DataFrame) -> None:
        partitions = _upsert_deduplicated_trips(batch, self._trips)
        trips = lookup_pickup_zone(self._trips.read_periods(partitions), self._zones)
        group_columns = [*named_columns(date="date(meter_on)"), "pickup_borough"]
        self.result.replace_periods(
            aggregate_trip_totals(trips, group_columns, ["total_amount"]), partitions
        )
