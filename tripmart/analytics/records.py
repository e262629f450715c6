"""Data quality audits of vendor records before cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tripmart.functions.expressions import (
    all_not_null,
    named_columns,
    over,
    with_columns,
)
from tripmart.functions.times import (
    interval_seconds,
    time_bucket,
    whole_seconds_between,
)
from tripmart.operators.cleaning import (
    MAX_MPH,
    TRIP_NATURAL_KEY,
    VALIDITY_RULES,
    dedup_sort_order,
    select_valid_records,
)
from tripmart.operators.fact import average_speed
from tripmart.operators.flags import IS_SUSPICIOUS, SUSPICION_RULES
from tripmart.operators.incremental import filter_recent_days
from tripmart.operators.joins import force_shuffle_join
from tripmart.operators.marts import PICKUP_MONTH
from tripmart.operators.ranking import deduplicate
from tripmart.operators.staging import stage_trips
from tripmart.schemas import RAW_PICKUP, RECOMPUTED_TOTALS, STAGED_TRIPS

MAX_SILENCE_SECONDS = 7_200

_FIRST_FAILED_RULE = (
    "CASE "
    + " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in VALIDITY_RULES.items()
    )
    + " END"
)


def latest_trips(raw: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` raw records with the latest pickups, breaking ties on the remaining columns."""
    tiebreakers = [asc_nulls_last(name) for name in raw.columns if name != RAW_PICKUP]
    return raw.orderBy(desc_nulls_last(RAW_PICKUP), *tiebreakers).limit(n)


def suspicious_reasons(staged: DataFrame) -> DataFrame:
    """Count, per vendor, the records matching each suspicious-trip rule and those matching any."""
    rule_counts = {name: f"count_if({rule})" for name, rule in SUSPICION_RULES.items()}
    measures = named_columns(
        row_count="count(*)",
        **rule_counts,
        suspicious_rows=f"count_if({IS_SUSPICIOUS})",
    )
    return staged.groupBy("vendor_id").agg(*measures)


def duplicate_trip_ids(staged: DataFrame) -> DataFrame:
    """Return duplicate trip ids with their record count, delivery count and distance range."""
    measures = named_columns(
        n="count(*)",
        deliveries="count(DISTINCT file_month)",
        min_distance="min(trip_distance)",
        max_distance="max(trip_distance)",
    )
    return staged.groupBy("trip_id").agg(*measures).filter("n > 1")


def recent_speed_violations(staged: DataFrame) -> DataFrame:
    """Find records from the last 35 days whose average speed is negative or above ``MAX_MPH``."""
    seconds = whole_seconds_between("meter_on", "meter_off")
    return (
        with_columns(average_speed(filter_recent_days(staged)), seconds=seconds)
        .filter(f"average_speed NOT BETWEEN 0 AND {MAX_MPH}")
        .select(
            "trip_id",
            "vendor_id",
            "meter_on",
            "trip_distance",
            "seconds",
            "average_speed",
        )
    )


def recent_total_mismatches(trips_with_totals: DataFrame) -> DataFrame:
    """Find records from the last 35 days whose reported total differs from the sum of its components."""
    columns = ["trip_id", "vendor_id", "meter_on", "payment_type", "total_amount"]
    return (
        filter_recent_days(trips_with_totals)
        .filter("payment_discrepancy <> 0")
        .select(*columns, *RECOMPUTED_TOTALS)
    )


def rejected_trips(raw: DataFrame, row_id_columns: Sequence[str]) -> DataFrame:
    """Return the records dropped by cleaning, staged, with their first failed rule or 'duplicate'.

    ``row_id_columns`` must uniquely identify rows, even exact duplicates. Anti-joining on the ids
    of the retained rows avoids shuffling all of a trip's duplicates to one task.
    """
    valid_records = select_valid_records(raw, STAGED_TRIPS, carry=row_id_columns)
    deduplicated = deduplicate(
        valid_records,
        TRIP_NATURAL_KEY,
        [*dedup_sort_order(valid_records), *row_id_columns],
    )
    rejected = raw.join(
        force_shuffle_join(deduplicated.select(*row_id_columns)),
        list(row_id_columns),
        "left_anti",
    )
    return with_columns(
        stage_trips(rejected), reason=f"coalesce({_FIRST_FAILED_RULE}, 'duplicate')"
    )


def cleaning_funnel(staged: DataFrame) -> DataFrame:
    """Count raw records, records dropped by each cleaning step and records kept, per month and vendor."""
    validated = with_columns(
        staged, report_year_month=PICKUP_MONTH, broken_rule=_FIRST_FAILED_RULE
    )
    valid_trip_count = "count(DISTINCT if(broken_rule IS NULL, trip_id, NULL))"
    measures = named_columns(
        raw_rows="count(*)",
        **{
            f"dropped_{name}": f"count_if(broken_rule = '{name}')"
            for name in VALIDITY_RULES
        },
        dropped_duplicate=f"count_if(broken_rule IS NULL) - {valid_trip_count}",
        kept_rows=valid_trip_count,
    )
    return validated.groupBy("report_year_month", "vendor_id").agg(*measures)


def vendor_feed_gaps(
    staged: DataFrame, max_seconds: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Find gaps longer than ``max_seconds`` between a vendor's consecutive pickups.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    pickup are needed. By default, the window sorts at most 12 rows per vendor and day at any volume.
    """
    buckets = (
        staged.filter(all_not_null(["vendor_id", "meter_on"]))
        .groupBy("vendor_id", *named_columns(slot=time_bucket("meter_on", max_seconds)))
        .agg(*named_columns(first_pickup="min(meter_on)", last_pickup="max(meter_on)"))
    )
    gap_bounds = buckets.selectExpr(
        "vendor_id",
        f"lag(last_pickup) {over(['vendor_id'], ['slot'])} AS gap_start",
        "first_pickup AS gap_end",
    )
    gaps = with_columns(gap_bounds, gap_seconds=interval_seconds("gap_end - gap_start"))
    return gaps.filter(f"gap_seconds > {max_seconds}")
