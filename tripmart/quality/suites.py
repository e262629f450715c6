"""Data quality suites: 34 checks on the raw trips, 16 on the lookups and 38 on the built models."""

from pyspark.sql import DataFrame

from tripmart.operators.fact import (
    DROPOFF_LABELS,
    PICKUP_LABELS,
    QUOTED_PAYMENT,
    UNKNOWN_RATE_CODE,
)
from tripmart.operators.marts import PICKUP_AREA
from tripmart.operators.zones import DEFAULT_ZONE_STATUS, SPECIAL_STATUSES
from tripmart.quality.checks import (
    Check,
    RowCheck,
    check_accepted_values,
    check_codes_used,
    check_not_before,
    check_not_negative,
    check_not_null,
    check_range,
    check_relationship,
    check_unique,
    check_unique_combination,
    scope_check,
)
from tripmart.quality.report import Suites
from tripmart.schemas import (
    CODE_TABLES,
    RAW_DROPOFF,
    RAW_PICKUP,
    RECORD_COLUMNS,
    ZONE_LOOKUP,
    Lookups,
    lookup_key,
)
from tripmart.sources.scratch import materialize

# Valid codes according to the source documentation.
ACCEPTED_VALUES = {
    "vendorid": (1, 2, 6, 7),
    "ratecodeid": (1, 2, 3, 4, 5, 6, 99),
    "store_and_fwd_flag": ("Y", "N"),
    "payment_type": (0, 1, 2, 3, 4, 5, 6),
}

# The lookup table referenced by each foreign key column of the raw trips.
LOOKUP_TABLE_BY_COLUMN = {
    "vendorid": "vendor_codes",
    "ratecodeid": "rate_codes",
    "store_and_fwd_flag": "store_flags",
    "payment_type": "payment_codes",
    "pulocationid": "zone_lookup",
    "dolocationid": "zone_lookup",
}

# Columns expected to use every code in their lookup. Excludes payment_type, as some types are too rare.
USAGE_CHECK_COLUMNS = ("vendorid", "ratecodeid", "store_and_fwd_flag")

# Columns that vendors leave null when the fare was quoted upfront.
NULLABLE_WHEN_QUOTED = (
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "congestion_surcharge",
    "airport_fee",
)

_AUDIT_GRAIN = ("report_year_month", "vendor_id", "rate_code_id", "payment_type")


def source_checks(lookups: Lookups) -> list[RowCheck]:
    """Return the checks for the raw trips."""
    not_null_checks = [
        (
            scope_check(f"payment_type <> {QUOTED_PAYMENT}", check_not_null(column))
            if column in NULLABLE_WHEN_QUOTED
            else check_not_null(column)
        )
        for column in RECORD_COLUMNS
    ]
    return [
        *not_null_checks,
        *accepted_value_checks(),
        *relationship_checks(lookups),
        check_not_negative("passenger_count"),
        check_not_negative("trip_distance"),
        check_not_before(RAW_PICKUP),
        check_not_before(RAW_DROPOFF),
    ]


def accepted_value_checks() -> list[RowCheck]:
    """Return the source checks that validate codes against ``ACCEPTED_VALUES``."""
    return [
        check_accepted_values(column, values)
        for column, values in ACCEPTED_VALUES.items()
    ]


def relationship_checks(lookups: Lookups) -> list[RowCheck]:
    """Return the referential integrity checks that validate source codes and zones against the lookups."""
    return [
        check_relationship(column, lookups[table], lookup_key(table))
        for column, table in LOOKUP_TABLE_BY_COLUMN.items()
    ]


def usage_checks(raw_df: DataFrame) -> dict[str, RowCheck]:
    """Return an unused-code check for each code table that should be fully used. The checks share one scan."""
    used_codes_df = materialize(
        raw_df.select(*USAGE_CHECK_COLUMNS).distinct(), "used-codes"
    )
    return {
        LOOKUP_TABLE_BY_COLUMN[column]: check_codes_used(
            lookup_key(LOOKUP_TABLE_BY_COLUMN[column]), used_codes_df, column
        )
        for column in USAGE_CHECK_COLUMNS
    }


def lookup_suites(raw_df: DataFrame) -> Suites:
    """Return the check suites for the zone lookup and the code tables."""
    suites = {
        "zone_lookup": [*map(check_not_null, ZONE_LOOKUP), check_unique("locationid")]
    }
    for table in CODE_TABLES:
        suites[table] = [
            check_not_null(lookup_key(table)),
            check_unique(lookup_key(table)),
        ]
    for table, check in usage_checks(raw_df).items():
        suites[table].append(check)
    return suites


def _grain_checks(*grain: str) -> list[Check]:
    return [*map(check_not_null, grain), check_unique_combination(grain)]


def _time_bucket_checks(column: str, min_value: int, max_value: int) -> list[Check]:
    return [
        check_not_null("report_year_month"),
        check_not_null(column),
        check_range(column, min_value, max_value),
    ]


MODEL_SUITES: Suites = {
    "stage_trips": [check_not_null("trip_id")],
    "enrich_zones": [
        check_not_null("zone_status"),
        check_accepted_values(
            "zone_status", [*SPECIAL_STATUSES.values(), DEFAULT_ZONE_STATUS]
        ),
    ],
    "trip_fact": [
        *map(check_not_null, ["trip_id", *PICKUP_LABELS, *DROPOFF_LABELS]),
        check_unique("trip_id", hash_first=True),
        scope_check(
            f"payment_type = {QUOTED_PAYMENT}",
            check_accepted_values("rate_code_id", [UNKNOWN_RATE_CODE]),
        ),
    ],
    "daily_totals_by_zone": _grain_checks("date", *PICKUP_AREA),
    "weekly_totals_by_zone": _grain_checks("year_week", *PICKUP_AREA),
    "totals_by_hour": _time_bucket_checks("hour", 0, 23),
    "totals_by_weekday": _time_bucket_checks("day_of_week", 1, 7),
    "discrepancy_report": _grain_checks(*_AUDIT_GRAIN),
    "quality_flag_report": _grain_checks(*_AUDIT_GRAIN),
}
