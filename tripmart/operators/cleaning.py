"""Filter out physically impossible trips and deduplicate the rest."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from tripmart.functions.expressions import all_not_null, named_columns, with_columns
from tripmart.functions.keys import concat_key_values, surrogate_key
from tripmart.functions.times import miles_per_hour
from tripmart.operators.ranking import deduplicate
from tripmart.operators.sieve import BloomFilter
from tripmart.operators.staging import TRIP_ID_INPUTS, recompute_totals, stage_trips
from tripmart.schemas import CLEANED_TRIPS, FARE_COMPONENTS, RECOMPUTED_TOTALS, ROUTE

MAX_MILES = 500
MAX_MPH = 100

SPEED_MPH = miles_per_hour("trip_distance", "meter_on", "meter_off")

# Columns that can differ between duplicates of a trip, in tiebreak order: longest distance first,
# then the smallest values, so that deduplication is deterministic.
TIEBREAK_COLUMNS = (
    "trip_distance",
    "passenger_count",
    "rate_code_id",
    "stored_flag",
    "payment_type",
    *FARE_COMPONENTS,
)

# Two valid records share this key if and only if they share trip_id, which is slower to compute.
# "id_tail" is the suffix of the hash input: both zones and the raw total, so 0.0, -0.0 and 0.001
# are three distinct trips. Pickup time comes first, so sorting rarely compares the other columns.
TRIP_NATURAL_KEY = ("meter_on", "meter_off", "vendor_id", "id_tail")
_ID_SUFFIX = concat_key_values(*TRIP_ID_INPUTS[3:])
_TRIP_ID = surrogate_key("vendor_id", "meter_on", "meter_off", "id_tail")

# With a null zone, duplicates can also differ in the suffix columns: zones (-7, null) with a total of
# 10.0 give the same string as (null, 7) with -10.0. Such records keep their full sort key in "whole_rank".
_ID_SUFFIX_COLUMNS = (*ROUTE, "total_amount")
_RANKING_COLUMNS = (*TIEBREAK_COLUMNS, "whole_rank", *_ID_SUFFIX_COLUMNS)

_IN_TIME_ORDER = "meter_on < meter_off"


def _distance_between(low: float, high: float) -> str:
    return f"trip_distance > {low} AND trip_distance < {high}"


def _speed_below(max_mph: float) -> str:
    return f"{SPEED_MPH} < {max_mph}"


# Rules that a valid trip must pass. A dropped row is attributed to the first rule it fails.
VALIDITY_RULES = {
    "time_order": _IN_TIME_ORDER,
    "distance": _distance_between(0, MAX_MILES),
    "speed": _speed_below(MAX_MPH),
}


def filter_time_order(trips: DataFrame) -> DataFrame:
    """Keep trips that end after they begin."""
    return trips.filter(_IN_TIME_ORDER)


def filter_distance(
    trips: DataFrame, low: float = 0, high: float = MAX_MILES
) -> DataFrame:
    """Keep trips whose distance lies strictly between the bounds."""
    return trips.filter(_distance_between(low, high))


def filter_speed(trips: DataFrame, max_mph: float = MAX_MPH) -> DataFrame:
    """Keep trips whose unrounded speed is strictly under the limit. Zero-second trips are dropped."""
    return trips.filter(_speed_below(max_mph))


def filter_valid_trips(staged: DataFrame) -> DataFrame:
    """Keep staged rows that pass all three validity rules, including duplicates."""
    return filter_speed(filter_distance(filter_time_order(staged)))


def select_valid_records(
    raw: DataFrame, columns: Collection[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Project valid raw rows to ``TRIP_NATURAL_KEY`` and the fields needed to resolve ``columns``."""
    tiebreakers = [*_required_tiebreak_columns(columns)]
    suffix_columns = [name for name in _ID_SUFFIX_COLUMNS if name in columns]
    if _has_totals(columns):
        suffix_columns = [*_ID_SUFFIX_COLUMNS]
    elif suffix_columns and len(tiebreakers) + len(suffix_columns) < len(
        TIEBREAK_COLUMNS
    ) + len(_ID_SUFFIX_COLUMNS):
        tiebreakers.append(
            f"if({all_not_null(ROUTE)}, NULL, {_rank([*TIEBREAK_COLUMNS, *_ID_SUFFIX_COLUMNS])}) AS whole_rank"
        )
    staged = stage_trips(raw, carry=[f"{_ID_SUFFIX} AS id_tail", *carry])
    return filter_valid_trips(staged).selectExpr(
        *TRIP_NATURAL_KEY, *tiebreakers, *suffix_columns, *carry
    )


def records_to_trips(records: DataFrame, columns: Collection[str]) -> DataFrame:
    """Select ``columns`` from ``select_valid_records`` output, computing ``trip_id`` and totals as needed."""
    trips = with_columns(records, trip_id=_TRIP_ID)
    return (recompute_totals(trips) if _has_totals(columns) else trips).selectExpr(
        *columns
    )


def dedup_sort_order(records: DataFrame) -> list[str]:
    """Return the sort expressions that rank duplicates, using the ranking columns present."""
    sort_columns = [name for name in _RANKING_COLUMNS if name in records.columns]
    return [
        f"{name} DESC" if name == "trip_distance" else f"{name} NULLS LAST"
        for name in sort_columns
    ]


def deduplicate_trip_records(
    trips: DataFrame, key: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Keep the longest-distance record per trip, breaking ties on the ``TIEBREAK_COLUMNS`` present.

    Without any ranking column, duplicates are identical and no sort is needed.
    """
    order = dedup_sort_order(trips)
    return deduplicate(trips, key, order) if order else trips.distinct()


def clean_trips(raw: DataFrame, columns: Collection[str] = CLEANED_TRIPS) -> DataFrame:
    """Return one valid record per trip, with its totals recomputed.

    Invalid rows are dropped first, so they never displace a valid duplicate. Duplicates are matched
    on the natural key; the ``trip_id`` hash and the totals are only computed after deduplication.

    Requesting fewer ``columns`` gives the same values at lower cost. Tiebreakers that come after
    the last requested column cannot affect the result, so they are pruned before the shuffle.
    """
    return records_to_trips(
        deduplicate_trip_records(select_valid_records(raw, columns), TRIP_NATURAL_KEY),
        columns,
    )


def clean_with_minimal_shuffle(
    raw: DataFrame, apply_layout: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the same rows as ``clean_trips`` for a write, shuffling only possible duplicates.

    ``apply_layout`` is applied to the shuffled rows only. The raw input is scanned three times.
    """
    candidates, unique_records = BloomFilter.of_repeated(
        [*TRIP_ID_INPUTS[:3], _ID_SUFFIX], raw
    ).sift(raw)
    return records_to_trips(
        select_valid_records(unique_records, CLEANED_TRIPS), CLEANED_TRIPS
    ).unionByName(apply_layout(clean_trips(candidates)))


def clean_trips_with_arrival(raw: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return ``columns`` of ``clean_trips`` plus the earliest ``file_month`` with a valid record of the trip."""
    records = select_valid_records(raw, columns, carry=["file_month"])
    sort_columns = [name for name in _RANKING_COLUMNS if name in records.columns]
    trips = records.groupBy(*TRIP_NATURAL_KEY).agg(
        *named_columns(best=f"min({_rank(sort_columns)})", file_month="min(file_month)")
    )
    return records_to_trips(trips.select("*", "best.*"), [*columns, "file_month"])


def _rank(columns: Sequence[str]) -> str:
    """Build SQL for a struct sort key with the same ordering as ``dedup_sort_order``."""
    fields = (
        f"-{name}, {name}" if name == "trip_distance" else f"{name} IS NULL, {name}"
        for name in columns
    )
    return f"struct({', '.join(fields)})"


def _required_tiebreak_columns(columns: Collection[str]) -> Sequence[str]:
    """Return the prefix of ``TIEBREAK_COLUMNS`` that determines the deduplicated values of ``columns``."""
    if _has_totals(columns):
        return TIEBREAK_COLUMNS
    positions = [
        TIEBREAK_COLUMNS.index(name) for name in columns if name in TIEBREAK_COLUMNS
    ]
    return TIEBREAK_COLUMNS[: max(positions, default=-1) + 1]


def _has_totals(columns: Collection[str]) -> bool:
    return any(name in columns for name in RECOMPUTED_TOTALS)
