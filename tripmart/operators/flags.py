"""Flag suspicious trips and charge/reversal pairs. Flagged trips are never removed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tripmart.functions.expressions import all_not_null, named_columns, with_columns
from tripmart.functions.numbers import money_sum
from tripmart.operators.joins import null_safe_join
from tripmart.operators.sieve import BloomFilter, BloomFilterSplit
from tripmart.schemas import RIDE

NO_CHARGE_PAYMENT = 3

# Rules that flag a trip as suspicious. A null result, e.g. from a null passenger count, counts as false.
SUSPICION_RULES = {
    "zero_passengers": "passenger_count = 0",
    "no_distance": "coalesce(trip_distance <= 0, true)",
    "no_fare": f"coalesce(fare_amount = 0, true) AND payment_type <> {NO_CHARGE_PAYMENT}",
}
IS_SUSPICIOUS = (
    "(" + " OR ".join(f"({rule})" for rule in SUSPICION_RULES.values()) + ") IS TRUE"
)

# Input columns required by flag_trips.
FLAG_INPUTS = (*RIDE, "passenger_count", "trip_distance", "payment_type", "fare_amount")


def flag_suspicious(trips: DataFrame) -> DataFrame:
    """Add ``is_suspicious``: whether the trip matches any of the ``SUSPICION_RULES``."""
    return trips.selectExpr("*", f"{IS_SUSPICIOUS} AS is_suspicious")


def find_reversal_groups(
    trips: DataFrame, keys: Sequence[str] = RIDE, amount_column: str = "fare_amount"
) -> DataFrame:
    """Return rides with exactly two non-null amounts that sum to zero, with their net fare and total.

    Null keys are grouped together here, although ``flag_reversals`` never flags such a ride.
    """
    return _zero_sum_groups(
        trips,
        keys,
        amount_column,
        fare_sum=money_sum(amount_column),
        total_sum=money_sum("total_amount"),
    )


def flag_reversals(
    trips: DataFrame, keys: Sequence[str] = RIDE, amount_column: str = "fare_amount"
) -> DataFrame:
    """Add ``is_returned``: whether the trip has no null keys and belongs to a reversal group.

    Aggregates by ride and joins back to handle skew. A window would put all trips of a ride in one
    task, whereas the sum is partially aggregated before the shuffle and the join can be split. AQE
    only splits a skewed join if each side has its own shuffle, which null-safe keys ensure.
    """
    reversals = _zero_sum_groups(trips, keys, amount_column).selectExpr(
        "*", "true AS is_returned"
    )
    joined = null_safe_join(trips, reversals, keys, "left")
    return with_columns(
        joined, is_returned=f"is_returned IS NOT NULL AND {all_not_null(keys)}"
    )


def _zero_sum_groups(
    trips: DataFrame, keys: Sequence[str], amount_column: str, **measures: str
) -> DataFrame:
    is_zero_sum_pair = f"count({amount_column}) = 2 AND sum({amount_column}) = 0"
    groups = trips.groupBy(*keys).agg(
        *named_columns(_cancels=is_zero_sum_pair, **measures)
    )
    return groups.filter("_cancels").drop("_cancels")


def flag_trips(cleaned: DataFrame) -> DataFrame:
    """Add both flags. The input must be deduplicated, as a duplicate would hide a reversal pair."""
    return flag_reversals(flag_suspicious(cleaned))


def split_reversal_candidates(trips: DataFrame) -> BloomFilterSplit:
    """Split trips by whether their ride may be reversed. Every zero-sum pair has a non-positive fare."""
    return BloomFilter.of(RIDE, trips.filter("fare_amount <= 0")).sift(trips)


def flag_with_minimal_shuffle(
    cleaned: DataFrame, apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return the same rows as ``flag_trips``, shuffling only reversal candidates.

    ``apply_layout`` is applied to the shuffled rows only. The input should be materialized.
    """
    candidates, non_candidates = split_reversal_candidates(cleaned)
    return with_columns(
        flag_suspicious(non_candidates), is_returned="false"
    ).unionByName(apply_layout(flag_trips(candidates)))
