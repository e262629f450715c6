"""Stage raw trips with standard names, exact types and a surrogate key, and recompute their totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.functions.keys import surrogate_key
from tripmart.functions.numbers import MONEY, to_money_decimal
from tripmart.schemas import (
    FARE_COMPONENTS,
    RAW_DROPOFF,
    RAW_PICKUP,
    RAW_TRIPS,
    RECORD_COLUMNS,
)

# Raw-to-staged column names. Unlisted columns keep their raw names.
COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "meter_on",
    "tpep_dropoff_datetime": "meter_off",
    "ratecodeid": "rate_code_id",
    "store_and_fwd_flag": "stored_flag",
    "pulocationid": "meter_on_zone_id",
    "dolocationid": "meter_off_zone_id",
    "extra": "extra_charges",
    "mta_tax": "tax_amount",
}

# Raw columns that identify a trip, in the order they are hashed into trip_id.
TRIP_ID_INPUTS = (
    "vendorid",
    RAW_PICKUP,
    RAW_DROPOFF,
    "pulocationid",
    "dolocationid",
    "total_amount",
)


def staged_name(raw_column: str) -> str:
    """Return the staged name of a raw column."""
    return COLUMN_RENAMES.get(raw_column, raw_column)


def stage_trips(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rename and cast the raw columns, and prepend ``trip_id``. No rows are dropped.

    Distance and amounts are cast to two-place decimals; overflow fails the job. ``carry`` lists
    extra expressions over the raw row to pass through, such as ``file_month``.
    """
    return raw.selectExpr(
        f"{surrogate_key(*TRIP_ID_INPUTS)} AS trip_id",
        *(
            f"{_cast_raw_column(name)} AS {staged_name(name)}"
            for name in RECORD_COLUMNS
        ),
        *carry,
    )


def _cast_raw_column(raw_column: str) -> str:
    if raw_column == "passenger_count":
        return (
            "if(passenger_count NOT BETWEEN -32768 AND 32767,"
            " raise_error('passenger_count overflows smallint'), smallint(passenger_count))"
        )
    return (
        to_money_decimal(raw_column)
        if RAW_TRIPS[raw_column] == "double"
        else raw_column
    )


def sum_components(components: Sequence[str] = FARE_COMPONENTS) -> str:
    """Build SQL for the exact sum of a row's fare components, treating null as 0."""
    return (
        "("
        + " + ".join(f"coalesce({component}, 0.00)" for component in components)
        + ")"
    )


def add_calculated_total(
    trips: DataFrame, components: Sequence[str] = FARE_COMPONENTS
) -> DataFrame:
    """Add ``calculated_total_amount``, the sum of the fare components. It is never null."""
    total = sum_components(components)
    checked_total = f"coalesce(try_cast({total} AS {MONEY}), raise_error('the total overflows {MONEY}'))"
    return trips.selectExpr("*", f"{checked_total} AS calculated_total_amount")


def payment_discrepancy(trips: DataFrame) -> DataFrame:
    """Add ``payment_discrepancy``: the reported total minus the recomputed one."""
    return trips.selectExpr(
        "*", "total_amount - calculated_total_amount AS payment_discrepancy"
    )


def recompute_totals(staged: DataFrame) -> DataFrame:
    """Add the recomputed total and its discrepancy with the reported total."""
    return payment_discrepancy(add_calculated_total(staged))
