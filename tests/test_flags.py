import pytest

from tests.builders import after, raw, rows, trip, values
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.flags import flag_suspicious, flag_trips, find_reversal_groups
from tripmart.operators.staging import stage_trips


@pytest.mark.parametrize(
    ("record", "is_suspicious"),
    [
        (trip(), False),
        (trip(passenger_count=0), True),
        (trip(passenger_count=0, payment_type=0), True),
        (trip(passenger_count=None), False),
        (trip(trip_distance=0.0), True),
        (trip(trip_distance=None), True),
        (trip(fare=0.0), True),
        (trip(fare=None), True),
        (trip(fare=0.0, payment_type=3), False),
        (trip(fare=0.0, payment_type=None), False),
        (trip(fare=-10.0), False),
    ],
)
def test_suspicious_trip_rules(spark, record, is_suspicious):
    assert values(
        flag_suspicious(stage_trips(raw(spark, record))), "is_suspicious"
    ) == [is_suspicious]


def ride(hour, fares, **overrides):
    pickup_time = after(hours=hour)
    return [
        trip(pickup_time, fare=fare, total_amount=float(n), **overrides)
        for n, fare in enumerate(fares)
    ]


def test_ride_is_flagged_returned_when_exactly_two_fares_sum_to_zero(spark):
    cases = {
        "pair, resent": (ride(0, [10.0, -10.0]) * 2, [True, True]),
        "two zero fares": (ride(1, [0.0, 0.0]), [True, True]),
        "third fare": (ride(2, [10.0, -10.0, 0.0]), [False, False, False]),
        "further null fare": (ride(3, [10.0, -10.0, None]), [True, True, True]),
        "lone refund": (ride(4, [-10.0]), [False]),
        "partial refund": (ride(5, [10.0, -9.99]), [False, False]),
        "unknown vendor": (ride(6, [10.0, -10.0], vendorid=None), [False, False]),
    }
    raw_df = raw(
        spark, *(record for records, _ in cases.values() for record in records)
    )
    flags = rows(flag_trips(clean_trips(raw_df)), "hour(meter_on) - 12", "is_returned")
    for hour, (name, (_, expected)) in enumerate(cases.items()):
        assert [
            flag for flag_hour, flag in flags if flag_hour == hour
        ] == expected, name


def test_reversal_groups_include_rides_with_null_keys(spark):
    raw_df = raw(
        spark, *ride(0, [10.0, -10.0, None], vendorid=None), *ride(1, [10.0, 10.0])
    )
    assert rows(
        find_reversal_groups(clean_trips(raw_df)), "vendor_id", "fare_sum", "total_sum"
    ) == [(None, 0, 3)]
