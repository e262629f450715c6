"""Cluster pickup zones by hourly demand profile and forecast their daily demand."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tripmart.functions.expressions import array, literal, named_columns, with_columns
from tripmart.learning.kmeans import k_means
from tripmart.sources.scratch import materialize

HOURS = range(24)
WEEKDAYS = range(7)

# Half-life of the exponential decay applied to historical trip counts.
HALF_LIFE_DAYS = 56

# Lookback window for the citywide mean trip count on each weekday.
LEVEL_WEEKS = 12

# Trips per weekday at which a zone's weekly seasonality gets the same weight as the citywide prior.
PATTERN_PRIOR_TRIPS = 500


def zone_demand_clusters(
    trips: DataFrame, k: int = 4, min_trips: int = 10
) -> DataFrame:
    """Cluster pickup zones by their distribution of trips over the 24 hours of the day."""
    hourly_shares = array(
        f"sum(if(hour = {hour}, trips, 0)) / sum(trips)" for hour in HOURS
    )
    profiles = (
        trips.filter("meter_on_zone_id IS NOT NULL")
        .groupBy("meter_on_zone_id", *named_columns(hour="hour(meter_on)"))
        .agg(*named_columns(trips="count(*)"))
        .groupBy("meter_on_zone_id")
        .agg(*named_columns(total_trips="sum(trips)", profile=hourly_shares))
        .filter(f"total_trips >= {min_trips}")
    )
    return k_means(materialize(profiles, "profiles"), "profile", k).drop("profile")


def zone_demand_forecast(
    trips: DataFrame, zones: DataFrame, start: date, days: int = 14
) -> DataFrame:
    """Forecast daily trips per zone for ``days`` days from ``start``, using only earlier pickups.

    Counts in low-volume zones are mostly noise, so the forecast is the citywide weekday level
    times the zone's share of trips. It is then adjusted for the zone's own weekly seasonality,
    which gets more weight as the zone's trip count grows.
    """
    daily_counts = (
        with_columns(
            trips,
            date="date(meter_on)",
            age=f"datediff({literal(start)}, date(meter_on))",
        )
        .filter("age > 0")
        .groupBy(
            *named_columns(location_id="meter_on_zone_id", weekday="weekday(date)"),
            "age",
        )
        .agg(*named_columns(trips="count(*)"))
    )
    weighted_counts = with_columns(
        daily_counts, recent=f"trips * pow(0.5, age / {HALF_LIFE_DAYS})"
    )
    history = materialize(weighted_counts, "demand")
    levels, weighted_totals = _city_weekday_profile(history)

    by_weekday = array(f"sum(if(weekday = {day}, recent, 0))" for day in WEEKDAYS)
    profiles = history.groupBy("location_id").agg(
        *named_columns(recent="sum(recent)", by_weekday=by_weekday)
    )

    def lookup_by_weekday(values: list[float]) -> str:
        return f"{array(map(literal, values))}[weekday(date)]"

    zone_share = f"try_divide(recent, {literal(sum(weighted_totals))})"
    observed = "by_weekday[weekday(date)]"
    expected = f"{zone_share} * {lookup_by_weekday(weighted_totals)}"
    correction = (
        f"({observed} + {PATTERN_PRIOR_TRIPS}) / ({expected} + {PATTERN_PRIOR_TRIPS})"
    )
    horizon = f"sequence({literal(start)}, {literal(start + timedelta(days - 1))})"
    return (
        zones.join(profiles, "location_id", "left")
        .selectExpr("*", f"explode({horizon}) AS date")
        .selectExpr(
            "location_id",
            "date",
            f"coalesce({lookup_by_weekday(levels)} * {zone_share} * {correction}, 0) AS predicted_trips",
        )
    )


def _city_weekday_profile(history: DataFrame) -> tuple[list[float], list[float]]:
    """Return citywide trips per weekday as lookback-window means and time-decayed totals."""
    in_window = f"age <= {7 * LEVEL_WEEKS}"
    aggregations = named_columns(
        trips=f"sum(if({in_window}, trips, 0))",
        reach=f"max(if({in_window}, age, 0))",
        recent="sum(recent)",
    )
    stats = (
        history.groupBy("weekday", *named_columns(latest_age="(age - 1) % 7 + 1"))
        .agg(*aggregations)
        .collect()
    )
    # If the history is shorter than the window, average over only the days it spans.
    lookback_days = max((row.reach for row in stats), default=0)
    levels = [0.0] * len(WEEKDAYS)
    weighted_totals = [0.0] * len(WEEKDAYS)
    for row in stats:
        occurrences = len(range(row.latest_age, lookback_days + 1, 7))
        levels[row.weekday] = row.trips / max(occurrences, 1)
        weighted_totals[row.weekday] = row.recent
    return levels, weighted_totals
