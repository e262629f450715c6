"""Revenue trends. Windows run over aggregates, so their size grows with the date range, not trip volume."""

from pyspark.sql import DataFrame

from tripmart.functions.expressions import named_columns, over, with_columns
from tripmart.functions.numbers import MONEY_SUM, money_sum_or_zero
from tripmart.functions.times import hour_of_day, iso_week_monday, iso_weekday
from tripmart.operators.cleaning import clean_trips_with_arrival
from tripmart.operators.marts import PICKUP_AREA, PICKUP_MONTH
from tripmart.operators.ranking import top_n_per_group


def daily_revenue_trend(daily: DataFrame) -> DataFrame:
    """Compute daily revenue per borough, with a seven-day moving average and a month-to-date total.

    The average spans calendar days, so a day without trips counts as 0.
    """
    daily_totals = daily.groupBy("pickup_borough", "date").agg(
        *named_columns(total_amount=money_sum_or_zero("total_amount"))
    )
    seven_day_window = over(
        ["pickup_borough"], ["unix_date(date)"], "RANGE 6 PRECEDING"
    )
    month_to_date_window = over(["pickup_borough", "trunc(date, 'month')"], ["date"])
    return with_columns(
        daily_totals,
        avg_7_day_amount=f"double(sum(total_amount) {seven_day_window}) / 7",
        month_to_date_amount=f"cast(sum(total_amount) {month_to_date_window} AS {MONEY_SUM})",
    )


def weekly_zone_growth(weekly: DataFrame) -> DataFrame:
    """Compute each zone's week-over-week revenue growth and its revenue rank within the borough."""
    zone_window = over(PICKUP_AREA, ["year_week"])
    is_consecutive_week = f"datediff(monday, lag(monday) {zone_window}) = 7"
    rank = f"rank() {over(['year_week', 'pickup_borough'], ['total_amount DESC NULLS LAST'])}"
    with_previous_week = with_columns(
        weekly, monday=iso_week_monday("year_week")
    ).selectExpr(
        "year_week",
        *PICKUP_AREA,
        "total_amount",
        f"if({is_consecutive_week}, lag(total_amount) {zone_window}, NULL) AS previous_amount",
    )
    growth_rate = "double(total_amount - previous_amount) / double(previous_amount)"
    return with_columns(
        with_previous_week,
        growth=f"if(previous_amount > 0, {growth_rate}, NULL)",
        borough_rank=f"if(total_amount IS NULL, NULL, bigint({rank}))",
    )


def peak_hours_by_zone(trips: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` hours of the week by revenue for each pickup zone."""
    slot_columns = named_columns(
        day_of_week=iso_weekday("meter_on"), hour=hour_of_day("meter_on")
    )
    totals = (
        trips.filter("meter_on_zone_id IS NOT NULL")
        .groupBy("meter_on_zone_id", *slot_columns)
        .agg(
            *named_columns(
                total_trips="count(*)", total_amount=money_sum_or_zero("total_amount")
            )
        )
    )
    sort_order = ["total_amount DESC", "day_of_week", "hour"]
    peaks = top_n_per_group(
        totals, ["meter_on_zone_id"], sort_order, n, rank="slot_rank"
    )
    return peaks.select("meter_on_zone_id", "slot_rank", *totals.columns[1:])


def restated_revenue(raw: DataFrame) -> DataFrame:
    """Compute incremental and cumulative trips and revenue per pickup month and delivery.

    Each trip is attributed to the first delivery that contains a valid record of it.
    """
    delivery_totals = (
        clean_trips_with_arrival(raw, ["meter_on", "total_amount"])
        .groupBy(*named_columns(report_year_month=PICKUP_MONTH), "file_month")
        .agg(
            *named_columns(
                new_trips="count(*)", new_amount=money_sum_or_zero("total_amount")
            )
        )
    )

    def to_month_index(column: str) -> str:
        return f"(year(date({column})) * 12L + month(date({column})))"

    cumulative_window = over(["report_year_month"], ["file_month"])
    return delivery_totals.selectExpr(
        "report_year_month",
        "file_month",
        f"{to_month_index('file_month')} - {to_month_index('report_year_month')} AS lag_months",
        "new_trips",
        "new_amount",
        f"sum(new_trips) {cumulative_window} AS known_trips",
        f"cast(sum(new_amount) {cumulative_window} AS {MONEY_SUM}) AS known_amount",
        f"sum(new_trips) {cumulative_window} / sum(new_trips) {over(['report_year_month'])} AS completeness",
    )
