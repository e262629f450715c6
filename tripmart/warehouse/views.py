"""Expose the twelve models as SQL views and reconcile their totals."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.expressions import literal, named_columns
from tripmart.functions.numbers import MONEY_SUM, money_sum
from tripmart.operators.flags import flag_trips
from tripmart.operators.joins import outer_join_summaries, union_tables
from tripmart.operators.marts import REPORTS, aggregate_by_month
from tripmart.operators.staging import recompute_totals, stage_trips
from tripmart.operators.zones import enrich_zones
from tripmart.schemas import Lookups

Models = Mapping[str, DataFrame]


def define_models(
    raw: DataFrame,
    lookups: Lookups,
    cleaned: DataFrame,
    fact: DataFrame,
    reports: Models | None = None,
    *,
    flag: Callable[[DataFrame], DataFrame] = flag_trips,
) -> Models:
    """Return all models by name: materialized ones as given, the rest as views. ``flag`` adds both trip flags."""
    staged = stage_trips(raw)
    return {
        "stage_trips": staged,
        "recompute_totals": recompute_totals(staged),
        "clean_trips": cleaned,
        "flag_trips": flag(cleaned),
        "enrich_zones": enrich_zones(lookups["zone_lookup"]),
        "trip_fact": fact,
        **(
            reports
            or {name: build_report(fact) for name, build_report in REPORTS.items()}
        ),
    }


def publish_views(models: Models) -> None:
    """Register each model as a temporary view in the Spark session."""
    for name, model in models.items():
        model.createOrReplaceTempView(name)


def summarize_models(models: Models) -> DataFrame:
    """Return one row per model with its row count and the sum of ``total_amount``, if present."""

    def summarize_model(name: str, model: DataFrame) -> DataFrame:
        has_amount = "total_amount" in model.columns
        amount_expr = (
            money_sum("total_amount") if has_amount else f"cast(NULL AS {MONEY_SUM})"
        )
        return model.select(
            *named_columns(
                model=literal(name), row_count="count(*)", total_amount=amount_expr
            )
        )

    return union_tables(summarize_model(name, model) for name, model in models.items())


def reconcile_views(spark: SparkSession) -> DataFrame:
    """Return monthly trip counts and revenue from the fact view and each report view, side by side."""

    def aggregate_monthly(view_name: str, **measures: str) -> DataFrame:
        return aggregate_by_month(
            spark.table(view_name), "report_year_month", **measures
        )

    trips_expr = "sum(total_trips)"
    amount_expr = money_sum("total_amount")
    reconciled = outer_join_summaries(
        "report_year_month",
        aggregate_by_month(
            spark.table("trip_fact"),
            "meter_on",
            fact_trips="count(*)",
            fact_amount=amount_expr,
        ),
        aggregate_monthly(
            "daily_totals_by_zone", daily_trips=trips_expr, daily_amount=amount_expr
        ),
        aggregate_monthly("discrepancy_report", discrepancy_trips=trips_expr),
        aggregate_monthly("quality_flag_report", quality_trips=trips_expr),
        aggregate_monthly("totals_by_hour", hourly_amount=amount_expr),
        aggregate_monthly("totals_by_weekday", weekday_amount=amount_expr),
    )
    return reconciled.select(
        *sorted(reconciled.columns, key=lambda name: name.endswith("_amount"))
    )
