"""Shared query inputs. Only the requested columns are cleaned."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.cleaning import clean_trips, select_valid_records
from tripmart.operators.fact import (
    duration_in_seconds,
    lookup_pickup_zone,
    trip_duration,
    trip_fact,
)
from tripmart.operators.flags import FLAG_INPUTS, flag_trips
from tripmart.operators.incremental import high_water_mark
from tripmart.operators.zones import enrich_zones
from tripmart.sources.scratch import new_scratch_path
from tripmart.sources.tables import read_lookups, read_raw_trips, read_table
from tripmart.warehouse.refresh import full_refresh
from tripmart.warehouse.tables import Warehouse


def cleaned_trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the requested columns of the cleaned trips."""
    return clean_trips(read_raw_trips(spark, data_dir), list(dict.fromkeys(columns)))


def flagged_trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the requested columns of the cleaned trips, plus both flags and their input columns."""
    return flag_trips(cleaned_trips(spark, data_dir, *FLAG_INPUTS, *columns))


def trips_with_pickup_zone(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the requested columns of the cleaned trips, plus the pickup time and zone labels."""
    trips = cleaned_trips(spark, data_dir, "meter_on", "meter_on_zone_id", *columns)
    return lookup_pickup_zone(trips, enriched_zones(spark, data_dir))


def trips_with_duration(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the requested columns of the cleaned trips, plus ``duration_seconds``."""
    trips = cleaned_trips(spark, data_dir, "meter_on", "meter_off", *columns)
    return duration_in_seconds(trip_duration(trips))


def latest_valid_pickup(spark: SparkSession, data_dir: str) -> datetime | None:
    """Return the high-water mark of the cleaned trips. Computing it does not require deduplication."""
    return high_water_mark(
        select_valid_records(read_raw_trips(spark, data_dir)), "meter_on"
    )


def enriched_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone dimension."""
    return enrich_zones(read_table(spark, data_dir, "zone_lookup"))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse.at(spark, new_scratch_path(spark, "warehouse"))


def built_models(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build the cleaned and fact tables in a new warehouse, leaving its raw table empty."""
    warehouse = create_empty_warehouse(spark)
    full_refresh(
        read_raw_trips(spark, data_dir), read_lookups(spark, data_dir), warehouse
    )
    return warehouse


def create_populated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with the raw, cleaned and fact tables populated from the trip history."""
    warehouse = built_models(spark, data_dir)
    warehouse.raw.append(read_raw_trips(spark, data_dir), rebalance=False)
    return warehouse


def materialize_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the fact table for the full trip history, then read it back."""
    cleaned = clean_trips(read_raw_trips(spark, data_dir))
    fact_table = create_empty_warehouse(spark).fact
    fact_table.replace(
        trip_fact(
            fact_table.arranged(flag_trips(cleaned)), read_lookups(spark, data_dir)
        ),
        rebalance=False,
    )
    return fact_table.read()
