"""The zone dimension."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripmart.functions.expressions import literal, with_columns

ZONE_LABELS = ("borough", "zone", "service_zone")

# Labels and statuses for the two placeholder location IDs. Real zones get the default status.
SPECIAL_LABELS = {264: "Unknown", 265: "Outside of NYC"}
SPECIAL_STATUSES = {264: "Zone unknown", 265: "Zone outside NYC"}
DEFAULT_ZONE_STATUS = "Zone inside NYC"


def stage_zones(raw: DataFrame) -> DataFrame:
    """Standardize the column names and types of the zone lookup."""
    return raw.selectExpr(
        "bigint(locationid) AS location_id",
        *(f"string({name}) AS {name}" for name in ZONE_LABELS),
    )


def relabel_special_zones(zones: DataFrame) -> DataFrame:
    """Overwrite the placeholder labels of the two special zones."""
    return with_columns(
        zones, **{name: _case_by_zone(SPECIAL_LABELS, name) for name in ZONE_LABELS}
    )


def zone_status(zones: DataFrame) -> DataFrame:
    """Add ``zone_status``: whether the zone is unknown, outside the city or inside it."""
    return with_columns(
        zones, zone_status=_case_by_zone(SPECIAL_STATUSES, literal(DEFAULT_ZONE_STATUS))
    )


def enrich_zones(raw: DataFrame) -> DataFrame:
    """Build the zone dimension from the raw zone lookup."""
    return zone_status(relabel_special_zones(stage_zones(raw)))


def _case_by_zone(labels: Mapping[int, str], default_expr: str) -> str:
    branches = " ".join(
        f"WHEN {zone_id} THEN {literal(label)}" for zone_id, label in labels.items()
    )
    return f"CASE location_id {branches} ELSE {default_expr} END"
