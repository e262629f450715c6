"""Test the data quality checks against stored warehouse tables."""

import pytest

from tests.builders import rows, trip, values, write_data_folder
from tripmart.functions.expressions import with_columns
from tripmart.plans import loads, quality
from tripmart.plans.inputs import built_models


@pytest.mark.parametrize(
    ("table", "damage", "failures"),
    [
        ("cleaned", lambda df: df.union(df), ["row_parity", "unique_trip_id"]),
        ("fact", lambda df: df.limit(1), ["row_parity"]),
        (
            "fact",
            lambda df: with_columns(df, is_returned="boolean(NULL)"),
            ["flags_not_null"],
        ),
        (
            "fact",
            lambda df: with_columns(df, average_speed="100.5D"),
            ["speed_in_range"],
        ),
    ],
)
def test_recent_assertions_detect_corrupted_table(
    spark, tmp_path, monkeypatch, table, damage, failures
):
    def build_corrupted_models(*args):
        warehouse = built_models(*args)
        getattr(warehouse, table).replace(damage(getattr(warehouse, table).read()))
        return warehouse

    monkeypatch.setattr(quality, "built_models", build_corrupted_models)
    report_df = quality.recent_assertions(
        spark, write_data_folder(tmp_path, [trip(), trip(fare=5.0)])
    )
    assert values(report_df.filter("status = 'fail'"), "check_name") == failures
