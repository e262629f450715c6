from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    SOURCE_SCHEMA,
    after,
    raw,
    rows,
    trip,
    values,
    write_data_folder,
    write_parquet,
)
from tripmart.cli import BAD_INPUT, CHECKS_FAILED, SUCCESS, main
from tripmart.schemas import ARCHIVE_TRIPS, LOOKUP_TABLES
from tripmart.sources.tables import read_lookups

# Lookup tables with no missing values. The default test trip references every code.
VALID_LOOKUPS = {
    "zone_lookup": [(1, "North", "Harbour", "Core"), (2, "South", "Market", "Core")],
    "vendor_codes": [(1, "First Meters")],
    "rate_codes": [(1, "Metered")],
    "payment_codes": [(1, "Card")],
    "store_flags": [("N", "Sent at once")],
}


@pytest.fixture
def data(tmp_path):
    return write_data_folder(tmp_path / "data", [trip()], **VALID_LOOKUPS)


@pytest.fixture
def run(data, warehouse, tmp_path):
    def run_command(name, *args):
        return main(
            [name, "--data", data, "--warehouse", str(tmp_path / "warehouse"), *args]
        )

    return run_command


def test_build_passes_checks_and_invalid_delivery_fails_monthly_run(
    run, warehouse, tmp_path, caplog
):
    assert run("build") == SUCCESS
    assert values(warehouse.check_results.read(), "status") == ["pass"] * 93

    late_data_path = write_parquet(
        tmp_path / "april.parquet", [trip(after(days=-100), passenger_count=-1)]
    )
    assert run("monthly", "--full-refresh", late_data_path) == CHECKS_FAILED
    assert warehouse.fact.read().count() == 2
    assert "raw_trips.passenger_count fails not_negative: 1 violations" in caplog.text
    assert "freshness: " in caplog.text


def test_build_loads_valid_source_files_and_requires_replace_to_rerun(
    run, warehouse, tmp_path, capsys
):
    write_parquet(
        tmp_path / "source" / "trips_2025-03.parquet",
        [trip(), trip(fare=5.0)],
        SOURCE_SCHEMA,
    )
    write_parquet(
        tmp_path / "source" / "trips_2025-04.parquet",
        [trip()],
        SOURCE_SCHEMA | {"ratecodeid": "double"},
    )
    assert run("build", "--source", str(tmp_path / "source")) == BAD_INPUT
    assert main(["intake", "--warehouse", warehouse.folder]) == SUCCESS
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|2025-03-01|2|0|NULL|2|0|15.00|" in stdout
        and "|2025-04-01|0|1|ratecodeid|0|0|0.00|" in stdout
    )

    assert run("build") == BAD_INPUT
    assert warehouse.raw.read().count() == 2
    assert run("build", "--replace") == SUCCESS
    assert warehouse.raw.read().count() == 1


def test_ingest_reports_future_watermark_and_schema_mismatch(
    run, warehouse, tmp_path, caplog
):
    write_parquet(
        tmp_path / "inbox" / "2025-02.parquet", [trip()], {"vendorid": "bigint"}
    )
    write_parquet(
        tmp_path / "inbox" / "2025-03.parquet",
        [trip(datetime(2188, 1, 1))],
        SOURCE_SCHEMA,
    )
    write_parquet(
        tmp_path / "inbox" / "2025-04.parquet", [trip(), trip(fare=5.0)], SOURCE_SCHEMA
    )
    assert run("ingest", "--inbox", str(tmp_path / "inbox")) == BAD_INPUT
    assert (warehouse.raw.read().count(), warehouse.fact.read().count()) == (3, 1)
    assert (
        "skipped 2 delivered rows" in caplog.text
        and "lies in the future" in caplog.text
    )


def test_quality_gate_blocks_delivery_with_invalid_row(run, warehouse, tmp_path):
    invalid_path = write_parquet(
        tmp_path / "flawed.parquet", [trip(), trip(vendorid=9)]
    )
    assert run("monthly", "--gate", invalid_path) == BAD_INPUT
    assert warehouse.raw.read().isEmpty()


def test_violations_command_outputs_failing_rows(spark, run, warehouse, tmp_path):
    warehouse.raw.append(raw(spark, trip(), trip(pulocationid=999)))
    output_path = str(tmp_path / "output")
    assert (
        run(
            "violations",
            "--output",
            output_path,
            "raw_trips.pulocationid",
            "relationships",
        )
        == SUCCESS
    )
    assert values(spark.read.parquet(output_path), "pulocationid") == [999]
    assert run("violations", "flag_trips.*", "row_parity") == SUCCESS
    assert run("violations", "raw_trips.extra", "unique") == BAD_INPUT


def test_unused_command_lists_superseded_partitions(spark, warehouse, tmp_path, capsys):
    warehouse.raw.append(raw(spark, trip(after(days=-30))))
    warehouse.raw.replace(raw(spark, trip()))
    assert main(["unused", "--warehouse", str(tmp_path / "warehouse")]) == SUCCESS
    (partition_dir,) = capsys.readouterr().out.splitlines()
    assert partition_dir.endswith("month=202502")


def test_no_delivery_is_appended_if_any_has_schema_mismatch(run, warehouse, tmp_path):
    valid_path = write_parquet(tmp_path / "fit.parquet", [trip()])
    invalid_path = write_parquet(tmp_path / "unfit.parquet", [trip()], ARCHIVE_TRIPS)
    assert run("monthly", valid_path, invalid_path) == BAD_INPUT
    assert warehouse.raw.read().isEmpty()


def test_build_aborts_on_duplicate_lookup_key(run, warehouse, tmp_path, caplog):
    vendors = [(1, "First Meters"), (1, "Renamed")]
    write_parquet(
        tmp_path / "data" / "vendor_codes.parquet",
        vendors,
        LOOKUP_TABLES["vendor_codes"],
    )
    assert run("build") == BAD_INPUT
    assert "repeated keys in vendor_codes" in caplog.text
    assert warehouse.raw.read().isEmpty()


def test_ingested_and_backfilled_trips_can_be_read_with_sql(
    spark, run, tmp_path, caplog
):
    write_parquet(tmp_path / "inbox" / "trips_2025-03.parquet", [trip()], SOURCE_SCHEMA)
    archived_trip = trip(after(days=-200), file_month=date(2024, 8, 1))
    write_parquet(
        tmp_path / "data" / "archive_trips.parquet", [archived_trip], ARCHIVE_TRIPS
    )
    output_path = str(tmp_path / "output")

    assert run("ingest", "--inbox", str(tmp_path / "inbox")) == SUCCESS
    assert (
        run("backfill", "--quarantine", str(tmp_path / "quarantine")) == CHECKS_FAILED
    )
    assert "raw_trips.cbd_congestion_fee fails not_null" in caplog.text
    assert (
        run(
            "sql",
            "--output",
            output_path,
            "SELECT date, total_trips FROM daily_totals_by_zone",
        )
        == SUCCESS
    )
    assert rows(spark.read.parquet(output_path)) == [
        (date(2024, 8, 22), 1),
        (date(2025, 3, 10), 1),
    ]


def test_streaming_job_resumes_from_checkpoint(run, tmp_path, capsys):
    def stream_daily_totals(filename, *records):
        write_parquet(tmp_path / "inbox" / filename, records)
        assert (
            run("stream", "--inbox", str(tmp_path / "inbox"), "daily_totals") == SUCCESS
        )
        return capsys.readouterr().out

    assert "10.00" in stream_daily_totals("march.parquet", trip())
    assert "15.00" in stream_daily_totals("april.parquet", trip(), trip(fare=5.0))


def test_stale_data_is_logged_without_failing(spark, tmp_path, caplog):
    assert (
        main(["freshness", "--warehouse", str(tmp_path), "--as-of", "2025-05-01T08:00"])
        == SUCCESS
    )
    assert "freshness: error" in caplog.text


def test_load_lookups_converts_csv_files_to_tables(spark, tmp_path):
    for name, records in VALID_LOOKUPS.items():
        separator = "," if name == "zone_lookup" else ";"
        lines = [
            separator.join(map(str, fields))
            for fields in [LOOKUP_TABLES[name], *records]
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join([*lines, "stray"]))
    output_dir = tmp_path / "loaded"

    assert (
        main(["load-lookups", "--csv", str(tmp_path), "--data", str(output_dir)])
        == SUCCESS
    )
    loaded_lookups = read_lookups(spark, str(output_dir))
    assert {
        name: rows(lookup_df) for name, lookup_df in loaded_lookups.items()
    } == VALID_LOOKUPS
    assert (
        values(spark.read.parquet(f"{output_dir}/rejected_lines/*"), "line_text")
        == ["stray"] * 5
    )

    (tmp_path / "vendor_codes.csv").write_text("id;description\n1;Renamed")
    assert (
        main(["load-lookups", "--csv", str(tmp_path), "--data", str(output_dir)])
        == SUCCESS
    )
    assert rows(read_lookups(spark, str(output_dir))["vendor_codes"]) == [
        (1, "Renamed")
    ]


def test_predefined_query_runs_by_name(spark, data, capsys):
    assert main(["query", "dashboard.headline_kpis", "--data", data]) == SUCCESS
    assert "10.00" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "dashboard.nothing", "--data", data])
