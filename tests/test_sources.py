import csv
import io
import random
from datetime import date

import pytest

from tests.builders import (
    SOURCE_SCHEMA,
    raw,
    rows,
    table,
    trip,
    values,
    write_data_folder,
    write_parquet,
)
from tests.compare import assert_same_rows
from tripmart.operators.staging import recompute_totals, stage_trips
from tripmart.plans import loads
from tripmart.schemas import ARCHIVE_TRIPS, LOOKUP_LINES, RAW_TRIPS
from tripmart.sources.deliveries import (
    UnfitDelivery,
    find_deliveries,
    read_deliveries,
    read_delivery,
)
from tripmart.sources.lookup_files import (
    parse_lookup,
    read_code_table,
    read_zones,
    filter_unique_keys,
)
from tripmart.sources.stored import PartitionedTable


def test_read_delivery_matches_columns_by_name_and_widens_types(spark, tmp_path):
    record = trip(tip_amount=1.0, airport_fee=2.0)
    narrow_types = {
        name: "int" if dtype == "bigint" else dtype for name, dtype in RAW_TRIPS.items()
    }
    schema = {
        name.upper(): narrow_types[name]
        for name in reversed(RAW_TRIPS)
        if name != "file_month"
    }
    path = write_parquet(
        tmp_path / "march.parquet", [{k.upper(): v for k, v in record.items()}], schema
    )
    assert_same_rows(
        read_delivery(spark, path, file_month=date(2025, 3, 1)), raw(spark, record)
    )


def test_read_delivery_rejects_missing_or_incompatible_columns(spark, tmp_path):
    path = write_parquet(tmp_path / "old.parquet", [trip()], ARCHIVE_TRIPS)
    with pytest.raises(
        UnfitDelivery, match="passenger_count is double.*cbd_congestion_fee is missing"
    ):
        read_delivery(spark, path)


def test_files_with_different_integer_widths_load_together(spark, tmp_path):
    write_parquet(tmp_path / "in [box]" / "wide 100%.parquet", [trip()])
    write_parquet(
        tmp_path / "in [box]" / "narrow.parquet",
        [trip(vendorid=2)],
        RAW_TRIPS | {"vendorid": "int"},
    )
    assert_same_rows(
        read_delivery(spark, str(tmp_path)), raw(spark, trip(), trip(vendorid=2))
    )


@pytest.mark.parametrize("job", [loads.append_month, loads.monthly_run])
@pytest.mark.parametrize("kind", [None, "string"])
def test_delivery_is_rejected_if_any_file_has_invalid_schema(
    spark, tmp_path, monkeypatch, job, kind
):
    data_dir = write_data_folder(tmp_path, [trip()])
    schema = {
        name: dtype
        for name, dtype in (RAW_TRIPS | {"total_amount": kind}).items()
        if dtype
    }
    write_parquet(tmp_path / "inbox_trips.parquet" / "april.parquet", [trip()])
    write_parquet(
        tmp_path / "inbox_trips.parquet" / "may.parquet",
        [trip(total_amount=None)],
        schema,
    )
    monkeypatch.setattr(
        PartitionedTable, "append", lambda *_: pytest.fail("nothing may be appended")
    )
    with pytest.raises(
        UnfitDelivery, match=f"may.parquet: total_amount is {kind or 'missing'}"
    ):
        job(spark, data_dir)


def test_find_deliveries_groups_files_by_month_from_rows_or_path(spark, tmp_path):
    write_parquet(
        tmp_path / "history.parquet", [trip(), trip(file_month=date(2025, 2, 1))]
    )
    write_parquet(tmp_path / "trips_2025-04.parquet", [trip()], SOURCE_SCHEMA)
    write_parquet(tmp_path / "2025-05" / "sound.parquet", [trip()], SOURCE_SCHEMA)
    (tmp_path / "2025-05" / "broken.parquet").write_text("made up, and not Parquet")
    write_parquet(tmp_path / "nameless.parquet", [trip()], SOURCE_SCHEMA)

    deliveries = find_deliveries(spark, str(tmp_path))
    assert [
        (delivery.month and delivery.month.month, len(delivery.files), delivery.fits)
        for delivery in deliveries
    ] == [
        (None, 1, False),
        (2, 1, True),
        (3, 1, True),
        (4, 1, True),
        (5, 2, False),
    ]
    assert values(read_deliveries(spark, deliveries[1:4]), "month(file_month)") == [
        2,
        3,
        4,
    ]


def make_lookup_lines(spark, table_name, *lines):
    numbered_lines = [
        (f"{table_name}.csv", line_number, text)
        for line_number, text in enumerate(lines, start=1)
    ]
    return table(
        spark, [*numbered_lines, ("other.csv", 2, "1;elsewhere")], LOOKUP_LINES
    )


def test_zone_lines_require_four_fields_and_64_bit_key(spark):
    valid_lines = ['+007," a,b ","say ""hi""",""', f'"{-(2**63)}",,,']
    bad_field_count = ["1,a,b", "1,a,b,c,", " "]
    bad_key = [
        "id,a,b,c",
        ",a,b,c",
        "1.0,a,b,c",
        "1e3,a,b,c",
        "١,a,b,c",
        f"{2**63},a,b,c",
    ]
    lines_df = make_lookup_lines(
        spark,
        "zone_lookup",
        "0,a,header,line",
        "",
        *valid_lines,
        *bad_field_count,
        *bad_key,
    )
    valid_df, rejected_df = parse_lookup(lines_df, "zone_lookup")
    assert rows(valid_df) == [
        (-(2**63), None, None, None),
        (7, " a,b ", 'say "hi"', None),
    ]
    assert values(rejected_df.filter("reason = 'field_count'"), "line_text") == sorted(
        bad_field_count
    )
    assert values(rejected_df.filter("reason = 'bad_key'"), "line_text") == sorted(
        bad_key
    )


def test_quoted_csv_fields_round_trip(spark):
    rng = random.Random(0)

    def make_random_text():
        return "".join(rng.choices(' ;,"\\#\taé😀', k=rng.randrange(1, 6)))

    records = [(make_random_text(), make_random_text()) for _ in range(500)]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows([("flag", "description"), *records])
    parsed = parse_lookup(
        make_lookup_lines(spark, "store_flags", *buffer.getvalue().split("\r\n")),
        "store_flags",
    )
    assert rows(parsed.records) == sorted(records)


def test_lookups_are_read_from_files(spark, tmp_path):
    (tmp_path / "zones.csv").write_bytes(
        b'"Id","Borough","Zone","Area"\r\n1,"North","Harbour","Core"\r\n'
    )
    (tmp_path / "vendors.csv").write_text(
        "id;description\n1;Meters, Ltd\n2;One\n2;Other"
    )
    assert rows(read_zones(spark, str(tmp_path / "zones.csv"))) == [
        (1, "North", "Harbour", "Core")
    ]
    vendors_df = read_code_table(spark, str(tmp_path / "vendors.csv"), "vendor_codes")
    assert rows(vendors_df) == [(1, "Meters, Ltd"), (2, "One"), (2, "Other")]
    assert rows(filter_unique_keys(vendors_df, "vendor_codes")) == [(1, "Meters, Ltd")]
