"""Table definitions for a warehouse directory."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from tripmart.schemas import CLEANED_TRIPS, RAW_PICKUP, RAW_TRIPS, TRIP_FACT, Schema
from tripmart.sources.files import list_stale_versions
from tripmart.sources.stored import PartitionedTable

CHECK_RESULTS_SCHEMA: Schema = {
    "load_no": "bigint",
    "run_at": "timestamp_ntz",
    "table_name": "string",
    "column_name": "string",
    "check_name": "string",
    "checked_rows": "bigint",
    "violations": "bigint",
    "status": "string",
}

REJECTED_FILES_SCHEMA: Schema = {
    "refused_at": "timestamp_ntz",
    "file_month": "date",
    "file_name": "string",
    "row_count": "bigint",
    "unfit_columns": "string",  # null for a valid file that was rejected along with an invalid one
}


@dataclass(frozen=True)
class Warehouse:
    """The raw, cleaned and fact tables, plus per-run check results, the rejected file log and reports."""

    folder: str
    raw: PartitionedTable
    cleaned: PartitionedTable
    fact: PartitionedTable
    check_results: PartitionedTable
    refusals: PartitionedTable

    @classmethod
    def at(cls, spark: SparkSession, root_dir: str) -> Self:
        """Return the warehouse at ``root_dir``, which need not exist yet."""
        return cls(
            folder=root_dir,
            raw=PartitionedTable(spark, f"{root_dir}/raw_trips", RAW_TRIPS, RAW_PICKUP),
            cleaned=PartitionedTable(
                spark, f"{root_dir}/clean_trips", CLEANED_TRIPS, "meter_on"
            ),
            fact=PartitionedTable(
                spark, f"{root_dir}/trip_fact", TRIP_FACT, "meter_on"
            ),
            check_results=PartitionedTable(
                spark, f"{root_dir}/check_results", CHECK_RESULTS_SCHEMA, "run_at"
            ),
            refusals=PartitionedTable(
                spark, f"{root_dir}/refusals", REJECTED_FILES_SCHEMA, "refused_at"
            ),
        )

    def report_folder(self, name: str) -> str:
        """Return the path of a report's plain Parquet directory."""
        return f"{self.folder}/reports/{name}"

    def unused_folders(self) -> list[str]:
        """List directories no longer referenced by any table or report, for a retention job to delete."""
        tables = (self.raw, self.cleaned, self.fact, self.check_results, self.refusals)
        stale_paths = [path for table in tables for path in table.unused_folders()]
        return stale_paths + list_stale_versions(
            self.raw.spark, f"{self.folder}/reports"
        )
