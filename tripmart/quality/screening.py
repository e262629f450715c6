"""Enforce the source checks by blocking entire deliveries or quarantining individual rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.functions.expressions import literal, named_columns, stack, with_columns
from tripmart.quality.checks import RowCheck, join_parents, violates_any
from tripmart.sources.deliveries import UnfitDelivery, delivery_months, delivery_rows
from tripmart.sources.scratch import materialize
from tripmart.sources.stored import PartitionedTable


def add_failed_checks(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Add ``failed_checks``: a sorted, comma-separated list of each row's failures as 'column:check'."""
    conditions = sorted(
        (f"{check.column}:{check.name}", check.violated) for check in checks
    )
    label_exprs = ", ".join(
        f"if({condition}, {literal(label)}, NULL)" for label, condition in conditions
    )
    return join_parents(df, checks).selectExpr(
        *df.columns, f"concat_ws(',', {label_exprs}) AS failed_checks"
    )


def quarantine_rows(
    df: DataFrame, checks: Sequence[RowCheck], output_dir: str
) -> DataFrame:
    """Split rows, in one pass, into ``verdict=sound`` and ``verdict=quarantined`` in a new folder.

    Returns the quarantined rows with their ``failed_checks``.
    """
    checked_df = with_columns(
        add_failed_checks(df, checks),
        verdict="if(failed_checks = '', 'sound', 'quarantined')",
    )
    checked_df.write.partitionBy("verdict").parquet(output_dir)
    stored_df = df.sparkSession.read.schema(checked_df.schema).parquet(output_dir)
    return stored_df.filter("verdict = 'quarantined'").drop("verdict")


def validate_deliveries(trips_df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Count each delivery's rows, violating rows and failed checks, and mark it 'accepted' or 'blocked'."""
    aggregations = named_columns(
        row_count="count(*)",
        violating_rows=f"count_if({violates_any(checks)})",
        failed_checks=" + ".join(f"bigint(any({check.violated}))" for check in checks),
    )
    results_df = join_parents(trips_df, checks).groupBy("file_month").agg(*aggregations)
    return with_columns(
        results_df, status="if(failed_checks = 0, 'accepted', 'blocked')"
    )


def require_no_violations(trips_df: DataFrame, checks: Sequence[RowCheck]) -> None:
    """Raise UnfitDelivery if any row fails a check."""
    blocked = (
        validate_deliveries(trips_df, checks).filter("status = 'blocked'").collect()
    )
    if blocked:
        raise UnfitDelivery(
            "; ".join(
                f"{row.file_month}: {row.violating_rows} rows break checks"
                for row in blocked
            )
        )


def failures_by_delivery(trips_df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return one row per delivery and failed check, with the count and share of violating rows."""
    count_exprs = {
        f"_check_{i}": f"count_if({check.violated})" for i, check in enumerate(checks)
    }
    stack_rows = [
        (literal(check.column), literal(check.name), alias)
        for check, alias in zip(checks, count_exprs)
    ]
    return (
        join_parents(trips_df, checks)
        .groupBy("file_month")
        .agg(*named_columns(row_count="count(*)", **count_exprs))
        .selectExpr(
            "file_month",
            stack(["column_name", "check_name", "violations"], stack_rows),
            "row_count",
        )
        .filter("violations > 0")
        .selectExpr("* EXCEPT (row_count)", "violations / row_count AS violation_share")
    )


def gate_deliveries(
    trips_df: DataFrame,
    checks: Sequence[RowCheck],
    raw_table: PartitionedTable,
    quarantine_dir: str,
) -> DataFrame:
    """Append accepted deliveries to the raw table and quarantine blocked ones in full in a new directory.

    Returns the results of ``validate_deliveries``.
    """
    results_df = materialize(validate_deliveries(trips_df, checks), "verdicts")
    accepted_months = delivery_months(results_df.filter("status = 'accepted'"))
    blocked_months = delivery_months(results_df.filter("status = 'blocked'"))
    blocked_df = with_columns(
        delivery_rows(trips_df, *blocked_months), delivery="file_month"
    )
    blocked_df.write.partitionBy("delivery").parquet(quarantine_dir)
    raw_table.append(delivery_rows(trips_df, *accepted_months))
    return results_df
