"""High-water marks and the two 35-day lookback windows derived from them.

A high-water mark is collected once and inlined as a literal, which enables predicate pushdown and
pruning of monthly partitions.
"""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from tripmart.functions.expressions import literal
from tripmart.functions.keys import fingerprint
from tripmart.operators.joins import force_shuffle_join, null_safe_join, union_tables
from tripmart.operators.sieve import BloomFilter, key_hash

LOOKBACK_DAYS = 35


def high_water_mark(df: DataFrame, time_column: str) -> datetime | None:
    """Return the latest timestamp in ``time_column``, or None if there is none."""
    return df.selectExpr(f"max({time_column})").first()[0]


def lookback_start(
    watermark: datetime | None, days: int = LOOKBACK_DAYS
) -> date | None:
    """Return the first date to reprocess, or None (a full load) if there is no watermark.

    This is the first date whose midnight is at or after ``watermark`` minus ``days``. The boundary
    day is therefore excluded unless the watermark is exactly midnight.
    """
    if watermark is None:
        return None
    return days_before(watermark, days if watermark.time() == time.min else days - 1)


def days_before(day: date, days: int) -> date:
    """Subtract ``days`` from a date, clamping at ``date.min``."""
    return date.fromordinal(max(day.toordinal() - days, 1))


def filter_lookback_window(
    source: DataFrame,
    time_column: str,
    watermark: datetime | None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Keep the source rows to reprocess, given the target table's high-water mark."""
    start_date = lookback_start(watermark, days)
    return (
        source
        if start_date is None
        else filter_from_date(source, time_column, start_date)
    )


def filter_recent_days(
    df: DataFrame, time_column: str = "meter_on", days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep rows dated on or after the table's own latest date minus ``days``."""
    watermark = high_water_mark(df, time_column)
    return (
        df.filter("false")
        if watermark is None
        else filter_from_date(df, time_column, days_before(watermark, days))
    )


def filter_from_date(df: DataFrame, time_column: str, start_date: date) -> DataFrame:
    """Keep rows at or after midnight on ``start_date``."""
    return df.filter(
        f"{time_column} >= {literal(datetime.combine(start_date, time.min))}"
    )


def exclude_batch_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return target rows whose key is not in the batch, i.e. those an upsert leaves unchanged."""
    return null_safe_join(
        target, force_shuffle_join(batch.selectExpr(*key)), key, "left_anti"
    )


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    output_columns: Sequence[str],
    key: str = "trip_id",
) -> DataFrame:
    """Return the keys whose rows differ in any column between two snapshots, using null-safe equality.

    Each row has ``change`` ('added', 'removed' or 'changed') and ``old`` and ``new`` structs of the
    ``output_columns``. Other columns and unchanged rows are shuffled only as fingerprints.
    """
    hash_exprs = (
        key_hash([key]),
        f"if({key} IS NULL, NULL, {fingerprint(*after.columns)})",
    )
    old_hashes = before.selectExpr(*hash_exprs).toDF("_hash", "was")
    new_hashes = after.selectExpr(*hash_exprs).toDF("_hash", "now")
    change_filter = BloomFilter.of_hashes(
        [key],
        old_hashes.join(new_hashes, "_hash", "full").filter("(was = now) IS NOT TRUE"),
    )
    before, after = (
        change_filter.sift(before).candidates,
        change_filter.sift(after).candidates,
    )

    other_columns_hash = fingerprint(
        key, *(name for name in after.columns if name not in (key, *output_columns))
    )
    row_struct = f"struct({', '.join(output_columns)}, {other_columns_hash} AS others)"
    old = before.selectExpr(key, f"{row_struct} AS old")
    new = after.selectExpr(key, f"{row_struct} AS new")
    # Keys that were definitely removed, such as those of an entire delivery, can skip the join.
    old, removed = BloomFilter.of([key], new).sift(old)
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    changes = union_tables(
        [old.join(new, key, "full").filter("old IS DISTINCT FROM new"), removed]
    )
    return changes.selectExpr(key, f"{change_type} AS change", "old", "new")
