"""Range lookups and running totals that avoid sorting a large dataset in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, lit, when

from tripmart.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    named_columns,
    over,
    with_columns,
)
from tripmart.llm.columns import literal_array
from tripmart.operators.joins import force_shuffle_join


def range_number(
    value: Column, splitters: Sequence, splitter_type: str = "bigint"
) -> Column:
    """Count the splitters at or below ``value`` by binary search. Splitters must be in ascending order."""
    splitter_array = literal_array(splitters, splitter_type)
    steps = literal_array(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )

    def search_step(index: Column, step: Column) -> Column:
        return when(
            get(splitter_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), search_step)


def with_preceding_total(
    df: DataFrame,
    output_col: str,
    *,
    amount: str,
    groups: Sequence[str],
    section: str,
    order: Sequence[str],
) -> DataFrame:
    """Add a running total of ``amount`` within each group, excluding the current row.

    Rows are ordered by the ``section`` expression and then by ``order``. Each section is a separate
    window partition, so groups can be arbitrarily large. Group keys and sections must not be null.
    """
    partition_keys = [*groups, "_section"]
    sectioned = with_columns(df, _section=section)
    section_totals = sectioned.groupBy(*partition_keys).agg(
        *named_columns(_total=f"sum({amount})")
    )
    section_offsets = section_totals.selectExpr(
        *partition_keys,
        f"sum(_total) {over(groups, ['_section'], PRECEDING_ROWS_FRAME)} AS _start",
    )
    local_sum_expr = (
        f"sum({amount}) {over(partition_keys, order, PRECEDING_ROWS_FRAME)}"
    )
    joined = sectioned.join(force_shuffle_join(section_offsets), partition_keys)
    return with_columns(
        joined, **{output_col: f"coalesce(_start, 0) + coalesce({local_sum_expr}, 0)"}
    ).drop("_section", "_start")
