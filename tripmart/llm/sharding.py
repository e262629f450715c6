"""Range-partition a table into shards of similar size, using sampled splitters and only built-in functions.

A size-weighted sample of keys gives quantile boundaries for many small ranges. Exact statistics are
then computed per range, and oversized ranges are resampled and split until none remain. Each shard
consists of consecutive ranges, and no task has to sort more than one range.
"""

from collections.abc import Iterator, Sequence
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tripmart.functions.expressions import named_columns
from tripmart.llm.columns import literal_array, private_name
from tripmart.llm.ordering import range_number
from tripmart.sources.scratch import materialize

MEAN_ROWS_PER_RANGE = 1_000_000  # upper bound; very large shards get more ranges
SAMPLES_PER_RANGE = 16
MAX_RANGE_LOAD_FACTOR = 2.5  # multiple of a range's target weight
KEY_COLOCATION_THRESHOLD = (
    0.05  # rows with the same key stay colocated below this fraction of a shard
)


class Splitter(NamedTuple):
    """Inclusive lower bound of a range. Tiebreakers are non-negative, so 0 precedes all rows of a key."""

    key: int
    tie: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: Column,
    size: Column,
    tie: Column,
    ranges_per_shard: int = 128,
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards`` - 1) and ``slot`` (consecutive from 0 in each shard) to every row.

    Shards and slots are ordered by ``key``, an integer such as a text hash. Rows with the same key
    share a shard unless that would cause skew, in which case they are split by a hash of ``tie``,
    usually the id. Shard sizes deviate from the mean by at most a few percent, or by one record. About
    ``SAMPLES_PER_RANGE`` keys are collected per range, so lower ``ranges_per_shard`` for very many shards.

    Null keys and null or negative sizes are treated as 0. Rows with the same key and tiebreaker get
    adjacent slots in one shard. With fewer records than shards, some shards stay empty, and empty
    input produces an empty result. Existing columns named ``shard`` or ``slot`` are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_key = struct(
        coalesce(key.cast("bigint"), lit(0)).alias("key"),
        shiftrightunsigned(xxhash64(tie), 2).alias("tie"),
    )
    key_stats = df.groupBy(sort_key.alias("position")).agg(
        F.sum(greatest(size, lit(0))).alias("size"), F.count("*").alias("rows")
    )
    ranges = _balanced_ranges(
        materialize(key_stats, "shard-keys"), num_shards * ranges_per_shard
    )
    shard_by_range = _assign_ranges_to_shards(ranges, num_shards)

    range_col = private_name("range")
    bucketed = df.withColumn(
        range_col,
        _range_index(
            sort_key, [Splitter(*key_range.first) for key_range in ranges[1:]]
        ),
    )
    offset_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(sort_key)) - 1
    )
    shard_columns = {
        "shard": get(literal_array(shard_by_range, "int"), range_col),
        "slot": get(
            literal_array(_range_slot_offsets(ranges, shard_by_range)), range_col
        )
        + offset_in_range,
    }
    return bucketed.withColumns(shard_columns).drop(range_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, with a new directory per shard and files sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _balanced_ranges(key_stats: DataFrame, num_ranges: int) -> list[Row]:
    """Split oversized ranges until none can be split further, and return range statistics in key order."""
    total_size, total_rows = key_stats.agg(F.sum("size"), F.sum("rows")).first()
    if not total_rows:
        return []
    # Apply a minimum weight of a quarter of the mean row size, so ranges with many tiny rows are also split.
    key_stats = key_stats.withColumn(
        "weight", greatest("size", col("rows") * (total_size or 1) / total_rows / 4)
    )
    target_weight = (total_size or 1) / max(
        num_ranges, total_rows / MEAN_ROWS_PER_RANGE
    )

    splitters: list[Splitter] = []
    for iteration in count():
        bucketed = key_stats.withColumn(
            "number", _range_index(col("position"), splitters)
        )
        ranges = _collect_range_stats(bucketed)
        oversized = {
            key_range.number: key_range
            for key_range in ranges
            if key_range.weight > MAX_RANGE_LOAD_FACTOR * target_weight
            and key_range.first != key_range.last
        }
        if not oversized:
            return ranges
        keys_to_resample = bucketed.filter(col("number").isin(list(oversized)))
        sample = _weighted_sample(
            keys_to_resample, target_weight / SAMPLES_PER_RANGE, seed=iteration
        )
        for range_id, range_sample in groupby(sample, lambda row: row.number):
            splitters.extend(
                _quantiles(range_sample, oversized[range_id].first.key, target_weight)
            )
        splitters.sort()


def _range_index(sort_key: Column, splitters: Sequence[Splitter]) -> Column:
    return range_number(
        sort_key,
        [splitter._asdict() for splitter in splitters],
        "struct<key: bigint, tie: bigint>",
    )


def _collect_range_stats(bucketed: DataFrame) -> list[Row]:
    totals = named_columns(size="sum(size)", rows="sum(rows)", weight="sum(weight)")
    bounds = named_columns(first="min(position)", last="max(position)")
    return sorted(bucketed.groupBy("number").agg(*totals, *bounds).collect())


def _weighted_sample(bucketed: DataFrame, stride: float, seed: int) -> list[Row]:
    """Return a sorted sample of about one sort key per ``stride`` of weight, each with the weight it represents."""
    uniform_hash = shiftrightunsigned(xxhash64("position", lit(seed)), 11) / float(
        1 << 53
    )
    sampled = bucketed.filter(uniform_hash * stride < col("weight"))
    return sorted(
        sampled.select(
            "position", "number", greatest("weight", lit(stride)).alias("weight")
        ).collect()
    )


def _quantiles(
    sample: Iterator[Row], key: int, target_weight: float
) -> Iterator[Splitter]:
    """Yield splitters ``target_weight`` apart in a range starting at ``key``, preferring key boundaries."""
    cumulative_weight = 0.0
    for sort_key, _, weight in sample:
        if cumulative_weight + weight > target_weight:
            yield Splitter(sort_key.key, sort_key.tie if sort_key.key == key else 0)
            key, cumulative_weight = sort_key.key, 0.0
        if weight > target_weight:
            yield from (Splitter(*sort_key), Splitter(sort_key.key, sort_key.tie + 1))
        else:
            cumulative_weight += weight


def _assign_ranges_to_shards(ranges: Sequence[Row], num_shards: int) -> list[int]:
    """Assign each range to the shard that contains its midpoint."""
    metric = "size" if any(key_range.size for key_range in ranges) else "rows"
    target_size = sum(key_range[metric] for key_range in ranges) / num_shards
    shard_by_range, cumulative_size = [], 0
    for group in _group_ranges_by_shared_key(ranges):
        colocate = (
            sum(key_range[metric] for key_range in group)
            <= KEY_COLOCATION_THRESHOLD * target_size
        )
        for chunk in [group] if colocate else [[key_range] for key_range in group]:
            chunk_size = sum(key_range[metric] for key_range in chunk)
            shard_by_range += [
                min(
                    int((cumulative_size + chunk_size / 2) / target_size),
                    num_shards - 1,
                )
            ] * len(chunk)
            cumulative_size += chunk_size
    return shard_by_range


def _group_ranges_by_shared_key(ranges: Sequence[Row]) -> list[list[Row]]:
    groups: list[list[Row]] = []
    for key_range in ranges:
        if not groups or groups[-1][-1].last.key != key_range.first.key:
            groups.append([])
        groups[-1].append(key_range)
    return groups


def _range_slot_offsets(
    ranges: Sequence[Row], shard_by_range: Sequence[int]
) -> list[int]:
    rows_by_shard = dict.fromkeys(shard_by_range, 0)
    offsets = []
    for key_range, shard in zip(ranges, shard_by_range):
        offsets.append(rows_by_shard[shard])
        rows_by_shard[shard] += key_range.rows
    return offsets
