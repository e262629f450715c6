"""Mix sources to target weights on a low-discrepancy schedule.

Each source is a stream of concatenated documents, reshuffled every epoch and split into blocks
with a fixed word count. Slot numbers are converted to van der Corput points and mapped to sources
through the cumulative targets, so any contiguous range of the mix has approximately the target
proportions. The n-th slot of a source is then joined to its n-th block.

Texts are read once, to count their words; only ids and sizes are shuffled. Sources are assumed to
be few enough to weight by name, but their document counts may be arbitrarily skewed.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, cycle
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    inline,
    monotonically_increasing_id,
)

from tripmart.functions.expressions import named_columns, with_columns
from tripmart.llm.columns import literal_array, private_name, row_identity
from tripmart.llm.ordering import range_number, with_preceding_total
from tripmart.llm.words import word_count
from tripmart.operators.joins import force_shuffle_join, null_safe_join
from tripmart.sources.scratch import materialize

Source = str | None

SLOTS_PER_SECTION = 4096
MAX_SOURCES = (
    100_000  # hard limit, because per-source totals are collected and broadcast
)
_SOURCE_SCHEMA = "source string, stream int, source_size bigint, target double, quota bigint, sections bigint"


class MixPlan(NamedTuple):
    """The read order and per-document usage of a data mix.

    ``spans`` gives the read order when sorted by ``slot`` and ``block_offset``. Each span covers words
    ``first_word`` to ``first_word + words`` of a document in one ``epoch``. ``documents`` has one row per
    input row, with its ``size``, its source's ``source_size`` and ``target``, and the words ``taken``.
    """

    spans: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    *,
    budget: float = 1.0,
    max_epochs: float = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count of ``docs``, using only doc_id, source and text.

    Each source meets its target (see ``source_targets``) to the nearest word, so its last document
    may be truncated. The result is deterministic regardless of input partitioning.

    Null is treated as a regular source, and sources without a weight contribute nothing. Null or blank
    texts have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows and rows
    with a null id count as separate documents. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        row_identity("doc_id", "source", "text").alias("identity"),
        col("source").cast("string"),
        word_count("text").alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    doc_sizes = materialize(doc_sizes, "mix-sizes")
    source_stats = doc_sizes.groupBy("source").agg(
        *named_columns(size="sum(size)", rows="count(*)")
    )
    totals = {row.source: row for row in _collect_sources(source_stats)}
    targets = source_targets(
        {source: row.size for source, row in totals.items()},
        weights,
        budget,
        max_epochs,
    )
    sources = [
        {
            "source": source,
            "stream": stream,
            "source_size": totals[source].size,
            "target": target,
        }
        | {"quota": round(target), "sections": ceil(totals[source].rows ** 0.5)}
        for stream, (source, target) in enumerate(targets.items())
    ]
    source_lookup = spark.range(1).select(
        inline(literal_array(sources, f"struct<{_SOURCE_SCHEMA}>"))
    )
    documents = null_safe_join(doc_sizes, broadcast(source_lookup), ["source"])

    schedule = source_schedule(
        spark, [ceil(round(target) / block_words) for target in targets.values()]
    )
    spans = _split_into_blocks(documents, block_words, seed).join(
        force_shuffle_join(schedule), ["stream", "block"]
    )
    sampled_word_counts = spans.groupBy("row").agg(*named_columns(taken="sum(words)"))
    doc_columns = ["identity.id AS doc_id", "source", "size"]
    return MixPlan(
        spans.selectExpr(
            "slot",
            "block_offset",
            *doc_columns,
            "epoch",
            "first_word",
            "words",
            "identity",
            "row",
        ),
        documents.join(
            force_shuffle_join(sampled_word_counts), "row", "left"
        ).selectExpr(
            *doc_columns, "source_size", "target", "coalesce(taken, 0) AS taken"
        ),
    )


def mixed_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return each row of ``docs`` once per epoch in which it is sampled, preserving all columns.

    Texts are not truncated: a source's last document is included if at least half of it is sampled.
    """
    identity_col = private_name("identity")
    sampled = mix.spans.groupBy("row", "epoch", "identity", "size").agg(
        *named_columns(words="sum(words)")
    )
    sampled = sampled.filter("2 * words >= size").select(
        col("identity").alias(identity_col)
    )
    distinct_docs = docs.withColumn(
        identity_col, row_identity("doc_id", "source", "text")
    ).dropDuplicates([identity_col])
    return distinct_docs.join(force_shuffle_join(sampled), identity_col).drop(
        identity_col
    )


def cyclic_source_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign weights by cycling ``pattern`` over the sources, in code point order with null last."""
    sources = [
        row.source
        for row in _collect_sources(
            docs.select(col("source").cast("string")).distinct()
        )
    ]
    return dict(zip(sources, cycle(pattern)))


def source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate ``budget`` times the total size across sources in proportion to their weights.

    Each source is capped at ``max_epochs`` times its size; the excess is redistributed by weight.
    """
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_words = budget * sum(sizes.values())
    remaining_weight = sum(weights[source] for source in weighted_sources)
    # Process sources in the order they reach their cap, so each allocation already includes all the excess.
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            remaining_words * weights[source] / remaining_weight,
            float(max_epochs * sizes[source]),
        )
        remaining_words -= targets[source]
        remaining_weight -= weights[source]
    return targets


def source_schedule(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Interleave streams with the given block counts, returning ``slot``, ``stream`` and ``block``.

    A slot's van der Corput point is its bit-reversed number. Bit reversal is a permutation of a
    power-of-two range, so each stream gets exactly its block count. Slots whose point lies past
    the last stream are dropped, which leaves gaps in the numbering.
    """
    num_bits = max(sum(block_counts) - 1, 1).bit_length()
    slots = spark.range(1 << num_bits).selectExpr(
        "id AS slot",
        f"cast(conv(reverse(lpad(bin(id), {num_bits}, '0')), 2, 10) AS bigint) AS point",
    )
    used_slots = slots.filter(col("point") < sum(block_counts))
    assigned_slots = used_slots.select(
        "slot",
        range_number(col("point"), list(accumulate(block_counts))).alias("stream"),
    )
    section = f"slot div {SLOTS_PER_SECTION}"
    return with_preceding_total(
        assigned_slots,
        "block",
        amount="1",
        groups=["stream"],
        section=section,
        order=["slot"],
    )


def _collect_sources(sources: DataFrame) -> list[Row]:
    rows = sources.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    return rows


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row for each block that a document overlaps in its source's stream."""
    doc_epochs = documents.filter("size > 0 AND quota > 0").selectExpr(
        "*", "explode(sequence(0, (quota - 1) div source_size)) AS epoch"
    )
    shuffled = with_preceding_total(
        with_columns(doc_epochs, lot=f"xxhash64(identity, epoch, {seed})"),
        "earlier",
        amount="size",
        groups=["stream", "epoch"],
        section="pmod(lot, sections)",
        order=["lot", "identity", "row"],
    )
    doc_offsets = with_columns(shuffled, start="epoch * source_size + earlier").filter(
        "start < quota"
    )
    blocks = with_columns(doc_offsets, stop="least(start + size, quota)").selectExpr(
        "*",
        f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) AS block",
    )
    span_start = f"greatest(start, block * {block_words})"
    span_end = f"least(stop, (block + 1) * {block_words})"
    return with_columns(
        blocks,
        block_offset=f"{span_start} % {block_words}",
        first_word=f"{span_start} - start",
        words=f"{span_end} - {span_start}",
    )
