import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.builders import rows, write_parquet
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    document,
    random_text,
    with_clashing_columns,
)
from tests.test_execution_plans import explain_plan
from tripmart.llm.queries import shard_documents
from tripmart.llm.sharding import assign_shards, write_shards


def shard_records(df, num_shards=4):
    return assign_shards(df, num_shards, key=col("k"), size=col("bytes"), tie=col("id"))


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_balanced_and_sorted_with_skewed_key(spark):
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 700, id div 10) AS k",
        "if(id < 3000, 900, 1 + id % 50) AS bytes",
    )
    result = rows(shard_records(df), "shard", "slot", "k", "bytes", "id")

    assert sorted(row[4] for row in result) == list(range(30_000))
    assert_contiguous_slots(row[:2] for row in result)
    assert [row[2] for row in result] == sorted(row[2] for row in result)
    shard_sizes = Counter()
    shards_by_key = defaultdict(set)
    for shard, _, key, size, _ in result:
        shard_sizes[shard] += size
        shards_by_key[key].add(shard)
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / 4] * 4, rel=0.03
    )
    assert [key for key, shards in shards_by_key.items() if len(shards) > 1] == [700]
    assert (
        rows(shard_records(df.repartition(5)), "shard", "slot", "k", "bytes", "id")
        == result
    )


@pytest.mark.parametrize("size", ["NULL", "-5", "if(id = 2, 1000000, 1)"])
def test_assigns_shards_with_null_keys_and_edge_case_sizes(spark, size):
    df = spark.range(12).selectExpr(
        "nullif(id, 0) AS id", "bigint(NULL) AS k", f"bigint({size}) AS bytes"
    )
    result = shard_records(with_clashing_columns(df))
    assert len(set(result.columns)) == len(result.columns)
    assignments = rows(result, "shard", "slot")
    assert len(assignments) == 12 and {shard for shard, _ in assignments} <= {
        0,
        1,
        2,
        3,
    }
    assert_contiguous_slots(assignments)


def test_empty_input_returns_no_shards(spark):
    assert shard_records(
        spark.range(0).selectExpr("id", "id AS k", "id AS bytes")
    ).isEmpty()


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    write_shards(
        shard_records(spark.range(40).selectExpr("id", "id AS k", "1 AS bytes")),
        str(tmp_path / "out"),
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "out" / "shard=1")), "id", "slot"
    ) == [(10 + i, i) for i in range(10)]


def test_query_computes_sizes_and_checksums_without_python_udfs(spark, tmp_path):
    records = [
        *EDGE_CASE_DOCUMENTS,
        *(document(i, random_text(i, 50)) for i in range(100)),
    ]
    write_parquet(tmp_path / "documents.parquet", records, DOCUMENTS)
    result = shard_documents(spark, str(tmp_path))

    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in records]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    )
    assert (
        Counter(rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard"))
        == expected
    )
    assert_contiguous_slots(rows(result, "shard", "slot"))
    assert not re.search("Python|Pandas|Arrow|SinglePartition", explain_plan(result))
