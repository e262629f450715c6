from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    with_clashing_columns,
)
from tripmart.llm import bpe
from tripmart.llm.queries import WORD_TOKENIZER, tokenize_documents
from tripmart.llm.tokenizer_files import read_tokenizer_file

RANKED_MERGES = [
    (0, 0, 3),
    (0, 1, 4),
    (3, 0, 5),
    (1, 2, 6),
    (4, 2, 7),
    (3, 3, 8),
    (2, 4, 9),
    (9, 6, 10),
]

# Synthetic texts that exercise normalisation, pre-tokenization and special tokens.
EDGE_CASE_TEXTS = [
    "It's THEY'RE don't ''s 12,345.6 snake_case",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "café ́x Å ǅ ẞ ﬁ 한글 한",
    "a b c\u0085d\x1ce​f﻿g",
    "a" * 20_001,
    " ".join(
        f"É{chr(first)}{chr(second)}"
        for first in range(33, 256)
        for second in (39, 60, 115, 223, 0x301, 0x338)
    ),
    " ".join(
        f"a{chr(code_point)}b"
        for code_point in range(1, 0x20000, 7)
        if not 0xD800 <= code_point < 0xE000
    ),
]


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer_file(WORD_TOKENIZER)


def reference_bpe_merge(symbols):
    for left, right, merged in RANKED_MERGES:
        for i in range(len(symbols) - 1):
            if symbols[i : i + 2] == [left, right]:
                return reference_bpe_merge([*symbols[:i], merged, *symbols[i + 2 :]])
    return symbols


@given(st.lists(st.integers(0, 2), max_size=30))
def test_priority_queue_merge_matches_naive_reference(symbols):
    assert bpe.Merges(RANKED_MERGES, id_count=11).apply(symbols) == reference_bpe_merge(
        symbols
    )


def test_encode_and_decode_match_tokenizers_library_on_edge_cases(
    spark, tokenizer_json
):
    reference = Tokenizer.from_str(tokenizer_json)
    docs = with_clashing_columns(
        documents(
            spark,
            [*EDGE_CASE_DOCUMENTS, *(document(0, text) for text in EDGE_CASE_TEXTS)],
        )
    )
    encoded_df = docs.select("text", bpe.encode("text", tokenizer_json).alias("ids"))
    for text, ids, decoded in encoded_df.withColumn(
        "decoded", bpe.decode("ids", tokenizer_json)
    ).collect():
        expected = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, bpe.ID_TYPE).tolist() == expected
        assert decoded == reference.decode(expected, skip_special_tokens=False)


def test_handles_nulls_unknown_ids_and_empty_input(spark, tokenizer_json):
    null_text_df = documents(spark, [document(1, None)])
    unknown_id = lit(np.array([10**6], bpe.ID_TYPE).tobytes())
    decoded_columns = [
        bpe.decode(ids, tokenizer_json) for ids in (lit(None), unknown_id)
    ]
    assert rows(
        null_text_df.select(bpe.encode("text", tokenizer_json), *decoded_columns)
    ) == [(b"", "", "")]
    assert documents(spark, []).select(bpe.encode("text", tokenizer_json)).isEmpty()


def test_rejects_vocabulary_without_end_of_word_suffix(spark):
    with pytest.raises(ValueError, match="end-of-word"):
        bpe.encode("text", read_tokenizer_file("byte_bpe_50k.json"))


def test_query_digests_match_tokenizers_library(spark, small_dir, tokenizer_json):
    reference = Tokenizer.from_str(tokenizer_json)
    expected = []
    for record in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = reference.encode(record["text"], add_special_tokens=False).ids
        hash_inputs = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                record["doc_id"],
                len(ids),
                *(sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert rows(tokenize_documents(spark, small_dir)) == sorted(expected)
