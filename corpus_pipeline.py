"""Four-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous stage, and all but the last preserve the input
schema. Every stage's output is materialized to shared scratch storage, so losing an executor only
requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.minhash_dedup import drop_near_duplicates
from tripmart.llm.mixing import mixed_documents
from tripmart.llm.queries import (
    encoded_documents,
    standard_mix,
    standard_toxicity_model,
)
from tripmart.llm.tables import read_corpus_table
from tripmart.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on `docs` and the labels in `sf_dir`.

    Null or empty text is scored as containing no abusive words. Duplicate rows get the same prediction.
    """
    return standard_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_clean(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each group of near-duplicates.

    Documents are linked at 80% Jaccard similarity of five-word shingles. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source meets its target share of the standard mix.

    Texts with no words are dropped. A null source is treated as a source of its own.
    """
    return mixed_documents(docs, standard_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, plus digests of the ids and the decoded text. Null text yields no tokens."""
    return encoded_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
