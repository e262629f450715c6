"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, sha2

from tripmart.llm import bpe
from tripmart.llm.embedding_dedup import near_duplicate_vectors
from tripmart.llm.main_text import main_text
from tripmart.llm.minhash_dedup import SimilarityConfig, near_duplicate_groups
from tripmart.llm.mixing import MixPlan, mix_sources, cyclic_source_weights
from tripmart.llm.sharding import assign_shards
from tripmart.llm.suffix_tree import train_suffix_tree
from tripmart.llm.tables import read_corpus_table
from tripmart.llm.tokenizer_files import read_tokenizer_file
from tripmart.llm.toxicity.classifier import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
)

WORD_TOKENIZER = "word_bpe_49k.json"


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of similar byte size, ordered by text hash."""
    documents = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "coalesce(crc32(text), 0) AS text_crc32",
        "xxhash64(text) AS text_hash",
    )
    sharded = assign_shards(
        documents, 8, key=col("text_hash"), size=col("size"), tie=col("doc_id")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = pages.select("page_id", "url", main_text("html").alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    mix = standard_mix(read_corpus_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with cyclic source weights 5, 2, 1 and at most two epochs."""
    return mix_sources(
        docs, cyclic_source_weights(docs, (5, 2, 1)), budget=1.5, max_epochs=2
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted class and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = standard_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    scored = documents.select(
        "doc_id",
        expr(in_fold(0, of=5)).alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (scored.score >= TOXICITY_THRESHOLD).cast("int")
    )


def standard_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out one fifth of the labels for evaluation."""
    return train_toxicity_model(docs, labels.filter(f"NOT {in_fold(0, of=5)}"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encoded_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's doc_id, n_tokens, SHA-256 digests of the token ids and decoded text, and packed ids."""
    tokenizer = read_tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    round_tripped = docs.select(
        "doc_id", bpe.round_trip("text", tokenizer).alias("both")
    ).select("doc_id", "both.*")
    return round_tripped.select(
        "doc_id",
        bpe.token_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and group, requiring the same label and cosine similarity of at least 0.98."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on six of seven folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.selectExpr(
        "doc_id", f"{in_fold(2, of=7)} AS held_out", "text"
    )
    tree = train_suffix_tree(documents.filter("NOT held_out"))
    return tree.score(documents).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{tree.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def in_fold(fold: int, *, of: int) -> str:
    """Build a SQL predicate for fold membership based on the CRC32 of doc_id. Null ids match no fold."""
    return f"(crc32(cast(doc_id AS string)) % {of} <=> {fold})"
