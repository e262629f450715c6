"""Read the corpus tables from a data directory.

=============  ======================================
documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality, toxic (each 0 or 1)
pages          page_id, url, html
conversations  conv_id, turn, role, text
embeddings     vec_id, embedding, label
=============  ======================================
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))
