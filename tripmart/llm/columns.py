"""Column helpers that avoid name collisions with the caller's columns."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    make_valid_utf8,
    xxhash64,
)


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def row_identity(id_column: str, *content_columns: str) -> Column:
    """Build a row key from the id and a content hash, to handle duplicate or null ids. Sorts by id, nulls last."""
    return F.struct(
        isnull(id_column).alias("anonymous"),
        col(id_column).alias("id"),
        xxhash64(*content_columns, *map(isnull, content_columns)).alias("content"),
    )


def private_name(purpose: str) -> str:
    """Generate a unique name for a temporary column."""
    return f"_{purpose}_{uuid.uuid4().hex[:8]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    tmp_col = private_name("fields")
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: tmp_df[tmp_col][name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def literal_array(values: Sequence, element_type: str = "bigint") -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
