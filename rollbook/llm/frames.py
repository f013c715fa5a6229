"""Shared DataFrame helpers for the corpus operators: document keys, result columns and scratch space."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rollbook.functions.sql import unique_column_name
from rollbook.session import scoped_settings
from rollbook.sources.scratch import short_lived_scratch

# Distinguishes documents even when ids are duplicated or null. Sorts by id, nulls last.
DOCUMENT_KEY = "named_struct('anonymous', doc_id IS NULL, 'doc_id', doc_id, 'content', xxhash64(text))"
# For use inside a regex character class. A word is a run of any other characters.
WHITE_SPACE = r"\x20\x09-\x0D"

WORKSPACE_SETTINGS = {
    # Every step writes a staged table, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Parquet options for rows with large binary values, to limit how many a reader buffers at once.
LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Apply the workspace settings and clean up an operator's intermediate tables on exit.

    Yields a ``stage`` function for results that must outlive the context.
    """
    with scoped_settings(spark, WORKSPACE_SETTINGS), short_lived_scratch(
        spark
    ) as stage_result:
        yield stage_result


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(df, "fields")
    nested_df = df.withColumn(struct_col, struct)
    return nested_df.withColumns(
        {
            field: col(struct_col)[field]
            for field in nested_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def left_join_lookup(
    df: DataFrame, key_expr: str, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df`` to ``df``, matching its ``key`` column to the SQL expression ``key_expr`` over ``df``.

    The lookup columns are nested in a struct to avoid name collisions. Returns the joined DataFrame and the name of
    the struct column.
    """
    struct_col = unique_column_name(df, "found")
    join_key = unique_column_name(df, "lookup_key")
    nested_df = lookup_df.select(
        col("key").alias(join_key),
        F.struct(*lookup_df.drop("key").columns).alias(struct_col),
    )
    return (
        df.withColumn(join_key, expr(key_expr))
        .join(nested_df, join_key, "left")
        .drop(join_key),
        struct_col,
    )
