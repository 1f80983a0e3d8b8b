"""DataFrame helpers shared by the corpus operators, for building row keys and joining results back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from covermart.operators.joins import spread_join
from covermart.operators.reshape import unused_name


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def clean_text(column: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a compact, non-null key that distinguishes rows even when their ids are null or duplicated.

    The key is a struct of ``anonymous``, ``id`` and a hash of ``content_columns``, so keys sort by id
    with null ids last. Rows with the same id and content have the same key.
    """
    hash_inputs = [
        expr for name in content_columns for expr in (col(name), col(name).isNull())
    ]
    return F.struct(
        col(id_column).isNull().alias("anonymous"),
        col(id_column).alias("id"),
        xxhash64(*hash_inputs).alias("digest"),
    )


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``df`` to ``results``, which must have at most one row per ``key``.

    Result columns replace existing columns with the same names. Skewed keys are split across tasks.
    """
    key_column = unused_name("key", df, results)
    keyed = df.withColumn(key_column, key).drop(*results.drop("key").columns)
    return spread_join(
        keyed, results.withColumnRenamed("key", key_column), key_column, "left"
    ).drop(key_column)


def lookup_rows(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Join each row of ``keys_df`` to one row of ``df`` with the same ``key``, keeping its non-key columns.

    Rows are deduplicated by key before the shuffle, and the join reuses that partitioning.
    """
    key_column = unused_name("key", df, keys_df)
    # If the keys differed in type, even in nullability, the join would cast one and shuffle the rows again.
    key = key.cast(keys_df.schema["key"].dataType)
    keyed = (
        df.withColumn(key_column, key)
        .drop(*keys_df.drop("key").columns)
        .dropDuplicates([key_column])
    )
    return keyed.join(keys_df.withColumnRenamed("key", key_column), key_column).drop(
        key_column
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same names."""
    struct_column = unused_name("fields", df)
    with_struct = df.withColumn(struct_column, struct)
    fields = with_struct.schema[struct_column].dataType.names
    return with_struct.withColumns(
        {field: col(struct_column)[field] for field in fields}
    ).drop(struct_column)
