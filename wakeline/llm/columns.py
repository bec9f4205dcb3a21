"""Helpers for selecting and normalizing operator input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def valid_text(col_name: str = "text") -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8 sequences, for character-level operators."""
    return F.make_valid_utf8(text_or_empty(col_name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
