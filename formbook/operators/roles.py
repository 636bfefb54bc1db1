"""Columns that say what they are for, and their selection by that role."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

META, CATEGORY, NUMBER = "meta", "cat", "num"  #: about the row, and model inputs as text or numbers


def in_role(role: str, **columns: Column) -> list[Column]:
    """The columns under their names with the role in front; text and numbers are cast to string and double.

    The role is kept as column metadata, which Parquet files carry on.
    """
    kinds = {CATEGORY: "string", NUMBER: "double"}
    return [(c.cast(kinds[role]) if role in kinds else c).alias(f"{role}_{name}", metadata={"role": role}) for name, c in columns.items()]


def select_roles(df: DataFrame, *roles: str) -> DataFrame:
    """The columns of ``df`` that have one of these roles, in their order there."""
    return df.select(*(f.name for f in df.schema.fields if f.metadata.get("role") in roles))
