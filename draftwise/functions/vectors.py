"""Embedding lookups as Column expressions over a small matrix constant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def lookup(table: Column, idx: Column) -> Column:
    """Row ``idx`` (from 0) of a matrix constant; null when out of range."""
    return F.get(table, idx)


def flatten_vectors(roster, table: Column) -> Column:
    """The vectors of a roster, in slot order, concatenated into one array."""
    return F.flatten(F.transform(_c(roster), lambda i: lookup(table, i)))
