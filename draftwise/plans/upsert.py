"""Keeping a match table current as corrected exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise.plans.datasets import pro_matches_from
from draftwise.sources.versioned import VersionedTable, newest


#: Merges between two compactions of a match table.
COMPACT_EVERY = 50


def write_match_table(spark: SparkSession, raw_rows: DataFrame, vocab: DataFrame, path: str) -> VersionedTable:
    """Assemble ``raw_rows`` into match rows and write them as the first version at ``path``."""
    table = VersionedTable(spark, path)
    table.write(pro_matches_from(raw_rows, vocab))
    return table


def upsert_matches(table: VersionedTable, raw_rows: DataFrame, vocab: DataFrame) -> int:
    """Merge the matches of a new export by gameid: reappearing games are replaced, new ones added.

    Only the new matches are written. Merging the same export again changes nothing. Every
    ``COMPACT_EVERY`` merges the table is compacted, so reading it opens a bounded number of versions.
    """
    version = table.write(pro_matches_from(raw_rows, vocab))
    if version % COMPACT_EVERY == 0:
        table.compact()
    return version


def read_match_table(table: VersionedTable) -> DataFrame:
    """Every game's matches as the last export that had it left them."""
    return newest(table.changes())
