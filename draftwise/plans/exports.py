"""From the raw CSV exports of both sources to saved train and test sets, in one call."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from draftwise.plans.datasets import MATCH_COLUMNS, ladder_matches_from, pro_matches_from, split_matches
from draftwise.plans.quality import winner_problems, wrong_row_counts
from draftwise.sources.ladder import read_ladder_csv
from draftwise.sources.pro import read_pro_csv, scan_pro_rows
from draftwise.sources.splits import write_splits


class ExportedDataset(NamedTuple):
    """The saved matches with their split, the champion numbering, and what the checks found."""

    matches: DataFrame
    vocabulary: DataFrame
    wrong_row_counts: DataFrame
    winner_problems: DataFrame


def dataset_from_exports(
    spark: SparkSession,
    pro_path: str,
    ladder_folder: str,
    vocab: DataFrame,
    aliases: DataFrame,
    path: str,
    region: str = "europe",
    seed=0,
) -> ExportedDataset:
    """Reads both exports, saves their matches under ``path`` by split, and reads them back.

    The ladder export is ``<ladder_folder>/<region>.csv``. Earlier output at ``path`` is
    replaced. The two reports list professional games without ten complete rows, and
    games whose teams do not agree on the winner.
    """
    raw = read_pro_csv(spark, pro_path)
    ladder = read_ladder_csv(spark, ladder_folder, region)
    matches = pro_matches_from(raw, vocab).unionByName(ladder_matches_from(ladder, vocab, aliases, region))
    examples = split_matches(matches, seed).select(*MATCH_COLUMNS, "split")
    write_splits(examples, path)
    clean = scan_pro_rows(raw)
    return ExportedDataset(
        spark.read.schema(examples.schema).parquet(path).select(*examples.columns),
        vocab.select("champion_idx", "champion"),
        wrong_row_counts(clean),
        winner_problems(clean),
    )
