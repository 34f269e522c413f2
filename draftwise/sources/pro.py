"""Professional player rows: ten player rows and two team rows per game.

The six columns the match pipeline needs are bound by name with declared types,
so extra or reordered columns in an export never shift values. A value that does
not fit its type fails the read (ANSI casts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.sources.text import field, open_csv

# The six columns of the match pipeline and their declared types.
PRO_COLUMNS: dict[str, str] = {
    "gameid": "string",
    "league": "string",
    "side": "string",
    "position": "string",
    "champion": "string",
    "result": "tinyint",
}

ORDER_COLUMN = "participantid"


def complete(columns=tuple(PRO_COLUMNS)) -> Column:
    """True when none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def scan_pro_rows(raw: DataFrame, keep_complete: bool = True) -> DataFrame:
    """Select the six pipeline columns by name, cast to their types, plus the roster order.

    With ``keep_complete`` only rows with none of the six null remain; repeated
    rows stay. An empty string is a value, not a null.
    """
    cols = [F.col(c).cast(t).alias(c) for c, t in PRO_COLUMNS.items()]
    cols.append(F.col(ORDER_COLUMN).cast("int").alias(ORDER_COLUMN))
    out = raw.select(*cols)
    if keep_complete:
        out = out.where(complete())
    return out


def read_pro_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with a header as strings; ``scan_pro_rows`` then casts by name.

    Reading every column as a string and binding by name avoids the positional
    binding of a partial schema and the extra pass of schema inference. Empty
    fields are null.
    """
    raw = open_csv(spark, path)
    return raw.select(*[field(c) for c in raw.columns])
